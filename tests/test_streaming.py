"""Streaming ingest: restarts from the checkpoint give the batch results."""

from datetime import date

from pyspark.sql import functions as F

from ohlcflow.operators.aggregations import volume_trend
from ohlcflow.plans import loads
from ohlcflow.plans.reports import profit_loss_report
from ohlcflow.schema import BAR_COLUMNS, BAR_SCHEMA, KEY_COLUMNS, LANDING_LINE_SCHEMA, PAYLOAD_SCHEMA
from ohlcflow.sinks.store import overwrite_store
from ohlcflow.sources import tables
from ohlcflow.sources.payloads import first_versions, parse_payloads, payload_bars
from ohlcflow.streaming.ingest import (
    StoreIngest,
    VolumeTrendView,
    WatchlistReportView,
    landing_candidates,
    landing_line_stream,
    payload_candidates,
    payload_stream,
    run_ingest,
)


def rows_of(df, cols=BAR_COLUMNS):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def land_in_two(df, order_col, landing, between):
    """Lands rows in two arrivals split at the median of ``order_col``, calling ``between`` after each."""
    keys = sorted(r[0] for r in df.select(order_col).distinct().collect())
    cut = keys[len(keys) // 2]
    for part in (df.where(F.col(order_col) < cut), df.where(F.col(order_col) >= cut)):
        part.coalesce(1).write.mode("append").parquet(landing)
        between()


def test_payload_stream_restarts_and_matches_batch(spark, small_dir, tmp_path):
    bars = tables.bar_store(spark, small_dir)
    payloads = tables.quote_payloads(spark, small_dir)
    lists = tables.watchlists(spark, small_dir)
    store = str(tmp_path / "store")
    overwrite_store(bars, store)
    views = [VolumeTrendView(str(tmp_path / "volume")), WatchlistReportView(str(tmp_path / "report"), lists)]
    ingest = StoreIngest(store, str(tmp_path / "work"), str(tmp_path / "q"), payload_candidates, views)
    landing = str(tmp_path / "landing")

    def restart():
        run_ingest(payload_stream(spark, landing), ingest, str(tmp_path / "ckpt"), bars)

    land_in_two(payloads, "fetch_id", landing, restart)
    restart()
    appended = ingest.appended(spark)
    # Appended keys are the loadable keys the store lacked; values come from the first fetch.
    want = first_versions(payload_bars(parse_payloads(payloads))).join(
        bars.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_anti"
    )
    assert rows_of(appended) == rows_of(want)
    full_keys = loads.history_bars(payloads).join(bars.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_anti")
    assert rows_of(appended.select(*KEY_COLUMNS), KEY_COLUMNS) == rows_of(full_keys.select(*KEY_COLUMNS), KEY_COLUMNS)
    after = bars.unionByName(appended)
    got_volume = sorted(map(tuple, views[0].current(spark).collect()))
    assert got_volume == sorted(map(tuple, volume_trend(after).collect()))
    got_report = [tuple(r) for r in views[1].current(spark).collect()]
    assert got_report == [tuple(r) for r in profit_loss_report(after, lists).collect()]


def test_landing_stream_equals_batch_import(spark, small_dir, tmp_path):
    bars = tables.bar_store(spark, small_dir)
    lines = tables.landing_files(spark, small_dir)
    batch_store = str(tmp_path / "batch")
    overwrite_store(bars, batch_store)
    want = loads.landing_import(lines, batch_store, str(tmp_path / "bq"), str(tmp_path / "bw"))
    store = str(tmp_path / "store")
    overwrite_store(bars, store)
    ingest = StoreIngest(store, str(tmp_path / "work"), str(tmp_path / "q"), landing_candidates)
    landing = str(tmp_path / "landing")

    def restart():
        run_ingest(landing_line_stream(spark, landing), ingest, str(tmp_path / "ckpt"))

    land_in_two(lines, "file_path", landing, restart)
    assert rows_of(ingest.appended(spark)) == rows_of(want)


def test_landed_lines_of_stored_days_are_dropped_before_the_first_is_sought(spark, tmp_path):
    # Invented lines: two for a new day, two for a stored one.
    day = "S,2024-01-0{},{},9,1,2,5.0"
    lines = spark.createDataFrame([(f"landing/flat/{f}", n, day.format(d, v)) for f, n, d, v in
                                   [("b", 1, 2, 3), ("a", 2, 2, 4), ("a", 1, 1, 5), ("b", 2, 1, 6)]], LANDING_LINE_SCHEMA)
    assert landing_candidates(lines, str(tmp_path / "c"))[0].count() == 4
    store = str(tmp_path / "store")
    overwrite_store(spark.createDataFrame([("S", date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1)], BAR_SCHEMA), store)
    ingest = StoreIngest(store, str(tmp_path / "work"), str(tmp_path / "q"), landing_candidates)
    ingest(lines, 0)
    assert rows_of(ingest.appended(spark)) == [("S", date(2024, 1, 2), 4.0, 9.0, 1.0, 2.0, 5)]


def test_rerun_batch_appends_once(spark, small_dir, tmp_path):
    bars = tables.bar_store(spark, small_dir)
    payloads = tables.quote_payloads(spark, small_dir)
    store = str(tmp_path / "store")
    overwrite_store(bars, store)
    ingest = StoreIngest(store, str(tmp_path / "work"), str(tmp_path / "q"), payload_candidates)
    ingest(payloads, 0)
    ingest(payloads, 0)
    from ohlcflow.sources.store import read_store

    assert read_store(spark, store).count() == bars.count() + ingest.appended(spark).count()


def one_day(spark, day):
    """An invented document with one bar."""
    body = '{"Meta Data": {"2. Symbol": "A"}, "Time Series (Daily)": {"%s": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "2", "5. volume": "%d"}}}'
    return spark.createDataFrame([(day, None, "A", "full", None, 200, body % (f"2024-01-{day + 1:02d}", day), None)], PAYLOAD_SCHEMA)


def files_below(folder):
    return sum(path.is_file() for path in folder.rglob("*"))


def test_long_streams_keep_few_versions_and_readers_see_complete_ones(spark, tmp_path):
    store, view = str(tmp_path / "store"), VolumeTrendView(str(tmp_path / "volume"))
    bars = spark.createDataFrame([("A", None, 1.0, 1.0, 1.0, 1.0, 5)], BAR_SCHEMA)
    overwrite_store(bars, store)
    view.start(bars)
    ingest = StoreIngest(store, str(tmp_path / "work"), str(tmp_path / "q"), payload_candidates, [view])
    sizes = []
    for batch in range(7):
        ingest(one_day(spark, batch), batch)
        sizes.append(files_below(tmp_path / "volume"))
    assert view.current(spark).count() == 8
    assert len(set(sizes[2:])) == 1
    assert not list((tmp_path / "work" / "attempts").iterdir())
    # A crash while version 7 and its log are written: files without their markers.
    view.merge(view.build(bars), bars).write.mode("overwrite").parquet(str(tmp_path / "volume" / "1" / "state"))
    log = tmp_path / "work" / "batches" / "7"
    bars.write.parquet(str(log))
    (log / "_SUCCESS").unlink()
    assert view.current(spark).count() == 8
    assert ingest.appended(spark).count() == 7
    ingest(one_day(spark, 7), 7)
    ingest(one_day(spark, 7), 7)
    assert view.current(spark).count() == 9
    assert ingest.appended(spark).count() == 8
