"""Loads, sinks and round trips on small folders under pytest's tmp_path."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from ohlcflow.plans import loads
from ohlcflow.plans.jobs import refresh_and_publish
from ohlcflow.plans.reports import profit_loss_report
from ohlcflow.schema import BAR_COLUMNS, BAR_SCHEMA, KEY_COLUMNS
from ohlcflow.session import setting
from ohlcflow.sinks.store import (
    append_store,
    create_csv,
    file_manifest,
    overwrite_store,
    payload_documents,
    replace_symbols,
    write_payload_documents,
)
from ohlcflow.sources import tables
from ohlcflow.sources.payloads import parse_payloads, payload_bars
from ohlcflow.sources.store import read_payload_documents, read_store

# Invented bars with awkward symbols, NULLs, a repeat and a volume beyond 32 bits.
ODD_BARS = [
    ("0500", "2024-01-02", 1.5, 2.0, 1.0, 1.25, 3000000000),
    ("000005.HKX", "2024-01-02", 10.0, 11.0, 9.5, 10.5, 7),
    ("B&B.X", "2024-01-02", None, 2.0, 1.0, 1.5, None),
    ("B&B.X", "2024-01-02", None, 2.0, 1.0, 1.5, None),
    ("Abc.LDX", "2024-01-03", 0.1, 0.30000000000000004, 0.1, 0.2, 0),
    ("AKAJG ", "2024-01-03", 5.0, 5.0, 5.0, 5.0, 1),
]


def rows_of(df):
    return sorted((tuple(r[c] for c in BAR_COLUMNS) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def odd_bars(spark):
    df = spark.createDataFrame(ODD_BARS, "symbol STRING, d STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT")
    return df.select("symbol", F.col("d").cast("date").alias("trade_date"), "open", "high", "low", "close", "volume")


def test_store_round_trip_keeps_text_symbols_and_values(spark, odd_bars, tmp_path):
    path = str(tmp_path / "store")
    overwrite_store(odd_bars, path)
    back = read_store(spark, path)
    assert back.schema == BAR_SCHEMA
    assert rows_of(back) == rows_of(odd_bars)
    manifest = {r.symbol: r for r in file_manifest(spark, path).collect()}
    assert manifest["B&B.X"].row_count == 2 and manifest["0500"].row_count == 1
    assert all(r.files >= 1 and r.bytes > 0 for r in manifest.values())


def test_overwrite_modes(spark, odd_bars, tmp_path):
    path = str(tmp_path / "store")
    overwrite_store(odd_bars, path)
    one = odd_bars.where("symbol = '0500'").withColumn("close", F.lit(9.0))
    replace_symbols(one, path)
    back = read_store(spark, path)
    assert back.count() == len(ODD_BARS)
    assert back.where("symbol = '0500'").first().close == 9.0
    overwrite_store(one, path)
    assert rows_of(read_store(spark, path)) == rows_of(one)
    append_store(one, path)
    assert read_store(spark, path).count() == 2


def test_create_csv_refuses_existing_folder(spark, odd_bars, tmp_path):
    path = str(tmp_path / "flat")
    create_csv(odd_bars, path)
    before = sorted(p.name for p in (tmp_path / "flat").iterdir())
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        create_csv(odd_bars, path)
    assert sorted(p.name for p in (tmp_path / "flat").iterdir()) == before


def test_daily_load_is_safe_to_rerun(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    bars = tables.bar_store(spark, small_dir)
    payloads = tables.quote_payloads(spark, small_dir)
    overwrite_store(bars, store)
    first = loads.daily_load(payloads, store, str(tmp_path / "q"), str(tmp_path / "w1"))
    n = first.count()
    again = loads.daily_load(payloads, store, str(tmp_path / "q"), str(tmp_path / "w2"))
    assert again.count() == 0
    assert read_store(spark, store).count() == bars.count() + n
    day = payloads.agg(F.max("run_date")).first()[0]
    assert first.where(F.col("trade_date") != F.lit(day)).count() == 0
    stored_keys = bars.select(*KEY_COLUMNS).distinct()
    assert first.join(stored_keys, KEY_COLUMNS).count() == 0


def test_full_load_twice_gives_same_store(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    payloads = tables.quote_payloads(spark, small_dir)
    overwrite_store(tables.bar_store(spark, small_dir), store)
    once = rows_of(loads.full_history_load(payloads, store, str(tmp_path / "q"), str(tmp_path / "w1")))
    twice = rows_of(loads.full_history_load(payloads, store, str(tmp_path / "q"), str(tmp_path / "w2")))
    assert once == twice
    assert once == rows_of(loads.history_bars(payloads))
    keys = [(r[0], r[1]) for r in once]
    assert len(keys) == len(set(keys))


def test_payload_documents_round_trip(spark, small_dir, tmp_path):
    loaded = loads.history_bars(tables.quote_payloads(spark, small_dir))
    path = str(tmp_path / "docs")
    write_payload_documents(payload_documents(loaded), path)
    docs = read_payload_documents(spark, path)
    assert docs.count() == loaded.select("symbol").distinct().count()
    json.loads(docs.first().document)
    as_payloads = docs.select(
        F.monotonically_increasing_id().alias("fetch_id"), F.col("symbol").alias("requested_symbol"),
        F.col("document").alias("body"),
    )
    back = payload_bars(parse_payloads(as_payloads)).drop("fetch_id")
    assert rows_of(back) == rows_of(loaded)


def test_backfill_batched_equals_day_by_day_and_resumes(spark, small_dir, tmp_path):
    bars = tables.bar_store(spark, small_dir)
    payloads = tables.quote_payloads(spark, small_dir)
    results = []
    for label, size in (("all", None), ("daily", 1)):
        store = str(tmp_path / label / "store")
        overwrite_store(bars, store)
        work = tmp_path / label
        out = loads.backfill(payloads, store, str(work / "q"), str(work / "w1"), str(work / "progress"), size)
        results.append(rows_of(out))
        again = loads.backfill(payloads, store, str(work / "q"), str(work / "w2"), str(work / "progress"), size)
        assert again.count() == 0
    assert results[0] == results[1]


def test_landing_import_twice_appends_nothing(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    overwrite_store(tables.bar_store(spark, small_dir), store)
    lines = tables.landing_files(spark, small_dir)
    first = loads.landing_import(lines, store, str(tmp_path / "q"), str(tmp_path / "w1"))
    assert first.count() > 0
    assert loads.landing_import(lines, store, str(tmp_path / "q"), str(tmp_path / "w2")).count() == 0


def test_compaction_is_idempotent(spark, odd_dir, tmp_path):
    bars = tables.bar_store(spark, odd_dir)
    once = loads.compact_store(bars, str(tmp_path / "s1"), str(tmp_path / "q1"))
    twice = loads.compact_store(once, str(tmp_path / "s2"), str(tmp_path / "q2"))
    assert rows_of(once) == rows_of(twice)
    quarantined = spark.read.parquet(str(tmp_path / "q1")).select(*KEY_COLUMNS).distinct()
    kept = once.select(*KEY_COLUMNS)
    assert kept.count() == kept.distinct().count()
    assert kept.count() + quarantined.count() == bars.select(*KEY_COLUMNS).distinct().count()


def test_refresh_publishes_same_rows_twice(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    overwrite_store(tables.bar_store(spark, small_dir), store)
    payloads = tables.quote_payloads(spark, small_dir)
    lists = tables.watchlists(spark, small_dir)
    target = f"file://{tmp_path}/published"
    one = sorted(map(tuple, refresh_and_publish(payloads, lists, store, target, str(tmp_path / "w1")).collect()))
    two = sorted(map(tuple, refresh_and_publish(payloads, lists, store, target, str(tmp_path / "w2")).collect()))
    assert one == two
    assert one == sorted(map(tuple, profit_loss_report(read_store(spark, store), lists).collect()))


def test_parquet_store_round_trip(spark, odd_bars, tmp_path):
    path = str(tmp_path / "pq")
    overwrite_store(odd_bars, path, fmt="parquet")
    back = read_store(spark, path, fmt="parquet")
    assert rows_of(back) == rows_of(odd_bars)
    plan = back.where("volume > 1").select("symbol", "volume")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(volume), GreaterThan(volume,1)]" in plan


def test_backfill_resumes_from_first_unfinished_day(spark, small_dir, tmp_path):
    bars = tables.bar_store(spark, small_dir)
    payloads = tables.quote_payloads(spark, small_dir)
    days = sorted(r[0] for r in payloads.select("run_date").distinct().collect())
    cut = days[len(days) // 2]
    whole_store = str(tmp_path / "whole")
    overwrite_store(bars, whole_store)
    whole = rows_of(loads.backfill(payloads, whole_store, str(tmp_path / "q0"), str(tmp_path / "w0"),
                                   str(tmp_path / "p0")))
    store = str(tmp_path / "store")
    overwrite_store(bars, store)
    progress = str(tmp_path / "progress")
    # A replay stopped after the first half of the days, then started again on all of them.
    first = loads.backfill(payloads.where(F.col("run_date") < cut), store, str(tmp_path / "q"),
                           str(tmp_path / "w1"), progress, 1)
    rest = loads.backfill(payloads, store, str(tmp_path / "q"), str(tmp_path / "w2"), progress, 1)
    done = {r[0] for r in spark.read.parquet(progress).collect()}
    assert done == set(days)
    assert rows_of(first.unionByName(rest)) == whole


def test_rerun_does_not_repeat_quarantine(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    overwrite_store(tables.bar_store(spark, small_dir), store)
    payloads = tables.quote_payloads(spark, small_dir)
    lines = tables.landing_files(spark, small_dir)
    q, lq = str(tmp_path / "q"), str(tmp_path / "lq")
    for i in range(2):
        loads.full_history_load(payloads, store, q, str(tmp_path / f"f{i}"))
        loads.landing_import(lines, store, lq, str(tmp_path / f"l{i}"))
    from ohlcflow.sources.landing import landing_rejects, parse_landing_lines
    from ohlcflow.sources.payloads import payload_rejects

    assert spark.read.parquet(q).count() == payload_rejects(parse_payloads(payloads)).count()
    assert spark.read.parquet(lq).count() == landing_rejects(parse_landing_lines(lines)).count()


def test_file_manifest_counts_every_stored_row(spark, odd_dir, tmp_path):
    bars = tables.bar_store(spark, odd_dir)
    path = str(tmp_path / "store")
    overwrite_store(bars, path)
    got = {r.symbol: r.row_count for r in file_manifest(spark, path).collect()}
    want = {r.symbol: r["count"] for r in bars.groupBy("symbol").count().collect()}
    assert got == want


def test_backfill_writes_a_day_of_many_symbols_in_several_tasks(spark, tmp_path):
    # Invented responses with one bar each.
    day, store = date(2024, 1, 2), str(tmp_path / "store")
    overwrite_store(spark.createDataFrame([("S0", date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1)], BAR_SCHEMA), store)
    bar = '{"1. open": 1, "2. high": 1, "3. low": 1, "4. close": 1, "5. volume": 1}'
    body = '{"Meta Data": {"2. Symbol": "S%d"}, "Time Series (Daily)": {"2024-01-02": ' + bar + "}}"
    payloads = spark.createDataFrame([(i, day, None, f"S{i}", body % i) for i in range(40)],
                                     "fetch_id long, run_date date, fetched_at timestamp, requested_symbol string, body string")
    added = loads.backfill(payloads, store, str(tmp_path / "q"), str(tmp_path / "w"), str(tmp_path / "p"))
    assert added.count() == 40 and read_store(spark, store).count() == 41
    assert len({file.name.split("-")[1] for file in (tmp_path / "store").glob("symbol=*/part-*")}) > 2


def test_backfill_saves_a_day_of_new_bars_in_one_file(spark, tmp_path):
    # Invented responses of three days; without merged partitions each of them could hold bars of each day.
    store = str(tmp_path / "store")
    overwrite_store(spark.createDataFrame([("S0", date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1)], BAR_SCHEMA), store)
    bar = '{"1. open": 1, "2. high": 1, "3. low": 1, "4. close": 1, "5. volume": 1}'
    body = '{"Meta Data": {"2. Symbol": "S%d"}, "Time Series (Daily)": {"2024-01-0%d": ' + bar + "}}"
    payloads = spark.createDataFrame([(10 * i + d, date(2024, 1, d), None, f"S{i}", body % (i, d)) for i in range(20) for d in (2, 3, 4)],
                                     "fetch_id long, run_date date, fetched_at timestamp, requested_symbol string, body string")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        added = loads.backfill(payloads, store, str(tmp_path / "q"), str(tmp_path / "w"), str(tmp_path / "p"))
    assert added.count() == 60
    assert len(list((tmp_path / "w" / "appended").glob("trade_date=*/part-*"))) == 3
