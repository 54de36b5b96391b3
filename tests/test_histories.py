"""Crossings, refetch plans and consolidated histories against plain Python, on made-up bars."""

import datetime as dt
from collections import defaultdict

import duckdb

from ohlcflow.plans import histories
from ohlcflow.plans.analytics import MOVING_AVERAGES_SQL
from ohlcflow.schema import BAR_SCHEMA, LANDING_LINE_SCHEMA, PAYLOAD_SCHEMA
from ohlcflow.sources.store import read_store


def test_crossings_follow_the_averages(spark, mid_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW bar_store AS SELECT * FROM '{mid_dir}/bar_store.parquet'")
    series = defaultdict(dict)
    for symbol, day, _, short, long in con.execute(MOVING_AVERAGES_SQL).fetchall():
        series[symbol][day] = (short, long)
    want = set()
    for symbol, days in series.items():
        side = None
        for day in sorted(days)[199:]:
            short, long = days[day]
            if short is None or long is None or abs(short - long) <= 1e-9 * long:
                continue
            now = "up" if short > long else "down"
            if side and now != side:
                want.add((symbol, day, now))
            side = now
    got = histories.run_moving_average_crossings(spark, mid_dir).collect()
    assert len(got) == len(want) > 0 and {tuple(r)[:3] for r in got} == want


def test_refetch_plan_matches_listed_gaps(spark, mid_dir):
    con = duckdb.connect()
    for t in ("bar_store", "tickers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{mid_dir}/{t}.parquet'")
    recent = {r[0] for r in con.execute("SELECT DISTINCT trade_date FROM bar_store ORDER BY 1 DESC LIMIT 100").fetchall()}
    want = {r + ("compact" if r[2] in recent else "full",) for r in con.execute(histories.MISSING_DAYS_SQL).fetchall()}
    got = histories.run_gap_refetch_plan(spark, mid_dir).collect()
    assert len(got) == len(want) > 0 and {tuple(r)[:5] for r in got} == want
    assert all(r.url.endswith(f"&outputsize={r.output_size}") for r in got)


def test_history_takes_the_first_source_that_settles(spark, tmp_path):
    d = [dt.date(2024, 1, i) for i in range(1, 6)]
    bars = spark.createDataFrame([
        ("A", d[0], 1.0, 1.0, 1.0, 1.0, 1), ("A", d[0], 1.0, 1.0, 1.0, 1.0, 1),  # agree
        ("A", d[1], 1.0, 1.0, 1.0, 1.0, 1), ("A", d[1], 2.0, 1.0, 1.0, 1.0, 1),  # differ
        ("A", d[2], None, 1.0, 1.0, 1.0, 1), ("A", d[3], None, 1.0, 1.0, 1.0, 1),
    ], BAR_SCHEMA)
    lines = spark.createDataFrame([
        ("landing/flat/x.csv", i, f"A,{day},9,9,9,9,9") for i, day in enumerate((d[0], d[1], d[3]))
    ] + [("landing/flat/y.csv", i, f"A,{d[4]},{i},9,9,9,9") for i in range(2)], LANDING_LINE_SCHEMA)
    got = histories.consolidated_history(spark.createDataFrame([], PAYLOAD_SCHEMA), bars, lines, f"{tmp_path}/s",
                                         f"{tmp_path}/q", f"{tmp_path}/w")
    assert sorted((r.trade_date, r.open, r.source) for r in got.collect()) == [
        (d[0], 1.0, "store"), (d[1], 9.0, "landing"), (d[3], 9.0, "landing")]
    assert read_store(spark, f"{tmp_path}/s").count() == 3
    assert sorted(r.trade_date for r in spark.read.parquet(f"{tmp_path}/q").collect()) == [d[2], d[4]]


def sorts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Sort [")


def test_crossings_sort_each_task_once(spark):
    assert sorts(histories.average_crossings(spark.createDataFrame([], BAR_SCHEMA))) == 1
