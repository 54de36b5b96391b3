"""Values that rounding, prefilters or the split of the data must not change."""

import math
from datetime import date, timedelta

from pyspark.sql import functions as F

from ohlcflow.functions.text import to_double, to_whole_number
from ohlcflow.operators.aggregations import correlation_matrix
from ohlcflow.operators.windows import moving_averages
from ohlcflow.plans.common import read_committed
from ohlcflow.sinks.store import overwrite_csv
from ohlcflow.sources.payloads import merge_json_lines, unwrap_payloads


def test_constant_series_have_no_correlation_however_split(spark):
    rows = [(f"S{s}", date(2024, 1, 1) + timedelta(d), float(d), d + 2.0, d / 3, 0.1 + s / 7, d * d) for s in range(400) for d in range(11)]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, close double, volume long")
    found = correlation_matrix(bars.repartition(5)).where("lower(x) = 'close' or lower(y) = 'close'")
    assert found.count() > 0 and found.where("corr is not null").count() == 0


def test_small_prices_and_fractions_keep_their_digits(spark):
    bars = spark.createDataFrame([("A", date(2024, 1, 1), 4e-11)], "symbol string, trade_date date, close double")
    assert abs(moving_averages(bars).first().MA_50 - 4e-11) < 1e-17
    texts = spark.createDataFrame([("5.0000000000000000001",), ("5.000",), ("4.1169394E7",)], "v string")
    assert [row[0] for row in texts.select(to_whole_number(F.col("v"))).collect()] == [None, 5, 41169394]


def test_averages_hold_closes_of_any_size(spark):
    closes = [1e21, 1e21, 1e-20, 3e-20, None, float("inf"), 2.0, 4.0, 6.0, float("-inf"), 1.0, float("nan"), 5.0, 7.0, 1e300]
    rows = [("A", date(2024, 1, 1) + timedelta(i), close) for i, close in enumerate(closes)]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, close double").repartition(3)
    found = moving_averages(bars, (1, 2, 3, 50)).orderBy("Date").collect()
    for n in (1, 2, 3, 50):
        for i, row in enumerate(found):
            held = [x for x in closes[max(0, i - n + 1): i + 1] if x is not None]
            wanted = sum(held) / len(held) if held else None
            got = row[f"MA_{n}"]
            assert got == wanted or math.isnan(got) and math.isnan(wanted) or math.isclose(got, wanted, rel_tol=1e-12)
    assert [r[0] for r in spark.createDataFrame([("1e999",), ("-1e999",), ("1e21",)], "v string").select(to_double(F.col("v"))).collect()] == [None, None, 1e21]


def test_json_lines_with_unusual_line_marks_and_junk(spark):
    # Invented bodies: marks that some patterns take for line ends, and junk after a stray bracket.
    rows = [(1, '{"a": "x\u0085y"}\n{"b": "x y"}'), (2, '{"a": 1}] junk')]
    bodies = spark.createDataFrame(rows, "fetch_id long, body string")
    assert sorted(row.key for row in merge_json_lines(bodies).collect()) == ["a", "b"]
    assert unwrap_payloads(bodies.where("fetch_id = 2")).first().body is None


def test_flat_csv_keeps_outer_spaces(spark, tmp_path):
    overwrite_csv(spark.createDataFrame([(" AB ", 1)], "symbol string, n int"), str(tmp_path / "flat"))
    assert spark.read.csv(str(tmp_path / "flat"), header=True).first().symbol == " AB "


def test_a_log_without_its_marker_counts_as_unwritten(spark, tmp_path):
    path = str(tmp_path / "log")
    assert read_committed(spark, path) is None
    spark.range(3).write.parquet(path)
    assert read_committed(spark, path).count() == 3
    (tmp_path / "log" / "_SUCCESS").unlink()
    assert read_committed(spark, path) is None
    (tmp_path / "only" / "_temporary").mkdir(parents=True)
    assert read_committed(spark, str(tmp_path / "only")) is None
