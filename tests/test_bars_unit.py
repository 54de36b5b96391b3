"""Hand-computed results on eight invented bars.

They cover a flat zero-volume day, a missing day, a zero low, an ``&`` in a
symbol, an unlisted one-bar symbol and a volume beyond 32 bits.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ohlcflow.operators import aggregations as agg
from ohlcflow.operators import windows
from ohlcflow.operators.joins import align_pair, bars_of
from ohlcflow.operators.projections import (
    feature_vectors,
    filter_ranks,
    on_date,
    price_series,
    trend_series,
    with_daily_return,
    with_profit_loss,
    with_watchlist_rank,
)
from ohlcflow.operators.quality import ohlc_violations
from ohlcflow.operators.setops import union_bars
from ohlcflow.operators.watchlist import listed_ranks
from ohlcflow.operators.windows import moving_averages
from ohlcflow.plans.reports import profit_loss_report, volatility_report

BARS = [
    ("AAA.X", "2024-01-02", 10, 12, 8, 11, 100),
    ("AAA.X", "2024-01-03", 11, 15, 10, 14, 200),
    ("AAA.X", "2024-01-04", 14, 15, 12, 12, 300),
    ("AAA.X", "2024-01-05", 12, 12, 12, 12, 0),
    ("B&B.X", "2024-01-02", 20, 25, 20, 24, 300),
    ("B&B.X", "2024-01-03", 24, 24, 16, 18, 400),
    ("B&B.X", "2024-01-05", 18, 22, 0, 22, 600),
    ("ZZZ.X", "2024-01-05", 5, 6, 4, 5, 3000000000),
]


@pytest.fixture(scope="module")
def bars(spark):
    df = spark.createDataFrame(BARS, "symbol STRING, d STRING, o INT, h INT, l INT, c INT, v BIGINT")
    return df.select(
        "symbol", F.col("d").cast("date").alias("trade_date"),
        *[F.col(a).cast("double").alias(b) for a, b in zip("ohlc", ["open", "high", "low", "close"])],
        F.col("v").alias("volume"),
    )


@pytest.fixture(scope="module")
def watchlists(spark):
    return spark.createDataFrame(
        [(7, 1, "AAA.X"), (7, 2, "B&B.X"), (9, 1, "ZZZ.X")],
        "watchlist_id BIGINT, rank INT, symbol STRING",
    )


def by_symbol(rows, col):
    out = {}
    for r in sorted(rows, key=lambda r: (r["symbol"], r["trade_date"])):
        out.setdefault(r["symbol"], []).append(r[col])
    return out


def test_profit_loss_and_range(bars):
    rows = with_daily_return(with_profit_loss(bars)).collect()
    assert by_symbol(rows, "PL") == {"AAA.X": [1, 3, -2, 0], "B&B.X": [4, -6, 4], "ZZZ.X": [0]}
    assert by_symbol(rows, "daily_return") == {"AAA.X": [50, 50, 25, 0], "B&B.X": [25, 50, None], "ZZZ.X": [50]}


def test_rank_and_filter(bars, watchlists):
    ranks = listed_ranks(watchlists.where("watchlist_id = 7"))
    rows = with_watchlist_rank(bars, ranks).collect()
    assert {r.symbol: r["rank"] for r in rows} == {"AAA.X": 1, "B&B.X": 2, "ZZZ.X": None}
    assert filter_ranks(with_watchlist_rank(bars, ranks), [2]).count() == 3


def test_moving_average_two_days(bars):
    rows = moving_averages(bars, (2,)).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.Symbol, r.Date)):
        got.setdefault(r.Symbol, []).append(r.MA_2)
    assert got == {"AAA.X": [11, 12.5, 13, 12], "B&B.X": [24, 21, 20], "ZZZ.X": [5]}


def test_volatility_per_symbol(bars):
    got = {r.symbol: r.volatility for r in agg.volatility(bars).collect()}
    assert got["AAA.X"] == pytest.approx(23.935678, abs=1e-6)
    assert got["B&B.X"] == pytest.approx(17.677670, abs=1e-6)
    assert got["ZZZ.X"] is None


def test_volume_trend(bars):
    got = {r.Date.isoformat(): r.AverageVolume for r in agg.volume_trend(bars).collect()}
    assert got == {"2024-01-02": 200, "2024-01-03": 300, "2024-01-04": 300, "2024-01-05": 1000000200}


def test_report_cut_splits_a_tie(bars, watchlists):
    rows = profit_loss_report(bars, watchlists, 4).collect()
    assert [(r.Symbol, r.Date.isoformat()) for r in rows] == [
        ("AAA.X", "2024-01-05"), ("B&B.X", "2024-01-05"), ("AAA.X", "2024-01-04"), ("AAA.X", "2024-01-03")
    ]
    assert [r["rank"] for r in rows] == [1, 2, 1, 1]


def test_pairs(bars):
    a = bars.where("symbol = 'AAA.X'")
    b = bars.where("symbol = 'B&B.X'")
    assert align_pair(a, b).count() == 3
    corr = {(r.x, r.y): r.corr for r in agg.cross_correlation(align_pair(a, b)).collect()}
    assert corr[("Close", "Close")] == pytest.approx(-1.0)
    assert len(corr) == 25


def test_correlation_matrix_laws(bars, spark):
    rows = agg.correlation_matrix(bars).collect()
    cells = {(r.symbol, r.x, r.y): r.corr for r in rows}
    for (s, x, y), v in cells.items():
        assert v == cells[(s, y, x)]
        if v is not None:
            assert -1 <= v <= 1
        if x == y:
            assert v in (1.0, None)
    assert cells[("ZZZ.X", "Open", "Close")] is None


def test_shapes(bars):
    assert price_series(bars).count() == 4 * len(BARS)
    feats = {(r.Symbol, r.Date.isoformat()): r.features for r in feature_vectors(bars).collect()}
    assert feats[("ZZZ.X", "2024-01-05")] == [5.0, 6.0, 4.0, 5.0, 3000000000.0]
    series = {r.Symbol: r for r in trend_series(bars).collect()}
    assert series["AAA.X"].n_points == 4
    assert [p.Date for p in series["AAA.X"].points] == sorted(p.Date for p in series["AAA.X"].points)
    assert on_date(bars, "2024-01-05").count() == 3
    assert union_bars(bars, bars).count() == 2 * len(BARS)
    assert bars_of(bars, bars.where("symbol = 'ZZZ.X'").select("symbol")).count() == 1


def test_rules(bars):
    rules = {(r.symbol, r.trade_date.isoformat(), r.rule) for r in ohlc_violations(bars).collect()}
    assert rules == {("B&B.X", "2024-01-05", "nonpositive_low")}


def test_volatility_report_takes_newest(bars):
    rows = volatility_report(bars, 2).collect()
    assert sorted((r.Symbol, r.Date) for r in rows) == [
        ("AAA.X", dt.date(2024, 1, 4)), ("AAA.X", dt.date(2024, 1, 5)),
        ("B&B.X", dt.date(2024, 1, 3)), ("B&B.X", dt.date(2024, 1, 5)), ("ZZZ.X", dt.date(2024, 1, 5)),
    ]


def test_cross_correlation_without_shared_days(bars):
    a = bars.where("symbol = 'AAA.X'")
    z = bars.where("symbol = 'NONE'")
    cells = agg.cross_correlation(align_pair(a, z)).collect()
    assert len(cells) == 25 and all(c.corr is None for c in cells)
    same = agg.cross_correlation(align_pair(a, a)).collect()
    assert {(c.x, c.y): c.corr for c in same}[("Close", "Close")] == 1.0


def test_more_bars_get_more_tasks_for_moving_averages(spark, monkeypatch):
    monkeypatch.setattr(windows, "BARS_PER_TASK", 10)
    days = spark.range(400).selectExpr("concat('S', id % 40) symbol", "date_add(date'2024-01-01', int(id / 40)) trade_date", "double(id) close")
    averages = moving_averages(days, (2,))
    assert averages.rdd.getNumPartitions() == 40
    assert averages.where("Symbol = 'S3' and Date = date'2024-01-02'").first().MA_2 == 23.0


def test_moving_averages_sort_once_besides_the_join(bars):
    plan = moving_averages(bars, (50, 200))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") - 2 * plan.count("SortMergeJoin") == 1
