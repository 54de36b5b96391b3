"""Randomised bars checked against plain-Python computations, and plan independence."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ohlcflow.operators import aggregations as agg
from ohlcflow.operators.quality import history_summary, trading_gaps
from ohlcflow.operators.windows import moving_averages
from ohlcflow.schema import BAR_SCHEMA


def random_bars(seed, symbols=4, days=60):
    """Made-up bars with gaps, repeated days, NULL closes and a flat symbol."""
    rng = random.Random(seed)
    start = dt.date(2024, 1, 1)
    rows = []
    for s in range(symbols):
        sym = f"S{s}.X" if s else "FLAT.X"
        for d in range(days):
            if rng.random() < 0.2:
                continue
            day = start + dt.timedelta(days=d)
            for _ in range(1 + (rng.random() < 0.15)):
                close = None if rng.random() < 0.05 else (5.0 if s == 0 else round(rng.uniform(1, 100), 4))
                o = round(rng.uniform(1, 100), 2)
                rows.append((sym, day, o, o + 1, max(o - 1, 0.5), close, rng.randint(0, 10**6)))
    return rows


@pytest.fixture(scope="module", params=[1, 2, 3])
def sample(request, spark):
    rows = random_bars(request.param)
    return rows, spark.createDataFrame(rows, BAR_SCHEMA)


def python_moving_average(rows, n):
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r[0], {}).setdefault(r[1], []).append(r[5])
    out = {}
    for sym, days in by_symbol.items():
        order = sorted(days)
        for i, day in enumerate(order):
            values = [v for d in order[max(0, i - n + 1): i + 1] for v in days[d] if v is not None]
            out[(sym, day)] = sum(values) / len(values) if values else None
    return out


def test_moving_average_matches_python(sample):
    rows, df = sample
    want = python_moving_average(rows, 5)
    got = moving_averages(df, (5,)).collect()
    assert len(got) == len(rows)
    for r in got:
        w = want[(r.Symbol, r.Date)]
        assert (r.MA_5 is None and w is None) or math.isclose(r.MA_5, w, rel_tol=1e-12)


def test_correlation_matches_numpy(sample):
    rows, df = sample
    cells = {(r.symbol, r.x, r.y): r.corr for r in agg.correlation_matrix(df).collect()}
    names = ["Open", "High", "Low", "Close", "Volume"]
    for sym in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == sym]
        for i, x in enumerate(names):
            for j, y in enumerate(names):
                pairs = [(r[2 + i], r[2 + j]) for r in mine if r[2 + i] is not None and r[2 + j] is not None]
                got = cells[(sym, x, y)]
                xs = np.array([p[0] for p in pairs], dtype=float)
                ys = np.array([p[1] for p in pairs], dtype=float)
                if len(pairs) < 2 or xs.std() == 0 or ys.std() == 0:
                    assert got is None
                else:
                    assert got == pytest.approx(float(np.corrcoef(xs, ys)[0, 1]), abs=1e-9)


def test_gaps_match_python(sample):
    rows, df = sample
    calendar = sorted({r[1] for r in rows})
    want = set()
    for sym in {r[0] for r in rows}:
        days = {r[1] for r in rows if r[0] == sym}
        want |= {(sym, d) for d in calendar if min(days) < d < max(days) and d not in days}
    got = {(r.symbol, r.missing_date) for r in trading_gaps(df).collect()}
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, sample):
    rows, df = sample
    base = sorted(map(tuple, moving_averages(df, (3, 7)).collect()), key=repr)
    summary = sorted(map(tuple, history_summary(df).collect()), key=repr)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = df.repartition(5, F.rand(7))
        assert sorted(map(tuple, moving_averages(shuffled, (3, 7)).collect()), key=repr) == base
        assert sorted(map(tuple, history_summary(shuffled).collect()), key=repr) == summary
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_correlation_agrees_with_ml_correlation(spark, small_dir):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    from ohlcflow.sources import tables

    bars = tables.bar_store(spark, small_dir).where("symbol = 'MKT100.IDX'").dropna()
    cols = ["open", "high", "low", "close", "volume"]
    vec = VectorAssembler(inputCols=cols, outputCol="v").transform(bars.select(*[F.col(c).cast("double") for c in cols]))
    matrix = Correlation.corr(vec, "v", "pearson").first()[0].toArray()
    cells = {(r.x, r.y): r.corr for r in agg.correlation_matrix(bars).collect()}
    names = ["Open", "High", "Low", "Close", "Volume"]
    for i, x in enumerate(names):
        for j, y in enumerate(names):
            assert cells[(x, y)] == pytest.approx(matrix[i, j], abs=1e-9)
