"""Aggregations over bars: volume trends, volatility, quantiles, correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ohlcflow.functions.prices import intraday_range
from ohlcflow.functions.stats import pearson
from ohlcflow.functions.text import strip_space

# Bar columns in correlation output, spelled as reports show them.
CORRELATION_COLUMNS = ("Open", "High", "Low", "Close", "Volume")


def volume_trend(bars: DataFrame) -> DataFrame:
    """Mean traded volume per trading day over all given bars: ``(Date, AverageVolume)``.

    NULL volumes are skipped, zeros count, repeated bars count each time.
    """
    return bars.groupBy(F.col("trade_date").alias("Date")).agg(
        F.avg("volume").alias("AverageVolume")
    )


def volatility(bars: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Sample standard deviation of the intraday range, not annualised.

    ``(<by>, volatility, n_values)``; NULL with fewer than two values.
    """
    dr = intraday_range(F.col("high"), F.col("low"))
    return bars.groupBy(*by).agg(
        F.stddev_samp(dr).alias("volatility"), F.count(dr).alias("n_values")
    )


def range_quantiles(bars: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                    names: Sequence[str] = ("p50", "p90", "p99"), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each symbol's intraday range in percent.

    Uses Spark's mergeable quantile summaries, whose rank error is at most
    ``n / accuracy``: with the default accuracy every returned value has a
    rank within 0.01% of the requested one. ``n_values`` is exact.
    """
    dr = intraday_range(F.col("high"), F.col("low"))
    q = F.percentile_approx(dr, list(quantiles), accuracy)
    out = bars.groupBy(F.col("symbol").alias("Symbol")).agg(
        F.count(dr).alias("n_values"), q.alias("_q")
    )
    return out.select("Symbol", "n_values", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def sector_volume_trend(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Mean volume per sector and trading day, with how many symbols traded.

    Sectors are compared trimmed and in lower case; a missing sector is
    ``unknown``; bars of symbols not in ``tickers`` drop. Volumes are first
    summed per symbol and day, so the shuffle carries one row per symbol-day.
    """
    sectors = tickers.select(
        "symbol",
        F.coalesce(F.lower(strip_space(F.col("sector"))), F.lit("unknown")).alias("sector"),
    )
    per_symbol = (
        bars.join(sectors, "symbol")
        .groupBy("sector", "trade_date", "symbol")
        .agg(F.sum(F.col("volume").cast("decimal(38,0)")).alias("v"), F.count("volume").alias("n"))
    )
    return per_symbol.groupBy("sector", F.col("trade_date").alias("Date")).agg(
        F.try_divide(F.sum("v").cast("double"), F.sum("n").cast("double")).alias("AverageVolume"),
        F.count("*").alias("symbols"),
    )


def pairwise_pearson(df: DataFrame, by: Sequence[str], cells: Sequence[tuple[str, Column, str, Column]]) -> DataFrame:
    """Pearson correlation of many column pairs per group: ``(<by>, x, y, corr)``.

    One aggregation keeps the moments of all pairs together, so each row is
    read once and the shuffle carries one row per group and task. Values count
    where both sides are present; NULL when fewer than two such rows or when a
    side is constant (see :func:`ohlcflow.functions.stats.pearson`).
    """
    found = df.groupBy(*by).agg(*[pearson(cx, cy).alias(f"r{i}") for i, (_, cx, _, cy) in enumerate(cells)])
    return found.select(
        *by,
        F.inline(F.array(*[
            F.struct(F.lit(nx).alias("x"), F.lit(ny).alias("y"), F.col(f"r{i}").alias("corr"))
            for i, (nx, _, ny, _) in enumerate(cells)
        ])),
    )


def correlation_matrix(bars: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS,
                       by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Pearson correlation matrix of each group's columns as long rows ``(<by>, x, y, corr)``.

    Each unordered pair is computed once and mirrored, so the matrix is
    exactly symmetric; the diagonal is 1 or NULL.
    """
    half = [(x, F.col(x), y, F.col(y)) for i, x in enumerate(columns) for y in columns[i:]]
    cell = F.struct("x", "y", "corr")
    mirrored = F.struct(F.col("y").alias("x"), F.col("x").alias("y"), "corr")
    return pairwise_pearson(bars, by, half).select(*by, F.inline(F.array_distinct(F.array(cell, mirrored))))


def cross_correlation(pairs: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ``a_<x>`` against every ``b_<y>`` over aligned pairs.

    ``pairs`` comes from :func:`ohlcflow.operators.joins.align_pair`; output is
    ``(x, y, corr)``, all 25 cells even when undefined.
    """
    cells = [(x, F.col(f"a_{x.lower()}"), y, F.col(f"b_{y.lower()}")) for x in columns for y in columns]
    # One all-NULL row joins the pairs so every cell exists even without
    # shared days; NULLs add nothing to the covariances.
    null_row = pairs.sparkSession.range(1).select(*[F.lit(None).cast(t).alias(n) for n, t in pairs.dtypes])
    return pairwise_pearson(pairs.unionByName(null_row), [], cells)


def daily_closes(bars: DataFrame) -> DataFrame:
    """A symbol's close per day, the mean of its non-NULL stored closes that day."""
    return (
        bars.groupBy("symbol", "trade_date")
        .agg(F.avg("close").alias("close"))
        .where(F.col("close").isNotNull())
    )


def watchlist_pair_correlation(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """For every list, the correlation of daily closes of each pair of its stored symbols.

    ``(watchlist_id, symbol_a, symbol_b, corr, n_days)`` with ``symbol_a`` before
    ``symbol_b`` by code point. Each distinct symbol pair is correlated once,
    however many lists share it, and the per-pair result is joined back to the lists.
    """
    # One aggregation of the bars per symbol-day serves both which symbols are
    # stored and their daily closes (the plan reuses its shuffle).
    listed = bars.join(watchlists.select("symbol").distinct(), "symbol", "left_semi")
    per_day = listed.groupBy("symbol", "trade_date").agg(F.avg("close").alias("close"))
    stored = per_day.select("symbol").distinct()
    entries = watchlists.select("watchlist_id", "symbol").distinct().join(stored, "symbol", "left_semi")
    a = entries.select("watchlist_id", F.col("symbol").alias("symbol_a"))
    b = entries.select("watchlist_id", F.col("symbol").alias("symbol_b"))
    list_pairs = a.join(b, "watchlist_id").where(F.col("symbol_a") < F.col("symbol_b"))
    pairs = list_pairs.select("symbol_a", "symbol_b").distinct()
    closes = per_day.where(F.col("close").isNotNull())
    ca = closes.select(F.col("symbol").alias("symbol_a"), "trade_date", F.col("close").alias("close_a"))
    cb = closes.select(F.col("symbol").alias("symbol_b"), "trade_date", F.col("close").alias("close_b"))
    aligned = pairs.join(ca, "symbol_a").join(cb, ["symbol_b", "trade_date"])
    stats = aligned.groupBy("symbol_a", "symbol_b").agg(
        pearson(F.col("close_a"), F.col("close_b")).alias("corr"),
        F.count("*").alias("n_days"),
    )
    return list_pairs.join(stats, ["symbol_a", "symbol_b"], "left").select(
        "watchlist_id", "symbol_a", "symbol_b", "corr",
        F.coalesce(F.col("n_days"), F.lit(0)).cast("long").alias("n_days"),
    )
