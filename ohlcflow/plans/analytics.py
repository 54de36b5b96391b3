"""Analytics over the bar store: series, volume, volatility, averages, correlations.

Each ``run_*`` function reads the tables of a data folder and returns the
result frame; the operators it composes live in :mod:`ohlcflow.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcflow.functions.prices import intraday_range
from ohlcflow.functions.stats import pearson
from ohlcflow.functions.text import strip_space
from ohlcflow.operators import aggregations as agg
from ohlcflow.operators.joins import align_latest, align_pair, bars_of
from ohlcflow.operators.projections import feature_vectors, price_series, trend_series
from ohlcflow.operators.topk import first_per_group
from ohlcflow.operators.watchlist import default_watchlist, symbol_at_rank
from ohlcflow.operators.windows import moving_averages
from ohlcflow.sources import tables

VOLUME_TREND_SQL = """
SELECT trade_date AS Date, avg(volume) AS AverageVolume FROM bar_store GROUP BY trade_date
"""

SYMBOL_VOLATILITY_SQL = """
SELECT symbol AS Symbol,
       stddev_samp(CASE WHEN low <> 0 THEN (high - low) / low * 100 END) AS volatility,
       count(CASE WHEN low <> 0 THEN (high - low) / low * 100 END) AS n_values
FROM bar_store GROUP BY symbol
"""

PRICE_SERIES_LONG_SQL = """
SELECT symbol AS Symbol, trade_date AS Date, metric, value FROM (
  SELECT symbol, trade_date, 'Open' AS metric, open AS value FROM bar_store
  UNION ALL SELECT symbol, trade_date, 'High', high FROM bar_store
  UNION ALL SELECT symbol, trade_date, 'Low', low FROM bar_store
  UNION ALL SELECT symbol, trade_date, 'Close', close FROM bar_store)
"""

FEATURE_VECTORS_SQL = """
SELECT symbol AS Symbol, trade_date AS Date,
       [open, high, low, close, CAST(volume AS DOUBLE)] AS features
FROM bar_store
"""

# Window sums run in exact decimal arithmetic so the result does not depend on
# summation order; the mean is then taken in double precision.
MOVING_AVERAGES_SQL = """
WITH daily AS (
  SELECT symbol, trade_date, sum(CAST(close AS DECIMAL(38,10))) AS s, count(close) AS c
  FROM bar_store GROUP BY 1, 2
), framed AS (
  SELECT symbol, trade_date,
    sum(s) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50,
    sum(c) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS c50,
    sum(s) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS s200,
    sum(c) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS c200
  FROM daily
)
SELECT b.symbol AS Symbol, b.trade_date AS Date, b.close AS Close,
       CASE WHEN c50 > 0 THEN CAST(s50 AS DOUBLE) / c50 END AS MA_50,
       CASE WHEN c200 > 0 THEN CAST(s200 AS DOUBLE) / c200 END AS MA_200
FROM bar_store b JOIN framed f USING (symbol, trade_date)
"""

MOVING_AVERAGE_50_SQL = f"SELECT Symbol, Date, Close, MA_50 FROM ({MOVING_AVERAGES_SQL})"

SECTOR_VOLUME_TREND_SQL = """
SELECT coalesce(lower(trim(t.sector, ' \t\n\r')), 'unknown') AS sector, b.trade_date AS Date,
       avg(b.volume) AS AverageVolume, count(DISTINCT b.symbol) AS symbols
FROM bar_store b JOIN tickers t ON b.symbol = t.symbol
GROUP BY 1, 2
"""

WIDEST_RANGE_PER_DAY_SQL = """
WITH per_symbol AS (
  SELECT trade_date, symbol, max(CASE WHEN low <> 0 THEN (high - low) / low * 100 END) AS r
  FROM bar_store GROUP BY 1, 2
), ranked AS (
  SELECT trade_date, symbol, r,
         row_number() OVER (PARTITION BY trade_date ORDER BY r DESC, symbol ASC) AS position
  FROM per_symbol WHERE r IS NOT NULL
)
SELECT trade_date AS Date, position::INTEGER AS position, symbol AS Symbol, r AS daily_return
FROM ranked WHERE position <= 10
"""

TREND_SERIES_COUNTS_SQL = """
SELECT symbol AS Symbol, count(*) AS n_points FROM bar_store GROUP BY symbol
"""


def _default_pair(bars: DataFrame, watchlists: DataFrame) -> tuple[DataFrame, DataFrame]:
    listed = default_watchlist(watchlists)
    return bars_of(bars, symbol_at_rank(listed, 1)), bars_of(bars, symbol_at_rank(listed, 2))


def run_price_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars as (Symbol, Date, metric, value) for the four prices."""
    return price_series(tables.bar_store(spark, data_dir))


def run_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One date-ordered (Date, Open, Close) series per symbol."""
    return trend_series(tables.bar_store(spark, data_dir))


def run_align_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of the default list's ranks 1 and 2 matched by trading day."""
    a, b = _default_pair(tables.bar_store(spark, data_dir), tables.watchlists(spark, data_dir))
    return align_pair(a, b)


def run_align_pair_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest bars of the default list's ranks 1 and 2 on every day on which either traded."""
    a, b = _default_pair(tables.bar_store(spark, data_dir), tables.watchlists(spark, data_dir))
    return align_latest(a, b)


def run_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average traded volume per trading day."""
    return agg.volume_trend(tables.bar_store(spark, data_dir))


def run_symbol_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the sample deviation of the intraday range over its whole history."""
    out = agg.volatility(tables.bar_store(spark, data_dir))
    return out.select(F.col("symbol").alias("Symbol"), "volatility", "n_values")


def run_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the 5x5 Pearson matrix of open, high, low, close and volume."""
    out = agg.correlation_matrix(tables.bar_store(spark, data_dir))
    return out.select(F.col("symbol").alias("Symbol"), "x", "y", "corr")


def run_cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations of the default list's rank-1 symbol against its rank-2 symbol on shared days."""
    a, b = _default_pair(tables.bar_store(spark, data_dir), tables.watchlists(spark, data_dir))
    return agg.cross_correlation(align_pair(a, b))


def run_moving_average_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 50-day average close on every stored bar."""
    return moving_averages(tables.bar_store(spark, data_dir), (50,))


def run_moving_averages_50_200(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 50- and 200-day average close side by side."""
    return moving_averages(tables.bar_store(spark, data_dir), (50, 200))


def run_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's open, high, low, close and volume as one numeric array."""
    return feature_vectors(tables.bar_store(spark, data_dir))


def run_sector_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average volume per sector and day with the number of symbols traded."""
    return agg.sector_volume_trend(tables.bar_store(spark, data_dir), tables.tickers(spark, data_dir))


def run_watchlist_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close correlation of each pair of symbols in every watchlist."""
    return agg.watchlist_pair_correlation(tables.bar_store(spark, data_dir), tables.watchlists(spark, data_dir))


def widest_range_per_day(bars: DataFrame, n: int = 10) -> DataFrame:
    """Per trading day, the ``n`` symbols with the widest intraday range.

    A symbol's value on a day is its largest range that day; ties go to the
    smaller symbol. The per-day cut runs before the shuffle.
    """
    per_symbol = bars.groupBy("trade_date", "symbol").agg(
        F.max(intraday_range(F.col("high"), F.col("low"))).alias("daily_return")
    ).where(F.col("daily_return").isNotNull())
    top = first_per_group(
        per_symbol, ["trade_date"], [F.col("daily_return").desc(), F.col("symbol").asc()], n
    )
    return top.select(
        F.col("trade_date").alias("Date"), F.col("position").cast("int"),
        F.col("symbol").alias("Symbol"), "daily_return",
    )


def run_widest_range_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading day, the ten symbols with the widest intraday range."""
    return widest_range_per_day(tables.bar_store(spark, data_dir), 10)


def run_intraday_range_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each symbol's intraday range."""
    return agg.range_quantiles(tables.bar_store(spark, data_dir))


CLOSE_TO_CLOSE_RETURN_SQL = """
WITH daily AS (
  SELECT symbol, trade_date, avg(close) AS close FROM bar_store
  WHERE close IS NOT NULL GROUP BY symbol, trade_date
), paired AS (
  SELECT symbol, trade_date, close,
         lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close
  FROM daily
)
SELECT symbol AS Symbol, trade_date AS Date, close AS Close, prev_close AS PrevClose,
       CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close * 100 END AS ReturnPct
FROM paired
"""

ROLLING_VOLATILITY_20_SQL = f"""
SELECT Symbol, Date,
       stddev_samp(ReturnPct) OVER w AS volatility_20,
       count(ReturnPct) OVER w AS n_returns
FROM ({CLOSE_TO_CLOSE_RETURN_SQL})
WINDOW w AS (PARTITION BY Symbol ORDER BY Date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""


def close_to_close_returns(bars: DataFrame) -> DataFrame:
    """Each symbol's daily close against its previous stored day, in percent.

    ``(Symbol, Date, Close, PrevClose, ReturnPct)``: the day's close is the
    mean of its non-NULL stored closes; days without a close are left out;
    the first day and a zero previous close give NULL. This is the daily
    return proper, unlike the intraday range reported as ``daily_return``.
    Bars are reduced to one row per symbol-day before the window.
    """
    daily = agg.daily_closes(bars)
    prev = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    paired = daily.select("symbol", "trade_date", "close", prev.alias("prev_close"))
    return paired.select(
        F.col("symbol").alias("Symbol"), F.col("trade_date").alias("Date"),
        F.col("close").alias("Close"), F.col("prev_close").alias("PrevClose"),
        (F.try_divide(F.col("close") - F.col("prev_close"), F.col("prev_close")) * F.lit(100.0)).alias("ReturnPct"),
    )


def rolling_volatility(bars: DataFrame, n: int = 20) -> DataFrame:
    """Sample deviation of the close-to-close return over each symbol's last ``n`` trading days.

    ``(Symbol, Date, volatility_<n>, n_returns)``; NULL with fewer than two returns.
    """
    frame = Window.partitionBy("Symbol").orderBy("Date").rowsBetween(-(n - 1), 0)
    returns = close_to_close_returns(bars)
    return returns.select(
        "Symbol", "Date",
        F.stddev_samp("ReturnPct").over(frame).alias(f"volatility_{n}"),
        F.count("ReturnPct").over(frame).alias("n_returns"),
    )


def run_close_to_close_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily close-to-close return of every stored symbol."""
    return close_to_close_returns(tables.bar_store(spark, data_dir))


def run_rolling_volatility_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-day rolling deviation of close-to-close returns per symbol."""
    return rolling_volatility(tables.bar_store(spark, data_dir), 20)


CLOSE_DRAWDOWN_SQL = """
WITH daily AS (
  SELECT symbol, trade_date, avg(close) AS close FROM bar_store
  WHERE close IS NOT NULL GROUP BY symbol, trade_date
), highs AS (
  SELECT symbol, trade_date, close,
         max(close) OVER (PARTITION BY symbol ORDER BY trade_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_high
  FROM daily
)
SELECT symbol AS Symbol, trade_date AS Date, close AS Close, running_high AS RunningHigh,
       CASE WHEN running_high <> 0 THEN (close - running_high) / running_high * 100 END AS DrawdownPct
FROM highs
"""

SECTOR_PROFIT_LOSS_SQL = """
SELECT coalesce(lower(trim(t.sector, ' \t\n\r')), 'unknown') AS sector, b.trade_date AS Date,
       sum(b.close - b.open) AS total_PL, avg(b.close - b.open) AS mean_PL,
       count(b.close - b.open) AS bars
FROM bar_store b JOIN tickers t ON b.symbol = t.symbol
GROUP BY 1, 2
"""


def close_drawdown(bars: DataFrame) -> DataFrame:
    """Each symbol's daily close against its running high, as a percentage fall.

    ``(Symbol, Date, Close, RunningHigh, DrawdownPct)``; the day's close is the
    mean of its non-NULL stored closes. The running maximum is a single
    ordered pass over one row per symbol-day.
    """
    daily = agg.daily_closes(bars)
    upto = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    highs = daily.select("symbol", "trade_date", "close", F.max("close").over(upto).alias("running_high"))
    return highs.select(
        F.col("symbol").alias("Symbol"), F.col("trade_date").alias("Date"),
        F.col("close").alias("Close"), F.col("running_high").alias("RunningHigh"),
        (F.try_divide(F.col("close") - F.col("running_high"), F.col("running_high")) * F.lit(100.0)).alias("DrawdownPct"),
    )


def sector_profit_loss(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per sector and day, total and mean same-day profit or loss per share.

    ``(sector, Date, total_PL, mean_PL, bars)`` over bars whose PL is defined;
    sectors are compared trimmed and in lower case, a missing one is ``unknown``.
    """
    from ohlcflow.functions.prices import profit_loss

    sectors = tickers.select(
        "symbol", F.coalesce(F.lower(strip_space(F.col("sector"))), F.lit("unknown")).alias("sector")
    )
    pl = profit_loss(F.col("close"), F.col("open"))
    return bars.join(sectors, "symbol").groupBy("sector", F.col("trade_date").alias("Date")).agg(
        F.sum(pl).alias("total_PL"), F.avg(pl).alias("mean_PL"), F.count(pl).alias("bars")
    )


def run_close_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's daily close against its running high."""
    return close_drawdown(tables.bar_store(spark, data_dir))


def run_sector_profit_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean same-day profit or loss per sector and day."""
    return sector_profit_loss(tables.bar_store(spark, data_dir), tables.tickers(spark, data_dir))


WATCHLIST_PAIR_CORRELATION_SQL = """
WITH closes AS (
  SELECT symbol, trade_date, avg(close) AS close FROM bar_store GROUP BY 1, 2
), stored AS (
  SELECT DISTINCT symbol FROM bar_store
), entries AS (
  SELECT DISTINCT w.watchlist_id, w.symbol FROM watchlists w JOIN stored s ON w.symbol = s.symbol
), pairs AS (
  SELECT a.watchlist_id, a.symbol AS symbol_a, b.symbol AS symbol_b
  FROM entries a JOIN entries b ON a.watchlist_id = b.watchlist_id AND a.symbol < b.symbol
), stats AS (
  SELECT p.symbol_a, p.symbol_b, count(*) AS n_days,
         covar_samp(ca.close, cb.close) AS c, var_samp(ca.close) AS va, var_samp(cb.close) AS vb
  FROM (SELECT DISTINCT symbol_a, symbol_b FROM pairs) p
  JOIN closes ca ON ca.symbol = p.symbol_a AND ca.close IS NOT NULL
  JOIN closes cb ON cb.symbol = p.symbol_b AND cb.trade_date = ca.trade_date AND cb.close IS NOT NULL
  GROUP BY 1, 2
)
SELECT p.watchlist_id, p.symbol_a, p.symbol_b,
       CASE WHEN s.n_days >= 2 AND s.va > 0 AND s.vb > 0
            THEN greatest(-1.0, least(1.0, s.c / sqrt(s.va * s.vb))) END AS corr,
       coalesce(s.n_days, 0) AS n_days
FROM pairs p LEFT JOIN stats s USING (symbol_a, symbol_b)
"""


def _pearson_sql(x: str, y: str) -> str:
    """DuckDB text of a guarded Pearson correlation over rows where both values are present."""
    both = f"({x}) IS NOT NULL AND ({y}) IS NOT NULL"
    xs, ys = f"CASE WHEN {both} THEN CAST({x} AS DOUBLE) END", f"CASE WHEN {both} THEN CAST({y} AS DOUBLE) END"
    c, vx, vy = f"covar_samp({xs}, {ys})", f"covar_samp({xs}, {xs})", f"covar_samp({ys}, {ys})"
    return f"CASE WHEN {vx} > 0 AND {vy} > 0 THEN greatest(-1.0, least(1.0, {c} / sqrt({vx} * {vy}))) END"


# Column names of the correlation outputs and the bar columns they read.
_CORRELATED = (("Open", "open"), ("High", "high"), ("Low", "low"), ("Close", "close"), ("Volume", "volume"))

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT symbol AS Symbol, '{nx}' AS x, '{ny}' AS y, {_pearson_sql(cx, cy)} AS corr FROM bar_store GROUP BY symbol"
    for nx, cx in _CORRELATED
    for ny, cy in _CORRELATED
)

CROSS_CORRELATION_SQL = """
WITH listed AS (
  SELECT * FROM watchlists WHERE watchlist_id = (SELECT min(watchlist_id) FROM watchlists)
), a AS (
  SELECT b.* FROM bar_store b WHERE b.symbol IN (SELECT symbol FROM listed WHERE rank = 1)
), b AS (
  SELECT b.* FROM bar_store b WHERE b.symbol IN (SELECT symbol FROM listed WHERE rank = 2)
), pairs AS (
  SELECT a.open AS a_open, a.high AS a_high, a.low AS a_low, a.close AS a_close, a.volume AS a_volume,
         b.open AS b_open, b.high AS b_high, b.low AS b_low, b.close AS b_close, b.volume AS b_volume
  FROM a JOIN b ON a.trade_date = b.trade_date
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{nx}' AS x, '{ny}' AS y, {_pearson_sql('a_' + cx, 'b_' + cy)} AS corr FROM pairs"
    for nx, cx in _CORRELATED
    for ny, cy in _CORRELATED
)


ALIGN_PAIR_SQL = """
WITH listed AS (
  SELECT * FROM watchlists WHERE watchlist_id = (SELECT min(watchlist_id) FROM watchlists)
), a AS (
  SELECT b.* FROM bar_store b WHERE b.symbol IN (SELECT symbol FROM listed WHERE rank = 1)
), b AS (
  SELECT b.* FROM bar_store b WHERE b.symbol IN (SELECT symbol FROM listed WHERE rank = 2)
)
SELECT a.trade_date, a.open AS a_open, a.high AS a_high, a.low AS a_low, a.close AS a_close,
       a.volume AS a_volume, b.open AS b_open, b.high AS b_high, b.low AS b_low, b.close AS b_close,
       b.volume AS b_volume
FROM a JOIN b ON a.trade_date = b.trade_date
"""


ALIGN_PAIR_LATEST_SQL = """
WITH listed AS (
  SELECT * FROM watchlists WHERE watchlist_id = (SELECT min(watchlist_id) FROM watchlists)
), kept AS (
  SELECT l.rank, s.* FROM bar_store s JOIN listed l ON l.symbol = s.symbol AND l.rank <= 2
  QUALIFY row_number() OVER (PARTITION BY l.rank, s.trade_date ORDER BY open NULLS FIRST, high NULLS FIRST, low NULLS FIRST,
                             close NULLS FIRST, volume NULLS FIRST) = 1
), days AS (SELECT DISTINCT trade_date FROM kept), a AS (FROM kept WHERE rank = 1), b AS (FROM kept WHERE rank = 2)
SELECT d.trade_date, a.trade_date AS a_date, a.open AS a_open, a.high AS a_high, a.low AS a_low, a.close AS a_close,
       a.volume AS a_volume, b.trade_date AS b_date, b.open AS b_open, b.high AS b_high, b.low AS b_low, b.close AS b_close,
       b.volume AS b_volume
FROM days d ASOF LEFT JOIN a ON d.trade_date >= a.trade_date ASOF LEFT JOIN b ON d.trade_date >= b.trade_date
"""


WATCHLIST_INDEX_CORRELATION_SQL = """
WITH closes AS (
  SELECT symbol, trade_date, avg(close) AS close FROM bar_store GROUP BY 1, 2
), stored AS (
  SELECT DISTINCT symbol FROM bar_store
), entries AS (
  SELECT DISTINCT w.watchlist_id, w.symbol FROM watchlists w JOIN stored s ON w.symbol = s.symbol
), members AS (
  SELECT e.watchlist_id, e.symbol, c.trade_date, c.close
  FROM entries e JOIN closes c ON c.symbol = e.symbol WHERE c.close IS NOT NULL
), idx AS (
  SELECT watchlist_id, trade_date, avg(close) AS index_close FROM members GROUP BY 1, 2
), stats AS (
  SELECT m.watchlist_id, m.symbol, count(*) AS n_days,
         covar_samp(m.close, i.index_close) AS c, covar_samp(m.close, m.close) AS va,
         covar_samp(i.index_close, i.index_close) AS vb
  FROM members m JOIN idx i USING (watchlist_id, trade_date)
  GROUP BY 1, 2
)
SELECT e.watchlist_id, e.symbol,
       CASE WHEN s.va > 0 AND s.vb > 0 THEN greatest(-1.0, least(1.0, s.c / sqrt(s.va * s.vb))) END AS corr,
       coalesce(s.n_days, 0) AS n_days
FROM entries e LEFT JOIN stats s USING (watchlist_id, symbol)
"""


def watchlist_index_correlation(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Per list and stored symbol, the correlation of its daily close with the list's average close.

    ``(watchlist_id, symbol, corr, n_days)``. The list's index on a day is the
    mean close of its stored symbols that traded that day. Unlike pairwise
    correlations, the work is linear in the list's size: each member is
    joined once with its list's daily index.
    """
    listed = bars.join(watchlists.select("symbol").distinct(), "symbol", "left_semi")
    per_day = listed.groupBy("symbol", "trade_date").agg(F.avg("close").alias("close"))
    stored = per_day.select("symbol").distinct()
    entries = watchlists.select("watchlist_id", "symbol").distinct().join(stored, "symbol", "left_semi")
    members = entries.join(per_day.where(F.col("close").isNotNull()), "symbol")
    index = members.groupBy("watchlist_id", "trade_date").agg(F.avg("close").alias("index_close"))
    stats = members.join(index, ["watchlist_id", "trade_date"]).groupBy("watchlist_id", "symbol").agg(
        pearson(F.col("close"), F.col("index_close")).alias("corr"), F.count("*").alias("n_days")
    )
    return entries.join(stats, ["watchlist_id", "symbol"], "left").select(
        "watchlist_id", "symbol", "corr", F.coalesce(F.col("n_days"), F.lit(0)).cast("long").alias("n_days")
    )


def run_watchlist_index_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each listed symbol's close with its watchlist's average close."""
    return watchlist_index_correlation(tables.bar_store(spark, data_dir), tables.watchlists(spark, data_dir))


MAX_DRAWDOWN_SUMMARY_SQL = f"""
WITH series AS ({CLOSE_DRAWDOWN_SQL}),
trough AS (
  SELECT Symbol, min(DrawdownPct) AS max_drawdown_pct FROM series
  WHERE DrawdownPct IS NOT NULL GROUP BY Symbol
), trough_day AS (
  SELECT t.Symbol, t.max_drawdown_pct, min(s.Date) AS trough_date
  FROM trough t JOIN series s ON s.Symbol = t.Symbol AND s.DrawdownPct = t.max_drawdown_pct
  GROUP BY 1, 2
), high_at AS (
  SELECT d.Symbol, d.max_drawdown_pct, d.trough_date, s.RunningHigh
  FROM trough_day d JOIN series s ON s.Symbol = d.Symbol AND s.Date = d.trough_date
)
SELECT h.Symbol, h.max_drawdown_pct, min(s.Date) AS peak_date, h.trough_date
FROM high_at h JOIN series s ON s.Symbol = h.Symbol AND s.Date <= h.trough_date AND s.Close = h.RunningHigh
GROUP BY h.Symbol, h.max_drawdown_pct, h.trough_date
"""


def max_drawdown_summary(bars: DataFrame) -> DataFrame:
    """Per symbol, the deepest fall of the daily close from its running high.

    ``(Symbol, max_drawdown_pct, peak_date, trough_date)``: the trough is the
    earliest day with the lowest drawdown (0 when the close never fell below
    its high), the peak the earliest day up to the trough whose close set the
    high in force at the trough. The running high carries its day along, so one
    ordered pass over a symbol's days finds both.
    """
    upto = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    # Of equal highs the earliest day counts, hence the negative day number.
    high = F.struct("close", (-F.unix_date("trade_date")).alias("day"))
    days = agg.daily_closes(bars).select("symbol", "trade_date", "close", F.max(high).over(upto).alias("high"))
    fall = F.try_divide(F.col("close") - F.col("high.close"), F.col("high.close")) * F.lit(100.0)
    deepest = days.select(
        F.col("symbol").alias("Symbol"), fall.alias("max_drawdown_pct"),
        F.date_from_unix_date(-F.col("high.day")).alias("peak_date"), F.col("trade_date").alias("trough_date"),
    ).where(F.col("max_drawdown_pct").isNotNull())
    return deepest.groupBy("Symbol").agg(
        F.min(F.struct("max_drawdown_pct", "trough_date", "peak_date")).alias("t")
    ).select("Symbol", "t.max_drawdown_pct", "t.peak_date", "t.trough_date")


def run_max_drawdown_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest fall from a running high per symbol, with its peak and trough days."""
    return max_drawdown_summary(tables.bar_store(spark, data_dir))
