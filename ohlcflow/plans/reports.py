"""Watchlist profit-and-loss reports and the volatility report.

The report answers "what were the most recent daily profits and losses on
my watchlist?": the newest ``k`` bars over all listed symbols (not per
symbol) with ``PL = Close - Open`` per share and each symbol's list rank.
Ties at the cut go to the smaller symbol, then the smaller values, so the
result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.functions.prices import intraday_range, profit_loss
from ohlcflow.operators.topk import bar_order, first_per_group, latest
from ohlcflow.operators.watchlist import default_watchlist, listed_ranks
from ohlcflow.schema import REPORT_COLUMNS, REPORT_SCHEMA
from ohlcflow.session import run_dir
from ohlcflow.sinks.store import append_csv, overwrite_csv
from ohlcflow.sources import tables
from ohlcflow.sources.store import read_csv



def report_order():
    """The report's total order: newest date, then symbol, then values with NULLs first."""
    return bar_order("Date", "Symbol", ("Open", "High", "Low", "Close", "Volume"))

# Spark SQL form of the report; {bars} and {watchlists} are bound to frames
# with the store's and the watchlist table's columns.
PROFIT_LOSS_REPORT_SPARK_SQL = """
WITH default_list AS (
  SELECT symbol, min(rank) AS rank
  FROM {watchlists}
  WHERE watchlist_id = (SELECT min(watchlist_id) FROM {watchlists})
  GROUP BY symbol
)
SELECT b.trade_date AS Date, b.open AS Open, b.high AS High, b.low AS Low,
       b.close AS Close, b.symbol AS Symbol, b.close - b.open AS PL
FROM {bars} AS b JOIN default_list AS w ON b.symbol = w.symbol
ORDER BY b.trade_date DESC, b.symbol ASC, b.open ASC NULLS FIRST, b.high ASC NULLS FIRST,
         b.low ASC NULLS FIRST, b.close ASC NULLS FIRST, b.volume ASC NULLS FIRST
LIMIT {k}
"""

# The same report for DuckDB over the tables bar_store and watchlists, used to
# check the Spark plans.
PROFIT_LOSS_REPORT_SQL = """
WITH default_list AS (
  SELECT symbol, min(rank)::INTEGER AS rank FROM watchlists
  WHERE watchlist_id = (SELECT min(watchlist_id) FROM watchlists)
  GROUP BY symbol
)
SELECT b.trade_date AS Date, b.open AS Open, b.high AS High, b.low AS Low, b.close AS Close,
       b.volume AS Volume, b.symbol AS Symbol, b.close - b.open AS PL, w.rank AS rank
FROM bar_store b JOIN default_list w ON b.symbol = w.symbol
ORDER BY b.trade_date DESC, b.symbol ASC, b.open ASC NULLS FIRST, b.high ASC NULLS FIRST,
         b.low ASC NULLS FIRST, b.close ASC NULLS FIRST, b.volume ASC NULLS FIRST
LIMIT 150
"""

REPORT_APPEND_SQL = f"SELECT * FROM ({PROFIT_LOSS_REPORT_SQL}) UNION ALL SELECT * FROM ({PROFIT_LOSS_REPORT_SQL})"

PROFIT_LOSS_REPORT_30_SQL = """
WITH default_list AS (
  SELECT symbol, min(rank) AS rank FROM watchlists
  WHERE watchlist_id = (SELECT min(watchlist_id) FROM watchlists)
  GROUP BY symbol
)
SELECT b.trade_date AS Date, b.open AS Open, b.high AS High, b.low AS Low, b.close AS Close,
       b.symbol AS Symbol, b.close - b.open AS PL
FROM bar_store b JOIN default_list w ON b.symbol = w.symbol
ORDER BY b.trade_date DESC, b.symbol ASC, b.open ASC NULLS FIRST, b.high ASC NULLS FIRST,
         b.low ASC NULLS FIRST, b.close ASC NULLS FIRST, b.volume ASC NULLS FIRST
LIMIT 30
"""

LATEST_PER_SYMBOL_SQL = """
WITH default_list AS (
  SELECT symbol, min(rank)::INTEGER AS rank FROM watchlists
  WHERE watchlist_id = (SELECT min(watchlist_id) FROM watchlists)
  GROUP BY symbol
), listed AS (
  SELECT b.*, w.rank, max(b.trade_date) OVER (PARTITION BY b.symbol) AS newest
  FROM bar_store b JOIN default_list w ON b.symbol = w.symbol
)
SELECT trade_date AS Date, open AS Open, high AS High, low AS Low, close AS Close,
       volume AS Volume, symbol AS Symbol, close - open AS PL, rank
FROM listed WHERE trade_date = newest
"""

REPORTS_ALL_SQL = """
WITH ranks AS (
  SELECT watchlist_id, symbol, min(rank)::INTEGER AS rank FROM watchlists GROUP BY 1, 2
), rows AS (
  SELECT w.watchlist_id, b.trade_date AS Date, b.open AS Open, b.high AS High, b.low AS Low,
         b.close AS Close, b.volume AS Volume, b.symbol AS Symbol, b.close - b.open AS PL, w.rank,
         row_number() OVER (PARTITION BY w.watchlist_id ORDER BY b.trade_date DESC, b.symbol ASC,
           b.open ASC NULLS FIRST, b.high ASC NULLS FIRST, b.low ASC NULLS FIRST,
           b.close ASC NULLS FIRST, b.volume ASC NULLS FIRST) AS n
  FROM bar_store b JOIN ranks w ON b.symbol = w.symbol
)
SELECT watchlist_id, Date, Open, High, Low, Close, Volume, Symbol, PL, rank FROM rows WHERE n <= 150
"""

VOLATILITY_REPORT_SQL = """
WITH picked AS (
  SELECT symbol, trade_date, high, low,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC, close ASC NULLS FIRST,
           high ASC NULLS FIRST, low ASC NULLS FIRST, open ASC NULLS FIRST, volume ASC NULLS FIRST) AS n
  FROM bar_store
), ranged AS (
  SELECT symbol, trade_date,
         CASE WHEN low <> 0 THEN (high - low) / low * 100 END AS daily_return
  FROM picked WHERE n <= 10
)
SELECT symbol AS Symbol, trade_date AS Date, daily_return,
       stddev_samp(daily_return) OVER (PARTITION BY symbol) AS volatility
FROM ranged
"""


def report_rows(bars: DataFrame, ranks: DataFrame, *by: str) -> DataFrame:
    """Bars of listed symbols with ``PL`` and ``rank``, in report column names."""
    joined = bars.join(ranks, "symbol")
    return joined.select(
        *by,
        F.col("trade_date").alias("Date"),
        F.col("open").alias("Open"),
        F.col("high").alias("High"),
        F.col("low").alias("Low"),
        F.col("close").alias("Close"),
        F.col("volume").alias("Volume"),
        F.col("symbol").alias("Symbol"),
        profit_loss(F.col("close"), F.col("open")).alias("PL"),
        F.col("rank").cast("int").alias("rank"),
    )


def profit_loss_report(bars: DataFrame, watchlists: DataFrame, k: int = 150) -> DataFrame:
    """The newest ``k`` bars of default-watchlist symbols with ``PL`` and ``rank``.

    Plan: the list's ranks (one row per symbol) join the bars, AQE broadcasting
    them when their measured size is small; the ordered limit is a top-k, so
    each task ships at most ``k`` rows to the final merge.
    """
    ranks = listed_ranks(default_watchlist(watchlists))
    return latest(report_rows(bars, ranks), k, report_order()).select(*REPORT_COLUMNS)


def profit_loss_report_sql(bars: DataFrame, watchlists: DataFrame, k: int = 30) -> DataFrame:
    """The report in its SQL form: ``Date, Open, High, Low, Close, Symbol, PL``."""
    spark = bars.sparkSession
    return spark.sql(PROFIT_LOSS_REPORT_SPARK_SQL, bars=bars, watchlists=watchlists, k=k)


def latest_per_symbol(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Each default-watchlist symbol's newest stored day, every row of it, with ``PL`` and ``rank``."""
    ranks = listed_ranks(default_watchlist(watchlists))
    rows = report_rows(bars, ranks)
    newest = first_per_group(rows, ["Symbol"], [F.col("Date").desc()], 1, "_n", ranking="rank")
    return newest.select(*REPORT_COLUMNS)


def reports_for_all_lists(bars: DataFrame, watchlists: DataFrame, k: int = 150) -> DataFrame:
    """The report for every watchlist at once: ``watchlist_id`` then the report's columns.

    A list's newest ``k`` bars contain at most each symbol's own newest ``k``,
    so bars of listed symbols are first cut to ``k`` per symbol (a per-group
    limit applied before the shuffle); only those are joined to the lists and
    ranked per list.
    """
    ranks = listed_ranks(watchlists, "watchlist_id")
    listed = bars.join(ranks.select("symbol").distinct(), "symbol", "left_semi")
    per_symbol = first_per_group(
        listed, ["symbol"], bar_order("trade_date", None), k, "_n"
    ).drop("_n")
    rows = report_rows(per_symbol, ranks, "watchlist_id")
    top = first_per_group(rows, ["watchlist_id"], report_order(), k, "_n")
    return top.select("watchlist_id", *REPORT_COLUMNS)


def volatility_report(bars: DataFrame, n: int = 10) -> DataFrame:
    """Each symbol's ``n`` newest bars with their intraday range and its sample deviation.

    ``(Symbol, Date, daily_return, volatility)``; rows of one date are ordered
    by close, high, low, open, volume. The per-symbol cut runs before the
    shuffle, so only ``n`` rows per symbol and task move.
    """
    order = bar_order("trade_date", None, ("close", "high", "low", "open", "volume"))
    picked = first_per_group(bars, ["symbol"], order, n, "_n")
    ranged = picked.select(
        F.col("symbol").alias("Symbol"),
        F.col("trade_date").alias("Date"),
        intraday_range(F.col("high"), F.col("low")).alias("daily_return"),
    )
    from pyspark.sql import Window

    return ranged.withColumn(
        "volatility", F.stddev_samp("daily_return").over(Window.partitionBy("Symbol"))
    )


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Writes a report as a header CSV folder, replacing it, and scans it back typed."""
    overwrite_csv(report, path)
    return read_csv(report.sparkSession, path, REPORT_SCHEMA)


def run_watchlist_profit_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest 150 watchlist bars with PL and rank, written as a header CSV report."""
    report = profit_loss_report(tables.bar_store(spark, data_dir), tables.watchlists(spark, data_dir), 150)
    return write_report(report, f"{run_dir(spark, 'report')}/profit_loss")


def run_watchlist_profit_loss_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL form of the report, newest 30 rows."""
    return profit_loss_report_sql(tables.bar_store(spark, data_dir), tables.watchlists(spark, data_dir), 30)


def run_watchlist_latest_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each default-watchlist symbol's most recent bar with PL and rank."""
    return latest_per_symbol(tables.bar_store(spark, data_dir), tables.watchlists(spark, data_dir))


def run_watchlist_reports_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 150-row report for every watchlist."""
    return reports_for_all_lists(tables.bar_store(spark, data_dir), tables.watchlists(spark, data_dir), 150)


def run_volatility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten newest bars per symbol with intraday range and its deviation."""
    return volatility_report(tables.bar_store(spark, data_dir), 10)


def run_report_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the report to a new folder, appends it again, and reads the folder back."""
    report = profit_loss_report(tables.bar_store(spark, data_dir), tables.watchlists(spark, data_dir), 150)
    path = f"{run_dir(spark, 'report')}/appended"
    overwrite_csv(report, path)
    append_csv(report, path)
    return read_csv(spark, path, REPORT_SCHEMA)
