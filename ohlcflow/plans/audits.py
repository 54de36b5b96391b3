"""Data-quality audits of the store, the watchlists and the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.operators import quality
from ohlcflow.sources import tables
from ohlcflow.sources.landing import landing_bars, parse_landing_lines
from ohlcflow.sources.payloads import latest_versions, parse_payloads, payload_bars, payload_rejects

STORE_DUPLICATE_AUDIT_SQL = """
WITH t AS (
  SELECT symbol, trade_date, count(*) AS c FROM bar_store
  GROUP BY symbol, trade_date, open, high, low, close, volume
)
SELECT symbol, trade_date, sum(c)::BIGINT AS row_count, count(*) AS versions
FROM t GROUP BY symbol, trade_date HAVING sum(c) > 1
"""

SYMBOL_HISTORY_SUMMARY_SQL = """
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(DISTINCT trade_date) AS trading_days, count(*) AS row_count,
       count(*) - count(DISTINCT trade_date) AS repeated_rows
FROM bar_store GROUP BY symbol
"""

OHLC_CONSISTENCY_CHECK_SQL = """
SELECT symbol, trade_date, rule FROM (
  SELECT symbol, trade_date, 'null_price' AS rule FROM bar_store
    WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
  UNION ALL SELECT symbol, trade_date, 'null_volume' FROM bar_store WHERE volume IS NULL
  UNION ALL SELECT symbol, trade_date, 'nonpositive_low' FROM bar_store WHERE low <= 0
  UNION ALL SELECT symbol, trade_date, 'high_below_low' FROM bar_store WHERE high < low
  UNION ALL SELECT symbol, trade_date, 'open_outside_range' FROM bar_store WHERE open < low OR open > high
  UNION ALL SELECT symbol, trade_date, 'close_outside_range' FROM bar_store WHERE close < low OR close > high
  UNION ALL SELECT symbol, trade_date, 'negative_volume' FROM bar_store WHERE volume < 0)
"""

TRADING_GAP_REPORT_SQL = """
WITH cal AS (SELECT DISTINCT trade_date FROM bar_store),
span AS (SELECT symbol, min(trade_date) AS f, max(trade_date) AS l FROM bar_store GROUP BY symbol)
SELECT s.symbol, c.trade_date AS missing_date
FROM span s JOIN cal c ON c.trade_date > s.f AND c.trade_date < s.l
WHERE NOT EXISTS (SELECT 1 FROM bar_store b WHERE b.symbol = s.symbol AND b.trade_date = c.trade_date)
"""

SYMBOL_FRESHNESS_SQL = """
WITH cal AS (SELECT DISTINCT trade_date FROM bar_store),
last AS (SELECT symbol, max(trade_date) AS last_date FROM bar_store GROUP BY symbol)
SELECT t.symbol, l.last_date,
       CASE WHEN l.last_date IS NOT NULL
            THEN (SELECT count(*) FROM cal WHERE cal.trade_date > l.last_date) END AS sessions_behind
FROM tickers t LEFT JOIN last l ON t.symbol = l.symbol
WHERE t.delisted_on IS NULL
"""

WATCHLIST_SYMBOL_CHECK_SQL = """
WITH e AS (
  SELECT watchlist_id, rank, symbol, lower(trim(symbol, ' \t\n\r')) AS k FROM watchlists w
  WHERE NOT EXISTS (SELECT 1 FROM tickers t WHERE t.symbol = w.symbol)
), by_case AS (
  SELECT lower(symbol) AS k, min(symbol) AS s FROM tickers GROUP BY 1 HAVING count(*) = 1
), by_base AS (
  SELECT lower(regexp_extract(symbol, '^(.*)\\.[^.]*$', 1)) AS k, min(symbol) AS s FROM tickers
  WHERE symbol LIKE '%.%' GROUP BY 1 HAVING count(*) = 1
)
SELECT e.watchlist_id, e.rank, e.symbol, coalesce(c.s, b.s) AS suggestion
FROM e LEFT JOIN by_case c ON e.k = c.k LEFT JOIN by_base b ON e.k = b.k
"""


def run_store_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored days written more than once, with how many distinct versions."""
    return quality.duplicate_audit(tables.bar_store(spark, data_dir))


def run_ohlc_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed price or volume rule per stored row."""
    return quality.ohlc_violations(tables.bar_store(spark, data_dir))


def run_trading_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market days missing inside each symbol's stored history."""
    return quality.trading_gaps(tables.bar_store(spark, data_dir))


def run_symbol_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, size and repeats of each symbol's history."""
    return quality.history_summary(tables.bar_store(spark, data_dir))


def run_symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sessions each listed ticker lags behind the store's newest day."""
    return quality.symbol_freshness(tables.tickers(spark, data_dir), tables.bar_store(spark, data_dir))


def run_watchlist_symbol_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist entries that match no ticker, with a suggested ticker."""
    return quality.watchlist_symbol_check(tables.watchlists(spark, data_dir), tables.tickers(spark, data_dir))


def run_landing_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of valid landing lines that differ from stored bars of the same day."""
    lines = landing_bars(parse_landing_lines(tables.landing_files(spark, data_dir)))
    diffs = quality.value_differences(
        lines, tables.bar_store(spark, data_dir), ["symbol", "trade_date"],
        ["file_path", "line_no", "symbol", "trade_date"], "file_value", "stored_value",
    )
    return diffs.select("file_path", "line_no", "symbol", "trade_date", "column_name", "stored_value", "file_value")


def run_payload_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values that differ from the latest fetched version of the same day."""
    parsed = parse_payloads(tables.quote_payloads(spark, data_dir))
    fetched = latest_versions(payload_bars(parsed, keep=("fetched_at",)))
    diffs = quality.value_differences(
        tables.bar_store(spark, data_dir), fetched, ["symbol", "trade_date"],
        ["symbol", "trade_date"], "stored_value", "fetched_value",
    )
    return diffs.select("symbol", "trade_date", "column_name", "stored_value", "fetched_value")


def run_payload_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of quarantined payloads and bars by reason."""
    rejects = payload_rejects(parse_payloads(tables.quote_payloads(spark, data_dir)), keep=("run_date",))
    return rejects.groupBy("run_date", "reason").agg(
        F.count("*").alias("reject_rows"), F.count_distinct("fetch_id").alias("payloads")
    )
