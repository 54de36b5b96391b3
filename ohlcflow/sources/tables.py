"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars: symbol, trade_date, open, high, low, close, volume."""
    return read_table(spark, data_dir, "bar_store")


def watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked watchlist entries: watchlist_id, rank, symbol, added_at."""
    return read_table(spark, data_dir, "watchlists")


def tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symbol universe with sector, exchange and listing dates."""
    return read_table(spark, data_dir, "tickers")


def quote_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quote-service responses, one row per request."""
    return read_table(spark, data_dir, "quote_payloads")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of CSV files dropped for import."""
    return read_table(spark, data_dir, "landing_files")
