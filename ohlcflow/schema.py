"""Column names and schemas shared by every module.

The store keeps lower-case columns (``symbol``, ``trade_date``, ...); the
watchlist reports use the capitalised names the desk's report has always
had (``Date``, ``Open``, ..., ``PL``, ``rank``).
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE_COLUMNS = ["open", "high", "low", "close"]
VALUE_COLUMNS = PRICE_COLUMNS + ["volume"]
BAR_COLUMNS = ["symbol", "trade_date"] + VALUE_COLUMNS
KEY_COLUMNS = ["symbol", "trade_date"]

BAR_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("trade_date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
    ]
)

# Files of the symbol-partitioned store hold every bar column but the symbol,
# which lives in the folder name ``symbol=<value>``.
STORE_FILE_SCHEMA = StructType(
    [f for f in BAR_SCHEMA.fields if f.name != "symbol"]
    + [StructField("symbol", StringType())]
)

REPORT_COLUMNS = ["Date", "Open", "High", "Low", "Close", "Volume", "Symbol", "PL", "rank"]

REPORT_SCHEMA = StructType(
    [
        StructField("Date", DateType()),
        StructField("Open", DoubleType()),
        StructField("High", DoubleType()),
        StructField("Low", DoubleType()),
        StructField("Close", DoubleType()),
        StructField("Volume", LongType()),
        StructField("Symbol", StringType()),
        StructField("PL", DoubleType()),
        StructField("rank", IntegerType()),
    ]
)

# Flat bar CSV as exported for other tools: capitalised header, symbol first.
FLAT_BAR_COLUMNS = ["Symbol", "Date", "Open", "High", "Low", "Close", "Volume"]

FLAT_BAR_SCHEMA = StructType(
    [
        StructField("Symbol", StringType()),
        StructField("Date", DateType()),
        StructField("Open", DoubleType()),
        StructField("High", DoubleType()),
        StructField("Low", DoubleType()),
        StructField("Close", DoubleType()),
        StructField("Volume", LongType()),
    ]
)

PAYLOAD_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("run_date", DateType()),
        StructField("requested_symbol", StringType()),
        StructField("output_size", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("status_code", IntegerType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
    ]
)

LANDING_LINE_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)


def as_report_names(bars):
    """Rename store columns to the report's capitalised names."""
    return bars.select(
        bars["trade_date"].alias("Date"),
        bars["open"].alias("Open"),
        bars["high"].alias("High"),
        bars["low"].alias("Low"),
        bars["close"].alias("Close"),
        bars["volume"].alias("Volume"),
        bars["symbol"].alias("Symbol"),
    )
