"""Reading the bar store and CSV tables.

The store is CSV with a header, one folder per symbol (``symbol=<value>``).
It is always read with an explicit schema: no inference scan, and a symbol
such as ``0500`` or ``000005.HKX`` stays text instead of becoming a number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ohlcflow.schema import BAR_COLUMNS, STORE_FILE_SCHEMA
from ohlcflow.session import bundled_listing
from ohlcflow.sources.landing import is_blank, is_header, line_fields


def read_store(spark: SparkSession, path: str, symbols: Sequence[str] | None = None,
               fmt: str = "csv") -> DataFrame:
    """Scan the symbol-partitioned store, recovering ``symbol`` from folder names.

    With ``symbols``, only those symbols' folders are listed and read
    (``PartitionFilters``); any filter on ``symbol`` prunes the same way.
    ``fmt="parquet"`` reads a store written as Parquet, which adds column
    pruning, pushed-down filters and vectorised reads.
    """
    reader = spark.read.schema(STORE_FILE_SCHEMA)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "PERMISSIVE")
    with bundled_listing(spark):
        df = reader.format(fmt).load(path).select(*BAR_COLUMNS)
    if symbols is not None:
        df = df.where(df["symbol"].isin(list(symbols)))
    return df


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A flat CSV file or folder with headers.

    With ``schema`` the header is skipped and columns are typed by position;
    without it types are inferred, which costs an extra pass over the data.
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_headerless_csv(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """CSV files without a header, all below a folder, as text columns named by position.

    Lines are split like landing files: blank lines, ``#`` comments and headers that
    an export left between its lines are skipped. A missing or empty field is NULL
    and fields beyond ``names`` are dropped; nothing else is checked or converted.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n").where(~is_blank(F.col("value")))
    fields = lines.select(line_fields(F.col("value")).alias("f")).where(~is_header(F.col("f")))
    return fields.select(*[F.nullif(F.get("f", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(names)])


def read_published(spark: SparkSession, uri: str, schema: StructType | str) -> DataFrame:
    """A published header CSV table from any Hadoop file-system URI (``s3a://``, ``file://``, ...)."""
    return read_csv(spark, uri, schema)


def read_payload_documents(spark: SparkSession, path: str) -> DataFrame:
    """Payload documents written one file per symbol: ``(symbol, document)``."""
    return spark.read.schema("document STRING, symbol STRING").text(path, wholetext=True).select(
        "symbol", "document"
    )


def conform_bars(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Imposes the bar schema on a frame of bar-like columns.

    Accepts the store's names or the capitalised export names in any case
    (``Symbol``/``symbol``, ``Date``/``trade_date``, ``Open`` .. ``Volume``),
    typed or as text. Dates parse from ``yyyy-MM-dd``; prices become doubles;
    volume must be a whole number however written (``445.0`` -> 445). Values
    that do not parse become NULL. Columns named in ``keep`` follow unchanged.
    """
    from ohlcflow.functions.text import strip_space, to_double, to_iso_date, to_whole_number

    names = {c.lower(): c for c in df.columns}
    date_name = names.get("trade_date") or names.get("date")

    def text(name: str):
        return strip_space(F.col(names[name]).cast("string"))

    if dict(df.dtypes)[date_name] == "date":
        day = F.col(date_name)
    else:
        day = to_iso_date(strip_space(F.col(date_name).cast("string")))
    return df.select(
        F.col(names["symbol"]).cast("string").alias("symbol"),
        day.alias("trade_date"),
        *[to_double(text(c)).alias(c) for c in ("open", "high", "low", "close")],
        to_whole_number(text("volume")).alias("volume"),
        *keep,
    )
