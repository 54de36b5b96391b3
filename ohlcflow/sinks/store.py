"""Writing the bar store, flat CSV folders and published tables.

All writes run on the executors through Spark's file commit protocol, so a
lost task is retried and a failed job leaves no partial files visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.functions.text import strip_space
from ohlcflow.schema import BAR_COLUMNS
from ohlcflow.session import bundled_listing, setting

#: Flat CSV files have a header and keep the spaces around a text.
FLAT_CSV = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def spread_writes(spark: SparkSession):
    """Lets also small writes to many folders use all cores.

    Making a file takes long, however few its rows. Adaptive execution would merge
    the partitions of a small write into one task, which makes all files in turn.
    """
    return setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")


def _store_layout(bars: DataFrame) -> DataFrame:
    """Rebalances bars by symbol before a partitioned write.

    Rows are hash-distributed by symbol so each symbol gets few files; with
    adaptive execution the rebalance also splits a symbol holding a large
    share of all rows over several tasks and merges small partitions, so no
    task gets a skewed share and no extra sampling pass runs.
    """
    return bars.select(*BAR_COLUMNS).hint("rebalance", "symbol")


def _write_store(bars: DataFrame, path: str, mode: str, overwrite_mode: str = "static", fmt: str = "csv") -> None:
    writer = _store_layout(bars).write.mode(mode).option("partitionOverwriteMode", overwrite_mode)
    if fmt == "csv":
        writer = writer.option("header", True)
    with spread_writes(bars.sparkSession):
        writer.partitionBy("symbol").format(fmt).save(path)


def overwrite_store(bars: DataFrame, path: str, fmt: str = "csv") -> None:
    """Replaces the whole store with ``bars``; symbols absent from ``bars`` disappear."""
    _write_store(bars, path, "overwrite", "static", fmt)


def replace_symbols(bars: DataFrame, path: str, fmt: str = "csv") -> None:
    """Replaces only the folders of symbols present in ``bars``; other symbols stay."""
    _write_store(bars, path, "overwrite", "dynamic", fmt)


def append_store(bars: DataFrame, path: str, fmt: str = "csv") -> None:
    """Adds ``bars`` to the store as new files; existing rows, repeats included, stay."""
    _write_store(bars, path, "append", fmt=fmt)


def overwrite_csv(df: DataFrame, path: str) -> None:
    """Replaces a flat header CSV folder."""
    df.write.mode("overwrite").options(**FLAT_CSV).csv(path)


def append_csv(df: DataFrame, path: str) -> None:
    """Appends to a flat header CSV folder, keeping what was there."""
    df.write.mode("append").options(**FLAT_CSV).csv(path)


def append_text_csv(df: DataFrame, path: str) -> None:
    """Appends text columns to a flat header CSV folder, written as they are.

    Fields are quoted only where a reader would else drop outer spaces or quotes,
    or take the line for a comment. NULL becomes an empty field.
    """
    def written(name: str):
        text = F.col(name)
        plain = (text == strip_space(text)) & ~text.startswith('"') & ~text.startswith("#")
        return F.when(plain, text).otherwise(F.concat(F.lit('"'), text, F.lit('"'))).alias(name)

    fields = df.select(*[written(name) for name in df.columns])
    fields.write.mode("append").options(**FLAT_CSV, quote="\0", escape="\0", emptyValue="", nullValue="").csv(path)


def create_csv(df: DataFrame, path: str) -> None:
    """Writes a new flat header CSV folder; fails, changing nothing, if it exists."""
    df.write.mode("errorifexists").options(**FLAT_CSV).csv(path)


def publish(df: DataFrame, uri: str, mode: str = "overwrite") -> None:
    """Writes a header CSV table to any Hadoop file-system URI straight from the executors."""
    df.write.mode(mode).options(**FLAT_CSV).csv(uri)


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """Every data file of a store: ``(symbol, file_path, bytes)``, from the listing alone; no file is opened."""
    folder = F.regexp_extract("path", r"/symbol=([^/]*)/[^/]*$", 1)
    # Folder names hold special characters percent-encoded; a plus sign stands for itself there.
    symbol = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    with bundled_listing(spark):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select(
        F.when(folder != "__HIVE_DEFAULT_PARTITION__", symbol).alias("symbol"), F.col("path").alias("file_path"), F.col("length").alias("bytes")
    )


def file_manifest(spark: SparkSession, path: str) -> DataFrame:
    """What a store write left: per symbol folder its data files, bytes and bar rows.

    ``(symbol, files, bytes, row_count)``. Files without rows are listed too.
    """
    from ohlcflow.sources.store import read_store

    files = data_files(spark, path).groupBy("symbol").agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
    rows = read_store(spark, path).groupBy(F.col("symbol").alias("stored")).agg(F.count("*").alias("row_count"))
    return files.join(rows, F.col("symbol").eqNullSafe(F.col("stored")), "left").select(
        "symbol", "files", "bytes", F.coalesce("row_count", F.lit(0)).alias("row_count")
    )


def merge_small_files(spark: SparkSession, store: str, work: str, most: int = 5) -> DataFrame:
    """Rewrites the symbol folders that hold more than ``most`` data files as one file each.

    ``(symbol, files_before, files_after, row_count)`` for every folder; those with
    fewer files keep them untouched. The rows to rewrite are first saved under
    ``work``. If the job is stopped midway, run it again with the same ``work``
    before anything else is written to the store: it puts them back from there.
    """
    from ohlcflow.plans.common import read_committed
    from ohlcflow.sources.store import read_store

    before = read_committed(spark, f"{work}/before")
    if before is None:
        counted = data_files(spark, store).groupBy("symbol").agg(F.count("*").alias("files_before"))
        counted.write.mode("overwrite").parquet(f"{work}/before")
        before = spark.read.parquet(f"{work}/before")
    rows = read_committed(spark, f"{work}/rows")
    if rows is None:
        crowded = before.where((F.col("files_before") > most) & F.col("symbol").isNotNull()).select("symbol")
        read_store(spark, store).join(crowded, "symbol", "left_semi").write.mode("overwrite").parquet(f"{work}/rows")
        rows = spark.read.parquet(f"{work}/rows")
    if not rows.isEmpty():
        writer = rows.select(*BAR_COLUMNS).repartition("symbol").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        with spread_writes(spark):
            writer.option("header", True).partitionBy("symbol").csv(store)
    after = file_manifest(spark, store).select(F.col("symbol").alias("name"), F.col("files").alias("files_after"), "row_count")
    return before.join(after, F.col("symbol").eqNullSafe(F.col("name"))).select("symbol", "files_before", "files_after", "row_count")


def payload_documents(bars: DataFrame) -> DataFrame:
    """Each symbol's bars as one quote-service JSON document: ``(symbol, bar_count, document)``.

    The inverse of payload parsing. Bars are first gathered per symbol; a
    symbol's document is bounded by its trading calendar.
    """
    fields = F.struct(
        F.col("open").alias("1. open"),
        F.col("high").alias("2. high"),
        F.col("low").alias("3. low"),
        F.col("close").alias("4. close"),
        F.col("volume").alias("5. volume"),
    )
    entry = F.struct(F.date_format("trade_date", "yyyy-MM-dd").alias("k"), fields.alias("v"))
    grouped = bars.groupBy("symbol").agg(F.collect_list(entry).alias("entries"))
    document = F.to_json(
        F.struct(
            F.struct(F.col("symbol").alias("2. Symbol")).alias("Meta Data"),
            F.map_from_entries(F.col("entries")).alias("Time Series (Daily)"),
        )
    )
    return grouped.select("symbol", F.size("entries").cast("long").alias("bar_count"), document.alias("document"))


def write_payload_documents(documents: DataFrame, path: str) -> None:
    """Writes one JSON document file per symbol under ``symbol=<value>/``.

    Rows are hash-partitioned by symbol so each symbol's single document is
    written by one task into one file.
    """
    (
        documents.select("symbol", "document")
        .repartition("symbol")
        .write.mode("errorifexists")
        .partitionBy("symbol")
        .text(path)
    )
