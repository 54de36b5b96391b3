"""Bringing bars from outside into the store: downloads, saved files and other tools' tables.

Every job saves what it received before parsing it, quarantines what cannot be
loaded with a reason, and appends only days the store lacks, so running it
again adds nothing. A merge of corrected bars replaces the days it names.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.plans.common import stage
from ohlcflow.plans.loads import (
    PARSED_COLUMNS,
    append_new_bars,
    quarantine_line_rejects,
    quarantine_payload_rejects,
    stored_bars_of,
)
from ohlcflow.schema import BAR_COLUMNS, FLAT_BAR_COLUMNS, KEY_COLUMNS, VALUE_COLUMNS
from ohlcflow.sinks.store import append_text_csv, replace_symbols
from ohlcflow.sources.fetch import Transport, as_payloads, fetch_payloads
from ohlcflow.sources.landing import (
    first_landed,
    landing_bars,
    landing_rejects,
    parse_landing_lines,
    read_landing_files,
)
from ohlcflow.sources.payloads import (
    first_versions,
    merge_saved_lines,
    parse_payloads,
    payload_bars,
    payload_rejects,
    read_payload_files,
)
from ohlcflow.sources.store import conform_bars, read_headerless_csv, read_store


def download_load(requests: DataFrame, transport: Transport, store: str, quarantine: str, work: str,
                  concurrency: int = 4) -> DataFrame:
    """Requests daily histories and appends the days the store lacks; returns the appended rows.

    All responses, failures included, are saved under ``<work>/responses`` and
    loaded from there. If the responses to several requests hold the same day of
    a symbol, the requested symbol that sorts first wins.
    """
    responses = stage(fetch_payloads(requests, transport, concurrency), f"{work}/responses")
    parsed = stage(parse_payloads(as_payloads(responses)).select(*PARSED_COLUMNS), f"{work}/parsed")
    quarantine_payload_rejects(parsed, quarantine)
    bars = first_versions(payload_bars(parsed, keep=("requested_symbol",)), "requested_symbol")
    return append_new_bars(bars.select(*BAR_COLUMNS), store, work)


def saved_file_candidates(payloads: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Saved documents → (one bar per key from the smallest fetch id, rejects).

    Fits :class:`ohlcflow.streaming.ingest.StoreIngest`, which imports files as they arrive.
    """
    files = stage(payloads, f"{work}/files")
    parsed = stage(parse_payloads(merge_saved_lines(files)), f"{work}/parsed")
    return first_versions(payload_bars(parsed)), payload_rejects(parsed)


def import_saved_files(spark: SparkSession, folder: str, store: str, quarantine: str, work: str) -> DataFrame:
    """Imports a folder of saved quote documents; returns the appended rows.

    A file holds one JSON document, that document saved as a JSON string, or
    JSON lines to merge. The quarantine is replaced: it lists this import's rejects.
    """
    bars, rejects = saved_file_candidates(read_payload_files(spark, folder), work)
    rejects.write.mode("overwrite").parquet(quarantine)
    return append_new_bars(bars.select(*BAR_COLUMNS), store, work)


def import_csv_folder(spark: SparkSession, folder: str, store: str, quarantine: str, work: str) -> DataFrame:
    """Imports a folder of bar CSV files and accounts for every file.

    ``(file_path, line_count, skipped, bars, rejects, appended)``. Of several
    lines for one day of a symbol the first by file path and line is appended,
    unless the store has that day.
    """
    parsed = stage(parse_landing_lines(read_landing_files(spark, folder, work)), f"{work}/parsed")
    quarantine_line_rejects(landing_rejects(parsed), quarantine, work)
    skip, bad = F.col("skip"), F.col("reason").isNotNull()
    # One reading of the lines counts them for each file and for each symbol.
    counted = stage(
        parsed.groupingSets([["file_path"], ["symbol"]], "file_path", "symbol").agg(
            F.grouping("symbol").alias("of_file"),
            F.count("*").alias("line_count"),
            F.count_if(skip).alias("skipped"),
            F.count_if(~skip & ~bad).alias("bars"),
            F.count_if(~skip & bad).alias("rejects"),
        ),
        f"{work}/counted",
    )
    symbols = counted.where((F.col("of_file") == 0) & (F.col("bars") > 0)).select("symbol")
    first = first_landed(landing_bars(parsed), keep=("file_path",))
    appended = append_new_bars(first, store, work, symbols).groupBy("file_path").agg(F.count("*").alias("appended"))
    per_file = counted.where(F.col("of_file") == 1).drop("of_file", "symbol")
    return per_file.join(appended, "file_path", "left").fillna(0, ["appended"])


def append_headerless_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Appends CSV files without headers to a flat CSV table with one; returns the whole table as text.

    What the table held stays as it is. Running it again appends the folder again.
    """
    append_text_csv(read_headerless_csv(spark, folder, FLAT_BAR_COLUMNS), table)
    return read_headerless_csv(spark, table, FLAT_BAR_COLUMNS)


def merge_corrected_bars(table: DataFrame, store: str, quarantine: str, work: str) -> DataFrame:
    """Puts another tool's bars in place of every stored version of their days; returns the whole store.

    Columns are matched by name in any case and order. A row with a missing or
    unreadable value changes nothing and goes to the quarantine as JSON. If the
    table names a day twice, the row with the smallest values counts. Stored rows
    of other days stay as they are; folders of other symbols are not touched.
    """
    spark = table.sparkSession
    rows = table.select("*", F.to_json(F.struct("*")).alias("source_row"))
    conformed = stage(conform_bars(rows, keep=("source_row",)), f"{work}/conformed")
    complete = reduce(and_, [F.col(c).isNotNull() for c in BAR_COLUMNS])
    conformed.where(~complete).select("source_row").write.mode("overwrite").parquet(quarantine)
    corrected = conformed.where(complete).groupBy(*KEY_COLUMNS).agg(F.min(F.struct(*VALUE_COLUMNS)).alias("v"))
    corrected = corrected.select(*KEY_COLUMNS, "v.*")
    untouched = stored_bars_of(corrected, store, work).join(corrected.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti")
    replace_symbols(stage(untouched.unionByName(corrected), f"{work}/merged"), store)
    return read_store(spark, store)
