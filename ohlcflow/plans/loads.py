"""Loading bars into the symbol-partitioned store.

* full load: every payload's whole history; the newest fetched version of a
  day wins; only the symbols that arrive are replaced;
* daily load: one run day's new bars, appended; safe to rerun, because keys
  already stored are skipped and the stored bar wins;
* backfill: the daily load replayed for every run day, resumable;
* landing import: bar CSV files of mixed layouts, appended the same way;
* compaction: one row per symbol and day, conflicting copies quarantined.

Rejected payloads, bars and lines go to a quarantine folder with a reason
instead of failing the load. Work that feeds two outputs is staged once as
Parquet in the shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.operators.quality import compaction_split
from ohlcflow.plans.common import as_date, latest_run_date, stage
from ohlcflow.schema import BAR_COLUMNS, BAR_SCHEMA, FLAT_BAR_SCHEMA, KEY_COLUMNS
from ohlcflow.sinks.store import append_store, create_csv, overwrite_store, replace_symbols
from ohlcflow.sources.landing import first_landed, landing_bars, landing_rejects, parse_landing_lines
from ohlcflow.sources.payloads import (
    first_versions,
    latest_versions,
    parse_payloads,
    payload_bars,
    payload_rejects,
)
from ohlcflow.sources.store import read_csv, read_store

# Columns kept when parsed payloads are staged: everything but the raw document.
PARSED_COLUMNS = [
    "fetch_id", "requested_symbol", "run_date", "fetched_at", "reason", "symbol", "date_key",
    "trade_date", "open", "high", "low", "close", "volume", "bar_ok",
]


def _stage_parsed(payloads: DataFrame, work: str) -> DataFrame:
    return stage(parse_payloads(payloads).select(*PARSED_COLUMNS), f"{work}/parsed")


def quarantine_payload_rejects(parsed: DataFrame, quarantine: str) -> None:
    """Writes the rejects of parsed payloads, partitioned by run day.

    Only the run days present are replaced, so loading a day again replaces
    that day's rejects instead of listing them twice.
    """
    (
        payload_rejects(parsed, keep=("run_date",))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(quarantine)
    )


def quarantine_line_rejects(rejects: DataFrame, quarantine: str, work: str) -> None:
    """Adds rejected landing lines not quarantined yet (keyed by file and line)."""
    spark = rejects.sparkSession
    try:
        known = spark.read.parquet(quarantine).select("file_path", "line_no")
        rejects = rejects.join(known, ["file_path", "line_no"], "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    stage(rejects, f"{work}/new_rejects").write.mode("append").parquet(quarantine)


def new_keys_only(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Bars whose ``(symbol, trade_date)`` the store does not hold yet (a left anti-join).

    Stored keys are made distinct first; the partial aggregation collapses a
    day stored many times before the shuffle, and its hash partitioning on
    the key is the one the join needs.
    """
    return bars.join(stored.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_anti")


def stored_bars_of(bars: DataFrame, store: str, work: str) -> DataFrame:
    """Stored bars of the symbols present in ``bars``.

    The symbols are staged under ``work``, so their size is known: a list small
    enough to broadcast also prunes the store's folders at run time, a longer
    one is joined by a shuffle. Nothing is collected.
    """
    symbols = stage(bars.select("symbol").distinct(), f"{work}/symbols")
    # Folders are pruned only by a side that has a filter; this one keeps every symbol.
    return read_store(bars.sparkSession, store).join(symbols.where(F.col("symbol") >= ""), "symbol", "left_semi")


def append_new_bars(bars: DataFrame, store: str, work: str, symbols: DataFrame | None = None) -> DataFrame:
    """Appends the bars whose keys the store lacks; returns them with all their columns.

    They are staged before the append, so the store is never read while it is
    being written, and a rerun appends nothing. ``symbols`` holds the symbols of
    ``bars`` where they are known already; then ``bars`` are worked out only once
    and needn't be staged before the comparison.
    """
    if symbols is None:
        symbols = bars = stage(bars, f"{work}/candidates")
    appended = stage(new_keys_only(bars, stored_bars_of(symbols, store, work)), f"{work}/appended")
    append_store(appended, store)
    return appended


def full_history_load(payloads: DataFrame, store: str, quarantine: str, work: str) -> DataFrame:
    """Loads every payload's whole history, replacing only the symbols that arrive.

    Per ``(symbol, trade_date)`` the bar of the payload fetched last wins (ties
    to the larger fetch id), so a later reload replaces provisional values.
    Returns the stored content of the loaded symbols.
    """
    parsed = _stage_parsed(payloads, work)
    quarantine_payload_rejects(parsed, quarantine)
    loaded = latest_versions(payload_bars(parsed, keep=("fetched_at",)))
    replace_symbols(loaded, store)
    return stored_bars_of(payload_bars(parsed), store, work).select(*BAR_COLUMNS)


def history_bars(payloads: DataFrame) -> DataFrame:
    """What a full load stores: one bar per key from the newest fetched payload."""
    return latest_versions(payload_bars(parse_payloads(payloads), keep=("fetched_at",)))


def daily_candidates(parsed: DataFrame) -> DataFrame:
    """Bars of the run day itself, one per key from the smallest fetch id."""
    todays = payload_bars(parsed, keep=("run_date",)).where(F.col("trade_date") == F.col("run_date"))
    return first_versions(todays)


def daily_load(payloads: DataFrame, store: str, quarantine: str, work: str,
               day: dt.date | str | None = None) -> DataFrame:
    """Appends one run day's new bars to the store; returns the appended rows.

    ``day`` defaults to the largest ``run_date`` among the payloads, never
    the clock. Only payloads of that run and bars dated that day count; keys
    the store already has are skipped, so a rerun appends nothing.
    """
    day = as_date(day) or latest_run_date(payloads)
    spark = payloads.sparkSession
    if day is None:
        return spark.createDataFrame([], read_store(spark, store).schema)
    parsed = _stage_parsed(payloads.where(F.col("run_date") == F.lit(day)), work)
    quarantine_payload_rejects(parsed, quarantine)
    return append_new_bars(daily_candidates(parsed).select(*BAR_COLUMNS), store, work)


def backfill(payloads: DataFrame, store: str, quarantine: str, work: str, progress: str,
             days_per_batch: int | None = 1) -> DataFrame:
    """Replays the daily load for every run day not yet done, oldest first.

    A day's load only appends bars dated that day, so days never compete for a
    key: the payloads are parsed and compared with the store once, and then
    each day is appended and recorded in ``progress`` before the next. A stopped
    replay resumes from the first unfinished day. ``days_per_batch`` appends
    several days at a time, None all of them. Returns the rows appended by this call.
    """
    spark = payloads.sparkSession
    days = payloads.select("run_date").where(F.col("run_date").isNotNull()).distinct()
    try:
        days = days.join(spark.read.parquet(progress), "run_date", "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    pending = sorted(r[0] for r in days.collect())
    todays = parse_payloads(payloads.where(F.col("run_date").isin(pending))).select(*PARSED_COLUMNS)
    # Of the long histories only rejects and the run day's own bars are needed.
    parsed = stage(todays.where(~F.col("bar_ok") | (F.col("trade_date") == F.col("run_date"))), f"{work}/parsed")
    quarantine_payload_rejects(parsed, quarantine)
    candidates = stage(daily_candidates(parsed).select(*BAR_COLUMNS), f"{work}/candidates")
    # Candidates are dated on pending days, so the rest of the stored history needn't be compared.
    stored = stored_bars_of(candidates, store, work).where(F.col("trade_date").isin(pending))
    # One folder a day, so that each day's append reads its own rows only.
    by_day = new_keys_only(candidates, stored).hint("rebalance", "trade_date")
    by_day.write.partitionBy("trade_date").parquet(f"{work}/appended")
    fresh = spark.read.schema(BAR_SCHEMA).parquet(f"{work}/appended").select(*BAR_COLUMNS)
    size = days_per_batch or max(len(pending), 1)
    for i in range(0, len(pending), size):
        batch = pending[i:i + size]
        append_store(fresh.where(F.col("trade_date").isin(batch)), store)
        done = spark.range(1).select(F.explode(F.array(*[F.lit(day) for day in batch])).alias("run_date"))
        done.coalesce(1).write.mode("append").parquet(progress)
    return fresh


def landing_import(lines: DataFrame, store: str, quarantine: str, work: str) -> DataFrame:
    """Imports landing CSV lines of all layouts; returns the appended bars.

    One bar per key, from the smallest file path then line number; keys the
    store holds are skipped, so importing the same files again appends nothing.
    """
    parsed = stage(parse_landing_lines(lines), f"{work}/parsed")
    quarantine_line_rejects(landing_rejects(parsed), quarantine, work)
    candidates = first_landed(landing_bars(parsed))
    return append_new_bars(candidates.select(*BAR_COLUMNS), store, work)


def compact_store(bars: DataFrame, store: str, quarantine: str) -> DataFrame:
    """Writes a compacted store (one row per key) and quarantines conflicting keys' rows.

    The quarantine is replaced: it lists the conflicts of this compaction.
    """
    compacted, conflicts = compaction_split(bars)
    conflicts.write.mode("overwrite").parquet(quarantine)
    overwrite_store(compacted, store)
    return read_store(bars.sparkSession, store)


def export_payload_csv(payloads: DataFrame, path: str) -> DataFrame:
    """Writes the valid bars of payloads as a new flat header CSV folder and reads it back.

    Fails, leaving an existing folder unchanged, when ``path`` exists.
    """
    bars = payload_bars(parse_payloads(payloads)).select(
        F.col("symbol").alias("Symbol"), F.col("trade_date").alias("Date"),
        F.col("open").alias("Open"), F.col("high").alias("High"), F.col("low").alias("Low"),
        F.col("close").alias("Close"), F.col("volume").alias("Volume"),
    )
    create_csv(bars, path)
    return read_csv(payloads.sparkSession, path, FLAT_BAR_SCHEMA)

