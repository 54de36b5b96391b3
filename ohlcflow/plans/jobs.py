"""Runnable jobs over a data folder: loads, storage round trips and the daily run.

Each ``run_*`` function takes a session and a data folder holding the input
tables, works in a fresh folder under the shared checkpoint folder, and
returns what the job left behind, read back from the files it wrote. The
stores they load start as a copy of the data folder's ``bar_store``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.operators.topk import bar_order, preview
from ohlcflow.plans import loads
from ohlcflow.plans.reports import profit_loss_report
from ohlcflow.schema import BAR_COLUMNS, REPORT_SCHEMA
from ohlcflow.session import run_dir
from ohlcflow.sinks.store import (
    file_manifest,
    overwrite_store,
    payload_documents,
    publish,
    write_payload_documents,
)
from ohlcflow.sources import tables
from ohlcflow.sources.fetch import quote_requests
from ohlcflow.sources.store import read_payload_documents, read_published, read_store

STORE_PREVIEW_SQL = """
SELECT * FROM bar_store
ORDER BY symbol ASC, trade_date DESC, open ASC NULLS FIRST, high ASC NULLS FIRST,
         low ASC NULLS FIRST, close ASC NULLS FIRST, volume ASC NULLS FIRST
LIMIT 20
"""

STORE_ROUND_TRIP_SQL = "SELECT symbol, trade_date, open, high, low, close, volume FROM bar_store"

STORE_COMPACTION_SQL = """
SELECT DISTINCT symbol, trade_date, open, high, low, close, volume FROM bar_store b
WHERE (SELECT count(*) FROM (
         SELECT DISTINCT open, high, low, close, volume FROM bar_store c
         WHERE c.symbol = b.symbol AND c.trade_date = b.trade_date)) = 1
"""

def as_uri(path: str) -> str:
    """A path with a file-system scheme; plain paths become ``file://`` URIs."""
    return path if re.match(r"[A-Za-z][A-Za-z0-9+.-]+:", path) else f"file://{path}"


def seeded_store(spark: SparkSession, data_dir: str, work: str) -> str:
    """A new store under ``work`` holding all of the data folder's bar_store."""
    store = f"{work}/store"
    overwrite_store(tables.bar_store(spark, data_dir), store)
    return store


def run_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all stored bars to a new partitioned CSV store and scans it back."""
    work = run_dir(spark, "round-trip")
    overwrite_store(tables.bar_store(spark, data_dir), f"{work}/store")
    return read_store(spark, f"{work}/store")


def run_store_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces a store holding bar_store with the full history of all payloads."""
    work = run_dir(spark, "overwrite")
    store = seeded_store(spark, data_dir, work)
    overwrite_store(loads.history_bars(tables.quote_payloads(spark, data_dir)), store)
    return read_store(spark, store)


def run_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and rows per symbol folder after writing the store."""
    work = run_dir(spark, "manifest")
    overwrite_store(tables.bar_store(spark, data_dir), f"{work}/store")
    return file_manifest(spark, f"{work}/store")


def run_full_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads every payload's history into a store, replacing only arriving symbols."""
    work = run_dir(spark, "full-load")
    store = seeded_store(spark, data_dir, work)
    return loads.full_history_load(
        tables.quote_payloads(spark, data_dir), store, f"{work}/quarantine", work
    )


def run_daily_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the latest run day's new bars to the store."""
    work = run_dir(spark, "daily-load")
    store = seeded_store(spark, data_dir, work)
    return loads.daily_load(tables.quote_payloads(spark, data_dir), store, f"{work}/quarantine", work)


def run_daily_load_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the daily load for every run day, oldest first."""
    work = run_dir(spark, "backfill")
    store = seeded_store(spark, data_dir, work)
    return loads.backfill(
        tables.quote_payloads(spark, data_dir), store, f"{work}/quarantine", work, f"{work}/progress"
    )


def run_landing_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imports the landing CSV files into the store."""
    work = run_dir(spark, "landing-import")
    store = seeded_store(spark, data_dir, work)
    return loads.landing_import(tables.landing_files(spark, data_dir), store, f"{work}/quarantine", work)


def run_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrites the store with one row per symbol and day."""
    work = run_dir(spark, "compaction")
    return loads.compact_store(tables.bar_store(spark, data_dir), f"{work}/store", f"{work}/quarantine")


def run_payload_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the valid bars of all payloads as one new flat CSV folder."""
    work = run_dir(spark, "export")
    return loads.export_payload_csv(tables.quote_payloads(spark, data_dir), f"{work}/bars")


def run_payload_documents_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes each loaded symbol's bars as one payload-shaped JSON file and reads them back."""
    work = run_dir(spark, "documents")
    docs = payload_documents(loads.history_bars(tables.quote_payloads(spark, data_dir)))
    write_payload_documents(docs, f"{work}/documents")
    back = read_payload_documents(spark, f"{work}/documents")
    series = F.try_variant_get(F.parse_json("document"), "$['Time Series (Daily)']", "map<string,variant>")
    return back.select("symbol", F.size(series).cast("long").alias("bar_count"), "document")


def run_published_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the watchlist report to a URI and reads it back from there."""
    uri = as_uri(f"{run_dir(spark, 'publish')}/report")
    report = profit_loss_report(tables.bar_store(spark, data_dir), tables.watchlists(spark, data_dir), 150)
    publish(report, uri)
    return read_published(spark, uri, REPORT_SCHEMA)


def refresh_and_publish(payloads: DataFrame, watchlists: DataFrame, store: str, target_uri: str,
                        work: str, day=None) -> DataFrame:
    """The daily run: load the day's bars, recompute the report, publish it.

    Returns the published report read back from ``target_uri``.
    """
    loads.daily_load(payloads, store, f"{work}/quarantine", work, day)
    spark = payloads.sparkSession
    report = profit_loss_report(read_store(spark, store), watchlists, 150)
    publish(report, target_uri, "overwrite")
    return read_published(spark, target_uri, REPORT_SCHEMA)


def run_refresh_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily load, report and publish over a store seeded with bar_store."""
    work = run_dir(spark, "refresh")
    store = seeded_store(spark, data_dir, work)
    return refresh_and_publish(
        tables.quote_payloads(spark, data_dir), tables.watchlists(spark, data_dir), store,
        as_uri(f"{work}/published/report"), work,
    )


def run_store_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 stored bars by symbol, newest day first."""
    order = [F.col("symbol").asc()] + bar_order("trade_date", None)
    return preview(tables.bar_store(spark, data_dir).select(*BAR_COLUMNS), 20, order)


def run_quote_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One compact daily-history request URL per ticker."""
    return quote_requests(tables.tickers(spark, data_dir), output_size="compact")
