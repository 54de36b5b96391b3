"""Parsing the raw feeds: quote payloads and landing CSV lines.

These jobs turn the two raw inputs into typed bars and quarantine lists,
the first step of every load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ohlcflow.sources import tables
from ohlcflow.sources.landing import landing_bars, landing_rejects, parse_landing_lines
from ohlcflow.sources.payloads import merge_json_lines, parse_payloads, payload_bars, payload_rejects


def run_payload_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid bar of every quote payload, symbol taken from the response."""
    return payload_bars(parse_payloads(tables.quote_payloads(spark, data_dir)))


def run_payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads and single bars that could not load, each with one reason."""
    return payload_rejects(parse_payloads(tables.quote_payloads(spark, data_dir)))


def run_json_lines_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload bodies read as JSON lines and merged key by key, last line winning."""
    return merge_json_lines(tables.quote_payloads(spark, data_dir))


def run_landing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid landing CSV line as a typed bar."""
    return landing_bars(parse_landing_lines(tables.landing_files(spark, data_dir)))


def run_landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines that are neither bars nor skippable, with the reason."""
    return landing_rejects(parse_landing_lines(tables.landing_files(spark, data_dir)))
