"""What the quote service delivered: every version of a bar, and the bars that daily runs missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcflow.plans.common import stage
from ohlcflow.plans.loads import PARSED_COLUMNS, quarantine_payload_rejects
from ohlcflow.schema import KEY_COLUMNS, VALUE_COLUMNS
from ohlcflow.session import run_dir
from ohlcflow.sources import tables
from ohlcflow.sources.payloads import parse_payloads, payload_bars


def bar_versions(bars: DataFrame) -> DataFrame:
    """The versions of each day's bar in the order in which they were fetched.

    ``(symbol, trade_date, version, open .. volume, valid_from, valid_to,
    deliveries)``. ``bars`` needs ``fetched_at`` and ``fetch_id``. Deliveries that
    follow each other with equal values are one version; values that return after
    a change are a new one. ``valid_to`` is NULL for the latest. Deliveries equal
    in time and id are ordered by their values, so the result doesn't depend on
    the order of reading. Everything runs on one shuffle by symbol and day.
    """
    values = F.struct(*VALUE_COLUMNS)
    fetched = Window.partitionBy(*KEY_COLUMNS).orderBy("fetched_at", "fetch_id", "v")
    delivered = bars.select(*KEY_COLUMNS, "fetched_at", "fetch_id", values.alias("v"))
    changed = delivered.withColumn("new", (~F.col("v").eqNullSafe(F.lag("v").over(fetched))).cast("long"))
    versions = changed.withColumn("version", F.sum("new").over(fetched)).groupBy(*KEY_COLUMNS, "version").agg(
        F.min("v").alias("v"), F.min("fetched_at").alias("valid_from"), F.count("*").alias("deliveries")
    )
    following = F.lead("valid_from").over(Window.partitionBy(*KEY_COLUMNS).orderBy("version"))
    return versions.select(*KEY_COLUMNS, "version", "v.*", "valid_from", following.alias("valid_to"), "deliveries")


def revision_history(payloads: DataFrame, table: str, quarantine: str, work: str) -> DataFrame:
    """Writes every version of every delivered bar as a new Parquet table and returns it.

    Rejected payloads and bars go to the quarantine.
    """
    parsed = stage(parse_payloads(payloads).select(*PARSED_COLUMNS), f"{work}/parsed")
    quarantine_payload_rejects(parsed, quarantine)
    return stage(bar_versions(payload_bars(parsed, keep=("fetched_at",))), table)


def run_misses(tickers: DataFrame, payloads: DataFrame, work: str) -> DataFrame:
    """Tickers whose bar of the day did not arrive in a daily run: ``(run_date, symbol, requests, reason, found_in)``.

    A run expects every ticker listed on its day. ``reason`` is ``not_requested``,
    why the run's latest response for the ticker was rejected, or ``no_bar``.
    ``found_in`` is the smallest fetch id of any run whose response holds the
    missing bar, NULL if none does. Payloads are parsed once, without their prices.
    """
    day = F.when(F.col("bar_ok"), F.col("trade_date"))
    entries = stage(
        parse_payloads(payloads).select(
            F.col("requested_symbol").alias("symbol"), "run_date", "fetched_at", "fetch_id", "reason", day.alias("day")
        ),
        f"{work}/entries",
    )
    requests = payloads.groupBy("run_date", F.col("requested_symbol").alias("symbol")).agg(F.count("*").alias("requests"))
    answers = entries.groupBy("run_date", "symbol").agg(
        F.max_by("reason", F.struct("fetched_at", "fetch_id")).alias("rejected"),
        F.coalesce(F.bool_or(F.col("day") == F.col("run_date")), F.lit(False)).alias("supplied"),
    )
    # Run days are bounded by the calendar, so they travel with the plan.
    days = sorted(row[0] for row in payloads.select("run_date").distinct().collect() if row[0])
    runs = F.filter(
        F.array(*[F.lit(d) for d in days]).cast("array<date>"),
        lambda d: (d >= F.col("listed_on")) & (F.col("delisted_on").isNull() | (d <= F.col("delisted_on"))),
    )
    expected = tickers.select("symbol", F.explode(runs).alias("run_date"))
    missed = (
        expected.join(requests, ["run_date", "symbol"], "left").join(answers, ["run_date", "symbol"], "left")
        .where(~F.coalesce("supplied", F.lit(False)))
    )
    holders = entries.where(F.col("day").isin(days)).groupBy("symbol", F.col("day").alias("run_date")).agg(
        F.min("fetch_id").alias("found_in")
    )
    return missed.join(holders, ["run_date", "symbol"], "left").select(
        "run_date", "symbol", F.coalesce("requests", F.lit(0)).alias("requests"),
        F.when(F.col("requests").isNull(), "not_requested").otherwise(F.coalesce("rejected", F.lit("no_bar"))).alias("reason"),
        "found_in",
    )


def run_bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each day's bar, with the time during which it was the latest known."""
    work = run_dir(spark, "revisions")
    return revision_history(tables.quote_payloads(spark, data_dir), f"{work}/versions", f"{work}/quarantine", work)


def run_daily_run_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars that daily runs missed, why, and which saved response holds them."""
    return run_misses(tables.tickers(spark, data_dir), tables.quote_payloads(spark, data_dir), run_dir(spark, "misses"))
