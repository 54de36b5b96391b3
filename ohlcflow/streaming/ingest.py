"""Keeping the store and derived views current from a stream of arriving files.

A Structured Streaming query reads newly landed files (payload records or
landing CSV lines) and hands each micro-batch to :class:`StoreIngest` through
``foreachBatch``. Per batch it

1. parses the batch and quarantines rejects;
2. drops keys the store already holds, keeps one bar of every other key (the
   earliest document or line in the batch wins) and writes the new rows to a batch
   log ``<work>/batches/<batch_id>`` (overwritten, so a re-run batch rewrites it);
3. appends to the store those logged rows the store still lacks, so a batch
   re-run after a failure never appends twice;
4. advances each incremental view to version ``batch_id`` from its previous
   version and the batch's new rows;
5. removes what it staged on the way, so that a long-running stream keeps the
   store, the log of new rows and a few versions of each view, and nothing else.

No Spark state is kept for deduplication: payloads carry whole histories, so
old dates are normal and a watermark would drop real bars. The store itself
is the state, and the checkpoint records which files each batch consumed, so
a stopped query restarts where it left off.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ohlcflow.operators.topk import latest
from ohlcflow.operators.watchlist import default_watchlist, listed_ranks
from ohlcflow.plans.common import read_committed, remove_folder, stage
from ohlcflow.plans.loads import PARSED_COLUMNS, new_keys_only, stored_bars_of
from ohlcflow.plans.reports import report_order, report_rows
from ohlcflow.schema import BAR_COLUMNS, BAR_SCHEMA, LANDING_LINE_SCHEMA, PAYLOAD_SCHEMA, REPORT_COLUMNS
from ohlcflow.sinks.store import append_store
from ohlcflow.sources.landing import first_landed, landing_bars, landing_rejects, parse_landing_lines
from ohlcflow.sources.payloads import first_versions, parse_payloads, payload_bars, payload_rejects


def payload_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Quote payload records landing as Parquet files under ``landing``."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def landing_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing CSV lines ``(file_path, line_no, line)`` arriving as Parquet files."""
    reader = spark.readStream.schema(LANDING_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def payload_candidates(batch: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Payload batch → (one bar per key from the smallest fetch id, rejects).

    The batch is parsed once and staged under ``work``; both outputs read the staged copy.
    """
    parsed = stage(parse_payloads(batch).select(*PARSED_COLUMNS), f"{work}/parsed")
    return first_versions(payload_bars(parsed)), payload_rejects(parsed)


def landing_candidates(batch: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Landing batch → (valid bars with their file and line, rejects), parsed once."""
    parsed = stage(parse_landing_lines(batch), f"{work}/parsed")
    return landing_bars(parsed), landing_rejects(parsed)


class IncrementalView:
    """A result kept current batch by batch.

    Versions take turns in KEPT folders, so their number never grows. A version
    counts once its number is written beside it, which happens last: a reader
    gets the newest complete one, also while the next is being written and
    between a crash and the restart. A reader has until KEPT - 1 further batches
    have ended to finish with the version that it was given.

    Subclasses say how to build the view from the starting store and how to
    merge a batch's new rows into the previous version; both must be
    mergeable (sums, counts, top-k), so a batch costs its own size plus the
    view's, never a rescan of the store.
    """

    KEPT = 3

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def build(self, bars: DataFrame) -> DataFrame:
        raise NotImplementedError

    def merge(self, state: DataFrame, new_bars: DataFrame) -> DataFrame:
        raise NotImplementedError

    def present(self, state: DataFrame) -> DataFrame:
        return state

    def _write(self, state: DataFrame, version: int) -> None:
        folder = f"{self.path}/{version % self.KEPT}"
        state.write.mode("overwrite").parquet(f"{folder}/state")
        number = state.sparkSession.range(1).select(F.lit(version).cast("long").alias("version"))
        number.write.mode("overwrite").parquet(f"{folder}/version")

    def _complete(self, spark: SparkSession) -> dict[int, str]:
        """The folder of each complete version, by its number."""
        found = {}
        for place in range(self.KEPT):
            number = read_committed(spark, f"{self.path}/{place}/version")
            if number is not None:
                found[number.first().version] = f"{self.path}/{place}/state"
        return found

    def start(self, bars: DataFrame) -> None:
        """Writes version -1 from the starting store unless there is a version already."""
        if not self._complete(bars.sparkSession):
            self._write(self.build(bars), -1)

    def advance(self, spark: SparkSession, batch_id: int, new_bars: DataFrame) -> None:
        """Writes version ``batch_id``; a batch that is run again writes it again."""
        previous = self._complete(spark).get(batch_id - 1)
        if previous is None:
            raise RuntimeError(f"view {self.path} has no version {batch_id - 1}")
        self._write(self.merge(spark.read.parquet(previous), new_bars), batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The newest complete version, presented."""
        complete = self._complete(spark)
        if not complete:
            raise RuntimeError(f"view {self.path} has no complete version")
        return self.present(spark.read.parquet(complete[max(complete)]))


class VolumeTrendView(IncrementalView):
    """Mean volume per trading day as exact running sums and counts."""

    def build(self, bars: DataFrame) -> DataFrame:
        return bars.groupBy("trade_date").agg(
            F.coalesce(F.sum("volume"), F.lit(0)).cast("decimal(38,0)").alias("total"),
            F.count("volume").alias("n"),
        )

    def merge(self, state: DataFrame, new_bars: DataFrame) -> DataFrame:
        return state.unionByName(self.build(new_bars)).groupBy("trade_date").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")
        )

    def present(self, state: DataFrame) -> DataFrame:
        return state.select(
            F.col("trade_date").alias("Date"),
            F.when(F.col("n") > 0, F.col("total").cast("double") / F.col("n")).alias("AverageVolume"),
        )


class WatchlistReportView(IncrementalView):
    """The newest ``k`` watchlist bars; the top-k of a union is the top-k of the parts' top-k."""

    def __init__(self, path: str, watchlists: DataFrame, k: int = 150):
        super().__init__(path)
        self.ranks = listed_ranks(default_watchlist(watchlists))
        self.k = k

    def build(self, bars: DataFrame) -> DataFrame:
        return latest(report_rows(bars, self.ranks), self.k, report_order()).select(*REPORT_COLUMNS)

    def merge(self, state: DataFrame, new_bars: DataFrame) -> DataFrame:
        return latest(state.unionByName(self.build(new_bars)), self.k, report_order())

    def present(self, state: DataFrame) -> DataFrame:
        return state.orderBy(*report_order())


class StoreIngest:
    """``foreachBatch`` handler appending each batch's new bars to the store exactly once.

    ``candidates`` turns a batch into bars and rejects. The bars are one for each key, or
    landed lines with ``file_path`` and ``line_no``, of which the first of a key counts.
    Nearly all landed lines are stored already, so these are dropped before the first is sought.
    """

    def __init__(self, store: str, work: str, quarantine: str,
                 candidates: Callable[[DataFrame, str], tuple[DataFrame, DataFrame]],
                 views: Sequence[IncrementalView] = ()):
        self.store = store
        self.work = work.rstrip("/")
        self.quarantine = quarantine.rstrip("/")
        self.candidates = candidates
        self.views = list(views)

    def batch_log(self, batch_id: int) -> str:
        return f"{self.work}/batches/{batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = f"{self.work}/attempts/{batch_id}-{uuid.uuid4().hex}"
        logged = read_committed(spark, self.batch_log(batch_id))
        if logged is None:
            bars, rejects = self.candidates(batch, attempt)
            rejects.write.mode("overwrite").parquet(f"{self.quarantine}/batch={batch_id}")
            landed = "line_no" in bars.columns
            if not landed:
                bars = stage(bars.select(*BAR_COLUMNS), f"{attempt}/candidates")
            fresh = new_keys_only(bars, stored_bars_of(bars, self.store, attempt))
            if landed:
                fresh = first_landed(fresh).select(*BAR_COLUMNS)
            fresh.write.mode("overwrite").parquet(self.batch_log(batch_id))
            pending = spark.read.parquet(self.batch_log(batch_id))
        else:
            # A retried batch: append only what the earlier attempt did not.
            pending = stage(new_keys_only(logged, stored_bars_of(logged, self.store, attempt)), f"{attempt}/bars")
        append_store(pending, self.store)
        logged = spark.read.parquet(self.batch_log(batch_id))
        for view in self.views:
            view.advance(spark, batch_id, logged)
        remove_folder(spark, attempt)

    def appended(self, spark: SparkSession) -> DataFrame:
        """Every row appended by the stream so far.

        A batch starts only when the one before has ended, so at most the newest
        log can be half written; it does not count.
        """
        logs = f"{self.work}/batches"
        number = F.regexp_extract("_metadata.file_path", r"/batches/(\d+)/[^/]*$", 1).cast("long")
        try:
            rows = spark.read.schema(BAR_SCHEMA).option("recursiveFileLookup", True).parquet(logs).withColumn("batch", number)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return spark.createDataFrame([], BAR_SCHEMA)
        newest = rows.agg(F.max("batch")).first()[0]
        if newest is not None and read_committed(spark, self.batch_log(newest)) is None:
            rows = rows.where(F.col("batch") < newest)
        return rows.select(*BAR_COLUMNS)


def run_ingest(stream: DataFrame, ingest: StoreIngest, checkpoint: str, starting_bars: DataFrame | None = None,
               available_now: bool = True):
    """Starts (or restarts from ``checkpoint``) the ingest query.

    With ``available_now`` it processes every file landed so far and stops;
    otherwise it keeps running and the caller owns the returned query.
    Views are initialised from ``starting_bars`` on the first start.
    """
    if starting_bars is not None:
        for view in ingest.views:
            view.start(starting_bars)
    writer = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
