"""Helpers shared by the jobs: staging to the shared folder, reading finished writes and day selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def stage(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` once as Parquet under ``path`` and returns a scan of it.

    Used where one computed frame feeds several outputs (bars and rejects,
    new rows and the append): the work runs once, the lineage is cut, and
    an executor lost later recomputes from the written files only.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_committed(spark: SparkSession, path: str) -> DataFrame | None:
    """A committed Parquet folder, or None when it does not exist or its write was cut short.

    Files may lie in a folder whose write never ended; only the marker that
    Spark leaves last tells that they are all there.
    """
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return None
        raise


def remove_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the calling job has made itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def latest_run_date(payloads: DataFrame) -> dt.date | None:
    """The largest ``run_date`` among payloads (a single value; reads one column)."""
    return payloads.agg(F.max("run_date")).first()[0]


def as_date(day) -> dt.date | None:
    if day is None or isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))

