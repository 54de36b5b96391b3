"""Where jobs keep the files they write.

Jobs that write a store, a report or a quarantine and read it back place
their output under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), each run in a fresh sub-folder, so that any
executor can read what another wrote and a lost executor loses nothing.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting (a laptop or a unit test) gets a
    fresh temporary folder, which is then also registered as the session's
    checkpoint folder. A cluster session without it is an error: a folder on
    one machine is invisible to the others.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="ohlcflow-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder for one run of a job."""
    return f"{shared_dir(spark)}/ohlcflow/{label}-{uuid.uuid4().hex[:12]}"


def small_batches(spark: SparkSession, size: int = 1 << 22) -> None:
    """Hand texts to Python some megabytes at a time, however long they are; the session keeps the setting.

    Without it a batch has 10,000 rows, which for long texts take much memory in
    the executor and in its Python workers at once.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session has another value for one setting in here."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def bundled_listing(spark: SparkSession):
    """Lists many folders in a few tasks for each core instead of one task for each folder.

    Starting a task takes longer than listing a folder, and a store has one for each symbol.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    return setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks))


def many_files_a_task(spark: SparkSession):
    """Lets one task read many small files.

    Spark counts each file as 4 MB more than it holds, which gives a folder of small
    files hundreds of tasks. Each of them writes a file, which later steps have to open again.
    """
    return setting(spark, "spark.sql.files.openCostInBytes", "128k")
