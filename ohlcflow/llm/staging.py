"""Results that several later steps read, written once to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ohlcflow.plans.common import remove_folder
from ohlcflow.session import run_dir


class Staging:
    """One run's folder for intermediate tables.

    Each table is written as Parquet where every executor can read it, which
    cuts the lineage: a lost executor costs no more than its running tasks.
    """

    def __init__(self, spark, label: str):
        self.spark, self.folder, self.count = spark, run_dir(spark, label), 0
        self.kept: dict[DataFrame, str] = {}

    def keep(self, frame: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count:03d}"
        frame.write.parquet(path)
        table = self.spark.read.schema(frame.schema).parquet(path)
        self.kept[table] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Free the disk of tables kept here that nothing reads any more."""
        for table in tables:
            remove_folder(self.spark, self.kept.pop(table))
