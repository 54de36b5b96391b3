"""Merging the small files that daily appends leave."""

from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from ohlcflow.schema import BAR_SCHEMA
from ohlcflow.sinks.store import append_store, data_files, file_manifest, merge_small_files
from ohlcflow.sources.store import read_store


@pytest.fixture
def store(spark, tmp_path):
    """Seven appends to two symbols, two to a third."""
    path = str(tmp_path / "store")
    for day in range(7):
        symbols = ["A&B+.X", "0500", "ü %26"][: 3 if day < 2 else 2]
        rows = [(s, date(2024, 1, 1) + timedelta(day), 1.5, None, 1e-7, float(day), None if day == 3 else day) for s in symbols] * 2
        append_store(spark.createDataFrame(rows, BAR_SCHEMA).coalesce(1), path)
    return path


def rows_of(spark, path):
    return sorted(map(tuple, read_store(spark, path).collect()), key=repr)


def test_only_crowded_folders_are_rewritten(spark, store, tmp_path):
    before, files = rows_of(spark, store), {r.file_path for r in data_files(spark, store).collect()}
    found = {tuple(row) for row in merge_small_files(spark, store, str(tmp_path / "one")).collect()}
    assert found == {("A&B+.X", 7, 1, 14), ("0500", 7, 1, 14), ("ü %26", 2, 2, 4)}
    assert rows_of(spark, store) == before
    after = {r.file_path for r in data_files(spark, store).collect()}
    assert len(after & files) == 2
    assert {tuple(row) for row in merge_small_files(spark, store, str(tmp_path / "two")).collect()} == {(s, b, b, n) for s, _, b, n in found}
    assert {r.file_path for r in data_files(spark, store).collect()} == after


def test_no_row_is_lost_when_stopped_midway(spark, store, tmp_path, monkeypatch):
    before, work = rows_of(spark, store), str(tmp_path / "work")

    def stopped(self, path, *args, **kwargs):
        """One folder is gone and the other not yet rewritten."""
        for part in (tmp_path / "store" / "symbol=0500").iterdir():
            part.unlink()
        raise RuntimeError("stopped")

    monkeypatch.setattr(DataFrameWriter, "csv", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        merge_small_files(spark, store, work)
    monkeypatch.undo()
    assert rows_of(spark, store) != before
    merge_small_files(spark, store, work)
    assert rows_of(spark, store) == before


def test_files_without_rows_are_listed(spark, store, tmp_path):
    (tmp_path / "store" / "symbol=EMPTY").mkdir()
    (tmp_path / "store" / "symbol=EMPTY" / "part-0.csv").write_text("trade_date,open,high,low,close,volume\n")
    assert {(r.symbol, r.files, r.row_count) for r in file_manifest(spark, store).collect()} >= {("EMPTY", 1, 0), ("0500", 7, 14)}


def test_many_folders_are_written_by_several_tasks_and_listed_by_few(spark, tmp_path):
    path = str(tmp_path / "many")
    append_store(spark.createDataFrame([(f"S{i}", date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1) for i in range(40)], BAR_SCHEMA), path)
    assert len({file.name.split("-")[1] for file in (tmp_path / "many").glob("symbol=*/part-*")}) > 1
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        assert read_store(spark, path).count() == data_files(spark, path).count() == 40
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = spark.sparkContext.statusTracker()
    stages = [jobs.getStageInfo(s) for job in jobs.getJobIdsForGroup("listing") for s in jobs.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) < 40
