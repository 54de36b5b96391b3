"""Imports from a replayed service, saved files, CSV folders and another tool's table, on made-up bars."""

import datetime as dt
import json

import pytest

from ohlcflow.plans import imports, loads
from ohlcflow.schema import BAR_SCHEMA, PAYLOAD_SCHEMA
from ohlcflow.session import setting
from ohlcflow.sinks.store import overwrite_store
from ohlcflow.sources.fetch import FileTransport, quote_requests
from ohlcflow.sources.landing import read_landing_files
from ohlcflow.sources.payloads import payload_file_stream
from ohlcflow.sources.store import read_store
from ohlcflow.streaming.ingest import StoreIngest, run_ingest

DAY = dt.date(2024, 1, 2)


def document(symbol, *days, price="1"):
    fields = {"1. open": price, "2. high": price, "3. low": price, "4. close": price, "5. volume": "7"}
    return {"Meta Data": {"2. Symbol": symbol}, "Time Series (Daily)": {d: fields for d in days}}


@pytest.fixture
def store(spark, tmp_path):
    bars = [("AAA", DAY, 5.0, 5.0, 5.0, 5.0, 5), ("AAA", DAY, 6.0, 6.0, 6.0, 6.0, 6), ("BBB", DAY, 5.0, 5.0, 5.0, 5.0, None)]
    overwrite_store(spark.createDataFrame(bars, BAR_SCHEMA), f"{tmp_path}/store")
    return f"{tmp_path}/store"


def keys(df):
    return sorted((r.symbol, str(r.trade_date), r.open) for r in df.collect())


def test_downloads_are_saved_and_loaded(spark, store, tmp_path):
    for symbol in ("AAA", "A&B.X"):
        folder = tmp_path / "service" / f"key={FileTransport.key(symbol)}"
        folder.mkdir(parents=True)
        (folder / "r.json").write_text(json.dumps(document(symbol, "2024-01-02", "2024-01-03")) + "\n")
    requests = quote_requests(spark.createDataFrame([("AAA",), ("A&B.X",), ("NONE",)], "symbol STRING"))
    transport = FileTransport(f"file:{tmp_path}/service")
    got = imports.download_load(requests, transport, store, f"{tmp_path}/q", f"{tmp_path}/w1")
    assert keys(got) == [("A&B.X", "2024-01-02", 1.0), ("A&B.X", "2024-01-03", 1.0), ("AAA", "2024-01-03", 1.0)]
    assert spark.read.parquet(f"{tmp_path}/w1/responses").where("status_code = 404").count() == 1
    assert [(r.requested_symbol, r.reason) for r in spark.read.parquet(f"{tmp_path}/q").collect()] == [("NONE", "fetch_failed")]
    assert read_store(spark, store).count() == 6
    assert imports.download_load(requests, transport, store, f"{tmp_path}/q", f"{tmp_path}/w2").count() == 0


def test_recorded_responses_need_a_mounted_folder():
    with pytest.raises(ValueError):
        FileTransport("s3a://bucket/responses")


def save_documents(folder):
    folder.mkdir()
    lines = "\n".join(json.dumps({k: v}) for k, v in document("CCC", "2024-01-02").items()) + "\nnot json\n"
    repeated = json.dumps(document("DDD", "2024-01-02"))[:-1] + ', "Meta Data": {"2. Symbol": "EEE"}}'
    texts = {
        "9.json": json.dumps(document("AAA", "2024-01-02", "2024-01-04")), "2.json": json.dumps(json.dumps(document("BBB", "2024-01-03"))),
        "10.json": json.dumps(document("AAA", "2024-01-04", price="3")), "3.json": lines, "4.json": repeated,
        "5.json": "<html>", "6.json": json.dumps(document("", "2024-01-02")),
    }
    for name, text in texts.items():
        (folder / name).write_text(text)


SAVED = [("AAA", "2024-01-04", 1.0), ("BBB", "2024-01-03", 1.0), ("CCC", "2024-01-02", 1.0), ("EEE", "2024-01-02", 1.0)]


def test_saved_documents_of_every_form_load(spark, store, tmp_path):
    save_documents(tmp_path / "saved")
    got = imports.import_saved_files(spark, f"{tmp_path}/saved", store, f"{tmp_path}/q", f"{tmp_path}/w1")
    assert keys(got) == SAVED
    rejects = {(r.fetch_id, r.reason) for r in spark.read.parquet(f"{tmp_path}/q").collect()}
    assert rejects == {(5, "malformed_json"), (6, "no_symbol")}
    assert imports.import_saved_files(spark, f"{tmp_path}/saved", store, f"{tmp_path}/q", f"{tmp_path}/w2").count() == 0


def test_saved_documents_load_as_they_arrive(spark, store, tmp_path):
    save_documents(tmp_path / "saved")
    ingest = StoreIngest(store, f"{tmp_path}/w", f"{tmp_path}/q", imports.saved_file_candidates)
    for _ in range(2):
        run_ingest(payload_file_stream(spark, f"{tmp_path}/saved"), ingest, f"{tmp_path}/checkpoint")
    assert keys(ingest.appended(spark)) == SAVED
    assert read_store(spark, store).count() == 3 + len(SAVED)


def test_csv_folder_accounts_for_every_file(spark, store, tmp_path):
    flat, folder = tmp_path / "in" / "landing" / "flat", tmp_path / "in" / "landing" / "store" / "Symbol=C+C %41"
    flat.mkdir(parents=True)
    folder.mkdir(parents=True)
    (flat / "a.csv").write_text("Symbol,Date,Open,High,Low,Close,Volume\nAAA,2024-01-02,1,1,1,1,1\nAAA,2024-01-05,1,1,1,1,1\n\nbad\n")
    (flat / "b.csv").write_text("AAA,2024-01-05,2,2,2,2,2\n")
    (folder / "c.csv").write_text("2024-01-02,1,1,1,1,1\r\n")

    def run(work):
        out = imports.import_csv_folder(spark, f"{tmp_path}/in", store, f"{tmp_path}/q", f"{tmp_path}/{work}")
        return {r.file_path: tuple(r)[1:] for r in out.collect()}

    c = "landing/store/Symbol=C+C %41/c.csv"
    assert run("w1") == {"landing/flat/a.csv": (5, 2, 2, 1, 1), "landing/flat/b.csv": (1, 0, 1, 0, 0), c: (1, 0, 1, 0, 1)}
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/q").collect()] == [("landing/flat/a.csv", 5, "field_count")]
    assert {k: v[-1] for k, v in run("w2").items()} == {"landing/flat/a.csv": 0, "landing/flat/b.csv": 0, c: 0}


def test_line_numbers_across_blocks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [f"line {i} " + "x" * (i % 50) for i in range(1, 3001)]
    (tmp_path / "in" / "long.csv").write_text("\n".join(lines) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        got = read_landing_files(spark, f"{tmp_path}/in", f"{tmp_path}/w").orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert spark.read.parquet(f"{tmp_path}/w/lines").select("block").distinct().count() > 5
    assert [(r.line_no, r.line) for r in got] == list(enumerate(lines, 1))


def test_lines_are_numbered_without_a_shuffle(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("a", "b"):
        (tmp_path / "in" / f"{name}.csv").write_text("".join(f"{name} {i * 7919 % 10007}\n" for i in range(9000)))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "20000"):
        got = read_landing_files(spark, f"{tmp_path}/in", f"{tmp_path}/w")
        plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert got.where("line_no = 9000").count() == 2


def test_small_files_share_tasks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(12):
        (tmp_path / "in" / f"{i}.csv").write_text(f"{i}\n{i}\n")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4m"):
        got = read_landing_files(spark, f"{tmp_path}/in", f"{tmp_path}/w")
    assert len(list((tmp_path / "w" / "lines").glob("part-*"))) < 12
    assert sorted(map(tuple, got.collect())) == sorted((f"{i}.csv", n, str(i)) for i in range(12) for n in (1, 2))


def test_csv_folder_import_saves_only_new_bars(spark, store, tmp_path):
    folder = tmp_path / "in" / "landing" / "flat"
    folder.mkdir(parents=True)
    # A day repeated within and across files, one that is stored, a rejected symbol and an empty file.
    (folder / "a.csv").write_text("AAA,2024-01-02,1,1,1,1,1\nAAA,2024-01-05,3,1,1,1,1\nAAA,2024-01-05,3,1,1,1,1\nBBB,x,1,1,1,1,1\n")
    (folder / "b.csv").write_text("AAA,2024-01-05,2,2,2,2,2\n" * 2)
    (folder / "c.csv").write_text("")
    got = imports.import_csv_folder(spark, f"{tmp_path}/in", store, f"{tmp_path}/q", f"{tmp_path}/w")
    assert sorted(map(tuple, got.collect())) == [("landing/flat/a.csv", 4, 0, 3, 1, 1), ("landing/flat/b.csv", 2, 0, 2, 0, 0)]
    assert keys(spark.read.parquet(f"{tmp_path}/w/appended")) == [("AAA", "2024-01-05", 3.0)]
    assert [r.symbol for r in spark.read.parquet(f"{tmp_path}/w/symbols").collect()] == ["AAA"]
    assert not (tmp_path / "w" / "candidates").exists()


def test_csv_folder_of_empty_files_imports_nothing(spark, store, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("")
    assert imports.import_csv_folder(spark, f"{tmp_path}/in", store, f"{tmp_path}/q", f"{tmp_path}/w").count() == 0
    assert read_store(spark, store).count() == 3


def test_corrections_replace_every_version(spark, store, tmp_path):
    rows = [("9.0", "1", "1", "1", "1", "2024-01-02", "AAA", "x"), ("9", "1", "1", "1", "1", "2024-01-09", "AAA", None),
            ("9.5", "1", "1", "1", "1", "2024-01-02", "BBB", "unreadable volume")]
    table = spark.createDataFrame(rows, "VOLUME STRING, close STRING, Low STRING, high STRING, OPEN STRING, date STRING, "
                                        "Symbol STRING, note STRING")
    want = [("AAA", "2024-01-02", 1.0), ("AAA", "2024-01-09", 1.0), ("BBB", "2024-01-02", 5.0)]
    for work in ("w1", "w2"):
        assert keys(imports.merge_corrected_bars(table, store, f"{tmp_path}/q", f"{tmp_path}/{work}")) == want
        assert spark.read.parquet(f"{tmp_path}/q").count() == 1


def test_backfill_resumes_at_the_first_unfinished_day(spark, store, tmp_path, monkeypatch):
    days = ["2024-01-03", "2024-01-04", "2024-01-05"]
    rows = [(i, dt.date.fromisoformat(d), "AAA", "compact", dt.datetime(2024, 1, 9), 200, json.dumps(document("AAA", *days)), None)
            for i, d in enumerate(days)]
    payloads, real, calls = spark.createDataFrame(rows, PAYLOAD_SCHEMA), loads.append_store, []

    def stops_on_second_day(bars, path):
        calls.append(path)
        if len(calls) == 2:
            raise KeyboardInterrupt
        real(bars, path)

    monkeypatch.setattr(loads, "append_store", stops_on_second_day)
    with pytest.raises(KeyboardInterrupt):
        loads.backfill(payloads, store, f"{tmp_path}/q", f"{tmp_path}/w1", f"{tmp_path}/progress")
    assert [str(r[0]) for r in spark.read.parquet(f"{tmp_path}/progress").collect()] == days[:1]
    monkeypatch.undo()
    rest = loads.backfill(payloads, store, f"{tmp_path}/q", f"{tmp_path}/w2", f"{tmp_path}/progress")
    assert [k[1] for k in keys(rest)] == days[1:]
    assert read_store(spark, store).count() == 6


def test_stored_bars_are_pruned_without_collecting(spark, store, tmp_path):
    new = spark.createDataFrame([("BBB", DAY)], "symbol STRING, trade_date DATE")
    got = loads.stored_bars_of(new, store, f"{tmp_path}/w")
    assert "dynamicpruning" in got._jdf.queryExecution().executedPlan().toString().lower()
    assert keys(got) == [("BBB", "2024-01-02", 5.0)]
