import datetime as dt
import json

from pyspark.sql import functions as F

from ohlcflow.operators.projections import with_run_date
from ohlcflow.operators.sql import sql_over_views
from ohlcflow.sources import tables
from ohlcflow.plans.imports import append_headerless_folder
from ohlcflow.sources.fetch import FileTransport, fetch_payloads, quote_requests
from ohlcflow.sources.payloads import parse_payloads, payload_bars, unwrap_payloads
from ohlcflow.sources.store import read_headerless_csv
from tests.bruteforce import form_encode


def test_request_urls_encode_symbols(spark, mid_dir):
    # Made-up symbols with characters a query string must not carry raw.
    symbols = ["B&B.X", "M&M.BSE", "Ünï cödé*", "a-b_c.d~", " LEAD"]
    df = spark.createDataFrame([(s,) for s in symbols], "symbol STRING")
    got = {r.symbol: r.url for r in quote_requests(df, "https://q.example.invalid/q", "full").collect()}
    for s in symbols:
        assert got[s] == f"https://q.example.invalid/q?function=TIME_SERIES_DAILY&symbol={form_encode(s)}&outputsize=full"
    real = quote_requests(tables.tickers(spark, mid_dir)).collect()
    assert all(form_encode(r.symbol) in r.url and "apikey" not in r.url for r in real)


def test_fetch_with_recorded_responses(spark, tmp_path):
    good = {"Meta Data": {"2. Symbol": "AAA.X"},
            "Time Series (Daily)": {"2024-01-02": {"1. open": "1", "2. high": "2", "3. low": "1",
                                                   "4. close": "2", "5. volume": "10"}}}
    folder = tmp_path / f"key={FileTransport.key('AAA.X')}"
    folder.mkdir()
    (folder / "part-00000.txt").write_text(json.dumps(good) + "\n")
    requests = quote_requests(spark.createDataFrame([("AAA.X",), ("ZZZ.X",)], "symbol STRING"))
    got = {r.requested_symbol: r for r in fetch_payloads(requests, FileTransport(str(tmp_path)), 2).collect()}
    assert got["AAA.X"].status_code == 200 and json.loads(got["AAA.X"].body) == good
    assert got["ZZZ.X"].status_code == 404

    def broken(url):
        raise TimeoutError("no route")

    failed = fetch_payloads(requests, broken, 2).collect()
    assert all(r.body is None and r.status_code is None and "TimeoutError" in r.error for r in failed)
    saved = fetch_payloads(requests, FileTransport(str(tmp_path)), 2).select(
        F.monotonically_increasing_id().alias("fetch_id"), "requested_symbol", "body"
    )
    assert payload_bars(parse_payloads(saved)).count() == 1


def test_unwrap_and_run_date(spark):
    # Made-up bodies: one saved as a JSON string, one not JSON at all.
    df = spark.createDataFrame([(1, json.dumps(json.dumps({"a": 1}))), (2, "<html>"), (3, '{"b": 2}')],
                               "fetch_id INT, body STRING")
    got = {r.fetch_id: r.body for r in unwrap_payloads(df).collect()}
    assert json.loads(got[1]) == {"a": 1} and got[2] is None and json.loads(got[3]) == {"b": 2}
    assert with_run_date(df, dt.date(2000, 6, 15)).first().run_date == "2000-06-15"


def test_sql_over_views_chains(spark, small_dir):
    bars = tables.bar_store(spark, small_dir)
    first = sql_over_views(spark, "SELECT symbol, count(*) AS n FROM {b} GROUP BY symbol", b=bars)
    total = sql_over_views(spark, "SELECT sum(n) AS n FROM {t}", t=first).first().n
    assert total == bars.count()


def test_headerless_csv(spark, tmp_path):
    path = tmp_path / "raw.csv"
    # Made-up raw export without a header.
    path.write_text("AAA.X,2024-01-02,1,2,1,2,10\nB&B.X,2024-01-02,3,4,3,4,20\n")
    df = read_headerless_csv(spark, str(path), ["Symbol", "Date", "Open", "High", "Low", "Close", "Volume"])
    assert df.count() == 2 and df.columns[0] == "Symbol"


def test_headerless_files_keep_every_field_when_appended(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "table").mkdir()
    # Made-up lines with quotes, outer spaces, missing fields and one field too many.
    (tmp_path / "raw" / "a.csv").write_text('"A&B", 445.0 ,"" \r\n\n# note\n" x ","#y",\\z\n"#c",1\n"""q""",2,3,4,5,6,7,8')
    (tmp_path / "table" / "old.csv").write_text("Symbol,Date,Open,High,Low,Close,Volume\nOLD,n/a,,,,,\n")
    found = append_headerless_folder(spark, str(tmp_path / "raw"), str(tmp_path / "table"))
    assert {tuple(row)[:3] for row in found.collect()} == {
        ("OLD", "n/a", None), ("A&B", "445.0", None), (" x ", "#y", "\\z"), ("#c", "1", None), ('""q""', "2", "3")
    }
    files = [path.read_text() for path in (tmp_path / "table").glob("*.csv")]
    assert all(text.startswith("Symbol,Date,Open,High,Low,Close,Volume\n") for text in files)


def test_conform_bars_types_text_columns(spark):
    from ohlcflow.schema import BAR_SCHEMA
    from ohlcflow.sources.store import conform_bars

    # Made-up export rows written as text.
    rows = [("AAA.X", "2024-01-02", "10", "12.5", "8", "11", "445.0"),
            ("0500", "2024-02-30", "x", "1", "1", "1", "4.1169394E7")]
    df = spark.createDataFrame(rows, "Symbol STRING, Date STRING, Open STRING, High STRING, Low STRING, Close STRING, Volume STRING")
    out = conform_bars(df)
    assert out.schema == BAR_SCHEMA
    got = {r.symbol: r for r in out.collect()}
    assert got["AAA.X"].volume == 445 and got["AAA.X"].high == 12.5
    assert got["0500"].trade_date is None and got["0500"].open is None and got["0500"].volume == 41169394


def test_command_line_lists_jobs(capsys):
    from ohlcflow.__main__ import available, main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "watchlist_profit_loss_report:" in listed and "run_dir" not in listed
    assert len(available()) >= 50
