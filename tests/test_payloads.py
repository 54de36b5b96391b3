import json

import pytest
from pyspark.sql import functions as F

from ohlcflow.sources import tables
from ohlcflow.sources.payloads import merge_json_lines, parse_payloads, payload_bars, payload_rejects
from tests.bruteforce import merge_lines, parse_payload

# Made-up quote responses for the test; values are invented.
GOOD = {
    "Meta Data": {"2. Symbol": "AAA.X"},
    "Time Series (Daily)": {
        "2024-01-03": {"1. open": "11.0000", "2. high": "15.0000", "3. low": "10.0000",
                       "4. close": "14.0000", "5. volume": "200"},
        "2024-01-02": {"1. open": 10, "2. high": 12.0, "3. low": "8.0000", "4. close": "11.0000",
                       "5. volume": 100},
    },
}


def payload_rows():
    good = json.dumps(GOOD)
    bad_bar = json.loads(good)
    bad_bar["Time Series (Daily)"]["2024-01-04"] = {"1. open": "n/a", "2. high": "1", "3. low": "1",
                                                    "4. close": "1", "5. volume": "1"}
    bad_bar["Time Series (Daily)"]["2024-02-30"] = {"1. open": "1", "2. high": "1", "3. low": "1",
                                                    "4. close": "1", "5. volume": "1"}
    bad_bar["Time Series (Daily)"]["2024-01-05"] = {"1. open": "1", "2. high": "1", "3. low": "1",
                                                    "4. close": "1"}
    bad_bar["Time Series (Daily)"]["2024-01-08"] = {"1. open": "1", "2. high": "1", "3. low": "1",
                                                    "4. close": "1", "5. volume": "4.1169394E7"}
    bad_bar["Time Series (Daily)"]["2024-01-09"] = {"1. open": "1", "2. high": "1", "3. low": "1",
                                                    "4. close": "1", "5. volume": "12.5"}
    other = json.loads(good)
    other["Meta Data"]["2. Symbol"] = "B"
    upper = json.loads(good)
    upper["Meta Data"]["2. Symbol"] = "aaa.x"
    return [
        (1, "AAA.X", good),
        (2, "AAA.X", json.dumps(good)),
        (3, "AAA.X", None),
        (4, "AAA.X", "<html><body>502 Bad Gateway</body></html>"),
        (5, "AAA.X", '{"Note": "try later"}'),
        (6, "AAA.X", '{"Meta Data": {"2. Symbol": "AAA.X"}, "Time Series (Daily)": {}}'),
        (7, "AAA.X", json.dumps({"Time Series (Daily)": GOOD["Time Series (Daily)"]})),
        (8, "B&B.X", json.dumps(other)),
        (9, "AAA.X", json.dumps(bad_bar)),
        (10, "AAA.X", '{"a": 1}\noops\n{"b": 2}'),
        (11, "AAA.X", "\n   " + json.dumps(GOOD, indent=4) + "\n"),
        (12, "AAA.X", json.dumps(upper)),
        (13, "AAA.X", '{"Meta Data": {"2. Symbol": 5}, "Time Series (Daily)": {"2024-01-02": {}}}'),
    ]


@pytest.fixture(scope="module")
def invented(spark):
    return spark.createDataFrame(payload_rows(), "fetch_id BIGINT, requested_symbol STRING, body STRING")


def expected(rows):
    bars, rejects = [], []
    for fid, req, body in rows:
        b, r = parse_payload(fid, req, body)
        bars += b
        rejects += r
    return sorted(bars, key=repr), sorted(rejects, key=repr)


def test_invented_payloads_match_rules(invented):
    parsed = parse_payloads(invented)
    bars = sorted([tuple(r) for r in payload_bars(parsed).collect()], key=repr)
    rejects = sorted([tuple(r) for r in payload_rejects(parsed).collect()], key=repr)
    want_bars, want_rejects = expected(payload_rows())
    assert bars == want_bars
    assert rejects == want_rejects
    reasons = {r[0]: r[3] for r in rejects if r[2] is None}
    assert reasons == {3: "fetch_failed", 4: "malformed_json", 5: "no_series", 6: "no_series",
                       7: "no_symbol", 8: "symbol_mismatch", 10: "malformed_json", 13: "no_symbol"}
    assert sorted(r[2] for r in rejects if r[0] == 9) == ["2024-01-04", "2024-01-05", "2024-01-09",
                                                         "2024-02-30"]
    assert [b for b in bars if b[0] == 9 and b[2].isoformat() == "2024-01-08"][0][-1] == 41169394
    # A double-encoded body and a pretty-printed one load like the plain one.
    by_fetch = {}
    for b in bars:
        by_fetch.setdefault(b[0], []).append(b[1:])
    assert sorted(by_fetch[1]) == sorted(by_fetch[2]) == sorted(by_fetch[11])
    assert {b[1] for b in bars if b[0] == 12} == {"aaa.x"}


def test_every_payload_is_in_bars_or_rejected_never_both(spark, odd_dir):
    parsed = parse_payloads(tables.quote_payloads(spark, odd_dir))
    with_bars = {r[0] for r in payload_bars(parsed).select("fetch_id").distinct().collect()}
    payload_level = {r[0] for r in payload_rejects(parsed).where(F.col("date_key").isNull()).collect()}
    assert not (with_bars & payload_level)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_tables_match_rules(spark, which, odd_dir, mid_dir):
    folder = odd_dir if which == "odd" else mid_dir
    source = tables.quote_payloads(spark, folder)
    parsed = parse_payloads(source)
    bars = sorted([tuple(r) for r in payload_bars(parsed).collect()], key=repr)
    rejects = sorted([tuple(r) for r in payload_rejects(parsed).collect()], key=repr)
    rows = [(r.fetch_id, r.requested_symbol, r.body) for r in source.select("fetch_id", "requested_symbol", "body").collect()]
    want_bars, want_rejects = expected(rows)
    assert bars == want_bars
    assert rejects == want_rejects


def test_json_lines_merge(spark):
    # Made-up bodies: the second line is junk.
    rows = [(1, '{"a": 1, "b": 2}\noops\n{"a": 3}'), (2, None), (3, "not json"), (4, '{"x": {"y": 1}}\n{"x": {"z": 2}}')]
    df = spark.createDataFrame(rows, "fetch_id BIGINT, body STRING")
    got = {(r.fetch_id, r.key): json.loads(r.value) for r in merge_json_lines(df).collect()}
    want = {}
    for fid, body in rows:
        if body is not None:
            for k, v in merge_lines(body).items():
                want[(fid, k)] = v
    assert got == want
    assert got[(1, "a")] == 3 and got[(1, "b")] == 2 and got[(4, "x")] == {"z": 2}


def test_json_lines_merge_tables(spark, odd_dir):
    source = tables.quote_payloads(spark, odd_dir)
    got = {(r.fetch_id, r.key): json.loads(r.value) for r in merge_json_lines(source).collect()}
    want = {}
    for r in source.select("fetch_id", "body").collect():
        if r.body is not None:
            for k, v in merge_lines(r.body).items():
                want[(r.fetch_id, k)] = v
    assert got == want
