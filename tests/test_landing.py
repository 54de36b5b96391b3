import pytest

from ohlcflow.sources import tables
from ohlcflow.sources.landing import first_landed, landing_bars, landing_rejects, parse_landing_lines
from tests.bruteforce import parse_landing_line

STORE = "landing/store/Symbol=B&B.X/part-00000.csv"
FLAT = "landing/flat/AAA_X.csv/part-00000.csv"
RAW = "landing/raw/batch-00001.csv"

# Made-up landing lines covering every layout and failure.
LINES = [
    (STORE, 1, "Date,Open,High,Low,Close,Volume"),
    (STORE, 2, "2024-01-03,24,24,16,18,400\r"),
    (STORE, 3, "2024-01-02, 20 , 25 ,20,24,300"),
    (STORE, 4, ""),
    (STORE, 5, "# exported by hand"),
    (STORE, 6, "2024-01-04,1,2,3"),
    (FLAT, 1, "Symbol,Date,Open,High,Low,Close,Volume"),
    (FLAT, 2, "AAA.X,2024-01-03,11,15,10,14,4.1169394E7"),
    (FLAT, 3, "AAA.X,2024-01-02,10,12,8,11,445.0"),
    (FLAT, 4, "AAA.X,2024/01/01,10,12,8,11,445.0"),
    (FLAT, 5, "AAA.X,2024-01-05,n/a,12,8,11,1"),
    (FLAT, 6, "AAA.X,2024-01-06,10,12,8,11,NULL"),
    (FLAT, 7, "AAA.X,2024-01-07,10,12,,11,5"),
    (FLAT, 8, "AAA.X,2024-01-08,10,abc,8,11,5"),
    (FLAT, 9, "AAA.X,2024-01-09,10,12,8,11,5.5"),
    (FLAT, 10, "AAA.X,2024-02-30,10,12,8,11,5"),
    (FLAT, 11, "Symbol,Date,Open,High,Low,Close,Volume"),
    (RAW, 1, '"B&B.X",2024-01-05,18,22,0,22,600'),
    (RAW, 2, " 0500 , 2024-01-05 , 5 , 6 , 4 , 5 , 3000000000 "),
    (RAW, 3, "AAA.X,2024-01-0"),
    (RAW, 4, "   "),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame(LINES, "file_path STRING, line_no INT, line STRING")
    return parse_landing_lines(df)


def brute(lines):
    bars, rejects = [], []
    for path, no, line in lines:
        kind, value = parse_landing_line(path, line)
        if kind == "bar":
            bars.append((path, no, *value))
        elif kind == "reject":
            rejects.append((path, no, value))
    return sorted(bars, key=repr), sorted(rejects, key=repr)


def test_lines_follow_rules(parsed):
    bars = sorted([tuple(r) for r in landing_bars(parsed).collect()], key=repr)
    rejects = sorted([tuple(r) for r in landing_rejects(parsed).collect()], key=repr)
    want_bars, want_rejects = brute(LINES)
    assert bars == want_bars
    assert rejects == want_rejects
    reasons = {(p, n): r for p, n, r in rejects}
    assert reasons[(STORE, 6)] == "field_count"
    assert reasons[(FLAT, 4)] == "bad_date"
    assert reasons[(FLAT, 5)] == reasons[(FLAT, 6)] == reasons[(FLAT, 7)] == "missing_value"
    assert reasons[(FLAT, 8)] == reasons[(FLAT, 9)] == "bad_number"
    assert reasons[(FLAT, 10)] == "bad_date"
    by_key = {(b[2], str(b[3])): b for b in bars}
    assert by_key[("B&B.X", "2024-01-03")][-1] == 400
    assert by_key[("AAA.X", "2024-01-03")][-1] == 41169394
    assert by_key[("0500", "2024-01-05")][-1] == 3000000000
    assert by_key[("B&B.X", "2024-01-05")][2:] == ("B&B.X",) + by_key[("B&B.X", "2024-01-05")][3:]


def test_each_line_once(parsed):
    skipped = parsed.where("skip").count()
    assert skipped + landing_bars(parsed).count() + landing_rejects(parsed).count() == len(LINES)
    assert skipped == 6


def test_first_line_wins(spark):
    rows = [("b/x", 1, "S", "2024-01-02", 2.0), ("a/y", 9, "S", "2024-01-02", 1.0), ("a/y", 3, "S", "2024-01-02", 3.0)]
    df = spark.createDataFrame(rows, "file_path STRING, line_no INT, symbol STRING, trade_date STRING, open DOUBLE")
    df = df.selectExpr("file_path", "line_no", "symbol", "CAST(trade_date AS DATE) trade_date", "open",
                       "open AS high", "open AS low", "open AS close", "CAST(1 AS BIGINT) volume")
    assert [r.open for r in first_landed(df).collect()] == [3.0]


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_tables_match_rules(spark, which, odd_dir, mid_dir):
    folder = odd_dir if which == "odd" else mid_dir
    source = tables.landing_files(spark, folder)
    parsed = parse_landing_lines(source)
    bars = sorted([tuple(r) for r in landing_bars(parsed).collect()], key=repr)
    rejects = sorted([tuple(r) for r in landing_rejects(parsed).collect()], key=repr)
    want_bars, want_rejects = brute([tuple(r) for r in source.collect()])
    assert bars == want_bars
    assert rejects == want_rejects
