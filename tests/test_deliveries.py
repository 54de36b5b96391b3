"""Versions of bars, missed bars and list values against plain Python."""

import datetime as dt
from collections import defaultdict

import duckdb
import pytest

from ohlcflow.plans import deliveries, feeds, histories
from ohlcflow.schema import BAR_SCHEMA
from ohlcflow.sources import tables
from ohlcflow.sources.payloads import latest_versions, parse_payloads, payload_bars, payload_rejects


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, odd_dir, small_dir):
    return odd_dir if request.param == "odd" else small_dir


def test_versions_follow_the_deliveries(spark, folder):
    payloads = tables.quote_payloads(spark, folder)
    delivered = payload_bars(parse_payloads(payloads), keep=("fetched_at",))
    days = defaultdict(list)
    for fetch_id, fetched_at, symbol, day, *values in delivered.collect():
        days[symbol, day].append((fetched_at, fetch_id, tuple(values)))
    want = set()
    for key, bars in days.items():
        versions = []
        for at, _, values in sorted(bars):
            if versions and versions[-1][0] == values:
                versions[-1][2] += 1
            else:
                versions.append([values, at, 1])
        for n, (values, at, count) in enumerate(versions, 1):
            want.add((*key, n, *values, at, versions[n][1] if n < len(versions) else None, count))
    found = deliveries.run_bar_revision_history(spark, folder)
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(want) > 0 and set(rows) == want
    latest = found.where("valid_to is null").select("symbol", "trade_date", "open", "high", "low", "close", "volume")
    assert latest.exceptAll(latest_versions(delivered)).isEmpty()


def test_values_that_return_are_a_new_version(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [("A", at.date(), i, at + dt.timedelta(hours=i), 1.0, 1.0, 1.0, close, 1) for i, close in enumerate([1.0, 1.0, 2.0, 1.0])]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, fetch_id long, fetched_at timestamp, open double, high double, low double, close double, volume long")
    found = deliveries.bar_versions(bars.repartition(3)).orderBy("version").collect()
    assert [(r.version, r.close, r.deliveries, r.valid_to and r.valid_to.hour) for r in found] == [(1, 1.0, 2, 2), (2, 2.0, 1, 3), (3, 1.0, 1, None)]


def test_misses_of_each_run(spark, folder):
    payloads = tables.quote_payloads(spark, folder)
    supplied = defaultdict(set)
    for row in feeds.run_payload_bars(spark, folder).select("fetch_id", "trade_date").collect():
        supplied[row.fetch_id].add(row.trade_date)
    rejected = {r.fetch_id: r.reason for r in payload_rejects(parse_payloads(payloads)).where("reason != 'bad_value'").collect()}
    sent = payloads.select("run_date", "requested_symbol", "fetched_at", "fetch_id").collect()
    of_run, of_ticker = defaultdict(list), defaultdict(list)
    for row in sent:
        of_run[row.run_date, row.requested_symbol].append((row.fetched_at, row.fetch_id))
        of_ticker[row.requested_symbol].append(row.fetch_id)
    want = set()
    for ticker in tables.tickers(spark, folder).collect():
        for day in {row.run_date for row in sent}:
            if not (ticker.listed_on <= day and (ticker.delisted_on is None or day <= ticker.delisted_on)):
                continue
            requests = of_run.get((day, ticker.symbol), [])
            if any(day in supplied[fetch_id] for _, fetch_id in requests):
                continue
            reason = rejected.get(max(requests)[1], "no_bar") if requests else "not_requested"
            found_in = min((f for f in of_ticker.get(ticker.symbol, []) if day in supplied[f]), default=None)
            want.add((day, ticker.symbol, len(requests), reason, found_in))
    rows = [tuple(row) for row in deliveries.run_daily_run_misses(spark, folder).collect()]
    assert len(rows) == len(want) > 0 and set(rows) == want


def held_values(lists, prices, calendar):
    """Every position moved day by day."""
    found = {}
    for name, symbols in lists.items():
        position, last = {}, {}
        for day in calendar:
            for symbol in position:
                if price := prices[symbol].get(day):
                    position[symbol] *= price / last[symbol]
                    last[symbol] = price
            entry = sum(position.values()) / len(position) if position else 100.0
            for symbol in symbols - position.keys():
                if price := prices[symbol].get(day):
                    position[symbol], last[symbol] = entry, price
            if position:
                traded = sum(day in prices[symbol] for symbol in position)
                found[name, day] = (len(position), traded, sum(position.values()) / len(position))
    return found


def compare_values(rows, want):
    assert len(rows) == len(want) > 0
    for row in rows:
        members, traded, value = want[row.watchlist_id, row.Date]
        assert (row.members, row.traded) == (members, traded) and row.value == pytest.approx(value, rel=1e-9)


def test_list_values_of_the_store(spark, folder):
    con = duckdb.connect()
    for table in ("bar_store", "watchlists"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    prices, lists = defaultdict(dict), defaultdict(set)
    for symbol, day, close in con.execute(f"WITH {histories._COMPACTED_SQL} SELECT symbol, trade_date, close FROM compacted WHERE close > 0 AND isfinite(close)").fetchall():
        prices[symbol][day] = close
    for name, symbol in con.execute("SELECT watchlist_id, symbol FROM watchlists").fetchall():
        lists[name].add(symbol)
    calendar = [row[0] for row in con.execute("SELECT DISTINCT trade_date FROM bar_store ORDER BY 1").fetchall()]
    compare_values(histories.run_watchlist_value_history(spark, folder).collect(), held_values(lists, prices, calendar))


def test_newcomers_enter_at_the_value_of_their_list(spark, tmp_path):
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(8)]
    closes = {
        "A": [None, 10.0, 20.0, None, 5.0, 5.0, None, None], "B": [None, None, None, 4.0, 8.0, None, 2.0, 0.0],
        "C": [None, None, None, 7.0, 7.0, float("inf"), -1.0, 14.0], "D": [None, None, None, None, None, 3.0, 6.0, 3.0],
        "other": [1.0] * 8,
    }
    rows = [(s, d, 1.0, 1.0, 1.0, close, 1) for s, row in closes.items() for d, close in zip(days, row, strict=True)]
    entries = [(1, "A"), (1, "B"), (1, "B"), (1, "C"), (1, "D"), (2, "D"), (2, "never stored"), (3, "never stored")]
    found = histories.watchlist_values(
        spark.createDataFrame(entries, "watchlist_id long, symbol string"), spark.createDataFrame(rows, BAR_SCHEMA), str(tmp_path)
    ).collect()
    lists = {name: {s for n, s in entries if n == name} for name in (1, 2, 3)}
    prices = defaultdict(dict)
    for symbol, row in closes.items():
        prices[symbol] = {d: c for d, c in zip(days, row, strict=True) if c and 0 < c < float("inf")}
    compare_values(found, held_values(lists, prices, days))
