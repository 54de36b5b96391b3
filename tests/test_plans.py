"""Physical plans: the shapes the operators are meant to run as."""

import pytest

from ohlcflow.operators.topk import bar_order, first_per_group
from ohlcflow.plans import analytics, audits, feeds, reports
from ohlcflow.sinks.store import overwrite_store
from ohlcflow.sources import tables
from ohlcflow.sources.store import read_store


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_is_a_top_k(spark, small_dir):
    df = reports.profit_loss_report(tables.bar_store(spark, small_dir), tables.watchlists(spark, small_dir))
    plan = plan_of(df)
    assert "TakeOrderedAndProject" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    df = tables.bar_store(spark, small_dir).where("volume > 100").select("symbol", "volume")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(volume), GreaterThan(volume,100)]" in plan
    assert "ReadSchema: struct<symbol:string,volume:bigint>" in plan


def test_store_filter_prunes_folders(spark, small_dir, tmp_path):
    path = str(tmp_path / "store")
    overwrite_store(tables.bar_store(spark, small_dir).limit(50), path)
    plan = plan_of(read_store(spark, path, ["AAA", "BBB"]))
    assert "PartitionFilters: [" in plan and "symbol" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_per_group_limit_runs_before_the_shuffle(spark, small_dir):
    bars = tables.bar_store(spark, small_dir)
    df = first_per_group(bars, ["symbol"], bar_order("trade_date", None), 10)
    plan = df._jdf.queryExecution().sparkPlan().toString() + plan_of(df)
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "run",
    [
        analytics.run_moving_averages_50_200, analytics.run_correlation_matrix, analytics.run_cross_correlation,
        analytics.run_watchlist_pair_correlation, analytics.run_trend_series, audits.run_trading_gap_report,
        audits.run_symbol_freshness, audits.run_watchlist_symbol_check, audits.run_landing_store_reconciliation,
        reports.run_watchlist_reports_all, feeds.run_payload_bars, feeds.run_landing_bars,
    ],
    ids=lambda f: f.__name__,
)
def test_no_products_and_no_python(spark, small_dir, run):
    plan = plan_of(run(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_on_store_reads_only_listed_symbols(spark, small_dir, tmp_path):
    path = str(tmp_path / "store")
    overwrite_store(tables.bar_store(spark, small_dir), path)
    report = reports.profit_loss_report(read_store(spark, path), tables.watchlists(spark, small_dir))
    report.collect()
    plan = plan_of(report)
    assert "dynamicpruningexpression(symbol" in plan
