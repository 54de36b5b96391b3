"""Spark queries against DuckDB SQL stating the same result."""

import math

import duckdb
import pytest

from ohlcflow.plans import analytics, audits, histories, jobs, reports

CASES = [
    (reports.run_watchlist_profit_loss_report, reports.PROFIT_LOSS_REPORT_SQL),
    (reports.run_watchlist_profit_loss_report_sql, reports.PROFIT_LOSS_REPORT_30_SQL),
    (reports.run_watchlist_latest_per_symbol, reports.LATEST_PER_SYMBOL_SQL),
    (reports.run_watchlist_reports_all, reports.REPORTS_ALL_SQL),
    (reports.run_volatility_report, reports.VOLATILITY_REPORT_SQL),
    (analytics.run_volume_trend, analytics.VOLUME_TREND_SQL),
    (analytics.run_symbol_volatility, analytics.SYMBOL_VOLATILITY_SQL),
    (analytics.run_price_series_long, analytics.PRICE_SERIES_LONG_SQL),
    (analytics.run_feature_vectors, analytics.FEATURE_VECTORS_SQL),
    (analytics.run_moving_average_50, analytics.MOVING_AVERAGE_50_SQL),
    (analytics.run_moving_averages_50_200, analytics.MOVING_AVERAGES_SQL),
    (analytics.run_sector_volume_trend, analytics.SECTOR_VOLUME_TREND_SQL),
    (analytics.run_watchlist_pair_correlation, analytics.WATCHLIST_PAIR_CORRELATION_SQL),
    (analytics.run_correlation_matrix, analytics.CORRELATION_MATRIX_SQL),
    (analytics.run_cross_correlation, analytics.CROSS_CORRELATION_SQL),
    (analytics.run_widest_range_per_day, analytics.WIDEST_RANGE_PER_DAY_SQL),
    (analytics.run_close_to_close_return, analytics.CLOSE_TO_CLOSE_RETURN_SQL),
    (analytics.run_rolling_volatility_20, analytics.ROLLING_VOLATILITY_20_SQL),
    (analytics.run_close_drawdown, analytics.CLOSE_DRAWDOWN_SQL),
    (analytics.run_sector_profit_loss, analytics.SECTOR_PROFIT_LOSS_SQL),
    (analytics.run_watchlist_index_correlation, analytics.WATCHLIST_INDEX_CORRELATION_SQL),
    (analytics.run_max_drawdown_summary, analytics.MAX_DRAWDOWN_SUMMARY_SQL),
    (audits.run_store_duplicate_audit, audits.STORE_DUPLICATE_AUDIT_SQL),
    (audits.run_symbol_history_summary, audits.SYMBOL_HISTORY_SUMMARY_SQL),
    (audits.run_ohlc_consistency_check, audits.OHLC_CONSISTENCY_CHECK_SQL),
    (audits.run_trading_gap_report, audits.TRADING_GAP_REPORT_SQL),
    (audits.run_symbol_freshness, audits.SYMBOL_FRESHNESS_SQL),
    (audits.run_watchlist_symbol_check, audits.WATCHLIST_SYMBOL_CHECK_SQL),
    (jobs.run_store_round_trip, jobs.STORE_ROUND_TRIP_SQL),
    (jobs.run_store_preview, jobs.STORE_PREVIEW_SQL),
    (jobs.run_store_compaction, jobs.STORE_COMPACTION_SQL),
    (analytics.run_align_pair, analytics.ALIGN_PAIR_SQL),
    (reports.run_report_append, reports.REPORT_APPEND_SQL),
    (jobs.run_published_table_read, reports.PROFIT_LOSS_REPORT_SQL),
    (histories.run_weekly_monthly_bars, histories.WEEKLY_MONTHLY_BARS_SQL),
    (analytics.run_align_pair_latest, analytics.ALIGN_PAIR_LATEST_SQL),
    (histories.run_price_chart_points, histories.CHART_POINTS_SQL),
    (histories.run_watchlist_gain_since_added, histories.WATCHLIST_GAIN_SQL),
]


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("bar_store", "watchlists", "tickers", "quote_payloads", "landing_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


def normal(rows):
    def cell(v):
        if isinstance(v, list):
            return tuple(cell(x) for x in v)
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 9)
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_matches_duckdb(spark, run, sql, which, odd_dir, small_dir):
    folder = odd_dir if which == "odd" else small_dir
    got = normal([tuple(r) for r in run(spark, folder).collect()])
    want = normal(duck(folder, sql))
    assert got == want
