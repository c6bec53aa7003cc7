"""Each job against its reference SQL in DuckDB, on the small table copy with odd rows."""

from __future__ import annotations

import pytest

from barflow.plans import etl, extract, feed_reports, features, landed, performance, signals
from barflow.streaming import crossover_events as stream_events
from barflow.streaming import quarantine as stream_quarantine
from tests.conftest import duck
from tests.helpers import assert_frames_match

CASES = [
    (features.crossover_signal, features.CROSSOVER_SIGNAL_SQL, ["Ticker", "Date"]),
    (features.daily_return, features.DAILY_RETURN_SQL, ["Ticker", "Date"]),
    (features.rolling_average, features.ROLLING_AVERAGE_SQL, ["Ticker", "Date"]),
    (features.ema, features.EMA_SQL, ["Ticker", "Date"]),
    (features.ema_multi_span, features.EMA_MULTI_SPAN_SQL, ["Ticker", "Date"]),
    (features.features_all_tickers, features.FEATURES_ALL_TICKERS_SQL, ["Ticker", "Date"]),
    (features.clean_current_bars, features.CLEAN_BARS_SQL, ["Ticker", "Date"]),
    (extract.stamp_run_date_job, extract.STAMP_RUN_DATE_SQL, ["request_id"]),
    (extract.validate_requests, extract.VALIDATE_REQUESTS_SQL, ["request_id"]),
    (extract.expand_requests_job, extract.EXPAND_REQUESTS_SQL, ["request_id", "Ticker"]),
    (extract.extract_all_requests, extract.EXTRACT_ALL_REQUESTS_SQL,
     ["request_id", "Ticker", "Date"]),
    (extract.snapshot_rows, extract.SNAPSHOT_ROWS_SQL, ["run_date", "Ticker", "Date"]),
    (extract.run_manifest, extract.RUN_MANIFEST_SQL, ["run_date", "Ticker"]),
    (extract.latest_run_per_ticker, extract.LATEST_RUN_PER_TICKER_SQL, ["Ticker"]),
    (extract.run_report, extract.RUN_REPORT_SQL, ["request_id"]),
    (landed.tag_ticker, landed.TAG_TICKER_SQL, ["file_path", "written_at"]),
    (landed.header_audit, landed.HEADER_AUDIT_SQL, ["file_path", "written_at"]),
    (landed.parse_date, landed.PARSE_DATE_SQL, ["file_path", "written_at", "line_no"]),
    (landed.duplicate_key_check, landed.DUPLICATE_KEY_CHECK_SQL, ["file_path", "Date"]),
    (landed.ingest_landed_csv, landed.INGEST_LANDED_CSV_SQL, ["file_path", "Date"]),
    (landed.scan_raw_csv, landed.SCAN_RAW_CSV_SQL, ["file_path", "written_at", "line_no"]),
    (etl.union_tickers, etl.UNION_TICKERS_SQL, ["file_path", "written_at", "line_no"]),
    (landed.reconcile_landed_with_feed, landed.RECONCILE_LANDED_WITH_FEED_SQL,
     ["file_path", "Date"]),
    (feed_reports.revision_churn, feed_reports.REVISION_CHURN_SQL, ["Ticker", "Date"]),
    (feed_reports.late_revisions, feed_reports.LATE_REVISIONS_SQL, ["Ticker"]),
    (feed_reports.quarantine_feed_rows, feed_reports.QUARANTINE_FEED_ROWS_SQL, ["revision_id"]),
    (feed_reports.bars_outside_listing, feed_reports.BARS_OUTSIDE_LISTING_SQL, ["Ticker", "Date"]),
    (feed_reports.coverage_per_ticker, feed_reports.COVERAGE_PER_TICKER_SQL, ["Ticker"]),
    (feed_reports.fill_report, feed_reports.FILL_REPORT_SQL, ["Ticker"]),
    (feed_reports.missing_sessions, feed_reports.MISSING_SESSIONS_SQL, ["Ticker", "Date"]),
    (feed_reports.flat_stretches, feed_reports.FLAT_STRETCHES_SQL, ["Ticker", "start_date"]),
    (feed_reports.approx_heavy_tickers, feed_reports.APPROX_HEAVY_TICKERS_SQL, ["Ticker"]),
    (signals.crossover_events, signals.CROSSOVER_EVENTS_SQL, ["Ticker", "Date"]),
    (signals.latest_signal_screen, signals.LATEST_SIGNAL_SCREEN_SQL, ["Ticker"]),
    (signals.return_stats, signals.RETURN_STATS_SQL, ["Ticker"]),
    (signals.top_movers_daily, signals.TOP_MOVERS_DAILY_SQL, ["Date", "rank"]),
    (signals.signal_share_daily, signals.SIGNAL_SHARE_DAILY_SQL, ["Date"]),
    (signals.signal_backtest, signals.SIGNAL_BACKTEST_SQL, ["Ticker", "Date"]),
    (signals.beta_to_index, signals.BETA_TO_INDEX_SQL, ["Ticker"]),
    (signals.param_grid_signals, signals.PARAM_GRID_SIGNALS_SQL, ["Ticker", "w", "s"]),
    (extract.snapshot_diff, extract.SNAPSHOT_DIFF_SQL, ["Ticker", "Date"]),
    (stream_events.stream_crossover_events, signals.CROSSOVER_EVENTS_SQL, ["Ticker", "Date"]),
    (etl.key_panel_job, etl.KEY_PANEL_SQL, ["Ticker", "Date"]),
    (etl.ffill_prices_job, etl.FFILL_PRICES_SQL, ["Ticker", "Date"]),
    (etl.bfill_volume_job, etl.BFILL_VOLUME_SQL, ["Ticker", "Date"]),
    (etl.filter_tickers_job, etl.FILTER_TICKERS_SQL, ["Ticker", "Date"]),
    (etl.filter_date_range_job, etl.FILTER_DATE_RANGE_SQL, ["Ticker", "Date"]),
    (etl.extract_bars, etl.EXTRACT_BARS_SQL, ["request_id", "Ticker", "Date"]),
    (etl.fill_across_tickers_job, etl.FILL_ACROSS_TICKERS_SQL, ["request_id", "Ticker", "Date"]),
    (etl.transform_pipeline, etl.TRANSFORM_PIPELINE_SQL, ["run_date", "Ticker", "Date"]),
    (etl.sink_features_csv, etl.TRANSFORM_PIPELINE_SQL, ["run_date", "Ticker", "Date"]),
    (etl.etl_pipeline, etl.TRANSFORM_PIPELINE_SQL, ["run_date", "Ticker", "Date"]),
    (etl.load_latest_features, etl.LOAD_FEATURES_SQL, ["run_date", "Ticker", "Date"]),
    (etl.preview, etl.PREVIEW_HEAD_SQL, ["run_date", "Ticker", "Date"]),
    (etl.sink_raw_csv, etl.SINK_RAW_CSV_SQL, ["run_date", "Ticker", "Date"]),
    (etl.snapshot_select, etl.SNAPSHOT_SELECT_SQL, ["run_date", "Ticker", "Date"]),
    (etl.merged_fetch_plan, etl.MERGED_FETCH_PLAN_SQL, ["Ticker", "start_date"]),
    (extract.snapshot_diff_all, extract.SNAPSHOT_DIFF_ALL_SQL, ["Ticker", "run_b", "Date"]),
    (signals.signals_changed_by_revisions, signals.SIGNALS_CHANGED_BY_REVISIONS_SQL, ["Ticker", "Date"]),
    (performance.weekly_monthly_bars, performance.WEEKLY_MONTHLY_BARS_SQL, ["Ticker", "period", "period_start"]),
    (performance.exchange_index_daily, performance.EXCHANGE_INDEX_DAILY_SQL, ["exchange", "Date"]),
    (performance.max_drawdown, performance.MAX_DRAWDOWN_SQL, ["Ticker"]),
    (performance.request_correlations, performance.REQUEST_CORRELATIONS_SQL, ["request_id", "ticker_a", "ticker_b"]),
    (stream_quarantine.stream_quarantine_feed, feed_reports.QUARANTINE_FEED_ROWS_SQL,
     ["revision_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, odd_dir, job, sql, keys):
    actual = job(spark, odd_dir).toPandas()
    expected = duck(odd_dir).execute(sql).fetchdf()
    assert_frames_match(actual, expected[list(actual.columns)], keys)
