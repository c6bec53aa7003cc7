"""The jobs over one small market, made up here, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from barflow.plans import etl, extract, feed_reports, landed, signals

FEED = ("revision_id long, ticker string, bar_date date, open_price double, high_price double, low_price double, "
        "close_price double, adj_close double, volume long, published_at timestamp")
REQUESTS = ("request_id long, requested_at timestamp, tickers array<string>, start_date date, end_date date, "
            "roll_avg_days int, ema_span int")
LANDED = "file_path string, written_at timestamp, content string"


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)  # a Monday


def at(n, hour):
    return dt.datetime.combine(day(n), dt.time(hour), dt.timezone.utc)


def version(revision, ticker, d, close, published, volume=100):
    return revision, ticker, day(d), close, close, close, close, None, volume, published


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """A was corrected for days 1 and 2 in the next week; C misses closes and volumes."""
    folder = str(tmp_path_factory.mktemp("market"))
    feed = [
        version(1, "A", 0, 10.0, at(0, 22)), version(2, "A", 1, 11.0, at(1, 22)), version(3, "A", 1, 12.0, at(5, 8)),
        version(4, "A", 2, None, at(2, 22)), version(5, "A", 2, 15.0, at(6, 8)),
        version(6, "B", 0, 20.0, at(0, 22)), version(7, "B", 1, 10.0, at(1, 22)), version(8, "B", 2, 10.0, at(2, 22), 0),
        version(9, "C", 0, None, at(0, 22), 5), version(10, "C", 1, 7.0, at(1, 22), None), version(11, "C", 2, None, at(2, 22), None)]
    requests = [(1, at(3, 12), ["B", "A", "NOPE", "B"], day(0), day(3), None, None), (2, at(3, 15), ["A"], day(1), day(2), 2, 3),
                (3, at(7, 9), ["A"], day(0), day(3), 2, 3)]
    files = [("prices/2024_01_04/A.csv", at(3, 12), f"Date,Close,Volume\n{day(0)},10.0,1\n{day(1)},99.0,1\n{day(4)},5.0,1\n")]
    for name, rows, schema in (("bar_revisions", feed + feed[:3], FEED), ("fetch_requests", requests, REQUESTS), ("landed_files", files, LANDED)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    """Rows in the order of their keys, dates as numbers of days."""
    number = lambda v: (v - day(0)).days if type(v) is dt.date else v
    return sorted((tuple(map(number, r)) for r in df.select(*columns or df.columns).collect()), key=str)


def test_what_each_request_saw(spark, market):
    seen = [(1, "A", 0, 10.0), (1, "A", 1, 11.0), (1, "A", 2, None), (1, "B", 0, 20.0), (1, "B", 1, 10.0), (1, "B", 2, 10.0),
            (2, "A", 1, 11.0), (3, "A", 0, 10.0), (3, "A", 1, 12.0), (3, "A", 2, 15.0)]
    assert rows(extract.extract_all_requests(spark, market), "request_id", "Ticker", "Date", "Close") == seen
    today = {("A", 1): 12.0, ("A", 2): 15.0}
    current = [(r, t, d, today.get((t, d), c)) for r, t, d, c in seen]
    assert rows(etl.extract_bars(spark, market), "request_id", "Ticker", "Date", "Close") == current


def test_what_each_run_kept(spark, market):
    first, second = "2024_01_04", "2024_01_08"
    assert rows(extract.run_manifest(spark, market)) == [(first, "A", 2, 1), (first, "B", 1, 3), (first, "NOPE", 1, 0), (second, "A", 3, 3)]
    assert rows(extract.latest_run_per_ticker(spark, market)) == [("A", second, 3, 0, 2), ("B", first, 3, 0, 2)]
    assert rows(extract.run_report(spark, market)) == [(1, first, 3, 2, 2, 6, 0, 2), (2, first, 1, 1, 1, 1, 1, 1), (3, second, 1, 1, 1, 3, 0, 2)]
    changes = rows(extract.snapshot_diff(spark, market), "Ticker", "Date", "status", "close_a", "close_b")
    assert changes == [("A", 0, "added", None, 10.0), ("A", 1, "changed", 11.0, 12.0), ("A", 2, "added", None, 15.0)] + [
        ("B", d, "removed", c, None) for d, c in enumerate([20.0, 10.0, 10.0])]
    assert rows(extract.snapshot_diff_all(spark, market), "Ticker", "Date", "status", "close_a", "close_b") == changes[:3]
    assert rows(etl.merged_fetch_plan(spark, market)) == [("A", 0, 3, 3, 4), ("B", 0, 3, 1, 0), ("NOPE", 0, 3, 1, 0)]


def test_runs_use_their_own_window_and_span(spark, market):
    found = rows(etl.etl_pipeline(spark, market), "run_date", "Ticker", "Date", "window", "span", "RollAvg", "EMA")
    assert [r[:5] for r in found] == [("2024_01_04", "A", 1, 2, 3)] + [("2024_01_04", "B", d, 30, 14) for d in range(3)] + [
        ("2024_01_08", "A", d, 2, 3) for d in range(3)]
    assert [x for r in found for x in r[5:]] == pytest.approx([11, 11, 20, 20, 15, 56 / 3, 40 / 3, 56 / 3 - 2 / 15 * 26 / 3, 10, 10, 11, 11, 13.5, 13])


def test_feed_reports(spark, market):
    assert rows(feed_reports.revision_churn(spark, market), "Ticker", "Date", "n_versions", "first_close", "current_close") == [
        ("A", 1, 2, 11.0, 12.0), ("A", 2, 2, None, 15.0)]
    assert rows(feed_reports.late_revisions(spark, market)) == [("A", 2, 4, 1)]
    assert rows(feed_reports.coverage_per_ticker(spark, market)) == [("A", 0, 2, 3, 0, 0, 0), ("B", 0, 2, 3, 0, 0, 1), ("C", 0, 2, 3, 2, 2, 0)]
    assert rows(feed_reports.fill_report(spark, market)) == [("A", 0, 0, 0, 0), ("B", 0, 0, 0, 0), ("C", 4, 0, 1, 2)]
    assert rows(landed.reconcile_landed_with_feed(spark, market), "Date", "status", "file_close", "feed_close") == [
        (1, "close_differs", 99.0, 11.0), (4, "missing_in_feed", 5.0, None)]


def test_signals(spark, market):
    """Closes are 10, 12, 15 for A, 20, 10, 10 for B and none, 7, 7 for C."""
    assert rows(signals.crossover_events(spark, market)) == [("A", 1, 0, 1, 12.0), ("B", 1, 0, -1, 10.0)]
    assert rows(signals.latest_signal_screen(spark, market), "Ticker", "Date", "Close", "Crossover", "days_in_state") == [
        ("A", 2, 15.0, 1, 2), ("B", 2, 10.0, -1, 2), ("C", 2, 7.0, 0, 3)]
    assert rows(signals.signal_share_daily(spark, market)) == [(0, 3, 0, 0, 3, 0.0), (1, 3, 1, 1, 1, 1 / 3), (2, 3, 1, 1, 1, 1 / 3)]
    grid = rows(signals.param_grid_signals(spark, market), "Ticker", "rows", "up_rows", "down_rows", "changes")
    assert grid == [("A", 3, 2, 0, 1)] * 16 + [("B", 3, 0, 2, 1)] * 16 + [("C", 3, 0, 0, 0)] * 16


def test_returns(spark, market):
    stats = rows(signals.return_stats(spark, market))
    assert [r[:2] for r in stats] == [("A", 2), ("B", 2), ("C", 1)]
    assert [x for r in stats[:2] for x in r[2:]] == pytest.approx([0.225, 0.05 / math.sqrt(2), 0.2, 0.25, -0.25, 0.5 / math.sqrt(2), -0.5, 0])
    movers = rows(signals.top_movers_daily(spark, market))
    assert [r[:3] for r in movers] == [(1, 1, "B"), (1, 2, "A"), (2, 1, "A"), (2, 2, "B"), (2, 3, "C")]
    test = rows(signals.signal_backtest(spark, market), "Ticker", "Date", "position", "growth")
    assert test == [("A", 0, 0, 1.0), ("A", 1, 0, 1.0), ("A", 2, 1, 1.25), ("B", 0, 0, 1.0), ("B", 1, 0, 1.0), ("B", 2, -1, 1.0)] + [
        ("C", d, 0, 1.0) for d in range(3)]


def test_beta_of_a_doubled_index(spark, tmp_path):
    feed, index, double = [], 100.0, 50.0
    for d in range(40):
        feed += [version(2 * d, "^GXM", d, index, at(d, 22)), version(2 * d + 1, "X", d, double, at(d, 22))]
        move = 0.01 * math.sin(d)
        index, double = index * (1 + move), double * (1 + 2 * move + 0.001)
    spark.createDataFrame(feed, FEED).write.parquet(f"{tmp_path}/bar_revisions.parquet")
    ticker, n, beta, alpha = signals.beta_to_index(spark, str(tmp_path)).first()
    assert (ticker, n) == ("X", 39) and (beta, alpha) == pytest.approx((2, 0.001))
