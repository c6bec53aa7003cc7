"""As-of lookup, snapshot store, provider extract, quarantine rules and plan shape."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from barflow.operators import frames
from barflow.operators.asof import asof_latest
from barflow.operators.quality import split_by_rules
from barflow.operators.snapshots import read_manifest, read_snapshot_rows, write_snapshots
from barflow.plans import features, signals
from barflow.sources.provider import fetch_bars

UTC = dt.timezone.utc


def test_tasks_of_both_timelines_grow_with_the_feed(spark, monkeypatch):
    monkeypatch.setattr(frames, "TASK_ROWS", 1)
    day = dt.date(2024, 1, 1)
    versions = spark.createDataFrame([(i, "A", day + dt.timedelta(i), 1.0 + i, dt.datetime(2024, 3, 1, tzinfo=UTC)) for i in range(20)],
                                     "revision_id long, Ticker string, Date date, Close double, published_at timestamp")
    changed = signals.changed_by_revisions(versions)
    assert changed.rdd.getNumPartitions() == changed.count() == 20


def test_asof_matches_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    versions = [(k, rng.randint(0, 30), rid, base + dt.timedelta(hours=rng.randint(0, 40)),
                 rng.random()) for rid, k in enumerate(rng.choice("abc") for _ in range(120))]
    versions += versions[:5]
    probes = [(rng.choice("abcd"), rng.randint(0, 30), i,
               base + dt.timedelta(hours=rng.randint(0, 45))) for i in range(200)]
    v = spark.createDataFrame(versions, "k string, d int, rid long, ts timestamp, x double")
    p = spark.createDataFrame(probes, "k string, d int, pid long, at timestamp")
    got = {r.pid: (r.m.rid if r.m else None)
           for r in asof_latest(p, v, ["k", "d"], "at", "ts", "rid", out="m").collect()}
    for k, d, pid, at in probes:
        seen = [(ts, rid) for kk, dd, rid, ts, _ in versions if (kk, dd) == (k, d) and ts <= at]
        assert got[pid] == (max(seen)[1] if seen else None)


SNAP = ("run_date string, request_id long, Date date, Ticker string, Close double, "
        "revision_id long")


def test_snapshot_rerun_replaces_only_named_tickers(spark, tmp_path):
    root = str(tmp_path / "store")
    d1, d2 = dt.date(2023, 1, 3), dt.date(2023, 1, 4)
    first = spark.createDataFrame(
        [("2024_03_05", 1, d1, t, 1.0, 10) for t in ("BRK.B", "^IDX", "0700")], SNAP)
    man1 = spark.createDataFrame([("BRK.B", 1, 1, "2024_03_05"), ("^IDX", 1, 1, "2024_03_05"),
                                  ("0700", 1, 1, "2024_03_05")],
                                 "Ticker string, request_id long, rows long, run_date string")
    write_snapshots(first, man1, root)
    rerun = spark.createDataFrame([("2024_03_05", 2, d2, "^IDX", 2.0, 20)], SNAP)
    man2 = spark.createDataFrame([("BRK.B", 1, 1, "2024_03_05"), ("^IDX", 2, 1, "2024_03_05"),
                                  ("0700", 2, 0, "2024_03_05")],
                                 "Ticker string, request_id long, rows long, run_date string")
    write_snapshots(rerun, man2, root)
    got = sorted((r.Ticker, r.Date, r.Close) for r in
                 read_snapshot_rows(spark, root, first.schema, "2024_03_05").collect())
    assert got == [("BRK.B", d1, 1.0), ("^IDX", d2, 2.0)]
    assert {r.Ticker for r in read_manifest(spark, root).collect()} == {"BRK.B", "^IDX", "0700"}
    with pytest.raises(ValueError):
        read_snapshot_rows(spark, root, first.schema, "2024_03_05", ["NEVER"])


@pytest.mark.parametrize("tickers,start,end,n", [
    (["AAPL"], "2023-01-01", "2023-01-10", 5),
    (["AAPL", "MSFT"], "2023-01-01", "2023-01-10", 10),
    (["AAPL"], "2100-01-01", "2100-01-10", 0),
    (["INVALIDTICKER"], "2023-01-01", "2023-01-10", 0),
])
def test_provider_extract(spark, tickers, start, end, n):
    # Defined inside the test so that it is shipped to the executors by value.
    def stub_provider(ticker, start, end):
        """Made-up provider serving two tickers; it also sends a row past the range end."""
        if ticker not in ("AAPL", "MSFT"):
            return pd.DataFrame()
        days = pd.to_datetime(["2023-01-03", "2023-01-04", "2023-01-05", "2023-01-06", "2023-01-09",
                               "2023-01-10"])
        return pd.DataFrame({"Date": days, "Close": [1.0, 2, 3, 4, 5, 6], "High": 7.0, "Low": 0.5,
                             "Open": 1.5, "Volume": 100})

    req = spark.createDataFrame(
        [(1, t, dt.date.fromisoformat(start), dt.date.fromisoformat(end)) for t in tickers],
        "request_id long, Ticker string, start_date date, end_date date")
    out = fetch_bars(req, stub_provider, partitions=2).collect()
    assert len(out) == n
    assert all(dt.date.fromisoformat(start) <= r.Date < dt.date.fromisoformat(end) for r in out)
    assert {r.Ticker for r in out} <= set(tickers)


def test_quarantine_rules_ignore_missing_values(spark):
    inf, nan = float("inf"), float("nan")
    at = dt.datetime(2024, 1, 3, 12, tzinfo=UTC)
    rows = [  # made-up versions, one rule each, plus values that must break nothing
        (1, "A", dt.date(2024, 1, 3), -1.0, 1.0, 0.5, 1.0, None, 10, at),
        (2, "A", dt.date(2024, 1, 4), 1.0, 1.0, 0.5, 0.0, None, 10, at),
        (3, "A", dt.date(2024, 1, 2), 1.0, 0.5, 1.0, 1.0, None, -1, at),
        (4, "A", dt.date(2024, 1, 6), 1.0, 1.0, 0.5, 1.0, None, 10, at),
        (5, "A", dt.date(2024, 1, 3), -inf, inf, nan, nan, None, None, at),
    ]
    df = spark.createDataFrame(rows, "revision_id long, Ticker string, Date date, Open double, "
                                     "High double, Low double, Close double, `Adj Close` double, "
                                     "Volume long, published_at timestamp")
    bad, good = split_by_rules(df)
    got = {r.revision_id: r.reasons for r in bad.collect()}
    assert got == {1: ["negative_price"], 2: ["zero_close", "published_before_date"],
                   3: ["high_below_low", "negative_volume"],
                   4: ["weekend_date", "published_before_date"]}
    assert [r.revision_id for r in good.collect()] == [5]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_plan_has_two_shuffles_and_pruned_scan(spark, tiny_dir):
    plan = plan_text(features.crossover_signal(spark, tiny_dir))
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert "WindowGroupLimit" in plan
    scan = plan_text(features.daily_return(spark, tiny_dir))
    read_schema = scan[scan.index("ReadSchema"):].split("\n")[0]
    assert "open_price" not in read_schema and "close_price" in read_schema


def test_top_movers_limits_before_the_shuffle(spark, tiny_dir):
    """Once for the current bars and once for each day's movers, before and after their shuffles."""
    current = plan_text(signals.return_stats(spark, tiny_dir)).count("WindowGroupLimit")
    assert plan_text(signals.top_movers_daily(spark, tiny_dir)).count("WindowGroupLimit") == 2 * current > 0


def test_jobs_on_returns_compute_no_averages(spark, tiny_dir):
    plans = {job: plan_text(job(spark, tiny_dir)).lower() for job in (
        signals.crossover_events, signals.return_stats, signals.top_movers_daily, signals.approx_return_percentiles, signals.beta_to_index)}
    assert [job for job, plan in plans.items() if "power" in plan] == [signals.crossover_events]
    assert not [job for job, plan in plans.items() if "pandas" in plan or "arrow" in plan]


def test_signal_changes_reuse_the_features_shuffle(spark, tiny_dir):
    assert plan_text(signals.crossover_events(spark, tiny_dir)).count("Exchange hashpartitioning") == 2
