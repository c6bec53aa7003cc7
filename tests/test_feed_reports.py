"""Listing checks, missing sessions, flat stretches and late gap fills on rows built here."""

from __future__ import annotations

import datetime as dt
import math
import re

from barflow.plans.feed_reports import flat_runs, listing_violations, sessions_missing, version_churn

D = dt.date


def test_listing_violations_reasons(spark):
    bars = spark.createDataFrame(
        [("A", D(2020, 1, 2)), ("A", D(2020, 6, 1)), ("A", D(2021, 6, 1)), ("A", D(2022, 6, 1)),
         ("B", D(2020, 1, 2)), ("C", D(2019, 1, 2)), ("C", D(2030, 1, 2))],
        "Ticker string, Date date")
    # Made-up listings: A listed twice with a gap, C delisted, B unknown.
    symbols = spark.createDataFrame(
        [("A", D(2020, 3, 1), D(2021, 1, 1)), ("A", D(2022, 1, 1), None),
         ("C", D(2018, 1, 1), D(2019, 1, 2))],
        "ticker string, listed_on date, delisted_on date")
    got = {(r.Ticker, r.Date): r.reason for r in listing_violations(bars, symbols).collect()}
    assert got == {("A", D(2020, 1, 2)): "before_listing",
                   ("A", D(2021, 6, 1)): "after_delisting",
                   ("B", D(2020, 1, 2)): "unknown_symbol",
                   ("C", D(2019, 1, 2)): "after_delisting",
                   ("C", D(2030, 1, 2)): "after_delisting"}


def test_sessions_missing_inside_span_only(spark):
    idx = [("^GXM", D(2024, 1, d)) for d in (2, 3, 4, 5, 8, 9)]
    rows = idx + [("X", D(2024, 1, 3)), ("X", D(2024, 1, 6)), ("X", D(2024, 1, 9)),
                  ("Y", D(2024, 1, 2)), ("Y", D(2024, 1, 3))]
    bars = spark.createDataFrame(rows, "Ticker string, Date date")
    got = sorted((r.Ticker, r.Date) for r in sessions_missing(bars).collect())
    assert got == [("X", D(2024, 1, 4)), ("X", D(2024, 1, 5)), ("X", D(2024, 1, 8))]


def test_flat_runs_break_on_missing_close(spark):
    closes = [1.0] * 25 + [None] + [1.0] * 20 + [2.0] * 19 + [float("nan")]
    rows = [("A", D(2024, 1, 1) + dt.timedelta(days=i), c, 0 if i < 10 else 5)
            for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, "Ticker string, Date date, Close double, Volume long")
    got = sorted((r.start_date, r.bars, r.Close, r.zero_volume_bars)
                 for r in flat_runs(bars).collect())
    assert got == [(D(2024, 1, 1), 25, 1.0, 10), (D(2024, 1, 27), 20, 1.0, 0)]


def test_churn_counts_versions_once_and_sends_them_once(spark):
    at = lambda hour: dt.datetime(2020, 1, 3, hour, tzinfo=dt.timezone.utc)
    day, nan = D(2020, 1, 2), math.nan
    # Made-up versions: repeated deliveries, a tie in time, missing and NaN closes, an unknown time.
    rows = [("A", day, 1, at(1), 5.0), ("A", day, 1, at(1), 5.0), ("A", day, 3, at(2), None), ("A", day, 2, at(2), 7.0),
            ("B", day, 4, at(1), 1.0), ("B", day, 4, at(1), 1.0), ("a", day, 5, at(1), nan), ("a", day, 6, at(4), -2.0),
            ("C", day, 7, None, 3.0), ("C", day, 8, at(5), 4.0)]
    versions = spark.createDataFrame(rows, "Ticker string, Date date, revision_id long, published_at timestamp, Close double")
    churn = version_churn(versions)
    hours = churn.selectExpr("Ticker", "n_versions", "hour(first_published_at) f", "hour(last_published_at) l", "first_close", "current_close")
    found = {r.Ticker: tuple(r)[1:] for r in hours.collect()}
    assert math.isnan(found["a"][3]) and found.pop("a")[:3] == (2, 1, 4)
    assert found == {"A": (3, 1, 2, 5.0, None), "C": (2, 5, 5, 3.0, 4.0)}
    assert version_churn(versions.limit(0)).count() == 0
    sent = re.findall(r"partial_\w+\([^()]*(?:\([^()]*\))?[^()]*\)", churn._jdf.queryExecution().executedPlan().toString())
    assert sum("revision_id" in x for x in sent) == sum("Close" in x for x in sent) == 2 and sum("published_at" in x for x in sent) == 3
