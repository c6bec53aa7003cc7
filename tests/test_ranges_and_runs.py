"""Merged date ranges, changes between runs, per-series windows and the provider ETL, on rows made up here."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barflow.operators.frames import preview_head
from barflow.operators.indicators import SHORT_WINDOW, with_ema, with_rolling_average
from barflow.operators.ranges import merge_ranges
from barflow.plans.etl import run_etl, transform_runs
from barflow.plans.extract import consecutive_changes
from barflow.plans.features import transform_bars
from barflow.plans.signals import changed_by_revisions
from barflow.sources.landed import scan_landed
from barflow.sources.provider import fetched_bars, read_ledger

DAY = dt.date(2024, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_merged_ranges_cover_the_same_days_in_fewest_pieces(spark):
    rng = random.Random(6)
    spans = [(t, s, s + rng.randrange(-2, 9)) for t in "AB" for s in rng.choices(range(90), k=25)] + [("C", 5, 7)] * 3
    rows = spark.createDataFrame([(t, day(a), day(b)) for t, a, b in spans] + [("A", None, day(3)), ("D", day(3), None)],
                                 "Ticker string, start_date date, end_date date")
    merged = merge_ranges(rows, ["Ticker"]).collect()
    for t in "ABCD":
        wanted = {day(i) for name, a, b in spans if name == t for i in range(a, b)}
        own = sorted((r.start_date, r.end_date) for r in merged if r.Ticker == t)
        assert {a + dt.timedelta(days=i) for a, b in own for i in range((b - a).days)} == wanted
        assert all(b < a for (_, b), (a, _) in zip(own, own[1:]))  # they neither overlap nor touch
        assert sum(r.merged for r in merged if r.Ticker == t) == sum(name == t and a < b for name, a, b in spans)
    assert sum(r.days for r in merged) == sum(max(b - a, 0) for _, a, b in spans)


def test_each_run_is_compared_with_the_one_before(spark):
    runs = {"r1": {1: 10, 2: 20, 3: 30}, "r2": {2: 21, 3: 30}, "r4": {1: 10, 3: 30, 4: 40}}
    rows = [(run, "A", day(d), float(rev), rev) for run, bars in runs.items() for d, rev in bars.items()] + [("r3", "B", DAY, 1.0, 1)]
    found = consecutive_changes(spark.createDataFrame(rows, "run_date string, Ticker string, Date date, Close double, revision_id long")).collect()
    assert {(r.run_a, r.run_b, (r.Date - DAY).days, r.status, r.revision_id_a, r.revision_id_b) for r in found} == {
        ("r1", "r2", 1, "removed", 10, None), ("r1", "r2", 2, "changed", 20, 21),
        ("r2", "r4", 2, "removed", 21, None), ("r2", "r4", 1, "added", None, 10), ("r2", "r4", 4, "added", None, 40)}
    assert len(found) == 5 and all(r.close_a == r.revision_id_a and r.close_b == r.revision_id_b for r in found)


def series(spark, closes, ticker="A", **columns):
    rows = spark.createDataFrame([(ticker, day(i), c if c is None else float(c)) for i, c in enumerate(closes)], "Ticker string, Date date, Close double")
    return rows.withColumns({k: F.lit(v) for k, v in columns.items()})


def test_each_series_has_its_own_window_and_span(spark):
    rows = series(spark, [1, 2, 6, 3], "A", w=2, s=1).unionByName(series(spark, [1, 2, 6, 3], "B", w=3, s=3))
    out = transform_bars(rows, "w", "s").orderBy("Ticker", "Date").collect()
    assert [r.RollAvg for r in out] == pytest.approx([1, 1.5, 4, 4.5, 1, 1.5, 3, 11 / 3])
    assert [r.EMA for r in out] == pytest.approx([1, 2, 6, 3, 1, 1.5, 3.75, 3.375])
    assert [r.Crossover for r in out] == [0, -1, -1, 1, 0, 0, -1, 1]


@pytest.mark.parametrize("span", [1, 2, 14, 400])
def test_long_series_average_across_segments(spark, span):
    rng = random.Random(span)
    closes = [None if rng.random() < 0.1 else rng.uniform(1, 1000) * (1e6 if 900 < i < 910 else 1) for i in range(2500)]
    found = [r[f"EMA{span}"] for r in with_ema(series(spark, closes), [span]).orderBy("Date").collect()]
    expected = pd.Series(closes, dtype=float).ewm(span=span, adjust=False, ignore_na=True).mean()
    assert [math.nan if x is None else x for x in found] == pytest.approx(expected.tolist(), rel=1e-9, nan_ok=True)


def test_long_windows_equal_short_ones_in_kind(spark):
    rng, window = random.Random(9), SHORT_WINDOW + 50
    closes = [None if rng.random() < 0.1 else rng.uniform(1, 9) for _ in range(900)] + [0.1] * 400
    closes[100] = 1e15  # leaves no trace once it has left the frame
    found = [r.m for r in with_rolling_average(series(spark, closes), window, out="m").orderBy("Date").collect()]
    for i, mean in enumerate(found):
        frame = [c for c in closes[max(0, i - window + 1):i + 1] if c is not None]
        assert mean == (pytest.approx(math.fsum(frame) / len(frame), rel=1e-12) if frame else None)
    assert found[-1] == 0.1


def test_signals_that_nobody_could_see_in_time(spark):
    # Day 2 was first published as 1.0 and corrected to 9.0 days later; day 3 only came late.
    at = lambda n, hour: dt.datetime.combine(day(n), dt.time(hour), dt.timezone.utc)
    rows = [(1, 0, 5.0, at(0, 22)), (2, 1, 6.0, at(1, 22)), (3, 2, 1.0, at(2, 22)), (4, 2, 9.0, at(9, 1)), (5, 3, 7.0, at(5, 0)), (6, 4, 7.0, at(5, 23))]
    versions = spark.createDataFrame([(i, "A", day(d), c, p) for i, d, c, p in rows], "revision_id long, Ticker string, Date date, Close double, published_at timestamp")
    found = {(r.Date - DAY).days: tuple(r)[2:] for r in changed_by_revisions(versions).collect()}
    assert found[2] == (-1, 1, 1.0, 9.0) or found[2] == (1, -1, 1.0, 9.0)
    assert found[3][0] is None and found[3][2:] == (None, 7.0)
    assert 0 not in found and 1 not in found


def test_unknown_columns_of_landed_files_stay(spark):
    text = "Date,Close,Note,Volume,Note\n2024-01-02,1.5,split 2:1,7,second\n2024-01-03,2.5,,8,\n"
    files = spark.createDataFrame([("x/2024_01_05/A.csv", dt.datetime(2024, 1, 5), text)], "file_path string, written_at timestamp, content string")
    assert [r.extra for r in scan_landed(files).orderBy("Date").collect()] == [{"Note": "split 2:1"}, {"Note": None}]


def test_panel_fill_of_stored_runs(spark):
    bars = "run_date string, request_id long, ticker_pos int, Ticker string, Date date, Open double, High double, Low double, Close double, `Adj Close` double, Volume long"
    rows = [("r", 1, 1, "B", DAY, 1.0, 1.0, 1.0, 4.0, None, 5), ("r", 1, 2, "A", DAY, 1.0, 1.0, 1.0, None, None, 6), ("r", 2, 1, "C", DAY, 1.0, 1.0, 1.0, None, None, 7)]
    raw = spark.createDataFrame(rows, bars)
    close = lambda scope: {r.Ticker: r.Close for r in transform_runs(raw, 2, 2, scope).collect()}
    assert close("ticker") == {"A": None, "B": 4.0, "C": None}
    assert close("panel") == {"A": 4.0, "B": 4.0, "C": None}


def test_etl_fetches_again_only_what_failed(spark, tmp_path):
    calls, root = str(tmp_path / "calls"), str(tmp_path / "store")
    os.makedirs(calls)

    def stub(ticker, start, end):
        """A made-up provider with labelled columns; MSFT fails at first and GONE has no bars."""
        path = f"{calls}/{ticker}"
        with open(path, "a") as f:
            f.write("x")
        if ticker == "MSFT" and os.path.getsize(path) < 2:
            raise TimeoutError("try again")
        days = pd.date_range("2024-01-01", periods=0 if ticker == "GONE" else 5, name="Date")
        scale = 1 if ticker == "AAPL" else 10
        frame = pd.DataFrame({"Close": [scale * x for x in (1.0, 2.0, 6.0, 3.0, 9.0)][:len(days)], "Volume": 2**53 + 1, "Dividends": 0.5}, index=days)
        frame.columns = pd.MultiIndex.from_product([frame.columns, [ticker]])
        return frame

    arguments = dict(tickers=["MSFT", "AAPL", "GONE", "AAPL"], start=DAY, end=day(4), root=root, window=2, span=3, run_date="2024_02_01")
    loaded = run_etl(spark, stub, **arguments)
    assert preview_head(loaded).count() == 5
    found = {t: [(r.Close, r.RollAvg2Days, r.EMA3, r.Volume) for r in loaded.where(F.col("Ticker") == t).orderBy("Date").collect()] for t in ("AAPL", "MSFT")}
    assert found["AAPL"] == [(1, 1, 1, 2**53 + 1), (2, 1.5, 1.5, 2**53 + 1), (6, 4, 3.75, 2**53 + 1), (3, 4.5, 3.375, 2**53 + 1)]
    assert [c[0] for c in found["MSFT"]] == [10, 20, 60, 30]
    count = lambda: {t: os.path.getsize(f"{calls}/{t}") for t in os.listdir(calls)}
    assert count() == {"AAPL": 1, "MSFT": 2, "GONE": 1}
    assert {r.error for r in read_ledger(spark, f"{root}/fetches").collect()} == {None, "TimeoutError: try again"}
    assert {r.extra["Dividends"] for r in fetched_bars(spark, f"{root}/fetches", "2024_02_01").collect()} == {"0.5"}
    assert loaded.count() == 8
    assert run_etl(spark, stub, **arguments).count() == 8
    assert count() == {"AAPL": 1, "MSFT": 2, "GONE": 1}
    with pytest.raises(ConnectionError, match="MSFT"):
        os.truncate(f"{calls}/MSFT", 0)
        run_etl(spark, stub, **arguments | {"run_date": "2024_02_02", "attempts": 1})
    with pytest.raises(ValueError):
        run_etl(spark, stub, **arguments | {"tickers": []})
