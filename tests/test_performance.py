"""Walk-forward test against a plain version, and worked rows for the other longer views, all made up here."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import pytest

from pyspark.sql import functions as F

from barflow.operators.indicators import rolling_mean, with_ema, with_frame_totals
from barflow.plans.performance import correlations, drawdowns, exchange_index, period_bars, walk_forward

DAY = dt.date(2024, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def closes_of(spark, closes, step=1):
    return spark.createDataFrame([("A", day(i * step), c) for i, c in enumerate(closes)], "Ticker string, Date date, Close double")


def plain_walk_forward(closes, windows, spans):
    signals = {}
    for w in windows:
        for s in spans:
            y, out = None, []
            for i, c in enumerate(closes):
                y = c if y is None else y + 2 / (s + 1) * (c - y)
                mean = math.fsum(closes[max(0, i - w + 1):i + 1]) / min(w, i + 1)
                out.append(0 if abs(mean - y) <= 1e-9 * abs(y) else 1 if mean > y else -1)
            signals[w, s] = out
    growth = {}
    for pair, signal in signals.items():
        for i in range(len(closes)):
            sound = i and closes[i] > 0 and closes[i - 1] > 0
            earned = max(-1.0, signal[i - 1] * (closes[i] / closes[i - 1] - 1)) if sound else 0.0
            year = day(3 * i).year
            growth[year, pair] = growth.get((year, pair), 1.0) * (1 + earned)
    found = {}
    for year in sorted({y for y, _ in growth})[1:]:
        most = max(growth[year - 1, p] for p in signals)
        best = min(p for p in signals if growth[year - 1, p] >= most * (1 - 1e-9))
        found[year] = (*best, growth[year - 1, best], growth[year, best])
    return found


def test_walk_forward_equals_the_plain_version(spark):
    rng, closes = random.Random(3), [50.0]
    for _ in range(420):
        closes.append(-1.0 if rng.random() < 0.02 else round(abs(closes[-1]) * math.exp(rng.gauss(0, 0.05)) + 0.5, 2))
    found = {r.year: (r.w, r.s, r.train_growth, r.test_growth) for r in walk_forward(closes_of(spark, closes, 3), (2, 5), (3, 9)).collect()}
    expected = plain_walk_forward(closes, (2, 5), (3, 9))
    assert found.keys() == expected.keys() and len(found) == 3
    for year, row in expected.items():
        assert found[year] == pytest.approx(row)


def test_windows_that_share_totals_give_the_means_of_their_own_frames(spark):
    values = {"A": [None, 0.1, 0.1, 0.1, None, None, None, None, 7.0, -2.5, 0.0, 3.1, 3.1, 3.1, 3.1, 3.1], "B": [None, None, 4.0], "C": [None] * 3}
    closes = spark.createDataFrame([(t, day(i), x) for t, v in values.items() for i, x in enumerate(v)], "Ticker string, Date date, Close double")
    windows = (2, 3, 5, 12)  # 3 = 2 + a row, 5 = 3 + 2, 12 = 5 + 7 rows
    rows = with_frame_totals(closes, {w: f"t{w}" for w in windows})
    shared = [rolling_mean(F.col("Close"), w, totals=F.col(f"t{w}")).alias(f"shared{w}") for w in windows]
    found = rows.select("Ticker", "Date", *shared, *[rolling_mean(F.col("Close"), w).alias(f"own{w}") for w in windows]).collect()
    assert len(found) == 22
    for row in found:
        for w in windows:
            own = row[f"own{w}"]
            assert row[f"shared{w}"] == (None if own is None else pytest.approx(own))
    assert {row.shared3 for row in found if row.Ticker == "A" and row.Date == day(3)} == {0.1}  # exactly
    assert with_frame_totals(closes.limit(0), {2: "a", 4: "b"}).count() == 0


def test_walk_forward_reads_only_the_shortest_frame_for_every_row(spark):
    plan = walk_forward(closes_of(spark, [1.0, 2.0]))._jdf.queryExecution().optimizedPlan().toString()
    assert {int(n) for n in re.findall(r"RowFrame, -(\d+), currentrow", plan)} == {9}


def test_spans_share_segments_and_keep_their_averages(spark):
    rng = random.Random(5)
    closes, spans = [round(rng.uniform(1, 900), 2) for _ in range(1500)], (1, 2, 9, 12, 14, 26)
    rows = with_ema(closes_of(spark, closes), spans)
    y = {}
    for i, row in enumerate(rows.orderBy("Date").collect()):
        y = {s: y[s] + 2 / (s + 1) * (closes[i] - y[s]) if i else closes[0] for s in spans}
        assert [row[f"EMA{s}"] for s in spans] == pytest.approx([y[s] for s in spans], rel=1e-12)
    plan = with_ema(closes_of(spark, closes), (9, 12, 14, 26))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Sort \[", plan)) == 2  # by date, and once by segment


def test_drawdown_and_recovery(spark):
    row = lambda closes: tuple(drawdowns(closes_of(spark, closes)).first())[1:]
    assert row([10.0, 10.0, 5.0, -3.0, 8.0, 10.0, 12.0, 6.0]) == (-0.5, day(0), 10.0, day(2), day(5))
    assert row([4.0, 8.0, 6.0, 7.0]) == (-0.25, day(1), 8.0, day(2), None)
    assert row([1.0, 2.0, 2.0]) == (0.0, None, None, None, None)
    assert drawdowns(closes_of(spark, [0.0, None])).count() == 0


def test_weeks_and_months(spark):
    nan = math.nan  # 2024-01-31 is a Wednesday
    rows = [("A", day(30), None, 5.0, 1.0, 2.0, 10), ("A", day(31), 3.0, nan, 0.5, 4.0, None), ("A", day(32), 9.0, 6.0, 2.0, nan, 5)]
    bars = spark.createDataFrame(rows, "Ticker string, Date date, Open double, High double, Low double, Close double, Volume long")
    found = {(r.period, r.period_start): tuple(r)[3:] for r in period_bars(bars).collect()}
    assert found == {("week", day(28)): (3.0, 6.0, 0.5, 4.0, 15, 3), ("month", day(0)): (None, 5.0, 1.0, 2.0, 10, 1),
                     ("month", day(31)): (3.0, 6.0, 0.5, 4.0, 5, 2)}


def test_index_counts_a_ticker_once_while_it_is_listed(spark):
    returns = spark.createDataFrame([(t, day(d), r) for t, d, r in [("A", 1, 0.1), ("B", 1, 0.3), ("A", 2, -0.5), ("B", 2, 0.0), ("I", 1, 9.0)]],
                                    "Ticker string, Date date, DailyReturn double")
    listed = [("A", "X", "equity", day(0), None), ("A", "X", "class", day(1), day(9)), ("B", "X", "etf", day(0), day(2)), ("I", "X", "index", day(0), None)]
    symbols = spark.createDataFrame(listed, "ticker string, exchange string, kind string, listed_on date, delisted_on date")
    found = [tuple(r) for r in exchange_index(returns, symbols).orderBy("Date").collect()]
    assert [r[:3] for r in found] == [("X", day(1), 2), ("X", day(2), 1)]
    assert [x for r in found for x in r[3:]] == pytest.approx([0.2, 120, -0.5, 60])


def test_correlation_on_common_days(spark):
    values = {"A": [1.0, 2.0, 3.0, 9.0], "b": [2.0, 4.0, 6.0], "C": [5.0, 5.0, 5.0], "D": [1.0]}
    returns = spark.createDataFrame([(t, day(i), x) for t, v in values.items() for i, x in enumerate(v)], "Ticker string, Date date, DailyReturn double")
    asked = spark.createDataFrame([(1, t, day(0), day(3)) for t in values] + [(2, "A", day(0), day(2))], "request_id long, Ticker string, start_date date, end_date date")
    found = {(r.ticker_a, r.ticker_b): (r.n, r.correlation) for r in correlations(returns, asked).collect()}
    assert found == {("A", "b"): (3, pytest.approx(1.0)), ("A", "C"): (3, None), ("C", "b"): (3, None)}
