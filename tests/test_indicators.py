"""Worked numbers for fills, return, rolling mean, EMA and signal, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barflow.operators.clean import clean_bars
from barflow.operators.quality import assert_unique_keys
from barflow.plans.features import transform_bars

NAN = float("nan")
SCHEMA = "Date date, Ticker string, Open double, High double, Low double, Close double, `Adj Close` double, Volume long"


def ramp(spark, tickers=("AAPL", "MSFT"), closes=None, step_days=1, integer=False):
    rows = []
    for t in tickers:
        cs = (closes or {}).get(t, [1, 2, 3, 4, 5])
        for i, c in enumerate(cs, start=1):
            d = dt.date(2023, 1, 1) + dt.timedelta(days=(i - 1) * step_days)
            rows.append((d, t, float(i), float(i + 1), float(i - 1),
                         None if c is None else float(c), float(i), 100 * i))
    df = spark.createDataFrame(rows, SCHEMA)
    if integer:
        df = df.select(*[F.col(f"`{c}`").cast("long").alias(c) if c not in ("Date", "Ticker")
                         else F.col(c) for c in df.columns])
    return df


def series(df, ticker, *cols):
    rows = df.where(F.col("Ticker") == ticker).orderBy("Date").collect()
    return [tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in rows]


def close_to(actual, expected, tol=1e-6):
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        if e is None:
            assert a is None
        else:
            assert a is not None and abs(a - e) <= tol, (actual, expected)


def test_sample_file_numbers(spark):
    closes = [123.47, 124.74, 123.42, 127.96, 128.49]
    days = [dt.date(2023, 1, 3), dt.date(2023, 1, 4), dt.date(2023, 1, 5), dt.date(2023, 1, 6),
            dt.date(2023, 1, 9)]
    df = spark.createDataFrame([(d, "AAPL", c) for d, c in zip(days, closes)],
                               "Date date, Ticker string, Close double")
    out = transform_bars(df, 30, 14)
    close_to(series(out, "AAPL", "DailyReturn"), [None, 0.010286, -0.010582, 0.036785, 0.004142])
    close_to(series(out, "AAPL", "RollAvg30Days"), [123.47, 124.105, 123.876667, 124.8975, 125.616])
    close_to(series(out, "AAPL", "EMA14"), [123.47, 123.639333, 123.610089, 124.190077, 124.7634])
    assert series(out, "AAPL", "Crossover") == [0, 1, 1, 1, 1]


@pytest.mark.parametrize("integer", [False, True])
def test_two_ticker_ramp(spark, integer):
    out = transform_bars(ramp(spark, integer=integer), 2, 2)
    for t in ("AAPL", "MSFT"):
        close_to(series(out, t, "DailyReturn"), [None, 1, 0.5, 0.333333, 0.25])
        close_to(series(out, t, "RollAvg2Days"), [1, 1.5, 2.5, 3.5, 4.5])
        close_to(series(out, t, "EMA2"), [1, 1.666667, 2.555556, 3.518519, 4.506173])
        assert series(out, t, "Crossover") == [0, -1, -1, -1, -1]
    assert out.columns == ["Date", "Ticker", "Open", "High", "Low", "Close", "Adj Close", "Volume",
                           "DailyReturn", "RollAvg2Days", "EMA2", "Crossover"]


@pytest.mark.parametrize("gap", [None, NAN])
def test_ramp_with_gap(spark, gap):
    out = transform_bars(ramp(spark, closes={"AAPL": [1, 2, gap, 4, 5]}), 2, 2)
    close_to(series(out, "AAPL", "Close"), [1, 2, 2, 4, 5])
    close_to(series(out, "AAPL", "DailyReturn"), [None, 1, 0, 1, 0.25])
    close_to(series(out, "AAPL", "RollAvg2Days"), [1, 1.5, 2, 3, 4.5])
    close_to(series(out, "AAPL", "EMA2"), [1, 1.666667, 1.888889, 3.296296, 4.432099])
    assert series(out, "AAPL", "Crossover") == [0, -1, 1, -1, 1]
    close_to(series(out, "MSFT", "EMA2"), [1, 1.666667, 2.555556, 3.518519, 4.506173])


def test_missing_keys_or_bad_parameters_raise(spark):
    empty = spark.createDataFrame([], "Open double, Close double")
    with pytest.raises(ValueError):
        transform_bars(empty, 2, 2)
    with pytest.raises(ValueError):
        transform_bars(ramp(spark), 0, 2)
    with pytest.raises(ValueError):
        transform_bars(ramp(spark), 2, 0)


def test_empty_with_keys_gives_empty_result(spark):
    out = transform_bars(spark.createDataFrame([], SCHEMA), 30, 14)
    assert out.count() == 0
    assert out.columns[-4:] == ["DailyReturn", "RollAvg30Days", "EMA14", "Crossover"]


def test_order_and_calendar_gaps_do_not_matter(spark):
    base = transform_bars(ramp(spark), 2, 2)
    shuffled = transform_bars(ramp(spark).orderBy(F.rand(7)).repartition(3), 2, 2)
    weekly = transform_bars(ramp(spark, step_days=7), 2, 2)
    for t in ("AAPL", "MSFT"):
        assert series(base, t, "EMA2") == series(shuffled, t, "EMA2")
        assert series(base, t, "EMA2") == series(weekly, t, "EMA2")
        assert series(base, t, "Crossover") == series(weekly, t, "Crossover")


def test_signal_is_a_state(spark):
    out = transform_bars(ramp(spark, ("A",), {"A": [5, 4, 3, 4, 5]}), 2, 2)
    assert series(out, "A", "Crossover") == [0, 1, 1, -1, -1]


def test_zero_close_return(spark):
    out = transform_bars(ramp(spark, ("A",), {"A": [2, 0, 0, 3]}), 2, 2)
    close_to(series(out, "A", "DailyReturn"), [None, -1, None, None])


def test_no_close_yet(spark):
    out = transform_bars(ramp(spark, ("A",), {"A": [None, 9]}), 2, 2)
    assert series(out, "A", "DailyReturn") == [None, None]
    assert series(out, "A", "RollAvg2Days") == [None, 9.0]
    assert series(out, "A", "EMA2") == [None, 9.0]
    assert series(out, "A", "Crossover") == [0, 0]


def test_flat_series_is_exact(spark):
    out = transform_bars(ramp(spark, ("A",), {"A": [0.1] * 60}), 30, 14)
    rows = series(out, "A", "RollAvg30Days", "EMA14", "Crossover")
    assert all(r == (0.1, 0.1, 0) for r in rows)


def test_exact_tie(spark):
    out = transform_bars(ramp(spark, ("A",), {"A": [1, 2, 3]}), 2, 3)
    assert series(out, "A", "Crossover") == [0, 0, 1]


def test_extra_column_passes_through_unfilled(spark):
    df = ramp(spark, ("A",), {"A": [1, None, 3]}).withColumn("Note", F.lit(None).cast("string"))
    out = transform_bars(df, 2, 2)
    assert "Note" in out.columns
    assert series(out, "A", "Note") == [None, None, None]


def test_duplicate_key_check_raises(spark):
    df = ramp(spark)
    assert_unique_keys(df, ("Ticker", "Date"))
    with pytest.raises(ValueError):
        assert_unique_keys(df.union(df.limit(1)), ("Ticker", "Date"))


def panel(spark, closes=None, volumes=None):
    rows = []
    for pos, t in enumerate(sorted(set((closes or {}) | (volumes or {}))), start=1):
        cs = (closes or {}).get(t) or [1.0] * len((volumes or {})[t])
        vs = (volumes or {}).get(t) or [1] * len(cs)
        for i, (c, v) in enumerate(zip(cs, vs)):
            rows.append((dt.date(2023, 1, 1 + i), t, pos, c, v))
    return spark.createDataFrame(rows, "Date date, Ticker string, ticker_pos int, Close double, Volume long")


def test_leading_price_gap_by_scope(spark):
    df = panel(spark, closes={"A": [1.0, 2.0], "B": [None, 9.0]})
    assert series(clean_bars(df), "B", "Close") == [None, 9.0]
    assert series(clean_bars(df, "panel"), "B", "Close") == [2.0, 9.0]


def test_trailing_volume_gap_by_scope(spark):
    df = panel(spark, volumes={"A": [10, None], "B": [70, 80]})
    assert series(clean_bars(df), "A", "Volume") == [10, None]
    assert series(clean_bars(df, "panel"), "A", "Volume") == [10, 70]


def test_panel_carries_over_an_all_null_ticker(spark):
    df = panel(spark, closes={"A": [3.0], "B": [None], "C": [None, 4.0]})
    out = clean_bars(df, "panel")
    assert series(out, "B", "Close") == [3.0]
    assert series(out, "C", "Close") == [3.0, 4.0]


def test_ticker_scope_keeps_tickers_apart(spark):
    df = ramp(spark, closes={"AAPL": [None, 2, 3], "MSFT": [4, 5, None]})
    alone = transform_bars(df.where("Ticker = 'AAPL'"), 2, 2)
    together = transform_bars(df, 2, 2)
    assert series(alone, "AAPL", "EMA2") == series(together, "AAPL", "EMA2")


def test_cleaning_twice_changes_nothing(spark):
    df = ramp(spark, closes={"AAPL": [None, 2, None, 4, None]})
    once = clean_bars(df)
    twice = clean_bars(once)
    assert sorted(once.collect()) == sorted(twice.collect())
