"""The transform against a plain-Python version of the same rules, on random series."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from barflow.plans.features import transform_bars

INF = float("inf")


def reference(closes, volumes, window, span):
    """Row-by-row fills, return, rolling mean, EMA and signal of one date-ordered series."""
    finite = [c if c is not None and math.isfinite(c) else None for c in closes]
    filled, last = [], None
    for c in finite:
        last = c if c is not None else last
        filled.append(last)
    vols, nxt = [None] * len(volumes), None
    for i in range(len(volumes) - 1, -1, -1):
        nxt = volumes[i] if volumes[i] is not None else nxt
        vols[i] = nxt
    alpha, y, out = 2.0 / (span + 1), None, []
    for i, c in enumerate(filled):
        prev = filled[i - 1] if i else None
        ret = c / prev - 1 if c is not None and prev not in (None, 0.0) else None
        frame = [x for x in filled[max(0, i - window + 1):i + 1] if x is not None]
        if not frame:
            sma = None
        elif min(frame) == max(frame):
            sma = min(frame)
        else:
            sma = sum(frame) / len(frame)
        if c is not None:
            y = c if y is None else y + alpha * (c - y)
        sig = 0 if sma is None or y is None else (1 if sma > y else -1 if sma < y else 0)
        out.append((c, vols[i], ret, sma, y, sig))
    return out


def random_series(rng, n):
    pool = [None, float("nan"), INF, -INF, 0.0, 1.0, 1.0, 2.5]
    closes, c = [], rng.uniform(1, 100)
    for _ in range(n):
        if rng.random() < 0.25:
            closes.append(rng.choice(pool))
        else:
            c = c if rng.random() < 0.2 else round(c * (1 + rng.uniform(-0.05, 0.05)), 2)
            closes.append(c)
    volumes = [None if rng.random() < 0.2 else rng.randint(0, 1000) for _ in range(n)]
    return closes, volumes


@pytest.mark.parametrize("window,span", [(2, 2), (5, 3), (30, 14)])
def test_transform_matches_plain_python(spark, window, span):
    rng = random.Random(window * 100 + span)
    series, rows = {}, []
    for k in range(40):
        n = rng.randint(1, 70)
        closes, volumes = random_series(rng, n)
        days = sorted(rng.sample(range(2000), n))
        t = f"T{k:02d}"
        series[t] = reference(closes, volumes, window, span)
        rows += [(dt.date(2020, 1, 1) + dt.timedelta(days=d), t, c, v)
                 for d, c, v in zip(days, closes, volumes)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "Date date, Ticker string, Close double, Volume long")
    out = transform_bars(df.repartition(5), window, span)
    got = {}
    for r in out.collect():
        got.setdefault(r.Ticker, []).append(r)
    assert sum(len(v) for v in got.values()) == len(rows)
    for t, expected in series.items():
        actual = [(r.Close, r.Volume, r.DailyReturn, r[f"RollAvg{window}Days"], r[f"EMA{span}"],
                   r.Crossover) for r in sorted(got[t], key=lambda r: r.Date)]
        for a, e in zip(actual, expected):
            for x, y in zip(a[:5], e[:5]):
                assert (x is None and y is None) or (
                    x is not None and y is not None and abs(x - y) <= 1e-9 * max(1, abs(y))), (t, a, e)
            if a[3] is not None and a[4] is not None and abs(a[3] - a[4]) > 1e-9 * abs(a[4]):
                assert a[5] == e[5], (t, a, e)
