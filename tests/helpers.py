"""Comparison helpers for Spark results."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

TOL = 1e-9


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
        if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.date()
        return v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= TOL * max(1.0, abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[list(columns)].itertuples(index=False)]


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys) -> None:
    """Same rows (matched on ``keys``) and values equal within a relative 1e-9."""
    cols = list(actual.columns)
    assert set(cols) == set(expected.columns), (cols, list(expected.columns))
    a = sorted(rows_of(actual, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in keys))
    e = sorted(rows_of(expected, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in keys))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            assert _same(x, y), f"column {c}: {x!r} != {y!r} in row {ra}"
