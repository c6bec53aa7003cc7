"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a finite number, False for NaN or an infinity, NULL for NULL."""
    x = _col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(_INF))


def finite_or_null(c: Column | str) -> Column:
    """The value when finite; NaN and infinities become NULL (missing)."""
    x = _col(c)
    return F.when(is_finite(x), x)
