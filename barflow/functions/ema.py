"""The smoothing factor of exponential moving averages."""

from __future__ import annotations


def ema_alpha(span: int) -> float:
    """Smoothing factor of a span: 2 / (span + 1)."""
    return 2.0 / (int(span) + 1)
