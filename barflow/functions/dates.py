"""Date expressions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_DAY = 86_400_000_000

#: A date cell: yyyy-MM-dd, optionally followed by a space, a time of day and its UTC offset.
DATE_CELL_PATTERN = r"^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}(:\d{2}(\.\d+)?)?([+-]\d{2}:?\d{2}|Z)?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight_micros(day: Column | str) -> Column:
    """Microseconds since the epoch at 00:00 UTC of a date."""
    return F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY)


def run_label(ts: Column | str) -> Column:
    """Run label of an extract: the UTC date of its start as ``YYYY_MM_DD``."""
    return F.date_format(utc_date(ts), "yyyy_MM_dd")


def parse_date_text(text: Column | str) -> Column:
    """The leading yyyy-MM-dd of a date cell as a date, NULL when it is not one.

    The text must be a real calendar date, alone or followed by a space and a
    time; anything else (``N/A``, a header word, a message) gives NULL rather
    than an error.
    """
    t = _col(text)
    day = F.regexp_extract(t, DATE_CELL_PATTERN, 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))
