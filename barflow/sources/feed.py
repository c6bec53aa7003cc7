"""The provider feed: one row per delivered version of a daily bar.

A bar (Ticker, Date) can arrive in several versions: intraday ones, the
end-of-day one, and corrections days or months later. The *current* bar is the
version with the latest ``published_at``, ties to the larger ``revision_id``.
A repeated delivery repeats the whole row, so it never changes the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barflow.operators.latest import latest_per_key
from barflow.schema import (ADJ_CLOSE, CLOSE, DATE, HIGH, LOW, OPEN, TICKER, VOLUME)
from barflow.sources.tables import read_table

FEED_TABLE = "bar_revisions"
REVISION_ID = "revision_id"
PUBLISHED_AT = "published_at"

#: Feed column -> bar column.
FEED_COLUMNS = {
    "revision_id": REVISION_ID,
    "ticker": TICKER,
    "bar_date": DATE,
    "open_price": OPEN,
    "high_price": HIGH,
    "low_price": LOW,
    "close_price": CLOSE,
    "adj_close": ADJ_CLOSE,
    "volume": VOLUME,
    "published_at": PUBLISHED_AT,
}

VERSION_COLUMNS = (REVISION_ID, TICKER, DATE, OPEN, HIGH, LOW, CLOSE, ADJ_CLOSE, VOLUME,
                   PUBLISHED_AT)


def bar_versions(feed: DataFrame) -> DataFrame:
    """Rename the provider's columns to the bar names used everywhere else."""
    return feed.select([F.col(src).alias(dst) for src, dst in FEED_COLUMNS.items()])


def read_bar_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered bar versions, repeated deliveries included."""
    return bar_versions(read_table(spark, tables_dir, FEED_TABLE))


def newest_first() -> list:
    """Version order: latest publication first, then the larger revision id."""
    return [F.col(PUBLISHED_AT).desc(), F.col(REVISION_ID).desc()]


def distinct_versions(versions: DataFrame) -> DataFrame:
    """One row per revision_id.

    Rows that share a revision_id are whole-row copies, so a plain
    ``distinct`` is exact and runs as a hash aggregate with map-side combine.
    """
    return versions.distinct()


def current_bars(versions: DataFrame) -> DataFrame:
    """The current version of every (Ticker, Date), with its revision_id and published_at."""
    return latest_per_key(versions, (TICKER, DATE), newest_first())


def read_current_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_bars(read_bar_versions(spark, tables_dir))
