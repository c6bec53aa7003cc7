"""Validation rules for bar versions and key checks for panels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barflow.functions.dates import utc_midnight_micros
from barflow.functions.numeric import finite_or_null
from barflow.schema import CLOSE, DATE, HIGH, LOW, PRICE_COLUMNS, TICKER, VOLUME

#: Quarantine rule codes, in the order they are reported.
RULE_CODES = ("negative_price", "zero_close", "high_below_low", "negative_volume",
              "weekend_date", "published_before_date")


def broken_rules(published_at: str = "published_at") -> Column:
    """Array of the market-data rules a version breaks, in reporting order.

    NULL, NaN and infinite values break no rule.
    """
    def fin(c: str) -> Column:
        return finite_or_null(c)

    negative = F.lit(False)
    for c in PRICE_COLUMNS:
        negative = negative | F.coalesce(fin(c) < 0, F.lit(False))
    checks = [
        F.when(negative, F.lit("negative_price")),
        F.when(fin(CLOSE) == 0, F.lit("zero_close")),
        F.when(fin(HIGH) < fin(LOW), F.lit("high_below_low")),
        F.when(F.col(VOLUME) < 0, F.lit("negative_volume")),
        F.when(F.dayofweek(DATE).isin(1, 7), F.lit("weekend_date")),
        F.when(F.unix_micros(F.col(published_at)) < utc_midnight_micros(DATE),
               F.lit("published_before_date")),
    ]
    return F.array_compact(F.array(*checks))


#: Folder names of the two outcomes of a validation pass.
QUARANTINE, CLEAN = "quarantine", "clean"


def with_outcome(versions: DataFrame) -> DataFrame:
    """Add ``reasons`` and ``outcome`` (quarantine or clean) to every version."""
    tagged = versions.withColumn("reasons", broken_rules())
    return tagged.withColumn("outcome", F.when(F.size("reasons") > 0, QUARANTINE)
                             .otherwise(CLEAN))


def write_outcomes(versions: DataFrame, root: str) -> None:
    """Write quarantined and clean versions in one pass, one folder per outcome.

    ``<root>/outcome=quarantine`` holds the failures with their reasons and
    ``<root>/outcome=clean`` the versions that pass, from a single scan.
    """
    with_outcome(versions).write.mode("overwrite").partitionBy("outcome").parquet(root)


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What ``write_outcomes`` wrote below ``root``, of either outcome; no rows if there was none."""
    prices = ", ".join(f"`{c}` double" for c in PRICE_COLUMNS)
    return spark.read.schema(f"revision_id long, {TICKER} string, {DATE} date, {prices}, {VOLUME} long, published_at timestamp, "
                             "reasons array<string>, batch_id long, outcome string").parquet(root)


def split_by_rules(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined versions with ``reasons``, versions that pass every rule)."""
    tagged = versions.withColumn("reasons", broken_rules())
    bad = tagged.where(F.size("reasons") > 0)
    good = tagged.where(F.size("reasons") == 0).drop("reasons")
    return bad, good


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur on more than one row, with their count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Opt-in check: raise ValueError when a key repeats or is NULL; else return ``df``."""
    if df.where(reduce(or_, (F.col(k).isNull() for k in keys))).limit(1).count():
        raise ValueError(f"NULL in key ({', '.join(keys)})")
    dup = duplicate_keys(df, keys).limit(1).collect()
    if dup:
        raise ValueError(f"duplicate key ({', '.join(keys)}): {dup[0].asDict()}")
    return df
