"""Pick the newest row per key.

``row_number() ... = 1`` lets Spark place a partial per-key limit before the
shuffle (WindowGroupLimit), so at most one row per key and input split crosses
the network even when one key holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for every key, the row that sorts first under ``order``.

    ``order`` must break every tie between distinct rows; rows that tie on it
    completely are copies, and one of them is kept.
    """
    rn = "__rn"
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
