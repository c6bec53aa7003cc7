"""As-of lookup: the newest version of a keyed record as it stood at a point in time.

Spark has no as-of join, so the probes and the versions are stacked and ordered
by time inside each key; a running ``last(..., ignorenulls)`` then hands every
probe the newest version published at or before it. This stays linear, needs
one shuffle on the key, and never pairs every probe with every version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def asof_latest(probes: DataFrame, versions: DataFrame, keys: Sequence[str], probe_time: str,
                version_time: str, tie: str, out: str = "asof") -> DataFrame:
    """Attach to each probe the newest version with ``version_time <= probe_time``.

    Versions publishing at the same instant are ordered by ``tie`` (larger is
    newer). The match is a struct column ``out`` holding every version column,
    NULL when no version existed yet. ``keys`` must exist in both inputs.
    """
    keys = list(keys)
    vcols = [c for c in versions.columns if c not in keys]
    pcols = [c for c in probes.columns if c not in keys]
    vstruct = F.struct(*[F.col(f"`{c}`") for c in vcols])
    pstruct = F.struct(*[F.col(f"`{c}`") for c in pcols])
    stacked = versions.select(
        *keys, F.col(version_time).alias("__t"), F.lit(0).alias("__kind"),
        F.col(tie).alias("__tie"), vstruct.alias("__v"),
        F.lit(None).cast(probes.select(pstruct).schema[0].dataType).alias("__p"),
    ).unionByName(probes.select(
        *keys, F.col(probe_time).alias("__t"), F.lit(1).alias("__kind"),
        F.lit(None).cast(versions.select(F.col(tie)).schema[0].dataType).alias("__tie"),
        F.lit(None).cast(versions.select(vstruct).schema[0].dataType).alias("__v"),
        pstruct.alias("__p"),
    ))
    w = (Window.partitionBy(*keys).orderBy("__t", "__kind", "__tie")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = stacked.withColumn(out, F.last("__v", ignorenulls=True).over(w))
    return matched.where(F.col("__kind") == 1).select(
        *keys, *[F.col(f"__p.`{c}`").alias(c) for c in pcols], out)
