"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.corpus import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it can reach: ``id, component``.

    Each pass takes the least label among a node's neighbours, then that label's
    own label, so the distance covered doubles. Passes end when no label changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least")).select(
        "id", F.least("id", "least").alias("component"), F.lit(True).alias("changed")), "labels")
    while not labels.filter("changed").isEmpty():
        near = both.join(labels.select(F.col("id").alias("b"), F.col("component").alias("other")), "b").groupBy(F.col("a").alias("id")).agg(F.min("other").alias("other"))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "other").alias("component"))
        onward = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        labels = stored(lower.join(onward, "component").select("id", F.least("component", "next").alias("component"),
                                                               (F.least("component", "next") < F.col("old")).alias("changed")), "labels")
    return labels.select("id", "component")
