"""Date ranges ``[start_date, end_date)``: merging those that overlap or touch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

START, END = "start_date", "end_date"


def merge_ranges(ranges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The fewest ranges per key that cover exactly the days of all its ranges.

    Chains of ranges merge as well. ``merged`` counts the ranges in each result and
    ``days`` adds up their single lengths. Ranges without a day, or without a start
    or end, are left out.

    Ranges that start on the same day are one range already, so at most one row per
    key and calendar day reaches the windows, however many ranges there are.
    """
    length = F.datediff(END, START)
    starts = ranges.where(length > 0).groupBy(*keys, START).agg(
        F.max(END).alias("__end"), F.count("*").alias("__n"), F.sum(length).alias("__days"))
    by_key = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(START)
    begin = Window.unboundedPreceding
    reached = F.max("__end").over(by_key.rowsBetween(begin, -1))
    opens = F.when(F.col(START) > reached, 1).otherwise(0)
    numbered = starts.withColumn("__opens", opens).withColumn(
        "__range", F.sum("__opens").over(by_key.rowsBetween(begin, 0)))
    return numbered.groupBy(*keys, "__range").agg(
        F.min(START).alias(START), F.max("__end").alias(END),
        F.sum("__n").alias("merged"), F.sum("__days").alias("days")).drop("__range")
