"""Small frame-shaping operators: ticker and date filters, stacking, flattening, preview."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, functions as F, types as T

from barflow.schema import DATE, TICKER

#: Rows per task of a chain of windows. Each window of the chain may hold a sorted copy of them.
TASK_ROWS = 200_000


def deal_out(df: DataFrame, rows: int, keys: Sequence[str]) -> DataFrame:
    """Bring rows with the same keys together, in as many partitions as ``rows``, their number, needs.

    The number of partitions grows with the table, so the memory of one task does not.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, math.ceil(rows / TASK_ROWS)), *[F.col(f"`{k}`") for k in keys])


def filter_tickers(df: DataFrame, tickers: str | Sequence[str] | DataFrame) -> DataFrame:
    """Keep the listed tickers. A single string is one ticker (a comma does not split it).

    A DataFrame of tickers becomes a left-semi join, which suits long lists.
    """
    if isinstance(tickers, DataFrame):
        return df.join(tickers.select(TICKER).distinct(), TICKER, "left_semi")
    tickers = [tickers] if isinstance(tickers, str) else list(dict.fromkeys(tickers))
    if not tickers:
        raise ValueError("empty ticker list")
    return df.where(F.col(TICKER).isin(tickers))


def filter_date_range(df: DataFrame, start, end) -> DataFrame:
    """Keep ``start <= Date < end`` (the end is exclusive); pushed down to file scans."""
    return df.where((F.col(DATE) >= F.lit(start).cast("date")) & (F.col(DATE) < F.lit(end).cast("date")))


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from a frame becomes NULL there."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _flatten_maps(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``flatten_columns`` for maps from ticker to value, whose tickers only the rows know."""
    tickers = F.array_distinct(F.flatten(F.array(*[F.map_keys(F.coalesce(F.col(f"`{c}`"), F.create_map().cast(df.schema[c].dataType))) for c in fields])))
    rows = df.withColumn(TICKER, F.explode(tickers))
    values = {c: F.try_element_at(F.col(f"`{c}`"), F.col(TICKER)) for c in fields}
    first = next(i for i, c in enumerate(df.columns) if c in fields)
    cols = [values[c].alias(c) if c in fields else F.col(f"`{c}`") for c in df.columns]
    return rows.select(*cols[:first], TICKER, *cols[first:])


def flatten_columns(df: DataFrame) -> DataFrame:
    """Replace columns labelled by field and then ticker by flat columns under the field's name.

    Providers that label columns this way deliver structs, ``Close: struct<AAPL:
    double, MSFT: double>``, or, for more tickers than a schema should name, maps from
    ticker to value. A frame of several tickers becomes one row per input row and
    ticker, with a ``Ticker`` column before the first field; a ticker that no map of a
    row names, or without any value in its structs, has no bar there. A struct frame of one ticker keeps its rows and
    gets no such column. Flat columns are left alone.
    """
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if maps:
        return _flatten_maps(df, maps)
    nested = {f.name: f.dataType.names for f in df.schema.fields if isinstance(f.dataType, T.StructType)}
    tickers = list(dict.fromkeys(t for names in nested.values() for t in names))

    def value(field: str, ticker: str):
        found = F.col(f"`{field}`").getField(ticker) if ticker in nested[field] else F.lit(None)
        return found.alias(field)

    if len(tickers) < 2:
        return df.select([value(c, tickers[0]) if nested.get(c) else F.col(f"`{c}`") for c in df.columns])
    bars = F.array(*[F.struct(F.lit(t).alias(TICKER), *[value(c, t) for c in nested]) for t in tickers])
    rows = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in nested], F.explode(bars).alias("_bar"))
    has_value = reduce(lambda a, b: a | b, [F.col("_bar").getField(c).isNotNull() for c in nested])
    cols = [F.col("_bar").getField(c).alias(c) if c in nested else F.col(f"`{c}`") for c in df.columns]
    first = next(i for i, c in enumerate(df.columns) if c in nested)
    return rows.where(has_value).select(*cols[:first], F.col("_bar").getField(TICKER).alias(TICKER), *cols[first:])


def preview_head(df: DataFrame, n: int = 5, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows: by ``order`` when given, else by (Ticker, Date) when present."""
    if order is None:
        order = [c for c in (TICKER, DATE) if c in df.columns]
    return (df.orderBy(*order) if order else df).limit(n)
