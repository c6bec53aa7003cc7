"""Gap filling: prices forward, volume backward.

By default each ticker is filled on its own (``scope="ticker"``): a ticker's
leading price gap and trailing volume gap stay open. ``scope="panel"`` fills
the tickers as one stacked panel in list order instead, so a leading price gap
takes the previous ticker's last price and a trailing volume gap takes the next
ticker's first volume (``fill_across_tickers``).

NaN and infinite prices count as missing and are filled like NULLs. Absent
columns are skipped; no row is added or dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from barflow.functions.numeric import finite_or_null
from barflow.schema import DATE, PRICE_COLUMNS, TICKER, VOLUME, require_columns


def _series_window(partition: Sequence[str], descending: bool = False):
    order = F.col(DATE).desc() if descending else F.col(DATE).asc()
    return (Window.partitionBy(*[F.col(f"`{c}`") for c in partition]).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def price_columns(df: DataFrame) -> list[str]:
    return [c for c in PRICE_COLUMNS if c in df.columns]


def ffill_prices(df: DataFrame, partition: Sequence[str] = (TICKER,),
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Replace a missing price with the latest earlier known one in the series."""
    cols = list(columns) if columns is not None else price_columns(df)
    if not cols:
        return df
    w = _series_window(partition)
    return df.withColumns({c: F.last(finite_or_null(c), ignorenulls=True).over(w) for c in cols})


def bfill_volume(df: DataFrame, partition: Sequence[str] = (TICKER,)) -> DataFrame:
    """Replace a missing Volume with the next known one in the series.

    A running ``last`` over the date-descending order is linear per series,
    unlike a frame reaching to ``unboundedFollowing``.
    """
    if VOLUME not in df.columns:
        return df
    w = _series_window(partition, descending=True)
    return df.withColumn(VOLUME, F.last(VOLUME, ignorenulls=True).over(w))


def fill_across_tickers(df: DataFrame, order_col: str = "ticker_pos",
                        group: Sequence[str] = ()) -> DataFrame:
    """Fill as one panel: tickers stacked by ``order_col`` within each ``group``.

    Each ticker is filled on its own first; then its remaining leading price
    gap takes the last price of the nearest earlier ticker that has one, and
    its remaining trailing volume gap the first volume of the nearest later
    ticker that has one. The carried values come from a table with one row per
    ticker of the panel, so only that small table is ordered as a whole per
    group; the bars themselves stay partitioned by ticker.
    """
    require_columns(df, DATE, TICKER, order_col)
    prices = price_columns(df)
    part = [*group, TICKER]
    filled = ffill_prices(bfill_volume(df, part), part, prices)

    edge_aggs = [F.max_by(F.col(f"`{c}`"), F.col(DATE)).alias(c) for c in prices]
    if VOLUME in df.columns:
        edge_aggs.append(F.min_by(F.col(VOLUME), F.col(DATE)).alias(VOLUME))
    if not edge_aggs:
        return filled
    edges = filled.groupBy(*group, TICKER, order_col).agg(*edge_aggs)

    grp = [F.col(f"`{g}`") for g in group]
    before = (Window.partitionBy(*grp).orderBy(F.col(order_col).asc())
              .rowsBetween(Window.unboundedPreceding, -1))
    after = (Window.partitionBy(*grp).orderBy(F.col(order_col).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    carry = {f"__carry_{c}": F.last(F.col(f"`{c}`"), ignorenulls=True).over(before)
             for c in prices}
    if VOLUME in df.columns:
        carry[f"__carry_{VOLUME}"] = F.last(F.col(VOLUME), ignorenulls=True).over(after)
    carried = edges.select(*group, TICKER, order_col, *[v.alias(k) for k, v in carry.items()])

    joined = filled.join(carried, [*group, TICKER, order_col], "left")
    fills = {c: F.coalesce(F.col(f"`{c}`"), F.col(f"`__carry_{c}`"))
             for c in [*prices, *([VOLUME] if VOLUME in df.columns else [])]}
    return joined.withColumns(fills).select(*[F.col(f"`{c}`") for c in df.columns])


def clean_bars(df: DataFrame, scope: str = "ticker", order_col: str = "ticker_pos",
               group: Sequence[str] = ()) -> DataFrame:
    """Fill prices forward and Volume backward, per ticker or across the panel.

    The backfill runs first so that, per ticker, the descending sort comes
    before the ascending one that the indicators reuse.
    """
    require_columns(df, DATE, TICKER)
    if scope == "ticker":
        part = [*group, TICKER]
        return ffill_prices(bfill_volume(df, part), part)
    if scope == "panel":
        return fill_across_tickers(df, order_col, group)
    raise ValueError(f"fill scope must be 'ticker' or 'panel', got {scope!r}")
