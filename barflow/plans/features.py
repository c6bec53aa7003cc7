"""The transform: current bars -> filled bars -> daily return, SMA, EMA and signal.

Plan shape: one shuffle on (Ticker, Date) picks the current version of every
bar (with a partial top-1 before it), and one shuffle on Ticker then feeds every
per-ticker window. Windows that a job does not use drop out of its plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from barflow.functions.numeric import finite_or_null
from barflow.operators.clean import clean_bars
from barflow.operators.indicators import (TIE, with_crossover, with_daily_return, with_ema,
                                          with_emas, with_rolling_average)
from barflow.schema import (BAR_COLUMNS, CLOSE, CROSSOVER, DATE,
                            DEFAULT_SPAN, DEFAULT_WINDOW, TICKER, cast_bars, check_window, ema_name,
                            require_columns, roll_avg_name)
from barflow.sources.feed import read_current_bars

#: Spans of the multi-span EMA job.
MULTI_SPANS = (9, 12, 14, 26)


def transform_bars(bars: DataFrame, window: int | str = DEFAULT_WINDOW, span: int | str = DEFAULT_SPAN,
                   fill_scope: str = "ticker", order_col: str = "ticker_pos",
                   group: Sequence[str] = ()) -> DataFrame:
    """Clean -> daily return -> rolling mean -> EMA -> signal, on filled closes.

    ``bars`` needs Date, Ticker and Close; other bar columns are filled when
    present and any extra column passes through. ``group`` adds key columns
    (for example a run label) that separate independent panels.

    ``window`` and ``span`` may name columns that hold each series' own values;
    the averages are then called ``RollAvg`` and ``EMA``.
    """
    check_window(window, span)
    require_columns(bars, DATE, TICKER, CLOSE)
    part = [*group, TICKER]
    out = clean_bars(cast_bars(bars), fill_scope, order_col, group)
    out = with_daily_return(out, partition=part)
    out = with_rolling_average(out, window, partition=part)
    out = with_emas(out, {ema_name(span): span}, partition=part)
    return with_crossover(out, window, span)


def bar_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in BAR_COLUMNS])


def current_features(spark: SparkSession, tables_dir: str, window: int = DEFAULT_WINDOW,
                     span: int = DEFAULT_SPAN, columns: Sequence[str] = BAR_COLUMNS) -> DataFrame:
    """Features of every ticker's current bars, filled per ticker.

    ``columns`` picks the bar columns to carry.
    """
    bars = read_current_bars(spark, tables_dir).select(*[F.col(f"`{c}`") for c in columns])
    return transform_bars(bars, window, span)


#: The bar columns the signal analytics need.
CLOSE_ONLY = (DATE, TICKER, CLOSE)


def features_all_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current bar with its fills and the four features (window 30, span 14)."""
    return current_features(spark, tables_dir)


def crossover_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bar: the 30-row mean, the 14-span EMA of the filled close, and their signal."""
    f = current_features(spark, tables_dir, columns=CLOSE_ONLY)
    return f.select(DATE, TICKER, roll_avg_name(DEFAULT_WINDOW), ema_name(DEFAULT_SPAN),
                    CROSSOVER)


def _unfilled_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = read_current_bars(spark, tables_dir)
    return bars.select(DATE, TICKER, finite_or_null(CLOSE).alias(CLOSE))


def daily_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily return of every current bar against the ticker's previous bar, unfilled."""
    return with_daily_return(_unfilled_close(spark, tables_dir))


def rolling_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-row rolling mean of the unfilled close per ticker."""
    return with_rolling_average(_unfilled_close(spark, tables_dir), DEFAULT_WINDOW)


def ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-span recursive EMA of the unfilled close per ticker."""
    out = with_ema(_unfilled_close(spark, tables_dir), [DEFAULT_SPAN])
    return out.select(DATE, TICKER, CLOSE, ema_name(DEFAULT_SPAN))


def ema_multi_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EMAs of the filled close for spans 9, 12, 14 and 26, from one pass per ticker."""
    bars = clean_bars(read_current_bars(spark, tables_dir).select(TICKER, DATE, CLOSE))
    out = with_ema(bars, MULTI_SPANS)
    return out.select(TICKER, DATE, CLOSE, *[ema_name(s) for s in MULTI_SPANS])


def clean_current_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars with prices filled forward and Volume backward, per ticker."""
    return clean_bars(bar_columns(read_current_bars(spark, tables_dir)))


# Reference SQL (DuckDB) for the jobs above, over the tables as views.

#: Current version of every bar, renamed to bar columns, NaN/inf prices as NULL.
CURRENT_BARS_SQL = """
SELECT ticker AS "Ticker", bar_date AS "Date",
       CASE WHEN isfinite(open_price) THEN open_price END AS "Open",
       CASE WHEN isfinite(high_price) THEN high_price END AS "High",
       CASE WHEN isfinite(low_price) THEN low_price END AS "Low",
       CASE WHEN isfinite(close_price) THEN close_price END AS "Close",
       CASE WHEN isfinite(adj_close) THEN adj_close END AS "Adj Close",
       volume AS "Volume", revision_id, published_at
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, bar_date
                                   ORDER BY published_at DESC, revision_id DESC) AS rn
      FROM bar_revisions) v
WHERE rn = 1
"""

def clean_bars_sql(bars_sql: str, group: Sequence[str] = (), others: Sequence[str] = ()) -> str:
    """Reference SQL filling ``bars_sql`` per ticker (within ``group``): prices forward, volume back.

    ``others`` names further columns to keep as they are.
    """
    part = ", ".join([*(f'"{g}"' for g in group), '"Ticker"'])
    keep = "".join(f'"{g}", ' for g in [*group, *others])
    return f"""
SELECT {keep}"Date", "Ticker",
       last_value("Open" IGNORE NULLS) OVER past AS "Open",
       last_value("High" IGNORE NULLS) OVER past AS "High",
       last_value("Low" IGNORE NULLS) OVER past AS "Low",
       last_value("Close" IGNORE NULLS) OVER past AS "Close",
       last_value("Adj Close" IGNORE NULLS) OVER past AS "Adj Close",
       last_value("Volume" IGNORE NULLS) OVER ahead AS "Volume"
FROM ({bars_sql}) cur
WINDOW past AS (PARTITION BY {part} ORDER BY "Date" ROWS UNBOUNDED PRECEDING),
       ahead AS (PARTITION BY {part} ORDER BY "Date" DESC ROWS UNBOUNDED PRECEDING)
"""


#: Current bars filled per ticker: prices forward, volume backward.
CLEAN_BARS_SQL = clean_bars_sql(CURRENT_BARS_SQL)

#: Daily return of the unfilled close.
DAILY_RETURN_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT "Date", "Ticker", "Close",
       "Close" / nullif(lag("Close") OVER (PARTITION BY "Ticker" ORDER BY "Date"), 0) - 1
         AS "DailyReturn"
FROM cur
"""

#: 30-row rolling mean of the unfilled close.
ROLLING_AVERAGE_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT "Date", "Ticker", "Close",
       CASE WHEN min("Close") OVER r = max("Close") OVER r THEN min("Close") OVER r
            ELSE avg("Close") OVER r END AS "RollAvg30Days"
FROM cur
WINDOW r AS (PARTITION BY "Ticker" ORDER BY "Date" ROWS 29 PRECEDING)
"""

#: 14-span recursive EMA of the unfilled close, folded over every earlier known close.
EMA_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
framed AS (
  SELECT *, list("Close") FILTER (WHERE "Close" IS NOT NULL)
              OVER (PARTITION BY "Ticker" ORDER BY "Date" ROWS UNBOUNDED PRECEDING) AS xs
  FROM cur)
SELECT "Date", "Ticker", "Close",
       CASE WHEN len(xs) > 0
            THEN list_reduce(xs, lambda y, x: y + (2::DOUBLE / 15) * (x - y)) END AS "EMA14"
FROM framed
"""


def features_sql(window: int | str = DEFAULT_WINDOW, span: int | str = DEFAULT_SPAN,
                 bars_sql: str = CURRENT_BARS_SQL, group: Sequence[str] = ()) -> str:
    """Reference SQL of the features of ``bars_sql`` (filled per ticker within ``group``).

    ``bars_sql`` must give Date, Ticker and the bar columns with NaN and
    infinite prices already NULL; ``group`` columns come last in the output.
    ``window`` and ``span`` may name columns of it.
    """
    own = [c for c in (window, span) if isinstance(c, str)]
    rows, steps = (f'"{c}"' if isinstance(c, str) else c for c in (window, span))
    kept = "".join(f'"{c}", ' for c in own)
    part = ", ".join([*(f'"{g}"' for g in group), '"Ticker"'])
    tail = "".join(f', "{g}"' for g in group)
    return f"""
WITH filled AS ({clean_bars_sql(bars_sql, group, own)}),
framed AS (
  SELECT *,
         "Close" / nullif(lag("Close") OVER w, 0) - 1 AS "DailyReturn",
         CASE WHEN min("Close") OVER r = max("Close") OVER r THEN min("Close") OVER r
              ELSE avg("Close") OVER r END AS sma,
         list("Close") FILTER (WHERE "Close" IS NOT NULL) OVER w AS xs
  FROM filled
  WINDOW w AS (PARTITION BY {part} ORDER BY "Date" ROWS UNBOUNDED PRECEDING),
         r AS (PARTITION BY {part} ORDER BY "Date" ROWS {rows} - 1 PRECEDING)),
folded AS (
  SELECT *, CASE WHEN len(xs) > 0
                 THEN list_reduce(xs, lambda y, x: y + (2::DOUBLE / ({steps} + 1)) * (x - y))
            END AS ema
  FROM framed)
SELECT "Date", "Ticker", "Open", "High", "Low", "Close", "Adj Close", "Volume",
       {kept}"DailyReturn", sma AS "{roll_avg_name(window)}", ema AS "{ema_name(span)}",
       CASE WHEN sma - ema > {TIE} * abs(ema) THEN 1 WHEN ema - sma > {TIE} * abs(ema) THEN -1 ELSE 0 END
         AS "Crossover"{tail}
FROM folded
"""


#: Features of every current bar with window 30 and span 14.
FEATURES_ALL_TICKERS_SQL = features_sql()

#: The signal and the two averages it compares.
CROSSOVER_SIGNAL_SQL = f"""
SELECT "Date", "Ticker", "RollAvg30Days", "EMA14", "Crossover"
FROM ({FEATURES_ALL_TICKERS_SQL}) f
"""


def _ema_fold(span: int) -> str:
    return (f'CASE WHEN len(xs) > 0 THEN list_reduce(xs, lambda y, x: y + (2::DOUBLE / {span + 1})'
            f' * (x - y)) END AS "EMA{span}"')


#: EMAs of the filled close for spans 9, 12, 14 and 26.
EMA_MULTI_SPAN_SQL = f"""
WITH filled AS ({CLEAN_BARS_SQL}),
framed AS (
  SELECT *, list("Close") FILTER (WHERE "Close" IS NOT NULL)
              OVER (PARTITION BY "Ticker" ORDER BY "Date" ROWS UNBOUNDED PRECEDING) AS xs
  FROM filled)
SELECT "Ticker", "Date", "Close", {", ".join(_ema_fold(s) for s in MULTI_SPANS)}
FROM framed
"""
