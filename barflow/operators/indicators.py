"""Per-ticker indicators: daily return, rolling mean, recursive EMA and the signal.

All of them are Spark windows that keep a ticker's rows together, so a chain of
them shares one shuffle, and those that a query does not use drop out of its plan.
Window and span are numbers, or names of columns that hold one value per series.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from barflow.functions.ema import ema_alpha
from barflow.functions.numeric import finite_or_null
from barflow.schema import (CLOSE, CROSSOVER, DAILY_RETURN, DATE, TICKER, ema_name,
                            require_columns, roll_avg_name)

#: Rolling windows up to this many rows read their frame anew for every row.
SHORT_WINDOW = 250
#: Powers of e by which a value's weight in an EMA falls within a segment, at least.
SEGMENT_DECAY = 60
#: The same, at most: e to this power, times any price, is far inside the range of numbers.
MOST_DECAY = 250
#: Averages closer than this, relative to each other, are equal but for rounding.
TIE = 1e-12


def _by_ticker(partition: Sequence[str]):
    return Window.partitionBy(*[F.col(f"`{c}`") for c in partition]).orderBy(F.col(DATE))


def with_daily_return(df: DataFrame, close: str = CLOSE, out: str = DAILY_RETURN,
                      partition: Sequence[str] = (TICKER,)) -> DataFrame:
    """``Close / previous Close - 1`` per ticker, in that order of operations.

    The previous row is the ticker's nearest earlier date present. NULL on the
    first row, when either close is missing, or when the previous close is 0.
    """
    x = finite_or_null(close)
    prev = F.lag(x).over(_by_ticker(partition))
    return df.withColumn(out, F.try_divide(x, prev) - F.lit(1.0))


def _totals(x: Column, w) -> Column:
    """Sum, number, lowest and highest of the known values in a frame."""
    return F.struct(F.sum(x).over(w).alias("sum"), F.count(x).over(w).alias("n"),
                    F.min(x).over(w).alias("low"), F.max(x).over(w).alias("high"))


def with_frame_totals(df: DataFrame, names: Mapping[int, str], close: str = CLOSE,
                      partition: Sequence[str] = (TICKER,)) -> DataFrame:
    """Add, under its name, the totals of the last ``window`` rows for each of several windows.

    Only the shortest frame is read anew for every row. A longer one adds the rows
    before the next shorter frame, and takes them from the totals of an earlier row
    where a window of that length is among ``names``.
    """
    x, rows, shorter = F.col(f"`{close}`"), _by_ticker(partition), 0
    for window in sorted(names):
        if not shorter:
            df = df.withColumn(names[window], _totals(x, rows.rowsBetween(1 - window, 0)))
        else:
            rest = window - shorter
            older = F.lag(names[rest], shorter).over(rows) if rest in names else _totals(x, rows.rowsBetween(1 - window, -shorter))
            df = df.withColumn("__older", older)
            a, b = F.col(names[shorter]), F.col("__older")
            both = lambda c: (F.coalesce(a[c], F.lit(0)) + F.coalesce(b[c], F.lit(0))).alias(c)
            df = df.withColumn(names[window], F.struct(both("sum"), both("n"), F.least(a["low"], b["low"]).alias("low"),
                                                       F.greatest(a["high"], b["high"]).alias("high")))
        shorter = window
    return df.drop("__older")


def rolling_mean(close: Column, window: int, partition: Sequence[str] = (TICKER,),
                 totals: Column | None = None) -> Column:
    """Mean of the known closes among the current row and the ``window - 1`` before it.

    Rows are counted, not calendar days, and one known value is enough. When
    every known value in the frame is equal the result is exactly that value.
    ``totals`` are the frame's, if they are known (see ``with_frame_totals``).
    """
    if totals is not None:
        return F.when(totals["low"] == totals["high"], totals["low"]).otherwise(F.try_divide(totals["sum"], totals["n"]))
    w = _by_ticker(partition).rowsBetween(1 - int(window), Window.currentRow)
    lo, hi = F.min(close).over(w), F.max(close).over(w)
    return F.when(lo == hi, lo).otherwise(F.avg(close).over(w))


def _block_mean(df: DataFrame, window: int | str, close: str, out: str,
                partition: Sequence[str]) -> DataFrame:
    """The rolling mean at a cost per row that does not grow with the window.

    Each series is cut into blocks of ``window`` rows. A frame then is the start of
    one block and the end of the block before, and both are running aggregates.
    Nothing outside the frame enters a sum, so nothing has to be subtracted again.
    """
    keys = [F.col(f"`{c}`") for c in partition]
    size = F.col(f"`{window}`") if isinstance(window, str) else F.lit(int(window))
    at = F.row_number().over(_by_ticker(partition)) - 1
    rows = df.withColumn("__at", at).withColumns({
        "__block": F.floor(F.col("__at") / size), "__offset": F.col("__at") % size})
    block = Window.partitionBy(*keys, "__block")

    x, begin = finite_or_null(close), Window.unboundedPreceding
    rows = rows.withColumn("__after", _totals(x, block.orderBy(F.col(DATE).desc()).rowsBetween(begin, -1)))
    rows = rows.withColumn("__upto", _totals(x, block.orderBy(DATE).rowsBetween(begin, 0)))
    # The same offset one block earlier is exactly ``window`` rows back.
    rows = rows.withColumn("__before", F.lag("__after").over(Window.partitionBy(*keys, "__offset").orderBy("__block")))
    low = F.least("__upto.low", "__before.low")
    both = lambda c: F.coalesce(f"__upto.{c}", F.lit(0)) + F.coalesce(f"__before.{c}", F.lit(0))
    mean = F.when(low == F.greatest("__upto.high", "__before.high"), low).otherwise(F.try_divide(both("sum"), both("n")))
    return rows.withColumn(out, mean).drop("__at", "__block", "__offset", "__after", "__upto", "__before")


def with_rolling_average(df: DataFrame, window: int | str = 30, close: str = CLOSE,
                         out: str | None = None,
                         partition: Sequence[str] = (TICKER,)) -> DataFrame:
    """Add the mean of the known closes in the last ``window`` rows (see ``rolling_mean``).

    ``window`` may name a column that holds each series' own number of rows.
    """
    out = out or roll_avg_name(window)
    if isinstance(window, str):
        return _block_mean(df, window, close, out, partition)
    if int(window) < 1:
        raise ValueError(f"rolling window must be at least 1, got {window}")
    if window > SHORT_WINDOW:
        return _block_mean(df, window, close, out, partition)
    return df.withColumn(out, rolling_mean(finite_or_null(close), window, partition))


def _decay(span: int) -> float:
    """Powers of e by which a value's weight falls per row."""
    return math.log((span + 1) / (span - 1)) if span > 1 else math.inf


def _segment_rows(span: int | str) -> int | Column:
    """Known values per segment: a power of two, so that similar spans share their segments."""
    if isinstance(span, str):
        s = F.col(f"`{span}`")
        rows = F.pow(F.lit(2.0), F.ceil(F.log2(SEGMENT_DECAY / F.log((s + 1) / (s - 1)))))
        return F.when(s == 1, F.lit(1)).otherwise(rows.cast("long"))
    return 1 if span == 1 else 2 ** math.ceil(math.log2(SEGMENT_DECAY / _decay(span)))


def with_emas(df: DataFrame, spans: Mapping[str, int | str], close: str = CLOSE,
              partition: Sequence[str] = (TICKER,)) -> DataFrame:
    """Add a recursive EMA of the close per series for each output name and span.

    ``y`` starts at the first known close and then steps to ``y + alpha * (x - y)``;
    missing closes carry it on, and a series of equal closes gives exactly that value.

    Written out, ``y`` is a sum of all closes so far, each weighted by ``1 - alpha``
    to the power of its age. A series is summed in segments, as those powers soon
    leave the range of numbers. A segment adds the value that the one before ended
    with; what is older has lost all weight by then.
    """
    require_columns(df, DATE, close, *partition)
    keys = [F.col(f"`{c}`") for c in partition]
    begin = Window.unboundedPreceding
    x, past = F.col(f"`{close}`"), _by_ticker(partition).rowsBetween(begin, 0)
    out = df.withColumn(close, finite_or_null(close))
    out = out.withColumns({"__nth": F.count(x).over(past), "__low": F.min(x).over(past), "__high": F.max(x).over(past)})
    lengths = {_segment_rows(s) for s in spans.values() if not isinstance(s, str)}
    sharing: dict[int | str, dict[str, int | str]] = {}  # spans by the length of their segments, the longest that suits them
    for name, span in spans.items():
        length = span if isinstance(span, str) else max(n for n in lengths if n == _segment_rows(span) or n * _decay(span) <= MOST_DECAY)
        sharing.setdefault(length, {})[name] = span
    segment = Window.partitionBy(*keys, "__segment").orderBy(DATE).rowsBetween(begin, 0)
    series = Window.partitionBy(*keys).orderBy("__segment", DATE)
    for length, group in sharing.items():
        rows = _segment_rows(length) if isinstance(length, str) else F.lit(length)
        out = out.withColumn("__segment", F.floor((F.col("__nth") - 1) / rows))
        age = (F.col("__nth") - 1) % rows  # of the segment's first value
        alphas = {n: 2.0 / (F.col(f"`{s}`") + 1) if isinstance(s, str) else F.lit(ema_alpha(s)) for n, s in group.items()}
        weight = {n: F.pow(F.lit(1.0) - alpha, age) for n, alpha in alphas.items()}
        share = {n: F.when(F.col("__nth") == 1, F.lit(1.0)).otherwise(alpha) for n, alpha in alphas.items()}
        out = out.withColumns({f"__own_{n}": weight[n] * F.sum(share[n] * x / weight[n]).over(segment) for n in group})
        ended = x.isNotNull() & (age == rows - 1)
        out = out.withColumns({f"__before_{n}": F.last(F.when(ended, F.col(f"__own_{n}")), ignorenulls=True).over(series.rowsBetween(begin, -1)) for n in group})
        known = {n: F.when(x.isNotNull(), F.col(f"__own_{n}") + weight[n] * (F.lit(1.0) - alpha) * F.coalesce(f"__before_{n}", F.lit(0.0)))
                 for n, alpha in alphas.items()}
        flat = F.col("__low") == F.col("__high")
        out = out.withColumns({n: F.when(flat, F.col("__low")).otherwise(F.last(y, ignorenulls=True).over(series.rowsBetween(begin, 0))) for n, y in known.items()})
        out = out.drop(*[f"__{c}_{n}" for c in ("own", "before") for n in group])
    return out.drop("__nth", "__low", "__high", "__segment")


def with_ema(df: DataFrame, spans: Sequence[int] = (14,), close: str = CLOSE,
             partition: Sequence[str] = (TICKER,)) -> DataFrame:
    """Add ``EMA{span}`` for each span: the recursive EMA of the close per ticker."""
    for s in spans:
        if int(s) < 1:
            raise ValueError(f"EMA span must be at least 1, got {s}")
    return with_emas(df, {ema_name(s): int(s) for s in spans}, close, partition)


def crossover(sma: Column, ema: Column, tie: float = TIE) -> Column:
    """1 when the rolling mean is above the EMA, -1 below, else 0 (relative differences up to ``tie``, NULLs)."""
    margin = F.lit(tie) * F.abs(ema)
    return F.when(sma - ema > margin, 1).when(ema - sma > margin, -1).otherwise(0).cast("int")


def with_crossover(df: DataFrame, window: int | str = 30, span: int | str = 14,
                   out: str = CROSSOVER) -> DataFrame:
    return df.withColumn(out, crossover(F.col(roll_avg_name(window)), F.col(ema_name(span))))
