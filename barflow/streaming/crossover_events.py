"""Signal-change events kept current while bar versions stream in.

State is kept per ticker with ``applyInPandasWithState``: the current version
of each of the ticker's bars (date, revision, publication time, close), the
filled close, EMA and signal of each day, and the events last emitted. When a
micro-batch brings versions for a ticker, its current bars are updated and the
series is recomputed from the earliest changed day on (a bar appended at the
end costs one window; a late correction recomputes only the days after it).
New or changed events are emitted as ``upsert`` and vanished ones as
``retract``. A ticker's state is one row per trading day, bounded by the
calendar however long the stream runs.

The change log is written per micro-batch into a folder named by the batch id
(overwritten on replay), and ``current_events`` folds it into the event table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barflow.functions.ema import ema_alpha
from barflow.functions.numeric import finite_or_null
from barflow.operators.indicators import TIE
from barflow.schema import CLOSE, DATE, DEFAULT_SPAN, DEFAULT_WINDOW, TICKER
from barflow.session import work_dir
from barflow.sources.feed import PUBLISHED_AT, REVISION_ID, bar_versions
from barflow.streaming.source import stream_table

CHANGE_SCHEMA = T.StructType([
    T.StructField(TICKER, T.StringType()),
    T.StructField(DATE, T.DateType()),
    T.StructField("from_signal", T.IntegerType()),
    T.StructField("to_signal", T.IntegerType()),
    T.StructField(CLOSE, T.DoubleType()),
    T.StructField("op", T.StringType()),
    T.StructField("seq", T.LongType()),
])

STATE_SCHEMA = T.StructType([
    T.StructField("days", T.ArrayType(T.IntegerType())),
    T.StructField("revs", T.ArrayType(T.LongType())),
    T.StructField("pubs", T.ArrayType(T.LongType())),
    T.StructField("closes", T.ArrayType(T.DoubleType())),
    T.StructField("filled", T.ArrayType(T.DoubleType())),
    T.StructField("emas", T.ArrayType(T.DoubleType())),
    T.StructField("sigs", T.ArrayType(T.IntegerType())),
    T.StructField("ev_days", T.ArrayType(T.IntegerType())),
    T.StructField("ev_from", T.ArrayType(T.IntegerType())),
    T.StructField("ev_to", T.ArrayType(T.IntegerType())),
    T.StructField("ev_close", T.ArrayType(T.DoubleType())),
    T.StructField("seq", T.LongType()),
])

_EPOCH = pd.Timestamp("1970-01-01")


def _as_list(v) -> list:
    """A state array as a plain list, NaN read back as None."""
    return [None if isinstance(x, float) and x != x else x for x in list(v)]


def _finite(x) -> float | None:
    return x if x is not None and x == x and abs(x) != float("inf") else None


def extend_signal(closes: list, filled: list, emas: list, sigs: list, start: int,
                  window: int, span: int) -> None:
    """Recompute filled close, EMA and signal in place from index ``start`` on.

    Values before ``start`` are kept: a change on one day only affects that
    day and the days after it, so appending a bar costs one window, not the
    whole history. The rules are those of the batch transform: the close is
    filled forward, the rolling mean counts rows (one known value is enough,
    and equal values give exactly that value), the EMA steps ``y + a(x - y)``
    from the first known close, and the signal compares the two.
    """
    alpha = ema_alpha(span)
    last = filled[start - 1] if start > 0 else None
    y = emas[start - 1] if start > 0 else None
    for i in range(start, len(closes)):
        c = _finite(closes[i])
        last = c if c is not None else last
        filled[i] = last
        if last is not None:
            y = last if y is None else y + alpha * (last - y)
        emas[i] = y
        frame = [v for v in filled[max(0, i - window + 1):i + 1] if v is not None]
        if not frame:
            sma = None
        elif min(frame) == max(frame):
            sma = frame[0]
        else:
            sma = sum(frame) / len(frame)
        sigs[i] = 0 if sma is None or y is None or abs(sma - y) <= TIE * abs(y) else 1 if sma > y else -1


def _update_ticker(window: int, span: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame],
               state: GroupState) -> Iterator[pd.DataFrame]:
        ticker = key[0]
        if state.exists:
            *arrays, seq = state.get
            (days, revs, pubs, closes, filled, emas, sigs,
             ev_d, ev_f, ev_t, ev_c) = [_as_list(v) for v in arrays]
        else:
            days, revs, pubs, closes, filled, emas, sigs = [], [], [], [], [], [], []
            ev_d, ev_f, ev_t, ev_c, seq = [], [], [], [], 0
        current = {d: (p, r, c) for d, r, p, c in zip(days, revs, pubs, closes)}
        new_rows = pd.concat(list(batches), ignore_index=True)
        new_days = (pd.to_datetime(new_rows[DATE]) - _EPOCH).dt.days.tolist()
        changed = set()
        for d, r, p, c in zip(new_days, new_rows[REVISION_ID].tolist(),
                              new_rows["__pub_us"].tolist(), new_rows[CLOSE].tolist()):
            d, c = int(d), (None if c is None or c != c else float(c))
            if d not in current or (p, r) > current[d][:2]:
                current[d] = (p, r, c)
                changed.add(d)
        if not changed:
            return
        old_pos = {d: i for i, d in enumerate(days)}
        days = sorted(current)
        start = days.index(min(changed))
        keep = {d for d in days[:start]}
        filled = [filled[old_pos[d]] if d in keep else None for d in days]
        emas = [emas[old_pos[d]] if d in keep else None for d in days]
        sigs = [sigs[old_pos[d]] if d in keep else 0 for d in days]
        pubs = [current[d][0] for d in days]
        revs = [current[d][1] for d in days]
        closes = [current[d][2] for d in days]
        extend_signal(closes, filled, emas, sigs, start, window, span)

        old = {d: (f, t, c) for d, f, t, c in zip(ev_d, ev_f, ev_t, ev_c)}
        events = {d: ev for d, ev in old.items() if d < days[start]}
        for i in range(max(start, 1), len(days)):
            if sigs[i] != sigs[i - 1]:
                events[days[i]] = (sigs[i - 1], sigs[i], filled[i])
        changes = []
        for d in sorted(events):
            if d >= days[start] and old.get(d) != events[d]:
                seq += 1
                changes.append((ticker, d, *events[d], "upsert", seq))
        for d in sorted(old):
            if d not in events:
                seq += 1
                changes.append((ticker, d, *old[d], "retract", seq))

        ev_days = sorted(events)
        state.update((days, revs, pubs, closes, filled, emas, sigs, ev_days,
                      [events[d][0] for d in ev_days], [events[d][1] for d in ev_days],
                      [events[d][2] for d in ev_days], seq))
        if changes:
            out = pd.DataFrame(changes, columns=CHANGE_SCHEMA.fieldNames())
            out[DATE] = (_EPOCH + pd.to_timedelta(out[DATE].astype("int64"), unit="D")).dt.date
            yield out

    return update


def event_changes(versions: DataFrame, window: int = DEFAULT_WINDOW,
                  span: int = DEFAULT_SPAN) -> DataFrame:
    """Streaming change log of signal events from a streaming DataFrame of bar versions."""
    slim = versions.select(TICKER, DATE, REVISION_ID,
                           F.unix_micros(PUBLISHED_AT).alias("__pub_us"),
                           finite_or_null(CLOSE).alias(CLOSE))
    return slim.groupBy(TICKER).applyInPandasWithState(
        _update_ticker(window, span), CHANGE_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)


def start_event_stream(versions: DataFrame, changes_path: str, checkpoint_path: str,
                       available_now: bool = True, window: int = DEFAULT_WINDOW,
                       span: int = DEFAULT_SPAN) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_path}/batch_id={batch_id}")

    writer = (event_changes(versions, window, span).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_events(changes: DataFrame) -> DataFrame:
    """Fold a change log into the event table: the last change per (Ticker, Date), if an upsert."""
    w = Window.partitionBy(TICKER, DATE).orderBy(F.col("seq").desc())
    last = changes.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    return (last.where(F.col("op") == "upsert")
            .select(TICKER, DATE, "from_signal", "to_signal", CLOSE))


def stream_crossover_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the event stream over the feed table and return the resulting event table."""
    root = work_dir(spark, "stream_events")
    versions = bar_versions(stream_table(spark, tables_dir, "bar_revisions"))
    q = start_event_stream(versions, f"{root}/changes", f"{root}/checkpoint")
    q.awaitTermination()
    return current_events(spark.read.parquet(f"{root}/changes"))
