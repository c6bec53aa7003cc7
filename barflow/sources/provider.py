"""Extract through a bar provider, one ticker per call, spread over the executors.

A provider is a plain function ``fetch(ticker, start, end) -> pandas.DataFrame``
returning daily bars with dates as a ``Date`` column or as the index, and any of
Open, High, Low, Close, Adj Close and Volume. Its columns may be labelled by field
and then ticker. Any other column stays as text in ``extra``, a map by name.
Requests are repartitioned so that tickers are fetched in parallel; the date bounds
are passed to the provider, since no filter can be pushed into it.

``fetch_into`` keeps a ledger of finished fetches, so that what an unreachable
provider, a lost executor or a stopped job left open is all that is fetched again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from barflow.operators.latest import latest_per_key
from barflow.schema import BAR_COLUMNS, BAR_TYPES, DATE, TICKER
from barflow.sources.landed import EXTRA
from barflow.sources.requests import RUN_DATE

Provider = Callable[[str, object, object], pd.DataFrame]

VALUE_COLUMNS = [c for c in BAR_COLUMNS if c not in (DATE, TICKER)]
BAR = T.StructType([T.StructField(DATE, T.DateType()), *[T.StructField(c, BAR_TYPES[c]) for c in VALUE_COLUMNS],
                    T.StructField(EXTRA, T.MapType(T.StringType(), T.StringType()))])
FETCH_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), T.StructField(TICKER, T.StringType()), *BAR.fields])
#: What makes up a fetch, and one row of the ledger: its outcome and its bars.
FETCH_KEY = (RUN_DATE, TICKER, "start_date", "end_date")
LEDGER_SCHEMA = T.StructType([
    T.StructField(RUN_DATE, T.StringType()), T.StructField(TICKER, T.StringType()), T.StructField("ticker_pos", T.IntegerType()),
    T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType()), T.StructField("error", T.StringType()),
    T.StructField("bars", T.ArrayType(BAR)), T.StructField("fetched_at", T.TimestampType())])


def _bars(got: pd.DataFrame | None, start, end) -> list[dict]:
    """A provider's frame as bars inside ``start <= Date < end``, missing values as None."""
    if got is None or len(got) == 0:
        return []
    got = got.copy()
    got.columns = [c[0] if isinstance(c, tuple) else c for c in got.columns]
    if DATE not in got.columns:
        got = got.rename_axis(DATE).reset_index()
    got[DATE] = pd.to_datetime(got[DATE]).dt.date
    got = got[(got[DATE] >= start) & (got[DATE] < end)]
    other = [c for c in got.columns if c != DATE and c not in VALUE_COLUMNS]
    bars = []
    for row in got.to_dict("records"):
        known = {k: None if pd.isna(v) else v for k, v in row.items()}
        bar = {DATE: known[DATE]} | {c: None if known.get(c) is None else float(known[c]) for c in VALUE_COLUMNS}
        volume = known.get("Volume")
        bar["Volume"] = None if volume is None else int(volume)
        bars.append(bar | {EXTRA: {str(c): None if known[c] is None else str(known[c]) for c in other}})
    return bars


def fetch_bars(requested: DataFrame, provider: Provider, partitions: int | None = None) -> DataFrame:
    """Bars for each (request_id, Ticker, start_date, end_date) row, fetched by ``provider``.

    An unknown ticker or a range without bars yields no rows and no error.
    Rows outside ``start <= Date < end`` are dropped even if the provider sends them.
    """
    work = requested.select("request_id", TICKER, "start_date", "end_date")
    if partitions:
        work = work.repartition(partitions, TICKER)

    def fetch_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                bars = _bars(provider(row.Ticker, row.start_date, row.end_date), row.start_date, row.end_date)
                if bars:
                    out = pd.DataFrame(bars, dtype=object).assign(request_id=row.request_id, Ticker=row.Ticker)
                    yield out[FETCH_SCHEMA.fieldNames()]

    return work.mapInPandas(fetch_all, FETCH_SCHEMA)


def _attempt(wanted: DataFrame, provider: Provider) -> DataFrame:
    """One ledger row per fetch; a provider's error is its outcome, not the job's."""
    def fetch_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                bars, error = [], None
                try:
                    bars = _bars(provider(row.Ticker, row.start_date, row.end_date), row.start_date, row.end_date)
                except Exception as e:
                    error = f"{type(e).__name__}: {e}"
                yield pd.DataFrame([(*row, error, bars, pd.Timestamp.now(tz="UTC"))], columns=LEDGER_SCHEMA.fieldNames())

    return wanted.mapInPandas(fetch_all, LEDGER_SCHEMA)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch ever tried below ``root``, with its error or its bars."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(root)


def fetch_into(spark: SparkSession, wanted: DataFrame, provider: Provider, root: str, attempts: int = 3,
               fetches_per_task: int = 20, fetches_per_write: int = 10_000) -> DataFrame:
    """Fetch what the ledger below ``root`` lacks, and return the fetches that still fail.

    ``wanted`` has ``run_date``, ``Ticker``, ``ticker_pos`` (1, 2, ...), ``start_date``
    and ``end_date``. Bars and ledger are the same rows, so neither can be written
    without the other. Fetches are written in groups of ``fetches_per_write``: a job
    that stops loses at most one group, and starting it again goes on from there. A
    failed fetch is tried again after all others, ``attempts`` times in all.
    """
    rows = wanted.select(*LEDGER_SCHEMA.fieldNames()[:5])
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(root)  # so that it can be read

    def unfinished() -> DataFrame:
        done = read_ledger(spark, root).where(F.col("error").isNull()).select(*FETCH_KEY).distinct()
        return rows.join(done, [*FETCH_KEY], "left_anti").select(*rows.columns)

    for _ in range(attempts):
        last = unfinished().agg(F.max("ticker_pos")).first()[0]
        for first in range(1, (last or 0) + 1, fetches_per_write):
            group = unfinished().where(F.col("ticker_pos").between(first, first + fetches_per_write - 1))
            tasks = -(-min(fetches_per_write, last) // fetches_per_task)
            _attempt(group.repartition(tasks, F.col("ticker_pos")), provider).write.mode("append").parquet(root)
    return unfinished()


def fetched_bars(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """Bars of a run: of each ticker, what its latest successful fetch found."""
    ok = read_ledger(spark, root).where((F.col(RUN_DATE) == run_date) & F.col("error").isNull())
    latest = latest_per_key(ok, (RUN_DATE, TICKER), [F.col("fetched_at").desc()])
    return latest.select(RUN_DATE, TICKER, "ticker_pos", F.inline("bars"))
