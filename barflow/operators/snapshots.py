"""The snapshot store: extract results kept per run label and ticker.

Layout below a root folder::

    bars/run_date=<YYYY_MM_DD>/request_id=<id>/part-*   one folder per run and request
    manifest/run_date=<YYYY_MM_DD>/part-*               (Ticker, request_id, rows, stored_at)

Storing a request again replaces its folder; other requests and runs stay. The
manifest only grows: each store adds a row per (run, ticker) with the request that
decided it and its row count, and the latest one counts. Readers keep only rows of
that request, skip ``rows = 0`` and refuse tickers the manifest does not list. A
same-day rerun thus replaces the tickers that it names: what an earlier request
stored for them is no longer read, also when the rerun found nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from barflow.schema import TICKER
from barflow.sources.requests import RUN_DATE

BARS_DIR = "bars"
MANIFEST_DIR = "manifest"

MANIFEST_SCHEMA = T.StructType([
    T.StructField(TICKER, T.StringType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField(RUN_DATE, T.StringType()),
])


def _write_rows(rows: DataFrame, root: str, fmt: str) -> None:
    """Rows of a request lie together, by ticker and date, in as few files as their size needs."""
    folder = (RUN_DATE, "request_id")
    laid = (rows.hint("rebalance", *folder)
            .sortWithinPartitions(*folder, TICKER, *[c for c in ("Date",) if c in rows.columns]))
    _writer(laid, fmt, folder).save(f"{root}/{BARS_DIR}")


def _writer(df: DataFrame, fmt: str, partition: Sequence[str]):
    w = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition).format(fmt))
    return w.option("header", True) if fmt == "csv" else w


def _add_to_manifest(manifest: DataFrame, root: str) -> None:
    # The rows are few but their folders are not: a fixed number of tasks shares the folders.
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (manifest.select(*MANIFEST_SCHEMA.fieldNames()).withColumn("stored_at", F.current_timestamp())
     .repartition(tasks, RUN_DATE).write.mode("append").partitionBy(RUN_DATE).parquet(f"{root}/{MANIFEST_DIR}"))


def write_snapshots(rows: DataFrame, manifest: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Store snapshot rows and the manifest (by run_date)."""
    _write_rows(rows, root, fmt)
    _add_to_manifest(manifest, root)


def store_snapshots(spark: SparkSession, rows: DataFrame, decided: DataFrame, root: str,
                    fmt: str = "parquet") -> DataFrame:
    """Write the snapshot rows, then a manifest counted from what was written.

    Counting the stored rows (by run, ticker and deciding request) instead of
    the rows in flight means the extract runs once, and the manifest matches
    the files exactly. ``decided`` holds (run_date, Ticker, request_id) of every
    snapshot, including the ones that found nothing. Returns the manifest.
    """
    _write_rows(rows, root, fmt)
    stored = read_stored(spark, root, rows.schema, fmt).select(RUN_DATE, TICKER, "request_id").join(
        decided.select(RUN_DATE, "request_id").distinct(), [RUN_DATE, "request_id"], "left_semi")
    counts = stored.groupBy(RUN_DATE, TICKER, "request_id").agg(F.count(F.lit(1)).alias("rows"))
    manifest = (decided.select(RUN_DATE, TICKER, "request_id")
                .join(counts, [RUN_DATE, TICKER, "request_id"], "left")
                .withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long")))
    _add_to_manifest(manifest, root)
    return read_manifest(spark, root)


def read_stored(spark: SparkSession, root: str, schema: T.StructType,
                fmt: str = "parquet") -> DataFrame:
    """Every stored snapshot row, listed in the manifest or not."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(f"{root}/{BARS_DIR}")


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The latest entry of every (run, ticker)."""
    schema = T.StructType([*MANIFEST_SCHEMA.fields, T.StructField("stored_at", T.TimestampType())])
    latest = F.max_by(F.struct("request_id", "rows"), "stored_at").alias("latest")
    return (spark.read.schema(schema).parquet(f"{root}/{MANIFEST_DIR}")
            .groupBy(RUN_DATE, TICKER).agg(latest)
            .select(TICKER, "latest.request_id", "latest.rows", RUN_DATE))


def read_snapshot_rows(spark: SparkSession, root: str, schema: T.StructType,
                       run_date: str | None = None, tickers: Sequence[str] | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Stored rows of the runs and tickers the manifest lists with rows.

    ``schema`` must include string ``run_date`` and ``Ticker`` so partition
    values are never type-inferred (``0700`` stays text). Filters on the run
    label and tickers prune folders before any file is opened.
    """
    manifest = read_manifest(spark, root).where(F.col("rows") > 0)
    if run_date is not None:
        manifest = manifest.where(F.col(RUN_DATE) == run_date)
    if tickers is not None:
        tickers = [tickers] if isinstance(tickers, str) else list(dict.fromkeys(tickers))
        if not tickers:
            raise ValueError("empty ticker list")
        listed = {r[TICKER] for r in read_manifest(spark, root)
                  .where((F.col(RUN_DATE) == run_date) if run_date else F.lit(True))
                  .where(F.col(TICKER).isin(tickers)).select(TICKER).distinct().collect()}
        unlisted = [t for t in tickers if t not in listed]
        if unlisted:
            raise ValueError(f"never extracted: {', '.join(unlisted)}")
        manifest = manifest.where(F.col(TICKER).isin(tickers))
    rows = read_stored(spark, root, schema, fmt)
    if run_date is not None:
        rows = rows.where(F.col(RUN_DATE) == run_date)
    if tickers is not None:
        rows = rows.where(F.col(TICKER).isin(tickers))
    return rows.join(manifest.select(RUN_DATE, TICKER, "request_id"),
                     [RUN_DATE, TICKER, "request_id"], "left_semi")
