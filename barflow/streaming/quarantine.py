"""Streaming validation of the feed: every version is checked once, as it arrives.

Repeated deliveries are dropped by revision_id with streaming state (kept for
as long as the query lives, because a copy may arrive any time later; sessions of
this library keep it in RocksDB, on disk). Each micro-batch is written in one pass
to ``<out>/batch_id=<n>/outcome=quarantine`` (failures with their reasons) and
``<out>/batch_id=<n>/outcome=clean`` (versions passed on to the store). The
batch folder is overwritten on replay, so a restart from the checkpoint never
duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.operators.quality import CLEAN, QUARANTINE, read_outcomes, write_outcomes
from barflow.session import work_dir
from barflow.sources.feed import DATE, REVISION_ID, TICKER, bar_versions
from barflow.streaming.source import stream_table


def start_quarantine(versions: DataFrame, out_path: str, checkpoint_path: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start the validation stream over a streaming DataFrame of bar versions."""
    deduped = versions.dropDuplicates([REVISION_ID])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_outcomes(batch, f"{out_path}/batch_id={batch_id}")

    writer = (deduped.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _read(spark: SparkSession, out_path: str, outcome: str) -> DataFrame:
    return (read_outcomes(spark, out_path).where(F.col("outcome") == outcome)
            .drop("batch_id", "outcome"))


def read_quarantine(spark: SparkSession, out_path: str) -> DataFrame:
    """Every quarantined version written so far, with its reasons."""
    return _read(spark, out_path, QUARANTINE)


def read_clean(spark: SparkSession, out_path: str) -> DataFrame:
    """Every version passed on to the clean store so far."""
    return _read(spark, out_path, CLEAN).drop("reasons")


def stream_quarantine_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the validation stream over the feed table and return the quarantine."""
    root = work_dir(spark, "stream_quarantine")
    versions = bar_versions(stream_table(spark, tables_dir, "bar_revisions"))
    q = start_quarantine(versions, f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return read_quarantine(spark, f"{root}/out").select(REVISION_ID, TICKER, DATE, "reasons")
