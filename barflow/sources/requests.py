"""Extract requests: who asked for which tickers, over which dates, and when.

A request's run label is the UTC date of ``requested_at`` as ``YYYY_MM_DD``.
Tickers are taken exactly as typed (case and spaces matter, a comma inside an
entry does not split it); repeats count once, at their first position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barflow.functions.dates import run_label
from barflow.schema import DEFAULT_SPAN, DEFAULT_WINDOW, TICKER
from barflow.sources.tables import read_table

REQUESTS_TABLE = "fetch_requests"
RUN_DATE = "run_date"

#: Rejection codes, in the order they are reported.
REJECTION_CODES = ("no_tickers", "no_start", "bad_window", "bad_span")


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REQUESTS_TABLE)


def stamp_run_date(requests: DataFrame) -> DataFrame:
    """Add ``run_date``, the request's run label, independent of the session time zone."""
    return requests.withColumn(RUN_DATE, run_label("requested_at"))


def rejection_reasons() -> F.Column:
    """Array of the rules a request breaks, in reporting order; empty when valid."""
    checks = [
        F.when(F.col("tickers").isNull() | (F.size("tickers") == 0), F.lit("no_tickers")),
        F.when(F.col("start_date").isNull(), F.lit("no_start")),
        F.when(F.col("roll_avg_days") < 1, F.lit("bad_window")),
        F.when(F.col("ema_span") < 1, F.lit("bad_span")),
    ]
    return F.array_compact(F.array(*checks))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """One row per request that breaks a rule, with every reason it breaks."""
    return (requests.select("request_id", rejection_reasons().alias("reasons"))
            .where(F.size("reasons") > 0))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests that break no rule, with their run label and resolved window and span.

    A start after the end, a range in the future or unknown tickers are valid;
    they just find no bars.
    """
    return (stamp_run_date(requests)
            .where(F.size(rejection_reasons()) == 0)
            .withColumn("window", F.coalesce(F.col("roll_avg_days"), F.lit(DEFAULT_WINDOW)))
            .withColumn("span", F.coalesce(F.col("ema_span"), F.lit(DEFAULT_SPAN))))


def requested_tickers(valid: DataFrame) -> DataFrame:
    """One row per (request, distinct ticker) with the 1-based position of its first mention.

    Runs row-locally: an entry is kept where ``array_position`` (the first
    occurrence) equals its own position, so no shuffle is needed.
    """
    exploded = valid.select("*", F.posexplode("tickers").alias("__pos", TICKER))
    first = F.array_position(F.col("tickers"), F.col(TICKER)) == F.col("__pos") + 1
    return (exploded.where(F.col(TICKER).isNotNull() & first)
            .withColumn("ticker_pos", (F.col("__pos") + 1).cast("int"))
            .drop("__pos"))


def expand_requests(requests: DataFrame, feed_tickers: DataFrame) -> DataFrame:
    """Valid requests expanded to one row per distinct ticker, flagged when the feed knows it.

    ``feed_tickers`` is a one-column (Ticker) table of the feed's distinct tickers.
    """
    expanded = requested_tickers(valid_requests(requests))
    known = feed_tickers.select(TICKER).distinct().withColumn("known", F.lit(True))
    return (expanded.join(known, TICKER, "left")
            .withColumn("known", F.coalesce(F.col("known"), F.lit(False))))
