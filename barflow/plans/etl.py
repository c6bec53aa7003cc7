"""The extract -> transform -> load cycle over stored run snapshots.

* extract: requests -> per-run, per-ticker snapshots (``plans.extract``), stored
  as CSV with one folder per run label and request.
* transform: each run's bars -> fills and features, with the window and span that
  its request asked for, written per run label (with the keys by default;
  ``include_keys=False`` writes the keyless layout).
* load: read one run's features back and preview it.

``run_etl`` does all three for given tickers and dates through a bar provider.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from barflow.operators.clean import bfill_volume, clean_bars, ffill_prices
from barflow.operators.frames import deal_out, filter_tickers, preview_head
from barflow.operators.ranges import merge_ranges
from barflow.operators.snapshots import read_manifest, read_snapshot_rows, store_snapshots, write_snapshots
from barflow.plans.extract import (EXTRACT_ALL_REQUESTS_SQL, SNAPSHOT_ROWS_SQL, build_snapshots,
                                   extract_all, newest_runs)
from barflow.plans.features import bar_columns, features_sql, transform_bars
from barflow.plans.landed import SCAN_RAW_CSV_SQL
from barflow.schema import (BAR_COLUMNS, BAR_TYPES, CROSSOVER, DAILY_RETURN, DATE,
                            DEFAULT_SPAN, DEFAULT_WINDOW, TICKER, ema_name, key_panel,
                            roll_avg_name)
from barflow.session import work_dir
from barflow.sources.feed import read_bar_versions, read_current_bars
from barflow.sources.landed import EXTRA, read_landed, scan_landed
from barflow.sources.provider import Provider, fetch_into, fetched_bars
from barflow.sources.requests import RUN_DATE, read_requests, requested_tickers, valid_requests

RAW_SCHEMA = T.StructType([T.StructField(c, BAR_TYPES[c]) for c in BAR_COLUMNS if c != TICKER]
                          + [T.StructField("request_id", T.LongType()),
                             T.StructField("revision_id", T.LongType()),
                             T.StructField(RUN_DATE, T.StringType()),
                             T.StructField(TICKER, T.StringType())])


#: Columns with each request's own window and span.
OWN_WINDOW, OWN_SPAN = "window", "span"


def features_schema(window: int | str = DEFAULT_WINDOW, span: int | str = DEFAULT_SPAN,
                    include_keys: bool = True) -> T.StructType:
    keys = [T.StructField(DATE, T.DateType()), T.StructField(TICKER, T.StringType())]
    rest = [T.StructField(c, BAR_TYPES[c]) for c in BAR_COLUMNS if c not in (DATE, TICKER)]
    own = [T.StructField(c, T.IntegerType()) for c in (window, span) if isinstance(c, str)]
    feats = [T.StructField(DAILY_RETURN, T.DoubleType()),
             T.StructField(roll_avg_name(window), T.DoubleType()),
             T.StructField(ema_name(span), T.DoubleType()),
             T.StructField(CROSSOVER, T.IntegerType())]
    part = [T.StructField(RUN_DATE, T.StringType())]
    return T.StructType((keys if include_keys else []) + rest + own + feats + part)


def write_raw_csv(rows: DataFrame, manifest: DataFrame, root: str) -> None:
    """Store extract snapshots and their manifest, as headed CSV per run label and request."""
    write_snapshots(rows.select(*RAW_SCHEMA.fieldNames()), manifest, root, fmt="csv")


def store_raw_csv(spark: SparkSession, rows: DataFrame, decided: DataFrame, root: str) -> DataFrame:
    """Store extract snapshots as CSV and return the manifest counted from the files."""
    return store_snapshots(spark, rows.select(*RAW_SCHEMA.fieldNames()), decided, root, fmt="csv")


def read_raw_csv(spark: SparkSession, root: str, run_date: str | None = None,
                 tickers=None) -> DataFrame:
    """Stored raw bars of listed (run, ticker) snapshots, typed by name."""
    return read_snapshot_rows(spark, root, RAW_SCHEMA, run_date, tickers, fmt="csv")


def with_request_values(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the window and span of each row's request, and its ticker's place in the request's list."""
    asked = requested_tickers(valid_requests(requests))
    return raw.join(asked.select("request_id", TICKER, "ticker_pos", OWN_WINDOW, OWN_SPAN), ["request_id", TICKER])


def transform_runs(raw: DataFrame, window: int | str = DEFAULT_WINDOW, span: int | str = DEFAULT_SPAN,
                   fill_scope: str = "ticker", rows: int | None = None) -> DataFrame:
    """Features of every run label's bars; each run is filled and computed on its own.

    ``window`` and ``span`` may name columns that hold each request's own values.
    With ``fill_scope="panel"`` gaps are filled across the tickers of a request, in
    the order of ``ticker_pos``. ``rows``, the number of bars if it is known, sets
    how many tasks share the work.
    """
    keep = [c for c in (window, span) if isinstance(c, str)]
    if fill_scope == "panel":
        raw = clean_bars(raw, "panel", "ticker_pos", (RUN_DATE, "request_id"))
    bars = raw.select(RUN_DATE, *keep, *[F.col(f"`{c}`") for c in BAR_COLUMNS])
    if rows is not None:
        bars = deal_out(bars, rows, (RUN_DATE, TICKER))
    # After a panel fill, only gaps remain that no ticker of the panel can fill.
    out = transform_bars(bars, window, span, group=(RUN_DATE,))
    return out.select(*features_schema(window, span).fieldNames())


def write_features_csv(features: DataFrame, root: str, include_keys: bool = True) -> None:
    """Write one features folder per run label, with or without the (Date, Ticker) keys.

    A run's rows come together first, so that its folder has as few files as their size needs.
    """
    out = features if include_keys else features.drop(DATE, TICKER)
    (out.hint("rebalance", RUN_DATE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(RUN_DATE).option("header", True).csv(root))


def load_features(spark: SparkSession, root: str, run_date: str | None = None,
                  window: int | str = DEFAULT_WINDOW, span: int | str = DEFAULT_SPAN,
                  include_keys: bool = True) -> DataFrame:
    """Read written features back, typed by name; one run when ``run_date`` is given."""
    df = (spark.read.schema(features_schema(window, span, include_keys))
          .option("header", True).option("enforceSchema", False).csv(root))
    return df.where(F.col(RUN_DATE) == run_date) if run_date is not None else df


def run_etl(spark: SparkSession, provider: Provider, tickers: str | Sequence[str], start: dt.date, end: dt.date,
            root: str, window: int = DEFAULT_WINDOW, span: int = DEFAULT_SPAN, fill_scope: str = "ticker",
            include_keys: bool = True, run_date: str | None = None, attempts: int = 3) -> DataFrame:
    """Fetch the tickers' bars over ``start <= Date < end``, compute features, write them and load them back.

    The run is called ``run_date``, by default today's UTC date. Below ``root``,
    ``fetches`` holds the provider's answers and ``features`` the results. Started
    again under the same name, the job fetches only what is missing. Raises
    ConnectionError, before anything is computed, when a ticker still fails after
    ``attempts`` tries. Gaps are filled per ticker, or across the tickers in their
    order with ``fill_scope="panel"``. Columns that the provider adds of its own stay
    with the fetches (see ``sources.provider.fetched_bars``).
    """
    tickers = [tickers] if isinstance(tickers, str) else list(dict.fromkeys(tickers))
    if not tickers:
        raise ValueError("empty ticker list")
    label = run_date or dt.datetime.now(dt.timezone.utc).strftime("%Y_%m_%d")
    wanted = spark.createDataFrame([(label, t, i, start, end) for i, t in enumerate(tickers, start=1)],
                                   f"{RUN_DATE} string, {TICKER} string, ticker_pos int, start_date date, end_date date")
    failed = fetch_into(spark, wanted, provider, f"{root}/fetches", attempts)
    names = [r[TICKER] for r in failed.select(TICKER).orderBy("ticker_pos").limit(10).collect()]
    if names:
        raise ConnectionError(f"no answer for {', '.join(names)}")
    # An earlier fetch of the same day may have named other tickers as well.
    bars = fetched_bars(spark, f"{root}/fetches", label).join(wanted.select(TICKER), TICKER, "left_semi")
    features = transform_runs(bars.withColumn("request_id", F.lit(0)), window, span, fill_scope)
    write_features_csv(features, f"{root}/features", include_keys)
    return load_features(spark, f"{root}/features", label, window, span, include_keys)


def _extract_to_csv(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> tuple[str, DataFrame]:
    """Store the snapshots of all runs, or of one, as CSV; returns their root and the requests behind them."""
    requests = read_requests(spark, tables_dir)
    rows, decided = build_snapshots(read_bar_versions(spark, tables_dir), requests, run_date and [run_date])
    root = work_dir(spark, "raw_csv")
    store_raw_csv(spark, rows, decided, root)
    return root, requests


def _newest_run(spark: SparkSession, tables_dir: str) -> str:
    """The newest run label that found bars; empty when none did."""
    labels = newest_runs(read_bar_versions(spark, tables_dir), read_requests(spark, tables_dir), 1)
    return labels[0] if labels else ""


# Jobs over the tables.

def sink_raw_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every run's snapshots as CSV files and read them back."""
    root, _ = _extract_to_csv(spark, tables_dir)
    return read_raw_csv(spark, root)


def snapshot_select(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """One run's stored bars (by default of the newest run that found any); only that run is extracted."""
    label = run_date or _newest_run(spark, tables_dir)
    root, _ = _extract_to_csv(spark, tables_dir, label)
    return read_raw_csv(spark, root, run_date=label)


def transform_pipeline(spark: SparkSession, tables_dir: str, run_date: str | None = None,
                       fill_scope: str = "ticker") -> DataFrame:
    """Extract every run (or one), then fill and compute its features with its requests' windows and spans."""
    root, requests = _extract_to_csv(spark, tables_dir, run_date)
    raw = with_request_values(read_raw_csv(spark, root, run_date), requests)
    rows = read_manifest(spark, root).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    return transform_runs(raw, OWN_WINDOW, OWN_SPAN, fill_scope, rows)


def etl_pipeline(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Extract -> transform -> load for every run label (or one); returns what the load reads."""
    root = work_dir(spark, "features_csv")
    write_features_csv(transform_pipeline(spark, tables_dir, run_date), root)
    return load_features(spark, root, run_date, OWN_WINDOW, OWN_SPAN)


def sink_features_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every run's features as CSV (keys included) and read them back."""
    return etl_pipeline(spark, tables_dir)


def load_latest_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest run's features as the loader returns them."""
    return etl_pipeline(spark, tables_dir, _newest_run(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five rows of the newest run's loaded features (by ticker, then date)."""
    return preview_head(load_latest_features(spark, tables_dir))


def filter_tickers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars of the tickers named by any valid request."""
    named = requested_tickers(valid_requests(read_requests(spark, tables_dir)))
    return filter_tickers(read_current_bars(spark, tables_dir), named)


def filter_date_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars dated inside at least one valid request's ``[start, end)`` range.

    Merged, the ranges hold each day of the calendar once at most.
    """
    ranges = merge_ranges(valid_requests(read_requests(spark, tables_dir)))
    days = ranges.select(F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias(DATE))
    return read_current_bars(spark, tables_dir).join(days, DATE, "left_semi")


def merged_fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest fetches per ticker that cover all valid requests, and the days they save."""
    merged = merge_ranges(requested_tickers(valid_requests(read_requests(spark, tables_dir))), (TICKER,))
    return merged.select(TICKER, "start_date", "end_date", F.col("merged").alias("requests"),
                         (F.col("days") - F.datediff("end_date", "start_date")).alias("days_saved"))


def extract_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each valid request would fetch today: its tickers' current bars in its range."""
    bars = read_current_bars(spark, tables_dir)
    req = requested_tickers(valid_requests(read_requests(spark, tables_dir)))
    j = bars.join(req.select("request_id", RUN_DATE, TICKER, "ticker_pos", "start_date",
                             "end_date"), TICKER)
    j = j.where((F.col(DATE) >= F.col("start_date")) & (F.col(DATE) < F.col("end_date")))
    return j.select("request_id", RUN_DATE, "ticker_pos", *[F.col(f"`{c}`") for c in BAR_COLUMNS])


def key_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars with the (Date, Ticker) key first."""
    return key_panel(bar_columns(read_current_bars(spark, tables_dir)))


def ffill_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars with prices filled forward per ticker (Volume untouched)."""
    return ffill_prices(bar_columns(read_current_bars(spark, tables_dir)))


def bfill_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars with Volume filled backward per ticker (prices untouched)."""
    return bfill_volume(bar_columns(read_current_bars(spark, tables_dir)))


def fill_across_tickers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid request's extract filled as one panel in its ticker-list order.

    The fill reads its rows twice, so the extract is written first.
    """
    rows = extract_all(read_bar_versions(spark, tables_dir), read_requests(spark, tables_dir))
    path = work_dir(spark, "extracts")
    rows.select("request_id", "ticker_pos", *[F.col(f"`{c}`") for c in BAR_COLUMNS]).write.parquet(path)
    panel = spark.read.parquet(path)
    return clean_bars(panel, scope="panel", order_col="ticker_pos", group=("request_id",))


def union_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed files stacked by column name, whatever their layouts.

    A bar column that a file lacks is NULL there; columns that only some files have
    stay in ``extra``. One scan binds every layout, so none has to be listed first.
    """
    bars = scan_landed(read_landed(spark, tables_dir))
    return bars.select("file_path", "written_at", RUN_DATE, "line_no", *[F.col(f"`{c}`") for c in BAR_COLUMNS], EXTRA)


# Reference SQL (DuckDB) for the jobs above, over the tables as views.

#: Current version of every bar with the provider's values as delivered.
RAW_CURRENT_BARS_SQL = """
SELECT revision_id, ticker AS "Ticker", bar_date AS "Date", open_price AS "Open",
       high_price AS "High", low_price AS "Low", close_price AS "Close",
       adj_close AS "Adj Close", volume AS "Volume", published_at
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, bar_date
                                   ORDER BY published_at DESC, revision_id DESC) AS rn
      FROM bar_revisions) v
WHERE rn = 1
"""

_VALID_TICKERS_SQL = """
SELECT request_id, requested_at, start_date, end_date, "Ticker", min(pos) AS ticker_pos
FROM (SELECT request_id, requested_at, start_date, end_date, unnest(tickers) AS "Ticker",
             generate_subscripts(tickers, 1) AS pos
      FROM fetch_requests
      WHERE tickers IS NOT NULL AND len(tickers) > 0 AND start_date IS NOT NULL
        AND coalesce(roll_avg_days, 30) >= 1 AND coalesce(ema_span, 14) >= 1) e
WHERE "Ticker" IS NOT NULL GROUP BY ALL
"""

#: Current bars keyed (Date, Ticker) first.
KEY_PANEL_SQL = f"""
SELECT "Date", "Ticker", "Open", "High", "Low", "Close", "Adj Close", "Volume"
FROM ({RAW_CURRENT_BARS_SQL}) c
"""

#: Prices filled forward per ticker, Volume as delivered.
FFILL_PRICES_SQL = f"""
WITH c AS ({RAW_CURRENT_BARS_SQL})
SELECT "Date", "Ticker",
       last_value(CASE WHEN isfinite("Open") THEN "Open" END IGNORE NULLS) OVER w AS "Open",
       last_value(CASE WHEN isfinite("High") THEN "High" END IGNORE NULLS) OVER w AS "High",
       last_value(CASE WHEN isfinite("Low") THEN "Low" END IGNORE NULLS) OVER w AS "Low",
       last_value(CASE WHEN isfinite("Close") THEN "Close" END IGNORE NULLS) OVER w AS "Close",
       last_value(CASE WHEN isfinite("Adj Close") THEN "Adj Close" END IGNORE NULLS) OVER w
         AS "Adj Close",
       "Volume"
FROM c WINDOW w AS (PARTITION BY "Ticker" ORDER BY "Date" ROWS UNBOUNDED PRECEDING)
"""

#: Volume filled backward per ticker, prices as delivered.
BFILL_VOLUME_SQL = f"""
WITH c AS ({RAW_CURRENT_BARS_SQL})
SELECT "Date", "Ticker", "Open", "High", "Low", "Close", "Adj Close",
       last_value("Volume" IGNORE NULLS) OVER (
         PARTITION BY "Ticker" ORDER BY "Date" DESC ROWS UNBOUNDED PRECEDING) AS "Volume"
FROM c
"""

#: Current bars of tickers named by any valid request.
FILTER_TICKERS_SQL = f"""
SELECT * FROM ({RAW_CURRENT_BARS_SQL}) c
WHERE "Ticker" IN (SELECT "Ticker" FROM ({_VALID_TICKERS_SQL}) t)
"""

#: Current bars dated inside some valid request's range.
FILTER_DATE_RANGE_SQL = f"""
SELECT * FROM ({RAW_CURRENT_BARS_SQL}) c
WHERE EXISTS (SELECT 1 FROM fetch_requests r
              WHERE r.tickers IS NOT NULL AND len(r.tickers) > 0 AND r.start_date IS NOT NULL
                AND coalesce(r.roll_avg_days, 30) >= 1 AND coalesce(r.ema_span, 14) >= 1
                AND c."Date" >= r.start_date AND c."Date" < r.end_date)
"""

#: Each valid request's tickers' current bars over its range.
EXTRACT_BARS_SQL = f"""
SELECT t.request_id, strftime(CAST(timezone('UTC', t.requested_at) AS DATE), '%Y_%m_%d')
         AS run_date, CAST(t.ticker_pos AS INTEGER) AS ticker_pos, c."Date", c."Ticker",
       c."Open", c."High", c."Low", c."Close", c."Adj Close", c."Volume"
FROM ({_VALID_TICKERS_SQL}) t JOIN ({RAW_CURRENT_BARS_SQL}) c
  ON c."Ticker" = t."Ticker" AND c."Date" >= t.start_date AND c."Date" < t.end_date
"""

#: Each valid request's extract filled as one panel in ticker-list order.
FILL_ACROSS_TICKERS_SQL = """
WITH x AS ({extract})
SELECT request_id, ticker_pos, "Date", "Ticker",
       last_value(CASE WHEN isfinite("Open") THEN "Open" END IGNORE NULLS) OVER fwd AS "Open",
       last_value(CASE WHEN isfinite("High") THEN "High" END IGNORE NULLS) OVER fwd AS "High",
       last_value(CASE WHEN isfinite("Low") THEN "Low" END IGNORE NULLS) OVER fwd AS "Low",
       last_value(CASE WHEN isfinite("Close") THEN "Close" END IGNORE NULLS) OVER fwd AS "Close",
       last_value(CASE WHEN isfinite("Adj Close") THEN "Adj Close" END IGNORE NULLS) OVER fwd
         AS "Adj Close",
       last_value("Volume" IGNORE NULLS) OVER back AS "Volume"
FROM x
WINDOW fwd AS (PARTITION BY request_id ORDER BY ticker_pos, "Date" ROWS UNBOUNDED PRECEDING),
       back AS (PARTITION BY request_id ORDER BY ticker_pos DESC, "Date" DESC
                ROWS UNBOUNDED PRECEDING)
""".format(extract=EXTRACT_ALL_REQUESTS_SQL)

#: The fewest fetches per ticker, found day by day.
MERGED_FETCH_PLAN_SQL = f"""
WITH t AS (SELECT * FROM ({_VALID_TICKERS_SQL}) v WHERE start_date < end_date),
d AS (SELECT DISTINCT "Ticker", CAST(unnest(generate_series(start_date, end_date - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM t),
i AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY "Ticker" ORDER BY day) AS INTEGER) AS island FROM d),
m AS (SELECT "Ticker", min(day) AS start_date, max(day) + 1 AS end_date FROM i GROUP BY "Ticker", island)
SELECT m."Ticker", m.start_date, m.end_date, count(DISTINCT t.request_id) AS requests,
       CAST(sum(t.end_date - t.start_date) - any_value(m.end_date - m.start_date) AS BIGINT) AS days_saved
FROM m JOIN t ON t."Ticker" = m."Ticker" AND t.start_date >= m.start_date AND t.end_date <= m.end_date
GROUP BY ALL
"""

#: Landed files of every header layout stacked by column name.
UNION_TICKERS_SQL = f"""
SELECT file_path, written_at, run_date, line_no, "Date", "Ticker", "Open", "High", "Low",
       "Close", "Volume", "Adj Close", extra
FROM ({SCAN_RAW_CSV_SQL}) s
"""

#: Stored snapshot rows as bars, NaN and infinite prices as NULL.
_SNAPSHOT_BARS_SQL = f"""
SELECT run_date, "Date", "Ticker", "window", span,
       CASE WHEN isfinite("Open") THEN "Open" END AS "Open",
       CASE WHEN isfinite("High") THEN "High" END AS "High",
       CASE WHEN isfinite("Low") THEN "Low" END AS "Low",
       CASE WHEN isfinite("Close") THEN "Close" END AS "Close",
       CASE WHEN isfinite("Adj Close") THEN "Adj Close" END AS "Adj Close",
       "Volume"
FROM ({SNAPSHOT_ROWS_SQL}) s
JOIN (SELECT request_id, coalesce(roll_avg_days, 30) AS "window", coalesce(ema_span, 14) AS span FROM fetch_requests) r
  USING (request_id)
"""

#: Features of every stored run, filled and computed per run label and ticker with the request's window and span.
TRANSFORM_PIPELINE_SQL = features_sql(OWN_WINDOW, OWN_SPAN, _SNAPSHOT_BARS_SQL, (RUN_DATE,))

_LATEST_LABEL_SQL = f"(SELECT max(run_date) FROM ({SNAPSHOT_ROWS_SQL}) s)"

#: The newest run's features.
LOAD_FEATURES_SQL = f"""
SELECT * FROM ({TRANSFORM_PIPELINE_SQL}) f WHERE run_date = {_LATEST_LABEL_SQL}
"""

#: The first five rows of the newest run's features.
PREVIEW_HEAD_SQL = f"""
SELECT * FROM ({LOAD_FEATURES_SQL}) l ORDER BY "Ticker", "Date" LIMIT 5
"""

#: Stored raw snapshot rows as the CSV store holds them.
SINK_RAW_CSV_SQL = f"""
SELECT run_date, "Ticker", request_id, "Date", "Open", "High", "Low", "Close", "Adj Close",
       "Volume", revision_id
FROM ({SNAPSHOT_ROWS_SQL}) s
"""

#: The newest run's stored raw rows.
SNAPSHOT_SELECT_SQL = f"""
SELECT * FROM ({SINK_RAW_CSV_SQL}) r WHERE run_date = {_LATEST_LABEL_SQL}
"""
