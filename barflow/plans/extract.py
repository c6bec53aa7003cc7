"""Extract runs: requests -> per-ticker bar snapshots under a dated run label.

Every valid request asks for its tickers over ``start_date <= Date < end_date``.
The extract sees the feed as it stood when the request ran: for each bar, the
version with the latest ``published_at`` not after ``requested_at`` (ties to
the larger revision_id). Within a run label, the last valid request naming a
ticker (latest ``requested_at``, ties to the larger request_id) decides that
ticker's stored snapshot, even when it found no rows.

Each request is matched to the days its tickers have bars on (one row per
ticker and trading day), so the as-of lookup is keyed by (Ticker, Date) and a
heavily traded ticker spreads over many tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barflow.operators.asof import asof_latest
from barflow.operators.latest import latest_per_key
from barflow.operators.snapshots import read_manifest, read_snapshot_rows, store_snapshots
from barflow.schema import BAR_COLUMNS, DATE, TICKER
from barflow.session import work_dir
from barflow.sources.feed import PUBLISHED_AT, REVISION_ID, read_bar_versions
from barflow.sources.requests import (RUN_DATE, expand_requests, read_requests,
                                      rejected_requests, requested_tickers, stamp_run_date,
                                      valid_requests)

REQUEST_COLUMNS = ("request_id", RUN_DATE, "requested_at", TICKER, "ticker_pos")
SNAPSHOT_COLUMNS = (RUN_DATE, "request_id", *BAR_COLUMNS, REVISION_ID, PUBLISHED_AT)


def deciding_requests(requested: DataFrame) -> DataFrame:
    """Per (run_date, Ticker), the request whose snapshot is kept."""
    return latest_per_key(requested, (RUN_DATE, TICKER),
                          [F.col("requested_at").desc(), F.col("request_id").desc()])


def extract_bars(versions: DataFrame, requested: DataFrame) -> DataFrame:
    """Bars each (request, ticker) finds: as of ``requested_at``, inside its date range.

    ``requested`` has one row per request and ticker with request_id, run_date,
    requested_at, Ticker, ticker_pos, start_date and end_date. An unknown ticker
    or a range without bars gives no rows and no error.
    """
    wanted = versions.join(requested.select(TICKER).distinct(), TICKER, "left_semi")
    # Probe only the days the feed has some version of the ticker for: at most
    # one row per trading day per ticker, so joining them to the requests by
    # ticker stays small however many versions a hot ticker has.
    days = wanted.select(TICKER, DATE).distinct()
    probes = (days.join(requested.select(*REQUEST_COLUMNS, "start_date", "end_date"), TICKER)
              .where((F.col(DATE) >= F.col("start_date")) & (F.col(DATE) < F.col("end_date")))
              .select(*REQUEST_COLUMNS, DATE))
    matched = asof_latest(probes, wanted.select(TICKER, DATE, *[
        c for c in wanted.columns if c not in (TICKER, DATE)]),
        keys=(TICKER, DATE), probe_time="requested_at", version_time=PUBLISHED_AT,
        tie=REVISION_ID, out="__bar")
    bar_fields = [c for c in versions.columns if c not in (TICKER, DATE)]
    return (matched.where(F.col("__bar").isNotNull())
            .select(*REQUEST_COLUMNS, DATE,
                    *[F.col(f"__bar.`{c}`").alias(c) for c in bar_fields]))


def _requests_for(versions: DataFrame, requests: DataFrame) -> DataFrame:
    return requested_tickers(valid_requests(requests))


def extract_all(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """What every valid request found, before reruns decide what is kept."""
    return extract_bars(versions, _requests_for(versions, requests))


def build_snapshots(versions: DataFrame, requests: DataFrame,
                    runs: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(snapshot rows, deciding requests) of every run label named by the requests, or of ``runs`` alone."""
    requested = _requests_for(versions, requests)
    if runs is not None:
        requested = requested.where(F.col(RUN_DATE).isin(list(runs)))
    decided = deciding_requests(requested)
    rows = extract_bars(versions, decided)
    return (rows.select(*[F.col(f"`{c}`") for c in SNAPSHOT_COLUMNS]),
            decided.select(RUN_DATE, TICKER, "request_id"))


def newest_runs(versions: DataFrame, requests: DataFrame, n: int, up_to: str | None = None) -> list[str]:
    """The newest ``n`` run labels that found any bar, newest first, without extracting them.

    A bar is found once its first version is out, so the time of that one is enough.
    """
    out = versions.groupBy(TICKER, DATE).agg(F.min(PUBLISHED_AT).alias("first_out"))
    decided = deciding_requests(_requests_for(versions, requests))
    if up_to is not None:
        decided = decided.where(F.col(RUN_DATE) <= up_to)
    found = out.join(decided, TICKER).where(
        (F.col(DATE) >= F.col("start_date")) & (F.col(DATE) < F.col("end_date")) & (F.col("first_out") <= F.col("requested_at")))
    return [r[RUN_DATE] for r in found.select(RUN_DATE).distinct().orderBy(F.col(RUN_DATE).desc()).limit(n).collect()]


# Jobs over the tables.

def stamp_run_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run label of every request, valid or not."""
    return stamp_run_date(read_requests(spark, tables_dir)).select("request_id", RUN_DATE)


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected requests with their reasons, and return what was written."""
    out = work_dir(spark, "rejected_requests")
    rejected_requests(read_requests(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def expand_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests as one row per distinct ticker, flagged when the feed knows it."""
    versions = read_bar_versions(spark, tables_dir)
    out = expand_requests(read_requests(spark, tables_dir), versions.select(TICKER))
    return out.select("request_id", RUN_DATE, TICKER, "ticker_pos", "known")


def extract_all_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request's extract: its tickers' bars over its range, as of its run."""
    return extract_all(read_bar_versions(spark, tables_dir), read_requests(spark, tables_dir))


def _store(spark: SparkSession, tables_dir: str, runs: Sequence[str] | None = None) -> tuple[str, DataFrame]:
    rows, decided = build_snapshots(read_bar_versions(spark, tables_dir),
                                    read_requests(spark, tables_dir), runs)
    root = work_dir(spark, "snapshots")
    store_snapshots(spark, rows, decided, root)
    return root, rows


def snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bars kept per run label and ticker after same-day reruns, written and read back."""
    root, rows = _store(spark, tables_dir)
    return read_snapshot_rows(spark, root, rows.schema)


def run_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run label and ticker: the deciding request and its snapshot's row count."""
    root, _ = _store(spark, tables_dir)
    return read_manifest(spark, root).select(RUN_DATE, TICKER, "request_id", "rows")


def latest_runs(rows: DataFrame) -> DataFrame:
    """Per ticker: the newest run label holding its rows, with their count and date span."""
    per_run = rows.groupBy(TICKER, RUN_DATE).agg(
        F.count(F.lit(1)).alias("rows"), F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"))
    return latest_per_key(per_run, (TICKER,), [F.col(RUN_DATE).desc()])


def latest_run_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = build_snapshots(read_bar_versions(spark, tables_dir),
                              read_requests(spark, tables_dir))
    return latest_runs(rows).select(TICKER, RUN_DATE, "rows", "first_date", "last_date")


def diff_snapshots(rows: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """Bars added, removed or changed (another revision) between runs A and B."""
    def side(label: str, suffix: str) -> DataFrame:
        return rows.where(F.col(RUN_DATE) == label).select(
            TICKER, DATE, F.col("Close").alias(f"close_{suffix}"),
            F.col(REVISION_ID).alias(f"revision_id_{suffix}"))
    both = side(run_a, "a").join(side(run_b, "b"), [TICKER, DATE], "full_outer")
    status = (F.when(F.col("revision_id_a").isNull(), "added")
              .when(F.col("revision_id_b").isNull(), "removed")
              .when(F.col("revision_id_a") != F.col("revision_id_b"), "changed"))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select(TICKER, DATE, "status", "close_a", "close_b", "revision_id_a",
                    "revision_id_b"))


def snapshot_diff(spark: SparkSession, tables_dir: str, run_a: str | None = None,
                  run_b: str | None = None) -> DataFrame:
    """Compare two stored runs; by default the newest run label with stored rows and the one before it.

    A label that is given stays; only the other one is chosen. Only these two runs
    are extracted and stored.
    """
    versions, requests = read_bar_versions(spark, tables_dir), read_requests(spark, tables_dir)
    if run_a is None or run_b is None:
        labels = newest_runs(versions, requests, 2, up_to=run_b)
        newest = run_b or (labels[0] if labels else "")
        older = [label for label in labels if label != newest]
        run_a, run_b = run_a or (older[0] if older else newest), newest
    root, rows = _store(spark, tables_dir, [run_a, run_b])
    return diff_snapshots(read_snapshot_rows(spark, root, rows.schema), run_a, run_b)


def consecutive_changes(rows: DataFrame) -> DataFrame:
    """Bars added, removed or changed between each of a ticker's runs and its next one.

    Runs are numbered per ticker. Beside each other, the rows of one bar show by
    their numbers whether the run before has the bar too (else it was added) and
    whether the next one does (else it was removed), so runs are never paired.
    """
    by_ticker = Window.partitionBy(TICKER).orderBy(RUN_DATE)
    runs = rows.select(TICKER, RUN_DATE).distinct().select(
        TICKER, RUN_DATE, F.row_number().over(by_ticker).alias("__run"),
        F.lag(RUN_DATE).over(by_ticker).alias("__before"), F.lead(RUN_DATE).over(by_ticker).alias("__after"))
    bar = Window.partitionBy(TICKER, DATE).orderBy("__run")
    own = F.struct("__run", F.col("Close").alias("close"), F.col(REVISION_ID).alias("revision"))
    near = rows.select(TICKER, RUN_DATE, DATE, "Close", REVISION_ID).join(runs, [TICKER, RUN_DATE]).withColumns({
        "__old": F.lag(own).over(bar), "__next": F.lead("__run").over(bar)})
    kept = F.col("__old.__run") == F.col("__run") - 1
    old = lambda c: F.when(kept, F.col(f"__old.{c}"))
    here = F.when(F.col("__before").isNotNull() & ~F.coalesce(kept & (F.col("__old.revision") == F.col(REVISION_ID)), F.lit(False)), F.struct(
        F.col("__before").alias("run_a"), F.col(RUN_DATE).alias("run_b"), F.when(kept, "changed").otherwise("added").alias("status"),
        old("close").alias("close_a"), F.col("Close").alias("close_b"), old("revision").alias("revision_id_a"), F.col(REVISION_ID).alias("revision_id_b")))
    gone = F.when(F.col("__after").isNotNull() & ~F.coalesce(F.col("__next") == F.col("__run") + 1, F.lit(False)), F.struct(
        F.col(RUN_DATE).alias("run_a"), F.col("__after").alias("run_b"), F.lit("removed").alias("status"),
        F.col("Close").alias("close_a"), F.lit(None).cast("double").alias("close_b"),
        F.col(REVISION_ID).alias("revision_id_a"), F.lit(None).cast("long").alias("revision_id_b")))
    return near.select(TICKER, DATE, F.inline(F.array_compact(F.array(here, gone)))).select(
        TICKER, "run_a", "run_b", DATE, "status", "close_a", "close_b", "revision_id_a", "revision_id_b")


def snapshot_diff_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed for each ticker from each stored run to its next."""
    return consecutive_changes(snapshot_rows(spark, tables_dir))


def request_report(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Per valid request: tickers asked for and known, and what its extract found."""
    expanded = expand_requests(requests, versions.select(TICKER))
    found = extract_all(versions, requests)
    per_ticker = found.groupBy("request_id", TICKER).agg(
        F.count(F.lit(1)).alias("n"), F.min(DATE).alias("lo"), F.max(DATE).alias("hi"))
    joined = expanded.join(per_ticker, ["request_id", TICKER], "left")
    return joined.groupBy("request_id", RUN_DATE).agg(
        F.count(F.lit(1)).cast("int").alias("n_tickers"),
        F.count_if(F.col("known")).cast("int").alias("known_tickers"),
        F.count_if(F.col("n") > 0).cast("int").alias("tickers_with_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.min("lo").alias("first_date"), F.max("hi").alias("last_date"))


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_report(read_requests(spark, tables_dir), read_bar_versions(spark, tables_dir))


# Reference SQL (DuckDB) for the request jobs, over the tables as views.

_RUN_LABEL_SQL = "strftime(CAST(timezone('UTC', requested_at) AS DATE), '%Y_%m_%d')"

#: Run label of every request.
STAMP_RUN_DATE_SQL = f"SELECT request_id, {_RUN_LABEL_SQL} AS run_date FROM fetch_requests"

#: Rejected requests and their reasons, in rule order.
VALIDATE_REQUESTS_SQL = """
SELECT request_id, reasons FROM (
  SELECT request_id, list_filter([
      CASE WHEN tickers IS NULL OR len(tickers) = 0 THEN 'no_tickers' END,
      CASE WHEN start_date IS NULL THEN 'no_start' END,
      CASE WHEN roll_avg_days < 1 THEN 'bad_window' END,
      CASE WHEN ema_span < 1 THEN 'bad_span' END], lambda x: x IS NOT NULL) AS reasons
  FROM fetch_requests) r
WHERE len(reasons) > 0
"""

_VALID_REQUESTS_SQL = """
SELECT * FROM fetch_requests
WHERE tickers IS NOT NULL AND len(tickers) > 0 AND start_date IS NOT NULL
  AND coalesce(roll_avg_days, 30) >= 1 AND coalesce(ema_span, 14) >= 1
"""

#: One row per valid request and distinct ticker, with its first position.
EXPAND_REQUESTS_SQL = f"""
WITH v AS ({_VALID_REQUESTS_SQL}),
e AS (SELECT request_id, requested_at, unnest(tickers) AS "Ticker",
             generate_subscripts(tickers, 1) AS pos FROM v),
f AS (SELECT request_id, requested_at, "Ticker", min(pos) AS ticker_pos
      FROM e WHERE "Ticker" IS NOT NULL GROUP BY ALL),
k AS (SELECT DISTINCT ticker AS feed_ticker FROM bar_revisions)
SELECT request_id, {_RUN_LABEL_SQL} AS run_date, "Ticker", CAST(ticker_pos AS INTEGER) AS ticker_pos,
       k.feed_ticker IS NOT NULL AS known
FROM f LEFT JOIN k ON k.feed_ticker = f."Ticker"
"""

#: Every valid request's as-of bars over its range.
EXTRACT_ALL_REQUESTS_SQL = f"""
WITH v AS ({_VALID_REQUESTS_SQL}),
e AS (SELECT request_id, requested_at, start_date, end_date, unnest(tickers) AS "Ticker",
             generate_subscripts(tickers, 1) AS pos FROM v),
f AS (SELECT request_id, requested_at, start_date, end_date, "Ticker", min(pos) AS ticker_pos
      FROM e WHERE "Ticker" IS NOT NULL GROUP BY ALL),
m AS (SELECT f.*, b.* EXCLUDE (ticker), row_number() OVER (PARTITION BY f.request_id, f."Ticker", b.bar_date
                                          ORDER BY b.published_at DESC, b.revision_id DESC) AS rn
      FROM f JOIN bar_revisions b
        ON b.ticker = f."Ticker" AND b.bar_date >= f.start_date AND b.bar_date < f.end_date
       AND b.published_at <= f.requested_at)
SELECT request_id, {_RUN_LABEL_SQL} AS run_date, requested_at, "Ticker",
       CAST(ticker_pos AS INTEGER) AS ticker_pos, bar_date AS "Date", revision_id,
       open_price AS "Open", high_price AS "High", low_price AS "Low", close_price AS "Close",
       adj_close AS "Adj Close", volume AS "Volume", published_at
FROM m WHERE rn = 1
"""

_DECIDING_SQL = f"""
SELECT * FROM (
  SELECT request_id, run_date, "Ticker", row_number() OVER (
           PARTITION BY run_date, "Ticker" ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM (SELECT DISTINCT request_id, requested_at, {_RUN_LABEL_SQL} AS run_date,
               unnest(tickers) AS "Ticker" FROM ({_VALID_REQUESTS_SQL}) v) x
  WHERE "Ticker" IS NOT NULL) d
WHERE rn = 1
"""

#: Per run label and ticker: the deciding request and its snapshot's size.
RUN_MANIFEST_SQL = f"""
WITH d AS ({_DECIDING_SQL}), x AS ({EXTRACT_ALL_REQUESTS_SQL})
SELECT d.run_date, d."Ticker", d.request_id, count(x."Date") AS rows
FROM d LEFT JOIN x ON x.request_id = d.request_id AND x."Ticker" = d."Ticker"
GROUP BY ALL
"""

#: The rows kept per run label and ticker.
SNAPSHOT_ROWS_SQL = f"""
WITH d AS ({_DECIDING_SQL}), x AS ({EXTRACT_ALL_REQUESTS_SQL})
SELECT x.run_date, x.request_id, x."Date", x."Ticker", x."Open", x."High", x."Low", x."Close",
       x."Adj Close", x."Volume", x.revision_id, x.published_at
FROM x JOIN d ON x.request_id = d.request_id AND x."Ticker" = d."Ticker"
"""

#: Per ticker, the newest run label holding its rows.
LATEST_RUN_PER_TICKER_SQL = f"""
WITH s AS ({SNAPSHOT_ROWS_SQL}),
g AS (SELECT "Ticker", run_date, count(*) AS rows, min("Date") AS first_date,
             max("Date") AS last_date FROM s GROUP BY ALL)
SELECT "Ticker", run_date, rows, first_date, last_date FROM (
  SELECT *, row_number() OVER (PARTITION BY "Ticker" ORDER BY run_date DESC) AS rn FROM g) t
WHERE rn = 1
"""

#: Per valid request: tickers asked for and known, and what its extract found.
RUN_REPORT_SQL = f"""
WITH e AS ({EXPAND_REQUESTS_SQL}), x AS ({EXTRACT_ALL_REQUESTS_SQL}),
t AS (SELECT e.request_id, e.run_date, e."Ticker", e.known, count(x."Date") AS n,
             min(x."Date") AS lo, max(x."Date") AS hi
      FROM e LEFT JOIN x ON x.request_id = e.request_id AND x."Ticker" = e."Ticker"
      GROUP BY ALL)
SELECT request_id, run_date, CAST(count(*) AS INTEGER) AS n_tickers,
       CAST(count(*) FILTER (WHERE known) AS INTEGER) AS known_tickers,
       CAST(count(*) FILTER (WHERE n > 0) AS INTEGER) AS tickers_with_rows,
       CAST(sum(n) AS BIGINT) AS rows, min(lo) AS first_date, max(hi) AS last_date
FROM t GROUP BY ALL
"""

#: Bars added, removed or changed between the two newest run labels with rows.
SNAPSHOT_DIFF_SQL = f"""
WITH s AS ({SNAPSHOT_ROWS_SQL}),
lab AS (SELECT run_date, row_number() OVER (ORDER BY run_date DESC) AS k
        FROM (SELECT DISTINCT run_date FROM s) x),
a AS (SELECT "Ticker", "Date", "Close" AS close_a, revision_id AS revision_id_a FROM s
      WHERE run_date = (SELECT run_date FROM lab WHERE k = (SELECT least(2, max(k)) FROM lab))),
b AS (SELECT "Ticker", "Date", "Close" AS close_b, revision_id AS revision_id_b FROM s
      WHERE run_date = (SELECT run_date FROM lab WHERE k = 1))
SELECT coalesce(a."Ticker", b."Ticker") AS "Ticker", coalesce(a."Date", b."Date") AS "Date",
       CASE WHEN a.revision_id_a IS NULL THEN 'added' WHEN b.revision_id_b IS NULL THEN 'removed'
            ELSE 'changed' END AS status,
       close_a, close_b, revision_id_a, revision_id_b
FROM a FULL JOIN b ON a."Ticker" = b."Ticker" AND a."Date" = b."Date"
WHERE a.revision_id_a IS NULL OR b.revision_id_b IS NULL OR a.revision_id_a <> b.revision_id_b
"""

#: Bars that changed between each of a ticker's runs and its next one.
SNAPSHOT_DIFF_ALL_SQL = f"""
WITH s AS ({SNAPSHOT_ROWS_SQL}),
r AS (SELECT "Ticker", run_date AS run_a, lead(run_date) OVER (PARTITION BY "Ticker" ORDER BY run_date) AS run_b
      FROM (SELECT DISTINCT "Ticker", run_date FROM s) x),
a AS (SELECT r.*, s."Date", s."Close", s.revision_id FROM r JOIN s ON s."Ticker" = r."Ticker" AND s.run_date = r.run_a
      WHERE run_b IS NOT NULL),
b AS (SELECT r.*, s."Date", s."Close", s.revision_id FROM r JOIN s ON s."Ticker" = r."Ticker" AND s.run_date = r.run_b)
SELECT "Ticker", run_a, run_b, "Date",
       CASE WHEN a.revision_id IS NULL THEN 'added' WHEN b.revision_id IS NULL THEN 'removed' ELSE 'changed' END AS status,
       a."Close" AS close_a, b."Close" AS close_b, a.revision_id AS revision_id_a, b.revision_id AS revision_id_b
FROM a FULL JOIN b USING ("Ticker", run_a, run_b, "Date")
WHERE a.revision_id IS DISTINCT FROM b.revision_id
"""
