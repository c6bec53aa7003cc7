"""Jobs over the landed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barflow.functions.numeric import finite_or_null
from barflow.operators.asof import asof_latest
from barflow.operators.quality import assert_unique_keys
from barflow.schema import DATE, PRICE_COLUMNS, TICKER, VOLUME
from barflow.sources import landed
from barflow.sources.feed import PUBLISHED_AT, REVISION_ID, read_bar_versions
from barflow.sources.requests import RUN_DATE


def tag_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker, run label and root folder of each landed file version."""
    files = landed.tag_paths(landed.read_landed(spark, tables_dir, "file_path", "written_at"))
    return files.select("file_path", "written_at", "root", RUN_DATE, TICKER)


def header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.header_audit(landed.read_landed(spark, tables_dir))


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.parse_dates(landed.read_landed(spark, tables_dir))


def scan_raw_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every good line of every landed file version, bound by header name."""
    return landed.scan_landed(landed.read_landed(spark, tables_dir)).drop("line")


def ingest_landed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of each landed path's newest version, one row per (file_path, Date)."""
    bars = landed.ingest_landed(landed.read_deliveries(spark, tables_dir))
    return bars.select("file_path", "written_at", RUN_DATE, TICKER, DATE, *PRICE_COLUMNS, VOLUME)


def duplicate_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.duplicate_dates(landed.read_deliveries(spark, tables_dir))


def checked_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingested panel keyed by (Ticker, Date) per run; raises on a repeated key."""
    bars = landed.scan_landed(landed.newest_versions(landed.read_deliveries(spark, tables_dir)))
    return assert_unique_keys(bars, ("file_path", DATE))


def reconcile(landed_bars: DataFrame, versions: DataFrame) -> DataFrame:
    """Landed rows whose bar the feed lacked, or held with another close, when the file was written.

    The feed's bar at a file's ``written_at`` is the version with the latest
    ``published_at`` not after it (ties to the larger revision_id), found with
    the as-of operator keyed by (Ticker, Date).
    """
    probes = landed_bars.select(TICKER, DATE, "file_path", "written_at",
                                finite_or_null("Close").alias("file_close"))
    feed = versions.select(TICKER, DATE, PUBLISHED_AT, REVISION_ID,
                           finite_or_null("Close").alias("feed_close"))
    m = asof_latest(probes, feed, (TICKER, DATE), "written_at", PUBLISHED_AT, REVISION_ID,
                    out="bar")
    status = (F.when(F.col("bar").isNull(), "missing_in_feed")
              .when(~F.col("file_close").eqNullSafe(F.col("bar.feed_close")), "close_differs"))
    return (m.withColumn("status", status).where(F.col("status").isNotNull())
            .select("file_path", DATE, TICKER, "status", "file_close",
                    F.col("bar.feed_close").alias("feed_close")))


def reconcile_landed_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each landed path's newest version against the feed as of its writing."""
    bars = landed.ingest_landed(landed.read_deliveries(spark, tables_dir))
    return reconcile(bars, read_bar_versions(spark, tables_dir))


# Reference SQL (DuckDB) for the landed-file jobs, over the tables as views.

#: Root, run label and ticker of each landed file version.
TAG_TICKER_SQL = r"""
SELECT DISTINCT file_path, written_at,
       regexp_extract(file_path, '^(.*/)?[^/]*/[^/]*$', 1) AS root,
       regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS run_date,
       regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.csv$', '') AS "Ticker"
FROM landed_files
"""

_LINES_SQL = r"""
SELECT file_path, written_at, content,
       list_filter(list_transform(string_split(regexp_replace(content, '^' || chr(65279), ''),
                                               chr(10)),
                                  lambda x: regexp_replace(x, chr(13) || '$', '')),
                   lambda x: x <> '') AS lines
FROM (SELECT DISTINCT ON (file_path, written_at) * FROM landed_files) f
"""

_DATE_OF_SQL = r"""CASE WHEN regexp_matches({c}, '^\d{{4}}-\d{{2}}-\d{{2}}( \d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?)?$')
     THEN CAST(try_strptime(left({c}, 10), '%Y-%m-%d') AS DATE) END"""

#: Every data line's first cell, as text and as a date.
PARSE_DATE_SQL = f"""
WITH l AS ({_LINES_SQL}),
d AS (SELECT file_path, written_at, unnest(lines[2:]) AS line,
             generate_subscripts(lines[2:], 1) AS line_no FROM l)
SELECT file_path, written_at, CAST(line_no AS INTEGER) AS line_no,
       split_part(line, ',', 1) AS date_text,
       {_DATE_OF_SQL.format(c="split_part(line, ',', 1)")} AS "Date"
FROM d
"""

#: Layout of each landed file version.
HEADER_AUDIT_SQL = f"""
WITH l AS ({_LINES_SQL})
SELECT file_path, written_at, lines[1] AS header,
       starts_with(content, chr(65279)) AS has_bom,
       contains(content, chr(13) || chr(10)) AS crlf,
       coalesce(list_contains(string_split(lines[1], ','), 'Adj Close'), false) AS has_adj_close,
       CAST(greatest(len(lines) - 1, 0) AS INTEGER) AS data_lines,
       CAST(len(list_filter(lines[2:], lambda x:
            len(string_split(x, ',')) <> len(string_split(lines[1], ','))
            OR ({_DATE_OF_SQL.format(c="split_part(x, ',', 1)")}) IS NULL)) AS INTEGER) AS bad_lines
FROM l
"""

#: Dates on two or more good lines of a path's newest version.
DUPLICATE_KEY_CHECK_SQL = f"""
WITH l AS ({_LINES_SQL}),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY written_at DESC)
                       AS rn FROM l) x WHERE rn = 1),
d AS (SELECT file_path, lines[1] AS header, unnest(lines[2:]) AS line FROM n),
g AS (SELECT file_path, line, {_DATE_OF_SQL.format(c="split_part(line, ',', 1)")} AS "Date"
      FROM d WHERE len(string_split(line, ',')) = len(string_split(header, ',')))
SELECT file_path, "Date", count(*) AS n_lines, count(DISTINCT line) AS n_distinct
FROM g WHERE "Date" IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

def _bound_lines_sql(newest_only: bool) -> str:
    """Good lines bound to bar columns by header name, from every version or the newest."""
    versions = ("(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_path "
                "ORDER BY written_at DESC) AS rn FROM l) x WHERE rn = 1)" if newest_only else "l")
    return f"""
WITH l AS ({_LINES_SQL}),
d AS (SELECT file_path, written_at, string_split(lines[1], ',') AS hdr,
             unnest(lines[2:]) AS line, generate_subscripts(lines[2:], 1) AS line_no
      FROM {versions} v),
g AS (SELECT *, string_split(line, ',') AS cells,
             {_DATE_OF_SQL.format(c="split_part(line, ',', 1)")} AS "Date"
      FROM d WHERE len(string_split(line, ',')) = len(hdr))
SELECT file_path, written_at, CAST(line_no AS INTEGER) AS line_no, "Date",
       regexp_extract(file_path, '^(.*/)?[^/]*/[^/]*$', 1) AS root,
       regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS run_date,
       regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv$', '') AS "Ticker",
       TRY_CAST(nullif(cells[list_position(hdr, 'Open')], '') AS DOUBLE) AS "Open",
       TRY_CAST(nullif(cells[list_position(hdr, 'High')], '') AS DOUBLE) AS "High",
       TRY_CAST(nullif(cells[list_position(hdr, 'Low')], '') AS DOUBLE) AS "Low",
       TRY_CAST(nullif(cells[list_position(hdr, 'Close')], '') AS DOUBLE) AS "Close",
       TRY_CAST(nullif(cells[list_position(hdr, 'Adj Close')], '') AS DOUBLE) AS "Adj Close",
       CAST(TRY_CAST(nullif(cells[list_position(hdr, 'Volume')], '') AS DOUBLE) AS BIGINT)
         AS "Volume",
       map_from_entries(list_transform(
         list_filter(generate_series(1, len(hdr)), lambda i: list_position(hdr, hdr[i]) = i AND hdr[i] NOT IN
                     ('Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume')),
         lambda i: struct_pack(k := hdr[i], v := nullif(cells[i], '')))) AS extra
FROM g WHERE "Date" IS NOT NULL
"""


_NEWEST_BOUND_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_path, "Date" ORDER BY line_no DESC)
                 AS keep FROM ({_bound_lines_sql(True)}) b) k
WHERE keep = 1
"""

#: Every good line of every landed file version, bound by header name.
SCAN_RAW_CSV_SQL = f"""
SELECT file_path, written_at, root, run_date, "Ticker", line_no, "Date", "Open", "High", "Low",
       "Close", "Adj Close", "Volume", extra
FROM ({_bound_lines_sql(False)}) b
"""

#: Bars of each landed path's newest version, bound to columns by header name.
INGEST_LANDED_CSV_SQL = f"""
SELECT file_path, written_at, run_date, "Ticker", "Date", "Open", "High", "Low", "Close",
       "Adj Close", "Volume"
FROM ({_NEWEST_BOUND_SQL}) x
"""

#: Landed rows missing from the feed, or with another close, as of the file's writing.
RECONCILE_LANDED_WITH_FEED_SQL = f"""
WITH k AS ({_NEWEST_BOUND_SQL}),
m AS (SELECT k.file_path, k."Date", k."Ticker", k."Close" AS c, v.close_price, v.revision_id,
             row_number() OVER (PARTITION BY k.file_path, k."Date"
                                ORDER BY v.published_at DESC, v.revision_id DESC) AS vr
      FROM k LEFT JOIN bar_revisions v
        ON v.ticker = k."Ticker" AND v.bar_date = k."Date" AND v.published_at <= k.written_at),
s AS (SELECT file_path, "Date", "Ticker", revision_id,
             CASE WHEN isfinite(c) THEN c END AS file_close,
             CASE WHEN isfinite(close_price) THEN close_price END AS feed_close
      FROM m WHERE vr = 1)
SELECT file_path, "Date", "Ticker",
       CASE WHEN revision_id IS NULL THEN 'missing_in_feed' ELSE 'close_differs' END AS status,
       file_close, feed_close
FROM s WHERE revision_id IS NULL OR file_close IS DISTINCT FROM feed_close
"""
