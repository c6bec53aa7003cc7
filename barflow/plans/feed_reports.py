"""Reports on the provider feed itself: versions, lateness, validity, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barflow.functions.dates import utc_date
from barflow.functions.numeric import finite_or_null, is_finite
from barflow.operators.clean import clean_bars
from barflow.operators.quality import QUARANTINE, read_outcomes, write_outcomes
from barflow.plans.features import CURRENT_BARS_SQL
from barflow.schema import CLOSE, DATE, PRICE_COLUMNS, TICKER, VOLUME
from barflow.session import work_dir
from barflow.sources.feed import (PUBLISHED_AT, REVISION_ID, distinct_versions,
                                  read_bar_versions, read_current_bars)
from barflow.sources.tables import read_table

#: The feed's reference index: its sessions are the trading calendar.
INDEX_TICKER = "^GXM"


def version_churn(versions: DataFrame) -> DataFrame:
    """Bars with two or more distinct versions: how many, over what time, and how Close moved.

    A bar's first and last version travel as whole rows, so that nothing of them is shuffled twice.
    """
    version = F.struct(PUBLISHED_AT, REVISION_ID, CLOSE)
    bars = distinct_versions(versions).groupBy(TICKER, DATE).agg(
        F.count(F.lit(1)).alias("n_versions"), F.min(PUBLISHED_AT).alias("first_published_at"),
        F.min(version).alias("first"), F.max(version).alias("last"))
    return bars.where(F.col("n_versions") >= 2).select(
        TICKER, DATE, "n_versions", "first_published_at", F.col(f"last.{PUBLISHED_AT}").alias("last_published_at"),
        F.col(f"first.{CLOSE}").alias("first_close"), F.col(f"last.{CLOSE}").alias("current_close"))


def revision_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_churn(read_bar_versions(spark, tables_dir).select(TICKER, DATE, REVISION_ID, PUBLISHED_AT, CLOSE))


def late_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: versions published two or more UTC days after their bar date.

    ``gap_fills`` counts late versions with a finite close for a bar whose
    earlier-published versions had none.
    """
    v = distinct_versions(read_bar_versions(spark, tables_dir).select(TICKER, DATE, REVISION_ID, PUBLISHED_AT, CLOSE))
    delay = F.datediff(utc_date(PUBLISHED_AT), F.col(DATE))
    finite = F.coalesce(is_finite(CLOSE), F.lit(False))
    # Only a bar's first version with a finite close can fill a gap; versions combine before the shuffle.
    bars = v.select(TICKER, DATE, delay.alias("delay"), finite.alias("finite")).groupBy(TICKER, DATE).agg(
        F.count_if(F.col("delay") >= 2).alias("late"),
        F.max("delay").alias("most"),
        F.min(F.when(F.col("finite"), F.coalesce("delay", F.lit(0)))).alias("first_finite"))
    return bars.where(F.col("late") > 0).groupBy(TICKER).agg(
        F.sum("late").alias("late_versions"),
        F.max("most").cast("int").alias("max_delay_days"),
        F.count_if(F.col("first_finite") >= 2).alias("gap_fills"))


def quarantine_feed(versions: DataFrame, root: str) -> None:
    """Check each distinct version once; write failures with reasons and the clean feed.

    Both outcomes come from one scan and one write: ``<root>/outcome=quarantine``
    and ``<root>/outcome=clean`` (the clean rows keep an empty ``reasons``).
    """
    write_outcomes(distinct_versions(versions), root)


def quarantine_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions that break a market-data rule, with all the rules they break."""
    root = work_dir(spark, "quarantine")
    quarantine_feed(read_bar_versions(spark, tables_dir), root)
    return (read_outcomes(spark, root).where(F.col("outcome") == QUARANTINE)
            .select(REVISION_ID, TICKER, DATE, "reasons"))


def listing_violations(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Bars no listing period of their ticker covers, with the reason.

    Listings are first gathered per ticker (a handful each), so the join with
    the bars is one row per bar and never multiplies them.
    """
    periods = (symbols.groupBy(F.col("ticker").alias(TICKER))
               .agg(F.collect_list(F.struct("listed_on", "delisted_on")).alias("periods")))
    j = bars.select(TICKER, DATE).join(periods, TICKER, "left")
    d = F.col(DATE)
    covered = F.exists("periods", lambda p: (p["listed_on"] <= d)
                       & (p["delisted_on"].isNull() | (p["delisted_on"] > d)))
    first_listed = F.array_min(F.transform("periods", lambda p: p["listed_on"]))
    reason = (F.when(F.col("periods").isNull(), "unknown_symbol")
              .when(d < first_listed, "before_listing")
              .otherwise("after_delisting"))
    return (j.where(F.col("periods").isNull() | ~covered)
            .select(TICKER, DATE, reason.alias("reason")))


def bars_outside_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_violations(read_current_bars(spark, tables_dir),
                              read_table(spark, tables_dir, "symbols"))


def coverage(bars: DataFrame) -> DataFrame:
    return bars.groupBy(TICKER).agg(
        F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count_if(finite_or_null(CLOSE).isNull()).alias("missing_close"),
        F.count_if(F.col(VOLUME).isNull()).alias("missing_volume"),
        F.count_if(F.col(VOLUME) == 0).alias("zero_volume_days"))


def coverage_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage(read_current_bars(spark, tables_dir))


def fill_counts(bars: DataFrame) -> DataFrame:
    """Per ticker: values the per-ticker fill sets, and gaps it leaves open."""
    prices = [c for c in PRICE_COLUMNS if c in bars.columns]
    marked = bars.withColumns({f"__miss_{c}": finite_or_null(c).isNull() for c in prices}
                              | {f"__miss_{VOLUME}": F.col(VOLUME).isNull()})
    filled = clean_bars(marked)
    filled_prices = sum((F.count_if(F.col(f"__miss_{c}") & F.col(f"`{c}`").isNotNull())
                         for c in prices), F.lit(0))
    return filled.groupBy(TICKER).agg(
        filled_prices.cast("long").alias("filled_prices"),
        F.count_if(F.col(f"__miss_{VOLUME}") & F.col(VOLUME).isNotNull()).alias("filled_volume"),
        F.count_if(F.col(CLOSE).isNull()).alias("open_close_gaps"),
        F.count_if(F.col(VOLUME).isNull()).alias("open_volume_gaps"))


def fill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_counts(read_current_bars(spark, tables_dir))


def sessions_missing(bars: DataFrame, index_ticker: str = INDEX_TICKER) -> DataFrame:
    """Index sessions strictly inside a ticker's first..last date on which it has no bar.

    The calendar is the set of the index's bar dates: at most one row per day of
    the feed's span, so Spark sends it to the other side's tasks.
    """
    sessions = bars.where(F.col(TICKER) == index_ticker).select(DATE).distinct()
    spans = (bars.where(F.col(TICKER) != index_ticker).groupBy(TICKER)
             .agg(F.min(DATE).alias("lo"), F.max(DATE).alias("hi")))
    lo, hi = F.date_add("lo", 1), F.date_sub("hi", 1)
    days = spans.select(TICKER, F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias(DATE))
    candidates = days.join(sessions, DATE)
    return candidates.join(bars.select(TICKER, DATE), [TICKER, DATE], "left_anti")


def missing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions_missing(read_current_bars(spark, tables_dir)).select(TICKER, DATE)


def flat_runs(bars: DataFrame, min_bars: int = 20) -> DataFrame:
    """Maximal runs of an unchanged finite close per ticker, at least ``min_bars`` long."""
    w = Window.partitionBy(TICKER).orderBy(DATE)
    c = finite_or_null(CLOSE)
    t = bars.select(TICKER, DATE, VOLUME, c.alias("c"))
    prev = F.lag("c").over(w)
    starts = F.col("c").isNull() | prev.isNull() | (F.col("c") != prev)
    t = t.withColumn("__start", starts.cast("int"))
    t = t.withColumn("__run", F.sum("__start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = t.where(F.col("c").isNotNull()).groupBy(TICKER, "__run").agg(
        F.min(DATE).alias("start_date"), F.max(DATE).alias("end_date"),
        F.count(F.lit(1)).alias("bars"), F.first("c").alias(CLOSE),
        F.count_if(F.col(VOLUME) == 0).alias("zero_volume_bars"))
    return runs.where(F.col("bars") >= min_bars).select(
        TICKER, "start_date", "end_date", "bars", CLOSE, "zero_volume_bars")


def flat_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flat_runs(read_current_bars(spark, tables_dir))


def distinct_tickers_daily(versions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC publication day: exact distinct versions and an HLL estimate of tickers.

    Versions are made distinct on (day, revision_id, Ticker) first (a revision
    id names one ticker, so this is one row per version), which shuffles on
    that well-spread key as a hash aggregate; the per-day step then only merges
    small partials.
    """
    per_version = (versions.select(utc_date(PUBLISHED_AT).alias("published_day"),
                                   REVISION_ID, TICKER).distinct())
    return per_version.groupBy("published_day").agg(
        F.count(F.lit(1)).alias("versions"),
        F.approx_count_distinct(TICKER, rsd).alias("approx_tickers"))


def approx_distinct_tickers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_tickers_daily(read_bar_versions(spark, tables_dir))


def heavy_tickers(versions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tickers holding at least ``min_share`` of all feed rows (copies included).

    Counts are exact (a map-side combined group-by); the total is the sum of
    those counts as a scalar subquery, so nothing is collected to the driver.
    """
    counts = versions.groupBy(TICKER).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return (counts.withColumn("share_estimate", F.col("n") / total)
            .where(F.col("share_estimate") >= min_share)
            .select(TICKER, "share_estimate"))


def approx_heavy_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_tickers(read_bar_versions(spark, tables_dir))


# Reference SQL (DuckDB) for the feed reports, over the tables as views.


_UTC_DAY = "CAST(timezone('UTC', published_at) AS DATE)"

#: Bars with two or more distinct versions.
REVISION_CHURN_SQL = """
WITH v AS (SELECT DISTINCT * FROM bar_revisions)
SELECT ticker AS "Ticker", bar_date AS "Date", count(*) AS n_versions,
       min(published_at) AS first_published_at, max(published_at) AS last_published_at,
       arg_min_null(close_price, (published_at, revision_id)) AS first_close,
       arg_max_null(close_price, (published_at, revision_id)) AS current_close
FROM v GROUP BY ALL HAVING count(*) >= 2
"""

#: Per ticker: late versions, the longest delay, and late fills of gaps.
LATE_REVISIONS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM bar_revisions),
t AS (SELECT *, date_diff('day', bar_date, {_UTC_DAY}) AS delay_days,
             count(CASE WHEN isfinite(close_price) THEN 1 END) OVER (
               PARTITION BY ticker, bar_date ORDER BY published_at, revision_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_finite
      FROM v)
SELECT ticker AS "Ticker", count(*) AS late_versions,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE isfinite(close_price) AND prior_finite = 0) AS gap_fills
FROM t WHERE delay_days >= 2 GROUP BY ALL
"""

#: Versions breaking a market-data rule, with every rule broken.
QUARANTINE_FEED_ROWS_SQL = """
WITH v AS (SELECT DISTINCT * FROM bar_revisions),
f AS (SELECT revision_id, ticker, bar_date, published_at, volume,
             CASE WHEN isfinite(open_price) THEN open_price END AS o,
             CASE WHEN isfinite(high_price) THEN high_price END AS h,
             CASE WHEN isfinite(low_price) THEN low_price END AS l,
             CASE WHEN isfinite(close_price) THEN close_price END AS c,
             CASE WHEN isfinite(adj_close) THEN adj_close END AS a
      FROM v),
r AS (SELECT revision_id, ticker AS "Ticker", bar_date AS "Date", list_filter([
        CASE WHEN coalesce(o < 0, false) OR coalesce(h < 0, false) OR coalesce(l < 0, false)
               OR coalesce(c < 0, false) OR coalesce(a < 0, false) THEN 'negative_price' END,
        CASE WHEN c = 0 THEN 'zero_close' END,
        CASE WHEN h < l THEN 'high_below_low' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN isodow(bar_date) IN (6, 7) THEN 'weekend_date' END,
        CASE WHEN timezone('UTC', published_at) < CAST(bar_date AS TIMESTAMP)
             THEN 'published_before_date' END], lambda x: x IS NOT NULL) AS reasons
      FROM f)
SELECT * FROM r WHERE len(reasons) > 0
"""

#: Current bars outside every listing period of their ticker.
BARS_OUTSIDE_LISTING_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
j AS (SELECT c."Ticker", c."Date", count(s.ticker) AS n, min(s.listed_on) AS first_listed,
             bool_or(s.listed_on <= c."Date" AND (s.delisted_on IS NULL OR s.delisted_on > c."Date"))
               AS covered
      FROM cur c LEFT JOIN symbols s ON s.ticker = c."Ticker" GROUP BY ALL)
SELECT "Ticker", "Date",
       CASE WHEN n = 0 THEN 'unknown_symbol' WHEN "Date" < first_listed THEN 'before_listing'
            ELSE 'after_delisting' END AS reason
FROM j WHERE n = 0 OR NOT covered
"""

#: Span and completeness of each ticker's current bars.
COVERAGE_PER_TICKER_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT "Ticker", min("Date") AS first_date, max("Date") AS last_date, count(*) AS bars,
       count(*) FILTER (WHERE "Close" IS NULL) AS missing_close,
       count(*) FILTER (WHERE "Volume" IS NULL) AS missing_volume,
       count(*) FILTER (WHERE "Volume" = 0) AS zero_volume_days
FROM cur GROUP BY ALL
"""

#: Values filled and gaps left by the per-ticker fill.
FILL_REPORT_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
f AS (SELECT "Ticker",
             "Open" IS NULL AS mo, "High" IS NULL AS mh, "Low" IS NULL AS ml,
             "Close" IS NULL AS mc, "Adj Close" IS NULL AS ma, "Volume" IS NULL AS mv,
             last_value("Open" IGNORE NULLS) OVER past AS fo,
             last_value("High" IGNORE NULLS) OVER past AS fh,
             last_value("Low" IGNORE NULLS) OVER past AS fl,
             last_value("Close" IGNORE NULLS) OVER past AS fc,
             last_value("Adj Close" IGNORE NULLS) OVER past AS fa,
             last_value("Volume" IGNORE NULLS) OVER ahead AS fv
      FROM cur
      WINDOW past AS (PARTITION BY "Ticker" ORDER BY "Date" ROWS UNBOUNDED PRECEDING),
             ahead AS (PARTITION BY "Ticker" ORDER BY "Date" DESC ROWS UNBOUNDED PRECEDING))
SELECT "Ticker",
       count(*) FILTER (WHERE mo AND fo IS NOT NULL) + count(*) FILTER (WHERE mh AND fh IS NOT NULL)
       + count(*) FILTER (WHERE ml AND fl IS NOT NULL) + count(*) FILTER (WHERE mc AND fc IS NOT NULL)
       + count(*) FILTER (WHERE ma AND fa IS NOT NULL) AS filled_prices,
       count(*) FILTER (WHERE mv AND fv IS NOT NULL) AS filled_volume,
       count(*) FILTER (WHERE fc IS NULL) AS open_close_gaps,
       count(*) FILTER (WHERE fv IS NULL) AS open_volume_gaps
FROM f GROUP BY ALL
"""

#: Index sessions inside a ticker's span without a bar of that ticker.
MISSING_SESSIONS_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
sessions AS (SELECT DISTINCT "Date" FROM cur WHERE "Ticker" = '{INDEX_TICKER}'),
spans AS (SELECT "Ticker", min("Date") AS lo, max("Date") AS hi FROM cur
          WHERE "Ticker" <> '{INDEX_TICKER}' GROUP BY 1)
SELECT sp."Ticker", s."Date"
FROM spans sp JOIN sessions s ON s."Date" > sp.lo AND s."Date" < sp.hi
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c."Ticker" = sp."Ticker" AND c."Date" = s."Date")
"""

#: Runs of at least 20 bars with an unchanged finite close.
FLAT_STRETCHES_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
t AS (SELECT "Ticker", "Date", "Volume", "Close" AS c,
             lag("Close") OVER (PARTITION BY "Ticker" ORDER BY "Date") AS p FROM cur),
g AS (SELECT *, sum(CASE WHEN c IS NULL OR p IS NULL OR c <> p THEN 1 ELSE 0 END) OVER (
                  PARTITION BY "Ticker" ORDER BY "Date" ROWS UNBOUNDED PRECEDING) AS run FROM t)
SELECT "Ticker", min("Date") AS start_date, max("Date") AS end_date, count(*) AS bars,
       any_value(c) AS "Close", count(*) FILTER (WHERE "Volume" = 0) AS zero_volume_bars
FROM g WHERE c IS NOT NULL GROUP BY "Ticker", run HAVING count(*) >= 20
"""

#: Tickers holding at least 1% of all feed rows, with their exact share.
APPROX_HEAVY_TICKERS_SQL = """
SELECT "Ticker", share_estimate FROM (
  SELECT ticker AS "Ticker", count(*) / sum(count(*)) OVER () AS share_estimate
  FROM bar_revisions GROUP BY 1) s
WHERE share_estimate >= 0.01
"""
