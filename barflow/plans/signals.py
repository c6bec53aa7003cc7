"""Analytics on the feature table: signal changes, screens, breadth, returns, backtests.

Every job starts from the features of the current bars (filled per ticker,
window 30, span 14 unless stated). Per-ticker steps reuse the ticker
partitioning the features already have; per-day steps shuffle once on Date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barflow.functions.dates import MICROS_PER_DAY, utc_midnight_micros
from barflow.operators.clean import clean_bars
from barflow.operators.frames import deal_out
from barflow.operators.indicators import TIE, crossover, rolling_mean, with_ema
from barflow.plans.features import (CLEAN_BARS_SQL, CLOSE_ONLY, CURRENT_BARS_SQL, FEATURES_ALL_TICKERS_SQL as _F,
                                    current_features, features_sql, transform_bars)
from barflow.schema import (CLOSE, CROSSOVER, DAILY_RETURN, DATE, DEFAULT_SPAN, DEFAULT_WINDOW,
                            TICKER, ema_name, roll_avg_name)
from barflow.sources.feed import PUBLISHED_AT, REVISION_ID, current_bars, read_bar_versions, read_current_bars

SMA = roll_avg_name(DEFAULT_WINDOW)
EMA = ema_name(DEFAULT_SPAN)

#: Windows and spans swept by the parameter grid.
GRID_WINDOWS = (10, 20, 30, 50)
GRID_SPANS = (9, 12, 14, 26)

#: Percentiles reported per ticker, as fractions.
PERCENTILES = (0.01, 0.05, 0.5, 0.95, 0.99)

#: The feed's reference index, used as the market for beta.
INDEX_TICKER = "^GXM"


def _series():
    return Window.partitionBy(TICKER).orderBy(DATE)


def signal_changes(features: DataFrame) -> DataFrame:
    """Rows whose signal differs from the ticker's previous row (never the first row)."""
    prev = F.lag(CROSSOVER).over(_series())
    return (features.withColumn("from_signal", prev)
            .where(F.col("from_signal").isNotNull() & (F.col("from_signal") != F.col(CROSSOVER)))
            .select(TICKER, DATE, F.col("from_signal").cast("int").alias("from_signal"),
                    F.col(CROSSOVER).alias("to_signal"), CLOSE))


def crossover_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_changes(current_features(spark, tables_dir, columns=CLOSE_ONLY))


def signal_screen(features: DataFrame) -> DataFrame:
    """Per ticker: its latest row and how many consecutive rows the signal has held."""
    w = _series()
    pos = F.row_number().over(w)
    changed = F.coalesce(F.lag(CROSSOVER).over(w) != F.col(CROSSOVER), F.lit(True))
    t = features.withColumn("__pos", pos).withColumn("__chg", F.when(changed, F.col("__pos")))
    t = t.withColumn("__since", F.max("__chg").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    last = t.groupBy(TICKER).agg(F.max_by(F.struct(
        DATE, CLOSE, SMA, EMA, CROSSOVER,
        (F.col("__pos") - F.col("__since") + 1).cast("int").alias("days_in_state")),
        F.col(DATE)).alias("r"))
    return last.select(TICKER, "r.*")


def latest_signal_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_screen(current_features(spark, tables_dir, columns=CLOSE_ONLY))


def return_summary(features: DataFrame) -> DataFrame:
    r = F.col(DAILY_RETURN)
    return (features.where(r.isNotNull()).groupBy(TICKER).agg(
        F.count(r).alias("n"), F.avg(r).alias("mean_return"),
        F.stddev_samp(r).alias("stddev_return"), F.min(r).alias("min_return"),
        F.max(r).alias("max_return")))


def return_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return return_summary(current_features(spark, tables_dir, columns=CLOSE_ONLY))


def movers(features: DataFrame, k: int = 5) -> DataFrame:
    """Per date, the ``k`` largest absolute daily returns (ties by ticker).

    ``row_number() <= k`` lets Spark keep only the top ``k`` per date on the
    map side before the shuffle on Date.
    """
    w = Window.partitionBy(DATE).orderBy(F.abs(DAILY_RETURN).desc(), F.col(TICKER).asc())
    return (features.where(F.col(DAILY_RETURN).isNotNull())
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(DATE, "rank", TICKER, DAILY_RETURN))


def top_movers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movers(current_features(spark, tables_dir, columns=CLOSE_ONLY))


def breadth(features: DataFrame) -> DataFrame:
    s = F.col(CROSSOVER)
    out = features.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("tickers"), F.count_if(s == 1).alias("up"),
        F.count_if(s == -1).alias("down"), F.count_if(s == 0).alias("flat"))
    return out.withColumn("share_up", F.col("up") / F.col("tickers"))


def signal_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breadth(current_features(spark, tables_dir, columns=CLOSE_ONLY))


def backtest(features: DataFrame) -> DataFrame:
    """Follow yesterday's signal: long on 1, short on -1, flat on 0; compound the returns."""
    w = _series()
    position = F.coalesce(F.lag(CROSSOVER).over(w), F.lit(0)).cast("int")
    t = features.withColumn("position", position)
    # Adding 0.0 turns a -0.0 from a flat position into 0.0.
    t = t.withColumn("strategy_return",
                     F.col("position") * F.coalesce(F.col(DAILY_RETURN), F.lit(0.0)) + F.lit(0.0))
    growth = F.product(F.lit(1.0) + F.col("strategy_return")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return t.withColumn("growth", growth).select(TICKER, DATE, "position", "strategy_return",
                                                 "growth")


def signal_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest(current_features(spark, tables_dir, columns=CLOSE_ONLY))


def grid_summary(bars: DataFrame, windows=GRID_WINDOWS, spans=GRID_SPANS) -> DataFrame:
    """Signal summary per ticker for every (window, span) pair, from one pass per ticker.

    All averages are windows over one shuffle on Ticker; the 16 signals are then
    counted per ticker in a single aggregate and unpivoted to one row per pair.
    """
    filled = clean_bars(bars).select(TICKER, DATE, CLOSE)
    t = with_ema(filled, spans)
    w = _series()
    t = t.withColumns({f"__sma{n}": rolling_mean(F.col(CLOSE), n) for n in windows})
    sig = {f"__s{n}_{s}": crossover(F.col(f"__sma{n}"), F.col(ema_name(s)))
           for n in windows for s in spans}
    t = t.withColumns(sig)
    t = t.withColumns({f"__c{k[3:]}": F.coalesce(F.lag(k).over(w) != F.col(k), F.lit(False))
                       for k in sig})
    aggs = [F.count(F.lit(1)).alias("rows")]
    for n in windows:
        for s in spans:
            k = f"{n}_{s}"
            aggs += [F.count_if(F.col(f"__s{k}") == 1).alias(f"up_{k}"),
                     F.count_if(F.col(f"__s{k}") == -1).alias(f"down_{k}"),
                     F.count_if(F.col(f"__c{k}")).alias(f"chg_{k}")]
    per_ticker = t.groupBy(TICKER).agg(*aggs)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias("w"), F.lit(s).alias("s"),
                 F.col(f"up_{n}_{s}").alias("up_rows"), F.col(f"down_{n}_{s}").alias("down_rows"),
                 F.col(f"chg_{n}_{s}").alias("changes"))
        for n in windows for s in spans]))
    return (per_ticker.select(TICKER, "rows", pairs.alias("p"))
            .select(TICKER, F.col("p.w").cast("int").alias("w"),
                    F.col("p.s").cast("int").alias("s"), "rows", "p.up_rows", "p.down_rows",
                    "p.changes"))


def param_grid_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid_summary(read_current_bars(spark, tables_dir).select(*CLOSE_ONLY))


def return_percentiles(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate return percentiles per ticker; each is one of the ticker's returns.

    The rank error is at most n / accuracy.
    """
    r = F.col(DAILY_RETURN)
    q = F.percentile_approx(r, list(PERCENTILES), accuracy)
    out = features.where(r.isNotNull()).groupBy(TICKER).agg(F.count(r).alias("n"), q.alias("q"))
    names = [f"p{int(round(p * 100)):02d}" for p in PERCENTILES]
    return out.select(TICKER, "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_return_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return return_percentiles(current_features(spark, tables_dir, columns=CLOSE_ONLY))


def betas(features: DataFrame, index_features: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Least-squares beta and alpha of each ticker's daily return on the index's.

    The index side has one row per trading day, so Spark sends it to the other side's tasks.
    """
    m = index_features.where(F.col(DAILY_RETURN).isNotNull()).select(
        DATE, F.col(DAILY_RETURN).alias("__m"))
    r = features.where(F.col(DAILY_RETURN).isNotNull()).select(
        TICKER, DATE, F.col(DAILY_RETURN).alias("__r"))
    pairs = r.join(m, DATE)
    fit = pairs.groupBy(TICKER).agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("__m").alias("__var"),
        F.regr_slope("__r", "__m").alias("__beta"),
        F.regr_intercept("__r", "__m").alias("__alpha"))
    ok = (F.col("n") >= min_pairs) & (F.col("__var") > 0)
    return fit.select(TICKER, "n", F.when(ok, F.col("__beta")).alias("beta"),
                      F.when(ok, F.col("__alpha")).alias("alpha"))


def beta_to_index(spark: SparkSession, tables_dir: str, index: str = INDEX_TICKER) -> DataFrame:
    features = current_features(spark, tables_dir, columns=CLOSE_ONLY)
    versions = read_bar_versions(spark, tables_dir)
    index_features = transform_bars(
        current_bars(versions.where(F.col(TICKER) == index)).select(*CLOSE_ONLY))
    return betas(features.where(F.col(TICKER) != index), index_features)


def changed_by_revisions(versions: DataFrame) -> DataFrame:
    """Days whose signal on bars known in time differs from today's, or that had no bar in time.

    A version is in time when it is out before the second midnight (UTC) after its
    day. Both timelines go through the features side by side: one aggregate picks
    both bars of a day, and one shuffle on Ticker serves all that follows.
    """
    version = F.struct(PUBLISHED_AT, REVISION_ID, CLOSE)
    in_time = F.unix_micros(PUBLISHED_AT) < utc_midnight_micros(DATE) + 2 * MICROS_PER_DAY
    bars = versions.groupBy(TICKER, DATE).agg(F.max(version).alias("now"), F.max(F.when(in_time, version)).alias("then"))
    line = lambda name: F.struct(F.lit(name).alias("timeline"), F.col(f"{name}.{CLOSE}").alias(CLOSE))
    lines = F.array_compact(F.array(line("now"), F.when(F.col("then").isNotNull(), line("then"))))
    features = transform_bars(deal_out(bars.select(TICKER, DATE, F.inline(lines)), versions.count(), (TICKER,)), group=("timeline",))
    value = lambda name, c: F.max(F.when(F.col("timeline") == name, F.col(c)))
    days = features.groupBy(TICKER, DATE).agg(
        value("then", CROSSOVER).alias("on_time_signal"), value("now", CROSSOVER).alias("current_signal"),
        value("then", CLOSE).alias("on_time_close"), value("now", CLOSE).alias("current_close"))
    return days.where(~F.col("on_time_signal").eqNullSafe(F.col("current_signal")))


def signals_changed_by_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a backtest on today's bars would trade on signals that nobody could see at the time."""
    return changed_by_revisions(read_bar_versions(spark, tables_dir))


# Reference SQL (DuckDB) for the signal analytics, over the tables as views.


#: Rows whose signal differs from the ticker's previous row.
CROSSOVER_EVENTS_SQL = f"""
WITH f AS ({_F}),
t AS (SELECT *, lag("Crossover") OVER (PARTITION BY "Ticker" ORDER BY "Date") AS prev FROM f)
SELECT "Ticker", "Date", CAST(prev AS INTEGER) AS from_signal,
       CAST("Crossover" AS INTEGER) AS to_signal, "Close"
FROM t WHERE prev IS NOT NULL AND prev <> "Crossover"
"""

#: Each ticker's latest row and the length of its current signal state.
LATEST_SIGNAL_SCREEN_SQL = f"""
WITH f AS ({_F}),
t AS (SELECT *, row_number() OVER w AS pos,
             CASE WHEN lag("Crossover") OVER w IS DISTINCT FROM "Crossover" THEN 1 ELSE 0 END AS chg
      FROM f WINDOW w AS (PARTITION BY "Ticker" ORDER BY "Date")),
u AS (SELECT *, max(CASE WHEN chg = 1 THEN pos END) OVER (
                  PARTITION BY "Ticker" ORDER BY "Date" ROWS UNBOUNDED PRECEDING) AS since,
             row_number() OVER (PARTITION BY "Ticker" ORDER BY "Date" DESC) AS rn FROM t)
SELECT "Ticker", "Date", "Close", "RollAvg30Days", "EMA14", CAST("Crossover" AS INTEGER) AS "Crossover",
       CAST(pos - since + 1 AS INTEGER) AS days_in_state
FROM u WHERE rn = 1
"""

#: Summary statistics of each ticker's daily returns.
RETURN_STATS_SQL = f"""
WITH f AS ({_F})
SELECT "Ticker", count("DailyReturn") AS n, avg("DailyReturn") AS mean_return,
       stddev_samp("DailyReturn") AS stddev_return, min("DailyReturn") AS min_return,
       max("DailyReturn") AS max_return
FROM f WHERE "DailyReturn" IS NOT NULL GROUP BY 1
"""

#: The five largest absolute daily returns of each day.
TOP_MOVERS_DAILY_SQL = f"""
WITH f AS ({_F}),
r AS (SELECT "Date", "Ticker", "DailyReturn", row_number() OVER (
        PARTITION BY "Date" ORDER BY abs("DailyReturn") DESC, "Ticker" ASC) AS rank
      FROM f WHERE "DailyReturn" IS NOT NULL)
SELECT "Date", CAST(rank AS INTEGER) AS rank, "Ticker", "DailyReturn" FROM r WHERE rank <= 5
"""

#: Per day: tickers in each signal state.
SIGNAL_SHARE_DAILY_SQL = f"""
WITH f AS ({_F})
SELECT "Date", count(*) AS tickers, count(*) FILTER (WHERE "Crossover" = 1) AS up,
       count(*) FILTER (WHERE "Crossover" = -1) AS down,
       count(*) FILTER (WHERE "Crossover" = 0) AS flat,
       (count(*) FILTER (WHERE "Crossover" = 1))::DOUBLE / count(*) AS share_up
FROM f GROUP BY 1
"""

#: Compounded growth of following the previous day's signal.
SIGNAL_BACKTEST_SQL = f"""
WITH f AS ({_F}),
t AS (SELECT "Ticker", "Date", "DailyReturn",
             CAST(coalesce(lag("Crossover") OVER (PARTITION BY "Ticker" ORDER BY "Date"), 0)
                  AS INTEGER) AS position FROM f),
s AS (SELECT *, position * coalesce("DailyReturn", 0.0) + 0.0 AS strategy_return FROM t)
SELECT "Ticker", "Date", position, strategy_return,
       product(1 + strategy_return) OVER (
         PARTITION BY "Ticker" ORDER BY "Date" ROWS UNBOUNDED PRECEDING) AS growth
FROM s
"""

#: Beta and alpha of each ticker's daily return against the index's.
BETA_TO_INDEX_SQL = f"""
WITH f AS ({_F}),
m AS (SELECT "Date", "DailyReturn" AS m FROM f
      WHERE "Ticker" = '{INDEX_TICKER}' AND "DailyReturn" IS NOT NULL),
p AS (SELECT f."Ticker", f."DailyReturn" AS r, m.m FROM f JOIN m USING ("Date")
      WHERE f."Ticker" <> '{INDEX_TICKER}' AND f."DailyReturn" IS NOT NULL),
g AS (SELECT "Ticker", count(*) AS n, var_pop(m) AS v, regr_slope(r, m) AS b,
             regr_intercept(r, m) AS a FROM p GROUP BY 1)
SELECT "Ticker", n, CASE WHEN n >= 30 AND v > 0 THEN b END AS beta,
       CASE WHEN n >= 30 AND v > 0 THEN a END AS alpha
FROM g
"""


def _grid_sql() -> str:
    emas = ", ".join(
        f"CASE WHEN len(xs) > 0 THEN list_reduce(xs, lambda y, x: y + (2::DOUBLE / {s + 1}) "
        f"* (x - y)) END AS ema{s}" for s in GRID_SPANS)
    smas = ", ".join(
        f"CASE WHEN min(\"Close\") OVER r{w} = max(\"Close\") OVER r{w} THEN min(\"Close\") OVER r{w} "
        f"ELSE avg(\"Close\") OVER r{w} END AS sma{w}" for w in GRID_WINDOWS)
    frames = ", ".join(f'r{w} AS (PARTITION BY "Ticker" ORDER BY "Date" ROWS {w - 1} PRECEDING)'
                       for w in GRID_WINDOWS)
    pairs = "\nUNION ALL\n".join(
        f"SELECT \"Ticker\", \"Date\", {w} AS w, {s} AS s, "
        f"CASE WHEN sma{w} - ema{s} > {TIE} * abs(ema{s}) THEN 1 "
        f"WHEN ema{s} - sma{w} > {TIE} * abs(ema{s}) THEN -1 ELSE 0 END AS sig FROM framed"
        for w in GRID_WINDOWS for s in GRID_SPANS)
    return f"""
WITH filled AS ({CLEAN_BARS_SQL}),
listed AS (SELECT *, list("Close") FILTER (WHERE "Close" IS NOT NULL) OVER (
                  PARTITION BY "Ticker" ORDER BY "Date" ROWS UNBOUNDED PRECEDING) AS xs
           FROM filled),
framed AS (SELECT "Ticker", "Date", {emas}, {smas} FROM listed WINDOW {frames}),
sig AS ({pairs}),
chg AS (SELECT *, lag(sig) OVER (PARTITION BY "Ticker", w, s ORDER BY "Date") AS prev FROM sig)
SELECT "Ticker", CAST(w AS INTEGER) AS w, CAST(s AS INTEGER) AS s, count(*) AS rows,
       count(*) FILTER (WHERE sig = 1) AS up_rows, count(*) FILTER (WHERE sig = -1) AS down_rows,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> sig) AS changes
FROM chg GROUP BY ALL
"""


#: Signal summary per ticker for every (window, span) pair of the grid.
PARAM_GRID_SIGNALS_SQL = _grid_sql()

_ON_TIME_SQL = CURRENT_BARS_SQL.replace(
    "FROM bar_revisions)", "FROM bar_revisions WHERE published_at < timezone('UTC', CAST(bar_date + 2 AS TIMESTAMP)))")

#: Days whose signal on bars known in time differs from today's.
SIGNALS_CHANGED_BY_REVISIONS_SQL = f"""
WITH a AS ({_F}), b AS ({features_sql(DEFAULT_WINDOW, DEFAULT_SPAN, _ON_TIME_SQL)})
SELECT a."Ticker", a."Date", b."Crossover" AS on_time_signal, a."Crossover" AS current_signal,
       b."Close" AS on_time_close, a."Close" AS current_close
FROM a LEFT JOIN b ON a."Ticker" = b."Ticker" AND a."Date" = b."Date"
WHERE b."Crossover" IS DISTINCT FROM a."Crossover"
"""
