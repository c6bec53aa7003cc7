"""Longer views of the same bars: weekly and monthly bars, exchange indexes, drawdowns,
tests of the signal without hindsight, and how the tickers of a request move together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barflow.functions.numeric import finite_or_null
from barflow.operators.clean import clean_bars
from barflow.operators.indicators import crossover, rolling_mean, with_daily_return, with_ema, with_frame_totals
from barflow.plans.features import CLEAN_BARS_SQL, CLOSE_ONLY, CURRENT_BARS_SQL, FEATURES_ALL_TICKERS_SQL
from barflow.plans.signals import GRID_SPANS, GRID_WINDOWS
from barflow.schema import CLOSE, DAILY_RETURN, DATE, HIGH, LOW, OPEN, TICKER, VOLUME, ema_name
from barflow.sources.feed import read_current_bars
from barflow.sources.requests import read_requests, requested_tickers, valid_requests
from barflow.sources.tables import read_table

#: Growths and averages that are closer than this, relative to each other, count as equal in the walk-forward test.
MARGIN = 1e-9


def _series():
    return Window.partitionBy(TICKER).orderBy(DATE)


def filled_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, Ticker and Close of all current bars, filled forward."""
    return clean_bars(read_current_bars(spark, tables_dir).select(*CLOSE_ONLY))


def sound_returns(closes: DataFrame) -> DataFrame:
    """Daily returns between two closes above 0; other rows go."""
    rows = with_daily_return(closes).withColumn("__last", F.lag(CLOSE).over(_series()))
    return rows.where((F.col(CLOSE) > 0) & (F.col("__last") > 0) & F.col(DAILY_RETURN).isNotNull()).drop("__last")


def period_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and week (from Monday), and one per ticker and month, without filling gaps.

    Missing, NaN and infinite prices are passed over; ``bars`` counts all days.
    """
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc(DATE, p).alias("period_start")) for p in ("week", "month")])
    rows = bars.select(TICKER, DATE, *[finite_or_null(c).alias(c) for c in (OPEN, HIGH, LOW, CLOSE)], VOLUME, F.inline(starts))
    day_of = lambda c: F.when(F.col(c).isNotNull(), F.col(DATE))
    return rows.groupBy(TICKER, "period", "period_start").agg(
        F.min_by(OPEN, day_of(OPEN)).alias(OPEN), F.max(HIGH).alias(HIGH), F.min(LOW).alias(LOW),
        F.max_by(CLOSE, day_of(CLOSE)).alias(CLOSE), F.sum(VOLUME).alias(VOLUME), F.count("*").alias("bars"))


def weekly_monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_bars(read_current_bars(spark, tables_dir))


def exchange_index(returns: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per exchange and day, the mean return of the tickers listed there and the index that follows it from 100.

    A ticker's listings travel as one row, so a day on which several of them hold
    counts once per exchange. Indexes themselves are left out.
    """
    listing = F.struct("exchange", "listed_on", "delisted_on")
    listed = symbols.where(F.col("kind") != "index").groupBy(F.col("ticker").alias(TICKER)).agg(F.collect_set(listing).alias("listings"))
    open_then = F.filter("listings", lambda s: (s["listed_on"] <= F.col(DATE)) & F.coalesce(s["delisted_on"] > F.col(DATE), F.lit(True)))
    rows = returns.join(listed, TICKER).select(DATE, DAILY_RETURN, F.explode(F.array_distinct(F.transform(open_then, lambda s: s["exchange"]))).alias("exchange"))
    daily = rows.groupBy("exchange", DATE).agg(F.count("*").alias("tickers"), F.avg(DAILY_RETURN).alias("mean_return"))
    so_far = Window.partitionBy("exchange").orderBy(DATE).rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("index_level", 100 * F.product(1 + F.col("mean_return")).over(so_far))


def exchange_index_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An equal-weighted daily index of every exchange."""
    return exchange_index(sound_returns(filled_closes(spark, tables_dir)), read_table(spark, tables_dir, "symbols"))


def drawdowns(closes: DataFrame) -> DataFrame:
    """Per ticker, the deepest fall from an earlier high, and when the close was back at that high.

    Closes of 0 and below are passed over. Between a high and the next close that
    reaches it the high stands still, so the recovery is the next such close.
    """
    begin = Window.unboundedPreceding
    rows = closes.where(F.col(CLOSE) > 0).withColumns({
        "__high": F.max(CLOSE).over(_series().rowsBetween(begin, 0)), "__before": F.max(CLOSE).over(_series().rowsBetween(begin, -1))})
    back = F.when(F.col(CLOSE) >= F.coalesce("__before", F.lit(0.0)), F.col(DATE))
    fresh = F.when(F.col(CLOSE) > F.coalesce("__before", F.lit(0.0)), F.col(DATE))
    ahead = Window.partitionBy(TICKER).orderBy(F.col(DATE).desc()).rowsBetween(begin, -1)
    rows = rows.withColumn("__peak", F.max(fresh).over(_series().rowsBetween(begin, 0)))
    rows = rows.withColumn("__back", F.min(back).over(ahead))
    fall = F.struct((F.col(CLOSE) / F.col("__high") - 1).alias("fall"), F.col(DATE).alias("day"), "__peak", "__high", "__back")
    deepest = rows.groupBy(TICKER).agg(F.min(fall).alias("d"))
    fell = lambda c: F.when(F.col("d.fall") < 0, F.col(f"d.{c}"))
    return deepest.select(TICKER, F.col("d.fall").alias("max_drawdown"), fell("__peak").alias("peak_date"), fell("__high").alias("peak_close"),
                          fell("day").alias("trough_date"), fell("__back").alias("recovery_date"))


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drawdowns(filled_closes(spark, tables_dir))


def walk_forward(closes: DataFrame, windows=GRID_WINDOWS, spans=GRID_SPANS) -> DataFrame:
    """Per ticker and year, what the window and span that did best the year before earned.

    The position is the previous row's signal, a day loses all at worst, and days
    next to a close that is missing or not above 0 earn nothing. All pairs are
    computed in one pass per ticker and compared within one row per year.
    """
    rows = with_ema(with_daily_return(closes), spans)
    rows = with_frame_totals(rows, {w: f"__last{w}" for w in windows})
    rows = rows.withColumns({f"__sma{w}": rolling_mean(F.col(CLOSE), w, totals=F.col(f"__last{w}")) for w in windows})
    pairs = [(w, s) for w in sorted(windows) for s in sorted(spans)]
    before = lambda c: F.lag(c).over(_series())
    rows = rows.withColumn("__signals", F.array(*[crossover(F.col(f"__sma{w}"), F.col(ema_name(s)), MARGIN) for w, s in pairs]))
    rows = rows.withColumns({"__held": before("__signals"), "__sound": (F.col(CLOSE) > 0) & (before(CLOSE) > 0)})
    earned = lambda i: F.when(F.col("__sound"), F.greatest(F.col("__held")[i] * F.col(DAILY_RETURN), F.lit(-1.0)))
    years = rows.groupBy(TICKER, F.year(DATE).alias("year")).agg(*[F.product(1 + F.coalesce(earned(i), F.lit(0.0))).alias(f"__g{i}") for i in range(len(pairs))])
    growth = F.array(*[F.struct(F.lit(w).alias("w"), F.lit(s).alias("s"), F.lit(i).alias("i"), F.col(f"__g{i}").alias("growth")) for i, (w, s) in enumerate(pairs)])
    by_year = Window.partitionBy(TICKER).orderBy("year")
    years = years.select(TICKER, "year", growth.alias("growth")).withColumns({
        "__trained": F.lag("growth").over(by_year), "__year": F.lag("year").over(by_year)})
    most = F.array_max(F.transform("__trained", lambda p: p["growth"]))
    best = F.filter("__trained", lambda p: p["growth"] >= most * (1 - MARGIN))[0]  # pairs are in order of w, then s
    years = years.where(F.col("__year") == F.col("year") - 1).withColumn("b", best)
    return years.select(TICKER, "year", "b.w", "b.s", F.col("b.growth").alias("train_growth"),
                        F.col("growth")[F.col("b.i")]["growth"].alias("test_growth"))


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return walk_forward(filled_closes(spark, tables_dir))


def correlations(returns: DataFrame, requested: DataFrame) -> DataFrame:
    """Per request and pair of its tickers, the correlation of their returns on common days in its range.

    Tickers meet by request and day, and each meeting adds to its pair's sums before
    anything is shuffled again.
    """
    asked = requested.select("request_id", TICKER, "start_date", "end_date")
    rows = returns.select(TICKER, DATE, DAILY_RETURN).join(asked, TICKER).where((F.col(DATE) >= F.col("start_date")) & (F.col(DATE) < F.col("end_date")))
    side = lambda name, x: rows.select("request_id", DATE, F.col(TICKER).alias(name), F.col(DAILY_RETURN).alias(x))
    met = side("ticker_a", "x").join(side("ticker_b", "y"), ["request_id", DATE]).where(F.col("ticker_a") < F.col("ticker_b"))
    pairs = met.groupBy("request_id", "ticker_a", "ticker_b").agg(
        F.count("*").alias("n"), F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("r"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r"))
    return pairs.where(F.col("n") >= 2).select("request_id", "ticker_a", "ticker_b", "n", F.when(F.col("varies"), bounded).alias("correlation"))


def request_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    asked = requested_tickers(valid_requests(read_requests(spark, tables_dir)))
    return correlations(sound_returns(filled_closes(spark, tables_dir)), asked)


# Reference SQL (DuckDB) for the jobs above, over the tables as views.

#: Weekly and monthly bars of the unfilled current bars.
WEEKLY_MONTHLY_BARS_SQL = f"""
WITH p AS (SELECT *, unnest(['week', 'month']) AS period FROM ({CURRENT_BARS_SQL}) c),
q AS (SELECT *, CAST(date_trunc(period, "Date") AS DATE) AS period_start FROM p)
SELECT "Ticker", period, period_start,
       first("Open" ORDER BY "Date") FILTER (WHERE "Open" IS NOT NULL) AS "Open",
       max("High") AS "High", min("Low") AS "Low",
       last("Close" ORDER BY "Date") FILTER (WHERE "Close" IS NOT NULL) AS "Close",
       CAST(sum("Volume") AS BIGINT) AS "Volume", count(*) AS bars
FROM q GROUP BY ALL
"""

_SOUND_RETURNS_SQL = f"""
SELECT "Ticker", "Date", "DailyReturn"
FROM (SELECT *, lag("Close") OVER (PARTITION BY "Ticker" ORDER BY "Date") AS last_close
      FROM ({FEATURES_ALL_TICKERS_SQL}) f) x
WHERE "DailyReturn" IS NOT NULL AND "Close" > 0 AND last_close > 0
"""

#: Equal-weighted index of every exchange.
EXCHANGE_INDEX_DAILY_SQL = f"""
WITH r AS ({_SOUND_RETURNS_SQL}),
m AS (SELECT DISTINCT s.exchange, r.* FROM r JOIN symbols s ON s.ticker = r."Ticker" AND s.kind <> 'index'
        AND s.listed_on <= r."Date" AND (s.delisted_on IS NULL OR s.delisted_on > r."Date")),
d AS (SELECT exchange, "Date", count(*) AS tickers, avg("DailyReturn") AS mean_return FROM m GROUP BY ALL)
SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY exchange ORDER BY "Date" ROWS UNBOUNDED PRECEDING)
  AS index_level
FROM d
"""

#: Deepest fall of each ticker's close, by comparing every row with the highs before and after it.
MAX_DRAWDOWN_SQL = f"""
WITH c AS (SELECT "Ticker", "Date", "Close" FROM ({CLEAN_BARS_SQL}) b WHERE "Close" > 0),
h AS (SELECT *, max("Close") OVER (PARTITION BY "Ticker" ORDER BY "Date" ROWS UNBOUNDED PRECEDING) AS high FROM c),
t AS (SELECT *, row_number() OVER (PARTITION BY "Ticker" ORDER BY "Close" / high - 1, "Date") AS rn FROM h),
w AS (SELECT "Ticker", "Date" AS trough, high, "Close" / high - 1 AS fall FROM t WHERE rn = 1)
SELECT "Ticker", fall AS max_drawdown,
       CASE WHEN fall < 0 THEN (SELECT min("Date") FROM c WHERE c."Ticker" = w."Ticker" AND c."Close" = w.high) END AS peak_date,
       CASE WHEN fall < 0 THEN high END AS peak_close, CASE WHEN fall < 0 THEN trough END AS trough_date,
       CASE WHEN fall < 0 THEN (SELECT min("Date") FROM c WHERE c."Ticker" = w."Ticker" AND c."Close" >= w.high
                                  AND c."Date" > w.trough) END AS recovery_date
FROM w
"""

#: Correlation of returns per request and pair of its tickers.
REQUEST_CORRELATIONS_SQL = f"""
WITH r AS ({_SOUND_RETURNS_SQL}),
a AS (SELECT DISTINCT request_id, start_date, end_date, unnest(tickers) AS "Ticker" FROM fetch_requests
      WHERE len(tickers) > 0 AND start_date IS NOT NULL AND coalesce(roll_avg_days, 30) >= 1 AND coalesce(ema_span, 14) >= 1),
x AS (SELECT a.request_id, r.* FROM a JOIN r ON r."Ticker" = a."Ticker" AND r."Date" >= start_date AND r."Date" < end_date)
SELECT x.request_id, x."Ticker" AS ticker_a, y."Ticker" AS ticker_b, count(*) AS n,
       CASE WHEN min(x."DailyReturn") < max(x."DailyReturn") AND min(y."DailyReturn") < max(y."DailyReturn")
            THEN corr(x."DailyReturn", y."DailyReturn") END AS correlation
FROM x JOIN x y ON x.request_id = y.request_id AND x."Date" = y."Date" AND x."Ticker" < y."Ticker"
GROUP BY ALL HAVING count(*) >= 2
"""
