"""Next-day direction model: does a ticker's close rise on its next row?

Features come from the feature table of the current bars (per-ticker fills,
window 30, span 14): the daily return, the close relative to its rolling mean
and to its EMA, the signal state and the log change of volume. Volume is taken as
published, since its backward fill would bring in the next day's. The label is
whether the next row's close is above this one. Rows are split by date: a
logistic regression (MLlib, distributed) learns from the earliest 80% of dates,
but only from rows whose next row lies there too. The rest are held out and
scored, so no future information leaks into training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barflow.plans.features import transform_bars
from barflow.session import work_dir
from barflow.schema import (CLOSE, CROSSOVER, DAILY_RETURN, DATE, DEFAULT_SPAN, DEFAULT_WINDOW,
                            TICKER, VOLUME, ema_name, roll_avg_name)
from barflow.sources.feed import read_current_bars

FEATURE_COLUMNS = ("ret", "close_vs_sma", "close_vs_ema", "signal", "volume_change")


def direction_examples(bars: DataFrame, window: int = DEFAULT_WINDOW,
                       span: int = DEFAULT_SPAN) -> DataFrame:
    """One example per bar with a next one and complete inputs: features, 0/1 label and the label's date."""
    published = bars.select(DATE, TICKER, CLOSE, F.col(VOLUME).alias("volume_published"))
    features = transform_bars(published, window, span)
    w = Window.partitionBy(TICKER).orderBy(DATE)
    nxt = F.lead(CLOSE).over(w)
    volume = F.col("volume_published")
    prev_vol = F.lag(volume).over(w)
    ex = features.select(
        TICKER, DATE,
        F.col(DAILY_RETURN).alias("ret"),
        (F.try_divide(F.col(CLOSE), F.col(roll_avg_name(window))) - 1).alias("close_vs_sma"),
        (F.try_divide(F.col(CLOSE), F.col(ema_name(span))) - 1).alias("close_vs_ema"),
        F.col(CROSSOVER).cast("double").alias("signal"),
        F.when((volume > 0) & (prev_vol > 0),
               F.log(volume / prev_vol)).otherwise(F.lit(0.0)).alias("volume_change"),
        F.lead(DATE).over(w).alias("label_date"),
        F.when(nxt > F.col(CLOSE), 1.0).when(nxt.isNotNull(), 0.0).alias("label"))
    return ex.dropna(subset=[*FEATURE_COLUMNS, "label"])


def date_cutoff(examples: DataFrame, train_share: float = 0.8):
    """The date below which examples train: a scalar subquery, nothing collected."""
    days = examples.select(F.unix_date(DATE).alias("d"))
    q = days.select(F.percentile_approx("d", train_share, 10_000)).scalar()
    return F.date_from_unix_date(q)


def fit_and_score(examples: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Train on the early dates, score the held-out late dates."""
    cutoff = date_cutoff(examples, train_share)
    marked = examples.withColumns({"is_train": F.col("label_date") < cutoff, "is_test": F.col(DATE) >= cutoff})
    train = marked.where("is_train")
    test = marked.where("is_test")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(train)
    scored = model.transform(test)
    return scored.select(TICKER, DATE, F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("probability_up"),
                         F.col("prediction").cast("int").alias("prediction"))


def next_day_direction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of next-day direction for every ticker.

    The examples are written once to the shared work folder and read back:
    fitting makes several passes over them, and without the written table each
    pass would recompute the feature pipeline (and its EMA) from the feed.
    """
    path = work_dir(spark, "direction_examples")
    direction_examples(read_current_bars(spark, tables_dir)).write.parquet(path)
    return fit_and_score(spark.read.parquet(path))


def accuracy(scored: DataFrame) -> DataFrame:
    """Held-out accuracy next to the share of the majority class."""
    return scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
                      F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority_share"),
                      F.count(F.lit(1)).alias("n"))
