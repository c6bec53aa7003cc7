"""Next-day direction model: held-out accuracy on a series with a learnable pattern."""

from __future__ import annotations

import datetime as dt
import math

from barflow.plans.model import accuracy, direction_examples, fit_and_score


def test_model_learns_momentum(spark):
    # Made-up smooth cycles: a rise today is usually followed by a rise tomorrow.
    rows = []
    for k, t in enumerate(["A", "B", "C", "D"]):
        for i in range(300):
            close = 100 + 10 * math.sin(i / 6 + k)
            rows.append((dt.date(2020, 1, 1) + dt.timedelta(days=i), t, close, 1000 + i))
    bars = spark.createDataFrame(rows, "Date date, Ticker string, Close double, Volume long")
    scored = fit_and_score(direction_examples(bars))
    acc = accuracy(scored).first()
    assert acc.n > 100
    assert acc.accuracy > 0.85 > acc.majority_share


def test_features_do_not_see_the_next_volume(spark):
    def changes(last):
        volumes = [100, 200, None, last, 50]
        rows = [(dt.date(2020, 1, 1 + i), "A", 10.0 + i, v) for i, v in enumerate(volumes)]
        bars = spark.createDataFrame(rows, "Date date, Ticker string, Close double, Volume long")
        examples = direction_examples(bars, window=2, span=2)
        return {r["Date"].day: r["volume_change"] for r in examples.collect()}

    few, many = changes(10), changes(10_000)
    assert few[2] == many[2] == math.log(2)
    assert few[3] == many[3] == 0.0
