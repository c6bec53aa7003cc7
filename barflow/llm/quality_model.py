"""Document quality by an additive model with pairwise interactions.

Boosted shallow trees visit the features in turn, again and again. Each tree
sees one feature (or one pair) and only adds to that feature's lookup table, so
the model stays a sum of tables: a document's score is one addition per table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.corpus import read_documents, text_or_empty, words_of

#: Labelled documents that the model is fitted on at most, chosen by a hash of doc_id.
FIT_ROWS = 20_000
FEATURES = ("log_words", "word_length", "capitals", "digits", "symbols", "bars", "marks", "new_words", "new_lines", "same_next")


def features(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_features``, an array of numbers that describe each whole text; null counts as empty."""
    body = df.withColumn("_body", text_or_empty(text)).withColumn("_words", words_of(F.col("_body")))
    words, length = F.size("_words"), F.char_length("_body")
    share = lambda characters: F.regexp_count("_body", F.lit(f"[{characters}]")) / F.greatest(length, F.lit(1))
    lines = F.split("_body", "\n")
    new = F.size(F.array_distinct("_words"))
    following = F.size(F.filter("_words", lambda w, i: w == F.get(F.col("_words"), i + 1)))
    per_word = lambda x: x / F.greatest(words, F.lit(1))
    values = (F.log1p(words), per_word(length), share("A-Z"), share("0-9"), share("#*$%&"), share(r"|<>{}\[\]\\"),
              share("!?.,;:"), per_word(new), F.size(F.array_distinct(lines)) / F.size(lines), per_word(following))
    return body.select(*[c for c in df.columns if c != "_features"],
                       F.array(*(v.cast("double") for v in values)).alias("_features"))


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``pairs`` use coarser bins."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality, one per row of features."""
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for i, table in enumerate(self.tables):
            total += table[b[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[b[:, i] // COARSE, b[:, j] // COARSE]
        return 1 / (1 + np.exp(-total))


BINS, COARSE = 32, 4


def _cut(gradient: np.ndarray, weight: np.ndarray, depth: int, out: np.ndarray) -> None:
    """Fit a tree on one binned feature: split where the gain is largest, then fill the leaves."""
    g, h = gradient.cumsum(), weight.cumsum()
    gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
    if not depth or not len(gain) or gain.max() <= 1e-9:
        out[:] = g[-1] / (h[-1] + 1)
        return
    at = int(gain.argmax()) + 1
    _cut(gradient[:at], weight[:at], depth - 1, out[:at])
    _cut(gradient[at:], weight[at:], depth - 1, out[at:])


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, n_pairs: int = 5) -> AdditiveModel:
    """Fit by cyclic boosting. Without rows every score is one half; with one class, close to it."""
    positive = (y.sum() + 1) / (len(y) + 2)
    width = x.shape[1]
    edges = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for i in range(width)]
    model = AdditiveModel(float(np.log(positive / (1 - positive))), edges, [np.zeros(len(e) + 1) for e in edges])
    if not len(x):
        return model
    b = model.bins(x)
    total = np.full(len(x), model.base)

    def pull() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            g, h = pull()
            step = np.zeros(len(table))
            _cut(np.bincount(b[:, i], g, len(table)), np.bincount(b[:, i], h, len(table)), 2, step)
            table += rate * step
            total += rate * step[b[:, i]]

    side = BINS // COARSE
    cells = {(i, j): b[:, i] // COARSE * side + b[:, j] // COARSE for i, j in combinations(range(width), 2)}
    sums = lambda cell, g, h: (np.bincount(cell, g, side * side), np.bincount(cell, h, side * side))
    g, h = pull()
    strength = {k: (np.square(s := sums(c, g, h))[0] / (s[1] + 1)).sum() for k, c in cells.items()}
    chosen = sorted(strength, key=lambda k: (-strength[k], k))[:n_pairs]
    model.pairs = {k: np.zeros((side, side)) for k in chosen}
    for _ in range(rounds // 3):
        for k, table in model.pairs.items():
            grid_g, grid_h = (v.reshape(side, side) for v in sums(cells[k], *pull()))
            step = np.zeros((side, side))
            rows = np.zeros(side)
            # A shallow tree over two features: one cut of the rows, then cuts of the columns on either side.
            _cut(grid_g.sum(1), grid_h.sum(1), 1, rows)
            for value in np.unique(rows):
                part = rows == value
                columns = np.zeros(side)
                _cut(grid_g[part].sum(0), grid_h[part].sum(0), 1, columns)
                step[part] = columns
            table += rate * step
            total += rate * step.ravel()[cells[k]]
    return model


def held_out(key: str = "doc_id"):
    """Rows that never teach the model: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Features and label of the documents that ``train`` learns from.

    The chosen ids go to the documents: there are ``fit_rows`` of them at most, however
    large the corpus is, so no text has to be shuffled.
    """
    known = labels.filter(F.col("quality").isNotNull() & ~held_out()).select("doc_id", F.col("quality").alias("_quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)  # a bounded sample, stated above
    return features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).select("_features", "_quality", "doc_id")


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit on labelled documents that are not held out, ``fit_rows`` of them at most.

    Rows whose label or id is null teach nothing.
    """
    sample = training_rows(docs, labels, fit_rows).toArrow().to_pandas().sort_values(["doc_id", "_quality"], kind="stable")
    x = np.array(sample["_features"].tolist(), dtype=float).reshape(len(sample), len(FEATURES))
    return fit(x, sample["_quality"].to_numpy(float))


def score(df: DataFrame, model: AdditiveModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add the probability of good quality as ``out``; other columns pass through."""
    plain = features(df.drop(out), text)
    shared = df.sparkSession.sparkContext.broadcast(model)  # a few kilobytes

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.score(np.stack(batch.to_numpy()) if len(batch) else np.zeros((0, len(FEATURES)))))

    return plain.withColumn(out, scored("_features")).drop("_features")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and class, with a mark on those held out from training."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
