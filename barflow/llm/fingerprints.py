"""Document fingerprints from locally consistent parsing.

A text is cut into phrases by rules that look only at nearby characters:
deterministic coin tossing turns neighbouring symbols into small labels, and a
phrase begins at each label below both its neighbours. Phrases get names by
their contents and are parsed again in the same way. Equal passages thus share
all phrases but those at their edges, wherever they stand. A fingerprint keeps
the smallest phrase name in each of 64 classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.llm.corpus import mix, read_documents, text_or_empty

SLOTS = 64
EMPTY = np.uint16(0xFFFF)
#: Levels of phrases that a fingerprint is made of, about 10, 30 and 90 characters long.
LEVELS = (2, 3, 4)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Texts are parsed together up to so many characters.
CHUNK = 1_000_000


def _toss(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Replace each symbol by the lowest bit in which it differs from the one before, and that bit's value."""
    before = np.empty_like(x)
    before[1:] = x[:-1]
    before[first] = ~x[first]
    differ = x ^ before
    place = np.bitwise_count((differ & (~differ + differ.dtype.type(1))) - differ.dtype.type(1)).astype(np.uint8)
    return 2 * place + ((x >> place.astype(x.dtype)) & x.dtype.type(1)).astype(np.uint8)


def _level(x: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parse symbols into phrases; returns the phrases' names and documents."""
    # A run of one symbol becomes one symbol, so that neighbours differ.
    new = np.ones(len(x), dtype=bool)
    new[1:] = (x[1:] != x[:-1]) | (doc[1:] != doc[:-1])
    starts = np.flatnonzero(new)
    if len(starts) < len(x):
        lengths = np.diff(starts, append=len(x)).astype(np.uint64)
        x, doc = x[starts] + (lengths - np.uint64(1)) * _STEP, doc[starts]
        x = np.where(lengths > 1, mix(x), x)
    start = np.ones(len(x), dtype=bool)
    start[1:] = doc[1:] != doc[:-1]
    first = np.flatnonzero(start)
    label = _toss(_toss(_toss(x, first), first), first)
    lower = np.zeros(len(x), dtype=bool)
    lower[1:-1] = (label[1:-1] < label[:-2]) & (label[1:-1] < label[2:])
    lower[first[1:] - 1] = False  # what follows the last symbol belongs to another text
    begins = np.flatnonzero(lower | start)
    place = (np.arange(len(x)) - np.repeat(begins, np.diff(begins, append=len(x)))).astype(np.uint64)
    return mix(np.add.reduceat(mix(x + place * _STEP), begins)), doc[begins]


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of 64 small numbers per text; all are empty only for an empty text."""
    out = np.full((len(texts), SLOTS), EMPTY, dtype=np.uint16)
    at = 0
    while at < len(texts):
        stop, size = at, 0
        while stop < len(texts) and (stop == at or size + len(texts[stop]) <= CHUNK):
            size += len(texts[stop])
            stop += 1
        lengths = [len(t) for t in texts[at:stop]]
        x = mix(np.frombuffer("".join(texts[at:stop]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64))
        doc = np.repeat(np.arange(stop - at), lengths)
        least = np.full((stop - at) * SLOTS, 2**64 - 1, dtype=np.uint64)
        for level in range(1, max(LEVELS) + 1):
            if not len(x):
                break
            x, doc = _level(x, doc)
            if level in LEVELS:
                name = mix(x + np.uint64(level))
                np.minimum.at(least, doc * SLOTS + (name >> np.uint64(58)).astype(np.int64), mix(name))
        found = least != 2**64 - 1
        out[at:stop] = np.where(found, np.minimum(mix(least) >> np.uint64(48), 0xFFFE), 0xFFFF).astype(np.uint16).reshape(-1, SLOTS)
        at = stop
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal classes among those that either fingerprint fills, 0 to 1; two empty texts are alike."""
    filled = ((a != EMPTY) | (b != EMPTY)).sum(axis=1)
    equal = ((a == b) & (a != EMPTY)).sum(axis=1)
    return np.where(filled, equal / np.maximum(filled, 1), 1.0)


def as_text(prints: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in prints]


def add_fingerprint(df: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text; a null text counts as empty. Other columns pass through."""
    df = df.drop(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = as_text(fingerprints([t or "" for t in batch[text].to_pylist()]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints, pa.string())], [*batch.schema.names, out])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(out, T.StringType())]))


def _with_successors(df: DataFrame, key: str) -> DataFrame:
    """Deal rows out by ranges of the key, in order, each range followed by the next one's first row.

    The range limits are keys that occur, so each of them opens its range. Rows
    with a null key come first.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.withColumn("_order", F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))))
    shares = [i / n for i in range(1, n)] or [0.5]
    low, cuts = ordered.agg(F.min("_order"), F.percentile_approx("_order", shares, 10_000)).first()
    limits = sorted({low, *cuts}) if low is not None else [0]
    if n == 1:
        limits = limits[:1]

    @F.pandas_udf("array<int>")
    def ranges(order):
        own = np.searchsorted(limits, order.to_numpy(), side="right") - 1
        opens = np.asarray(limits)[own] == order.to_numpy()
        return pd.Series([[o, ~((o - 1) % len(limits))] if f else [o] for o, f in zip(own.tolist(), opens.tolist())])

    # A negative number marks the copy that only ends the range before.
    placed = ordered.withColumn("_range", F.explode(ranges("_order"))).withColumn("_ends", F.col("_range") < 0)
    target = F.when(F.col("_ends"), F.bitwise_not("_range")).otherwise(F.col("_range"))
    return placed.repartitionById(len(limits), target).sortWithinPartitions("_ends", "_order", "text")


def edited_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are.

    A copy's second half gives way to the beginning of the next document by id;
    the first follows the last.
    """
    docs = read_documents(spark, tables_dir).select("doc_id", text_or_empty().alias("text"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = ", ".join(map(" ".join, zip(names, ["long", "long", "string", "string", "string", "double", "double"])))

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        """All rows but the last, each against the one after it."""
        texts = [t for _, t in rows]
        edited = [t[:len(t) - len(t) // 2] + after[:len(t) // 2] for t, after in zip(texts, texts[1:])]
        own, changed = fingerprints(texts), fingerprints(edited)
        return pa.RecordBatch.from_arrays([
            pa.array([i for i, _ in rows[:-1]], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), pa.array(as_text(own[:-1])), pa.array(as_text(changed)),
            pa.array(likeness(own[:-1], changed)), pa.array(likeness(own[:-1], own[1:]))], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        over = False
        for batch in batches:
            for i in range(batch.num_rows):
                if over:
                    continue
                rows.append((batch["doc_id"][i].as_py(), batch["text"][i].as_py()))
                over = batch["_ends"][i].as_py()
                if len(rows) > 500 or over:
                    if len(rows) > 1:
                        yield compare(rows)
                    rows = rows[-1:]

    return _with_successors(docs, "doc_id").select("doc_id", "text", "_ends").mapInArrow(run, schema)
