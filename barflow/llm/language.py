"""Names the language of a text by how well it can be predicted.

Every language has a context tree: how often each byte followed the up to four
bytes before it, within words of its sample texts. Prediction by partial matching
reads a byte's probability from the longest known context; a byte that a context
has not seen costs that context's escape probability and is then sought one byte
shorter. The language that needs the fewest bits for a whole text wins. The counts
are frozen before scoring, so a word costs the same everywhere, and each distinct
word of a batch is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.llm.corpus import joined_bytes, read_documents, slices

#: Longest context in bytes. A context and the byte after it must fit in 63 bits.
ORDER = 4
#: About how many texts each language's counts come from.
TEXTS_PER_LANGUAGE = 1000
UNKNOWN = "und"


def only_letters(text: Column) -> Column:
    """A text's words in lower case, one space apart; what is no letter only separates them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))


def _grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the words, and the space after each, with the ``ORDER`` bytes before it as one number; and each word's first."""
    data, limits = joined_bytes(words)
    sizes = np.diff(limits)
    heads = limits[:-1] + np.arange(len(sizes))
    spaced = np.full(len(data) + len(sizes), 0x20, dtype=np.int64)
    own = np.ones(len(spaced), dtype=bool)
    own[heads + sizes] = False
    spaced[own] = data
    place = np.arange(len(spaced)) - np.repeat(heads, sizes + 1)
    grams = spaced.copy()
    for back in range(1, ORDER + 1):
        before = np.full(len(spaced), 0x20, dtype=np.int64)
        before[back:] = np.where(place[back:] >= back, spaced[:-back], 0x20)
        grams |= before << (8 * back)
    return grams, heads


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the wanted numbers stand among sorted keys, and whether they do."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class ContextTrees:
    """Code lengths in bits by language, for all byte strings that any language has seen.

    ``keys[n]`` holds the known strings of n + 1 bytes in order, ``bits[n]`` what the
    last byte costs after the others, and ``escape[n]`` what it costs to learn that
    the next byte is new after the whole string.
    """

    languages: list[str]
    keys: list[np.ndarray]
    bits: list[np.ndarray]
    escape: list[np.ndarray]

    @classmethod
    def build(cls, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]) -> ContextTrees:
        """From each language's counts of strings of ``ORDER`` + 1 bytes."""
        known = [np.unique(np.concatenate([g for g, _ in counts] or [np.zeros(0, np.int64)]))]
        for n in range(ORDER, 0, -1):
            known.insert(0, np.unique(np.concatenate([known[0] & ((1 << 8 * n) - 1), known[0] >> 8])))
        known[0] = np.arange(256)
        shape = lambda n: (len(known[n]), len(languages))
        trees = cls(languages, known, [np.zeros(shape(n)) for n in range(ORDER + 1)], [np.zeros(shape(n)) for n in range(ORDER + 1)])
        for i, (grams, times) in enumerate(counts):
            below = np.full(256, 8.0)  # a byte that no context knows
            for n in range(ORDER + 1):
                seen, inverse = np.unique(grams & ((1 << 8 * (n + 1)) - 1), return_inverse=True)
                seen_times = np.bincount(inverse, times)
                contexts, own, kinds = np.unique(seen >> 8, return_inverse=True, return_counts=True)
                total = np.bincount(own, seen_times) + kinds
                escape = np.log2(total / kinds)
                cost = below if not n else trees.bits[n - 1][_find(known[n - 1], known[n] & ((1 << 8 * n) - 1))[0], i]
                if len(contexts):
                    at, found = _find(contexts, known[n] >> 8)
                    cost = cost + np.where(found, escape[at], 0)
                cost[_find(known[n], seen)[0]] = np.log2(total[own] / seen_times)
                trees.bits[n][:, i] = cost
                if n:
                    trees.escape[n - 1][_find(known[n - 1], contexts)[0], i] = escape
        return trees

    def cost(self, words: pa.Array) -> np.ndarray:
        """Bits that each word takes in each language."""
        grams, heads = _grams(words)
        total = np.zeros((len(grams), len(self.languages)))
        left = np.arange(len(grams))
        for n in range(ORDER, -1, -1):
            wanted = grams[left] & ((1 << 8 * (n + 1)) - 1)
            at, found = _find(self.keys[n], wanted)
            total[left[found]] += self.bits[n][at[found]]
            left, wanted = left[~found], wanted[~found]
            if n:
                at, found = _find(self.keys[n - 1], wanted >> 8)
                total[left[found]] += self.escape[n - 1][at[found]]
        return np.add.reduceat(total, heads) if len(heads) else total

    def best(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text of letters and single spaces, and its share against the others."""
        words = pc.split_pattern(pc.fill_null(texts, ""), " ")
        coded = words.flatten().dictionary_encode()
        cost = self.cost(coded.dictionary)[coded.indices.to_numpy()]
        stops = np.cumsum(np.concatenate([[0], pc.list_value_length(words).to_numpy()]))
        total = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(cost, axis=0)])
        bits = total[stops[1:]] - total[stops[:-1]]
        first = bits.argmin(axis=1)
        ahead = bits - bits[np.arange(len(bits)), first][:, None]
        return [self.languages[i] for i in first], 1 / np.exp2(-ahead).sum(axis=1)


def train(docs: DataFrame, label: str = "lang", key: str = "doc_id", text: str = "text", texts_per_language: int = TEXTS_PER_LANGUAGE) -> ContextTrees:
    """Count contexts in about ``texts_per_language`` texts of each language; rows without a label or a letter teach nothing.

    A language with more texts keeps that share of them, by a hash of key and text, so
    a rerun picks the same ones. The trees' size depends on the sample and on the
    number of languages alone.
    """
    rows = docs.select(F.col(f"`{label}`").alias("language"), F.col(f"`{text}`").alias("text"), F.xxhash64(f"`{key}`", f"`{text}`").alias("pick"))
    rows = rows.filter(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = dict(sorted(rows.groupBy("language").count().collect()))  # one row per language
    if not sizes:
        return ContextTrees.build([], [])
    share = F.create_map(*[F.lit(v) for name, n in sizes.items() for v in (name, texts_per_language / n)])[F.col("language")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.split_pattern(batch["text"], " ")
            owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(words).to_numpy())
            grams, heads = _grams(words.flatten())
            owner = np.repeat(owner, np.diff(heads, append=len(grams)))
            table = pa.table({"language": batch["language"].take(pa.array(owner)), "gram": grams})
            yield from table.group_by(["language", "gram"]).aggregate([([], "count_all")]).select(["language", "gram", "count_all"]).rename_columns(["language", "gram", "times"]).to_batches()

    sample = rows.filter(F.col("pick") / 2.0**64 + 0.5 < share).select("language", only_letters(F.col("text")).alias("text"))
    counts = sample.mapInArrow(count, "language string, gram long, times long").groupBy("language", "gram").agg(F.sum("times").alias("times")).toArrow()
    names = counts["language"].to_numpy()
    grams, times = counts["gram"].to_numpy(), counts["times"].to_numpy()
    return ContextTrees.build([*sizes], [(grams[names == name], times[names == name]) for name in sizes])


def identify(df: DataFrame, trees: ContextTrees, text: str = "text", out: str = "language", score: str = "language_score") -> DataFrame:
    """Add each whole text's language and its posterior share, all languages taken as equally likely before.

    A null text, one without letters, and any text when no language is known give
    ``und`` with share 0. Columns named like the new ones are replaced; others pass through.
    """
    shared = df.sparkSession.sparkContext.broadcast(trees)  # bounded by the sample
    kept = [c for c in df.columns if c not in (out, score)]
    letters = "letters of " + "/".join(df.columns)  # longer than any column's name, so no clash
    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(out, T.StringType()), T.StructField(score, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, letters):
                names, shares = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
                known = np.flatnonzero(pc.fill_null(pc.greater(pc.binary_length(batch[letters]), 0), False).to_numpy(zero_copy_only=False))
                if shared.value.languages and len(known):
                    found, shares[known] = shared.value.best(batch[letters].take(pa.array(known)))
                    for i, name in zip(known.tolist(), found):
                        names[i] = name
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(names), pa.array(shares)], schema.names)

    return df.select(*[F.col(f"`{c}`") for c in kept], only_letters(F.col(f"`{text}`")).alias(letters)).mapInArrow(run, schema)


def held_out(key: str = "doc_id") -> Column:
    """Rows that never teach the trees: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language and its share, with a mark on those held out from training."""
    docs = read_documents(spark, tables_dir)
    trees = train(docs.filter(~held_out()))
    found = identify(docs.select("doc_id", "text"), trees, out="lang_pred", score="score")
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
