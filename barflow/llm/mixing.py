"""Language-model scores by logistic mixing of bit predictors.

Every word is written as bits, and each bit is predicted from what came before. A
word's first bits name its class, and several predictors look there at the words
before it: the last one, the one before that, and both their classes. A word of the
vocabulary then has its share of its class. Any other word is spelled out, and its
bits are predicted from the letters before them.

A predictor counts how often a 0 or a 1 followed its context. A mixer adds the
predictors' log-odds with weights that depend on how much was seen of the longer
contexts, and learns the weights from its errors while it reads. A last table
corrects the mixed probability by what happened at such probabilities before.
Everything is counted over all training documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.corpus import _BASE, _BASE_INVERSE, _BYTE_VALUES, _powers, mix, read_documents, slices, stored

#: Size of each letter context's table as a power of two; the last is that of the whole word so far.
TABLES = (12, 16, 18, 18, 20)
CONTEXTS = len(TABLES)
OFFSETS = [sum(1 << b for b in TABLES[:i]) for i in range(CONTEXTS + 1)]
#: Words with a class of their own kind and a probability in it; all others are spelled.
VOCABULARY = 50_000
#: Bits of a class. The last class is that of spelled words.
CLASS_BITS = 6
CLASSES = 1 << CLASS_BITS
#: Words that are told apart as contexts; rarer ones count by their class only.
NAMES = 8_192
#: Contexts before a word: none, a class, two classes, the word before the last, the last word.
WORD_CONTEXTS = (1, CLASSES, CLASSES * CLASSES, NAMES, NAMES)
WORD_OFFSETS = [CLASSES * sum(WORD_CONTEXTS[:i]) for i in range(CONTEXTS + 1)]
#: The token that ends a document. No word contains white space.
END = "\n"
GATES, STEPS = 64, 33
#: Words a task counts before it passes the counts on.
COUNTED_WORDS = 500_000
#: Words taken at a time, so that the arrays of their bits stay in a processor's cache.
BATCH_WORDS = 250
BATCH_TOKENS = 4_000
#: Slots of each bit's contexts, the bits, and the number of the word that each belongs to.
Bits = tuple[np.ndarray, np.ndarray, np.ndarray]


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end."""
    return [*(text or "").encode().lower().split(), END.encode()]


def count_words(df: DataFrame, text: str = "text", learn: str = "learn") -> DataFrame:
    """Occurrences of each token in all documents (``n``) and in those to learn from (``c``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, known = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            words = [*(every.keys() | known.keys())]
            known_counts = [known[w] for w in words]
            rows = pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()),
                                               pa.array([every[w] + c for w, c in zip(words, known_counts)], pa.int64()),
                                               pa.array(known_counts, pa.int64())], ["word", "n", "c"])
            every.clear()
            known.clear()
            return rows

        for batch in batches:
            for body, teaches in zip(batch[text], batch[learn].to_pylist()):
                (known if teaches else every).update(tokens(body.as_py()))
                if len(every) + len(known) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    parts = df.select(text, learn).mapInArrow(run, "word string, n long, c long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def _unfolded(width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every value of so many bits: its bits, first to last, and for each the bits before it after a leading 1."""
    shifts, values = np.arange(width), np.arange(1 << width)[:, None]
    return (values >> (width - 1 - shifts) & 1).astype(bool), (1 << shifts) | (values >> (width - shifts))


_BYTE_BITS, _BYTE_PARTS = _unfolded(8)
_BYTE_PARTS = mix(_BYTE_PARTS.astype(np.uint64))
_CLASS_BITS, _CLASS_PARTS = _unfolded(CLASS_BITS)


def _bits(words: list[bytes]) -> Bits:
    """For every bit of the spelled words, each with a blank at its end: the slots of its contexts, its value and its word."""
    lengths = np.array([len(w) + 1 for w in words])
    data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    owner = np.repeat(np.arange(len(words)), lengths)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    wide = data.astype(np.uint64) + np.uint64(1)

    def before(k: int) -> np.ndarray:
        moved = np.zeros_like(wide)
        moved[k:] = wide[:-k]
        return np.where(place >= k, moved, np.uint64(0))

    one, two, three = before(1), before(2), before(3)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    prefix = (sums[:-1] - sums[np.repeat(starts, lengths)]) * _powers(_BASE_INVERSE, len(data))[np.repeat(starts, lengths)]
    contexts = (np.minimum(place, 15).astype(np.uint64), one, one << np.uint64(9) | two,
                one << np.uint64(18) | two << np.uint64(9) | three, prefix)
    parts = _BYTE_PARTS[data]
    slots = np.empty((CONTEXTS, *parts.shape), dtype=np.uint64)
    for i, c in enumerate(contexts):
        np.bitwise_xor(mix(c + np.uint64(i + 1))[:, None], parts, out=slots[i])
        slots[i] *= np.uint64(_BASE)
        slots[i] >>= np.uint64(64 - TABLES[i])
        slots[i] += np.uint64(OFFSETS[i])
    return slots.view(np.int64).reshape(CONTEXTS, -1), _BYTE_BITS[data].ravel(), np.repeat(owner, 8)


@dataclass
class Vocabulary:
    """Frequent words by number, most frequent first. The number after the last stands for any other word."""

    words: list[bytes]
    counts: np.ndarray

    def __post_init__(self) -> None:
        # Endings tell much of a word's language and kind, so words with like endings share a class.
        order = np.array(sorted(range(len(self.words)), key=lambda i: self.words[i][::-1]), dtype=np.int64)
        middle = np.cumsum(self.counts[order]) - self.counts[order] / 2
        self.classes = np.full(len(self.words) + 1, CLASSES - 1)
        self.classes[order] = (CLASSES - 1) * middle / max(self.counts.sum(), 1)
        self.names = np.minimum(np.arange(len(self.words) + 1), NAMES - 2)
        self.names[-1] = NAMES - 1
        inside = np.bincount(self.classes[:-1], self.counts, CLASSES)
        self.shares = np.append(np.log10(self.counts / inside[self.classes[:-1]]), 0.0)

    @cached_property
    def numbers(self) -> dict[bytes, int]:
        return {w: i for i, w in enumerate(self.words)}

    def contexts(self, ids: np.ndarray, place: np.ndarray, here: np.ndarray) -> np.ndarray:
        """The first slot of each context of the words ``here``; each context has one slot for every class.

        ``place`` is a word's position in its text. Before the first word stands the end of a text.
        """
        end = self.numbers.get(END.encode(), len(self.words))
        last, other = (np.where(place[here] >= k, ids[here - k], end) for k in (1, 2))
        contexts = (np.zeros_like(last), self.classes[last], self.classes[other] * CLASSES + self.classes[last], self.names[other], self.names[last])
        return np.stack(contexts) * CLASSES + np.array(WORD_OFFSETS[:-1])[:, None]

    def bits(self, ids: np.ndarray, place: np.ndarray, here: np.ndarray) -> Bits:
        """For every bit of the classes of the words ``here``: the slots of its contexts, its value and its word."""
        own = self.classes[ids[here]]
        slots = self.contexts(ids, place, here)[:, :, None] + _CLASS_PARTS[own]
        return slots.reshape(CONTEXTS, -1), _CLASS_BITS[own].ravel(), np.repeat(np.arange(len(here)), CLASS_BITS)


@dataclass
class Mixer:
    """Counts of what followed each context, the mixing weights and the final correction."""

    seen: np.ndarray  # (2, all tables' slots): zeros and ones
    weights: np.ndarray  # (CONTEXTS, GATES)
    corrected: np.ndarray  # (3, GATES * STEPS)

    @staticmethod
    def _tables(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of every slot: the log-odds of a 1, and its part in the gate as the last and as the last but one context."""
        level = np.log2(zeros + ones + 1)
        return (np.log((ones + 0.2) / (zeros + 0.2)).astype(np.float32),
                np.minimum(level, 15).astype(np.int64) * 4, np.minimum(level / 4, 3).astype(np.int64))

    @cached_property
    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self._tables(*self.seen)

    @cached_property
    def once_less(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The tables without one 0, then those without one 1."""
        zeros, ones = self.seen
        return self._tables(np.concatenate([np.maximum(zeros - 1, 0), zeros]), np.concatenate([ones, np.maximum(ones - 1, 0)]))

    def mixed(self, tables: tuple[np.ndarray, np.ndarray, np.ndarray], slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of a 1 by each predictor, the gate, and the mixed log-odds."""
        odds = tables[0][slots]
        gate = tables[1][slots[-1]] + tables[2][slots[-2]]
        weights = self.weights.astype(np.float32)
        sums = weights[0][gate] * odds[0]
        for i in range(1, CONTEXTS):
            sums += weights[i][gate] * odds[i]
        return odds, gate, np.clip(sums, -16, 16, out=sums)

    def learn(self, slots: np.ndarray, bit: np.ndarray, share: np.ndarray, rate: float = 0.2) -> None:
        """One step over a batch of bits, each predicted as if it had been counted once less."""
        odds, gate, sums = self.mixed(self.once_less, slots + bit * self.seen.shape[1])
        chance = 1 / (1 + np.exp(-sums))
        error = (bit - chance) * share
        size = np.bincount(gate, share * chance * (1 - chance) * np.einsum("ij,ij->j", odds, odds), GATES) + 1
        for i in range(CONTEXTS):
            self.weights[i] += rate * np.bincount(gate, error * odds[i], GATES) / size
        cell = gate * STEPS + np.round(sums + 16).astype(np.int64)
        for i, value in enumerate((share * chance, share * bit, share)):
            self.corrected[i] += np.bincount(cell, value, GATES * STEPS)

    @cached_property
    def correction(self) -> np.ndarray:
        expected, found, total = self.corrected
        odds_of = lambda ones: np.log((ones + 0.5) / (total - ones + 0.5))
        return (total / (total + 200) * (odds_of(found) - odds_of(expected))).astype(np.float32)

    def score(self, slots: np.ndarray, bit: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
        """log10 of the probability of each owner's bits."""
        _, gate, sums = self.mixed(self.counted, slots)
        sums = np.clip(sums + self.correction[gate * STEPS + np.round(sums + 16).astype(np.int64)], -16, 16)
        return np.bincount(owner, -np.log(1 + np.exp(np.where(bit, -sums, sums))), owners) / np.log(10)


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    for whole in batches:
        for some in slices(whole, "word", 20 * BATCH_WORDS):  # very long words go in small groups
            for at in range(0, some.num_rows, BATCH_WORDS):
                part = some.slice(at, BATCH_WORDS)
                yield part["word"].cast(pa.binary()).to_pylist(), part


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slots, value and number of occurrences of every bit of a table of words and counts ``c``."""
    for words, part in _word_batches(batches):
        slots, bit, owner = _bits(words)
        yield slots, bit, part["c"].to_numpy().astype(np.float32)[owner]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Some rows at a time: the numbers of all their words, each word's place in its text and its row, and the rows."""
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            part = whole.slice(at, 1000)
            ids, lengths = part["ids"].flatten().to_numpy(), part["ids"].value_lengths().to_numpy()
            yield ids, np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths), np.repeat(np.arange(len(lengths)), lengths), part


def _steps(n: int) -> Iterator[np.ndarray]:
    return (np.arange(at, min(at + BATCH_TOKENS, n)) for at in range(0, n, BATCH_TOKENS))


def count_bits(rows: DataFrame, read: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]], size: int) -> np.ndarray:
    """How often a 0 and a 1 followed each of ``size`` contexts, from the bits that ``read`` finds in the rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(2 * size)
        for slots, bit, share in read(batches):
            places, share = slots + bit * size, share.astype(float)
            for i in range(CONTEXTS):
                np.add.at(seen, places[i], share)
        zeros, ones = seen.reshape(2, size)
        filled = np.flatnonzero(zeros + ones)
        yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(zeros[filled]), pa.array(ones[filled])], ["slot", "zeros", "ones"])

    sums = rows.mapInArrow(count, "slot int, zeros double, ones double").groupBy("slot").agg(
        F.sum("zeros").cast("float").alias("zeros"), F.sum("ones").cast("float").alias("ones")).toArrow()
    seen = np.zeros((2, size), dtype=np.float32)
    for i, name in enumerate(("zeros", "ones")):
        seen[i, sums["slot"].to_numpy()] = sums[name].to_numpy()
    return seen


def bits_of_classes(counts: np.ndarray) -> np.ndarray:
    """How often a 0 and a 1 came at each bit of a class, from how often each class followed each context."""
    counts = counts.reshape(-1, CLASSES)
    seen = np.zeros((2, *counts.shape), dtype=np.float32)
    for i in range(CLASS_BITS):
        seen[:, :, 1 << i:2 << i] = np.moveaxis(counts.reshape(len(counts), 1 << i, 2, -1).sum(axis=3), 2, 0)
    return seen.reshape(2, -1)


def count_classes(texts: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    """How often a 0 and a 1 followed each context of the words of ``texts(ids)``. Words are counted whole, not bit by bit."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = vocabulary.value, np.zeros(WORD_OFFSETS[-1])
        for ids, place, _, _ in _texts(batches):
            for here in _steps(len(ids)):
                np.add.at(found, (known.contexts(ids, place, here) + known.classes[ids[here]]).ravel(), 1.0)
        filled = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(found[filled])], ["slot", "n"])

    sums = texts.mapInArrow(count, "slot int, n double").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(WORD_OFFSETS[-1])
    found[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return bits_of_classes(found)


def train(rows: DataFrame, read: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]], seen: np.ndarray) -> Mixer:
    """Learn to mix from the bits that ``read`` finds in the rows, given what was ``seen`` after their contexts.

    Every task mixes by itself over its rows; the mean of the weights, by bits read, counts.
    Without rows every bit is as likely as the other.
    """
    start = Mixer(seen, np.full((CONTEXTS, GATES), 0.3), np.zeros((3, GATES * STEPS)))
    shared = rows.sparkSession.sparkContext.broadcast(start)  # the tables' fixed size

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given, bits = shared.value, 0
        mixer = Mixer(given.seen, given.weights.copy(), given.corrected.copy())
        for slots, bit, share in read(batches):
            mixer.learn(slots, bit, share)
            bits += len(bit)
        values = np.concatenate([mixer.weights.ravel() * bits, mixer.corrected.ravel(), [bits]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["place", "value"])

    learned = rows.mapInArrow(learn, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow().to_pandas()
    values = learned.sort_values("place")["value"].to_numpy()
    if len(values) and values[-1]:
        start.weights = (values[:GATES * CONTEXTS] / values[-1]).reshape(CONTEXTS, GATES)
        start.corrected = values[GATES * CONTEXTS:-1].reshape(3, GATES * STEPS)
    return start


def spell(words: DataFrame, mixer: Mixer) -> DataFrame:
    """Add ``logp``, the log10 probability of each word's spelling, to a table of words and counts."""
    shared = words.sparkSession.sparkContext.broadcast(mixer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _word_batches(batches):
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(shared.value.score(*_bits(part), len(part)))], [*rows.schema.names, "logp"])

    return words.mapInArrow(run, "word string, n long, c long, logp double")


def score_documents(df: DataFrame, learn, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text under the model that the rows where ``learn`` holds have taught.

    Returns per row: the key, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    (single words with one added to each count) and ``score``. A null text is empty and
    has only its end. Rows with the same or a null key stay separate rows.
    """
    spark = df.sparkSession
    docs = df.select(F.col(key).alias("_key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = stored(count_words(docs), "word-counts")
    total, distinct = counts.filter("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    frequent = counts.filter("c > 0").orderBy(F.desc("c"), "word").limit(VOCABULARY).select("word", "c").toArrow().to_pylist()
    vocabulary = Vocabulary([r["word"].encode() for r in frequent], np.array([r["c"] for r in frequent], dtype=float))
    shared = spark.sparkContext.broadcast(vocabulary)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, other = shared.value.numbers, len(shared.value.words)
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                ids, ends, rare, rare_ends = [], [0], [], [0]
                for body in batch["text"]:
                    found = tokens(body.as_py())
                    own = np.fromiter(map(numbers.get, found, repeat(other)), np.int32, len(found))
                    rare += [found[i] for i in np.flatnonzero(own == other)]
                    ids.append(own)
                    ends.append(ends[-1] + len(own))
                    rare_ends.append(len(rare))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                rest = pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(rare, pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays([batch["_key"], batch["row"], batch["learn"], lists, rest], ["_key", "row", "learn", "ids", "rare"])

    kind = docs.schema["_key"].dataType.simpleString()
    texts = stored(docs.withColumn("row", F.monotonically_increasing_id()).select("_key", "row", "learn", "text").mapInArrow(
        number, f"_key {kind}, row long, learn boolean, ids array<int>, rare array<string>"), "numbered-words")

    def in_context(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for ids, place, _, _ in _texts(batches):
            for here in _steps(len(ids)):
                slots, bit, _ = shared.value.bits(ids, place, here)
                yield slots, bit, np.ones(len(bit), dtype=np.float32)

    taught = texts.filter("learn").select("ids")
    classes = spark.sparkContext.broadcast(train(taught, in_context, count_classes(taught, shared)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, mixer = shared.value, classes.value
        ones = np.append(np.log10(known.counts + 1), 0.0)
        for ids, place, owner, part in _texts(batches):
            logp = known.shares[ids]
            for here in _steps(len(ids)):
                logp[here] += mixer.score(*known.bits(ids, place, here), len(here))
            sums = [np.bincount(owner, v, part.num_rows) for v in (np.ones(len(ids)), ids < len(known.words), ones[ids], logp)]
            yield pa.RecordBatch.from_arrays([part["_key"], part["row"], *(pa.array(s.astype(np.int64)) for s in sums[:2]), *map(pa.array, sums[2:])],
                                             ["_key", "row", "n_tokens", "n_known", "base", "model"])

    parts = texts.select("_key", "row", "ids").mapInArrow(score, f"_key {kind}, row long, n_tokens long, n_known long, base double, model double")
    least, last = (frequent[-1]["c"], frequent[-1]["word"]) if len(frequent) == VOCABULARY else (1, None)
    # Frequent words are seldom spelled, so they teach spelling no more than the rarest word of the vocabulary does.
    spelled = counts.filter("c > 0").select("word", F.least("c", F.lit(least)).alias("c"))
    spelling = train(spelled, _spelled, count_bits(spelled, _spelled, OFFSETS[-1]))
    others = counts.filter((F.col("c") < least) | ((F.col("c") == least) & (F.col("word") > F.lit(last))))
    scores = spell(others, spelling).select(F.xxhash64("word").alias("hash"), (F.col("c") > 0).cast("long").alias("seen"),
                                            F.log10(F.col("c") + 1).alias("one_base"), F.col("logp").alias("one_model"))
    rows = texts.select("row", F.explode("rare").alias("word")).select("row", F.xxhash64("word").alias("hash"))
    rest = rows.join(scores, "hash").groupBy("row").agg(F.sum("seen").alias("seen"), F.sum("one_base").alias("more_base"),
                                                        F.sum("one_model").alias("more_model"))
    more = lambda name: F.coalesce(F.col(name), F.lit(0))
    return parts.join(rest, "row", "left").select(
        F.col("_key").alias(key), "n_tokens", (F.col("n_known") + more("seen")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more("more_base") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("model") + more("more_model")).alias("score"))


def held_out(key: str = "doc_id"):
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of all documents; a seventh of them, marked as held out, taught nothing."""
    scored = score_documents(read_documents(spark, tables_dir), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
