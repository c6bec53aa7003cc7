"""Measures how the tokens of two vocabularies correspond, over a whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the
text falls into groups, and the tokens of one group are linked. A pair of ids counts
once for every document that links it, so frequent pairs are translations of one
another and rare ones accidents of a cut.

Documents are first shuffled by their full text, so that each distinct text is
tokenised and aligned once and weighs as much as it has copies. Texts are then kept in
slices of some megabytes, each with one list of its distinct pairs. Counts go back to
the slices through that list: a pair travels once per slice, however often it occurs.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.corpus import read_documents, slices, stored

RANK_FILE, PIECE_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: How a text falls into words before the merges of the rank file apply.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = "▁"
#: Where texts fall into units: at a space after another character, which then stands before the next unit.
UNITS = re.compile(r"(?<=\S) ")
#: Bytes of text per slice.
SLICE = 4 << 20

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_TEXT_ROWS = "digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, place array<int>, times array<int>"


@dataclass(frozen=True)
class Vocabularies:
    """The contents of both vocabulary files: ranks of byte strings, and a piece model."""

    ranks: bytes
    pieces: bytes

    @classmethod
    def read(cls, folder: str) -> Vocabularies:
        def content(name: str) -> bytes:
            with open(os.path.join(folder, name), "rb") as f:
                return f.read()
        return cls(content(RANK_FILE), content(PIECE_FILE))


class Aligner:
    """Encodes texts with both vocabularies and links their tokens."""

    def __init__(self, vocabularies: Vocabularies) -> None:
        ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, vocabularies.ranks.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.pieces)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        pieces = range(self.b.get_piece_size())
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace(SPACE, " ").encode() for i in pieces]
        if any(SPACE in self.b.id_to_piece(i).lstrip(SPACE) for i in pieces):
            raise ValueError("a piece spans the end of a word, so words cannot be aligned one by one")
        self.lone_space = [self.b.piece_to_id(SPACE)]
        self.sizes = [np.array([*map(len, tokens)]) for tokens in (self.bytes_a, self.bytes_b)]
        # Every id as it is written after each sign that can stand before it.
        ids_a, ids_b = range(len(self.bytes_a)), range(len(self.bytes_b))
        self.signs = np.array([f"{sign}{i}" for sign, ids in ((",", ids_a), (";", ids_a), (",", ids_b), ("|", ids_b)) for i in ids], dtype=object)

    def _encode(self, units: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of all units, a space before each, by both vocabularies, and each unit's limits among them.

        A unit has no ids where the pieces do not spell it. Units that end in white
        space come last: what follows them could change how they are cut.
        """
        n_solid = next((i for i, u in enumerate(units) if not u or u[-1].isspace()), len(units))
        a = self.a.encode_ordinary("".join([" " + u for u in units[:n_solid]]))
        for unit in units[n_solid:]:
            a += self.a.encode_ordinary(" " + unit)
        b = [ids or self.lone_space for ids in self.b.encode(units, num_threads=1)]
        ids = [np.array(a, dtype=np.int64), np.fromiter(chain.from_iterable(b), np.int64)]
        limits = np.cumsum([0, *[len(u.encode()) + 1 for u in units]])
        stops = [np.searchsorted(np.concatenate([[0], np.cumsum(self.sizes[0][ids[0]])]), limits), np.cumsum([0, *map(len, b)])]
        spelled = [b"".join(map(self.bytes_b.__getitem__, i)) for i in b] if self.sizes[1][ids[1]].sum() != limits[-1] else None
        whole = (" " + " ".join(units)).encode()
        if spelled is None and b"".join(map(self.bytes_b.__getitem__, ids[1].tolist())) == whole:
            return ids, stops
        spelled = spelled or [b"".join(map(self.bytes_b.__getitem__, i)) for i in b]
        kept = np.array([whole[i:j] == s for i, j, s in zip(limits, limits[1:], spelled)])
        sizes = [*map(np.diff, stops)]
        return [i[np.repeat(kept, n)] for i, n in zip(ids, sizes)], [np.cumsum(np.concatenate([[0], n * kept])) for n in sizes]

    def _align_units(self, units: list[str]) -> tuple[np.ndarray, list[str], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Each unit's numbers of tokens, groups and links, its groups in writing, and all units' links by unit."""
        ids, stops = self._encode(units)
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids)]
        last = [np.isin(ends[0], ends[1], assume_unique=True), np.isin(ends[1], ends[0], assume_unique=True)]
        group = [np.cumsum(x) - x for x in last]
        n_groups = int(last[0].sum())
        owner = np.repeat(np.arange(len(units)), np.diff(stops[0]))[last[0]]
        counts = [np.bincount(g, minlength=n_groups) for g in group]
        numbers = [*map(np.diff, stops), np.bincount(owner, minlength=len(units)), np.bincount(owner, counts[0] * counts[1], len(units))]
        unit, pair, times = self._links(ids, group, counts, owner)
        order = np.argsort(unit, kind="stable")
        return np.stack(numbers).astype(np.int64), self._written(ids, stops, group, counts), (unit[order], pair[order], times[order])

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Measures of each text, and the slice's distinct pairs with those that each text links.

        No token of either vocabulary spans a space after a character that is none,
        so texts fall into units there, and each distinct unit is aligned once.
        ``place`` and ``times`` hold, per text, the places of its pairs in ``pairs``
        and how many links each of them has.
        """
        split = [*map(UNITS.split, texts)]
        coded = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
        known = coded.dictionary.to_pylist()
        loose = np.array([not u or u[-1].isspace() for u in known])
        order = np.argsort(loose, kind="stable")
        units = np.argsort(order)[coded.indices.to_numpy()]
        numbers, written, (owner, pair, times) = self._align_units([known[i] for i in order.tolist()])
        limits = np.cumsum([0, *map(len, split)])
        text = np.repeat(np.arange(len(texts)), np.diff(limits))
        void = np.bincount(text, numbers[0][units] == 0, len(texts)) + [not t for t in texts] > 0
        digests = ["" if v else hashlib.sha256(";".join(map(written.__getitem__, units[i:j].tolist())).encode()).hexdigest()
                   for v, i, j in zip(void.tolist(), limits, limits[1:])]
        text, units = text[~void[text]], units[~void[text]]
        measures = {name: np.bincount(text, n[units], len(texts)).astype(np.int64) for name, n in zip(MEASURES, numbers)}
        pairs, place = np.unique(pair, return_inverse=True)
        both, copies = np.unique(text * len(known) + units, return_counts=True)
        text, units = both // len(known), both % len(known)
        begin = np.searchsorted(owner, np.arange(len(known) + 1))
        width = np.diff(begin)[units]
        link = np.arange(width.sum()) + np.repeat(begin[units] - np.cumsum(width) + width, width)
        both, own = np.unique(np.repeat(text, width) * max(len(pairs), 1) + place[link], return_inverse=True)
        times = np.bincount(own, times[link] * np.repeat(copies, width), len(both)).astype(np.int64)
        return measures | {"groups_sha256": digests, "pairs": pairs, "text": both // max(len(pairs), 1), "place": both % max(len(pairs), 1), "times": times}

    @staticmethod
    def _links(ids: list, group: list, counts: list, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit, pair of ids and number of links, for each pair of different ids in a group.

        Equal ids of a group are merged first, so a long run of one character costs
        no more than its distinct ids.
        """
        single = (counts[0] == 1) & (counts[1] == 1)
        one = [i[single[g]] for i, g in zip(ids, group)]
        rest = []
        for i, g in zip(ids, group):
            key, times = np.unique((g << 32 | i)[~single[g]], return_counts=True)
            rest.append((key >> 32, key & 0xFFFFFFFF, times))
        (group_a, id_a, times_a), (group_b, id_b, times_b) = rest
        begin, stop = np.searchsorted(group_b, group_a), np.searchsorted(group_b, group_a, side="right")
        width = stop - begin
        left = np.repeat(np.arange(len(group_a)), width)
        right = np.arange(len(left)) - np.repeat(np.cumsum(width) - width - begin, width)
        return (np.concatenate([owner[single], owner[group_a[left]]]),
                np.concatenate([one[0] << 32 | one[1], id_a[left] << 32 | id_b[right]]),
                np.concatenate([np.ones(len(one[0]), np.int64), times_a[left] * times_b[right]]))

    def _written(self, ids: list, stops: list, group: list, counts: list) -> list[str]:
        """Each unit's groups, written like ``a1,a2|b1;a3|b2,b3``."""
        first = [np.diff(g, prepend=-1) > 0 for g in group]
        n_a, n_b = len(self.bytes_a), len(self.bytes_b)
        before_a = np.concatenate([[0], np.cumsum(counts[1])])[group[0]]
        before_b = np.cumsum(counts[0])[group[1]]
        codes = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
        codes[np.arange(len(ids[0])) + before_a] = ids[0] + n_a * first[0]
        codes[np.arange(len(ids[1])) + before_b] = ids[1] + 2 * n_a + n_b * first[1]
        signs = self.signs[codes].tolist()
        limits = (stops[0] + stops[1]).tolist()
        return ["".join(signs[i:j])[1:] for i, j in zip(limits, limits[1:])]


@lru_cache(maxsize=1)
def aligner(vocabularies: Vocabularies) -> Aligner:
    """One for all tasks of a Python worker, as loading takes some tenths of a second."""
    return Aligner(vocabularies)


def align_texts(texts: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Align each row's ``text``, which has ``copies``: one row per text, by slices of some megabytes.

    The first row of a slice carries its distinct ``pairs`` and how many documents
    link each (``held``); these are null in the others.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabularies)  # two files of about a megabyte
    schema = f"slice long, {_TEXT_ROWS}, pairs array<long>, held array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(shared.value)
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in slices(whole, "text", SLICE):
                n = batch.num_rows
                found = own.align(batch["text"].to_pylist())
                copies = batch["copies"].to_numpy()
                held = np.bincount(found["place"], copies[found["text"]], len(found["pairs"])).astype(np.int64)
                limits = pa.array(np.searchsorted(found["text"], np.arange(n + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(limits, pa.array(found[c], pa.int32())) for c in ("place", "times")]
                of_slice = [pa.array([v.tolist(), *[None] * (n - 1)], pa.list_(pa.int64())) for v in (found["pairs"], held)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, number)), batch["digest"], batch["copies"], *(pa.array(found[c], pa.int64()) for c in MEASURES[:4]),
                     pa.array(found["groups_sha256"], pa.string()), *lists, *of_slice],
                    ["slice", "digest", "copies", *MEASURES[:4], "groups_sha256", "place", "times", "pairs", "held"])
                number += 1

    return texts.select("digest", "text", "copies").mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each pair of ids, and whether no other pair of its first id has more."""
    lists = aligned.filter(F.col("pairs").isNotNull()).select(F.inline(F.arrays_zip("pairs", "held")))
    counts = lists.groupBy(F.col("pairs").alias("pair")).agg(F.sum("held").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "documents", (F.col("documents") == most).alias("best"))


def _weigh(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum the counts of each text's links, for one slice."""
    counts = counts.sort_by("at")
    documents, best = counts["documents"].to_numpy(), counts["best"].to_numpy()
    place, times = (texts[c].combine_chunks() for c in ("place", "times"))
    limits = np.cumsum(np.concatenate([[0], place.value_lengths().to_numpy()]))
    at, times = place.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    within = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[limits])
    added = {"n_best": within(times * best[at]), "count_sum": within(times * documents[at])}
    return texts.select(["digest", *MEASURES[:4], "groups_sha256"]).append_column("n_best", pa.array(added["n_best"], pa.int64())).append_column(
        "count_sum", pa.array(added["count_sum"], pa.int64()))


def measure(docs: DataFrame, vocabularies: Vocabularies, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, its numbers of tokens, groups and links, and how common its links are.

    ``n_best`` counts links to the second id that most documents link to the first,
    ties included, and ``count_sum`` adds up the documents that hold each link's pair.
    A null or empty text has no tokens, and neither has one that a vocabulary changes
    (one with U+2581, for instance): all numbers are 0 and ``groups_sha256`` is empty.
    Repeated keys get a row each.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    texts = rows.filter(F.col("text") != "").groupBy("text").agg(F.count("*").alias("copies"))
    digest = F.unhex(F.sha2("text", 256))
    aligned = stored(align_texts(texts.withColumn("digest", digest), vocabularies), "aligned")
    counts = pair_counts(aligned)
    wanted = aligned.filter(F.col("pairs").isNotNull()).select("slice", F.posexplode("pairs").alias("at", "pair"))
    answers = wanted.join(counts, "pair").select(F.col("slice").alias("of"), "at", "documents", "best")
    each = aligned.select("slice", "digest", *MEASURES[:4], "groups_sha256", "place", "times").groupBy("slice").cogroup(answers.groupBy("of"))
    measures = each.applyInArrow(_weigh, "digest binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    # Texts without tokens have no measures; their keys only spread them over the join.
    own = F.when(F.col("text") != "", digest).otherwise(F.col("key").cast("string").cast("binary"))
    joined = rows.select("key", own.alias("digest")).join(measures, "digest", "left")
    return joined.select(F.col("key").alias(key), *[F.coalesce(c, F.lit(0)).alias(c) for c in MEASURES], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary correspond in every document."""
    return measure(read_documents(spark, tables_dir), Vocabularies.read(os.environ["TOKENIZER_DIR"]))
