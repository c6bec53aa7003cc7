"""Turns documents into fill-in-the-middle examples, and back.

A text is cut at two unit limits, where a unit is a run of ASCII letters or any
other single character, and its middle moves behind a marker to the end. To find
the k-th limit of any text at once, all limits of a batch go into a learned index:
straight segments that predict a limit's offset from its rank, each within a fixed
error, and one stored byte per limit that corrects the prediction exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.llm.corpus import joined_bytes, read_documents, slices

#: Largest distance between a predicted and a true offset; corrections then fit in one byte.
MAX_ERROR = 127
#: Limits per segment to begin with, and bytes searched for limits at once.
LONGEST, CHUNK = 4096, 4 << 20

_CODES = np.arange(256)
_LETTER = (_CODES | 32 >= 97) & (_CODES | 32 <= 122)
_CONTINUES = _CODES >> 6 == 2


@dataclass(frozen=True)
class Layout:
    """Markers before prefix, suffix and middle, and the share of each form in percent.

    ``suffix_first`` is a share of the texts that are rearranged at all. The same
    seed and key always give the same cuts.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    plain: int = 10
    suffix_first: int = 20
    seed: int = 1

    def draws(self, key: object) -> tuple[int, int, int, int]:
        digest = hashlib.sha256(f"{self.seed}:{'' if key is None else key}".encode()).digest()
        return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


class RankIndex:
    """Rising offsets by rank, in about one byte each."""

    def __init__(self) -> None:
        self.size = 0
        self._parts: list[tuple[np.ndarray, ...]] = []

    def add(self, offsets: np.ndarray) -> None:
        """Append offsets: halve each stretch until a straight line stays near all of its offsets."""
        first = np.arange(0, len(offsets), LONGEST)
        stop = np.minimum(first + LONGEST, len(offsets))
        fitted = []
        while len(first):
            count = stop - first
            heads = np.cumsum(count) - count
            place = np.arange(count.sum()) - np.repeat(heads, count)
            slope = (offsets[stop - 1] - offsets[first]) / np.maximum(count - 1, 1)
            gap = offsets[np.repeat(first, count) + place] - np.repeat(offsets[first], count) - np.repeat(slope, count) * place
            low, high = np.minimum.reduceat(gap, heads), np.maximum.reduceat(gap, heads)
            near = high - low <= 2 * MAX_ERROR - 1
            fitted.append((first[near], (offsets[first] + (low + high) / 2)[near], slope[near]))
            half = (first + count // 2)[~near]
            first, stop = np.concatenate([first[~near], half]), np.concatenate([half, stop[~near]])
        if not fitted:
            return
        first, base, slope = map(np.concatenate, zip(*fitted))
        order = np.argsort(first)
        first, base, slope = first[order], base[order], slope[order]
        count = np.diff(first, append=len(offsets))
        place = np.arange(len(offsets)) - np.repeat(first, count)
        rest = offsets - np.rint(np.repeat(base, count) + np.repeat(slope, count) * place).astype(np.int64)
        self._parts.append((first + self.size, base, slope, rest.astype(np.int8)))
        self.size += len(offsets)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets at these ranks."""
        if len(self._parts) > 1:
            self._parts = [tuple(map(np.concatenate, zip(*self._parts)))]
        first, base, slope, rest = self._parts[0]
        segment = np.searchsorted(first, ranks, side="right") - 1
        return np.rint(base[segment] + slope[segment] * (ranks - first[segment])).astype(np.int64) + rest[ranks]


def index_units(data: np.ndarray, limits: np.ndarray) -> tuple[RankIndex, np.ndarray]:
    """Index where units begin in joined texts, with the rank of each text's limit."""
    index, ranks = RankIndex(), []
    for at in range(0, len(data), CHUNK):
        part = data[at:at + CHUNK]
        letter = _LETTER[data[max(at - 1, 0):at + CHUNK]]
        begins = ~_CONTINUES[part]
        begins[0 if at else 1:] &= ~(letter[1:] & letter[:-1])
        texts = limits[np.searchsorted(limits, at):np.searchsorted(limits, at + len(part))] - at
        begins[texts] = True
        found = np.flatnonzero(begins)
        ranks.append(index.size + np.searchsorted(found, texts))
        index.add(found + at)
    ranks.append(np.full(len(limits) - sum(map(len, ranks)), index.size))  # texts that end the data
    index.add(np.array([len(data)]))
    return index, np.concatenate(ranks)


def _rearrange(keys: list, texts: pa.Array, layout: Layout) -> list[tuple]:
    data, limits = joined_bytes(texts)
    index, ranks = index_units(data, limits)
    count = np.diff(ranks)
    draws = np.array([layout.draws(k) for k in keys], dtype=np.int64).reshape(-1, 4)
    cuts = np.sort(draws[:, :2] % (count + 1)[:, None], axis=1)
    places = index.offsets(ranks[:-1, None] + cuts) - limits[:-1, None]
    markers = [m.encode() for m in (layout.prefix, layout.suffix, layout.middle)]
    before, after, last = markers
    rows = []
    for i, (n, (a, b), (_, _, form, order)) in enumerate(zip(count.tolist(), places.tolist(), draws.tolist())):
        whole = data[limits[i]:limits[i + 1]].tobytes()
        if not whole or form % 100 >= 100 - layout.plain or any(m in whole for m in markers):
            rows.append((n, "plain", None, None, whole))
            continue
        prefix, middle, suffix = whole[:a], whole[a:b], whole[b:]
        spm = order % 100 < layout.suffix_first
        moved = [after, suffix, before, prefix, last, middle] if spm else [before, prefix, after, suffix, last, middle]
        rows.append((n, "spm" if spm else "psm", len(prefix.decode()), len(middle.decode()), b"".join(moved)))
    return rows


def rearrange(df: DataFrame, key: str = "doc_id", text: str = "text", layout: Layout = Layout()) -> DataFrame:
    """Add each text's fill-in-the-middle form as ``infill_text``, with ``form``, ``n_units`` and the parts' lengths.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``:
    the text as it was, for a share of texts, for empty ones and for those that hold
    a marker themselves. ``prefix_chars`` and ``middle_chars`` count code points, and
    are null for plain texts. A null text counts as empty, a null key as an empty one,
    and rows with the same key and text get the same cuts. Columns with the names of
    the new ones are replaced; others pass through.
    """
    added = T.StructType([
        T.StructField("n_units", T.LongType()), T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()), T.StructField("infill_text", T.StringType())])
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    kept = [c for c in df.columns if c not in added.names]
    columns = [*dict.fromkeys([*kept, key, text])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text):
                rows = zip(*_rearrange(batch[key].to_pylist(), batch[text], layout))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in kept), *(pa.array(v, t) for v, t in zip(rows, types))], [*kept, *added.names])

    return df.select(*[F.col(f"`{c}`") for c in columns]).mapInArrow(run, T.StructType([*(df.schema[c] for c in kept), *added]))


def restored(layout: Layout = Layout(), infill: str = "infill_text", form: str = "form") -> Column:
    """The original text, rebuilt from its rearranged form.

    Each marker occurs once in a rearranged text, so the parts lie between them.
    """
    def part(marker: str) -> Column:
        after = F.split_part(F.col(infill), F.lit(marker), F.lit(2))
        for other in {layout.prefix, layout.suffix, layout.middle} - {marker}:
            after = F.split_part(after, F.lit(other), F.lit(1))
        return after

    return F.when(F.col(form) == "plain", F.col(infill)).otherwise(F.concat(part(layout.prefix), part(layout.middle), part(layout.suffix)))


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its form and cuts, with digests of the rearranged text and of the text rebuilt from it."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return rearrange(docs).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("infill_text", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
