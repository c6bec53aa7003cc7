"""Removing passages of 100 bytes or more that occurred before.

A suffix array of a whole corpus would hold a row per byte. Here only suffixes
that can have a partner are sorted. Every 100-byte window names one anchor, its
32-byte string with the smallest hash, so equal windows name equal anchors, and
about one position in 35 is an anchor. A first pass counts anchors. A second
one sends the text around anchors that occur twice to ranges of their leading
bytes, whose limits come from a sample. Each range sorts its suffixes eight
bytes at a time, only among those still equal, and marks all but the first of
equal windows. As a range holds all suffixes with the same leading bytes,
nothing has to be compared across its limits.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.corpus import _BYTE_VALUES, mix, read_documents, stored

WINDOW, ANCHOR = 100, 32
#: Bytes handled together.
CHUNK = 2_000_000
#: Places around one anchor that a task compares; those of more frequent anchors are spread by whole windows.
HOT_ANCHOR = 200_000
#: The table of repeated anchors that every task gets has so many bits at most. A full table lets more places through to the sort, with the same result.
FILTER_BITS = 29
#: Places that one range holds on average, at most.
RANGE_PLACES = 500_000
#: Documents whose anchors set the limits of the ranges.
SAMPLED = 2_000


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Windows of several texts grouped by anchor: all bytes, first and last window start, anchor, hash and text number.

    An anchor has the smallest of many hash values; what is returned is mixed again, so that it spreads over all numbers.
    """
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    nothing = np.zeros(0, dtype=np.int64)
    if len(data) < WINDOW:
        return data, nothing, nothing, nothing, nothing.astype(np.uint64), nothing
    value = _BYTE_VALUES[data]
    width = 1
    while width < ANCHOR:
        value = mix(value[:-width]) + value[width:] if width == 8 else value[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + value[width:]
        width *= 2
    value = mix(value)
    hashes, place = value, np.arange(len(value), dtype=np.int32)
    width, need = 1, WINDOW - ANCHOR + 1
    while width < need:
        step = min(width, need - width)
        right = value[step:] < value[:-step]  # the leftmost of equal hashes stays
        value, place = np.where(right, value[step:], value[:-step]), np.where(right, place[step:], place[:-step])
        width += step
    ends = np.cumsum(lengths)
    starts = np.arange(len(place))
    owner = np.repeat(np.arange(len(texts)), lengths)[:len(place)]
    whole = starts + WINDOW <= ends[owner]
    starts, place, owner = starts[whole], place[whole].astype(np.int64), owner[whole]
    if not len(starts):
        return data, nothing, nothing, nothing, nothing.astype(np.uint64), nothing
    new = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.concatenate([new[1:], [len(starts)]]) - 1
    return data, starts[new], starts[last], place[new], mix(hashes[place[new]]), owner[new]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for i, text in zip(batch["id"].to_pylist(), batch["text"]):
            ids.append(i)
            texts.append((text.as_py() or "").encode())
            size += len(texts[-1])
            if size > CHUNK:
                yield ids, texts
                ids, texts, size = [], [], 0
    yield ids, texts


def _bit_table(hashes: DataFrame) -> tuple[np.ndarray, int]:
    """A table of bits that tells which hash values may be among the given ones, and its size as a power of two."""
    bits = min(FILTER_BITS, max(10, (32 * hashes.count()).bit_length()))
    slot = F.shiftrightunsigned("hash", 64 - bits)
    words = hashes.groupBy(F.shiftright(slot, 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - bits}) & 63 as int))")).alias("bits")).toArrow().to_pandas()
    table = np.zeros(1 << (bits - 6), dtype=np.uint64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return table, bits


def _among(table: tuple[np.ndarray, int], hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - table[1])
    return (table[0][slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _anchor_counts(docs: DataFrame) -> DataFrame:
    """Anchors that occur twice or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _chunks(batches):
            found, counts = np.unique(anchors(texts)[4], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["hash", "n"])

    counts = docs.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return stored(counts.filter("n > 1"), "repeated-anchors")


def _limits(docs: DataFrame, n: int) -> list[bytes]:
    """Leading bytes that divide the anchors of a sample into ranges of about equal size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _chunks(batches):
            data, _, _, place, _, _ = anchors(texts)
            yield pa.RecordBatch.from_arrays([pa.array([data[p:p + ANCHOR].tobytes() for p in place[::7].tolist()], pa.binary())], ["lead"])

    share = min(1.0, SAMPLED / max(1, docs.count()))
    leads = sorted(r["lead"] for r in docs.sample(share, seed=1).mapInArrow(run, "lead binary").limit(200_000).collect())
    return [leads[len(leads) * i // n] for i in range(1, n)] if leads else []


PLACES = ("before", "body", "id", "start", "stop", "part")
LEAD = f"substring(body, before + 1, {ANCHOR})"


def _places(docs: DataFrame, repeated: DataFrame, limits: list[bytes], hot_anchor: int) -> tuple[DataFrame, bool]:
    """Text around repeated anchors, with the number of its range, and whether some anchors are hot; their range is -1.

    Of equal places in one task only the first has its text; the others are repeats already.
    """
    hot = repeated.filter(F.col("n") > hot_anchor)
    shared = docs.sparkSession.sparkContext.broadcast((_bit_table(repeated), _bit_table(hot)))
    types = (pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32())

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], PLACES)

    def texts_of(first: dict) -> Iterator[pa.RecordBatch]:
        rows = []
        for (before, body), (*own, crowded) in first.items():
            rows.append((before, body, *own, -1 if crowded else bisect_right(limits, body[before:before + ANCHOR])))
            if len(rows) == 20_000:
                yield as_batch(rows)
                rows = []
        if rows:
            yield as_batch(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, crowded = shared.value
        first: dict[tuple[int, bytes], tuple] = {}
        for ids, texts in _chunks(batches):
            data, low, high, place, hashes, owner = anchors(texts)
            near = np.flatnonzero(_among(known, hashes))
            whole = data.tobytes()
            base = np.cumsum([0, *map(len, texts)])
            again = []
            for a, b, p, o, many in zip(*(x.tolist() for x in (low[near], high[near], place[near], owner[near], _among(crowded, hashes[near])))):
                key = (p - a, whole[a:b + WINDOW])
                own = (ids[o], a - int(base[o]), b - int(base[o]), many)
                other = first.get(key, own)
                first[key] = min(own, other)
                if other is not own:
                    later = max(own, other)
                    again.append((0, None, *later[:3], later[1] % (len(limits) + 1)))
            if again:
                yield as_batch(again)
            if len(first) > 300_000:
                yield from texts_of(first)
                first = {}
        yield from texts_of(first)

    return docs.mapInArrow(run, "before int, body binary, id long, start long, stop long, part int"), not hot.isEmpty()


def later_windows(leads: list[bytes], before: np.ndarray, bodies: list[bytes], ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows equal to one that starts earlier: the place each is in, and its number there."""
    sizes = np.array([len(b) for b in bodies], dtype=np.int64)
    data = np.frombuffer(b"".join(bodies) + b"\0" * 8, dtype=np.uint8)
    eight = np.zeros(len(data) - 7, dtype=np.uint64)
    for i in range(8):
        eight = eight << np.uint64(8) | data[i:len(data) - 7 + i]
    counts = sizes - WINDOW + 1
    place = np.repeat(np.arange(len(bodies)), counts)
    number = np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(sizes) - sizes)[place] + number
    _, lead = np.unique(np.array(leads, dtype=f"S{max(map(len, leads))}"), return_inverse=True)
    group = lead[place] * WINDOW + (before[place] - number)  # the anchor and how far into the window it lies
    left = np.arange(len(place))
    # Both ends first: most windows differ there.
    for word in (None, 92, 0, 84, 8, 76, 16, 68, 24, 60, 32, 52, 40, 48):
        if word is not None:
            text = eight[at[left] + word]
            order = np.lexsort((text, group))
            text = text[order]
        else:
            order = np.argsort(group, kind="stable")
            text = np.zeros(len(order), dtype=np.uint64)
        left, group = left[order], group[order]
        new = np.ones(len(left) + 1, dtype=bool)
        new[1:-1] = (group[1:] != group[:-1]) | (text[1:] != text[:-1])
        group = np.cumsum(new[:-1])
        shared = ~(new[:-1] & new[1:])
        left, group = left[shared], group[shared]
        if not len(left):
            return left, left
    order = np.lexsort((starts[place[left]] + number[left], ids[place[left]], group))
    left, group = left[order], group[order]
    later = np.sort(left[np.concatenate([[False], group[1:] == group[:-1]])])
    return place[later], number[later]


SPANS = "id long, start long, stop long"


def _compared(places: DataFrame) -> DataFrame:
    """Repeats among places that come in the order of their leading bytes, as spans of bytes."""

    def as_batch(ids, starts, stops) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, starts, stops)], ["id", "start", "stop"])

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        leads, before, bodies, ids, starts, _ = zip(*rows)
        ids, starts = np.array(ids), np.array(starts)
        place, number = later_windows(leads, np.array(before), bodies, ids, starts)
        first = np.concatenate([[True], (place[1:] != place[:-1]) | (number[1:] != number[:-1] + 1)]) if len(place) else np.zeros(0, dtype=bool)
        begin = np.flatnonzero(first)
        end = np.concatenate([begin[1:], [len(place)]])[:len(begin)] - 1
        return as_batch(ids[place[begin]], starts[place[begin]] + number[begin], starts[place[begin]] + number[end] + WINDOW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # places whose leading bytes occur in different surroundings
        same: dict[tuple[int, bytes], tuple] = {}  # the first of equal places with the current leading bytes
        current = None
        for batch in batches:
            again: list[tuple[int, int, int]] = []
            for lead, before, body, *own in zip(*(batch[c].to_pylist() for c in ("lead", "before", "body", "id", "start", "stop"))):
                if body is None:
                    again.append(own)
                    continue
                if lead != current:
                    if len(same) > 1:
                        held += ((current, *key, *first) for key, first in same.items())
                    same, current = {}, lead
                    if len(held) > 20_000:
                        yield spans(held)
                        held = []
                other = same.get((before, body))
                same[before, body] = own if other is None else min(own, other)
                if other is not None:
                    again.append(max(own, other))
            if again:
                ids, starts, stops = (np.array(c) for c in zip(*again))
                yield as_batch(ids, starts, stops + WINDOW)
        if len(same) > 1:
            held += ((current, *key, *first) for key, first in same.items())
        if held:
            yield spans(held)

    return places.select(F.expr(LEAD).alias("lead"), "before", "body", "id", "start", "stop").mapInArrow(run, SPANS)


def _single_windows(places: DataFrame) -> DataFrame:
    """Each window of a place as a place of its own, led by all of its bytes."""
    number = F.explode(F.sequence(F.lit(0), F.octet_length("body") - WINDOW))
    each = places.select("*", number.alias("i"))
    window = F.expr(f"substring(body, i + 1, {WINDOW})")
    first = F.min(F.struct("id", (F.col("start") + F.col("i")).alias("start"))).alias("first")
    one = each.select(F.concat(window, F.encode((F.col("before") - F.col("i")).cast("string"), "UTF-8")).alias("window"), "id", "start", "i")
    firsts = one.groupBy("window").agg(first, F.count("*").alias("n")).filter("n > 1").select("window", "first")
    later = one.join(firsts, "window").filter((F.col("id") != F.col("first.id")) | (F.col("start") + F.col("i") != F.col("first.start")))
    return later.select("id", (F.col("start") + F.col("i")).alias("start"), (F.col("start") + F.col("i") + WINDOW).alias("stop"))


def repeated_spans(docs: DataFrame, hot_anchor: int = HOT_ANCHOR) -> DataFrame:
    """Byte ranges ``id, start, stop`` of ``docs(id, text)`` that an earlier passage repeats; ranges may overlap."""
    repeated = _anchor_counts(docs)
    total = repeated.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / RANGE_PLACES))
    places, crowded = _places(docs, repeated, _limits(docs, n), hot_anchor)
    found = _compared(places.filter("part >= 0").repartitionById(n, F.col("part")).sortWithinPartitions(F.expr(LEAD)))
    return found.union(_single_windows(places.filter("part < 0"))) if crowded else found


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", hot_anchor: int = HOT_ANCHOR) -> DataFrame:
    """Add ``kept_bytes``, the UTF-8 text without repeated passages, and ``removed``, their ranges.

    A byte goes if a 100-byte string that covers it also starts earlier: in a row
    with a smaller key or further up in the same text. Strings are judged on the
    input, whatever else is removed. A null text counts as empty. Keys must
    differ; a row with a null key stays whole and is no earlier text for others.
    """
    df = df.drop("kept_bytes", "removed")
    docs = df.filter(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    ranges = repeated_spans(docs, hot_anchor).groupBy(F.col("id").alias(key)).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_ranges"))
    joined = df.join(stored(ranges, "repeats"), key, "left")
    plain = [f for f in joined.schema.fields if f.name != "_ranges"]
    schema = joined.select(*[f.name for f in plain], F.lit(b"").alias("kept_bytes"),
                           F.lit(None).cast("array<struct<start:bigint,stop:bigint>>").alias("removed")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for body, ranges in zip(batch[text], batch["_ranges"].to_pylist()):
                data, merged = (body.as_py() or "").encode(), []
                for r in ranges or ():
                    if merged and r["start"] <= merged[-1]["stop"]:
                        merged[-1]["stop"] = max(merged[-1]["stop"], r["stop"])
                    else:
                        merged.append(r)
                edges = [0, *(e for r in merged for e in (r["start"], r["stop"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(merged)
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in plain), pa.array(kept, pa.binary()), pa.array(removed, batch.schema.field("_ranges").type)],
                [*(f.name for f in plain), "kept_bytes", "removed"])

    return joined.mapInArrow(run, schema)


def removed_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many repeat earlier passages, and a digest of the rest."""
    cut = remove_repeats(read_documents(spark, tables_dir).select("doc_id", "text"))
    sizes = F.aggregate("removed", F.lit(0).cast("long"), lambda a, r: a + r["stop"] - r["start"])
    return cut.select("doc_id", (F.octet_length("kept_bytes") + sizes).alias("n_bytes"), sizes.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))
