"""Groups of near copies, by MinHash bands and odd sketches.

A text is the set of its five-word shingles. Documents with equal sets count as
one. Bands of MinHash samples bring similar sets together in buckets; an odd
sketch, which keeps for every hash value only whether it occurred an odd number
of times, then tells from its differing bits whether a pair is worth checking.
There are two: of the samples, for sets of any size, and of the whole set, whose
differing bits are never more than the shingles that only one of two sets has.
Links are confirmed on the full sets.

Buckets are not compared all against all. Every member meets one hub of its
bucket, and linked documents merge into components. Edited copies of one text
resemble that text more than each other, so the hub is the member whose samples
most others share; in later rounds, one that still stands apart.

No link is lost this way. What is left in small buckets is compared pair by pair. In
crowded buckets that would grow with the square of a group's size, so shingles tell
who can be linked: of two copies with many edits, each has shingles that few others
hold, too many for a link unless they share some. Pairs that share rare shingles are
found through these; without them, both must consist mostly of common ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.corpus import mix, read_documents, stored, word_hashes
from barflow.llm.links import components

SHINGLE = 5
#: Sets are linked if they share this percentage of their union.
LIKE = 75
#: With 32 bands of 4 samples, a pair at the limit shares no bucket once in 190,000 times.
BANDS, ROWS = 32, 4
SKETCH_WORDS = 8
#: Sketches of 512 bits from 128 samples differ in 57 bits on average at the limit, and in over 100 once in a million times.
MOST_BITS = 100
#: Sketches of whole sets have 1,024 bits. They tell sets of up to about 1,500 shingles apart.
WHOLE_WORDS = 16
HUB_ROUNDS = 2
#: Buckets with more documents are crowded.
CROWD = 32
#: A shingle is rare if at most so many documents of crowded buckets hold it.
RARE = 16
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SAMPLES = np.random.default_rng(7).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Hashes of a text's distinct five-word shingles, sorted; all words as one if there are fewer than five."""
    words = word_hashes(np.frombuffer((text or "").encode(), dtype=np.uint8))
    if not len(words):
        return words
    width = min(SHINGLE, len(words))
    joined = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        joined = joined * _STEP + words[i:len(words) - width + 1 + i]
    return np.unique(mix(joined))


def samples(values: np.ndarray) -> np.ndarray:
    """The least of the set's values under each of 128 hash functions."""
    least = np.full(BANDS * ROWS, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(values), 512):
        part = values[at:at + 512, None] * _SAMPLES
        part ^= part >> np.uint64(32)
        np.minimum(least, part.min(axis=0), out=least)
    return least


def odd_sketch(values: np.ndarray, words: int) -> np.ndarray:
    """Parity bitmap of hash values in so many 64-bit words: each value flips one bit."""
    size = 64 * words
    flips = np.bincount((values >> np.uint64(65 - size.bit_length())).astype(np.int64), minlength=size) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def sketched(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(id, text)``: set size, a key that equal sets share, buckets and odd sketch."""
    turn = np.arange(1, ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text in zip(batch["id"].to_pylist(), batch["text"]):
                own = shingles(text.as_py())
                if len(own):
                    least = samples(own)
                    bands = mix((mix(least).reshape(BANDS, ROWS) * turn).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                    key = np.array([mix(own).sum(dtype=np.uint64), mix(own + np.uint64(1)).sum(dtype=np.uint64)]).tobytes()
                    rows.append((i, len(own), key, bands.view(np.int64),
                                 np.concatenate([odd_sketch(mix(least + _SAMPLES), SKETCH_WORDS), odd_sketch(own, WHOLE_WORDS)])))
                else:
                    rows.append((i, 0, b"%d" % (i or 0), [], []))  # alone, whatever else is empty
            types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["id", "n_shingles", "set_key", "buckets", "sketch"])

    return docs.mapInArrow(run, "id long, n_shingles long, set_key binary, buckets array<long>, sketch array<long>")


def full_sets(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                sets = [shingles(t.as_py()).view(np.int64) for t in batch["text"]]
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.list_(pa.int64()))], ["id", "items"])

    return docs.mapInArrow(run, "id long, items array<long>")


def alike(a: str, b: str, size_a: str = "n_shingles", size_b: str = "hub_shingles") -> Column:
    """Whether two sets may be linked: neither is too small for the other, and their odd sketches differ in few bits."""
    differing = lambda words: sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in words), F.lit(0))
    return ((100 * F.least(size_a, size_b) >= LIKE * F.greatest(size_a, size_b))
            & ((100 + LIKE) * differing(range(SKETCH_WORDS, SKETCH_WORDS + WHOLE_WORDS)) <= (100 - LIKE) * (F.col(size_a) + F.col(size_b)))
            & (differing(range(SKETCH_WORDS)) <= MOST_BITS))


def with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` with both full sets."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("items").alias(f"items_{name}"))
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")


def linked(shared: Column, size_a: Column, size_b: Column) -> Column:
    """Whether two sets share enough of their union."""
    return 100 * shared >= LIKE * (size_a + size_b - shared)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)``, and whether their full sets are similar enough."""
    shared = F.size(F.array_intersect("items_a", "items_b"))
    return with_sets(pairs, sets).select("a", "b", linked(shared, F.size("items_a"), F.size("items_b")).alias("linked"))


def joined(groups: DataFrame | None, found: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect what the groups so far and the newly found links do: one for each grouped document, and the new."""
    new = found.filter("linked").select("a", "b")
    return new if groups is None else new.union(groups.select(F.col("component").alias("a"), F.col("id").alias("b")))


def ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def rare_shingles(crowd: DataFrame, sets: DataFrame) -> DataFrame:
    """The shingles that few documents of ``crowd(id, component)`` hold, one row per holder."""
    items = sets.join(crowd, "id").select("id", "component", F.explode("items").alias("item"))
    return items.join(items.groupBy("item").agg(F.count("*").alias("holders")).filter(F.col("holders") <= RARE), "item")


def sharing_rare(rare: DataFrame, sizes: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` between components that share rare shingles, and enough of them if all common ones agree."""
    side = lambda name: rare.filter("holders > 1").select("item", F.col("id").alias(name), F.col("component").alias(f"component_{name}"))
    shared = side("a").join(side("b"), "item").filter("a < b and component_a <> component_b").groupBy("a", "b").agg(F.count("*").alias("shared"))
    size = lambda name: sizes.select(F.col("id").alias(name), F.col("n_shingles").alias(f"size_{name}"), F.col("common").alias(f"common_{name}"))
    most = F.col("shared") + F.least("common_a", "common_b")
    return shared.join(size("a"), "a").join(size("b"), "b").filter(linked(most, F.col("size_a"), F.col("size_b"))).select("a", "b")


def mostly_common(parted: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of crowded documents in one bucket that can be linked without sharing a rare shingle.

    Both must then have enough common shingles for the union of the two. That leaves
    each a range of sizes for the other. Most documents are in the bucket's largest
    component and need no comparison with each other, so only those outside look for
    others, by classes of size.
    """
    size_class = lambda n: F.floor(4 * F.log(n)).cast("int")
    n, common = F.col("n_shingles"), F.col("common")
    least = F.ceil(LIKE * n / 100)
    most = F.least(F.floor(100 * n / LIKE), F.floor((100 + LIKE) * common / LIKE) - n)
    rows = parted.filter(100 * common >= LIKE * n).withColumn("apart", F.col("component") != F.col("main"))
    seeking = rows.filter(F.col("apart") & (most >= least)).withColumn("class", F.explode(F.sequence(size_class(least), size_class(most)))).select(
        "bucket", "class", F.col("id").alias("a"), F.col("component").alias("other"), F.col("common").alias("other_common"),
        F.col("n_shingles").alias("hub_shingles"), F.col("sketch").alias("hub_sketch"))
    near = (F.col("component") != F.col("other")) & linked(F.least("common", "other_common"), n, F.col("hub_shingles")) & alike("sketch", "hub_sketch")
    once = ~F.col("apart") | (F.col("a") < F.col("id"))
    return seeking.join(rows.withColumn("class", size_class(n)), ["bucket", "class"]).filter(once & near).select(*ordered("a", "id"))


def in_small_buckets(parted: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` between components of one bucket, unless both documents are also in crowded buckets."""
    rows = parted.filter(F.col("members") <= CROWD)
    others = rows.select("bucket", F.col("id").alias("a"), F.col("component").alias("other"), F.col("common").alias("other_common"),
                         F.col("n_shingles").alias("hub_shingles"), F.col("sketch").alias("hub_sketch"))
    near = (F.col("component") != F.col("other")) & (F.col("common").isNull() | F.col("other_common").isNull()) & alike("sketch", "hub_sketch")
    return rows.filter("component <> main").join(others, "bucket").filter(near).select(*ordered("a", "id"))


def _largest(labelled: DataFrame) -> DataFrame:
    """For buckets of several components: their ``members``, the component ``main`` that has most of them, and how many."""
    parts = labelled.groupBy("bucket", "component").count()
    return parts.groupBy("bucket").agg(F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("parts"), F.sum("count").alias("members")).filter(
        "parts > 1").select("bucket", "members", F.col("most.component").alias("main"), F.col("most.count").alias("main_size"))


def left_to_compare(labelled: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` between components that share a bucket or rare shingles and may be linked."""
    parted = labelled.join(_largest(labelled), "bucket")
    crowd = stored(parted.filter(F.col("members") > CROWD).select("id", "component", "n_shingles").distinct(), "crowd")
    rare = stored(rare_shingles(crowd.select("id", "component"), sets), "rare-shingles")
    sizes = stored(crowd.join(rare.groupBy("id").agg(F.count("*").alias("rare")), "id", "left").select(
        "id", "n_shingles", (F.col("n_shingles") - F.coalesce("rare", F.lit(0))).alias("common")), "common-shingles")
    parted = stored(parted.join(sizes.select("id", "common"), "id", "left"), "open-buckets")
    return in_small_buckets(parted).union(mostly_common(parted)).union(sharing_rare(rare, sizes)).distinct()


def group(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key, n_shingles, component_id, kept`` for every row of ``df``.

    ``component_id`` is the smallest key that a chain of links reaches. Rows
    without words link with nothing. Keys should differ: of several texts under one
    key, only those equal to others are sure to be grouped. A row with a null key
    stands alone, is kept and has no component.
    """
    docs = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    named = docs.filter("id is not null")
    rows = stored(sketched(docs), "sketches")
    firsts = stored(rows.filter("id is not null").groupBy("set_key").agg(F.min("id").alias("id")), "distinct-sets")
    distinct = stored(rows.join(firsts.select("id"), "id", "left_semi").dropDuplicates(["id"]).drop("set_key"), "distinct-sketches")
    placed = distinct.select("id", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    # How many meetings a document has in all its buckets tells how common its samples are.
    meetings = placed.join(shared, "bucket").withColumn("meetings", F.sum("n").over(Window.partitionBy("id"))).drop("n")
    members = stored(meetings.join(distinct.drop("buckets"), "id"), "buckets")
    wanted = stored(members.select("id").distinct(), "candidates")
    sets = stored(full_sets(named.join(wanted, "id", "left_semi").dropDuplicates(["id"])), "full-sets")

    labelled = members.withColumn("component", F.col("id"))
    met = groups = None
    for turn in range(HUB_ROUNDS):
        parted = labelled.join(_largest(labelled).filter(F.col("members") > (CROWD if turn else 1)), "bucket")
        apart = (F.col("component") != F.col("main")) & (F.col("main_size") > 1)
        order = F.struct(apart.alias("apart"), F.col("meetings").alias("order"), F.col("id").alias("a"),
                         F.col("component").alias("hub_component"), F.col("n_shingles").alias("hub_shingles"), F.col("sketch").alias("hub_sketch"))
        hubs = parted.groupBy("bucket").agg(F.max(order).alias("hub")).select("bucket", "hub.*")
        pairs = parted.join(hubs, "bucket").filter((F.col("component") != F.col("hub_component")) & alike("sketch", "hub_sketch"))
        found = stored(confirmed(pairs.select(*ordered("a", "id")).distinct(), sets), "found")
        met = found if met is None else met.union(found)
        groups = components(joined(groups, found))
        labelled = stored(members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")), "labelled")

    last = stored(confirmed(left_to_compare(labelled, sets).join(met, ["a", "b"], "left_anti"), sets), "found")
    groups = components(joined(groups, last))

    least = firsts.withColumnRenamed("id", "first").join(groups.withColumnRenamed("id", "first"), "first", "left")
    found = rows.select("id", "n_shingles", "set_key").join(least, "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first"))
    return found.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents; one of each group is marked as kept."""
    return group(read_documents(spark, tables_dir))
