"""Best-fit packing of documents into training sequences of several permitted lengths.

Long documents are cut into pieces first. Each shard of pieces is packed by
itself: longest first, into the open sequence with the least room that still
fits. When none fits, the sequence length that costs least per token it can
still be filled with is opened. At the end every sequence shrinks to the
smallest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.bpe import published_vocabulary
from barflow.llm.corpus import read_documents, stored
from barflow.llm.token_counts import count_tokens

LENGTHS = (512, 1024, 2048, 4096)
#: Pieces a shard holds on average; a shard is packed in one task.
SHARD_PIECES = 50_000
#: Length at which attention costs as much as the rest of a training step.
EVEN_COST = 8192


def cost(length: int) -> float:
    """Cost of a training step on one sequence: linear, plus attention's quadratic part."""
    return length * (1 + length / EVEN_COST)


def best_fit(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces; returns each piece's bin and offset, and each bin's length.

    No size may exceed the largest length. Pieces of equal size keep their order.
    """
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    ascending = sizes[order][::-1]
    volume = np.concatenate([[0], np.cumsum(ascending)])
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    used: list[int] = []
    opened: list[int] = []
    rooms: list[int] = []  # the distinct amounts of room, sorted
    with_room: dict[int, list[int]] = {}
    for done, piece in enumerate(order.tolist()):
        size = int(sizes[piece])
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            b = with_room[room].pop()
            if not with_room[room]:
                del with_room[room], rooms[at]
        else:
            left = len(sizes) - done - 1

            def per_token(length: int) -> float:
                smaller = min(left, int(np.searchsorted(ascending, length - size, side="right")))
                return cost(length) / max(1, size + min(length - size, int(volume[smaller])))

            room = min((x for x in lengths if x >= size), key=per_token)
            b = len(used)
            used.append(0)
            opened.append(room)
        bins[piece], offsets[piece] = b, used[b]
        used[b] += size
        room -= size
        if room:
            if room not in with_room:
                insort(rooms, room)
                with_room[room] = []
            with_room[room].append(b)
    final = np.array([lengths[bisect_left(lengths, u)] for u in used], dtype=np.int64)
    return bins, offsets, final


def pack(df: DataFrame, size: Column, key: str = "doc_id", lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Place every document, whole or in pieces, in a sequence.

    ``size`` is a document's number of tokens; null or less than one counts as
    one, the token that ends it. Returns one row per piece: the key, the piece's
    number, where it starts in the document, its tokens, its sequence (shard and
    number), the offset there and the sequence's length. Rows with an equal or
    null key are packed one by one like all others.
    """
    longest = max(lengths)
    sized = df.select(F.col(key).alias("_key"), F.greatest(F.coalesce(size.cast("long"), F.lit(1)), F.lit(1)).alias("_size"))
    sized = stored(sized, "sizes")  # read twice, and costly to count
    rows = sized.select("_key", "_size", F.explode(F.sequence(F.lit(0), F.expr(f"int((_size - 1) div {longest})"))).alias("piece"))
    pieces = rows.select("_key", "piece", (F.col("piece").cast("long") * longest).alias("start"),
                         F.least(F.lit(longest), F.col("_size") - F.col("piece").cast("long") * longest).alias("n_tokens"))
    n_pieces = sized.agg(F.sum(F.expr(f"(_size - 1) div {longest} + 1"))).first()[0] or 0
    shards = n_pieces // SHARD_PIECES + 1
    # The piece's own values spread it, so that even rows with one key fill all shards.
    spread = pieces.withColumn("shard", F.pmod(F.xxhash64("_key", "piece", "n_tokens"), F.lit(shards)).cast("int"))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_key", "piece", "n_tokens"], kind="stable", ignore_index=True)
        bins, offsets, final = best_fit(group["n_tokens"].to_numpy(np.int64), lengths)
        return group.assign(sequence=bins, offset=offsets, sequence_length=final[bins])

    packed = spread.groupBy("shard").applyInPandas(
        run, f"_key {df.schema[key].dataType.simpleString()}, piece int, start long, n_tokens long, shard int, sequence long, offset long, sequence_length long")
    return packed.withColumnRenamed("_key", key)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed by their number of tokens, plus one that ends each."""
    return pack_texts(read_documents(spark, tables_dir))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack documents by the tokens that the published vocabulary gives them."""
    return pack(count_tokens(docs.select("doc_id", "text"), published_vocabulary()), F.col("n_tokens") + 1)
