"""Shared helpers: reading the corpus, writing intermediate tables, hashing words."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Separators between words: space and the control characters tab to carriage return.
SPACE_PATTERN = "[\\x20\\x09-\\x0D]+"
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text, in order, as an array."""
    return F.filter(F.split(text, SPACE_PATTERN), lambda w: w != "")


def shared_folder(spark: SparkSession) -> str:
    """Folder for intermediate tables, reachable by every executor.

    ``spark.checkpoint.dir`` names it; without that setting the SQL warehouse,
    which a cluster shares as well, holds a folder for them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/intermediate").rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and the rows
    are computed once.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/corpus/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns, after they are computed.

    Spark moves a plain filter below the columns that it needs and repeats their
    formulas there, which for nested array functions takes far longer. It does
    not move a filter past a row number.
    """
    numbered = df.withColumn("_row", F.monotonically_increasing_id())
    return numbered.filter(condition & (F.col("_row") >= 0)).drop("_row")


def numbered(df: DataFrame, key: str = "doc_id", text: str = "text", out: str = "row") -> DataFrame:
    """Add a number that differs for every row and rises with the key; null keys come last.

    Rows with the same key follow one another by their text's hash. Store the
    result before reading it twice.
    """
    tied = df.withColumn("_tie", F.monotonically_increasing_id())  # deals out equal rows as well
    ordered = tied.orderBy(F.col(key).asc_nulls_last(), F.xxhash64(text), "_tie").drop("_tie")
    return ordered.withColumn(out, F.monotonically_increasing_id())


def slices(batch: pa.RecordBatch, text: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in parts of at most ``limit`` bytes of text each; a longer text has a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and the limits between them; a null text counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    limits = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[limits[0]:limits[-1]], limits - limits[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in an array of UTF-8 bytes."""
    inside = np.empty(len(data) + 2, dtype=np.int8)
    inside[0] = inside[-1] = 0
    inside[1:-1] = ~_SPACES[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of a text, A-Z taken as a-z."""
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts]
               + (ends - starts).astype(np.uint64))
