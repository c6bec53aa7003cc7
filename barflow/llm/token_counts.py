"""Counts the tokens that a word vocabulary gives whole texts, without keeping them.

A word's last character carries an end mark in the vocabulary. Words never hold a
blank, so a blank can stand for that mark, and a byte-pair encoder for plain bytes
then merges as the vocabulary says. Each distinct word of a slice is encoded once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barflow.llm.bpe import END, WordEncoder
from barflow.llm.corpus import slices


class TokenCounter:
    def __init__(self, vocabulary: dict) -> None:
        self.words = WordEncoder(vocabulary)
        byte_of = {symbol: bytes([b]) for b, symbol in enumerate(self.words.bytes.values())}
        merged = [b"".join(map(byte_of.__getitem__, (a + b).removesuffix(END))) + b" " * (a + b).endswith(END) for a, b in self.words.ranks]
        single = [*byte_of.values()]
        tokens = [*single, *(b + b" " for b in single), *merged]
        self.encoder = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
        self.sizes = np.array([*map(len, tokens)])

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        split = [*map(self.words.split, texts)]
        coded = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
        special = self.words.special
        found = [[] if part in special else self.words.pieces.findall(part) for part in coded.dictionary.to_pylist()]
        spelled = [" ".join(words) + " " if words else "" for words in found]
        ends = np.cumsum(self.sizes[self.encoder.encode_ordinary("".join(spelled))])
        limits = np.cumsum([0, *(len(s.encode()) for s in spelled)])
        counts = np.diff(np.searchsorted(ends, limits, side="right"))
        counts += np.array([part in special for part in coded.dictionary.to_pylist()], dtype=np.int64)
        total = np.concatenate([[0], np.cumsum(counts[coded.indices.to_numpy()])])
        return np.diff(total[np.cumsum([0, *map(len, split)])])


def count_tokens(df: DataFrame, vocabulary: dict, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text as ``out``, replacing a column of that name.

    A null or empty text has none. Other columns pass through.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)  # the file's size, whatever the corpus
    df = df.drop(out)
    names = [*df.columns, out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for whole in batches:
            for batch in slices(whole, text):
                counts = counter.count([t or "" for t in batch[text].to_pylist()])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names)

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(out, T.LongType())]))
