"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

The distinct words of each batch are taken in order. Every prefix of a word gets its
last token, so a prefix that many words share is encoded once, and a word's tokens
follow by stepping back from its end. This works because the
encoding of a prefix is the encoding of a shorter prefix plus one last token,
and exactly one such pair has a boundary that no merge crosses.
"""

from __future__ import annotations

import gc
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.llm.corpus import read_documents, text_or_empty

VOCABULARY = "word_bpe_49k.json"
END = "</w>"
#: Words kept between batches; beyond it the table starts anew, to bound memory.
KEPT_WORDS = 1_000_000
NEVER = 1 << 60


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class WordEncoder:
    """Encodes words by the merges of a vocabulary file's ``model``."""

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.bytes = dict(enumerate(_byte_symbols()))
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.parts: dict[str, tuple[str, str]] = {}
        for pair in merges:
            self.parts.setdefault("".join(pair), pair)
        self.longest = max(len(t.removesuffix(END)) for t in self.vocab)
        self.edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.forget()

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The pieces at one side of a token while it is merged (0 left, 1 right), smallest
        first, each with the rank of the merge that absorbs it."""
        if (token, side) not in self.edges:
            found, absorbed, piece = [], NEVER, token
            while True:
                found.append((piece, absorbed))
                if piece not in self.parts:
                    break
                absorbed = self.ranks[self.parts[piece]]
                piece = self.parts[piece][side]
            self.edges[token, side] = found[::-1]
        return self.edges[token, side]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge crosses the boundary between two neighbouring tokens."""
        pair = (left, right)
        if pair not in self.apart:
            a, b, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
            while True:
                (x, x_gone), (y, y_gone) = a[i], b[j]
                rank = self.ranks.get((x, y), NEVER)
                # Merges run by rank, and from the left among equals.
                if rank < x_gone and rank <= y_gone and rank < NEVER:
                    self.apart[pair] = False
                    break
                if x_gone == y_gone == NEVER:
                    self.apart[pair] = True
                    break
                if x_gone <= y_gone:
                    i += 1
                else:
                    j += 1
        return self.apart[pair]

    def learn(self, words: set[str]) -> dict[str, list[int]]:
        """Encode words in order, so that each starts from what it shares with the one before."""
        vocab, apart, longest, found = self.vocab, self.apart, self.longest, {}
        before = ""
        # For the first i symbols of a word: their last token, its id and where it starts.
        last, numbers, starts = [""], [0], [0]
        for word in sorted(words):
            symbols = word.encode().decode("latin-1").translate(self.bytes)
            size, depth = len(symbols), 0
            for a, b in zip(symbols[:-1], before):
                if a != b:
                    break
                depth += 1
            before = symbols[:-1]
            del last[depth + 1:], numbers[depth + 1:], starts[depth + 1:]
            for stop in range(depth + 1, size + 1):
                prefix = symbols[:stop] if stop < size else symbols + END
                for start in range(stop - longest if stop > longest else 0, stop):
                    token = prefix[start:]
                    if token in vocab:
                        if not start:
                            break
                        pair = (last[start], token)
                        if apart[pair] if pair in apart else self.stay_apart(*pair):
                            break
                else:
                    raise ValueError(f"no token ends {prefix!r}")
                last.append(token)
                numbers.append(vocab[token])
                starts.append(start)
            ids, at = [], size
            while at:
                ids.append(numbers[at])
                at = starts[at]
            found[word] = ids[::-1]
        return found

    def split(self, text: str) -> list[str]:
        """A text in its normal form, cut at blanks; special tokens stay whole.

        Tokens never cross white space, so each part can be encoded by itself.
        """
        if "<|" in text:
            parts = self.specials.split(text)
            return [*chain.from_iterable([p] if i % 2 else self.normal(p) for i, p in enumerate(parts))]
        return self.normal(text)

    @staticmethod
    def normal(text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        return text.replace("Σ", "σ").lower().replace("\n", " ").split(" ")

    def forget(self) -> None:
        """Start the table of known parts: each has a number, and the ids of all stand one after another."""
        self.known = {s: i for i, s in enumerate(self.special)}
        self.ids = array("i", self.special.values())
        self.ends = array("q", range(len(self.special) + 1))

    def parts_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' parts, and where each text's parts end among them."""
        split = [*map(self.split, texts)]
        if len(self.known) > KEPT_WORDS:
            self.forget()
        new = {part: self.pieces.findall(part) for part in {*chain.from_iterable(split)} - self.known.keys()}
        words = self.learn({*chain.from_iterable(new.values())})
        for part, found in new.items():
            self.known[part] = len(self.known)
            for word in found:
                self.ids.extend(words[word])
            self.ends.append(len(self.ids))
        sizes = [*map(len, split)]
        parts = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, sum(sizes))
        return parts, np.cumsum([0, *sizes])

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text."""
        parts, stops = self.parts_of(texts)
        ids, ends = np.array(self.ids, dtype=np.int32), np.array(self.ends, dtype=np.int64)
        lengths = ends[parts + 1] - ends[parts]
        total = np.concatenate([[0], np.cumsum(lengths)])
        flat = ids[np.repeat(ends[parts] - total[:-1], lengths) + np.arange(total[-1])]
        return pa.ListArray.from_arrays(pa.array(total[stops], pa.int32()), pa.array(flat, pa.int32()))


def read_vocabulary(path: str) -> dict:
    with open(path, encoding="utf-8") as f:
        return json.load(f)


def encode(df: DataFrame, vocabulary: dict, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as ``out``, replacing a column of that name.

    A null text counts as empty; an empty text has no ids. Other columns pass through.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)  # the file's size, whatever the corpus
    df = df.drop(out)
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        gc.disable()  # the tables hold no cycles, and scanning them takes longer than filling them
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                column = encoder.encode([t or "" for t in batch[text].to_pylist()])
                yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, out])

    return df.mapInArrow(run, schema)


def decode(df: DataFrame, vocabulary: dict, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for, tokens as the vocabulary spells them, joined by spaces.

    Null or empty ids give an empty text.
    """
    known = {i: t for t, i in vocabulary["model"]["vocab"].items()} | {t["id"]: t["content"] for t in vocabulary["added_tokens"]}
    shared = df.sparkSession.sparkContext.broadcast([known.get(i) for i in range(max(known) + 1)])
    df = df.drop(out)
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(shared.value, pa.string())
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                lists = pc.fill_null(batch[ids], pa.scalar([], batch[ids].type))
                ends = np.cumsum([0, *pc.list_value_length(lists).to_pylist()], dtype=np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), names.take(lists.flatten()))
                yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(tokens, " ")], [*batch.schema.names, out])

    return df.mapInArrow(run, schema)


def published_vocabulary() -> dict:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def encoded_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    vocabulary = published_vocabulary()
    docs = read_documents(spark, tables_dir).select("doc_id", text_or_empty().alias("text"))
    ids = encode(docs, vocabulary).drop("text")
    return decode(ids, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
