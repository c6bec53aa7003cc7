"""Fill-in-the-middle examples against a plain version with a list of units per text."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.llm import infilling
from barflow.llm.infilling import Layout, RankIndex


def plain_version(key, text, layout):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    first, second, form, order = layout.draws(key)
    a, b = sorted([first % (len(units) + 1), second % (len(units) + 1)])
    before, middle, after = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or form % 100 >= 100 - layout.plain or any(m in text for m in (layout.prefix, layout.suffix, layout.middle)):
        return len(units), "plain", None, None, text
    if order % 100 < layout.suffix_first:
        return len(units), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return len(units), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


@pytest.mark.parametrize("layout", [Layout(), Layout(plain=0, suffix_first=100, seed=7)])
def test_examples_equal_the_plain_version(spark, odd_texts, layout):
    texts = [t for _, t in odd_texts] + ["marks <P> of <S> our own <M>", "<P", "S>", "<S", "ends in <", "é" * 9, "a\n\r\x00b"]
    rows = [(i, t, "kept", 0.5) for i, t in enumerate(texts * 3)] + [(None, "a text without a key", "kept", 0.5), (5, "the key again", "kept", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, data string, form double")
    made = infilling.rearrange(docs, layout=layout).withColumn("back", infilling.restored(layout)).collect()
    assert len(made) == len(rows)
    for r in made:
        assert (r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"], r["infill_text"]) == plain_version(r["doc_id"], r["text"] or "", layout)
        assert r["back"] == (r["text"] or "") and r["data"] == "kept"


def test_no_rows(spark, odd_documents):
    assert infilling.rearrange(odd_documents.limit(0)).count() == 0


def test_index_returns_every_offset_exactly():
    rng = np.random.default_rng(3)
    steps = [np.ones(5), rng.integers(1, 9, 20_000), np.full(3, 1_000_000), rng.integers(1, 5_000, 300), np.zeros(0)]
    parts = np.split(np.cumsum(np.concatenate(steps)).astype(np.int64), [5, 9_000, 20_005])
    index = RankIndex()
    for part in parts:
        index.add(part)
    assert (index.offsets(np.arange(index.size)) == np.concatenate(parts)).all()


def test_units_may_cross_the_chunks_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(infilling, "CHUNK", 7)
    data = np.frombuffer("wordsandwords, 日本語 and x".encode(), np.uint8)
    index, ranks = infilling.index_units(data, np.array([0, 4, 4, len(data)]))
    assert ranks.tolist() == [0, 1, 1, index.size - 1]
    assert index.offsets(np.arange(index.size)).tolist() == [0, 4, 13, 14, 15, 18, 21, 24, 25, 28, 29, 30]
