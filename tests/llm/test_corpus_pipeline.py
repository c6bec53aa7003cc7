"""The stages of the corpus pipeline on rows that share an id or have none."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def through(spark, rows, *stages):
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    for stage in stages:
        docs = stage(spark, docs, "")
    return Counter((r["doc_id"], r["text"]) for r in docs.collect())


def test_one_row_of_each_text_remains(spark, odd_texts):
    long, other, third = odd_texts[5][1], odd_texts[14][1], odd_texts[9][1]
    rows = [(i, t, len(t)) for i, t in [(7, long), (7, long), (None, other), (None, other), (9, third), (None, long), (3, "short"), (9, "another text")]]
    kept = through(spark, rows, corpus_pipeline.one_of_each, corpus_pipeline.without_repeats)
    assert kept == Counter([(7, long), (None, other), (9, third), (3, "short"), (9, "another text")])


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark, odd_texts):
    shared, other = odd_texts[14][1], odd_texts[5][1]
    rows = [(i, t, len(t)) for i, t in [(1, shared), (2, other), (2, "x" + shared), (None, "y" + shared)]]
    assert through(spark, rows, corpus_pipeline.without_repeats) == Counter([(1, shared), (2, other), (2, "x"), (None, "y")])
