"""Operators on single texts and their neighbours, against plain Python versions."""

from __future__ import annotations

import base64
import collections
import gzip
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barflow.llm import bpe, fingerprints, licences, mixing, near_copies, packing, passages, quality_model, rules, warc

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.VOCABULARY)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.fixture
def tables(odd_documents, tmp_path):
    odd_documents.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_encoding_equals_the_tokenizers_library(odd_documents, odd_texts):
    library = Tokenizer.from_file(VOCABULARY)
    vocabulary = bpe.read_vocabulary(VOCABULARY)
    found = by_id(bpe.decode(bpe.encode(odd_documents, vocabulary), vocabulary))
    for i, text in odd_texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["token_ids"] == ids
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_rule_measures(odd_documents, odd_texts):
    found = by_id(rules.ledger(odd_documents))
    for i, text in odd_texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        counts = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {j for k in range(len(words) - 4) if counts[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
    ledger = rules.ledger(odd_documents)
    alone = {r["rule"]: r for r in rules.ablation(ledger, rules.POLICIES["base"]).collect()}
    assert alone["few_words"]["failed"] == sum(r["n_words"] < 10 for r in found.values())


def test_repeated_passages_go(odd_documents, odd_texts):
    for hot in (1, passages.HOT_ANCHOR):  # both ways to compare windows
        found = by_id(passages.remove_repeats(odd_documents, hot_anchor=hot))
        seen = set()
        for i, text in odd_texts:
            data = (text or "").encode()
            gone = set()
            for p in range(len(data) - 99):
                if data[p:p + 100] in seen:
                    gone.update(range(p, p + 100))
                seen.add(data[p:p + 100])
            assert found[i]["kept_bytes"] == bytes(b for k, b in enumerate(data) if k not in gone)


def test_few_places_pass_the_table_of_repeated_anchors():
    rng = random.Random(3)
    text = lambda n: " ".join(str(rng.randrange(10**9)) for _ in range(n)).encode()
    repeated, others = (passages.anchors([text(20_000)])[4] for _ in range(2))
    table = np.zeros(1 << 12, dtype=np.uint64)  # 2**18 bits for about 6,000 anchors
    slots = repeated >> np.uint64(64 - 18)
    np.bitwise_or.at(table, slots >> np.uint64(6), np.uint64(1) << (slots & np.uint64(63)))
    assert passages._among((table, 18), repeated).all()
    assert passages._among((table, 18), others).mean() < 0.04


def test_near_copies_meet(odd_documents, odd_texts):
    found = by_id(near_copies.group(odd_documents))
    base = odd_texts[5][0]
    assert {i for i, r in found.items() if r["component_id"] == base} == {5, 6, 7, 16}
    assert sum(r["kept"] for r in found.values()) == len(odd_texts) - 3
    assert found[0]["n_shingles"] == found[2]["n_shingles"] == 0 and found[4]["n_shingles"] == 1


def test_fingerprints_of_edited_documents(spark, tables, odd_texts):
    found = by_id(fingerprints.edited_documents(spark, tables))
    texts = [t or "" for _, t in odd_texts]
    for (i, _), own, after in zip(odd_texts, texts, texts[1:] + texts[:1]):
        half = len(own) // 2
        assert found[i]["edited_sha256"] == hashlib.sha256((own[:len(own) - half] + after[:half]).encode()).hexdigest()
    assert found[5]["fingerprint"] == found[6]["fingerprint"] and found[5]["near_next"] == 1
    assert found[6]["near_next"] > 0.8 > 0.1 > found[14]["near_next"]


def test_language_model_scores(odd_documents, odd_texts):
    learn = odd_documents["doc_id"] != 14
    found = by_id(mixing.score_documents(odd_documents, learn))
    counts = collections.Counter(w for i, t in odd_texts if i != 14 for w in mixing.tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    for i, text in odd_texts:
        words = mixing.tokens(text)
        assert found[i]["n_tokens"] == len(words) and found[i]["train_tokens"] == total
        assert math.isclose(found[i]["base_score"], sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), rel_tol=1e-9)
        assert found[i]["score"] < 0
    # Held-out text of known words costs far less than a bit for each bit.
    assert found[14]["score"] > -0.5 * 8 * math.log10(2) * len(odd_texts[14][1])


def test_language_model_heeds_the_order_of_words(spark):
    rng = random.Random(3)
    pairs = [("red", "apple"), ("deep", "river"), ("old", "castle"), ("quick", "falcon"), ("warm", "bread"), ("tall", "tower")]
    phrase = lambda n: [w for _ in range(n) for w in rng.choice(pairs)]
    known = phrase(100)
    mixed = rng.sample(known, len(known))
    texts = [" ".join(phrase(100)) for _ in range(200)] + [" ".join(known), " ".join(mixed)]
    found = by_id(mixing.score_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), F.col("doc_id") < 200))
    assert math.isclose(found[200]["base_score"], found[201]["base_score"], rel_tol=1e-9)
    # Every second word follows from the one before, which saves most of its cost.
    assert found[200]["score"] > 0.7 * found[200]["base_score"] > found[201]["score"]


def test_spelled_words_score_by_their_letters(spark, monkeypatch):
    monkeypatch.setattr(mixing, "VOCABULARY", 2)
    texts = ["the singing the ringing the swinging"] * 50 + ["the bringing", "the xqzvkjwp", "the ringing"]
    found = by_id(mixing.score_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), F.col("doc_id") < 50))
    assert found[52]["score"] > found[50]["score"] > found[51]["score"]
    assert [found[i]["n_known"] for i in (50, 51, 52)] == [2, 2, 3]


def test_classes_counted_whole_give_the_counts_of_their_bits():
    rng = np.random.default_rng(3)
    known = mixing.Vocabulary([b"w%d" % i for i in range(300)], np.arange(300, 0, -1.0))
    ids, place, here = rng.integers(0, 301, 2000), np.arange(2000) % 90, np.arange(2000)
    whole, by_bit = np.zeros(mixing.WORD_OFFSETS[-1]), np.zeros((2, mixing.WORD_OFFSETS[-1]))
    np.add.at(whole, known.contexts(ids, place, here) + known.classes[ids], 1)
    slots, bit, _ = known.bits(ids, place, here)
    np.add.at(by_bit, (bit.astype(int), slots), 1)
    assert (mixing.bits_of_classes(whole) == by_bit).all()


def test_quality_model_tells_classes_apart(spark):
    texts = [(i, ("calm words about rivers and hills %d " % i) * 3 if i % 2 else "BUY### NOW$$$ %d " % i * 5) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = quality_model.train(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality"))
    found = quality_model.score(docs, model).filter(quality_model.held_out()).collect()
    assert found and all((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in found)
    untaught = quality_model.train(docs, docs.selectExpr("doc_id", "cast(null as int) quality"))
    assert {r["score"] for r in quality_model.score(docs.limit(3), untaught).collect()} == {0.5}


def test_quality_model_learns_without_shuffling_texts(spark):
    # Repeated ids and missing values, made up for the test.
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(30)] + [(8, "again"), (None, "no id"), (10, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 30, 2)] + [(8, 1), (12, None), (None, 1), (99, 1)], "doc_id long, quality int")
    rows = quality_model.training_rows(docs, labels)
    taught = {r["doc_id"] for r in docs.filter(~quality_model.held_out()).collect()} - {None}
    expected = [(d, q) for d in (r["doc_id"] for r in docs.collect()) for i, q in labels.collect() if d == i and d in taught and q is not None]
    assert sorted((r["doc_id"], r["_quality"]) for r in rows.collect()) == sorted(expected) and len(expected) > len(set(expected))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the tables were large
    try:
        plan = quality_model.training_rows(docs, labels)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_packing_places_every_token_once(odd_documents, odd_texts):
    rows = packing.pack_texts(odd_documents).collect()
    bins = collections.defaultdict(list)
    for r in rows:
        bins[r["shard"], r["sequence"], r["sequence_length"]].append((r["offset"], r["n_tokens"]))
    for (_, _, length), pieces in bins.items():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= length in packing.LENGTHS and all(end > x for x in packing.LENGTHS if x < length)
    library = Tokenizer.from_file(VOCABULARY)
    placed = collections.Counter()
    for r in rows:
        placed[r["doc_id"]] += r["n_tokens"]
    assert placed == {i: len(library.encode(text or "", add_special_tokens=False).ids) + 1 for i, text in odd_texts}


def test_pieces_of_one_long_document_fill_several_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 10)
    rows = packing.pack(spark.range(1).withColumnRenamed("id", "doc_id"), F.lit(100 * max(packing.LENGTHS))).collect()
    shards = collections.Counter(r["shard"] for r in rows)
    assert len(rows) == 100 and len(shards) > 5 and max(shards.values()) < 30


def test_licence_notices(spark):
    texts = ["Some prose.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", None, "You need a driving license to rent a car."]
    found = licences.find(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).filter("confirmed").collect()
    assert {(r["doc_id"], r["line_no"], r["family"]) for r in found} == {(0, 1, "mit"), (1, 0, "apache")}


def test_archives_round_trip_and_salvage(spark, tmp_path):
    pages = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://b/", None), (4, "u", "é\r\n\r\nWARC/1.1\r\nno record"), (5, "v", "last")]
    warc.write(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/a")
    found = {r["record_id"]: r for r in warc.read(spark, f"{tmp_path}/a").collect()}
    assert {k[10:-1]: (r["record_type"], bytes(r["payload"]).decode()) for k, r in found.items()} == {
        "1": ("revisit", ""), "2": ("response", "same"), "3": ("response", ""), "4": ("response", pages[3][2]), "5": ("response", "last")}
    data = b"".join(p.read_bytes() for p in (tmp_path / "a").glob("part*"))
    damaged = data.replace(b"Content-Length: 4", b"Content-Length: 9", 1)  # deliberately broken for the test
    rows = [*warc.salvage(damaged)]
    assert sum(r[2] is None for r in rows) == 4 and sum(r[1] for r in rows) == len(data)


def http_record(body: bytes, digest: bytes | None = None, head: bytes = b"", sent: bytes | None = None) -> bytes:
    """A made-up response as web crawlers store it: the digest covers only what follows the HTTP headers."""
    block = b"HTTP/1.1 200 OK\r\n" + head + b"\r\n" + (body if sent is None else sent)
    digest = base64.b32encode(hashlib.sha1(body).digest()) if digest is None else digest
    return (b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: sha1:" + digest
            + b"\r\nContent-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n")


def bodies(data: bytes) -> tuple[list[bytes], int]:
    rows = [*warc.salvage(data)]
    return [r[4].partition(b"\r\n\r\n")[2] for r in rows if r[2] is None], sum(r[2] is not None for r in rows)


def test_http_headers_are_outside_the_payload_digest():
    assert bodies(http_record(b"page")) == ([b"page"], 0)
    chunked = http_record(b"two parts", head=b"Transfer-Encoding: chunked\r\n", sent=b"4\r\ntwo \r\n5\r\nparts\r\n0\r\n\r\n")
    assert len(bodies(chunked)[0]) == 1
    assert bodies(http_record(b"page", b"A" * 32)) == ([], 1)


def test_good_records_of_a_damaged_member_stay():
    # Deliberately damaged for the test: a wrong digest, a member cut short, a wrong byte.
    rng = random.Random(3)
    one, two, three = (rng.randbytes(3000).hex().encode() for _ in range(3))
    bad = gzip.compress(http_record(one) + http_record(two, b"A" * 32) + http_record(three))
    assert bodies(bad + gzip.compress(http_record(b"next"))) == ([one, three, b"next"], 1)
    whole = gzip.compress(http_record(one) + http_record(two) + http_record(three))
    for rest in (b"", gzip.compress(http_record(b"next")), http_record(b"next")):
        assert bodies(whole[:-50] + rest) == ([one, two, *[b"next"] * bool(rest)], 1)
    place = len(whole) // 2
    changed = whole[:place] + bytes([whole[place] ^ 255]) + whole[place + 1:]
    found, gaps = bodies(changed + gzip.compress(http_record(b"next")))
    assert found[0] == one and found[-1] == b"next" and two not in found and gaps == 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vocabulary = bpe.read_vocabulary(VOCABULARY)
    results = [bpe.encode(docs, vocabulary), rules.ledger(docs), near_copies.group(docs), passages.remove_repeats(docs), packing.pack_texts(docs),
               fingerprints.add_fingerprint(docs), licences.find(docs), mixing.score_documents(docs, docs["doc_id"] > 0)]
    assert [r.count() for r in results] == [0] * len(results)
