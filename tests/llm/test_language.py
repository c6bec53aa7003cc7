"""Language identification: code lengths against a plain version, and accuracy on texts not learned from."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from barflow.llm import language

#: Made-up languages: syllables that their words are built from.
SYLLABLES = {"aa": "ka to mi re su no ha", "bb": "sch ung ein ver ßt ich", "cc": "ción que ado ña rr el"}


def sentence(rng, name, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[name].split(), k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def trees(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, name), name) for i, name in enumerate(list(SYLLABLES) * 40)]
    rows += [(900, "no label", None), (901, None, "aa"), (902, "123", "dd"), (None, sentence(rng, "aa"), "aa")]
    return language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_languages_of_new_texts(spark, trees):
    rng = random.Random(2)
    rows = [(i, sentence(rng, name, 4).title(), name, 1) for i, name in enumerate(list(SYLLABLES) * 30)]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string, language int"), trees).collect()
    assert len(found) == len(rows)
    assert sum(r["language"] == r["lang"] for r in found) >= 0.97 * len(rows)
    assert all(0 <= r["language_score"] <= 1 for r in found)


def test_texts_without_letters_have_no_language(spark, trees, odd_texts):
    texts = [*odd_texts, (90, "1,2 - 3 🙂"), (91, "«»"), (91, "ß")]
    found = language.identify(spark.createDataFrame(texts, "doc_id long, text string"), trees).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r["language"] == language.UNKNOWN) == (not any(c.isalpha() for c in r["text"] or ""))


def test_nothing_to_learn_from(spark, odd_documents):
    unlabelled = language.train(odd_documents.selectExpr("doc_id", "text", "cast(null as string) as lang"))
    assert {(r["language"], r["language_score"]) for r in language.identify(odd_documents, unlabelled).collect()} == {("und", 0.0)}
    assert language.identify(odd_documents.limit(0), unlabelled).count() == 0


def test_sample_size_bounds_the_texts_learned_from(spark):
    rows = [(i, f"{'ab'[i % 2]}x{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}", "xy"[i % 2]) for i in range(4000)]
    trees = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), texts_per_language=100)
    starts = trees.keys[language.ORDER] == int.from_bytes(b"    a", "big")
    assert trees.languages == ["x", "y"] and starts.sum() == 1
    # A context seen n times with one byte after it gives that byte the share n / (n + 1).
    share = 2 ** -trees.bits[language.ORDER][starts, 0][0]
    assert 70 <= share / (1 - share) <= 130


def test_code_lengths_equal_a_plain_version(trees, spark):
    """Counts by dictionaries, and a search from the longest context down for each byte."""
    rng = random.Random(1)
    texts = [(name, sentence(rng, name)) for name in list(SYLLABLES) * 40] + [("aa", sentence(rng, "aa"))]
    seen = {name: defaultdict(Counter) for name in SYLLABLES}
    padded = lambda word: b" " * language.ORDER + word.encode() + b" "
    for name, text in texts:
        for word in map(padded, text.split()):
            for i in range(language.ORDER, len(word)):
                for n in range(language.ORDER + 1):
                    seen[name][word[i - n:i]][word[i]] += 1

    def bits(name, word):
        total = 0.0
        for i in range(language.ORDER, len(word)):
            for n in range(language.ORDER, -1, -1):
                after = seen[name][word[i - n:i]]
                if word[i] in after:
                    total -= math.log2(after[word[i]] / (after.total() + len(after)))
                    break
                total -= math.log2(len(after) / (after.total() + len(after))) if after else 0
            else:
                total += 8
        return total

    words = ["kato", "schein", "queción", "zzz", "", "日本"]
    cost = trees.cost(pa.array(words))
    for word, row in zip(words, cost):
        assert row.tolist() == pytest.approx([bits(name, padded(word)) for name in trees.languages])
