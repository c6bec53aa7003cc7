"""Documents that every corpus operator must handle, made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = "ember quartz willow falcon tundra copper meadow signal harbor violet anchor saddle".split()


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))
    shared, base = prose(60), prose(200)
    edited = base.replace(base.split()[100], "edited", 1)
    texts = [None, "", " \n\t ", "one", "Two words", base, base, edited, "a " + shared, prose(40) + " " + shared + " " + prose(40),
             "naïve Σ résumé 日本語 🙂 " * 30, prose(20_000), "ab " * 300, "<|endoftext|> it's A<|x I'LL", prose(50), "x" * 5000, base.upper()]
    return [*enumerate(texts)]


@pytest.fixture
def odd_documents(spark, odd_texts):
    """With columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, None, "x") for i, t in odd_texts], "doc_id long, text string, score double, id string")
