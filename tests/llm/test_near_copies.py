"""Groups of near copies against a comparison of all texts with each other."""

from __future__ import annotations

import random

from barflow.llm import near_copies


def plain_groups(texts):
    """Smallest number that a chain of links reaches, for each text."""
    words = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group, [len(s) for s in sets]


def test_many_edited_copies_of_one_text(spark):
    """Copies with few edits resemble the original, those with more only some of the others, or nobody."""
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]

    def edited(text, edits):
        text = list(text)
        for _ in range(edits):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(3)] = words(rng.randrange(3))
        return text

    base = words(150)
    copies = [edited(base, rng.randrange(1, 14)) for _ in range(120)]
    later = [edited(rng.choice(copies), rng.randrange(1, 5)) for _ in range(60)]
    shared = [base[:90] + words(60) for _ in range(20)] + [base[:rng.randrange(90, 150)] for _ in range(20)]
    texts = [" ".join(t) for t in [*copies, *later, *shared, *[words(100) for _ in range(10)], base, base]]
    rng.shuffle(texts)
    texts += ["", None, " ", "two words", "Two WORDS"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["component_id"], r["n_shingles"], r["kept"]) for r in near_copies.group(docs).collect()}
    groups, sizes = plain_groups(texts)
    assert len({*groups}) > 20 and max(map(groups.count, groups)) > 50  # both linked copies and some that stand apart
    assert found == {i: (g, n, g == i) for i, (g, n) in enumerate(zip(groups, sizes))}


def test_compared_pairs_follow_the_number_of_copies(spark, monkeypatch):
    """Copies with many edits stand apart from each other, which must not take a comparison of all with all."""
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(3000)}"

    def edited(text, edits):
        text = list(text)
        for at in rng.sample(range(len(text)), edits):
            text[at] = word()
        return text

    base = [word() for _ in range(200)]
    copies = [edited(base, rng.randrange(1, 20)) for _ in range(400)]
    copies += [edited(rng.choice(copies), 2) for _ in range(40)] + [base[:rng.randrange(120, 200)] for _ in range(10)]
    texts = [" ".join(t) for t in copies]
    compared = []
    whole = near_copies.left_to_compare

    def counted(*args):
        pairs = whole(*args)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_copies, "left_to_compare", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_copies.group(docs).collect()}
    groups, _ = plain_groups(texts)
    assert found == dict(enumerate(groups))
    assert len({*groups}) > 100  # all pairs with one of these would be over 40,000
    assert compared[0] < 10 * len(texts)


def test_copies_just_beyond_the_limit_are_told_apart_by_sketches(spark, monkeypatch):
    """Some copies would be linked with the original, which is missing; the other copies were edited in other places."""
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(10**6)}"
    base = [word() for _ in range(150)]

    def edited(edits, places):
        text = list(base)
        for at in rng.sample(places, edits):
            text[at] = word()
        return text

    near, far = range(5, 75, 6), range(77, 140, 6)
    texts = [" ".join(t) for t in [*(edited(rng.randrange(1, 4), near) for _ in range(200)), *(edited(4, far) for _ in range(50))]]
    compared = []
    whole = near_copies.left_to_compare

    def counted(*args):
        pairs = whole(*args)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_copies, "left_to_compare", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_copies.group(docs).collect()}
    assert found == dict(enumerate(plain_groups(texts)[0]))
    assert len({*found.values()}) > 30
    assert compared[0] < 2 * len(texts)  # all pairs with one of the last 50 are over 10,000
