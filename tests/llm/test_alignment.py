"""Token alignment against a plain version that walks through each document."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from barflow.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def byte_of_symbol():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def plain_version(texts):
    """Per text: numbers of tokens, groups and links, best links, summed counts, and the groups' digest."""
    a, b = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    symbols, counts, found = byte_of_symbol(), Counter(), []
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spelled = ([bytes(symbols[c] for c in a.id_to_token(i)) for i in ids[0]],
                   [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(b.id_to_piece, ids[1])])
        if not text or {b"".join(s) for s in spelled} != {(" " + text).encode()}:
            found.append(None)
            continue
        ends = [[sum(map(len, s[:i + 1])) for i in range(len(s))] for s in spelled]
        groups, at = [], -1
        for end in sorted({*ends[0]} & {*ends[1]}):
            groups.append([[i for i, e in zip(own, place) if at < e <= end] for own, place in zip(ids, ends)])
            at = end
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        counts.update(links.keys())
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        found.append((len(ids[0]), len(ids[1]), len(groups), links, hashlib.sha256(written.encode()).hexdigest()))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return [(*f[:3], f[3].total(), sum(n for p, n in f[3].items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in f[3].items()), f[4])
            if f else (0, 0, 0, 0, 0, 0, "") for f in found]


@pytest.fixture(scope="module")
def vocabularies():
    return alignment.Vocabularies.read(FOLDER)


def test_measures_equal_the_plain_version(spark, vocabularies):
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice("token Zeitgeist naïve  double<s> 日本語 🙂 antidisestablishmentarianism x=1; \n\n".split(" ")) for _ in range(n))
    texts = ["", None, "one", "one", "one", " ", "  two  spaces ", "a▁b", "<|endoftext|> </s> <0x41>", "x" * 700, "\x00\t\r\n", "A" + "é" * 90] + [prose(40) for _ in range(20)]
    texts += [texts[-1]] * 30
    docs = spark.createDataFrame([(i, t, 7, 8) for i, t in enumerate(texts)], "doc_id long, text string, slice int, digest int")
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.measure(docs, vocabularies).collect()}
    assert [found[i] for i in range(len(texts))] == plain_version([t or "" for t in texts])


def test_tables_without_rows_or_tokens(spark, vocabularies):
    docs = spark.createDataFrame([(1, "▁"), (1, "▁"), (None, None), (None, "")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in alignment.measure(docs, vocabularies).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 4
    assert alignment.measure(docs.limit(0), vocabularies).count() == 0
