"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from barflow.llm import bpe
from barflow.llm.token_counts import TokenCounter, count_tokens

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.VOCABULARY)


def test_counts_equal_the_tokenizers_library(spark, odd_documents, odd_texts):
    library = Tokenizer.from_file(VOCABULARY)
    length = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    vocabulary = bpe.read_vocabulary(VOCABULARY)
    found = {r["doc_id"]: r["n_tokens"] for r in count_tokens(odd_documents, vocabulary).collect()}
    assert found == {i: length(t) for i, t in odd_texts}
    rng = random.Random(2)
    known = [*vocabulary["model"]["vocab"]]
    texts = ["".join(rng.choice(known).replace(bpe.END, rng.choice(["", " ", "\n", "'s "])) for _ in range(30)) for _ in range(2000)]
    texts += ["<|endoftext|><|startoftext|> x", "İstanbul ΑΣ ﬁ", " "]
    assert TokenCounter(vocabulary).count(texts).tolist() == [*map(length, texts)]
    assert count_tokens(odd_documents.limit(0), vocabulary).count() == 0
