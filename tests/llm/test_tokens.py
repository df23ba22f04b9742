"""Token ids equal those that the tokenizer gives for whole texts.  All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from lexicant.llm import bpe

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json")]
# Pieces whose tokens depend on what stands beside them, in letters, marks, blanks and control strings.
PIECES = ["a", "b", "the", "ing", "'s", "'re", "'", "!", "  ", " ", "\n", "é", "é", "̣", "İ", "Σ", "7", "42",
          "<|endoftext|>", "<|", "|>", "endof", "😀", "漢字", "한", "한", "\x1c", "　", "ofthe"]


def made_up(rng: random.Random, n: int) -> str:
    some = rng.sample(PIECES, rng.randrange(2, len(PIECES)))
    return "".join(rng.choice(some) for _ in range(n))


@pytest.mark.parametrize("file", FILES)
def test_joined_parts_equal_the_whole(file):
    known = bpe.codec(open(file).read())
    rng = random.Random(5)
    for _ in range(400):
        text = made_up(rng, rng.choice([3, 30, 300]))
        want = known.library.encode(text, add_special_tokens=False).ids
        parts = bpe.halves(text, rng.choice([2, 11, 90]))
        assert "".join(parts) == text
        assert known.join_all(list(zip(parts, known.encode(parts)))).tolist() == want
        assert known.encode([text, "", text])[2].tolist() == want
        assert known.decode(np.array(want, dtype="<u4")) == known.library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("file", FILES)
def test_documents(spark, file):
    rng = random.Random(6)
    texts = [None, "", " \n", "a", "same text", "same text", "w" * 5000, *[made_up(rng, 400) for _ in range(20)]]
    rows = [(i if i else None, t, "own", "own") for i, t in enumerate(texts)] + [(5, "another of that id", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, row string").repartition(3)
    definition = bpe.load(spark, file)
    found = bpe.encode_texts(docs, definition, longest=100)
    library = bpe.codec(definition.value).library
    want = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id or -1, np.array(ids, dtype="<u4").tobytes(), library.decode(ids, skip_special_tokens=False)))
    assert sorted((r.doc_id or -1, bytes(r.ids), r.decoded) for r in found.collect()) == sorted(want)
    assert bpe.encode_texts(docs.limit(0), definition).count() == 0
