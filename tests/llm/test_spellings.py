"""Spelling variants against comparing all pairs of words.  All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lexicant.llm import spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return a != b and len(b) - len(a) < 2 and any(
        a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b)))


def plain_variants(texts):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in runs.items() if len(w) >= 5 and k >= 3}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    top = {w: min(x, key=lambda v: (-n[v], v)) for w, x in near.items() if x}
    form = {w: v for w, v in top.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def made_up_texts():
    rng = random.Random(2)
    words = {"".join(rng.choice("abÉé×") for _ in range(rng.randrange(4, 9))) for _ in range(300)}
    words |= {"x" * 5000, "x" * 4999, "x" * 2500 + "y" + "x" * 2499, "aaaaa", "aaaaaa", "aaaaaaa"}
    texts = [" ".join([w, w.upper() if w.isascii() else w] * rng.choice([1, 2, 3, 7, 20])) for w in sorted(words)]
    return [*texts, None, "", "one-two", " 12 ", "Ünder ünder Ünder"]


@pytest.mark.parametrize("tile", [512, 7])
def test_variants_are_those_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spellings.tiles, "__defaults__", (tile,))  # many words of a third, in blocks of few
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "own", 1) for t in texts], "text string, word string, n long").repartition(4)
    rows = spellings.spelling_variants(docs).collect()
    assert len(rows) == len({r.word for r in rows})
    assert {tuple(r) for r in rows} == plain_variants(texts)


def test_forms_that_follow_each_other_share_a_root(spark):
    counts = {"abcdefg": 300, "abcdefx": 120, "abcdeyx": 50, "abcdzyx": 20, "abcuzyx": 8, "abvuzyx": 3}
    docs = spark.createDataFrame([(" ".join([w] * n),) for w, n in counts.items()], "text string")
    assert {r.root for r in spellings.spelling_variants(docs).collect()} == {"abcdefg"}
    assert spellings.spelling_variants(docs.limit(0)).count() == 0
