"""N-gram datasets against n-grams built in plain Python."""

import re

from lexicant.functions.text import STOP_WORDS
from lexicant.plans import documents


def grams(units, lo, hi, sep):
    return [sep.join(units[i:i + n]) for n in range(lo, hi + 1) for i in range(len(units) - n + 1)]


def test_encoded_ngrams(spark, small):
    corpus = {r["id"]: r for r in documents.corpus(spark, small).collect()}
    terms = {"word": dict(documents.fit_ngram_vocabulary(spark, small).select("term", "term_id").collect()),
             "char": dict(documents.fit_char_vocabulary(spark, small).select("term", "term_id").collect())}
    rows = documents.prepare_ngram_datasets(spark, small).collect()
    assert len(rows) == 2 * len(corpus)
    for r in rows:
        source = corpus[r["id"]]
        text = source["text"].lower()
        if r["analyzer"] == "word":
            units = [w for w in re.findall(r"\w{2,}", text) if w not in STOP_WORDS]
            found = grams(units, 1, 3, " ")
        else:
            found = grams(list(re.sub(r"\s{2,}", " ", text)), 3, 6, "")
        known = terms[r["analyzer"]]
        assert r["ids"] == [known[g] for g in found if g in known]
        assert (r["split"], r["label"]) == (source["split"], source["label"])
