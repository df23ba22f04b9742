"""Character n-grams as rows, counts and ids, against plain Python."""

import pyarrow as pa

from lexicant.functions import text as tx

# Made up for the test: longer than a piece, outside the basic plane, short, empty, and repeated.
TEXTS = {"b": "the cat sat on the mat, the cat sat " * 3, "a": "zoë \U0001F600\U0001F601 naïve " * 4 + "x", "c": "ab",
         "d": "", "e": "the", "f": "the cat"}


def grams(text, lo=3, hi=6):
    return [(n, p, text[p:p + n]) for n in range(lo, hi + 1) for p in range(len(text) - n + 1)]


def test_rows_of_long_texts(spark):
    docs = spark.createDataFrame([(k, t) for k, t in TEXTS.items() if len(t) >= 3], "id string, text string")
    rows = tx.gram_rows(docs, "text", 3, 6).collect()
    assert sorted(map(tuple, rows)) == sorted((k, *g) for k, t in TEXTS.items() for g in grams(t))
    assert "transform" not in tx.gram_rows(docs, "text", 3, 6)._jdf.queryExecution().toString()  # no list of all grams
