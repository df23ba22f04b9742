"""Small hand-computed examples of the analyzers, vocabularies, encoders,
scoring and run analytics.  All texts here are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from lexicant.functions import text as tx
from lexicant.operators import runs, scoring, vocabulary
from lexicant.operators.encoding import encode_sequences, pad_documents, pad_pairs
from lexicant.sources import vectors as vector_source
from lexicant.session import new_workdir


def values(df, col):
    return [r[col] for r in df.collect()]


def test_tokenizers(spark):
    df = spark.createDataFrame([("It's a GREAT film,<br />10/10 café_x",)], "text string")
    words = df.select(tx.word_tokens("text").alias("t")).first()["t"]
    assert words == ["it", "great", "film", "br", "10", "10", "café_x"]
    punct = df.select(tx.punct_tokens("text").alias("t")).first()["t"]
    assert punct == ["it's", "a", "great", "film,<br", "/>10/10", "café_x"]


def test_word_and_char_ngrams(spark):
    df = spark.createDataFrame([(["good", "bad", "plot"], "Ab  cd", "ab")],
                               "toks array<string>, text string, word string")
    grams = df.select(tx.grams_terms(tx.word_ngrams("toks", 1, 2)).alias("g")).first()["g"]
    assert grams == ["good", "bad", "plot", "good bad", "bad plot"]
    assert df.select(tx.word_ngrams(F.array(F.lit("good"), F.lit("bad")), 3, 3).alias("g")) \
        .first()["g"] == []
    chars = df.select(tx.grams_terms(tx.char_ngrams("text", 3, 3)).alias("g")).first()["g"]
    assert chars == ["ab ", "b c", " cd"]
    wb = df.select(tx.grams_terms(tx.char_wb_ngrams("word", 3, 5)).alias("g")).first()["g"]
    assert wb == [" ab", "ab ", " ab "]
    empty = spark.createDataFrame([("",), (None,)], "text string")
    assert values(empty.select(tx.char_wb_ngrams("text").alias("g")), "g") == [[], []]


def test_pair_worked_example(spark):
    lines = spark.createDataFrame(list(enumerate([
        "6 2", "dog 9 9", "cat 0 1", "Moves 2 2", "runs 1 1", "sleeps 3 3", "dog 1 0",
        "short 1"])), "line_no long, line string")
    vecs, quarantine = vector_source.parse_vectors(vector_source.table_lines(lines))
    assert values(quarantine, "line") == ["short 1"]
    stop = ["a", "the"]
    pairs = spark.createDataFrame([
        (0, "A dog runs.", "The dog moves", 0),
        (1, "A cat sleeps", "The dog runs.", 2),
        (2, "cat runs", "a", 1)], "id long, sentence1 string, sentence2 string, label int") \
        .withColumns({"terms1": tx.without_stop_words(tx.punct_tokens("sentence1"), stop),
                      "terms2": tx.without_stop_words(tx.punct_tokens("sentence2"), stop)}) \
        .withColumn("terms", F.concat("terms1", "terms2"))
    stats = vocabulary.term_statistics(pairs)
    selected = vocabulary.select_terms(stats, 3, 0.7, 5)
    coverage = {r["term"]: r["has_vector"] for r in
                vocabulary.vector_coverage(selected, vecs).collect()}
    assert coverage == {"dog": True, "cat": True, "runs.": False, "moves": False, "runs": True}
    vocab = vocabulary.number_terms(
        vocabulary.vector_coverage(selected, vecs).filter("has_vector").drop("has_vector"), 2)
    assert {r["term"]: r["term_id"] for r in vocab.collect()} == {"dog": 2, "cat": 3, "runs": 4}
    table = {r["term_id"]: list(r["vector"]) for r in
             vocabulary.embedding_table(vocab, vecs, 2).collect()}
    assert table == {0: [0, 0], 1: [0, 0], 2: [1, 0], 3: [0, 1], 4: [1, 1]}
    enc = encode_sequences(pairs, ["id", "label"], {"ids1": "terms1", "ids2": "terms2"}, vocab,
                           unknown_id=1)
    got = {r["id"]: (r["ids1"], r["ids2"], r["len1"], r["len2"])
           for r in pad_pairs(enc, 3).collect()}
    assert got == {0: ([2, 1, 0], [2, 1, 0], 2, 2), 1: ([3, 1, 0], [2, 1, 0], 2, 2),
                   2: ([3, 4, 0], [0, 0, 0], 2, 1)}


def test_empty_vocabulary_raises(spark):
    docs = spark.createDataFrame([("1", ["x"]), ("2", ["x"])], "id string, terms array<string>")
    with pytest.raises(vocabulary.EmptyVocabularyError):
        vocabulary.fit_vocabulary(docs, new_workdir(spark, "test_empty"), max_df=0.5)


def test_checkpoints_and_summary(spark):
    hist = spark.createDataFrame([("r", e, a) for e, a in ((0, 0.5), (2, 0.7), (4, 0.7), (5, 0.6))]
                                 + [("s", 0, None), ("s", 1, 0.2)],
                                 "run_id string, epoch int, val_acc double")
    cps = sorted((r["run_id"], r["epoch"]) for r in runs.checkpoint_epochs(hist).collect())
    assert cps == [("r", 0), ("r", 2), ("s", 1)]
    summ = {r["run_id"]: tuple(r)[1:] for r in runs.run_summary(hist).collect()}
    assert summ["r"] == (0.7, 2, 5, 0.6)
