"""Lookups on Arrow batches give what joins give, and exchange nothing."""

import numpy as np
import pytest

from lexicant.operators import encoding, lookup, pooling
from lexicant.plans import documents
from lexicant.session import new_workdir, save

ROWS = [("a", ["x", "y", "x", "?"], ["z"]), ("b", [], ["?", "?"]), ("c", None, []), ("d", ["?"], ["y"] * 500),
        ("e", ["y", None, "x"], ["É"])]


@pytest.fixture()
def tables(spark):
    docs = spark.createDataFrame(ROWS, "id string, s array<string>, t array<string>").repartition(3)
    vocab = spark.createDataFrame([("x", 2), ("y", 3), ("É", 5)], "term string, term_id int")
    return docs, save(vocab, new_workdir(spark, "lookup_vocabulary"))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("unknown", [None, 1])
def test_ids_are_those_of_a_join(tables, unknown):
    docs, vocab = tables
    docs = docs.filter("id <> 'e'")  # a join cannot tell a null term from an empty list
    args = (["id"], {"a": "s", "b": "t"}, vocab, unknown)
    assert sorted(encoding.encode_sequences(docs, *args).collect()) == sorted(encoding.join_sequences(docs, *args).collect())


def test_a_slice_of_a_batch_is_encoded_like_the_whole(tables):
    docs, vocab = tables
    got = {r.id: r.a for r in encoding.encode_sequences(docs.orderBy("id").offset(1), ["id"], {"a": "s"}, vocab).collect()}
    assert got == {"b": [], "c": [], "d": [], "e": [3, 2]}


def test_encoding_documents_exchanges_nothing(spark, small, monkeypatch):
    vocab = documents.fit_vocabulary(spark, small)
    encoded = documents.encoded_corpus(spark, small, vocab)
    assert "Exchange" not in plan(encoded)
    want = sorted(encoded.collect())
    monkeypatch.setattr(lookup, "MAX_TERMS", 1)  # a vocabulary that no task may hold is joined
    joined = documents.encoded_corpus(spark, small, vocab)
    assert "Exchange" in plan(joined) and sorted(joined.collect()) == want


def test_means_are_those_of_a_join(spark, tables, monkeypatch):
    docs, vocab = tables
    table = save(spark.createDataFrame([(0, [0.0, 0.0]), (2, [1.0, 2.0]), (3, [0.5, -4.0])],
                                       "term_id int, vector array<float>"), new_workdir(spark, "lookup_vectors"))
    ids = save(encoding.encode_sequences(docs, ["id"], {"a": "s", "b": "t"}, vocab, 9), new_workdir(spark, "lookup_ids"))
    args = (["id"], {"u": "a", "v": "b"}, table, 2)
    monkeypatch.setattr(lookup, "MAX_VALUES", 6)  # fewer than the longest list has
    got = pooling.mean_vectors(ids, *args)
    assert "Exchange" not in plan(got)
    for r, s in zip(sorted(got.collect()), sorted(pooling.join_mean_vectors(ids, *args).collect()), strict=True):
        assert r.id == s.id and r.u == pytest.approx(s.u) and r.v == pytest.approx(s.v)


def test_segments_are_added_up_whatever_is_held_at_once(monkeypatch):
    rng = np.random.default_rng(4)
    matrix, lengths = rng.standard_normal((50, 3)), rng.integers(0, 9, 40)
    bounds, ids = np.concatenate([[0], np.cumsum(lengths)]), rng.integers(0, 50, lengths.sum())
    want = [matrix[ids[a:b]].mean(axis=0) if b > a else np.zeros(3) for a, b in zip(bounds, bounds[1:])]
    for most in (1, 30, 10_000):
        monkeypatch.setattr(lookup, "MAX_VALUES", most)
        assert np.allclose(lookup.segment_means(ids, bounds, matrix), want)
