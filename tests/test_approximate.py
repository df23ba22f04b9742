"""Jobs without an exact reference query, checked against brute-force
computations over the same tables: the sketches against exact counts, the
split against its size and determinism laws, and the n-gram logistic model
against held-out accuracy."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexicant.functions import text as tx
from lexicant.plans import documents, training


def test_approx_length_profile_ranks(spark, mid):
    got = {r["split"]: r for r in documents.approx_length_profile(spark, mid).collect()}
    enc = documents.encoded_corpus(spark, mid).select("split", F.size("ids").alias("n"))
    lengths = {}
    for r in enc.collect():
        lengths.setdefault(r["split"], []).append(r["n"])
    assert set(got) == set(lengths)
    for split, values in lengths.items():
        values.sort()
        row = got[split]
        assert row["n_docs"] == len(values) and row["max_len"] == values[-1]
        for q, est in ((0.5, row["median_len"]), (0.95, row["p95_len"])):
            ranks = [i for i, v in enumerate(values) if v == est]
            assert ranks, (split, q, est)
            target = q * len(values)
            assert min(abs(i - target) for i in ranks) <= 0.01 * len(values) + 1


def test_approx_top_terms_bounds(spark, mid):
    got = {r["term"]: r["est_tf"] for r in documents.approx_top_terms(spark, mid).collect()}
    docs = documents.with_terms(documents.train_rows(spark, mid))
    tf = Counter(r["t"] for r in docs.select(F.explode("terms").alias("t")).collect())
    total = sum(tf.values())
    e = 0.001 * total
    kth = sorted(tf.values(), reverse=True)[99]
    assert len(got) == 100
    for term, est in got.items():
        assert abs(est - tf[term]) <= e, term
        assert tf[term] >= kth - 2 * e, term
    for term, count in tf.items():
        if count > kth + 2 * e:
            assert term in got, term


def test_approx_distinct_terms_error(spark, mid):
    got = {(r["split"], r["n"]): r["n_distinct_est"]
           for r in documents.approx_distinct_terms(spark, mid).collect()}
    tokens = tx.without_stop_words(tx.word_tokens("text"))
    grams = documents.corpus(spark, mid).select("split", F.inline(tx.word_ngrams(tokens, 1, 3)))
    exact = {(r["split"], r["n"]): r["d"] for r in
             grams.groupBy("split", "n").agg(F.countDistinct("term").alias("d")).collect()}
    assert set(got) == set(exact)
    for key, d in exact.items():
        assert abs(got[key] - d) <= 0.02 * d, (key, got[key], d)


def test_split_train_val_is_exact_and_repeatable(spark, mid):
    first = {r["id"]: r["split"] for r in documents.split_train_val(spark, mid).collect()}
    again = {r["id"]: r["split"] for r in documents.split_train_val(spark, mid).collect()}
    folder = {r["id"] for r in documents.train_rows(spark, mid).select("id").collect()}
    assert first == again
    assert set(first) == folder
    assert sum(v == "train" for v in first.values()) == (4 * len(folder)) // 5
    assert set(first.values()) <= {"train", "val"}


def test_ngram_logistic_beats_majority_on_held_out_rows(spark, mid):
    preds = training.train_ngram_logistic(spark, mid).collect()
    ids = [r["id"] for r in preds]
    assert len(ids) == len(set(ids))
    labels = [r["label"] for r in preds]
    majority = max(sum(labels), len(labels) - sum(labels)) / len(labels)
    accuracy = sum(r["prediction"] == r["label"] for r in preds) / len(preds)
    assert accuracy >= majority + 0.1
    assert all(r["prediction"] == int(r["probability"] > 0.5) for r in preds)


def test_resumed_training_repeats_the_uninterrupted_run(spark, small):
    whole = sorted(tuple(r) for r in training.train_document_classifier(spark, small).collect())
    resumed = training.resume_training(spark, small).orderBy("epoch").collect()
    assert [r["resumed"] for r in resumed] == [r["epoch"] > 4 for r in resumed]
    assert [r["epoch"] for r in resumed] == list(range(10))
    for a, b in zip(whole, resumed):
        assert a[0] == b["epoch"]
        assert a[1] == pytest.approx(b["train_acc"], abs=1e-12)
        assert a[2] == pytest.approx(b["val_acc"], abs=1e-12)
