"""Helpers that keep jobs bounded at scale: size-checked broadcasts,
streaming array sums and arrival-time delivery windows."""

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lexicant.functions.arrays import sum_arrays
from lexicant.functions.text import english_stop_words, without_stop_words
from lexicant.operators import vocabulary
from lexicant.operators.bag_model import MeanEmbeddingClassifier
from lexicant.operators.ranking import top_rows
from lexicant.operators.upsert import DELIVERY_SCHEMA, arrival_windows, current_table, merge_delivery
from lexicant.session import broadcast_size, lookup_join, new_workdir, save, spread


def test_sum_arrays_matches_a_plain_sum(spark):
    rows = [(k, [float(k * i + j) for j in range(4)]) for k in range(3) for i in range(50)]
    df = spark.createDataFrame(rows, "k int, v array<double>").repartition(5)
    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(sum_arrays("v").alias("s")).collect()}
    for k in range(3):
        want = [sum(v[j] for kk, v in rows if kk == k) for j in range(4)]
        assert got[k] == pytest.approx(want)


def test_lookup_join_measures_bytes_and_falls_back(spark):
    big = spark.range(100).select((F.col("id") % 7).alias("k"), "id")
    small = spark.createDataFrame([(k, [0.5] * 64) for k in range(7)], "k long, v array<double>")
    n, nbytes = broadcast_size(small)
    assert n == 7 and nbytes >= 7 * 64 * 8
    broad = lookup_join(big, small, "k", "left")
    shuffled = lookup_join(big, small, "k", "left", max_bytes=1024)
    plan = broad._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert sorted(broad.collect()) == sorted(shuffled.collect())
    assert shuffled.count() == 100
    with pytest.raises(ValueError):
        lookup_join(big, small, "k", "right")


def test_arrival_windows_cover_every_row_once(spark):
    base = dt.datetime(2026, 1, 1)
    # Odd rows: equal times, the first and last arrival, a null-free spread.
    times = [base, base, base + dt.timedelta(hours=5), base + dt.timedelta(days=3),
             base + dt.timedelta(days=9), base + dt.timedelta(days=9)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "k int, ingested_at timestamp")
    windows = arrival_windows(df, 3)
    assert len(windows) == 3
    seen = [r["k"] for w in windows for r in df.filter(w).collect()]
    assert sorted(seen) == list(range(len(times)))
    firsts = {r["k"] for r in df.filter(windows[0]).collect()}
    assert {0, 1, 2} <= firsts and 4 not in firsts
    same = spark.createDataFrame([(0, base), (1, base)], "k int, ingested_at timestamp")
    assert sum(same.filter(w).count() for w in arrival_windows(same, 3)) == 2


def test_merged_deliveries_keep_the_latest_arrival(spark):
    t0 = dt.datetime(2026, 2, 1)

    def row(key, label, hours, text="a b"):
        return (key, "pairs_train", None, 7, "p", text, label, t0, t0 + dt.timedelta(hours=hours))

    # Made-up deliveries with a correction, a late row that arrives after a
    # later one, an exact repeat, a null label and a null hypothesis.
    deliveries = [
        [row(1, "neutral", 1), row(2, "entailment", 1), row(2, "entailment", 1)],
        [row(1, "contradiction", 5), row(3, None, 2, text=None)],
        [row(1, "neutral", 3), row(4, "-", 4)],
        [row(2, "Neutral ", 9)],
        [row(3, "entailment", 1)],
    ]
    frames = [spark.createDataFrame(d, DELIVERY_SCHEMA) for d in deliveries]
    target = new_workdir(spark, "store_test")
    for n, f in enumerate(frames):
        merge_delivery(target, f, n)
    merge_delivery(target, frames[1], 1)  # a replay
    merge_delivery(target, frames[1], len(frames))  # the same rows, delivered again
    got = {r["pair_row"]: (r["gold_label"], r["ingested_at"]) for r in current_table(spark, target).collect()}
    everything = [r for d in deliveries for r in d]
    want = {}
    for r in everything:
        if r[0] not in want or r[8] > want[r[0]][1]:
            want[r[0]] = (r[6], r[8])
    assert got == want
    assert current_table(spark, target).count() == 4


def test_top_rows_matches_a_full_sort(spark):
    # Term counts with heavy ties, so the cut falls inside a tie group.
    rows = [(f"t{i:04d}", (i * 7919) % 13) for i in range(900)]
    df = spark.createDataFrame(rows, "term string, tf long").repartition(6)
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    for k in (0, 1, 37, 500, 899, 905):
        top = top_rows(df, k, [F.desc("tf"), F.asc("term")])
        assert sorted(tuple(r) for r in top.collect()) == sorted(ranked[:k])


def test_terms_are_counted_by_hash_and_numbered_by_first_appearance(spark):
    # Late documents bring terms of their own, so both searches find some.
    rows = [(f"d{i:03d}", [f"w{(i * k) % 17}" for k in range(6)] + [f"own{i // 10}"]) for i in range(60)]
    rows.append(("d999", []))
    docs = spark.createDataFrame(rows, "id string, terms array<string>").repartition(5)
    counts = vocabulary.term_counts(docs)
    assert "SortAggregate" not in counts._jdf.queryExecution().executedPlan().toString()
    seen = list(dict.fromkeys(t for _, terms in rows for t in terms))
    want = {t: (k, sum(x.count(t) for _, x in rows), sum(t in x for _, x in rows)) for k, t in enumerate(seen, 1)}
    selected = save(counts, new_workdir(spark, "counts_test"))
    for early in (1, 25, 100):
        placed = vocabulary.with_first_appearance(docs, selected, new_workdir(spark, "places_test"), early_docs=early)
        got = {r["term"]: (r["term_id"], r["tf"], r["df"]) for r in vocabulary.number_terms(placed).collect()}
        assert got == want


def test_selecting_terms_reads_the_corpus_once_for_counts(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def analysed(text):
        reads.add(1)
        return text.split()

    docs = spark.createDataFrame([(i, f"a{i} b c{i % 3}") for i in range(40)], "id long, text string") \
        .withColumn("terms", analysed.asNondeterministic()("text"))
    selected = vocabulary.analysed_terms(docs, new_workdir(spark, "reads_test"), max_features=5)
    selected.count()
    assert reads.value == 40


def test_spread_only_reshuffles_narrow_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000, 1, 1).select(F.col("id").cast("string").alias("id"))
    spread_out = spread(narrow, "id")
    assert spread_out.rdd.getNumPartitions() == cores
    assert sorted(r["id"] for r in spread_out.collect()) == sorted(r["id"] for r in narrow.collect())
    sizes = spread_out.rdd.glom().map(len).collect()
    assert sum(1 for n in sizes if n) > 1
    wide = spark.range(0, 1000, 1, cores + 3)
    assert spread(wide, "id") is wide


def test_stop_words_are_looked_up_in_a_set(spark, capsys):
    rows = spark.createDataFrame([(["not", "a", "good", "good", "film"],), ([],), (None,)], "t array<string>") \
        .select(without_stop_words("t", english_stop_words()).alias("t"))
    assert [r["t"] for r in rows.collect()] == [["good", "good", "film"], [], None]
    rows.explain()
    assert "INSET" in capsys.readouterr().out


def test_scoring_reviews_takes_little_memory():
    kernel = MeanEmbeddingClassifier(50, 1, doc_len=300)
    reviews = pd.DataFrame({"id": "r", "ids": [np.arange(i % 50) for i in range(4000)], "label": 1})
    tracemalloc.start()
    scored = kernel.predict_frame(kernel.init(1), reviews)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(scored) == 4000 and peak < 5_000_000
