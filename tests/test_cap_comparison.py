"""Vocabulary caps compared over n-gram ranges, from frequent terms alone."""

from pyspark.sql import functions as F

from lexicant.plans.documents import range_totals, vocabulary_cap_comparison

# Made up for the test: term, length, occurrences, documents.  "of" is too common to be kept.
STATS = [("of", 1, 90, 9), ("cat", 1, 7, 3), ("dog", 1, 7, 2), ("owl", 1, 2, 1), ("ant", 1, 1, 1), ("cat sat", 2, 7, 2),
         ("dog ran", 2, 3, 2), ("owl flew", 2, 1, 1), ("the cat sat", 3, 1, 1), ("dog ran off", 3, 5, 2)]


def test_least_frequency_keeps_every_candidate(spark):
    stats = spark.createDataFrame(STATS, "term string, n int, tf long, df long")
    for cap in (1, 3, 4, 6, 50):
        found = {r["hi"]: (r["total"], r["least_tf"]) for r in range_totals(stats, F.col("df") > 5, 3, cap).collect()}
        for hi in (1, 2, 3):
            kept = sorted((tf for _, n, tf, df in STATS if n <= hi and df <= 5), reverse=True)
            assert found[hi] == (sum(tf for _, n, tf, _ in STATS if n <= hi), kept[:cap][-1])


def test_a_corpus_without_training_words(spark, tmp_path):
    files = [("reviews/train/pos/1.txt", "a ?\n"), ("reviews/train/neg/2.txt", ""), ("reviews/test/pos/3.txt", "good film")]
    spark.createDataFrame(files, "file_path string, content string").write.parquet(f"{tmp_path}/review_files.parquet")
    rows = sorted(map(tuple, vocabulary_cap_comparison(spark, str(tmp_path)).collect()))
    assert rows == [(f"1-{hi}", cap, 0, None) for hi in (1, 2, 3) for cap in (20000, 50000, 100000)]
