"""Terms of pairs: found, stored and counted once."""

from pyspark.sql import functions as F

from lexicant.functions import text as tx
from lexicant.operators import vocabulary
from lexicant.operators.tallies import term_tallies
from lexicant.plans import pairs
from lexicant.session import new_workdir


def test_batch_tallies_equal_counts_by_term(spark):
    docs = spark.createDataFrame([(3, ["b", "a", "b"]), (1, []), (2, ["c", "b"]), (9, ["a"])], "id long, terms array<string>").repartition(3)
    got = term_tallies(docs).groupBy("term").agg(F.sum("tf"), F.sum("df"), F.min(F.struct("first_id", "first_pos")))
    assert sorted((t, tf, df, *first) for t, tf, df, first in got.collect()) == [("a", 2, 2, 3, 1), ("b", 3, 2, 2, 1), ("c", 1, 1, 2, 0)]
    assert sorted(map(tuple, vocabulary.term_counts(docs).collect())) == [("a", 2, 2), ("b", 3, 2), ("c", 1, 1)]


def test_faster_token_runs_are_the_same(spark):
    texts = ["Don't stop.", "été2x naïve—\"quoted\" N/A", "\tx\x7fy ", "", "日本語abc！？ 😀a", "a" * 5000 + "é!" * 5000, None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    want = F.regexp_extract_all(tx.lowered("text"), F.lit(tx.PUNCT_TOKEN), 0)
    assert df.filter(~(tx.punct_tokens("text") == want)).isEmpty()


def test_sentences_are_split_once(spark, small):
    pairs.encoded_pairs(spark, small, work := new_workdir(spark, "split_once"))
    stored = spark.read.parquet(f"{work}/pairs")
    again = stored.drop("terms1", "terms2")
    assert pairs.with_pair_terms(stored) is stored
    assert pairs.with_pair_terms(again).select("id", "terms1", "terms2").exceptAll(stored.select("id", "terms1", "terms2")).isEmpty()
