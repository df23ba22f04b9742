"""Sentence-pair preparation jobs over a folder of tables.

Inputs are the delivery table ``sentence_pairs`` and a word-vector text file:
``vector_lines``, or ``token_vector_lines``, whose terms keep the attached
punctuation that pair tokens have.  One vocabulary is fitted on the
training source only, limited to words that have a pretrained vector, and
reused for every source.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicant.functions import text as tx
from lexicant.functions.arrays import combine
from lexicant.operators import profiles, vocabulary
from lexicant.operators.encoding import encode_sequences, pad_pairs as pad
from lexicant.operators.pooling import mean_vectors
from lexicant.operators.splitting import sample_batches as draw_batches
from lexicant.operators.tallies import term_tallies
from lexicant.operators.upsert import arrival_windows, current_table, merge_delivery
from lexicant.session import log, new_workdir, read_table, save
from lexicant.sources import pairs as pair_source
from lexicant.sources import vectors as vector_source
from lexicant.sources.datasets import ENCODED_PAIR_SCHEMA, read_dataset, write_dataset

TRAIN_SOURCE = "pairs_train"
DEV_SOURCE = "pairs_dev"
MAX_DF = 0.7
MAX_FEATURES = 20000
PAD_ID, UNKNOWN_ID = 0, 1
DOC_LEN = 20
WORD_VECTORS, TOKEN_VECTORS = "vector_lines", "token_vector_lines"


def current_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivery per ``pair_row``."""
    return pair_source.latest_deliveries(read_table(spark, root, "sentence_pairs"))


def valid_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Valid current pairs: ``id, source, sentence1, sentence2, label, genre``."""
    return pair_source.validate_pairs(current_pairs(spark, root))[0]


def vector_lines(spark: SparkSession, root: str, table: str = WORD_VECTORS) -> DataFrame:
    """The lines of a catalogued word-vector file."""
    return vector_source.table_lines(read_table(spark, root, table))


def word_vectors(lines: DataFrame, wanted: DataFrame) -> tuple[DataFrame, int]:
    """Parsed vectors of the stored terms ``wanted``, and the dimension."""
    dim = vector_source.vector_dimension(lines)
    return vector_source.parse_vectors(lines, dim, wanted)[0], dim


def with_pair_terms(pairs: DataFrame) -> DataFrame:
    """Add ``terms1``, ``terms2``: punctuation-keeping tokens without stop words.

    Pairs that were stored with their terms keep them.
    """
    if {"terms1", "terms2"} <= set(pairs.columns):
        return pairs
    return pairs.withColumns({
        "terms1": tx.without_stop_words(tx.punct_tokens("sentence1")),
        "terms2": tx.without_stop_words(tx.punct_tokens("sentence2")),
    })


def _training_terms(pairs: DataFrame) -> DataFrame:
    """Training pairs with the ``terms`` of both sentences, each pair being one document."""
    return with_pair_terms(pairs.filter(F.col("source") == TRAIN_SOURCE)) \
        .withColumn("terms", F.concat("terms1", "terms2"))


def _selected_terms(pairs: DataFrame) -> DataFrame:
    """Selected training terms, before the vector filter."""
    return vocabulary.analysed_terms(_training_terms(pairs), new_workdir(pairs.sparkSession, "pair_term_stats"),
                                     max_df=MAX_DF, max_features=MAX_FEATURES, tally=term_tallies)


def _numbered(pairs: DataFrame, coverage: DataFrame, path: str) -> DataFrame:
    """Store the terms of ``coverage`` that have a vector, numbered from 2."""
    covered = coverage.filter("has_vector").drop("has_vector")
    placed = vocabulary.with_first_appearance(_training_terms(pairs), covered, f"{path}-early", tally=term_tallies)
    return save(vocabulary.number_terms(placed, start=2), path)


def covered_terms(pairs: DataFrame, lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame, int]:
    """Stored training terms with ``has_vector``, the stored vectors of these terms
    alone, and their dimension.  The vector file is read once."""
    selected = save(_selected_terms(pairs), f"{path}-selected")
    vectors, dim = word_vectors(lines, selected)
    vectors = save(vectors, f"{path}-vectors")
    return save(vocabulary.vector_coverage(selected, vectors), f"{path}-coverage"), vectors, dim


def pair_vocabulary(pairs: DataFrame, lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame, int]:
    """Fit, number (from 2) and store the pair vocabulary; returns it with its
    vectors and their dimension."""
    coverage, vectors, dim = covered_terms(pairs, lines, path)
    vocab = _numbered(pairs, coverage, path)
    if vocab.isEmpty():
        raise vocabulary.EmptyVocabularyError("no selected pair term has a vector")
    return vocab, vectors, dim


def pairs_and_vocabulary(spark: SparkSession, root: str, work: str, vectors_table: str = WORD_VECTORS):
    """``(pairs, vocab, vectors, dim)``: the valid pairs and the training vocabulary.

    The current pairs are stored first with their terms, so that later steps neither look for
    the latest deliveries nor split sentences again.
    """
    pairs = save(with_pair_terms(valid_pairs(spark, root)), f"{work}/pairs")
    return pairs, *pair_vocabulary(pairs, vector_lines(spark, root, vectors_table), f"{work}/vocabulary")


def encode_terms(pairs: DataFrame, vocab: DataFrame, keys: tuple[str, ...] = ("id", "source", "genre", "label")) -> DataFrame:
    """``keys`` and the ids of both sentences' terms, ``ids1, ids2``, with unknown terms as 1."""
    return encode_sequences(pairs, [*keys], {"ids1": "terms1", "ids2": "terms2"}, vocab, unknown_id=UNKNOWN_ID)


def encoded_pairs(spark: SparkSession, root: str, work: str | None = None,
                  vectors_table: str = WORD_VECTORS):
    """Valid pairs of every source encoded with the training vocabulary.

    Returns ``(encoded, vocab, vectors, dim)``; encoded rows are ``id,
    source, genre, label, ids1, ids2`` with unknown terms as 1.
    """
    pairs, vocab, vectors, dim = pairs_and_vocabulary(spark, root, work or new_workdir(spark, "pair_encoding"), vectors_table)
    return encode_terms(pairs, vocab), vocab, vectors, dim


# --- ingestion -------------------------------------------------------------

def read_sentence_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Ingest pair deliveries into a validated pair table with label ids and
    genre; rows whose label is not one of the three classes go to a
    quarantine table.  The valid table is stored by source."""
    work = new_workdir(spark, "pair_table")
    valid, quarantine = pair_source.validate_pairs(current_pairs(spark, root))
    quarantine.write.mode("overwrite").parquet(f"{work}/quarantine")
    return save(valid, f"{work}/pairs", partition_by=["source"]) \
        .select("id", "source", "sentence1", "sentence2", "label", "genre")


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Map current pair labels to class ids (null when unknown) and report
    the unknown labels, with their counts, as errors."""
    work = new_workdir(spark, "label_ids")
    out = save(current_pairs(spark, root).select(
        F.col("pair_row").alias("id"), "gold_label",
        pair_source.label_id("gold_label").alias("label_id")), f"{work}/labels")
    errors = save(out.filter(F.col("label_id").isNull()).groupBy("gold_label").count(),
                  f"{work}/errors")
    # The stored error table holds every unknown label; only the most
    # frequent ones are logged, so a flood of distinct bad labels stays
    # off the driver.
    labels, pairs = errors.agg(F.count("*"), F.sum("count")).first()
    if labels:
        log.error("%d unknown pair labels on %d pairs", labels, pairs)
    for row in errors.orderBy(F.desc("count"), "gold_label").limit(20).collect():
        log.error("unknown pair label %r on %d pairs", row["gold_label"], row["count"])
    return out


def upsert_pair_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Merge pair deliveries into a stored current table keyed by
    ``pair_row``; a later arrival replaces the stored row.

    The delivery table is cut by arrival time into three successive
    deliveries, which are merged in order; the first delivery is then
    replayed, which leaves the table unchanged.
    """
    deliveries = read_table(spark, root, "sentence_pairs")
    target = new_workdir(spark, "pair_current")
    windows = arrival_windows(deliveries, 3)
    for n, w in [*enumerate(windows), (0, windows[0])]:
        merge_delivery(target, deliveries.filter(w), n)
    return current_table(spark, target)


def read_word_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Parse the word-vector file into one vector per word (later lines
    win); lines with a wrong value count are quarantined."""
    work = new_workdir(spark, "word_vectors")
    lines = vector_source.table_lines(read_table(spark, root, "vector_lines"))
    vectors, quarantine = vector_source.parse_vectors(lines)
    quarantine.write.mode("overwrite").parquet(f"{work}/quarantine")
    return save(vectors, f"{work}/vectors")


# --- analyzers and vocabulary ----------------------------------------------

def tokenize_with_punctuation(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of both sentences of every valid pair, punctuation attached."""
    pairs = valid_pairs(spark, root)
    both = F.concat(
        F.transform(tx.punct_tokens("sentence1"), lambda t, i: F.struct(
            F.lit(1).alias("side"), i.alias("pos"), t.alias("token"))),
        F.transform(tx.punct_tokens("sentence2"), lambda t, i: F.struct(
            F.lit(2).alias("side"), i.alias("pos"), t.alias("token"))))
    return pairs.select("id", F.inline(both))


def fit_pair_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Pair vocabulary of the training source, limited to words with a
    pretrained vector and numbered from 2 by first appearance."""
    return pair_vocabulary(valid_pairs(spark, root), vector_lines(spark, root),
                           new_workdir(spark, "pair_vocabulary"))[0]


def embedding_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Selected pair terms and whether each has a pretrained vector."""
    coverage = covered_terms(valid_pairs(spark, root), vector_lines(spark, root), new_workdir(spark, "coverage"))[0]
    return coverage.select("term", "tf", "has_vector")


def embedding_table(spark: SparkSession, root: str) -> DataFrame:
    """Pretrained vectors aligned to pair vocabulary ids, rows 0 and 1 zero."""
    vocab, vectors, dim = pair_vocabulary(valid_pairs(spark, root), vector_lines(spark, root),
                                          new_workdir(spark, "pair_vocabulary"))
    return vocabulary.embedding_table(vocab, vectors, dim)


# --- encoding --------------------------------------------------------------

def encode_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Both sentences of every valid pair as vocabulary ids, unknown terms 1."""
    enc = encoded_pairs(spark, root)[0]
    return enc.select("id", "ids1", "ids2", "label", "genre")


def pad_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Encoded pairs cut or right-padded to 20 ids with clamped lengths."""
    enc = encoded_pairs(spark, root)[0]
    return pad(enc, DOC_LEN).select("id", "ids1", "ids2", "len1", "len2", "label")


def pair_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Encoded pair lengths per source, a pair counting its longer sentence."""
    enc = encoded_pairs(spark, root)[0] \
        .withColumn("length", F.greatest(F.size("ids1"), F.size("ids2")))
    return profiles.length_profile(enc, "length", "source", count_name="n_pairs")


def sample_batches(spark: SparkSession, root: str) -> DataFrame:
    """The 101 training batches of 64 distinct pairs of epoch 0, seed 42."""
    train = valid_pairs(spark, root).filter(F.col("source") == TRAIN_SOURCE).select("id")
    return draw_batches(train, batch_size=64, steps=101, seed=42, epoch=0)


def pair_features(spark: SparkSession, root: str) -> DataFrame:
    """Classifier inputs from mean-embedding sentence vectors, combined by
    concatenation and by element-wise product."""
    enc, vocab, vectors, dim = encoded_pairs(spark, root)
    table = save(vocabulary.embedding_table(vocab, vectors, dim), new_workdir(spark, "embedding"))
    uv = mean_vectors(enc, ["id"], {"u": "ids1", "v": "ids2"}, table, dim)
    modes = F.array(
        F.struct(F.lit("concat").alias("mode"), combine("u", "v", "concat").alias("features")),
        F.struct(F.lit("product").alias("mode"), combine("u", "v", "product").alias("features")))
    return uv.select("id", F.inline(modes))


def store_pair_dataset(current: DataFrame, lines: DataFrame, work: str) -> DataFrame:
    """Prepare the pairs ``current`` with the word-vector ``lines`` under ``work``.

    Sets pairs with unknown labels aside, fits the
    vocabulary on the training source limited to words with vectors,
    encodes every valid pair, and stores: the encoded pairs by source, the
    aligned embedding table, a coverage report and a length profile per
    source.  Returns the encoded pairs.
    """
    spark = current.sparkSession
    valid, quarantine = pair_source.validate_pairs(current)
    quarantine.write.mode("overwrite").parquet(f"{work}/quarantine")
    valid = save(with_pair_terms(valid), f"{work}/valid", partition_by=["source"])
    coverage, vectors, dim = covered_terms(valid, lines, f"{work}/terms")
    vocab = _numbered(valid, coverage, f"{work}/vocabulary")
    report = coverage.agg(F.count(F.lit(1)).alias("selected"),
                          F.sum(F.col("has_vector").cast("int")).alias("kept")).first()
    log.info("pair vocabulary: %s selected terms, %s with a vector", report["selected"],
             report["kept"])
    spark.createDataFrame([(json.dumps({
        "analyzer": "word", "token_pattern": tx.PUNCT_TOKEN, "stop_words": list(tx.STOP_WORDS),
        "max_df": MAX_DF, "max_features": MAX_FEATURES, "padding_id": PAD_ID,
        "unknown_id": UNKNOWN_ID, "dim": dim}),)], "settings string") \
        .write.mode("overwrite").text(f"{work}/analyzer")
    save(vocabulary.embedding_table(vocab, vectors, dim), f"{work}/embedding")
    enc = encode_sequences(valid, ["id", "source", "genre", "label"],
                           {"ids1": "terms1", "ids2": "terms2"}, vocab, unknown_id=UNKNOWN_ID)
    write_dataset(enc.select("id", "source", "genre", "label", "ids1", "ids2"),
                  f"{work}/encoded", partition_by="source")
    stored = read_dataset(spark, f"{work}/encoded", ENCODED_PAIR_SCHEMA)
    save(profiles.length_profile(stored.withColumn("length", F.greatest(F.size("ids1"),
                                                                           F.size("ids2"))),
                                 "length", "source", count_name="n_pairs"),
         f"{work}/length_profile")
    return stored


def prepare_pair_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Whole pair preparation from the delivery table and the catalogued vectors."""
    return store_pair_dataset(current_pairs(spark, root), vector_lines(spark, root), new_workdir(spark, "pair_dataset"))


def prepare_pair_files(spark: SparkSession, pairs: str, vectors: str) -> DataFrame:
    """Whole pair preparation from files: the folder ``pairs`` of tab-separated files,
    one folder per source, and the word-vector text file ``vectors``.

    Vector lines that cannot be read are set aside with their place in the file.
    """
    work = new_workdir(spark, "pair_files")
    lines = vector_source.read_vector_file(spark, vectors)
    vector_source.parse_vectors(lines)[1].write.mode("overwrite").parquet(f"{work}/vector_quarantine")
    # Files with line breaks inside records are read once, by one task each.
    current = save(pair_source.read_pair_files(spark, pairs), f"{work}/read")
    return store_pair_dataset(current, lines, work)
