"""Document preparation jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the tables
(``review_files.parquet`` ...) and returns its result DataFrame.  Jobs whose
output must be stored write it under a fresh folder in the shared
checkpoint location and return the stored table.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicant.functions import text as tx
from lexicant.operators import profiles, vocabulary
from lexicant.operators.char_grams import encode_char_grams, tallies
from lexicant.operators.encoding import encode_sequences, pad_documents as pad
from lexicant.operators.lookup import term_table
from lexicant.operators.ranking import top_rows
from lexicant.operators.splitting import split_exact
from lexicant.session import log, lookup_join, new_workdir, read_table, save, spread
from lexicant.sources import reviews
from lexicant.sources.datasets import read_dataset, write_dataset

# Vocabulary settings of the document pipeline.
MAX_DF = 0.7
MAX_FEATURES = 20000
SEED = 42
DOC_LEN = 300


def corpus(spark: SparkSession, root: str) -> DataFrame:
    """The labelled review corpus ``id, text, label, split``, spread over
    the cluster's cores when the table is stored in fewer parts."""
    return spread(reviews.review_corpus(read_table(spark, root, "review_files")), "id")


@dataclass(frozen=True)
class Analyzer:
    """What counts as a term: word n-grams without stop words (``word``), or
    sliding character n-grams (``char``), of lengths ``lo`` to ``hi``."""

    kind: str = "word"
    lo: int = 1
    hi: int = 1
    max_features: int = MAX_FEATURES
    stop_words: tuple[str, ...] = tx.STOP_WORDS

    def __post_init__(self):
        if self.kind not in ("word", "char"):
            raise ValueError(f"unknown analyzer {self.kind!r}")

    def terms(self, docs: DataFrame) -> DataFrame:
        """Add ``terms``, by length and then position."""
        if self.kind == "char":
            return docs.withColumn("terms", tx.grams_terms(tx.char_ngrams("text", self.lo, self.hi)))
        return with_ngrams(docs, self.lo, self.hi, self.stop_words)

    def fit(self, docs: DataFrame, path: str) -> DataFrame:
        """Fit and store the vocabulary of the texts of ``docs``."""
        if self.kind == "char":
            return vocabulary.fit_vocabulary(docs, path, max_df=MAX_DF, max_features=self.max_features,
                                             tally=lambda part: tallies(part, self.lo, self.hi))
        return vocabulary.fit_vocabulary(self.terms(docs), path, max_df=MAX_DF, max_features=self.max_features)

    def encode(self, docs: DataFrame, keys: list[str], vocab: DataFrame) -> DataFrame:
        """``keys`` and ``ids``: the known terms of each text, in order."""
        if self.kind == "char" and (table := term_table(vocab)) is not None:
            return encode_char_grams(docs, keys, table, self.lo, self.hi)
        return encode_sequences(self.terms(docs), keys, {"ids": "terms"}, vocab)

    def settings(self) -> dict:
        words = self.kind == "word"
        return {"analyzer": self.kind, "ngram_range": [self.lo, self.hi], "max_df": MAX_DF,
                "max_features": self.max_features, "lowercase": True,
                "stop_words": list(self.stop_words) if words else [],
                "token_pattern": tx.WORD_TOKEN if words else None, "padding_id": 0, "first_id": 1}


WORDS = Analyzer()
WORD_NGRAMS = Analyzer("word", 1, 3, max_features=50000)
CHAR_NGRAMS = Analyzer("char", 3, 6)


def with_terms(docs: DataFrame, stop_words=tx.STOP_WORDS) -> DataFrame:
    """Add ``terms``: word tokens with stop words removed."""
    return docs.withColumn("terms", tx.without_stop_words(tx.word_tokens("text"), stop_words))


def with_ngrams(docs: DataFrame, lo: int, hi: int, stop_words=tx.STOP_WORDS) -> DataFrame:
    """Add ``terms``: word lo- to hi-grams over stop-word-free tokens."""
    tokens = tx.without_stop_words(tx.word_tokens("text"), stop_words)
    return docs.withColumn("terms", tx.grams_terms(tx.word_ngrams(tokens, lo, hi)))


def n_train_of(n_rows: int) -> int:
    """Training rows of a split: four fifths of the rows, rounded down."""
    return (4 * n_rows) // 5


def train_rows(spark: SparkSession, root: str) -> DataFrame:
    return corpus(spark, root).filter(F.col("split") == "train")


# --- ingestion -------------------------------------------------------------

def load_review_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Read review files into a labelled corpus (first line as text) and
    store it partitioned by split."""
    out = new_workdir(spark, "review_corpus")
    return save(corpus(spark, root), out, partition_by=["split"])


def union_corpora(spark: SparkSession, root: str) -> DataFrame:
    """Concatenate the positive and negative training folders, each read as
    its own corpus, keeping every row."""
    files = read_table(spark, root, "review_files")
    return reviews.union_corpora([reviews.folder_corpus(files, "train/pos"),
                                  reviews.folder_corpus(files, "train/neg")])


def split_train_val(spark: SparkSession, root: str) -> DataFrame:
    """Split training-folder reviews into exactly n_train training rows and
    a validation rest, by seeded hashing of the id; stores both splits."""
    train = train_rows(spark, root).select("id")
    split = split_exact(train, n_train_of(train.count()), seed=SEED)
    return save(split, new_workdir(spark, "train_val_split"), partition_by=["split"])


# --- analyzers -------------------------------------------------------------

def _positions(df: DataFrame, array_col: str, name: str) -> DataFrame:
    return df.select("id", F.posexplode(array_col)) \
        .select("id", F.col("pos").cast("int"), F.col("col").alias(name))


def tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased word tokens of every review, with positions."""
    return _positions(corpus(spark, root).withColumn("t", tx.word_tokens("text")), "t", "token")


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Word tokens of every review without stop words, renumbered."""
    return _positions(with_terms(corpus(spark, root)), "terms", "token")


def word_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Word 1- to 3-grams of every review over stop-word-free tokens."""
    tokens = tx.without_stop_words(tx.word_tokens("text"))
    return corpus(spark, root).select("id", F.inline(tx.word_ngrams(tokens, 1, 3))) \
        .select("id", "n", "pos", F.col("term").alias("ngram"))


def char_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Character 3- to 6-grams of every review after white-space folding."""
    texts = corpus(spark, root).select("id", tx.normalized_chars("text").alias("text"))
    return tx.gram_rows(texts.filter(F.char_length("text") >= 3), "text", 3, 6)


def char_wb_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Character 3- to 5-grams inside space-padded words of every review."""
    words = corpus(spark, root).select("id", F.posexplode(tx.split_words("text")).alias("word", "text"))
    return tx.gram_rows(words.withColumn("text", F.concat(F.lit(" "), "text", F.lit(" "))), "text", 3, 5)


# --- vocabularies ----------------------------------------------------------

def term_stats(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences, document counts and first appearance of each word over
    the training-folder reviews."""
    return vocabulary.term_statistics(with_terms(train_rows(spark, root)))


def select_terms(spark: SparkSession, root: str) -> DataFrame:
    """Terms that are not too common across documents, then the most
    frequent up to the cap, ties broken by term."""
    return vocabulary.analysed_terms(
        with_terms(train_rows(spark, root)), new_workdir(spark, "term_stats"), max_df=MAX_DF,
        max_features=MAX_FEATURES).select("term", "tf", "df")


def fit_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Word vocabulary of the training-folder reviews, numbered from 1 by
    first appearance, stored as a table."""
    return vocabulary.fit_vocabulary(with_terms(train_rows(spark, root)),
                                     new_workdir(spark, "vocabulary"), max_df=MAX_DF,
                                     max_features=MAX_FEATURES)


def fit_ngram_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Word 1- to 3-gram vocabulary with a 50,000-term cap."""
    return WORD_NGRAMS.fit(train_rows(spark, root), new_workdir(spark, "ngram_vocabulary"))


def fit_char_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Character 3- to 6-gram vocabulary of the training-folder reviews."""
    return CHAR_NGRAMS.fit(train_rows(spark, root), new_workdir(spark, "char_vocabulary"))


def range_totals(stats: DataFrame, common: Column, longest: int, cap: int) -> DataFrame:
    """For each range of lengths from 1 to ``hi``: ``total`` occurrences, and ``least_tf``, below
    which no term is among the ``cap`` most frequent ones that are not ``common``.

    Only the number of terms of each length and frequency is exchanged.
    """
    by_tf = (stats.groupBy("n", "tf").agg(F.count(F.lit(1)).alias("terms"), F.count_if(~common).alias("kept"))
             .select(F.explode(F.sequence("n", F.lit(longest))).alias("hi"), "tf", "terms", "kept")
             .groupBy("hi", "tf").agg(F.sum("terms").alias("terms"), F.sum("kept").alias("kept")))
    more_frequent = F.sum("kept").over(Window.partitionBy("hi").orderBy(F.desc("tf"))) - F.col("kept")
    return (by_tf.withColumn("above", more_frequent).groupBy("hi")
            .agg(F.sum(F.col("tf") * F.col("terms")).alias("total"),
                 F.min(F.when(F.col("above") < cap, F.col("tf"))).alias("least_tf")))


def vocabulary_cap_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary size and token coverage for n-gram ranges 1-1, 1-2, 1-3
    crossed with caps of 20,000, 50,000 and 100,000 terms.

    N-gram statistics are computed once for all lengths and stored.  How many
    terms have each frequency tells which are too rare for the largest cap of any
    range; the others are stored again, and each range takes one bounded top-k of
    them.  Smaller caps are prefixes of it.
    """
    caps = (20000, 50000, 100000)
    docs = with_ngrams(train_rows(spark, root), 1, 3)
    n_docs = docs.count()
    work = new_workdir(spark, "ngram_stats")
    stats = save(vocabulary.term_counts(docs).select(
        "term", (F.size(F.split("term", " "))).alias("n"), "tf", "df"), work)
    common = F.col("df").cast("double") > vocabulary.df_limit(n_docs, MAX_DF)
    found = {r["hi"]: r for r in range_totals(stats, common, 3, max(caps)).collect()}
    frequent = F.array(*[F.lit(found[n]["least_tf"] if n in found else 0) for n in (1, 2, 3)])
    candidates = save(stats.filter(~common & (F.col("tf") >= F.get(frequent, F.col("n") - 1))), f"{work}-frequent")
    rows = []
    for hi in (1, 2, 3):
        total = found[hi]["total"] if hi in found else None
        top = top_rows(candidates.filter(F.col("n") <= hi), max(caps), [F.desc("tf"), F.asc("term")])
        # At most max(caps) rows reach this single ordered window.
        ranked = top.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("tf"), "term")))
        per_cap = ranked.select(F.explode(F.array(*[F.lit(c) for c in caps])).alias("cap"),
                                "_r", "tf").filter(F.col("_r") <= F.col("cap"))
        agg = per_cap.groupBy("cap").agg(F.count(F.lit(1)).alias("n_terms"),
                                          F.sum("tf").alias("kept"))
        frame = spark.createDataFrame([(c,) for c in caps], "cap int")
        rows.append(frame.join(agg, "cap", "left")
                    .select(F.lit(f"1-{hi}").alias("ngram_range"), F.col("cap").cast("int"),
                            F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
                            (F.coalesce("kept", F.lit(0)) / total).alias("coverage")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# --- encoding --------------------------------------------------------------

def encoded_corpus(spark: SparkSession, root: str, vocab: DataFrame | None = None) -> DataFrame:
    """Every corpus row encoded with the training-folder word vocabulary:
    ``id, label, split, ids``.  Encoding takes place where the files are read."""
    if vocab is None:
        vocab = fit_vocabulary(spark, root)
    docs = with_terms(reviews.review_corpus(read_table(spark, root, "review_files")))
    return encode_sequences(docs, ["id", "label", "split"], {"ids": "terms"}, vocab)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Map each review's terms to vocabulary ids in order, dropping unknown
    terms; no truncation."""
    return encoded_corpus(spark, root).select("id", "ids", F.size("ids").cast("int").alias("length"))


def pad_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encoded reviews cut or right-padded to 300 ids with a mask."""
    return pad(encoded_corpus(spark, root).select("id", "ids"), DOC_LEN) \
        .select("id", "ids", "mask", "length")


def encoded_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Encoded review lengths per folder split (median, 95th percentile,
    maximum) after fitting the vocabulary on the training folder; the
    numbers a user needs to choose the padding length."""
    enc = encoded_corpus(spark, root).withColumn("length", F.size("ids"))
    return profiles.length_profile(enc, "length", "split")


def approx_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """As encoded_length_profile, with one-pass approximate quantiles."""
    enc = encoded_corpus(spark, root).withColumn("length", F.size("ids"))
    return profiles.approx_length_profile(enc, "length", "split")


def approx_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """The hundred most frequent words of the training reviews (stop words
    removed), from a mergeable frequent-items sketch."""
    tokens = with_terms(train_rows(spark, root)).select(F.explode("terms").alias("token"))
    return profiles.approx_top_terms(tokens, 100)


def approx_distinct_terms(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct word n-grams (n = 1..3) per split."""
    tokens = tx.without_stop_words(tx.word_tokens("text"))
    grams = corpus(spark, root).select("split", F.inline(tx.word_ngrams(tokens, 1, 3)))
    return profiles.approx_distinct(grams, "term", ["split", "n"])


# --- stored datasets -------------------------------------------------------

def write_encoded_splits(spark: SparkSession, root: str) -> DataFrame:
    """Write encoded reviews partitioned by folder split and read them back
    with the declared schema."""
    enc = encoded_corpus(spark, root).select("id", "split", "label", "ids")
    path = new_workdir(spark, "encoded_splits")
    write_dataset(enc, path)
    return read_dataset(spark, path)


def encoded_dataset(docs: DataFrame, analyzer: Analyzer, work: str) -> tuple[DataFrame, DataFrame]:
    """Fit ``analyzer`` on the train split of ``docs`` and encode every row.

    Stores the encoded rows by split and the vocabulary with the analyzer's
    settings under ``work``; returns the rows (``id, split, label, ids``) and
    the vocabulary.
    """
    vocab = analyzer.fit(docs.filter(F.col("split") == "train"), f"{work}/vocabulary")
    spark = docs.sparkSession
    spark.createDataFrame([(json.dumps(analyzer.settings()),)], "settings string") \
        .write.mode("overwrite").text(f"{work}/analyzer")
    enc = analyzer.encode(docs, ["id", "label", "split"], vocab)
    write_dataset(enc.select("id", "split", "label", "ids"), f"{work}/encoded")
    return read_dataset(spark, f"{work}/encoded"), vocab


def with_validation(docs: DataFrame, work: str) -> DataFrame:
    """The corpus ``docs`` with a fifth of the training folder as split ``val``."""
    folder_train = docs.filter(F.col("split") == "train").select("id")
    split = save(split_exact(folder_train, n_train_of(folder_train.count()), seed=SEED),
                 f"{work}/split")
    return (lookup_join(docs, split.withColumnRenamed("split", "_s"), "id", "left")
            .withColumn("split", F.coalesce("_s", "split")).drop("_s"))


def build_document_dataset(spark: SparkSession, root: str, work: str,
                           analyzer: Analyzer = WORDS) -> tuple[DataFrame, DataFrame]:
    """Split, fit and encode the review corpus under ``work``; returns the
    stored encoded rows (``id, split, label, ids``) and the vocabulary."""
    return encoded_dataset(with_validation(corpus(spark, root), work), analyzer, work)


def prepare_ngram_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Both n-gram datasets of the review corpus: word 1- to 3-grams and
    character 3- to 6-grams, each with a vocabulary of the training folder,
    its settings, encoded splits and the lengths of the training reviews."""
    work = new_workdir(spark, "ngram_datasets")
    docs = corpus(spark, root)
    parts = []
    for analyzer in (WORD_NGRAMS, CHAR_NGRAMS):
        path = f"{work}/{analyzer.kind}"
        stored, _ = encoded_dataset(docs, analyzer, path)
        train = stored.filter(F.col("split") == "train").withColumn("length", F.size("ids"))
        for row in save(profiles.length_profile(train, "length", "split"),
                        f"{path}/length_profile").collect():
            log.info("%s n-grams: %d reviews, median %.1f, p95 %.1f, max %d", analyzer.kind,
                     row["n_docs"], row["median_len"], row["p95_len"], row["max_len"])
        parts.append(stored.select(F.lit(analyzer.kind).alias("analyzer"), "id", "split", "label",
                                   "ids"))
    return parts[0].unionByName(parts[1])


def prepare_document_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Whole document preparation.

    Reads the review files, splits the training folder into train and val
    (exact size, seeded), fits the word vocabulary on train only, encodes
    every row and stores: the encoded splits, the vocabulary with its
    analyzer settings, and a length profile per split.
    """
    work = new_workdir(spark, "document_dataset")
    stored, _ = build_document_dataset(spark, root, work)
    profile = save(profiles.length_profile(stored.withColumn("length", F.size("ids")),
                                           "length", "split"), f"{work}/length_profile")
    for row in profile.collect():
        log.info("split %s: %d docs, median %.1f, p95 %.1f, max %d", row["split"],
                 row["n_docs"], row["median_len"], row["p95_len"], row["max_len"])
    return stored
