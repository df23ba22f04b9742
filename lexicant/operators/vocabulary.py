"""Corpus term statistics and vocabulary fitting.

A vocabulary is a table ``term, term_id, tf, df``, capped at
``max_features`` rows, so it is safe to broadcast and cheap to bring to the
driver.  Fitting takes one shuffle of term counts that were summed by hash
before it, a top-k of the stored counts, and a search for the first appearance
of the selected terms alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicant.operators.ranking import top_rows
from lexicant.session import lookup_join, save

# Gives partial counts of the terms of documents: ``term, tf, df, first_id, first_pos``.
Tally = Callable[[DataFrame], DataFrame]
# Documents that are searched first for the terms' first appearances.
EARLY_DOCS = 10_000


class EmptyVocabularyError(ValueError):
    """Raised when no term survives selection."""


def term_statistics(docs: DataFrame, terms_col: str = "terms", id_col: str = "id") -> DataFrame:
    """Per distinct term: ``tf`` (occurrences), ``df`` (documents holding
    it) and the first appearance ``first_id, first_pos``.

    ``terms_col`` is an ``array<string>`` in analyzer order, so the smallest
    ``(id, index)`` is the first appearance.  Each document contributes one
    occurrence row per term and one document row per distinct term; both
    are summed with partial aggregation before the shuffle, so a term that
    fills a third of the corpus still moves only one row per partition.
    """
    terms = F.col(terms_col)
    occurrences = F.transform(terms, lambda t, i: F.struct(
        t.alias("term"), i.alias("idx"), F.lit(1).cast("long").alias("occ"),
        F.lit(0).cast("long").alias("doc")))
    documents = F.transform(F.array_distinct(terms), lambda t: F.struct(
        t.alias("term"), F.lit(None).cast("int").alias("idx"), F.lit(0).cast("long").alias("occ"),
        F.lit(1).cast("long").alias("doc")))
    rows = docs.select(F.col(id_col).alias("_id"), F.inline(F.concat(occurrences, documents)))
    first = F.min(F.when(F.col("occ") == 1, F.struct(F.col("_id").alias("i"),
                                                      F.col("idx").alias("p"))))
    return (rows.groupBy("term")
            .agg(F.sum("occ").alias("tf"), F.sum("doc").alias("df"), first.alias("_f"))
            .select("term", "tf", "df", F.col("_f.i").alias("first_id"),
                    F.col("_f.p").cast("int").alias("first_pos")))


def term_counts(docs: DataFrame, terms_col: str = "terms") -> DataFrame:
    """``tf`` and ``df`` per distinct term.

    Both are plain sums, so each partition adds them up by hash without sorting
    its terms.
    """
    terms = F.col(terms_col)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    occurrences = F.transform(terms, lambda t: F.struct(
        t.alias("term"), one.alias("occ"), none.alias("doc")))
    documents = F.transform(F.array_distinct(terms), lambda t: F.struct(
        t.alias("term"), none.alias("occ"), one.alias("doc")))
    return (docs.select(F.inline(F.concat(occurrences, documents)))
            .groupBy("term").agg(F.sum("occ").alias("tf"), F.sum("doc").alias("df")))


def with_first_appearance(docs: DataFrame, selected: DataFrame, path: str, terms_col: str = "terms",
                          id_col: str = "id", early_docs: int = EARLY_DOCS,
                          tally: Tally | None = None) -> DataFrame:
    """Add to the stored terms ``selected`` the smallest id of a document that has them,
    ``first_id``, and their place among its terms, ``first_pos``.

    Selected terms are frequent, so the first documents by id have most of
    them.  Only terms missing there are looked for in all other documents.
    """
    def search(part: DataFrame, terms: DataFrame) -> DataFrame:
        places = tally(part).select("first_id", "first_pos", "term") if tally else part.select(
            F.col(id_col).alias("first_id"), F.posexplode(F.array_distinct(terms_col)).alias("first_pos", "term"))
        return (lookup_join(places, terms.select("term"), "term", "left_semi").groupBy("term")
                .agg(F.min(F.struct("first_id", "first_pos")).alias("f")).select("term", "f.*"))

    last = docs.select(id_col).orderBy(id_col).limit(early_docs).agg(F.max(id_col)).first()[0]
    early = save(selected.join(search(docs.filter(F.col(id_col) <= last), selected), "term", "left"), path)
    missing = early.filter("first_id is null").drop("first_id", "first_pos")
    if missing.isEmpty():
        return early
    late = search(docs.filter(F.col(id_col) > last), missing)
    return early.filter("first_id is not null").unionByName(missing.join(late, "term", "left"))


def df_limit(n_docs, max_df) -> Column:
    """Largest allowed document count: a fraction of ``n_docs`` in double
    arithmetic, or an absolute count when ``max_df`` is an int."""
    if isinstance(max_df, int):
        return F.lit(max_df).cast("double")
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    return F.lit(float(max_df)) * n.cast("double")


def select_terms(stats: DataFrame, n_docs, max_df=0.7, max_features: int | None = 20000) -> DataFrame:
    """Drop terms with ``df > max_df * n_docs``, then keep the
    ``max_features`` terms with the largest ``tf`` (ties by term)."""
    kept = stats.filter(F.col("df").cast("double") <= df_limit(n_docs, max_df))
    order = [F.desc("tf"), F.asc("term")]
    return top_rows(kept, max_features, order) if max_features else kept.orderBy(*order)


def analysed_terms(docs: DataFrame, path: str, terms_col: str = "terms", max_df=0.7,
                   max_features: int | None = 20000, tally: Tally | None = None) -> DataFrame:
    """Select the terms of ``docs`` from counts stored at ``path``, so that
    choosing terms does not analyse the corpus again.  Every row counts as a
    document, empty ones included."""
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    counts = (tally(docs).groupBy("term").agg(F.sum("tf").alias("tf"), F.sum("df").alias("df")) if tally
              else term_counts(docs, terms_col))
    stats = save(counts, path)
    return select_terms(stats, n_docs, max_df, max_features)


def number_terms(selected: DataFrame, start: int = 1) -> DataFrame:
    """Number terms ``start, start+1, ...`` by first appearance.

    ``selected`` holds at most ``max_features`` rows, so the single ordered
    window over it is bounded.
    """
    w = Window.orderBy("first_id", "first_pos")
    return selected.select(
        "term", (F.row_number().over(w) + F.lit(start - 1)).cast("int").alias("term_id"),
        "tf", "df")


def fit_vocabulary(docs: DataFrame, path: str, terms_col: str = "terms", id_col: str = "id",
                   max_df=0.7, max_features: int | None = 20000, start: int = 1,
                   tally: Tally | None = None) -> DataFrame:
    """Fit, number and store a vocabulary; returns the stored table.

    With ``tally``, documents need no term arrays: it counts their terms itself.

    Raises :class:`EmptyVocabularyError` when no term survives.
    """
    selected = save(analysed_terms(docs, f"{path}-terms", terms_col, max_df, max_features, tally),
                    f"{path}-selected")
    placed = with_first_appearance(docs, selected, f"{path}-early", terms_col, id_col, tally=tally)
    vocab = save(number_terms(placed, start), path)
    if vocab.limit(1).count() == 0:
        raise EmptyVocabularyError("no term survives the vocabulary selection")
    return vocab


def vector_coverage(selected: DataFrame, vectors: DataFrame) -> DataFrame:
    """Flag each selected term with whether ``vectors`` has exactly that term.

    The selection is looked up from the (possibly very large) vector table
    rather than the other way round.
    """
    matched = lookup_join(vectors.select("term"), selected.select("term"), "term") \
        .select("term", F.lit(True).alias("has_vector"))
    return (selected.join(matched, "term", "left")
            .withColumn("has_vector", F.coalesce("has_vector", F.lit(False))))


def embedding_table(vocab: DataFrame, vectors: DataFrame, dim: int,
                    reserved: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Vectors aligned to term ids, with zero rows for the reserved ids."""
    aligned = lookup_join(vectors, vocab.select("term", "term_id"), "term", "inner") \
        .select("term_id", F.col("vector").cast("array<float>").alias("vector"))
    spark = vocab.sparkSession
    zeros = spark.range(len(reserved)).select(
        F.element_at(F.array(*[F.lit(r) for r in reserved]), (F.col("id") + 1).cast("int"))
        .cast("int").alias("term_id"),
        F.array_repeat(F.lit(0.0).cast("float"), dim).alias("vector"))
    return zeros.unionByName(aligned)
