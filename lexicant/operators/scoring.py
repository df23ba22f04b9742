"""Scoring documents with stored mean-of-embeddings models.

A model is ``p = sigmoid(w . mean(E[ids]) + b)`` where ``ids`` are the
document's known term ids, cut to ``docLen``.  Every stored run scores
every document.  A score needs one number per term, so every task holds the terms
of all runs and a text is analysed, scored and explained where it is read.  Mean
embeddings are added up from matrices in the same way.  Models too large for a task
are joined: tokens join the vocabularies of all runs and the first ``docLen`` known
terms per run and document are kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lexicant.functions.arrays import dot, sum_arrays
from lexicant.functions.text import word_tokens
from lexicant.operators.lookup import MAX_BYTES, TermTable, first_of_each, mean_vectors_by_model, term_table
from lexicant.session import broadcast_size, lookup_join, ship_package


def model_settings(vocab: DataFrame, tensors: DataFrame, params: DataFrame) -> DataFrame:
    """One row per run of ``vocab``: ``run_id, doc_len, dim, w, b``."""
    runs = vocab.select("run_id").distinct()
    doc_len = params.select("run_id", F.col("params")["docLen"].cast("int").alias("doc_len"))
    lin = tensors.filter(F.col("tensor").isin("linear.weight", "linear.bias")).groupBy("run_id").agg(
        F.max(F.when((F.col("tensor") == "linear.weight") & (F.col("row") == 0), F.col("values")))
        .alias("w"),
        F.max(F.when(F.col("tensor") == "linear.bias", F.element_at("values", 1))).alias("b"))
    dim = tensors.filter(F.col("tensor") == "embedding").groupBy("run_id") \
        .agg(F.max(F.size("values")).alias("dim"))
    return runs.join(doc_len, "run_id", "left").join(dim, "run_id", "left") \
        .join(lin, "run_id", "left")


def known_terms(docs: DataFrame, vocab: DataFrame, settings: DataFrame) -> DataFrame:
    """The first ``doc_len`` known terms of each document under each run:
    ``run_id, id, term`` and the other columns of ``vocab``.

    Tokens are word tokens without stop-word removal; unknown terms are
    dropped before the cut.
    """
    tokens = docs.select("id", "text").repartition(F.col("id")) \
        .select("id", F.posexplode(word_tokens("text")).alias("_pos", "term"))
    known = lookup_join(tokens, vocab, "term")
    first = Window.partitionBy("run_id", "id").orderBy("_pos")
    return (lookup_join(known, settings.select("run_id", "doc_len"), "run_id")
            .withColumn("_k", F.row_number().over(first))
            .filter(F.col("_k") <= F.col("doc_len")).drop("_k", "_pos", "doc_len"))


def every_run(docs: DataFrame, settings: DataFrame) -> DataFrame:
    """``run_id, id, label`` for each document and each run of ``settings``."""
    runs = [r["run_id"] for r in settings.select("run_id").collect()]
    label = F.col("label") if "label" in docs.columns else F.lit(None)
    names = F.array(*[F.lit(r) for r in runs]).cast("array<string>")
    return docs.select(F.explode(names).alias("run_id"), "id", label.cast("int").alias("label"))


def mean_embeddings(docs: DataFrame, vocab: DataFrame, tensors: DataFrame,
                    settings: DataFrame) -> DataFrame:
    """``run_id, id, label, length, vector`` for every (run, document).

    ``docs`` has ``id, text`` and optionally ``label``.  A document with no
    known term gets zeros.  ``vocab`` and ``tensors`` must be stored.  Texts are
    analysed once for all runs, and each task adds up rows of the runs' embedding matrices.
    """
    runs = settings.select("run_id", "doc_len", "dim").orderBy("run_id").collect()
    rows = tensors.filter(F.col("tensor") == "embedding").select("run_id", F.col("row").alias("term_id"), "values")
    table = term_table(vocab, [r["run_id"] for r in runs], "run_id") if runs else None
    if table is None or broadcast_size(rows)[1] > MAX_BYTES:
        return join_mean_embeddings(docs, vocab, tensors, settings)
    found = dict(list(rows.toPandas().groupby("run_id")))
    models = []
    for r in runs:
        own = found.get(r["run_id"])
        matrix = np.zeros((int(own["term_id"].max()) + 1 if own is not None else 1, r["dim"] or 0))
        if own is not None:
            matrix[own["term_id"].to_numpy()] = np.stack(own["values"].to_list())
        models.append((r["doc_len"] or 0, matrix))
    held = docs.sparkSession.sparkContext.broadcast(models)
    means = docs.withColumn("_m", mean_vectors_by_model(word_tokens("text"), table, held))
    label = F.col("label") if "label" in docs.columns else F.lit(None)
    return means.select("id", label.cast("int").alias("label"), F.inline(F.array(*[
        F.struct(F.lit(r["run_id"]).alias("run_id"), F.col(f"_m.n{k}").alias("length"), F.col(f"_m.v{k}").alias("vector"))
        for k, r in enumerate(runs)]))).select("run_id", "id", "label", "length", "vector")


def join_mean_embeddings(docs: DataFrame, vocab: DataFrame, tensors: DataFrame,
                         settings: DataFrame) -> DataFrame:
    """As :func:`mean_embeddings`, by joins with models of any size."""
    kept = known_terms(docs, vocab.select("term", "run_id", "term_id"), settings)
    rows = tensors.filter(F.col("tensor") == "embedding") \
        .select("run_id", F.col("row").alias("term_id"), "values")
    summed = (lookup_join(kept, rows, ["run_id", "term_id"])
              .groupBy("run_id", "id")
              .agg(F.count(F.lit(1)).cast("int").alias("_n"),
                   sum_arrays("values").alias("_s")))
    out = every_run(docs, settings).join(summed, ["run_id", "id"], "left")
    out = lookup_join(out, settings.select("run_id", "dim"), "run_id")
    length = F.coalesce("_n", F.lit(0))
    vector = F.when(length > 0, F.transform("_s", lambda x: x / length)) \
        .otherwise(F.array_repeat(F.lit(0.0), F.col("dim")))
    return out.select("run_id", "id", "label", length.alias("length"), vector.alias("vector"))


def term_weights(vocab: DataFrame, tensors: DataFrame, settings: DataFrame) -> DataFrame:
    """``run_id, term, weight``: the product ``w . E[term]`` of every term.

    A linear model of a mean needs nothing else of a term, so documents join
    one number per term instead of its vector.
    """
    rows = tensors.filter(F.col("tensor") == "embedding") \
        .select("run_id", F.col("row").alias("term_id"), "values")
    return (vocab.select("run_id", "term_id", "term").join(rows, ["run_id", "term_id"])
            .join(settings.select("run_id", "w"), "run_id")
            .select("run_id", "term", dot("w", "values").alias("weight")))


def _probability(weight_sum, length) -> Column:
    z = F.coalesce(weight_sum / length, F.lit(0.0)) + F.col("b")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def held_weights(vocab: DataFrame, tensors: DataFrame,
                 settings: DataFrame) -> tuple[Sequence[Row], Broadcast, Broadcast] | None:
    """The runs, and for every task their terms and, per run, how many known terms count
    and the weight of each term.

    ``vocab`` must be stored.  Returns None if it is too large for a task, or if a run
    lacks a weight or has two for a term.
    """
    runs = settings.select("run_id", "doc_len", "b").orderBy("run_id").collect()
    if not runs or any(r["b"] is None for r in runs) or broadcast_size(vocab)[1] > MAX_BYTES:
        return None
    found = term_weights(vocab, tensors, settings).toArrow().to_pandas()
    if found.duplicated(["run_id", "term"]).any() or found.isna().any(axis=None):
        return None
    terms, at = np.unique(found["term"].to_numpy(dtype=object), return_inverse=True) if len(found) else ([], [])
    which = found["run_id"].map({r["run_id"]: k for k, r in enumerate(runs)}).to_numpy(dtype=int)
    ids, weights = np.full((len(terms), len(runs)), -1, dtype=np.int32), np.zeros((len(terms), len(runs)))
    ids[at, which], weights[at, which] = at, found["weight"]
    ship_package(vocab.sparkSession)
    sc = vocab.sparkSession.sparkContext
    return runs, sc.broadcast(TermTable(pa.array(terms, pa.string()), ids)), \
        sc.broadcast([(r["doc_len"] or 0, weights[:, k:k + 1]) for k, r in enumerate(runs)])


def score_documents(docs: DataFrame, vocab: DataFrame, tensors: DataFrame,
                    settings: DataFrame) -> DataFrame:
    """Probability ``sigmoid(w . m + b)`` and prediction (``p > 0.5``) of every
    document under every run, ``m`` being its mean embedding."""
    held = held_weights(vocab, tensors, settings)
    if held is None:
        return join_scores(docs, vocab, tensors, settings)
    runs, table, weights = held
    # The mean of the terms' weights is w . m.
    means = docs.withColumn("_m", mean_vectors_by_model(word_tokens("text"), table, weights))
    label = F.col("label") if "label" in docs.columns else F.lit(None)
    scored = means.select("id", label.cast("int").alias("label"), F.inline(F.array(*[
        F.struct(F.lit(r["run_id"]).alias("run_id"), (F.get(F.col(f"_m.v{k}"), F.lit(0)) + F.lit(r["b"])).alias("_z"))
        for k, r in enumerate(runs)]))).withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_z"))))
    return scored.select("run_id", "id", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"), "label")


def join_scores(docs: DataFrame, vocab: DataFrame, tensors: DataFrame, settings: DataFrame) -> DataFrame:
    """As :func:`score_documents`, by joins with models of any size."""
    kept = known_terms(docs, term_weights(vocab, tensors, settings), settings)
    sums = kept.groupBy("run_id", "id").agg(F.sum("weight").alias("_s"),
                                            F.count(F.lit(1)).alias("_n"))
    out = lookup_join(every_run(docs, settings).join(sums, ["run_id", "id"], "left"),
                      settings.select("run_id", "b"), "run_id")
    scored = out.withColumn("probability", _probability(F.col("_s"), F.col("_n")))
    return scored.select("run_id", "id", "probability",
                         (F.col("probability") > 0.5).cast("int").alias("prediction"), "label")


def strongest_terms(ids: np.ndarray, bounds: np.ndarray, weights: np.ndarray, bias: float, labels: np.ndarray,
                    k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` terms that pushed each wrongly scored segment of ``ids`` most towards the wrong class:
    arrays of segment, rank, term, occurrences, contribution and the segment's probability."""
    lengths = np.diff(bounds)
    segment = np.repeat(np.arange(len(lengths)), lengths)
    sums = np.bincount(segment, weights[ids], len(lengths))
    probability = 1.0 / (1.0 + np.exp(-(sums / np.maximum(lengths, 1) + bias)))
    positive = probability > 0.5
    wrong = np.where(positive, labels == 0, labels == 1)[segment]
    found, n = np.unique(segment[wrong] * max(1, len(weights)) + ids[wrong], return_counts=True)
    segment, term = np.divmod(found, max(1, len(weights)))
    share = n * weights[term] / lengths[segment]
    pushing = np.flatnonzero(np.where(positive[segment], share > 0, share < 0))
    order = pushing[np.lexsort((term[pushing], -np.abs(share[pushing]), segment[pushing]))]
    rank = np.arange(len(order)) - np.searchsorted(segment[order], segment[order]) + 1
    order, rank = order[rank <= k], rank[rank <= k]
    return segment[order], rank, term[order], n[order], share[order], probability[segment[order]]


EXPLANATION_SCHEMA = ("run_id string, id string, rank int, term string, occurrences int, contribution double, "
                      "probability double, label int")


def explain_errors(docs: DataFrame, vocab: DataFrame, tensors: DataFrame, settings: DataFrame,
                   k: int = 5) -> DataFrame:
    """The ``k`` terms that pushed each wrong prediction most towards the wrong
    class.

    A term's contribution is its summed weight over the document's length;
    all contributions plus ``b`` give the value inside the sigmoid.  Ties are
    ordered by term.  A wrongly scored document with no such term has no rows.
    """
    held = held_weights(vocab, tensors, settings)
    if held is None:
        return join_explanations(docs, vocab, tensors, settings, k)
    runs, table, weights = held
    models = [(r["run_id"], r["b"]) for r in runs]

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = table.value
        for batch in batches:
            found, labels = terms.find(batch["terms"]), batch["label"].to_numpy(zero_copy_only=False)
            for m, ((run, bias), (most, own)) in enumerate(zip(models, weights.value)):
                known = first_of_each(*terms.encode(*found, m, None), most)
                doc, rank, term, n, share, probability = strongest_terms(*known, own[:, 0], bias, labels, k)
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(run, len(doc)), batch["id"].take(pa.array(doc)), pa.array(rank, pa.int32()),
                    terms.terms.take(pa.array(term)), pa.array(n, pa.int32()), pa.array(share), pa.array(probability),
                    batch["label"].take(pa.array(doc))],
                    ["run_id", "id", "rank", "term", "occurrences", "contribution", "probability", "label"])

    return docs.select("id", F.col("label").cast("int").alias("label"), word_tokens("text").alias("terms")) \
        .mapInArrow(explain, EXPLANATION_SCHEMA)


def join_explanations(docs: DataFrame, vocab: DataFrame, tensors: DataFrame, settings: DataFrame,
                      k: int = 5) -> DataFrame:
    """As :func:`explain_errors`, by joins with models of any size."""
    kept = known_terms(docs, term_weights(vocab, tensors, settings), settings)
    terms = kept.groupBy("run_id", "id", "term").agg(
        F.count(F.lit(1)).cast("int").alias("occurrences"), F.first("weight").alias("_w"))
    # A document has at most doc_len terms here, so both windows are bounded.
    doc = Window.partitionBy("run_id", "id")
    share = F.col("occurrences") * F.col("_w")
    scored = lookup_join(terms.withColumns({"_s": F.sum(share).over(doc),
                                            "_n": F.sum("occurrences").over(doc)}),
                         settings.select("run_id", "b"), "run_id")
    labelled = scored.join(docs.select("id", "label"), "id") \
        .withColumns({"probability": _probability(F.col("_s"), F.col("_n")),
                      "contribution": share / F.col("_n")})
    positive = F.col("probability") > 0.5
    towards_wrong = F.when(positive, (F.col("label") == 0) & (F.col("contribution") > 0)) \
        .otherwise((F.col("label") == 1) & (F.col("contribution") < 0))
    strongest = doc.orderBy(F.desc(F.abs("contribution")), "term")
    return (labelled.filter(towards_wrong)
            .withColumn("rank", F.row_number().over(strongest)).filter(F.col("rank") <= k)
            .select("run_id", "id", "rank", "term", "occurrences", "contribution", "probability",
                    "label"))
