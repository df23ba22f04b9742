"""Evaluation and run-analytics jobs over stored predictions and run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicant.functions.arrays import log_sum_exp
from lexicant.functions.text import first_line, punct_tokens
from lexicant.operators import evaluation, runs
from lexicant.plans.pairs import (TOKEN_VECTORS, TRAIN_SOURCE, UNKNOWN_ID, current_pairs, encoded_pairs,
                                  valid_pairs)
from lexicant.session import lookup_join, new_workdir, read_table, save
from lexicant.sources import runs as run_source
from lexicant.sources.pairs import label_id


def history(spark: SparkSession, root: str) -> DataFrame:
    """Resolved per-epoch history of every run, accuracies as fractions."""
    return run_source.run_history(read_table(spark, root, "run_params"),
                                  read_table(spark, root, "run_epochs"))


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and mean binary cross-entropy of each document run."""
    return evaluation.binary_metrics(read_table(spark, root, "doc_predictions"))


def multiclass_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Arg-max accuracy and mean softmax cross-entropy of each pair run."""
    return evaluation.multiclass_metrics(read_table(spark, root, "pair_predictions"))


def accuracy_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of each pair run per genre."""
    return evaluation.accuracy_by_group(read_table(spark, root, "pair_predictions"),
                                        "run_id", "genre")


def prediction_examples(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The first k misclassified test reviews of each document run (by
    path), with the review's first line as text."""
    errors = evaluation.first_errors(read_table(spark, root, "doc_predictions"), k)
    # At most k rows per run: a bounded side, stored so its size is known.
    errors = save(errors.select("run_id", "rank", "file_path", "probability", "label"),
                  new_workdir(spark, "prediction_errors"))
    # Semi-join reduction: the bounded error paths are broadcast into the
    # review scan, so only matching texts leave it; every error row is then
    # kept by a left join to those few texts (at most one per error path).
    paths = errors.select("file_path").distinct()
    texts = lookup_join(read_table(spark, root, "review_files").select("file_path", "content"),
                        paths, "file_path", "left_semi") \
        .select("file_path", first_line("content").alias("text"))
    joined = lookup_join(errors, save(texts, new_workdir(spark, "prediction_texts")),
                         "file_path", "left")
    return joined.select("run_id", F.col("rank").cast("int"), F.col("file_path").alias("id"),
                         "probability", "label", "text")


def list_pair_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored pair prediction with its sentences, confidence and current
    label, for picking examples.

    Labels may be corrected after scoring, so ``outcome`` (right, wrong or
    unlabelled) compares the prediction with the latest delivery of the pair.
    A prediction of an undelivered pair stays, with null sentences and label.
    """
    pairs = current_pairs(spark, root).select(
        F.col("pair_row"), "sentence1", F.coalesce("sentence2", F.lit("")).alias("sentence2"),
        label_id("gold_label").alias("_label"))
    scored = read_table(spark, root, "pair_predictions").select(
        "run_id", "pair_row", "genre", "prediction", "logits")
    chosen = F.element_at("logits", F.col("prediction") + 1)
    outcome = (F.when(F.col("_label").isNull(), "unlabelled")
               .when(F.col("prediction") == F.col("_label"), "right").otherwise("wrong"))
    return scored.join(pairs, "pair_row", "left").select(
        "run_id", F.col("pair_row").alias("id"), "genre", "sentence1", "sentence2", "prediction",
        F.exp(chosen - log_sum_exp("logits")).alias("confidence"),
        F.col("_label").alias("label"), outcome.alias("outcome"))


def genre_transfer_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each pair run's accuracy drops from its ``base`` genre in every
    other genre, beside the share of that genre's tokens that the training
    vocabulary does not know."""
    encoded = encoded_pairs(spark, root, vectors_table=TOKEN_VECTORS)[0]
    ids = F.concat("ids1", "ids2")
    tokens = encoded.select(
        F.col("id").alias("pair_row"), F.size(ids).alias("_ids"),
        F.size(F.filter(ids, lambda i: i == UNKNOWN_ID)).alias("_unknown"))
    right = (F.col("prediction") == F.col("label")).cast("double")
    groups = (read_table(spark, root, "pair_predictions").join(tokens, "pair_row", "left")
              .groupBy("run_id", "genre")
              .agg(F.count(F.lit(1)).alias("n"), F.avg(right).alias("accuracy"),
                   F.try_divide(F.sum("_unknown"), F.sum("_ids")).alias("unknown_share")))
    # One row per run and genre is left, so the window holds a run's genres.
    base = F.max(F.when(F.col("genre") == "base", F.col("accuracy"))) \
        .over(Window.partitionBy("run_id"))
    return groups.select("run_id", "genre", "n", "accuracy", (base - F.col("accuracy")).alias("drop"),
                         "unknown_share")


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """All runs' parameters and resolved history as one collection, stored
    one folder per run and read back."""
    path = new_workdir(spark, "run_history")
    run_source.write_history(history(spark, root), path)
    return run_source.read_history(spark, path)


def checkpoint_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Epochs at which each run would save a checkpoint."""
    return runs.checkpoint_epochs(history(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Best, earliest-best and final validation accuracy of each run."""
    return runs.run_summary(history(spark, root))


def learning_curves(spark: SparkSession, root: str) -> DataFrame:
    """Learning-curve table of the document runs, series named by lr."""
    return runs.learning_curves(history(spark, root), read_table(spark, root, "run_params"),
                                task="documents", vary="lr")


def compare_run_settings(spark: SparkSession, root: str) -> DataFrame:
    """For each value of each run setting, the runs that had it and the best
    validation accuracy they reached, to choose settings for the next sweep."""
    best = run_summary(spark, root).filter("best_val is not null").select("run_id", "best_val")
    own = F.map_filter(F.coalesce("params", F.create_map().cast("map<string,string>")), lambda k, _: k != "encoder")
    settings = read_table(spark, root, "run_params").select(
        "run_id", "task", F.explode(F.map_concat(own, F.create_map(F.lit("encoder"), "encoder"))).alias("setting", "value"))
    first = F.min(F.struct((-F.col("best_val")).alias("less"), "run_id"))
    return (settings.filter("value is not null").join(best, "run_id").groupBy("task", "setting", "value")
            .agg(F.count("*").alias("n_runs"), F.avg("best_val").alias("mean_best"), F.max("best_val").alias("top_best"),
                 first.alias("_f")).select("task", "setting", "value", "n_runs", "mean_best", "top_best",
                                           F.col("_f.run_id").alias("top_run")))


def compare_pair_runs(spark: SparkSession, root: str) -> DataFrame:
    """Whether one pair run beats another in a genre, from the pairs that only one
    of the two gets right (McNemar's test), by current labels.

    The runs of each pair are compared in its own row, and only counts are exchanged.
    """
    pairs = current_pairs(spark, root).select(
        "pair_row", F.coalesce("genre", F.lit("base")).alias("genre"), label_id("gold_label").alias("_label"))
    scored = read_table(spark, root, "pair_predictions").select("run_id", "pair_row", "prediction")
    run = F.struct("run_id", (F.col("prediction") == F.col("_label")).alias("right"))
    of_pair = scored.join(pairs.filter("_label is not null"), "pair_row").groupBy("pair_row", "genre") \
        .agg(F.array_sort(F.collect_set(run)).alias("runs"))
    both = F.transform("runs", lambda a, i: F.transform(
        F.slice("runs", i + 2, F.size("runs")), lambda b: F.struct(
            a["run_id"].alias("run_a"), b["run_id"].alias("run_b"), a["right"].alias("a"), b["right"].alias("b"))))
    only_a, only_b = F.col("only_a"), F.col("only_b")
    return (of_pair.select("genre", F.inline(F.flatten(both))).groupBy("run_a", "run_b", "genre")
            .agg(F.count("*").alias("n"), F.count_if(F.expr("a and b")).alias("both_right"),
                 F.count_if(F.expr("a and not b")).alias("only_a"), F.count_if(F.expr("b and not a")).alias("only_b"),
                 F.count_if(F.expr("not a and not b")).alias("both_wrong"))
            .withColumns({"diff": (only_a - only_b) / F.col("n"),
                          "chi2": F.try_divide((only_a - only_b) * (only_a - only_b), only_a + only_b)}))


def label_giveaway_words(spark: SparkSession, root: str) -> DataFrame:
    """How far each word of the second sentence gives a training pair's label away:
    the label's share among pairs with the word, and its distance from the label's
    overall share in standard errors."""
    pairs = valid_pairs(spark, root).filter(F.col("source") == TRAIN_SOURCE)
    of_label = [F.count_if(F.col("label") == k) for k in range(3)]
    total = pairs.agg(F.count("*"), *of_label).first()
    terms = (pairs.select("label", F.explode(F.array_distinct(punct_tokens("sentence2"))).alias("term"))
             .groupBy("term").agg(F.count("*").alias("n"), F.array(*of_label).alias("_n")))
    p = F.element_at(F.array(*[F.lit(k / max(1, total[0])) for k in total[1:]]), F.col("label") + 1)
    share = F.col("n_label") / F.col("n")
    return terms.select("term", "n", F.posexplode("_n").alias("label", "n_label")).select(
        "term", "label", "n", "n_label", share.alias("share"),
        F.when((p > 0) & (p < 1), (share - p) / F.sqrt(p * (1 - p) / F.col("n"))).alias("z"))
