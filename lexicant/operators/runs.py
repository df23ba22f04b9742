"""Analytics over training-run histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def checkpoint_epochs(history: DataFrame) -> DataFrame:
    """Epochs whose ``val_acc`` strictly beats every earlier epoch of the run
    (the running maximum starts at 0; null accuracies never checkpoint)."""
    earlier = Window.partitionBy("run_id").orderBy("epoch") \
                    .rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.coalesce(F.max("val_acc").over(earlier), F.lit(0.0))
    return (history.withColumn("_best", best_before)
            .filter(F.col("val_acc").isNotNull() & (F.col("val_acc") > F.col("_best")))
            .select("run_id", "epoch", "val_acc"))


def run_summary(history: DataFrame) -> DataFrame:
    """Per run: best ``val_acc``, the earliest epoch reaching it, the last
    epoch and its ``val_acc``."""
    best = F.min(F.when(F.col("val_acc").isNotNull(),
                        F.struct((-F.col("val_acc")).alias("neg"), F.col("epoch").alias("e"))))
    final = F.max(F.struct(F.col("epoch").alias("e"), F.col("val_acc").alias("v")))
    return (history.groupBy("run_id").agg(best.alias("_b"), final.alias("_f"))
            .select("run_id", (-F.col("_b.neg")).alias("best_val"),
                    F.col("_b.e").cast("int").alias("best_epoch"),
                    F.col("_f.e").cast("int").alias("final_epoch"),
                    F.col("_f.v").alias("final_val")))


def learning_curves(history: DataFrame, params: DataFrame, task: str, vary: str) -> DataFrame:
    """The table behind learning-curve charts: one row per run, epoch and
    kind (``train`` or ``val``) named by the varied setting, plus the last
    epoch over all runs of the task."""
    names = params.filter(F.col("task") == task).select(
        "run_id", F.concat(F.lit(f"{vary}="), F.coalesce(F.col("params")[vary], F.lit("")))
        .alias("series"))
    runs = history.filter(F.col("task") == task).join(names, "run_id", "inner")
    long = runs.select("run_id", "series", "epoch", F.inline(F.array(
        F.struct(F.lit("train").alias("kind"), F.col("train_acc").alias("acc")),
        F.struct(F.lit("val").alias("kind"), F.col("val_acc").alias("acc")))))
    last = runs.select(F.max("epoch")).scalar()
    return (long.filter(F.col("acc").isNotNull())
            .withColumn("last_epoch", last.cast("int"))
            .select("run_id", "series", "epoch", "kind", "acc", "last_epoch"))
