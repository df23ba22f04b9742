"""Evaluation of stored predictions: accuracy, cross-entropy, error lists.

Every metric is an average, so it aggregates partially per partition and
shuffles one row per run and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicant.functions.arrays import first_argmax, log_sum_exp

# Floor of ln(p) in the binary cross-entropy, so that a certain wrong
# prediction costs 100 instead of infinity.
LOG_FLOOR = -100.0


def binary_log_loss(probability, label) -> F.Column:
    """``-max(ln q, -100)`` with q the probability of the true class;
    ``q = 0`` counts as ``ln q = -100``."""
    p = F.col(probability) if isinstance(probability, str) else probability
    y = F.col(label) if isinstance(label, str) else label
    q = F.when(y == 1, p).otherwise(F.lit(1.0) - p)
    return -F.when(q <= 0, F.lit(LOG_FLOOR)).otherwise(F.greatest(F.log(q), F.lit(LOG_FLOOR)))


def binary_metrics(predictions: DataFrame, by: str = "run_id") -> DataFrame:
    """Per run: ``n``, ``accuracy`` (share with prediction = label) and mean
    binary cross-entropy ``loss``."""
    return predictions.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(binary_log_loss("probability", "label")).alias("loss"))


def softmax_loss(logits, label) -> F.Column:
    """``ln(sum(exp(logits))) - logits[label]``."""
    lg = F.col(logits) if isinstance(logits, str) else logits
    y = F.col(label) if isinstance(label, str) else label
    return log_sum_exp(lg) - F.element_at(lg, (y + 1).cast("int"))


def multiclass_metrics(predictions: DataFrame, by: str = "run_id") -> DataFrame:
    """Per run: ``n``, arg-max ``accuracy`` (first maximum wins) and mean
    softmax cross-entropy ``loss``."""
    return predictions.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((first_argmax("logits") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(softmax_loss("logits", "label")).alias("loss"))


def accuracy_by_group(predictions: DataFrame, *keys: str) -> DataFrame:
    """Per group: ``n`` and ``accuracy`` of the stored predictions."""
    return predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def first_errors(predictions: DataFrame, k: int = 10, by: str = "run_id",
                 order: str = "file_path") -> DataFrame:
    """Per run, the first ``k`` misclassified rows by ``order`` with their
    ``rank``.  The per-run limit is applied inside each partition before the
    shuffle, so a run holding most rows still moves only ``k`` per partition."""
    w = Window.partitionBy(by).orderBy(order)
    return (predictions.filter(F.col("prediction") != F.col("label"))
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))
