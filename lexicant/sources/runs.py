"""Training-run logs: per-run parameters and per-epoch history.

Runs that stopped and restarted log some epochs again; for each
``(run_id, epoch)`` the row logged last is the one that counts.
Accuracies are stored as percentages and read as fractions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY_SCHEMA = ("run_id string, task string, encoder string, lr double, epoch int, "
                  "train_acc double, val_acc double, train_loss double, val_loss double")


def resolve_epochs(epochs: DataFrame) -> DataFrame:
    """One row per ``(run_id, epoch)``: the row with the latest ``logged_at``."""
    cols = [c for c in epochs.columns if c not in ("run_id", "epoch")]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("logged_at"))
    return (epochs.groupBy("run_id", "epoch").agg(latest.alias("_r"))
            .select("run_id", "epoch", *[F.col("_r")[c].alias(c) for c in cols]))


def run_history(params: DataFrame, epochs: DataFrame) -> DataFrame:
    """All runs' resolved history joined to their parameters.

    Columns: ``run_id, task, encoder, lr, epoch, train_acc, val_acc,
    train_loss, val_loss`` with accuracies as fractions and ``lr`` read from
    the run's parameters.  Runs without epochs give no rows; epochs of runs
    missing from ``params`` are left out.
    """
    runs = params.select("run_id", "task", "encoder",
                         F.col("params")["lr"].try_cast("double").alias("lr"))
    resolved = resolve_epochs(epochs).drop("lr")
    return (resolved.join(runs, "run_id", "inner")
            .select("run_id", "task", "encoder", "lr", F.col("epoch").cast("int"),
                    (F.col("train_acc") / 100.0).alias("train_acc"),
                    (F.col("val_acc") / 100.0).alias("val_acc"),
                    "train_loss", "val_loss"))


def write_history(history: DataFrame, path: str) -> None:
    """Store histories as Parquet, one folder per run."""
    history.write.mode("overwrite").partitionBy("run_id").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Load every run stored under ``path`` as one collection."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(
        *[c.strip().split(" ")[0] for c in HISTORY_SCHEMA.split(",")])
