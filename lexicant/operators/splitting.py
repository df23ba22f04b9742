"""Reproducible splits and batch sampling by seeded hashing.

Membership depends only on the seed and the row id, never on partitioning,
file layout or row order.  Both operators avoid a global sort: the split
sorts only the one hash bucket its cutoff falls in, and the sampler ranks
only a bounded candidate set per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hash buckets used to locate the cutoff of an exact split.
SPLIT_BUCKETS_BITS = 16


def _hash_key(seed, *cols) -> F.Column:
    return F.xxhash64(F.lit(str(seed)), *cols)


def split_exact(df: DataFrame, n_train: int, seed: int = 42, id_col: str = "id",
                train: str = "train", rest: str = "val") -> DataFrame:
    """Add ``split``: exactly ``min(n_train, rows)`` rows become ``train``.

    Rows are ordered by ``(xxhash64(seed, id), id)``.  Counting rows per
    hash bucket finds the bucket the cutoff falls in; only that bucket is
    sorted.  Ids must be unique.
    """
    shift = 64 - SPLIT_BUCKETS_BITS
    keyed = df.withColumn("_h", _hash_key(seed, F.col(id_col))) \
              .withColumn("_b", F.shiftright("_h", shift))
    if n_train <= 0:
        return keyed.withColumn("split", F.lit(rest)).drop("_h", "_b")
    counts = keyed.groupBy("_b").count().orderBy("_b").collect()
    total = 0
    boundary, need = None, 0
    for row in counts:
        if total + row["count"] >= n_train:
            boundary, need = row["_b"], n_train - total
            break
        total += row["count"]
    if boundary is None:
        return keyed.withColumn("split", F.lit(train)).drop("_h", "_b")
    last = (keyed.filter(F.col("_b") == boundary)
            .select("_h", id_col).orderBy("_h", id_col).limit(need)
            .orderBy(F.desc("_h"), F.desc(id_col)).first())
    cut = F.struct(F.lit(last["_h"]).alias("h"), F.lit(last[id_col]).alias("i"))
    is_train = F.struct(F.col("_h").alias("h"), F.col(id_col).alias("i")) <= cut
    return (keyed.withColumn("split", F.when(is_train, F.lit(train)).otherwise(F.lit(rest)))
            .drop("_h", "_b"))


def sample_batches(df: DataFrame, batch_size: int, steps: int, seed: int = 42,
                   epoch: int = 0, id_col: str = "id", oversample: float = 4.0) -> DataFrame:
    """Draw ``steps`` batches of ``min(batch_size, n)`` distinct ids each.

    Each step keeps the ids with the smallest uniform hash
    ``u(seed, epoch, step, id)``.  A row proposes itself only to the steps
    where its hash falls below a threshold sized to give about
    ``oversample`` times the needed candidates; a step that still has too
    few is redrawn from all rows, so every batch is exact.
    Returns ``step, id``.
    """
    n = df.count()
    take = min(batch_size, n)
    if take == 0 or steps <= 0:
        return df.sparkSession.createDataFrame([], "step int, id " + dict(df.dtypes)[id_col])

    def uniform(step):
        h = F.xxhash64(F.lit(f"{seed}:{epoch}"), step, F.col(id_col))
        return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)

    def ranked(cands: DataFrame) -> DataFrame:
        w = Window.partitionBy("step").orderBy("u", id_col)
        return (cands.withColumn("_r", F.row_number().over(w))
                .filter(F.col("_r") <= take).select("step", F.col(id_col).alias("id"), "u"))

    threshold = min(1.0, oversample * take / n + 32.0 / n)
    props = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(steps - 1)),
                    lambda s: F.struct(s.alias("step"), uniform(s).alias("u"))),
        lambda x: x["u"] < F.lit(threshold))
    cands = df.select(id_col, F.inline(props))
    picked = ranked(cands)
    if threshold < 1.0:
        # One count per step: at most `steps` rows reach the driver.
        got = {r["step"]: r["count"] for r in picked.groupBy("step").count().collect()}
        redo = [s for s in range(steps) if got.get(s, 0) < take]
        if redo:
            full = df.select(id_col, F.explode(F.array(*[F.lit(s) for s in redo])).alias("step")) \
                     .withColumn("u", uniform(F.col("step")))
            picked = picked.filter(~F.col("step").isin(redo)).unionByName(ranked(full))
    return picked.select(F.col("step").cast("int"), "id")
