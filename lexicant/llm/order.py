"""Running totals in seeded hash order over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096


def running_total(df: DataFrame, group: str, value: str, rank: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before a row in its group.

    Rows are ordered by ``rank``, a column of evenly spread 64-bit hashes,
    then by all columns.  A group is cut into ``BUCKETS`` ranges of the hash;
    only their sums are ordered together, so a group that holds a third of
    all rows is still spread over the cluster.  ``df`` is read twice and
    should be stored.
    """
    ranged = df.withColumn("_bucket", F.shiftright(rank, 52))
    sums = ranged.groupBy(group, "_bucket").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col(group).alias("_group"), F.col("_bucket").alias("_at"),
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = (Window.partitionBy(group, "_bucket").orderBy(rank, *df.columns)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_at")))
            .select(*df.columns, (F.col("_start") + F.col("_within")).alias(out)))
