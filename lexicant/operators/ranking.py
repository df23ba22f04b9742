"""Exact top-k rows of a large table.

``orderBy(...).limit(k)`` merges up to ``k`` rows of every partition in one
task, which a vocabulary cap of 100,000 over thousands of partitions turns
into hundreds of millions of rows.  Here the rows are cut into sorted ranges
and stored; the first ranges are kept whole up to the one that holds the k-th
row, which is cut by position.  Only one count per range reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicant.session import new_workdir, save


def top_rows(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, which must be a total
    order (end it with a unique column).  The result holds exactly
    ``min(k, rows)`` rows; their order in the result is not defined.
    ``df`` is read twice, once to find the ranges, and should be stored."""
    ranked = save(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_range", F.spark_partition_id())
                  .withColumn("_pos", F.monotonically_increasing_id()),
                  new_workdir(df.sparkSession, "ranked"))
    counts = (ranked.groupBy("_range")
              .agg(F.count(F.lit(1)).alias("n"), F.min("_pos").alias("first"))
              .orderBy("_range").collect())
    keep, taken = F.lit(True), 0
    for row in counts:
        if taken + row["n"] >= k:
            cut = row["first"] + (k - taken)
            # Positions grow from range to range.
            keep = F.col("_pos") < cut
            break
        taken += row["n"]
    return ranked.filter(keep).drop("_range", "_pos")
