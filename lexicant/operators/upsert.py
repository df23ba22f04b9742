"""Merging deliveries into a stored current table, keyed by ``pair_row``.

Each delivery (a batch, or one micro-batch of a stream) is written to a partition of
its own, and the current table is the latest arrival per key over all of
them.  A delivery that is replayed overwrites its partition with the same rows.
Because the latest arrival wins, neither the order of deliveries nor their
grouping matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicant.sources.pairs import DELIVERY_COLUMNS, latest_deliveries

DELIVERY_SCHEMA = ("pair_row bigint, source string, genre string, premise_id bigint, "
                   "sentence1 string, sentence2 string, gold_label string, "
                   "annotated_at timestamp, ingested_at timestamp")


def merge_delivery(target: str, delivery: DataFrame, n: int) -> None:
    """Merge delivery number ``n`` into the table at ``target``."""
    latest_deliveries(delivery.select(*DELIVERY_COLUMNS)).write.mode("overwrite").parquet(f"{target}/delivery={n}")


def current_table(spark: SparkSession, target: str) -> DataFrame:
    """The latest arrival per key of all deliveries merged so far."""
    return latest_deliveries(spark.read.schema(DELIVERY_SCHEMA).parquet(target).select(*DELIVERY_COLUMNS))


def arrival_windows(deliveries: DataFrame, n: int, order: str = "ingested_at") -> list[Column]:
    """Filters cutting ``deliveries`` into ``n`` successive arrival-time
    windows of equal length, from the first to the last arrival; together
    they cover every row exactly once."""
    row = deliveries.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    if row["lo"] is None:
        return [F.lit(True)]
    lo, hi = row["lo"], row["hi"]
    cuts = [lo + (hi - lo) * k / n for k in range(1, n)]
    t = F.col(order)
    bounds = [None, *cuts, None]
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if a is not None:
            cond = cond & (t >= F.lit(a))
        if b is not None:
            cond = cond & (t < F.lit(b))
        out.append(cond)
    return out
