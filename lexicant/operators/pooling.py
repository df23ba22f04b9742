"""Pooling of embedding rows over id sequences.

The embedding table is bounded by the vocabulary cap, so every task holds it
as a matrix and adds up rows batch by batch; no vector is joined to an id.  A
table too large for that is joined to the exploded ids.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicant.functions.arrays import sum_arrays
from lexicant.operators.lookup import MAX_BYTES, mean_vector
from lexicant.session import broadcast_size, lookup_join, ship_package


def embedding_matrix(table: DataFrame, dim: int) -> Broadcast | None:
    """Broadcast the stored ``table`` (``term_id, vector``) as a matrix with a row per
    id; None if it is too large to be held by every worker."""
    if broadcast_size(table)[1] > MAX_BYTES:
        return None
    rows = table.select("term_id", F.col("vector").cast("array<double>").alias("vector")).toPandas()
    matrix = np.zeros((int(rows["term_id"].max()) + 1 if len(rows) else 1, dim))
    if len(rows):
        matrix[rows["term_id"].to_numpy()] = np.stack(rows["vector"].to_list())
    ship_package(table.sparkSession)
    return table.sparkSession.sparkContext.broadcast(matrix)


def mean_vectors(df: DataFrame, keys: list[str], sequences: dict[str, str],
                 table: DataFrame, dim: int) -> DataFrame:
    """Per row, the mean of the ``table`` vectors (``term_id, vector``) over
    each id array in ``sequences`` (output name -> input column), as
    ``array<double>``.  Every id counts in the mean, including reserved
    rows; an empty array gives zeros.  Ids missing from the table count as
    zero vectors.  ``table`` must be stored."""
    matrix = embedding_matrix(table, dim)
    if matrix is None:
        return join_mean_vectors(df, keys, sequences, table, dim)
    return df.select(*keys, *[mean_vector(src, matrix).alias(name) for name, src in sequences.items()])


def _tag(side: int):
    return lambda t, i: F.struct(F.lit(side).alias("side"), i.alias("pos"), t.alias("tid"))


def _side_of(side: int):
    return lambda x: x["side"] == side


def join_mean_vectors(df: DataFrame, keys: list[str], sequences: dict[str, str],
                      table: DataFrame, dim: int) -> DataFrame:
    """As :func:`mean_vectors`, by a join with a table of any size."""
    df = df.repartition(F.col(keys[0]))
    sides = list(sequences.items())
    parts = [F.transform(F.col(src), _tag(s)) for s, (_, src) in enumerate(sides)]
    exploded = df.select(*keys, F.explode(F.concat(*parts)).alias("_t")) \
                 .select(*keys, "_t.side", F.col("_t.tid").alias("term_id"))
    vecs = table.select("term_id", F.col("vector").cast("array<double>").alias("vector"))
    joined = lookup_join(exploded, vecs, "term_id", "left")
    zero = F.array_repeat(F.lit(0.0), dim)
    per_side = joined.groupBy(*keys, "side").agg(
        sum_arrays(F.coalesce("vector", zero)).alias("s"),
        F.count(F.lit(1)).alias("n"))
    mean = F.transform("s", lambda x: x / F.col("n"))
    grouped = per_side.groupBy(*keys).agg(
        F.collect_list(F.struct("side", mean.alias("m"))).alias("_m"))
    base = df.select(*keys)
    out = base.join(grouped, keys, "left")
    cols = [F.coalesce(F.try_element_at(F.filter("_m", _side_of(s)), F.lit(1))["m"], zero).alias(name)
            for s, (name, _) in enumerate(sides)]
    return out.select(*keys, *cols)
