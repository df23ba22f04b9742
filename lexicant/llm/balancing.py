"""Balance documents over shards by bytes with Karmarkar-Karp differencing.

Documents of equal text stay together.  Small groups are first pooled by
hash into a fixed number of lots, so the list that the differencing works on
has a bound that does not grow with the corpus.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicant.llm.order import running_total
from lexicant.session import new_workdir, read_table, save, ship_package

# Lots per shard: a lot is a few thousandths of a shard, and differencing
# evens out what is left.  A larger group is a lot of its own.
LOTS_PER_SHARD = 256


def difference(sizes: Sequence[int], n_shards: int) -> np.ndarray:
    """Shard of each item, by repeated differencing.

    Every item starts as a partial partition with one filled shard.  The two
    partitions of largest spread are combined, the fullest shard of one with
    the emptiest of the other, until one partition is left.  Ties go by
    position, so equal input gives equal shards.
    """
    shard = np.zeros(len(sizes), dtype=np.int64)
    heap = []
    for i, size in enumerate(sizes):
        loads = np.zeros(n_shards, dtype=np.int64)
        loads[-1] = size
        heap.append((-int(size), i, loads, [[] for _ in range(n_shards - 1)] + [[i]]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        loads = a + b[::-1]
        parts = [x + y if len(x) >= len(y) else y + x for x, y in zip(in_a, reversed(in_b))]
        order = np.argsort(loads, kind="stable")
        loads = loads[order] - loads[order[0]]
        heapq.heappush(heap, (-int(loads[-1]), tie, loads, [parts[k] for k in order]))
    for k, items in enumerate(heap[0][3] if heap else []):
        shard[items] = k
    return shard


def assign_shards(rows: DataFrame, n_shards: int) -> DataFrame:
    """``group_hash``, ``shard`` for each group in ``rows`` (``group_hash``, ``size``)."""
    groups = rows.groupBy("group_hash").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    lots = n_shards * LOTS_PER_SHARD
    # At most ``lots`` groups can be larger than this.
    alone = F.col("size") * lots > total
    lot = F.when(alone, F.col("group_hash")).otherwise(F.pmod("group_hash", F.lit(lots)))
    marked = groups.select("group_hash", "size", alone.alias("alone"), lot.alias("lot"))

    def balance(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = pd.concat(batches).sort_values(["size", "alone", "lot"], ascending=False)
        yield items[["alone", "lot"]].assign(shard=difference(items["size"].to_numpy(), n_shards))

    ship_package(rows.sparkSession)
    shards = (marked.groupBy("alone", "lot").agg(F.sum("size").alias("size"))
              .coalesce(1).mapInPandas(balance, "alone boolean, lot long, shard int"))
    return marked.join(F.broadcast(shards), ["alone", "lot"]).select("group_hash", "shard")


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; a null text is as an empty one."""
    return F.coalesce(text, F.lit("")).cast("binary")


def shard_documents(docs: DataFrame, n_shards: int = 24) -> DataFrame:
    """Shard and place of every document.

    Returns ``doc_id, size, text_crc32, shard, slot``, one row per input row.
    ``size`` is the UTF-8 length plus 8.  ``slot`` numbers a shard's rows from 0
    in hash order of text and id.  Equal texts, null among the empty ones,
    share a shard, however many they are; one group larger than a fair share
    makes its shard larger too.
    """
    work = new_workdir(docs.sparkSession, "shards")
    body = text_bytes(F.col("text"))
    rows = save(docs.select(
        "doc_id", (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.xxhash64(body).alias("group_hash")), f"{work}/rows")
    shards = save(assign_shards(rows, n_shards), f"{work}/groups")
    placed = save(rows.join(shards, "group_hash").select(
        "doc_id", "size", "text_crc32", "shard", F.lit(1).alias("one"),
        F.xxhash64("group_hash", "doc_id").alias("rank")), f"{work}/placed")
    return running_total(placed, "shard", "one", "rank", "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Put all ``documents`` into 24 shards of nearly equal bytes."""
    return shard_documents(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(docs: DataFrame, n_shards: int = 24) -> DataFrame:
    """``docs`` with the column ``shard``; a column of that name is replaced."""
    work = new_workdir(docs.sparkSession, "shards")
    body = text_bytes(F.col("text"))
    rows = save(docs.select((F.octet_length(body) + 8).cast("long").alias("size"),
                            F.xxhash64(body).alias("group_hash")), f"{work}/rows")
    shards = save(assign_shards(rows, n_shards), f"{work}/groups")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "shard"]
    held = docs.select(F.struct(*kept).alias("row"), F.xxhash64(body).alias("group_hash"))
    return held.join(shards, "group_hash").select("row.*", "shard")
