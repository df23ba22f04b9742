"""Find benchmark passages in documents with a prefix-filtered set join.

Every item is cut into windows of ``window`` consecutive words and every window into
shingles.  A document that contains a window contains all its shingles, so
it is enough to join on the window's rarest one.  The position of that shingle
fixes where the window would start; a start outside the document is dropped,
and what is left is verified shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicant.llm.words import alnum_words, chunks, hash_texts, shingle_hashes
from lexicant.session import new_workdir, read_table, save, ship_package

PASSAGE = 3  # words of an item that identify a passage, at least
SLOTS = 1 << 24  # of the filter that documents are read against; its size never changes


def item_windows(items: DataFrame, window: int, shingle: int, least: int = 1) -> DataFrame:
    """``item_id, window, length, offset, size, hash``: a row per shingle of each window.

    ``window`` identifies equal windows.  An item of fewer words is one window,
    and its shingle is no longer than itself; an item of fewer than ``least`` words has none.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = list(batch["text"])
            for part in chunks(texts, 500_000):
                hashes, bounds = hash_texts(texts[part], alnum_words)
                for item, lo, hi in zip(batch["item_id"].iloc[part], bounds, bounds[1:]):
                    length = min(window, hi - lo)
                    if hi - lo < least:
                        continue
                    size = min(shingle, length)
                    grams = shingle_hashes(hashes[lo:hi], size).view(np.int64)
                    whole = shingle_hashes(hashes[lo:hi], length).view(np.int64)
                    n = length - size + 1
                    at = np.arange(len(whole))[:, None] + np.arange(n)
                    yield pd.DataFrame({
                        "item_id": item, "window": np.repeat(whole, n), "length": length,
                        "offset": np.tile(np.arange(n), len(whole)), "size": size,
                        "hash": grams[at].ravel()})

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInPandas(
        cut, f"item_id {kind}, window long, length int, offset int, size int, hash long")


def shingle_hits(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """``row, doc_id, n_words, hits``: where a document may have a wanted shingle.

    ``shingles`` has ``size`` and ``hash``.  They are sent as slots of a filter of
    fixed size, so hits may be false until joined with the hashes themselves.
    """
    slots = (shingles.select("size", F.pmod("hash", F.lit(SLOTS)).cast("int").alias("slot"))
             .distinct().toPandas())
    wanted = docs.sparkSession.sparkContext.broadcast(
        {int(size): np.sort(own["slot"].to_numpy()) for size, own in slots.groupby("size")})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filters = {}
        for size, slots in wanted.value.items():
            filters[size] = np.zeros(SLOTS, dtype=bool)
            filters[size][slots] = True
        for batch in batches:
            texts = list(batch["text"])
            for part in chunks(texts):
                hashes, bounds = hash_texts(texts[part], alnum_words)
                hits: list[list[dict]] = [[] for _ in texts[part]]
                for size, open_slots in filters.items():
                    grams = shingle_hashes(hashes, size)
                    at = np.flatnonzero(open_slots[(grams & np.uint64(SLOTS - 1)).astype(np.int64)])
                    doc = np.searchsorted(bounds, at, side="right") - 1
                    inside = at + size <= bounds[doc + 1]
                    for d, p in zip(doc[inside], at[inside]):
                        hits[d].append({"size": size, "pos": int(p - bounds[d]),
                                        "hash": int(grams[p].view(np.int64))})
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].to_numpy(),
                                    "n_words": np.diff(bounds), "hits": hits})

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInPandas(
        read, f"doc_id {kind}, n_words long, hits array<struct<size:int,pos:int,hash:bigint>>")
    return found.select(F.monotonically_increasing_id().alias("row"), "*")


def contaminated_windows(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """``row, window, start, length`` of every window that a document contains."""
    places = hits.select("row", "n_words", F.explode("hits").alias("h")).select("row", "n_words", "h.*")
    parts = windows.select("window", "length", "offset", "size", "hash").distinct()
    rarity = places.groupBy("size", "hash").agg(F.count("*").alias("n"))
    # The prefix of a window that must be contained whole is its rarest shingle.
    # One that occurs nowhere ends the window's search here.
    counted = parts.join(rarity, ["size", "hash"], "left")
    prefix = (counted.groupBy("window", "length").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "size", "hash")).alias("p"))
        .filter("p.n > 0").select("window", "length", "p.offset", "p.size", "p.hash"))
    starts = (places.join(prefix, ["size", "hash"])
              .withColumn("start", F.col("pos") - F.col("offset"))
              .filter("start >= 0 and start + length <= n_words")
              .select("row", "window", "length", "start"))
    wanted = starts.join(parts, ["window", "length"]).select(
        "row", "window", "length", "start", (F.col("start") + F.col("offset")).alias("pos"), "size", "hash")
    return (wanted.join(places.select("row", "pos", "size", "hash"), ["row", "pos", "size", "hash"])
            .groupBy("row", "window", "start", "length", "size").agg(F.count("*").alias("n"))
            .filter("n = length - size + 1").select("row", "window", "start", "length"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5,
                  least: int = 1) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every document.

    ``n_hit`` counts the document's words inside any occurrence of a window, and ``items``
    lists the items with such a window as strings in order.  One row per input
    row, repeated and null ids included.  A null text has no words, and a null
    ``item_id`` is not listed though its windows count.  Items of fewer than ``least``
    words are not looked for.
    """
    ship_package(docs.sparkSession)
    work = new_workdir(docs.sparkSession, "passages")
    windows = save(item_windows(items, window, shingle, least), f"{work}/windows")
    hits = save(shingle_hits(docs, windows), f"{work}/hits")
    found = save(contaminated_windows(hits, windows), f"{work}/found")
    # Occurrences by start: each adds what lies beyond the furthest end so far.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, x: F.struct(
            (a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(a["end"], x["start"]))).alias("n"),
            F.greatest(a["end"], x["end"]).alias("end")),
        lambda a: a["n"].cast("long"))
    words = found.groupBy("row").agg(covered.alias("n_hit"))
    owners = windows.select("window", "length", F.col("item_id").cast("string").alias("item")).distinct()
    listed = (found.select("row", "window", "length").distinct().join(owners, ["window", "length"])
              .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (hits.select("row", "doc_id", "n_words").join(words, "row", "left").join(listed, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of ``benchmark`` in every text of ``documents``."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without benchmark passages, with all their columns.

    An item of one or two words stands in many texts by chance and drops none.
    Rows of one id share a verdict; rows with a null id have one in common.
    """
    found = find_passages(docs, items, least=PASSAGE)
    hit = found.filter("n_hit > 0").select(F.col("doc_id").alias("id")).distinct()
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return held.join(hit, F.col("row.doc_id").eqNullSafe(F.col("id")), "left_anti").select("row.*")
