"""Near-duplicate groups with SuperMinHash signatures.

Documents of equal shingle sets form a class first.  Signatures of one
document per class are cut into bands; documents that share a band are
candidates.  Candidates are compared on their full shingle sets, and linked
documents are joined into groups.

A signature slot holds the smallest value that any shingle gives it.  A
shingle visits the slots in an order of its own and gives the j-th one a
value between j and j + 1, so a document is done as soon as all its slots are
filled: a long text needs few visits per shingle, not one for each slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicant.llm.components import components
from lexicant.llm.words import chunks, hash_texts, lower_words, mix, shingle_hashes
from lexicant.session import new_workdir, read_table, save, ship_package

# Bands x rows slots.  At a similarity of 0.8, two documents share no band with a
# probability of 2e-6; at 0.3 they share one with 0.012.
BANDS, ROWS = 56, 7
# Visiting orders are steps modulo this prime, so no shingle meets a slot twice.
SLOTS = 397
# Bits of the table that tells which documents take part in comparisons: 8 MB.
ID_BITS = 1 << 26


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles in order; a shorter text is one shingle, an empty one has none."""
    return np.unique(shingle_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SLOTS`` values per set: equal in a slot with the sets' similarity."""
    shingles = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    out = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max)
    flat = out.ravel()
    first = (mix(shingles, 1) % np.uint64(SLOTS)).astype(np.int64)
    stride = (mix(shingles, 2) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    for step in range(SLOTS):
        if not len(shingles):
            break
        slot = (first + step * stride) % SLOTS
        value = (mix(shingles, step + 3) >> np.uint64(10)) | np.uint64(step << 54)
        np.minimum.at(flat, owner * SLOTS + slot, value)
        # Later visits give larger values: a document with all slots filled is done.
        unfilled = (out == np.iinfo(np.uint64).max).any(axis=1)
        live = unfilled[owner]
        shingles, owner, first, stride = shingles[live], owner[live], first[live], stride[live]
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """One hash per band of each signature; bands never share a hash."""
    rows = values[:, :BANDS * ROWS].reshape(len(values), BANDS, ROWS)
    key = np.zeros((len(values), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key ^ rows[:, :, i], i)
    return key


def _sets(texts: list[str | None], size: int) -> Iterator[tuple[slice, list[np.ndarray]]]:
    for part in chunks(texts, 2_000_000):
        hashes, bounds = hash_texts(texts[part], lower_words)
        yield part, [shingle_set(hashes[lo:hi], size) for lo, hi in zip(bounds, bounds[1:])]


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, bands``: equal sets have equal ``set_a, set_b``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, sets in _sets(list(batch["text"]), size):
                keys = band_keys(signatures(sets)).view(np.int64)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[part].to_numpy(), "n_shingles": [len(s) for s in sets],
                    "set_a": [int(mix(s, 5).sum().view(np.int64)) for s in sets],
                    "set_b": [int(mix(s, 6).sum().view(np.int64)) for s in sets],
                    "bands": [k if len(s) else k[:0] for k, s in zip(keys, sets)]})

    return docs.select("doc_id", "text").mapInPandas(
        read, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def stored_sets(docs: DataFrame, ids: DataFrame, size: int, path: str) -> DataFrame:
    """``id, grams``: the full shingle sets of the documents in ``ids``, and of few others.

    Tasks tell the wanted documents by a bit table of fixed size, so that no
    text has to be moved to be joined with its id.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_BITS))
    pages = (ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 15).alias("page"))
             .agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits")).collect())
    sent = docs.sparkSession.sparkContext.broadcast({row["page"]: bytes(row["bits"]) for row in pages})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(ID_BITS // 8, dtype=np.uint8)
        for page, bits in sent.value.items():
            table[page * 4096:(page + 1) * 4096] = np.frombuffer(bits, np.uint8)
        for batch in batches:
            at = batch["slot"].to_numpy()
            batch = batch[(table[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
            for part, sets in _sets(list(batch["text"]), size):
                yield pd.DataFrame({"id": batch["id"].iloc[part].to_numpy(), "grams": [s.tobytes() for s in sets]})

    named = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    return save(named.select("id", "text", slot.alias("slot")).mapInPandas(read, "id long, grams binary"), path)


def compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add ``linked``, whether the sets of ``a`` and ``b`` share ``percent`` % of their
    union, and, where ``crowded``, the shingles ``diff`` that only one of them has."""
    @F.pandas_udf("linked boolean, diff array<long>")
    def compared(left: pd.Series, right: pd.Series, crowded: pd.Series) -> pd.DataFrame:
        linked, diffs = [], []
        for x, y, wanted in zip(left, right, crowded):
            a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            diff = np.setxor1d(a, b, assume_unique=True)
            both = (len(a) + len(b) - len(diff)) // 2
            linked.append(100 * both >= percent * (both + len(diff)))
            diffs.append(diff.view(np.int64) if wanted else diff[:0].view(np.int64))
        return pd.DataFrame({"linked": linked, "diff": diffs})

    x, y = sets.alias("x"), sets.alias("y")
    return (pairs.join(x, F.col("a") == F.col("x.id")).join(y, F.col("b") == F.col("y.id"))
            .withColumn("c", compared("x.grams", "y.grams", "crowded")).select(*pairs.columns, "c.*"))


def pairs_beside_hubs(compared: DataFrame, percent: int) -> DataFrame:
    """Candidates ``a, b`` among documents compared with one hub, of which one at least is not linked to it.

    Two sets differ by what one, but not the other, differs from the hub.  If
    y is too far from the hub and x is near enough to y, they share more than
    about half of x's differences: in exact terms, more than
    (d + q * (hub size - x size)) / 2 of d, where q is the greatest difference of
    linked sets over their total size.  So one of x's rarest differences must
    be among y's.  A join on those finds every such pair, and drops a match that
    leaves too few differences after it in either order of rarity.  Independent
    edits of one text share next to none, however many there are.
    """
    q = (100 - percent) / (100 + percent)
    open_hubs = compared.filter("crowded and not linked").select("b").distinct()
    differs = compared.filter("crowded").join(open_hubs, "b", "left_semi").select(
        "b", F.struct("a", "linked", F.col("n_a").alias("n"), F.size("diff").alias("d"),
                      ((F.size("diff") + q * (F.col("n_b") - F.col("n_a"))) / 2).alias("unshared")).alias("x"),
        "diff").select("b", "x", F.explode("diff").alias("gram"))
    counts = differs.groupBy("b", "gram").agg(F.count("*").alias("f"), F.min("x.linked").alias("all_linked"))
    shared = differs.join(counts.filter("f > 1"), ["b", "gram"])
    own = Window.partitionBy("b", "x.a")
    # Differences that occur once come first, though no join needs them.
    place = F.col("x.d") - F.count("*").over(own) + F.row_number().over(own.orderBy("f", "gram"))
    ranked = shared.withColumn("place", place).filter("not all_linked")
    first = ranked.filter(F.col("place") <= F.col("x.d") - F.floor(F.col("x.unshared") - 1e-9))
    others = ranked.filter("not x.linked").select("b", "gram", F.col("x").alias("y"), F.col("place").alias("y_place"))
    needed = (F.col("x.d") + F.col("y.d") - q * (F.col("x.n") + F.col("y.n"))) / 2 - 1e-9
    left = 1 + F.least(F.col("x.d") - F.col("place"), F.col("y.d") - F.col("y_place"))
    return (first.join(others, (first["b"] == others["b"]) & (first["gram"] == others["gram"])
                       & (F.col("x.a") != F.col("y.a")) & (left >= needed))
            .select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b")).distinct())


def link_classes(bands: DataFrame, docs: DataFrame, size: int, percent: int, work: str) -> DataFrame:
    """Links ``a, b`` that connect all similar documents in ``bands`` (``id``, ``n``, ``key``, ``members``),
    a row per document and shared band.

    In each band all documents are compared with its hub, the one that shares
    its bands with most others.  In a group of copies that is the least altered text,
    so few comparisons per document join the group.  Pairs that this leaves open
    are found by their differences from the hub.
    """
    central = bands.groupBy("id").agg(F.sum("members").alias("weight"))
    ranked = bands.join(central, "id")
    hubs = ranked.groupBy("key").agg(F.min(F.struct((-F.col("weight")).alias("w"), "id", "n")).alias("hub"))
    pairs = save(bands.join(hubs, "key").filter("id != hub.id")
                 .groupBy(F.col("id").alias("a"), F.col("hub.id").alias("b"))
                 .agg(F.first("n").alias("n_a"), F.first("hub.n").alias("n_b"),
                      F.max(F.col("members") > 2).alias("crowded")), f"{work}/pairs")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = stored_sets(docs, ids, size, f"{work}/sets")
    compared = save(compare(pairs, sets, percent), f"{work}/compared")
    rest = save(pairs_beside_hubs(compared, percent).withColumn("crowded", F.lit(False)), f"{work}/rest")
    return compared.unionByName(compare(rest, sets, percent), allowMissingColumns=True).filter(
        "linked").select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Two documents are linked if the sets of their ``size``-word shingles share at
    least ``percent`` % of their union; ``component_id`` is the smallest id reachable
    by links, and only that document is kept.  A text of fewer words is one
    shingle; a null or blank text has none and is linked with nothing.  Rows
    that share an id count as one document.  A null id has a null
    ``component_id``, links nothing and is kept.
    """
    ship_package(docs.sparkSession)
    work = new_workdir(docs.sparkSession, "near-duplicates")
    prints = save(fingerprints(docs, size), f"{work}/prints")
    sets = prints.filter("n_shingles > 0 and doc_id is not null")
    classes = save(sets.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first")), f"{work}/classes")
    keyed = (sets.join(classes.select(F.col("first").alias("doc_id"), "set_a", "set_b"),
                       ["doc_id", "set_a", "set_b"], "left_semi")
             .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.explode("bands").alias("key")))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    bands = save(keyed.join(shared, "key"), f"{work}/bands")
    own = save(sets.join(classes, ["set_a", "set_b"]).select("doc_id", "first").distinct(), f"{work}/own")
    # An id whose rows have different sets links the classes of these sets.
    several = own.groupBy("doc_id").agg(F.min("first").alias("a"), F.max("first").alias("z")).filter("a < z")
    links = own.join(several, "doc_id").select("a", F.col("first").alias("b")).unionByName(
        link_classes(bands, docs, size, percent, work))
    groups = components(links, f"{work}/groups")
    member = own.join(groups, F.col("first") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "first").alias("component")).groupBy("doc_id").agg(
        F.min("component").alias("component"))
    return (prints.select("doc_id", "n_shingles").join(member, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all ``documents`` by their two-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), size=2, percent=80)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Of rows that share a kept id, one stays.
    """
    verdicts = near_duplicates(docs)
    dropped = verdicts.filter(~F.col("kept")).select("doc_id").distinct()
    repeated = verdicts.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1")
    kept = docs.join(dropped, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
