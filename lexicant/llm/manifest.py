"""Merkle manifest of a dataset: one hash for all documents, and a proof for each.

Each source is a tree of its own, whose leaves are its documents in order of id.
Every three consecutive nodes have a parent, up to the source's root; these
roots, in order of source, are the leaves of a last tree.  A proof holds the
hashes beside the way from a document to the top: with it, one document can be
checked alone.

Leaves are numbered, and their ranks written to base three.  Within a block of
729 leaves, grouping away one digit after the other nests each node's children
in it, and one pass over the nested block gives the proofs of all its leaves.
The tops of blocks are the leaves of the next, far smaller round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicant.functions.text import let
from lexicant.session import lookup_join, new_workdir, save

FAN = 3
DIGITS = 6
BLOCK = FAN ** DIGITS
# A proof in a lookup table takes up to a few kilobytes.
LOOKUP_ROWS = 50_000
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(**changed: Column) -> Column:
    """Hash of a document's ``FIELDS``, each with its length before it; a null is told from an empty text."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(changed.get(c, F.col(c))) for c in FIELDS]), 256)


def numbered(nodes: DataFrame, order: list[str], work: str) -> DataFrame:
    """Add ``rank``, from 0 within each ``tree`` in the given order, and ``n``, the nodes of the tree.

    Rows are sorted in ranges over the cluster; only row counts per range and
    tree are added up, so a tree can hold most of all rows.
    """
    by = ["tree", *order]
    ranged = save(nodes.repartitionByRange(*by).sortWithinPartitions(*by).select(
        "*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")), f"{work}/sorted")
    counts = ranged.groupBy("tree", "range").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    # Each range has one part at most of a tree, so their list stays short.
    parts = F.array_sort(F.collect_list(F.struct("range", "rows", "first")))
    starts = (counts.groupBy("tree").agg(parts.alias("parts")).select(
        "tree", F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["rows"]).alias("n"),
        F.posexplode("parts").alias("k", "p"), "parts")
        .select("tree", "n", F.col("p.range").alias("range"), F.aggregate(
            F.slice("parts", F.lit(1), F.col("k")), -F.col("p.first"), lambda n, p: n + p["rows"]).alias("shift")))
    return (lookup_join(ranged, save(starts, f"{work}/starts"), ["tree", "range"])
            .select(*nodes.columns, "n", (F.col("at") + F.col("shift")).alias("rank")))


def nested_blocks(nodes: DataFrame) -> DataFrame:
    """``tree, n, block, hash, kids``: a row per block, its nodes nested in ``kids`` as a tree.

    ``nodes`` has ``tree, n, rank, hash, item``.  A node that is alone in its tree has no parent.
    """
    digits = [f"d{k}" for k in range(DIGITS)]
    rows = nodes.select(
        "tree", "n", F.floor(F.col("rank") / BLOCK).alias("block"), "hash", F.col("item").alias("kids"),
        *[(F.floor(F.col("rank") / FAN ** k) % FAN).cast("int").alias(d) for k, d in enumerate(digits)])
    # All groupings below include these columns, so rows are exchanged once.
    rows = rows.repartition("tree", "block")
    for k, digit in enumerate(digits):
        kids = F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), "hash", "kids")),
                            lambda a, b: a["digit"] - b["digit"])
        keys = ["tree", "n", "block", *digits[k + 1:]]
        rows = rows.groupBy(*keys).agg(kids.alias("kids")).select(
            *keys, "kids", F.when(F.col("n") <= FAN ** k, F.col("kids")[0]["hash"]).otherwise(
                F.sha2(F.array_join(F.transform("kids", lambda c: c["hash"]), ""), 256)).alias("hash"))
    return rows


def _ways(kids: Column, k: int, above: list[Column]) -> Column:
    """``item, hash, path`` of all leaves below ``kids``, the nodes at height ``k``."""
    def child(c: Column, i: Column) -> Column:
        hashes = F.transform(kids, lambda x: x["hash"])
        beside = F.when(F.col("n") > FAN ** k, F.struct(
            F.array_join(F.slice(hashes, F.lit(1), i), "").alias("left"),
            F.array_join(F.slice(hashes, i + 2, F.lit(FAN)), "").alias("right")))
        if k:
            return let(beside, lambda own: _ways(c["kids"], k - 1, [own, *above]))
        path = F.filter(F.array(beside, *above), lambda x: x.isNotNull())
        return F.array(F.struct(c["kids"].alias("item"), c["hash"].alias("hash"), path.alias("path")))

    return F.flatten(F.transform(kids, child))


def climb(nodes: DataFrame, work: str) -> tuple[list[DataFrame], DataFrame]:
    """Stored blocks of all rounds, and ``tree, hash`` of each tree's root."""
    rounds: list[DataFrame] = []
    while True:
        rounds.append(save(nested_blocks(nodes), f"{work}/{len(rounds)}"))
        nodes = rounds[-1].select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("rank"),
                                  "hash", F.col("block").alias("item"))
        if nodes.filter("n > 1").isEmpty():
            return rounds, nodes.select("tree", "hash")


def descend(rounds: list[DataFrame], tops: DataFrame, work: str) -> DataFrame:
    """``item, hash, path, root`` of all leaves.

    ``tops`` has ``tree, path, root``: the way on from each tree's root, and that root.
    """
    above = tops.select("tree", F.lit(0).cast("long").alias("block"), F.col("path").alias("up"), "root")
    for k in reversed(range(len(rounds))):
        above = save(above, f"{work}/above-{k}")
        held = lookup_join(rounds[k], above, ["tree", "block"], max_rows=LOOKUP_ROWS)
        leaves = held.select("tree", "up", "root", F.explode(_ways(F.col("kids"), DIGITS - 1, [])).alias("leaf"))
        found = leaves.select("tree", "leaf.item", "leaf.hash", F.concat("leaf.path", "up").alias("path"), "root")
        if k:
            above = found.select("tree", F.col("item").alias("block"), F.col("path").alias("up"), "root")
    return found


def proofs(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """``doc_id, leaf, received, subroot, root, path`` of every document.

    ``path`` lists, from the leaf up, the joined hashes ``left`` and ``right`` of a
    node; ``subroot`` is the root of the document's source.  ``received`` is the
    hash of a copy of the document, for :func:`folded`.  Documents of a null source
    form a tree of their own, which comes first.  Rows of equal id are ordered by
    their hashes, and a null id comes first.  An empty table has no proofs.
    """
    work = new_workdir(docs.sparkSession, "manifest")
    # Null sorts before every text, the empty one included.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaf = leaf_hash()
    leaves = save(docs.select(tree.alias("tree"), "doc_id", leaf.alias("hash"),
                              (leaf if received is None else received).alias("received")), f"{work}/leaves")
    ranked = numbered(leaves, ["doc_id", "hash"], f"{work}/documents")
    rounds, subroots = climb(ranked.withColumn("item", F.struct("doc_id", "received")), f"{work}/documents")
    named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("item"), "hash")
    top_rounds, root = climb(numbered(named, ["item"], f"{work}/sources"), f"{work}/sources")
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    sources = descend(top_rounds, root.select("tree", nothing.alias("path"), F.col("hash").alias("root")),
                      f"{work}/sources")
    tops = sources.select(F.col("item").alias("tree"), "path", F.struct("hash", "root").alias("root"))
    return descend(rounds, tops, f"{work}/documents").select(
        "item.doc_id", F.col("hash").alias("leaf"), "item.received", F.col("root.hash").alias("subroot"),
        "root.root", "path")


def folded(leaf: str, path: str) -> Column:
    """The root that a leaf's hash leads to along a path."""
    return F.aggregate(path, F.col(leaf), lambda h, p: F.sha2(F.concat(p["left"], h, p["right"]), 256))


def verify_copies(docs: DataFrame) -> DataFrame:
    """Check the copy ``received_text`` of every document against the manifest of ``docs``.

    ``verified`` tells whether the copy, folded along the proof of the original, leads to the same root.
    """
    checked = proofs(docs, leaf_hash(text=F.col("received_text")))
    beside = F.array_join(F.transform("path", lambda p: F.concat(p["left"], p["right"])), "")
    return (checked.withColumn("folded_root", folded("received", "path"))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
