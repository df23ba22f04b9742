"""Mix sources to target weights with Sainte-Lague apportionment.

The mix is made of blocks of equal word count.  Sources compete for blocks
by their quotients target / (2k + 1); the highest quotients win, which gives
each source an integer quota in every shard of the mix.  Each source's
documents, laid end to end in seeded order and repeated as often as needed,
then fill its blocks one after the other.  Everything is built-in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicant.llm.order import running_total
from lexicant.session import new_workdir, read_table, save

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """``source``, ``source_size``, ``target`` from ``source``, ``size``.

    Sources in code-point order, null last, weigh 1, 2, 3 and again.  They
    share the total size by weight, but none gets more than ``max_repeats``
    times its own size; the excess is shared by weight among the others.
    With sources sorted by the level at which they hit that limit, the ones
    at their limit come first, so running sums give the final level.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sources.withColumn("weight", (place - 1) % 3 + 1)
    by_level = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = by_level.rowsBetween(Window.unboundedPreceding, -1), \
        by_level.rowsBetween(0, Window.unboundedFollowing)
    limit = max_repeats * F.col("source_size")
    levels = weighed.withColumn("level", (
        F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(earlier), F.lit(0)))
        / F.sum("weight").over(later))
    # The level of the first source below its limit holds for all after it.
    found = levels.withColumn("free", F.when(limit > F.col("level") * F.col("weight"), F.col("level")))
    final = F.first("free", ignorenulls=True).over(
        by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (found.withColumn("final", final)
            .select("source", "source_size", F.least(
                limit.cast("double"), F.coalesce(F.col("final") * F.col("weight"), limit.cast("double")))
                .alias("target")))


def shard_quotas(targets: DataFrame, block_words: int, n_shards: int) -> DataFrame:
    """``source``, ``shard``, ``quota``: blocks of each source in each shard.

    Apportioning the first m blocks for a growing m never takes a block back,
    so a shard's quotas are the differences between two apportionments.  The
    quotients surely above and surely below the last winning one are settled by
    arithmetic; only about two per source and shard are compared.
    """
    every = Window.partitionBy()
    n, total = F.count("*").over(every), F.sum("target").over(every)
    shares = targets.filter("target > 0").select(
        "source", "target", n.alias("n"), total.alias("total"),
        F.ceil(total / block_words).alias("blocks"))
    ends = (shares.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
            .withColumn("seats", F.floor(F.col("blocks") * (F.col("shard") + 1) / n_shards))
            .withColumn("share", F.col("seats") * F.col("target") / F.col("total")))
    scale = F.col("n") / 2 / F.greatest("seats", F.lit(1))
    sure = F.greatest(F.floor(F.col("share") * (1 - scale) + 0.5 - 1e-6), F.lit(0))
    most = F.floor(F.col("share") * (1 + scale) + 0.5 + 1e-6)
    open_seats = ends.withColumn("sure", sure).withColumn("k", F.explode(F.sequence("sure", most)))
    ranked = open_seats.withColumn("place", F.row_number().over(
        Window.partitionBy("shard").orderBy((F.col("target") / (2 * F.col("k") + 1)).desc(),
                                            F.col("source").asc_nulls_last(), "k")))
    left = ends.withColumn("sure", sure).groupBy("shard").agg(
        (F.first("seats") - F.sum("sure")).alias("left"))
    held = (ranked.join(left, "shard").groupBy("source", "shard")
            .agg((F.first("sure") + F.count_if(F.col("place") <= F.col("left"))).alias("held")))
    earlier = F.lag("held", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return held.select("source", "shard", (F.col("held") - earlier).alias("quota"))


def mix(docs: DataFrame, seed: int = 0, block_words: int = 16, n_shards: int = 16,
        max_repeats: int = 3) -> DataFrame:
    """Words that the mix takes from each document, repeats counted.

    Returns ``doc_id, source, size, source_size, target, taken, first_shard``, a
    row per input row; ``first_shard`` is the shard of the mix in which the
    document first appears, null if nothing is taken.  A null text has size
    0 and a null source is a source like others.  Rows of equal id keep
    separate rows.
    """
    work = new_workdir(docs.sparkSession, "mix")
    sizes = save(docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("rank")), f"{work}/sizes")
    targets = save(source_targets(sizes, max_repeats), f"{work}/targets")
    quotas = save(shard_quotas(targets, block_words, n_shards), f"{work}/quotas")
    so_far = F.sum("quota").over(Window.partitionBy("source").orderBy("shard"))
    plan = (quotas.withColumn("end", so_far * block_words).groupBy("source")
            .agg(F.max("end").alias("words"), F.sort_array(F.collect_list("end")).alias("ends")))
    plan = (targets.alias("t").join(plan.alias("p"), F.expr("t.source <=> p.source"), "left")
            .select(F.col("t.source").alias("of"), "source_size", "target", "ends",
                    F.least(F.coalesce("words", F.lit(0)), max_repeats * F.col("source_size"))
                    .alias("words")))
    placed = running_total(sizes, "source", "size", "rank", "start")
    whole = F.expr("words div source_size")
    rest = F.col("words") - whole * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    return (placed.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("taken", F.when(F.col("size") > 0, whole * F.col("size") + part)
                        .otherwise(0).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "taken",
                    F.when(F.col("taken") > 0, F.size(F.filter("ends", lambda e: e <= F.col("start"))))
                    .alias("first_shard")))


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes from every document in ``documents``."""
    return mix(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "first_shard")


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` as the mix takes them: a document is repeated, or left out, by
    its taken words over its size, rounded to whole documents.

    A document without words has no size to mix by and is left out.  Rows of
    equal id, source and size share one decision.
    """
    taken = (mix(docs, seed).groupBy("doc_id", "source", "size").agg(F.max("taken").alias("taken"))
             .filter("taken > 0").select(F.col("doc_id").alias("id"), F.col("source").alias("of"), F.col("size").alias("words"),
                     F.round(F.try_divide("taken", "size")).cast("int").alias("copies"))
             .filter("copies > 0"))
    held = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.regexp_count("text", F.lit(WORD)).alias("size"))
    same = (F.col("row.doc_id").eqNullSafe(F.col("id")) & F.col("row.source").eqNullSafe(F.col("of"))
            & (F.col("size") == F.col("words")))
    return (held.join(taken, same)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*"))
