"""Labelled sentence pairs.

Deliveries arrive as rows ``pair_row, source, genre, premise_id, sentence1,
sentence2, gold_label, annotated_at, ingested_at``.  A pair may be delivered
again later with a corrected label; the latest arrival per ``pair_row`` is
the current row.  Valid rows carry one of the three class labels exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicant.session import new_workdir, save

# Class ids of the three pair labels.
LABELS = {"entailment": 0, "neutral": 1, "contradiction": 2}

DELIVERY_COLUMNS = ["pair_row", "source", "genre", "premise_id", "sentence1", "sentence2",
                    "gold_label", "annotated_at", "ingested_at"]


def label_id(label_col) -> F.Column:
    """Exact mapping of label strings to class ids; anything else is null."""
    c = F.col(label_col) if isinstance(label_col, str) else label_col
    expr = F.lit(None).cast("int")
    for name, idx in reversed(list(LABELS.items())):
        expr = F.when(c == F.lit(name), F.lit(idx)).otherwise(expr)
    return expr.cast("int")


def latest_deliveries(deliveries: DataFrame, key: str = "pair_row",
                      order: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Rows that share key and order value are copies, so any of them is the
    answer.  The aggregation is partial per partition before the shuffle.
    """
    cols = [c for c in deliveries.columns if c != key]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    return (deliveries.groupBy(key).agg(latest.alias("_row"))
            .select(key, *[F.col("_row")[c].alias(c) for c in cols]))


def validate_pairs(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split current deliveries into valid pairs and a quarantine.

    Valid pairs: ``id, source, sentence1, sentence2, label, genre`` with a
    null hypothesis read as '' and a null genre as 'base'.
    """
    lid = label_id("gold_label")
    tagged = current.withColumn("_label", lid)
    valid = tagged.filter(F.col("_label").isNotNull()).select(
        F.col("pair_row").alias("id"),
        "source",
        F.col("sentence1"),
        F.coalesce(F.col("sentence2"), F.lit("")).alias("sentence2"),
        F.col("_label").alias("label"),
        F.coalesce(F.col("genre"), F.lit("base")).alias("genre"))
    quarantine = tagged.filter(F.col("_label").isNull()).drop("_label")
    return valid, quarantine


def read_pair_tsv(spark: SparkSession, path: str, default_genre: str = "base") -> DataFrame:
    """Read a headed, tab-separated pair file as a delivery table.

    Columns are taken by name (``sentence1``, ``sentence2``, ``gold_label``
    and, when present, ``genre``); the row id is the row's position in the
    file, from 0, however the file is split for reading.  A folder's files are
    numbered on in order of their names.
    """
    raw = (spark.read.option("sep", "\t").option("header", True).option("quote", "\u0000")
           .csv(path))
    genre = F.col("genre") if "genre" in raw.columns else F.lit(None).cast("string")
    with_pos = raw.select("*", F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.file_block_start").alias("_block"),
                          F.monotonically_increasing_id().alias("_mono"))
    # One row per split of the input: where it starts, counted in rows.
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (with_pos.groupBy("_file", "_block")
              .agg(F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))))
    return with_pos.join(splits, ["_file", "_block"]).select(
        (F.col("_before") + F.col("_mono") - F.col("_first")).alias("pair_row"),
        F.lit(path).alias("source"),
        F.coalesce(genre, F.lit(default_genre)).alias("genre"),
        F.lit(None).cast("long").alias("premise_id"),
        F.col("sentence1"), F.col("sentence2"), F.col("gold_label"),
        F.current_timestamp().alias("annotated_at"),
        F.current_timestamp().alias("ingested_at"))


# Stands for a quoted empty field while a file is read; an unquoted one is null.
_EMPTY = "\ue000empty\ue000"


def read_pair_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of headed, tab-separated pair files, in which each source has a
    folder ``source=NAME``: ``pair_row, source, genre, sentence1, sentence2, gold_label``.

    Each file's own header tells its columns, whose order may differ.  A field in
    quotes may hold tabs and line breaks, with its quotes doubled.  Fields come back unchanged; an
    empty field without quotes, or a missing column, is null.  Because
    records may span lines, one task reads a file: cut large corpora into several.
    """
    start = F.col("_metadata.file_block_start")
    name = F.col("_metadata.file_path").alias("_file")
    found = (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
             .select(name, start.alias("_start"), "value", F.monotonically_increasing_id().alias("_at"))
             .filter("_start = 0").groupBy("_file")
             .agg(F.split(F.regexp_replace(F.min_by("value", "_at"), r"[\r\"]", ""), "\t").alias("_header")))
    # Stored, one row per file, so that the files are not searched again when their columns are named.
    headers = save(found, new_workdir(spark, "pair_headers"))
    width = headers.agg(F.max(F.size("_header"))).first()[0]
    if width is None:
        raise ValueError(f"there are no pair files in {path}")
    rows = (spark.read.schema(", ".join(f"_{k} string" for k in range(width)) + ", source string")
            .options(sep="\t", header=True, quote='"', escape='"', multiLine=True, lineSep="\n", emptyValue=_EMPTY,
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, enforceSchema=True)
            .csv(path).select("*", name))
    fields = F.array(*[F.when(F.col(f"_{k}") == _EMPTY, "").otherwise(F.col(f"_{k}")) for k in range(width)])

    def column(wanted: str) -> F.Column:
        return F.get(fields, F.array_position("_header", wanted).cast("int") - 1).alias(wanted)

    return rows.join(headers, "_file").select(
        column("pair_row").cast("long").alias("pair_row"), "source",
        *[column(c) for c in ("genre", "sentence1", "sentence2", "gold_label")])
