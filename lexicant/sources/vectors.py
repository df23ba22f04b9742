"""Pretrained word vectors in the text format: a header ``N D``, then one
line per word, ``word v1 ... vD`` separated by single spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicant.session import lookup_join


def table_lines(lines: DataFrame) -> DataFrame:
    """A catalogued vector file ``line_no, line`` (line 0 is the header) in
    the shape :func:`parse_vectors` reads: ``line_no, line, is_header``."""
    return lines.select("line_no", "line", (F.col("line_no") == 0).alias("is_header"))


def read_vector_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a vector text file as ``line_no, line, is_header``.

    The file is read in parallel splits.  ``line_no`` is an orderable file
    position (file, split offset, row within the split), not a dense number;
    it is only compared, to decide which duplicate line is later.
    """
    raw = spark.read.text(path)
    keyed = raw.select(
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("row")).alias("line_no"),
        F.col("value").alias("line"))
    first = keyed.agg(F.min("line_no").alias("k")).first()
    if first is None or first["k"] is None:
        raise ValueError(f"word-vector file {path} is empty")
    k = first["k"]
    is_header = ((F.col("line_no.file") == F.lit(k["file"]))
                 & (F.col("line_no.block") == F.lit(k["block"]))
                 & (F.col("line_no.row") == F.lit(k["row"])))
    return keyed.withColumn("is_header", is_header)


def vector_dimension(lines: DataFrame) -> int:
    """The dimension D from the header line ``N D``."""
    header = lines.filter("is_header").select("line").first()
    if header is None:
        raise ValueError("word-vector file has no header line")
    return int(header[0].split()[1])


def parse_vectors(lines: DataFrame, dim: int | None = None,
                  wanted: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse vector lines into ``term, vector array<float>`` and a quarantine.

    Trailing white space is dropped, then the line is split on single
    spaces.  A line whose value count differs from D, or with a value that is
    not a number, is quarantined.  When a term occurs on several good lines
    the line with the highest ``line_no`` wins.

    With the stored terms ``wanted`` (``term``), lines of other terms are left out while
    they are read, so a vector file of any size exchanges no more than these.
    """
    if dim is None:
        dim = vector_dimension(lines)
    body = lines.filter(~F.col("is_header"))
    fields = F.split(F.regexp_replace(F.col("line"), r"\s+$", ""), " ")
    named = body.withColumn("term", F.element_at(fields, 1))
    if wanted is not None:
        named = lookup_join(named, wanted.select("term"), "term", "left_semi")
    parsed = named.select(
        "line_no", "line", "term",
        F.transform(F.slice(fields, 2, F.size(fields)), lambda v: v.try_cast("float"))
        .alias("vector"))
    good = (F.size("vector") == dim) & F.forall("vector", lambda v: v.isNotNull())
    quarantine = parsed.filter(~good).select("line_no", "line")
    vectors = (parsed.filter(good)
               .groupBy("term")
               .agg(F.max_by("vector", "line_no").alias("vector")))
    return vectors, quarantine
