"""Session helpers: where jobs write, how they cut lineage, how they join.

Jobs write intermediate and final tables under the folder the cluster
names in ``spark.checkpoint.dir``; that folder is shared by every executor,
so a written table survives the loss of the executors that computed it.
"""

from __future__ import annotations

import io
import logging
import os
import threading
import uuid
import zipfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("lexicant")

# Largest lookup table (vocabulary, model rows, bounded error lists) that a
# join may broadcast: a row-count bound and a byte bound measured on the
# table itself.  Above either the join falls back to a shuffle join, where
# adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local default would not
    be visible to other executors.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    return path.rstrip("/")


def new_workdir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/lexicant/{job}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def save(df: DataFrame, path: str, partition_by: list[str] | None = None,
         fmt: str = "parquet", **options: str) -> DataFrame:
    """Write ``df`` to ``path``, with the writer's ``options``, and return the table read back.

    Reading back cuts the lineage: later stages restart from the written
    files instead of recomputing the whole plan after an executor loss.
    """
    writer = df.write.mode("overwrite").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    spark = df.sparkSession
    # The declared schema also holds for partition columns, whose values would
    # otherwise be read as numbers or dates where they look like these.
    return spark.read.format(fmt).schema(df.schema).load(path).select(*[f"`{c}`" for c in df.columns])


def _payload_bytes(df: DataFrame) -> Column:
    """Aggregate giving an upper estimate of the bytes a table's rows hold:
    8 bytes per fixed-size value, the UTF-8 length of strings and 8 bytes
    per array element, plus 16 bytes of row overhead."""
    total = F.lit(16)
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        t = f.dataType.typeName()
        if t == "string":
            size = F.coalesce(F.octet_length(c), F.lit(0)) + 8
        elif t == "array":
            size = F.coalesce(F.size(c), F.lit(0)) * 8 + 16
        elif t == "map":
            size = F.coalesce(F.size(c), F.lit(0)) * 64 + 16
        else:
            size = F.lit(8)
        total = total + size.cast("long")
    return F.sum(total)


def broadcast_size(small: DataFrame) -> tuple[int, int]:
    """Row count and estimated bytes of a (materialised) lookup table."""
    row = small.agg(F.count(F.lit(1)).alias("n"), _payload_bytes(small).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "inner",
                max_rows: int = BROADCAST_MAX_ROWS,
                max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join a large table to a lookup table, broadcasting the lookup side
    only when its measured size is within ``max_rows`` and ``max_bytes``.

    ``small`` is the right side and must be a materialised table (a written
    vocabulary or model) so that measuring it is cheap.  Only inner, left
    outer, left semi and left anti joins can build on the right side.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "leftsemi", "left_anti",
                   "leftanti"):
        raise ValueError(f"a lookup join cannot broadcast the right side of a {how!r} join")
    n, nbytes = broadcast_size(small)
    if n <= max_rows and nbytes <= max_bytes:
        return big.join(F.broadcast(small), on, how)
    log.info("lookup side has %d rows (~%d bytes); using a shuffle join", n, nbytes)
    return big.join(small, on, how)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` over the cluster's cores when it
    spans fewer partitions than that.

    A small table stored as one Parquet row group is read by one task, so
    CPU-heavy per-row work after the scan (tokenizing, n-grams, their
    partial counts) would run on one core.  Any large input already spans
    more partitions than there are cores and is returned unchanged, so no
    shuffle is added at scale.  The explicit partition count keeps adaptive
    execution from merging the small partitions back into one.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *[F.col(k) for k in keys])


_shipped: set[str] = set()
_shipping = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Operators that run Python code on executors (grouped-map training,
    batch scoring) call this.  The package's Python files are zipped in
    memory, written to a fresh folder under the shared checkpoint location,
    and added with ``addPyFile``, which distributes the archive to every
    executor.
    """
    with _shipping:
        if spark.sparkContext.applicationId not in _shipped:
            _ship(spark)
            _shipped.add(spark.sparkContext.applicationId)


def _ship(spark: SparkSession) -> None:
    sc = spark.sparkContext
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    target = f"{new_workdir(spark, 'package')}/lexicant.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
