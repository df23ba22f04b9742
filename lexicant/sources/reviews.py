"""Labelled review files.

A review corpus is laid out as ``reviews/{train|test}/{pos|neg}/NAME``: the
first folder gives the split, the second the label (pos = 1, neg = 0).  Only
files whose name ends in ``txt`` are reviews, and only the first line of a
file is its text.

Two entry points share one projection:

- :func:`review_corpus` takes a listing table (``file_path, content, ...``)
  such as a catalogued copy of the folder;
- :func:`read_review_folder` reads the folder itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicant.functions.text import first_line

CORPUS_SCHEMA = "id string, text string, label int, split string"


def file_name(path) -> F.Column:
    return F.substring_index(path, "/", -1)


def review_corpus(files: DataFrame, path_col: str = "file_path",
                  content_col: str = "content") -> DataFrame:
    """One row per review file: ``id, text, label, split``.

    Keeps files whose name ends in ``txt`` (``.txt~``, ``.json`` and
    ``.lst`` are dropped, ``_``-prefixed names kept).  ``id`` is the path,
    ``text`` the content up to and including its first line feed.
    """
    path = F.col(path_col)
    # Folders below the corpus root: .../reviews/<split>/<pos|neg>/<name>
    parts = F.split(path, "/")
    n = F.size(parts)
    split = F.element_at(parts, n - 2)
    polarity = F.element_at(parts, n - 1)
    return (files
            .filter(file_name(path).endswith("txt"))
            .select(path.alias("id"),
                    first_line(F.col(content_col)).alias("text"),
                    F.when(polarity == "pos", 1).when(polarity == "neg", 0)
                    .cast("int").alias("label"),
                    split.alias("split")))


def read_review_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the files of ``root``, which holds ``{train|test}/{pos|neg}`` folders, as a
    review-files table: ``file_path, content, size_bytes, modified_at``.

    One task lists each folder, then all cores read the files.  Empty files and
    names that begin with ``_`` or ``.`` count, which Spark's own file sources skip.
    ``file_path`` keeps the path from the folder named ``reviews`` onwards
    when there is one.  A file that is not UTF-8 has replacement characters.
    """
    def entries(folder: str, kind: fs.FileType) -> list[fs.FileInfo]:
        found = fs.FileSystem.from_uri(root)[0].get_file_info(fs.FileSelector(folder))
        return [e for e in found if e.type == kind]

    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder in batch["folder"]:
                found = [e for e in entries(folder, fs.FileType.File) if e.base_name.endswith("txt")]
                yield pd.DataFrame({"path": [e.path for e in found], "size_bytes": [e.size for e in found],
                                    "modified_at": pd.to_datetime([e.mtime for e in found], utc=True)})

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store = fs.FileSystem.from_uri(root)[0]
        for batch in batches:
            # Few files at once, so that a task never holds many texts.
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                texts = []
                for path in part["path"]:
                    with store.open_input_stream(path) as file:
                        texts.append(file.read().decode("utf-8", "replace"))
                yield part.assign(content=texts)

    top = fs.FileSystem.from_uri(root)[1]
    folders = [(e.path,) for half in entries(top, fs.FileType.Directory)
               for e in entries(half.path, fs.FileType.Directory)]
    listing = "path string, size_bytes long, modified_at timestamp"
    listed = (spark.createDataFrame(folders, "folder string").repartition(max(1, len(folders)), "folder")
              .mapInPandas(names, listing))
    path = F.col("path")
    inside = F.concat(F.lit("reviews/"), F.substring_index(path, "/reviews/", -1))
    return (listed.repartition(spark.sparkContext.defaultParallelism, "path")
            .mapInPandas(contents, listing + ", content string")
            .select(F.when(F.instr(path, "/reviews/") > 0, inside).otherwise(path).alias("file_path"),
                    "content", "size_bytes", "modified_at"))


def folder_corpus(files: DataFrame, folder: str) -> DataFrame:
    """The rows of one ``split/polarity`` folder (e.g. ``train/pos``) as a
    corpus of its own: ``id, text, label``."""
    return (review_corpus(files.filter(F.col("file_path").contains(f"/{folder}/")))
            .select("id", "text", "label"))


def union_corpora(corpora: list[DataFrame]) -> DataFrame:
    """Concatenate corpora by column name, keeping every row and duplicate."""
    out = corpora[0]
    for c in corpora[1:]:
        out = out.unionByName(c)
    return out
