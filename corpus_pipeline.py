"""Prepare a training corpus: ``run(spark, tables_dir)`` applies all stages in order.

Each stage takes ``(spark, docs, tables_dir)`` and returns documents.  Its result is
stored under the session's shared folder and read back as the next stage's
input, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexicant.llm.balancing import sharded_documents
from lexicant.llm.decontamination import clean_documents
from lexicant.llm.mixing import mixed_documents
from lexicant.llm.near_duplicates import one_of_each_group
from lexicant.llm.quality_rules import keep_good
from lexicant.session import new_workdir, read_table, save


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs, read_table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return clean_documents(docs, read_table(spark, tables_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources get their target weights."""
    return mixed_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put documents into shards of nearly equal bytes."""
    return sharded_documents(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_workdir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), f"{work}/{name}")
    return docs
