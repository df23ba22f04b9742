"""Properties of the splits, the batch sampler and the neural kernels."""

import numpy as np
import pytest
import pandas as pd
from pyspark.sql import functions as F
from lexicant.operators.splitting import sample_batches, split_exact


def membership(df):
    return {r["id"]: r["split"] for r in df.collect()}


def test_split_is_exact_and_layout_independent(spark):
    ids = spark.range(1000).select(F.concat(F.lit("doc-"), F.col("id").cast("string")).alias("id"))
    one = split_exact(ids.repartition(1), 640, seed=7)
    many = split_exact(ids.repartition(7), 640, seed=7)
    a, b = membership(one), membership(many)
    assert a == b
    assert sum(v == "train" for v in a.values()) == 640
    assert set(membership(split_exact(ids, 5000)).values()) == {"train"}
    assert set(membership(split_exact(ids, 0)).values()) == {"val"}
    assert membership(split_exact(ids, 640, seed=8)) != a


def test_batches_are_exact_and_deterministic(spark):
    ids = spark.range(500).select(F.col("id"))
    a = sample_batches(ids.repartition(3), batch_size=64, steps=20, seed=1)
    b = sample_batches(ids.repartition(5), batch_size=64, steps=20, seed=1)
    rows_a = sorted((r["step"], r["id"]) for r in a.collect())
    assert rows_a == sorted((r["step"], r["id"]) for r in b.collect())
    per_step = a.groupBy("step").agg(F.count("*").alias("n"), F.countDistinct("id").alias("d"))
    assert {(r["n"], r["d"]) for r in per_step.collect()} == {(64, 64)}
    assert per_step.count() == 20
    tiny = sample_batches(spark.range(10).select("id"), batch_size=64, steps=3)
    assert tiny.count() == 30
