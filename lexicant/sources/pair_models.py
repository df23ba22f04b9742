"""Stored pair models: everything another job needs to score new pairs.

A store is three tables, each with a ``model_id``:

- ``models``: ``encoder`` (``cnn`` or ``gru``), ``doc_len`` and ``product``
  (sentence vectors multiplied instead of concatenated)
- ``vocabulary``: ``term, term_id`` from 2 (0 is padding, 1 unknown)
- ``tensors``: ``tensor, row, values``; the aligned word vectors are the tensor
  ``embedding``, one row per term id, and a vector is row 0 of its tensor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicant.operators import trainer
from lexicant.operators.pair_model import PairClassifier

MODEL_SCHEMA = "model_id string, encoder string, doc_len int, product boolean"
VOCAB_SCHEMA = "model_id string, term_id int, term string"
TENSOR_SCHEMA = "model_id string, tensor string, row int, values array<double>"

# Stored name of each trained parameter, and whether it is stored transposed
# (one row per output instead of one per input).
STORED_NAMES = {
    "head1.weight": ("linear1.weight", True), "head1.bias": ("linear1.bias", False),
    "head2.weight": ("linear2.weight", True), "head2.bias": ("linear2.bias", False),
}
for _b in "12":
    STORED_NAMES |= {
        f"conv{_b}.weight": (f"conv{_b}.weight", True), f"conv{_b}.bias": (f"conv{_b}.bias", False),
        f"bn{_b}.weight": (f"norm{_b}.weight", False), f"bn{_b}.bias": (f"norm{_b}.bias", False),
        f"bn{_b}.running_mean": (f"norm{_b}.mean", False),
        f"bn{_b}.running_var": (f"norm{_b}.var", False),
    }
for _short, _side in (("fwd", "forward"), ("bwd", "backward")):
    STORED_NAMES |= {
        f"gru.{_short}.w_i": (f"gru.{_side}.input", False),
        f"gru.{_short}.w_h": (f"gru.{_side}.state", False),
        f"gru.{_short}.b_i": (f"gru.{_side}.input_bias", False),
        f"gru.{_short}.b_h": (f"gru.{_side}.state_bias", False),
    }


def write_pair_model(spark: SparkSession, path: str, model_id: str, kernel: PairClassifier,
                     params: dict[str, np.ndarray], vocab: DataFrame) -> None:
    """Store one trained model, its vocabulary and its word vectors at ``path``."""
    stored = {"embedding": kernel.embedding}
    for name, values in params.items():
        target, transposed = STORED_NAMES[name]
        stored[target] = values.T if transposed else values
    spark.createDataFrame([(model_id, kernel.encoder, kernel.doc_len, kernel.combine == "product")],
                          MODEL_SCHEMA).write.mode("overwrite").parquet(f"{path}/models")
    named = F.lit(model_id).alias("model_id")
    vocab.select(named, "term_id", "term").write.mode("overwrite").parquet(f"{path}/vocabulary")
    trainer.model_table(spark, stored).select(named, "tensor", "row", "values") \
        .write.mode("overwrite").parquet(f"{path}/tensors")


def read_pair_models(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(models, vocabulary, tensors)`` of a store."""
    return (spark.read.schema(MODEL_SCHEMA).parquet(f"{path}/models"),
            spark.read.schema(VOCAB_SCHEMA).parquet(f"{path}/vocabulary"),
            spark.read.schema(TENSOR_SCHEMA).parquet(f"{path}/tensors"))


def restore(rows: pd.DataFrame, encoder: str, doc_len: int,
            product: bool) -> tuple[PairClassifier, dict[str, np.ndarray]]:
    """The classifier and parameters of one model's tensor rows."""
    arrays = {name: np.stack(part.sort_values("row")["values"].to_list())
              for name, part in rows.groupby("tensor")}
    params = {name: arrays[stored].T if transposed else arrays[stored]
              for name, (stored, transposed) in STORED_NAMES.items() if stored in arrays}
    dim = arrays["embedding"].shape[1]
    shape = {"hidden": params["head1.bias"].shape[1]}
    if encoder == "cnn":
        filters = [params[f"conv{b}.bias"].shape[1] for b in "12"]
        shape |= {"filters": filters, "kernels": (params["conv1.weight"].shape[0] // dim,
                                                  params["conv2.weight"].shape[0] // filters[0])}
    else:
        shape["hidden_gru"] = params["gru.fwd.w_h"].shape[1]
    return PairClassifier(arrays["embedding"], encoder=encoder, doc_len=doc_len,
                          combine="product" if product else "concat", **shape), params
