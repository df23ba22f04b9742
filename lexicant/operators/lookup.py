"""Dictionary lookups of terms on Arrow batches, against a broadcast table.

A vocabulary is capped, so every task can hold it.  Terms are then looked up where the
text is read: neither texts nor terms are exchanged.  One table serves any number of
vocabularies: it maps a term to its id in each of them, so a text is
analysed once however many models score it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from lexicant.session import broadcast_size, ship_package

# Largest vocabulary that each Python worker may hold.
MAX_TERMS = 500_000
MAX_BYTES = 64 * 1024 * 1024
# Vector values that pooling holds at once.
MAX_VALUES = 4_000_000


@dataclass
class TermTable:
    """``ids[k, m]`` is the id of term k in vocabulary m, or -1."""

    terms: pa.Array
    ids: np.ndarray

    def find(self, lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Row of each term in the given lists, -1 if unknown, and where each list begins."""
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        rows = pc.fill_null(pc.index_in(lists.flatten(), value_set=self.terms), -1)
        return rows.to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths)])

    def encode(self, rows: np.ndarray, bounds: np.ndarray, which: int,
               unknown_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids under one vocabulary, and where each list begins; unknown terms are dropped or get an id."""
        ids = np.where(rows >= 0, self.ids[rows, which], -1) if len(self.ids) else np.full(len(rows), -1)
        if unknown_id is not None:
            return np.where(ids < 0, unknown_id, ids), bounds
        known = ids >= 0
        return ids[known], np.concatenate([[0], np.cumsum(known)])[bounds]


def term_table(vocab: DataFrame, names: Sequence[str] | None = None, name_col: str = "model_id") -> Broadcast | None:
    """Broadcast the vocabularies ``names`` of ``vocab`` as one table, or its only one.

    ``vocab`` must be stored.  Returns None if it is too large to be held by every worker.
    """
    rows, size = broadcast_size(vocab)
    if rows > MAX_TERMS or size > MAX_BYTES:
        return None
    found = vocab.select("term", "term_id", *([name_col] if names else [])).toPandas()
    terms, at = np.unique(found["term"].to_numpy(dtype=object), return_inverse=True) if len(found) else ([], [])
    ids = np.full((len(terms), len(names or [0])), -1, dtype=np.int32)
    which = found[name_col].map({n: k for k, n in enumerate(names)}) if names else np.zeros(len(found), dtype=int)
    ids[at, which] = found["term_id"]
    ship_package(vocab.sparkSession)
    return vocab.sparkSession.sparkContext.broadcast(TermTable(pa.array(terms, pa.string()), ids))


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def encode_columns(df: DataFrame, keys: Sequence[str], columns: dict[str, str], table: Broadcast,
                   unknown_id: int | None = None) -> DataFrame:
    """``keys`` and, for each term array in ``columns`` (output name -> input column), the ids of its terms in order.

    A null array gives an empty one.  Whole batches are mapped, because Spark does not
    pull a Python function out of a projection whose input has nested lambda variables.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = table.value
        for batch in batches:
            ids = [_lists(*held.encode(*held.find(batch.column(len(keys) + k)), 0, unknown_id), pa.int32())
                   for k in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keys)], *ids], [*keys, *columns])

    rows = df.select(*keys, *[F.col(c).alias(f"_terms{k}") for k, c in enumerate(columns.values())])
    schema = StructType(rows.schema.fields[:len(keys)] + [StructField(c, ArrayType(IntegerType())) for c in columns])
    return rows.mapInArrow(read, schema)


def term_ids_by_model(terms: str, table: Broadcast, unknown_id: int | None = None) -> Column:
    """A struct of one ``array<int>`` for each vocabulary of the table, named ``m0``, ``m1`` and so on."""
    names = [f"m{k}" for k in range(table.value.ids.shape[1])]

    @F.arrow_udf(", ".join(f"{n} array<int>" for n in names))
    def encode(lists: pa.Array) -> pa.Array:
        held = table.value
        found = held.find(lists)
        return pa.StructArray.from_arrays(
            [_lists(*held.encode(*found, k, unknown_id), pa.int32()) for k in range(len(names))], names)

    return encode(terms)


def segment_means(ids: np.ndarray, bounds: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Mean of the matrix rows ``ids`` of each segment; zeros for an empty one.  Ids beyond the matrix are zeros."""
    out = np.zeros((len(bounds) - 1, matrix.shape[1]))
    lengths = np.diff(bounds)
    step = max(1, MAX_VALUES // max(1, matrix.shape[1]))
    start = 0
    while start < len(lengths):  # some segments at a time, or one long one
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + step, side="right")) - 1)
        own = ids[bounds[start]:bounds[end]]
        full = start + np.flatnonzero(lengths[start:end])
        if len(full):
            rows = matrix[np.where(own < len(matrix), own, 0)]
            rows[own >= len(matrix)] = 0.0
            out[full] = np.add.reduceat(rows, bounds[full] - bounds[start], axis=0) / lengths[full, None]
        start = end
    return out


def mean_vector(ids: str, matrix: Broadcast) -> Column:
    """``array<double>``: the mean of the matrix rows that an id array names; zeros for an empty one."""
    @F.arrow_udf("array<double>")
    def pool(lists: pa.Array) -> pa.Array:
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        means = segment_means(lists.flatten().to_numpy(zero_copy_only=False), bounds, matrix.value)
        return _lists(means.ravel(), np.arange(len(means) + 1) * means.shape[1], pa.float64())

    return pool(ids)


def first_of_each(ids: np.ndarray, bounds: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``most`` ids of each segment, and where each segment then begins."""
    lengths = np.diff(bounds)
    place = np.arange(len(ids)) - np.repeat(bounds[:-1], lengths)
    return ids[place < most], np.concatenate([[0], np.cumsum(np.minimum(lengths, most))])


def mean_vectors_by_model(terms: Column, table: Broadcast, models: Broadcast) -> Column:
    """For each vocabulary k of the table, ``nk``, the known terms of a term array, and ``vk``, their mean vector.

    ``models`` holds, for each vocabulary, how many known terms count and the matrix of its vectors.
    """
    kind = ", ".join(f"n{k} int, v{k} array<double>" for k in range(len(models.value)))

    @F.arrow_udf(kind)
    def pool(lists: pa.Array) -> pa.Array:
        found = table.value.find(lists)
        columns = []
        for k, (most, matrix) in enumerate(models.value):
            ids, bounds = first_of_each(*table.value.encode(*found, k, None), most)
            means = segment_means(ids, bounds, matrix)
            columns += [pa.array(np.diff(bounds), pa.int32()),
                        _lists(means.ravel(), np.arange(len(means) + 1) * means.shape[1], pa.float64())]
        return pa.StructArray.from_arrays(columns, [f"{c}{k}" for k in range(len(models.value)) for c in "nv"])

    return pool(terms)
