"""Array column expressions: padding, masks, lengths, pair combination."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def padded(ids, doc_len: int) -> Column:
    """The first ``doc_len`` ids, right-padded with 0 to exactly doc_len."""
    ids = F.coalesce(_col(ids), F.array().cast("array<int>"))
    return F.concat(F.slice(ids, 1, doc_len),
                    F.array_repeat(F.lit(0), F.greatest(F.lit(0), F.lit(doc_len) - F.size(ids))))


def pad_mask(ids, doc_len: int) -> Column:
    """``doc_len`` floats: 1.0 where a real id stands after padding, else 0.0."""
    n = F.least(F.size(F.coalesce(_col(ids), F.array())), F.lit(doc_len))
    return F.transform(F.array_repeat(F.lit(0), doc_len),
                       lambda _, i: F.when(i < n, F.lit(1.0)).otherwise(F.lit(0.0)).cast("float"))


def cut_length(ids, doc_len: int) -> Column:
    """Number of real ids after cutting to ``doc_len`` (may be 0)."""
    return F.least(F.size(F.coalesce(_col(ids), F.array())), F.lit(doc_len)).cast("int")


def clamped_length(ids, doc_len: int) -> Column:
    """Length clamped to [1, doc_len]: an empty sentence is one padding token."""
    return F.greatest(F.lit(1), cut_length(ids, doc_len)).cast("int")


def combine(u, v, mode: str = "concat") -> Column:
    """Pair features: ``u`` followed by ``v``, or their element-wise product."""
    u, v = _col(u), _col(v)
    if mode == "concat":
        return F.concat(u, v)
    if mode == "product":
        return F.zip_with(u, v, lambda a, b: a * b)
    raise ValueError(f"unknown combine mode {mode!r}")


def vector_sum(vectors, dim) -> Column:
    """Element-wise sum of an array of equal-length double arrays."""
    zero = F.array_repeat(F.lit(0.0), dim)
    return F.aggregate(_col(vectors), zero,
                       lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b))


def sum_arrays(values) -> Column:
    """Aggregate: element-wise sum of equal-length, non-null double arrays.

    Runs as a JVM aggregate with a partial sum per partition before the
    shuffle, so a group never holds its arrays as a list.
    """
    return vector_to_array(Summarizer.sum(array_to_vector(_col(values))))


def dot(u, v) -> Column:
    return F.aggregate(F.zip_with(_col(u), _col(v), lambda a, b: a * b), F.lit(0.0),
                       lambda acc, x: acc + x)


def first_argmax(values) -> Column:
    """0-based index of the first largest element."""
    values = _col(values)
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def log_sum_exp(values) -> Column:
    values = _col(values)
    m = F.array_max(values)
    return m + F.log(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
