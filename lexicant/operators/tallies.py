"""Partial counts of the terms of documents, made on Arrow batches.

A batch is counted as a whole, so each of its distinct terms leaves the task as one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lexicant.session import ship_package

TALLY_SCHEMA = "term string, tf long, df long, first_id {id_type}, first_pos int"


def tally(ids: pa.Array, lists: pa.ListArray) -> pa.RecordBatch:
    """For each distinct term of some documents: occurrences, documents, and the
    smallest id of a document that has it with its first place there."""
    order = pc.sort_indices(ids)
    ids, lists = ids.take(order), lists.take(order)
    coded = lists.flatten().dictionary_encode()
    terms, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    docs = np.repeat(np.arange(len(ids)), np.diff(bounds))
    pairs = np.sort(docs * len(terms) + codes)
    distinct = pairs[np.diff(pairs, prepend=-1) != 0]
    # Codes are given in order of appearance, so a code is new where it exceeds all before it.
    first = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1)) if len(codes) else codes
    return pa.RecordBatch.from_arrays(
        [terms, pa.array(np.bincount(codes, minlength=len(terms))),
         pa.array(np.bincount(distinct % max(1, len(terms)), minlength=len(terms))),
         ids.take(pa.array(docs[first])), pa.array((first - bounds[docs[first]]).astype(np.int32))],
        ["term", "tf", "df", "first_id", "first_pos"])


def term_tallies(docs: DataFrame) -> DataFrame:
    """Partial counts and first appearances of the terms of ``docs`` (``id, terms``), whose
    term lists must be short; a term has one row for each batch that was counted together."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield tally(batch["id"], batch["terms"])

    return docs.select("id", "terms").mapInArrow(count, TALLY_SCHEMA.format(id_type=dict(docs.dtypes)["id"]))
