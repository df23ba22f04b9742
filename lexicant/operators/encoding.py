"""Encoding term sequences as vocabulary ids, and padding them.

Encoding is a dictionary lookup at corpus scale.  A capped vocabulary is held by
every task, which looks terms up batch by batch, so nothing is exchanged.  A
vocabulary too large for that is joined: terms are exploded with their
positions and regrouped per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicant.functions.arrays import clamped_length, cut_length, pad_mask, padded
from lexicant.operators.lookup import encode_columns, term_table
from lexicant.session import lookup_join


def tagged(side: int):
    """Lambda: a term with its side and position."""
    return lambda t, i: F.struct(F.lit(side).alias("side"), i.alias("pos"), t.alias("term"))


def on_side(side: int):
    return lambda x: x["side"] == side


def encode_sequences(df: DataFrame, keys: list[str], sequences: dict[str, str],
                     vocab: DataFrame, unknown_id: int | None = None) -> DataFrame:
    """Map each term array in ``sequences`` (output name -> input column)
    to ``array<int>`` of vocabulary ids, keeping order.

    Unknown terms are dropped, or become ``unknown_id`` when given.  Every
    input row gives one output row (empty arrays stay ``[]``).  ``keys`` must
    include a unique row id first; they are carried through unchanged.
    ``vocab`` must be stored, so that measuring it is cheap.
    """
    table = term_table(vocab)
    if table is None:
        return join_sequences(df, keys, sequences, vocab, unknown_id)
    return encode_columns(df, keys, sequences, table, unknown_id)


def join_sequences(df: DataFrame, keys: list[str], sequences: dict[str, str],
                   vocab: DataFrame, unknown_id: int | None = None) -> DataFrame:
    """As :func:`encode_sequences`, by a join with a vocabulary of any size.

    Rows are partitioned by id before the explode, so regrouping after a
    broadcast join needs no second exchange.
    """
    df = df.repartition(F.col(keys[0]))
    sides = list(sequences.items())
    parts = [F.transform(F.col(src), tagged(s)) for s, (_, src) in enumerate(sides)]
    exploded = df.select(*keys, F.explode_outer(F.concat(*parts)).alias("_t")) \
                 .select(*keys, "_t.side", "_t.pos", "_t.term")
    v = vocab.select("term", "term_id")
    joined = lookup_join(exploded, v, "term", "left")
    tid = F.col("term_id")
    if unknown_id is not None:
        tid = F.when(F.col("term").isNotNull(), F.coalesce(tid, F.lit(unknown_id)))
    hit = F.when(tid.isNotNull(), F.struct(F.col("side"), F.col("pos"), tid.alias("tid")))
    grouped = joined.groupBy(*keys).agg(F.array_sort(F.collect_list(hit)).alias("_ids"))
    outs = [F.transform(F.filter("_ids", on_side(s)), lambda x: x["tid"])
            .cast("array<int>").alias(name) for s, (name, _) in enumerate(sides)]
    return grouped.select(*keys, *outs)


def pad_documents(df: DataFrame, doc_len: int = 300, ids_col: str = "ids") -> DataFrame:
    """Cut or right-pad ``ids`` to ``doc_len`` with a 0/1 float mask and the
    real length (possibly 0)."""
    return df.withColumns({
        "mask": pad_mask(ids_col, doc_len),
        "length": cut_length(ids_col, doc_len),
        ids_col: padded(ids_col, doc_len),
    })


def pad_pairs(df: DataFrame, doc_len: int = 20) -> DataFrame:
    """Cut or right-pad ``ids1`` and ``ids2``; lengths clamped to
    ``[1, doc_len]``, so an empty sentence is one padding token."""
    return df.withColumns({
        "len1": clamped_length("ids1", doc_len),
        "len2": clamped_length("ids2", doc_len),
        "ids1": padded("ids1", doc_len),
        "ids2": padded("ids2", doc_len),
    })
