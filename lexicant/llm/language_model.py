"""Score texts with a weighted backoff automaton.

The model knows how often every word, and every sequence of up to three words, occurs in
the texts it learns from.  After a sequence ``h`` the word ``w`` has the probability

    p(w | h) = (count(h w) + PRIOR * p(w | shorter h)) / (count(h) + PRIOR)

and after nothing that of the single word, (count + 0.1) / (all + 0.1 * (distinct + 1)).
So a sequence that never occurred costs the weight PRIOR / (count(h) + PRIOR), and the
shorter one decides.

A table of all sequences fits into no task.  Texts are therefore cut into blocks; each block
asks for the counts of its own sequences, which are summed by hash range over all blocks.
From the answers it builds the part of the automaton that its texts can
reach, and reads them once from left to right.  No count is left out or rounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicant.llm.words import chunks, hash_texts, lower_words, mix
from lexicant.session import new_workdir, read_table, save, ship_package

END = b"\n"  # no word contains a blank, so this stands for the end of a text alone
ORDER = 3
PRIOR = 100.0  # held-out texts are likeliest between 60 and 150
BLOCK_CHARS = 4_000_000  # of the texts that one automaton serves; a longer text has its own
RANGE_TOKENS = 2_000_000  # whose sequences of one length are counted together, about


def _tokens(text: str | None) -> list[bytes]:
    return [*lower_words(text), END]


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed planes of bytes; sorted or small ones take little room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, n: int, dtype: type = np.uint64) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(dtype).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted hashes by their differences, which take less room."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(unpack(data, n), dtype=np.uint64)


def cut_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of ``docs`` (``id, text, learned``): ids, bounds of the texts, the hashes of the
    block's distinct words, and every token as a place among these."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = list(batch["text"])
            for part in chunks(texts, BLOCK_CHARS):
                hashes, bounds = hash_texts(texts[part], _tokens)
                words, at = np.unique(hashes, return_inverse=True)
                learned = batch["learned"].iloc[part].to_numpy(dtype=bool)
                yield pd.DataFrame({
                    "ids": [batch["id"].iloc[part].to_list()], "bounds": [bounds], "learned": [learned],
                    "n_words": len(words), "words": [pack_sorted(words)], "tokens": [pack(at.astype(np.uint32))],
                    "n_tokens": len(at), "n_learned": int(np.diff(bounds)[learned].sum())})

    return docs.mapInPandas(read, "ids array<string>, bounds array<long>, learned array<boolean>, n_words long, "
                                  "words binary, tokens binary, n_tokens long, n_learned long")


def _sequences(words: np.ndarray, at: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``ORDER``: the places at which a sequence inside one
    text ends, and its hash.  Longer sequences have hashes of 56 bits, to take less room."""
    codes = words[at]
    first = np.repeat(bounds[:-1], np.diff(bounds))
    yield np.arange(len(at)), codes
    for length in range(2, ORDER + 1):
        codes = mix(mix(codes[:-1], 1) + codes[1:])
        ends = np.arange(length - 1, len(at))
        inside = ends - first[length - 1:] >= length - 1
        yield ends[inside], codes[inside] >> np.uint64(8)


def _opened(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (unpack_sorted(row.words, row.n_words), unpack(row.tokens, row.n_tokens, np.uint32).astype(np.int64),
            np.asarray(row.bounds))


def count_sequences(blocks: DataFrame, ranges: int) -> DataFrame:
    """The counts that each block asks for: ``block, length, part, n, counts, distinct``.

    ``counts`` are those of the block's distinct sequences by hash, cut into ``ranges``
    parts; ``distinct`` adds up to the number of sequences that were learned.
    A sequence reaches the count once per block, however often it occurs.
    """
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                words, at, bounds = _opened(row)
                learned = np.repeat(np.asarray(row.learned, dtype=bool), np.diff(bounds))
                for length, (ends, codes) in enumerate(_sequences(words, at, bounds), 1):
                    found, which = np.unique(codes, return_inverse=True)
                    n = np.bincount(which, weights=learned[ends], minlength=len(found)).astype(np.uint64)
                    bits = 64 if length == 1 else 56
                    edges = np.array([(k << bits) // ranges for k in range(1, ranges)], dtype=np.uint64)
                    cuts = [0, *np.searchsorted(found, edges).tolist(), len(found)]
                    asked = [(k, lo, hi) for k, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if lo < hi]
                    yield pd.DataFrame({
                        "block": row.block, "length": length, "part": [k for k, _, _ in asked],
                        "n": [hi - lo for _, lo, hi in asked], "hashes": [pack_sorted(found[lo:hi]) for _, lo, hi in asked],
                        "times": [pack(n[lo:hi]) for _, lo, hi in asked]})

    def answer(part: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate([unpack_sorted(h, n) for h, n in zip(part["hashes"], part["n"])])
        times = np.concatenate([unpack(t, n) for t, n in zip(part["times"], part["n"])])
        found, which = np.unique(hashes, return_inverse=True)
        counts = np.bincount(which, weights=times, minlength=len(found)).astype(np.uint64)
        cuts = np.cumsum(part["n"].to_numpy())[:-1]
        distinct = np.zeros(len(part), dtype=np.int64)
        distinct[0] = np.count_nonzero(counts)
        return part[["block", "length", "part", "n"]].assign(
            counts=[pack(c) for c in np.split(counts[which], cuts)], distinct=distinct)

    key = "block long, length int, part int, n long"
    return (blocks.mapInPandas(ask, f"{key}, hashes binary, times binary")
            .groupBy("length", "part").applyInPandas(answer, f"{key}, counts binary, distinct long"))


class Automaton:
    """The states and arcs that the texts of one block can reach.

    State 0 is the empty sequence; each word and each learned sequence below ``ORDER``
    words is a state.  An arc reads a word, adds its log10 probability and leads to the
    longest sequence that ends there.  Where a state has no arc for a word, its failure arc adds a
    weight and leads to the sequence without its first word.
    """

    def __init__(self, words: np.ndarray, at: np.ndarray, bounds: np.ndarray, counts: list[np.ndarray],
                 total: int, distinct: int):
        self.n_words = len(words)
        self.counts = counts[0]
        chance = (counts[0] + 0.1) / (total + 0.1 * (distinct + 1))
        self.single = np.log10(chance)
        states = 1 + np.arange(len(words))
        keys, scores, targets = [np.arange(len(words))], [self.single], [states]
        weights, failures = [np.zeros(1), self._weight(counts[0])], [np.zeros(1, dtype=np.int64), 0 * states]
        # Of the sequence one word shorter that ends at each place: its number.
        ending, offset = at, 1 + len(words)
        for length, (ends, codes) in enumerate(_sequences(words, at, bounds), 1):
            if length == 1:
                continue
            found, index, which = np.unique(codes, return_index=True, return_inverse=True)
            place, n = ends[index], counts[length - 1]
            before, less = ending[place - 1], ending[place]
            chance = (n + PRIOR * chance[less]) / (counts[length - 2][before] + PRIOR)
            known = n > 0
            keys.append((states[before] * self.n_words + at[place])[known])
            scores.append(np.log10(chance[known]))
            if length < ORDER:
                new = offset + np.arange(len(found))
                weights.append(self._weight(n))
                failures.append(states[less])
                offset += len(found)
            else:
                new = states[less]
            targets.append(new[known])
            states = new
            ending = np.zeros(len(at), dtype=np.int64)
            ending[ends] = which
        self.arcs = dict(zip(np.concatenate(keys).tolist(), range(sum(map(len, keys)))))
        self.scores, self.targets = np.concatenate(scores).tolist(), np.concatenate(targets).tolist()
        self.weights, self.failures = np.concatenate(weights).tolist(), np.concatenate(failures).tolist()

    @staticmethod
    def _weight(counts: np.ndarray) -> np.ndarray:
        return np.log10(PRIOR / (counts + PRIOR))

    def read(self, text: list[int]) -> float:
        """log10 probability of a text, given as places among the words."""
        arcs, scores, targets, n_words = self.arcs, self.scores, self.targets, self.n_words
        score, state = 0.0, 0
        for word in text:
            arc = arcs.get(state * n_words + word)
            while arc is None:
                score += self.weights[state]
                state = self.failures[state]
                arc = arcs.get(state * n_words + word)
            score += scores[arc]
            state = targets[arc]
        return score


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    The model learns from the rows for which ``learned`` is true.  ``base_score`` adds up
    single words and ``score`` is the model's log10 probability of the text and its end.
    A null text is empty: its one token is the end.  Rows of equal or null ids are scored
    one by one.  With no text to learn from, all tokens are equally unknown.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = new_workdir(spark, "language-model")
    rows = docs.select(F.col("doc_id").cast("string").alias("id"), "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    blocks = save(cut_blocks(rows).select(F.monotonically_increasing_id().alias("block"), "*"), f"{work}/blocks")
    tokens, total = (n or 0 for n in blocks.agg(F.sum("n_tokens"), F.sum("n_learned")).first())
    answers = save(count_sequences(blocks, math.ceil(tokens / RANGE_TOKENS) or 1), f"{work}/counts")
    distinct = answers.filter("length = 1").agg(F.sum("distinct")).first()[0] or 0

    def read(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = next(block.itertuples())
        words, at, bounds = _opened(row)
        found = found.sort_values(["length", "part"])
        counts = [np.zeros(0)] * ORDER
        for length, own in found.groupby("length"):
            counts[length - 1] = np.concatenate([unpack(c, n) for c, n in zip(own["counts"], own["n"])]).astype(float)
        model = Automaton(words, at, bounds, counts, total, distinct)
        return pd.DataFrame({
            "id": row.ids, "n_tokens": np.diff(bounds),
            "n_known": np.add.reduceat((model.counts > 0)[at].astype(np.int64), bounds[:-1]),
            "base_score": np.add.reduceat(model.single[at], bounds[:-1]),
            "score": [model.read(at[lo:hi].tolist()) for lo, hi in zip(bounds, bounds[1:])]})

    scored = (blocks.groupBy("block").cogroup(answers.drop("distinct").groupBy("block"))
              .applyInPandas(read, "id string, n_tokens long, n_known long, base_score double, score double"))
    return scored.select(F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def is_held_out() -> Column:
    """A tenth of all documents, told by a checksum of the id; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0


def corpus_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all ``documents`` with a model of the nine tenths that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return score_texts(docs, ~is_held_out()).select(
        "doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
