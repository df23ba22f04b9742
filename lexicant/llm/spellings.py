"""Group spelling variants: words that differ by one character, led by the usual form.

Two words of at most one edit have a common prefix and a common suffix that
together reach the longer length minus one.  Words are laid out as padded
matrices of code points, and all words of a tile are compared with each other
column by column.  If the edit lies in one third of a word, the other two thirds
are equal, so a tile holds words that agree outside one third.  Where these are
many, they are cut into blocks, and each two blocks make a tile.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicant.llm.words import chunks
from lexicant.session import lookup_join, new_workdir, save, ship_package

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PARTS = 3
TILE = 512  # words that are compared with each other at once
CELLS = 4_000_000  # compared pairs that a task holds at once


def count_letter_runs(docs: DataFrame) -> DataFrame:
    """``word``, ``n`` of all runs of Latin letters, A-Z lowered; a null text has none."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = list(batch["text"])
            for part in chunks(texts, 3_000_000):
                found: Counter[str] = Counter()
                for text in texts[part]:
                    found.update(LETTERS.findall(text or ""))
                # Words in upper and lower case are added up after this.
                yield pd.DataFrame({"word": [w.translate(LOWER) for w in found], "n": list(found.values())},
                                   columns=["word", "n"])

    return docs.select("text").mapInPandas(read, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _cut(m, part: int):
    """Where third ``part`` of ``m`` characters begins."""
    return m * part // PARTS if isinstance(m, int) else F.floor(m * part / PARTS).cast("int")


def tiles(words: DataFrame, work: str, size: int = TILE) -> DataFrame:
    """``m, part, same, i, j, block, word, n``: every tile with its words.

    A tile compares words of ``m`` characters with each other and with those of
    ``m + 1``.  All have the characters ``same`` before and after third ``part``.  With
    ``i < j`` only words of different blocks are compared.
    """
    def keys(m: Column) -> list[Column]:
        return [F.struct(m.alias("m"), F.lit(k).alias("part"), F.concat(
            F.substring("word", F.lit(1), _cut(m, k)), F.right("word", m - _cut(m, k + 1))).alias("same"))
            for k in range(PARTS)]

    length, key = F.char_length("word"), ["m", "part", "same"]
    keyed = words.select("word", "n", F.inline(F.array(*keys(length), *keys(length - 1))))
    crowded = keyed.groupBy(*key).agg(F.count("*").alias("members")).filter(F.col("members") > size)
    blocks = F.coalesce(F.ceil(F.col("members") / size), F.lit(1)).cast("int")
    placed = lookup_join(keyed, save(crowded, f"{work}/crowded"), key, "left").withColumn("blocks", blocks)
    block = F.pmod(F.xxhash64("word"), "blocks").cast("int")
    return placed.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")) \
        .select(*key, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "word", "n")


def _codes(words: list[str], width: int) -> np.ndarray:
    """A row of code points per word, padded with zeros."""
    return np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)


def _common(codes: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Length, up to ``stop``, of the prefix that each two words of a tile share; ``start`` characters are known to be equal."""
    count, size, _ = codes.shape
    run = np.ones((count, size, size), dtype=bool)
    length = np.full(run.shape, start, dtype=np.int32)
    for k in range(start, stop):
        run &= codes[:, :, None, k] == codes[:, None, :, k]
        length += run
    return length


def near_in_tiles(words: list[str], blocks: np.ndarray, cross: np.ndarray, m: int, part: int) -> np.ndarray:
    """Which words are one edit apart, as a matrix for each of several tiles of equally many words.

    ``words`` lists the words of one tile after the other; empty words fill tiles up.
    """
    count, size = len(cross), len(words) // len(cross)
    start, end = _cut(m, part), _cut(m, part + 1)
    prefix = _common(_codes(words, m + 1).reshape(count, size, m + 1), start, end)
    suffix = _common(_codes([w[::-1] for w in words], m + 1).reshape(count, size, m + 1), m - end, m - start)
    lengths = np.array(list(map(len, words)), dtype=np.int32).reshape(count, size)
    a, b = lengths[:, :, None], lengths[:, None, :]
    near = (np.minimum(a, b) == m) & (prefix + suffix >= np.maximum(a, b) - 1) & ~np.eye(size, dtype=bool)
    if part:
        near &= suffix < m - start  # others agree outside an earlier third too, and are found there
    if cross.any():
        blocks = blocks.reshape(count, size)
        near &= (blocks[:, :, None] != blocks[:, None, :]) | ~cross[:, None, None]
    return near


def _compare(rows: pd.DataFrame, first: np.ndarray) -> Iterator[pd.DataFrame]:
    """``word, n_near, top_n, top`` of words with a near word; tiles begin at the rows ``first``."""
    sizes = np.diff([*first, len(rows)])
    first, sizes = first[sizes > 1], sizes[sizes > 1]
    m, part, i, j = (rows[c].to_numpy()[first] for c in ("m", "part", "i", "j"))
    words, blocks, n = (rows[c].to_numpy() for c in ("word", "block", "n"))
    padded = 2 ** np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
    for key in sorted({*zip(m.tolist(), part.tolist(), padded.tolist())}):
        same = np.flatnonzero((m == key[0]) & (part == key[1]) & (padded == key[2]))
        size = key[2]
        step = max(1, CELLS // size ** 2)
        for some in (same[k:k + step] for k in range(0, len(same), step)):
            at = first[some][:, None] + np.arange(size)
            there = np.arange(size) < sizes[some][:, None]
            at[~there] = 0
            near = near_in_tiles(np.where(there, words[at], "").ravel().tolist(), blocks[at], (i != j)[some], *key[:2])
            count = near.sum(axis=2)
            # Rows of a tile are sorted by n, then by word: the first near word is the best one.
            tile, place = np.nonzero(count)
            best = at[tile, near.argmax(axis=2)[tile, place]]
            yield pd.DataFrame({"word": words[at[tile, place]], "n_near": count[tile, place],
                                "top_n": n[best], "top": words[best]})


def near_words(words: DataFrame, work: str) -> DataFrame:
    """``word, n_near, top_n, top`` of each distinct ``word`` (with count ``n``) that is one edit from another.

    ``n_near`` counts these others; ``top`` is the most frequent of them, the first in
    code-point order if several are.
    """
    key = ["m", "part", "same", "i", "j"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame()  # the last tile may go on in the next batch
        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True)
            marks = rows[["m", "part", "code", "i", "j"]].to_numpy()
            first = np.flatnonzero(np.concatenate([[True], (marks[1:] != marks[:-1]).any(axis=1)]))
            yield from _compare(rows.iloc[:first[-1]], first[:-1])
            rest = rows.iloc[first[-1]:]
        yield from _compare(rest, np.arange(min(1, len(rest))))

    ship_package(words.sparkSession)
    found = tiles(words, work).repartition(*key).sortWithinPartitions(*key, F.desc("n"), "word").select(
        "m", "part", F.xxhash64("same").alias("code"), "i", "j", "block", "word", "n").mapInPandas(
        read, "word string, n_near long, top_n long, top string")
    top = F.min(F.struct((-F.col("top_n")).alias("less"), "top"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), top.alias("t"))
            .select("word", "n_near", (-F.col("t.less")).alias("top_n"), "t.top"))


def with_roots(forms: DataFrame, work: str) -> DataFrame:
    """Add ``root``, the last of the forms that follow each other from a word.

    Each form is more frequent than its word, so there are no rings.  Every pass
    doubles the steps that are taken at once.
    """
    ways = save(forms.filter("form is not null").select("word", F.col("form").alias("root")), f"{work}/ways-0")
    for k in range(1, 64):
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = save(lookup_join(ways, on, "root", "left"), f"{work}/steps-{k}")
        if further.filter("next is not null").isEmpty():
            break
        ways = save(further.select("word", F.coalesce("next", "root").alias("root")), f"{work}/ways-{k}")
    return forms.join(ways, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, least_length: int = 5, least_n: int = 3, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word in ``docs``.

    Words are runs of Latin letters with at least ``least_length`` characters and
    ``least_n`` occurrences.  ``form`` is the most frequent word that one inserted,
    deleted or replaced character leads to, if it is ``ratio`` times as frequent; else
    it is null.  ``root`` is reached by following forms.  Without texts there are no words.
    """
    work = new_workdir(docs.sparkSession, "spellings")
    ship_package(docs.sparkSession)
    long = F.char_length("word") >= least_length
    words = save(count_letter_runs(docs).filter(long & (F.col("n") >= least_n)), f"{work}/words")
    usual = F.col("top_n") >= ratio * F.col("n")
    forms = save(words.join(near_words(words, work), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("top")).alias("form"), F.when(usual, F.col("top_n")).alias("form_n")), f"{work}/forms")
    return with_roots(forms, work).select("word", "form", "root", "n", "n_near", "form_n")
