"""Encode texts with a BPE tokenizer file, and decode them again.

A long text is cut into halves, these into halves and so on.  Other tasks encode
the parts, and a tree joins them again.  A cut can fall inside a token, so
each join encodes a window around it anew and widens it until the window
has a token in common with either side.  BPE tokens depend on their neighbours
alone, so what lies beyond such a token is as in the whole text.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexicant.llm.words import blank_words, chunks
from lexicant.session import read_table, ship_package

PIECE = 32_768  # characters that one task encodes at once; longer texts are halved
WINDOW = 64  # characters on either side of a join, at first
REMEMBERED = 400_000  # words whose tokens a Python worker keeps


def _fixed(char: str) -> bool:
    """Whether Unicode normalisation never merges or moves a character towards earlier ones."""
    return unicodedata.category(char)[0] != "M" and not "ᅠ" <= char <= "ᇿ"


class Codec:
    """A tokenizer as each Python worker holds it."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.library = Tokenizer.from_str(definition)
        self.library.no_padding()
        self.library.no_truncation()
        alone = self.library.encode("a", add_special_tokens=False).ids
        # Without tokens for white space, words between blanks do not affect each other.
        self.by_word = self.library.encode("a \n a", add_special_tokens=False).ids == alone * 2
        self.known: dict[bytes, bytes] = {}
        size = self.library.get_vocab_size(with_added_tokens=True)
        self.tokens = np.array([self.library.id_to_token(i) or "" for i in range(size)], dtype=object)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; with ``by_word``, each distinct word is encoded once."""
        if not self.by_word:
            found = self.library.encode_batch_fast(texts, add_special_tokens=False)
            return [np.array(x.ids, dtype="<u4") for x in found]
        words = [blank_words(text) for text in texts]
        new = [w for w in set().union(*words) if w not in self.known]
        found = self.library.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        self.known.update(zip(new, [np.array(x.ids, dtype="<u4").tobytes() for x in found]))
        out = [np.frombuffer(b"".join([self.known[w] for w in own]), dtype="<u4") for own in words]
        if len(self.known) > REMEMBERED:  # words seen early are mostly the frequent ones
            for word in new:
                del self.known[word]
        return out

    def join(self, left: tuple[str, np.ndarray], right: tuple[str, np.ndarray]) -> tuple[str, np.ndarray]:
        """The text of ``left`` and ``right`` together with its tokens, given those of each alone."""
        (before, x), (after, y) = left, right
        width = WINDOW
        while True:
            head, tail = before[-width:], after[:width]
            one, both, two = (self.library.encode(t, add_special_tokens=False) for t in (head, head + tail, tail))
            place = {(i, *span): k for k, (i, span) in enumerate(zip(both.ids, both.offsets))}

            def shared(ids: list[int], offsets: list[tuple[int, int]], shift: int) -> list[tuple[int, int]]:
                """Tokens that the window has too: their places in ``ids`` and in the window."""
                return [(k, place[i, a + shift, b + shift]) for k, (i, (a, b)) in enumerate(zip(ids, offsets))
                        if (i, a + shift, b + shift) in place and all(map(_fixed, (head + tail)[a + shift:b + shift]))]

            # Only tokens that the side itself has up to the join count; the window's edges may cut others.
            size = min(len(one.ids), len(x))
            off = np.flatnonzero(np.array(one.ids[len(one.ids) - size:], dtype="<u4") != x[len(x) - size:])
            same_from = len(one.ids) - size + (off[-1] + 1 if len(off) else 0)
            lefts = [(len(x) - len(one.ids) + k, at) for k, at in shared(one.ids, one.offsets, 0) if k >= same_from]
            size = min(len(two.ids), len(y))
            off = np.flatnonzero(np.array(two.ids[:size], dtype="<u4") != y[:size])
            same_to = off[0] if len(off) else size
            rights = [(k, at) for k, at in shared(two.ids, two.offsets, len(head)) if k < same_to]
            start = (0, 0) if len(head) == len(before) else min(lefts, default=None)
            end = (len(y), len(both.ids)) if len(tail) == len(after) else max(rights, default=None)
            if start and end and start[1] <= end[1]:
                middle = np.array(both.ids[start[1]:end[1]], dtype="<u4")
                return before + after, np.concatenate([x[:start[0]], middle, y[end[0]:]])
            width *= 2

    def join_all(self, parts: list[tuple[str, np.ndarray]]) -> np.ndarray:
        """Tokens of consecutive parts together, neighbours first."""
        while len(parts) > 1:
            pairs = [self.join(*parts[i:i + 2]) for i in range(0, len(parts) - 1, 2)]
            parts = pairs + parts[len(pairs) * 2:]
        return parts[0][1]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special ones included."""
        if self.library.decoder is None:
            return " ".join(self.tokens[ids].tolist())
        return self.library.decode(ids.tolist(), skip_special_tokens=False)


@lru_cache(maxsize=1)
def codec(definition: str) -> Codec:
    """The tokenizer of a definition, held by each Python worker with the words it has seen."""
    return Codec(definition)


def halves(text: str, longest: int) -> list[str]:
    """``text`` halved until no part is longer than ``longest``."""
    if len(text) <= longest:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], longest) + halves(text[middle:], longest)


def load(spark: SparkSession, tokenizer: str) -> Broadcast:
    """The tokenizer file at a path that the Spark driver can open, for all tasks."""
    ship_package(spark)
    return spark.sparkContext.broadcast(Path(tokenizer).read_text())


def encode_texts(docs: DataFrame, definition: Broadcast, longest: int = PIECE) -> DataFrame:
    """``doc_id, ids, decoded`` of every document: token ids as little-endian 32-bit integers, and their text.

    The ids are those of the whole text.  A null text is empty and has none.
    Rows that share an id, or have none, are encoded one by one.
    """
    text = F.coalesce("text", F.lit(""))
    # As text, because pandas would turn integers beside a null into floating-point numbers.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), text.alias("text"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = codec(definition.value)
        for batch in batches:
            texts = list(batch["text"])
            for part in chunks(texts):
                yield batch.iloc[part].assign(ids=[x.tobytes() for x in known.encode(texts[part])])

    def finished(doc_id: Sequence[str | None], ids: list[np.ndarray], known: Codec) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": doc_id, "ids": [x.tobytes() for x in ids], "decoded": [known.decode(x) for x in ids]})

    def encode_short(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = codec(definition.value)
        for batch in batches:
            texts = list(batch["text"])
            for part in chunks(texts, 2_000_000):
                yield finished(batch["doc_id"].iloc[part].tolist(), known.encode(texts[part]), known)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, doc_id, whole in batch[["row", "doc_id", "text"]].itertuples(index=False):
                parts = halves(whole, longest)
                yield pd.DataFrame({"row": row, "doc_id": doc_id, "place": range(len(parts)), "text": parts})

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = codec(definition.value)
        for batch in batches:
            for doc_id, parts in batch[["doc_id", "parts"]].itertuples(index=False):
                ids = known.join_all([(p["text"], np.frombuffer(p["ids"], dtype="<u4")) for p in parts])
                yield finished([doc_id], [ids], known)

    result = "doc_id string, ids binary, decoded string"
    short = rows.filter(F.char_length("text") <= longest).mapInPandas(encode_short, result)
    parts = (rows.filter(F.char_length("text") > longest).withColumn("row", F.monotonically_increasing_id())
             .mapInPandas(cut, "row long, doc_id string, place int, text string").repartition("row", "place")
             .mapInPandas(encode, "row long, doc_id string, place int, text string, ids binary"))
    # One row of ``parts`` is one document, which was a row before.
    long = (parts.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(
        F.struct("place", "text", "ids"))).alias("parts")).mapInPandas(join, result))
    return short.unionByName(long).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def token_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode all ``documents``; digests tell whether another run or library agrees.

    ``tokenizer`` is the path of a tokenizer file, by default the one of word
    pieces in the folder that TOKENIZER_DIR names.
    """
    definition = load(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = encode_texts(read_table(spark, root, "documents"), definition)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
