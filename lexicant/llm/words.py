"""Words of whole texts and their stable 64-bit hashes, for Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd

# Everything but digits, letters and bytes above 127 separates alphanumeric
# words; capital letters are lowered on the way.
_ALNUM = bytes(
    b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32
    for b in range(256)
)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def blank_words(text: str | None) -> list[bytes]:
    """Words between ASCII blanks, as UTF-8; a null text has none."""
    return text.encode().split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """``blank_words`` with A-Z lowered."""
    return text.encode().lower().split() if text else []


def alnum_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z lowered."""
    return text.encode().translate(_ALNUM).split() if text else []


def chunks(texts: Sequence[str | None], max_chars: int = 4_000_000) -> Iterator[slice]:
    """Slices of consecutive texts of ``max_chars`` in all, or of one longer
    text, so that a task's memory does not depend on the batch size."""
    start = total = 0
    for i, text in enumerate(texts):
        size = len(text) if text else 0
        if i > start and total + size > max_chars:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if len(texts) > start:
        yield slice(start, len(texts))


def hash_texts(texts: Sequence[str | None],
               split: Callable[[str | None], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the bounds of each text
    within them (one more entry than texts).  Equal on every executor."""
    words: list[bytes] = []
    bounds = [0]
    for text in texts:
        words += split(text)
        bounds.append(len(words))
    column = np.empty(len(words), dtype=object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False), np.array(bounds)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values; different salts give unrelated results."""
    x = values + np.uint64((int(salt) * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive hash of every run of ``size`` consecutive words."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out = out * _MIX + hashes[i:i + n]
    return mix(out, size)
