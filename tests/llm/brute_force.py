"""Plain Python versions of what the operators compute, for small tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from math import log10

BLANK_WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    words = BLANK_WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if BLANK_WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(hit))


def license_places(text):
    """n_words, n_base, first_word, last_word, base_labels."""
    words = ALNUM_WORD.findall(low(text))
    found = [(i, label) for phrase, label in (("mit license", "mit"), ("apache license", "apache"),
                                              ("general public license", "gpl"))
             for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return (len(words), len(at), min(at, default=None), max(at, default=None),
            ",".join(sorted({label for _, label in found})))


def personal(text):
    """Pattern spans as kind:start:end strings."""
    text, out = text or "", []
    for k, (kind, pattern) in enumerate((
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([\x20-]?[0-9])+"),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"))):
        for m in re.finditer(pattern, text):
            digits = [int(x) for x in re.findall("[0-9]", m[0])]
            double = [sum(divmod(2 * x, 10)) for x in digits[-2::-2]]
            if (kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) < 256
                    or kind == "card" and 14 <= len(digits) <= 19 and (sum(double) + sum(digits[::-2])) % 10 == 0
                    or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), k, f"{kind}:{m.start()}:{m.end()}"))
    return [x[2] for x in sorted(out)]


def passages(docs, items, window=10):
    """n_words, n_hit and item ids of each (id, text), given (item, text) items."""
    wanted = {}
    for item, text in items:
        words = ALNUM_WORD.findall(low(text))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            wanted.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    out = []
    for _, text in docs:
        words, hit, found = ALNUM_WORD.findall(low(text)), set(), set()
        for size in {len(w) for w in wanted}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in wanted:
                    hit.update(range(i, i + size))
                    found |= wanted[tuple(words[i:i + size])]
        out.append((len(words), len(hit), sorted(found)))
    return out


def shingle_set(text, size):
    words = BLANK_WORD.findall(low(text))
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def duplicate_groups(docs, size, percent=80):
    """n_shingles and component of each (id, text)."""
    sets = [shingle_set(text, size) for _, text in docs]
    parent = {i: i for i, _ in docs}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for x, (i, _) in enumerate(docs):
        for y in range(x):
            a, b = sets[x], sets[y]
            if a and b and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                both = len(a & b)
                if 100 * both >= percent * (len(a) + len(b) - both):
                    low_id, high_id = sorted((root(i), root(docs[y][0])))
                    parent[high_id] = low_id
    return [(len(s), root(i)) for s, (i, _) in zip(sets, docs)]


def base_scores(docs):
    """held_out, n_tokens, n_known, train_tokens, base_score of each (id, text)."""
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in docs]
    tokens = [[*BLANK_WORD.findall(low(t)), None] for _, t in docs]
    seen = Counter(w for ts, h in zip(tokens, held) if not h for w in ts)
    total, distinct = sum(seen.values()), len(seen)
    return [(h, len(ts), sum(w in seen for w in ts), total,
             sum(log10((seen[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ts))
            for ts, h in zip(tokens, held)]


def backoff_model(docs, prior, order=3):
    """Probability of a word after a tuple of words, and the words it knows."""
    seen = Counter(tuple(ts[i:i + k]) for i_, t in docs if zlib.crc32(str(i_).encode()) % 10
                   for ts in [[*BLANK_WORD.findall(low(t)), None]] for k in range(1, order + 1)
                   for i in range(len(ts) - k + 1))
    words = [s[0] for s in seen if len(s) == 1]
    total = sum(seen[(w,)] for w in words)

    def chance(before, word):
        if not before:
            return (seen[(word,)] + 0.1) / (total + 0.1 * (len(words) + 1))
        return (seen[(*before, word)] + prior * chance(before[1:], word)) / (seen[before] + prior)

    return chance, words


def backoff_scores(docs, prior, order=3):
    """Score of each (id, text) by all word sequences."""
    chance, _ = backoff_model(docs, prior, order)
    tokens = [[*BLANK_WORD.findall(low(t)), None] for _, t in docs]
    return [sum(log10(chance(tuple(ts[max(0, i - order + 1):i]), w)) for i, w in enumerate(ts)) for ts in tokens]
