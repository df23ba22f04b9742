"""Quality rules: fixed limits, then a decision list learned from labels.

Text statistics are computed once per document.  Sequential covering learns
an ordered list of rejecting rules, each a conjunction of thresholds on
those statistics, from labelled documents; the list is applied as a Spark
conditional expression, so scoring is a projection without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicant.llm.words import blank_words, chunks, hash_texts, shingle_hashes
from lexicant.session import read_table, ship_package

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_distinct_words", "n_capitals", "n_marks")
SYMBOLS = b"#*$%&|<>"
_BLANKS_AND_TAILS = bytes([*range(9, 14), 32, *range(128, 192)])
_CAPITALS = bytes(range(65, 91))

# Features of the learned rules: rates, so that they mean the same at any length.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_rate": "n_symbols / greatest(n_words, 1)",
    "repeat_rate": "n_repeat_words / greatest(n_words, 1)",
    "distinct_rate": "n_distinct_words / greatest(n_words, 1)",
    "capital_rate": "n_capitals / greatest(word_chars, 1)",
    "mark_rate": "n_marks / greatest(n_words, 1)",
    "dup_line_rate": "n_dup_lines / greatest(n_lines, 1)",
    "words": "double(n_words)",
}


def _repeated(windows: np.ndarray, size: int, n_words: int) -> int:
    """Words covered by windows whose hash occurs at least twice."""
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(windows, twice))
    edge = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + size, -1)
    return int((np.cumsum(edge) > 0).sum())


def text_counts(texts: list[str | None], window: int = 8) -> np.ndarray:
    """One row of ``COUNTS`` per text."""
    out = np.zeros((len(texts), len(COUNTS)), dtype=np.int64)
    for part in chunks(texts):
        hashes, bounds = hash_texts(texts[part], blank_words)
        for row, text, lo, hi in zip(range(part.start, part.stop), texts[part], bounds, bounds[1:]):
            raw = (text or "").encode()
            lines = [x for x in raw.split(b"\n") if x.strip()]
            own = hashes[lo:hi]
            out[row] = (
                hi - lo, len(raw.translate(None, _BLANKS_AND_TAILS)),
                len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
                _repeated(shingle_hashes(own, window), window, hi - lo), len(lines),
                len(np.unique(own)), len(raw) - len(raw.translate(None, _CAPITALS)),
                raw.count(b"!"),
            )
    return out


def counts_column(text: Column) -> Column:
    """Struct of ``COUNTS`` for a text column; a null text counts as empty."""
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(text_counts(list(texts)), columns=list(COUNTS))

    return counted(text)


def base_failed() -> Column:
    """The fixed limits: under 20 words, or over 30% of them repeated."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Rule:
    """Rejects a document that meets every ``(feature, is_above, threshold)``."""

    terms: tuple[tuple[str, bool, float], ...]

    def covers(self, x: pd.DataFrame) -> np.ndarray:
        hit = np.ones(len(x), dtype=bool)
        for name, above, cut in self.terms:
            hit &= (x[name] > cut if above else x[name] <= cut).to_numpy()
        return hit

    def column(self) -> Column:
        hit = F.lit(True)
        for name, above, cut in self.terms:
            value = F.expr(FEATURES[name])
            hit = hit & (value > cut if above else value <= cut)
        return hit


def _grow(x: pd.DataFrame, bad: np.ndarray, max_terms: int) -> Rule:
    """Add the threshold of highest information gain until no good row is covered."""
    rule, live = Rule(()), np.ones(len(x), dtype=bool)
    while len(rule.terms) < max_terms and bad[live].any() and not bad[live].all():
        before = np.log2(bad[live].mean())
        best = (0.0, None)
        for name in x:
            v, y = x[name].to_numpy()[live], bad[live]
            order = np.argsort(v, kind="stable")
            v, hits = v[order], np.cumsum(y[order])
            ends = np.flatnonzero(v[1:] > v[:-1])
            if not len(ends):
                continue
            cuts = (v[ends] + v[ends + 1]) / 2
            for above in (False, True):
                p = hits[-1] - hits[ends] if above else hits[ends]
                n = len(v) - ends - 1 if above else ends + 1
                gain = p * (np.log2(np.maximum(p, 1e-9) / n) - before)
                k = int(np.argmax(gain))
                if gain[k] > best[0] + 1e-9:
                    best = (float(gain[k]), (name, above, float(cuts[k])))
        if best[1] is None:
            break
        rule = Rule((*rule.terms, best[1]))
        live = rule.covers(x)
    return rule


def learn_rules(x: pd.DataFrame, bad: np.ndarray, max_rules: int = 12, max_terms: int = 4,
                min_precision: float = 0.9, min_support: int = 3) -> list[Rule]:
    """Sequential covering: grow a rule on two thirds of the rows, prune its
    last terms on the other third, keep it while it is precise there, remove
    what it covers, and repeat.  Rows of one class give no rules."""
    rules: list[Rule] = []
    rest = np.ones(len(x), dtype=bool)
    third = np.arange(len(x)) % 3 == 0
    while len(rules) < max_rules:
        grow, prune = rest & ~third, rest & third
        rule = _grow(x[grow], bad[grow], max_terms)

        def worth(r: Rule) -> tuple[float, int]:
            hit = r.covers(x[prune])
            p = int(bad[prune][hit].sum())
            return (p + 1) / (int(hit.sum()) + 2), -len(r.terms)

        if not rule.terms:
            break
        rule = max((Rule(rule.terms[:k]) for k in range(1, len(rule.terms) + 1)), key=worth)
        hit = rule.covers(x) & rest
        if hit.sum() < min_support or bad[hit].mean() < min_precision:
            break
        rules.append(rule)
        rest &= ~hit
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects a row (from 1), 0 if none does."""
    if not rules:
        return F.lit(0)
    out = F.when(rules[0].column(), 1)
    for k, rule in enumerate(rules[1:], 2):
        out = out.when(rule.column(), k)
    return out.otherwise(0)


def count_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``COUNTS`` beside a struct ``row`` of their own columns,
    which therefore cannot clash with the new ones."""
    ship_package(docs.sparkSession)
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return held.withColumn("c", counts_column(F.col("row.text"))).select("row", "c.*")


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> list[Rule]:
    """Learn the list from at most ``max_labelled`` labelled documents, taken
    in hash order.  ``labels`` has ``doc_id`` and ``quality`` (0 is bad);
    null labels and documents that fail the fixed limits are left out."""
    known = (labels.filter("quality is not null and doc_id is not null")
             .select("doc_id", "quality")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled))
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    rows = (count_documents(chosen)
            .select("row.doc_id", "row.quality", base_failed().alias("failed"),
                    *[F.expr(e).alias(n) for n, e in FEATURES.items()])
            .toPandas().sort_values(["doc_id", "quality", *FEATURES]))
    # In Spark this filter would move below the join and count the words of all documents.
    rows = rows[~rows["failed"].astype(bool)]
    # Row order decides which rows prune; the ids of a table may follow its content.
    rows = rows.sample(frac=1.0, random_state=0)
    return learn_rules(rows[list(FEATURES)], rows["quality"].to_numpy() == 0)


def judge(counted: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed``, ``rule`` (0: none rejects) and ``kept``."""
    return (counted.withColumn("base_failed", base_failed()).withColumn("rule", verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document in ``documents``.

    One row per input row, repeated or null ids included; a null or empty
    text has no words and fails the limits.  Without usable labels only the
    limits decide.
    """
    docs = read_table(spark, root, "documents")
    rules = fit_rules(docs, read_table(spark, root, "labels"))
    return (judge(count_documents(docs.select("doc_id", "text")), rules)
            .select("row.doc_id", *COUNTS[:5], "base_failed", "kept", "rule"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    return judge(count_documents(docs), fit_rules(docs, labels)).filter("kept").select("row.*")
