"""Personal data, and the words beside it that give it away.

Addresses and numbers are found by pattern.  The corpus then tells how much
another word of the text reveals about such a value: how often the word comes
with it, against how rare it is.  Most values occur once, so the same is asked of
what they share with others: their kind, mail domain or first digits.  Words
that reveal too much are spans to withhold as well.  Everything is built-in SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicant.session import new_workdir, read_table, save

# Kinds in their order at equal starts.  Possessive repeats and the look-behinds
# find what the plain patterns find, in a time that does not grow with the
# square of a run of fitting characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
BLANK = r"\x20\x09-\x0D"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SPAN = "struct<start:int,end:int,kind:int,value:string>"


def _holds(kind: str, value: Column) -> Column:
    """Whether a match is a value of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.regexp_like(value, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _matches(text: Column, kind: str) -> Column:
    """Spans of one kind: code points, end exclusive.

    What lies between matches gives their positions.
    """
    pattern = F.lit(PATTERNS[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    none = F.array().cast(f"array<{SPAN}>")
    gate = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}.get(kind, F.lit(True))

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"),
                        pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(
            _holds(kind, pair["value"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            .alias("spans"))

    pairs = F.zip_with(found, F.slice(F.split(text, PATTERNS[kind]), F.lit(1), F.size(found)),
                       lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), place,
                         lambda state: state["spans"])
    wanted = F.exists(found, lambda value: _holds(kind, value))
    return F.when(gate & wanted, placed).otherwise(none)


def pattern_spans(text: Column) -> Column:
    """All pattern spans of a text, by start, then kind."""
    return F.array_sort(F.concat(*[_matches(text, kind) for kind in PATTERNS]))


def _classes(span: Column) -> Column:
    """What a value tells: itself, the part it shares with related values, and its kind."""
    value, digits = F.lower(span["value"]), F.regexp_replace(span["value"], "[^0-9]", "")
    part = {"email": F.substring_index(value, "@", -1), "ip": F.substring_index(value, ".", 3),
            "card": F.substring(digits, 1, 6), "phone": F.substring(digits, 1, 5)}
    shared = F.get(F.array(*[part[kind] for kind in PATTERNS]), span["kind"])
    kind = span["kind"].cast("string")
    return F.array(kind, F.concat_ws(" part ", kind, shared), F.concat_ws(" value ", kind, span["value"]))


def _words(text: Column) -> Column:
    """Hashes of the different words of a text.

    Any with a digit or an ``@`` is left out, as is what can stand alone inside a number.
    """
    tokens = F.regexp_extract_all(F.lower(text), F.lit(f"[^{BLANK}]+"), F.lit(0))
    plain = F.filter(tokens, lambda w: ~F.regexp_like(w, F.lit("[0-9@]")) & F.regexp_like(w, F.lit("[^().-]")))
    return F.array_distinct(F.transform(plain, lambda w: F.xxhash64(w)))


def _places(text: Column, hashes: Column) -> Column:
    """Spans of all words of a text whose hashes are given."""
    tokens = F.regexp_extract_all(text, F.lit(f"[{BLANK}]+|[^{BLANK}]+"), F.lit(0))

    def place(s: Column, w: Column) -> Column:
        end = s["at"] + F.length(w)
        span = F.struct(s["at"].alias("start"), end.alias("end"), F.lit(KINDS.index("term")).alias("kind"),
                        w.alias("value"))
        return F.struct(end.alias("at"), F.when(F.array_contains(hashes, F.xxhash64(F.lower(w))), F.concat(
            s["out"], F.array(span))).otherwise(s["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))
    return F.aggregate(tokens, start, place, lambda s: s["out"])


def revealing_words(found: DataFrame, words: DataFrame, n_docs: int, threshold: float,
                    min_texts: int) -> DataFrame:
    """``class, hash``: words that reveal at least ``threshold`` of a class's information.

    ``found`` has ``text_hash, classes, words`` of every document with values, ``words`` the number
    of documents ``n`` of each word hash.  A class that a share p of all documents has
    carries -log(p); a word with which it comes in a share q of the word's
    documents reveals log(q / p).  Pairs found in fewer than ``min_texts`` different
    texts prove nothing, nor do those that chance alone would bring about for one of all words.
    """
    # Equal texts have equal classes and words.
    texts = found.groupBy("text_hash").agg(
        F.first(F.struct("classes", "words")).alias("x"), F.count("*").alias("copies"))
    one = texts.select("copies", "x.words", F.explode("x.classes").alias("class"))
    classes = one.groupBy("class").agg(F.count("*").alias("texts"), F.sum("copies").alias("docs")).filter(
        F.col("texts") >= min_texts).select("class", (F.col("docs") / n_docs).alias("p")).filter("p < 1")
    # Grouped as one value, so that the words of a frequent class are dealt out anew.
    seen = (one.join(classes, "class")
            .select("copies", "class", "p", F.explode("words").alias("hash"))
            .groupBy(F.struct("class", "p", "hash").alias("pair"))
            .agg(F.count("*").alias("texts"), F.sum("copies").alias("both"))
            .filter(F.col("texts") >= min_texts).select("pair.*", "texts", "both"))
    q, p = F.col("q"), F.col("p")
    rated = seen.join(words, "hash").withColumn("q", F.col("both") / F.col("n"))
    # Bound on the log probability of so large a share among independent texts.
    other = F.when(q < 1, (1 - q) * F.log((1 - q) / (1 - p))).otherwise(0.0)
    surprise = F.col("texts") / q * (q * F.log(q / p) + other)
    return rated.filter((F.log(q / p) >= -threshold * F.log(p)) & (
        surprise >= math.log(max(1, words.count())))).select("class", "hash")


def find_spans(docs: DataFrame, threshold: float = 0.8, min_texts: int = 3) -> DataFrame:
    """``row, doc_id, spans`` for every document; ``row`` is unique.

    ``spans`` holds ``start, end, kind, value`` by start, then kind, of patterns and revealing
    words.  A null text is empty and has none.  Repeated and null ids keep
    their own rows.
    """
    work = new_workdir(docs.sparkSession, "disclosure")
    text = F.coalesce("text", F.lit(""))
    found = save(docs.select("doc_id", text.alias("text")).withColumn("spans", pattern_spans(F.col("text"))).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "spans",
        F.when(F.size("spans") > 0, F.col("text")).alias("text")), f"{work}/found")
    held = save(found.filter(F.size("spans") > 0).select(
        "row", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"),
        F.array_distinct(F.flatten(F.transform("spans", _classes))).alias("classes")), f"{work}/held")
    words = save(docs.select(F.explode(_words(F.col("text"))).alias("hash")).groupBy("hash").agg(
        F.count("*").alias("n")).filter(F.col("n") >= min_texts), f"{work}/words")
    terms = save(revealing_words(held, words, found.count(), threshold, min_texts), f"{work}/terms")
    known = terms.select("class").distinct()
    more = (held.select("row", "words", F.explode("classes").alias("class")).join(known, "class", "left_semi")
            .select("row", "class", F.explode("words").alias("hash")).join(terms, ["class", "hash"])
            .groupBy("row").agg(F.collect_set("hash").alias("more")))
    return found.join(more, "row", "left").select("row", "doc_id", F.when(
        F.col("more").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat(
            "spans", _places(F.col("text"), F.col("more"))))).alias("spans"))


def withhold(text: Column, spans: Column) -> Column:
    """The text with each value generalised to its kind and revealing words removed."""
    labels = F.array(*[F.lit("" if kind == "term" else f"[{kind}]") for kind in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, lambda s, x: F.struct(
        F.greatest(s["at"], x["end"]).alias("at"),
        F.when(x["start"] < s["at"], s["out"]).otherwise(F.concat(
            s["out"], F.substr(text, s["at"] + 1, x["start"] - s["at"]), F.get(labels, x["kind"]))).alias("out")),
        lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1)))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text of ``documents``: counts, digest and list of spans."""
    found = find_spans(read_table(spark, root, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    patterns = F.filter("spans", lambda s: s["kind"] != KINDS.index("term"))
    return found.select("doc_id", *[count(k) for k in PATTERNS], F.sha2(listed(patterns), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
