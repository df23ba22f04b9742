"""License scan: ordered signature rules over normalised words.

A text is lowered and reduced to its alphanumeric words.  A rule's regular
expression runs only if its keyword occurs in the text.  Detections are taken
by priority; one that lies inside an already accepted detection is dropped.
Three base phrases are always reported, whatever the rules decide.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicant.llm.words import alnum_words
from lexicant.session import read_table, ship_package

BASE = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

# Label, the words that name the license, its version if it has any.  A blank
# stands for one blank, "?" after a word's blank makes the word optional.
NAMES = (
    ("afl", r"academic free license", r"[123] [0-9]"),
    ("agpl", r"(?:gnu )?affero general public license", r"[13](?: 0)?"),
    ("apache", r"apache(?: software)? license", r"[12] [01]"),
    ("apsl", r"apple public source license", r"[12] [0-2]"),
    ("artistic", r"artistic license", r"[12] 0"),
    ("beerware", r"beer ?ware license", r"42"),
    ("blueoak", r"blue oak model license", r"1 0 0"),
    ("bsd", r"(?:new |modified |simplified )?bsd(?: style)? license", r"[0-4] clause"),
    ("bsl", r"boost software license", r"1 0"),
    ("busl", r"business source license", r"1 [01]"),
    ("cc0", r"(?:cc0|cc zero|creative commons zero)", r"1 0"),
    ("cc-by-nc-nd", r"(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv[a-z]*)", r"[1-4] [05]"),
    ("cc-by-nc-sa", r"(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)", r"[1-4] [05]"),
    ("cc-by-nc", r"(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial)", r"[1-4] [05]"),
    ("cc-by-nd", r"(?:cc|creative commons) (?:by|attribution) (?:nd|no ?deriv[a-z]*)", r"[1-4] [05]"),
    ("cc-by-sa", r"(?:cc|creative commons) (?:by|attribution) (?:sa|share ?alike)", r"[1-4] [05]"),
    ("cc-by", r"(?:cc|creative commons) (?:by|attribution)", r"[1-4] [05]"),
    ("cddl", r"common development and distribution license", r"1 [01]"),
    ("cecill", r"cecill(?: free software)? license(?: agreement)?", r"[12] [01]"),
    ("cpl", r"common public license", r"1 0"),
    ("ecl", r"educational community license", r"[12] 0"),
    ("epl", r"eclipse public license", r"[12] 0"),
    ("eupl", r"european union public licen[cs]e", r"1 [0-2]"),
    ("gfdl", r"(?:gnu )?free documentation license", r"1 [1-3]"),
    ("gpl", r"(?:gnu )?general public license", r"[123](?: 0)?"),
    ("hpnd", r"historical permission notice and disclaimer", r"1 0"),
    ("isc", r"isc license", r"1 0"),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public license", r"[23](?: [01])?"),
    ("lppl", r"latex project public license", r"1 [0-3]c?"),
    ("mit", r"(?:mit|expat|x11) license", r"0"),
    ("mpl", r"mozilla public license", r"[12] [01]"),
    ("mspl", r"microsoft public license", r"1 0"),
    ("ncsa", r"university of illinois ncsa open source license", r"1 0"),
    ("odbl", r"open database license", r"1 0"),
    ("ofl", r"(?:sil )?open font license", r"1 [01]"),
    ("osl", r"open software license", r"[123] 0"),
    ("postgresql", r"postgresql license", r"1 0"),
    ("psf", r"python software foundation license", r"[23](?: 0)?"),
    ("qpl", r"q public license", r"1 0"),
    ("sspl", r"server side public license", r"1(?: 0)?"),
    ("unlicense", r"unlicense", r"1 0"),
    ("upl", r"universal permissive license", r"1 0"),
    ("wtfpl", r"do what the fuck you want to public license", r"[12](?: 0)?"),
    ("zlib", r"zlib(?: libpng)? license", r"1 0"),
    ("zpl", r"zope public license", r"[12] [01]"),
)
# Where the words between a notice and its license end: at the word itself, or at
# a name that goes without it.
OTHER = "|".join(["licen[cs]e", *[name for _, name, _ in NAMES if not re.search(r"\blicen", name)]])
# Forms in which a license is named, from the most to the least certain:
# name, pattern around {name}, {version} and {other}, confidence.
FORMS = (
    ("grant", r"(?:re)?(?:licensed|released|distributed|available) under (?:the )?(?:terms of (?:the )?)?"
              r"{name}(?:(?: version| v)? {version})?", 1.0),
    ("terms", r"(?:subject to|governed by|covered by|under) (?:the )?(?:terms of (?:the )?)?{name}"
              r"(?:(?: version| v)? {version})?", 0.9),
    ("versioned", r"{name} (?:version |v )?{version}", 0.8),
    ("notice", r"(?:copyright|copyrighted|see|read) (?:(?!(?:{other})(?![^ ]))[a-z0-9]+ ){{0,6}}{name}", 0.7),
    ("name", r"{name}", 0.5),
)
# Sentences that stand in a license's own text: label, pattern, keyword.
SENTENCES = (
    ("apache", r"unless required by applicable law or agreed to in writing", "applicable law"),
    ("bsd", r"redistribution and use in source and binary forms", "redistribution"),
    ("gpl", r"this program is free software you can redistribute it", "free software"),
    ("isc", r"permission to use copy modify and or distribute this software", "permission to use"),
    ("mit", r"permission is hereby granted free of charge to any person", "hereby granted"),
    ("proprietary", r"all rights reserved", "all rights reserved"),
    ("unlicense", r"this is free and unencumbered software", "unencumbered"),
    ("zlib", r"this software is provided as is without any express or implied", "provided as is"),
)


@dataclass(frozen=True)
class Signature:
    label: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[str]
    score: float


def _keywords(name: str) -> tuple[str, ...]:
    """Strings of which every match of a name's pattern contains one: its
    longest plain word, or the ways to begin a Creative Commons name."""
    if name.startswith("(?:cc"):
        return "cc by", "cc attribution", "cc0", "cc zero", "creative commons"
    plain = re.sub(r"\([^()]*(?:\([^()]*\)[^()]*)*\)\??|\[[^]]*\]|[a-z] ?\?", " ", name)
    return (max(re.findall(r"[a-z]+", plain), key=len),)


def signatures() -> list[Signature]:
    """All rules by priority: own sentences, then each form of every name;
    within a form longer names come first, so that a special license goes before
    the general one that its name contains."""
    def rule(label: str, keywords: tuple[str, ...], pattern: str, score: float) -> Signature:
        return Signature(label, keywords, re.compile(rf"(?<![^ ]){pattern}(?![^ ])"), score)

    rules = [rule(label, (word,), pattern, 1.0) for label, pattern, word in SENTENCES]
    for _, form, score in FORMS:
        rules += [rule(label, _keywords(name), form.format(name=name, version=version, other=OTHER), score)
                  for label, name, version in sorted(NAMES, key=lambda x: -len(x[1]))]
    return rules


def detect(body: str, rules: Sequence[Signature]) -> list[tuple[int, int, str, float]]:
    """Accepted detections in ``body``, blank-separated words, by position:
    start and end character, label, score."""
    accepted: list[tuple[int, int, str, float]] = []
    present: dict[tuple[str, ...], bool] = {}
    starts: list[int] = []
    reach: list[int] = []  # the furthest end of any accepted detection up to here
    for rule in rules:
        if rule.keywords not in present:
            present[rule.keywords] = any(word in body for word in rule.keywords)
        if not present[rule.keywords]:
            continue
        new = []
        for m in rule.pattern.finditer(body):
            k = bisect_right(starts, m.start())
            if not k or reach[k - 1] < m.end():
                new.append((m.start(), m.end(), rule.label, rule.score))
        if new:
            accepted = sorted(accepted + new)
            starts, reach, far = [x[0] for x in accepted], [], 0
            for x in accepted:
                far = max(far, x[1])
                reach.append(far)
    return accepted


def scan(text: str | None, rules: Sequence[Signature]) -> tuple:
    """Word count, base places with first and last word, labels and score."""
    words = alnum_words(text)
    body = b" ".join(words).decode()
    places: dict[str, list[int]] = defaultdict(list)
    for phrase, label in BASE if "license" in body else ():
        places[label] += [body.count(" ", 0, m.start())
                          for m in re.finditer(rf"(?<![^ ]){phrase}(?![^ ])", body)]
    at = sorted(x for found in places.values() for x in found)
    base = {label for label, found in places.items() if found}
    found = detect(body, rules)
    labels = base | {x[2] for x in found}
    score = max([1.0 if base else 0.0, *(x[3] for x in found)])
    return (len(words), len(at), at[0] if at else None, at[-1] if at else None,
            ",".join(sorted(base)), ",".join(sorted(labels)), score)


SCAN = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double")


def scan_column(text: Column) -> Column:
    """Struct of the scan's results for a text column; a null text is empty."""
    @F.pandas_udf(SCAN)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        rules = signatures()
        out = pd.DataFrame([scan(t, rules) for t in texts], columns=[x.split()[0] for x in SCAN.split(", ")])
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    return scanned(text)


def license_findings(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in every text of ``documents``; one row per input row."""
    ship_package(spark)
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", scan_column(F.col("text")).alias("s")).select("doc_id", "s.*")
