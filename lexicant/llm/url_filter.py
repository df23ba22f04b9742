"""URL filter: allow and block entries in a trie, the longest match wins."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicant.session import read_table, ship_package

# Verdict and entry: a host with all its subdomains, then the start of a path.
ENTRIES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
MAX_ENTRIES = 1_000_000


class UrlTrie:
    """Reversed host labels, then path segments.

    A node holds ``(children, paths)``; a path node holds ``(children,
    ends)``, where ``ends`` maps the start of the next segment, possibly
    empty, to the entry that ends there.
    """

    def __init__(self, entries: Sequence[tuple[str, str]]):
        if len(entries) > MAX_ENTRIES:
            raise ValueError(f"{len(entries)} entries; at most {MAX_ENTRIES} fit a broadcast")
        self.root: tuple[dict, tuple[dict, dict]] = ({}, ({}, {}))
        for verdict, entry in entries:
            host, slash, path = entry.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node[0].setdefault(label, ({}, ({}, {})))
            *whole, start = (slash + path).split("/")
            at = node[1]
            for segment in whole:
                at = at[0].setdefault(segment, ({}, {}))
            at[1].setdefault(start, (entry, verdict))

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest fitting entry and its verdict, or two nulls."""
        best: tuple[str | None, str | None] = (None, None)
        segments = path.split("/")
        node = self.root
        for label in reversed(host.split(".")):
            node = node[0].get(label)
            if node is None:
                break
            at = node[1]
            for segment in segments:
                for start, found in at[1].items():
                    if segment.startswith(start) and len(found[0]) >= len(best[0] or ""):
                        best = found
                at = at[0].get(segment)
                if at is None:
                    break
        return best


def filter_urls(pages: DataFrame, entries: Sequence[tuple[str, str]] = ENTRIES,
                default: str = "allow") -> DataFrame:
    """Host, path, matching entry and verdict of every ``url``.

    The host is what follows the first ``://`` up to ``/``, ``?`` or ``#``.
    A null url, or one without ``://``, has an empty host and path.  A url
    that no entry fits gets ``default``.  Of equally long entries the one with
    the longer host wins; of repeated entries the first.
    """
    spark = pages.sparkSession
    ship_package(spark)
    trie = spark.sparkContext.broadcast(UrlTrie(entries))

    @F.pandas_udf("rule string, verdict string")
    def matched(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.value.match(h, p) for h, p in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    parts = pages.select(
        "page_id",
        F.coalesce(F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                               "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                   F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"))
    return (parts.withColumn("m", matched("host", "path"))
            .select("page_id", "host", "path", "m.rule",
                    F.coalesce("m.verdict", F.lit(default)).alias("verdict")))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every url in ``pages``."""
    return filter_urls(read_table(spark, root, "pages"))
