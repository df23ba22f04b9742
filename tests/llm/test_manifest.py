"""The manifest and its proofs against a plain tree of hashes.  All texts are made up."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from lexicant.llm import manifest

SCHEMA = ("doc_id long, source string, lang string, n_chars long, text string, received_text string, "
          "tree string, rank long, hash string")


def joined(*hashes):
    return sha256("".join(hashes).encode()).hexdigest()


def leaf(values):
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves):
    """The root, and the (left, right) siblings of each leaf from below."""
    ways, below, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(a, min(a + 3, len(nodes))) for a in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for i in below[k]:
                    ways[i].append((nodes[run[0]:k], nodes[k + 1:run[-1] + 1]))
        below = [[i for k in run for i in below[k]] for run in runs]
        nodes = [joined(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], ways


def plain_checks(rows):
    """What ``verify_copies`` returns, for rows of ``SCHEMA``."""
    sources = defaultdict(list)
    for r in rows:
        sources[r[1]].append((r[0] is not None, r[0], leaf(r[:5]), leaf([*r[:4], r[5]])))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([x[2] for x in sorted(sources[s])]) for s in names]
    root, ways = plain_tree([t[0] for t in trees])
    out = Counter()
    for name, (subroot, inner), outer in zip(names, trees, ways):
        for (_, doc_id, own, copy), way in zip(sorted(sources[name]), inner):
            for left, right in way + outer:
                copy = joined(*left, copy, *right)
            proof = joined(*[h for left, right in way + outer for h in left + right])
            out[doc_id, own, subroot, root, proof, copy, copy == root] += 1
    return out


def made_up_rows():
    """A source above one block of leaves, small ones, a null and an empty source, a null id, repeated rows."""
    rows = [(i, "large", "en", i, f"text {i}\n", f"text {i}" if i % 2 else f"text {i}\n") for i in range(2300)]
    rows += [(i, f"s{i % 4}", None, None, None, None) for i in range(5000, 5010)]
    rows += [(7000, None, "é", 1, "é😀\n", "é😀"), (7001, "", "", 0, "", None), (None, "s1", "x", 3, "abc", "abc")]
    rows += [(7002, "twice", "x", 3, "abc", "abc")] * 2 + [(7002, "twice", "x", 3, "other", "abc")]
    return [(*r, "own", 1, "own") for r in rows]


def test_copies_are_checked_as_by_a_plain_tree(spark):
    rows = made_up_rows()
    found = manifest.verify_copies(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert Counter(map(tuple, found.collect())) == plain_checks(rows)


def test_a_lone_document_and_no_documents(spark):
    rows = [r for r in made_up_rows() if r[0] == 7000]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest.verify_copies(docs).first()
    assert found.leaf == found.subroot == found.root and found.proof_sha256 == joined() and not found.verified
    assert manifest.verify_copies(docs.limit(0)).count() == 0


def test_originals_lead_to_the_root(spark):
    docs = spark.createDataFrame(made_up_rows()[-20:], SCHEMA)
    found = manifest.proofs(docs).withColumn("top", manifest.folded("leaf", "path"))
    assert found.filter(F.col("top") != F.col("root")).count() == 0 and found.count() == 20
