"""Each corpus operator on small made-up rows, against a plain version of it.

The texts, addresses, numbers and chats are invented for these tests.
"""

from __future__ import annotations

import random
import sys
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parent))
import brute_force as plain  

from lexicant.llm import (balancing, chat_format, decontamination, disclosure, language_model, license_scan,
                          mixing, near_duplicates, quality_rules, url_filter)

SCHEMA = "doc_id long, text string, source string, shard string, words long"
ITEMS = [("a", "one two three four five six seven eight nine ten eleven twelve"), ("b", "short item here"),
         ("c", None), ("d", "the the the the the the the the the the the"), ("e", "one two three four five six")]


def made_up_texts():
    rng = random.Random(3)
    words = [a + b for a in ("ka", "lo", "mi", "nu", "re", "ta") for b in ("sa", "ti", "von", "é", "x,")]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base = line(60).split()
    near = []
    for k in range(12):  # edited copies of one text
        copy = list(base)
        for _ in range(k % 5):
            copy[rng.randrange(60)] = rng.choice(words)
        near.append(" ".join(copy))
    return [
        None, "", " \t\n ", "one", "Two words", "Two words", *near, base and " ".join(base),
        *[line(rng.randrange(1, 90)) for _ in range(40)],
        "x " + ITEMS[0][1].upper() + ". " + line(5), "Short, item-here!", "the " * 25, ITEMS[0][1][4:],
        "a.b@c.de%d@e.fg, 1.2.3.400 1.2.3.4.5.6.7.8 007.1.1.1 +1 (555) 010-9999 4111 1111 1111 1111 @x + a@b",
        "é😀 write to né.who@mail.example.org or 4111-1111-1111-1112",
        "Under the MIT License.\nApache\nLicense, GNU general public LICENSE mit license CC BY-NC 4.0",
        "same line\nsame line\n\n\n | a | b ### $$$ <x>", "🙂 " * 30, line(4000), "w" * 50_000,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 4}" if i % 7 else None, "own", 5) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


@pytest.fixture(scope="module")
def odd(spark):
    """A null id, repeated rows and an id with two texts."""
    rows = [(None, "one two three", None, None, None), (1, "a b c d e f", "s", "", 1), (1, "a b c d e f", "s", "", 1),
            (2, "g h i j k l", "s", "", 1), (2, "a b c d e f", "t", "", 1), (3, None, "t", "", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_text_counts(texts):
    rows = quality_rules.text_counts(list(texts.values()))
    assert [tuple(r[:5]) for r in rows.tolist()] == [plain.counts(t) for t in texts.values()]


def test_rules_separate_held_out_rows():
    import pandas as pd

    rng = np.random.default_rng(0)
    x = pd.DataFrame(rng.random((3000, len(quality_rules.FEATURES))), columns=list(quality_rules.FEATURES))
    bad = ((x["symbol_rate"] > 0.7) & (x["words"] <= 0.5) | (x["capital_rate"] > 0.9)).to_numpy()
    rules = quality_rules.learn_rules(x[:2000], bad[:2000])
    found = np.any([r.covers(x[2000:]) for r in rules], axis=0)
    assert (found == bad[2000:]).mean() > 0.97
    assert quality_rules.learn_rules(x[:50], np.zeros(50, dtype=bool)) == []


def test_good_documents_keep_their_columns(spark, docs):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    want = {r.doc_id for r in docs.collect() if (c := plain.counts(r.text))[0] >= 20 and 100 * c[4] <= 30 * c[0]}
    assert {r.doc_id for r in kept.collect()} == want


def test_urls():
    trie = url_filter.UrlTrie(url_filter.ENTRIES)
    for host, path in [("a.example.org", "/es/1"), ("example.org", "/en/15"), ("b.org", "/"), ("org", ""),
                       ("x.com", "/fr/"), ("x.com", "/frx"), ("xcom", "/fr/"), ("", ""), ("a.com", "/de/x/y")]:
        fits = [(e, v) for v, e in url_filter.ENTRIES
                if ("." + host).endswith("." + e.partition("/")[0]) and path.startswith("/" + e.partition("/")[2])]
        assert trie.match(host, path) == max(fits, key=lambda x: len(x[0]), default=(None, None))


def test_url_parts(spark):
    rows = [(1, "HTTP://A.Org?x=/es/"), (2, None), (3, "no scheme/x"), (4, "s://h#f"), (5, "x://y.com/fr/?a://b/c")]
    got = url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string")).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("a.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("h", "", None, "allow"),
        ("y.com", "/fr/", "com/fr/", "allow")]


def test_licenses(texts):
    rules = license_scan.signatures()
    for text in texts.values():
        assert license_scan.scan(text, rules)[:5] == plain.license_places(text)
    found = license_scan.scan("Licensed under the GNU Lesser General Public License, version 3. CC BY-NC 4.0", rules)
    assert found[5] == "cc-by-nc,gpl,lgpl"


def test_notices_do_not_hide_other_licenses():
    rules = license_scan.signatures()
    for text, labels in (("see isc license or zlib license", "isc,zlib"), ("see cc0 or zlib license", "cc0,zlib"),
                         ("Copyright 2020 Ann Example, zlib license", "zlib")):
        assert license_scan.scan(text, rules)[5] == labels


def test_shards_are_even_and_keep_equal_texts(docs, texts):
    rows = balancing.shard_documents(docs, 3).collect()
    shards, sizes, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in rows:
        shards[texts[r.doc_id] or ""].add(r.shard)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Worked by hand: 8-7 and 6-5 leave 4, 1, 1, then 3, 1, then a difference of 2.
    two = balancing.difference([8, 7, 6, 5, 4], 2)
    assert np.bincount(two, weights=[8, 7, 6, 5, 4]).tolist() == [14, 16]
    even = balancing.difference(list(range(1, 301)), 4)
    loads = np.bincount(even, weights=np.arange(1, 301))
    assert loads.max() - loads.min() <= 4


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(plain.BLANK_WORD.findall(texts[r.doc_id] or "")) and 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    want, free = {}, set(sizes)
    while free:  # share out, fix what is above its limit, share the rest anew
        left = sum(sizes.values()) - sum(want.values())
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > 3 * sizes[s]}
        want |= {s: 3 * sizes[s] if over else level * weights[s] for s in (over or free)}
        free -= over or free
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 32 for s in sizes)
    assert Counter(map(tuple, mixing.mix(docs).collect())) == Counter(map(tuple, rows))


def test_quotas_are_those_of_the_highest_quotients(spark):
    targets = {"a": 530.0, "b": 240.0, "c": 150.0, "d": 79.0, "e": 1.0}
    df = spark.createDataFrame([(s, 0, t) for s, t in targets.items()], "source string, source_size long, target double")
    got = defaultdict(Counter)
    for r in mixing.shard_quotas(df, 10, 4).collect():
        got[r.shard][r.source] = r.quota
    awards = sorted(((-t / (2 * k + 1), s) for s, t in targets.items() for k in range(100)))[:100]
    for shard in range(4):
        assert +got[shard] == Counter(s for _, s in awards[shard * 25:shard * 25 + 25])


def test_chats_read_back(spark):
    rows = [(1, 0, "user", "<s>[INST] [BOT]<n></s> <[>"), (1, 1, "user", None), (1, 2, "assistant", "a<n>b"),
            (1, 3, "assistant", "]é😀["), (1, 4, "x]</s>", "\n"), (2, 0, None, "hi"), (2, 0, None, "hi"),
            (3, 1, "assistant", ""), (None, 0, "system", "s")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    formatted = chat_format.format_chats(turns)
    back = {r.conv_id: r for r in formatted.select("*", chat_format.read_turns(formatted.formatted).alias("t")).collect()}
    for conv in (1, 2, 3, None):
        own = [(r[2], r[3] or "") for r in rows if r[0] == conv]
        assert [(t.role, t.text) for t in back[conv].t] == own
        at, masked = 0, []
        for run in back[conv].loss_runs:
            at += run.skip
            masked.append(back[conv].formatted[at:at + run.take])
            at += run.take
        assert sum(map(len, masked)) == sum(len(t) + 2 * sum(t.count(c) for c in "<[]") for r, t in own if r == "assistant")
    digest = {r.conv_id: r for r in chat_format.chat_digests(turns).collect()}[1]
    assert digest.loss_sha256 == plain.sha("a<n>b]é😀[") and digest.n_turns == 5
    shifted = formatted.withColumn("loss_runs", F.expr("transform(loss_runs, r -> struct(r.skip + 1 as skip, r.take as take))"))
    wrong = {r.conv_id: r for r in chat_format.read_back(shifted).collect()}[1]
    assert wrong.loss_sha256 != digest.loss_sha256 and wrong.turns_sha256 == digest.turns_sha256


def test_personal_data(spark, docs, texts):
    for r in disclosure.find_spans(docs).collect():
        got = [f"{disclosure.KINDS[s.kind]}:{s.start}:{s.end}" for s in r.spans if s.kind < 4]
        assert got == plain.personal(texts[r.doc_id])


def test_words_that_give_a_value_away(spark):

    rows = [(i, f"note {i} from the zorvik office ann@example.org about the matter {i} again", "s", "", 1) for i in range(5)]
    rows += [(i, f"the matter from office {i} about note again", "s", "", 1) for i in range(5, 300)]
    found = disclosure.find_spans(spark.createDataFrame(rows, SCHEMA)).filter("doc_id < 5")
    assert {s.value for r in found.collect() for s in r.spans if s.kind == 4} == {"zorvik"}
    texts = found.join(spark.createDataFrame(rows, SCHEMA), "doc_id")
    clean = texts.select(disclosure.withhold(F.col("text"), F.col("spans")).alias("t")).first().t
    assert "[email]" in clean and "zorvik" not in clean and "office" in clean


def test_words_that_give_values_away_that_occur_once(spark):
    far = "and so on " * 20  # made-up names and addresses, far from each other
    rows = [(i, f"Zorvik wrote {far} to p{i}x@mail.example.org", "s", "", 1) for i in range(6)]
    rows += [(i, f"someone wrote {far} to the office", "s", "", 1) for i in range(6, 300)]
    found = disclosure.find_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    terms = {(r.doc_id, s.start, s.end, s.value) for r in found for s in r.spans if s.kind == 4}
    assert terms == {(i, 0, 6, "Zorvik") for i in range(6)}


def test_words_at_the_edge_of_a_text_can_give_a_value_away(spark):
    rows = [(i, f"Zorvik p{i}x@mail.example.org", "s", "", 1) for i in range(6)]  # made up
    rows += [(i, "someone in the office", "s", "", 1) for i in range(6, 300)]
    found = disclosure.find_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [s.value for r in found for s in r.spans if s.kind == 4] == ["Zorvik"] * 6


def test_duplicate_groups(docs, texts):
    for size in (2, 5):
        rows = sorted(texts.items())
        want = dict(zip(texts and [i for i, _ in rows], plain.duplicate_groups(rows, size)))
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, size).collect()}
        assert got == want


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 1500).astype(np.uint64)
    a, b = near_duplicates.signatures([pool[:1000], pool[500:]])
    assert abs((a == b).mean() - 1 / 3) < 0.1


def test_repeated_ids_count_as_one_document(odd):
    got = Counter((r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(odd).collect())
    assert got == {(None, None): 1, (1, 1): 2, (2, 1): 2, (3, 3): 1}
    assert sorted(r.doc_id or 0 for r in near_duplicates.one_of_each_group(odd).collect()) == [0, 1, 3]


def test_benchmark_passages(spark, docs, texts):
    items = spark.createDataFrame([(*x, 1) for x in ITEMS], "item_id string, text string, n_words long")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_passages(docs, items).collect()}
    rows = sorted(texts.items())
    assert got == dict(zip([i for i, _ in rows], plain.passages(rows, ITEMS)))
    clean = decontamination.clean_documents(docs, items)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i, x in got.items() if not x[1]}


def test_short_items_drop_no_documents(spark, odd):
    items = spark.createDataFrame([("x", "b"), ("y", "h i"), ("z", "one two three")], "item_id string, text string")
    assert sorted(r.doc_id for r in decontamination.clean_documents(odd, items).collect()) == [1, 1, 2, 2, 3]
    assert sum(r.n_hit > 0 for r in decontamination.find_passages(odd, items).collect()) == 5


@pytest.mark.parametrize("block", [4_000_000, 2_000])
def test_language_model(docs, texts, monkeypatch, block):
    monkeypatch.setattr(language_model, "BLOCK_CHARS", block)
    monkeypatch.setattr(language_model, "RANGE_TOKENS", block)
    rows = sorted(texts.items())
    want = dict(zip([i for i, _ in rows], plain.base_scores(rows)))
    score = dict(zip([i for i, _ in rows], plain.backoff_scores(rows, language_model.PRIOR)))
    got = language_model.score_texts(docs, ~language_model.is_held_out()).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][1:4]
        assert r.base_score == pytest.approx(want[r.doc_id][4])
        assert r.score == pytest.approx(score[r.doc_id])


def test_model_probabilities_add_up():
    chance, words = plain.backoff_model([(i, "a b a b a c a b d a b a b c a b") for i in range(4)], language_model.PRIOR)
    for before in [(), ("a",), ("a", "b"), ("b", "b"), ("never", "a")]:
        assert sum(chance(before, w) for w in [*words, "never seen"]) == pytest.approx(1.0), before


@pytest.mark.parametrize("job", [
    lambda d, i: mixing.mix(d), lambda d, i: mixing.mixed_documents(d), lambda d, i: balancing.sharded_documents(d),
    lambda d, i: balancing.shard_documents(d), lambda d, i: disclosure.find_spans(d),
    lambda d, i: near_duplicates.one_of_each_group(d), lambda d, i: decontamination.clean_documents(d, i),
    lambda d, i: language_model.score_texts(d, F.lit(True))])
def test_empty_and_odd_tables(spark, odd, job):
    items = spark.createDataFrame([], "item_id long, text string")
    assert job(odd.limit(0), items).count() == 0
    assert job(odd, items).count() > 0
