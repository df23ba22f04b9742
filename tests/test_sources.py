"""File sources and stored tables.  The files written here are made up for
the tests."""

import json
import tempfile
from pathlib import Path

import pytest
from lexicant.session import save
from lexicant.sources import pairs, reviews, vectors


def test_review_folder(spark):
    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "reviews"
    for split, pol, name, text in [("train", "pos", "1_9.txt", "Great film\nsecond line"),
                                   ("train", "neg", "2_1.txt", "Bad"),
                                   ("test", "pos", "3_8.txt~", "backup"),
                                   ("test", "neg", "4_2.json", "{}"),
                                   ("test", "neg", "5_2.txt", ""), ("test", "pos", "_6_9.txt", "Fine")]:
        folder = root / split / pol
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    files = reviews.read_review_folder(spark, str(root))
    corpus = {r["id"]: (r["text"], r["label"], r["split"])
              for r in reviews.review_corpus(files).collect()}
    assert corpus == {"reviews/train/pos/1_9.txt": ("Great film\n", 1, "train"),
                      "reviews/train/neg/2_1.txt": ("Bad", 0, "train"),
                      "reviews/test/neg/5_2.txt": ("", 0, "test"),
                      "reviews/test/pos/_6_9.txt": ("Fine", 1, "test")}


def test_pair_tsv_and_vector_file(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (folder / "pairs.tsv").write_text("gold_label\tsentence1\tsentence2\n"
                                      "neutral\t\"Quoted\" start\tN/A\n"
                                      "-\tA\tB\n")
    rows = pairs.read_pair_tsv(spark, str(folder / "pairs.tsv"), "snli")
    valid, quarantine = pairs.validate_pairs(pairs.latest_deliveries(rows))
    got = valid.select("sentence1", "sentence2", "label", "genre").collect()
    assert [tuple(r) for r in got] == [('"Quoted" start', "N/A", 1, "snli")]
    assert quarantine.count() == 1
    (folder / "vec.txt").write_text("3 2\ndog 1 2\ncat 3\ndog 5 6 \n")
    lines = vectors.read_vector_file(spark, str(folder / "vec.txt"))
    vecs, bad = vectors.parse_vectors(lines)
    assert {r["term"]: list(r["vector"]) for r in vecs.collect()} == {"dog": [5.0, 6.0]}
    assert [r["line"] for r in bad.collect()] == ["cat 3"]


def test_pair_files_return_every_field_unchanged(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for source, name, text in [
            ("a", "1.tsv", 'pair_row\tgenre\tsentence1\tsentence2\tgold_label\n'
                           '1\tnews\t"""Yes,"" she\tsaid\r\nand \\left "\t" N/A "\tneutral\n2\t\tN/A\t\t-\n'),
            ("a", "2.tsv", 'sentence2\tgold_label\tpair_row\tsentence1\n""\tneutral\t3\t\\"\n'),
            ("b", "1.tsv", '"gold_label"\t"sentence1"\t"sentence2"\t"pair_row"\r\nx\ty\tz\t4\r\n')]:
        (folder / f"source={source}").mkdir(exist_ok=True)
        (folder / f"source={source}" / name).write_bytes(text.encode())
    got = {r.pair_row: tuple(r)[1:] for r in pairs.read_pair_files(spark, str(folder)).collect()}
    assert got == {1: ("a", "news", '"Yes," she\tsaid\r\nand \\left ', " N/A ", "neutral"),
                   2: ("a", None, "N/A", None, "-"), 3: ("a", None, '\\"', "", "neutral"),
                   4: ("b", None, "y", "z", "x")}


def test_pair_file_headers_are_searched_once(spark, tmp_path):
    with pytest.raises(ValueError, match="no pair files"):
        (tmp_path / "source=none").mkdir()
        (tmp_path / "source=none" / "empty.tsv").write_text("")
        pairs.read_pair_files(spark, str(tmp_path))
    (tmp_path / "source=a").mkdir()
    (tmp_path / "source=a" / "1.tsv").write_text("sentence1\tpair_row\nA cat\t1\nA cat\t1\n\t2\n")
    rows = pairs.read_pair_files(spark, str(tmp_path))
    assert sorted(tuple(r)[::3] for r in rows.collect()) == [(1, "A cat"), (1, "A cat"), (2, None)]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert " csv" in plan and " text" not in plan


def test_pair_row_ids_do_not_depend_on_splits(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    rows = "".join(f"neutral\tfirst {i}\tsecond {i}\n" for i in range(3000))
    (folder / "pairs.tsv").write_text("gold_label\tsentence1\tsentence2\n" + rows)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for limit in (size, "20000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
            got = pairs.read_pair_tsv(spark, str(folder / "pairs.tsv")).select("pair_row", "sentence1").collect()
            assert {r.pair_row: r.sentence1 for r in got} == {i: f"first {i}" for i in range(3000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_stored_partition_values_keep_their_type(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    runs = spark.createDataFrame([("007", 1), ("2020-01-01", 2)], "run_id string, n int")
    stored = save(runs, f"{folder}/runs", partition_by=["run_id"])
    assert {tuple(r) for r in stored.collect()} == {("007", 1), ("2020-01-01", 2)}
    empty = save(runs.filter("n > 5"), f"{folder}/empty", partition_by=["run_id"])
    assert empty.count() == 0 and empty.schema == runs.schema
