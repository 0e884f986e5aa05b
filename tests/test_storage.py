"""Folder corpora, stored corpora, vectors and prediction files: round trips on built rows."""

import datetime as dt
import os

import pytest

from genrekit.plans import corpus_store as CS
from genrekit.sources.corpus import corpus_audit, corpus_documents, scan_folder

T0 = dt.datetime(2025, 1, 1)
FILES = {
    "lyrics/a/0.txt": "月光\n".encode(),
    "lyrics/a/noext": b"x\r\ny\n",
    "lyrics/b c/0.txt": "﻿bom".encode(),
    "lyrics/古风/0.txt": "古".encode(),
    "lyrics/top.txt": b"top",
    "lyrics/a/deep/1.txt": b"\xff\x41",
    "lyrics/a/_u.txt": b"u",
    "lyrics/a/.h": b"h",
    "lyrics/a/empty.txt": b"",
}


def _files(spark, files=FILES):
    rows = [(p, len(c), T0, bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, size_bytes bigint, modified_at timestamp, content binary")


def test_corpus_documents_counts_three_part_paths(spark):
    docs = {r["doc_id"]: (r["label"], r["text"]) for r in corpus_documents(_files(spark)).collect()}
    assert docs == {
        "lyrics/a/0.txt": ("a", "月光\n"), "lyrics/a/noext": ("a", "x\r\ny\n"),
        "lyrics/b c/0.txt": ("b c", "﻿bom"), "lyrics/古风/0.txt": ("古风", "古"),
        "lyrics/a/_u.txt": ("a", "u"), "lyrics/a/.h": ("a", "h"), "lyrics/a/empty.txt": ("a", ""),
    }


def test_counted_invalid_utf8_fails(spark):
    bad = dict(FILES, **{"lyrics/a/bad.txt": b"\xff\x41"})
    with pytest.raises(Exception, match="not valid UTF-8"):
        corpus_documents(_files(spark, bad)).collect()


def test_corpus_audit_reasons(spark):
    bad = dict(FILES, **{"lyrics/a/bad.txt": b"\xff\x41"})
    got = {r["path"]: (r["status"], r["label"], r["empty"]) for r in corpus_audit(_files(spark, bad)).collect()}
    assert got["lyrics/top.txt"] == ("top_level", None, False)
    assert got["lyrics/a/deep/1.txt"] == ("too_deep", None, False)
    assert got["lyrics/a/bad.txt"] == ("bad_encoding", "a", False)
    assert got["lyrics/a/empty.txt"] == ("document", "a", True)


def test_scan_folder_reads_real_files(spark, scratch):
    root = os.path.join(scratch, "folder", "lyrics")
    for rel, content in FILES.items():
        path = os.path.join(os.path.dirname(root), rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(content)
    docs = {r["doc_id"]: r["label"] for r in corpus_documents(scan_folder(spark, root)).collect()}
    # The file listing skips names starting with '.' or '_' and empty files.
    assert docs == {"lyrics/a/0.txt": "a", "lyrics/a/noext": "a", "lyrics/b c/0.txt": "b c",
                    "lyrics/古风/0.txt": "古风"}


def test_corpus_round_trip_keeps_label_strings(spark, scratch):
    corpus = spark.createDataFrame(
        [("01", 0, "t", "u", "x\ny"), ("r.b", 0, "t", "u", ""), ("r.b", 1, "s", "v", "z ")],
        "label string, n int, title string, url string, text string",
    )
    path = os.path.join(scratch, "corpus-rt")
    CS.write_corpus(corpus, path)
    CS.write_corpus(corpus, path)
    back = sorted(map(tuple, CS.read_corpus(spark, path).collect()))
    assert back == sorted(map(tuple, corpus.collect()))


def test_vectors_round_trip(spark, scratch):
    vectors = spark.createDataFrame(
        [("d1", "01", 3, 0.5), ("d2", "r.b", 1, 1.0)], "doc_id string, label string, token_id int, weight double")
    path = os.path.join(scratch, "vectors-rt")
    CS.write_vectors(vectors, path)
    assert sorted(n for n in os.listdir(path) if n.startswith("label=")) == ["label=01", "label=r.b"]
    assert sorted(map(tuple, CS.read_vectors(spark, path).collect())) == sorted(map(tuple, vectors.collect()))


def test_corpus_merge_is_idempotent(spark, scratch):
    root = os.path.join(scratch, "merge")
    first = spark.createDataFrame([("a", "t1", "u1", "x"), ("a", "t2", "u2", "y")],
                                  "label string, title string, url string, text string")
    later = spark.createDataFrame([("a", "t1", "u1", "x2"), ("b", "t3", "u3", "z")],
                                  "label string, title string, url string, text string")
    assert CS.merge_corpus(spark, root, first) == 2
    assert CS.merge_corpus(spark, root, later) == 3
    assert CS.merge_corpus(spark, root, later) == 0
    assert sorted(map(tuple, CS.current_corpus(spark, root).collect())) == sorted(map(tuple, later.collect()))


def test_fingerprint_ignores_order_and_sees_changes(spark, scratch):
    """The input digest that keys stored models: independent of the order of the paths,
    different when a file changes, and defined for a missing path."""
    import tempfile

    from genrekit.sources import fs

    root = tempfile.mkdtemp(dir=scratch, prefix="fingerprint-")
    a, b = os.path.join(root, "a"), os.path.join(root, "b")
    os.makedirs(a)
    os.makedirs(b)
    for folder, name, body in [(a, "1.parquet", b"one"), (a, "2.parquet", b"two"), (b, "3.parquet", b"x")]:
        with open(os.path.join(folder, name), "wb") as out:
            out.write(body)
    missing = os.path.join(root, "missing")
    first = fs.fingerprint(spark, [a, b, missing])
    assert first == fs.fingerprint(spark, [missing, b, a])
    assert first.startswith("4:")
    with open(os.path.join(a, "2.parquet"), "wb") as out:
        out.write(b"two, longer")
    assert fs.fingerprint(spark, [a, b, missing]) != first


def test_corpus_merges_across_snapshots(spark, scratch, monkeypatch):
    """With a snapshot every two versions, every merge still leaves exactly its input stored:
    updates, additions, removals and a key that comes back after being removed."""
    monkeypatch.setattr(CS, "SNAPSHOT_EVERY", 2)
    root = os.path.join(scratch, "merge-snapshots")
    schema = "label string, title string, url string, text string"
    crawls = [
        [("a", "t1", "u1", "x"), ("a", "t2", "u2", "y")],
        [("a", "t1", "u1", "x2"), ("b", "t3", "u3", "z")],
        [("b", "t3", "u3", "z"), ("b", "t4", "u4", None)],
        [("a", "t2", "u2b", "y"), ("b", "t4", "u4", "w")],
        [("a", "t2", "u2b", "y")],
    ]
    for rows in crawls:
        CS.merge_corpus(spark, root, spark.createDataFrame(rows, schema))
        got = sorted(map(tuple, CS.current_corpus(spark, root).collect()), key=str)
        assert got == sorted(rows, key=str)
    assert sorted(n for n in os.listdir(root) if n.startswith("snapshot=")) == [
        "snapshot=1", "snapshot=3"
    ]
