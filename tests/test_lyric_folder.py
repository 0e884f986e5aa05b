"""The folder of lyric files as a data source. All files are made up for the tests."""

import os

import pytest
from pyspark.errors import PythonException

from genrekit.sources import lyric_folder as LF


def _files(root):
    return {os.path.relpath(os.path.join(folder, name), root): open(os.path.join(folder, name), "rb").read()
            for folder, _, names in os.walk(root) for name in names}


def test_every_file_of_a_genre_folder_is_read(spark, tmp_path):
    """Below another folder named like the root, with odd names, and files that don't count."""
    root = tmp_path / "lyrics" / "lyrics"
    wanted = {
        "pop/0.txt": "moon", "pop/empty.txt": "", "pop/.hidden": "h", "pop/_draft": "d\r\n", "pop/no ext%20": "﻿x",
        "01/a.lrc": "古风\n", "r.b/1.txt": "x", "r.b/2.gz": "not packed",
    }
    for path, text in wanted.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    (root / "top.txt").write_bytes(b"\xff")
    (root / "pop" / "old").mkdir()
    (root / "pop" / "old" / "1.txt").write_bytes(b"\xff")
    rows = LF.read_lyric_folder(spark, str(root)).collect()
    assert {r["doc_id"]: (r["label"], r["text"]) for r in rows} == {
        f"lyrics/{path}": (path.split("/")[0], text) for path, text in wanted.items()}
    assert len(rows) == len(wanted)
    (root / "pop" / "bad.txt").write_bytes(b"\xffA")
    with pytest.raises(PythonException, match="not valid UTF-8: lyrics/pop/bad.txt"):
        LF.read_lyric_folder(spark, str(root)).collect()


def test_written_folder_holds_the_texts_and_nothing_else(spark, tmp_path):
    rows = [("r.b", 0, "a\r\nb\n"), ("r.b", 1, ""), ("古风", 10, "月"), ("01", 0, None)]
    corpus = spark.createDataFrame(rows, "label string, n int, text string").repartition(3)
    root = str(tmp_path / "songs")
    expected = {f"{label}/{n}.txt": (text or "").encode() for label, n, text in rows}
    for _ in range(2):
        LF.write_lyric_folder(corpus, root)
        assert _files(root) == expected
    assert sorted(os.listdir(root)) == ["01", "r.b", "古风"]
    LF.write_lyric_folder(corpus.limit(0), str(tmp_path / "none"))
    for label in (None, "a/b", ".."):
        bad = spark.createDataFrame([(label, 1, "x")], "label string, n int, text string")
        with pytest.raises(PythonException, match="no file can be named"):
            LF.write_lyric_folder(bad, root)
    assert _files(root) == expected
