"""Rows and characters that jobs must not lose."""

import pytest
from pyspark.sql import functions as F

from genrekit.functions import html as H
from genrekit.operators import sketches
from genrekit.operators import tokens as TK
from genrekit.plans import corpus_store as CS
from genrekit.plans import crawl as C
from genrekit.sources.corpus import scan_folder


@pytest.fixture
def token_lists(spark):
    return spark.createDataFrame(
        [("a", ["the"]), ("b", ["12"]), ("c", ["x", "the", "x"]), ("d", [])],
        "doc_id string, tokens array<string>")


def test_filters_keep_documents_that_lose_all_tokens(spark, token_lists):
    stop = spark.createDataFrame([("the",), ("the",)], "word string")
    without_stop = {r[0]: r[1] for r in TK.filter_tokens(token_lists, ["doc_id"], stop, False).collect()}
    assert without_stop == {"a": [], "b": ["12"], "c": ["x", "x"], "d": []}
    without_digits = {r[0]: r[1] for r in TK.filter_tokens(token_lists, ["doc_id"], None, True).collect()}
    assert without_digits == {"a": ["the"], "b": [], "c": ["x", "the", "x"], "d": []}


def test_label_without_tokens_has_an_estimate(spark):
    rows = spark.createDataFrame([("a", ["x", "y"]), ("b", [])], "label string, tokens array<string>")
    found = {r["label"]: round(r["distinct_est"]) for r in sketches.distinct_tokens(rows).collect()}
    assert found == {"a": 2, "b": 0, None: 2}


def test_merge_goes_on_after_an_interrupted_one(spark, tmp_path):
    root = str(tmp_path / "corpus")
    schema = "label string, title string, url string, text string"
    CS.merge_corpus(spark, root, spark.createDataFrame([("pop", "a", "u", "old")], schema))
    (tmp_path / "corpus" / "version=1").mkdir()  # no _SUCCESS: the write never ended
    new = spark.createDataFrame([("pop", "a", "u", "new"), ("pop", "b", "v", "x")], schema)
    assert CS.merge_corpus(spark, root, new) == 2
    assert sorted(map(tuple, CS.current_corpus(spark, root).collect())) == sorted(map(tuple, new.collect()))


def test_folder_is_cut_at_its_whole_root(spark, tmp_path):
    root = tmp_path / "lyrics" / "v2" / "lyrics"
    (root / "pop").mkdir(parents=True)
    (root / "pop" / "0.txt").write_text("moon")
    assert [r["path"] for r in scan_folder(spark, str(root)).collect()] == ["lyrics/pop/0.txt"]


def test_only_needed_pages_are_parsed_and_once(spark, monkeypatch):
    calls = spark.sparkContext.accumulator(0)
    plain = H.element_text_of

    def counted(*args):
        calls.add(1)
        return plain(*args)

    monkeypatch.setattr(H, "element_text_of", counted)
    pages = spark.range(50).select(
        F.col("id").alias("page_id"), F.concat(F.lit("u"), F.col("id") % 10).alias("url"),
        F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(200).alias("http_status"),
        F.lit('<div id="lyric-content">a:moon</div>').alias("html"))
    links = spark.createDataFrame([("pop", "t", "u1"), ("old", "t", "u2")],
                                  "label string, title string, url string")
    rows = C.corpus_rows(links, pages).collect()
    assert [r["text"] for r in rows] == ["moon", "moon"]
    assert calls.value == 2
