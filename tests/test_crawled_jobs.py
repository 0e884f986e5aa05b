"""Jobs over crawled pages and the lyric corpus against plain versions over the stored tables."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from genrekit import jobs
from genrekit.operators.new_words import find_new_words
from tests import helpers as H


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def song_pages(spark, sf001):
    return spark.read.parquet(f"{sf001}/song_pages.parquet")


@pytest.fixture(scope="module")
def current(song_pages):
    """The current successful fetch of each URL."""
    best = {}
    for r in song_pages.where("http_status = 200").select("url", "fetched_at", "page_id").collect():
        key = (r["fetched_at"] is not None, r["fetched_at"] and r["fetched_at"].timestamp(), r["page_id"])
        best[r["url"]] = max(best.get(r["url"], key), key, key=lambda k: (k[0], k[1] or 0, k[2]))
    return {url: key[2] for url, key in best.items()}


def test_links_get_their_current_page(spark, sf001, current):
    links = _rows(jobs.crawl_links(spark, sf001).select("label", "title", "url"))
    assert _rows(jobs.page_lookup(spark, sf001)) == sorted(
        ((*link, current.get(link[2])) for link in links), key=str)
    assert any(link[2] not in current for link in links)


def test_both_corpora_stay_whole(spark, sf001):
    crawled = [("crawl", f"{r['label']}/{r['n']}", r["label"], r["text"])
               for r in jobs.build_corpus(spark, sf001).collect()]
    files = [("files", *row) for row in jobs.corpus_scan(spark, sf001).select("doc_id", "label", "text").collect()]
    assert _rows(jobs.union_corpora(spark, sf001)) == sorted(crawled + files, key=str)


def test_weights_of_sheet_texts(spark, sf001):
    vocab = {r["token"]: (r["token_id"], r["idf"]) for r in jobs.build_vocabulary(spark, sf001).collect()}
    sheet = spark.read.parquet(f"{sf001}/score_sheet.parquet").withColumnRenamed("entry_text", "text")
    ids = ["workbook", "sheet_row", "text"]
    tokens = jobs.TK.doc_to_tokens(sheet, ids, jobs.lexicon(spark, sf001), jobs.stop_list(spark, sf001))
    expected = []
    for row in tokens.collect():
        counts = Counter(t for t in row["tokens"] if t in vocab)
        raw = {vocab[t][0]: n * vocab[t][1] for t, n in counts.items() if vocab[t][1]}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        expected += [(row["workbook"], row["sheet_row"], i, round(w / norm, 9)) for i, w in raw.items()]
    got = [(*r[:3], round(r[3], 9)) for r in jobs.score_tfidf(spark, sf001).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("job", ["train_fit_on_train", "train_on_crawled"])
def test_training_beats_the_most_frequent_label(spark, sf001, job):
    metrics = {r["split"]: r for r in getattr(jobs, job)(spark, sf001).collect()}
    docs = jobs.corpus_scan(spark, sf001) if job == "train_fit_on_train" else jobs.build_corpus(
        spark, sf001).withColumn("doc_id", F.concat("label", F.lit("/"), "n"))
    split = jobs.S.holdout_split(docs.select("doc_id")).join(docs.select("doc_id", "label"), "doc_id")
    sizes = defaultdict(Counter)
    for r in split.collect():
        sizes[r["split"]][r["label"]] += 1
    assert {s: sum(n.values()) for s, n in sizes.items()} == {s: r["n"] for s, r in metrics.items()}
    assert all(r["err_ratio"] == r["err_count"] / r["n"] for r in metrics.values())
    assert metrics["test"]["err_ratio"] < 1 - max(sizes["test"].values()) / metrics["test"]["n"]


def test_new_words_equal_brute_force(spark, sf0001):
    docs, lexicon = jobs.documents(spark, sf0001), jobs.lexicon(spark, sf0001)
    known = {r["word"] for r in lexicon.collect()}
    n, held, sides, characters = Counter(), defaultdict(set), defaultdict(lambda: (Counter(), Counter())), 0
    for row in docs.collect():
        for run in filter(H.is_han, H.runs(row["text"])):
            characters += len(run)
            for start in range(len(run)):
                for end in range(start + 1, min(start + 4, len(run)) + 1):
                    word = run[start:end]
                    n[word] += 1
                    held[word].add(row["doc_id"])
                    sides[word][0][run[start - 1:start]] += 1
                    sides[word][1][run[end:end + 1]] += 1

    def entropy(counts):
        total = sum(counts.values())
        return -sum(c / total * math.log2(c / total) for c in counts.values())

    expected = {}
    for word, times in n.items():
        if len(word) > 1 and word not in known and len(held[word]) >= 3:
            cohesion = min(math.log2(times * characters / (n[word[:i]] * n[word[i:]])) for i in range(1, len(word)))
            freedom = min(map(entropy, sides[word]))
            if cohesion >= 3 and freedom >= 1:
                expected[word] = (times, len(held[word]), pytest.approx(cohesion, abs=1e-6),
                                  pytest.approx(freedom, abs=1e-6))
    found = find_new_words(docs, lexicon, min_docs=3).collect()
    assert {r["word"]: tuple(r[1:]) for r in found} == expected and expected
    assert find_new_words(docs.limit(0), lexicon).count() == 0
