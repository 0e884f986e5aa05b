"""Folder scoring and the ranking of genre terms over the stored tables."""

from collections import defaultdict

from pyspark.sql import functions as F

from genrekit import jobs


def test_genre_terms_add_up_and_rank(spark, sf001):
    rows = jobs.genre_terms(spark, sf001).collect()
    df, by_label = defaultdict(int), defaultdict(list)
    for r in rows:
        df[r["token"]] += r["n_docs"]
        by_label[r["label"]].append((r["rank"], -r["mean_weight"], r["token"]))
    assert df == {r["token"]: r["df"] for r in jobs.build_vocabulary(spark, sf001).collect()}
    for ranked in by_label.values():
        ranked.sort()
        assert [r for r, _, _ in ranked] == list(range(1, len(ranked) + 1))
        assert [x[1:] for x in ranked] == sorted(x[1:] for x in ranked)


def test_every_unlabelled_file_gets_a_genre(spark, sf001):
    found = jobs.classify_folder(spark, sf001)
    files = spark.read.parquet(f"{sf001}/unlabelled_files.parquet")
    rows = found.join(files.select("path", F.md5("content").alias("same")), "path").collect()
    assert len(rows) == files.count() and all(r["label"] for r in rows)
    by_text = defaultdict(set)
    for r in rows:
        by_text[r["same"]].add((r["n_known"], r["label"]))
    assert all(len(v) == 1 for v in by_text.values())
    assert len({r["label"] for r in rows if r["n_known"] == 0}) <= 1
