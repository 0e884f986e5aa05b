"""The corpus pipeline from raw documents to shards."""

from pyspark.sql import functions as F

import corpus_pipeline
from genrekit.llm import decontamination, simhash_dedup


def test_texts_without_any_known_language_stay(spark):
    docs = spark.createDataFrame(
        [(1, "Some words", None), (2, "слова", None), (3, "12 + 3", None), (4, None, None)],
        "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 2}


def test_stages_take_effect(spark, odd):
    out = corpus_pipeline.run(spark, odd).cache()
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert out.columns == [*docs.columns, "shard", "slot"]
    assert out.where(F.col("text").isNull()).count() == 0
    benchmark = spark.read.parquet(f"{odd}/benchmark.parquet")
    assert decontamination.find_leaks(out, benchmark).count() == 0
    groups = simhash_dedup.near_copy_groups(out.drop("shard", "slot"))
    assert groups.where("doc_id != component_id").count() == 0
    sizes = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
