"""Turns raw documents into a shuffled, sharded training mix.

Each stage takes ``(spark, docs, tables)`` and returns the documents that go on, as columns like
those of ``documents``. Its result is stored before the next stage reads it, so a lost executor
never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrekit.llm import decontamination, language_id, mixing, sharding, simhash_dedup
from genrekit.session import fresh_workspace
from genrekit.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sets ``lang`` to the language of each text, and drops texts without one: null or no letter.

    The languages are those that ``lang`` has so far. If it has none, there is none to tell apart:
    letters decide what stays, and ``lang`` stays null.
    """
    model = language_id.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.with_language(docs, model, "_language")
    return found.where(F.col("_language.lang") != language_id.UNDETERMINED).withColumn(
        "lang", F.col("_language.lang")).drop("_language")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash_dedup.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Takes each document zero to three times, so that sources meet their target weights."""
    return mixing.mix(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Adds the shard and slot of each document in a reproducible shuffle.

    Rows are ordered by id and text. The place in the stored input tells copies apart, so that they
    don't all fall to one task.
    """
    keyed = docs.withColumns({"_text_hash": F.xxhash64("text"), "_copy": F.monotonically_increasing_id()})
    return sharding.assign_shards(keyed, ["doc_id", "_text_hash", "_copy"]).drop("_text_hash", "_copy")


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written below the shared folder."""
    folder = fresh_workspace(spark, "pipeline")
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
