"""Ready-to-run jobs over the stored tables ``documents``, ``labels``, ``pages`` and ``benchmark``.

Each takes ``(spark, tables)``, where ``tables`` is the folder of the Parquet tables, runs one
operator over a whole table and returns its result in a few plain columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrekit.llm import decontamination, html_text, language_id, merkle, mixing, pii
from genrekit.llm import hard_negatives as mining
from genrekit.llm import quality_classifier, quality_rules, sharding, simhash_dedup, toxicity
from genrekit.sources.tables import read_table


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document is in, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(-1))


def predict_language(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document. A quarter of the labelled ones is held out from training."""
    docs = read_table(spark, tables, "documents")
    held_out = _fold(4) == 2
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.with_language(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        "language.score", F.size("language.spans").alias("n_spans"))


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    plan = mixing.plan_mix(read_table(spark, tables, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark items that documents hold, also with other numbers, names or units."""
    return decontamination.find_leaks(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document. A fifth of the labelled ones is held out from training."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, tables, "labels").where(~held_out))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data, and of words that give it away, in every document."""
    found = pii.find_personal_data(read_table(spark, tables, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in pii.PATTERNS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("base", "terms"))).alias("spans"))


def check_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and line counts of every document, and whether it passes the rules."""
    judged = quality_rules.judge(read_table(spark, tables, "documents"))
    base = F.array(*[F.lit(rule.name) for rule in quality_rules.BASE_RULES])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.arrays_overlap("broken", base).alias("base_failed"),
        (F.size("broken") == 0).alias("kept"), "broken")


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle with equal shard sizes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    labeller = html_text.fit_block_labeller(pages)
    return html_text.with_main_text(pages, labeller).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    groups = simhash_dedup.near_copy_groups(read_table(spark, tables, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document. A fifth of the labelled ones is held out from training."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    model = quality_classifier.fit_quality(docs, read_table(spark, tables, "labels").where(~held_out))
    return quality_classifier.with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """For a hundredth of the vectors and their nearest positives, the hardest negatives.

    Every seventh label is shifted by one, so that labels and neighbourhoods differ in places.
    """
    rows = read_table(spark, tables, "embeddings")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mining.mine_hard_negatives(rows.withColumn("label", shifted), F.col("vec_id") % 100 == 0)


def dataset_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Leaf, root and proof of every document, and whether the proof holds for what's there now.

    About a seventh of the documents count as tampered with since: their ``n_chars`` is one higher.
    """
    docs = read_table(spark, tables, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0

    def leaf(n_chars: Column) -> Column:
        return merkle.digest_of_fields(*map(F.col, ["doc_id", "source", "lang"]), n_chars, F.col("text"))

    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                         F.when(tampered, leaf(F.col("n_chars") + 1)).alias("changed"))
    found = merkle.build_manifest(leaves, "leaf", "lang", ["doc_id"])
    folded = merkle.fold(F.coalesce("changed", "leaf"), F.col("proof"))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
