"""Vocabulary, bag of words and TF-IDF over token arrays.

Term weighting follows the classic LSI setup: ``idf = log2(N / df)`` from the vocabulary
alone (``N`` counts every document, empty ones too), ``tf * idf`` with zero weights
dropped, then unit length per document. Tokens in every document get weight 0 and vanish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genrekit.operators.ordering import materialize, sequential_ids

MIN_DF = 5


def doc_freq(tokens: DataFrame) -> DataFrame:
    """``(token, df)``: the number of rows whose token list holds each token."""
    return (
        tokens.select(F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("df"))
    )


def prune(freqs: DataFrame, min_df: int = MIN_DF) -> DataFrame:
    """Keep tokens held by at least ``min_df`` documents; no upper bound, no size cap."""
    return freqs.where(F.col("df") >= min_df)


def number_tokens(pruned: DataFrame) -> DataFrame:
    """Add ``token_id`` (int): the 0-based rank of each token in code-point order."""
    numbered = sequential_ids(pruned, ["token"], "token_id")
    return numbered.withColumn("token_id", F.col("token_id").cast("int"))


def with_idf(vocab: DataFrame, n_docs: int) -> DataFrame:
    return vocab.withColumn("idf", F.log2(F.lit(float(n_docs)) / F.col("df")))


def build_vocabulary(tokens: DataFrame, n_docs: int, min_df: int = MIN_DF) -> DataFrame:
    """``(token, token_id, df, idf)`` from token lists; the pruned counts are checkpointed
    so that numbering reads them, not the corpus, several times."""
    pruned = materialize(prune(doc_freq(tokens), min_df))
    return with_idf(number_tokens(pruned), n_docs).select(
        "token", "token_id", "df", "idf"
    )


def encode(tokens: DataFrame, vocab: DataFrame, id_cols: list[str]) -> DataFrame:
    """``(*id_cols, pos, token_id)``: one row per position holding a vocabulary token."""
    pos = tokens.select(*id_cols, F.posexplode("tokens").alias("pos", "token"))
    return pos.join(vocab.select("token", "token_id"), "token").select(
        *id_cols, F.col("pos").cast("int").alias("pos"), "token_id"
    )


def bag_of_words(tokens: DataFrame, vocab: DataFrame, id_cols: list[str]) -> DataFrame:
    """``(*id_cols, token_id, tf)``; counts are combined per row before the vocabulary join."""
    counts = (
        tokens.select(*id_cols, F.explode("tokens").alias("token"))
        .groupBy(*id_cols, "token")
        .agg(F.count("*").alias("tf"))
    )
    return counts.join(vocab.select("token", "token_id"), "token").select(
        *id_cols, "token_id", "tf"
    )


def tfidf_from_counts(counts: DataFrame, vocab: DataFrame, id_cols: list[str]) -> DataFrame:
    """``(*id_cols, token_id, weight)`` from ``(*id_cols, token, tf)`` rows."""
    raw = counts.join(vocab.select("token", "token_id", "idf"), "token").select(
        *id_cols, "token_id", (F.col("tf") * F.col("idf")).alias("raw")
    ).where(F.col("raw") != 0)
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*id_cols)))
    return raw.select(*id_cols, "token_id", (F.col("raw") / norm).alias("weight"))


def tfidf(tokens: DataFrame, vocab: DataFrame, id_cols: list[str]) -> DataFrame:
    """TF-IDF weights, unit length per row; rows without a non-zero weight are absent.

    Token lists move once, whole, to where their row is counted and normalised, so that no key is
    sent along with every single token. The number of partitions is given, since short lists unfold
    to many weights: Spark would merge partitions by the size of the lists.
    """
    partitions = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        tokens.select(*id_cols, "tokens").repartition(partitions, *id_cols)
        .select(*id_cols, F.explode("tokens").alias("token"))
        .groupBy(*id_cols, "token")
        .agg(F.count("*").alias("tf"))
    )
    return tfidf_from_counts(counts, vocab, id_cols)


def known_token_counts(tokens: DataFrame, vocab: DataFrame, id_cols: list[str]) -> DataFrame:
    """``(*id_cols, n_known)``: tokens found in the vocabulary, repeats counted (0 if none)."""
    hits = (
        tokens.select(*id_cols, F.explode("tokens").alias("token"))
        .join(vocab.select("token"), "token")
        .groupBy(*id_cols)
        .agg(F.count("*").alias("n_known"))
    )
    return tokens.select(*id_cols).join(hits, id_cols, "left").select(
        *id_cols, F.coalesce("n_known", F.lit(0)).cast("bigint").alias("n_known")
    )

