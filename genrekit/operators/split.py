"""Seeded train/test assignment and error rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TRAIN_FRACTION = 0.8


def split_draw(doc_id: Column, seed: int = SEED) -> Column:
    """``u`` in [0, 1): the first 8 hex digits of ``md5("<seed>:<doc_id>")`` over 2^32.

    A function of the id alone, so the split does not depend on partitioning or order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def holdout_split(docs: DataFrame, seed: int = SEED, train_fraction: float = TRAIN_FRACTION,
                  id_col: str = "doc_id") -> DataFrame:
    """Add ``split``: 'train' when the draw is below ``train_fraction``, else 'test'."""
    return docs.withColumn(
        "split",
        F.when(split_draw(F.col(id_col), seed) < F.lit(train_fraction), F.lit("train")).otherwise(
            F.lit("test")
        ),
    )


def error_rate(rows: DataFrame, truth: str = "label", pred: str = "pred") -> DataFrame:
    """``(split, n, err_count, err_ratio)``: one row per non-empty split."""
    return rows.groupBy("split").agg(
        F.count("*").alias("n"),
        F.count_if(~F.col(truth).eqNullSafe(F.col(pred))).alias("err_count"),
    ).select(
        "split", "n", "err_count",
        (F.col("err_count").cast("double") / F.col("n")).alias("err_ratio"),
    )
