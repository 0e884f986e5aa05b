"""Label catalog, encoding, decoding, per-label counts and per-label numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrekit.operators.ordering import sequential_ids


def label_catalog(docs: DataFrame) -> DataFrame:
    """``(label, label_id)``: distinct labels in code-point order, ids 0, 1, 2, ...

    Labels are compared whole and exactly, dots included.
    """
    distinct = docs.select("label").where(F.col("label").isNotNull()).distinct()
    numbered = sequential_ids(distinct, ["label"], "label_id")
    return numbered.withColumn("label_id", F.col("label_id").cast("int"))


def label_encode(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``label_id`` (adaptive execution broadcasts the one-row-per-label catalog)."""
    return docs.join(catalog, "label")


def label_decode(preds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``label`` to rows holding a predicted ``label_id``."""
    return preds.join(catalog, "label_id")


def class_counts(docs: DataFrame) -> DataFrame:
    return docs.groupBy("label").agg(F.count("*").alias("n_docs"))


def number_in_label(docs: DataFrame, key: str, out: str = "n") -> DataFrame:
    """Number each label's rows 0, 1, 2, ... by ``key`` in code-point order, without gaps.

    Only the keys are numbered (a label may hold a third of all rows); the numbers are then
    joined back to the full rows.
    """
    keys = docs.select("label", key).distinct()
    numbered = sequential_ids(keys, [key], out, group_cols=["label"])
    return docs.join(numbered, ["label", key])
