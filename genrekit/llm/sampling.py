"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, per_label: int
) -> tuple[list, dict]:
    """Rows ``(text, label)`` of about ``per_label`` documents per label, the same on each run.

    ``labels(doc_id, label_col)`` says what the texts of ``docs(doc_id, text)`` are. A document is
    drawn by a hash of its id; a label with fewer documents gives all. Null labels, ids and texts
    are left out. Also returns how many documents each label has.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull())
    counts = {r[label_col]: r["count"] for r in known.groupBy(label_col).count().collect()}
    if not counts:
        return [], {}
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS))
    wanted = [
        (F.col(label_col) == label) & (drawn < int(_STEPS * min(1, per_label / n)))
        for label, n in counts.items()
    ]
    # The drawn ids are few, whatever the size of the tables, so every task can hold them.
    ids = known.where(reduce(lambda a, b: a | b, wanted)).select(
        F.col("doc_id").alias("_drawn"), F.col(label_col).alias("_label")).distinct()
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(
        F.broadcast(ids), F.col("doc_id") == F.col("_drawn"))
    # A repeated id can bring many copies of its text along, of which one is enough.
    rows = texts.select("text", F.col("_label").alias(label_col)).distinct().collect()
    return sorted(rows, key=lambda r: (str(r[label_col]), r["text"])), counts
