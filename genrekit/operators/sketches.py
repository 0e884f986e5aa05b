"""One-pass, bounded-memory summaries of token lists.

``frequent_doc_tokens`` estimates document frequencies of the frequent tokens with lossy
counting (Manku & Motwani 2002) over the stream of documents in each partition: documents
are taken in buckets of ``ceil(1 / eps)``; at each bucket boundary, tokens whose count plus
allowed error is at most the bucket number are dropped. Since a document adds at most one
to a token's count, every estimate is below the true document frequency by at most
``eps * N_p`` in a partition of ``N_p`` documents, and summing the partitions' summaries
keeps the total error under ``eps * N``. Memory per task grows with ``1 / eps`` and the
distinct tokens per document, and only logarithmically with the documents.

``distinct_tokens`` estimates distinct-token counts per label and overall with HyperLogLog
sketches: one sketch per label in one pass, the overall count from the union of the label
sketches, so the tokens are read once.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrekit.operators.ordering import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Error budget of the frequency estimates, as a share of the documents; half the usual
# 1 % support so that every token at the support is certain to be reported.
FREQ_ERROR = 0.005
SUPPORT = 0.01
# HyperLogLog register count 2^16: relative standard error about 0.4 %.
HLL_LG_K = 16


def _lossy_counter(eps: float):
    width = int(math.ceil(1.0 / eps))

    def run(batches):
        counts = pd.Series(dtype="int64")
        deltas = pd.Series(dtype="int64")
        pending: list = []
        n_docs = 0
        bucket = 1

        def flush(prune: bool):
            nonlocal counts, deltas, pending
            if pending:
                flat = np.concatenate(pending)
                pending = []
                if len(flat):
                    hits = pd.Series(flat).value_counts()
                    new = hits.index.difference(counts.index)
                    deltas = pd.concat(
                        [deltas, pd.Series(bucket - 1, index=new, dtype="int64")]
                    )
                    counts = counts.add(hits, fill_value=0).astype("int64")
            if prune and len(counts):
                keep = (counts + deltas.reindex(counts.index)) > bucket
                counts = counts[keep]
                deltas = deltas.reindex(counts.index)

        for pdf in batches:
            for toks in pdf["tokens"]:
                pending.append(np.asarray(toks, dtype=object))
                n_docs += 1
                if n_docs % width == 0:
                    flush(prune=True)
                    bucket += 1
        flush(prune=False)
        yield pd.DataFrame(
            {"token": pd.Series(counts.index, dtype=object),
             "count": counts.to_numpy(dtype="int64"),
             "docs": np.zeros(len(counts), dtype="int64")}
        )
        yield pd.DataFrame({"token": pd.Series([None], dtype=object),
                            "count": np.zeros(1, dtype="int64"),
                            "docs": np.array([n_docs], dtype="int64")})

    return run


def frequent_doc_tokens(tokens: DataFrame, eps: float = FREQ_ERROR,
                        support: float = SUPPORT) -> DataFrame:
    """``(token, df_est)`` for every token whose document frequency may reach ``support * N``.

    Each estimate is at most ``eps * N`` below the true document frequency and never above
    it; every token with ``df >= support * N`` is listed.
    """
    distinct = tokens.select(F.array_distinct("tokens").alias("tokens"))
    summaries = distinct.mapInPandas(
        _lossy_counter(eps), "token string, count bigint, docs bigint"
    )
    totals = materialize(
        summaries.groupBy("token").agg(F.sum("count").alias("df_est"), F.sum("docs").alias("_docs"))
    )
    n_docs = totals.where(F.col("token").isNull()).agg(F.sum("_docs")).first()[0] or 0
    return totals.where(
        F.col("token").isNotNull() & (F.col("df_est") >= F.lit((support - eps) * n_docs))
    ).select("token", "df_est")


def distinct_tokens(tokens: DataFrame, label_col: str = "label",
                    lg_k: int = HLL_LG_K) -> DataFrame:
    """``(label, distinct_est)`` per label plus a row with a null label for all documents."""
    per_label = tokens.select(label_col, F.explode_outer("tokens").alias("token")).groupBy(
        label_col
    ).agg(F.hll_sketch_agg("token", lg_k).alias("_sk"))
    per_label = materialize(per_label)
    overall = per_label.agg(F.hll_union_agg("_sk").alias("_sk")).select(
        F.lit(None).cast("string").alias(label_col), "_sk"
    )
    return per_label.unionByName(overall).select(
        label_col, F.hll_sketch_estimate("_sk").cast("double").alias("distinct_est")
    )
