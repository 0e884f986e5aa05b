"""Stored corpora and vectors, grouped by label, and key-based merges into a stored corpus.

Documents and vectors are written as Parquet partitioned by ``label`` (one dataset per
label); the label comes back from the folder layout as a string, so ``01`` and ``r.b`` stay
as written. A stored corpus is updated by merging: each merge appends only the changed
rows (puts and deletes) as a new version, and the current corpus is the latest version of
each key. A merge that changes nothing writes nothing. Every ``SNAPSHOT_EVERY`` versions the
current corpus is also written whole as a snapshot, and reads start from the newest complete
snapshot, so their cost does not grow with the number of merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genrekit.sources import fs

CORPUS_SCHEMA = "n int, title string, url string, text string, label string"
VECTOR_SCHEMA = "doc_id string, token_id int, weight double, label string"


def write_corpus(corpus: DataFrame, path: str) -> None:
    """Store ``(label, n, title, url, text)`` grouped by label; replaces an earlier corpus."""
    corpus.select("n", "title", "url", "text", "label").write.mode("overwrite").partitionBy(
        "label"
    ).parquet(path)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMA).parquet(path).select(
        "label", "n", "title", "url", "text"
    )


def write_vectors(vectors: DataFrame, path: str) -> None:
    """Store ``(doc_id, label, token_id, weight)`` as one dataset per label."""
    vectors.select("doc_id", "token_id", "weight", "label").write.mode(
        "overwrite"
    ).partitionBy("label").parquet(path)


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Stored vectors with ``label`` recovered from the storage layout."""
    return spark.read.schema(VECTOR_SCHEMA).parquet(path).select(
        "doc_id", "label", "token_id", "weight"
    )


# ---- key-based merge -------------------------------------------------------------------

_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("version", T.LongType()),
    ]
)
KEY = ["label", "title"]
SNAPSHOT_EVERY = 20


def _complete(spark: SparkSession, root: str, prefix: str) -> list[int]:
    out = []
    for name in fs.list_dirs(spark, root):
        if name.startswith(prefix + "=") and fs.is_complete(spark, f"{root}/{name}"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _versions(spark: SparkSession, root: str) -> list[int]:
    return _complete(spark, root, "version")


def _read_changes(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete snapshot (as puts of its version) plus the versions after it."""
    snapshots = _complete(spark, root, "snapshot")
    snap = snapshots[-1] if snapshots else None
    versions = [v for v in _versions(spark, root) if snap is None or v > snap]
    parts = []
    if snap is not None:
        parts.append(
            spark.read.schema("label string, title string, url string, text string")
            .parquet(f"{root}/snapshot={snap}")
            .select(*KEY, "url", "text", F.lit(False).alias("deleted"),
                    F.lit(snap).cast("bigint").alias("version"))
        )
    if versions:
        paths = [f"{root}/version={v}" for v in versions]
        parts.append(
            spark.read.schema(_CHANGE_SCHEMA).option("basePath", root).parquet(*paths)
            .select(*KEY, "url", "text", "deleted", "version")
        )
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def current_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The stored corpus: for each key the row of its latest version, deletes dropped."""
    changes = _read_changes(spark, root)
    if changes is None:
        return spark.createDataFrame([], "label string, title string, url string, text string")
    latest = F.max_by(F.struct("url", "text", "deleted"), F.col("version"))
    return (
        changes.groupBy(*KEY)
        .agg(latest.alias("_r"))
        .where(~F.col("_r.deleted"))
        .select(*KEY, "_r.url", "_r.text")
    )


def merge_corpus(spark: SparkSession, root: str, incoming: DataFrame) -> int:
    """Merge ``(label, title, url, text)`` rows by key; returns the number of changed keys.

    Changed url or text replaces the stored row, new keys are added and keys missing from
    ``incoming`` are removed. Only the changes are written, as the next version.
    """
    # An interrupted merge leaves an incomplete version; its number is skipped.
    version = 1 + max(
        (int(n.split("=", 1)[1]) for n in fs.list_dirs(spark, root) if n.startswith("version=")),
        default=-1,
    )
    new = incoming.select(*KEY, "url", "text", F.lit(True).alias("_in_new"))
    old = current_corpus(spark, root).withColumn("_in_old", F.lit(True))
    joined = new.alias("n").join(old.alias("o"), KEY, "full_outer")
    present_new = F.col("_in_new").isNotNull()
    present_old = F.col("_in_old").isNotNull()
    differs = ~F.col("n.url").eqNullSafe(F.col("o.url")) | ~F.col("n.text").eqNullSafe(
        F.col("o.text")
    )
    changed = joined.where((present_new != present_old) | (present_new & differs)).select(
        *KEY,
        F.when(present_new, F.col("n.url")).alias("url"),
        F.when(present_new, F.col("n.text")).alias("text"),
        (~present_new).alias("deleted"),
    )
    changed = changed.cache()
    n_changed = changed.count()
    if n_changed:
        changed.write.mode("errorifexists").parquet(f"{root}/version={version}")
    changed.unpersist()
    last = max(_complete(spark, root, "snapshot"), default=-1)
    if n_changed and sum(v > last for v in _versions(spark, root)) >= SNAPSHOT_EVERY:
        current_corpus(spark, root).write.parquet(f"{root}/snapshot={version}")
    return n_changed

