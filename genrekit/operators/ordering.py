"""Gap-free numbering 0..n-1 in a sort order, without funnelling rows into one task.

A global ``row_number()`` window puts every row into a single partition. Here rows are
range-partitioned and sorted by key instead, so a row's place within its partition plus the
sizes of the earlier partitions is its rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genrekit.session import checkpoint_root, fresh_workspace

# ``monotonically_increasing_id`` holds the partition above this bit, the row's place below it.
PLACE_BITS = 33


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint into ``spark.checkpoint.dir``."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Cut the lineage with a Parquet copy in the shared folder.

    Spark takes a checkpoint to be about as large as the input it came from. It knows the size of this
    copy, so that joins don't send a large table to every task.
    """
    path = fresh_workspace(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sequential_ids(
    df: DataFrame, order_cols: list[str], id_col: str, group_cols: list[str] | None = None
) -> DataFrame:
    """Add ``id_col`` (bigint): the 0-based rank of each row by ``order_cols`` in its group.

    Nulls sort first. Rows with equal keys get different, adjacent numbers. The sorted rows are
    checkpointed: range bounds are sampled, so a recomputed sort could cut them elsewhere.
    Pass only the columns that are needed.
    """
    groups = list(group_cols or [])
    keys = [F.col(c) for c in groups + list(order_cols)]
    placed = materialize(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_place", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_place", PLACE_BITS))
    )
    # One row per partition, plus one per group: the first place and the rows before it.
    pieces = placed.groupBy("_part", *groups).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows")
    )
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = pieces.select(
        F.col("_part").alias("_piece"),
        *[F.col(g).alias(f"_group_{i}") for i, g in enumerate(groups)],
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    same = F.col("_part") == F.col("_piece")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_group_{i}"))
    return placed.join(offsets, same).select(
        *[F.col(c) for c in df.columns], (F.col("_place") + F.col("_shift")).alias(id_col)
    )
