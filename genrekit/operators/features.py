"""Dense feature rows from sparse ``(row, column, value)`` entries.

Sparse entries are summed per ``(row, column)`` by a partial (map-side combined)
aggregation, packed into one map per row, and read out as a fixed-width array in which
missing columns are 0. Rows without entries get a row of zeros when ``rows`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble_features(entries: DataFrame, width: int, id_cols: list[str],
                      column: str = "column", value: str = "value",
                      rows: DataFrame | None = None) -> DataFrame:
    """``(*id_cols, features array<double>)`` of length ``width`` from sparse entries."""
    summed = entries.groupBy(*id_cols, column).agg(F.sum(value).cast("double").alias("_v"))
    packed = summed.groupBy(*id_cols).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(column).cast("int"), "_v"))).alias("_m")
    )
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda j: F.coalesce(F.element_at(F.col("_m"), j), F.lit(0.0)),
    )
    out = packed.select(*id_cols, dense.alias("features"))
    if rows is None:
        return out
    zeros = F.array_repeat(F.lit(0.0), width)
    return rows.select(*id_cols).join(out, id_cols, "left").select(
        *id_cols, F.coalesce(F.col("features"), zeros).alias("features")
    )
