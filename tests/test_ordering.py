"""Gap-free numbering over many range partitions."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from genrekit.operators import ordering as O


@pytest.mark.parametrize("partitions", ["1", "8", "40"])
@pytest.mark.parametrize("groups", [[], ["g"]])
def test_sequential_ids_are_ranks(spark, partitions, groups):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        df = spark.range(5000).select(
            F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"),
            F.when(F.col("id") % 3 > 0, (F.col("id") % 3).cast("string")).alias("g"),
        )
        numbered = O.sequential_ids(df, ["k"], "i", group_cols=groups)
        out = numbered.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert dict(numbered.dtypes)["i"] == "bigint"
    assert len(out) == 5000
    by = defaultdict(list)
    for r in out:
        by[r["g"] if groups else None].append((r["k"], r["i"]))
    for pairs in by.values():
        keys = sorted(k for k, _ in pairs)
        assert sorted(pairs) == [(k, i) for i, k in enumerate(keys)]


def test_equal_and_null_keys_get_different_numbers(spark):
    rows = [(None,), (None,), ("a",), ("a",), ("b",)]
    out = O.sequential_ids(spark.createDataFrame(rows, "k string"), ["k"], "i").collect()
    assert sorted(r["i"] for r in out) == [0, 1, 2, 3, 4]
    assert {r["i"] for r in out if r["k"] is None} == {0, 1}
    assert O.sequential_ids(spark.createDataFrame([], "k string"), ["k"], "i").count() == 0


def test_a_stored_table_has_its_true_size(spark):
    many = O.store(spark.range(20).select(
        F.explode(F.sequence(F.lit(1), F.lit(200_000))).alias("n"), F.rand(1).alias("x")))
    assert many.count() == 4_000_000
    size = many._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert int(str(size)) > 10_000_000
