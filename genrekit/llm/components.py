"""Connected components of a link table by alternating large-star and small-star steps.

Each step only groups links by node and re-points them at the smallest neighbour, so links
never leave the cluster and the number of steps grows with the logarithm of a component's size
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrekit.operators.ordering import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return links.unionByName(turned)


def _point_at_smallest(pairs: DataFrame) -> DataFrame:
    """``(a, b, low)``: ``low`` is the smallest of ``a`` and all its neighbours ``b``."""
    lows = pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    return pairs.join(lows, F.col("a") == F.col("node")).select(
        "a", "b", F.least("a", "near").alias("low")
    )


def _large_star(links: DataFrame) -> DataFrame:
    pointed = _point_at_smallest(_both_ways(links)).where(F.col("b") > F.col("a"))
    return pointed.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links must lead from the larger node ``a`` to the smaller ``b``."""
    pointed = _point_at_smallest(links)
    moved = pointed.select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = pointed.select("a", F.col("low").alias("b"))
    return moved.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``: the smallest node it reaches.

    Direction, repeats and self-links don't matter; links with a null end are ignored. Roots
    are listed too, as their own root; a node without a link to another one is not.
    """
    links = materialize(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    digest = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    seen = links.agg(digest).first()[0]
    while True:
        links = materialize(_small_star(_large_star(links)))
        now = links.agg(digest).first()[0]
        if now == seen:
            break
        seen = now
    leaves = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return leaves.unionByName(roots)
