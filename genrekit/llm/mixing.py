"""Mixes sources to target weights by taking each document zero or more times.

A source whose target is 1.4 times its size wants 1.4 copies of each document. The whole part is
taken as it is. The rest is settled by pivotal rounding: two documents trade their fractional
mass, in words, until one of them is taken fully or not at all, and the other goes on to the
next. What is left of a block of documents meets the rests of other blocks one level up, so a
source ends at most one document away from its target, and no task holds more than a block.
That last document can be long. Its excess is evened out by others of about that length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genrekit.llm.columns import word_array
from genrekit.operators.ordering import materialize, sequential_ids
from genrekit.session import fresh_workspace

#: Relative weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (1, 2, 3)
#: No source gives more than this many times its size.
MOST_COPIES = 3
#: Documents that are rounded together in one fold.
BLOCK = 256
SEED = 11
#: How often one document per source changes sides to even out the excess that is left.
CORRECTIONS = 3


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, documents, target)`` from ``sizes(source, size)``.

    The targets add up to the size of all sources. A source's excess over ``most`` times its size
    is shared among the others by weight. The null source comes last.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    ordered = sequential_ids(
        totals.withColumn("_null", F.col("source").isNull()), ["_null", "source"], "_row")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]),
                   F.pmod("_row", F.lit(len(weights))).cast("int"))
    weighed = materialize(ordered.select(
        "source", "source_size", "documents", weight.alias("weight"),
        (F.col("source_size") * float(most)).alias("cap"),
    ))
    level, capped = 0.0, -1
    while True:  # each pass caps at least one more source, or ends
        full = F.col("weight") * level >= F.col("cap")
        now = weighed.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("total"),
            F.count_if(full).alias("capped"),
            F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)).alias("used"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if now["capped"] == capped or not now["open"]:
            break
        capped = now["capped"]
        level = (now["total"] - now["used"]) / now["open"]
    target = F.least(F.col("cap"), F.col("weight") * level)
    return weighed.select("source", "source_size", "documents", target.alias("target"))


def _settle(state: Column, new: Column) -> Column:
    """One trade between the open document of ``state`` and a ``new`` one.

    The odds keep each document's expected mass. One of the two ends at none or all of its size.
    """
    old = state["open"]
    to_old = F.least(old["size"] - old["mass"], new["mass"])
    to_new = F.least(old["mass"], new["size"] - new["mass"])
    draw = F.pmod(F.xxhash64(old["row"], new["row"], F.lit(SEED)), F.lit(1 << 30)) / (1 << 30)
    old_gains = draw * (to_old + to_new) < to_new
    both = old["mass"] + new["mass"]

    def ends(done: Column, taken: int, other: Column, mass: Column) -> Column:
        settled = F.struct(done["row"].alias("row"), F.lit(taken).alias("extra"))
        left = F.struct(other["row"].alias("row"), other["size"].alias("size"),
                        mass.alias("mass"))
        return F.struct(left.alias("open"), F.concat(state["done"], F.array(settled)).alias("done"))

    return F.when(
        old_gains,
        F.when(old["size"] - old["mass"] <= new["mass"], ends(old, 1, new, both - old["size"]))
        .otherwise(ends(new, 0, old, both)),
    ).otherwise(
        F.when(old["mass"] <= new["size"] - new["mass"], ends(old, 0, new, both))
        .otherwise(ends(new, 1, old, both - new["size"]))
    )


def _round_blocks(units: DataFrame) -> DataFrame:
    """Fold each block of ``units(source, block, row, size, mass)`` into settled documents
    and one that stays open."""
    members = F.array_sort(F.collect_list(F.struct("row", "size", "mass")))
    blocks = units.groupBy("source", "block").agg(members.alias("members"))
    start = F.struct(
        F.get("members", F.lit(0)).alias("open"),
        F.array().cast("array<struct<row:bigint,extra:int>>").alias("done"),
    )
    others = F.slice("members", F.lit(2), F.size("members"))
    return blocks.select("source", "block", F.aggregate(others, start, _settle).alias("state"))


def rounded_extras(units: DataFrame, most_documents: int) -> DataFrame:
    """``(source, row, extra)``: 1 for the documents of ``units`` that get one more copy.

    ``units(source, documents, row, size, mass)`` holds a document's size and the part of it
    that is wanted. ``most_documents`` is the size of the largest source.
    """
    blocks = F.ceil(F.col("documents") / F.lit(BLOCK))
    level = units.select("source", F.pmod(F.xxhash64("row", F.lit(SEED)), blocks).alias("block"),
                         "row", "size", "mass")
    height = max(1, math.ceil(math.log(max(2, math.ceil(most_documents / BLOCK)), BLOCK)) + 1)
    settled = []
    for _ in range(height):
        rounded = materialize(_round_blocks(level))
        settled.append(rounded.select("source", F.explode("state.done").alias("d"))
                       .select("source", "d.*"))
        level = rounded.select("source", F.floor(F.col("block") / BLOCK).alias("block"),
                               "state.open.*")
    # One document per source is left; chance decides by how much of it is wanted.
    draw = F.pmod(F.xxhash64("source", "row", F.lit(SEED + 1)), F.lit(1 << 30)) / (1 << 30)
    extras = level.select("source", "row",
                          (draw * F.col("size") < F.col("mass")).cast("int").alias("extra"))
    for part in settled:
        extras = extras.unionByName(part)
    return extras


def _even_out(units: DataFrame) -> DataFrame:
    """Flip one ``extra`` per source, that of the document whose size is nearest to the gap."""
    gaps = units.groupBy(F.col("source").alias("of")).agg(
        F.sum(F.col("mass") - F.col("extra") * F.col("size")).alias("gap"))
    near = units.join(gaps, F.col("source").eqNullSafe(F.col("of")))
    change = F.when(F.col("extra") == 0, F.col("size")).otherwise(-F.col("size"))
    left = F.abs(F.col("gap") - change)
    picks = near.where(left < F.abs("gap")).groupBy("of").agg(
        F.min(F.struct(left.alias("left"), "row")).alias("pick"))
    flip = F.col("pick.row").isNotNull()
    return units.join(
        picks, F.col("source").eqNullSafe(F.col("of")) & (F.col("row") == F.col("pick.row")),
        "left",
    ).select("source", "row", "size", "mass",
             F.when(flip, 1 - F.col("extra")).otherwise(F.col("extra")).alias("extra"))


def _plan(rows: DataFrame, weights, most: int) -> DataFrame:
    """The plan of ``plan_mix`` for ``rows(place, doc_id, source, text)``, with their ``place``.

    Rows are numbered by what they hold, so the plan doesn't depend on where they are stored.
    Only rows without any difference are told apart by ``place``.
    """
    content = rows.select(
        "place", "doc_id", "source", F.size(word_array(F.col("text"))).cast("long").alias("size"),
        F.xxhash64("text").alias("text_key"),
    )
    listed = materialize(
        sequential_ids(content, ["source", "doc_id", "text_key", "place"], "row").drop("text_key"))
    targets = materialize(source_targets(listed, weights, most))
    target = targets.withColumnRenamed("source", "of")
    same = F.col("source").eqNullSafe(F.col("of"))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    fraction = F.col("wanted") - F.floor("wanted")
    wanted = listed.join(target, same).withColumn("wanted", copies)
    open_units = wanted.select(
        "source", "documents", "row", F.col("size").cast("double").alias("size"),
        (F.col("size") * fraction).alias("mass"),
    ).where("mass > 0")
    most_documents = targets.agg(F.coalesce(F.max("documents"), F.lit(0))).first()[0]
    rounded = rounded_extras(open_units, most_documents).select("row", "extra")
    settled = open_units.join(rounded, "row")
    for _ in range(CORRECTIONS):
        settled = _even_out(materialize(settled))
    return wanted.join(settled.select("row", "extra"), "row", "left").select(
        "place", "doc_id", "source", "size", "source_size", "target",
        (F.floor("wanted") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"))


def plan_mix(docs: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, source, text)``.

    Returns ``(doc_id, source, size, source_size, target, copies)`` with sizes in words. Each row
    is taken or left by itself, also if its id is null or repeated. Reruns over the same rows
    agree. Documents without words weigh nothing; they are taken as often as their source's whole
    copies.
    """
    rows = docs.select("doc_id", "source", "text", F.monotonically_increasing_id().alias("place"))
    return _plan(rows, weights, most).drop("place")


def mix(docs: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    The rows are stored with a number each, by which they meet their plan.
    """
    folder = fresh_workspace(docs.sparkSession, "mix")
    own = [F.col(f"`{c}`") for c in docs.columns]
    docs.select(F.struct(*own).alias("doc"), F.monotonically_increasing_id().alias("place")
                ).write.parquet(folder)
    stored = docs.sparkSession.read.parquet(folder)
    rows = stored.select("place", "doc.doc_id", "doc.source", "doc.text")
    taken = _plan(rows, weights, most).where("copies > 0").select("place", "copies")
    return stored.join(taken, "place").select(
        "doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
