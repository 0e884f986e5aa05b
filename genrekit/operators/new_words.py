"""Finds words that Han texts use but a lexicon lacks.

A string is likely a word if its characters stand together far more often than chance would have it
(cohesion), and if many different characters stand on either side of it (freedom).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genrekit.functions.text import is_han_run, runs
from genrekit.operators.ordering import store

LONGEST = 4
MIN_DOCS = 5
MIN_COHESION = 3.0
MIN_FREEDOM = 1.0
#: Characters whose strings one task counts.
CHARACTERS_AT_ONCE = 500_000


def _strings(han: DataFrame, longest: int) -> DataFrame:
    """Every string of up to ``longest`` characters of each run, with its place."""
    size = F.char_length("run")
    starts = han.select("*", F.explode(F.sequence(F.lit(1), size)).alias("at"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(longest), size - F.col("at") + 1))
    return starts.select("*", F.explode(lengths).alias("len")).withColumn(
        "word", F.substring("run", F.col("at"), F.col("len")))


def _entropy(counted: DataFrame, side: str) -> DataFrame:
    """``(word, <side>)``: how evenly, in bits, the characters on one side of a word are spread."""
    each = counted.groupBy("word", side).agg(F.sum("times").alias("c"))
    n = F.sum("c")
    return each.groupBy("word").agg((F.log2(n) - F.sum(F.col("c") * F.log2("c")) / n).alias(side))


def find_new_words(docs: DataFrame, lexicon: DataFrame, longest: int = LONGEST, min_docs: int = MIN_DOCS,
                   min_cohesion: float = MIN_COHESION, min_freedom: float = MIN_FREEDOM) -> DataFrame:
    """``(word, n, n_docs, cohesion, freedom)`` for strings of ``docs(doc_id, text)`` that
    ``lexicon(word)`` lacks.

    Strings have 2 to ``longest`` characters, lie within a Han run and occur in ``min_docs``
    documents. Cohesion is the least pointwise mutual information, in bits, over all cuts in two.
    Freedom is the lesser entropy of the characters before and after, an edge of the run being one
    more character. Both are rounded to six decimals.
    """
    found = docs.select("doc_id", F.explode(runs(F.col("text"))).alias("run")).where(is_han_run(F.col("run")))
    # Lyrics repeat their lines: each line of a document is cut up once and counts several times.
    han = store(found.groupBy("doc_id", "run").agg(F.count("*").alias("times")))
    length = F.char_length("run")
    totals = han.agg(F.sum(F.col("times") * length).alias("all"), F.sum(length).alias("cut")).first()
    characters = totals["all"] or 0
    # The strings of a document are counted where its lines are; only sums by string move on.
    parts = math.ceil((totals["cut"] or 0) / CHARACTERS_AT_ONCE) or 1
    by_doc = _strings(han.repartition(parts, "doc_id"), longest).groupBy("word", "doc_id").agg(
        F.sum("times").alias("times"))
    # A string is in no more documents than its parts, so rarer ones are neither candidates nor parts of any.
    counts = store(by_doc.groupBy("word").agg(F.sum("times").alias("n"), F.count("*").alias("n_docs")).where(
        F.col("n_docs") >= min_docs))
    size = F.char_length("word")
    candidates = counts.where(size >= 2).join(
        lexicon.select("word"), "word", "left_anti")

    def known(part: Column, count: str) -> DataFrame:
        return counts.select(part.alias(f"_{count}"), F.col("n").alias(count))

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "word", "n", "n_docs", F.substring("word", F.lit(1), F.col("cut")).alias("_left"),
        F.substring("word", F.col("cut") + 1, size).alias("_right"))
    halves = cuts.join(known(F.col("word"), "left"), "_left").join(known(F.col("word"), "right"), "_right")
    information = F.log2(F.col("n") * F.lit(float(characters)) / (F.col("left").cast("double") * F.col("right")))
    tight = store(halves.groupBy("word", "n", "n_docs").agg(
        F.round(F.min(information), 6).alias("cohesion")).where(F.col("cohesion") >= min_cohesion))

    places = _strings(han, longest).join(tight.select("word"), "word", "left_semi")
    beside = store(places.groupBy(
        "word", F.when(F.col("at") > 1, F.substring("run", F.col("at") - 1, F.lit(1))).alias("before"),
        F.substring("run", F.col("at") + F.col("len"), F.lit(1)).alias("after"),
    ).agg(F.sum("times").alias("times")))
    free = _entropy(beside, "before").join(_entropy(beside, "after"), "word")
    return tight.join(free, "word").withColumn("freedom", F.round(F.least("before", "after"), 6)).where(
        F.col("freedom") >= min_freedom).select("word", "n", "n_docs", "cohesion", "freedom")
