"""Near copies by SimHash: texts whose fingerprints differ in a few bits form one group.

A fingerprint is cut into so few segments that, within the allowed distance, one segment of
any two linked fingerprints differs by at most one bit. Each segment is indexed once per bit,
with that bit blanked out. Linked fingerprints then share an index entry, so an equality join
finds every candidate and the full distance settles it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genrekit.llm.components import connected_components
from genrekit.operators.ordering import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text.

    Words lie between ASCII white space, with A-Z lower-cased. Shingles count as often as they
    occur; fewer words than a shingle are one shingle, and no words at all give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        some = hashes[start:start + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` of every row of ``docs(doc_id, text)``."""

    @F.pandas_udf(T.LongType())
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle_words)).astype("int64")

    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), hashed("text").alias("fingerprint"))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """``(first bit, width)`` of the segments: one more than half the allowed distance."""
    n = max_bits // 2 + 1
    bounds = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def _mask(first: int, width: int):
    value = ((1 << width) - 1) << first
    return F.lit(value - (1 << BITS) if value >> (BITS - 1) else value).cast("long")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)``, ``a < b``: every two distinct fingerprints at most ``max_bits`` apart, once.

    ``prints`` holds distinct values in a column ``fingerprint``.
    """
    value = F.col("fingerprint")
    segments = _segments(max_bits)
    entries = [
        F.struct(F.lit(first + i).alias("blank"), (
            value.bitwiseAND(_mask(first, width)).bitwiseAND(F.bitwise_not(_mask(first + i, 1)))
        ).alias("rest"))
        for first, width in segments for i in range(width)
    ]
    index = prints.select(value, F.explode(F.array(*entries)).alias("e")).select(
        "fingerprint", "e.blank", "e.rest"
    )
    left, right = index.alias("l"), index.alias("r")
    differ = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    # A pair can share several entries. It counts at the first segment that is near enough, at
    # the bit that differs there, or at the segment's first bit if none does.
    blank, once = F.col("l.blank"), F.lit(False)
    earlier_far = F.lit(True)
    for first, width in segments:
        here = differ.bitwiseAND(_mask(first, width))
        inside = (blank >= first) & (blank < first + width)
        once = once | (inside & earlier_far & ((here != 0) | (blank == first)))
        earlier_far = earlier_far & (F.bit_count(here) > 1)
    return left.join(
        right,
        (F.col("l.blank") == F.col("r.blank"))
        & (F.col("l.rest") == F.col("r.rest"))
        & (F.col("l.fingerprint") < F.col("r.fingerprint"))
        & (F.bit_count(differ) <= max_bits)
        & once,
    ).select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Fingerprinted rows with ``component_id`` and ``root``, the group's smallest fingerprint.

    Exact copies meet in one fingerprint first, so they never meet as pairs.
    """
    hashed = materialize(with_fingerprint(docs, shingle_words))
    prints = materialize(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    members = connected_components(fingerprint_links(prints.select("fingerprint"), max_bits))
    rooted = prints.join(members, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
    return hashed.join(groups, "fingerprint")


def near_copy_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, null only if all ids of the
    group are null. Null and wordless texts have fingerprint zero and are linked like others.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def drop_near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row of ``docs`` for each near-copy group, that with the smallest ``doc_id``.

    All columns are kept. A null id counts as the largest. Of rows that repeat both id and text,
    any one stays.
    """
    member = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    kept = (
        _grouped(docs, shingle_words, max_bits)
        .groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("rows"))
        .groupBy("root").agg(F.min_by(F.struct("doc_id", "text_hash", "rows"), member).alias("_kept"))
        .select("_kept")
    )
    rows = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept.doc_id"))
                     & (F.xxhash64("text") == F.col("_kept.text_hash")))
    single = rows.where(F.col("_kept.rows") == 1)
    repeated = rows.where(F.col("_kept.rows") > 1).dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated).select(*[F.col(f"`{c}`") for c in docs.columns])
