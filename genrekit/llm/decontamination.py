"""Finds benchmark items in documents, also when their numbers, names or units were changed.

Both sides become templates: a number, a unit and a name turn into a typed placeholder. Windows of template words are hashed and joined. Windows make up a match where they
lie together in the document and in the item's order, and where each value of the item always
stands for the same value of the document. So a re-parameterised item is found, and a text that
merely has the same shape, or holds common phrases of the item here and there, is not. Where
placeholders make up most of a match, its shape proves little, and the values must be the same.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genrekit.llm.words import WordTable, text_chunks
from genrekit.operators.ordering import materialize

WINDOW_WORDS = 5
#: Share of a match's words that must be plain for its values to differ.
LEAST_PLAIN = 0.5
#: Share of an item's words that matching windows must cover.
LEAST_COVERED = 0.5
#: Windows are first looked up in a bitmap of this many bits, whatever the benchmark's size.
FILTER_BITS = 1 << 24

UNITS = frozenset(
    "mm cm m km in ft yd mi miles inches feet metres meters kilometres kilometers mg g kg lb oz "
    "grams kilograms pounds ounces tons ml l litres liters gallons s sec min h hr hrs seconds "
    "minutes hours days weeks months years km/h mph m/s v w kw j kj cal kcal hz khz mhz usd eur "
    "gbp dollars dollar cents euros euro degrees percent % $ € £ °c °f".split()
)
#: Words that open sentences with a capital without being names.
OPENERS = frozenset(
    "a about after all an and are as at be before both but by can could did do does during each "
    "every find for from give had has have he her here his how i if in into is it its let many may "
    "most my name no not of on one or our she should since so some such than that the their then "
    "there these they this those to under until was we were what when where which while who whom "
    "whose why will with would yes you your".split()
)
_NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*%?")
_EDGES = re.compile(r"^[^\w$€£%°+-]+|[^\w$€£%°]+$|\*\*+|_+")
PLAIN, NUMBER, UNIT, CAPITAL = range(4)
_SLOT_NAMES = {NUMBER: "number", UNIT: "unit", CAPITAL: "name"}
_MULTIPLIERS = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(1, WINDOW_WORDS + 1)],
                        np.uint64)


def _hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode())


_IN = np.uint64(_hash("in"))
_SLOTS = np.array([0] + [_hash(f"<{_SLOT_NAMES[kind]}>") for kind in (NUMBER, UNIT, CAPITAL)],
                  np.uint64)


def _describe(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each word: a hash of its lower-cased core, and its kind."""
    cores = [_EDGES.sub("", w) for w in words]
    kinds = [
        NUMBER if _NUMBER.fullmatch(c) else UNIT if c.lower() in UNITS
        else CAPITAL if c[:1].isupper() and c[1:].islower() and c.lower() not in OPENERS else PLAIN
        for c in cores
    ]
    return (np.array([_hash(c.lower()) for c in cores], np.uint64), np.array(kinds, np.int8))


def _windows(texts: list[str], table: WordTable, bitmap: np.ndarray | None) -> list[list[dict]]:
    words = [text.split() for text in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(lengths) - lengths
    values, kinds = table.look_up([w for ws in words for w in ws])
    after_number = np.concatenate([[False], kinds[:-1] == NUMBER])[:len(kinds)]
    after_number[starts[lengths > 0]] = False
    kinds[(values == _IN) & ~after_number] = PLAIN
    template = np.where(kinds == PLAIN, values, _SLOTS[kinds])
    n = max(0, len(template) - WINDOW_WORDS + 1)
    hashes, exact, plain = np.zeros(n, np.uint64), np.zeros(n, np.uint64), np.zeros(n, bool)
    for i in range(WINDOW_WORDS):
        hashes += template[i:i + n] * _MULTIPLIERS[i]
        exact += values[i:i + n] * _MULTIPLIERS[i]
        plain |= kinds[i:i + n] == PLAIN
    hashes = np.where(plain, hashes, exact)  # placeholders alone would match any table of numbers
    hashes ^= hashes >> np.uint64(32)
    text_of = np.repeat(np.arange(len(texts)), lengths)
    whole = text_of[:n] == text_of[len(text_of) - n:]
    short = [(i, starts[i], lengths[i]) for i in np.flatnonzero((lengths > 0) & (lengths < WINDOW_WORDS))]
    if bitmap is not None:
        bit = hashes & np.uint64(FILTER_BITS - 1)
        whole &= (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1) > 0
    found: list[list[dict]] = [[] for _ in texts]
    slots = np.where(kinds == PLAIN, np.uint64(0), values).view(np.int64)
    for i in np.flatnonzero(whole):
        text = text_of[i]
        found[text].append({"hash": int(hashes[i:i + 1].view(np.int64)[0]),
                            "place": int(i - starts[text]), "n_words": int(lengths[text]),
                            "slots": slots[i:i + WINDOW_WORDS].tolist()})
    for text, start, n_words in short:
        # Too short for a window: the whole text is one, and only the same words match it.
        own = (values[start:start + n_words] * _MULTIPLIERS[:n_words]).sum() + np.uint64(n_words)
        found[text].append({"hash": int(own.astype(np.int64)), "place": 0, "n_words": int(n_words),
                            "slots": [0] * int(n_words)})
    return found


def template_windows(rows: DataFrame, id_col: str, bitmap: np.ndarray | None = None) -> DataFrame:
    """``(id_col, text_key, hash, place, n_words, slots)``: the windows of ``rows(id_col, text)``.

    ``text_key`` tells texts with the same id apart, ``n_words`` is the text's length. ``slots``
    has a number for each word: a hash of the value behind a placeholder, 0 for a plain word.
    With a ``bitmap``, only windows whose bit is set are returned. A text of fewer words than a window
    is a window of its own.
    """
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("array<struct<hash:long,place:int,n_words:int,slots:array<long>>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordTable(_describe)
        for batch in batches:
            yield pd.Series([w for chunk in text_chunks(batch)
                             for w in _windows(chunk, table, shared.value)], dtype=object)

    windows = rows.select(id_col, F.xxhash64("text").alias("text_key"), cut("text").alias("all"))
    return windows.select(id_col, "text_key", F.explode("all").alias("w")).select(
        id_col, "text_key", "w.*")


def _bitmap(windows: DataFrame) -> np.ndarray:
    """The filter's bits, one for the low bits of each hash."""
    bits = windows.select(F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit"))
    filled = bits.groupBy(F.expr("int(shiftright(bit, 3))").alias("byte")).agg(
        F.expr("bit_or(shiftleft(1, int(bit & 7)))").alias("bits")
    ).toPandas()
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    bitmap[filled["byte"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.uint8)
    return bitmap


def _stands_for(windows: list[dict], known: dict[int, int]) -> dict[int, int] | None:
    """``known`` with what the item's values stand for in ``windows``; None if one is ambiguous."""
    known = dict(known)
    for w in windows:
        for own, value in zip(w["own"], w["slots"]):
            if own and known.setdefault(own, value) != value:
                return None
    return known


def _best_match(windows: list[dict], n_words: int, least: float) -> tuple[float, bool] | None:
    """The share of an item that one match covers, and whether a value differs in it.

    ``windows`` were found near each other. Those at the same distance from their places in the
    item belong together. Other distances, as after an inserted word, join them where they keep
    the item's order, stay within its length, and agree on the values. If the match is mostly
    placeholders and a value differs, only the windows without a difference count.
    """
    unproven = False
    by_shift: dict[int, list[dict]] = defaultdict(list)
    for w in windows:
        by_shift[w["place"] - w["at"]].append(w)
    for shift in sorted(by_shift, key=lambda s: (-len(by_shift[s]), s)):
        chosen = by_shift[shift]
        values = _stands_for(chosen, {})
        if values is None:
            continue
        for other in sorted(by_shift, key=lambda s: (abs(s - shift), s))[1:]:
            at, place = (np.array([w[k] for w in chosen]) for k in ("at", "place"))
            fitting = [
                w for w in by_shift[other]
                if ((at - w["at"]) * (place - w["place"]) > 0).all()
                and (abs(place - w["place"]) < n_words).all()
            ]
            more = _stands_for(fitting, values)
            if more is not None:
                chosen, values = chosen + fitting, more
        covered = {w["at"] + i: own == 0 for w in chosen for i, own in enumerate(w["own"])}
        changed = any(own != value for own, value in values.items())
        if len(covered) >= least * n_words:
            if not changed or sum(covered.values()) >= LEAST_PLAIN * len(covered):
                return len(covered) / n_words, changed
            unproven = True
    same = [w for w in windows if list(w["own"]) == list(w["slots"])] if unproven else []
    return _best_match(same, n_words, least) if same else None


def _matches(docs: DataFrame, benchmark: DataFrame, least: float) -> DataFrame:
    """``(doc_id, text_key, item_id, covered, changed_values)``, with a row or more for each match."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    wanted = materialize(template_windows(items, "item_id"))
    found = template_windows(docs.select("doc_id", "text"), "doc_id", _bitmap(wanted))
    # A phrase that many items share would meet each of them in every document that holds it. A match
    # needs several windows of an item, so its most shared ones can wait until another has matched.
    shared = wanted.groupBy("hash").agg(F.count_distinct("item_id").alias("items"))
    most_shared = Window.partitionBy("item_id", "text_key").orderBy(F.desc("items"), "hash", "place")
    needed = F.ceil(F.col("n_words") * least / WINDOW_WORDS)
    item = materialize(wanted.join(shared, "hash").select(
        "hash", "item_id", F.col("text_key").alias("item_key"), "n_words", F.col("place").alias("at"),
        F.col("slots").alias("own"),
        ((F.row_number().over(most_shared) < needed) & (F.col("items") > 1)).alias("waits")))
    found = materialize(found.drop("n_words"))
    first = found.join(item.where(~F.col("waits")), "hash")
    pair = ["doc_id", "text_key", "item_id", "item_key"]
    # Ids can be null, so a key of all four stands for them in the join.
    met = first.select("doc_id", "text_key", "item_id", "item_key").distinct()
    waiting = met.join(item.where("waits"), ["item_id", "item_key"]).withColumn(
        "_doc", F.xxhash64("doc_id", "text_key"))
    late = found.select(F.xxhash64("doc_id", "text_key").alias("_doc"), "hash", "place", "slots").join(
        waiting, ["_doc", "hash"])
    columns = [*pair, "n_words", "place", "at", "slots", "own"]
    # Stretches of two item lengths, one starting at each item length: any match lies within one.
    stretch = F.floor(F.col("place") / F.col("n_words"))
    near = (
        first.select(columns).unionByName(late.select(columns))
        .withColumn("stretch", F.explode(F.array(stretch, stretch - 1)))
        .groupBy(*pair, "n_words", "stretch")
        .agg(F.collect_list(F.struct("place", "at", "slots", "own")).alias("windows"))
        .where(F.size(F.array_distinct("windows.at")) * WINDOW_WORDS >= F.col("n_words") * least)
    )

    @F.pandas_udf("covered double, changed_values boolean")
    def judge(windows: pd.Series, n_words: pd.Series) -> pd.DataFrame:
        rows = [_best_match(list(w), n, least) or (None, None) for w, n in zip(windows, n_words)]
        return pd.DataFrame(rows, columns=["covered", "changed_values"])

    return near.withColumn("match", judge("windows", "n_words")).select(
        "doc_id", "text_key", "item_id", "match.*").where(F.col("covered").isNotNull())


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERED) -> DataFrame:
    """``(doc_id, item_id, covered, changed_values)``: the benchmark items found in documents.

    Takes ``docs(doc_id, text)`` and ``benchmark(item_id, text)``. ``covered`` is the share of the
    item's words that its best match covers, ``changed_values`` tells whether any number, name
    or unit differs there. A match is no longer than about the item. Case, punctuation and white
    space don't matter. Items of fewer than ``WINDOW_WORDS`` words are found only where they are a
    document's whole text. Null texts hold nothing.
    """
    best = F.max(F.struct("covered", (~F.col("changed_values")).alias("same")))
    return _matches(docs, benchmark, least).groupBy("doc_id", "item_id").agg(best.alias("m")).select(
        "doc_id", "item_id", "m.covered", (~F.col("m.same")).alias("changed_values"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERED) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    leaking = _matches(docs, benchmark, least).select(
        F.col("doc_id").alias("_leaking"), F.col("text_key").alias("_key")).distinct()
    return docs.join(leaking, F.col("doc_id").eqNullSafe(F.col("_leaking"))
                     & (F.xxhash64(docs["text"]) == F.col("_key")), "left_anti")
