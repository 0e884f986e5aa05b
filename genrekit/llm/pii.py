"""Personal data and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. Each such
value is a protected entity. A word that often stands near an entity can reveal it even when the
entity itself is gone, such as the name before an address. How strongly it does is measured over
the whole corpus: the pointwise mutual information of word and entity, relative to the entity's
own information. Words above one threshold are generalised, above a higher one removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genrekit.llm.columns import SPACE, with_value, word_array
from genrekit.operators.ordering import materialize

_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Patterns by kind. Possessive runs that start where the run does keep long texts linear; they
# match what the plain forms match.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Characters on either side of an entity in which words count as its company.
CONTEXT_CHARS = 80
#: An entity and a word must meet in this many different texts to prove anything.
LEAST_TEXTS = 3
GENERALISE_FROM = 0.9
REMOVE_FROM = 0.97
TERM = "term"
#: Texts with spans are sent to every task up to this many characters of spans, else joined by a shuffle.
MOST_SENT_CHARS = 50_000_000
_WORD = rf"(?<=[{SPACE}])\p{{L}}[\p{{L}}\p{{N}}]++(?=[{SPACE}\p{{P}}])"


def _luhn(digits: Column) -> Column:
    """Whether the check digit holds; every second digit from the right counts double."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substr(F.reverse(digits), place, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(place % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]+", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _matches(text: Column, pattern: Column, rank: int) -> Column:
    """All matches of a pattern in order, each with the size of the gap before it.

    ``before`` and ``after`` are the text beside the match, up to the next match; a space stands for
    the text's start and end. Empty without a match.
    """
    def edge(gap: Column, at_edge: Column) -> Column:
        return F.when(at_edge & (F.length(gap) <= CONTEXT_CHARS), " ").otherwise("")

    def each(values: Column, gaps: Column) -> Column:
        def match(value: Column, i: Column) -> Column:
            before, after = F.get(gaps, i), F.get(gaps, i + 1)
            left = F.right(before, F.lit(CONTEXT_CHARS))
            right = F.left(after, F.lit(CONTEXT_CHARS))
            return F.struct(
                F.lit(rank).alias("rank"), i.alias("i"), F.length(before).alias("gap"), value.alias("value"),
                F.concat(edge(before, i == 0), left).alias("before"),
                F.concat(right, edge(after, i == F.size(values) - 1)).alias("after"))

        return F.transform(values, match)

    found = F.regexp_extract_all(text, pattern, F.lit(0))
    return F.when(F.regexp(text, pattern), with_value(found, lambda values: with_value(
        F.split(text, pattern, -1), lambda gaps: each(values, gaps))))


def _placed(texts: DataFrame) -> DataFrame:
    """One row per match of ``texts(text_key, ..., found)``, with ``start`` and ``end`` in code points.

    The gaps and the matches add up to the text, so a running sum of their lengths gives the places.
    """
    each = texts.select(*[c for c in texts.columns if c != "found"], F.explode("found").alias("m"))
    so_far = Window.partitionBy("text_key", "m.rank").orderBy("m.i").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    length = F.length("m.value")
    return each.withColumn("end", F.sum(F.col("m.gap") + length).over(so_far).cast("int")).withColumn(
        "start", F.col("end") - length)


def _key(text: Column) -> Column:
    return F.sha2(text, 256)


def _entities(docs: DataFrame) -> DataFrame:
    """``(text_key, copies, start, end, rank, kind, value, before, after)`` of all entities.

    Equal texts are searched together; ``copies`` counts them.
    """
    text = F.col("text")
    found = F.flatten(F.array_compact(F.array(*[
        _matches(text, F.lit(pattern), rank) for rank, pattern in enumerate(PATTERNS.values())])))
    hits = docs.select("text", found.alias("found")).where(F.size("found") > 0)
    texts = hits.groupBy(_key(text).alias("text_key")).agg(
        F.first("found").alias("found"), F.count("*").alias("copies"))
    placed = _placed(texts)
    valid = F.lit(False)
    for rank, kind in enumerate(PATTERNS):
        valid = F.when(F.col("m.rank") == rank, _valid(kind, F.col("m.value"))).otherwise(valid)
    kinds = F.array(*[F.lit(kind) for kind in PATTERNS])
    return materialize(placed.where(valid).select(
        "text_key", "copies", "start", "end", "m.rank", F.get(kinds, F.col("m.rank")).alias("kind"),
        "m.value", "m.before", "m.after"))


_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _company(entities: DataFrame) -> DataFrame:
    """``(text_key, copies, entity, word)``: the words near each entity of each text."""
    words = F.array_union(F.regexp_extract_all(F.lower("before"), F.lit(_WORD), F.lit(0)),
                          F.regexp_extract_all(F.lower("after"), F.lit(_WORD), F.lit(0)))
    return entities.select("text_key", "copies", F.concat_ws(":", "kind", "value").alias("entity"),
                           F.explode(words).alias("word")).distinct()


def revealing_words(docs: DataFrame, entities: DataFrame) -> DataFrame:
    """``(token, disclosure)``: how words of ``docs`` look that tell at least ``GENERALISE_FROM`` of an
    entity.

    ``disclosure`` is 1 if all texts with the word name the entity, 0 if the two are independent.
    Exact copies count in full, but only different texts make a pair worth looking at: what stands
    beside an entity in one text only would be half of that text.
    """
    total = F.lit(float(max(docs.count(), 1)))
    together = materialize(
        _company(entities).groupBy("entity", "word")
        .agg(F.sum("copies").alias("both"), F.count("*").alias("texts"))
        .where(F.col("texts") >= LEAST_TEXTS))
    named = entities.select("text_key", "copies", F.concat_ws(":", "kind", "value").alias("entity")).distinct()
    alone = named.groupBy("entity").agg(F.sum("copies").alias("n_entity"))
    tokens = docs.select(F.explode(F.array_distinct(word_array(F.col("text")))).alias("token"))
    plain = F.regexp_replace(F.lower("token"), r"[^\p{L}\p{N}]+", "")
    spellings = materialize(tokens.groupBy("token").count().withColumn("word", plain).join(
        together.select("word").distinct(), "word"))
    held = spellings.groupBy("word").agg(F.sum("count").alias("n"))
    mutual = F.log2(total * F.col("both") / (F.col("n_entity") * F.greatest("n", "both")))
    own = F.log2(total / F.col("n_entity"))
    told = together.join(alone, "entity").join(held, "word").select(
        "word", F.when(own > 0, mutual / own).otherwise(0.0).alias("disclosure"))
    most = told.groupBy("word").agg(F.max("disclosure").alias("disclosure"))
    return materialize(spellings.join(most.where(F.col("disclosure") >= GENERALISE_FROM), "word").select(
        "token", "disclosure"))


def _terms(docs: DataFrame, revealing: DataFrame) -> DataFrame:
    """``(text_key, terms)``: every place of a revealing word, without the punctuation around it."""
    action = F.when(F.col("disclosure") >= REMOVE_FROM, "remove").otherwise("generalise")
    words = revealing.select("token", action.alias("action"))
    held = docs.select(_key(F.col("text")).alias("text_key"), F.explode(
        F.array_distinct(word_array(F.col("text")))).alias("token"))
    lists = materialize(held.join(_sent_if_small(words, F.length("token")), "token").groupBy("text_key").agg(
        F.collect_set(F.struct("token", "action")).alias("words")))
    quoted = F.transform("words", lambda w: F.concat(
        F.lit(r"\Q"), F.replace(w["token"], F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    pattern = F.concat(F.lit(f"(?<![^{SPACE}])(?:"), F.array_join(quoted, "|"), F.lit(f")(?![^{SPACE}])"))
    with_list = docs.select("text").withColumn("text_key", _key(F.col("text"))).join(
        _sent_if_small(lists, F.length(F.array_join("words.token", ""))), "text_key")
    texts = with_list.withColumn("found", _matches(F.col("text"), pattern, len(PATTERNS))).groupBy("text_key").agg(
        F.first("found").alias("found"), F.first("words").alias("words"))
    before = F.length(F.regexp_extract("m.value", r"^[^\p{L}\p{N}]*", 0))
    after = F.length(F.regexp_extract("m.value", r"[^\p{L}\p{N}]*$", 0))
    means = F.element_at(F.map_from_entries("words"), F.col("m.value"))
    return _placed(texts).groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct(
        (F.col("start") + before).alias("start"), F.lit(len(PATTERNS)).alias("rank"),
        (F.col("end") - after).alias("end"), F.lit(TERM).alias("kind"), means.alias("value")))).alias("terms"))


def _sent_if_small(rows: DataFrame, chars: Column) -> DataFrame:
    """``rows``, marked for a broadcast if their measured size allows it."""
    size = rows.agg(F.sum(chars + 100)).first()[0] or 0
    return F.broadcast(rows) if size <= MOST_SENT_CHARS else rows


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` and ``terms``, the spans of entities and of words that reveal them.

    Spans hold ``start``, ``end`` (code points, end exclusive), ``kind`` and ``value``; those of
    ``terms`` have the value ``generalise`` or ``remove``. Texts are told apart by their digest,
    so ids may repeat or be null. A null text has no spans. Columns of ``docs`` named like the new
    ones are replaced.
    """
    names = [c for c in docs.columns if c not in ("base", "terms")]
    texts = docs.select("text").where("text IS NOT NULL")
    entities = _entities(texts)
    base = entities.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct(
        "start", "rank", "end", "kind", "value"))).alias("base"))
    spans = materialize(base.join(_terms(texts, revealing_words(texts, entities)), "text_key", "full_outer"))
    size = 40 * (F.coalesce(F.size("base"), F.lit(0)) + F.coalesce(F.size("terms"), F.lit(0)))
    none = F.array().cast(_SPANS)
    return docs.select(*[F.col(f"`{c}`") for c in names], _key(F.col("text")).alias("_key")).join(
        _sent_if_small(spans, size), F.col("_key") == F.col("text_key"), "left"
    ).select(*[F.col(f"`{c}`") for c in names], F.coalesce("base", none).alias("base"),
             F.coalesce("terms", none).alias("terms"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced: entities by their kind in brackets,
    revealing words by ``[term]`` or nothing. Of overlapping spans the first one counts."""
    found = find_personal_data(docs)

    def step(state: Column, span: Column) -> Column:
        gap = F.substr("text", state["at"] + 1, span["start"] - state["at"])
        stand_in = F.when(span["value"].eqNullSafe("remove") & (span["kind"] == TERM), "").otherwise(
            F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.when(span["start"] < state["at"], state).otherwise(F.struct(
            span["end"].alias("at"), F.concat(state["text"], gap, stand_in).alias("text")))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    spans = F.sort_array(F.concat("base", "terms"))
    cleaned = F.aggregate(spans, begin, step, lambda s: F.concat(
        s["text"], F.substr("text", s["at"] + 1, F.length("text"))))
    return found.withColumn("text", cleaned).select(*[F.col(f"`{c}`") for c in docs.columns])
