"""Quality rules: a table of thresholds that compiles into one projection.

Each rule bounds one measure of a text. The measures are column expressions over its characters,
words and lines, so Spark checks all rules in a single pass without user functions.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genrekit.llm.columns import SPACE, with_value, word_array

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for on with as was are by this be at or from an "
    "der die das und ist ein eine nicht mit den von zu im für auf dem des sich "
    "le la les de et un une est en que qui dans pour pas sur du au il avec "
    "el los las y es por con para del se una su al lo como no"
).split()


class Rule(NamedTuple):
    """A text passes if ``lowest <= measure <= highest``; None leaves a side open."""

    name: str
    measure: str
    lowest: float | None
    highest: float | None


#: The first two rules are those that every text must pass, whatever else is asked of it.
BASE_RULES = (
    Rule("too_short", "n_words", 50, None),
    Rule("repeated_words", "repeated_word_share", None, 0.5),
)
RULES = BASE_RULES + (
    Rule("word_length", "mean_word_length", 2, 15),
    Rule("symbols", "symbols_per_word", None, 0.3),
    Rule("stop_words", "stop_word_share", 0.02, None),
    Rule("repeated_lines", "repeated_line_share", None, 0.5),
)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text holds twice or more.

    Windows are compared by 64-bit hashes. Only where some are equal are they sorted, so that
    equal ones become neighbours.
    """
    last = F.size(words) - F.lit(WINDOW_WORDS)
    hashes = F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)]),
    ))

    def repeated(ordered: Column) -> Column:
        same = F.filter(ordered, lambda w, i: (
            F.get(ordered, i + 1)["hash"].eqNullSafe(w["hash"])
            | F.get(ordered, i - 1)["hash"].eqNullSafe(w["hash"])
        ))
        covered = F.transform(same, lambda w: F.array(*[w["at"] + k for k in range(WINDOW_WORDS)]))
        return F.size(F.array_distinct(F.flatten(covered)))

    def counted(found: Column) -> Column:
        placed = F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(
            F.size(F.array_distinct(found)) < F.size(found),
            with_value(F.sort_array(placed), repeated),
        )

    return F.coalesce(with_value(hashes, counted), F.lit(0))


def measures(text: Column, words: Column) -> dict[str, Column]:
    """Counts of a text and its ``words``, by name. A null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(words),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))),
    }


def _ratios() -> dict[str, Column]:
    """What rules bound, from the counts; a text without words has ratios of zero."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return {
        "n_words": F.col("n_words"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "mean_word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
    }


def _breaks(rule: Rule, ratios: dict[str, Column]) -> Column:
    value, sides = ratios[rule.measure], []
    if rule.lowest is not None:
        sides.append(value < rule.lowest)
    if rule.highest is not None:
        sides.append(value > rule.highest)
    return reduce(lambda a, b: a | b, sides, F.lit(False))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, the counts, ``broken`` (names of the rules that fail) for ``docs(doc_id, text)``.

    Every row is kept, repeated ones too. A null or empty text has no words and breaks the rules
    that ask for some.
    """
    split = docs.select("doc_id", "text", word_array(F.col("text")).alias("words"))
    counted = split.select(
        "doc_id",
        *[value.cast("long").alias(name)
          for name, value in measures(F.col("text"), F.col("words")).items()],
    )
    ratios = _ratios()
    broken = F.array_compact(F.array(
        *[F.when(_breaks(rule, ratios), F.lit(rule.name)) for rule in rules]
    ))
    return counted.withColumn("broken", broken)
