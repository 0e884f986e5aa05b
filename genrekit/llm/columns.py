"""Column expressions over whole texts that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: what separates words.
SPACE = r"\x20\x09-\x0D"


def word_array(text: Column) -> Column:
    """The words of a text, white space between them dropped; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, where ``value`` is worked out once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def texts_with_word(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how many texts of ``docs(text)`` hold each word, in lower case without marks.

    Spellings are told apart until the second count, so a text that holds a word in two
    spellings counts twice.
    """
    tokens = docs.select(F.explode(F.array_distinct(word_array(F.col("text")))).alias("token"))
    raw = tokens.groupBy("token").count()
    word = F.regexp_replace(F.lower("token"), r"[^\p{L}\p{N}]+", "")
    return raw.groupBy(word.alias("word")).agg(F.sum("count").alias("n")).where("word != ''")
