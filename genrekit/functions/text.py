"""Column expressions for cleaning and cutting text; all run JVM-side inside codegen stages."""

from __future__ import annotations

import sys
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

IDEOGRAPHIC_SPACE = "　"

# A token is a maximal run of Han-script characters, or a maximal run of other letters,
# marks and numbers (Unicode categories L, M, N). Everything else separates tokens.
HAN_RUN = r"\p{IsHan}+"
WORD_RUN = r"[\p{L}\p{M}\p{N}&&[^\p{IsHan}]]+"
RUN_PATTERN = HAN_RUN + "|" + WORD_RUN
# With symbols kept, each remaining character except a newline is a token of its own.
RUN_PATTERN_WITH_SYMBOLS = RUN_PATTERN + r"|[^\n]"
IS_HAN_RUN = r"^\p{IsHan}"


@lru_cache(maxsize=1)
def digit_class() -> str:
    """Regex class of every character whose Unicode numeric type is Decimal or Digit.

    This is the set that Python's ``str.isdigit`` accepts: decimal digits of all scripts plus
    digit-only forms such as superscripts and circled digits. It is derived from the Unicode
    database of the running Python, as ranges.
    """
    ranges: list[tuple[int, int]] = []
    start = prev = None
    for cp in range(sys.maxunicode + 1):
        if chr(cp).isdigit():
            if start is None:
                start = prev = cp
            elif cp == prev + 1:
                prev = cp
            else:
                ranges.append((start, prev))
                start = prev = cp
    if start is not None:
        ranges.append((start, prev))
    body = "".join(
        f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges
    )
    return "[" + body + "]"


def all_digits(token: Column) -> Column:
    """True when every character of a non-empty token is a digit in the sense above."""
    return token.rlike("^" + digit_class() + "+$")


def strip_credits(text: Column) -> Column:
    """What follows the last ASCII colon, or the whole text without one; null stays null.

    Credit lines such as ``作词 : NAME`` end in a colon, so the lyric is what comes after the
    last one. The full-width colon does not count.
    """
    return F.substring_index(text, ":", -1)


def split_lines(text: Column) -> Column:
    """Split on ``\\n`` only, keeping empty pieces (a trailing newline gives a last '')."""
    return F.split(text, "\n", -1)


def remove_chars(text: Column, chars: str = IDEOGRAPHIC_SPACE) -> Column:
    """Delete every occurrence of the given characters (by default U+3000)."""
    return F.translate(text, chars, "")


def runs(text: Column, keep_symbols: bool = False) -> Column:
    """Ordered array of the text's runs (tokens before segmentation); [] for null text."""
    pattern = RUN_PATTERN_WITH_SYMBOLS if keep_symbols else RUN_PATTERN
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(pattern), 0), F.array().cast("array<string>")
    )


def is_han_run(run: Column) -> Column:
    return run.rlike(IS_HAN_RUN)
