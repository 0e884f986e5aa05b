"""Small helpers that tasks share to look at every word of whole texts quickly."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd

#: Distinct words that one task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: Characters of text whose words are held in memory together; a longer text is held alone.
CHARS_AT_ONCE = 3_000_000


class WordTable:
    """Numeric facts about words, each worked out once and kept as a row of arrays.

    ``describe`` takes a list of distinct words and returns arrays with a row for each.
    """

    def __init__(self, describe: Callable[[list[str]], tuple[np.ndarray, ...]]):
        self.describe = describe
        self.rows: dict[str, int] = {}
        self.arrays: tuple[np.ndarray, ...] = describe([])

    def look_up(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """The facts about ``words``, in order, repeats included."""
        if len(self.rows) > REMEMBERED_WORDS:
            self.rows, self.arrays = {}, self.describe([])
        new = sorted(set(words).difference(self.rows))
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            more = self.describe(new)
            self.arrays = tuple(np.concatenate(pair) for pair in zip(self.arrays, more))
        at = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        return tuple(array[at] for array in self.arrays)


def text_chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Cut a column of texts into runs of bounded size, in order; null becomes empty."""
    chunk, size = [], 0
    for text in texts:
        text = "" if text is None or text is pd.NA else text
        if chunk and size + len(text) > CHARS_AT_ONCE:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk
