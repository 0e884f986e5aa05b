"""Cuts unspaced Han text into lexicon words, in time that grows with the text's length.

Words are held with all their prefixes, so that a search from a character ends as soon as no word
goes on like the text, after the longest word at the latest.
"""

from __future__ import annotations

from collections.abc import Iterable

#: Runs whose pieces one task remembers, since lyrics repeat their lines.
REMEMBERED_RUNS = 20_000
REMEMBERED_LENGTH = 64


class Segmenter:
    """``costs(word, cost)`` are the words with their integer log-probabilities.

    ``unknown`` is that of a character outside the lexicon. Pieces in ``dropped`` are left out, and
    with ``drop_digits`` those made of digits only, too.
    """

    def __init__(self, costs: Iterable[tuple[str, int]], unknown: int, every_word: bool,
                 dropped: frozenset[str] = frozenset(), drop_digits: bool = False):
        self.costs: dict[str, int | None] = {}
        for word, cost in costs:
            self.costs[word] = cost
            for end in range(1, len(word)):
                self.costs.setdefault(word[:end], None)
        self.unknown, self.dropped, self.drop_digits = unknown, dropped, drop_digits
        self.cut = self.all_words if every_word else self.best_words
        self.known: dict[str, list[str]] = {}

    def best_words(self, run: str) -> list[str]:
        """The most probable cut; ties go to the longer first word, then likewise onward."""
        costs, n = self.costs, len(run)
        score, ends = [0] * (n + 1), [0] * n
        for start in range(n - 1, -1, -1):
            alone = costs.get(run[start])
            best = (self.unknown if alone is None else alone) + score[start + 1]
            end = start + 1
            if run[start] in costs:
                for stop in range(start + 2, n + 1):
                    piece = run[start:stop]
                    if piece not in costs:
                        break
                    cost = costs[piece]
                    if cost is not None and cost + score[stop] >= best:
                        best, end = cost + score[stop], stop
            score[start], ends[start] = best, end
        pieces, start = [], 0
        while start < n:
            pieces.append(run[start:ends[start]])
            start = ends[start]
        return pieces

    def all_words(self, run: str) -> list[str]:
        """Every word of two or more characters, and characters that no such word covers."""
        costs, n, reach, pieces = self.costs, len(run), 0, []
        for start in range(n):
            first = len(pieces)
            for stop in range(start + 1, n + 1):
                piece = run[start:stop]
                if piece not in costs:
                    break
                if stop > start + 1 and costs[piece] is not None:
                    pieces.append(piece)
                    reach = max(reach, stop)
            if len(pieces) == first and start >= reach:
                pieces.append(run[start])
        return pieces

    def tokens(self, runs: Iterable[str], is_han: Iterable[bool]) -> list[str]:
        """The kept pieces of all runs, in order. Runs that aren't Han stay whole."""
        out: list[str] = []
        for run, han in zip(runs, is_han):
            pieces = self.known.get(run)
            if pieces is None:
                pieces = self.cut(run) if han else [run]
                pieces = [p for p in pieces if p not in self.dropped
                          and not (self.drop_digits and p.isdigit())]
                if len(run) <= REMEMBERED_LENGTH:
                    if len(self.known) >= REMEMBERED_RUNS:
                        self.known.clear()
                    self.known[run] = pieces
            out += pieces
        return out
