"""Toxicity scores from two Kneser-Ney language models, one per class.

Both models spell words letter by letter, so they also judge words that no labelled text holds. A
letter's likelihood after the letters before it comes from the class's own counts, each less a
discount. What the discounts free goes to all letters as the whole corpus has them there: by the
number of different words in which one follows the other, Kneser and Ney's continuation count. Each
class adds some shared counts of that kind, so a rare expression that only few texts of a class hold
moves its likelihood little, while a word like it in many of them moves it a lot.

A text's score is the lead of its likelihood as a toxic text, per word. A word whose likelihoods
nearly agree counts as equally likely in both, or else the chance leads of many plain words would
hide a few toxic ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrekit.llm.columns import texts_with_word
from genrekit.llm.sampling import labelled_sample
from genrekit.llm.words import WordTable, text_chunks

#: Labelled texts per class that the models are fitted on, about; a part of them calibrates.
TRAINING_TEXTS = 2500
CALIBRATION_SHARE = 0.25
DISCOUNT = 0.75
#: Letters, a word's start among them, after which the next one is judged: at least and at most.
CONTEXTS = range(2, 6)
#: Shared counts that every class adds to its own after each context.
SHARED_COUNTS = 20.0
#: A word counts by how far its log-likelihood in toxic texts leads by more than this.
MARGIN = 1.0
#: Added to a text's length, so that a few words alone weigh little.
SPARE_WORDS = 10
#: New words whose letters are held in memory together.
WORDS_AT_ONCE = 20_000
_NOT_WORD = re.compile(r"[^\w\n]+|_+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Sets the key of a context and its next letter apart from that of a longer context.
_NEXT = np.uint64(0x5851F42D4C957F2D)


def _plain(words: list[str]) -> list[str]:
    """Lower-cased words without anything but letters and digits."""
    return _NOT_WORD.sub("", "\n".join(words).lower()).split("\n") if words else []


class _Letters:
    """Every letter of some words, and their ends, with keys for what comes before them.

    A key stands for the letters that it covers; ``word`` says whose letter it is.
    """

    def __init__(self, words: list[str]):
        line = "\n".join(["", *words, ""]).encode("utf-32-le", "surrogatepass")
        self.codes = np.frombuffer(line, np.uint32).astype(np.uint64)
        edge = self.codes == ord("\n")
        places = np.arange(len(edge))
        start = np.maximum.accumulate(np.where(edge, places, 0))
        self.before = places[1:] - start[:-1]
        self.word = np.cumsum(edge)[:-1] - 1

    def keys(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """By length of context, from short to long: keys of contexts, and of these with the letter."""
        context = self.codes[:-1]
        for length in range(1, CONTEXTS.stop):
            both = self.codes[1:] + _BASE * context
            if length in CONTEXTS:
                yield length, context, both ^ _NEXT
            context = np.concatenate([self.codes[:1], both[:-1]])


@dataclass
class ToxicityModel:
    """Log-likelihood leads of the toxic class over the ordinary one.

    ``pair_leads`` are those of letters seen after a context, ``other_leads`` of all others there.
    ``threshold`` and ``slope`` turn a text's lead per word into a probability.
    """

    contexts: np.ndarray
    other_leads: np.ndarray
    pairs: np.ndarray
    pair_leads: np.ndarray
    threshold: float = 0.0
    slope: float = 1.0

    def __post_init__(self) -> None:
        self.find_context = pd.Index(self.contexts).get_indexer
        self.find_pair = pd.Index(self.pairs).get_indexer

    def tables(self) -> tuple:
        return (self.contexts, self.other_leads, self.pairs, self.pair_leads, self.threshold, self.slope)

    def word_leads(self, words: list[str]) -> np.ndarray:
        """log p(word | toxic) - log p(word | ordinary), from the longest known contexts."""
        letters = _Letters(words)
        leads = np.zeros(len(letters.word))
        open_ = np.ones(len(leads), bool)
        for length, contexts, pairs in reversed(list(letters.keys())):
            at = np.flatnonzero(open_ & (letters.before >= length))
            context = self.find_context(contexts[at])
            at, context = at[context >= 0], context[context >= 0]
            pair = self.find_pair(pairs[at])
            known = np.append(self.pair_leads, 0.0)[pair]
            leads[at] = np.where(pair >= 0, known, self.other_leads[context])
            open_[at] = False
        return np.bincount(letters.word, leads, len(words))

    def describe(self, words: list[str]) -> tuple[np.ndarray]:
        leads = [self.word_leads(_plain(words[start:start + WORDS_AT_ONCE]))
                 for start in range(0, len(words), WORDS_AT_ONCE)]
        return (np.maximum(np.concatenate(leads or [np.zeros(0)]) - MARGIN, 0),)

    def mean_leads(self, texts: list[str], table: WordTable) -> np.ndarray:
        words = [text.split() for text in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        (leads,) = table.look_up([w for ws in words for w in ws])
        text = np.repeat(np.arange(len(texts)), lengths)
        return np.bincount(text, leads, len(texts)) / (lengths + SPARE_WORDS)

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (means - self.threshold), -50, 50)))


def _class_counts(texts: list[str]) -> dict[str, np.ndarray]:
    """Contexts with their counts and numbers of different next letters, and the same pairs.

    A word counts once for each text that holds it.
    """
    held = Counter(word for text in texts for word in set(_plain(text.split())))
    letters = _Letters(list(held))
    times = np.fromiter(held.values(), float, len(held))[letters.word]
    found = []
    for length, contexts, pairs in letters.keys():
        used = letters.before >= length
        pairs, first, which = np.unique(pairs[used], return_index=True, return_inverse=True)
        found.append((contexts[used][first], pairs, np.bincount(which, times[used], len(pairs))))
    context, pairs, counts = map(np.concatenate, zip(*found))
    contexts, which = np.unique(context, return_inverse=True)
    return {"contexts": contexts, "sizes": np.bincount(which, counts), "kinds": np.bincount(which),
            "pairs": pairs, "of": context, "counts": counts}


def _continuations(docs: DataFrame, keys: np.ndarray) -> np.ndarray:
    """For each of the sorted ``keys``, in how many places of different words of ``docs`` it occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(keys)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = pd.Index(shared.value)
        found = np.zeros(len(index) + 1, np.int64)
        for batch in batches:
            letters = _Letters(_plain(batch["word"].tolist()))
            for length, *both in letters.keys():
                for own in both:
                    at = index.get_indexer(own[letters.before >= length])
                    found += np.bincount(at[at >= 0], minlength=len(found))
        seen = np.flatnonzero(found)
        yield pd.DataFrame({"at": seen, "n": found[seen]})

    counted = texts_with_word(docs).select("word").mapInPandas(count, "at int, n long")
    sums = counted.groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.ones(len(keys))
    out[sums["at"].to_numpy()] = sums["n"].to_numpy()
    return out


def _fit_models(texts: dict[int, list[str]], docs: DataFrame) -> ToxicityModel:
    ordinary, toxic = (_class_counts(texts[label]) for label in (0, 1))
    contexts = np.intersect1d(ordinary["contexts"], toxic["contexts"])
    pairs, first = np.unique(np.concatenate([ordinary["pairs"], toxic["pairs"]]), return_index=True)
    context = np.concatenate([ordinary["of"], toxic["of"]])[first]
    pairs, context = (a[np.isin(context, contexts)] for a in (pairs, context))
    keys = np.union1d(contexts, pairs)
    held = _continuations(docs, keys)
    expected = held[np.searchsorted(keys, pairs)] / held[np.searchsorted(keys, context)]
    of = np.searchsorted(contexts, context)
    others, known = [], []
    for own in (ordinary, toxic):
        at = np.searchsorted(own["contexts"], contexts)
        freed = SHARED_COUNTS + DISCOUNT * own["kinds"][at]
        size = own["sizes"][at] + SHARED_COUNTS
        order = np.argsort(own["pairs"])
        place = np.searchsorted(own["pairs"], pairs, sorter=order)
        place = order[np.minimum(place, len(order) - 1)]
        counts = np.where(own["pairs"][place] == pairs, own["counts"][place], 0)
        others.append(np.log(freed / size))
        known.append(np.log((np.maximum(counts - DISCOUNT, 0) + freed[of] * expected) / size[of]))
    return ToxicityModel(contexts, others[1] - others[0], pairs, known[1] - known[0])


def _threshold(means: list[np.ndarray], sizes: list[int]) -> float:
    """The threshold with the fewest errors at the classes' true sizes."""
    values = np.concatenate(means)
    toxic = np.repeat([False, True], [len(m) for m in means])
    weight = np.repeat([s / len(m) for s, m in zip(sizes, means)], [len(m) for m in means])
    levels, which = np.unique(values, return_inverse=True)
    missed = np.cumsum(np.bincount(which, weight * toxic))
    wrong = missed + (weight * ~toxic).sum() - np.cumsum(np.bincount(which, weight * ~toxic))
    best = int(wrong.argmin())
    return float(levels[best:best + 2].mean()) + 1e-6


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_TEXTS
) -> ToxicityModel | None:
    """Fit on the words of all ``docs(doc_id, text)`` and a bounded sample of those that
    ``labels(doc_id, toxic)`` knows.

    Returns None unless both classes 0 and 1 have texts with words.
    """
    rows, sizes = labelled_sample(docs, labels.where(F.col("toxic").isin(0, 1)), "toxic", per_class)
    texts: dict[int, list[str]] = {0: [], 1: []}
    for row in rows:
        if any(_plain(row["text"].split())):
            texts[row["toxic"]].append(row["text"])
    texts = {label: list(dict.fromkeys(own)) for label, own in texts.items()}
    if not texts[0] or not texts[1]:
        return None
    held, fitted = {}, {}
    for label, own in texts.items():
        order = np.random.default_rng(7).permutation(len(own))
        cut = int(len(own) * CALIBRATION_SHARE)
        held[label] = [own[i] for i in order[:cut]] or own
        fitted[label] = [own[i] for i in order[cut:]]
    model = _fit_models(fitted, docs)
    table = WordTable(model.describe)
    means = [np.concatenate([model.mean_leads(c, table) for c in text_chunks(held[label])])
             for label in (0, 1)]
    model.threshold = _threshold(means, [sizes[0], sizes[1]])
    model.slope = 4 / model.threshold
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, out: str = "toxicity"):
    """Add ``out``, the probability of label 1, to every row of ``docs(text)``.

    Null and empty texts get what a text without any evidence gets; without a model all get 0. Whole
    texts count, however long. A column named ``out`` is replaced.
    """
    if model is None:
        return docs.withColumn(out, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model.tables())

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = ToxicityModel(*shared.value)
        table = WordTable(model.describe)
        for batch in batches:
            means = [model.mean_leads(chunk, table) for chunk in text_chunks(batch)]
            yield pd.Series(model.probabilities(np.concatenate(means or [np.zeros(0)])))

    return docs.withColumn(out, scored("text"))
