"""Text quality by nearest neighbours among labelled texts, in a latent-semantic space.

A text is described by its words and, since quality shows in how words are written, by the form of
each word: runs of letters and digits shrink to one character, so ``WOW!!`` becomes ``A!!``. A
further term says which share of the words only repeats the word before. Terms weigh less the more documents of the whole corpus hold them. A truncated SVD of the labelled texts
(Deerwester et al. 1990) gives the space. Every document is compared with all labelled texts, and
the nearest ones vote with their similarity.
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

from genrekit.llm.sampling import labelled_sample
from genrekit.llm.words import WordTable, text_chunks

#: Labelled texts per class, about, that later texts are compared with.
TEXTS_PER_CLASS = 1500
TOPICS = 64
NEIGHBOURS = 15
#: Terms that fewer labelled texts hold can't show that two texts are alike.
LEAST_TEXTS = 2
_TERMS_AT_ONCE = 65_536
_TEXTS_AT_ONCE = 1024
_FORMS = [(re.compile(r"[^\W\d_A-ZÀ-ÖØ-Þ]+"), "a"), (re.compile(r"[A-ZÀ-ÖØ-Þ]+"), "A"),
          (re.compile(r"\d+"), "0")]
_NOT_WORD = re.compile(r"[^\w\n]+|_+")
#: Terms of texts in which a tenth, two tenths and so on of the words repeat the word before.
REPEATS = [f"r{tenths}" for tenths in range(1, 11)]


def _terms_of(words: list[str]) -> tuple[list[str], list[str]]:
    """The plain word and the form of each word, marked so that they differ from each other."""
    if not words:
        return [], []
    lines = "\n".join(words)
    plain = _NOT_WORD.sub("", lines.lower()).split("\n")
    for pattern, letter in _FORMS:
        lines = pattern.sub(letter, lines)
    return ["w" + word for word in plain], ["f" + form for form in lines.split("\n")]


class _Terms:
    """Counts known terms in texts. Ids beyond the last stand for unknown terms."""

    def __init__(self, ids: dict[str, int]):
        self.ids = ids
        self.table = WordTable(self._describe)
        self.repeats = np.array([len(ids), *(ids.get(term, len(ids)) for term in REPEATS)])

    def _describe(self, words: list[str]) -> tuple[np.ndarray, ...]:
        none = len(self.ids)
        plain, forms = _terms_of(words)
        return (np.array([self.ids.get(t, none) for t in plain], np.int64),
                np.array([self.ids.get(t, none) for t in forms], np.int64))

    def counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(text, term, times)`` for each known term of each text, sorted by both."""
        words = [text.split() for text in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        every = [w for own in words for w in own]
        text = np.repeat(np.arange(len(texts)), lengths)
        plain, forms = self.table.look_up(every)
        same = np.fromiter((a == b for a, b in zip(every, every[1:])), bool, max(len(every) - 1, 0))
        repeated = text[1:][same & (text[1:] == text[:-1])]
        tenths = 10 * np.bincount(repeated, minlength=len(texts)) // np.maximum(lengths - 1, 1)
        none = len(self.ids)
        terms = np.concatenate([plain, forms, self.repeats[tenths[repeated]]])
        keys = np.concatenate([text, text, repeated]) * (none + 1) + terms
        keys, times = np.unique(keys[terms < none], return_counts=True)
        return keys // (none + 1), keys % (none + 1), times


@dataclass
class QualityModel:
    """Terms with their place in the latent space, and the labelled texts there.

    ``basis`` has the inverse document frequencies worked in. ``votes`` is each labelled text's
    weight, which makes up for classes being sampled unequally; ``prior`` is the share of label 1.
    """

    terms: dict[str, int]
    basis: np.ndarray
    vectors: np.ndarray
    good: np.ndarray
    votes: np.ndarray
    prior: float

    def project(self, texts: list[str], terms: _Terms) -> np.ndarray:
        """Unit vectors of texts; zero without a known term."""
        text, term, times = terms.counts(texts)
        out = np.zeros((len(texts), self.basis.shape[1]), np.float32)
        weight = (1 + np.log(times)).astype(np.float32)[:, None]
        for start in range(0, len(text), _TERMS_AT_ONCE):
            part = slice(start, start + _TERMS_AT_ONCE)
            own, first = np.unique(text[part], return_index=True)
            out[own] += np.add.reduceat(self.basis[term[part]] * weight[part], first, axis=0)
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)

    def scores(self, texts: list[str], terms: _Terms) -> np.ndarray:
        """The share of label 1 among the votes of each text's neighbours."""
        vectors, found = self.project(texts, terms), []
        k = min(NEIGHBOURS, len(self.vectors))
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            alike = vectors[start:start + _TEXTS_AT_ONCE] @ self.vectors.T
            nearest = np.argpartition(-alike, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(alike, nearest, axis=1), 0) * self.votes[nearest]
            total = weight.sum(axis=1)
            good = (weight * self.good[nearest]).sum(axis=1)
            found.append(np.where(total > 0, good / np.where(total > 0, total, 1), self.prior))
        return np.clip(np.concatenate(found or [np.zeros(0)]), 0, 1).astype(float)


def _document_counts(docs: DataFrame, terms: dict[str, int]) -> tuple[np.ndarray, int]:
    """How many of ``docs(text)`` hold each term, and how many there are."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Terms(shared.value)
        held, n = np.zeros(len(shared.value) + 1, np.int64), 0
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                held += np.bincount(known.counts(chunk)[1], minlength=len(held))
                n += len(chunk)
        held[-1] = n
        seen = np.flatnonzero(held)
        yield pd.DataFrame({"term": seen, "n": held[seen]})

    counted = docs.select("text").mapInPandas(count, "term long, n long")
    rows = counted.groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(len(terms) + 1, np.int64)
    for row in rows:
        found[row["term"]] = row["n"]
    return found[:-1], int(found[-1])


def _latent_space(known: _Terms, texts: list[str], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Basis by term, and unit vectors of ``texts``, from the texts' inner products."""
    text, term, times = known.counts(texts)
    weight = (1 + np.log(times)) * idf[term]
    size = np.sqrt(np.bincount(text, weight ** 2, len(texts)))
    weight /= np.maximum(size[text], 1e-12)
    order = np.argsort(term, kind="stable")
    text, term, weight = text[order], term[order], weight[order]

    def parts() -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(idf), _TEXTS_AT_ONCE):
            part = slice(*np.searchsorted(term, [start, start + _TEXTS_AT_ONCE]))
            dense = np.zeros((len(texts), min(_TEXTS_AT_ONCE, len(idf) - start)))
            dense[text[part], term[part] - start] = weight[part]
            yield start, dense

    products = sum((dense @ dense.T for _, dense in parts()), np.zeros((len(texts), len(texts))))
    values, vectors = np.linalg.eigh(products)
    values, vectors = values[::-1][:TOPICS], vectors[:, ::-1][:, :TOPICS]
    real = values > max(values[0], 0) * 1e-10
    values, vectors = values[real], vectors[:, real]
    basis = np.concatenate([dense.T @ vectors for _, dense in parts()]) / np.sqrt(values)
    return basis * idf[:, None], vectors * np.sqrt(values)


def fit_quality(docs: DataFrame, labels: DataFrame,
                per_class: int = TEXTS_PER_CLASS) -> QualityModel | None:
    """Fit on term counts of all ``docs(doc_id, text)`` and a bounded sample of those that
    ``labels(doc_id, quality)`` knows as 0 or 1.

    Returns None without a labelled text that shares a term with another one.
    """
    rows, sizes = labelled_sample(
        docs, labels.where(F.col("quality").isin(0, 1)), "quality", per_class)
    texts = [row["text"] for row in rows]
    good = np.array([row["quality"] for row in rows], float)
    spread = Counter(t for text in texts for part in _terms_of(text.split()) for t in set(part))
    names = sorted(t for t, n in spread.items() if n >= LEAST_TEXTS)
    if not names:
        return None
    terms = {name: i for i, name in enumerate(REPEATS + names)}
    held, n = _document_counts(docs, terms)
    idf = np.log((1 + n) / (1 + held)) + 1e-3
    basis, vectors = _latent_space(_Terms(terms), texts, idf)
    drawn = np.array([(good == label).sum() for label in (0, 1)])
    votes = np.array([sizes.get(label, 0) / max(drawn[label], 1) for label in (0, 1)])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return QualityModel(terms, basis.astype(np.float32), vectors.astype(np.float32), good,
                        votes[good.astype(int)], sizes.get(1, 0) / sum(sizes.values()))


def with_quality(docs: DataFrame, model: QualityModel | None, out: str = "quality") -> DataFrame:
    """Add ``out``, the likelihood of label 1 by neighbours' votes, to every row of ``docs(text)``.

    Texts without a known term, null and empty ones too, get the share of label 1 among the labelled
    texts; without a model all get 0.5. Whole texts count, however long. A column named ``out`` is
    replaced.
    """
    if model is None:
        return docs.withColumn(out, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(model).values()))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = QualityModel(*shared.value)
        terms = _Terms(model.terms)
        for batch in batches:
            found = [model.scores(chunk, terms) for chunk in text_chunks(batch)]
            yield pd.Series(np.concatenate(found or [np.zeros(0)]))

    return docs.withColumn(out, scored("text"))
