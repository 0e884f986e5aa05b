"""Language identification that follows language changes inside a text.

The script of a word narrows the languages it can belong to. Letter trigrams then score the
word in each of them, and a Viterbi pass over all words, with a penalty for each change of
language, labels spans. A text's language is the one that most of its letters belong to.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrekit.llm.sampling import labelled_sample
from genrekit.llm.words import WordTable, text_chunks

#: Labelled texts per language that the model is fitted on, about.
TRAINING_TEXTS = 400
#: Cost of a change of language, in nats: what two or three clear words outweigh.
SWITCH_PENALTY = 12.0
#: A language uses a script if at least this share of its training letters is in it.
SCRIPT_SHARE = 0.02
#: What a word scores in a language that doesn't use its script.
WRONG_SCRIPT = -30.0
UNDETERMINED = "und"

# First code points of ranges, and the script whose letters each range holds.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "other indic"),
    (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x2C60, "latin"), (0x2C80, "other"), (0x3040, "kana"), (0x3130, "hangul"),
    (0x31F0, "kana"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"),
    (0xFB50, "arabic"), (0xFF00, "latin"), (0xFF66, "kana"), (0x20000, "han"),
]
_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_NOT_LETTERS = regex.compile(r"[^\p{L}\n]+")
_END = ord("\n")


def _spelled(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every letter of the words, lower-cased: its word's index, its trigram, its script's range.

    A trigram is a letter with its two neighbours, where a word's ends count as one more letter.
    """
    letters = _NOT_LETTERS.sub("", "\n".join(words).lower())
    codes = np.frombuffer(f"\n{letters}\n".encode("utf-32-le"), np.uint32).astype(np.int64)
    middle = codes[1:-1]
    inside = middle != _END
    word = np.cumsum(~inside)[inside]
    trigram = ((codes[:-2] << 42) | (middle << 21) | codes[2:])[inside]
    return word, trigram, np.searchsorted(_STARTS, middle[inside], side="right") - 1


@dataclass
class LanguageModel:
    """``scores`` has a row for each of the sorted ``trigrams`` and a last one for all others.

    ``uses`` tells for each entry of ``SCRIPT_RANGES`` which languages are written in it.
    """

    languages: list[str]
    uses: np.ndarray
    trigrams: np.ndarray
    scores: np.ndarray

    def describe(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word: log-likelihoods by language, its letters, the letters that tell.

        A word in a script that no language uses scores the same in all, and tells nothing.
        """
        word, trigram, script = _spelled(words)
        row = np.searchsorted(self.trigrams, trigram)
        row[np.append(self.trigrams, -1)[row] != trigram] = len(self.trigrams)
        scores = np.stack(
            [np.bincount(word, column[row], len(words)) for column in self.scores.T], axis=1
        )
        sizes = np.bincount(word, minlength=len(words))
        possible = np.zeros(scores.shape, bool)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        possible[word[first]] = self.uses[script[first]]
        tells = possible.any(axis=1)
        scores = np.where(possible, scores, scores + WRONG_SCRIPT) * tells[:, None]
        return scores.astype(np.float32), sizes, np.where(tells, sizes, 0)


def fit_languages(labelled: DataFrame, per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit on a bounded sample of ``labelled(doc_id, text, lang)``; null languages teach nothing."""
    words: dict[str, Counter] = defaultdict(Counter)
    known = labelled.select("doc_id", "lang")
    sample, _ = labelled_sample(labelled, known, "lang", per_language)
    for row in sample:
        words[row["lang"]].update(row["text"].split())
    languages = sorted(words)
    seen, scripts = [], sorted({script for _, script in SCRIPT_RANGES})
    script_at = np.array([scripts.index(script) for _, script in SCRIPT_RANGES])
    uses = np.zeros((len(SCRIPT_RANGES), len(languages)), bool)
    for j, lang in enumerate(languages):
        word, trigram, script = _spelled(list(words[lang]))
        times = np.fromiter(words[lang].values(), np.int64)[word]
        seen.append((trigram, times))
        letters_in = np.bincount(script_at[script], times, len(scripts))
        uses[:, j] = (letters_in > SCRIPT_SHARE * letters_in.sum())[script_at]
    trigrams = np.unique(np.concatenate([np.zeros(0, np.int64), *(t for t, _ in seen)]))
    counts = np.full((len(trigrams) + 1, len(languages)), 0.5)
    for j, (trigram, times) in enumerate(seen):
        counts[:, j] += np.bincount(np.searchsorted(trigrams, trigram), times, len(counts))
    return LanguageModel(languages, uses, trigrams, np.log(counts / counts.sum(axis=0)))


def best_path(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels for many word sequences at once.

    ``scores`` holds the rows of all sequences one after another, ``lengths`` their sizes. Each
    step advances every sequence that still has words.
    """
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = starts[order], lengths[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    labels = np.zeros(len(scores), np.int16)
    source = np.zeros(len(scores), np.int16)  # best label of the word before
    stays = np.zeros(scores.shape, bool)
    total = scores[starts[:active[0]]] if longest else scores[:0]
    rows = np.arange(len(sizes))
    for t in range(1, longest):
        total = total[:active[t]]
        at = starts[:active[t]] + t
        top = total.argmax(axis=1)
        switch = total[rows[:active[t]], top][:, None] - penalty
        source[at] = top
        stays[at] = total >= switch
        total = np.maximum(total, switch) + scores[at]
        ended = active[t + 1] if t + 1 < longest else 0
        labels[at[ended:]] = total[ended:].argmax(axis=1)
    if longest:
        only = starts[active[1] if longest > 1 else 0:active[0]]
        labels[only] = scores[only].argmax(axis=1)
    for t in range(longest - 1, 0, -1):
        at = starts[:active[t]] + t
        now = labels[at]
        labels[at - 1] = np.where(stays[at, now], now, source[at])
    return labels


def _label_texts(texts: list[str], model: LanguageModel, table: WordTable) -> Iterator[tuple]:
    words = [text.split() for text in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    scores, letters, telling = table.look_up([w for ws in words for w in ws])
    path = best_path(scores, lengths, SWITCH_PENALTY)
    end = 0
    for size in lengths:
        start, end = end, end + int(size)
        total = int(letters[start:end].sum())
        if not total:
            yield UNDETERMINED, 0.0, []
            continue
        labels = path[start:end]
        shares = np.bincount(labels, telling[start:end], len(model.languages)) / total
        best = int(shares.argmax())
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(labels)) + 1, [size]])
        spans = [
            {"first_word": int(a), "n_words": int(b - a), "lang": model.languages[labels[a]]}
            for a, b in zip(cuts, cuts[1:])
        ]
        yield model.languages[best], float(shares[best]), spans


LABELS = "lang string, score double, spans array<struct<first_word:int,n_words:int,lang:string>>"


def with_language(docs: DataFrame, model: LanguageModel, out: str = "language") -> DataFrame:
    """Add a struct ``out`` with the language, its share of the letters, and the spans.

    Words lie between white space, and spans count them. The language is ``und``, with score 0
    and no spans, for a null text, a text without a letter, or a model without languages. Texts
    in a script that no known language uses get one of these with score 0.
    """
    if not model.languages:
        empty = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"),
                         F.array().cast("array<struct<first_word:int,n_words:int,lang:string>>")
                         .alias("spans"))
        return docs.withColumn(out, empty)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(model).values()))

    @F.pandas_udf(LABELS)
    def labelled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(*shared.value)
        table = WordTable(model.describe)
        for batch in batches:
            for chunk in text_chunks(batch):
                yield pd.DataFrame(_label_texts(chunk, model, table), columns=["lang", "score", "spans"])

    # Catalyst would work out the labels once more for a filter on them.
    return docs.withColumn(out, labelled.asNondeterministic()("text"))
