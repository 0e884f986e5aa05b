"""Main text of web pages by a recurrent labeller over their blocks.

A page becomes its sequence of leaf blocks. Each block is described by the tags, classes and ids
around it and by hashed words. A bidirectional LSTM reads the sequence both ways, so it judges a
block by the whole page, and the blocks that it takes for article text are joined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrekit.llm.html_blocks import Block, blocks_of, generated_page

PATH_SIZE, WORD_SIZE, OTHER_SIZE = 192, 32, 4
INPUTS = PATH_SIZE + WORD_SIZE + OTHER_SIZE
HIDDEN_UNITS = 16
#: Pages of the table, about, whose words fill the generated training pages.
SAMPLE_PAGES = 200
TRAINING_PAGES = 1500
EPOCHS = 7
BATCH = 30
LEARNING_RATE = 0.01
#: Blocks that are labelled together; a longer page is labelled alone.
BLOCKS_AT_ONCE = 20_000
SEED = 5


class _Buckets(dict):
    """Hash bucket of a word, remembered for up to 200,000 words."""

    def __missing__(self, word: str) -> int:
        bucket = zlib.crc32(word.lower().encode()) % WORD_SIZE
        if len(self) < 200_000:
            self[word] = bucket
        return bucket


def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed names of all elements around a block; the tag is told apart from its marks."""
    vector = np.zeros(PATH_SIZE, np.float32)
    for name in path:
        tag, *marks = name.split()
        for token in [f"<{tag}>", *marks]:
            vector[zlib.crc32(token.encode()) % PATH_SIZE] = 1
    return vector


def describe(pages: list[list[Block]], paths: dict, buckets: _Buckets) -> np.ndarray:
    """One row of inputs per block, pages one after another."""
    blocks = [b for page in pages for b in page]
    rows = np.zeros((len(blocks), INPUTS), np.float32)
    for i, block in enumerate(blocks):
        if block.path not in paths:
            if len(paths) > 20_000:
                paths.clear()
            paths[block.path] = _path_vector(block.path)
        rows[i, :PATH_SIZE] = paths[block.path]
        words = block.text.split()
        counts = np.bincount(list(map(buckets.__getitem__, words)), minlength=WORD_SIZE)
        rows[i, PATH_SIZE:PATH_SIZE + WORD_SIZE] = counts / len(words)
        rows[i, -OTHER_SIZE:] = (np.log1p(len(words)) / 5, block.link_chars / len(block.text),
                                 len(block.path) / 10, 1)
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(x: np.ndarray, mask: np.ndarray, w: np.ndarray, u: np.ndarray, traced: bool):
    """LSTM over ``x[time, page, input]``; masked steps keep the state.

    The trace is what ``_backward`` needs of every step.
    """
    steps, pages, units = x.shape[0], x.shape[1], u.shape[0]
    drive = x @ w
    h, c = np.zeros((pages, units), np.float32), np.zeros((pages, units), np.float32)
    outputs, trace = np.zeros((steps, pages, units), np.float32), []
    for t in range(steps):
        gates = drive[t] + h @ u
        i, f, o = (_sigmoid(gates[:, k * units:(k + 1) * units]) for k in range(3))
        g, m = np.tanh(gates[:, 3 * units:]), mask[t][:, None]
        new_c = m * (f * c + i * g) + (1 - m) * c
        new_h = m * (o * np.tanh(new_c)) + (1 - m) * h
        if traced:
            trace.append((h, c, i, f, o, g, new_c))
        h, c = new_h, new_c
        outputs[t] = h
    return outputs, trace


def _backward(x, mask, u, trace, grad_h):
    """Gradients of ``w`` and ``u`` for the gradients of all outputs."""
    units = u.shape[0]
    grad_gates = np.zeros((*x.shape[:2], 4 * units), np.float32)
    grad_u = np.zeros_like(u)
    next_h = next_c = np.zeros_like(grad_h[0])
    for t in range(x.shape[0] - 1, -1, -1):
        h, c, i, f, o, g, new_c = trace[t]
        m, total = mask[t][:, None], grad_h[t] + next_h
        tanh_c = np.tanh(new_c)
        d_c = m * total * o * (1 - tanh_c**2) + next_c
        inner = m * d_c
        grad = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f),
                               m * total * tanh_c * o * (1 - o), inner * i * (1 - g**2)], axis=1)
        grad_gates[t] = grad
        grad_u += h.T @ grad
        next_h = grad @ u.T + (1 - m) * total
        next_c = inner * f + (1 - m) * d_c
    return np.einsum("tpi,tpg->ig", x, grad_gates, optimize=True), grad_u


def _padded(rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``[time, page, input]`` and its mask."""
    x = np.zeros((int(lengths.max(initial=0)), len(lengths), rows.shape[1]), np.float32)
    page = np.repeat(np.arange(len(lengths)), lengths)
    time = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    x[time, page] = rows
    mask = (np.arange(len(x))[:, None] < lengths[None, :]).astype(np.float32)
    return x, mask


Weights = dict[str, np.ndarray]


def _scores(x: np.ndarray, mask: np.ndarray, weights: Weights, traced: bool = False):
    """Log-odds of article text by time and page, and the traces of both directions."""
    ahead, trace = _forward(x, mask, weights["w1"], weights["u1"], traced)
    back, trace_back = _forward(x[::-1], mask[::-1], weights["w2"], weights["u2"], traced)
    both = np.concatenate([ahead, back[::-1], x], axis=2)
    return both @ weights["out"], both, trace, trace_back


def train(pages: list[tuple[np.ndarray, np.ndarray]]) -> Weights:
    """Fit on pages of ``(inputs, labels)`` by Adam steps on the cross-entropy of all blocks."""
    rng = np.random.default_rng(SEED)
    units = HIDDEN_UNITS

    def start(*shape: int) -> np.ndarray:
        return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

    weights = {"w1": start(INPUTS, 4 * units), "u1": start(units, 4 * units),
               "w2": start(INPUTS, 4 * units), "u2": start(units, 4 * units),
               "out": np.zeros(2 * units + INPUTS, np.float32)}
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(pages))
        for first in range(0, len(pages), BATCH):
            some = [pages[i] for i in order[first:first + BATCH]]
            lengths = np.array([len(rows) for rows, _ in some])
            x, mask = _padded(np.concatenate([rows for rows, _ in some]), lengths)
            y, _ = _padded(np.concatenate([labels for _, labels in some])[:, None], lengths)
            score, both, trace, trace_back = _scores(x, mask, weights, traced=True)
            error = mask * (_sigmoid(score) - y[:, :, 0]) / mask.sum()
            into = error[:, :, None] * weights["out"]
            grads = {"out": np.einsum("tp,tpk->k", error, both, optimize=True)}
            grads["w1"], grads["u1"] = _backward(x, mask, weights["u1"], trace, into[:, :, :units])
            grads["w2"], grads["u2"] = _backward(
                x[::-1], mask[::-1], weights["u2"], trace_back, into[::-1, :, units:2 * units])
            step += 1
            for k, grad in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * grad
                square[k] = 0.99 * square[k] + 0.01 * grad**2
                rate = LEARNING_RATE * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                weights[k] = weights[k] - rate * mean[k] / (np.sqrt(square[k]) + 1e-8)
    return weights


def training_pages(texts: list[str], n_pages: int, seed: int = SEED) -> list[tuple]:
    """Generated pages with the words of ``texts``, as blocks and labels."""
    rng = np.random.default_rng(seed)
    pages = []
    for _ in range(n_pages):
        pieces = generated_page(rng, texts)
        # Each piece holds one block at most, so the blocks follow the pieces that have text.
        labels = [main for piece, main in pieces if blocks_of(piece)]
        blocks = blocks_of("<body>" + "".join(piece for piece, _ in pieces) + "</body>")
        if len(blocks) == len(labels):
            pages.append((blocks, np.array(labels, np.float32)))
    return pages


def fit_block_labeller(pages: DataFrame, sample: int = SAMPLE_PAGES) -> Weights:
    """Train on generated pages that speak like a bounded sample of ``pages(html)``."""
    known = pages.where(F.col("html").isNotNull())
    share = min(1.0, sample / max(1, known.count()))
    drawn = F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < int(share * (1 << 30))
    # A page can fill a third of the table: of equal pages only one is fetched.
    texts = sorted(b.text for r in known.where(drawn).select("html").distinct().collect()
                   for b in blocks_of(r["html"]))
    generated = training_pages(texts or ["a page without any words"], TRAINING_PAGES)
    paths, buckets = {}, _Buckets()
    return train([(describe([blocks], paths, buckets), labels) for blocks, labels in generated])


def _main_texts(pages: list[list[Block]], weights: Weights, paths: dict, buckets) -> list[str]:
    lengths = np.array([len(p) for p in pages])
    x, mask = _padded(describe(pages, paths, buckets), lengths)
    taken = (_scores(x, mask, weights)[0] > 0).T
    return [" ".join(b.text for b, take in zip(page, row) if take)
            for page, row in zip(pages, taken)]


def with_main_text(pages: DataFrame, weights: Weights, out: str = "text") -> DataFrame:
    """Add ``out``, the article text of each row of ``pages(html)``; null pages have none.

    White space within a block becomes one space, and so does each gap between blocks. A column named
    ``out`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        paths, buckets = {}, _Buckets()
        for batch in batches:
            parsed = [blocks_of(html) for html in batch]
            order = sorted(range(len(parsed)), key=lambda i: len(parsed[i]))
            texts = [""] * len(parsed)
            while order:  # pages of like length together, so that little is padded
                most = max(1, BLOCKS_AT_ONCE // max(1, len(parsed[order[-1]])))
                some, order = order[-most:], order[:-most]
                found = _main_texts([parsed[i] for i in some], shared.value, paths, buckets)
                for i, text in zip(some, found):
                    texts[i] = text
            yield pd.Series(texts, dtype=object)

    return pages.withColumn(out, extract("html"))
