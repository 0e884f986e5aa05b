"""Tokenization and lexicon-based segmentation of unspaced Han text.

Text is first cut into runs (Han runs and runs of other letters/digits). A lexicon of up to
``MAX_SHARED_WORDS`` words goes to every task, which cuts each text on its own, without any
shuffle and in time that grows with the text's length.

A larger lexicon stays a table. Work is then done once per *distinct* run: every substring up to
the longest lexicon word is a candidate piece; candidates are joined with the lexicon, and the best
cut is found by a dynamic program written with SQL higher-order functions. Documents are then joined
back to the dictionary by run (adaptive execution splits hot runs) and regrouped in order.

Best mode maximises the sum of ``round(1e6 * ln(freq / T))`` over the pieces, ``T`` the
total lexicon count, a single character outside the lexicon having ``freq = 1``; ties go to
the longer first piece, then likewise onward. All mode emits every lexicon word of two or
more characters found in a run, overlaps included, plus characters covered by none, ordered
by start offset then length. Runs that are not Han stay whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genrekit.functions.segment import Segmenter
from genrekit.functions.slices import in_slices
from genrekit.functions.text import all_digits, is_han_run, remove_chars, runs

BEST = "best"
ALL = "all"
# Stop lists up to this size are embedded in the plan; larger ones are applied by a join.
MAX_INLINE_STOP_WORDS = 2000
# Lexicons up to this size, some 100 MB in memory, are sent to every task.
MAX_SHARED_WORDS = 1_000_000
# Texts that a task holds as Python objects at a time.
TEXTS_AT_ONCE = 128


def tokenize(docs: DataFrame, id_cols: list[str], text_col: str = "text",
             keep_symbols: bool = False) -> DataFrame:
    """Ordered run tokens per row; [] when the text has none. No case folding."""
    return docs.select(*id_cols, runs(F.col(text_col), keep_symbols).alias("tokens"))


def doc_runs(docs: DataFrame, id_cols: list[str], text_col: str = "text") -> DataFrame:
    """One row per run occurrence: ``(*id_cols, run_no, run)``; a text without runs keeps a
    single row with a null run, so that no document is lost on the way back."""
    return docs.select(
        *id_cols, F.posexplode_outer(runs(F.col(text_col))).alias("run_no", "run")
    )


def lexicon_costs(lexicon: DataFrame) -> tuple[DataFrame, int, int]:
    """``(word, cost)`` with the integer log-probability cost, plus the unknown-character
    cost and the longest word length (two scalars aggregated on the cluster)."""
    words = lexicon.groupBy("word").agg(F.sum("freq").alias("freq"))
    stats = words.agg(
        F.sum("freq").alias("total"), F.max(F.length("word")).alias("longest")
    ).first()
    total = float(stats["total"] or 1)
    longest = int(stats["longest"] or 1)
    unknown = round(1e6 * math.log(1.0 / total))
    costs = words.select(
        "word", F.round(F.lit(1e6) * F.ln(F.col("freq") / F.lit(total))).cast("bigint").alias("cost")
    )
    return costs, unknown, longest


def _candidates(han_runs: DataFrame, costs: DataFrame, longest: int) -> DataFrame:
    """Every substring of length 1..longest of each run with its lexicon cost (or null)."""
    n = F.char_length("run")
    starts = han_runs.select("run", F.explode(F.sequence(F.lit(0), n - 1)).alias("start"))
    spans = starts.select(
        "run", "start",
        F.explode(
            F.sequence(F.lit(1), F.least(F.lit(longest), F.char_length("run") - F.col("start")))
        ).alias("len"),
    ).withColumn("word", F.expr("substring(run, start + 1, len)"))
    return spans.join(costs, "word", "left")


def _best_pieces(edges: Column, run: Column) -> Column:
    """Right-to-left dynamic program over ``edges`` (start, len, cost), then the walk.

    Every position has at least its one-character edge, so after sorting the edges by start
    (descending) one fold visits each edge once: ``done`` holds the best cut of every later
    position (``done[0]`` is the next one), ``cur`` the best cut found so far at ``pos``.
    The result ``best[i]`` is the best (score, first piece length) from position ``i`` on,
    with ``best[n] = (0, 0)``.
    """
    best = F.expr(
        """
        aggregate(
          reverse(array_sort(edges)),
          named_struct('pos', char_length(run), 'cur', named_struct('score', 0L, 'len', 0),
                       'done', cast(array() as array<struct<score: bigint, len: int>>)),
          (st, e) -> named_struct(
            'pos', e.start,
            'cur', CASE
              WHEN e.start != st.pos
                THEN named_struct('score', e.cost + (CASE WHEN e.len = 1 THEN st.cur.score
                                                     ELSE st.done[e.len - 2].score END),
                                  'len', e.len)
              WHEN e.cost + st.done[e.len - 1].score > st.cur.score
                OR (e.cost + st.done[e.len - 1].score = st.cur.score AND e.len > st.cur.len)
                THEN named_struct('score', e.cost + st.done[e.len - 1].score, 'len', e.len)
              ELSE st.cur END,
            'done', CASE WHEN e.start != st.pos THEN concat(array(st.cur), st.done)
                    ELSE st.done END),
          st -> concat(array(st.cur), st.done))
        """
    )
    walk = F.expr(
        """
        aggregate(
          sequence(0, char_length(run) - 1),
          named_struct('next', 0, 'pieces', cast(array() as array<string>)),
          (st, i) -> CASE WHEN i = st.next
            THEN named_struct('next', i + best[i].len,
                              'pieces', concat(st.pieces, array(substring(run, i + 1, best[i].len))))
            ELSE st END,
          st -> st.pieces)
        """
    )
    return best, walk


def segment_dictionary(run_rows: DataFrame, lexicon: DataFrame, mode: str = BEST) -> DataFrame:
    """``(run, pieces)`` for every distinct run of ``run_rows``.

    Han runs are segmented against the lexicon; other runs are their own single piece.
    Without a lexicon (an empty table) Han runs fall apart into single characters.
    """
    distinct_runs = run_rows.select("run").where(F.col("run").isNotNull()).distinct()
    han = distinct_runs.where(is_han_run(F.col("run")))
    other = distinct_runs.where(~is_han_run(F.col("run"))).select(
        "run", F.array(F.col("run")).alias("pieces")
    )
    costs, unknown, longest = lexicon_costs(lexicon)
    cands = _candidates(han, costs, longest)
    if mode == BEST:
        edges = cands.where((F.col("len") == 1) | F.col("cost").isNotNull()).groupBy("run").agg(
            F.collect_list(
                F.struct(
                    F.col("start").cast("int").alias("start"),
                    F.col("len").cast("int").alias("len"),
                    F.coalesce(F.col("cost"), F.lit(unknown)).cast("bigint").alias("cost"),
                )
            ).alias("edges")
        )
        best, walk = _best_pieces(F.col("edges"), F.col("run"))
        segmented = edges.withColumn("best", best).select("run", walk.alias("pieces"))
    elif mode == ALL:
        words = F.when(
            (F.col("len") >= 2) & F.col("cost").isNotNull(),
            F.struct(F.col("start").cast("int").alias("start"), F.col("len").cast("int").alias("len")),
        )
        grouped = cands.groupBy("run").agg(F.collect_list(words).alias("words"))
        # Characters covered by no word, in one fold over the words sorted by start: ``reach``
        # is the end of the coverage so far, and the gap before each word's start is uncovered.
        singles = F.expr(
            """aggregate(
                 concat(array_sort(words),
                        array(named_struct('start', char_length(run), 'len', 0))),
                 named_struct('reach', 0,
                              'out', cast(array() as array<struct<start: int, len: int>>)),
                 (st, w) -> named_struct(
                   'reach', greatest(st.reach, w.start + w.len),
                   'out', CASE WHEN w.start > st.reach
                     THEN concat(st.out, transform(sequence(st.reach, w.start - 1),
                                                   p -> named_struct('start', p, 'len', 1)))
                     ELSE st.out END),
                 st -> st.out)"""
        )
        ordered = F.array_sort(F.concat(F.col("words"), singles))
        segmented = grouped.select("run", ordered.alias("spans")).select(
            "run",
            F.expr("transform(spans, s -> substring(run, s.start + 1, s.len))").alias("pieces"),
        )
    else:
        raise ValueError(f"unknown segmentation mode {mode!r}")
    return segmented.unionByName(other)


def _regroup(parts: DataFrame, id_cols: list[str]) -> DataFrame:
    """``(*id_cols, run_no, pieces)`` -> ``(*id_cols, tokens)`` in run order; null pieces
    (a document without runs, or a run left with nothing) add no tokens."""
    part = F.when(F.col("pieces").isNotNull(), F.struct("run_no", "pieces"))
    return parts.groupBy(*id_cols).agg(F.array_sort(F.collect_list(part)).alias("_parts")).select(
        *id_cols, F.flatten(F.col("_parts.pieces")).alias("tokens")
    )


def _split_assemble(run_rows: DataFrame, lexicon: DataFrame, mode: str,
                    id_cols: list[str]) -> DataFrame:
    """Only Han runs go through the segmentation dictionary (built once per distinct Han run
    and joined back); other runs are their own single piece."""
    run = F.col("run")
    han = run_rows.where(run.isNotNull() & is_han_run(run))
    han_parts = han.join(segment_dictionary(han, lexicon, mode), "run").select(*id_cols, "run_no", "pieces")
    other_parts = run_rows.where(run.isNull() | ~is_han_run(run)).select(
        *id_cols, "run_no", F.when(run.isNotNull(), F.array(run)).alias("pieces"))
    return _regroup(han_parts.unionByName(other_parts), id_cols)


def _cut_in_place(docs: DataFrame, id_cols: list[str], text: Column, lexicon: DataFrame, mode: str,
                  dropped: list[str], drop_digits: bool) -> DataFrame | None:
    """Tokens of each row by one projection, or None if the lexicon is too large for it."""
    if mode not in (BEST, ALL):
        raise ValueError(f"unknown segmentation mode {mode!r}")
    costs, unknown, _ = lexicon_costs(lexicon)
    words = costs.limit(MAX_SHARED_WORDS + 1).collect()
    if len(words) > MAX_SHARED_WORDS:
        return None
    shared = docs.sparkSession.sparkContext.broadcast(
        ([tuple(w) for w in words if w["word"]], unknown, mode == ALL, frozenset(dropped), drop_digits))

    @F.arrow_udf("array<string>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        segmenter = Segmenter(*shared.value)
        for found, is_han in batches:
            for rows, marks in zip(in_slices(found, TEXTS_AT_ONCE), in_slices(is_han, TEXTS_AT_ONCE)):
                yield pa.array([segmenter.tokens(*row) for row in zip(rows.to_pylist(), marks.to_pylist())],
                               pa.list_(pa.string()))

    with_runs = docs.select(*id_cols, runs(text).alias("_runs"))
    return with_runs.select(
        *id_cols, cut("_runs", F.transform("_runs", is_han_run)).alias("tokens"))


def segment(docs: DataFrame, id_cols: list[str], lexicon: DataFrame, mode: str = BEST,
            text_col: str = "text") -> DataFrame:
    """Segmented tokens per row, ``(*id_cols, tokens)``, in text order."""
    found = _cut_in_place(docs, id_cols, F.col(text_col), lexicon, mode, [], False)
    if found is not None:
        return found
    return _split_assemble(doc_runs(docs, id_cols, text_col), lexicon, mode, id_cols)


def filter_tokens(tokens: DataFrame, id_cols: list[str], stop_words: DataFrame | None,
                  drop_digits: bool) -> DataFrame:
    """Drop stop words and/or all-digit tokens from token arrays; order and repeats stay.

    A row that loses all its tokens stays, with an empty array.
    """
    pos = tokens.select(*id_cols, F.posexplode_outer("tokens").alias("pos", "token"))
    kept, keeps = pos, F.col("token").isNotNull()
    if stop_words is not None:
        sw = stop_words.select(F.col("word").alias("token"), F.lit(True).alias("_stop")).distinct()
        kept = kept.join(sw, "token", "left")
        keeps = keeps & F.col("_stop").isNull()
    if drop_digits:
        keeps = keeps & ~all_digits(F.col("token"))
    part = F.when(keeps, F.struct("pos", "token"))
    return kept.groupBy(*id_cols).agg(F.array_sort(F.collect_list(part)).alias("_t")).select(
        *id_cols, F.col("_t.token").alias("tokens")
    )


def _inline_stop_list(stop_words: DataFrame | None) -> list[str] | None:
    """The distinct stop words when there are few enough to embed in the plan, else None."""
    if stop_words is None:
        return []
    words = stop_words.select("word").where(F.col("word").isNotNull()).distinct()
    # One job: fetching one word more than the limit tells whether the list is too large.
    found = words.limit(MAX_INLINE_STOP_WORDS + 1).collect()
    if len(found) > MAX_INLINE_STOP_WORDS:
        return None
    return [r["word"] for r in found]


def doc_to_tokens(docs: DataFrame, id_cols: list[str], lexicon: DataFrame,
                  stop_words: DataFrame | None, mode: str = BEST,
                  text_col: str = "text") -> DataFrame:
    """The cleaned token list used for training and scoring, ``(*id_cols, tokens)``.

    Per line: delete U+3000, segment, drop stop words and all-digit tokens; lines are joined
    in order. A newline never belongs to a run, so cutting the whole text into runs gives the
    same runs as cutting each line; the line split therefore needs no separate explode.
    A small stop list is applied while cutting; a large one by a join with the tokens.
    """
    stops = _inline_stop_list(stop_words)
    text = remove_chars(F.col(text_col))
    found = _cut_in_place(docs, id_cols, text, lexicon, mode, stops or [], True)
    if found is None:
        cut = segment(docs.select(*id_cols, text.alias("_text")), id_cols, lexicon, mode, "_text")
        return filter_tokens(cut, id_cols, stop_words, True)
    return found if stops is not None else filter_tokens(found, id_cols, stop_words, False)
