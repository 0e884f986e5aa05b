"""Whole-table checks at sf0.01: Spark results against plain-Python and DuckDB references."""

import glob
import os
from collections import Counter

import duckdb
import pytest

from genrekit import jobs
from tests import helpers as H


@pytest.fixture(scope="module")
def inputs(sf001):
    con = duckdb.connect()
    lexicon = dict(con.execute(
        f"SELECT word, sum(freq) FROM read_parquet('{sf001}/lexicon.parquet') GROUP BY word"
    ).fetchall())
    stop = {r[0] for r in con.execute(
        f"SELECT word FROM read_parquet('{sf001}/stop_words.parquet')").fetchall()}
    docs = dict(con.execute(
        f"SELECT path, decode(content) FROM read_parquet('{sf001}/lyric_files.parquet') "
        "WHERE len(string_split(path, '/')) = 3").fetchall())
    return lexicon, stop, docs


def _as_dict(df, key="doc_id", value="tokens"):
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize("mode", ["best", "all"])
def test_segmentation_matches_reference(spark, sf001, inputs, mode):
    lexicon, _, docs = inputs
    query = jobs.segment_best if mode == "best" else jobs.segment_all
    got = _as_dict(query(spark, sf001))
    assert got.keys() == docs.keys()
    bad = [d for d, t in docs.items() if got[d] != H.segment(t, lexicon, mode)]
    assert not bad, bad[:3]


def test_doc_to_tokens_matches_reference(spark, sf001, inputs):
    lexicon, stop, docs = inputs
    got = _as_dict(jobs.doc_to_tokens(spark, sf001))
    bad = [d for d, t in docs.items() if got[d] != H.clean_tokens(t, lexicon, stop)]
    assert not bad, bad[:3]


def test_vocabulary_and_tfidf_match_reference(spark, sf001, inputs):
    lexicon, stop, docs = inputs
    tokens = {d: H.clean_tokens(t, lexicon, stop) for d, t in docs.items()}
    vocab, weights = H.tfidf(tokens)
    got_vocab = {r["token"]: (r["token_id"], r["df"], round(r["idf"], 9))
                 for r in jobs.build_vocabulary(spark, sf001).collect()}
    assert got_vocab == {t: (i, d, round(x, 9)) for t, (i, d, x) in vocab.items()}
    got = {(r["doc_id"], r["token"]): r["weight"] for r in jobs.tfidf_corpus(spark, sf001).collect()}
    assert got.keys() == weights.keys()
    assert max(abs(got[k] - weights[k]) for k in got) < 1e-9
    n_docs = {r["n_docs"] for r in jobs.doc_freq(spark, sf001).collect()}
    assert n_docs == {len(docs)}


def test_bag_of_words_and_encode_agree(spark, sf001, inputs):
    lexicon, stop, docs = inputs
    vocab = {r["token"]: r["token_id"] for r in jobs.vocab_ids(spark, sf001).collect()}
    expected_pos = set()
    expected_bow = Counter()
    for d, t in docs.items():
        for pos, tok in enumerate(H.clean_tokens(t, lexicon, stop)):
            if tok in vocab:
                expected_pos.add((d, pos, vocab[tok]))
                expected_bow[(d, vocab[tok])] += 1
    got_pos = {(r["doc_id"], r["pos"], r["token_id"]) for r in jobs.vocab_encode(spark, sf001).collect()}
    assert got_pos == expected_pos
    got_bow = {(r["doc_id"], r["token_id"]): r["tf"] for r in jobs.bag_of_words(spark, sf001).collect()}
    assert got_bow == dict(expected_bow)


def test_sketch_estimates_within_bounds(spark, sf001, inputs):
    lexicon, stop, docs = inputs
    tokens = {d: H.clean_tokens(t, lexicon, stop) for d, t in docs.items()}
    n = len(tokens)
    df = Counter(t for toks in tokens.values() for t in set(toks))
    est = {r["token"]: r["df_est"] for r in jobs.approx_doc_freq(spark, sf001).collect()}
    assert {t for t, c in df.items() if c >= 0.01 * n} <= est.keys()
    assert all(abs(est[t] - df[t]) <= 0.01 * n for t in est)
    sizes = {r["label"]: r["distinct_est"] for r in jobs.approx_vocab_size(spark, sf001).collect()}
    exact = {None: len(df)}
    for d, toks in tokens.items():
        exact.setdefault(d.split("/")[1], set()).update(toks)
    exact = {k: (v if isinstance(v, int) else len(v)) for k, v in exact.items()}
    assert sizes.keys() == exact.keys()
    assert all(abs(sizes[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


ORACLES = {
    "corpus_scan": jobs.CORPUS_SCAN_SQL,
    "corpus_audit": jobs.CORPUS_AUDIT_SQL,
    "class_counts": jobs.CLASS_COUNTS_SQL,
    "label_catalog": jobs.LABEL_CATALOG_SQL,
    "label_encode": jobs.LABEL_ENCODE_SQL,
    "number_in_label": jobs.NUMBER_IN_LABEL_SQL,
    "holdout_split": jobs.HOLDOUT_SPLIT_SQL,
    "split_lines": jobs.SPLIT_LINES_SQL,
    "remove_chars": jobs.REMOVE_CHARS_SQL,
    "tokenize": jobs.TOKENIZE_SQL,
    "stopwords_scan": jobs.STOPWORDS_SCAN_SQL,
    "batch_input_scan": jobs.BATCH_INPUT_SCAN_SQL,
    "seed_expand": jobs.SEED_EXPAND_SQL,
    "latest_song_pages": jobs.LATEST_SONG_PAGES_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{tables}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    expected = Counter(tuple(_norm(x) for x in r) for r in con.execute(ORACLES[name]).fetchall())
    got = Counter(tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, tables).collect())
    assert got == expected
