"""Topic model and classifier: NumPy checks, laws of training, storage and scoring."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from genrekit import jobs
from genrekit.operators import lsi
from genrekit.operators import split as S
from genrekit.operators import tokens as TK
from genrekit.operators import vocab as V
from genrekit.operators.ordering import store
from genrekit.plans import train as TR

SMALL = [
    ("0", "old", "song moon moon sword"), ("1", "old", "song moon sword sword"),
    ("2", "old", "song moon sword rare"), ("3", "old", "song moon sword 2018"),
    ("4", "old", "song moon sword love the"), ("5", "pop", "song love love baby"),
    ("6", "pop", "song love baby baby"), ("7", "pop", "song love baby rare"),
    ("8", "pop", "song love baby rare"), ("9", "pop", "song baby rare"),
]


@pytest.fixture(scope="module")
def small(spark):
    docs = spark.createDataFrame(SMALL, "doc_id string, label string, text string")
    lex = spark.createDataFrame([], "word string, freq bigint")
    stops = spark.createDataFrame([("the",)], "word string")
    tokens = TK.doc_to_tokens(docs, ["doc_id", "label"], lex, stops)
    vocab = V.build_vocabulary(tokens, docs.count())
    return docs, tokens, vocab


def test_small_vocabulary_and_weights(small):
    _, tokens, vocab = small
    got = {r["token"]: (r["token_id"], r["df"], round(r["idf"], 6)) for r in vocab.collect()}
    assert got == {"baby": (0, 5, 1.0), "love": (1, 5, 1.0), "moon": (2, 5, 1.0),
                   "song": (3, 10, 0.0), "sword": (4, 5, 1.0)}
    w = {(r["doc_id"], r["token_id"]): round(r["weight"], 6)
         for r in V.tfidf(tokens, vocab, ["doc_id"]).collect()}
    assert w[("0", 2)] == 0.894427 and w[("0", 4)] == 0.447214
    assert w[("9", 0)] == 1.0 and ("9", 3) not in w


def test_small_lsi_rank_and_features(small):
    _, tokens, vocab = small
    weights = V.tfidf(tokens, vocab, ["doc_id"])
    basis, sigma = lsi.fit(weights, k=50)
    assert np.allclose(sigma, [2.190890, 2.049390, 0.894427, 0.447214], atol=1e-6)
    feats = {r["doc_id"]: r["features"] for r in
             lsi.project(weights, basis, len(sigma), ["doc_id"], rows=tokens).collect()}
    assert np.allclose(np.abs(feats["0"][:2]), [0.670820, 0.664211], atol=1e-5)
    assert np.allclose(np.abs(feats["9"][:2]), [0.5, 0.594089], atol=1e-5)
    energy = sum(np.square(f) for f in feats.values())
    assert np.allclose(energy, np.square(sigma), rtol=1e-6)


def test_lsi_fit_matches_numpy(spark, sf001):
    tokens, vocab = jobs._vocabulary(spark, sf001)
    rows = V.tfidf(tokens, vocab, ["doc_id"]).collect()
    ids = {d: i for i, d in enumerate(sorted({r["doc_id"] for r in rows}))}
    a = np.zeros((len(ids), vocab.count()))
    for r in rows:
        a[ids[r["doc_id"]], r["token_id"]] = r["weight"]
    exact = np.linalg.svd(a, compute_uv=False)[:50]
    got = sorted((r["topic"], r["sigma"], r["energy"]) for r in jobs.lsi_fit(spark, sf001).collect())
    sigma = np.array([g[1] for g in got])
    assert len(sigma) == 50
    assert np.max(np.abs(sigma - exact) / exact) < 1e-4
    assert np.allclose([g[2] for g in got], exact ** 2 / np.square(a).sum(), rtol=1e-4)


@pytest.fixture(scope="module")
def trained(spark, sf001, scratch):
    docs, lex, sw = jobs._training_inputs(spark, sf001)
    root = os.path.join(scratch, "train-model")
    result = TR.train(spark, docs, lex, sw, root, TR.TrainParams(), "test-input")
    return docs, lex, sw, root, result


def test_training_laws(spark, trained):
    docs, _, _, _, result = trained
    metrics = {r["split"]: r for r in result.metrics.collect()}
    assert set(metrics) == {"train", "test"}
    assert sum(m["n"] for m in metrics.values()) == docs.count()
    from genrekit.operators.split import holdout_split

    test_docs = holdout_split(docs.select("doc_id", "label")).where(F.col("split") == "test")
    counts = [r["count"] for r in test_docs.groupBy("label").count().collect()]
    majority_error = 1 - max(counts) / sum(counts)
    assert metrics["test"]["err_ratio"] < majority_error
    for m in metrics.values():
        assert m["err_ratio"] == pytest.approx(m["err_count"] / m["n"])


def test_resume_reuses_complete_stages(spark, trained):
    docs, lex, sw, root, result = trained
    again = TR.train(spark, docs, lex, sw, root, TR.TrainParams(), "test-input")
    assert again.reused == list(TR.STAGES)
    assert sorted(map(tuple, again.metrics.collect())) == sorted(map(tuple, result.metrics.collect()))


def test_too_few_labels_fails_clearly(spark, scratch):
    docs = spark.createDataFrame([(str(i), "only", "song moon") for i in range(20)],
                                 "doc_id string, label string, text string")
    lex = spark.createDataFrame([], "word string, freq bigint")
    stops = spark.createDataFrame([], "word string")
    with pytest.raises(ValueError, match="at least two labels"):
        TR.train(spark, docs, lex, stops, os.path.join(scratch, "one-label"), TR.TrainParams(min_df=1))


def _objective_gradient(x, labels, cls, w, b, c=1.0):
    xt = np.hstack([x, np.ones((len(x), 1))])
    y = np.where(labels == cls, 1.0, -1.0)
    wt = np.append(w, b)
    margin = np.maximum(1 - y * (xt @ wt), 0)
    return wt - 2 * c * (margin * y) @ xt


def _random_weights(spark, shape, entries):
    """A sparse random matrix, dense and as a table of weights."""
    random = np.random.default_rng(3)
    dense = np.zeros(shape)
    dense[random.integers(0, shape[0], entries), random.integers(0, shape[1], entries)] = random.random(entries)
    rows = [(str(d), int(t), float(dense[d, t])) for d, t in zip(*np.nonzero(dense))]
    return dense, spark.createDataFrame(rows, "doc_id string, token_id int, weight double")


def test_lsi_fit_that_does_not_settle_fails(spark):
    _, weights = _random_weights(spark, (300, 400), 4000)
    with pytest.raises(RuntimeError, match="not settled"):
        lsi.fit(weights, k=5, oversample=2, max_passes=2)


def test_weights_of_the_train_split_are_picked_where_they_lie(spark, small, tmp_path, monkeypatch, capsys):
    docs, _, _ = small
    lexicon = spark.createDataFrame([], "word string, freq bigint")
    fitted = []

    def seen(weights, *_):
        capsys.readouterr()
        weights.explain()
        fitted.extend([capsys.readouterr().out, {r["doc_id"] for r in weights.collect()}])
        raise InterruptedError

    monkeypatch.setattr(lsi, "fit", seen)
    with pytest.raises(InterruptedError):
        TR.train(spark, docs, lexicon, spark.createDataFrame([("the",)], "word string"), str(tmp_path),
                 TR.TrainParams(min_df=2, train_fraction=0.5, fit_on="train"))
    plan, ids = fitted
    assert "Join" not in plan and "Exchange" not in plan
    train = {r["doc_id"] for r in S.holdout_split(docs, train_fraction=0.5).where("split = 'train'").collect()}
    assert ids == train and len(ids) < len(SMALL)


def test_lsi_of_no_weights(small):
    _, tokens, vocab = small
    basis, sigma = lsi.fit(V.tfidf(tokens, vocab, ["doc_id"]).where("false"))
    assert len(sigma) == 0 and basis.count() == 0


@pytest.mark.parametrize("shape", [(1500, 2500), (3000, 400)])
def test_lsi_over_several_blocks(spark, monkeypatch, shape):
    """Blocks that share tokens, and several ranges of tokens, give the dense matrix's values."""
    monkeypatch.setattr(lsi, "BLOCK_ENTRIES", 1000)
    monkeypatch.setattr(lsi, "ENTRIES_AT_ONCE", 300)
    dense, weights = _random_weights(spark, shape, 9000)
    basis, sigma = lsi.fit(weights, k=5)
    assert np.allclose(sigma, np.linalg.svd(dense, compute_uv=False)[:5], rtol=1e-5)
    loadings = np.zeros((shape[1], 5))
    for row in basis.collect():
        loadings[row["token_id"]] = row["loadings"]
    assert np.allclose(loadings.T @ loadings, np.eye(5), atol=1e-6)
    assert np.allclose(np.linalg.norm(dense @ loadings, axis=0), sigma, rtol=1e-5)


def test_projection_without_broadcast_matches(small, monkeypatch, capsys):
    """A basis too large to broadcast is joined by a shuffle; the features are the same."""
    _, tokens, vocab = small
    weights = V.tfidf(tokens, vocab, ["doc_id"])
    basis, sigma = lsi.fit(weights, k=50)

    def features():
        rows = lsi.project(weights, basis, len(sigma), ["doc_id"], rows=tokens).collect()
        return {r["doc_id"]: r["features"] for r in rows}

    broadcast = features()
    monkeypatch.setattr(lsi, "BROADCAST_LIMIT_BYTES", 0)
    spark = weights.sparkSession
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        lsi.project(weights, basis, len(sigma), ["doc_id"]).explain()
        assert "SortMergeJoin" in capsys.readouterr().out
        shuffled = features()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert broadcast.keys() == shuffled.keys()
    for doc, values in broadcast.items():
        assert np.allclose(values, shuffled[doc], atol=1e-12)


def test_large_vectors_stay_in_tables_with_the_same_topics(spark, monkeypatch):
    monkeypatch.setattr(lsi, "BLOCK_ENTRIES", 1000)
    dense, weights = _random_weights(spark, (600, 300), 5000)
    shared = lsi.fit(weights, k=5)[1]
    monkeypatch.setattr(lsi, "SHARED_BYTES", 0)
    assert np.allclose(lsi.fit(weights, k=5)[1], shared, rtol=1e-5)


def test_neighbouring_weights_are_added_up_before_they_move(spark):
    weights = spark.range(0, 3000, 1, 1).select(
        F.when(F.col("id") >= 1000, (F.col("id") / 1000).cast("int").cast("string")).alias("doc_id"),
        (F.col("id") % 7).cast("int").alias("token_id"), F.lit(1.0).alias("weight"))
    basis = spark.createDataFrame([(t, [1.0, float(t)]) for t in range(5)], lsi.BASIS)
    parts = lsi._partial_features(weights, basis, 5, 2, ["doc_id"])
    assert parts.count() == 3
    found = {r["doc_id"]: r["features"] for r in lsi.project(weights, basis, 2, ["doc_id"]).collect()}
    for doc, start in ((None, 0), ("1", 1000), ("2", 2000)):
        tokens = [i % 7 for i in range(start, start + 1000) if i % 7 < 5]
        assert found[doc] == [len(tokens), sum(tokens)]


def test_each_text_moves_once_for_its_weights(small, capsys):
    _, tokens, vocab = small
    tokens, vocab = store(tokens), store(vocab)
    capsys.readouterr()
    V.tfidf(tokens, vocab, ["doc_id"]).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_weights_of_a_document_are_packed_before_they_move(spark):
    entries = spark.range(0, 3000, 1, 1).select(
        (F.col("id") / 1000).cast("int").cast("string").alias("doc"),
        (F.col("id") % 1000).cast("int").alias("token_id"), F.lit(0.5).alias("weight"))
    rows = entries.mapInArrow(lsi._by_document, "doc string, tokens binary, weights binary").collect()
    assert [(r["doc"], len(r["tokens"]), len(r["weights"])) for r in rows] == [
        (doc, 4000, 8000) for doc in "012"]


def test_data_moved_for_a_large_vocabulary_does_not_grow_with_the_documents(spark, monkeypatch):
    """Vectors that don't fit into a task as a whole are worked on by parts: a sum from each task, not each block."""
    monkeypatch.setattr(lsi, "BLOCK_ENTRIES", 100)
    dense, weights = _random_weights(spark, (600, 300), 5000)
    monkeypatch.setattr(lsi, "SHARED_BYTES", 300 * 8 * 40)
    moved, by_token = [], lsi._by_token

    def counted(parts):
        moved.append(parts.count())
        return by_token(parts)

    monkeypatch.setattr(lsi, "_by_token", counted)
    sigma = lsi.fit(weights, k=5)[1]
    assert np.allclose(sigma, np.linalg.svd(dense, compute_uv=False)[:5], rtol=1e-5)
    assert max(moved) <= 300 * spark.sparkContext.defaultParallelism
