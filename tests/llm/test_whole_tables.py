"""Quality by neighbours, hard negatives and Merkle manifests against plain versions.

All rows that are not read from stored tables are made up for the tests.
"""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from genrekit.llm import hard_negatives, merkle, quality_classifier, queries


def _sorted(rows):
    return sorted(map(tuple, rows), key=str)


# ---- Merkle manifest ----------------------------------------------------------------------

def _digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain_tree(nodes, fan_in):
    """The root, and for each node the runs that it passes through: before it, after it."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        upper, held = [], []
        for start in range(0, len(nodes), fan_in):
            run = nodes[start:start + fan_in]
            for j, leaves in enumerate(below[start:start + fan_in]):
                for leaf in leaves:
                    proofs[leaf].append((run[:j], run[j + 1:]))
            upper.append(_digest(run))
            held.append(sum(below[start:start + fan_in], []))
        nodes, below = upper, held
    return nodes[0], proofs


@pytest.mark.parametrize("fan_in, block", [(2, 4096), (2, 4), (3, 9)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fan_in, block):
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", block)
    rows = [(i if i % 9 else None, "big" if i < 70 else None if i < 75 else f"l{i}") for i in range(78)]
    rows += [(5, "big"), (5, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string").withColumn("root", F.lit("old"))
    leaves = docs.withColumn("leaf", merkle.digest_of_fields(F.col("doc_id"), F.col("lang")))
    got = merkle.build_manifest(leaves, "leaf", "lang", ["doc_id"], fan_in)
    assert got.columns == ["doc_id", "lang", "leaf", "subroot", "root", "proof"]

    def leaf(row):
        return _digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda name: (name is not None, name or ""))
    for own in groups.values():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = [_plain_tree([leaf(r) for r in groups[name]], fan_in) for name in names]
    root, upper = _plain_tree([subroot for subroot, _ in trees], fan_in)
    expected = [
        (*row, leaf(row), subroot, root, ["".join([*a, "*", *b]) for a, b in proof + above])
        for name, (subroot, proofs), above in zip(names, trees, upper) for row, proof in zip(groups[name], proofs)]
    assert _sorted(got.collect()) == _sorted(expected)
    folded = got.select(merkle.fold(F.col("leaf"), F.col("proof")).alias("f"),
                        merkle.fold(F.sha2("leaf", 256), F.col("proof")).alias("wrong")).collect()
    assert {r["f"] for r in folded} == {root} and root not in {r["wrong"] for r in folded}
    assert merkle.build_manifest(leaves.limit(0), "leaf", "lang", ["doc_id"]).count() == 0


def test_manifest_of_documents(spark, odd):
    rows = queries.dataset_manifest(spark, odd).collect()
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    changed = documents.where("crc32(CAST(CAST(doc_id AS string) AS binary)) % 7 = 0 AND n_chars IS NOT NULL")
    assert len(rows) == documents.count() and len({r["root"] for r in rows}) == 1
    assert sum(not r["verified"] for r in rows) == changed.count() > 0
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in rows)


# ---- hard negatives -----------------------------------------------------------------------

def _plain_negatives(rows, is_anchor, positives=5, negatives=10, percent=(30, 90)):
    rows = [(i, label, np.floor(256 * np.array(v, float))) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for *_, v in rows)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.stack([np.pad(v, (0, width - len(v))) for *_, v in rows])
    out = []
    for a in range(len(rows)):
        if not is_anchor(ids[a]):
            continue
        scores = (vectors @ vectors[a]).astype(int)
        order = np.lexsort((ids, -scores))
        alike = [i for i in order if i != a and labels[i] == labels[a]][:positives]
        for p in alike:
            fits = [n for n in order if labels[n] != labels[a]
                    and percent[0] * scores[p] <= 100 * scores[n] <= percent[1] * scores[p]]
            out += [(int(ids[a]), int(ids[p]), rank, int(ids[n]), int(scores[p]), int(scores[n]))
                    for rank, n in enumerate(fits[:negatives], 1)]
    return _sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    """Over several cells, with ties, copies, short and unusable vectors."""
    monkeypatch.setattr(hard_negatives, "VECTORS_IN_CELL", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_CELL", 7)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 20))
    rows = [(i, int(i % 4), (centres[(i + i % 3) % 4] + rng.normal(size=20) / 2).round(1).tolist())
            for i in range(400)]
    rows += [(1000 + i, i % 4, rows[i][2]) for i in range(40)] + [rows[8], rows[20]]
    rows += [(900, None, rows[0][2]), (901, 1, None), (902, 1, [None] * 20), (903, 1, [float("nan")] * 20),
             (904, 2, [float("inf")] * 20), (None, 1, rows[0][2]), (905, 1, [3.0] * 5), (910, 2, [])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn(
        "score", F.lit("x")).withColumn("parts", F.lit(0))
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert _sorted(found.collect()) == _plain_negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_hard_negatives_of_stored_vectors(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    rows = [(r["vec_id"], r["label"] if r["label"] is None or r["vec_id"] % 7 else (r["label"] + 1) % 10,
             r["embedding"]) for r in table]
    found = _sorted(queries.hard_negatives(spark, odd).collect())
    assert found == _plain_negatives(rows, lambda i: i % 100 == 0) and found


# ---- quality ------------------------------------------------------------------------------

def test_quality_of_held_out_texts(spark, data_root):
    scored = queries.score_quality(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert rows.predicted[rows.quality == 1].mean() > 0.97
    assert rows.predicted[rows.quality == 0].mean() < 0.2


def test_quality_votes_equal_plain_ones(spark):
    rng = np.random.default_rng(4)
    good = [" ".join(rng.choice("the old mill stands by a slow river".split(), 12)) for _ in range(30)]
    bad = [" ".join(rng.choice("BUY NOW!! cheap$$ pills** WOW!!".split(), 9)) for _ in range(20)]
    rows = list(enumerate([*good, *bad, None, "", "?", "mill " * 30_000, good[0], good[0]]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("quality", F.lit("x"))
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(50)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    model = quality_classifier.fit_quality(docs, labels)
    got = {r["doc_id"]: r["quality"] for r in quality_classifier.with_quality(docs, model).collect()}
    terms = quality_classifier._Terms(model.terms)
    vectors = model.project([text or "" for _, text in rows], terms)
    for (i, _), vector in zip(rows, vectors):
        alike = model.vectors @ vector
        nearest = np.argsort(-alike, kind="stable")[:quality_classifier.NEIGHBOURS]
        votes = np.maximum(alike[nearest], 0) * model.votes[nearest]
        expected = (votes * model.good[nearest]).sum() / votes.sum() if votes.sum() else 0.6
        assert got[i] == pytest.approx(expected, abs=0.05)
    assert min(got[i] for i in range(30)) > 0.8 and max(got[i] for i in range(30, 50)) < 0.3
    assert quality_classifier.fit_quality(docs, labels.limit(0)) is None
    assert quality_classifier.with_quality(docs.limit(0), model).count() == 0
