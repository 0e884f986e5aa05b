"""The ready-to-run jobs over tables with nulls, repeated rows and repeated keys, column by column."""

import hashlib
import posixpath
import re
import zlib
from collections import Counter, defaultdict

import pytest
import regex

from genrekit.llm import queries
from tests.llm import test_operators as plain

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark, odd):
    return spark.read.parquet(f"{odd}/documents.parquet").collect()


def _bag(rows):
    return Counter(map(tuple, rows))


def _fold(doc_id, folds):
    return -1 if doc_id is None else zlib.crc32(str(doc_id).encode()) % folds


def test_language_of_every_document(spark, odd, docs):
    rows = queries.predict_language(spark, odd)
    assert rows.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    rows = rows.collect()
    assert _bag((r["doc_id"], r["held_out"]) for r in rows) == _bag((d["doc_id"], _fold(d["doc_id"], 4) == 2) for d in docs)
    assert all(0 <= r["score"] <= 1 for r in rows)
    silent = [d for d in docs if not regex.search(r"\p{L}", d["text"] or "")]
    assert sum(r["lang_pred"] == "und" for r in rows) == len(silent)


def test_mix_of_every_document(spark, odd, docs):
    rows = queries.mix_sources(spark, odd).collect()
    sizes, size_of = Counter(), []
    for d in docs:
        n = len(WORD.findall(d["text"] or ""))
        sizes[d["source"]] += n
        size_of.append((d["doc_id"], n, d["source"]))
    targets = plain._targets(sizes)
    expected = Counter((i, n, sizes[s], round(targets[s], 3)) for i, n, s in size_of)
    assert Counter((r["doc_id"], r["size"], r["source_size"], round(r["target"], 3)) for r in rows) == expected
    assert all(r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in rows)


def test_toxicity_of_every_document(spark, odd, docs):
    rows = queries.score_toxicity(spark, odd).collect()
    assert _bag((r["doc_id"], r["held_out"]) for r in rows) == _bag(
        (d["doc_id"], _fold(d["doc_id"], 5) == 0) for d in docs)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)


def test_quality_score_of_every_document(spark, odd, docs):
    rows = queries.score_quality(spark, odd).collect()
    assert _bag((r["doc_id"], r["held_out"]) for r in rows) == _bag(
        (d["doc_id"], _fold(d["doc_id"], 5) == 0) for d in docs)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)


def test_personal_data_of_every_document(spark, odd, docs):
    kinds, expected = ["email", "ip", "card", "phone"], []
    for d in docs:
        spans = plain._plain_spans(d["text"])
        listed = [f"{kinds[rank]}:{start}:{end}" for start, rank, end in spans]
        expected.append((d["doc_id"], *[sum(s[1] == k for s in spans) for k in range(4)],
                         hashlib.sha256(",".join(listed).encode()).hexdigest()))
    rows = queries.personal_data(spark, odd).collect()
    assert _bag(r[:6] for r in rows) == _bag(expected)
    for r in rows:
        base = [s for s in r["spans"].split(",") if s and not s.startswith("term:")]
        assert hashlib.sha256(",".join(base).encode()).hexdigest() == r["base_sha256"]


def test_quality_rules_of_every_document(spark, odd, docs):
    expected = []
    for d in docs:
        counts = plain._plain_counts(d["text"])
        expected.append((d["doc_id"], *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0]))
    rows = queries.check_quality(spark, odd).collect()
    assert _bag(r[:7] for r in rows) == _bag(expected)
    assert not any(r["kept"] and r["base_failed"] for r in rows) and any(r["kept"] for r in rows)


def test_shard_of_every_document(spark, odd, docs):
    rows = queries.shard_documents(spark, odd).collect()
    texts = [(d["doc_id"], (d["text"] or "").encode()) for d in docs]
    assert _bag(r[:4] for r in rows) == _bag((i, len(t) + 1, zlib.crc32(t), "rows") for i, t in texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_text_of_every_page(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").collect()
    rows = queries.page_texts(spark, odd).collect()
    assert _bag((r["page_id"], r["url"]) for r in rows) == _bag((p["page_id"], p["url"]) for p in pages)
    assert all(r["n_chars"] == len(r["text"]) and r["text"] == " ".join(r["text"].split()) for r in rows)


def test_near_copies_of_every_document(spark, odd, docs):
    prints = [(d["doc_id"], plain._plain_fingerprint(d["text"])) for d in docs]
    values = sorted({p for _, p in prints})
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if (a ^ b).bit_count() <= 3:
                root[top(b)] = top(a)
    smallest = {}
    for doc_id, value in prints:
        if doc_id is not None:
            smallest[top(value)] = min(smallest.get(top(value), doc_id), doc_id)
    expected = _bag((i, f"{v:016x}", smallest.get(top(v))) for i, v in prints)
    assert _bag(queries.near_copies(spark, odd).collect()) == expected


def test_leaks_are_rows_of_both_tables(spark, odd, docs):
    rows = queries.benchmark_leaks(spark, odd).collect()
    items = {r["item_id"]: r["text"] for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()}
    held = {(d["doc_id"], i) for d in docs for i, text in items.items() if text and d["text"] and text in d["text"]}
    assert held and held <= {(r["doc_id"], r["item_id"]) for r in rows}
