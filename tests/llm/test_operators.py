"""The training-data operators against brute force, exact inverses and held-out rows.

All texts here are made up for the tests, personal data and licences included.
"""

import itertools
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from genrekit.llm import components, decontamination, html_blocks, html_text, language_id
from genrekit.llm import mixing, pii, quality_rules, sharding, simhash_dedup, toxicity

DOCS = "doc_id long, text string, source string"
ODD_TEXTS = [None, "", " \n\t", "word", "..!!", "é" * 3000, "a b c " * 20000, "a b c", "a b c"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and repeated ids, null, empty and very long texts, repeated rows, a clashing name."""
    rows = [(i if i % 4 else None, t, "s" if i % 2 else None) for i, t in enumerate(ODD_TEXTS)]
    rows += [(5, "a b c", "s"), (5, "a b c", "s")]
    return spark.createDataFrame(rows, DOCS).withColumn("count", F.lit(1)).withColumn("n", F.lit("x"))


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


# ---- near copies ------------------------------------------------------------------------

def _plain_fingerprint(text):
    words = [w.decode() for w in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_the_definition(documents):
    for row in documents.select("text").limit(60).collect():
        assert simhash_dedup.fingerprint(row["text"]) % 2**64 == _plain_fingerprint(row["text"])


@pytest.mark.parametrize("max_bits", [1, 3, 4])
def test_links_equal_all_pairs(spark, max_bits):
    rng = np.random.default_rng(3)
    centres = rng.integers(-2**63, 2**63 - 1, 12)
    values = {0, -1}
    for c in centres.tolist():
        for _ in range(12):
            flips = rng.choice(64, rng.integers(0, 5), replace=False)
            values.add(int(np.int64(np.uint64(c % 2**64) ^ np.uint64(sum(1 << int(b) for b in flips)))))
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = sorted(map(tuple, simhash_dedup.fingerprint_links(prints, max_bits).collect()))
    expected = sorted((a, b) for a, b in itertools.combinations(sorted(values), 2)
                      if ((a ^ b) % 2**64).bit_count() <= max_bits)
    assert found == expected and expected


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 1)]
    found = dict(components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_near_copies_of_odd_rows(spark, odd_docs):
    groups = simhash_dedup.near_copy_groups(odd_docs)
    assert groups.count() == odd_docs.count()
    kept = simhash_dedup.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.where(F.col("text") == "a b c").count() == 1
    assert simhash_dedup.near_copy_groups(odd_docs.limit(0)).count() == 0


# ---- shards -----------------------------------------------------------------------------

def test_permutation_is_a_bijection_with_an_inverse():
    for n in (1, 2, 3, 1000, 4097):
        places = sharding.permute(np.arange(n), n)
        assert sorted(places) == list(range(n))
        assert (sharding.permute(places, n, inverse=True) == np.arange(n)).all()


def test_shards_are_even_and_gapless(odd_docs):
    placed = sharding.assign_shards(odd_docs, ["doc_id", "text"], shards=4)
    again = sharding.assign_shards(odd_docs, ["doc_id", "text"], shards=4)
    slots = defaultdict(list)
    for row in placed.collect():
        slots[row["shard"]].append(row["slot"])
    assert sorted(len(s) for s in slots.values()) == [2, 3, 3, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(str, placed.collect())) == sorted(map(str, again.collect()))
    assert sharding.assign_shards(odd_docs.limit(0), ["doc_id"]).count() == 0


# ---- mixing -----------------------------------------------------------------------------

def _targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in capped)
        free = [s for s in names if s not in capped]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return share | {s: most * sizes[s] for s in capped}
        capped |= over


def test_mix_meets_its_targets(documents):
    hot = documents.withColumn("source", F.when(F.col("doc_id") % 3 == 0, "src0").when(
        F.col("doc_id") % 11 > 0, F.col("source")))
    rows = mixing.plan_mix(hot).collect()
    assert len(rows) == hot.count()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= mixing.MOST_COPIES
    expected = _targets(sizes)
    for source, words in target.items():
        assert words == pytest.approx(expected[source])
        assert abs(taken[source] - words) < 0.05 * words
    assert sorted(map(str, rows)) == sorted(map(str, mixing.plan_mix(hot).collect()))


def test_mix_of_odd_rows(odd_docs):
    plan = mixing.plan_mix(odd_docs)
    assert plan.count() == odd_docs.count()
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.count() == plan.agg(F.sum("copies")).first()[0]
    assert mixing.plan_mix(odd_docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_mixed_one_by_one(spark):
    ids = F.when(F.col("id") % 3 == 0, F.lit(None)).when(F.col("id") % 3 == 1, 7).otherwise(F.col("id"))
    docs = spark.range(600).select(
        ids.alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 2).alias("source"),
        F.concat(F.lit("a b c d "), (F.col("id") % 200).cast("string")).alias("text"))
    rows = mixing.plan_mix(docs).collect()
    taken = defaultdict(int)
    for r in rows:
        taken[r["source"]] += r["size"] * r["copies"]
    assert len(rows) == 600
    assert all(abs(taken[r["source"]] - r["target"]) <= 5 for r in rows)
    mixed = mixing.mix(docs).groupBy("source").count().collect()
    assert {r["source"]: 5 * r["count"] for r in mixed} == taken


# ---- benchmark items --------------------------------------------------------------------

ITEM = "A farmer has 12 cows and Paul buys 5 cows for 300 euros. How many cows are left after 12 days?"


def test_changed_values_are_found_only_if_consistent(spark):
    benchmark = spark.createDataFrame([(1, ITEM), (2, "too short"), (3, None)], "item_id long, text string")
    other = ITEM.replace("12", "40").replace("Paul", "Mary").replace("300", "7")
    mixed = ITEM.replace("12", "40", 1)  # one 12 stays, so the same value stands for two
    docs = spark.createDataFrame([
        (1, f"Start. {ITEM} End."), (2, f"Some words first. {other}"), (3, mixed), (4, None), (5, ""),
        (6, "A farmer has nothing to say about this and goes home."), (None, ITEM.upper()),
    ], "doc_id long, text string")
    found = {r["doc_id"]: r["changed_values"] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found[1] is False and found[2] is True
    assert not {3, 4, 5, 6} & set(found)
    clean = decontamination.drop_leaks(docs, benchmark)
    assert {3, 4, 5, 6} <= {r["doc_id"] for r in clean.collect()}
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_only_windows_near_each_other_make_a_match(spark):
    item = "Which river is one of the most polluted in Asia at the end of the century?"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    phrases = ["This is one of the most read books.", "We met at the end of the road."]
    longer = item.replace("polluted", "badly polluted")
    docs = spark.createDataFrame([
        (1, (" nothing to see here" * 50).join(phrases)), (2, f"{phrases[0]} {item}"), (3, longer),
        (None, phrases[0]), (None, phrases[1]), (None, item),
    ], "doc_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {r["doc_id"] for r in found} == {2, 3, None}
    kept = decontamination.drop_leaks(docs, benchmark).collect()
    assert sorted(r["text"] for r in kept if r["doc_id"] is None) == sorted(phrases)
    assert {r["doc_id"] for r in kept} == {1, None}


def test_items_rich_in_values_are_found(spark):
    values = "Anna has 12 kg, Ben has 7 kg, Tom has 9 kg."
    places = "They lived in Rome in winter and in Paris in May."
    benchmark = spark.createDataFrame([(1, values), (2, places)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"It says: {values} So it goes."), (2, "Mary has 3 kg, Sam has 4 kg, Lea has 8 kg."),
        (3, places.replace("Rome", "Oslo")), (4, "The rope is 12 in long."),
    ], "doc_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["changed_values"]) for r in found} == {(1, 1, False), (3, 2, True)}


def test_names_that_open_sentences_and_short_items(spark):
    story = "Tom has 5 apples. Ann has 3 apples. Bob has 9 apples. Who has most?"
    benchmark = spark.createDataFrame([(1, story), (2, "Name a noble gas.")], "item_id long, text string")
    other = story.replace("Tom", "Eve").replace("Ann", "Lea").replace("Bob", "Max").replace("5", "7")
    docs = spark.createDataFrame([
        (1, f"Read this. {other} Good luck."), (2, "name a noble gas"), (3, "He can name a noble gas."),
        (4, story), (4, story)], "doc_id long, text string").withColumn("item_id", F.lit("x"))
    found = {(r["doc_id"], r["item_id"], r["changed_values"])
             for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1, True), (2, 2, False), (4, 1, False)}
    assert [r["doc_id"] for r in decontamination.drop_leaks(docs, benchmark).collect()] == [3]


def test_phrases_of_many_items_meet_none_without_more(spark):
    items = [(i, f"Which of the following is the {w} {w}est {w}ing thing about {w}s and {w}ish {w}ous men?")
             for i, w in enumerate("abcdefghij")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(0, "which of the following is the way to go " * 500), (1, items[3][1])],
                                 "doc_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 3)]


# ---- language ---------------------------------------------------------------------------

def test_best_path_equals_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(40):
        lengths = rng.integers(0, 5, 4)
        scores = 3 * rng.normal(size=(lengths.sum(), 3))
        path, end = language_id.best_path(scores, lengths, 2.0), 0
        for n in lengths:
            start, end = end, end + n
            def value(labels, start=start):
                changes = sum(a != b for a, b in zip(labels, labels[1:]))
                return sum(scores[start + i, x] for i, x in enumerate(labels)) - 2.0 * changes
            if n:
                best = max(map(value, itertools.product(range(3), repeat=int(n))))
                assert value(path[start:end]) == pytest.approx(best)


def test_languages_are_found_once_for_a_filter_on_them(spark, documents):
    found = language_id.with_language(documents, language_id.fit_languages(documents))
    plan = found.where(F.col("language.lang") != "und")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_language_of_held_out_and_mixed_texts(spark, documents, odd_docs):
    held_out = F.col("doc_id") % 4 == 1
    model = language_id.fit_languages(documents.where(~held_out))
    rows = language_id.with_language(documents.where(held_out), model).select("lang", "language.*").toPandas()
    rows.columns = ["truth", "lang", "score", "spans"]
    assert (rows.truth == rows.lang).mean() > 0.97
    odd = language_id.with_language(odd_docs, model).select("text", "language.lang").collect()
    assert len(odd) == odd_docs.count()
    assert {r["lang"] for r in odd if not re.search("[a-zé]", r["text"] or "")} == {"und"}
    numbers = spark.createDataFrame([(1, "½ ² ① 12 Ⅷ")], "doc_id long, text string")
    assert language_id.with_language(numbers, model).first()["language"]["lang"] == "und"
    two = [documents.where(F.col("lang") == lang).orderBy("doc_id").first()["text"] for lang in ("en", "de")]
    both = spark.createDataFrame([(1, " ".join(two))], "doc_id long, text string")
    spans = language_id.with_language(both, model).first()["language"]["spans"]
    assert {"en", "de"} <= {s["lang"] for s in spans}
    nothing = language_id.fit_languages(documents.limit(0))
    assert {r[0] for r in language_id.with_language(odd_docs, nothing).select("language.lang").collect()} == {"und"}


# ---- toxicity ---------------------------------------------------------------------------

def test_toxicity_on_held_out_rows(odd_docs, spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet")
                         for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 1
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    rows = toxicity.with_toxicity(documents.join(labels, "doc_id").where(held_out), model).toPandas()
    toxic, plain = rows.toxicity[rows.toxic == 1], rows.toxicity[rows.toxic == 0]
    better = (toxic.to_numpy()[:, None] > plain.to_numpy()[None, :]).mean()
    assert better > 0.93
    assert (plain < 0.5).mean() > 0.95 and (toxic >= 0.5).mean() > 0.85
    odd = toxicity.with_toxicity(odd_docs, model).collect()
    assert all(0 <= r["toxicity"] <= 1 for r in odd) and len(odd) == odd_docs.count()
    assert toxicity.fit_toxicity(documents, labels.limit(0)) is None


def test_rare_expressions_follow_from_the_letters_of_others(spark):
    """Each made-up slur stands in one text only, so only its beginning can give it away."""
    rng = np.random.default_rng(5)
    ends = ["".join(rng.choice(list("aeioumnrst"), 5)) for _ in range(1600)]
    plain = [" ".join(rng.choice(ends[:200], 30)) for _ in range(1600)]
    texts = [f"{t} zorg{ends[i]} {t}" if i % 4 == 0 else t for i, t in enumerate(plain)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels.where("doc_id < 1200"))
    scored = toxicity.with_toxicity(docs.where("doc_id >= 1200"), model).collect()
    assert {r["doc_id"] for r in scored if r["toxicity"] >= 0.5} == set(range(1200, 1600, 4))


def test_word_leads_equal_the_plain_formula(spark):
    texts = {0: ["ab abc", "abd ba"], 1: ["abe abc", "abe", "aba ab"]}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts[0] + texts[1] + ["abe abf"])],
                                 "doc_id long, text string")
    model = toxicity._fit_models(texts, docs)

    def pairs(words, length):
        for word in words:
            line = f"^{word}$"
            for i in range(length, len(line)):
                yield line[i - length:i], line[i]

    counts = {label: [w for t in own for w in set(t.split())] for label, own in texts.items()}
    every = {w for r in docs.collect() for w in r["text"].split()}

    def lead(word):
        total, line = 0.0, f"^{word}$"
        for i in range(1, len(line)):
            for length in reversed(toxicity.CONTEXTS):
                context, letter = line[i - length:i], line[i]
                seen = [[c for h, c in pairs(counts[k], length) if h == context] for k in (0, 1)]
                if i < length or not seen[0] or not seen[1]:
                    continue
                shared = [c for h, c in pairs(every, length) if h == context]
                # A letter that neither class has there keeps the same share of what is freed.
                share = shared.count(letter) / len(shared) if letter in seen[0] + seen[1] else 1.0
                p = [(max(s.count(letter) - toxicity.DISCOUNT, 0)
                      + (toxicity.SHARED_COUNTS + toxicity.DISCOUNT * len(set(s))) * share)
                     / (len(s) + toxicity.SHARED_COUNTS) for s in seen]
                total += np.log(p[1] / p[0])
                break
        return total

    words = ["ab", "abe", "abc", "abf", "zz", "abd"]
    assert np.allclose(model.word_leads(words), [lead(w) for w in words])


# ---- personal data ----------------------------------------------------------------------

def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
               for i, d in enumerate(reversed(digits))) % 10 == 0


PLAIN_PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and _luhn(re.sub(r"\D", "", m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
]


def _plain_spans(text):
    return sorted((m.start(), rank, m.end()) for rank, (pattern, valid) in enumerate(PLAIN_PATTERNS)
                  for m in re.finditer(pattern, text or "") if valid(m.group()))


def test_personal_data_equals_plain_patterns(spark, documents):
    made_up = ["a@b.c._x@y.z é x@y@z.w", "1.2.3.4.5.6.7.8 999.1.1.1 007.1.1.1", "+1 (017) 555-7713.",
               "4111 1111-1111 1111", "1" * 5000, "x" * 20000, None, ""]
    docs = documents.select("doc_id", "text").unionByName(
        spark.createDataFrame([(None, t) for t in made_up], "doc_id long, text string"))
    for row in pii.find_personal_data(docs).collect():
        assert [(s["start"], s["rank"], s["end"]) for s in row["base"]] == _plain_spans(row["text"])


def test_revealing_words_are_removed_everywhere(spark):
    """Also far from the address, and in texts that don't hold it."""
    texts = [f"note {i} by Zebulon, a.b@c.example about {w} things {'and more ' * 40} . Zebulon, left"
             for i, w in enumerate("pqrstu")]
    texts += ["Zebulon wrote this.", "a zebulon.", "other zebulonic things by day"] + ["other things by day"] * 3000
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn(
        "terms", F.lit("x")).withColumn("words", F.lit("y"))
    clean = {r["doc_id"]: r["text"] for r in pii.sanitise(docs).collect()}
    assert all("Zebulon" not in clean[i] and "[email]" in clean[i] and "things" in clean[i] for i in range(6))
    assert "Zebulon" not in clean[6] and "wrote" in clean[6] and "zebulon" not in clean[7]
    assert clean[8] == texts[8] and clean[20] == texts[20] and len(clean) == len(texts)
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_many_addresses_in_one_text(spark):
    texts = [" ".join(f"mail u{i}@x.example now" for i in range(n)) for n in (4_000, 16_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pii.find_personal_data(docs).collect():
        assert [(s["start"], s["rank"], s["end"]) for s in row["base"]] == _plain_spans(row["text"])


# ---- quality ----------------------------------------------------------------------------

def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i:i + 3])].append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_equal_plain_ones(documents, odd_docs):
    docs = documents.select("doc_id", "text").unionByName(odd_docs.select("doc_id", "text"))
    judged = quality_rules.judge(docs).drop("doc_id")
    found = judged.select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, found)) == sorted(_plain_counts(r["text"]) for r in docs.collect())


# ---- web pages --------------------------------------------------------------------------

def test_blocks_of_broken_markup():
    html = "<title>t</title><p>a <b>b</b>c&amp;<p>d<br>e<script>x<p>y</script><ul><li>f<li>g</ul><!-- h -->"
    assert [b.text for b in html_blocks.blocks_of(html)] == ["t", "a bc&", "d e", "f", "g"]
    parted = "<p>super<wbr>cali<wbr/>fragi<img src=x>listic<br/>one<hr>two"
    assert [b.text for b in html_blocks.blocks_of(parted)] == ["supercalifragilistic one two"]
    assert html_blocks.blocks_of(None) == html_blocks.blocks_of("") == []


def test_page_labeller_on_held_out_layouts(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    weights = html_text.fit_block_labeller(pages)
    wrong = total = 0
    for blocks, labels in html_text.training_pages(["plain words that nobody saw before"], 100, seed=77):
        x, mask = html_text._padded(html_text.describe([blocks], {}, html_text._Buckets()),
                                    np.array([len(blocks)]))
        wrong += int(((html_text._scores(x, mask, weights)[0][:, 0] > 0) != (labels > 0)).sum())
        total += len(labels)
    assert wrong < 0.05 * total
    rows = html_text.with_main_text(pages, weights).select("html", "text").collect()
    exact = sum(r["text"] == " ".join(
        b.text for b in html_blocks.blocks_of(r["html"]) if "article" in b.path) for r in rows)
    assert exact > 0.97 * len(rows)
    odd = spark.createDataFrame([(None,), ("",), ("<p>",)], "html string")
    assert {r["text"] for r in html_text.with_main_text(odd, weights).collect()} == {""}


# ---- licences ---------------------------------------------------------------------------
