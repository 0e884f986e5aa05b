"""Ready-to-run jobs over a folder of stored tables; each takes ``(spark, tables_folder)``.

The folder holds one Parquet dataset per table: ``lyric_files``, ``stop_words``,
``lexicon``, ``genre_sources``, ``playlist_pages``, ``song_pages`` and ``score_sheet``.
Jobs that store results (corpora, vectors, models, stream state) write below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrekit.functions import html as H
from genrekit.functions import text as TX
from genrekit.operators import labels as L
from genrekit.operators import split as S
from genrekit.operators import tokens as TK
from genrekit.operators import vocab as V
from genrekit.operators.new_words import find_new_words
from genrekit.operators.ordering import materialize, sequential_ids, store
from genrekit.operators.similar import nearest
from genrekit.plans import corpus_store as CS
from genrekit.plans import crawl as C
from genrekit.session import fresh_workspace
from genrekit.operators import lsi as LSI
from genrekit.operators import sketches as SK
from genrekit.plans import score as SC
from genrekit.plans import train as TR
from genrekit.plans.model import StageStore, load_model, save_model, stage_key
from genrekit.session import workspace
from genrekit.sources import fs
from genrekit.sources import lyric_folder as LF
from genrekit.sources.tables import table_path
from genrekit.sources.corpus import corpus_audit as _audit
from genrekit.sources.corpus import corpus_documents, strict_utf8
from genrekit.sources.tables import read_table
from genrekit.sources.wordlists import lexicon_words, sheet_rows, stopwords_set

# The site whose playlist pages hold relative song links; links are made absolute by
# plain concatenation with this prefix.
SITE_PREFIX = "http://tunes.example/#"


# ---- inputs --------------------------------------------------------------------------------

def documents(spark: SparkSession, tables: str) -> DataFrame:
    return corpus_documents(read_table(spark, tables, "lyric_files"))


def lexicon(spark: SparkSession, tables: str) -> DataFrame:
    return lexicon_words(read_table(spark, tables, "lexicon"))


def stop_list(spark: SparkSession, tables: str) -> DataFrame:
    return stopwords_set(read_table(spark, tables, "stop_words"))


def corpus_tokens(spark: SparkSession, tables: str, mode: str = TK.BEST) -> DataFrame:
    return TK.doc_to_tokens(
        documents(spark, tables), ["doc_id", "label"], lexicon(spark, tables),
        stop_list(spark, tables), mode,
    )


# ---- corpus scan and simple projections ------------------------------------------------

# Reference SQL: files at lyrics/<label>/<name>, decoded as UTF-8.
CORPUS_SCAN_SQL = """
SELECT path AS doc_id, split_part(path, '/', 2) AS label, decode(content) AS text
FROM lyric_files
WHERE len(string_split(path, '/')) = 3
"""


def corpus_scan(spark: SparkSession, tables: str) -> DataFrame:
    """One labelled document per file directly under a genre folder."""
    return documents(spark, tables)


# Reference SQL: every stored file with its status, label and emptiness.
CORPUS_AUDIT_SQL = """
SELECT path,
       CASE WHEN len(string_split(path, '/')) > 3 THEN 'too_deep'
            WHEN len(string_split(path, '/')) < 3 THEN 'top_level'
            WHEN try(decode(content)) IS NOT NULL THEN 'document'
            ELSE 'bad_encoding' END AS status,
       CASE WHEN len(string_split(path, '/')) = 3 THEN split_part(path, '/', 2) END AS label,
       octet_length(content) = 0 AS empty
FROM lyric_files
"""


def corpus_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored file with whether it is read as a document, and why not."""
    return _audit(read_table(spark, tables, "lyric_files"))


# Reference SQL: documents per label.
CLASS_COUNTS_SQL = """
SELECT split_part(path, '/', 2) AS label, count(*)::BIGINT AS n_docs
FROM lyric_files WHERE len(string_split(path, '/')) = 3
GROUP BY 1
"""


def class_counts(spark: SparkSession, tables: str) -> DataFrame:
    return L.class_counts(documents(spark, tables))


# Reference SQL: distinct labels numbered in code-point order.
LABEL_CATALOG_SQL = """
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_id
FROM (SELECT DISTINCT split_part(path, '/', 2) AS label
      FROM lyric_files WHERE len(string_split(path, '/')) = 3)
"""


def label_catalog(spark: SparkSession, tables: str) -> DataFrame:
    return L.label_catalog(documents(spark, tables))


# Reference SQL: each document's label and its catalog position.
LABEL_ENCODE_SQL = """
WITH docs AS (
  SELECT path AS doc_id, split_part(path, '/', 2) AS label
  FROM lyric_files WHERE len(string_split(path, '/')) = 3)
SELECT doc_id, label, (dense_rank() OVER (ORDER BY label) - 1)::INTEGER AS label_id FROM docs
"""


def label_encode(spark: SparkSession, tables: str) -> DataFrame:
    docs = documents(spark, tables)
    return L.label_encode(docs.select("doc_id", "label"), L.label_catalog(docs)).select(
        "doc_id", "label", "label_id"
    )


# Reference SQL: documents numbered within their label by doc_id.
NUMBER_IN_LABEL_SQL = """
WITH docs AS (
  SELECT path AS doc_id, split_part(path, '/', 2) AS label
  FROM lyric_files WHERE len(string_split(path, '/')) = 3)
SELECT doc_id, label,
       (row_number() OVER (PARTITION BY label ORDER BY doc_id) - 1)::BIGINT AS n
FROM docs
"""


def number_in_label(spark: SparkSession, tables: str) -> DataFrame:
    docs = documents(spark, tables).select("doc_id", "label")
    return L.number_in_label(docs, "doc_id", "n").select(
        "doc_id", "label", F.col("n").cast("bigint").alias("n")
    )


# Reference SQL: train when the first 8 hex digits of md5('42:' || doc_id) / 2^32 < 0.8.
HOLDOUT_SPLIT_SQL = """
SELECT path AS doc_id, split_part(path, '/', 2) AS label,
       CASE WHEN ('0x' || substr(md5('42:' || path), 1, 8))::UBIGINT / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS split
FROM lyric_files WHERE len(string_split(path, '/')) = 3
"""


def holdout_split(spark: SparkSession, tables: str) -> DataFrame:
    return S.holdout_split(documents(spark, tables).select("doc_id", "label"))


# Reference SQL: one row per newline-separated piece, empty pieces kept.
SPLIT_LINES_SQL = """
WITH docs AS (
  SELECT path AS doc_id, decode(content) AS text
  FROM lyric_files WHERE len(string_split(path, '/')) = 3)
SELECT doc_id, (g.i - 1)::INTEGER AS line_no, string_split(text, chr(10))[g.i] AS line
FROM docs, LATERAL (SELECT unnest(range(1, len(string_split(text, chr(10))) + 1)) AS i) g
"""


def split_lines(spark: SparkSession, tables: str) -> DataFrame:
    docs = documents(spark, tables)
    return docs.select(
        "doc_id", F.posexplode(TX.split_lines(F.col("text"))).alias("line_no", "line")
    ).select("doc_id", F.col("line_no").cast("int").alias("line_no"), "line")


# Reference SQL: text without U+3000.
REMOVE_CHARS_SQL = """
SELECT path AS doc_id, replace(decode(content), chr(12288), '') AS text
FROM lyric_files WHERE len(string_split(path, '/')) = 3
"""


def remove_chars(spark: SparkSession, tables: str) -> DataFrame:
    return documents(spark, tables).select("doc_id", TX.remove_chars(F.col("text")).alias("text"))


# Reference SQL: Han runs are spaced out, then runs of letters, marks and numbers taken.
TOKENIZE_SQL = """
SELECT path AS doc_id,
       regexp_extract_all(regexp_replace(decode(content), '(\\p{Han}+)', ' \\1 ', 'g'),
                          '[\\p{L}\\p{M}\\p{N}]+') AS tokens
FROM lyric_files WHERE len(string_split(path, '/')) = 3
"""


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    return TK.tokenize(documents(spark, tables), ["doc_id"])


def tokenize_keep_symbols(spark: SparkSession, tables: str) -> DataFrame:
    return TK.tokenize(documents(spark, tables), ["doc_id"], keep_symbols=True)


def segment_best(spark: SparkSession, tables: str) -> DataFrame:
    return TK.segment(documents(spark, tables), ["doc_id"], lexicon(spark, tables), TK.BEST)


def segment_all(spark: SparkSession, tables: str) -> DataFrame:
    return TK.segment(documents(spark, tables), ["doc_id"], lexicon(spark, tables), TK.ALL)


def stopword_filter(spark: SparkSession, tables: str) -> DataFrame:
    seg = segment_best(spark, tables)
    return TK.filter_tokens(seg, ["doc_id"], stop_list(spark, tables), drop_digits=False)


def digit_filter(spark: SparkSession, tables: str) -> DataFrame:
    seg = segment_best(spark, tables)
    return TK.filter_tokens(seg, ["doc_id"], None, drop_digits=True)


def doc_to_tokens(spark: SparkSession, tables: str) -> DataFrame:
    return corpus_tokens(spark, tables)


def doc_to_tokens_cut_all(spark: SparkSession, tables: str) -> DataFrame:
    return corpus_tokens(spark, tables, TK.ALL)


# Reference SQL: the distinct stop words, compared exactly.
STOPWORDS_SCAN_SQL = """
SELECT DISTINCT word FROM stop_words
"""


def stopwords_scan(spark: SparkSession, tables: str) -> DataFrame:
    return stop_list(spark, tables)


# Reference SQL: the sheet's first two columns as name and text.
BATCH_INPUT_SCAN_SQL = """
SELECT entry_name AS name, entry_text AS text FROM score_sheet
"""


def batch_input_scan(spark: SparkSession, tables: str) -> DataFrame:
    return sheet_rows(read_table(spark, tables, "score_sheet"))


# ---- vocabulary and weights ------------------------------------------------------------

def _tokens_and_n(spark: SparkSession, tables: str):
    tokens = store(corpus_tokens(spark, tables))
    return tokens, tokens.count()


def doc_freq(spark: SparkSession, tables: str) -> DataFrame:
    tokens, n_docs = _tokens_and_n(spark, tables)
    return V.doc_freq(tokens).withColumn("n_docs", F.lit(n_docs).cast("bigint"))


def vocab_prune(spark: SparkSession, tables: str) -> DataFrame:
    tokens, _ = _tokens_and_n(spark, tables)
    return V.prune(V.doc_freq(tokens))


def _vocabulary(spark: SparkSession, tables: str):
    tokens, n_docs = _tokens_and_n(spark, tables)
    return tokens, store(V.build_vocabulary(tokens, n_docs))


def vocab_ids(spark: SparkSession, tables: str) -> DataFrame:
    return _vocabulary(spark, tables)[1].select("token", "token_id")


def build_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Store the vocabulary, and beside it the document count behind its IDF; return it read back."""
    tokens, n_docs = _tokens_and_n(spark, tables)
    root = fresh_workspace(spark, "vocabulary")
    V.build_vocabulary(tokens, n_docs).write.parquet(f"{root}/tokens")
    spark.createDataFrame([(n_docs,)], "n_docs bigint").write.parquet(f"{root}/corpus")
    return spark.read.parquet(f"{root}/tokens")


def idf(spark: SparkSession, tables: str) -> DataFrame:
    return _vocabulary(spark, tables)[1].select("token_id", "idf")


def vocab_encode(spark: SparkSession, tables: str) -> DataFrame:
    tokens, vocab = _vocabulary(spark, tables)
    return V.encode(tokens, vocab, ["doc_id"])


def bag_of_words(spark: SparkSession, tables: str) -> DataFrame:
    tokens, vocab = _vocabulary(spark, tables)
    return V.bag_of_words(tokens, vocab, ["doc_id"])


def tfidf(spark: SparkSession, tables: str) -> DataFrame:
    tokens, vocab = _vocabulary(spark, tables)
    return V.tfidf(tokens, vocab, ["doc_id"])


def tfidf_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Which terms characterise each lyric: TF-IDF weights by token string."""
    tokens, vocab = _vocabulary(spark, tables)
    weights = V.tfidf(tokens, vocab, ["doc_id", "label"])
    return weights.join(vocab.select("token_id", "token"), "token_id").select(
        "doc_id", "label", "token", "weight"
    )


# ---- pages and crawled corpus -----------------------------------------------------------

def _crawl_inputs(spark: SparkSession, tables: str):
    return (
        read_table(spark, tables, "genre_sources"),
        read_table(spark, tables, "playlist_pages"),
        read_table(spark, tables, "song_pages"),
    )


# Reference SQL: one row per start URL with its position in the list.
SEED_EXPAND_SQL = """
SELECT source_group, (g.i - 1)::INTEGER AS source_pos, label, urls[g.i] AS url
FROM genre_sources, LATERAL (SELECT unnest(range(1, len(urls) + 1)) AS i) g
"""


def seed_expand(spark: SparkSession, tables: str) -> DataFrame:
    return C.seed_expand(read_table(spark, tables, "genre_sources"))


# Reference SQL: the latest status-200 fetch per URL and the URL's fetch count. The fetch
# time is returned as a plain UTC timestamp, the type Spark's timestamps are read back as.
LATEST_SONG_PAGES_SQL = """
WITH ranked AS (
  SELECT url, page_id, fetched_at, http_status,
         count(*) OVER (PARTITION BY url) AS n_fetches,
         row_number() OVER (PARTITION BY url, http_status = 200
                            ORDER BY fetched_at DESC NULLS LAST, page_id DESC) AS r
  FROM song_pages)
SELECT url, page_id, timezone('UTC', fetched_at) AS fetched_at, n_fetches::BIGINT AS n_fetches
FROM ranked WHERE http_status = 200 AND r = 1
"""


def latest_song_pages(spark: SparkSession, tables: str) -> DataFrame:
    return C.latest_song_pages(read_table(spark, tables, "song_pages"))


def link_extract(spark: SparkSession, tables: str) -> DataFrame:
    return C.link_extract(read_table(spark, tables, "playlist_pages"))


def link_absolutize(spark: SparkSession, tables: str) -> DataFrame:
    links = C.link_extract(read_table(spark, tables, "playlist_pages"))
    return C.link_absolutize(links, SITE_PREFIX).select("page_id", "row_pos", "url")


def element_text(spark: SparkSession, tables: str) -> DataFrame:
    pages = read_table(spark, tables, "song_pages")
    return pages.select("page_id", H.element_text(F.col("html"), C.LYRIC_TAG, C.LYRIC_ID).alias("text"))


def strip_credits(spark: SparkSession, tables: str) -> DataFrame:
    return element_text(spark, tables).select("page_id", TX.strip_credits(F.col("text")).alias("text"))


def crawl_links(spark: SparkSession, tables: str) -> DataFrame:
    sources, playlists, _ = _crawl_inputs(spark, tables)
    return C.crawl_links(sources, playlists, SITE_PREFIX)


def dedup_titles(spark: SparkSession, tables: str) -> DataFrame:
    sources, playlists, _ = _crawl_inputs(spark, tables)
    return C.dedup_titles(sources, playlists, SITE_PREFIX)


def page_lookup(spark: SparkSession, tables: str) -> DataFrame:
    sources, playlists, songs = _crawl_inputs(spark, tables)
    links = C.crawl_links(sources, playlists, SITE_PREFIX)
    return C.page_lookup(links.select("label", "title", "url"), songs)


def song_texts(spark: SparkSession, tables: str) -> DataFrame:
    return C.song_texts(read_table(spark, tables, "song_pages"))


def missing_song_pages(spark: SparkSession, tables: str) -> DataFrame:
    sources, playlists, songs = _crawl_inputs(spark, tables)
    links = C.crawl_links(sources, playlists, SITE_PREFIX)
    return C.missing_song_pages(links, songs)


def _stored_crawl_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Build the corpus, store it grouped by label, and read the stored copy back."""
    sources, playlists, songs = _crawl_inputs(spark, tables)
    path = fresh_workspace(spark, "corpus")
    CS.write_corpus(C.build_corpus(sources, playlists, songs, SITE_PREFIX), path)
    return CS.read_corpus(spark, path)


def build_corpus(spark: SparkSession, tables: str) -> DataFrame:
    return _stored_crawl_corpus(spark, tables)


def corpus_write(spark: SparkSession, tables: str) -> DataFrame:
    """Store the built corpus twice at one place and read it back: one copy remains."""
    sources, playlists, songs = _crawl_inputs(spark, tables)
    corpus = materialize(C.build_corpus(sources, playlists, songs, SITE_PREFIX))
    path = fresh_workspace(spark, "corpus")
    CS.write_corpus(corpus, path)
    CS.write_corpus(corpus, path)
    return CS.read_corpus(spark, path).select("label", "n", "text")


def union_corpora(spark: SparkSession, tables: str) -> DataFrame:
    files = documents(spark, tables).select(
        F.lit("files").alias("source"), "doc_id", "label", "text"
    )
    crawled = _stored_crawl_corpus(spark, tables).select(
        F.lit("crawl").alias("source"),
        F.concat_ws("/", "label", F.col("n").cast("string")).alias("doc_id"),
        "label", "text",
    )
    return files.unionByName(crawled)


# ---- training, stored models and scoring ------------------------------------------------


TRAINING_TABLES = ("lyric_files", "stop_words", "lexicon")


def _training_inputs(spark: SparkSession, tables: str):
    return documents(spark, tables), lexicon(spark, tables), stop_list(spark, tables)


def _input_key(spark: SparkSession, tables: str, names=TRAINING_TABLES) -> str:
    return fs.fingerprint(spark, [table_path(tables, n) for n in names])


def _train_fresh(spark: SparkSession, tables: str, params: TR.TrainParams) -> TR.TrainResult:
    docs, lex, sw = _training_inputs(spark, tables)
    root = fresh_workspace(spark, "training")
    return TR.train(spark, docs, lex, sw, root, params, _input_key(spark, tables))


def stored_model(spark: SparkSession, tables: str, params: TR.TrainParams = TR.TrainParams()):
    """The model trained on the folder's lyric corpus, trained once and then reused.

    The model is kept under a key made of the input files' fingerprint and the parameters,
    so a changed input or parameter trains a new one.
    """
    key = _input_key(spark, tables)
    root = workspace(spark, "models", stage_key(key, sorted(vars(params).items())))
    store = StageStore(spark, root)
    found = store.find("model", "saved")
    if found is not None:
        return load_model(spark, found[0])
    docs, lex, sw = _training_inputs(spark, tables)
    result = TR.train(spark, docs, lex, sw, f"{root}/stages", params, key)
    path = store.open("model", "saved")
    save_model(result.model, path)
    store.close(path, {})
    return load_model(spark, path)


def train_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train on the lyric corpus (fitting features on all documents); train and test error."""
    return _train_fresh(spark, tables, TR.TrainParams()).metrics


def train_fit_on_train(spark: SparkSession, tables: str) -> DataFrame:
    """As train_classifier, with vocabulary, IDF and topics fitted on the train split only."""
    return _train_fresh(spark, tables, TR.TrainParams(fit_on="train")).metrics


def train_from_stored(spark: SparkSession, tables: str) -> DataFrame:
    """Interrupt training after the TF-IDF stage, then resume from the stored stages.

    A stale stage (other parameters) stored beside it is not picked up, and the resumed run
    reuses tokens, vocabulary and TF-IDF instead of recomputing them.
    """
    docs, lex, sw = _training_inputs(spark, tables)
    key = _input_key(spark, tables)
    root = fresh_workspace(spark, "training")
    try:
        TR.train(spark, docs, lex, sw, root, TR.TrainParams(min_df=6), key, stop_after="vocab")
    except TR.TrainingInterrupted:
        pass
    try:
        TR.train(spark, docs, lex, sw, root, TR.TrainParams(), key, stop_after="tfidf")
    except TR.TrainingInterrupted:
        pass
    result = TR.train(spark, docs, lex, sw, root, TR.TrainParams(), key)
    if not {"tokens", "vocab", "tfidf"} <= set(result.reused):
        raise RuntimeError(f"resumed run did not reuse the stored stages: {result.reused}")
    return result.metrics


def train_on_crawled(spark: SparkSession, tables: str) -> DataFrame:
    """Build and store the crawled corpus, then train and evaluate on it."""
    corpus = _stored_crawl_corpus(spark, tables)
    docs = corpus.select(
        F.concat_ws("/", "label", F.col("n").cast("string")).alias("doc_id"), "label", "text"
    )
    root = fresh_workspace(spark, "training")
    key = _input_key(spark, tables, ("genre_sources", "playlist_pages", "song_pages",
                                     "stop_words", "lexicon"))
    return TR.train(spark, docs, lexicon(spark, tables), stop_list(spark, tables), root,
                    TR.TrainParams(), key).metrics


def model_store(spark: SparkSession, tables: str) -> DataFrame:
    """Save the trained model as tables, load it back, and check it predicts the same."""
    model = stored_model(spark, tables)
    path = fresh_workspace(spark, "model-copy")
    save_model(model, path)
    reloaded = load_model(spark, path)
    texts = read_table(spark, tables, "score_sheet").select(F.col("entry_text").alias("text"))
    before = SC.score_distinct(model, texts).select(SC.KEY, F.col("label_id").alias("a"))
    after = SC.score_distinct(reloaded, texts).select(SC.KEY, F.col("label_id").alias("b"))
    differing = before.join(after, SC.KEY, "full_outer").where(
        ~F.col("a").eqNullSafe(F.col("b"))
    ).count()
    if differing:
        raise RuntimeError(f"reloaded model changes {differing} predictions")
    return reloaded.vocab.select("token", "token_id", "df", "idf")


def classify_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Label every sheet text with the stored model."""
    model = stored_model(spark, tables)
    sheet = read_table(spark, tables, "score_sheet")
    return SC.classify(model, sheet, "entry_text").select(
        "workbook", "sheet_row", "entry_name", "n_known", "label"
    )


def batch_classify(spark: SparkSession, tables: str) -> DataFrame:
    """Label a whole sheet and write ``name<TAB>label`` lines; returns the file read back."""
    model = stored_model(spark, tables)
    rows = sheet_rows(read_table(spark, tables, "score_sheet"))
    path = fresh_workspace(spark, "predictions")
    labelled = SC.classify(model, rows, "text").select("name", "label")
    SC.write_predictions(labelled, path)
    SC.write_predictions(labelled, path)
    return SC.read_predictions(spark, path)


def classify_song_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Label the lyric of the current successful fetch of every song URL."""
    model = stored_model(spark, tables)
    texts = C.song_texts(read_table(spark, tables, "song_pages"))
    return SC.classify(model, texts, "text").select("url", "page_id", "n_known", "label")


def label_confusion(spark: SparkSession, tables: str) -> DataFrame:
    """Which genres get mixed up: documents per (split, true label, predicted label) under the
    stored model, with the same seeded split as training."""
    model = stored_model(spark, tables)
    params = model.params
    return SC.confusion(model, documents(spark, tables), int(params.get("seed", S.SEED)),
                        float(params.get("train_fraction", S.TRAIN_FRACTION)))


def score_tfidf(spark: SparkSession, tables: str) -> DataFrame:
    """TF-IDF weights of sheet texts under the corpus vocabulary, one row per sheet row."""
    _, vocab = _vocabulary(spark, tables)
    sheet = read_table(spark, tables, "score_sheet")
    text = F.col("entry_text")
    key = SC.text_key(text)
    distinct = sheet.select(key.alias("_k"), text.alias("_text")).dropDuplicates(["_k"])
    tokens = TK.doc_to_tokens(distinct, ["_k"], lexicon(spark, tables), stop_list(spark, tables),
                              text_col="_text")
    weights = V.tfidf(tokens, vocab, ["_k"])
    return sheet.withColumn("_k", key).join(weights, "_k").select(
        "workbook", "sheet_row", "token_id", "weight"
    )


def _lsi_on_corpus(spark: SparkSession, tables: str):
    tokens, vocab = _vocabulary(spark, tables)
    weights = store(V.tfidf(tokens, vocab, ["doc_id"]))
    basis, sigma = LSI.fit(weights)
    return tokens, weights, basis, sigma


def lsi_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Rank-50 truncated SVD of the corpus TF-IDF matrix; stores basis and spectrum."""
    _, weights, basis, sigma = _lsi_on_corpus(spark, tables)
    root = fresh_workspace(spark, "lsi")
    basis.write.parquet(f"{root}/basis")
    LSI.spectrum_table(spark, sigma, LSI.frobenius_sq(weights)).write.parquet(f"{root}/spectrum")
    return spark.read.parquet(f"{root}/spectrum")


def lsi_features(spark: SparkSession, tables: str) -> DataFrame:
    """Rank-50 topic features of every document, stored grouped by label."""
    tokens, weights, basis, sigma = _lsi_on_corpus(spark, tables)
    feats = LSI.project(weights, basis, len(sigma), ["doc_id"], rows=tokens).join(
        tokens.select("doc_id", "label"), "doc_id"
    )
    path = fresh_workspace(spark, "features")
    feats.write.partitionBy("label").parquet(path)
    return spark.read.schema("doc_id string, features array<double>, label string").parquet(
        path
    ).select("doc_id", "label", "features")


def svm_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Per-class linear weights fitted on the train split's topic features."""
    model = stored_model(spark, tables)
    return model.weights.select("label_id", "label", "w", "b")


def vectors_write(spark: SparkSession, tables: str) -> DataFrame:
    """Store the corpus TF-IDF vectors as one dataset per label and read them back."""
    tokens, vocab = _vocabulary(spark, tables)
    path = fresh_workspace(spark, "vectors")
    CS.write_vectors(V.tfidf(tokens, vocab, ["doc_id", "label"]), path)
    return CS.read_vectors(spark, path)


def vectors_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Store vectors without a label column, then recover labels from the storage layout."""
    return vectors_write(spark, tables)


# ---- one-pass sketches -----------------------------------------------------------------

def approx_doc_freq(spark: SparkSession, tables: str) -> DataFrame:
    """Document frequencies of the frequent tokens, estimated in one bounded-memory pass."""
    return SK.frequent_doc_tokens(corpus_tokens(spark, tables))


def approx_vocab_size(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct tokens per label and (label null) over all documents."""
    return SK.distinct_tokens(corpus_tokens(spark, tables))


def classify_folder(spark: SparkSession, tables: str) -> DataFrame:
    """Label every file of a folder without genres; a file that isn't UTF-8 is an error."""
    model = stored_model(spark, tables)
    files = read_table(spark, tables, "unlabelled_files").select(
        "path", strict_utf8(F.col("content"), F.col("path")).alias("text"))
    return SC.classify(model, files, "text").select("path", "n_known", "label")


def genre_terms(spark: SparkSession, tables: str) -> DataFrame:
    """The words that mark each genre, ranked by their mean TF-IDF weight in its lyrics."""
    tokens, vocab = _vocabulary(spark, tables)
    ids = ["doc_id", "label"]
    held = V.bag_of_words(tokens, vocab, ids).select(*ids, "token_id")
    weights = V.tfidf(tokens, vocab, ids).select(*ids, "token_id", "weight")
    sums = held.join(weights, [*ids, "token_id"], "left").groupBy("label", "token_id").agg(
        F.count("*").alias("n_docs"), F.coalesce(F.sum("weight"), F.lit(0.0)).alias("total"))
    sizes = tokens.groupBy("label").agg(F.count("*").alias("size"))
    means = sums.join(sizes, "label").join(vocab.select("token_id", "token"), "token_id").select(
        "label", "token", "n_docs", F.round(F.col("total") / F.col("size"), 6).alias("mean_weight"))
    ranked = sequential_ids(
        means.withColumn("_low", -F.col("mean_weight")), ["_low", "token"], "_rank", ["label"])
    return ranked.select("label", (F.col("_rank") + 1).cast("int").alias("rank"), "token", "n_docs",
                         "mean_weight")


def playlist_genre_check(spark: SparkSession, tables: str) -> DataFrame:
    """How many songs of each start playlist the stored model gives the playlist's own genre."""
    model = stored_model(spark, tables)
    sources, playlists, songs = _crawl_inputs(spark, tables)
    on_page = materialize(C.playlist_songs(sources, playlists, SITE_PREFIX))
    texts = C.song_texts(songs, on_page).where(F.col("raw").isNotNull())
    genres = SC.classify(model, texts, "text").select("url", F.col("label").alias("genre"))
    counts = on_page.join(genres, "url").groupBy("page_url", "genre").agg(F.count("*").alias("n"))
    seeds = C.seed_expand(sources).where(F.col("url").isNotNull()).select("label", "url").distinct()
    own = F.col("genre") == F.col("label")
    return seeds.join(counts, F.col("url") == F.col("page_url"), "left").groupBy("label", "url").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_songs"),
        F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias("n_agree"))


def new_words(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the lyrics use but the lexicon lacks, to extend it with."""
    return find_new_words(documents(spark, tables), lexicon(spark, tables))


def write_lyric_folder(spark: SparkSession, tables: str) -> DataFrame:
    """Store the crawled corpus as one text file per song, twice at one place, and read it back."""
    sources, playlists, songs = _crawl_inputs(spark, tables)
    corpus = materialize(C.build_corpus(sources, playlists, songs, SITE_PREFIX))
    root = fresh_workspace(spark, "lyric-files")
    LF.write_lyric_folder(corpus, root)
    LF.write_lyric_folder(corpus, root)
    name = root.rsplit("/", 1)[-1]
    return LF.read_lyric_folder(spark, root).select(
        F.substring("doc_id", F.lit(len(name) + 2), F.char_length("doc_id")).alias("path"), "label", "text")


def similar_songs(spark: SparkSession, tables: str) -> DataFrame:
    """The ten lyrics closest in topic to each lyric, whatever their genre."""
    _, weights, basis, sigma = _lsi_on_corpus(spark, tables)
    return nearest(materialize(LSI.project(weights, basis, len(sigma), ["doc_id"])))
