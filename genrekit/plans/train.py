"""Train the genre classifier and report train and test error.

Stages, each stored and reusable (see ``plans.model``):

1. ``tokens``   documents -> cleaned token lists (segmentation, stop list, digits).
2. ``vocab``    document frequencies, pruning, gap-free ids, ``idf = log2(N / df)``.
3. ``tfidf``    unit-length TF-IDF vectors of every document.
4. ``lsi``      rank-``k`` topic basis and spectrum; topic features of every document.
5. ``svm``      label catalog, linear SVM on the train split, predictions, error rates.

By default vocabulary, IDF and topics are fitted on all documents before the split, as in
classic LSI pipelines; ``fit_on="train"`` fits them on the train split only, so that test
documents are truly held out.
"""

from __future__ import annotations

import logging
import time
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrekit.operators import labels as L
from genrekit.operators import lsi
from genrekit.operators import split as S
from genrekit.operators import svm
from genrekit.operators import tokens as TK
from genrekit.operators import vocab as V
from genrekit.plans.model import Model, StageStore, save_model, stage_key

STAGES = ("tokens", "vocab", "tfidf", "lsi", "svm")
log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainParams:
    min_df: int = V.MIN_DF
    topics: int = lsi.TOPICS
    seed: int = S.SEED
    train_fraction: float = S.TRAIN_FRACTION
    mode: str = TK.BEST
    c: float = svm.C_DEFAULT
    fit_on: str = "all"


class TrainingInterrupted(RuntimeError):
    """Raised after a stage is stored when a run is asked to stop there."""


@dataclass
class TrainResult:
    metrics: DataFrame
    model: Model
    reused: list[str]


def train(spark: SparkSession, docs: DataFrame, lexicon: DataFrame, stop_words: DataFrame,
          root: str, params: TrainParams = TrainParams(), input_key: str = "",
          stop_after: str | None = None) -> TrainResult:
    """Run (or resume) training; ``docs`` is ``(doc_id, label, text)``.

    ``input_key`` identifies the input (for example a fingerprint of its files); a stored
    stage is reused only with an equal key and equal parameters.
    """
    if params.fit_on not in ("all", "train"):
        raise ValueError("fit_on must be 'all' or 'train'")
    store = StageStore(spark, root)
    reused: list[str] = []

    def stage(name: str, key: str, build):
        found = store.find(name, key)
        if found is not None:
            reused.append(name)
            return found
        path = store.open(name, key)
        started = time.perf_counter()
        meta = build(path)
        store.close(path, meta)
        log.info("stage %s built in %.1f s", name, time.perf_counter() - started)
        if stop_after == name:
            raise TrainingInterrupted(f"stopped after stage {name!r}")
        return path, meta

    # 1. tokens
    k_tokens = stage_key("tokens", input_key, params.mode)

    def build_tokens(path):
        toks = TK.doc_to_tokens(docs, ["doc_id", "label"], lexicon, stop_words, params.mode)
        toks.write.parquet(f"{path}/tokens")
        return {"n_docs": spark.read.parquet(f"{path}/tokens").count()}

    tokens_path, _ = stage("tokens", k_tokens, build_tokens)
    tokens = spark.read.parquet(f"{tokens_path}/tokens")
    split = S.holdout_split(tokens.select("doc_id"), params.seed, params.train_fraction)

    def fitted_on(rows: DataFrame) -> DataFrame:
        """The rows to fit on. The split follows from a row's own ``doc_id``, so nothing is joined."""
        if params.fit_on == "all":
            return rows
        return S.holdout_split(rows, params.seed, params.train_fraction).where(
            F.col("split") == "train").drop("split")

    fit_tokens = fitted_on(tokens)

    # 2. vocabulary
    split_part = (params.seed, params.train_fraction) if params.fit_on == "train" else None
    k_vocab = stage_key("vocab", k_tokens, params.min_df, params.fit_on, split_part)

    def build_vocab(path):
        n_fit = fit_tokens.count()
        V.build_vocabulary(fit_tokens, n_fit, params.min_df).write.parquet(f"{path}/vocab")
        size = spark.read.parquet(f"{path}/vocab").count()
        return {"n_docs": n_fit, "size": size}

    vocab_path, vocab_meta = stage("vocab", k_vocab, build_vocab)
    vocab = spark.read.parquet(f"{vocab_path}/vocab")

    # 3. tf-idf of every document
    k_tfidf = stage_key("tfidf", k_vocab)

    def build_tfidf(path):
        V.tfidf(tokens, vocab, ["doc_id", "label"]).write.parquet(f"{path}/tfidf")
        return {}

    tfidf_path, _ = stage("tfidf", k_tfidf, build_tfidf)
    weights = spark.read.parquet(f"{tfidf_path}/tfidf")
    fit_weights = fitted_on(weights)

    # 4. topics
    k_lsi = stage_key("lsi", k_tfidf, params.topics, params.seed)

    def build_lsi(path):
        basis, sigma = lsi.fit(fit_weights, params.topics, params.seed)
        basis.write.parquet(f"{path}/basis")
        lsi.spectrum_table(spark, sigma, lsi.frobenius_sq(fit_weights)).write.parquet(
            f"{path}/spectrum"
        )
        stored = spark.read.parquet(f"{path}/basis")
        feats = lsi.project(weights, stored, len(sigma), ["doc_id"], rows=tokens)
        feats.join(tokens.select("doc_id", "label"), "doc_id").write.partitionBy(
            "label"
        ).parquet(f"{path}/features")
        return {"k": int(len(sigma))}

    lsi_path, lsi_meta = stage("lsi", k_lsi, build_lsi)
    k = int(lsi_meta["k"])
    basis_df = spark.read.parquet(f"{lsi_path}/basis")
    spectrum = spark.read.parquet(f"{lsi_path}/spectrum")
    features = spark.read.schema(
        "doc_id string, features array<double>, label string"
    ).parquet(f"{lsi_path}/features")

    # 5. classifier
    k_svm = stage_key("svm", k_lsi, params.c, params.seed, params.train_fraction)

    def build_svm(path):
        catalog = L.label_catalog(tokens.select("label"))
        catalog.write.parquet(f"{path}/classes")
        catalog = spark.read.parquet(f"{path}/classes")
        n_classes = catalog.count()
        rows = L.label_encode(features, catalog).join(split, "doc_id")
        train_rows = rows.where(F.col("split") == "train").select("features", "label_id")
        fitted = svm.fit(train_rows, n_classes, k, params.c)
        svm.weights_table(spark, fitted, catalog).write.parquet(f"{path}/weights")
        stored_w = spark.read.parquet(f"{path}/weights")
        scored = svm.predict(
            rows.select("doc_id", "split", F.col("label_id").alias("truth"), "features"),
            stored_w,
        )
        S.error_rate(scored, truth="truth", pred="label_id").write.parquet(f"{path}/metrics")
        return {"n_classes": n_classes}

    svm_path, _ = stage("svm", k_svm, build_svm)
    metrics = spark.read.parquet(f"{svm_path}/metrics")
    model = Model(
        vocab=vocab,
        basis=basis_df,
        spectrum=spectrum,
        classes=spark.read.parquet(f"{svm_path}/classes"),
        weights=spark.read.parquet(f"{svm_path}/weights"),
        stopwords=stop_words.select("word"),
        lexicon=lexicon.select("word", "freq"),
        params={**asdict(params), "k": k, "n_docs": int(vocab_meta["n_docs"])},
    )
    return TrainResult(metrics=metrics, model=model, reused=reused)
