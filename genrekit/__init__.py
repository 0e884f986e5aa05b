"""genrekit: a PySpark engine that builds labelled lyric corpora and classifies text by genre.

Every step is a DataFrame -> DataFrame function; a trained model is a set of Parquet tables.

Packages:

- ``sources``: readers for stored tables (lyric files, stop list, lexicon, sheets).
- ``functions``: column expressions and Arrow-batched helpers (text cleaning, HTML extraction).
- ``operators``: tokenization, segmentation, vocabulary, TF-IDF, LSI, SVM, labels, sketches.
- ``plans``: end-to-end jobs (corpus building, training, scoring, storage).
- ``streaming``: Structured Streaming versions of the corpus and scoring jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
