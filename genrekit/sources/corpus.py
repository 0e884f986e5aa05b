"""The folder-style labelled corpus: ``<root>/<label>/<name>`` files become documents.

A file counts as a document only when its relative path has exactly three ``/``-separated
parts; the middle part is the label, kept as a string (``01`` and ``r.b`` stay as written).
Text is the strict UTF-8 decoding of the bytes: a byte order mark, carriage returns and
trailing newlines survive, and a counted file that is not valid UTF-8 fails the job.
Files at the top level or nested deeper are ignored and their bytes are never decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_COLUMNS = ["path", "size_bytes", "modified_at", "content"]


def _parts(path: Column) -> Column:
    return F.split(path, "/", -1)


def is_counted(path: Column) -> Column:
    """A path ``<root>/<label>/<name>``: exactly three parts."""
    return F.size(_parts(path)) == 3


def strict_utf8(content: Column, path: Column) -> Column:
    """Decode bytes as UTF-8, failing with the file's path on malformed input."""
    return F.when(
        F.is_valid_utf8(content.cast("string")), F.decode(content, "UTF-8")
    ).otherwise(F.raise_error(F.concat(F.lit("file is not valid UTF-8: "), path)))


def corpus_documents(files: DataFrame) -> DataFrame:
    """``(path, content)`` rows -> ``(doc_id, label, text)`` documents; doc_id is the path."""
    counted = files.where(is_counted(F.col("path")))
    return counted.select(
        F.col("path").alias("doc_id"),
        F.element_at(_parts(F.col("path")), 2).alias("label"),
        strict_utf8(F.col("content"), F.col("path")).alias("text"),
    )


def corpus_audit(files: DataFrame) -> DataFrame:
    """One row per file: whether it becomes a document, and if not, why."""
    n_parts = F.size(_parts(F.col("path")))
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    status = (
        F.when(n_parts > 3, F.lit("too_deep"))
        .when(n_parts < 3, F.lit("top_level"))
        .when(valid, F.lit("document"))
        .otherwise(F.lit("bad_encoding"))
    )
    return files.select(
        "path",
        status.alias("status"),
        F.when(n_parts == 3, F.element_at(_parts(F.col("path")), 2)).alias("label"),
        (F.length(F.col("content")) == 0).alias("empty"),
    )


def scan_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read a real folder corpus as ``(path, size_bytes, modified_at, content)`` rows.

    Paths are made relative to ``root`` and prefixed with the root's own name, so the same
    three-part rule applies as for a stored table of files. Spark's file listing skips names
    that start with ``.`` or ``_`` and empty files, so those never become documents here;
    a stored table of files keeps them.
    """
    root = root.rstrip("/")
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    name = root.rsplit("/", 1)[-1]
    # The listing names files in full, with a scheme; what follows the whole root is relative.
    after = F.element_at(F.split(F.col("path"), _escape(root.split(":", 1)[-1].lstrip("/") + "/"), 2), -1)
    rel = F.concat(F.lit(name + "/"), after)
    return raw.select(
        rel.alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content"),
    )


def _escape(s: str) -> str:
    import re

    return re.escape(s)
