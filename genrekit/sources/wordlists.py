"""Stop list, lexicon and sheets of texts to label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stopwords_set(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words, compared exactly: no trimming or case folding; '' is a word."""
    return stop_words.select(F.col("word").cast("string").alias("word")).distinct()


def lexicon_words(lexicon: DataFrame) -> DataFrame:
    """``(word, freq)`` with one row per word (repeated words have their counts summed)."""
    return lexicon.groupBy("word").agg(F.sum("freq").cast("bigint").alias("freq"))


def sheet_rows(sheet: DataFrame) -> DataFrame:
    """Column 0 is the name and column 1 the text, whatever they are called."""
    cols = sheet.columns
    if len(cols) < 2:
        raise ValueError("a sheet needs at least two columns: name and text")
    return sheet.select(
        F.col(cols[0]).cast("string").alias("name"),
        F.col(cols[1]).cast("string").alias("text"),
    )


def read_sheet(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read a sheet of texts to label as ``(name, text)``.

    CSV files have a header row and may hold quoted multi-line cells; other formats (such as
    Parquet) are read as they are. Columns are taken by position.
    """
    if fmt == "csv":
        df = (
            spark.read.option("header", True).option("multiLine", True)
            .option("escape", '"').option("encoding", "UTF-8").csv(path)
        )
    else:
        df = spark.read.format(fmt).load(path)
    return sheet_rows(df)
