"""Reads and writes a folder of lyric files, ``<root>/<genre>/<file>``, as a Spark data source.

Spark's own file sources skip empty files and names that start with ``.`` or ``_``. Here every file
directly in a genre folder is a document, whatever its name. Tasks list and read the folders
themselves, several tasks for each genre.

``root`` is a local path or an address that ``pyarrow.fs`` understands, on storage that all
executors share.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import Row, StructType

#: Tasks that share the files of a genre.
TASKS_PER_GENRE = 8


def _children(store: fs.FileSystem, folder: str, kind: fs.FileType) -> list[str]:
    found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return sorted(info.base_name for info in found if info.type == kind)


@dataclass
class _Share(InputPartition):
    genre: str
    number: int


class _Reader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self) -> list[_Share]:
        genres = _children(*fs.FileSystem.from_uri(self.root), fs.FileType.Directory)
        return [_Share(genre, i) for genre in genres for i in range(TASKS_PER_GENRE)]

    def read(self, partition: _Share) -> Iterator[tuple[str, str, str]]:
        store, root = fs.FileSystem.from_uri(self.root)
        folder = f"{root}/{partition.genre}"
        for name in _children(store, folder, fs.FileType.File):
            if zlib.crc32(name.encode("utf-8", "surrogateescape")) % TASKS_PER_GENRE != partition.number:
                continue
            doc_id = f"{root.rsplit('/', 1)[-1]}/{partition.genre}/{name}"
            with store.open_input_stream(f"{folder}/{name}", compression=None) as file:
                content = file.read()
            try:
                yield doc_id, partition.genre, content.decode("utf-8")
            except UnicodeDecodeError as error:
                raise ValueError(f"file is not valid UTF-8: {doc_id}") from error


class _Writer(DataSourceWriter):
    """Writes each file beside the genre folders and moves it to its place when it is whole.

    So a task that runs twice leaves the same files, and a genre folder never holds anything else.
    """

    def __init__(self, root: str, schema: StructType):
        self.root, self.names = root, schema.names
        self.staging = f".writing-{uuid.uuid4().hex}"

    def write(self, rows: Iterator[Row]) -> WriterCommitMessage:
        store, root = fs.FileSystem.from_uri(self.root)
        own = f"{root}/{self.staging}/{uuid.uuid4().hex}"
        store.create_dir(own, recursive=True)
        made = set()
        for row in rows:
            label, n, text = (row[self.names.index(name)] for name in ("label", "n", "text"))
            if not label or label in (".", "..") or "/" in label or n is None:
                raise ValueError(f"no file can be named for label {label!r}, number {n!r}")
            if label not in made:
                store.create_dir(f"{root}/{label}", recursive=True)
                made.add(label)
            with store.open_output_stream(f"{own}/{n}", compression=None) as file:
                file.write((text or "").encode("utf-8"))
            store.move(f"{own}/{n}", f"{root}/{label}/{n}.txt")
        return WriterCommitMessage()

    def _clear(self) -> None:
        store, root = fs.FileSystem.from_uri(self.root)
        if store.get_file_info(f"{root}/{self.staging}").type == fs.FileType.Directory:
            store.delete_dir(f"{root}/{self.staging}")

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        self._clear()

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self._clear()


class LyricFolder(DataSource):
    """``spark.read.format("lyric_folder").load(root)`` gives ``(doc_id, label, text)``; ``write``
    takes ``(label, n, text)``."""

    @classmethod
    def name(cls) -> str:
        return "lyric_folder"

    def schema(self) -> str:
        return "doc_id string, label string, text string"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options["path"].rstrip("/"))

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return _Writer(self.options["path"].rstrip("/"), schema)


def read_lyric_folder(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, label, text)`` of every file directly in a folder of ``root``.

    ``doc_id`` starts with the root's own name. Text is decoded strictly: a file that isn't UTF-8 is
    an error. Files directly in ``root`` or deeper than its folders are never read.
    """
    spark.dataSource.register(LyricFolder)
    return spark.read.format("lyric_folder").load(root)


def write_lyric_folder(corpus: DataFrame, root: str) -> None:
    """Store ``corpus(label, n, text)`` as ``<root>/<label>/<n>.txt``, one file per row.

    Files hold exactly the text in UTF-8; null is empty. Files of these names are replaced, others
    stay, so a new corpus belongs in a new folder. If a write fails, the files written so far are
    whole, and writing again completes them.
    """
    corpus.sparkSession.dataSource.register(LyricFolder)
    rows = corpus.selectExpr("CAST(label AS string) AS label", "CAST(n AS bigint) AS n", "CAST(text AS string) AS text")
    rows.write.format("lyric_folder").mode("append").save(root)
