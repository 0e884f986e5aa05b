"""Small file-system queries through Hadoop's FileSystem API (works for any cluster store)."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(hadoop_conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Create a small UTF-8 file (used for markers and parameter records)."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and modification times of the files below ``paths``,
    for cache keys.

    Files are combined by adding their own hashes, so the listing order does not matter and
    the driver holds one number, not the listing, however many files a table has.
    """
    total = 0
    count = 0
    for p in paths:
        fs, jpath = _fs_and_path(spark, p)
        if not fs.exists(jpath):
            item = f"{p}:missing"
            total = (total + int(hashlib.sha256(item.encode("utf-8")).hexdigest(), 16)) % _MOD
            count += 1
            continue
        it = fs.listFiles(jpath, True)
        while it.hasNext():
            st = it.next()
            item = f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}"
            total = (total + int(hashlib.sha256(item.encode("utf-8")).hexdigest(), 16)) % _MOD
            count += 1
    return f"{count}:{total:064x}"


_MOD = 1 << 256
