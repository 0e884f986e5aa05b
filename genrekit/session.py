"""Session settings and the shared working folder.

Jobs that store tables (models, corpora, stream state) put them under the folder that the
cluster names in ``spark.checkpoint.dir``. The folder is read from the session, so a
cluster's shared storage is always used; a cluster session without it is an error. Only a
``local`` session, which runs on one machine, gets a fresh folder of its own when unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options the jobs assume (all are runtime-settable SQL options)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster session without one is an error: stored tables must live on shared storage.
    Only a ``local`` session (one machine, as in tests) gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="genrekit-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``workspace(spark, "models", key)``."""
    return "/".join([checkpoint_root(spark), "genrekit", *parts])


def fresh_workspace(spark: SparkSession, kind: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return workspace(spark, kind, uuid.uuid4().hex)
