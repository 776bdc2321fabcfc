"""Session helpers: a shared work folder for durable intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach, so it is
    required there. A local session without it (a notebook or a test) gets a fresh
    folder of its own, which is then set as the session's checkpoint folder too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder the cluster can reach"
        )
    root = tempfile.mkdtemp(prefix="allelescope-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared checkpoint root for one run of ``name``."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), "allelescope", name, uuid.uuid4().hex)
