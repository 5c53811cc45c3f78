"""Shared storage for work files: checkpoints, staged outputs, models.

Jobs that must write intermediate files use the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster). Only a local
session without that setting gets a fresh local folder, which is then also
registered as the session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pedalcast.storage import make_folder, remove_folder


def shared_dir(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return os.path.dirname(checkpoint.rstrip("/")).replace("file:", "")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for work files")
    folder = tempfile.mkdtemp(prefix="pedalcast-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared folder, unique to this call."""
    path = os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
    make_folder(path)
    return path


@contextmanager
def passing_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A folder as from ``fresh_dir`` that is removed at the end of the ``with`` block."""
    path = fresh_dir(spark, purpose)
    try:
        yield path
    finally:
        remove_folder(path)
