"""Folders for tables that a job writes and reads back.

Written tables go under the shared folder the cluster names in
``spark.checkpoint.dir`` (the same place Spark keeps checkpoints), never
under a machine-local temporary folder, so every executor and a restarted
driver see them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder path under the shared root."""
    return f"{shared_root(spark)}/tallyhouse/{purpose}/{uuid.uuid4().hex}"


def is_missing_path(error: AnalysisException) -> bool:
    """True when ``error`` says a path does not exist."""
    condition = getattr(error, "getCondition", None) or getattr(error, "getErrorClass")
    return condition() == "PATH_NOT_FOUND"
