"""Where jobs keep files they write for themselves.

Exports, quarantine tables, stream checkpoints and merge stores go below the
shared folder the cluster names in ``spark.checkpoint.dir``.  On a local master
without that setting (tests, a laptop) a private temporary folder is created and
registered as the context's checkpoint folder; on a cluster the setting is
required, because a machine-local folder would not survive the loss of an
executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on local masters only."""
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if configured:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    # spark.checkpoint.dir is fixed at start-up; register a private folder
    # with the context instead, which later calls then find.
    context.setCheckpointDir(tempfile.mkdtemp(prefix="farelens-"))
    return context.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing path below the shared folder.  Each run gets
    its own, so writers that refuse existing paths never collide."""
    return f"{shared_dir(spark)}/farelens/{purpose}/{uuid.uuid4().hex}"


def materialize(df):
    """Reliable checkpoint of a small intermediate used several times in one
    plan: it is computed once, written below the shared folder and read back,
    so every later use starts from storage instead of rescanning the input."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
