"""Where jobs keep durable intermediate state.

Checkpoints, streaming progress and written tables must live in a folder that
every executor and the driver can reach.  On a cluster that folder is named by
``spark.checkpoint.dir``; jobs read it from the session and never invent a
machine-local path there.  Only on a local master with the setting unset (unit
tests, a laptop) does a fresh temporary folder stand in, and it is then
registered as the session's checkpoint folder so later jobs share it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for durable job state, as a path or URI."""
    root = spark.conf.get(_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{_SETTING} is not set: jobs need a folder shared by all executors "
            "for checkpoints and streaming state"
        )
    root = tempfile.mkdtemp(prefix="turnstile-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has somewhere reliable to write."""
    if spark.sparkContext.getCheckpointDir() is None:
        root = shared_root(spark)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
