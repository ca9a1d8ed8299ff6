"""Make this package importable in Spark's Python workers, and bound what they get at once."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import turnstile
from turnstile.llm.texts import SLICE_BYTES

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def share_package(spark: SparkSession) -> None:
    """Send the executors a copy of the package, once per application.

    Python functions name the modules they come from, so workers import them.
    A driver that runs from a source folder may be the only process to have it.
    """
    context = spark.sparkContext
    if any("turnstile-package" in file for file in context.listFiles):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(turnstile.__file__)))
    target = os.path.join(tempfile.mkdtemp(), "turnstile-package")
    context.addPyFile(shutil.make_archive(target, "zip", root, "turnstile"))


def bound_batches(spark: SparkSession) -> None:
    """Have rows sent to Python in batches of about one slice of text, unless the session sets a size itself.

    By default a batch has up to 64 MB, which the executor and the worker both
    hold, for each task and beside what is worked on.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        # A little less than a slice, so that a batch is one slice and not one and a rest.
        spark.conf.set(_BATCH_BYTES, str(SLICE_BYTES * 15 // 16))
