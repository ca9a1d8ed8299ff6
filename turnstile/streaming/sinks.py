"""Sinks for streaming summaries, safe to replay.

``foreachBatch`` runs at least once per micro-batch: after a failure the same
batch id is run again over the same input.  Every write below goes to a folder
named after the batch id and replaces it, so a replay rewrites exactly what
the failed attempt began and nothing is counted twice.

Two kinds of tables are kept this way:

* keyed snapshots - each batch writes the current value of the keys it
  changed (streaming ``update`` mode); the table's value for a key is the row
  from the latest batch, found with a ``max_by`` aggregate;
* additive deltas - each batch writes partial sums; the table's value is the
  sum over batches.

Batches are grouped in spans.  The first batch of a span also writes the value
that the table had before it, so a reader needs the last span alone, however
long the stream has been running.  Folders of earlier spans are never read
again and may be removed by whoever owns the storage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.merge import latest_per_key

BATCH_COLUMN = "batch_id"
#: Micro-batches in a span, which bounds the folders that a reader opens.
BATCHES_PER_SPAN = 100


def _span_folder(output_dir: str, span: int) -> str:
    return f"{output_dir.rstrip('/')}/span={span}"


def batch_folder(output_dir: str, batch_id: int) -> str:
    return f"{_span_folder(output_dir, batch_id // BATCHES_PER_SPAN)}/{BATCH_COLUMN}={int(batch_id)}"


def _has_batch(spark: SparkSession, output_dir: str, batch_id: int) -> bool:
    try:
        spark.read.parquet(batch_folder(output_dir, batch_id))
    except AnalysisException:
        return False
    return True


def _has_span(spark: SparkSession, output_dir: str, span: int) -> bool:
    """Whether the span's first batch is written, and with it all that came before."""
    return _has_batch(spark, output_dir, span * BATCHES_PER_SPAN)


def _last_span(spark: SparkSession, output_dir: str) -> int:
    """The last span, by doubling and halving, since batch ids have no gaps."""
    beyond = 1
    while _has_span(spark, output_dir, beyond):
        beyond *= 2
    last = beyond // 2
    while beyond - last > 1:
        middle = (last + beyond) // 2
        last, beyond = (middle, beyond) if _has_span(spark, output_dir, middle) else (last, middle)
    return last


def _write(batch: DataFrame, output_dir: str, batch_id: int, current: Callable[[DataFrame], DataFrame]) -> None:
    """Write a batch; ``current`` reduces a span's rows to the table's value."""
    spark, (span, place) = batch.sparkSession, divmod(batch_id, BATCHES_PER_SPAN)
    # A replayed batch finds the earlier value written if its own folder is there, which readers may be using.
    if span and not place and not _has_span(spark, output_dir, span):
        before = current(spark.read.parquet(_span_folder(output_dir, span - 1)))
        before.write.mode("overwrite").parquet(f"{_span_folder(output_dir, span)}/{BATCH_COLUMN}={batch_id - 1}")
    batch.write.mode("overwrite").parquet(batch_folder(output_dir, batch_id))


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return latest_per_key(rows, keys, BATCH_COLUMN).drop(BATCH_COLUMN)


def _sums(rows: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def write_batch(output_dir: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing the current rows of the keys that a batch changed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write(batch, output_dir, batch_id, lambda rows: _latest(rows, keys))

    return write


def write_batch_sums(output_dir: str, keys: Sequence[str], sums: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing per-key partial sums of each batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write(_sums(batch, keys, sums), output_dir, batch_id, lambda rows: _sums(rows, keys, sums))

    return write


def read_latest(spark: SparkSession, output_dir: str, keys: Sequence[str]) -> DataFrame:
    """Current value per key of a keyed snapshot table."""
    return _latest(spark.read.parquet(_span_folder(output_dir, _last_span(spark, output_dir))), keys)


def read_sums(spark: SparkSession, output_dir: str, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Per-key totals of an additive delta table.

    A batch is written with one row per key, so the sums of a lone first batch
    are the totals already and are read as they are, without a shuffle.
    """
    span = _last_span(spark, output_dir)
    if span == 0 and not _has_batch(spark, output_dir, 1):
        return spark.read.parquet(batch_folder(output_dir, 0)).select(*keys, *sums)
    return _sums(spark.read.parquet(_span_folder(output_dir, span)), keys, sums)
