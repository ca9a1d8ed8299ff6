"""Token ids of a corpus as ORC files that readers can split and prune.

Documents are dealt to files by ranges of ``doc_id`` and sorted within them, so
a file, a stripe and a row group each cover a narrow range of ids.  ORC stores
the ids with its integer run-length encoding, keeps minimum and maximum per row
group, and a Bloom filter on ``doc_id``: a lookup reads few stripes, and a full
read takes all stripes in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.llm.piece_encoder import piece_encoder
from turnstile.llm.texts import slices

_COLUMNS = "part int, position long, doc_id long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``docs`` (doc_id, text) and write them under ``path``, in ascending doc_id order.

    Columns: ``part`` (the file's place in the order), ``position`` (ids before
    this row in its file), ``doc_id``, ``n_tokens`` and ``ids``, which ends with
    ``end_id``.  A null or empty text has the end id
    alone; a null doc_id comes first; repeated rows are all kept; other columns
    of ``docs`` are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids = piece_encoder(tokenizer).encode(batch["text"])
            at = ids.offsets.to_numpy()
            flat = np.insert(ids.values.to_numpy(), at[1:], end_id).astype(np.int32)
            at = at + np.arange(len(at), dtype=np.int32)
            yield pa.record_batch(
                {
                    "part": pa.array(np.full(len(ids), part, np.int32)),
                    "position": pa.array(written + at[:-1].astype(np.int64)),
                    "doc_id": batch["doc_id"],
                    "n_tokens": pa.array(np.diff(at).astype(np.int64)),
                    "ids": pa.ListArray.from_arrays(pa.array(at), pa.array(flat)),
                }
            )
            written += len(flat)

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id", F.length("text"))
    (
        ordered.sortWithinPartitions("doc_id", F.length("text"))
        .mapInArrow(encode, _COLUMNS)
        .write.option("compression", "zstd")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", "1000")
        .option("orc.stripe.size", str(32 << 20))
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the files under ``path``; filters on doc_id skip files, stripes and row groups."""
    return spark.read.schema(_COLUMNS).orc(path)


def file_starts(files: DataFrame) -> DataFrame:
    """How many ids stand before each file: ``part`` and ``file_start``, one row per file."""
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))


def token_checksums(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["ids"].offsets.to_numpy()
            flat = np.ascontiguousarray(batch["ids"].values.to_numpy(), dtype="<u4")
            crc = [zlib.crc32(flat[lo:hi]) for lo, hi in zip(at, at[1:])]
            yield batch.drop_columns(["ids"]).append_column("ids_crc32", pa.array(crc, pa.int64()))

    return rows.mapInArrow(checksums, _COLUMNS.replace("ids array<int>", "ids_crc32 long"))
