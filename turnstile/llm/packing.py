"""Pack documents into token sequences of a fixed capacity with little padding.

Documents are cut into full sequences and one rest each.  How the rests go
together is decided on the histogram of their lengths alone, which has at most
``capacity`` entries whatever the size of the corpus: lengths are placed longest
first, each into the sequence that is filled least, many sequences of one
pattern at a time.  Pieces then find their place by their rank among the pieces
of the same length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.piece_encoder import piece_encoder
from turnstile.llm.texts import Finish, slices
from turnstile.session import ensure_checkpoint_dir

#: Pieces of one length that are ranked in one group.
RANKED_TOGETHER = 500
#: Bytes of text that are encoded at once, which takes about ten times as much memory.
ENCODED_TOGETHER = 4 << 20

PIECES = "doc_id long, start long, length long, doc_tokens long, ids array<int>"


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, finish: Finish | None = None, short_first: bool = False) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text) in pieces of at most ``capacity``: see ``PIECES``.

    Each document's ids end with ``end_id``; null and empty texts have that id
    alone.  Of a document's pieces only the last is shorter than ``capacity``,
    or the first with ``short_first``.  Repeated rows stay; other columns are ignored.  ``finish`` may
    reduce the pieces' columns while they are still in the task that made them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=ENCODED_TOGETHER):
            ids = piece_encoder(tokenizer).encode(batch["text"])
            at = ids.offsets.to_numpy()
            flat = np.insert(ids.values.to_numpy(), at[1:], end_id).astype(np.int32)
            at = at.astype(np.int64) + np.arange(len(at))
            tokens = np.diff(at)
            count = -(-tokens // capacity)
            doc = np.repeat(np.arange(len(tokens)), count)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * capacity
            if short_first:
                start -= (count * capacity - tokens)[doc]
            length = np.minimum(start + capacity, tokens[doc]) - np.maximum(start, 0)
            start = np.maximum(start, 0)
            done = pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pa.array(doc)),
                    "start": pa.array(start),
                    "length": pa.array(length),
                    "doc_tokens": pa.array(tokens[doc]),
                    "ids": pa.ListArray.from_arrays(pa.array(np.append(at[doc] + start, at[-1]).astype(np.int32)), pa.array(flat)),
                }
            )
            yield finish.apply(done) if finish else done

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, finish.schema if finish else PIECES)


class Placement(NamedTuple):
    """Where the pieces of one length with ranks from ``first`` up to ``last`` (exclusive) go.

    Each of the sequences from ``sequence`` on takes ``each`` of them, the first at ``place``.
    """

    length: int
    first: int
    last: int
    each: int
    sequence: int
    place: int


def place_lengths(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Shortest-pack-first packing of a length histogram: longest lengths first, each into the least filled sequences."""
    placements: list[Placement] = []
    filled: list[tuple[int, int, int]] = []  # tokens so far, first sequence, sequences alike
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, total = 0, histogram[length]
        while rank < total:
            if filled and filled[0][0] + length <= capacity:
                tokens, first, alike = heappop(filled)
                each, used = 1, min(alike, total - rank)
                if used < alike:
                    heappush(filled, (tokens, first + used, alike - used))
            else:
                tokens, first, each = 0, sequences, min(capacity // length, total - rank)
                used = (total - rank) // each
                sequences += used
            placements.append(Placement(length, rank, rank + used * each, each, first, tokens))
            rank += used * each
            if tokens + each * length < capacity:
                heappush(filled, (tokens + each * length, first, used))
    return placements


def pack(pieces: DataFrame, capacity: int = 2048, plan: Callable[[dict[int, int], int], list[Placement]] = place_lengths) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``.

    Other columns stay, but for earlier ones of these two names.  The pieces are written to the checkpoint folder once,
    since their lengths are counted before they are placed; reduce wide columns
    before.  Ties and repeated rows take any of the places of their length.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # Frequent lengths are ranked in more groups, so none gathers in one task.
    groups = spark.createDataFrame([(n, 1 + count // RANKED_TOGETHER) for n, count in histogram.items()], "length long, groups long")
    # Whole pieces travel in one column, so none of theirs meets a name that is used here.
    rows = pieces.select("doc_id", "start", "length", F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("piece"))
    rows = rows.join(F.broadcast(groups), "length").withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), "groups")).drop("groups")

    sizes = rows.groupBy("length", "group").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "group").orderBy("doc_id", "start")
    ranked = rows.withColumn("rank", F.row_number().over(inside) - 1).join(sizes, ["length", "group"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before")).drop("group", "before")

    # The capacity bounds this table and the one above, so they are small for any corpus.
    placements = F.broadcast(
        spark.createDataFrame(plan(histogram, capacity), "placed_length long, first long, last long, each long, sequence long, place long")
    )
    within = (F.col("length") == F.col("placed_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    turn = F.col("rank") - F.col("first")
    return (
        ranked.join(placements, within)
        .withColumn("sequence_id", F.col("sequence") + F.floor(turn / F.col("each")))
        .withColumn("offset", F.col("place") + turn % F.col("each") * F.col("length"))
        .select("piece.*", "sequence_id", "offset")
    )
