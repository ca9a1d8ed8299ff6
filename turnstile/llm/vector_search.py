"""Exact top-k search by integer inner product.

Queries and rows are dealt to a grid of tiles, so that every query meets every row
in one of them.  A tile holds its queries and lets its rows stream past.  The
search goes term by term: each component of a query that is not zero scatters its
weighted postings into a dense array of scores.  The best of each tile are merged
per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries that one tile holds in memory; each row is sent once for every so many queries.
TILE_QUERIES = 16384
#: Tiles that one query is sent to at most, however many rows there are.
TILES_PER_QUERY = 64
#: Rows that are scored at a time.
STEP = 4096


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component as array<bigint>; NULL if the vector or a component is null or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    usable = vector.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * scale)))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


class _Tile:
    """The queries of one tile and the best rows that each has met."""

    def __init__(self, k: int):
        self.k = k
        self.queries: dict[int, list[tuple[int, int, np.ndarray]]] = {}
        self.best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def ask(self, ids: np.ndarray, prints: np.ndarray, vectors: np.ndarray) -> None:
        self.queries.setdefault(vectors.shape[1], []).extend(zip(ids.tolist(), prints.tolist(), vectors.copy()))

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        postings = np.ascontiguousarray(vectors.T)
        for query_id, print_, weights in self.queries.get(vectors.shape[1], []):
            scores = np.zeros(len(ids), np.int64)
            for term in np.flatnonzero(weights):
                scores += weights[term] * postings[term]
            others = np.flatnonzero(ids != query_id)
            near = others[_best(scores[others], ids[others], self.k)]
            near_ids, near_scores = ids[near], scores[near]
            if (query_id, print_) in self.best:
                known_ids, known_scores = self.best[query_id, print_]
                near_ids, near_scores = np.concatenate([known_ids, near_ids]), np.concatenate([known_scores, near_scores])
                near = _best(near_scores, near_ids, self.k)
                near_ids, near_scores = near_ids[near], near_scores[near]
            self.best[query_id, print_] = near_ids, near_scores

    def found(self) -> Iterator[pa.RecordBatch]:
        if self.best:
            times = [len(ids) for ids, _ in self.best.values()]
            asked = np.repeat(np.array(list(self.best), np.int64), times, axis=0)
            ids, scores = (np.concatenate(column) for column in zip(*self.best.values()))
            columns = (np.ascontiguousarray(asked[:, 0]), np.ascontiguousarray(asked[:, 1]), ids, scores)
            yield pa.record_batch([pa.array(c) for c in columns], names=["query_id", "print", "vec_id", "score"])


def top_k(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: query_id, rank (from 1), vec_id, score.

    Both sides have ``vec_id`` and ``vector`` (array<bigint>); NULL ids or vectors
    take no part, and pairs of unequal length do not match.  A query never finds
    its own id.  Rows repeated in full count once.  Queries that share an id but
    not the vector are ranked each on its own.  Ties go to the smaller id.
    """
    vector_print = F.xxhash64("vector").alias("print")
    queries = queries.select("vec_id", "vector").dropna().distinct().select("vec_id", "vector", vector_print)
    rows = rows.select("vec_id", "vector").dropna().distinct().select("vec_id", "vector", vector_print)
    down = max(1, -(-queries.count() // TILE_QUERIES))
    across = min(TILES_PER_QUERY, max(1, -(-rows.count() // STEP)))
    dealt = lambda groups: F.pmod(F.xxhash64("vec_id", "print"), F.lit(groups))
    each = lambda groups: F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    asked = queries.select("*", dealt(down).alias("down"), each(across).alias("across"), F.lit(0).alias("side"))
    met = rows.select("*", dealt(across).alias("across"), each(down).alias("down"), F.lit(1).alias("side"))
    columns = [(F.col("down") * across + F.col("across")).cast("int").alias("tile"), "side", "vec_id", "print", "vector"]
    tiles = asked.select(columns).unionByName(met.select(columns)).repartitionById(down * across, F.col("tile"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, tile = None, _Tile(k)
        for batch in batches:
            at = batch["tile"].to_numpy().astype(np.int64) * 2 + batch["side"].to_numpy()
            cuts = np.flatnonzero(np.diff(at)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(at)]):
                if at[lo] // 2 != number:
                    yield from tile.found()
                    number, tile = at[lo] // 2, _Tile(k)
                for start in range(lo, hi, STEP):
                    part = batch.slice(start, min(STEP, hi - start))
                    widths = part["vector"].value_lengths().to_numpy()
                    for width in np.unique(widths):
                        some = part.filter(pa.array(widths == width))
                        vectors = some["vector"].flatten().to_numpy().reshape(some.num_rows, width)
                        if at[lo] % 2:
                            tile.meet(some["vec_id"].to_numpy(), vectors)
                        else:
                            tile.ask(some["vec_id"].to_numpy(), some["print"].to_numpy(), vectors)
        yield from tile.found()

    found = tiles.sortWithinPartitions("tile", "side").mapInArrow(search, "query_id long, print long, vec_id long, score long")
    order = Window.partitionBy("query_id", "print").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
