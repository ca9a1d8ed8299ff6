"""Byte-level byte-pair encoding and decoding with recursive SQL inside each partition.

Every distinct word of a batch becomes one row with its bytes as tokens.  A
recursive DuckDB query joins neighbouring tokens with the merge table, contracts
each word's leftmost pair of the lowest rank, and repeats until no word has a
pair left.  Decoding joins ids with the vocabulary and puts their bytes together
in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.piece_encoder import BYTE_LEVEL as SPLIT
from turnstile.llm.texts import Finish, flat_bytes, pieces, slices

#: Words whose ids a process keeps; those it has not met again for as long are forgotten.
KEPT = 200_000

#: Bytes of words in one recursive query, which bounds its memory.
QUERY_BYTES = 1 << 19
#: Ids that are decoded in one query, which bounds its memory.
QUERY_IDS = 1 << 19
#: Longer words contract all occurrences of their lowest-ranked pair at once.
LONG_WORD = 64

# ``best`` is a rank and a place in one number, so the minimum is the leftmost pair of the lowest rank.
_ENCODE = """
WITH RECURSIVE state(word, ids, live) AS (
  SELECT word, ids, true FROM spelled
  UNION ALL
  SELECT word, CASE WHEN best IS NULL THEN ids ELSE ids[:(best & 4294967295) - 1] || [(best >> 32)::INT] || ids[(best & 4294967295) + 2:] END,
         best IS NOT NULL
  FROM state LEFT JOIN (
    SELECT word, min((rank::BIGINT << 32) + place) AS best
    FROM (SELECT word, unnest(ids) AS token, unnest(ids[2:]) AS next, unnest(range(1, len(ids) + 1)) AS place FROM state WHERE live)
    JOIN merges ON first_second = token::BIGINT * {factor} + next
    GROUP BY word) USING (word)
  WHERE live)
SELECT ids FROM state WHERE NOT live ORDER BY word
"""

# Occurrences that overlap (as in "aaa") form runs; every other one of a run, from its left end, is contracted.
_ENCODE_LONG = """
WITH RECURSIVE state(word, place, token, live) AS (
  SELECT word, unnest(range(len(ids)))::INT, unnest(ids), true FROM spelled
  UNION ALL
  SELECT word, place, CASE WHEN taken THEN rank ELSE token END, best IS NOT NULL
  FROM (
    SELECT *, lag(taken, 1, false) OVER (PARTITION BY word ORDER BY place) AS taken_before
    FROM (
      SELECT *, coalesce(rank = best, false)
                AND (row_number() OVER (PARTITION BY word, rank IS NOT DISTINCT FROM best, run ORDER BY place)) % 2 = 1 AS taken
      FROM (
        SELECT *, nth - row_number() OVER (PARTITION BY word, rank IS NOT DISTINCT FROM best ORDER BY place) AS run
        FROM (
          SELECT word, place, token, rank, min(rank) OVER (PARTITION BY word) AS best,
                 row_number() OVER (PARTITION BY word ORDER BY place) AS nth
          FROM (SELECT word, place, token, lead(token) OVER (PARTITION BY word ORDER BY place) AS next FROM state WHERE live)
          LEFT JOIN merges ON first_second = token::BIGINT * {factor} + next))))
  WHERE NOT taken_before)
SELECT list(token ORDER BY place) AS ids FROM state WHERE NOT live GROUP BY word ORDER BY word
"""

_DECODE = "SELECT coalesce(bytes, ''::BLOB) AS bytes FROM coded LEFT JOIN vocabulary USING (token) ORDER BY place"


class Recent(dict):
    """Results by key, in two generations: once ``limit`` are known, only those asked for again stay."""

    def __init__(self, limit: int = KEPT):
        super().__init__()
        self._limit, self._before = limit, {}

    def missing(self, keys: set) -> list:
        """Which of ``keys`` have no result yet; the others are at hand until the next call."""
        if len(self) > self._limit:
            self._before = dict(self)
            self.clear()
        absent = keys - self.keys()
        again = {key: self._before[key] for key in absent if key in self._before}
        self.update(again)
        return list(absent - again.keys())


def gather(values: list[bytes], order: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Ids per text from the ids of each distinct piece (packed int32), the pieces' order and each text's offsets in it."""
    ends = np.cumsum([0, *map(len, values)], dtype=np.int64) // 4
    lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(values), np.int32)))
    taken = lists.take(order)
    at = taken.offsets.to_numpy()
    return pa.ListArray.from_arrays(pa.array((at - at[0])[offsets]), taken.flatten())


class BytePairCoder:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file (base64 token and rank per line)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._split = regex.compile(SPLIT)
        self._known = Recent()
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        first, second, rank = np.array(pairs, np.int64).T
        factor = max(ranks.values()) + 1  # makes one number of two ids
        self._short, self._long = _ENCODE.format(factor=factor), _ENCODE_LONG.format(factor=factor)
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        self._load("merges", {"first_second": first * factor + second, "rank": rank.astype(np.int32)})
        self._load("vocabulary", {"token": np.array(list(ranks.values()), np.int32), "bytes": pa.array(ranks, pa.binary())})

    def _load(self, name: str, columns: dict) -> None:
        self._db.register("loaded", pa.table(columns))
        self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM loaded")

    def _encode_words(self, words: list[str], query: str) -> Iterator[bytes]:
        raw = pa.array(words, pa.string())
        data, offsets = flat_bytes(raw)
        tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(self._byte_ids[data]))
        self._db.register("spelled", pa.table({"word": np.arange(len(raw), dtype=np.int32), "ids": tokens}))
        found = self._db.sql(query).to_arrow_table()["ids"].combine_chunks()
        ids = np.ascontiguousarray(found.flatten().to_numpy(), np.int32).tobytes()
        ends = (np.cumsum([0, *pc.list_value_length(found).to_numpy()]) * 4).tolist()
        return (ids[lo:hi] for lo, hi in zip(ends, ends[1:]))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """One list of ids (int32) per text; the array must hold no nulls."""
        coded, offsets = pieces(texts)
        # A space and letters are one match of the pattern.
        split = [[x] if x.isascii() and x[:1] == " " and x[1:].isalpha() else self._split.findall(x) for x in coded.dictionary.to_pylist()]
        new = self._known.missing({w for words in split for w in words})
        sizes = np.array([len(w.encode()) for w in new], np.int64)
        order = np.argsort(sizes, kind="stable")
        # Words of like length end their merges together, so few rows wait for others.
        part = np.cumsum(sizes[order]) // QUERY_BYTES * 2 + (sizes[order] > LONG_WORD)
        for some in np.split(order, np.flatnonzero(np.diff(part)) + 1) if new else []:
            words = [new[i] for i in some]
            self._known.update(zip(words, self._encode_words(words, self._long if sizes[some[-1]] > LONG_WORD else self._short)))
        return gather([b"".join([self._known[w] for w in words]) for words in split], coded.indices, offsets)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each list of ids; the array must hold no nulls."""
        flat, found = ids.flatten(), [pa.array([], pa.binary())]
        for lo in range(0, len(flat), QUERY_IDS):
            some = flat.slice(lo, QUERY_IDS)
            self._db.register("coded", pa.table({"place": np.arange(len(some), dtype=np.int32), "token": some}))
            found += self._db.sql(_DECODE).to_arrow_table()["bytes"].cast(pa.binary()).chunks
        at = ids.offsets.to_numpy()
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(at - at[0]), pa.concat_arrays(found)), b"")


@lru_cache(maxsize=2)
def byte_pair_coder(path: str) -> BytePairCoder:
    """This process's coder for a rank file, so that later tasks find its words known."""
    return BytePairCoder(path)


def with_token_ids(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array<int>) of every row; null and empty texts have no ids, repeated rows stay."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": byte_pair_coder(ranks).encode(batch["text"])})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def with_decoded(encoded: DataFrame, ranks: str, finish: Finish | None = None) -> DataFrame:
    """Add ``decoded`` (binary) to rows of ``doc_id`` and ``ids``; null ids decode to no bytes.

    ``finish`` may reduce the columns while they are still in the task that decodes them.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                some = batch.slice(lo, 1000)
                ids = pc.fill_null(some["ids"], []) if some["ids"].null_count else some["ids"]
                done = pa.record_batch({"doc_id": some["doc_id"], "ids": ids, "decoded": byte_pair_coder(ranks).decode(ids)})
                yield finish.apply(done) if finish else done

    return encoded.select("doc_id", "ids").mapInArrow(decode, finish.schema if finish else "doc_id long, ids array<int>, decoded binary")
