"""Exact token counts without producing tokens.

A word starts as one symbol per byte, linked to its neighbours.  A heap holds
the adjacent pairs that the vocabulary can merge; the lowest rank is popped and
merged until none is left, and the count is the symbols minus the merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.byte_pair import SPLIT
from turnstile.llm.piece_encoder import byte_letters
from turnstile.llm.texts import pieces, slices

#: Pieces whose counts a process keeps; it starts afresh beyond them.
KEPT_PIECES = 400_000


class TokenCounter:
    """Counts tokens as a byte-level BPE file of the ``tokenizers`` library gives them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        raw = {token: bytes(letters[c] for c in token) for token in spec["model"]["vocab"] if all(c in letters for c in token)}
        self._ranks: dict[tuple[bytes, bytes], int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            first, second = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks[raw[first], raw[second]] = rank
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self._special = regex.compile(f"({'|'.join(special)})") if special else None
        self._split = regex.compile(SPLIT)
        self._known: dict[str, int] = {}

    def count_word(self, word: bytes) -> int:
        """Tokens of one match of the split pattern."""
        n, ranks = len(word), self._ranks
        symbol: list[bytes | None] = [word[i : i + 1] for i in range(n)]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, symbol[i], symbol[i + 1]) for i in range(n - 1) if (rank := ranks.get((symbol[i], symbol[i + 1]))) is not None]
        heapify(heap)
        merges = 0
        while heap:
            _, i, first, second = heappop(heap)
            j = after[i]
            if symbol[i] != first or j == n or symbol[j] != second:
                continue  # one of the two was merged with another neighbour meanwhile
            merges += 1
            symbol[i], symbol[j] = first + second, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks.get((symbol[i], symbol[k]))) is not None:
                    heappush(heap, (rank, i, symbol[i], symbol[k]))
            if (h := before[i]) >= 0 and (rank := ranks.get((symbol[h], symbol[i]))) is not None:
                heappush(heap, (rank, h, symbol[h], symbol[i]))
        return n - merges

    def _count_piece(self, piece: str) -> int:
        if self._special and len(parts := self._special.split(piece)) > 1:
            return len(parts) // 2 + sum(map(self._count_piece, parts[::2]))
        total = 0
        for word in self._split.findall(piece):
            if (n := self._known.get(word)) is None:
                n = self._known[word] = self.count_word(word.encode())
            total += n
        return total

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Tokens of each text; the array must hold no nulls."""
        coded, offsets = pieces(texts)
        if len(self._known) > KEPT_PIECES:
            self._known.clear()
        counts = np.array([self._count_piece(x) for x in coded.dictionary.to_pylist()], np.int64)
        running = np.concatenate([[0], np.cumsum(counts[coded.indices.to_numpy()])]) if len(counts) else np.zeros(1, np.int64)
        return np.diff(running[offsets])


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """This process's counter for a tokenizer file, so that later tasks find its words known."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row; null and empty texts have 0, repeated rows stay."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch["text"]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                    "n_tokens": pa.array(token_counter(tokenizer).count(texts)),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
