"""Arrow and NumPy helpers for working on whole columns of text at once.

Tasks receive Arrow batches.  ``slices`` cuts them to a bounded number of text
bytes, ``pieces`` cuts texts at white space and finds the distinct pieces, and
``Words`` finds every word of a batch and hashes it without a Python loop.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode White_Space, as an RE2 character class.
WHITE_SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
SLICE_BYTES = 8 << 20
#: Text whose words are hashed at once; this takes about 60 times as much memory for a moment.
WORD_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_powers: dict[int, np.ndarray] = {}


class Finish(NamedTuple):
    """A last step on an operator's Arrow batches, run in the same task, and the schema it leaves."""

    apply: Callable[[pa.RecordBatch], pa.RecordBatch]
    schema: str


_malloc_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give memory that is no longer used back to the machine.

    Spark keeps its Python workers for later tasks, beside which other workers and
    the executor need room; allocators would keep what the largest slice took.
    """
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches by rows into parts of about ``limit`` text bytes; nulls in ``column`` become ''."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at).cast(pa.string()), "")
        batch = batch.set_column(at, column, texts)
        part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            if hi > lo:
                yield batch.slice(lo, hi - lo)
        del batch, texts
        release_memory()


def pieces(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut every text before each run of white space.

    Returns the pieces of all texts in order, dictionary-encoded, and the
    offsets of each text's pieces.  A tokenizer whose split pattern lets white
    space stand only at the start of a match gives the same tokens for the
    pieces one by one as for the whole text.
    """
    mark = next(c for c in map(chr, range(0xE000)) if not pc.any(pc.match_substring(texts, c)).as_py())
    cut = pc.split_pattern(pc.replace_substring_regex(texts, f"([{WHITE_SPACE}]+)", f"{mark}\\1"), mark)
    offsets = cut.offsets.to_numpy()
    return cut.flatten().dictionary_encode(), offsets - offsets[0]


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; grows as needed and is kept."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def flat_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's offsets in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """Every maximal run of bytes outside ``separators`` in each text, with A-Z lower-cased.

    ``hash`` holds a 64-bit hash of each word, ``start`` and ``end`` its bytes
    in ``data``, and ``offsets`` the words of each text.
    """

    SEPARATORS = b" \t\n\v\f\r"

    def __init__(self, texts: pa.StringArray, separators: bytes = SEPARATORS):
        raw, at = flat_bytes(texts)
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        apart = np.zeros(256, dtype=bool)
        apart[list(separators)] = True
        self.data, self.text_offsets = raw, at
        inside = ~apart[raw]
        edge = np.zeros(len(raw) + 1, dtype=bool)
        edge[at] = True
        before = np.concatenate([[False], inside])
        after = np.concatenate([inside, [False]])
        self.start = np.flatnonzero(after & (edge | ~before))
        self.end = np.flatnonzero(before & (edge | ~after))
        self.offsets = np.searchsorted(self.start, at)
        total = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum((lower[raw].astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(raw)), out=total[1:])
        self.hash = mix((total[self.end] - total[self.start]) * powers(_INVERSE, len(raw) + 1)[self.start])
