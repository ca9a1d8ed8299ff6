"""Toxicity scores from character n-grams.

A linear classifier on which n-grams of characters a text holds.  Each n-gram
counts with its naive Bayes log-count ratio, the logarithm of how much more often
toxic texts hold it than others; logistic regression then weighs the ratios.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.labelled import PER_CLASS, Adam, scored, sigmoid, training_rows
from turnstile.llm.texts import flat_bytes, release_memory, slices

#: Lengths of n-grams in UTF-8 bytes, and bits of their hashes.
SIZES, BITS = (4, 6), 20
#: Standard errors by which a log-count ratio must differ from 0 for its n-gram to count.
CERTAINTY = 4.0
#: Bytes of training texts whose n-grams are taken at once, which bounds the memory of training.
TRAINING_BYTES = 1 << 18


def _letters() -> np.ndarray:
    """Lower-cases A-Z and reads white space, digits and punctuation as one word boundary."""
    table = np.arange(256, dtype=np.uint32)
    table[65:91] += 32
    table[[b for b in range(128) if not chr(b).isalpha()]] = 32
    return table


_LETTERS = _letters()


def ngrams(texts: pa.StringArray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of each text, as text numbers and hashes; only those marked in ``wanted``."""
    raw, at = flat_bytes(texts)
    # One boundary stands before and after each text.
    place = np.arange(len(raw)) + np.repeat(np.arange(1, len(at)), np.diff(at))
    letters = np.full(len(raw) + len(at), 32, np.uint32)
    letters[place] = _LETTERS[raw]
    ends = at + np.arange(len(at))
    found = []
    for size in SIZES:
        hashes = np.full(max(0, len(letters) - size + 1), size, np.uint32)
        for i in range(size):
            hashes = (hashes ^ letters[i : i + len(hashes)]) * np.uint32(0x01000193)
        hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BITS)
        start = np.arange(len(hashes)) if wanted is None else np.flatnonzero(wanted[hashes])
        text = np.searchsorted(ends, start, side="right") - 1
        inside = (start + size <= ends[np.minimum(text + 1, len(ends) - 1)] + 1) & (text < len(ends) - 1)
        found.append(text[inside] << BITS | hashes[start[inside]].astype(np.int64))
    both = np.unique(np.concatenate(found))
    return both >> BITS, both & ((1 << BITS) - 1)


@dataclass
class ToxicityModel:
    """``weights`` holds each hashed n-gram's ratio times its weight, 0 where it does not count."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.StringArray) -> np.ndarray:
        text, gram = ngrams(texts, self.weights != 0)
        return sigmoid(self.bias + np.bincount(text, self.weights[gram], minlength=len(texts)))


def fit(texts: pa.StringArray, y: np.ndarray, weight: np.ndarray, steps: int = 150, decay: float = 1e-4) -> ToxicityModel:
    """Train on labelled texts; with only one class at hand, every score is that class's smoothed share."""
    total = np.array([weight[y == 0].sum(), weight[y == 1].sum()]) + 0.5
    bias = np.log(total[1] / total[0])
    weights = np.zeros(1 << BITS, np.float64)
    if not len(y) or y.min() == y.max():
        return ToxicityModel(weights, bias)
    parts = [part["text"] for part in slices(iter([pa.record_batch({"text": texts})]), limit=TRAINING_BYTES)]
    starts = np.cumsum([0, *map(len, parts)])
    held = np.full((2, 1 << BITS), 0.5)
    for lo, part in zip(starts, parts):
        text, gram = ngrams(part)
        for c in (0, 1):
            held[c] += np.bincount(gram[y[text + lo] == c], minlength=1 << BITS)
    sizes = [(y == c).sum() + 1 for c in (0, 1)]
    ratio = np.log(held[1] / sizes[1]) - np.log(held[0] / sizes[0])
    ratio[np.abs(ratio) < CERTAINTY * np.sqrt(1 / held[0] + 1 / held[1])] = 0
    known = [ngrams(part, ratio != 0) for part in parts]
    text = np.concatenate([t + lo for lo, (t, _) in zip(starts, known)])
    gram = np.concatenate([g for _, g in known])
    del known
    used = np.bincount(gram, minlength=1 << BITS) > 0
    names, gram = np.flatnonzero(used), (np.cumsum(used) - 1)[gram]
    value, w = ratio[names], np.full(len(names), 0.1)
    move_w, move_b = Adam(w, 0.02), Adam(np.zeros(1), 0.05)
    for _ in range(steps):
        p = sigmoid(bias + np.bincount(text, (w * value)[gram], minlength=len(y)))
        wrong = weight * (p - y) / weight.sum()
        w -= move_w.step(np.bincount(gram, wrong[text], minlength=len(names)) * value + decay * w)
        bias -= move_b.step(wrong.sum(keepdims=True))[0]
    weights[names] = w * value
    return ToxicityModel(weights, bias)


def with_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to ``docs``, learned from ``labels`` (doc_id, toxic) of documents that are not held out.

    Only ``text`` is scored, in full; null and empty texts get the score of a
    text without known n-grams.  ``docs`` keeps its rows and its
    columns, but for an earlier ``toxicity``.
    """
    model = fit(*training_rows(docs, labels, "toxic", per_class))
    release_memory()
    return docs.withColumn("toxicity", scored(F.col("text"), model.score))
