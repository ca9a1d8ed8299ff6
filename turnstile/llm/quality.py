"""Quality scores from a factorisation machine.

Inputs are a text's hashed words, statistics of its structure (capitals,
punctuation, digits, repetition, line and word length) and its size.  Besides a
weight, every input has a short vector, and two inputs that occur together add
the product of their vectors.  The sum over all pairs takes linear time: half of
the squared sum minus the sum of squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.labelled import PER_CLASS, Adam, scored, sigmoid, training_rows
from turnstile.llm.texts import Words, mix, release_memory

#: Hashed words, classes of each statistic, and the length of an input's vector.
WORDS, CLASSES, FACTORS = 1 << 15, 16, 6
STATISTICS = ("capitals", "punctuation", "digits", "distinct words", "repeats of the word before", "lines", "word length", "size")
INPUTS = WORDS + CLASSES * len(STATISTICS)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _count(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])


def inputs(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text numbers, input numbers and values of all inputs that are not 0.

    A word that stands k times among the n of a text has the value k * n ** -0.5.
    Each input comes once per text, as the sum over pairs of inputs needs it.
    """
    words = Words(texts)
    n = np.diff(words.offsets)
    text = np.repeat(np.arange(len(texts)), n)
    raw, at = words.data, words.text_offsets
    size = np.diff(at)
    capital = (raw >= 65) & (raw <= 90)
    digit = (raw >= 48) & (raw <= 57)
    mark = (raw > 32) & (raw < 127) & ~capital & ~digit & ~((raw >= 97) & (raw <= 122))
    distinct = np.unique(mix(words.hash ^ mix(text.astype(np.uint64))), return_index=True)[1]
    again = np.zeros(len(text), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1])
    shares = [
        _share(_count(capital, at), size),
        _share(_count(mark, at), size),
        _share(_count(digit, at), size),
        _share(np.bincount(text[distinct], minlength=len(texts)), n),
        _share(_count(again, words.offsets), n),
        np.minimum(1, 10 * _share(_count(raw == 10, at), n)),
        np.minimum(1, _share(size, n) / 20),
        np.minimum(1, np.log2(size + 1) / 20),
    ]
    classes = [WORDS + CLASSES * i + np.minimum(CLASSES - 1, s * CLASSES).astype(np.int64) for i, s in enumerate(shares)]
    all_texts = np.tile(np.arange(len(texts)), len(classes))
    values = np.concatenate([_share(1, np.sqrt(n))[text], np.full(len(all_texts), len(classes) ** -0.5)])
    which = np.concatenate([(words.hash % np.uint64(WORDS)).astype(np.int64), *classes])
    each, same = np.unique(np.concatenate([text, all_texts]) * INPUTS + which, return_inverse=True)
    return each // INPUTS, each % INPUTS, np.bincount(same, values, minlength=len(each))


@dataclass
class QualityModel:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def sums(self, text: np.ndarray, which: np.ndarray, value: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """The score before the sigmoid, and each text's sum of vectors."""
        total = np.stack([np.bincount(text, v[which] * value, minlength=texts) for v in self.vectors])
        squares = np.bincount(text, (self.vectors**2).sum(0)[which] * value**2, minlength=texts)
        linear = np.bincount(text, self.weights[which] * value, minlength=texts)
        return self.bias + linear + ((total**2).sum(0) - squares) / 2, total

    def score(self, texts: pa.StringArray) -> np.ndarray:
        return sigmoid(self.sums(*inputs(texts), len(texts))[0])


def fit(texts: pa.StringArray, y: np.ndarray, weight: np.ndarray, passes: int = 12, batch: int = 250, decay: float = 1e-5) -> QualityModel:
    """Train on labelled texts; with only one class at hand, every score is that class's smoothed share."""
    bias = float(np.log((weight[y == 1].sum() + 0.5) / (weight[y == 0].sum() + 0.5)))
    random = np.random.default_rng(0)
    model = QualityModel(bias, np.zeros(INPUTS), random.normal(0, 0.05, (FACTORS, INPUTS)))
    if not len(y) or y.min() == y.max():
        model.vectors[:] = 0
        return model
    order = random.permutation(len(y))
    parts = [(order[lo : lo + batch], inputs(texts.take(pa.array(order[lo : lo + batch])))) for lo in range(0, len(y), batch)]
    move_w, move_v, move_b = Adam(model.weights, 0.05), Adam(model.vectors, 0.02), Adam(np.zeros(1), 0.05)
    for _ in range(passes):
        for rows, (text, which, value) in parts:
            out, total = model.sums(text, which, value, len(rows))
            wrong = weight[rows] * (sigmoid(out) - y[rows]) / len(rows)
            push = wrong[text] * value
            slope = np.stack([np.bincount(which, push * s[text], minlength=INPUTS) for s in total])
            slope -= model.vectors * np.bincount(which, push * value, minlength=INPUTS)
            model.weights -= move_w.step(np.bincount(which, push, minlength=INPUTS) + decay * model.weights)
            model.vectors -= move_v.step(slope + decay * model.vectors)
            model.bias -= float(move_b.step(wrong.sum(keepdims=True))[0])
    return model


def with_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """Add ``quality_score`` (0 to 1) to ``docs``, learned from ``labels`` (doc_id, quality) of documents that are not held out.

    Only ``text`` is scored, in full; null counts as empty, which has a score
    like any other text.  ``docs`` keeps its rows and its
    columns, but for an earlier ``quality_score``.
    """
    model = fit(*training_rows(docs, labels, "quality", per_class))
    release_memory()
    return docs.withColumn("quality_score", scored(F.col("text"), model.score))
