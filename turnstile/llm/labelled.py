"""Training rows for the document classifiers, and which rows are held out."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.texts import WORD_BYTES, slices

#: Training texts per class, and the longest text that is taken for training.
PER_CLASS, LONGEST = 4000, 50_000


def held_out(doc_id: Column) -> Column:
    """True for a fifth of all documents, by checksum of the id; no classifier learns their labels."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, per_class: int = PER_CLASS, longest: int = LONGEST) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Texts, their labels (0 or 1), and weights that restore the classes' shares.

    At most ``per_class`` documents of each class are taken, in the order of a
    hash of their ids, so the sample is the same in every run and its size does
    not follow the corpus.  Rows without a label, an id or a text are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1) & ~held_out(F.col("doc_id"))).dropna()
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = F.xxhash64("doc_id")
    sample = known.where("label = 0").orderBy(order).limit(per_class).unionByName(known.where("label = 1").orderBy(order).limit(per_class))
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, longest))
    rows = texts.join(F.broadcast(sample.distinct()), "doc_id").select("doc_id", "text", "label").toArrow().combine_chunks().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    y = rows["label"].to_numpy().astype(np.float64)
    share = {c: totals.get(c, 0) / max(1, (y == c).sum()) for c in (0, 1)}
    weight = np.where(y == 1, share[1], share[0])
    text = pa.concat_arrays(rows["text"].cast(pa.string()).chunks) if len(y) else pa.array([], pa.string())
    return text, y, weight / max(weight.mean(), 1e-9) if len(y) else weight


def scored(text: Column, score: Callable[[pa.StringArray], np.ndarray]) -> Column:
    """``score`` of every text, null counting as empty.

    Only this column goes to Python, and a small part at a time, which bounds the
    memory of the n-grams or words that are hashed at once.
    """

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [score(part["text"]) for part in slices(iter([pa.record_batch({"text": texts})]), limit=WORD_BYTES)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return scores(text)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Adam steps for one array of parameters."""

    def __init__(self, like: np.ndarray, rate: float):
        self.rate, self.mean, self.square, self.steps = rate, np.zeros_like(like), np.zeros_like(like), 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        return self.rate * (self.mean / (1 - 0.9**self.steps)) / (np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-8)
