"""Turn raw documents into packed training sequences, stage by stage.

Toxic and poor documents go, one document of each group of near copies stays,
personal data is masked, and what is left is packed.  Each stage reads what the
one before it wrote, so a stage that fails can be run again on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import jobs, packing
from turnstile.llm.jaccard_join import similar_documents
from turnstile.llm.personal_data import masked, with_personal_data
from turnstile.llm.quality import with_quality
from turnstile.llm.toxicity import with_toxicity
from turnstile.llm.workers import bound_batches, share_package
from turnstile.session import new_run_folder


def _ready(spark: SparkSession) -> None:
    share_package(spark)
    bound_batches(spark)


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    _ready(spark)
    return with_toxicity(docs, _labels(spark, sf_dir)).where(F.col("toxicity") < jobs.TOXIC).select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as poor."""
    _ready(spark)
    return with_quality(docs, _labels(spark, sf_dir)).where(F.col("quality_score") >= jobs.GOOD).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Rows are told apart by id and text, since ids may repeat; of rows that are
    equal in both, one stays.
    """
    _ready(spark)
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = similar_documents(keyed.select(F.col("_key").alias("doc_id"), "text"))
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_key"))
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a mark of its kind in place of each piece of personal data."""
    clean = with_personal_data(docs).withColumn("text", masked(F.col("text"), F.col("personal_data")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids in pieces, and where they go in sequences of at most 2,048."""
    _ready(spark)
    return packing.pack(packing.cut_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``; their results stay under the shared folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
