"""Entry points of the text operators: functions of ``(spark, source_dir)``.

``source_dir`` holds ``documents.parquet``, ``labels.parquet`` and
``embeddings.parquet``.  Tokenizer files come from the folder named by the
environment variable TOKENIZER_DIR.  Each job covers the whole table and returns
checksums in place of token ids, so that results can be compared between runs.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import best_fit, byte_pair, jaccard_join, merkle, packing, personal_data, quality, source_divergence, token_counts, token_files, toxicity, vector_search
from turnstile.llm.labelled import held_out
from turnstile.llm.texts import Finish
from turnstile.llm.workers import share_package
from turnstile.session import new_run_folder

#: Scores from which a document counts as toxic, and as good.
TOXIC, GOOD = 0.5, 0.3


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _packed_lists(lists: pa.ListArray) -> list[memoryview]:
    """Each list of ids as little-endian unsigned 32-bit integers."""
    at = lists.offsets.to_numpy()
    flat = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<u4")).cast("B")
    return [flat[4 * lo : 4 * hi] for lo, hi in zip(at, at[1:])]


def byte_pair_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and give the digests of both."""

    def digests(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array(np.diff(batch["ids"].offsets.to_numpy()).astype(np.int64)),
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in _packed_lists(batch["ids"])],
                "decoded_sha256": [hashlib.sha256(x.as_buffer()).hexdigest() for x in batch["decoded"]],
            }
        )

    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    encoded = byte_pair.with_token_ids(_table(spark, source_dir, "documents"), ranks)
    return byte_pair.with_decoded(encoded, ranks, Finish(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    docs = _table(spark, source_dir, "documents")
    return packing.pack(packing.cut_documents(docs, _tokenizer("word_bpe_49k.json"), finish=_piece_checksums()))


def _piece_checksums() -> Finish:
    """A checksum in place of each piece's ids."""

    def checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
        crc = pa.array([zlib.crc32(x) for x in _packed_lists(batch["ids"])], pa.int64())
        return pa.record_batch({name: batch[name] for name in ("doc_id", "start", "length")} | {"ids_crc32": crc, "doc_tokens": batch["doc_tokens"]})

    return Finish(checksums, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def best_fit_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of at most 1,024 tokens as best fit finds, cutting only longer ones."""
    docs, size = _table(spark, source_dir, "documents"), 1024
    pieces = packing.cut_documents(docs, _tokenizer("byte_bpe_50k.json"), size, end_id=2, finish=_piece_checksums(), short_first=True)
    placed = best_fit.pack_best_fit(pieces, size)
    return placed.select("doc_id", F.ceil(F.col("start") / size).cast("int").alias("piece"), "start", "length", "ids_crc32", "sequence_id", "offset")


def divergent_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and which words set each apart."""
    return source_divergence.source_divergence(_table(spark, source_dir, "documents"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count every document's tokens and mark those beyond 512."""
    counts = token_counts.count_tokens(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def token_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's ids as ORC files under the shared folder, and describe what they hold."""
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, source_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    files = token_files.read_token_files(spark, path)
    rows = token_files.token_checksums(files).join(token_files.file_starts(files), "part")
    return rows.select("doc_id", (F.col("file_start") + F.col("position")).alias("start"), "n_tokens", "ids_crc32")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest rows, by inner product of quantised vectors, for every fiftieth embedding."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, whose last third comes from the next document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = merkle.with_next(merkle.with_fingerprint(docs, "text", "fingerprint"), "doc_id", ["text", "fingerprint"])
    n_chars = F.length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n_chars - third), F.substring(F.col("next_text"), F.lit(1), third))
    docs = merkle.with_fingerprint(docs.withColumn("edited", edited), "edited", "edited_fingerprint")
    return docs.select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        merkle.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        merkle.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and locate personal data in every document."""
    docs = personal_data.with_personal_data(_table(spark, source_dir, "documents").select("doc_id", "text"))
    base = ("email", "ip", "card", "phone")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    spans = F.col("personal_data")
    of = lambda *kinds: F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return docs.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(written(of(*base)), 256).alias("base_sha256"),
        written(spans).alias("spans"),
        spans["score"].alias("scores"),
    )


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more."""
    return jaccard_join.similar_documents(_table(spark, source_dir, "documents"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return _scores(toxicity.with_toxicity(docs, _table(spark, source_dir, "labels")), "toxicity", TOXIC)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for quality."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return _scores(quality.with_quality(docs, _table(spark, source_dir, "labels")), "quality_score", GOOD)


def _scores(docs: DataFrame, score: str, threshold: float) -> DataFrame:
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col(score).alias("score"), (F.col(score) >= threshold).cast("int").alias("predicted")
    )
