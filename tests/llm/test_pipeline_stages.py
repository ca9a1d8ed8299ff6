"""The stages of the corpus pipeline and the scoring jobs, on documents made up for the test."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from turnstile.llm import jobs
from turnstile.llm.texts import SLICE_BYTES
from turnstile.llm.workers import bound_batches

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COPIES = {2000, 2001, 2002}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Insults make a third of the texts toxic, shouting a fifth of them poor; three clean ones are copies that hold an address."""
    dice, path = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    word = lambda: "".join(dice.choice("aeioulmnrst") for _ in range(5))
    texts, labels = {}, []
    for i in range(1200):
        words = [word() for _ in range(dice.randint(20, 60))]
        toxic, poor = i % 3 == 0, i % 5 == 0
        words[3] = dice.choice(("blockheads", "nincompoop")) if toxic else words[3]
        texts[i] = " ".join(w.upper() + "!!" if poor else w for w in words)
        labels.append((i, int(toxic), int(not poor)))
    shared = " ".join(word() for _ in range(60))
    texts |= {2000: f"{shared} {word()} a@b.de", 2001: f"{shared} {word()} a@b.de", 2002: f"{shared} {word()} a@b.de", 3000: None, 3001: ""}
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return path, texts


def _kept(stage, spark, corpus, rows=None):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet") if rows is None else spark.createDataFrame(rows, SCHEMA)
    found = stage(spark, docs, corpus[0])
    assert found.columns == docs.columns
    return found.collect()


@pytest.mark.parametrize(("stage", "every"), [(corpus_pipeline.drop_toxic, 3), (corpus_pipeline.drop_poor, 5)])
def test_classified_documents_go(spark, corpus, stage, every):
    kept = {r["doc_id"]: r["text"] for r in _kept(stage, spark, corpus)}
    good = {i for i in range(1200) if i % every}
    assert len(good & set(kept)) > 0.97 * len(good) and len(set(range(0, 1200, every)) & set(kept)) < 0.05 * 1200 / every
    assert all(corpus[1][i] == text for i, text in kept.items())


def test_one_of_each_group_of_copies_stays(spark, corpus):
    rows = [(i, corpus[1][i], None, None, 1) for i in (1, 2, *COPIES, 3000, 3001)]
    kept = [r["doc_id"] for r in _kept(corpus_pipeline.drop_near_copies, spark, corpus, [*rows, rows[0]])]
    assert len(kept) == len(set(kept)) and set(kept) - COPIES == {1, 2, 3000, 3001} and len(COPIES & set(kept)) == 1


def test_texts_go_to_python_in_small_batches(spark):
    session = spark.newSession()
    few = session.createDataFrame([(1, "some words", None, None, 10)], SCHEMA)
    corpus_pipeline.drop_near_copies(session, few, "")
    long = session.range(0, 2000, 1, 1).select(F.repeat(F.lit("word "), 4000).alias("text"))
    sizes = [r["bytes"] for r in long.mapInArrow(lambda batches: (pa.record_batch({"bytes": [b.nbytes]}) for b in batches), "bytes long").collect()]
    assert sum(sizes) >= 2000 * 20_000 and max(sizes) <= SLICE_BYTES


def test_a_batch_size_that_the_session_sets_stays(spark):
    session, name = spark.newSession(), "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(name, "1000000")
    bound_batches(session)
    assert session.conf.get(name).startswith("1000000")


def test_personal_data_is_masked(spark, corpus):
    found = _kept(corpus_pipeline.mask_personal_data, spark, corpus, [(1, "mail a@b.de now", "en", "web", 15), (2, None, None, None, None), (3, "clean", None, None, 5)])
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in found} == {1: ("mail [EMAIL] now", 16), 2: (None, None), 3: ("clean", 5)}


def test_all_stages(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus[0]).collect()
    kept = {r["doc_id"] for r in rows}
    clean = {i for i in range(1200) if i % 3 and i % 5}
    assert len(kept & clean) > 0.95 * len(clean) and len(kept - clean - COPIES - {3000, 3001}) < 30 and len(kept & COPIES) == 1
    assert all(len(r["ids"]) == r["length"] and r["offset"] + r["length"] <= 2048 for r in rows)


@pytest.mark.parametrize(("job", "threshold", "label"), [(jobs.toxicity_scores, 0.5, lambda i: i % 3 == 0), (jobs.quality_scores, 0.3, lambda i: i % 5 != 0)])
def test_scores(spark, corpus, job, threshold, label):
    rows = job(spark, corpus[0]).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(corpus[1])
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= threshold)
    assert np.mean([r["predicted"] == label(r["doc_id"]) for r in rows if r["held_out"] and r["doc_id"] < 1200]) > 0.95


def test_nearest_vectors(spark, tmp_path):
    vectors = np.random.default_rng(4).normal(size=(120, 8)).astype(np.float32)
    rows = [*enumerate(vectors.tolist()), (150, None), (151, [float("nan")] * 8)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = np.floor(vectors.astype(float) * 256).astype(int)
    expected = set()
    for q in (0, 50, 100):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(120) if i != q)[:5]
        expected |= {(q, n, i, -score) for n, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, str(tmp_path)).collect()} == expected
