"""What the token and text jobs return, against the libraries and plain Python, on rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from turnstile.llm import jobs

TEXTS = {0: "Don't stop.", 1: None, 2: "", 3: "word " * 3000, 4: "mail a@b.de or 10.0.0.1", 7: "Éa  b\n", 9: "Éa  b\n"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return path


def _ids(name: str, end: list[int]) -> dict[int, np.ndarray]:
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, *end], "<u4") for i, t in TEXTS.items()}


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_round_trip_and_counts(spark, folder):
    ids = _ids("byte_bpe_50k.json", [])
    found = {tuple(r) for r in jobs.byte_pair_round_trip(spark, folder).collect()}
    assert found == {(i, len(x), _sha(x.tobytes()), _sha((TEXTS[i] or "").encode())) for i, x in ids.items()}
    found = {tuple(r) for r in jobs.document_token_counts(spark, folder).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()}
    assert found == {(i, len((TEXTS[i] or "").encode()), len(x), len(x) > 512) for i, x in ids.items()}


def test_token_files(spark, folder):
    start, expected = 0, set()
    for i, x in sorted(_ids("byte_bpe_50k.json", [0]).items()):
        expected.add((i, start, len(x), zlib.crc32(x.tobytes())))
        start += len(x)
    assert {tuple(r) for r in jobs.token_id_files(spark, folder).collect()} == expected


@pytest.mark.parametrize(("job", "name", "end"), [(jobs.packed_sequences, "word_bpe_49k.json", 1), (jobs.best_fit_sequences, "byte_bpe_50k.json", 2)])
def test_pieces_cover_each_document_once(spark, folder, job, name, end):
    ids, at = _ids(name, [end]), dict.fromkeys(TEXTS, 0)
    for r in sorted(job(spark, folder).collect(), key=lambda r: (r["doc_id"], r["start"])):
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == at[r["doc_id"]] and r["ids_crc32"] == zlib.crc32(piece.tobytes())
        at[r["doc_id"]] += r["length"]
    assert at == {i: len(x) for i, x in ids.items()}


def test_spans_and_edited_texts(spark, folder):
    rows = {r["doc_id"]: r for r in jobs.personal_data_spans(spark, folder).collect()}
    assert rows[4]["spans"] == "email:5:11,ip:15:23" and rows[4]["base_sha256"] == _sha(b"email:5:11,ip:15:23") and rows[1]["base_sha256"] == _sha(b"")
    order = sorted(TEXTS, reverse=True)
    prints = {r["doc_id"]: r for r in jobs.document_fingerprints(spark, folder).collect()}
    for i, following in zip(order, [*order[1:], order[0]]):
        text, other = TEXTS[i] or "", TEXTS[following] or ""
        third = len(text) // 3
        assert prints[i]["edited_sha256"] == _sha((text[: len(text) - third] + other[:third]).encode()) and prints[i]["n_chars"] == len(text)
    assert prints[7]["fingerprint"] == prints[9]["fingerprint"] and prints[9]["near_next"] == 1


def test_components(spark, folder):
    found = {tuple(r) for r in jobs.document_components(spark, folder).select("doc_id", "n_shingles", "component_id").collect()}
    assert found == {(0, 1, 0), (1, 0, 1), (2, 0, 2), (3, 1, 3), (4, 1, 4), (7, 1, 7), (9, 1, 7)}


def test_divergent_sources(spark, tmp_path):
    """Two sources share one word, and each has one of its own."""
    rows = [(i, "Apple pear" if i % 2 else "apple plum", "en", "odd" if i % 2 else None) for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    share = lambda count, total: 1 + 10**9 * (count + 2) // (total + 6)
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    pair, term = 2 * apart(share(10, 20), share(0, 20)), apart(share(10, 20), share(10, 40))
    columns = ("lang", "source", "part", "item", "value", "rank")
    found = {tuple(r) for r in jobs.divergent_sources(spark, str(tmp_path)).select(*columns).collect()}
    assert found == {
        ("en", "", "pair", "odd", pair, 1),
        ("en", "odd", "pair", "", pair, 1),
        ("en", "", "term", "plum", term, 1),
        ("en", "odd", "term", "pear", term, 1),
    }
