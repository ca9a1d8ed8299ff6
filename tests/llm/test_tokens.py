"""Token operators against the libraries whose results they must equal."""

from __future__ import annotations

import base64
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from turnstile.llm import byte_pair, packing, token_files
from turnstile.llm.byte_pair import SPLIT, BytePairCoder, with_decoded, with_token_ids
from turnstile.llm.piece_encoder import PieceEncoder
from turnstile.llm.token_counts import TokenCounter, count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, BYTES, WORDS = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "word_bpe_49k.json"))


def _texts() -> list[str]:
    dice = random.Random(7)
    scraps = ["".join(dice.choice("ab \n\t's\x85 .!éÁİΣ<|>") for _ in range(dice.randint(0, 40))) for _ in range(400)]
    long = "".join(dice.choice("abcdehilnorst") for _ in range(3000))
    return ["", "  a   b \n \n c\t\t d", "<|endoftext|>a <|ENDOFTEXT|> b", "don't 's !'s", "a" * 1000, "日本語 テキスト。" * 50, "\x00 \x01", long, "end \n", *scraps]


TEXTS = _texts()
SCHEMA = "doc_id long, text string, ids int"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with a null, a repeated row, and a column whose name the operators use themselves."""
    return spark.createDataFrame([*[(i, t, 0) for i, t in enumerate(TEXTS)], (9000, None, 0), (9001, "twice", 0), (9001, "twice", 0)], SCHEMA)


def test_byte_pair_ids_and_round_trip():
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, open(RANKS, "rb"))}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    coder = BytePairCoder(RANKS)
    ids = coder.encode(pa.array(TEXTS))
    assert ids.to_pylist() == [library.encode_ordinary(t) for t in TEXTS]
    assert coder.decode(ids).to_pylist() == [t.encode() for t in TEXTS]


def test_merging_words_sorts_no_tokens():
    coder = BytePairCoder(RANKS)
    coder.encode(pa.array(["some words"]))
    steps = coder._db.execute("EXPLAIN " + coder._short).fetchall()[0][1].lower()
    assert "join" in steps and "window" not in steps  # a window would sort all tokens again for each merge


def test_decoding_in_several_queries(monkeypatch):
    monkeypatch.setattr(byte_pair, "QUERY_IDS", 3)
    coder, texts = BytePairCoder(RANKS), ["left out", "", "several words, é日", "", "end"]
    assert coder.decode(coder.encode(pa.array(texts)).slice(1)).to_pylist() == [t.encode() for t in texts[1:]]
    assert coder.decode(pa.array([[], []], pa.list_(pa.int32()))).to_pylist() == [b"", b""]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_piece_encoder_equals_the_library(path):
    assert PieceEncoder(path).encode(pa.array(TEXTS)).to_pylist() == [x.ids for x in Tokenizer.from_file(path).encode_batch(TEXTS, add_special_tokens=False)]


def test_counts_equal_the_library():
    assert TokenCounter(BYTES).count(pa.array(TEXTS)).tolist() == [len(x.ids) for x in Tokenizer.from_file(BYTES).encode_batch(TEXTS, add_special_tokens=False)]


def test_nulls_repeats_and_empty_tables(docs):
    decoded = with_decoded(with_token_ids(docs, RANKS), RANKS)
    assert decoded.where("doc_id = 9000").first()["ids"] == []
    assert [bytes(r["decoded"]) for r in decoded.where("doc_id = 9001").collect()] == [b"twice"] * 2
    assert count_tokens(docs, BYTES).where("doc_id = 9000").first()[1:] == (0, 0)
    assert count_tokens(docs.limit(0), BYTES).count() == with_token_ids(docs.limit(0), RANKS).count() == 0


def test_token_files_hold_all_ids_in_order(spark, docs, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path, BYTES)
    files = token_files.read_token_files(spark, path)
    rows = token_files.token_checksums(files).join(token_files.file_starts(files), "part").collect()
    rows.sort(key=lambda r: r["file_start"] + r["position"])
    assert [r["doc_id"] for r in rows] == [*range(len(TEXTS)), 9000, 9001, 9001]
    assert [r["file_start"] + r["position"] for r in rows] == np.cumsum([0, *[r["n_tokens"] for r in rows]])[:-1].tolist()
    ids = [*Tokenizer.from_file(BYTES).encode(TEXTS[1], add_special_tokens=False).ids, 0]
    assert rows[1]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_places_each_piece_once_without_gaps(docs):
    packed = packing.pack(packing.cut_documents(docs, WORDS, capacity=64), capacity=64).collect()
    sequences, tokens = defaultdict(list), defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        tokens[r["doc_id"]].append((r["start"], r["ids"]))
    for pieces in sequences.values():
        ends = np.cumsum([0, *[length for _, length in sorted(pieces)]])
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 64
    assert sum(r["length"] for r in packed) > 0.95 * 64 * len(sequences)
    library = Tokenizer.from_file(WORDS)
    for doc_id, text in enumerate(TEXTS):
        assert sum((ids for _, ids in sorted(tokens[doc_id])), []) == [*library.encode(text, add_special_tokens=False).ids, 1]
    assert tokens[9000] == [(0, [1])] and len(tokens[9001]) == 2


def test_packing_an_empty_table(docs):
    assert packing.pack(packing.cut_documents(docs.where(F.lit(False)), WORDS)).count() == 0


def test_pipeline_writes_the_ids_of_its_sequences(spark, docs):
    sequences = defaultdict(dict)
    for r in corpus_pipeline.pack_documents(spark, docs.where("doc_id < 9000"), "").collect():
        sequences[r["sequence_id"]][r["offset"]] = r["ids"]
    ids = [x for pieces in sequences.values() for _, piece in sorted(pieces.items()) for x in piece]
    library = Tokenizer.from_file(WORDS)
    assert sorted(ids) == sorted(x for text in TEXTS for x in [*library.encode(text, add_special_tokens=False).ids, 1])
