"""Token ids of whole texts from a ``tokenizers`` file, encoding each distinct piece of a batch once.

Texts are cut where no token can cross, and the ids of a text are those of its
pieces in order.  Files of the two usual kinds of byte-pair encoding (byte-level,
and lower-case words whose last symbol is marked) say what they merge in the
order of their ids, so one call of ``tiktoken`` encodes all distinct pieces of a
batch; it is several times as fast as the library the file is made for.  Pieces
for which both might differ, and files of other kinds, go through that library.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from turnstile.llm.texts import WHITE_SPACE, pieces

#: The split patterns of both kinds of files.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_ENDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Stand after each piece and each word: a private-use character, and a control character.
PIECE_END, WORD_END = "\ue000", "\x1f"
#: Longer pieces, in bytes, go through the library.
LONGEST_PIECE = 4096
#: Letters whose lower case is one letter, whatever stands beside them, and that are never composed with others.
_SIMPLE = r"^[^<\x1f\x{130}\x{250}-\x{10ffff}]*$"


def byte_letters() -> dict[str, int]:
    """The byte that each character of a vocabulary stands for: printable ones themselves, the others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceEncoder:
    """Encodes texts without added special tokens; special strings inside texts count as the library's default has it."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            self._read(json.load(file))

    def _read(self, file: dict) -> None:
        """Take the merges over to ``tiktoken`` if the file is of a known kind."""
        model, splits = file["model"], json.dumps(file["pre_tokenizer"], ensure_ascii=False)
        self._words = model.get("end_of_word_suffix") == "</w>" and json.dumps(WORD_ENDS, ensure_ascii=False) in splits
        byte_level = file["normalizer"] is None and '"use_regex": true' in splits and '"add_prefix_space": false' in splits
        self._fast = None
        special = {token["content"]: token["id"] for token in file["added_tokens"]}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if not (self._words or byte_level) or merged != sorted(merged):
            return
        letters, ranks = byte_letters(), {}
        for token, rank in model["vocab"].items():
            if token not in special:
                ends = self._words and token.endswith("</w>")
                ranks[bytes(letters[c] for c in (token[:-4] if ends else token)) + WORD_END.encode() * ends] = rank
        self._end = max(*model["vocab"].values(), *special.values()) + 1
        pattern = f"[^{WORD_END}]+{WORD_END}" if self._words else BYTE_LEVEL
        marks = {PIECE_END: self._end} | ({} if self._words else special)
        self._fast = tiktoken.Encoding("pieces", pat_str=pattern, mergeable_ranks=ranks, special_tokens=marks)

    def _encode_fast(self, some: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and how many each piece has."""
        if self._words:
            space = rf"[{WHITE_SPACE}]"
            match = WORD_ENDS.replace(r"\s", WHITE_SPACE)
            some = pc.replace_substring_regex(pc.replace_substring_regex(pc.utf8_lower(some), space, ""), f"({match})", rf"\1{WORD_END}")
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some), PIECE_END)[0].as_py() + PIECE_END
        ids = self._fast.encode_to_numpy(joined, allowed_special="all").astype(np.int32)
        ends = np.flatnonzero(ids == self._end)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _encode_pieces(self, distinct: pa.StringArray) -> pa.ListArray:
        if not len(distinct):
            return pa.array([], pa.list_(pa.int32()))
        fast = np.zeros(len(distinct), bool)
        if self._fast:
            plain = pc.match_substring_regex(distinct, _SIMPLE) if self._words else pc.invert(pc.match_substring(distinct, PIECE_END))
            fast = pc.and_(plain, pc.less(pc.binary_length(distinct), LONGEST_PIECE)).to_numpy(zero_copy_only=False)
        slow = np.flatnonzero(~fast)
        ids, counts = self._encode_fast(distinct.filter(pa.array(fast))) if fast.any() else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        found = [x.ids for x in self._tokenizer.encode_batch_fast(distinct.take(pa.array(slow)).to_pylist(), add_special_tokens=False)] if len(slow) else []
        ends = np.cumsum([0, *counts, *map(len, found)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([ids, *[np.array(x, np.int32) for x in found]])))
        place = np.empty(len(distinct), np.int64)
        place[np.concatenate([np.flatnonzero(fast), slow])] = np.arange(len(distinct))
        return lists.take(pa.array(place))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """One list of ids (int32) per text; the array must hold no nulls."""
        coded, offsets = pieces(texts)
        taken = self._encode_pieces(coded.dictionary).take(coded.indices)
        at = taken.offsets.to_numpy()
        return pa.ListArray.from_arrays(pa.array((at - at[0])[offsets]), taken.flatten())


@lru_cache(maxsize=4)
def piece_encoder(path: str) -> PieceEncoder:
    """This process's encoder for a file, so that later tasks need not load it."""
    return PieceEncoder(path)
