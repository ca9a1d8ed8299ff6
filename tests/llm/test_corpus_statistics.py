"""Best-fit packing, source divergence and periodic runs against brute force on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from turnstile.llm import packing, periodic_runs, source_divergence
from turnstile.llm.best_fit import pack_best_fit, plan_best_fit

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _one_by_one(lengths: list[int], capacity: int) -> Counter:
    """How many sequences best fit leaves with each amount of room, placing single pieces."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        room = min(fitting) if fitting else capacity
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return Counter(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_planning_on_counts_equals_best_fit_of_single_pieces(seed):
    dice = random.Random(seed)
    lengths = [min(50, int(dice.expovariate(0.1)) + 1) for _ in range(dice.randint(0, 400))]
    slots, filled = defaultdict(list), Counter()
    for p in plan_best_fit(Counter(lengths), 50):
        for turn in range(p.last - p.first):
            sequence = p.sequence + turn // p.each
            slots[sequence].append((p.place + turn % p.each * p.length, p.length))
            filled[sequence] += p.length
    for pieces in slots.values():
        ends = np.cumsum([0, *[length for _, length in sorted(pieces)]])
        assert [place for place, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 50
    assert sorted(length for pieces in slots.values() for _, length in pieces) == sorted(lengths)
    assert Counter(50 - n for n in filled.values()) == _one_by_one(lengths, 50)


def test_only_long_documents_are_cut_and_columns_stay(spark):
    texts = ["", None, "a b c", "word " * 30, "x y " * 64, "twice", "twice"]
    docs = spark.createDataFrame([(min(i, 5), t) for i, t in enumerate(texts)], "doc_id long, text string")
    pieces = packing.cut_documents(docs, BYTES, 64, end_id=2, short_first=True)
    pieces = pieces.withColumns({name: F.lit(77) for name in ("rank", "sequence", "group", "first", "place", "n", "offset")})
    rows = pack_best_fit(pieces, 64).collect()
    library, found = Tokenizer.from_file(BYTES), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        found[r["doc_id"]].append(r["ids"])
        assert (r["rank"], r["sequence"], r["group"], r["first"], r["place"], r["n"]) == (77,) * 6 and r["length"] == len(r["ids"])
    for i, text in enumerate(texts[:5]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert sum(found[i], []) == ids and [len(x) for x in found[i][1:]] == [64] * (-(-len(ids) // 64) - 1)
    assert len(found[5]) == 2 and pack_best_fit(pieces.where(F.lit(False)), 64).count() == 0


def _brute_divergence(docs: list[tuple], min_docs: int, top: int) -> set:
    held, used, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ([x or "" for x in d] for d in docs):
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        held[lang].update(set(words))
        used[lang, source].update(words)
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [w for w, n in held[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[w] for w in kept)
            return [1 + 10**9 * (count[w] + 2) // (total + 2 * len(kept)) for w in kept]

        own = {s: shares(used[lang, s]) for s in names}
        whole = shares(sum((used[lang, s] for s in names), Counter()))
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for s in names:
            pairs = [(o, sum(map(apart, own[s], own[o]))) for o in names if o != s]
            terms = [(w, apart(p, q)) for w, p, q in zip(kept, own[s], whole) if used[lang, s][w] and p > q]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


def test_divergence_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "SHARD_WORDS", 7)
    dice = random.Random(4)
    words = ["été", "Été", "THE", "the", "of", "日本", *["".join(dice.choice("abcD") for _ in range(2)) for _ in range(30)]]
    text = lambda: "".join(dice.choice(words) + dice.choice([" ", ", ", "1", "\n\x00"]) for _ in range(dice.randint(0, 20)))
    docs = [(text(), dice.choice(["en", "fr", None]), dice.choice(["a", "b", "é", None])) for _ in range(150)]
    docs += [(None, "en", "wordless"), ("alone", "de", "a"), ("", "", "b"), *docs[:5]]
    table = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, share int").repartition(5)
    found = source_divergence.source_divergence(table, min_docs=4, top_terms=3).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _brute_divergence(docs, 4, 3)
    assert source_divergence.source_divergence(table.limit(0)).count() == 0


def _brute_runs(words: list) -> list[tuple[int, int, int]]:
    found: list[tuple[int, int, int]] = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])]
        start = 0
        while start < len(same):
            end = start
            while end < len(same) and same[end]:
                end += 1
            length = end - start + period
            # A stretch that already has a shorter period is no run of this one.
            if end > start and length >= max(6, 4 * period) and not any(s <= start and start + length <= s + n for s, n, _ in found):
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def test_runs_equal_brute_force():
    dice = random.Random(8)
    for _ in range(1500):
        words = [dice.randrange(dice.choice([1, 2, 2, 3, 9])) for _ in range(dice.randint(0, 60))]
        if len(words) > 8 and dice.random() < 0.6:
            a, k = dice.randrange(len(words)), dice.randint(3, 8)
            period = 1 + (len(words) - a) // k
            words = [words[a + (i - a) % period] if i >= a else w for i, w in enumerate(words)]
        assert periodic_runs.find_runs(words) == _brute_runs(words)
        found = periodic_runs.passages(np.array(words, np.int64), np.array([0, len(words)])).tolist()
        assert sorted((lo + s, n, q) for lo, hi in found for s, n, q in periodic_runs.find_runs(words[lo:hi])) == _brute_runs(words)


def test_one_word_over_and_over():
    assert periodic_runs.find_runs([0] * 50_000) == [(0, 50_000, 1)]


def test_texts_keep_one_copy_of_what_repeats(spark):
    texts = [None, "", " \t ", "No  runs\there. ", "so " + "ha " * 6 + "he", "ha " * 5, "a b " * 4 + "a c", "A a " * 2 + "a a", "x\xa0y " * 7, "ha " * 3, "ha " * 3]
    rows = periodic_runs.with_runs(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")).orderBy("doc_id").collect()
    assert [[tuple(run) for run in r["runs"]] for r in rows] == [[], [], [], [], [(1, 6, 1)], [], [(0, 9, 2)], [], [(0, 7, 1)], [], []]
    assert [r["collapsed"] for r in rows] == ["", "", "", "No runs here.", "so ha he", "ha ha ha ha ha", "a b c", "A a A a a a", "x\xa0y", "ha ha ha", "ha ha ha"]


def test_runs_stay_within_their_text():
    runs, kept = periodic_runs.collapse(pa.array(["ha ha ha", "ha ha ha", "ho " * 8]))
    assert runs == [[], [], [(0, 8, 1)]] and kept.to_pylist() == ["ha ha ha", "ha ha ha", "ho"]
