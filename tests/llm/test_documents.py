"""Document operators against brute force on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from turnstile.llm import jaccard_join, merkle, toxicity, vector_search
from turnstile.llm.components import components
from turnstile.llm.jaccard_join import ALL, _ranked, similar_documents
from turnstile.llm.personal_data import masked, with_personal_data
from turnstile.llm.quality import with_quality
from turnstile.llm.toxicity import with_toxicity


def _brute_components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_similar_documents_equal_brute_force(spark):
    dice = random.Random(3)
    word = lambda: "".join(dice.choice("abcdefgh") for _ in range(4))
    base = [word() for _ in range(60)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: "one two", 3: "One  TWO", 4: " ".join(base), 5: " ".join(base)}
    for i in range(6, 90):  # edits of one text, from close copies to loose ones
        texts[i] = " ".join(word() if dice.random() < i / 2500 else w for w in base)
    for i in range(90, 120):  # other texts that share a passage
        texts[i] = " ".join([*base[:20], *[word() for _ in range(dice.randint(0, 80))]])
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, size int")
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs).collect()} == _brute_components(texts)
    assert similar_documents(docs.limit(0)).count() == 0


def test_large_groups_of_near_copies_need_few_comparisons(spark, monkeypatch):
    """Edits of one text, about half of them a little too far from it and from each other to link."""
    dice = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = {0: " ".join(base)}
    for i in range(1, 600):  # made up for the test: some words replaced by new ones
        places = dice.sample(range(150), dice.randint(2, 7))
        texts[i] = " ".join(f"n{i}-{k}" if k in places else w for k, w in enumerate(base))
    compared = []
    linked = jaccard_join._linked
    monkeypatch.setattr(jaccard_join, "_linked", lambda pairs, sets: compared.append(pairs.count()) or linked(pairs, sets))
    found = similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == _brute_components(texts)
    assert sum(compared) < 10 * len(texts), compared


def test_shingles_ascend_from_rare_to_frequent():
    hashes = np.array([-256, 256, 512], np.int64)
    ranked = [_ranked(hashes, frequency) for frequency in (2, 3, 64, 100, 10**6, 2**31 - 2, ALL)]
    assert all(len(set(r.tolist())) == 3 and r.min() > 0 for r in ranked)
    assert all(low.max() < high.min() for low, high in zip(ranked, ranked[1:]))


def test_components_of_a_long_path(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(100, 101), (101, 100), (7, 7)], "a long, b long"))
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_personal_data_spans_and_masks(spark):
    texts = ["Mail a.b@c.de, card 4111 1111 1111 1111", "é +1 (017) 555-7713 or 10.0.0.1 not 999.1.1.1", "IBAN GB82 WEST 1234 5698 7654 32", "4111 1111 1111 1112", "1" * 50_000, None, ""]
    found = with_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {r["doc_id"]: r for r in found.withColumn("masked", masked(F.col("text"), F.col("personal_data"))).collect()}
    spans = {i: [(s["kind"], s["start"], s["end"]) for s in r["personal_data"]] for i, r in rows.items()}
    assert spans == {0: [("email", 5, 13), ("card", 20, 39)], 1: [("ip", 23, 31), ("phone", 2, 19)], 2: [("iban", 5, 32)], 3: [], 4: [], 5: [], 6: []}
    assert rows[0]["masked"] == "Mail [EMAIL], card [CARD]" and rows[5]["masked"] is None


def test_account_numbers_end_where_their_country_says(spark):
    """The account numbers are the usual printed examples; the texts around them are made up."""
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"
    cases = [
        ("DE89370400440532013000 Thanks", ["DE89370400440532013000"]),
        (f"{german} BIC COBADEFFXXX", [german]),
        (f"{british} OR x", [british]),
        (f"{german} 2024 was", [german]),
        (f"{norwegian} {british} {german} A", [norwegian, british, german]),
        (f"{german}1 and DE88 3704 0044 0532 0130 00 Thanks", []),
    ]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = with_personal_data(rows).withColumn("masked", masked(F.col("text"), F.col("personal_data"))).orderBy("doc_id").collect()
    assert [[s["value"] for s in r["personal_data"] if s["kind"] == "iban"] for r in found] == [values for _, values in cases]
    assert found[0]["masked"] == "[IBAN] Thanks" and found[3]["masked"] == "[IBAN] 2024 was"


def test_words_before_a_number_decide(spark):
    texts = ["Account no. 12345678, thanks", "Order no. 12345678, thanks", "konto: 123456789012 and 87654321", "account 12345678.50", "account 1234567890123"]
    rows = with_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(s["value"], s["score"]) for s in r["personal_data"]] for r in rows] == [[("12345678", 0.7)], [], [("123456789012", 0.7)], [], []]


def test_base_kinds_equal_plain_patterns(spark):
    """Made-up scraps of addresses and numbers, joined at random."""
    dice = random.Random(9)
    scraps = ["a.b@c.de", "@", ".", "10.0.0.1", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (017) 555-7713", "+", "é", " ", " ", "x", "7", "account "]
    texts = ["".join(dice.choice(scraps) for _ in range(dice.randint(0, 600 if i < 20 else 12))) for i in range(400)]
    digits = lambda m: [int(c) for c in m if c.isdigit()]
    luhn = lambda d: sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(d))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    rows = with_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        expected = [(kind, *m.span()) for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, r["text"]) if valid(m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in r["personal_data"] if s["kind"] in kinds] == expected


def test_very_many_matches_in_one_text(spark):
    rows = with_personal_data(spark.createDataFrame([(1, "a@b.cd " * 100_000)], "doc_id long, text string")).collect()
    assert [(s["start"], s["end"]) for s in rows[0]["personal_data"]] == [(7 * i, 7 * i + 6) for i in range(100_000)]


def test_fingerprints_compare_texts(spark):
    texts = ["One. Two. Three.\nFour.", "One. Two. Three.\nFour.", "One. Two. Three.\nFive.", "Other words.", None, ""]
    prints = merkle.with_fingerprint(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "text", "print")
    p = {r["doc_id"]: r["print"] for r in prints.collect()}
    assert p[0] == p[1] != p[2] and p[4] == p[5]
    pairs = spark.createDataFrame([(p[0], p[1]), (p[0], p[2]), (p[0], p[3]), (p[0], p[4]), (p[4], p[5])], "a string, b string")
    assert [r[0] for r in pairs.select(merkle.likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 0.75, 0.0, 0.0, 1.0]


@pytest.mark.parametrize("text", ["", " ", "a", "a b c d e f", "a, b  c.  d ", "one two three four five\n six. seven\n\n\n x", ". . .", "é\u00a0ü " * 9, "x" * 100_000, "x " * 50_000])
def test_leaves_hold_the_whole_text(spark, text):
    """Other texts of the same leaves would have the same root, so leaves end to end must be the text."""
    split = F.flatten(F.flatten(F.transform(F.split("text", merkle._SECTION), lambda s: F.transform(F.split(s, merkle._PARAGRAPH), lambda p: F.regexp_extract_all(p, F.lit(merkle._PART), F.lit(0))))))
    parts = spark.createDataFrame([(text,)], "text string").select(split).first()[0]
    assert "".join(parts) == text and all(p.count(" ") <= 4 for p in parts)


def test_texts_without_punctuation_have_several_leaves(spark):
    """An edit at the end leaves the leaves before it as they were."""
    rows = spark.createDataFrame([("a b c d e f g h i j k l", "a b c d e f g h x y")], "a string, b string")
    rows = merkle.with_fingerprint(merkle.with_fingerprint(rows, "a", "left"), "b", "right")
    assert rows.select(merkle.likeness(F.col("left"), F.col("right"))).first()[0] == pytest.approx(2 / 3)


def test_differences_name_the_branches(spark):
    pairs = [
        ("A. B.\nC.\n\nD.", "A. X.\nC.\n\nD.", [(0, 0, 1)]),
        ("A. B.\nC.\n\nD.", "A. B.\nC.\n\nD.", []),
        ("A.\n\nB.\n\n", "A.\n\nB.\n\nD. E.", [(2, 0, 0), (2, 0, 1)]),
        # The line breaks that now follow C belong to its section.
        ("A.\n\nB.\nC.", "A.\n\nB.\nC.\n\nD.", [(1, 1, 0), (1, 2, 0), (1, 3, 0), (2, 0, 0)]),
        (None, "", []),
    ]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate(pairs)], "id long, a string, b string")
    found = merkle.with_differences(rows, "a", "b", "places").orderBy("id").collect()
    assert [[tuple(x) for x in r["places"]] for r in found] == [places for _, _, places in pairs]


@pytest.mark.parametrize("ids", [[5], [0, 1, 2, 1000, 10**9], list(range(300))])
def test_next_row_goes_round(spark, ids):
    rows = merkle.with_next(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string"), "doc_id", ["text"])
    assert {r["doc_id"]: int(r["next_text"]) for r in rows.collect()} == {i: ids[k - 1] for k, i in enumerate(ids)}


def test_a_far_id_and_nulls_leave_slices_even(spark):
    ids = [*range(3000), 10**12, *[None] * 1000]
    rows = spark.createDataFrame([(i, str(n)) for n, i in enumerate(ids)], "doc_id long, text string").repartition(4)
    sizes = [r["count"] for r in rows.groupBy(merkle.even_slices(rows, "doc_id", ["text"]).alias("slice")).count().collect()]
    assert sum(sizes) == len(ids) and max(sizes) < len(ids) / 10
    following = {r["text"]: r["next_text"] for r in merkle.with_next(rows, "doc_id", ["text"]).collect()}
    walk = ["3000"]
    while len(walk) < len(ids):
        walk.append(following[walk[-1]])
    assert [int(x) for x in walk[:3001]] == [3000, *reversed(range(3000))]
    assert len(set(walk)) == len(ids) and following[walk[-1]] == "3000"


def test_top_k_equals_brute_force(spark):
    vectors = {i: v for i, v in enumerate(np.random.default_rng(1).integers(-3, 4, (200, 6)).tolist())}
    rows = spark.createDataFrame([*vectors.items(), (500, None), (3, vectors[3])], "vec_id long, vector array<long>")
    found = vector_search.top_k(rows.where("vec_id % 50 = 0"), rows, 5).collect()
    for q in range(0, 200, 50):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]


def test_top_k_over_several_tiles(spark, monkeypatch):
    """Small tiles, vectors of two lengths and an empty one, and two queries that share an id."""
    monkeypatch.setattr(vector_search, "TILE_QUERIES", 5)
    monkeypatch.setattr(vector_search, "STEP", 40)
    vectors = [(i, v[: 6 - i % 2]) for i, v in enumerate(np.random.default_rng(2).integers(-3, 4, (300, 6)).tolist())]
    rows = [*vectors, (900, [])]
    queries = [*vectors[::20], (40, [1, 1, 1, 1, 1, 1]), (901, [])]
    schema = "vec_id long, vector array<long>"
    found = vector_search.top_k(spark.createDataFrame(queries, schema), spark.createDataFrame(rows, schema), 4)
    expected = []
    for query_id, query in queries:
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id and len(v) == len(query))[:4]
        expected += [(query_id, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert vector_search.top_k(spark.createDataFrame([], schema), spark.createDataFrame(rows, schema)).count() == 0


def test_unusable_vectors_are_null(spark):
    rows = spark.createDataFrame([([0.5, -0.001],), ([None, 1.0],), ([float("nan")],), ([float("inf")],), (None,)], "v array<float>")
    assert [r[0] for r in rows.select(vector_search.quantised(F.col("v"))).collect()] == [[128, -1], None, None, None, None]


def test_classifiers_on_held_out_documents(spark):
    """Insults and shouted texts are made up; a third of each kind of text is bad."""
    dice = random.Random(5)
    word = lambda: "".join(dice.choice("aeioulmnrst") for _ in range(5))
    rows = []
    for i in range(1500):
        words = [word() for _ in range(dice.randint(10, 60))]
        toxic, poor = i % 3 == 0, i % 5 == 0
        words[3] = dice.choice(("blockheads", "nincompoop")) if toxic else words[3]
        rows.append((i, " ".join(w.upper() + "!!" if poor else w for w in words), int(toxic), int(not poor), 0.5))
    table = spark.createDataFrame([*rows, (5000, None, None, None, None), (5001, "", 0, 1, None)], "doc_id long, text string, toxic int, quality int, toxicity double")
    docs = table.select("doc_id", "text", "toxicity")
    for scored, score, label in ((with_toxicity(docs, table), "toxicity", "toxic"), (with_quality(docs, table), "quality_score", "quality")):
        assert scored.count() == len(rows) + 2 and scored.where(F.col(score).isNull()).count() == 0
        found = scored.join(table.select("doc_id", label), "doc_id").dropna(subset=[label]).collect()
        held = [r for r in found if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
        assert np.mean([(r[score] >= 0.5) == bool(r[label]) for r in held]) > 0.95
    assert with_toxicity(docs, table.limit(0)).where("toxicity between 0 and 1").count() == len(rows) + 2


def test_training_on_long_texts_takes_little_memory():
    """Made-up texts of 20,000 letters; the n-grams of all at once would take over 700 MB."""
    letters = np.random.default_rng(1).choice(list("abcdefgh "), (400, 20_000))
    texts = pa.array([f"{'vile' if i % 2 else 'kind'} {''.join(row)}" for i, row in enumerate(letters)])
    y = np.arange(400) % 2.0
    tracemalloc.start()
    try:
        model = toxicity.fit(texts, y, np.ones(400))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert ((model.score(texts) > 0.5) == y).all()
    assert most < 200e6
