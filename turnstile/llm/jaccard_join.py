"""Join documents whose sets of word shingles have a high Jaccard similarity.

The global order of shingles is cut into vertical fragments.  A fragment holds
every document's shingles of one hash range, so it can tell alone which of them
occur in a single text and how often the others do.  Only texts that share enough
shingles with others go on.  Candidate pairs come from the rarest shingles of
each text, and each pair is then compared in full.

Texts with equal sets are one class from the start.  In a large group of near
copies most pairs need no check: texts are first compared with a few of those that
share a rare shingle, turn by turn, and at last with all from which they are not
connected yet and which short sketches do not rule out.  So every component is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.components import stars
from turnstile.llm.texts import WORD_BYTES, Words, mix, slices
from turnstile.llm.workers import bound_batches
from turnstile.session import ensure_checkpoint_dir, new_run_folder

SHINGLE = 5
#: Text per fragment, which bounds what one group of rows holds.
FRAGMENT_BYTES = 8 << 20
#: Texts of one slice from which a shingle counts as common everywhere; its rows are spread and not gathered.
COMMON = 64
#: Stands for the frequency of a common shingle, and the rank that it has.
ALL, _COMMON_RANK = 2**31 - 1, 127
#: Parts into which two sets are cut to be compared.
PARTS = 4
#: Words of 64 bits in a set's sketch, see ``_sketches``.
SKETCH = 8

_ROW = "fragment long, doc_ids array<long>, sets array<long>, sizes array<int>, grams binary, owners binary"


def shingles(texts: pa.StringArray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed shingles of each text, ascending, end to end, and each text's offsets in them.

    A text with fewer than ``size`` words has one shingle of all its words; one without words has none.
    """
    words = Words(texts)
    n = np.diff(words.offsets)
    step = np.uint64(0xD6E8FEB86659FD93)
    grams = np.zeros(len(words.hash), np.uint64)
    left = np.repeat(words.offsets[1:], n) - np.arange(len(grams))
    for i in range(size):
        more = np.flatnonzero(left > i)
        grams[more] = grams[more] * step + words.hash[more + i]
    grams = mix(grams ^ np.minimum(left, size).astype(np.uint64))
    ends = words.offsets[:-1] + np.maximum(n - size + 1, np.minimum(n, 1))
    sets = [np.unique(grams[lo:hi]) for lo, hi in zip(words.offsets, ends)]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def _planes(grams: np.ndarray) -> bytes:
    """The seven upper bytes of ascending hashes, byte by byte, so that the slowly changing ones compress."""
    return np.ascontiguousarray(grams.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :7].T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 7, 8), np.uint8)
    out[:, :7] = np.frombuffer(data, np.uint8).reshape(7, -1).T
    return out.view(">u8").ravel().astype(np.int64)


def _ranked(grams: np.ndarray, frequency: np.ndarray | int) -> np.ndarray:
    """Hashes as numbers that ascend from rare to frequent ones: a rank in seven bits, then the 56 bits of the hash.

    One number for both takes half the memory of a pair where a text's shingles are
    gathered.  Frequencies up to 64 have a rank each, higher ones share a rank with others near them.
    """
    rank = np.where(frequency <= 64, frequency, np.minimum(62 + 2 * np.log2(np.maximum(frequency, 2) / 32), _COMMON_RANK - 1))
    return np.where(frequency == ALL, _COMMON_RANK, rank).astype(np.int64) << 56 | (grams.view(np.uint64) >> np.uint64(8)).view(np.int64)


def _names(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each set of shingles; equal sets have equal ones."""
    at = np.cumsum([0, *sizes])
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
    return mix((running[at[1:]] - running[at[:-1]]) ^ sizes.astype(np.uint64)).view(np.int64)


def _fragments(docs: DataFrame, bits: int) -> DataFrame:
    """One row per slice of documents and fragment, and one that lists the slice's documents and their sets."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = [shingles(part["text"]) for part in slices(iter([batch]), limit=WORD_BYTES)]
            grams = np.concatenate([grams for grams, _ in parts])
            sizes = np.concatenate([np.diff(at) for _, at in parts])
            del parts
            sets = _names(grams, sizes)
            # Rows that need no company go to groups of their own, spread by their first set.
            apart = (1 << bits) + int(sets[0] % (1 << bits))
            rows = [(apart, batch["doc_id"].to_pylist(), sets, sizes, b"", b"")]
            order = np.argsort(grams, kind="stable")
            owner, grams = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order], grams[order]
            del order
            first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])[: len(grams)])
            times = np.diff(np.append(first, len(grams)))
            common = np.repeat(times >= COMMON, times)
            if common.any():
                rows.append((apart, [], sets, [], _planes(grams[common]), owner[common].astype("<i4").tobytes()))
                # Its own fragment only learns that the shingle is common.
                told = np.zeros(len(grams), bool)
                told[first[times >= COMMON]] = True
                owner = np.where(common, -1, owner)[~common | told]
                grams = grams[~common | told]
            cuts = np.searchsorted(grams, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
            for fragment, (lo, hi) in enumerate(zip([0, *cuts], [*cuts, len(grams)])):
                if hi > lo:
                    present, own = np.unique(owner[lo:hi], return_inverse=True)
                    named = np.where(present >= 0, sets[present], 0)
                    rows.append((fragment, [], named, [], _planes(grams[lo:hi]), own.astype("<u2").tobytes() if len(named) < 65536 else own.astype("<i4").tobytes()))
            names = ["fragment", "doc_ids", "sets", "sizes", "grams", "owners"]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
            for row in rows:
                yield pa.record_batch([pa.array([x], kind) for x, kind in zip(row, kinds)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _ROW)


def _shared(bits: int):
    """For one fragment: the shingles that two sets or more have, see ``_ranked``; documents pass through."""

    def count(group: pa.Table) -> pa.Table:
        out = {"doc_id": [], "set": [], "size": [], "gram": []}

        def put(doc_id, set_, size, gram):
            for column, x in zip(out.values(), (doc_id, set_, size, gram)):
                column.append(x if isinstance(x, pa.Array) else pa.array(x) if x is not None else pa.nulls(len(set_), pa.int64()))

        grams, sets = [], []
        for row in range(group.num_rows):
            fragment, doc_ids, named, sizes, gram, owner = (group.column(i)[row] for i in range(6))
            named = named.values.to_numpy()
            if len(sizes.values):
                put(doc_ids.values, named, sizes.values.cast(pa.int64()), None)
            else:
                gram = _from_planes(gram.as_py())
                owner = owner.as_py()
                own = named[np.frombuffer(owner, "<u2" if len(owner) == 2 * len(gram) else "<i4")]
                if fragment.as_py() >> bits:
                    put(None, own, None, _ranked(gram, ALL))
                else:
                    grams.append(gram)
                    sets.append(own)
        if grams:
            gram, set_ = np.concatenate(grams), np.concatenate(sets)
            order = np.lexsort((set_, gram))
            gram, set_ = gram[order], set_[order]
            new = np.concatenate([[True], (gram[1:] != gram[:-1]) | (set_[1:] != set_[:-1])])
            gram, set_ = gram[new], set_[new]
            first = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
            times = np.diff(np.append(first, len(gram)))
            common = np.maximum.reduceat(set_ == 0, first)
            frequency = np.repeat(np.where(common, ALL, times), times)
            keep = (frequency > 1) & (set_ != 0)
            put(None, set_[keep], None, _ranked(gram[keep], frequency[keep]))
        kinds = pa.int64()
        return pa.table({name: pa.concat_arrays([x.cast(kinds) for x in column]) if column else pa.array([], kinds) for name, column in out.items()})

    return count


def _may_link(a: str, b: str) -> Column:
    """Whether two sets can have a similarity of 0.75, as far as a shared shingle tells.

    ``a`` and ``b`` hold ``size`` and ``place``, where the shingle stands in the
    set's global order.  If it is the first that both have, no more than the
    shingles from there on are shared; every pair has a first one.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    most = F.least(size_a - F.col(f"{a}.place"), size_b - F.col(f"{b}.place"))
    return 7 * most >= 3 * (size_a + size_b)


def _sketches(sets: DataFrame) -> DataFrame:
    """Each set with, for every bit of its sketch, whether an odd number of its ``grams`` fall on that bit.

    Shingles that two sets share cancel out, so their sketches differ in no more
    bits than the sets differ in shingles.
    """
    bits = sets.select("set", F.explode("grams").alias("gram"))
    word = F.pmod(F.shiftright("gram", 6), F.lit(SKETCH))
    bit = F.expr("shiftleft(1L, cast(gram & 63 as int))")
    return bits.groupBy("set").agg(*(F.coalesce(F.bit_xor(F.when(word == i, bit)), F.lit(0)).alias(f"w{i}") for i in range(SKETCH)))


def _differ_little(a: str, b: str) -> Column:
    """Whether two sets can have a similarity of 0.75, as far as their sketches and the shingles that only one text has tell."""
    bits = sum((F.bit_count(F.col(f"{a}_sketch.w{i}").bitwiseXOR(F.col(f"{b}_sketch.w{i}"))) for i in range(SKETCH)), F.lit(0))
    return 7 * (F.col(f"{a}.alone") + F.col(f"{b}.alone") + bits) <= F.col(f"{a}.size") + F.col(f"{b}.size")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose similarity is 0.75 or more; the short parts of two sets are compared one by one."""
    part = lambda p: F.filter("grams", lambda g: F.pmod(F.shiftright(g, 20), F.lit(PARTS)) == p)
    cut = sets.select("set", "size", F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), part).alias("parts"))
    left, right = (cut.select(F.col("set").alias(side), F.col("size").alias(f"size_{side}"), F.col("parts").alias(f"parts_{side}")) for side in "ab")
    partial = F.zip_with("parts_a", "parts_b", lambda x, y: F.size(F.array_intersect(x, y)))
    shared = F.aggregate(partial, F.lit(0), lambda total, n: total + n)
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "size_a", "size_b", shared.alias("shared"))
    return both.where(100 * F.col("shared") >= 75 * (F.col("size_a") + F.col("size_b") - F.col("shared"))).select("a", "b")


def _components_of_sets(sets: DataFrame) -> DataFrame:
    """Connected components of ``sets`` (set, size, grams: those that others share, rarest first)."""
    # Shingles that no other text has come first in the global order.
    alone = F.col("size") - F.size("grams")
    prefix = F.slice("grams", F.lit(1), (F.col("size") - F.ceil(F.col("size") * 3 / 4) + 1 - alone).cast("int"))
    rare = sets.select("set", "size", alone.alias("alone"), F.posexplode(prefix).alias("place", "gram"))
    rare = rare.select("gram", F.struct("set", "size", "alone", (F.col("place") + F.col("alone")).alias("place")).alias("x"))
    found = None
    # One member stands for all that share a shingle.  In the first turn it is the one
    # with the fewest rarer shingles, mostly the text that the others were made from; in
    # the second every shingle has its own, which joins looser groups.  The rest meet
    # pair by pair, except where sketches show that they differ too much.
    central = F.struct(F.col("x.place") / F.col("x.size"), "x.set")
    for first in (central, F.xxhash64("x.set", "gram")):
        at = _placed(rare, found)
        hub = F.min_by(F.struct("x", "component"), first).alias("hub")
        stands = at.join(_open(at, hub), "gram").select("x", "component", F.col("hub.x").alias("y"), F.col("hub.component").alias("other"))
        alike = 4 * F.least("x.size", "y.size") >= 3 * F.greatest("x.size", "y.size")
        found = _joined(found, stands.where((F.col("component") != F.col("other")) & alike), sets)
    at = _placed(rare, found)
    sketches = _sketches(sets).select(F.col("set").alias("known"), F.struct(*(f"w{i}" for i in range(SKETCH))).alias("x_sketch"))
    at = at.join(_open(at), "gram").join(sketches, F.col("x.set") == F.col("known")).drop("known")
    other = at.select("gram", F.col("x").alias("y"), F.col("component").alias("other"), F.col("x_sketch").alias("y_sketch"))
    apart = at.join(other, "gram").where((F.col("component") < F.col("other")) & _may_link("x", "y") & _differ_little("x", "y"))
    return _joined(found, apart, sets)


def _placed(rare: DataFrame, found: DataFrame | None) -> DataFrame:
    """Rows of ``rare`` with their component as far as it is known."""
    if found is None:
        return rare.withColumn("component", F.col("x.set"))
    at = rare.join(found.withColumnRenamed("node", "known"), F.col("x.set") == F.col("known"), "left")
    return at.select("gram", "x", F.coalesce("component", "x.set").alias("component"))


def _open(at: DataFrame, *more: Column) -> DataFrame:
    """Shingles that more than one component has, with the aggregates ``more``."""
    several = at.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"), *more)
    return several.where("low <> high").drop("low", "high")


def _joined(found: DataFrame | None, candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Components after those of the candidate pairs (x, y) that are similar enough are linked."""
    pairs = candidates.select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")).distinct()
    links = _linked(pairs, sets)
    if found is not None:
        links = links.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b")))
    return stars(links)


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links of similarity 0.75 or more
    reach.  Texts without words, and nulls, have no shingles and link with
    nothing.  Repeated rows and ids stay; other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    bound_batches(spark)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, int(total // FRAGMENT_BYTES).bit_length())
    path = new_run_folder(spark, "shingles")
    columns = "doc_id long, set long, size long, gram long"
    _fragments(docs, bits).groupBy("fragment").applyInArrow(_shared(bits), columns).write.parquet(path)
    found = spark.read.schema(columns).parquet(path)

    members = found.where(F.col("gram").isNull()).select("doc_id", "set", "size")
    classes = members.where("size > 0").groupBy("set", "size").agg(F.min("doc_id").alias("doc_id"))
    shared = found.where(F.col("gram").isNotNull()).groupBy("set").agg(F.sort_array(F.collect_set("gram")).alias("grams"))
    sets = shared.join(classes, "set").where(4 * F.size("grams") >= 3 * F.col("size")).select("set", "size", "grams").checkpoint()

    reach = classes.join(_components_of_sets(sets).withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    least = reach.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = reach.join(least, "component").select("set", "component_id")
    component = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return members.join(named, "set", "left").select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))
