"""Merkle fingerprints of documents.

A text is a tree: sections (parted by blank lines) hold paragraphs (lines), and
those hold parts of sentences, of a few words each.  A leaf is the digest of a part, every node above the
digest of its children, so equal roots mean equal texts and differing branches
show where two texts differ.  A fingerprint is the root followed by the leaves
in short form: "/" begins a section and "." a paragraph.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hexadecimal digits by which a fingerprint names a leaf.
LEAF_DIGITS = 6

# Each break stands after the characters that end a branch, so that the branches hold the whole text.
_SECTION, _PARAGRAPH = r"(?<=\n\n)(?!\n)", r"(?<=\n)"
#: A leaf: up to four words, fewer where punctuation ends it.  An empty paragraph has an empty leaf.
_PART = r"(?:[^ ]*+(?<![.,;:!?]) ){0,3}(?:[^ ]*+ |[^ ]++\z)|^\z"


def _digests(text: Column) -> Column:
    """Digests of all leaves, as sections of paragraphs of parts."""
    parts = lambda paragraph: F.transform(F.regexp_extract_all(paragraph, F.lit(_PART), F.lit(0)), F.md5)
    return F.transform(F.split(text, _SECTION), lambda section: F.transform(F.split(section, _PARAGRAPH), parts))


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text``; NULL counts as the empty text."""
    node = lambda children: F.md5(F.array_join(children, ""))
    brief = lambda leaves: F.array_join(F.transform(leaves, lambda x: F.substring(x, 1, LEAF_DIGITS)), "")
    tree = F.col("_tree")
    root = node(F.transform(tree, lambda section: node(F.transform(section, node))))
    leaves = F.array_join(F.transform(tree, lambda section: F.array_join(F.transform(section, brief), ".")), "/")
    return rows.withColumn("_tree", _digests(F.coalesce(F.col(text), F.lit("")))).withColumn(name, F.concat(root, F.lit("/"), leaves)).drop("_tree")


def leaves(fingerprint: Column) -> Column:
    """The distinct leaves of a fingerprint."""
    packed = F.regexp_replace(F.substring(fingerprint, 34, 2**31 - 1), "[./]", "")
    return F.array_distinct(F.regexp_extract_all(packed, F.lit(f".{{{LEAF_DIGITS}}}"), F.lit(0)))


def likeness(left: Column, right: Column) -> Column:
    """Share of the leaves of the text with more leaves that the other also has; 1 for equal roots."""
    a, b = leaves(left), leaves(right)
    shared = F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b), F.lit(1))
    return F.when(F.substring(left, 1, 32) == F.substring(right, 1, 32), F.lit(1.0)).otherwise(shared)


def with_differences(rows: DataFrame, left: str, right: str, name: str) -> DataFrame:
    """Add where the texts in columns ``left`` and ``right`` differ: an array of section, paragraph and part, counted from 0.

    The trees are compared place by place from the top, and branches with equal
    digests are not entered.  Parts that only one text has count as different;
    NULL counts as the empty text.
    """
    node = lambda children: F.md5(F.array_join(children, ""))
    paragraph = lambda parts: F.struct(node(parts).alias("digest"), parts.alias("below"))
    section = lambda x: F.struct(node(F.transform(x, node)).alias("digest"), F.transform(x, paragraph).alias("below"))
    tree = lambda text: F.transform(_digests(F.coalesce(F.col(text), F.lit(""))), section)
    none = F.array().cast("array<struct<section:int,paragraph:int,part:int>>")

    def pairs(a: Column, b: Column) -> Column:
        """Children by place; where one side has fewer, its own are NULL."""
        return F.arrays_zip(F.coalesce(a, F.array()).alias("a"), F.coalesce(b, F.array()).alias("b"))

    def unlike(a: Column, b: Column, enter: Callable[[Column, Column, Column], Column]) -> Column:
        """What ``enter`` finds below the nodes that differ."""
        below = lambda x, i: F.when(x["a"]["digest"].eqNullSafe(x["b"]["digest"]), none).otherwise(enter(x["a"]["below"], x["b"]["below"], i))
        return F.flatten(F.transform(pairs(a, b), below))

    def parts(a: Column, b: Column, i: Column, j: Column) -> Column:
        place = lambda x, k: F.when(~x["a"].eqNullSafe(x["b"]), F.struct(i.alias("section"), j.alias("paragraph"), k.alias("part")))
        return F.filter(F.transform(pairs(a, b), place), lambda x: x.isNotNull())

    found = unlike(F.col("_left"), F.col("_right"), lambda a, b, i: unlike(a, b, lambda c, d, j: parts(c, d, i, j)))
    return rows.withColumns({"_left": tree(left), "_right": tree(right)}).withColumn(name, found).drop("_left", "_right")


def even_slices(rows: DataFrame, key: str, columns: list[str]) -> Column:
    """A number that deals ``rows`` to slices of about as many rows each, a few per shuffle partition.

    Slices ascend with ``key``.  NULL keys have negative slices, which descend
    with the hash of ``columns``.
    """
    slices = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = F.percentile_approx(key, [i / slices for i in range(1, slices)], 10 * slices)
    bounds, total, nulls = rows.agg(marks, F.count(F.lit(1)), F.count_if(F.col(key).isNull())).first()
    bounds = sorted(set(bounds or []))
    place = F.lit(0)
    if bounds:  # how many bounds the key reaches, by binary search
        steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
        reached = lambda at, step: F.get(F.lit(bounds), at + step - 1) <= F.col(key)
        place = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(reached(at, step), at + step).otherwise(at))
    bits = (nulls * slices // max(total, 1)).bit_length()
    part = F.shiftright(F.xxhash64(*columns), 64 - bits) + (1 << bits - 1) if bits else F.lit(0)
    return F.when(F.col(key).isNull(), -1 - part).otherwise(place).cast("long")


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller ``key``; the last row's next is the first.

    Rows are dealt to slices of about equal size by their keys, and each slice
    also gets the first row of the slice below it, so no task orders all rows.
    Rows with equal keys follow each other in the order of their columns' hash,
    and NULL keys come last.
    """
    slice_ = even_slices(rows, key, columns)
    tops = rows.select(slice_.alias("_slice"), key).groupBy("_slice").agg(F.max(key).alias("_top"))
    # One row per slice: a few per partition of the shuffle.
    above = F.coalesce(F.lead("_slice").over(Window.orderBy("_slice")), F.min("_slice").over(Window.partitionBy(F.lit(0))))
    tops = tops.select("_slice", "_top", above.alias("_above"))

    own = rows.withColumn("_slice", slice_).withColumn("_guest", F.lit(False))
    # A few rows per shuffle partition, so the texts stay where they are.
    guests = own.join(F.broadcast(tops), "_slice").where(F.col(key).eqNullSafe(F.col("_top"))).withColumn("_slice", F.col("_above")).withColumn("_guest", F.lit(True))
    order = Window.partitionBy("_slice").orderBy("_guest", F.col(key).desc_nulls_last(), "_tie")
    tied = own.unionByName(guests.select(own.columns)).withColumn("_tie", F.xxhash64(*columns))
    following = tied.withColumn("_next", F.lead(F.struct(*columns)).over(order)).where(~F.col("_guest"))
    return following.select(*rows.columns, *[F.col("_next")[c].alias(f"next_{c}") for c in columns])
