"""Connected components of a graph that is only known as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (a, b) to the smallest node it can reach: ``node``, ``component``."""
    found = stars(links)
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())


def stars(links: DataFrame) -> DataFrame:
    """``components`` without the rows of the smallest nodes themselves, which is shorter to join with.

    Alternates two steps that keep every component connected: each node ties its
    larger neighbours, then its smaller ones, to the smallest node next to it.
    A few repetitions turn each component into a star, also where paths are
    long.  Minima are aggregated before they are shuffled, so a node with very
    many links does not gather them in one task.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = _written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while _unfinished(links):
        both = _each(links, F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.join(_least(both), "a").withColumn("least", F.least("a", "least"))
        larger = F.when(F.col("b") > F.col("a"), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
        tied = _each(near, F.struct("a", F.col("least").alias("b")), larger).where("a <> b")
        near = tied.join(_least(tied), "a")
        links = _written(_each(near, F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _each(rows: DataFrame, *links: Column) -> DataFrame:
    """One row (a, b) for each of ``links`` in each row, except nulls."""
    return rows.select(F.explode(F.array(*links)).alias("link")).select("link.a", "link.b").where("a is not null")


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _written(links: DataFrame) -> DataFrame:
    return links.where("a <> b").distinct().checkpoint()


def _unfinished(links: DataFrame) -> bool:
    """Whether a node has two smaller neighbours, or one smaller and one larger."""
    ends = _each(links, F.struct("a", F.lit(1).alias("b")), F.struct(F.col("b").alias("a"), F.lit(0).alias("b")))
    return not ends.groupBy("a").agg(F.sum("b").alias("up"), F.min("b").alias("least")).where("up > least").isEmpty()
