"""Merging keyed rows: latest-wins upserts and insert-if-absent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the largest ``order_col``.

    Written as ``max_by`` over a struct of all columns, an aggregate with a
    map-side partial step, so a key repeated millions of times is reduced
    before the shuffle instead of landing whole in one task.  Rows tied on
    ``order_col`` resolve to one of them.  Applying it again to its own output,
    or to the input plus any of its rows, returns the same table.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def upsert_latest(existing: DataFrame, incoming: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Merge ``incoming`` into ``existing``; per key the latest ``order_col`` wins."""
    return latest_per_key(existing.unionByName(incoming), keys, order_col)


def insert_missing(existing: DataFrame, incoming: DataFrame, key: str, incoming_unique: bool = False) -> DataFrame:
    """Add the ``incoming`` rows whose ``key`` is new; existing rows win.

    Incoming rows are made unique on the key first and NULL keys are never
    inserted, so running the insert again on its own output adds nothing.
    Callers whose incoming rows are unique on the key by construction pass
    ``incoming_unique``: the de-duplication keeps one row per key with
    ``first`` over every column, which for text columns is a sort-based
    aggregate, and the optimizer may push it below an earlier ``distinct`` of
    the key onto the full input.
    """
    rows = incoming.where(F.col(key).isNotNull())
    if not incoming_unique:
        rows = rows.dropDuplicates([key])
    fresh = rows.join(existing.select(key), key, "left_anti")
    return existing.unionByName(fresh.select(*existing.columns))
