"""Referential and default-value audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def orphan_count(fact: DataFrame, fk: str, parent: DataFrame, pk: str, label: str) -> DataFrame:
    """One row ``(relationship, orphan_count)`` for a foreign key.

    A row is an orphan when its key is NULL or matches no parent key.  Fact
    rows are first counted per key value (a partial aggregate), so only one
    row per distinct key crosses the shuffle into the anti join; a key value
    that holds a third of the table costs no more than any other.
    """
    per_key = fact.groupBy(F.col(fk).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(pk).alias("_k")).distinct()
    orphans = per_key.join(parents, "_k", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_count")).select(
        F.lit(label).alias("relationship"), "orphan_count"
    )


def rule_counts(df: DataFrame, rules: dict[str, Column], label_col: str = "rule_name",
                value_col: str = "affected_rows") -> DataFrame:
    """Count rows matching each rule in one pass over ``df``.

    Every rule becomes a ``sum(when(rule, 1) else 0)`` of one aggregate, so the
    table is scanned once however many rules it has; the single result row is
    then unpivoted to one row per rule.  Over an empty table each count is NULL.
    """
    aggs = [
        F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias(f"r{i}")
        for i, cond in enumerate(rules.values())
    ]
    wide = df.agg(*aggs)
    stacked = [
        F.struct(F.lit(name).alias(label_col), F.col(f"r{i}").alias(value_col))
        for i, name in enumerate(rules)
    ]
    return wide.select(F.inline(F.array(*stacked)))
