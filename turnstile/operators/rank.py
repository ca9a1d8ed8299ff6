"""Exact ``rank`` and ``percent_rank`` without a single-partition window.

``rank() OVER (ORDER BY x)`` with no partition key sends every row to one
task, and ``PARTITION BY state`` sends a state that holds a third of all rows
to one task.  Here a row's rank is one plus the number of rows in its group
that sort strictly before it:

1. Count rows per (group, value): a partial aggregate, so each distinct value
   crosses the shuffle once however many rows share it.
2. Cut the values, which are whole numbers, into slices of ``SLICE_VALUES``
   neighbouring ones.  A slice therefore holds a bounded number of rows, and a
   running sum inside it counts the earlier values of the same slice.
3. A running sum over the slices' totals counts the rows of earlier slices.
4. Their sum plus one is the rank; values are joined back to the rows.

Ties share the lowest rank and leave gaps, as SQL ``RANK`` does.  Everything is
one lazy plan: nothing runs or is written before the result is used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Neighbouring whole numbers that are ranked in one group.
SLICE_VALUES = 1 << 14


def _sort_key(col: str, descending: bool, nulls_last: bool) -> Column:
    c = F.col(col)
    if descending:
        return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()
    return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, where NULL equals NULL; the keys appear once."""
    right = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(right, on, "inner").drop(*[f"_r_{k}" for k in keys])


def value_ranks(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    descending: bool = False,
    nulls_last: bool | None = None,
) -> DataFrame:
    """Distinct ``(partition_cols, order_col)`` pairs with ``rank`` and ``group_size``, both bigint.

    ``order_col`` holds whole numbers.  ``rank`` is the SQL rank of the value
    within its group and ``group_size`` the number of rows in the group.  NULL
    ordering follows Spark's defaults (first ascending, last descending)
    unless ``nulls_last`` is given.
    """
    if nulls_last is None:
        nulls_last = descending
    part = list(partition_cols)
    counts = df.groupBy(*part, order_col).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_slice", F.floor(F.col(order_col) / SLICE_VALUES))

    def before(n: str, window: Window) -> Column:
        return F.coalesce(F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    in_slice = Window.partitionBy(*part, "_slice").orderBy(_sort_key(order_col, descending, nulls_last))
    across = Window.partitionBy(*part).orderBy(_sort_key("_slice", descending, nulls_last))
    totals = counts.groupBy(*part, "_slice").agg(F.sum("_n").alias("_slice_n"))
    totals = totals.select(
        *part,
        "_slice",
        before("_slice_n", across).alias("_before_slice"),
        F.sum("_slice_n").over(across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("group_size"),
    )
    local = counts.withColumn("_before_value", before("_n", in_slice))
    return _join_null_safe(local, totals, [*part, "_slice"]).select(
        *part, order_col, (F.col("_before_slice") + F.col("_before_value") + 1).alias("rank"), "group_size"
    )


def with_rank(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    descending: bool = False,
    nulls_last: bool | None = None,
) -> DataFrame:
    """``df`` plus ``rank`` and ``group_size`` columns (see :func:`value_ranks`)."""
    ranks = value_ranks(df, partition_cols, order_col, descending, nulls_last)
    return _join_null_safe(df, ranks, [*partition_cols, order_col])


def percent_rank_of(rank: Column, group_size: Column) -> Column:
    """``(rank - 1) / (n - 1)``, and 0 for a group of one."""
    return F.when(group_size > 1, (rank - 1).cast("double") / (group_size - 1).cast("double")).otherwise(F.lit(0.0))
