"""Previous-row values within ordered groups, safe for very large groups.

``lag(x) OVER (PARTITION BY guest ORDER BY day, id)`` puts a whole guest into
one task; the shared walk-up account alone holds a large share of all visits.
Most groups are small, and for them that window is right: the rows are shuffled
once.  Only groups of more than ``LARGE_GROUP_ROWS`` rows are split, by a coarse
part of the order (the day), within which a fine one (the id) orders the rows:

1. The last value of every (group, coarse) slice is found by ``max_by`` (a
   partial aggregate), giving one row per slice.  A window over that small table
   yields, for every slice, the last value of the slice before it.
2. That value is put in front of its slice as a row of its own, from which the
   slice's first row takes it as from any previous row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Groups of more rows are spread over tasks.  A window buffers as many rows of a group before it turns to its
#: spilling buffer, and at most one group per so many rows can be large, so that the list of them stays small.
LARGE_GROUP_ROWS = 4096


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    coarse_col: str,
    fine_col: str,
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous row within the group.

    Rows are ordered by ``coarse_col`` (NULL first) then ``fine_col``; the
    first row of a group gets NULL.  ``fine_col`` must be unique within a
    (group, coarse) slice.
    """
    group = list(group_cols)
    keys = [f"_large_{c}" for c in group]
    sizes = df.select(*[F.col(c).alias(key) for c, key in zip(group, keys)]).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    large = sizes.where(F.col("_rows") > LARGE_GROUP_ROWS).select(*keys, F.lit(True).alias("_large"))
    same_group = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(key)) for c, key in zip(group, keys)])
    rows = df.join(F.broadcast(large), same_group, "left").select(*df.columns, "_large")

    last = rows.where("_large").groupBy(*group, coarse_col).agg(F.max_by(value_col, fine_col).alias("_last"))
    across = Window.partitionBy(*group).orderBy(F.col(coarse_col).asc_nulls_first())
    carried = last.select(*group, coarse_col, F.lag("_last").over(across).alias(value_col), F.lit(True).alias("_large"), F.lit(True).alias("_carried"))

    both = rows.withColumn("_carried", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    in_order = Window.partitionBy(*group, F.when(F.col("_large"), F.col(coarse_col))).orderBy(
        F.col("_carried").desc(), F.col(coarse_col).asc_nulls_first(), F.col(fine_col).asc_nulls_first()
    )
    return both.withColumn(out_col, F.lag(value_col).over(in_order)).where(~F.col("_carried")).select(*df.columns, out_col)
