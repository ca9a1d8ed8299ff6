"""Joins against small lookup tables.

A broadcast removes the shuffle of the large side, which also removes any skew
on the join key (the flagship attraction alone carries about a tenth of all
ride events).  A side is broadcast only after its row count has been checked
against a bound; above the bound the join is left to Catalyst and adaptive
execution, which picks a sort-merge join and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup table is shipped to every executor.  A few
# hundred thousand narrow rows stay far below the default broadcast size cap.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check runs a count limited to ``max_rows + 1`` rows, so it stops early
    on a table that turns out to be large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
