"""Plan checks over every batch job: the shapes that do not survive large data.

- no Python UDF of any kind (row-at-a-time or Arrow), so all work stays in the JVM, except
  where exact arithmetic on per-date totals needs one;
- no cartesian product or nested-loop join, whose cost is the product of its inputs;
- no window without a partition key, which sends every row to one task, except
  where it runs over a per-date aggregate (a few thousand rows at any size).
"""

from __future__ import annotations

import inspect

import pytest

from turnstile import jobs

# Jobs that write or run streams; their plans are checked through the queries they reuse.
WRITERS = {"build_warehouse", "incremental_refresh"}
# Jobs whose unpartitioned window runs over one row per visit date.
PER_DATE_WINDOWS = {"daily_performance"}
# Jobs with a Python step over one row per attraction and date.
PER_DATE_PYTHON = {"satisfaction_shifts"}

BATCH_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and not name.startswith("stream_")
    and name not in WRITERS
)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapGroupsInArrow", "CartesianProduct", "BroadcastNestedLoopJoin")


def _has_unpartitioned_window(plan: str) -> bool:
    """A Window whose input is sorted straight off a single-partition exchange.

    The distributed rank orders its per-slice totals with such a window; that
    table has one row per range slice whatever the data size, so windows
    ordered by the slice column are allowed.
    """
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window [" not in line or "_slice" in line:
            continue
        if any("Exchange SinglePartition" in nxt for nxt in lines[i + 1 : i + 3]):
            return True
    return False


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_unscalable_operator(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for op in FORBIDDEN:
        if op == "FlatMapGroupsInArrow" and name in PER_DATE_PYTHON:
            continue
        assert op not in plan, f"{name} plans {op}"
    if name not in PER_DATE_WINDOWS:
        assert not _has_unpartitioned_window(plan), f"{name} has a window without a partition key"


def test_the_window_check_sees_an_unpartitioned_window(spark, sf_small):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _has_unpartitioned_window(_plan(df))
    keyed = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not _has_unpartitioned_window(_plan(keyed))
    assert _has_unpartitioned_window(_plan(jobs.daily_performance(spark, sf_small)))


def test_raw_scans_read_only_the_columns_they_use(spark, sf_small):
    plan = _plan(jobs.visits_by_date(spark, sf_small))
    assert "ReadSchema: struct<visit_date:string>" in plan
    plan = _plan(jobs.wait_time_distribution(spark, sf_small))
    assert "ReadSchema: struct<wait_minutes:int>" in plan
