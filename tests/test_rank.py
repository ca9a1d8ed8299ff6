"""The distributed rank against a plain window, and that it writes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from turnstile import jobs
from turnstile.operators.rank import SLICE_VALUES, with_rank


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("groups", [[], ["state"]])
def test_rank_equals_a_window(spark, groups, descending):
    values = [None, None, -SLICE_VALUES - 1, -1, 0, 0, 1, SLICE_VALUES - 1, SLICE_VALUES, SLICE_VALUES, 10**12]
    rows = [(state, value) for state in ("CA", "CA", "TX", None) for value in values]
    df = spark.createDataFrame(rows, "state string, value long")
    order = F.col("value").desc_nulls_last() if descending else F.col("value").asc_nulls_first()
    expected = df.select("state", "value", F.rank().over(Window.partitionBy(*groups).orderBy(order)).alias("rank"))
    found = with_rank(df, groups, "value", descending).select("state", "value", "rank")
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_ranked_reports_write_no_file(spark, sf_small):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    files = lambda: {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names}
    before = files()
    jobs.validation_report(spark, sf_small).collect()
    jobs.clv_rank_by_state(spark, sf_small).collect()
    assert files() <= before


@pytest.mark.parametrize("name", ["ticket_change_paths", "guest_purchase_profile"])
def test_raw_visits_are_never_dealt_by_guest_alone(spark, sf_small, name):
    """With broadcasts off, only reduced rows are shuffled on the guest, whose visits may be very many."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = [line.lstrip(" :+-") for line in plan.splitlines()]
    dealt = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(guest_id#" in line and line.split("hashpartitioning(")[1].count("#") == 1]
    assert dealt
    for i in dealt:
        below = next(line for line in lines[i + 1 :] if not line.startswith(("Project", "Filter")))
        assert "Aggregate" in below or "Window" in below or "dim_guest" in below, below
