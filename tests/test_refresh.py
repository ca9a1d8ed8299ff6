"""Incremental refresh ends equal to a full rebuild, whatever the steps and stops.

The refresh merges in arrival windows, a run stops part-way (its table files
are written but its commit record is not), and the next run must replace what
the stopped run began.  The final tables are compared with the cleaning
queries over the whole raw input, ride events reduced to the latest arrival
per id.
"""

from __future__ import annotations

import tempfile

from helpers import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from turnstile import jobs
from turnstile.operators.merge import latest_per_key
from turnstile.plans import cleaning
from turnstile.sources.star import read_table
from turnstile.streaming import refresh


def _expected_tables(spark, source_dir):
    events = latest_per_key(read_table(spark, source_dir, "fact_ride_events"), ["ride_event_id"], "ingested_at")
    attractions = cleaning.dim_attraction_clean(read_table(spark, source_dir, "dim_attraction"))
    return {
        refresh.VISITS: jobs.fact_visits_clean(spark, source_dir),
        refresh.PURCHASES: jobs.fact_purchases_clean(spark, source_dir),
        refresh.RIDES: cleaning.fact_ride_events_clean(events, attractions, keep_arrival=True),
    }


def _arrival_marks(spark, source_dir, steps):
    span = read_table(spark, source_dir, "fact_visits").agg(F.min("ingested_at"), F.max("ingested_at")).first()
    width = (span[1] - span[0]) / steps
    return [span[0] + width * i for i in range(1, steps)]


def test_refresh_in_steps_with_a_stopped_run_equals_rebuild(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="refresh-")
    marks = _arrival_marks(spark, odd_dir, 4)
    assert refresh.refresh_once(spark, odd_dir, target, until=marks[0]) == 0
    assert refresh.refresh_once(spark, odd_dir, target, until=marks[1]) == 1

    # A run that stopped after writing part of its rows: files for run 2 exist,
    # holding rows that run 2 will not produce, but no commit record does.
    junk = read_table(spark, odd_dir, "fact_visits").limit(50)
    cleaning.fact_visits_clean(junk).write.parquet(f"{target}/{refresh.VISITS}/{refresh.RUN}=2")
    assert refresh.current_table(spark, target, refresh.VISITS).count() == (
        read_table(spark, odd_dir, "fact_visits").where(F.col("ingested_at") <= F.lit(marks[1])).count()
    )

    assert refresh.refresh_once(spark, odd_dir, target, until=marks[2]) == 2
    assert refresh.refresh_once(spark, odd_dir, target) == 3
    # Nothing new: a further run commits an empty run and changes nothing.
    assert refresh.refresh_once(spark, odd_dir, target) == 4

    for name, want in _expected_tables(spark, odd_dir).items():
        got = refresh.current_table(spark, target, name)
        cols = [c for c in want.columns if c in got.columns]
        assert sorted(cols) == sorted(got.columns), name
        assert_same_rows(got.select(*cols), cols, spark_rows(want.select(*cols)), name)


def test_refresh_status_reports_rows_and_arrival(spark, odd_dir):
    status = {r["table_name"]: r for r in jobs.incremental_refresh(spark, odd_dir).collect()}
    visits = read_table(spark, odd_dir, "fact_visits")
    events = read_table(spark, odd_dir, "fact_ride_events")
    assert set(status) == set(refresh.TABLES)
    assert status[refresh.VISITS]["row_count"] == visits.count()
    assert status[refresh.PURCHASES]["row_count"] == read_table(spark, odd_dir, "fact_purchases").count()
    assert status[refresh.RIDES]["row_count"] == events.select("ride_event_id").distinct().count()
    assert status[refresh.VISITS]["max_ingested_at"] == visits.agg(F.max("ingested_at")).first()[0]
    assert status[refresh.RIDES]["max_ingested_at"] == events.agg(F.max("ingested_at")).first()[0]
    assert status[refresh.PURCHASES]["max_ingested_at"] is None


def test_second_call_on_a_folder_merges_only_new_rows(spark, sf_small, tmp_path):
    out = f"{tmp_path}/current"
    first = jobs.incremental_refresh(spark, sf_small, steps=2, output_dir=out).collect()
    runs = refresh.commit_log(spark, out).select("run").distinct().count()
    assert jobs.incremental_refresh(spark, sf_small, output_dir=out).collect() == first
    log = refresh.commit_log(spark, out)
    assert log.where(F.col("run") == runs).agg(F.sum("rows_added")).first()[0] == 0
    assert log.select("run").distinct().count() == runs + 1
