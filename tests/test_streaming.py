"""Streaming jobs end equal to their batch queries, across a stop and a restart.

The fact table arrives as several files in arrival order.  A query processes
the first files, stops, more files arrive, and the query restarts from its
checkpoint, one file per micro-batch.  Once every file has arrived the result
must equal the batch query over the whole table: no row lost, none counted
twice.  The odd table set (repeated rows, repeated keys, NULLs) is used.
"""

from __future__ import annotations

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows, spark_rows
from pyspark.sql import functions as F
from pyspark.sql import Window
from staging import StagedSource

from turnstile import jobs
from turnstile.plans import cleaning
from turnstile.sources.star import read_table
from turnstile.streaming import jobs as stream_jobs
from turnstile.streaming import sinks


@pytest.fixture(autouse=True)
def short_spans(monkeypatch):
    """Summaries fold what came before every other micro-batch, so each run folds several times."""
    monkeypatch.setattr(sinks, "BATCHES_PER_SPAN", 2)


def _run_in_stages(spark, staged: StagedSource, start, stages=(2, 3)):
    """Run ``start`` to completion after each release of files, same folders throughout."""
    folder = tempfile.mkdtemp(prefix="stream-")
    out, ckpt = f"{folder}/output", f"{folder}/checkpoint"
    for count in stages:
        staged.release(count)
        query = start(spark, staged.dir, out, ckpt, trigger={"availableNow": True}, max_files_per_trigger=1)
        query.awaitTermination()
        assert query.exception() is None
    staged.release_all()
    query = start(spark, staged.dir, out, ckpt, trigger={"availableNow": True}, max_files_per_trigger=1)
    query.awaitTermination()
    return out


def test_visits_clean_stream_equals_batch(spark, odd_dir):
    staged = StagedSource(odd_dir, "fact_visits", slices=7)
    out = _run_in_stages(spark, staged, stream_jobs.start_visits_clean)
    got = stream_jobs.read_appended(spark, out)
    want = jobs.fact_visits_clean(spark, odd_dir)
    assert got.columns == want.columns
    assert_same_rows(got, want.columns, spark_rows(want), "stream_visits_clean")


def test_ride_events_clean_stream_equals_batch(spark, odd_dir):
    staged = StagedSource(odd_dir, "fact_ride_events", slices=7)
    out = _run_in_stages(spark, staged, stream_jobs.start_ride_events_clean)
    got = stream_jobs.read_appended(spark, out)
    want = jobs.fact_ride_events_clean(spark, odd_dir)
    assert_same_rows(got, want.columns, spark_rows(want), "stream_ride_events_clean")


def test_wait_bucket_summary_stream_equals_batch(spark, odd_dir):
    staged = StagedSource(odd_dir, "fact_ride_events", slices=6)
    out = _run_in_stages(spark, staged, stream_jobs.start_wait_bucket_summary)
    want = jobs.wait_bucket_summary(spark, odd_dir)
    assert_same_rows(stream_jobs.read_wait_bucket_summary(spark, out), want.columns, spark_rows(want), "buckets")


def test_daily_revenue_stream_counts_late_rows(spark, odd_dir):
    staged = StagedSource(odd_dir, "fact_visits", slices=6)
    out = _run_in_stages(spark, staged, stream_jobs.start_daily_revenue)
    want = jobs.daily_revenue(spark, odd_dir)
    assert_same_rows(stream_jobs.read_daily_revenue(spark, out), want.columns, spark_rows(want), "daily_revenue")


def _first_arrival_hourly_rides(spark, source_dir):
    """Brute force: keep each event id's earliest row, then count per attraction and hour."""
    events = read_table(spark, source_dir, "fact_ride_events")
    attractions = cleaning.dim_attraction_clean(read_table(spark, source_dir, "dim_attraction"))
    clean = cleaning.fact_ride_events_clean(events, attractions, keep_arrival=True)
    first = clean.withColumn(
        "_i", F.row_number().over(Window.partitionBy("ride_event_id").orderBy("ingested_at"))
    ).where("_i = 1")
    return first.groupBy(
        "attraction_id", F.date_trunc("hour", "ingested_at").alias("window_start")
    ).agg(F.count(F.lit(1)).alias("rides"), F.avg("wait_minutes").alias("average_wait"))


def _without_arrival_ties(source_dir: str) -> str:
    """A copy of the tables keeping one row per (ride_event_id, ingested_at).

    When two rows of one id arrive at the same instant either may count first,
    so only on input without such ties is the per-attraction result unique.
    """
    folder = tempfile.mkdtemp(prefix="untied-")
    for name in ("dim_guest", "dim_ticket", "dim_attraction", "fact_visits", "fact_purchases"):
        pq.write_table(pq.read_table(f"{source_dir}/{name}.parquet"), f"{folder}/{name}.parquet")
    events = pq.read_table(f"{source_dir}/fact_ride_events.parquet")
    keys = events.select(["ride_event_id", "ingested_at"]).to_pandas()
    keep = (~keys.duplicated(keep="first")).to_numpy().nonzero()[0]
    pq.write_table(events.take(pa.array(keep)), f"{folder}/fact_ride_events.parquet")
    return folder


def _rides_per_hour(df):
    return df.groupBy("window_start").agg(F.sum("rides").alias("rides"))


def test_hourly_rides_stream_counts_each_event_once(spark, odd_dir):
    untied = _without_arrival_ties(odd_dir)
    staged = StagedSource(untied, "fact_ride_events", slices=6)
    out = _run_in_stages(spark, staged, stream_jobs.start_attraction_hourly_rides)
    want = _first_arrival_hourly_rides(spark, untied)
    got = stream_jobs.read_attraction_hourly_rides(spark, out)
    assert_same_rows(got, want.columns, spark_rows(want), "hourly_rides")


def test_hourly_rides_stream_with_arrival_ties(spark, odd_dir):
    staged = StagedSource(odd_dir, "fact_ride_events", slices=6)
    out = _run_in_stages(spark, staged, stream_jobs.start_attraction_hourly_rides)
    got = stream_jobs.read_attraction_hourly_rides(spark, out)
    want = _rides_per_hour(_first_arrival_hourly_rides(spark, odd_dir))
    assert_same_rows(_rides_per_hour(got), want.columns, spark_rows(want), "rides per hour")
    events = read_table(spark, odd_dir, "fact_ride_events")
    assert got.agg(F.sum("rides")).first()[0] == events.select("ride_event_id").distinct().count()


def test_stream_entry_points_equal_batch(spark, sf_small):
    want = jobs.fact_visits_clean(spark, sf_small)
    assert_same_rows(jobs.stream_visits_clean(spark, sf_small), want.columns, spark_rows(want), "visits")
    want = jobs.wait_bucket_summary(spark, sf_small)
    assert_same_rows(jobs.stream_wait_bucket_summary(spark, sf_small), want.columns, spark_rows(want), "buckets")
    want = jobs.daily_revenue(spark, sf_small)
    assert_same_rows(jobs.stream_daily_revenue(spark, sf_small), want.columns, spark_rows(want), "revenue")
    want = jobs.fact_ride_events_clean(spark, sf_small)
    assert_same_rows(jobs.stream_ride_events_clean(spark, sf_small), want.columns, spark_rows(want), "rides")
    want = _rides_per_hour(_first_arrival_hourly_rides(spark, sf_small))
    got = _rides_per_hour(jobs.stream_attraction_hourly_rides(spark, sf_small))
    assert_same_rows(got, want.columns, spark_rows(want), "hourly")
