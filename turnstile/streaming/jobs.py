"""Streaming jobs: continuous cleaning and continuously maintained summaries.

Each ``start_*`` function starts a query and returns its ``StreamingQuery``;
the caller chooses the trigger (by default ``availableNow``, which processes
everything that has arrived and stops) and owns the output and checkpoint
folders, which must be on storage shared by the cluster.  Restarting a query
with the same folders resumes where it stopped.  Each ``read_*`` function
returns the current result from what the query has committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnstile.functions import dates, money, stats
from turnstile.plans import cleaning, features
from turnstile.sources.star import read_table
from turnstile.streaming.sinks import read_latest, read_sums, write_batch, write_batch_sums
from turnstile.streaming.sources import stream_table

DEFAULT_TRIGGER = {"availableNow": True}


def _start(df: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None, mode: str = "append",
           foreach=None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir).outputMode(mode).trigger(
        **(trigger or DEFAULT_TRIGGER)
    )
    if foreach is not None:
        return writer.foreachBatch(foreach).start()
    return writer.format("parquet").option("path", output_dir).start()


# Cleaning streams


def start_visits_clean(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean visits as they arrive and append them to a Parquet table."""
    visits = stream_table(spark, source_dir, "fact_visits", max_files_per_trigger)
    return _start(cleaning.fact_visits_clean(visits), output_dir, checkpoint_dir, trigger)


def start_ride_events_clean(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean ride events as they arrive (a stream-static lookup of attractions) and append them."""
    events = stream_table(spark, source_dir, "fact_ride_events", max_files_per_trigger)
    attractions = cleaning.dim_attraction_clean(read_table(spark, source_dir, "dim_attraction"))
    return _start(cleaning.fact_ride_events_clean(events, attractions), output_dir, checkpoint_dir, trigger)


def read_appended(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows committed by a cleaning stream (the file sink's log hides partial writes)."""
    return spark.read.parquet(output_dir)


# Running summaries


def start_wait_bucket_summary(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                              trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-bucket event counts and wait sums current as ride events arrive."""
    events = cleaning.ride_events_lookup_free(stream_table(spark, source_dir, "fact_ride_events", max_files_per_trigger))
    running = events.groupBy(features.wait_bucket(F.col("wait_minutes")).alias("wait_bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("wait_minutes").cast("bigint")).alias("wait_sum")
    )
    return _start(running, output_dir, checkpoint_dir, trigger, "update", write_batch(output_dir, ["wait_bucket"]))


def read_wait_bucket_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    current = read_latest(spark, output_dir, ["wait_bucket"])
    return current.select(
        "wait_bucket",
        F.col("rows").alias("wait_bucket_frequency"),
        stats.rounded_ratio(F.col("wait_sum"), F.col("rows")).alias("average_wait_time"),
    ).orderBy(features.bucket_rank(F.col("wait_bucket")))


def start_daily_revenue(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep visit-spend revenue per raw visit date current; late rows always count."""
    visits = stream_table(spark, source_dir, "fact_visits", max_files_per_trigger)
    cents = money.parse_cents(F.col("total_spend_cents"))
    running = visits.groupBy("visit_date").agg(money.cents_sum(cents).alias("day_cents"))
    return _start(running, output_dir, checkpoint_dir, trigger, "update", write_batch(output_dir, ["visit_date"]))


def read_daily_revenue(spark: SparkSession, output_dir: str) -> DataFrame:
    current = read_latest(spark, output_dir, ["visit_date"])
    return current.select(
        "visit_date",
        dates.day_name(dates.strict_date(F.col("visit_date"))).alias("day_name"),
        money.to_dollars(F.col("day_cents")).alias("day_revenue"),
    ).orderBy(F.col("visit_date").asc_nulls_first())


def _count_first_arrivals(output_dir: str, lookup: DataFrame):
    """``foreachBatch`` body: count ids first seen in this batch per attraction and hour."""
    sink = write_batch_sums(output_dir, ["attraction_id", "window_start"], ["rides", "wait_sum"])

    def write(batch: DataFrame, batch_id: int) -> None:
        new_ids = batch.where(F.col("first_batch_at") == F.col("last_batch_at"))
        counted = new_ids.select(
            F.col("first.attraction_id").alias("raw_attraction_id"),
            F.timestamp_seconds(F.floor(F.unix_seconds("first.ingested_at") / 3600) * 3600).alias("window_start"),
            F.lit(1).cast("bigint").alias("rides"),
            F.coalesce(F.col("first.wait_minutes"), F.lit(0)).cast("bigint").alias("wait_sum"),
        ).join(lookup, "raw_attraction_id", "left")
        sink(counted, batch_id)

    return write


def start_attraction_hourly_rides(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                                  trigger: dict | None = None,
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count each ride-event id once, per canonical attraction and UTC arrival hour.

    A streaming aggregation keyed by event id keeps, in the state store, the
    id's earliest-arriving row (``min_by`` on ``ingested_at``) and the first
    and latest micro-batch that touched it (``current_timestamp()`` is fixed
    per micro-batch and restored when a batch is replayed).  In update mode
    each batch emits the ids it touched; those whose first and latest batch
    coincide are new and are counted, per (attraction, hour), as replayable
    partial sums.  Rows arrive in ``ingested_at`` order, so a later batch
    never holds an earlier arrival of an id already counted.  The state grows
    with the number of distinct ids; large deployments should use the RocksDB
    state store provider.
    """
    events = stream_table(spark, source_dir, "fact_ride_events", max_files_per_trigger).withColumn(
        "batch_at", F.current_timestamp()
    )
    per_id = events.groupBy("ride_event_id").agg(
        F.min_by(F.struct("attraction_id", "wait_minutes", "ingested_at"), F.col("ingested_at")).alias("first"),
        F.min("batch_at").alias("first_batch_at"),
        F.max("batch_at").alias("last_batch_at"),
    )
    lookup = cleaning.attraction_lookup(
        cleaning.dim_attraction_clean(read_table(spark, source_dir, "dim_attraction"))
    ).select("raw_attraction_id", "attraction_id")
    return _start(per_id, output_dir, checkpoint_dir, trigger, "update", _count_first_arrivals(output_dir, lookup))


def read_attraction_hourly_rides(spark: SparkSession, output_dir: str) -> DataFrame:
    totals = read_sums(spark, output_dir, ["attraction_id", "window_start"], ["rides", "wait_sum"])
    return totals.select(
        "attraction_id",
        "window_start",
        F.col("rides").cast("bigint").alias("rides"),
        (F.col("wait_sum").cast("double") / F.col("rides").cast("double")).alias("average_wait"),
    )


__all__ = [
    "start_visits_clean",
    "start_ride_events_clean",
    "read_appended",
    "start_wait_bucket_summary",
    "read_wait_bucket_summary",
    "start_daily_revenue",
    "read_daily_revenue",
    "start_attraction_hourly_rides",
    "read_attraction_hourly_rides",
]
