"""Exploratory summaries of visits, tickets and rides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions import stats
from turnstile.operators.lookup import broadcast_if_small


def distinct_visit_days(visits: DataFrame) -> DataFrame:
    """Distinct raw visit-date strings, NULL counting as one value."""
    return visits.select("visit_date").distinct().agg(F.count(F.lit(1)).alias("count_of_distinct_days"))


def visit_date_range(visits: DataFrame) -> DataFrame:
    """``min - max`` of the raw visit-date strings in binary order; NULL if all are NULL."""
    return visits.agg(
        F.concat(F.min("visit_date"), F.lit(" - "), F.max("visit_date")).alias("date_range")
    )


def visits_by_date(visits: DataFrame) -> DataFrame:
    """Visits per raw visit-date string, busiest first."""
    return visits.groupBy("visit_date").agg(F.count(F.lit(1)).alias("visit_count")).orderBy(F.desc("visit_count"))


def visits_by_ticket_type(visits: DataFrame, tickets: DataFrame) -> DataFrame:
    """Visits per raw ticket name, most first; unknown and NULL ticket ids drop out.

    Visits are counted per ticket id first, so only one row per id meets the
    ticket table.
    """
    per_id = visits.groupBy("ticket_type_id").agg(F.count("ticket_type_id").alias("_n"))
    names = broadcast_if_small(tickets.select("ticket_type_id", F.col("ticket_type_name").alias("ticket_type")))
    return (
        per_id.join(names, "ticket_type_id", "inner")
        .groupBy("ticket_type")
        .agg(F.sum("_n").cast("bigint").alias("visit_count"))
        .orderBy(F.desc("visit_count"))
    )


def wait_time_distribution(events_clean: DataFrame) -> DataFrame:
    """Events per wait value (NULL waits as 0), longest wait first."""
    return (
        events_clean.groupBy("wait_minutes")
        .agg(F.count(F.lit(1)).alias("frequency_of_wait_time"))
        .orderBy(F.desc("wait_minutes"))
    )


def satisfaction_by_attraction(events: DataFrame, attraction_clean: DataFrame) -> DataFrame:
    """Exact 2-decimal mean rating per clean name and raw category, best first.

    Ratings are summed per raw attraction id before the lookup, so the join
    and the final grouping see one row per attraction instead of one per ride.
    """
    per_raw = events.groupBy(F.col("attraction_id").alias("raw_attraction_id")).agg(
        F.sum("satisfaction_rating").alias("_s"), F.count("satisfaction_rating").alias("_n")
    )
    lookup = broadcast_if_small(
        attraction_clean.select(F.col("attraction_id").alias("raw_attraction_id"), "attraction_name_clean", "category")
    )
    return (
        per_raw.join(lookup, "raw_attraction_id", "left")
        .groupBy("attraction_name_clean", "category")
        .agg(stats.rounded_ratio(F.sum("_s"), F.sum("_n")).alias("average_rating"))
        .orderBy(F.col("average_rating").desc_nulls_last())
    )


def party_size_by_day(wired: DataFrame, calendar: DataFrame) -> DataFrame:
    """Exact 2-decimal mean party size per calendar date (one row per date)."""
    per_day = wired.where(F.col("date_id").isNotNull()).groupBy("date_id").agg(
        F.sum("party_size").alias("_s"), F.count("party_size").alias("_n")
    )
    return (
        per_day.join(broadcast_if_small(calendar.select("date_id", "day_name")), "date_id", "inner")
        .select("date_id", "day_name", stats.rounded_ratio(F.col("_s"), F.col("_n")).alias("average_party_size"))
        .orderBy("date_id")
    )
