"""Ride-experience reports per canonical attraction.

Ride events are the largest table and one attraction carries about a tenth of
them.  Every report here first aggregates events per raw attraction id (and
any extra key) map-side, then maps raw ids to canonical ones through the small
attraction lookup, and aggregates again; the hot attraction never becomes a
hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import dates, stats
from turnstile.functions.clock import clock_hour
from turnstile.plans.calendar import visit_date_key
from turnstile.plans.cleaning import attraction_lookup, dim_attraction_canonical, ride_events_lookup_free
from turnstile.plans.features import bucket_rank, wait_bucket
from turnstile.plans.reports import APPROX_ACCURACY

LONG_WAIT_MINUTES = 45
WAIT_QUANTILES = (0.5, 0.9, 0.99)
# A ride time that starts with hours and minutes; what follows is ignored.
TIMED = r"\A([01][0-9]|2[0-3]):[0-5][0-9]"


def attraction_performance(events: DataFrame, attraction_clean: DataFrame, canonical: DataFrame) -> DataFrame:
    """Rides, ratings, waits, photo take-up and long-wait share per canonical attraction."""
    rows = ride_events_lookup_free(events)
    per_raw = rows.groupBy("raw_attraction_id").agg(
        F.count(F.lit(1)).alias("_rides"),
        F.count("satisfaction_rating").alias("_rated"),
        F.sum("satisfaction_rating").alias("_rating_sum"),
        F.sum(F.col("wait_minutes").cast("bigint")).alias("_wait_sum"),
        F.count_if(F.col("photo_purchase_clean") == "Y").alias("_photos"),
        F.count_if(F.col("wait_minutes") > LONG_WAIT_MINUTES).alias("_long"),
    )
    per_canonical = (
        per_raw.join(attraction_lookup(attraction_clean), "raw_attraction_id", "inner")
        .groupBy("attraction_id")
        .agg(*[F.sum(c).alias(c) for c in ("_rides", "_rated", "_rating_sum", "_wait_sum", "_photos", "_long")])
    )
    rides = F.coalesce(F.col("_rides"), F.lit(0))
    return (
        canonical.select("attraction_id", "attraction_name_clean")
        .join(per_canonical, "attraction_id", "left")
        .select(
            "attraction_id",
            "attraction_name_clean",
            rides.cast("bigint").alias("ride_count"),
            F.coalesce(F.col("_rated"), F.lit(0)).cast("bigint").alias("rated_count"),
            stats.rounded_ratio(F.col("_rating_sum"), F.col("_rated")).alias("average_rating"),
            stats.rounded_ratio(F.col("_wait_sum"), rides).alias("average_wait"),
            stats.share(F.col("_photos"), rides).alias("photo_share"),
            stats.share(F.col("_long"), rides).alias("long_wait_share"),
        )
        .orderBy("attraction_id")
    )


def hourly_ride_load(events: DataFrame, attraction_clean: DataFrame) -> DataFrame:
    """Rides and exact mean wait per canonical attraction and hour of day."""
    rows = ride_events_lookup_free(events).withColumn("hour", clock_hour(F.col("ride_time")))
    per_raw = (
        rows.where(F.col("hour").isNotNull())
        .groupBy("raw_attraction_id", "hour")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("wait_minutes").cast("bigint")).alias("_w"))
    )
    return (
        per_raw.join(attraction_lookup(attraction_clean), "raw_attraction_id", "inner")
        .where(F.col("attraction_id").isNotNull())
        .groupBy("attraction_id", "hour")
        .agg(F.sum("_n").cast("bigint").alias("ride_count"), F.sum("_w").alias("_w"))
        .select("attraction_id", "hour", "ride_count", stats.rounded_ratio(F.col("_w"), F.col("ride_count")).alias("average_wait"))
        .orderBy("attraction_id", "hour")
    )


def wait_bucket_photo_uptake(events: DataFrame, attraction_clean: DataFrame) -> DataFrame:
    """Photo purchase share per canonical attraction and wait bucket."""
    rows = ride_events_lookup_free(events).withColumn("wait_bucket", wait_bucket(F.col("wait_minutes")))
    per_raw = rows.groupBy("raw_attraction_id", "wait_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("photo_purchase_clean") == "Y").alias("_p")
    )
    return (
        per_raw.join(attraction_lookup(attraction_clean), "raw_attraction_id", "left")
        .groupBy("attraction_id", "wait_bucket", "attraction_name_clean")
        .agg(F.sum("_n").cast("bigint").alias("rides"), F.sum("_p").cast("bigint").alias("photo_purchases"))
        .select(
            "attraction_id",
            "wait_bucket",
            "attraction_name_clean",
            "rides",
            "photo_purchases",
            stats.share(F.col("photo_purchases"), F.col("rides")).alias("photo_share"),
        )
    )


def approx_wait_quantiles_by_attraction(events: DataFrame, attraction_clean: DataFrame) -> DataFrame:
    """Exact ride counts and sketch-based median, p90 and p99 waits per canonical attraction."""
    rows = ride_events_lookup_free(events).join(attraction_lookup(attraction_clean), "raw_attraction_id", "inner")
    w = F.col("wait_minutes")
    return (
        rows.where(F.col("attraction_id").isNotNull())
        .groupBy("attraction_id")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(w, list(WAIT_QUANTILES), APPROX_ACCURACY).alias("_q"))
        .select(
            "attraction_id",
            "n",
            F.col("_q")[0].cast("int").alias("wait_p50"),
            F.col("_q")[1].cast("int").alias("wait_p90"),
            F.col("_q")[2].cast("int").alias("wait_p99"),
        )
        .orderBy("attraction_id")
    )



# A rating at or below this counts as a poor ride experience.
LOW_RATING = 2


def wait_satisfaction_by_attraction(events: DataFrame, attraction_clean: DataFrame) -> DataFrame:
    """How ratings fall as waits grow: per canonical attraction and wait bucket,
    rides, rated rides, exact mean rating and the share of low ratings.

    Events with an unknown or NULL attraction are left out.  Like the other
    reports here, events are first reduced per raw attraction id and bucket.
    """
    rows = ride_events_lookup_free(events).withColumn("wait_bucket", wait_bucket(F.col("wait_minutes")))
    rating = F.col("satisfaction_rating")
    per_raw = rows.groupBy("raw_attraction_id", "wait_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(rating).alias("_rated"),
        F.sum(rating.cast("bigint")).alias("_rating_sum"),
        F.count_if(rating <= LOW_RATING).alias("_low"),
    )
    return (
        per_raw.join(attraction_lookup(attraction_clean), "raw_attraction_id", "inner")
        .where(F.col("attraction_id").isNotNull())
        .groupBy("attraction_id", "wait_bucket")
        .agg(
            F.sum("_n").cast("bigint").alias("rides"),
            F.sum("_rated").cast("bigint").alias("rated_rides"),
            F.sum("_rating_sum").alias("_rating_sum"),
            F.sum("_low").alias("_low"),
        )
        .select(
            "attraction_id",
            "wait_bucket",
            "rides",
            "rated_rides",
            stats.rounded_ratio(F.col("_rating_sum"), F.col("rated_rides")).alias("average_rating"),
            stats.share(F.col("_low"), F.col("rated_rides")).alias("low_rating_share"),
        )
        .orderBy("attraction_id", bucket_rank(F.col("wait_bucket")))
    )


def attraction_rating_trend(events: DataFrame, attraction_clean: DataFrame, visits: DataFrame) -> DataFrame:
    """Monthly mean satisfaction per canonical attraction, with the change
    against the attraction's previous month that had ratings.

    A ride's month is its visit's month (strict visit date); rides whose visit
    is unknown or undated, or whose attraction is unknown, are left out.  Rated
    rides are first reduced per (visit, raw attraction), so the fact-to-fact
    join to visits carries one row per pair; the window then runs per
    attraction over at most one row per month.
    """
    rating = F.col("satisfaction_rating")
    per_visit = (
        events.where(rating.isNotNull())
        .groupBy("visit_id", F.col("attraction_id").alias("raw_attraction_id"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(rating.cast("bigint")).alias("_s"))
    )
    months = visits.select(
        "visit_id", F.date_format(dates.strict_date(F.col("visit_date")), "yyyy-MM").alias("month")
    ).where(F.col("month").isNotNull())
    monthly = (
        per_visit.join(months, "visit_id", "inner")
        .join(attraction_lookup(attraction_clean), "raw_attraction_id", "inner")
        .where(F.col("attraction_id").isNotNull())
        .groupBy("attraction_id", "month")
        .agg(F.sum("_n").cast("bigint").alias("rated_rides"), F.sum("_s").alias("_s"))
        .withColumn("average_rating", stats.rounded_ratio(F.col("_s"), F.col("rated_rides")))
    )
    previous = F.lag("average_rating").over(Window.partitionBy("attraction_id").orderBy("month"))
    return (
        monthly.select(
            "attraction_id",
            "month",
            "rated_rides",
            "average_rating",
            previous.alias("previous_average_rating"),
        )
        .withColumn("rating_change", F.round(F.col("average_rating") - F.col("previous_average_rating"), 2))
        .orderBy("attraction_id", "month")
    )


def photo_uptake_by_party_size(events: DataFrame, visits: DataFrame) -> DataFrame:
    """Do larger parties buy more ride photos: per visit party size, the ride
    events of those visits, their photo purchases and the photo share.

    Events are reduced to one row per visit id before the join to the visits
    (whose key is unique); events whose visit is unknown drop out.  A NULL
    party size is its own group.
    """
    rows = ride_events_lookup_free(events)
    per_visit = rows.groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("photo_purchase_clean") == "Y").alias("_p")
    )
    return (
        per_visit.join(visits.select("visit_id", "party_size"), "visit_id", "inner")
        .groupBy("party_size")
        .agg(F.sum("_n").cast("bigint").alias("rides"), F.sum("_p").cast("bigint").alias("photo_purchases"))
        .select(
            "party_size", "rides", "photo_purchases", stats.share(F.col("photo_purchases"), F.col("rides")).alias("photo_share")
        )
        .orderBy(F.col("party_size").asc_nulls_first())
    )


def guest_ride_mix(events: DataFrame, attraction_clean: DataFrame, visits: DataFrame, guests: DataFrame) -> DataFrame:
    """What each registered guest rides: per guest and attraction category
    (the raw attraction row's; NULL for unknown attractions), the number of
    ride events and their share of the guest's rides.

    Events are reduced per (visit, raw attraction) and then per (visit,
    category) before the join to the visits, and per (guest, category) with a
    partial aggregate, so the shared walk-up account is a handful of rows per
    task; the share's window then holds at most one row per category.
    """
    per_visit = (
        events.groupBy("visit_id", F.col("attraction_id").alias("raw_attraction_id"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(attraction_lookup(attraction_clean).select("raw_attraction_id", "category"), "raw_attraction_id", "left")
        .groupBy("visit_id", "category")
        .agg(F.sum("_n").alias("_n"))
    )
    per_guest = (
        per_visit.join(visits.select("visit_id", "guest_id"), "visit_id", "inner")
        .join(guests.select("guest_id"), "guest_id", "left_semi")
        .groupBy("guest_id", "category")
        .agg(F.sum("_n").cast("bigint").alias("rides"))
    )
    total = F.sum("rides").over(Window.partitionBy("guest_id"))
    return per_guest.select("guest_id", "category", "rides", stats.share(F.col("rides"), total).alias("ride_share"))


def guest_first_ride(events: DataFrame, attraction_clean: DataFrame, visits: DataFrame, guests: DataFrame) -> DataFrame:
    """How many registered guests each canonical attraction drew first: the
    earliest timed ride of the guest's earliest dated visit was there.

    Ties go to the smaller visit id and the smaller event id.  A guest whose
    first visit has no timed ride, or began at an unknown attraction, counts
    nowhere.  Visits per guest and rides per visit are both reduced to their
    minimum before they are shuffled.
    """
    first_visit = (
        visits.select("guest_id", "visit_id", visit_date_key(F.col("visit_date")).alias("date_id"))
        .where("date_id is not null")
        .groupBy("guest_id")
        .agg(F.min(F.struct("date_id", "visit_id")).alias("first"))
        .join(guests.select("guest_id").distinct(), "guest_id", "left_semi")
        .select("first.visit_id")
    )
    attraction = F.col("attraction_id")
    first_ride = (
        events.where(F.col("ride_time").rlike(TIMED))
        .select("visit_id", "ride_event_id", F.substring("ride_time", 1, 5).alias("time"), attraction.alias("raw_attraction_id"))
        .join(attraction_lookup(attraction_clean).select("raw_attraction_id", "attraction_id"), "raw_attraction_id", "left")
        .groupBy("visit_id")
        .agg(F.min(F.struct("time", "ride_event_id", attraction.isNull().alias("unknown"), "attraction_id")).alias("first"))
        .select("visit_id", "first.attraction_id")
    )
    drawn = first_visit.join(first_ride, "visit_id").groupBy("attraction_id").agg(F.count(F.lit(1)).alias("guest_count"))
    return (
        dim_attraction_canonical(attraction_clean)
        .join(drawn, "attraction_id", "left")
        .select(attraction.cast("bigint").alias("attraction_id"), "attraction_name_clean", F.coalesce("guest_count", F.lit(0)).cast("bigint").alias("guest_count"))
    )
