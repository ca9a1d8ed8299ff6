"""Derived features: stay length, wait buckets, spender segments, promo results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions import money, stats, text
from turnstile.functions.clock import stay_minutes
from turnstile.operators.rank import percent_rank_of, with_rank

VISIT_DURATION_COLUMNS = (
    "visit_id",
    "guest_id",
    "ticket_type_id",
    "visit_date",
    "date_id",
    "party_size",
    "entry_time",
    "exit_time",
    "spend_dollar",
    "spend_dollar_status",
    "promotion_code_clean",
)

# Wait buckets as (label, lowest minute, highest minute), inclusive, in report order.
WAIT_BUCKETS = (
    ("No Wait", 0, 0),
    ("Short Wait", 1, 15),
    ("Medium Wait", 16, 30),
    ("Long Wait", 31, 45),
    ("Very Long Wait", 46, None),
)
UNKNOWN_BUCKET = "Unknown"
BUCKET_ORDER = tuple(label for label, _, _ in WAIT_BUCKETS) + (UNKNOWN_BUCKET,)

SEGMENT_ORDER = ("Low", "Regular", "Premium")
LOW_CUTOFF = 0.25
PREMIUM_CUTOFF = 0.75


def visit_duration(visits_clean: DataFrame) -> DataFrame:
    """Clean visits with their stay length in minutes (no midnight wrap)."""
    return visits_clean.select(
        *VISIT_DURATION_COLUMNS,
        stay_minutes(F.col("entry_time"), F.col("exit_time")).alias("stay_duration_minutes"),
    )


def visit_duration_summary(durations: DataFrame) -> DataFrame:
    """Visits per stay length, NULL being one group, shortest first."""
    return (
        durations.groupBy("stay_duration_minutes")
        .agg(F.count(F.lit(1)).alias("visit_count"))
        .orderBy(F.col("stay_duration_minutes").asc_nulls_first())
    )


def wait_bucket(wait: Column) -> Column:
    """Bucket label of a wait in minutes; negatives (and NULL) are Unknown."""
    out = None
    for label, lo, hi in WAIT_BUCKETS:
        cond = (wait >= lo) if hi is None else wait.between(lo, hi)
        out = (F.when if out is None else out.when)(cond, F.lit(label))
    return out.otherwise(F.lit(UNKNOWN_BUCKET))


def bucket_rank(bucket: Column) -> Column:
    return F.array_position(F.array(*[F.lit(b) for b in BUCKET_ORDER]), bucket)


def wait_buckets(events_clean: DataFrame) -> DataFrame:
    """Cleaned ride events labelled with their wait bucket."""
    return events_clean.select(
        "ride_event_id",
        "visit_id",
        "attraction_id",
        "attraction_name_clean",
        "category",
        "wait_minutes",
        "photo_purchase_clean",
        wait_bucket(F.col("wait_minutes")).alias("wait_bucket"),
    )


def wait_bucket_summary(buckets: DataFrame) -> DataFrame:
    """Events and exact 2-decimal mean wait per bucket, in bucket order."""
    return (
        buckets.groupBy("wait_bucket")
        .agg(
            F.count(F.lit(1)).alias("wait_bucket_frequency"),
            stats.rounded_mean(F.col("wait_minutes")).alias("average_wait_time"),
        )
        .orderBy(bucket_rank(F.col("wait_bucket")))
    )


def guest_mean_spend(visits_clean: DataFrame, guests_clean: DataFrame) -> DataFrame:
    """Per known guest with parsed spend: name and mean spend rounded to whole cents.

    Visits are reduced to one row per guest before meeting the guest table, so
    the walk-up account's many visits are summed map-side.
    """
    per_guest = (
        visits_clean.where(F.col("spend_cents_clean").isNotNull())
        .groupBy("guest_id")
        .agg(money.cents_sum(F.col("spend_cents_clean")).alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    mean_cents = stats.int_div(F.abs(F.col("_s")) * 2 + F.col("_n"), F.col("_n") * 2)
    mean_cents = F.when(F.col("_s") < 0, -mean_cents).otherwise(mean_cents)
    guests = guests_clean.select("guest_id", text.full_name(F.col("first_name"), F.col("last_name")).alias("guest_name"))
    return per_guest.join(guests, "guest_id", "inner").select(
        "guest_id", "guest_name", mean_cents.cast("bigint").alias("mean_spend_cents")
    )


def segment_of(percent_rank: Column) -> Column:
    return (
        F.when(percent_rank <= LOW_CUTOFF, F.lit("Low"))
        .when(percent_rank >= PREMIUM_CUTOFF, F.lit("Premium"))
        .otherwise(F.lit("Regular"))
    )


def guest_spend_segments(visits_clean: DataFrame, guests_clean: DataFrame) -> DataFrame:
    """Low, Regular or Premium by percent rank of the rounded mean spend.

    The rank is exact (ties share the lowest rank) and computed without a
    single-partition window; see :mod:`turnstile.operators.rank`.
    """
    means = guest_mean_spend(visits_clean, guests_clean)
    ranked = with_rank(means, [], "mean_spend_cents")
    return ranked.select(
        "guest_id",
        "guest_name",
        money.to_dollars(F.col("mean_spend_cents")).alias("average_spend_dollars"),
        segment_of(percent_rank_of(F.col("rank"), F.col("group_size"))).alias("spender_segment"),
    )


def segment_rank(segment: Column) -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in SEGMENT_ORDER]), segment)


def guest_spend_segment_summary(segments: DataFrame) -> DataFrame:
    """Guests per segment, ordered Low, Regular, Premium."""
    return (
        segments.groupBy("spender_segment")
        .agg(F.count(F.lit(1)).alias("guest_count"))
        .orderBy(segment_rank(F.col("spender_segment")))
    )


def purchases_per_visit(purchases_clean: DataFrame) -> DataFrame:
    """Parsed purchases reduced to one row per visit: count and exact cents."""
    return (
        purchases_clean.where(F.col("amount_cents_clean").isNotNull())
        .groupBy("visit_id")
        .agg(
            F.count("purchase_id").alias("parsed_purchases"),
            money.cents_sum(F.col("amount_cents_clean")).alias("purchase_cents"),
        )
    )


def promo_code_performance(visits_clean: DataFrame, purchases_clean: DataFrame) -> DataFrame:
    """Visits, parsed purchases and purchase revenue per clean promo code.

    Purchases are reduced per visit before the join, so the join adds at most
    one row to each visit.  ``visit_id`` is the visits table's primary key, so
    after that join every row is a distinct visit and the distinct-visit count
    is a plain count in the same partial aggregate as the sums: the visits are
    shuffled once, already reduced to one row per code and task.
    """
    per_visit = purchases_per_visit(purchases_clean)
    joined = visits_clean.select("visit_id", "promotion_code_clean").join(per_visit, "visit_id", "left")
    return (
        joined.groupBy("promotion_code_clean")
        .agg(
            F.count("visit_id").alias("promo_visit_count"),
            F.coalesce(F.sum("parsed_purchases"), F.lit(0)).cast("bigint").alias("in_park_purchase_count"),
            money.to_dollars(F.sum("purchase_cents")).alias("in_park_revenue"),
        )
        .orderBy(F.col("in_park_revenue").desc_nulls_last(), F.col("promo_visit_count").desc())
    )
