"""The cleaning layer: raw columns kept, cleaned columns added beside them.

Dimensions are small and cleaned with plain projections and one window.  Fact
cleaning is row-local (no shuffle) except the attraction lookup on ride
events, which joins a 160-row dimension after checking its size, so the hot
flagship attraction causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import money, text
from turnstile.operators.lookup import broadcast_if_small
from turnstile.plans.calendar import wire_visit_dates

ATTRACTION_COLUMNS = ("attraction_id", "attraction_name", "category", "min_height_cm", "opened_date")
RIDE_EVENT_CLEAN_COLUMNS = (
    "ride_event_id",
    "visit_id",
    "raw_attraction_id",
    "attraction_id",
    "attraction_name_clean",
    "category",
    "ride_time",
    "wait_minutes",
    "satisfaction_rating",
    "photo_purchase",
    "photo_purchase_clean",
)


def dim_attraction_clean(attractions: DataFrame) -> DataFrame:
    """Clean names, the smallest id per clean name as canonical, and a duplicate flag.

    All NULL names form one group, as they do in a window partition.
    """
    named = attractions.withColumn("attraction_name_clean", text.attraction_name_clean(F.col("attraction_name")))
    by_name = Window.partitionBy("attraction_name_clean")
    return named.select(
        *ATTRACTION_COLUMNS,
        "attraction_name_clean",
        F.min("attraction_id").over(by_name).alias("canonical_attraction_id"),
        F.when(F.count(F.lit(1)).over(by_name) > 1, F.lit(1)).otherwise(F.lit(0)).alias("has_duplicate_name"),
    )


def dim_attraction_canonical(clean: DataFrame) -> DataFrame:
    """The canonical record of every clean name."""
    return clean.where(F.col("attraction_id") == F.col("canonical_attraction_id")).select(
        F.col("canonical_attraction_id").alias("attraction_id"),
        "attraction_name_clean",
        "category",
        "min_height_cm",
        "opened_date",
    )


def dim_guest_clean(guests: DataFrame) -> DataFrame:
    """Home state as a code where spelled out, opt-in as Y or N."""
    return guests.select(
        *guests.columns,
        text.home_state_clean(F.col("home_state")).alias("home_state_clean"),
        text.yes_flag(F.col("marketing_opt_in")).alias("marketing_opt_in_clean"),
    )


def dim_ticket_clean(tickets: DataFrame) -> DataFrame:
    """List price in dollars beside the cents."""
    return tickets.select(*tickets.columns, money.to_dollars(F.col("base_price_cents")).alias("base_price_dollar"))


def fact_visits_clean(visits: DataFrame) -> DataFrame:
    """Rewired date key, parsed spend with its status, and the clean promo code."""
    wired = wire_visit_dates(visits)
    cents = money.parse_cents(F.col("total_spend_cents"))
    return wired.select(
        *wired.columns,
        cents.alias("spend_cents_clean"),
        money.to_dollars(cents).alias("spend_dollar"),
        money.parse_status(cents).alias("spend_dollar_status"),
        text.promotion_code_clean(F.col("promotion_code")).alias("promotion_code_clean"),
    )


def fact_purchases_clean(purchases: DataFrame) -> DataFrame:
    """Parsed amount with its status, and the trimmed uppercased payment method."""
    cents = money.parse_cents(F.col("amount_cents"))
    return purchases.select(
        *purchases.columns,
        cents.alias("amount_cents_clean"),
        money.to_dollars(cents).alias("amount_dollar"),
        money.parse_status(cents).alias("amount_dollar_status"),
        text.trim_upper(F.col("payment_method")).alias("payment_method_clean"),
    )


def attraction_lookup(attraction_clean: DataFrame) -> DataFrame:
    """Raw attraction id to canonical id, clean name and the raw row's category."""
    return broadcast_if_small(
        attraction_clean.select(
            F.col("attraction_id").alias("raw_attraction_id"),
            F.col("canonical_attraction_id").alias("attraction_id"),
            "attraction_name_clean",
            "category",
        )
    )


def ride_events_lookup_free(events: DataFrame) -> DataFrame:
    """The row-local part of ride-event cleaning: no attraction columns needed.

    Queries that read no attraction column use this and skip the lookup join.
    """
    return events.select(
        *[c for c in events.columns if c not in ("wait_minutes", "attraction_id")],
        F.col("attraction_id").alias("raw_attraction_id"),
        F.coalesce(F.col("wait_minutes"), F.lit(0)).alias("wait_minutes"),
        text.yes_flag(F.col("photo_purchase"), ("Y",)).alias("photo_purchase_clean"),
    )


def fact_ride_events_clean(events: DataFrame, attraction_clean: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Ride events with canonical attraction, NULL waits as 0 and a Y/N photo flag.

    Joined on the raw id, so the category is the raw row's own; unknown and
    NULL ids keep their events with NULL attraction columns.
    """
    rows = ride_events_lookup_free(events)
    joined = rows.join(attraction_lookup(attraction_clean), "raw_attraction_id", "left")
    cols = list(RIDE_EVENT_CLEAN_COLUMNS) + (["ingested_at"] if keep_arrival else [])
    return joined.select(*cols)
