"""Revenue and traffic KPIs by day, month, season, state, ticket and item.

Purchases and ride events reach a day, a guest or a month only through their
visit.  They are first reduced to one row per visit id (partial aggregates),
then joined to the visits, so a visit id that many rows share (orphan ids such
as -1) costs one row in the join, not millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions import dates, money, stats, text
from turnstile.operators.lookup import broadcast_if_small
from turnstile.operators.rank import with_rank
from turnstile.plans.calendar import dim_date
from turnstile.plans.features import purchases_per_visit

# Size of the distinct-guest sketch: 2^14 registers, about 0.8% standard error
# once a day's guests outgrow the sketch's exact list of hash coupons.
UNIQUE_GUESTS_LG_K = 14


def rides_per_visit(events: DataFrame) -> DataFrame:
    """Raw ride-event rows per visit id (repeats included) and their summed waits."""
    return events.groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("ride_rows"),
        F.sum(F.coalesce(F.col("wait_minutes"), F.lit(0)).cast("bigint")).alias("wait_total"),
    )


def dated_visits(visits_clean: DataFrame) -> DataFrame:
    """Visits with a strictly parsed date ``d``; the others are left out."""
    return visits_clean.withColumn("d", dates.strict_date(F.col("visit_date"))).where(F.col("d").isNotNull())


def _with_purchases(visits: DataFrame, purchases_clean: DataFrame) -> DataFrame:
    return visits.join(purchases_per_visit(purchases_clean), "visit_id", "left")


def monthly_revenue(visits_clean: DataFrame, purchases_clean: DataFrame) -> DataFrame:
    """Visits, visit spend and in-park revenue per month, with last month's spend."""
    v = _with_purchases(dated_visits(visits_clean), purchases_clean)
    monthly = v.groupBy(F.trunc("d", "month").alias("m")).agg(
        F.count(F.lit(1)).alias("visit_count"),
        money.cents_sum(F.col("spend_cents_clean")).alias("_spend"),
        F.sum("purchase_cents").alias("_park"),
    )
    prev = monthly.select(F.add_months("m", 1).alias("m"), F.col("_spend").alias("_prev"))
    return (
        monthly.join(prev, "m", "left")
        .select(
            F.date_format("m", "yyyy-MM").alias("month"),
            "visit_count",
            money.to_dollars(F.col("_spend")).alias("visit_revenue"),
            money.to_dollars(F.col("_park")).alias("in_park_revenue"),
            money.to_dollars(F.col("_prev")).alias("previous_month_visit_revenue"),
        )
        .orderBy("month")
    )


def promo_code_monthly(visits_clean: DataFrame, purchases_clean: DataFrame) -> DataFrame:
    """When each campaign pays off: per calendar month and normalised promotion
    code, visits, visit spend, parsed in-park purchases and their revenue.

    Visits without a parseable date are left out.  Purchases are reduced to
    one row per visit before the join, and the (month, code) aggregate is
    partial, so the code most visits carry (NONE) is reduced map-side.
    """
    v = _with_purchases(dated_visits(visits_clean), purchases_clean)
    return (
        v.groupBy(F.date_format("d", "yyyy-MM").alias("month"), "promotion_code_clean")
        .agg(
            F.count(F.lit(1)).alias("visit_count"),
            money.cents_sum(F.col("spend_cents_clean")).alias("_spend"),
            F.sum("parsed_purchases").alias("_purchases"),
            F.sum("purchase_cents").alias("_park"),
        )
        .select(
            "month",
            "promotion_code_clean",
            "visit_count",
            money.to_dollars(F.col("_spend")).alias("visit_revenue"),
            F.coalesce(F.col("_purchases"), F.lit(0)).cast("bigint").alias("in_park_purchase_count"),
            money.to_dollars(F.col("_park")).alias("in_park_revenue"),
        )
        .orderBy("month", "promotion_code_clean")
    )


def season_revenue(visits_clean: DataFrame, purchases_clean: DataFrame) -> DataFrame:
    """Visits, visit spend and purchase revenue per calendar year and season."""
    v = _with_purchases(dated_visits(visits_clean), purchases_clean)
    return (
        v.groupBy(F.year("d").alias("year"), dates.season(F.col("d")).alias("season"))
        .agg(
            F.count(F.lit(1)).alias("visit_count"),
            money.dollars_sum(F.col("spend_cents_clean")).alias("spend_total"),
            money.to_dollars(F.sum("purchase_cents")).alias("purchase_revenue"),
        )
        .orderBy("year", "season")
    )


def daily_kpis(visits_clean: DataFrame, purchases_clean: DataFrame, events: DataFrame) -> DataFrame:
    """Per calendar day: visits, guests, visit spend, in-park revenue, rides, mean wait."""
    v = dated_visits(visits_clean)
    per_visit = _with_purchases(v, purchases_clean).join(rides_per_visit(events), "visit_id", "left")
    per_day_guest = per_visit.groupBy("date_id", "guest_id").agg(
        F.count(F.lit(1)).alias("_visits"),
        money.cents_sum(F.col("spend_cents_clean")).alias("_spend"),
        F.sum("purchase_cents").alias("_park"),
        F.sum("ride_rows").alias("_rides"),
        F.sum("wait_total").alias("_wait"),
    )
    per_day = per_day_guest.groupBy("date_id").agg(
        F.sum("_visits").alias("_visits"),
        F.count("guest_id").alias("_guests"),
        F.sum("_spend").alias("_spend"),
        F.sum("_park").alias("_park"),
        F.sum("_rides").alias("_rides"),
        F.sum("_wait").alias("_wait"),
    )
    calendar = dim_date(visits_clean).select("date_id", "date_iso")
    rides = F.coalesce(F.col("_rides"), F.lit(0))
    return (
        calendar.join(per_day, "date_id", "left")
        .select(
            "date_iso",
            F.coalesce(F.col("_visits"), F.lit(0)).cast("bigint").alias("visit_count"),
            F.coalesce(F.col("_guests"), F.lit(0)).cast("bigint").alias("guest_count"),
            money.to_dollars(F.col("_spend")).alias("spend_total"),
            money.to_dollars(F.col("_park")).alias("purchase_revenue"),
            rides.cast("bigint").alias("ride_count"),
            stats.rounded_ratio(F.col("_wait"), rides).alias("average_wait"),
        )
        .orderBy("date_iso")
    )


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of an instant's UTC calendar date, independent of the session zone."""
    return F.floor(F.unix_seconds(ts) / 86400).cast("int")


def late_arrivals_by_day(visits: DataFrame) -> DataFrame:
    """Per visit date: rows, rows that arrived more than a day late, longest delay."""
    d = dates.strict_date(F.col("visit_date"))
    delayed = visits.select(
        dates.date_key(d).alias("date_id"), (utc_day_number(F.col("ingested_at")) - F.unix_date(d)).alias("delay_days")
    ).where(F.col("date_id").isNotNull())
    return (
        delayed.groupBy("date_id")
        .agg(
            F.count(F.lit(1)).alias("visit_count"),
            F.count_if(F.col("delay_days") > 1).alias("late_count"),
            F.max("delay_days").cast("int").alias("max_delay_days"),
        )
        .orderBy("date_id")
    )


def approx_daily_unique_guests(visits: DataFrame) -> DataFrame:
    """Visit rows and a sketch estimate of distinct guest ids per visit date.

    The DataSketches HLL sketch keeps a day's hashed ids exactly while they are
    few and turns into a fixed-size HLL array only for large days, so a quiet
    day is counted without the register collisions that make a plain
    HyperLogLog undercount small sets.  Sketches merge across partial
    aggregates, so no task sees more than its own rows.
    """
    return (
        visits.select(
            dates.date_key(dates.strict_date(F.col("visit_date"))).alias("date_id"), "guest_id"
        )
        .where(F.col("date_id").isNotNull())
        .groupBy("date_id")
        .agg(
            F.count(F.lit(1)).alias("visit_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("guest_id", UNIQUE_GUESTS_LG_K))
            .cast("double")
            .alias("approx_unique_guests"),
        )
        .orderBy("date_id")
    )


def state_revenue_summary(visits_clean: DataFrame, guests_clean: DataFrame) -> DataFrame:
    """Guests, visits and visit spend per cleaned home state (known guests only)."""
    per_guest = visits_clean.groupBy("guest_id").agg(
        F.count(F.lit(1)).alias("_visits"), money.cents_sum(F.col("spend_cents_clean")).alias("_spend")
    )
    joined = per_guest.join(guests_clean.select("guest_id", "home_state_clean"), "guest_id", "inner")
    return joined.groupBy("home_state_clean").agg(
        F.count(F.lit(1)).alias("guest_count"),
        F.sum("_visits").cast("bigint").alias("visit_count"),
        money.to_dollars(F.sum("_spend")).alias("spend_total"),
        stats.rounded_ratio(F.sum("_spend"), F.count(F.lit(1)), 2, 2).alias("average_spend_per_guest"),
    )


def ticket_type_revenue(visits_clean: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every ticket type with its visits, parsed visits and spend against list price."""
    per_id = visits_clean.groupBy("ticket_type_id").agg(
        F.count(F.lit(1)).alias("_visits"),
        F.count("spend_cents_clean").alias("_parsed"),
        money.cents_sum(F.col("spend_cents_clean")).alias("_spend"),
    )
    return (
        tickets.join(per_id, "ticket_type_id", "left")
        .select(
            "ticket_type_id",
            "ticket_type_name",
            money.to_dollars(F.col("base_price_cents")).alias("base_price_dollar"),
            F.coalesce(F.col("_visits"), F.lit(0)).cast("bigint").alias("visit_count"),
            F.coalesce(F.col("_parsed"), F.lit(0)).cast("bigint").alias("parsed_visit_count"),
            money.to_dollars(F.col("_spend")).alias("spend_total"),
            stats.rounded_ratio(F.col("_spend"), F.col("_parsed"), 2, 2).alias("average_spend"),
        )
        .orderBy("ticket_type_id")
    )


def purchase_category_revenue(purchases_clean: DataFrame) -> DataFrame:
    """Purchases and parsed revenue per clean category and payment method."""
    return purchases_clean.groupBy(
        text.trim_upper(F.col("category")).alias("category_clean"), "payment_method_clean"
    ).agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.count("amount_cents_clean").alias("parsed_count"),
        money.dollars_sum(F.col("amount_cents_clean")).alias("revenue"),
    )


def item_sales_ranking(purchases_clean: DataFrame) -> DataFrame:
    """Purchases, parsed revenue and revenue rank per trimmed item name."""
    per_item = purchases_clean.groupBy(F.trim(F.col("item_name")).alias("item_name")).agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.count("amount_cents_clean").alias("parsed_count"),
        money.cents_sum(F.col("amount_cents_clean")).alias("_cents"),
    )
    ranked = with_rank(per_item, [], "_cents", descending=True, nulls_last=True)
    return ranked.select(
        "item_name",
        "purchase_count",
        "parsed_count",
        money.to_dollars(F.col("_cents")).alias("revenue"),
        F.col("rank").cast("int").alias("revenue_rank"),
    ).orderBy("revenue_rank", "item_name")


def guest_360(
    guests_clean: DataFrame,
    visits_clean: DataFrame,
    purchases_clean: DataFrame,
    events: DataFrame,
    segments: DataFrame,
) -> DataFrame:
    """One profile row per guest: visits, spend, purchases, rides and segment."""
    per_visit = (
        visits_clean.select("visit_id", "guest_id", "spend_cents_clean")
        .join(purchases_per_visit(purchases_clean), "visit_id", "left")
        .join(rides_per_visit(events), "visit_id", "left")
    )
    per_guest = per_visit.groupBy("guest_id").agg(
        F.count(F.lit(1)).alias("_visits"),
        money.cents_sum(F.col("spend_cents_clean")).alias("_spend"),
        F.sum("parsed_purchases").alias("_purchases"),
        F.sum("purchase_cents").alias("_park"),
        F.sum("ride_rows").alias("_rides"),
    )
    seg = segments.select("guest_id", "spender_segment")
    return (
        guests_clean.select(
            "guest_id", text.full_name(F.col("first_name"), F.col("last_name")).alias("customer"), "home_state_clean"
        )
        .join(per_guest, "guest_id", "left")
        .join(seg, "guest_id", "left")
        .select(
            "guest_id",
            "customer",
            "home_state_clean",
            F.coalesce(F.col("_visits"), F.lit(0)).cast("bigint").alias("visit_count"),
            money.to_dollars(F.col("_spend")).alias("spend_total"),
            F.coalesce(F.col("_purchases"), F.lit(0)).cast("bigint").alias("purchase_count"),
            money.to_dollars(F.col("_park")).alias("purchase_total"),
            F.coalesce(F.col("_rides"), F.lit(0)).cast("bigint").alias("ride_count"),
            "spender_segment",
        )
    )
