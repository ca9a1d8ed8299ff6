"""Reports behind the venue's charts: daily revenue by weekday, the purchase
ledger and per-guest profile, and rating distributions per attraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions import money, stats, text
from turnstile.operators.lookup import broadcast_if_small
from turnstile.plans.customers import daily_revenue_cents

# Amounts of at least this many cents are high purchases.
HIGH_PURCHASE_CENTS = 13394
QUARTILES = (0.25, 0.5, 0.75)
# Relative rank error 1/accuracy for approximate quantiles; 1e-4 of n.
APPROX_ACCURACY = 10000


def weekday_revenue(visits_clean: DataFrame) -> DataFrame:
    """Mean daily revenue per weekday, over dates with revenue and a weekday."""
    days = daily_revenue_cents(visits_clean).where(F.col("day_cents").isNotNull() & F.col("day_name").isNotNull())
    return days.groupBy("day_name").agg(
        F.count(F.lit(1)).alias("day_count"),
        stats.rounded_ratio(F.sum("day_cents"), F.count(F.lit(1)), 2, 2).alias("average_day_revenue"),
    )


def spend_ledger_cents(visits_clean: DataFrame, purchases_clean: DataFrame, guests_clean: DataFrame) -> DataFrame:
    """Parsed visit spend and parsed purchases of known guests, in cents."""
    guests = broadcast_if_small(
        guests_clean.select("guest_id", text.full_name(F.col("first_name"), F.col("last_name")).alias("guest_name"))
    )
    visit_guest = visits_clean.select("visit_id", "guest_id")
    tickets = visits_clean.where(F.col("spend_cents_clean").isNotNull()).select(
        "guest_id", F.col("spend_cents_clean").alias("amount_cents"), F.lit("Ticket Spend").alias("spend_type")
    )
    in_park = (
        purchases_clean.where(F.col("amount_cents_clean").isNotNull())
        .select("visit_id", F.col("amount_cents_clean").alias("amount_cents"))
        .join(visit_guest, "visit_id", "inner")
        .select("guest_id", "amount_cents", F.lit("In-Park Purchase").alias("spend_type"))
    )
    return tickets.unionByName(in_park).join(guests, "guest_id", "inner").select(
        "guest_id", "guest_name", "amount_cents", "spend_type"
    )


def spend_ledger(
    visits_clean: DataFrame, purchases_clean: DataFrame, guests_clean: DataFrame, high_cents: int = HIGH_PURCHASE_CENTS
) -> DataFrame:
    """The ledger with amounts in dollars and a High/Regular purchase flag."""
    ledger = spend_ledger_cents(visits_clean, purchases_clean, guests_clean)
    return ledger.select(
        "guest_id",
        "guest_name",
        money.to_dollars(F.col("amount_cents")).alias("amount_dollar"),
        "spend_type",
        F.when(F.col("amount_cents") >= high_cents, F.lit("High Purchase"))
        .otherwise(F.lit("Regular Purchase"))
        .alias("customer_type"),
    )


def guest_purchase_profile(
    visits_clean: DataFrame, purchases_clean: DataFrame, guests_clean: DataFrame, high_cents: int = HIGH_PURCHASE_CENTS
) -> DataFrame:
    """Per guest: ledger rows, high purchases, largest and exact mean amount.

    Purchases are reduced per visit and then everything per guest before guests
    are looked up, so the shared walk-up account never gathers in one task.
    """

    def reduced(rows: DataFrame, key: str, cents: str) -> DataFrame:
        return rows.where(F.col(cents).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(cents) >= high_cents).alias("high"),
            F.max(cents).alias("most"),
            money.cents_sum(F.col(cents)).alias("total"),
        )

    in_park = reduced(purchases_clean, "visit_id", "amount_cents_clean").join(visits_clean.select("visit_id", "guest_id"), "visit_id")
    both = reduced(visits_clean, "guest_id", "spend_cents_clean").unionByName(in_park.drop("visit_id"))
    per_guest = both.groupBy("guest_id").agg(*[F.sum(c).alias(c) for c in ("n", "high", "total")], F.max("most").alias("most"))
    # The ledger has a row per guest record, so a guest recorded twice counts twice.
    records = guests_clean.groupBy("guest_id").agg(F.count(F.lit(1)).alias("records"))
    return per_guest.join(records, "guest_id").select(
        "guest_id",
        (F.col("n") * F.col("records")).alias("purchase_count"),
        (F.col("high") * F.col("records")).alias("high_purchase_count"),
        money.to_dollars(F.col("most")).alias("max_amount"),
        stats.rounded_ratio(F.col("total"), F.col("n"), 2, 2).alias("average_amount"),
    )


def attraction_ratings(events_clean: DataFrame) -> DataFrame:
    """Every non-NULL rating with its clean attraction name."""
    return events_clean.where(F.col("satisfaction_rating").isNotNull()).select(
        "attraction_name_clean", "satisfaction_rating"
    )


def _rating_counts(events: DataFrame, attraction_clean: DataFrame) -> DataFrame:
    """(clean name, rating, rows) for named attractions, reduced per raw id first."""
    per_raw = (
        events.where(F.col("satisfaction_rating").isNotNull())
        .groupBy(F.col("attraction_id").alias("raw_attraction_id"), "satisfaction_rating")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    names = broadcast_if_small(
        attraction_clean.select(F.col("attraction_id").alias("raw_attraction_id"), "attraction_name_clean")
    )
    return (
        per_raw.join(names, "raw_attraction_id", "inner")
        .where(F.col("attraction_name_clean").isNotNull())
        .groupBy("attraction_name_clean", "satisfaction_rating")
        .agg(F.sum("_n").alias("_n"))
    )


def rating_distribution(events: DataFrame, attraction_clean: DataFrame) -> DataFrame:
    """Size, exact mean, range and interpolated quartiles of ratings per name.

    Ratings are counted per (name, value) and the quartiles use ``percentile``
    with those counts as frequencies, so the state per group is one entry per
    distinct rating, not one per ride.
    """
    counts = _rating_counts(events, attraction_clean)
    r = F.col("satisfaction_rating")
    q = F.percentile(r, list(QUARTILES), F.col("_n"))
    return (
        counts.groupBy("attraction_name_clean")
        .agg(
            F.sum("_n").cast("bigint").alias("n"),
            stats.rounded_ratio(F.sum(r * F.col("_n")), F.sum("_n")).alias("average_rating"),
            F.min(r).alias("min_rating"),
            q.alias("_q"),
            F.max(r).alias("max_rating"),
        )
        .select(
            "attraction_name_clean",
            "n",
            "average_rating",
            "min_rating",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
            "max_rating",
        )
    )


def approx_rating_distribution(events: DataFrame, attraction_clean: DataFrame) -> DataFrame:
    """As :func:`rating_distribution` with quartiles from ``percentile_approx``.

    The sketch merges map-side, so its state per group is bounded by the
    accuracy, not by the number of rides.
    """
    names = broadcast_if_small(
        attraction_clean.select(F.col("attraction_id").alias("raw_attraction_id"), "attraction_name_clean")
    )
    rated = (
        events.where(F.col("satisfaction_rating").isNotNull())
        .select(F.col("attraction_id").alias("raw_attraction_id"), "satisfaction_rating")
        .join(names, "raw_attraction_id", "inner")
        .where(F.col("attraction_name_clean").isNotNull())
    )
    r = F.col("satisfaction_rating")
    return (
        rated.groupBy("attraction_name_clean")
        .agg(
            F.count(F.lit(1)).alias("n"),
            stats.rounded_mean(r).alias("average_rating"),
            F.min(r).alias("min_rating"),
            F.percentile_approx(r, list(QUARTILES), APPROX_ACCURACY).alias("_q"),
            F.max(r).alias("max_rating"),
        )
        .select(
            "attraction_name_clean",
            "n",
            "average_rating",
            "min_rating",
            F.col("_q")[0].cast("int").alias("q1"),
            F.col("_q")[1].cast("int").alias("median"),
            F.col("_q")[2].cast("int").alias("q3"),
            "max_rating",
        )
    )
