"""What moves ratings and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions import dates, money
from turnstile.operators.lookup import broadcast_if_small
from turnstile.operators.regression import least_squares
from turnstile.plans.cleaning import attraction_lookup, ride_events_lookup_free

RATING_FACTORS = ("wait_minutes", "party_size", "day_visits", "is_weekend")


def rated_rides(events: DataFrame, attraction_clean: DataFrame, visits: DataFrame) -> DataFrame:
    """Rated rides of known attractions, with what was known about the visit and its day: see ``RATING_FACTORS``.

    Rides need a visit with a party size and a date.  ``category`` is that of
    the attraction as it was entered, 'Unknown' where it has none.
    """
    wired = visits.select("visit_id", "party_size", dates.strict_date(F.col("visit_date")).alias("day")).where("day is not null")
    crowds = broadcast_if_small(wired.groupBy("day").agg(F.count(F.lit(1)).alias("day_visits")))
    known = wired.where("party_size is not null").join(crowds, "day").withColumn("is_weekend", dates.is_weekend(F.col("day")))
    rides = ride_events_lookup_free(events).where("satisfaction_rating is not null")
    return (
        rides.join(attraction_lookup(attraction_clean), "raw_attraction_id")
        .join(known, "visit_id")
        .select("satisfaction_rating", *RATING_FACTORS, F.coalesce("category", F.lit("Unknown")).alias("category"))
    )


def satisfaction_drivers(events: DataFrame, attraction_clean: DataFrame, visits: DataFrame) -> DataFrame:
    """Rating points per unit of each factor, all others held equal, with standard errors.

    Categories are compared with the first in binary text order.  The rides are
    read when this is called; one row of sums per category comes back.
    """
    found = least_squares(rated_rides(events, attraction_clean, visits), "satisfaction_rating", RATING_FACTORS, "category")
    return events.sparkSession.createDataFrame(found, "factor string, coefficient double, standard_error double")


def revenue_change_drivers(visits_clean: DataFrame) -> DataFrame:
    """Each quarter's change in visit revenue, split into effects of visit numbers, ticket mix and spend per visit.

    Visits are priced at the mean spend of the quarter before: at its overall
    mean for the effect of their number, and at the mean for their ticket type
    for the effect of the mix; what they spent beyond that is the third effect.
    The three add up to the change.  Everything after the first aggregate has
    one row per quarter and ticket type.
    """
    quarter = F.trunc(dates.strict_date(F.col("visit_date")), "quarter").alias("quarter_start")
    spent = visits_clean.select(quarter, "ticket_type_id", "spend_cents_clean").where("quarter_start is not null and spend_cents_clean is not null")
    types = spent.groupBy("quarter_start", "ticket_type_id").agg(F.count(F.lit(1)).alias("n"), money.dollars_sum(F.col("spend_cents_clean")).alias("revenue"))
    totals = types.groupBy("quarter_start").agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))

    following = F.add_months("quarter_start", 3).alias("quarter_start")
    mean = F.col("revenue") / F.col("n")
    before = totals.select(following, F.col("n").alias("n_before"), F.col("revenue").alias("revenue_before"), mean.alias("mean_before"))
    type_before = types.select(following, F.coalesce("ticket_type_id", F.lit(0)).alias("type"), F.col("ticket_type_id").isNull().alias("typeless"), mean.alias("type_mean"))
    keyed = types.withColumns({"type": F.coalesce("ticket_type_id", F.lit(0)), "typeless": F.col("ticket_type_id").isNull()})
    priced = keyed.join(type_before, ["quarter_start", "type", "typeless"], "left").join(before, "quarter_start", "left")
    expected = F.coalesce("type_mean", "mean_before")
    return (
        priced.groupBy("quarter_start", "n_before", "revenue_before", "mean_before")
        .agg(
            F.sum("n").alias("visit_count"),
            F.sum("revenue").alias("revenue"),
            F.sum(F.col("n") * (expected - F.col("mean_before"))).alias("mix_effect"),
            F.sum(F.col("revenue") - F.col("n") * expected).alias("spend_effect"),
        )
        .select(
            "quarter_start",
            "visit_count",
            "revenue",
            (F.col("revenue") - F.col("revenue_before")).alias("revenue_change"),
            ((F.col("visit_count") - F.col("n_before")) * F.col("mean_before")).alias("visit_effect"),
            "mix_effect",
            "spend_effect",
        )
    )
