"""How the park runs: how full it is, and when its attractions stand still."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import dates
from turnstile.functions.clock import clock_hour, minute_of_day
from turnstile.operators.rank import value_ranks
from turnstile.plans.cleaning import attraction_lookup

DAY_MINUTES = 24 * 60


def park_occupancy(visits: DataFrame) -> DataFrame:
    """People in the park per date and hour: the most in any minute, the mean over 60 minutes, and those who enter.

    Every visit adds its party at its entry minute and takes it away at its exit
    minute.  A stay past midnight is cut there, so each date is summed up on its
    own, and what is summed is one row per minute however many visits there are.
    Visits without a readable date, entry or exit, and those that end in the
    minute they began, are left out; a party without a size counts as one.
    """
    people = F.greatest(F.coalesce("party_size", F.lit(1)), F.lit(1)).cast("bigint")
    stays = visits.select(
        dates.strict_date(F.col("visit_date")).alias("day"),
        minute_of_day(F.col("entry_time")).alias("enter"),
        minute_of_day(F.col("exit_time")).alias("leave"),
        people.alias("people"),
    ).where("day is not null and enter != leave")
    overnight = F.col("leave") < F.col("enter")
    tomorrow = F.date_add("day", 1)
    none = F.lit(0).cast("bigint")

    def change(day, minute, people, entering):
        return F.struct(day.alias("day"), minute.alias("minute"), people.alias("people"), entering.alias("entering"))

    came = change(F.col("day"), F.col("enter"), F.col("people"), F.col("people"))
    left = change(F.when(overnight, tomorrow).otherwise(F.col("day")), F.col("leave"), -F.col("people"), none)
    stayed = change(tomorrow, F.lit(0), F.col("people"), none)
    changes = stays.select(F.inline(F.when(overnight, F.array(came, left, stayed)).otherwise(F.array(came, left))))

    minutes = changes.groupBy("day", "minute").agg(F.sum("people").alias("people"), F.sum("entering").alias("entering"))
    in_order = Window.partitionBy("day").orderBy("minute")
    levels = minutes.select(
        "day",
        "minute",
        "entering",
        F.sum("people").over(in_order).alias("inside"),
        F.coalesce(F.lead("minute").over(in_order), F.lit(DAY_MINUTES)).alias("until"),
    ).where("inside > 0")
    hour_of = lambda minute: F.floor(minute / 60).cast("int")
    hours = levels.withColumn("hour", F.explode(F.sequence(hour_of(F.col("minute")), hour_of(F.col("until") - 1))))
    lasting = F.least("until", (F.col("hour") + 1) * 60) - F.greatest("minute", F.col("hour") * 60)
    return (
        hours.groupBy("day", "hour")
        .agg(
            F.max("inside").alias("peak_guests"),
            (F.sum(F.col("inside") * lasting).cast("double") / 60).alias("average_guests"),
            F.sum(F.when(hour_of(F.col("minute")) == F.col("hour"), F.col("entering")).otherwise(0)).alias("entering_guests"),
        )
        .select(F.date_format("day", "yyyy-MM-dd").alias("date_iso"), "hour", "peak_guests", "average_guests", "entering_guests")
    )


def ride_downtime(events: DataFrame, attraction_clean: DataFrame, visits: DataFrame) -> DataFrame:
    """Stretches of park hours in which an attraction gave no ride, between its first and its last ride.

    Park hours are those in which any attraction gave a ride, numbered in order
    of time, so that nights and closed days take no room: an attraction stood
    still where the numbers of two neighbouring ride hours are not neighbours.
    Rides are reduced to one row per attraction and hour before they are ordered.
    """
    dated = visits.select("visit_id", dates.date_key(dates.strict_date(F.col("visit_date"))).alias("date_id")).where("date_id is not null")
    rides = events.select("visit_id", F.col("attraction_id").alias("raw_attraction_id"), clock_hour(F.col("ride_time")).alias("hour"))
    worked = (
        rides.where("hour is not null")
        .join(attraction_lookup(attraction_clean).select("raw_attraction_id", "attraction_id"), "raw_attraction_id")
        .where("attraction_id is not null")
        .join(dated, "visit_id")
        .select("attraction_id", (F.col("date_id").cast("bigint") * 100 + F.col("hour")).alias("slot"))
        .distinct()
    )
    park_hours = value_ranks(worked.select("slot").distinct(), [], "slot").select("slot", F.col("rank").alias("number"))
    before = F.lag("number").over(Window.partitionBy("attraction_id").orderBy("number"))
    pauses = (
        worked.join(park_hours, "slot")
        .select("attraction_id", (before + 1).alias("first"), (F.col("number") - 1).alias("last"))
        .where("first <= last")
    )

    def named(end: str) -> DataFrame:
        return park_hours.select(
            F.col("number").alias(end),
            dates.date_from_key(F.floor(F.col("slot") / 100)).alias(f"{end}_date"),
            (F.col("slot") % 100).cast("int").alias(f"{end}_hour"),
        )

    return pauses.join(named("first"), "first").join(named("last"), "last").select(
        "attraction_id", "first_date", "first_hour", "last_date", "last_hour", (F.col("last") - F.col("first") + 1).alias("park_hours")
    )
