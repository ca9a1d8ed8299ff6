"""How guests move between attractions, what idle attractions do to the others, and which waits to believe."""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import dates
from turnstile.functions.clock import clock_hour, minute_of_day
from turnstile.plans.cleaning import attraction_lookup

DAY_MINUTES = 24 * 60


def _at_attractions(events: DataFrame, attraction_clean: DataFrame) -> DataFrame:
    """Ride events at known attractions, with the canonical ``attraction_id`` in place of the raw one."""
    known = attraction_lookup(attraction_clean).select("raw_attraction_id", "attraction_id").where("attraction_id is not null")
    return events.withColumnRenamed("attraction_id", "raw_attraction_id").join(known, "raw_attraction_id").drop("raw_attraction_id")


def attraction_flow(events: DataFrame, attraction_clean: DataFrame, visits: DataFrame) -> DataFrame:
    """Where guests ride next after each attraction, how often, and after how many minutes.

    A visit's rides are taken in order of the minute they began; the last one is
    followed by no attraction.  Resent events count once, and rides without a
    readable time or a known visit or attraction are left out.
    """
    rides = (
        _at_attractions(events.select("visit_id", "ride_event_id", "attraction_id", minute_of_day(F.col("ride_time")).alias("minute")), attraction_clean)
        .where("minute is not null")
        .distinct()
        .join(visits.select("visit_id"), "visit_id", "left_semi")
    )
    in_order = Window.partitionBy("visit_id").orderBy("minute", "ride_event_id", "attraction_id")
    steps = rides.select(
        "attraction_id",
        F.lead("attraction_id").over(in_order).alias("next_attraction_id"),
        (F.lead("minute").over(in_order) - F.col("minute")).alias("gap"),
    )
    flows = steps.groupBy("attraction_id", "next_attraction_id").agg(F.count(F.lit(1)).alias("ride_count"), F.avg("gap").alias("average_gap_minutes"))
    all_rides = F.sum("ride_count").over(Window.partitionBy("attraction_id"))
    return flows.select("attraction_id", "next_attraction_id", "ride_count", (F.col("ride_count") / all_rides).alias("ride_share"), "average_gap_minutes")


def wait_report_check(events: DataFrame, attraction_clean: DataFrame, visits: DataFrame) -> DataFrame:
    """Reported waits per attraction, sorted by whether the guest's time in the park allows them.

    A wait cannot be longer than the guest had been inside when the ride began.
    On a stay past midnight, ride times up to the exit belong to the next day.
    """
    entry, leave, ride = (minute_of_day(F.col(name)) for name in ("entry_time", "exit_time", "ride_time"))
    stays = visits.select("visit_id", entry.alias("entry"), leave.alias("leave")).where("entry is not null")
    rides = events.select("visit_id", "attraction_id", "wait_minutes", ride.alias("ride")).where("ride is not null")
    next_day = F.when((F.col("leave") < F.col("entry")) & (F.col("ride") <= F.col("leave")), DAY_MINUTES).otherwise(0)
    wait, inside = F.col("wait_minutes"), F.col("inside")
    judged = (
        _at_attractions(rides, attraction_clean)
        .join(stays, "visit_id")
        .select("attraction_id", "wait_minutes", (F.col("ride") + next_day - F.col("entry")).alias("inside"))
        .withColumn(
            "class",
            F.when(inside < 0, "early").when(wait.isNull(), "missing").when((wait < 0) | (wait > inside), "impossible").otherwise("believable"),
        )
    )
    return judged.groupBy("attraction_id").agg(
        *[F.count_if(F.col("class") == name).alias(f"{name}_count") for name in ("early", "missing", "impossible", "believable")],
        F.avg("wait_minutes").alias("reported_wait"),
        F.avg(F.when(F.col("class") == "believable", wait)).alias("believable_wait"),
    )


def downtime_spillover(events: DataFrame, attraction_clean: DataFrame, visits: DataFrame) -> DataFrame:
    """Waits and ratings at all other attractions while one stands still, against those while it runs.

    Rides are first summed up per attraction and hour.  What happened elsewhere in
    an hour is the park's total less the attraction's own.  The totals of an
    attraction's down hours are those of all park hours from its first ride to its
    last, less those of the hours in which it ran, so the attractions' sums are
    joined with park hours alone, which depend on the calendar and not on the rides.
    """
    day = dates.strict_date(F.col("visit_date"))
    dated = visits.select("visit_id", day.alias("day")).where("day is not null")
    rides = events.select("visit_id", "attraction_id", "satisfaction_rating", F.coalesce("wait_minutes", F.lit(0)).alias("wait"), clock_hour(F.col("ride_time")).alias("hour"))
    sums = {"rides": F.count(F.lit(1)), "waits": F.sum("wait"), "rated": F.count("satisfaction_rating"), "ratings": F.sum("satisfaction_rating")}
    own = (
        _at_attractions(rides.where("hour is not null"), attraction_clean)
        .join(dated, "visit_id")
        .groupBy("attraction_id", "day", "hour")
        .agg(*[F.coalesce(total, F.lit(0)).alias(name) for name, total in sums.items()])
    )
    at = F.unix_date("day") * 24 + F.col("hour")
    # Safe to broadcast however many rides there are: a calendar day has at most 24 rows.
    park = F.broadcast(own.groupBy("day", "hour").agg(*[F.sum(name).alias(f"park_{name}") for name in sums]))
    up = own.join(park, ["day", "hour"]).groupBy("attraction_id").agg(
        F.min(at).alias("first"),
        F.max(at).alias("last"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("up_hours"),
        *[F.sum(f"park_{name}").alias(f"up_{name}") for name in sums],
        *[F.sum(name).alias(f"own_{name}") for name in sums],
    )
    spans = (
        up.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
        .join(park, "day")
        .where(at.between(F.col("first"), F.col("last")))
        .groupBy(*up.columns)
        .agg(F.count(F.lit(1)).alias("all_hours"), *[F.sum(f"park_{name}").alias(f"all_{name}") for name in sums])
    )
    down = lambda name: F.col(f"all_{name}") - F.col(f"up_{name}")
    elsewhere = lambda name: F.col(f"up_{name}") - F.col(f"own_{name}")
    return spans.select(
        "attraction_id",
        down("hours").alias("down_hours"),
        "up_hours",
        F.try_divide(down("waits"), down("rides")).alias("down_wait"),
        F.try_divide(elsewhere("waits"), elsewhere("rides")).alias("up_wait"),
        F.try_divide(down("ratings"), down("rated")).alias("down_rating"),
        F.try_divide(elsewhere("ratings"), elsewhere("rated")).alias("up_rating"),
    ).where("down_hours > 0")


SHIFT = "attraction_id long, shift_date date, ratings_before long, ratings_after long, mean_before double, mean_after double, explained_share double"


def _largest_shift(days: pa.Table) -> pa.Table:
    """The split of one attraction's rated days that explains most of the spread, in whole numbers throughout."""
    rows = sorted(days.to_pylist(), key=lambda r: r["day"])
    n, total, squares = (sum(r[name] for r in rows) for name in ("rated", "ratings", "squares"))
    before = before_total = 0
    best, found = Fraction(0), []
    for last, row in zip(rows, rows[1:]):
        before, before_total = before + last["rated"], before_total + last["ratings"]
        after, after_total = n - before, total - before_total
        gain = Fraction((before_total * after - after_total * before) ** 2, before * after)
        if gain > best:
            share = float(gain / (n * squares - total**2))
            best, found = gain, [(row["attraction_id"], row["day"], before, after, before_total / before, after_total / after, share)]
    names = [column.split()[0] for column in SHIFT.split(", ")]
    kinds = [pa.int64(), pa.date32(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
    return pa.table([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)], names=names)


def satisfaction_shifts(events: DataFrame, attraction_clean: DataFrame, visits: DataFrame) -> DataFrame:
    """The date from which each attraction's ratings differ most from those before.

    Ratings are summed up per attraction and date, so that the search for the best
    split sees one row per date.  It compares splits exactly; of equal ones the
    earliest counts.  Attractions whose mean never changes have no row.
    """
    dated = visits.select("visit_id", dates.strict_date(F.col("visit_date")).alias("day")).where("day is not null")
    rating = F.col("satisfaction_rating").cast("long")
    rated = events.select("visit_id", "attraction_id", rating.alias("rating")).where("rating is not null")
    days = (
        _at_attractions(rated, attraction_clean)
        .join(dated, "visit_id")
        .groupBy("attraction_id", "day")
        .agg(F.count(F.lit(1)).alias("rated"), F.sum("rating").alias("ratings"), F.sum(F.col("rating") * F.col("rating")).alias("squares"))
    )
    return days.groupBy("attraction_id").applyInArrow(_largest_shift, SHIFT)
