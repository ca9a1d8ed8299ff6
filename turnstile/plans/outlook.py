"""What comes next: visits per day, and guests who will return.

Both methods are told a date and see only what lies up to it.  So the same code
that looks ahead from the last visit also shows, from an earlier date, how well
it would have done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.dates import strict_date
from turnstile.operators.lookup import broadcast_if_small
from turnstile.plans.calendar import visit_date_bounds

HORIZON_DAYS = 90
#: Whole weeks that make a year, so that a day is compared with the same weekday, and how many years back.
SEASON_DAYS, SEASONS = 364, 3
YEAR_DAYS = 365
#: Guests' visits of the last year, and days since the last visit, from which on guests are alike.
MOST_VISITS, RECENCY_DAYS, RECENCY_BANDS = 4, 90, 3
#: Guests of the average rate that are added to each group, so that small groups stay near it.
AVERAGE_GUESTS = 50


def daily_visits(visits: DataFrame) -> DataFrame:
    """Visits per date; days without any have no row."""
    return visits.select(strict_date(F.col("visit_date")).alias("day")).where("day is not null").groupBy("day").agg(F.count(F.lit(1)).alias("visits"))


def forecast_after(daily: DataFrame, first: dt.date, origin: dt.date, days: int = HORIZON_DAYS) -> DataFrame:
    """Visits expected on each of the ``days`` after ``origin``, from the rows of ``daily`` up to it.

    A day is expected to be like the same weekday of the same week in up to
    three earlier years, moved by the growth from the year before last to the
    last.  Years in which no one came that day only count if that is true of all
    of them: the park closes for works once, but on its rest days every year.
    With less than a year of history, the mean day since ``first`` stands in.
    """
    spark = daily.sparkSession
    seen = daily.where(F.col("day") <= F.lit(origin))
    ago = F.datediff(F.lit(origin), "day")
    year = lambda n: F.sum(F.when(ago.between(n * SEASON_DAYS, (n + 1) * SEASON_DAYS - 1), F.col("visits")))
    history = (origin - first).days + 1
    growth = F.greatest(F.lit(0.5), F.least(F.lit(2.0), year(0) / year(1))) if history >= 2 * SEASON_DAYS else F.lit(1.0)
    level = seen.agg(F.coalesce(growth, F.lit(1.0)).alias("growth"), (F.coalesce(F.sum("visits"), F.lit(0)) / max(1, history)).alias("mean_day"))

    ahead = spark.range(1, days + 1).select(F.date_add(F.lit(origin), F.col("id").cast("int")).alias("date"))
    earlier = ahead.select("date", F.explode(F.sequence(F.lit(1), F.lit(SEASONS))).alias("back"))
    earlier = earlier.withColumn("day", F.date_sub("date", F.col("back") * SEASON_DAYS)).where(F.col("day") >= F.lit(first))
    like = earlier.join(broadcast_if_small(seen), "day", "left").groupBy("date").agg(
        F.coalesce(F.avg(F.col("visits") * F.pow(level.select("growth").scalar(), F.col("back"))), F.lit(0.0)).alias("seasonal")
    )
    return ahead.join(like, "date", "left").select("date", F.coalesce("seasonal", level.select("mean_day").scalar()).alias("forecast_visits"))


def visit_forecast(visits: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Expected visits on the last ``days`` days, beside those that came, and on the next ``days``.

    The first half is forecast from the days before it alone.  Without a dated
    visit there are no rows.
    """
    daily = daily_visits(visits)
    first, last = visit_date_bounds(visits).first()
    if last is None:
        return daily.select(F.date_format("day", "yyyy-MM-dd").alias("date_iso"), F.col("visits").alias("actual_visits"), F.lit(0.0).alias("forecast_visits"))
    past = forecast_after(daily, first, last - dt.timedelta(days), days)
    both = past.unionByName(forecast_after(daily, first, last, days))
    actual = F.when(F.col("date") <= F.lit(last), F.coalesce("visits", F.lit(0)))
    return both.join(broadcast_if_small(daily.withColumnRenamed("day", "date")), "date", "left").select(
        F.date_format("date", "yyyy-MM-dd").alias("date_iso"), actual.cast("bigint").alias("actual_visits"), "forecast_visits"
    )


def _group(day: Column, recent: Column, last: Column) -> Column:
    """Guests alike: visits in the year up to ``day``, and how long ago the last one was."""
    band = F.least(F.floor(F.datediff(day, last) / RECENCY_DAYS), F.lit(RECENCY_BANDS))
    return F.when(last.isNotNull(), F.least(recent, F.lit(MOST_VISITS)) * (RECENCY_BANDS + 1) + band)


def _chance(guests: DataFrame, past_group: str, returned: Column, group: str, name: str) -> DataFrame:
    """Add ``name``: the share of guests in the like ``past_group`` who ``returned``, for each guest's ``group``."""
    known = guests.where(F.col(past_group).isNotNull()).groupBy(F.col(past_group).alias(group)).agg(F.count(F.lit(1)).alias("n"), F.count_if(returned).alias("r"))
    average = known.agg((F.coalesce(F.sum("r"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).scalar()
    rates = known.select(group, ((F.col("r") + AVERAGE_GUESTS * average) / (F.col("n") + AVERAGE_GUESTS)).alias("rate"))
    # At most one row for each group of guests, whatever their number.
    return guests.join(F.broadcast(rates), group, "left").withColumn(name, F.when(F.col(group).isNotNull(), F.coalesce("rate", average))).drop("rate")


def guest_return_scores(visits: DataFrame, guests: DataFrame) -> DataFrame:
    """Each guest's chance of another visit within a year, and how the same method did a year ago.

    Guests are grouped by how often they came in the last year and how long ago
    they last did.  A group's chance is the share of the like group one year
    earlier that came back since, drawn towards the average where a group is
    small.  All dates that matter are counted in one aggregate per guest, so the
    shared account of unregistered visitors is a few rows per task.
    """
    last = visit_date_bounds(visits).first()["hi"] or dt.date.min + dt.timedelta(3 * YEAR_DAYS)
    ends = {name: F.lit(last - dt.timedelta(years * YEAR_DAYS)) for years, name in enumerate(("now", "then", "before"))}
    day = F.col("day")
    counts = [
        column
        for name, end in ends.items()
        for column in (
            F.count_if((day <= end) & (day > F.date_sub(end, YEAR_DAYS))).alias(f"{name}_recent"),
            F.max(F.when(day <= end, day)).alias(f"{name}_last"),
        )
    ]
    dated = visits.select("guest_id", strict_date(F.col("visit_date")).alias("day")).where("day is not null")
    known = dated.groupBy("guest_id").agg(*counts).join(guests.select("guest_id"), "guest_id", "left_semi")
    known = known.withColumns({name: _group(end, F.col(f"{name}_recent"), F.col(f"{name}_last")) for name, end in ends.items()})
    scored = _chance(known, "then", F.col("now_recent") > 0, "now", "return_probability")
    scored = _chance(scored, "before", F.col("then_recent") > 0, "then", "backtest_probability")
    returned = F.when(F.col("then_last").isNotNull(), (F.col("now_recent") > 0).cast("int"))
    return scored.select("guest_id", "return_probability", returned.alias("returned"), "backtest_probability")
