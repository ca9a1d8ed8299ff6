"""Which attractions each guest would like next.

A guest's rating of an attraction is expected to be the attraction's mean, plus how
much more kindly than others the guest rates, plus the guest's taste for the
attraction's category.  Each part is drawn towards no difference where few ratings
speak for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions import dates
from turnstile.operators.lookup import broadcast_if_small
from turnstile.plans.cleaning import attraction_lookup, dim_attraction_canonical
from turnstile.session import ensure_checkpoint_dir

#: Last days whose ratings are held out for the backtest.
HELD_OUT_DAYS = 90
SUGGESTIONS = 3
#: Ratings at the average that are added to an attraction's, a guest's and a taste's own.
STEADY = 20


def _menu(cells: DataFrame, attractions: DataFrame, n: str, total: str) -> DataFrame:
    """Every attraction with its category and its mean rating, drawn towards the mean of all."""
    rated = cells.groupBy("attraction_id").agg(F.sum(n).alias("n"), F.sum(total).alias("total")).where("n > 0")
    average = rated.agg(F.try_divide(F.sum("total"), F.sum("n"))).scalar()
    n_or_none, total_or_none = F.coalesce("n", F.lit(0)), F.coalesce("total", F.lit(0))
    means = attractions.join(rated, "attraction_id", "left").select("attraction_id", "category", ((total_or_none + STEADY * average) / (n_or_none + STEADY)).alias("mean"))
    return broadcast_if_small(means)


def _tastes(cells: DataFrame, menu: DataFrame, n: str, total: str) -> DataFrame:
    """Per guest with a rating: ``kindness``, and ``tastes`` by category."""
    excess = F.col(total) - F.col(n) * F.col("mean")
    kinds = cells.where(F.col(n) > 0).join(menu, "attraction_id").groupBy("guest_id", "category").agg(F.sum(n).alias("n"), F.sum(excess).alias("excess"))
    guests = kinds.groupBy("guest_id").agg(
        (F.sum("excess") / (F.sum("n") + STEADY)).alias("kindness"), F.collect_list(F.struct("category", "n", "excess")).alias("kinds")
    )
    taste = lambda kind: F.struct(kind["category"], (kind["excess"] - kind["n"] * F.col("kindness")) / (kind["n"] + STEADY))
    return guests.select("guest_id", "kindness", F.map_from_entries(F.transform("kinds", taste)).alias("tastes"))


def _expected(mean: Column, category: Column) -> Column:
    return mean + F.coalesce("kindness", F.lit(0.0)) + F.coalesce(F.try_element_at("tastes", category), F.lit(0.0))


def ride_recommendations(events: DataFrame, attraction_clean: DataFrame, visits: DataFrame, guests: DataFrame) -> DataFrame:
    """Three attractions that each guest has not ridden and should like best, and a backtest.

    Rows with a ``suggestion_rank`` are suggestions; the others set ratings of the
    last 90 days beside what the ratings before had foretold (NULL if there were
    none).  Rides are first reduced to one row per guest and attraction, which also
    makes the shared account of unregistered visitors small.
    """
    ensure_checkpoint_dir(events.sparkSession)
    dated = visits.select("visit_id", "guest_id", dates.strict_date(F.col("visit_date")).alias("day")).where("day is not null")
    known = attraction_lookup(attraction_clean).select("raw_attraction_id", "attraction_id").where("attraction_id is not null")
    rating = F.col("rating")
    daily = (
        events.select("visit_id", F.col("attraction_id").alias("raw_attraction_id"), F.col("satisfaction_rating").cast("long").alias("rating"))
        .join(known, "raw_attraction_id")
        .join(dated, "visit_id")
        .groupBy("guest_id", "attraction_id", "day")
        .agg(F.count(rating).alias("n"), F.coalesce(F.sum(rating), F.lit(0)).alias("total"))
        .join(guests.select("guest_id"), "guest_id", "left_semi")
        .checkpoint()
    )
    last = daily.agg(F.max("day")).first()[0] or dt.date.max
    late = F.col("day") > F.lit(last - dt.timedelta(HELD_OUT_DAYS))
    part = lambda name, when: F.sum(F.when(when, F.col(name)).otherwise(0))
    cells = daily.groupBy("guest_id", "attraction_id").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"),
        part("n", ~late).alias("early_n"), part("total", ~late).alias("early_total"),
        part("n", late).alias("late_n"), part("total", late).alias("late_total"),
    )
    attractions = dim_attraction_canonical(attraction_clean).select("attraction_id", F.coalesce("category", F.lit("")).alias("category")).where("attraction_id is not null")

    menu = _menu(cells, attractions, "n", "total")
    # One entry per attraction of the park, however many guests or rides there are.
    choices = menu.agg(F.collect_list(F.struct("attraction_id", "category", "mean"))).scalar()
    ridden = cells.groupBy("guest_id").agg(F.collect_list("attraction_id").alias("ridden"))
    new = F.filter("choices", lambda a: ~F.array_contains("ridden", a["attraction_id"]))
    scored = F.transform(new, lambda a: F.struct(_expected(a["mean"], a["category"]).alias("predicted_rating"), a["attraction_id"].alias("attraction_id")))
    best = F.slice(F.sort_array(scored, asc=False), 1, SUGGESTIONS)
    suggestions = (
        _tastes(cells, menu, "n", "total")
        .join(ridden, "guest_id")
        .withColumn("choices", choices)
        .select("guest_id", F.posexplode(best).alias("place", "a"))
        .select("guest_id", "a.attraction_id", (F.col("place") + 1).alias("suggestion_rank"), "a.predicted_rating", F.lit(None).cast("double").alias("actual_rating"))
    )

    past = _menu(cells, attractions, "early_n", "early_total")
    backtest = (
        cells.where("late_n > 0")
        .join(past, "attraction_id")
        .join(_tastes(cells, past, "early_n", "early_total"), "guest_id", "left")
        .select(
            "guest_id",
            "attraction_id",
            F.lit(None).cast("int").alias("suggestion_rank"),
            _expected(F.col("mean"), F.col("category")).alias("predicted_rating"),
            (F.col("late_total") / F.col("late_n")).alias("actual_rating"),
        )
    )
    return suggestions.unionByName(backtest)
