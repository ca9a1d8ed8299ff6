"""The date dimension and the wiring of visits to it.

The calendar is generated, not stored: ``sequence`` over the requested range
is exploded into one row per day.  Its default range is the earliest to the
latest date that any visit yields.  Those two dates are found by one
aggregate over the visit-date column and fetched (two values), so the
calendar's plan holds only literals: its size is known exactly, checking it
for a broadcast reads no fact rows, and later joins do not rescan the visits
to rebuild it.  A three-year calendar is about 1,100 rows whatever the size
of the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import dates
from turnstile.operators.lookup import broadcast_if_small
from turnstile.operators.merge import insert_missing

CALENDAR_COLUMNS = ("date_id", "date_iso", "day_name", "is_weekend", "season")


def _calendar_rows(day: Column) -> list[Column]:
    return [
        dates.date_key(day).alias("date_id"),
        F.date_format(day, "yyyy-MM-dd").alias("date_iso"),
        dates.day_name(day).alias("day_name"),
        dates.is_weekend(day).alias("is_weekend"),
        dates.season(day).alias("season"),
    ]


def _date_literal(day: dt.date | str | None) -> Column:
    if day is None:
        return F.lit(None).cast("date")
    return F.to_date(F.lit(str(day)))


def calendar_between(spark: SparkSession, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    """Calendar rows for every day from ``start`` to ``end`` inclusive (none if either is None)."""
    bounds = spark.range(1).select(_date_literal(start).alias("lo"), _date_literal(end).alias("hi"))
    return _explode_range(bounds)


def _explode_range(bounds: DataFrame) -> DataFrame:
    days = bounds.where(F.col("lo").isNotNull() & (F.col("lo") <= F.col("hi"))).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("d")
    )
    return days.select(*_calendar_rows(F.col("d")))


def visit_date_bounds(visits: DataFrame) -> DataFrame:
    """One row ``(lo, hi)``: the earliest and latest date that visits yield."""
    d = dates.strict_date(F.col("visit_date"))
    return visits.agg(F.min(d).alias("lo"), F.max(d).alias("hi"))


def dim_date(visits: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Calendar over ``start``..``end``, by default the span of the visits."""
    if start is None or end is None:
        lo, hi = visit_date_bounds(visits).first()
        start = lo if start is None else start
        end = hi if end is None else end
    return calendar_between(visits.sparkSession, start, end)


def visit_date_key(visit_date: Column) -> Column:
    """``YYYYMMDD`` of the strictly parsed first ten characters, else NULL."""
    return dates.date_key(dates.strict_date(visit_date))


def wire_visit_dates(visits: DataFrame) -> DataFrame:
    """Visits with ``date_id`` recomputed from ``visit_date``; the stored value is ignored."""
    return visits.withColumn("date_id", visit_date_key(F.col("visit_date")))


def visits_without_date(wired: DataFrame, calendar: DataFrame) -> DataFrame:
    """Number of wired visits whose key is NULL or missing from the calendar.

    Visits are counted per key first, so the anti join sees one row per day.
    """
    per_day = wired.groupBy("date_id").agg(F.count(F.lit(1)).alias("_n"))
    missing = per_day.join(broadcast_if_small(calendar.select("date_id")), "date_id", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("visits_without_date"))


def calendar_daily_visits(calendar: DataFrame, wired: DataFrame) -> DataFrame:
    """Distinct visits on every calendar day, 0 on days without visits.

    ``visit_id`` is the visits table's primary key, so counting the ids per day
    counts distinct visits; a plain count is one partial aggregate, where a
    distinct count would first shuffle every (day, visit) pair.
    """
    per_day = (
        wired.where(F.col("date_id").isNotNull())
        .groupBy("date_id")
        .agg(F.count("visit_id").alias("daily_visits"))
    )
    return (
        calendar.join(per_day, "date_id", "left")
        .select(
            "date_iso",
            "day_name",
            "is_weekend",
            F.coalesce(F.col("daily_visits"), F.lit(0)).cast("bigint").alias("daily_visits"),
        )
        .orderBy("date_iso")
    )


def calendar_for_keys(keys: DataFrame, key_col: str = "date_id") -> DataFrame:
    """Calendar rows for the distinct non-NULL ``YYYYMMDD`` keys in ``keys``.

    The key is kept as it is rather than rebuilt from the day it names, so a
    join on it that the optimizer pushes below the ``distinct`` compares plain
    integers per row.
    """
    distinct = keys.where(F.col(key_col).isNotNull()).select(F.col(key_col).alias("date_id")).distinct()
    day = dates.date_from_key(F.col("date_id"))
    return distinct.select("date_id", *_calendar_rows(day)[1:])


def insert_missing_dates(existing: DataFrame, incoming: DataFrame, incoming_unique: bool = False) -> DataFrame:
    """Add calendar rows whose ``date_id`` is new; existing rows are kept as they are."""
    return insert_missing(
        existing.select(*CALENDAR_COLUMNS), incoming.select(*CALENDAR_COLUMNS), "date_id", incoming_unique
    )
