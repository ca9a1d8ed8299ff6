"""Split the raw facts into rows whose keys all resolve and a quarantined rest.

Each fact table is written once, as ``<table>.parquet`` in an output folder, with
one folder per ``outcome``: ``trusted``, or the first reason why a row is not.  All
raw columns are kept as they are, so the trusted part can take the raw table's
place, and a mended row can go back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.plans.audits import with_orphan_flag
from turnstile.plans.calendar import visit_date_key
from turnstile.sources.star import Star, table_path

TRUSTED = "trusted"


def _outcome(*reasons: tuple[Column, str]) -> Column:
    """The first reason that applies, or ``trusted``."""
    return F.coalesce(*[F.when(applies, F.lit(reason)) for applies, reason in reasons], F.lit(TRUSTED))


def _write(judged: DataFrame, output_dir: str, table: str) -> DataFrame:
    path = table_path(output_dir, table)
    judged.write.partitionBy("outcome").parquet(path)
    return judged.sparkSession.read.schema(judged.schema).parquet(path)


def split_facts(star: Star, output_dir: str) -> DataFrame:
    """Write every fact row to its table's trusted part or its quarantine; return the number of rows in each.

    A visit needs a known guest, a known ticket type and a readable date; a
    purchase or ride needs a trusted visit, and a ride a known attraction.
    Repeated rows all stay, and unreadable amounts are no reason.
    """
    visits = with_orphan_flag(star.visits, "guest_id", star.guests, "guest_id", "_guest")
    visits = with_orphan_flag(visits, "ticket_type_id", star.tickets, "ticket_type_id", "_ticket")
    undated = visit_date_key(F.col("visit_date")).isNull()
    why = _outcome((F.col("_guest"), "unknown guest"), (F.col("_ticket"), "unknown ticket type"), (undated, "no date"))
    judged = _write(visits.select(*star.visits.columns, why.alias("outcome")), output_dir, "fact_visits")

    known = judged.select("visit_id", (F.col("outcome") == TRUSTED).alias("_trusted"))
    of_visit = (F.col("_trusted").isNull(), "unknown visit"), (~F.col("_trusted"), "quarantined visit")
    bought = star.purchases.join(known, "visit_id", "left")
    purchases = _write(bought.select(*star.purchases.columns, _outcome(*of_visit).alias("outcome")), output_dir, "fact_purchases")

    ridden = with_orphan_flag(star.ride_events, "attraction_id", star.attractions, "attraction_id", "_attraction").join(known, "visit_id", "left")
    why = _outcome(*of_visit, (F.col("_attraction"), "unknown attraction"))
    rides = _write(ridden.select(*star.ride_events.columns, why.alias("outcome")), output_dir, "fact_ride_events")

    written = {"fact_visits": judged, "fact_purchases": purchases, "fact_ride_events": rides}
    counts = [
        rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), "outcome", "row_count")
        for table, rows in written.items()
    ]
    return reduce(DataFrame.unionByName, counts)
