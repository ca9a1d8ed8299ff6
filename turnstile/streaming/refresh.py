"""Incremental refresh of the cleaned fact tables.

Each run merges raw rows that have not been merged yet into three cleaned
tables kept under one target folder:

* ``fact_visits_clean`` and ``fact_ride_events_clean``: rows whose
  ``ingested_at`` is later than the latest one already merged;
* ``fact_purchases_clean``: rows whose ``purchase_id`` is not merged yet
  (purchases carry no arrival time).

A table is a set of run folders ``run=<n>``, each holding the cleaned rows one
run added.  Only after all three are written does the run add its record to
the commit log (``_commits/run=<n>``: per table the latest ``ingested_at``
merged and the rows added).  Readers and later runs see only committed runs,
and the commit log is where the merged arrival time is tracked durably.  A run
that stops part-way leaves no record; the next run takes the same number and
overwrites whatever the stopped run had begun, so nothing is lost or doubled.

The current table is the union of committed runs reduced to one row per key:
the latest ``ingested_at`` wins for ride events (as in the ride-event upsert),
the latest run for visits and purchases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.merge import latest_per_key
from turnstile.plans import cleaning
from turnstile.sources.star import read_table

VISITS = "fact_visits_clean"
PURCHASES = "fact_purchases_clean"
RIDES = "fact_ride_events_clean"
TABLES = (VISITS, PURCHASES, RIDES)
KEYS = {VISITS: "visit_id", PURCHASES: "purchase_id", RIDES: "ride_event_id"}
RUN = "run"
COMMITS = "_commits"


def _folder(target_dir: str, name: str) -> str:
    return f"{target_dir.rstrip('/')}/{name}"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def commit_log(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """(run, table_name, max_ingested_at, rows_added) of every committed run."""
    return _read_or_none(spark, _folder(target_dir, COMMITS))


def _committed(spark: SparkSession, target_dir: str, name: str) -> DataFrame | None:
    log = commit_log(spark, target_dir)
    rows = _read_or_none(spark, _folder(target_dir, name))
    if log is None or rows is None:
        return None
    runs = log.select(RUN).distinct()
    return rows.join(F.broadcast(runs), RUN, "left_semi")


def current_table(spark: SparkSession, target_dir: str, name: str) -> DataFrame | None:
    """The merged table as of the last committed run, one row per key."""
    rows = _committed(spark, target_dir, name)
    if rows is None:
        return None
    order = "ingested_at" if name == RIDES else RUN
    if name == RIDES:
        rows = rows.withColumn("_order", F.struct("ingested_at", RUN))
        order = "_order"
    return latest_per_key(rows, [KEYS[name]], order).drop(RUN, "_order")


def refresh_once(spark: SparkSession, source_dir: str, target_dir: str, until: dt.datetime | Column | None = None) -> int:
    """Merge raw rows not merged yet; returns the run number it committed.

    ``until`` limits the run to rows that arrived at or before that time, which
    lets a backfill proceed in steps.
    """
    log = commit_log(spark, target_dir)
    if log is None:
        run, marks = 0, {}
    else:
        summary = log.groupBy("table_name").agg(F.unix_micros(F.max("max_ingested_at")).alias("m"), F.max(RUN).alias("r")).collect()
        marks = {row["table_name"]: row["m"] for row in summary}
        run = max(row["r"] for row in summary) + 1

    def arrived(df: DataFrame, table: str) -> DataFrame:
        mark = marks.get(table)
        if mark is not None:
            df = df.where(F.col("ingested_at") > F.timestamp_micros(F.lit(mark)))
        if until is not None:
            df = df.where(F.col("ingested_at") <= F.lit(until))
        return df

    visits = arrived(read_table(spark, source_dir, "fact_visits"), VISITS)
    events = arrived(read_table(spark, source_dir, "fact_ride_events"), RIDES)
    purchases = read_table(spark, source_dir, "fact_purchases")
    merged_purchases = _committed(spark, target_dir, PURCHASES)
    if merged_purchases is not None:
        purchases = purchases.join(merged_purchases.select("purchase_id"), "purchase_id", "left_anti")
    attractions = cleaning.dim_attraction_clean(read_table(spark, source_dir, "dim_attraction"))

    new_rows = {
        VISITS: cleaning.fact_visits_clean(visits),
        PURCHASES: cleaning.fact_purchases_clean(purchases),
        RIDES: cleaning.fact_ride_events_clean(events, attractions, keep_arrival=True),
    }
    for name, df in new_rows.items():
        df.write.mode("overwrite").parquet(f"{_folder(target_dir, name)}/{RUN}={run}")

    written = None
    for name in TABLES:
        part = spark.read.parquet(f"{_folder(target_dir, name)}/{RUN}={run}")
        arrival = F.max("ingested_at") if "ingested_at" in part.columns else F.lit(None).cast("timestamp")
        stats = part.agg(arrival.alias("m"), F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col("m"), F.timestamp_micros(F.lit(marks.get(name)).cast("long"))).alias("max_ingested_at"),
            F.col("n").alias("rows_added"),
        )
        written = stats if written is None else written.unionByName(stats)
    # One file, so that a commit is there as a whole or not at all.
    written.coalesce(1).write.mode("overwrite").parquet(f"{_folder(target_dir, COMMITS)}/{RUN}={run}")
    return run


def refresh_status(spark: SparkSession, target_dir: str) -> DataFrame:
    """Per merged table: current row count (distinct keys) and latest merged arrival.

    Both come from the committed rows without building the current table: it
    has one row per key, and a later run only merges rows that arrived after
    everything merged before, so the latest arrival over all committed rows is
    the latest in the current table.  Only the key and arrival columns are
    read, and only distinct keys cross the shuffle.
    """
    parts = []
    for name in TABLES:
        rows = _committed(spark, target_dir, name)
        arrival = F.max("ingested_at") if "ingested_at" in rows.columns else F.lit(None).cast("timestamp")
        parts.append(
            rows.agg(F.count_distinct(KEYS[name]).alias("row_count"), arrival.alias("max_ingested_at")).select(
                F.lit(name).alias("table_name"), "row_count", "max_ingested_at"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
