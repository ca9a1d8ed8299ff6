"""Rebuilding the working warehouse from the raw tables.

The raw folder is only read.  The output folder receives seven tables by
overwrite: the five raw tables other than visits as they are, visits with the
date key rewired, and the calendar.  Visits are partitioned by visit month so
that month filters prune whole folders; a rebalance on the month lets adaptive
execution cut each month into a few files of its advisory partition size,
splitting busy months and merging quiet ones, instead of every task writing
one small file per month.  Each table is replaced by a single
write job, so re-running the build, or running it after a stop part-way,
leaves the same seven tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.plans.calendar import dim_date, wire_visit_dates
from turnstile.sources.star import RAW_TABLES, Star, read_star, table_path

MONTH_COLUMN = "visit_month"


def warehouse_tables(star: Star, start: dt.date | str | None = None, end: dt.date | str | None = None) -> dict[str, DataFrame]:
    """The seven tables of the working data set, as lazy plans."""
    tables = dict(star.by_name())
    tables["fact_visits"] = wire_visit_dates(star.visits)
    tables["dim_date"] = dim_date(star.visits, start, end)
    return tables


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Write the working data set to ``output_dir`` and return its row counts.

    All raw tables are opened (and their schemas checked) before anything is
    written, so missing input fails the build without touching the output.
    Afterwards the cleaned views are registered on the written tables.
    """
    if output_dir.rstrip("/") == source_dir.rstrip("/"):
        raise ValueError("the output folder must differ from the raw folder")
    star = read_star(spark, source_dir)
    for name, df in warehouse_tables(star, start, end).items():
        path = table_path(output_dir, name)
        if name == "fact_visits":
            month = F.floor(F.col("date_id") / 100).cast("int")
            (
                df.withColumn(MONTH_COLUMN, month)
                .hint("rebalance", MONTH_COLUMN)
                .write.mode("overwrite")
                .partitionBy(MONTH_COLUMN)
                .parquet(path)
            )
        else:
            df.write.mode("overwrite").parquet(path)
    from turnstile.plans.catalog import publish_views

    publish_views(read_star(spark, output_dir))
    return warehouse_counts(spark, output_dir)


def warehouse_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Row count of every written table, in one job."""
    parts = []
    for name in (*RAW_TABLES, "dim_date"):
        df = spark.read.parquet(table_path(output_dir, name))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
