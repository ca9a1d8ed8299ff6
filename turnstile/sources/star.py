"""Declared schemas of the raw venue tables and a loader that enforces them.

Each raw table is one Parquet dataset named ``<table>.parquet`` inside a source
folder (a single file or a folder of part files both work).  Reading projects
exactly the declared columns and casts them to their declared types, so
downstream plans see stable types whatever the exporter wrote, and Catalyst can
still prune columns and push filters into the scan: a cast to the type the file
already has is removed by the optimizer.

A missing table or a missing declared column raises before any job runs, which
is the "fail early on missing input" guarantee of the load step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BIGINT = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TS = TimestampType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


# Declared column names and types of the six raw tables, primary key first.
SCHEMAS: dict[str, StructType] = {
    "dim_guest": _schema(
        ("guest_id", _BIGINT),
        ("first_name", _TEXT),
        ("last_name", _TEXT),
        ("email", _TEXT),
        ("birthdate", _TEXT),
        ("home_state", _TEXT),
        ("marketing_opt_in", _TEXT),
    ),
    "dim_ticket": _schema(
        ("ticket_type_id", _BIGINT),
        ("ticket_type_name", _TEXT),
        ("base_price_cents", _BIGINT),
        ("restrictions", _TEXT),
    ),
    "dim_attraction": _schema(
        ("attraction_id", _BIGINT),
        ("attraction_name", _TEXT),
        ("category", _TEXT),
        ("min_height_cm", _INT),
        ("opened_date", _TEXT),
    ),
    "fact_visits": _schema(
        ("visit_id", _BIGINT),
        ("guest_id", _BIGINT),
        ("ticket_type_id", _BIGINT),
        ("visit_date", _TEXT),
        ("date_id", _INT),
        ("party_size", _INT),
        ("entry_time", _TEXT),
        ("exit_time", _TEXT),
        ("total_spend_cents", _TEXT),
        ("promotion_code", _TEXT),
        ("ingested_at", _TS),
    ),
    "fact_purchases": _schema(
        ("purchase_id", _BIGINT),
        ("visit_id", _BIGINT),
        ("category", _TEXT),
        ("item_name", _TEXT),
        ("amount_cents", _TEXT),
        ("payment_method", _TEXT),
    ),
    "fact_ride_events": _schema(
        ("ride_event_id", _BIGINT),
        ("visit_id", _BIGINT),
        ("attraction_id", _BIGINT),
        ("ride_time", _TEXT),
        ("wait_minutes", _INT),
        ("satisfaction_rating", _INT),
        ("photo_purchase", _TEXT),
        ("ingested_at", _TS),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(source_dir: str, table: str) -> str:
    """Location of a raw table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto the declared schema of ``table``, failing on gaps."""
    schema = SCHEMAS[table]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"table {table} lacks declared columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Every read opens the files' own schema, so a missing table or column raises
    here, before any job is planned on it, also when an earlier read found it.
    """
    if table not in SCHEMAS:
        raise KeyError(f"unknown raw table {table!r}")
    return conform(spark.read.parquet(table_path(source_dir, table)), table)


@dataclass(frozen=True)
class Star:
    """The six raw tables as lazy DataFrames."""

    guests: DataFrame
    tickets: DataFrame
    attractions: DataFrame
    visits: DataFrame
    purchases: DataFrame
    ride_events: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "dim_guest": self.guests,
            "dim_ticket": self.tickets,
            "dim_attraction": self.attractions,
            "fact_visits": self.visits,
            "fact_purchases": self.purchases,
            "fact_ride_events": self.ride_events,
        }


def read_star(spark: SparkSession, source_dir: str) -> Star:
    """Read all six raw tables; any missing table or column raises at once."""
    t = {name: read_table(spark, source_dir, name) for name in RAW_TABLES}
    return Star(
        guests=t["dim_guest"],
        tickets=t["dim_ticket"],
        attractions=t["dim_attraction"],
        visits=t["fact_visits"],
        purchases=t["fact_purchases"],
        ride_events=t["fact_ride_events"],
    )


def load_star(star: Star) -> DataFrame:
    """Row count of every raw table, repeated rows included, in one job.

    Each branch is a count over a column-pruned scan, so only Parquet footers
    and one column per table are read.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in star.by_name().items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
