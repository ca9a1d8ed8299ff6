"""What the columns of a table hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructField, TimestampType


def _as_text(value: Column, kind: DataType) -> Column:
    """Numbers in plain digits; timestamps in UTC, whatever the session's time zone, to the second."""
    if not isinstance(kind, TimestampType):
        return value.cast("string")
    seconds = F.floor(F.unix_micros(value) / 1_000_000)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    part = lambda unit, size: F.lpad((F.floor(F.pmod(seconds, F.lit(86400)) / unit) % size).cast("string"), 2, "0")
    return F.when(value.isNotNull(), F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), F.concat_ws(":", part(3600, 24), part(60, 60), part(1, 60))))


def _ranges(table: DataFrame) -> DataFrame:
    """One row per column: its place, type, sizes, and smallest and largest value."""
    counts, rows = [F.count(F.lit(1)).alias("row_count")], []
    for i, field in enumerate(table.schema.fields):
        value = F.col(field.name)
        blank = F.count_if(F.trim(value) == "") if isinstance(field.dataType, StringType) else F.lit(0).cast("bigint")
        found = {"filled": F.count(value), "blank": blank, "min": F.min(value), "max": F.max(value)}
        counts += [column.alias(f"{what}_{i}") for what, column in found.items()]
        rows.append(
            F.struct(
                F.lit(i).alias("place"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.col("row_count"),
                (F.col("row_count") - F.col(f"filled_{i}")).alias("null_count"),
                F.col(f"blank_{i}").alias("blank_count"),
                _as_text(F.col(f"min_{i}"), field.dataType).alias("min_value"),
                _as_text(F.col(f"max_{i}"), field.dataType).alias("max_value"),
            )
        )
    return table.agg(*counts).select(F.inline(F.array(*rows)))


def _cell(place: int, field: StructField) -> Column:
    """A value as bit ``at`` of the 64 in ``word`` if it is a whole number or a timestamp, else as ``text``."""
    value, text, word, at = F.col(field.name), F.lit(None), F.lit(None), F.lit(0)
    if isinstance(field.dataType, TimestampType):
        # Neighbours are a second apart, since most timestamps have the same fraction: none.
        seconds, fraction = F.unix_seconds(value), F.pmod(F.unix_micros(value), F.lit(1_000_000))
        word, at = F.shiftright(seconds, 6) * 1_000_000 + fraction, F.pmod(seconds, F.lit(64))
    elif isinstance(field.dataType, IntegralType):
        number = value.cast("bigint")
        word, at = F.shiftright(number, 6), F.pmod(number, F.lit(64))
    else:
        text = value
    return F.struct(F.lit(place).alias("place"), text.cast("string").alias("text"), word.cast("bigint").alias("word"), at.cast("int").alias("at"))


def _different_values(table: DataFrame) -> DataFrame:
    """The different values of each column, by its place; ``bits`` has a bit for each value of a row.

    Up to 64 neighbouring numbers share one row, so ids and arrival times take
    little memory although nearly all of them differ.
    """
    cells = table.select(F.inline(F.array(*[_cell(i, field) for i, field in enumerate(table.schema.fields)])))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("at"))
    return cells.where("text is not null or word is not null").groupBy("place", "text", "word").agg(F.bit_or(bit).alias("bits"))


def _distinct_values(table: DataFrame) -> DataFrame:
    """How many different values stand in each column, by its place; none for a column without values."""
    return _different_values(table).groupBy("place").agg(F.sum(F.bit_count("bits")).alias("n"))


def _profile(name: str, table: DataFrame) -> DataFrame:
    return (
        _ranges(table)
        .join(_distinct_values(table), "place", "left")
        .select(
            F.lit(name).alias("table_name"),
            "column_name",
            "data_type",
            "row_count",
            "null_count",
            "blank_count",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("distinct_count"),
            "min_value",
            "max_value",
        )
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, size, missing, blank and distinct values and range of every column of every table.

    Each table is read twice however many columns it has.  Distinct values are
    counted exactly: equal ones are dropped in each task, the rest are dealt out
    by column and value, neighbouring numbers together.  Text counts as it is, with its case and spaces.
    """
    return reduce(DataFrame.unionByName, [_profile(name, table) for name, table in tables.items()])
