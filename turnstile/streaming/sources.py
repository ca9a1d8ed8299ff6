"""Raw tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.sources.star import SCHEMAS, conform, table_path


def stream_path(source_dir: str, table: str) -> str:
    """The table's path written as a glob that matches exactly that path.

    The file stream source accepts a single-file table only through a glob;
    the character class keeps the pattern from matching anything else.
    """
    path = table_path(source_dir, table)
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A raw table as an unbounded stream with its declared schema.

    New Parquet files added to the table's folder are picked up in the order
    they arrive; ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return conform(reader.parquet(stream_path(source_dir, table)), table)
