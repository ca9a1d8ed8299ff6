"""Reading the raw star schema and writing the working warehouse."""

from turnstile.sources.star import RAW_TABLES, Star, load_star, read_star, read_table, table_path

__all__ = ["RAW_TABLES", "Star", "load_star", "read_star", "read_table", "table_path"]
