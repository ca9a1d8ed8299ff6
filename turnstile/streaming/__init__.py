"""Structured Streaming versions of the cleaning layer and the running summaries.

Raw tables are read as file streams in arrival order.  Cleaning streams are
stateless and append to Parquet with the file sink, whose commit log makes
every row land exactly once across stops and restarts.  Summaries keep their
running aggregates in the checkpointed state store, with no watermark, so rows
that arrive weeks late still count.
"""
