"""turnstile: a PySpark analytics engine for visitor-venue data.

The package turns a raw star schema exported by point-of-sale, gate and ride
systems (guests, tickets, attractions, visits, purchases and ride events) into
a cleaned, audited and feature-rich layer, and answers revenue, customer and
ride-experience questions on it.  Every job is a lazy DataFrame plan built from
Spark's built-in functions, so Catalyst prunes columns, pushes filters into the
Parquet scans and chooses join strategies; the few places that need more than a
single plan (streaming state, ranking without a single-partition window) are
documented where they live.

Layout:

* ``sources``   - declared schemas, loading the raw tables, writing a warehouse.
* ``functions`` - column expressions: money, dates, clock times, text, rounding.
* ``operators`` - reusable table operators: lookups, audits, ranking, merges.
* ``plans``     - the venue's cleaning, audit, feature and report queries.
* ``streaming`` - Structured Streaming versions of the cleaning and summaries.
* ``jobs``      - one entry point per query taking ``(spark, source_dir)``.
"""

__all__ = ["jobs"]
