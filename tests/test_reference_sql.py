"""Every query with a reference statement returns the same rows as that statement.

Run on the sf0.01 tables and on the odd tables (NULLs, repeated rows, repeated
keys).  Rows are compared as multisets; doubles to six decimals.
"""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duckdb_rows

from turnstile import jobs
from turnstile.plans import reference_sql, reference_sql_names

# Queries whose contract leaves some rows open (ties resolved either way).
TIES_OPEN = {"ride_event_upsert"}


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_on_sf(spark, sf_medium, name):
    cols, rows = duckdb_rows(sf_medium, reference_sql(name))
    assert_same_rows(getattr(jobs, name)(spark, sf_medium), cols, rows, name)


@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n not in TIES_OPEN])
def test_matches_reference_on_odd_tables(spark, odd_dir, name):
    cols, rows = duckdb_rows(odd_dir, reference_sql(name))
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), cols, rows, name)
