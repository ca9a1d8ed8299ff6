"""Approximate queries stay within their stated error of the exact answer.

Exact answers are computed by brute force in pandas from the collected
(small) test tables: distinct guests per day, and for quantiles the range of
positions each returned value occupies in the sorted group.
"""

from __future__ import annotations

import math

import pandas as pd

from turnstile import jobs
from turnstile.plans import calendar
from turnstile.sources.star import read_table


def _within_rank(values: pd.Series, got, p: float) -> bool:
    """``got`` occurs in ``values`` and one of its sorted positions lies within 1% of n of p * n."""
    ordered = sorted(values)
    n = len(ordered)
    positions = [i + 1 for i, v in enumerate(ordered) if v == got]
    if not positions:
        return False
    target, slack = p * n, 0.01 * n
    return positions[0] - 1 <= target + slack and positions[-1] >= target - slack


def test_daily_unique_guests_within_five_percent(spark, sf_medium):
    visits = calendar.wire_visit_dates(read_table(spark, sf_medium, "fact_visits")).select("date_id", "guest_id")
    pdf = visits.toPandas()
    dated = pdf[pdf["date_id"].notna()]
    exact = dated.groupby("date_id").agg(visit_count=("guest_id", "size"), unique=("guest_id", "nunique"))
    got = jobs.approx_daily_unique_guests(spark, sf_medium).toPandas().set_index("date_id")
    assert list(got.columns) == ["visit_count", "approx_unique_guests"]
    assert sorted(got.index) == sorted(int(d) for d in exact.index)
    for date_id, row in exact.iterrows():
        g = got.loc[int(date_id)]
        assert g["visit_count"] == row["visit_count"]
        assert abs(g["approx_unique_guests"] - row["unique"]) <= 0.05 * row["unique"], date_id


def test_rating_quartiles_within_one_percent_of_rank(spark, sf_medium):
    exact = jobs.rating_distribution(spark, sf_medium).toPandas().set_index("attraction_name_clean")
    got = jobs.approx_rating_distribution(spark, sf_medium).toPandas().set_index("attraction_name_clean")
    assert list(got.columns) == list(exact.columns)
    assert sorted(got.index) == sorted(exact.index)
    ratings = jobs.attraction_ratings(spark, sf_medium).toPandas()
    for name, row in got.iterrows():
        want = exact.loc[name]
        for col in ("n", "average_rating", "min_rating", "max_rating"):
            assert row[col] == want[col], (name, col)
        group = ratings.loc[ratings["attraction_name_clean"] == name, "satisfaction_rating"]
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _within_rank(group, row[col], p), (name, col, row[col])


def test_wait_quantiles_within_one_percent_of_rank(spark, odd_dir):
    events = jobs.fact_ride_events_clean(spark, odd_dir).select("attraction_id", "wait_minutes").toPandas()
    events = events[events["attraction_id"].notna()]
    got = jobs.approx_wait_quantiles_by_attraction(spark, odd_dir).toPandas()
    assert list(got.columns) == ["attraction_id", "n", "wait_p50", "wait_p90", "wait_p99"]
    assert sorted(got["attraction_id"]) == sorted(int(a) for a in events["attraction_id"].unique())
    for _, row in got.iterrows():
        group = events.loc[events["attraction_id"] == row["attraction_id"], "wait_minutes"]
        assert row["n"] == len(group)
        for col, p in (("wait_p50", 0.5), ("wait_p90", 0.9), ("wait_p99", 0.99)):
            assert not math.isnan(row[col])
            assert _within_rank(group, row[col], p), (row["attraction_id"], col, row[col])
