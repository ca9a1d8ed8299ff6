"""Suggested attractions: made-up guests with clear tastes, and a backtest that never looks ahead."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from turnstile import jobs
from turnstile.plans import cleaning
from turnstile.plans.recommend import ride_recommendations

ATTRACTIONS = "attraction_id long, attraction_name string, category string, min_height_cm int, opened_date string"
LAST = dt.date(2025, 12, 31)


def _likes(guest: int, attraction: int) -> int:
    """Even guests like water rides (even numbers), odd ones the others."""
    return 5 if guest % 2 == attraction % 2 else 1


@pytest.fixture(scope="module")
def park(spark):
    """Each guest rides eight of twenty attractions, ten times each, the last time within the held-out days."""
    names = [(i, f"ride {i}", "Water" if i % 2 == 0 else None, None, None) for i in range(20)]
    visits, rides = [(9000, 0, "soon"), (9001, 777, str(LAST + dt.timedelta(300)))], [(9000, 19, 1), (9001, 19, 1), (1, 99, 5), (1, 7, None)]
    for guest in range(60):
        for n in range(10):
            visits.append((guest * 10 + n, guest, str(LAST - dt.timedelta(100 * n))))
            rides += [(guest * 10 + n, (guest + k) % 20, _likes(guest, guest + k)) for k in range(8)]
    attractions = cleaning.dim_attraction_clean(spark.createDataFrame(names, ATTRACTIONS))
    return (
        spark.createDataFrame(rides, "visit_id long, attraction_id long, satisfaction_rating int"),
        attractions,
        spark.createDataFrame(visits, "visit_id long, guest_id long, visit_date string"),
        spark.range(61).withColumnRenamed("id", "guest_id"),
    )


def test_suggestions_follow_tastes(park):
    rows = ride_recommendations(*park).collect()
    suggested = [r for r in rows if r["suggestion_rank"]]
    assert sorted((r["guest_id"], r["suggestion_rank"]) for r in suggested) == [(g, n) for g in range(60) for n in (1, 2, 3)]
    for r in suggested:
        guest, attraction = r["guest_id"], r["attraction_id"]
        assert (attraction - guest) % 20 >= 8 and _likes(guest, attraction) == 5 and r["actual_rating"] is None
        assert not (guest == 0 and attraction == 7)  # ridden without a rating
    tested = {(r["guest_id"], r["attraction_id"]): r for r in rows if not r["suggestion_rank"]}
    assert set(tested) == {(g, (g + k) % 20) for g in range(60) for k in range(8)}
    assert all(r["actual_rating"] == _likes(g, a) and abs(r["predicted_rating"] - r["actual_rating"]) < 1.5 for (g, a), r in tested.items())


def test_backtest_never_looks_ahead(park):
    events, attractions, visits, guests = park
    turned = events.join(visits, "visit_id").selectExpr("visit_id", "attraction_id", f"if(visit_date > '{LAST - dt.timedelta(90)}', 3, satisfaction_rating) as satisfaction_rating")
    before, after = ({(r[0], r[1]): r[3] for r in ride_recommendations(e, attractions, visits, guests).where("suggestion_rank is null").collect()} for e in (events, turned))
    assert all(after[key] == pytest.approx(value) for key, value in before.items())
    early = visits.where(f"visit_date > '{LAST - dt.timedelta(90)}'")
    assert {r[3] for r in ride_recommendations(events, attractions, early, guests).where("suggestion_rank is null").collect()} == {None}
    assert ride_recommendations(events.limit(0), attractions, visits, guests).count() == 0


def test_backtest_is_no_worse_than_one_mean_for_all(spark, sf_medium):
    rows = jobs.ride_recommendations(spark, sf_medium).where("suggestion_rank is null").collect()
    actual, predicted = (np.array([r[name] for r in rows]) for name in ("actual_rating", "predicted_rating"))
    assert len(rows) > 100 and np.mean((actual - predicted) ** 2) <= 1.1 * np.var(actual)
