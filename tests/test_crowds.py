"""Flows between attractions, idle attractions, waits, rating shifts and trusted facts: answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import normalise, spark_rows

from turnstile import jobs
from turnstile.plans import cleaning, crowds
from turnstile.sources.star import Star, read_star
from turnstile.sources.trusted import split_facts

JULY = lambda day: dt.date(2025, 7, day)


@pytest.fixture(scope="module")
def attractions(spark):
    """Loop was entered twice, as 1 and 2."""
    rows = [(1, "Loop"), (2, "LOOP!"), (3, "Log Run"), (4, "Swings")]
    return cleaning.dim_attraction_clean(spark.createDataFrame([(*r, None, None, None) for r in rows], "attraction_id long, attraction_name string, category string, min_height_cm int, opened_date string"))


def test_next_rides(spark, attractions):
    rides = [
        (10, 1, 2, "9:30"), (10, 2, 3, "09:45 AM"), (10, 3, 1, "10:00"), (10, 4, 1, "10:00"),  # Loop, Log Run, Loop, Loop
        (11, 5, 1, "23:59"), (11, 6, 3, "0:00"),  # Log Run, then Loop
        (11, 7, 9, "12:00"), (11, 8, None, "12:00"), (11, 9, 3, "24:00"), (11, 10, 3, None), (99, 11, 3, "12:00"), (None, 12, 3, "12:00"),
    ]
    events = spark.createDataFrame(rides, "visit_id long, ride_event_id long, attraction_id long, ride_time string")
    visits = spark.createDataFrame([(10,), (11,), (12,)], "visit_id long")
    found = crowds.attraction_flow(events.union(events), attractions, visits)
    assert normalise(spark_rows(found)) == normalise([(1, 1, 1, 1 / 4, 0.0), (1, 3, 1, 1 / 4, 15.0), (1, None, 2, 2 / 4, None), (3, 1, 2, 1.0, (15 + 1439) / 2)])


def test_waits_against_time_inside(spark, attractions):
    visits = [(10, "10:00", "18:00"), (11, "22:00", "01:00"), (12, "10:00", None), (13, None, "12:00")]
    rides = [
        (10, 1, "09:59", 5), (10, 1, "10:30", None), (10, 2, "10:30", 31), (10, 1, "10:30", -1), (10, 1, "10:30", 30),
        (11, 3, "00:30", 150), (11, 3, "01:01", 1), (12, 3, "09:00", None), (12, 3, "11:00", 60),
        (13, 3, "11:00", 1), (10, 9, "11:00", 1), (10, 3, "late", 1), (99, 3, "11:00", 1), (12, 4, "11:00", None),
    ]
    events = spark.createDataFrame(rides, "visit_id long, attraction_id long, ride_time string, wait_minutes int")
    found = crowds.wait_report_check(events, attractions, spark.createDataFrame(visits, "visit_id long, entry_time string, exit_time string"))
    assert normalise(spark_rows(found)) == normalise([(1, 1, 1, 2, 1, (5 + 31 - 1 + 30) / 4, 30.0), (3, 2, 0, 0, 2, (150 + 1 + 60) / 3, 105.0), (4, 0, 1, 0, 0, None, None)])


def test_waits_elsewhere_while_an_attraction_is_idle(spark, attractions):
    visits = spark.createDataFrame([(10, "2025-07-01"), (11, "2025-07-03"), (12, "never")], "visit_id long, visit_date string")
    rides = [
        (10, 1, "09:00", 90, 1), (10, 1, "10:00", 10, 5), (10, 3, "10:10", 20, 4), (10, 3, "10:20", None, None),  # both ran at ten
        (10, 3, "11:00", 30, 2), (11, 3, "09:00", 50, None), (11, 4, "09:30", 70, 5),  # Loop stood still
        (11, 2, "10:00", 5, 3),  # only Loop ran; Log Run's last ride is an hour later
        (11, 3, "11:00", 40, 1), (12, 3, "12:00", 99, 1), (10, 9, "12:00", 99, 1), (10, 3, "9:00", 99, 1),
    ]
    events = spark.createDataFrame(rides, "visit_id long, attraction_id long, ride_time string, wait_minutes int, satisfaction_rating int")
    found = crowds.downtime_spillover(events, attractions, visits)
    assert normalise(spark_rows(found)) == normalise([
        (1, 2, 3, (30 + 50 + 70) / 3, (20 + 0) / 2, (2 + 5) / 2, 4.0),
        (3, 1, 4, 5.0, (10 + 70) / 2, 3.0, (5 + 5) / 2),
    ])


def test_waits_elsewhere_with_repeated_and_missing_values(spark, attractions):
    """Against a plain count over all rides: repeated visits and rides, missing keys, negative waits, dates around 1970."""
    visits = [(1, "1969-12-31"), (2, "1970-01-01 10:00"), (2, "1970-01-01 10:00"), (3, "1970-01-03"), (None, "1970-01-02"), (4, None)]
    rides = [
        (visit, attraction, f"{9 + (3 * i + visit) % 5:02d}:15", [None, -7, 12, 30][i % 4], [None, 1, 5][i % 3])
        for i, (visit, attraction) in enumerate([(1, 1), (1, 3), (1, 3), (1, 4), (2, 2), (2, 4), (2, 3), (3, 1), (3, 1), (3, 3), (3, 4), (4, 1), (9, 3)] * 2)
    ]
    rides += [rides[4], rides[4], (None, 1, "09:00", 5, 5), (1, None, "09:00", 5, 5), (1, 1, None, 5, 5), (3, 4, "23:59", None, None)]
    seen = [
        ({1: 1, 2: 1, 3: 3, 4: 4}[a], (day[:10], time[:2]), wait or 0, rating)
        for v, a, time, wait, rating in rides for visit, day in visits
        if None not in (v, a, time, day) and v == visit
    ]
    mean = lambda values: sum(values) / len(values) if values else None
    expected = []
    for a in (1, 3, 4):
        up = {at for b, at, _, _ in seen if b == a}
        down = {at for _, at, _, _ in seen if min(up) <= at <= max(up)} - up
        of = lambda hours, i: mean([r[i] for r in seen if r[0] != a and r[1] in hours and r[i] is not None])
        if down:
            expected.append((a, len(down), len(up), of(down, 2), of(up, 2), of(down, 3), of(up, 3)))
    assert len(expected) > 1
    events = spark.createDataFrame(rides, "visit_id long, attraction_id long, ride_time string, wait_minutes int, satisfaction_rating int")
    found = lambda rows: normalise(spark_rows(crowds.downtime_spillover(rows, attractions, spark.createDataFrame(visits, "visit_id long, visit_date string"))))
    assert found(events) == normalise(expected)
    assert found(events.limit(0)) == []


def test_rides_are_read_and_summed_once_for_idle_attractions(spark, sf_small):
    result = jobs.downtime_spillover(spark, sf_small)
    result.collect()
    final = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in final.splitlines() if "FileScan" in line and "ride_time" in line]
    assert len(scans) == 1


def test_largest_shift_of_ratings(spark, attractions):
    visits = spark.createDataFrame([(i, f"2025-07-{i:02d}") for i in range(1, 7)] + [(7, "soon")], "visit_id long, visit_date string")
    rides = [
        *[(day, 1 + day % 2, rating) for day, rating in [(1, 2), (1, 3), (3, 2), (4, 5), (6, 4)]],  # Loop got better on the 4th
        (1, 3, 1), (2, 3, 5), (3, 3, 1),  # splits before the 2nd and the 3rd explain as much
        (1, 4, 3), (2, 4, 3), (7, 4, 1), (99, 4, 1), (3, 4, None), (3, 9, 1),  # no change
    ]
    found = crowds.satisfaction_shifts(spark.createDataFrame(rides, "visit_id long, attraction_id long, satisfaction_rating int"), attractions, visits)
    loop = sum((r - 3.2) ** 2 for r in (2, 3, 2, 5, 4))
    gain = loop - sum((r - 7 / 3) ** 2 for r in (2, 3, 2)) - 0.5
    assert normalise(spark_rows(found)) == normalise([(1, JULY(4), 3, 2, 7 / 3, 4.5, gain / loop), (3, JULY(2), 1, 2, 1.0, 3.0, (32 / 3 - 8) / (32 / 3))])


def _parts(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet")


def test_trusted_facts(spark, odd_dir, tmp_path):
    star, folder = read_star(spark, odd_dir), str(tmp_path / "first")
    counts = {(r["table_name"], r["outcome"]): r["row_count"] for r in jobs.trusted_facts(spark, odd_dir, folder).collect()}

    ids = lambda df: {r[0] for r in df.select(df.columns[0]).collect()}
    guests, tickets, attractions = ids(star.guests), ids(star.tickets), ids(star.attractions)
    expected: dict[tuple[str, str], int] = {}
    judged = {}
    for r in cleaning.fact_visits_clean(star.visits).collect():
        why = "unknown guest" if r["guest_id"] not in guests else "unknown ticket type" if r["ticket_type_id"] not in tickets else "no date" if r["date_id"] is None else "trusted"
        judged[r["visit_id"]] = why
        expected["fact_visits", why] = expected.get(("fact_visits", why), 0) + 1
    for table, rows in (("fact_purchases", star.purchases), ("fact_ride_events", star.ride_events)):
        for r in rows.collect():
            why = judged.get(r["visit_id"], "unknown visit")
            why = why if why in ("unknown visit", "trusted") else "quarantined visit"
            if why == "trusted" and table == "fact_ride_events" and r["attraction_id"] not in attractions:
                why = "unknown attraction"
            expected[table, why] = expected.get((table, why), 0) + 1
    assert counts == expected and len({why for _, why in counts}) > 4

    for table, raw in (("fact_visits", star.visits), ("fact_purchases", star.purchases), ("fact_ride_events", star.ride_events)):
        assert _parts(spark, folder, table).select(raw.columns).exceptAll(raw).isEmpty()
    trusted = [_parts(spark, folder, table).where("outcome = 'trusted'").drop("outcome") for table in ("fact_visits", "fact_purchases", "fact_ride_events")]
    again = split_facts(Star(star.guests, star.tickets, star.attractions, *trusted), str(tmp_path / "second"))
    assert {(r["table_name"], r["outcome"], r["row_count"]) for r in again.collect()} == {(t, why, n) for (t, why), n in counts.items() if why == "trusted"}
