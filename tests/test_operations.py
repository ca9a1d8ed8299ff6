"""How full the park is, idle attractions, what drives ratings and revenue, and the outlook: answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from helpers import normalise, spark_rows

from turnstile import jobs
from turnstile.plans import cleaning, customers, drivers, marketing, operations, outlook, profile

JULY = lambda day: dt.date(2025, 7, day)
ATTRACTIONS = "attraction_id long, attraction_name string, category string, min_height_cm int, opened_date string"


def _attractions(spark, rows):
    return cleaning.dim_attraction_clean(spark.createDataFrame([(*row, None, None) for row in rows], ATTRACTIONS))


def test_people_inside_per_hour(spark):
    rows = [
        ("2025-07-01", 2, "09:30", "11:00"),
        ("2025-07-01 08:00", None, "9:45", "10:15:59"),  # a party without a size is one person
        ("2025-07-01", 4, "23:00", "00:30 AM"),  # past midnight
        ("2025-07-01", 0, "23:59", "00:00"),  # gone at midnight
        ("2025-07-01", 9, "12:00", "12:00"), ("soon", 9, "09:00", "10:00"), ("2025-07-01", 9, "24:00", "10:00"), ("2025-07-01", 9, None, "10:00"), ("2025-07-01", 9, "0930", "10:00"),
    ]
    found = operations.park_occupancy(spark.createDataFrame(rows, "visit_date string, party_size int, entry_time string, exit_time string"))
    assert normalise(spark_rows(found)) == normalise([
        ("2025-07-01", 9, 3, 75 / 60, 3),
        ("2025-07-01", 10, 3, 135 / 60, 0),
        ("2025-07-01", 23, 5, 241 / 60, 5),
        ("2025-07-02", 0, 4, 2.0, 0),
    ])


def test_pauses_skip_hours_in_which_the_park_was_shut(spark):
    attractions = _attractions(spark, [(1, "Loop", None), (2, "LOOP!", None), (3, "Log Run", None), (4, "Swings", None)])
    visits = spark.createDataFrame([(10, "2025-07-01"), (11, "2025-07-03"), (12, "never")], "visit_id long, visit_date string")
    rides = [
        (10, 3, "10:00"), (10, 3, "10:30"), (10, 3, "11:00"), (10, 3, "14:00"), (11, 3, "09:00"), (11, 3, "10:00"),  # five park hours
        (10, 1, "10:10"), (11, 2, "10:59"),  # one ride, entered twice: idle from the 1st at 11 to the 3rd at 9
        (10, 4, "11:00"),  # a single ride has no pause
        (12, 3, "15:00"), (99, 3, "16:00"), (10, 77, "17:00"), (10, 3, "9:00"), (10, 3, None),  # no date, visit, attraction or hour
    ]
    events = spark.createDataFrame(rides, "visit_id long, attraction_id long, ride_time string")
    found = operations.ride_downtime(events.union(events), attractions, visits)
    assert [tuple(r) for r in found.collect()] == [(1, JULY(1), 11, JULY(3), 9, 3)]


def test_rating_drivers_equal_a_dense_solution(spark):
    dice = random.Random(2)
    attractions = _attractions(spark, [(1, "a", "Water"), (2, "b", None), (3, "c", "Kids")])
    visits = [(i, f"2025-07-{1 + int(30 * dice.random() ** 2):02d}", dice.choice([None, 1, 2, 5])) for i in range(300)]
    events = [(dice.randrange(310), dice.choice([1, 2, 3, 9]), dice.choice([None, 5, 30, 90]), dice.choice([None, 1, 3, 4, 5])) for _ in range(2000)]
    found = drivers.satisfaction_drivers(
        spark.createDataFrame([(*e, None) for e in events], "visit_id long, attraction_id long, wait_minutes int, satisfaction_rating int, photo_purchase string"),
        attractions,
        spark.createDataFrame(visits, "visit_id long, visit_date string, party_size int"),
    )
    per_day = {day: sum(v[1] == day for v in visits) for _, day, _ in visits}
    rows, ratings = [], []
    for visit, attraction, wait, rating in events:
        if visit < 300 and attraction != 9 and rating and visits[visit][2]:
            _, day, party = visits[visit]
            weekend = dt.date.fromisoformat(day).weekday() >= 5
            rows.append([1, wait or 0, party, per_day[day], weekend, attraction == 2, attraction == 1])
            ratings.append(rating)
    x, y = np.array(rows, float), np.array(ratings, float)
    slope = np.linalg.solve(x.T @ x, x.T @ y)
    error = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * ((y - x @ slope) ** 2).sum() / (len(y) - 7))
    names = ["intercept", *drivers.RATING_FACTORS, "category: Unknown", "category: Water"]
    assert normalise(spark_rows(found)) == normalise(zip(names, slope.tolist(), error.tolist()))


def test_rating_drivers_without_rides(spark, sf_small):
    visits = jobs.read_table(spark, sf_small, "fact_visits").limit(0)
    rows = drivers.satisfaction_drivers(jobs.read_table(spark, sf_small, "fact_ride_events"), _attractions(spark, [(1, "a", "Water")]), visits).collect()
    assert [r["factor"] for r in rows] == ["intercept", *drivers.RATING_FACTORS] and {r["coefficient"] for r in rows} == {None}


def test_revenue_change_is_split_in_full(spark):
    rows = [("2025-01-05", 1, 100), ("2025-02-05", 1, 300), ("2025-03-31", None, 800), ("2025-04-01", 1, 500), ("2025-06-30", None, 700), ("2025-05-01", None, 900), ("2025-05-01", 7, 400), ("2025-10-01", 1, 100), ("2025-04-01", 1, None), ("x", 1, 5)]
    found = drivers.revenue_change_drivers(spark.createDataFrame(rows, "visit_date string, ticket_type_id long, spend_cents_clean long"))
    assert normalise(spark_rows(found)) == normalise([
        (dt.date(2025, 1, 1), 3, 12.0, None, None, None, None),
        # One more visit at 4.00; types at 2.00, 8.00, 8.00 and, as new, 4.00 against 4.00; the rest is spend.
        (dt.date(2025, 4, 1), 4, 25.0, 13.0, 4.0, 6.0, 3.0),
        (dt.date(2025, 10, 1), 1, 1.0, None, None, None, None),
    ])


def test_items_bought_together(spark):
    bought = [(1, "Mug"), (1, " Mug "), (1, "Cap"), (2, "Cap"), (2, "Mug"), (3, "Mug"), (4, "cap"), (4, None), (99, "Mug"), (99, "Cap"), (None, "Cap")]
    found = marketing.item_affinity(spark.createDataFrame(bought, "visit_id long, item_name string"), spark.createDataFrame([(i,) for i in range(1, 6)], "visit_id long"))
    assert normalise(spark_rows(found)) == normalise([("Cap", "Mug", 2, 2, 3, 2 * 4 / (2 * 3))])


def test_codes_are_compared_with_like_visits(spark):
    visits = [
        (1, None, "2025-07-01", "SUN"), (2, None, "2025-07-09", "NONE"), (3, None, "2025-07-10", "NONE"),  # no ticket type matches none
        (4, 1, "2025-07-01", "SUN"), (5, 1, "2025-08-01", "NONE"),  # another month
        (6, 1, "2025-08-02", "SUN"), (7, 2, "2025-07-01", "VIP"), (8, 1, "later", "SUN"),
    ]
    paid = [(1, 1, 900), (2, 2, 200), (3, 3, None), (4, 5, 400), (5, 6, 100), (6, 6, 200), (7, 7, 1)]
    found = marketing.promo_uplift(
        spark.createDataFrame(visits, "visit_id long, ticket_type_id long, visit_date string, promotion_code_clean string"),
        spark.createDataFrame(paid, "purchase_id long, visit_id long, amount_cents_clean long"),
    )
    assert normalise(spark_rows(found)) == normalise([("SUN", 3, 2, 6.0, 2.5, 3.5), ("VIP", 1, 0, None, None, None)])


def test_running_total_with_a_time_of_day_on_every_visit(spark):
    days = [f"2025-07-{1 + i // 50:02d} 10:{i % 50:02d}" for i in range(200)]
    spend = [None if i % 7 == 0 else i for i in range(200)]
    rows = [("2025-07-01", None), (None, None), *zip(days, spend)]
    found = customers.daily_performance(spark.createDataFrame(rows, "visit_date string, spend_cents_clean long"))
    total, last, expected = None, None, []
    for day, cents in sorted(rows, key=lambda r: r[0] or ""):
        total = total if cents is None else (total or 0) + cents
        expected.append((day, (cents or 0) / 100, (last or 0) / 100, None if total is None else total / 100))
        last = cents
    assert normalise(spark_rows(found.drop("day_name"))) == normalise(expected)


def _error(rows):
    return np.mean([abs(r["actual_visits"] - r["forecast_visits"]) for r in rows])


def test_forecast_follows_the_season_and_never_looks_ahead(spark):
    """Made-up visits: busy weekends, closed on Mondays, a quiet winter, and a week of works in one year."""
    first = dt.date(2023, 1, 1)
    days = [first + dt.timedelta(n) for n in range(1000)]
    came = {d: 0 if d.weekday() == 0 or dt.date(2024, 8, 5) <= d < dt.date(2024, 8, 12) else (12 if d.weekday() >= 5 else 6) - 4 * (d.month < 3) for d in days}
    visits = spark.createDataFrame([(d.isoformat(),) for d, n in came.items() for _ in range(n)] + [("soon",), (None,)], "visit_date string")
    rows = {r["date_iso"]: r for r in outlook.visit_forecast(visits).collect()}
    last = max(d for d, n in came.items() if n)
    assert sorted(rows) == [(last + dt.timedelta(n)).isoformat() for n in range(-89, 91)]
    past = [r for d, r in rows.items() if d <= last.isoformat()]
    assert [r["actual_visits"] for r in past] == [came[dt.date.fromisoformat(r["date_iso"])] for r in past] and _error(past) < 0.5
    changed = visits.where(f"visit_date <= '{last - dt.timedelta(90)}'").union(spark.createDataFrame([(last.isoformat(),)] * 500, "visit_date string"))
    blind = {r["date_iso"]: r["forecast_visits"] for r in outlook.visit_forecast(changed).collect()}
    assert all(blind[r["date_iso"]] == pytest.approx(r["forecast_visits"]) for r in past)


def test_forecast_with_little_history(spark):
    rows = outlook.visit_forecast(spark.createDataFrame([("2025-07-01",), ("2025-07-04",)], "visit_date string")).collect()
    assert len(rows) == 180 and {r["forecast_visits"] for r in rows if r["actual_visits"] is None} == {0.5}
    assert outlook.visit_forecast(spark.createDataFrame([("soon",)], "visit_date string")).count() == 0


def test_forecast_beats_a_plain_repeat(spark, sf_medium):
    visits = jobs.read_table(spark, sf_medium, "fact_visits")
    rows = outlook.visit_forecast(visits).where("actual_visits is not null").collect()
    count = {r["day"]: r["visits"] for r in outlook.daily_visits(visits).collect()}
    repeat = [abs(r["actual_visits"] - count.get(dt.date.fromisoformat(r["date_iso"]) - dt.timedelta(364), 0)) for r in rows]
    assert _error(rows) <= 1.1 * np.mean(repeat)


def _log_loss(rows):
    return -np.mean([np.log(np.clip(r["backtest_probability"] if r["returned"] else 1 - r["backtest_probability"], 0.001, 0.999)) for r in rows if r["returned"] is not None])


def _share_loss(rows):
    """The log loss of giving everyone the true share of those who returned."""
    share = np.mean([r["returned"] for r in rows if r["returned"] is not None])
    return -(share * np.log(share) + (1 - share) * np.log(1 - share))


def test_return_scores_tell_regulars_from_others(spark):
    """Made-up guests: even numbers come every hundred days, odd ones only once, in any year."""
    last, rows = dt.date(2025, 12, 31), []
    for guest in range(2000):
        offsets = range(guest % 100, 1095, 100) if guest % 2 == 0 else [guest * 7 % 1095]
        rows += [(guest, (last - dt.timedelta(n)).isoformat()) for n in offsets]
    visits = spark.createDataFrame([*rows, (5000, last.isoformat()), (1, None), (3000, "soon")], "guest_id long, visit_date string")
    guests = spark.range(4000).withColumnRenamed("id", "guest_id")
    found = {r["guest_id"]: r for r in outlook.guest_return_scores(visits, guests).collect()}
    assert sorted(found) == list(range(2000))
    assert min(found[g]["return_probability"] for g in range(0, 2000, 2)) > 0.8 > 0.3 > max(found[g]["return_probability"] for g in range(1, 2000, 2))
    assert found[2]["returned"] == 1 and {r["returned"] for g, r in found.items() if g % 2} == {0, None}
    assert _log_loss(found.values()) < 0.6 * _share_loss(found.values())
    early = visits.where(f"visit_date <= '{last - dt.timedelta(365)}' or guest_id = 0 or visit_date = '{last}'")
    blind = {r["guest_id"]: r["backtest_probability"] for r in outlook.guest_return_scores(early, guests).collect()}
    assert all(blind[g] == pytest.approx(r["backtest_probability"]) for g, r in found.items() if r["backtest_probability"] is not None)


def test_return_scores_are_calibrated(spark, sf_medium):
    rows = jobs.guest_return_scores(spark, sf_medium).where("returned is not null").collect()
    assert _log_loss(rows) <= 1.1 * _share_loss(rows)


def test_profile_of_odd_columns(spark):
    stamp = dt.datetime(2025, 7, 1, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    table = spark.createDataFrame([(-5, " ", stamp), (10, "", None), (9, "é", stamp), (None, "Z", stamp), (9, None, stamp)], "n int, t string, s timestamp")
    assert {tuple(r)[1:] for r in profile.column_profile({"x": table}).collect()} == {
        ("n", "int", 5, 1, 0, 3, "-5", "10"),
        ("t", "string", 5, 1, 2, 4, "", "é"),
        ("s", "timestamp", 5, 1, 0, 1, "2025-07-01 23:59:59", "2025-07-01 23:59:59"),
    }
    assert [tuple(r)[3:] for r in profile.column_profile({"x": table.limit(0)}).collect()] == [(0, 0, 0, 0, None, None)] * 3


def test_profile_tells_neighbouring_values_apart(spark):
    """At the borders of 64, below zero, before 1970 and within a second; every value stands twice."""
    numbers = [-(2**63), -129, -128, -65, -64, -63, -1, 0, 1, 63, 64, 65, 127, 128, 2**62, 2**63 - 1, None, None]
    micros = [second * 1_000_000 + part for second in (-65, -64, -1, 0, 63, 64) for part in (0, 1, 999_999)]
    table = spark.createDataFrame([*zip(numbers, micros)] * 2, "n long, m long")
    table = table.selectExpr("n", "timestamp_micros(m) AS s", "cast(m % 97 AS int) AS i", "m / 7 AS d")
    found = {r["column_name"]: r["distinct_count"] for r in profile.column_profile({"x": table}).collect()}
    assert found == {"n": 16, "s": 18, "i": len({abs(m) % 97 * (-1 if m < 0 else 1) for m in micros}), "d": 18}


def test_profile_of_serial_ids_and_times_passes_on_few_rows(spark):
    """What a task holds and sends on must not follow the number of ids and seconds one by one."""
    table = spark.range(64_000).selectExpr("id", "timestamp_seconds(id) AS s")
    profiled = profile.column_profile({"x": table})
    assert [r["distinct_count"] for r in profiled.collect()] == [64_000] * 2
    assert profile._different_values(table).count() == 2 * 1000
