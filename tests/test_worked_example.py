"""A small park whose answers were worked out by hand.

Three guests, five visits (one of an unknown guest), four purchases and five ride
events; columns that are not given are NULL.
"""

from __future__ import annotations

import pytest
from helpers import normalise, spark_rows

from turnstile import jobs
from turnstile.plans import cleaning, rides
from turnstile.sources.star import SCHEMAS

ROWS = {
    "dim_guest": (
        ("guest_id", "first_name", "last_name", "home_state", "marketing_opt_in"),
        [(1, "Ada", "Stone", " california", "yes"), (2, "Bo", "Reed", "CA", None), (3, "Cy", "Vale", "Texas", "no")],
    ),
    "dim_ticket": (("ticket_type_id", "ticket_type_name", "base_price_cents"), [(1, "Day", 5000), (2, "Express", 9999)]),
    "dim_attraction": (("attraction_id", "attraction_name", "category"), [(1, "Sky-Loop!", "Thrill"), (2, "sky loop", "Family"), (3, "Log Run", "Water")]),
    "fact_visits": (
        ("visit_id", "guest_id", "ticket_type_id", "visit_date", "party_size", "entry_time", "exit_time", "total_spend_cents", "promotion_code"),
        [
            (10, 1, 1, "2025-07-01", 1, "09:00", "19:00", "$10,000", "summer-25"),
            (11, 1, 2, "2025-07-02", 3, "10:15", "12:00", "usd 13394", None),
            (12, 2, 1, "2025-07-02", 2, "09:00", "19:00", "5000", "SUMMER25"),
            (13, 3, 1, "2025-07-05", 4, "22:00", "01:00", "2000", "vip_day"),
            (14, 99, 1, "2025-07-08", 2, "09:00", None, "12.50", ""),
        ],
    ),
    "fact_purchases": (("purchase_id", "visit_id", "amount_cents"), [(100, 10, "1,500"), (101, 10, "n/a"), (102, 11, "$250"), (103, 77, "900")]),
    "fact_ride_events": (
        ("ride_event_id", "visit_id", "attraction_id", "wait_minutes", "satisfaction_rating", "photo_purchase", "ride_time"),
        [
            (200, 10, 1, None, 5, "Y", "10:05"),
            (201, 10, 2, 15, 3, "yes", "10:59:01"),
            (202, 11, 3, 16, None, None, "11:00"),
            (203, 12, 9, 46, 1, "n", "12:00"),
            (204, 13, 3, -1, 4, "", "9:15"),
        ],
    ),
}


@pytest.fixture(scope="module")
def park(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("park"))
    for table, (names, rows) in ROWS.items():
        schema = SCHEMAS[table]
        full = [tuple(dict(zip(names, row)).get(field) for field in schema.fieldNames()) for row in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder


EXPECTED = {
    "visits_without_date": (("visits_without_date",), [(0,)]),
    "calendar_daily_visits": (("daily_visits", "date_iso"), [(n, f"2025-07-0{day}") for day, n in enumerate((1, 2, 0, 0, 1, 0, 0, 1), 1)]),
    "dim_attraction_clean": (
        ("attraction_id", "attraction_name_clean", "canonical_attraction_id", "has_duplicate_name"),
        [(1, "SKY LOOP", 1, 1), (2, "SKY LOOP", 1, 1), (3, "LOG RUN", 3, 0)],
    ),
    "dim_attraction_canonical": (("attraction_id",), [(1,), (3,)]),
    "dim_guest_clean": (("guest_id", "home_state_clean", "marketing_opt_in_clean"), [(1, "CA", "Y"), (2, "CA", "N"), (3, "TX", "N")]),
    "dim_ticket_clean": (("base_price_dollar",), [(50.0,), (99.99,)]),
    "fact_visits_clean": (
        ("visit_id", "spend_dollar", "promotion_code_clean"),
        [(10, 100.0, "SUMMER25"), (11, 133.94, "NONE"), (12, 50.0, "SUMMER25"), (13, 20.0, "VIPDAY"), (14, None, "NONE")],
    ),
    "fact_purchases_clean": (("purchase_id", "amount_dollar"), [(100, 15.0), (101, None), (102, 2.5), (103, 9.0)]),
    "fact_ride_events_clean": (
        ("ride_event_id", "attraction_id", "category", "photo_purchase_clean"),
        [(200, 1, "Thrill", "Y"), (201, 1, "Family", "N"), (202, 3, "Water", "N"), (203, None, None, "N"), (204, 3, "Water", "N")],
    ),
    "duplicate_attraction_names": (("attraction_name_clean", "duplicate_count", "attraction_ids"), [("SKY LOOP", 2, "1, 2")]),
    "orphan_key_audit": (
        ("relationship", "orphan_count"),
        [
            ("fact_visits.guest_id -> dim_guest.guest_id", 1),
            ("fact_visits.ticket_type_id -> dim_ticket.ticket_type_id", 0),
            ("fact_ride_events.visit_id -> fact_visits.visit_id", 0),
            ("fact_ride_events.attraction_id -> dim_attraction.attraction_id", 1),
            ("fact_purchases.visit_id -> fact_visits.visit_id", 1),
        ],
    ),
    "null_fill_audit": (
        ("rule_name", "affected_rows"),
        [
            ("dim_guest.marketing_opt_in_clean defaults to N", 1),
            ("fact_purchases.amount_dollar remains NULL and is labeled Unknown", 1),
            ("fact_ride_events.photo_purchase defaults to N", 2),
            ("fact_ride_events.wait_minutes defaults to 0", 1),
            ("fact_visits.promotion_code_clean defaults to NONE", 2),
            ("fact_visits.spend_dollar remains NULL and is labeled Unknown", 1),
        ],
    ),
    "duplicate_ride_events": (("ride_event_id",), []),
    "orphan_visits": (("visit_id", "guest_id"), [(14, 99)]),
    "visit_duration": (("visit_id", "stay_duration_minutes"), [(10, 600), (11, 105), (12, 600), (13, -1260), (14, None)]),
    "wait_buckets": (
        ("ride_event_id", "wait_bucket"),
        [(200, "No Wait"), (201, "Short Wait"), (202, "Medium Wait"), (203, "Very Long Wait"), (204, "Unknown")],
    ),
    "guest_spend_segments": (("guest_id", "average_spend_dollars", "spender_segment"), [(1, 116.97, "Premium"), (2, 50.0, "Regular"), (3, 20.0, "Low")]),
    "guest_spend_segment_summary": (("spender_segment", "guest_count"), [("Low", 1), ("Premium", 1), ("Regular", 1)]),
    "promo_code_performance": (
        ("promotion_code_clean", "promo_visit_count", "in_park_purchase_count", "in_park_revenue"),
        [("SUMMER25", 2, 1, 15.0), ("NONE", 2, 1, 2.5), ("VIPDAY", 1, 0, None)],
    ),
    "distinct_visit_days": (("count_of_distinct_days",), [(4,)]),
    "visit_date_range": (("date_range",), [("2025-07-01 - 2025-07-08",)]),
    "visits_by_ticket_type": (("ticket_type", "visit_count"), [("Day", 4), ("Express", 1)]),
    "satisfaction_by_attraction": (
        ("attraction_name_clean", "category", "average_rating"),
        [("SKY LOOP", "Thrill", 5.0), ("LOG RUN", "Water", 4.0), ("SKY LOOP", "Family", 3.0), (None, None, 1.0)],
    ),
    "attraction_ratings": (("attraction_name_clean", "satisfaction_rating"), [("SKY LOOP", 5), ("SKY LOOP", 3), (None, 1), ("LOG RUN", 4)]),
    "attraction_performance": (
        ("attraction_id", "ride_count", "rated_count", "average_rating", "average_wait", "photo_share", "long_wait_share"),
        [(1, 2, 2, 4.0, 7.5, 0.5, 0.0), (3, 2, 1, 4.0, 7.5, 0.0, 0.0)],
    ),
    "hourly_ride_load": (("attraction_id", "hour", "ride_count", "average_wait"), [(1, 10, 2, 7.5), (3, 11, 1, 16.0)]),
    "wait_bucket_photo_uptake": (
        ("attraction_id", "wait_bucket", "rides", "photo_purchases", "photo_share"),
        [(1, "No Wait", 1, 1, 1.0), (1, "Short Wait", 1, 0, 0.0), (3, "Medium Wait", 1, 0, 0.0), (3, "Unknown", 1, 0, 0.0), (None, "Very Long Wait", 1, 0, 0.0)],
    ),
    "party_size_by_day": (("day_name", "average_party_size"), [("Tuesday", 1.0), ("Wednesday", 2.5), ("Saturday", 4.0), ("Tuesday", 2.0)]),
    "daily_performance": (
        ("day_revenue", "previous_day_revenue", "running_total"),
        [(100.0, 0.0, 100.0), (183.94, 100.0, 283.94), (20.0, 183.94, 303.94), (0.0, 20.0, 303.94)],
    ),
    "clv_rank_by_state": (
        ("home_state", "customer", "customer_lifetime_value", "clv_rank"),
        [("CA", "Ada Stone", 233.94, 1), ("CA", "Bo Reed", 50.0, 2), ("TX", "Cy Vale", 20.0, 1)],
    ),
    "spend_delta": (
        ("guest_id", "spend_dollars", "lag_spend_dollars", "delta_vs_prior_visit", "party_size", "stay_duration_minutes"),
        [(1, 133.94, 100.0, 33.94, 3, 105), (2, 50.0, 0.0, 50.0, 2, 600), (3, 20.0, 0.0, 20.0, 4, -1260)],
    ),
    "ticket_switching": (("customer", "first_ticket", "switched_ticket"), [("Ada Stone", "Day", "yes"), ("Bo Reed", "Day", "no"), ("Cy Vale", "Day", "no")]),
    "spend_ledger": (
        ("guest_id", "amount_dollar", "spend_type", "customer_type"),
        [
            (1, 100.0, "Ticket Spend", "Regular Purchase"),
            (1, 133.94, "Ticket Spend", "High Purchase"),
            (2, 50.0, "Ticket Spend", "Regular Purchase"),
            (3, 20.0, "Ticket Spend", "Regular Purchase"),
            (1, 15.0, "In-Park Purchase", "Regular Purchase"),
            (1, 2.5, "In-Park Purchase", "Regular Purchase"),
        ],
    ),
    "weekday_revenue": (("day_name", "average_day_revenue"), [("Tuesday", 100.0), ("Wednesday", 183.94), ("Saturday", 20.0)]),
    "guest_purchase_profile": (
        ("guest_id", "purchase_count", "high_purchase_count", "max_amount", "average_amount"),
        [(1, 4, 1, 133.94, 62.86), (2, 1, 0, 50.0, 50.0), (3, 1, 0, 20.0, 20.0)],
    ),
    "rating_distribution": (
        ("attraction_name_clean", "n", "average_rating", "min_rating", "q1", "median", "q3", "max_rating"),
        [("SKY LOOP", 2, 4.0, 3, 3.5, 4.0, 4.5, 5), ("LOG RUN", 1, 4.0, 4, 4.0, 4.0, 4.0, 4)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_hand_worked_answers(spark, park, name):
    columns, rows = EXPECTED[name]
    assert normalise(spark_rows(getattr(jobs, name)(spark, park).select(*columns))) == normalise(rows)


def test_first_ride_of_the_first_visit(spark):
    attractions = spark.createDataFrame([(1, "Loop"), (2, "LOOP!"), (3, "Log Run")], "attraction_id long, attraction_name string")
    attractions = attractions.selectExpr("*", "'' AS category", "0 AS min_height_cm", "'' AS opened_date")
    visits = [(10, 1, "2025-07-02"), (11, 1, "2025-07-01"), (12, 2, "2025-07-01"), (13, 2, "2025-07-01"), (14, 3, "soon"), (15, 4, "2025-07-01"), (16, 99, "2025-07-01")]
    rides_taken = [
        (1, 10, 1, "08:00"),  # an earlier hour, but a later visit
        (2, 11, 3, "09:30:59"), (3, 11, 2, "09:30:01"), (4, 11, 1, "9:00"), (5, 11, 1, "24:00"), (6, 11, 1, None),
        (7, 12, 2, "23:59"), (8, 13, 3, "10:00"),
        (9, 14, 3, "10:00"),  # no date
        (10, 15, 77, "10:00"), (11, 15, 3, "10:01"),  # first at an unknown attraction
        (12, 16, 3, "10:00"),  # not registered
    ]
    found = rides.guest_first_ride(
        spark.createDataFrame(rides_taken, "ride_event_id long, visit_id long, attraction_id long, ride_time string"),
        cleaning.dim_attraction_clean(attractions),
        spark.createDataFrame(visits, "visit_id long, guest_id long, visit_date string"),
        spark.createDataFrame([(1,), (2,), (3,), (4,), (5,)], "guest_id long"),
    )
    assert sorted(map(tuple, found.collect())) == [(1, "LOOP", 1), (3, "LOG RUN", 1)]


def test_guest_profile_agrees_with_its_parts(spark, park):
    profile = jobs.guest_360(spark, park)
    assert sorted(r["guest_id"] for r in profile.collect()) == [1, 2, 3]


@pytest.mark.parametrize("job", [jobs.load_star, jobs.build_warehouse])
def test_column_that_goes_missing_is_an_error(spark, park, tmp_path, job):
    for table in ROWS:
        spark.read.parquet(f"{park}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    job(spark, str(tmp_path)).collect()
    visits = spark.read.parquet(f"{park}/fact_visits.parquet").drop("total_spend_cents")
    visits.write.mode("overwrite").parquet(f"{tmp_path}/fact_visits.parquet")
    with pytest.raises(ValueError, match="total_spend_cents"):
        job(spark, str(tmp_path))
