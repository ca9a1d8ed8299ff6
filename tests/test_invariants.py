"""Invariants that hold whatever the data: row counts kept by cleaning, totals
that must agree across queries, idempotent inserts, and results that do not
depend on how the input is partitioned.  Run on the odd tables."""

from __future__ import annotations

from helpers import assert_same_rows, normalise, spark_rows
from pyspark.sql import functions as F

from turnstile import jobs
from turnstile.functions import money
from turnstile.plans import calendar, cleaning, customers, features
from turnstile.sources.star import read_table


def test_cleaning_keeps_every_row(spark, odd_dir):
    pairs = {
        "dim_guest": jobs.dim_guest_clean,
        "dim_ticket": jobs.dim_ticket_clean,
        "dim_attraction": jobs.dim_attraction_clean,
        "fact_visits": jobs.fact_visits_clean,
        "fact_purchases": jobs.fact_purchases_clean,
        "fact_ride_events": jobs.fact_ride_events_clean,
    }
    for table, job in pairs.items():
        assert job(spark, odd_dir).count() == read_table(spark, odd_dir, table).count(), table


def test_wait_buckets_cover_every_event(spark, odd_dir):
    summary = jobs.wait_bucket_summary(spark, odd_dir)
    total = summary.agg(F.sum("wait_bucket_frequency")).first()[0]
    assert total == read_table(spark, odd_dir, "fact_ride_events").count()


def test_last_running_total_is_all_parsed_spend(spark, odd_dir):
    daily = jobs.daily_performance(spark, odd_dir).collect()
    spend = jobs.fact_visits_clean(spark, odd_dir).agg(
        money.to_dollars(money.cents_sum(F.col("spend_cents_clean")))
    ).first()[0]
    assert daily[-1]["running_total"] == spend


def test_calendar_insert_is_idempotent(spark, odd_dir):
    once = jobs.insert_missing_dates(spark, odd_dir)
    incoming = calendar.calendar_for_keys(calendar.wire_visit_dates(read_table(spark, odd_dir, "fact_visits")))
    twice = calendar.insert_missing_dates(once, incoming, incoming_unique=True)
    assert normalise(spark_rows(twice)) == normalise(spark_rows(once))
    dates = once.select("date_id")
    assert dates.count() == dates.distinct().count()


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    visits = read_table(spark, odd_dir, "fact_visits")
    guests = cleaning.dim_guest_clean(read_table(spark, odd_dir, "dim_guest"))
    results = []
    for parts in (1, 7):
        v = cleaning.fact_visits_clean(visits.repartition(parts))
        results.append(
            (
                features.guest_spend_segments(v, guests),
                customers.spend_delta(v),
                customers.clv_rank_by_state(customers.guest_rfm_cents(v, guests)),
            )
        )
    for one, seven in zip(*results):
        assert_same_rows(seven, one.columns, spark_rows(one), "repartitioned")


def test_purchase_profile_counts_the_ledger(spark, odd_dir):
    ledger = jobs.spend_ledger(spark, odd_dir).groupBy("guest_id").agg(
        F.count("*").alias("purchase_count"),
        F.count_if(F.col("customer_type") == "High Purchase").alias("high_purchase_count"),
        F.max("amount_dollar").alias("max_amount"),
    )
    profile = jobs.guest_purchase_profile(spark, odd_dir)
    assert [t for _, t in profile.dtypes] == ["bigint", "bigint", "bigint", "double", "double"]
    profile = profile.select(ledger.columns)
    assert profile.exceptAll(ledger).isEmpty() and ledger.exceptAll(profile).isEmpty()
