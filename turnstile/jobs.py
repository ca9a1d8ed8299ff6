"""Entry points: one function per query, each taking ``(spark, source_dir)``.

``source_dir`` is a folder holding the six raw tables as ``<table>.parquet``.
Every function reads what it needs and returns a lazy DataFrame; nothing is
collected.  Jobs that write (the warehouse build, streaming and incremental
refresh) return a DataFrame over what they wrote.  The warehouse build and the
refresh take an output folder; without one, and for the streams, each run gets a
new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.plans import audits, calendar, catalog, cleaning, crowds, customers, drivers, explore, features, kpis, marketing, operations, outlook, profile, recommend, reports, rides
from turnstile.operators.merge import latest_per_key
from turnstile.session import new_run_folder
from turnstile.sources import star as star_source
from turnstile.sources.star import read_star, read_table
from turnstile.sources.trusted import split_facts
from turnstile.sources.warehouse import build_warehouse as _build_warehouse
from turnstile.streaming import jobs as stream_jobs
from turnstile.streaming import refresh

# The calendar that the insert job starts from: the first eight days of July 2025.
SEED_CALENDAR_START = dt.date(2025, 7, 1)
SEED_CALENDAR_END = dt.date(2025, 7, 8)


def _visits_clean(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.fact_visits_clean(read_table(spark, d, "fact_visits"))


def _purchases_clean(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.fact_purchases_clean(read_table(spark, d, "fact_purchases"))


def _guests_clean(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.dim_guest_clean(read_table(spark, d, "dim_guest"))


def _attraction_clean(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.dim_attraction_clean(read_table(spark, d, "dim_attraction"))


def _events(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "fact_ride_events")


def _events_clean(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.fact_ride_events_clean(_events(spark, d), _attraction_clean(spark, d))


# Sources, sinks and pipeline jobs


def load_star(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_source.load_star(read_star(spark, source_dir))


def register_views(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.register_views(spark, read_star(spark, source_dir))


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Write the cleaned warehouse to ``output_dir``, by default a new folder under the shared one."""
    return _build_warehouse(spark, source_dir, output_dir or new_run_folder(spark, "warehouse"), start, end)


def validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.validation_report(read_star(spark, source_dir))


# Calendar


def dim_date(spark: SparkSession, source_dir: str, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    return calendar.dim_date(read_table(spark, source_dir, "fact_visits"), start, end)


def insert_missing_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    existing = calendar.calendar_between(spark, SEED_CALENDAR_START, SEED_CALENDAR_END)
    wired = calendar.wire_visit_dates(read_table(spark, source_dir, "fact_visits"))
    return calendar.insert_missing_dates(existing, calendar.calendar_for_keys(wired), incoming_unique=True)


def wire_visit_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.wire_visit_dates(read_table(spark, source_dir, "fact_visits"))


def visits_without_date(spark: SparkSession, source_dir: str) -> DataFrame:
    visits = read_table(spark, source_dir, "fact_visits")
    return calendar.visits_without_date(calendar.wire_visit_dates(visits), calendar.dim_date(visits))


def calendar_daily_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    visits = read_table(spark, source_dir, "fact_visits")
    return calendar.calendar_daily_visits(calendar.dim_date(visits), calendar.wire_visit_dates(visits))


# Cleaning


def dim_attraction_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return _attraction_clean(spark, source_dir)


def dim_attraction_canonical(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.dim_attraction_canonical(_attraction_clean(spark, source_dir))


def dim_guest_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return _guests_clean(spark, source_dir)


def dim_ticket_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.dim_ticket_clean(read_table(spark, source_dir, "dim_ticket"))


def fact_visits_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return _visits_clean(spark, source_dir)


def fact_purchases_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return _purchases_clean(spark, source_dir)


def fact_ride_events_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return _events_clean(spark, source_dir)


# Audits


def duplicate_attraction_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_attraction_names(_attraction_clean(spark, source_dir))


def orphan_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.orphan_key_audit(read_star(spark, source_dir))


def null_fill_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.null_fill_audit(read_star(spark, source_dir))


def duplicate_ride_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_ride_events(_events(spark, source_dir))


def orphan_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.orphan_visits(read_table(spark, source_dir, "fact_visits"), read_table(spark, source_dir, "dim_guest"))


def audit_row_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_row_details(read_star(spark, source_dir))


# Features


def visit_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.visit_duration(_visits_clean(spark, source_dir))


def visit_duration_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.visit_duration_summary(features.visit_duration(_visits_clean(spark, source_dir)))


def wait_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.wait_buckets(_events_clean(spark, source_dir))


def wait_bucket_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    events = cleaning.ride_events_lookup_free(_events(spark, source_dir))
    return features.wait_bucket_summary(events.withColumn("wait_bucket", features.wait_bucket(events["wait_minutes"])))


def guest_spend_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.guest_spend_segments(_visits_clean(spark, source_dir), _guests_clean(spark, source_dir))


def guest_spend_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.guest_spend_segment_summary(guest_spend_segments(spark, source_dir))


def promo_code_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.promo_code_performance(_visits_clean(spark, source_dir), _purchases_clean(spark, source_dir))


# Exploration


def distinct_visit_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.distinct_visit_days(read_table(spark, source_dir, "fact_visits"))


def visit_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.visit_date_range(read_table(spark, source_dir, "fact_visits"))


def visits_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.visits_by_date(read_table(spark, source_dir, "fact_visits"))


def visits_by_ticket_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.visits_by_ticket_type(
        read_table(spark, source_dir, "fact_visits"), read_table(spark, source_dir, "dim_ticket")
    )


def wait_time_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.wait_time_distribution(cleaning.ride_events_lookup_free(_events(spark, source_dir)))


def satisfaction_by_attraction(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.satisfaction_by_attraction(_events(spark, source_dir), _attraction_clean(spark, source_dir))


def party_size_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    visits = read_table(spark, source_dir, "fact_visits")
    return explore.party_size_by_day(calendar.wire_visit_dates(visits), calendar.dim_date(visits))


# Customers and revenue


def daily_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.daily_performance(_visits_clean(spark, source_dir))


def guest_rfm(spark: SparkSession, source_dir: str, as_of: dt.date | str = customers.DEFAULT_AS_OF) -> DataFrame:
    return customers.guest_rfm(_visits_clean(spark, source_dir), _guests_clean(spark, source_dir), as_of)


def clv_rank_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    rfm = customers.guest_rfm_cents(_visits_clean(spark, source_dir), _guests_clean(spark, source_dir))
    return customers.clv_rank_by_state(rfm)


def spend_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.spend_delta(_visits_clean(spark, source_dir))


def ticket_switching(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.ticket_switching(
        _visits_clean(spark, source_dir), read_table(spark, source_dir, "dim_ticket"), _guests_clean(spark, source_dir)
    )


def ticket_change_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.ticket_change_paths(
        _visits_clean(spark, source_dir), read_table(spark, source_dir, "dim_ticket"), read_table(spark, source_dir, "dim_guest")
    )


def guest_visit_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.guest_visit_gaps(read_table(spark, source_dir, "fact_visits"), read_table(spark, source_dir, "dim_guest"))


def guest_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.guest_cohort_retention(
        read_table(spark, source_dir, "fact_visits"), read_table(spark, source_dir, "dim_guest")
    )


def guest_visit_frequency_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.guest_visit_frequency_bands(_visits_clean(spark, source_dir), read_table(spark, source_dir, "dim_guest"))


def guest_360(spark: SparkSession, source_dir: str) -> DataFrame:
    visits_clean = _visits_clean(spark, source_dir)
    guests_clean = _guests_clean(spark, source_dir)
    return kpis.guest_360(
        guests_clean,
        visits_clean,
        _purchases_clean(spark, source_dir),
        _events(spark, source_dir),
        features.guest_spend_segments(visits_clean, guests_clean),
    )


# Notebook reports


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.daily_revenue(_visits_clean(spark, source_dir))


def weekday_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekday_revenue(_visits_clean(spark, source_dir))


def spend_ledger(spark: SparkSession, source_dir: str, high_cents: int = reports.HIGH_PURCHASE_CENTS) -> DataFrame:
    return reports.spend_ledger(
        _visits_clean(spark, source_dir), _purchases_clean(spark, source_dir), _guests_clean(spark, source_dir), high_cents
    )


def guest_purchase_profile(spark: SparkSession, source_dir: str, high_cents: int = reports.HIGH_PURCHASE_CENTS) -> DataFrame:
    return reports.guest_purchase_profile(
        _visits_clean(spark, source_dir), _purchases_clean(spark, source_dir), _guests_clean(spark, source_dir), high_cents
    )


def attraction_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.attraction_ratings(_events_clean(spark, source_dir))


def rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rating_distribution(_events(spark, source_dir), _attraction_clean(spark, source_dir))


def approx_rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_rating_distribution(_events(spark, source_dir), _attraction_clean(spark, source_dir))


# KPIs


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.monthly_revenue(_visits_clean(spark, source_dir), _purchases_clean(spark, source_dir))


def promo_code_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.promo_code_monthly(_visits_clean(spark, source_dir), _purchases_clean(spark, source_dir))


def season_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.season_revenue(_visits_clean(spark, source_dir), _purchases_clean(spark, source_dir))


def daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.daily_kpis(_visits_clean(spark, source_dir), _purchases_clean(spark, source_dir), _events(spark, source_dir))


def late_arrivals_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.late_arrivals_by_day(read_table(spark, source_dir, "fact_visits"))


def approx_daily_unique_guests(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.approx_daily_unique_guests(read_table(spark, source_dir, "fact_visits"))


def state_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.state_revenue_summary(_visits_clean(spark, source_dir), _guests_clean(spark, source_dir))


def ticket_type_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.ticket_type_revenue(_visits_clean(spark, source_dir), read_table(spark, source_dir, "dim_ticket"))


def purchase_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.purchase_category_revenue(_purchases_clean(spark, source_dir))


def item_sales_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.item_sales_ranking(_purchases_clean(spark, source_dir))


# Rides


def attraction_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = _attraction_clean(spark, source_dir)
    return rides.attraction_performance(_events(spark, source_dir), clean, cleaning.dim_attraction_canonical(clean))


def hourly_ride_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.hourly_ride_load(_events(spark, source_dir), _attraction_clean(spark, source_dir))


def wait_bucket_photo_uptake(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.wait_bucket_photo_uptake(_events(spark, source_dir), _attraction_clean(spark, source_dir))


def approx_wait_quantiles_by_attraction(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.approx_wait_quantiles_by_attraction(_events(spark, source_dir), _attraction_clean(spark, source_dir))


def attraction_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.attraction_rating_trend(
        _events(spark, source_dir), _attraction_clean(spark, source_dir), read_table(spark, source_dir, "fact_visits")
    )


def guest_first_ride(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.guest_first_ride(
        _events(spark, source_dir),
        _attraction_clean(spark, source_dir),
        read_table(spark, source_dir, "fact_visits"),
        read_table(spark, source_dir, "dim_guest"),
    )


def guest_ride_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.guest_ride_mix(
        _events(spark, source_dir),
        _attraction_clean(spark, source_dir),
        read_table(spark, source_dir, "fact_visits"),
        read_table(spark, source_dir, "dim_guest"),
    )


def photo_uptake_by_party_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.photo_uptake_by_party_size(_events(spark, source_dir), read_table(spark, source_dir, "fact_visits"))


def wait_satisfaction_by_attraction(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.wait_satisfaction_by_attraction(_events(spark, source_dir), _attraction_clean(spark, source_dir))


# Merges


def ride_event_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_per_key(_events(spark, source_dir), ["ride_event_id"], "ingested_at")


# Streaming: each job runs its stream over everything that has arrived, in a
# new output and checkpoint folder under the shared root, and returns the
# committed result.


def _run_stream(spark: SparkSession, source_dir: str, purpose: str, start) -> str:
    folder = new_run_folder(spark, purpose)
    query = start(spark, source_dir, f"{folder}/output", f"{folder}/checkpoint")
    query.awaitTermination()
    return f"{folder}/output"


def stream_visits_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    out = _run_stream(spark, source_dir, "stream-visits-clean", stream_jobs.start_visits_clean)
    return stream_jobs.read_appended(spark, out)


def stream_ride_events_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    out = _run_stream(spark, source_dir, "stream-ride-events-clean", stream_jobs.start_ride_events_clean)
    return stream_jobs.read_appended(spark, out)


def stream_wait_bucket_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    out = _run_stream(spark, source_dir, "stream-wait-buckets", stream_jobs.start_wait_bucket_summary)
    return stream_jobs.read_wait_bucket_summary(spark, out)


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    out = _run_stream(spark, source_dir, "stream-daily-revenue", stream_jobs.start_daily_revenue)
    return stream_jobs.read_daily_revenue(spark, out)


def stream_attraction_hourly_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    out = _run_stream(spark, source_dir, "stream-hourly-rides", stream_jobs.start_attraction_hourly_rides)
    return stream_jobs.read_attraction_hourly_rides(spark, out)


# Incremental refresh


def incremental_refresh(spark: SparkSession, source_dir: str, steps: int = 3, output_dir: str | None = None) -> DataFrame:
    """Bring the cleaned fact tables in ``output_dir`` up to date, by default in a new folder under the shared one.

    A new folder is filled in ``steps`` arrival windows, whose ends are spread
    evenly between the earliest and latest arrival time of the visits.  In a
    folder that earlier calls have filled, one run merges what is new.
    """
    target = output_dir or new_run_folder(spark, "refresh")
    if steps > 1 and refresh.commit_log(spark, target) is None:
        arrival = F.unix_micros("ingested_at")
        first, last = read_table(spark, source_dir, "fact_visits").agg(F.min(arrival), F.max(arrival)).first()
        ends = [] if first is None else [first + (last - first) * i // steps for i in range(1, steps)]
        for end in ends:
            refresh.refresh_once(spark, source_dir, target, until=F.timestamp_micros(F.lit(end)))
    refresh.refresh_once(spark, source_dir, target)
    return refresh.refresh_status(spark, target)


# Operations, drivers and outlook


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.column_profile(read_star(spark, source_dir).by_name())


def park_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.park_occupancy(read_table(spark, source_dir, "fact_visits"))


def ride_downtime(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.ride_downtime(_events(spark, source_dir), _attraction_clean(spark, source_dir), read_table(spark, source_dir, "fact_visits"))


def satisfaction_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return drivers.satisfaction_drivers(_events(spark, source_dir), _attraction_clean(spark, source_dir), read_table(spark, source_dir, "fact_visits"))


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return drivers.revenue_change_drivers(_visits_clean(spark, source_dir))


def item_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return marketing.item_affinity(read_table(spark, source_dir, "fact_purchases"), read_table(spark, source_dir, "fact_visits"))


def promo_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    return marketing.promo_uplift(_visits_clean(spark, source_dir), _purchases_clean(spark, source_dir))


def visit_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return outlook.visit_forecast(read_table(spark, source_dir, "fact_visits"))


def guest_return_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return outlook.guest_return_scores(read_table(spark, source_dir, "fact_visits"), read_table(spark, source_dir, "dim_guest"))


# Crowds, and what to trust


def trusted_facts(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write trusted and quarantined fact rows to ``output_dir``, by default a new folder under the shared one."""
    return split_facts(read_star(spark, source_dir), output_dir or new_run_folder(spark, "trusted"))


def _rides_and_visits(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _events(spark, d), _attraction_clean(spark, d), read_table(spark, d, "fact_visits")


def attraction_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return crowds.attraction_flow(*_rides_and_visits(spark, source_dir))


def wait_report_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return crowds.wait_report_check(*_rides_and_visits(spark, source_dir))


def downtime_spillover(spark: SparkSession, source_dir: str) -> DataFrame:
    return crowds.downtime_spillover(*_rides_and_visits(spark, source_dir))


def satisfaction_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return crowds.satisfaction_shifts(*_rides_and_visits(spark, source_dir))


def ride_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommend.ride_recommendations(*_rides_and_visits(spark, source_dir), read_table(spark, source_dir, "dim_guest"))
