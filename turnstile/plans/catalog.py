"""Publishing results as SQL views, and the side-effect-free validation report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.plans import audits, cleaning, features
from turnstile.sources.star import Star


def view_plans(star: Star) -> dict[str, Callable[[], DataFrame]]:
    """The 17 published views, by name, as builders of lazy plans."""
    attraction_clean = cleaning.dim_attraction_clean(star.attractions)
    guests_clean = cleaning.dim_guest_clean(star.guests)
    visits_clean = cleaning.fact_visits_clean(star.visits)
    purchases_clean = cleaning.fact_purchases_clean(star.purchases)
    events_clean = cleaning.fact_ride_events_clean(star.ride_events, attraction_clean)
    durations = features.visit_duration(visits_clean)
    buckets = features.wait_buckets(events_clean)

    built: dict[str, DataFrame] = {}

    def segments() -> DataFrame:
        if "segments" not in built:
            built["segments"] = features.guest_spend_segments(visits_clean, guests_clean)
        return built["segments"]

    return {
        "vw_dim_attraction_clean": lambda: attraction_clean,
        "vw_dim_attraction_canonical": lambda: cleaning.dim_attraction_canonical(attraction_clean),
        "vw_dim_guest_clean": lambda: guests_clean,
        "vw_dim_ticket_clean": lambda: cleaning.dim_ticket_clean(star.tickets),
        "vw_fact_visits_clean": lambda: visits_clean,
        "vw_fact_purchases_clean": lambda: purchases_clean,
        "vw_fact_ride_events_clean": lambda: events_clean,
        "vw_duplicate_attraction_names": lambda: audits.duplicate_attraction_names(attraction_clean),
        "vw_orphan_key_audit": lambda: audits.orphan_key_audit(star),
        "vw_null_fill_audit": lambda: audits.null_fill_audit(star),
        "vw_feature_visit_duration": lambda: durations,
        "vw_feature_visit_duration_summary": lambda: features.visit_duration_summary(durations),
        "vw_feature_wait_buckets": lambda: buckets,
        "vw_feature_wait_bucket_summary": lambda: features.wait_bucket_summary(buckets),
        "vw_feature_guest_spend_segments": segments,
        "vw_feature_guest_spend_segment_summary": lambda: features.guest_spend_segment_summary(segments()),
        "vw_feature_promo_code_performance": lambda: features.promo_code_performance(visits_clean, purchases_clean),
    }


def publish_views(star: Star) -> list[str]:
    """Register the 17 views, replacing any of the same name; returns their names.

    Registering only stores each lazy plan under its name; nothing runs until
    a query reads a view.
    """
    names = []
    for name, build in view_plans(star).items():
        build().createOrReplaceTempView(name)
        names.append(name)
    return names


def register_views(spark: SparkSession, star: Star) -> DataFrame:
    """Register the 17 views (replacing any of the same name) and count their rows.

    Counts are read back through SQL, so each row also shows the view answers
    queries by name.  The counts form one union, planned and run as one job.
    """
    names = publish_views(star)
    parts = [
        spark.sql(f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {name}") for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _long(df: DataFrame, section: str, item_col: str, metrics: list[str]) -> DataFrame:
    wide = df.select(F.col(item_col).cast("string").alias("item"), *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(["item"], metrics, "metric", "value").select(
        F.lit(section).alias("section"), "item", "metric", "value"
    )


def validation_report(star: Star) -> DataFrame:
    """Orphan audit, wait-bucket summary, segment summary and promo results as one
    long table of (section, item, metric, value).  Nothing is written."""
    attraction_clean = cleaning.dim_attraction_clean(star.attractions)
    visits_clean = cleaning.fact_visits_clean(star.visits)
    purchases_clean = cleaning.fact_purchases_clean(star.purchases)
    guests_clean = cleaning.dim_guest_clean(star.guests)
    events_clean = cleaning.fact_ride_events_clean(star.ride_events, attraction_clean)
    sections = [
        _long(audits.orphan_key_audit(star), "orphan_key_audit", "relationship", ["orphan_count"]),
        _long(
            features.wait_bucket_summary(features.wait_buckets(events_clean)),
            "wait_bucket_summary",
            "wait_bucket",
            ["wait_bucket_frequency", "average_wait_time"],
        ),
        _long(
            features.guest_spend_segment_summary(features.guest_spend_segments(visits_clean, guests_clean)),
            "guest_spend_segment_summary",
            "spender_segment",
            ["guest_count"],
        ),
        _long(
            features.promo_code_performance(visits_clean, purchases_clean),
            "promo_code_performance",
            "promotion_code_clean",
            ["promo_visit_count", "in_park_purchase_count", "in_park_revenue"],
        ),
    ]
    out = sections[0]
    for part in sections[1:]:
        out = out.unionByName(part)
    return out


__all__ = ["publish_views", "register_views", "validation_report", "view_plans"]
