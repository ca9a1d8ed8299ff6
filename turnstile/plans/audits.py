"""Data-quality audits: duplicate names, orphaned keys and filled defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions import money, text
from turnstile.operators.audit import orphan_count, rule_counts
from turnstile.operators.lookup import broadcast_if_small
from turnstile.plans import cleaning
from turnstile.session import ensure_checkpoint_dir
from turnstile.sources.star import Star

# Relationship labels of the orphan audit, in report order.
GUEST_FK = "fact_visits.guest_id -> dim_guest.guest_id"
TICKET_FK = "fact_visits.ticket_type_id -> dim_ticket.ticket_type_id"
RIDE_VISIT_FK = "fact_ride_events.visit_id -> fact_visits.visit_id"
RIDE_ATTRACTION_FK = "fact_ride_events.attraction_id -> dim_attraction.attraction_id"
PURCHASE_VISIT_FK = "fact_purchases.visit_id -> fact_visits.visit_id"

# Default-filling rule labels of the fill audit, in report order.
OPT_IN_RULE = "dim_guest.marketing_opt_in_clean defaults to N"
AMOUNT_RULE = "fact_purchases.amount_dollar remains NULL and is labeled Unknown"
WAIT_RULE = "fact_ride_events.wait_minutes defaults to 0"
PHOTO_RULE = "fact_ride_events.photo_purchase defaults to N"
SPEND_RULE = "fact_visits.spend_dollar remains NULL and is labeled Unknown"
PROMO_RULE = "fact_visits.promotion_code_clean defaults to NONE"


def duplicate_attraction_names(attraction_clean: DataFrame) -> DataFrame:
    """Clean names held by several records, with their ids in numeric order."""
    ids_text = F.transform(F.sort_array(F.collect_list("attraction_id")), lambda x: x.cast("string"))
    return (
        attraction_clean.groupBy("attraction_name_clean")
        .agg(F.count(F.lit(1)).alias("duplicate_count"), F.array_join(ids_text, ", ").alias("attraction_ids"))
        .where(F.col("duplicate_count") > 1)
    )


def orphan_key_audit(star: Star) -> DataFrame:
    """Orphan counts for the five foreign keys, always five rows."""
    attraction_clean = cleaning.dim_attraction_clean(star.attractions)
    canonical = cleaning.dim_attraction_canonical(attraction_clean)
    events_clean = cleaning.fact_ride_events_clean(star.ride_events, attraction_clean)
    parts = [
        orphan_count(star.visits, "guest_id", star.guests, "guest_id", GUEST_FK),
        orphan_count(star.visits, "ticket_type_id", star.tickets, "ticket_type_id", TICKET_FK),
        orphan_count(star.ride_events, "visit_id", star.visits, "visit_id", RIDE_VISIT_FK),
        orphan_count(events_clean, "attraction_id", canonical, "attraction_id", RIDE_ATTRACTION_FK),
        orphan_count(star.purchases, "visit_id", star.visits, "visit_id", PURCHASE_VISIT_FK),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def null_fill_audit(star: Star) -> DataFrame:
    """Rows affected by six default-filling rules, always six rows.

    Each table is scanned once; rules on the same table share one aggregate.
    """
    guests = rule_counts(star.guests, {OPT_IN_RULE: text.is_blank(F.col("marketing_opt_in"))})
    purchases = rule_counts(
        star.purchases,
        {AMOUNT_RULE: money.parse_cents(F.col("amount_cents")).isNull()},
    )
    rides = rule_counts(
        star.ride_events,
        {WAIT_RULE: F.col("wait_minutes").isNull(), PHOTO_RULE: text.is_blank(F.col("photo_purchase"))},
    )
    visits = rule_counts(
        star.visits,
        {
            SPEND_RULE: money.parse_cents(F.col("total_spend_cents")).isNull(),
            PROMO_RULE: text.promotion_code_clean(F.col("promotion_code")) == "NONE",
        },
    )
    return guests.unionByName(purchases).unionByName(rides).unionByName(visits)


def duplicate_ride_events(events: DataFrame) -> DataFrame:
    """Ride-event ids present in more than one raw row, with their row count."""
    return (
        events.groupBy("ride_event_id")
        .agg(F.count(F.lit(1)).alias("duplicate_row"))
        .where(F.col("duplicate_row") > 1)
    )


def with_orphan_flag(fact: DataFrame, fk: str, parent: DataFrame, pk: str, flag: str) -> DataFrame:
    """Add ``flag``: whether a fact row's key is NULL or matches no parent key.

    The orphaned key values are found first from one row per distinct key and
    checkpointed to the shared checkpoint folder, so they are computed once
    and their size is read from the stored rows.  When that set is small it is
    broadcast and the fact rows are marked in place, without a shuffle by a
    possibly skewed key; otherwise adaptive execution splits skewed partitions
    of the join.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    keys = fact.select(F.col(fk).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    missing = keys.join(parent.select(F.col(pk).alias("_k")), "_k", "left_anti").checkpoint(eager=True)
    marked = fact.join(broadcast_if_small(missing), F.col(fk) == F.col("_k"), "left")
    return marked.withColumn(flag, F.col(fk).isNull() | F.col("_k").isNotNull()).drop("_k")


def orphan_visits(visits: DataFrame, guests: DataFrame) -> DataFrame:
    """Visits whose guest is NULL or unknown, with the raw guest id."""
    return with_orphan_flag(visits, "guest_id", guests, "guest_id", "_orphan").where("_orphan").select("visit_id", "guest_id")


def audit_row_details(star: Star) -> DataFrame:
    """Every fact row counted by the orphan or fill audits, once per label.

    Counting rows per label reproduces the fact-table counts of both audits.
    Each fact table is passed once: a row gets the labels that hold for it.
    """
    attraction_clean = cleaning.dim_attraction_clean(star.attractions)
    canonical = cleaning.dim_attraction_canonical(attraction_clean).select(F.col("attraction_id").alias("canonical_attraction_id"))
    known_attractions = attraction_clean.join(canonical, "canonical_attraction_id", "left_semi")

    def labelled(df: DataFrame, table: str, id_col: str, labels: dict[str, Column]) -> DataFrame:
        held = F.array_compact(F.array(*[F.when(test, F.lit(label)) for label, test in labels.items()]))
        return df.select(F.lit(table).alias("source_table"), F.col(id_col).alias("row_id"), F.explode(held).alias("label"))

    visits = with_orphan_flag(cleaning.fact_visits_clean(star.visits), "guest_id", star.guests, "guest_id", "_no_guest")
    visits = with_orphan_flag(visits, "ticket_type_id", star.tickets, "ticket_type_id", "_no_ticket")
    purchases = with_orphan_flag(cleaning.fact_purchases_clean(star.purchases), "visit_id", star.visits, "visit_id", "_no_visit")
    rides = with_orphan_flag(star.ride_events, "visit_id", star.visits, "visit_id", "_no_visit")
    rides = with_orphan_flag(rides, "attraction_id", known_attractions, "attraction_id", "_no_attraction")
    return (
        labelled(
            visits,
            "fact_visits",
            "visit_id",
            {
                GUEST_FK: F.col("_no_guest"),
                TICKET_FK: F.col("_no_ticket"),
                SPEND_RULE: F.col("spend_cents_clean").isNull(),
                PROMO_RULE: F.col("promotion_code_clean") == "NONE",
            },
        )
        .unionByName(
            labelled(
                rides,
                "fact_ride_events",
                "ride_event_id",
                {
                    RIDE_VISIT_FK: F.col("_no_visit"),
                    RIDE_ATTRACTION_FK: F.col("_no_attraction"),
                    WAIT_RULE: F.col("wait_minutes").isNull(),
                    PHOTO_RULE: text.is_blank(F.col("photo_purchase")),
                },
            )
        )
        .unionByName(
            labelled(
                purchases,
                "fact_purchases",
                "purchase_id",
                {PURCHASE_VISIT_FK: F.col("_no_visit"), AMOUNT_RULE: F.col("amount_cents_clean").isNull()},
            )
        )
    )
