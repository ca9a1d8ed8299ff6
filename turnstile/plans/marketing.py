"""What sells: items that are bought together, and promotions that pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import dates
from turnstile.functions.money import to_dollars
from turnstile.plans.features import purchases_per_visit


def item_affinity(purchases: DataFrame, visits: DataFrame) -> DataFrame:
    """Pairs of items bought on the same visit, with their lift: how much more often than chance would have it.

    An item counts once per visit.  Equal baskets are counted before they are
    taken apart, so pairs are written once per different basket and not once per
    visit.  Purchases without an item or a known visit are left out.
    """
    bought = purchases.select("visit_id", F.trim("item_name").alias("item")).where("item is not null and visit_id is not null")
    baskets = (
        bought.groupBy("visit_id")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
        .join(visits.select("visit_id"), "visit_id", "left_semi")
        .groupBy("items")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first = baskets.select("n", "items", F.posexplode("items").alias("at", "item_a"))
    both = first.select("n", "item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
    pairs = both.groupBy("item_a", "item_b").agg(F.sum("n").alias("pair_visits"))
    single = first.groupBy("item_a").agg(F.sum("n").alias("item_a_visits"))
    all_visits = baskets.agg(F.sum("n")).scalar()
    double = lambda name: F.col(name).cast("double")
    lift = double("pair_visits") * all_visits / (double("item_a_visits") * double("item_b_visits"))
    return (
        pairs.join(single, "item_a")
        .join(single.withColumnsRenamed({"item_a": "item_b", "item_a_visits": "item_b_visits"}), "item_b")
        .select("item_a", "item_b", "pair_visits", "item_a_visits", "item_b_visits", lift.alias("lift"))
    )


def promo_uplift(visits_clean: DataFrame, purchases_clean: DataFrame) -> DataFrame:
    """In-park revenue per visit of each promotion code against like visits without one.

    Visits are alike if they share ticket type and month.  Each visit with a
    code is held against the mean of its like; visits without any are counted,
    but not compared.  Visits are reduced to one row per ticket type, month and
    code before they are compared.
    """
    dated = visits_clean.select(
        "visit_id", "ticket_type_id", "promotion_code_clean", F.trunc(dates.strict_date(F.col("visit_date")), "month").alias("month")
    ).where("month is not null")
    strata = (
        dated.join(purchases_per_visit(purchases_clean), "visit_id", "left")
        .groupBy("ticket_type_id", "month", "promotion_code_clean")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(to_dollars(F.sum("purchase_cents")), F.lit(0.0)).alias("revenue"))
    )
    alike = Window.partitionBy("ticket_type_id", "month")
    plain = F.col("promotion_code_clean") == "NONE"
    compared = strata.withColumn("plain_mean", F.sum(F.when(plain, F.col("revenue") / F.col("n"))).over(alike)).where(~plain)
    matched = F.col("plain_mean").isNotNull()
    result = compared.groupBy("promotion_code_clean").agg(
        F.sum("n").alias("visit_count"),
        F.coalesce(F.sum(F.when(matched, F.col("n"))), F.lit(0)).alias("matched_count"),
        F.sum(F.when(matched, F.col("revenue"))).alias("revenue"),
        F.sum(F.col("n") * F.col("plain_mean")).alias("expected"),
    )
    per_visit = lambda total: F.when(F.col("matched_count") > 0, F.col(total) / F.col("matched_count"))
    return result.select(
        "promotion_code_clean",
        "visit_count",
        "matched_count",
        per_visit("revenue").alias("revenue_per_visit"),
        per_visit("expected").alias("expected_revenue_per_visit"),
        (per_visit("revenue") - per_visit("expected")).alias("uplift"),
    )
