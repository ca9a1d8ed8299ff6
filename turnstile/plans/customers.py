"""Customer and revenue analytics: daily revenue, RFM, CLV rank, spend change,
ticket switching and visit cadence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import dates, money, stats, text
from turnstile.functions.clock import stay_minutes
from turnstile.operators.lookup import broadcast_if_small
from turnstile.operators.ordered import with_previous
from turnstile.operators.rank import with_rank

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def daily_revenue_cents(visits_clean: DataFrame) -> DataFrame:
    """Per raw visit-date string: weekday name and exact summed spend in cents.

    The weekday comes from the strictly parsed date.  The default calendar runs
    from the earliest to the latest parsed date, so every parsed date lies in
    it and no calendar join is needed.
    """
    return visits_clean.groupBy("visit_date").agg(
        money.cents_sum(F.col("spend_cents_clean")).alias("day_cents")
    ).select(
        "visit_date",
        dates.day_name(dates.strict_date(F.col("visit_date"))).alias("day_name"),
        "day_cents",
    )


def daily_revenue(visits_clean: DataFrame) -> DataFrame:
    """Visit spend per raw visit date, in date order; NULL when nothing parsed."""
    return daily_revenue_cents(visits_clean).select(
        "visit_date", "day_name", money.to_dollars(F.col("day_cents")).alias("day_revenue")
    ).orderBy(F.col("visit_date").asc_nulls_first())


def daily_performance(visits_clean: DataFrame) -> DataFrame:
    """Daily revenue with the previous row's revenue and a running total.

    Dates are text and may carry a time of day, so there can be far more of them
    than days.  Rows are therefore ordered within the day that their first ten
    characters name, and only one row per day is ordered across days.
    """
    day = F.substring("visit_date", 1, 10).alias("day")
    rows = daily_revenue_cents(visits_clean).select("*", day)
    days = rows.groupBy("day").agg(
        F.max_by("day_cents", F.coalesce("visit_date", F.lit(""))).alias("last"), F.sum("day_cents").alias("total")
    )
    across = Window.orderBy(F.col("day").asc_nulls_first())
    earlier = days.select(
        F.col("day").alias("this_day"),
        F.lag("last").over(across).alias("last_before"),
        F.sum("total").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("total_before"),
    )
    inside = Window.partitionBy("day").orderBy("visit_date")
    running = F.sum("day_cents").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumns({"running": running, "previous": F.lag("day_cents").over(inside), "place": F.row_number().over(inside)})
    none = F.lit(0)
    previous = F.when(F.col("place") == 1, F.col("last_before")).otherwise(F.col("previous"))
    total = F.when(F.coalesce("total_before", "running").isNotNull(), F.coalesce("total_before", none) + F.coalesce("running", none))
    return (
        rows.join(earlier, F.col("day").eqNullSafe(F.col("this_day")))
        .select(
            "visit_date",
            "day_name",
            money.to_dollars(F.coalesce("day_cents", none)).alias("day_revenue"),
            money.to_dollars(F.coalesce(previous, none)).alias("previous_day_revenue"),
            money.to_dollars(total).alias("running_total"),
        )
        .orderBy(F.col("visit_date").asc_nulls_first())
    )


def guest_rfm_cents(visits_clean: DataFrame, guests_clean: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per known guest with a visit: recency, frequency, spend in cents, state."""
    per_guest = visits_clean.groupBy("guest_id").agg(
        F.max("visit_date").alias("_last"),
        F.count("visit_id").alias("frequency"),
        money.cents_sum(F.col("spend_cents_clean")).alias("monetary_cents"),
    )
    guests = guests_clean.select(
        "guest_id", text.full_name(F.col("first_name"), F.col("last_name")).alias("customer"), "home_state_clean"
    )
    return per_guest.join(guests, "guest_id", "inner").select(
        "guest_id",
        "customer",
        F.datediff(F.to_date(F.lit(str(as_of))), dates.strict_date(F.col("_last"))).alias("recency"),
        "frequency",
        "monetary_cents",
        "home_state_clean",
    )


def guest_rfm(visits_clean: DataFrame, guests_clean: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Recency (whole days to ``as_of``), frequency and monetary value per guest."""
    return guest_rfm_cents(visits_clean, guests_clean, as_of).select(
        "guest_id",
        "customer",
        "recency",
        "frequency",
        money.to_dollars(F.col("monetary_cents")).alias("monetary"),
        "home_state_clean",
    )


def clv_rank_by_state(rfm_cents: DataFrame) -> DataFrame:
    """Rank of lifetime spend within the home state, highest first, NULL last.

    Ranked on exact cents with the distributed rank, so a state holding a
    third of all guests is split across tasks.
    """
    ranked = with_rank(rfm_cents, ["home_state_clean"], "monetary_cents", descending=True, nulls_last=True)
    return ranked.select(
        F.col("home_state_clean").alias("home_state"),
        "customer",
        money.to_dollars(F.col("monetary_cents")).alias("customer_lifetime_value"),
        F.col("rank").cast("int").alias("clv_rank"),
    )


def spend_delta(visits_clean: DataFrame) -> DataFrame:
    """Spend change against the guest's previous parsed visit, for parties above one.

    Unparsed visits go before the lag; solo visits are removed after it, so a
    solo visit can still be the predecessor.  The previous visit is found with
    the skew-safe lag of :mod:`turnstile.operators.ordered` (day, then id).
    """
    parsed = visits_clean.where(F.col("spend_cents_clean").isNotNull()).select(
        "guest_id",
        "visit_id",
        "visit_date",
        "party_size",
        F.col("spend_cents_clean").alias("cents"),
        stay_minutes(F.col("entry_time"), F.col("exit_time")).alias("stay_duration_minutes"),
    )
    with_prev = with_previous(parsed, ["guest_id"], "visit_date", "visit_id", "cents", "prev_cents")
    lag_cents = F.coalesce(F.col("prev_cents"), F.lit(0))
    return with_prev.where(F.col("party_size") > 1).select(
        "guest_id",
        money.to_dollars(F.col("cents")).alias("spend_dollars"),
        money.to_dollars(lag_cents).alias("lag_spend_dollars"),
        money.to_dollars(F.col("cents").cast("decimal(38,0)") - lag_cents).alias("delta_vs_prior_visit"),
        "party_size",
        "stay_duration_minutes",
    )


def visit_order_key(visit_date: str = "visit_date", visit_id: str = "visit_id"):
    """Sort key of a guest's visits: raw date (NULL first) then id."""
    return F.struct(F.col(visit_date).isNotNull(), F.col(visit_date), F.col(visit_id))


def ticket_switching(visits_clean: DataFrame, tickets: DataFrame, guests_clean: DataFrame) -> DataFrame:
    """Did the customer ever use a ticket name other than the first visit's?

    Written as aggregates, not windows: per guest the first ticket is
    ``min_by`` over (date, id), and some visit differs from it exactly when the
    guest's smallest and largest ticket names differ.  Both are partial
    aggregates, so a guest with millions of visits is reduced map-side.
    """
    names = broadcast_if_small(tickets.select("ticket_type_id", "ticket_type_name"))
    per_guest = (
        visits_clean.join(names, "ticket_type_id", "inner")
        .groupBy("guest_id")
        .agg(
            F.min_by("ticket_type_name", visit_order_key()).alias("first_ticket"),
            F.min("ticket_type_name").alias("_lo"),
            F.max("ticket_type_name").alias("_hi"),
        )
    )
    guests = guests_clean.select("guest_id", text.full_name(F.col("first_name"), F.col("last_name")).alias("customer"))
    switched = F.col("first_ticket").isNotNull() & (F.col("_lo") != F.col("_hi"))
    return (
        per_guest.join(guests, "guest_id", "inner")
        .groupBy("customer", "first_ticket")
        .agg(F.max(F.when(switched, F.lit(1)).otherwise(F.lit(0))).alias("_any"))
        .select(
            "customer",
            "first_ticket",
            F.when(F.col("_any") == 1, F.lit("yes")).otherwise(F.lit("no")).alias("switched_ticket"),
        )
    )


def guest_visit_gaps(visits: DataFrame, guests: DataFrame) -> DataFrame:
    """Per registered guest: distinct visit days, first and last day, mean gap."""
    dated = visits.select("guest_id", dates.strict_date(F.col("visit_date")).alias("d")).where(
        F.col("d").isNotNull() & F.col("guest_id").isNotNull()
    )
    per_day = dated.distinct()
    per_guest = per_day.groupBy("guest_id").agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.min("d").alias("first_visit_date"),
        F.max("d").alias("last_visit_date"),
    )
    known = per_guest.join(guests.select("guest_id"), "guest_id", "left_semi")
    return known.select(
        "guest_id",
        "visit_days",
        "first_visit_date",
        "last_visit_date",
        F.when(
            F.col("visit_days") > 1,
            F.datediff("last_visit_date", "first_visit_date").cast("double") / (F.col("visit_days") - 1).cast("double"),
        ).alias("mean_gap_days"),
    )


def guest_cohort_retention(visits: DataFrame, guests: DataFrame) -> DataFrame:
    """Return visits of registered guests, by the month of their first visit.

    A guest's cohort is the month of their earliest strictly parsed visit date.
    For every cohort and every later month in which any of its guests came
    back: the number of those guests (``active_guests``), the cohort's size and
    their ratio.  Month 0 is the cohort month itself, where every guest is
    active.  Visits are reduced to distinct (guest, month) pairs map-side, so
    the shared walk-up account becomes at most one row per month before any
    shuffle by guest.
    """
    day = dates.strict_date(F.col("visit_date"))
    month = (F.year(day) * 12 + F.month(day) - 1).alias("m")
    pairs = (
        visits.where(F.col("guest_id").isNotNull())
        .select("guest_id", month)
        .where(F.col("m").isNotNull())
        .distinct()
        .join(guests.select("guest_id"), "guest_id", "left_semi")
    )
    first = pairs.groupBy("guest_id").agg(F.min("m").alias("m0"))
    active = (
        pairs.join(first, "guest_id", "inner")
        .groupBy("m0", (F.col("m") - F.col("m0")).cast("int").alias("months_since_first"))
        .agg(F.count(F.lit(1)).alias("active_guests"))
    )
    sizes = active.where(F.col("months_since_first") == 0).select("m0", F.col("active_guests").alias("cohort_size"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("m0") / 12).cast("int"), (F.col("m0") % 12 + 1).cast("int"))
    return (
        active.join(sizes, "m0", "inner")
        .select(
            cohort.alias("cohort_month"),
            "months_since_first",
            "active_guests",
            "cohort_size",
            stats.share(F.col("active_guests"), F.col("cohort_size")).alias("retention_rate"),
        )
        .orderBy("cohort_month", "months_since_first")
    )


# Visit-count bands: label, fewest and most visits (None: no upper limit).
VISIT_BANDS = (("1", 1, 1), ("2-3", 2, 3), ("4-10", 4, 10), ("11+", 11, None))


def guest_visit_frequency_bands(visits_clean: DataFrame, guests: DataFrame) -> DataFrame:
    """How spend spreads over loyal and one-time guests: registered guests per
    band of visit count, with their visits, visit spend and mean visits.

    Visits are counted per guest with a partial aggregate (the shared walk-up
    account becomes one row before the shuffle), restricted to registered
    guests, then grouped into the bands of ``VISIT_BANDS``.
    """
    per_guest = (
        visits_clean.where(F.col("guest_id").isNotNull())
        .groupBy("guest_id")
        .agg(F.count(F.lit(1)).alias("_visits"), money.cents_sum(F.col("spend_cents_clean")).alias("_spend"))
        .join(guests.select("guest_id"), "guest_id", "left_semi")
    )
    band = None
    for label, lo, hi in VISIT_BANDS:
        test = F.col("_visits") >= lo if hi is None else F.col("_visits").between(lo, hi)
        band = F.when(test, F.lit(label)) if band is None else band.when(test, F.lit(label))
    order = F.array_position(F.array(*[F.lit(label) for label, _, _ in VISIT_BANDS]), F.col("visit_band"))
    return (
        per_guest.groupBy(band.alias("visit_band"))
        .agg(
            F.count(F.lit(1)).alias("guest_count"),
            F.sum("_visits").cast("bigint").alias("visit_count"),
            F.sum("_spend").alias("_spend"),
        )
        .select(
            "visit_band",
            "guest_count",
            "visit_count",
            money.to_dollars(F.col("_spend")).alias("visit_revenue"),
            stats.rounded_ratio(F.col("visit_count"), F.col("guest_count")).alias("average_visits_per_guest"),
        )
        .orderBy(order)
    )


def ticket_change_paths(visits_clean: DataFrame, tickets: DataFrame, guests: DataFrame) -> DataFrame:
    """Which ticket a registered guest buys next: for every ordered pair of
    ticket type names, how many times a guest's visit with the first was
    followed by their next visit with the second, and by how many guests.

    Visits count when their guest is registered, their ticket type is known
    and their date parses; they are ordered by date, then visit id.  The
    previous visit comes from the skew-safe lag of
    :mod:`turnstile.operators.ordered`, and registration, which belongs to the
    guest, is checked on counts per guest.  So no step gathers the raw visits
    of the shared walk-up account in one task.
    """
    names = broadcast_if_small(tickets.select("ticket_type_id", "ticket_type_name"))
    dated = (
        visits_clean.select("visit_id", "guest_id", "ticket_type_id", dates.strict_date(F.col("visit_date")).alias("d"))
        .where(F.col("d").isNotNull() & F.col("guest_id").isNotNull())
        .join(names, "ticket_type_id", "inner")
    )
    paths = with_previous(dated, ["guest_id"], "d", "visit_id", "ticket_type_name", "from_ticket").where(
        F.col("from_ticket").isNotNull()
    )
    per_guest = paths.groupBy("from_ticket", F.col("ticket_type_name").alias("to_ticket"), "guest_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_guest.join(guests.select("guest_id"), "guest_id", "left_semi")
        .groupBy("from_ticket", "to_ticket")
        .agg(F.sum("_n").cast("bigint").alias("transitions"), F.count(F.lit(1)).alias("guests"))
        .orderBy(F.desc("transitions"), "from_ticket", "to_ticket")
    )
