"""Attendance, spend and guest-behaviour analytics.

Inputs are the *clean* tables (see ``turnstile.operators.cleaning``): visits
carry ``date_id`` and ``spend_cents_clean``; guests carry a canonical
``home_state``.  Fixed-size dimensions (calendar, tickets) are joined with a
size-checked broadcast; facts and guests are joined by shuffles on their keys
after being aggregated to one row per key wherever the result allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.bins import wait_bin_col
from turnstile.functions.clock import clock_hour
from turnstile.functions.dates import day_name_col, weekday_order_col
from turnstile.functions.ratio import ratio_pct, rounded_mean, rounded_ratio
from turnstile.operators.features import dimension_lookup
from turnstile.operators.group_scan import Key, group_scan
from turnstile.session import checked_broadcast

# Order of a guest's visits: by date (NULL first), then by visit id.
VISIT_ORDER = (Key("visit_date", True, True), Key("visit_id", True, True))


# ---------------------------------------------------------------------------
# Daily performance
# ---------------------------------------------------------------------------


def daily_performance(visits: DataFrame, dates: DataFrame, unique_visits: bool = True) -> DataFrame:
    """Distinct visits and clean spend per visit day.

    Visit ids are unique in the visits table, so rows are counted and each
    task sends one row per day; pass ``unique_visits=False`` for an input that
    repeats visits.

    Visits without a calendar row are pooled into one row with NULL date and
    weekday; calendar days without visits are absent.
    """
    d = checked_broadcast(dates.select("date_id", "date_iso", "day_name"))
    return (
        visits.select("visit_id", "date_id", "spend_cents_clean")
        .join(d, "date_id", "left")
        .groupBy("date_iso", "day_name")
        .agg(
            (F.count if unique_visits else F.count_distinct)("visit_id").cast("bigint").alias("daily_visits"),
            F.sum(F.coalesce(F.col("spend_cents_clean"), F.lit(0))).cast("bigint").alias("daily_spend_cents"),
        )
    )


def ranked_days(daily: DataFrame) -> DataFrame:
    """Running totals in date order (NULL day first) and dense ranks by spend and visits.

    The input has one row per day, so an unpartitioned window here handles a
    few thousand rows at most, whatever the size of the fact table.
    """
    by_date = Window.orderBy(F.col("date_iso").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        F.col("date_iso").alias("visit_date"),
        F.col("day_name").alias("weekday"),
        F.col("daily_visits").alias("visits_today"),
        F.col("daily_spend_cents").alias("spend_on_that_day"),
        F.sum("daily_visits").over(by_date).cast("bigint").alias("visits_cumulative"),
        F.sum("daily_spend_cents").over(by_date).cast("bigint").alias("spend_cumulative"),
        F.dense_rank().over(Window.orderBy(F.col("daily_spend_cents").desc_nulls_last())).cast("int").alias(
            "rank_by_spend"
        ),
        F.dense_rank().over(Window.orderBy(F.col("daily_visits").desc_nulls_last())).cast("int").alias(
            "rank_by_visits"
        ),
    )


def peak_days(daily: DataFrame, k: int = 3, by: str = "spend") -> DataFrame:
    """Days whose dense rank by ``by`` ('spend' or 'visits') is at most ``k``, by date.

    Ranks and running totals are taken over all days before the filter, so
    ties can keep more than ``k`` rows.
    """
    rank_col = {"spend": "rank_by_spend", "visits": "rank_by_visits"}[by]
    return (
        ranked_days(daily)
        .where(F.col(rank_col) <= k)
        .orderBy(F.col("visit_date").asc_nulls_first())
    )


def weekday_attendance(calendar_daily: DataFrame) -> DataFrame:
    """Average distinct visits per calendar day for each weekday (empty days count as 0)."""
    return (
        calendar_daily.groupBy("day_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("days"),
            F.sum("daily_visits").cast("bigint").alias("total_visits"),
        )
        .withColumn("avg_daily_visits", rounded_ratio(F.col("total_visits"), F.col("days"), 2))
        .orderBy(F.col("day_name").isNotNull(), weekday_order_col(F.col("day_name")), F.col("day_name"))
    )


# ---------------------------------------------------------------------------
# Recency, frequency, monetary value
# ---------------------------------------------------------------------------


def anchor_date(visits: DataFrame) -> Column:
    """Latest visit date of the whole table, as a scalar subquery column."""
    return visits.select(F.max("visit_date")).scalar()


def guest_recency(visits: DataFrame) -> DataFrame:
    """Days from each guest's last visit to the latest visit date of all visits."""
    anchor = anchor_date(visits)
    return (
        visits.groupBy("guest_id")
        .agg(F.max("visit_date").alias("last_visit"))
        .select(
            "guest_id",
            "last_visit",
            anchor.alias("anchor_date"),
            F.datediff(anchor, F.col("last_visit")).cast("int").alias("recency_days"),
        )
    )


def guest_rfm(visits: DataFrame) -> DataFrame:
    """One row per visiting guest: frequency, monetary value, last visit and recency.

    All three measures come from one aggregation; the anchor date is a
    one-row scalar subquery.
    """
    anchor = anchor_date(visits)
    return (
        visits.groupBy("guest_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("frequency"),
            F.sum("spend_cents_clean").cast("bigint").alias("monetary_cents"),
            F.max("visit_date").alias("last_visit"),
        )
        .withColumn("recency_days", F.datediff(anchor, F.col("last_visit")).cast("int"))
    )


def rfm_clv_rank(guests: DataFrame, visits: DataFrame, **scan_opts) -> DataFrame:
    """Recency, frequency and spend of every guest, ranked by spend within home state.

    The rank has gaps, largest spend first, guests without spend last.  It is
    computed with ``group_scan``, so a state holding most guests is still
    split over many tasks.
    """
    rfm = guest_rfm(visits).where(F.col("guest_id").isNotNull())
    joined = guests.select("guest_id", "home_state").join(rfm, "guest_id", "left")
    ranked = group_scan(
        joined,
        "home_state",
        [Key("monetary_cents", ascending=False, nulls_first=False), Key("guest_id")],
        rank_keys=1,
        **scan_opts,
    )
    return ranked.select(
        "home_state",
        "guest_id",
        "monetary_cents",
        "frequency",
        "recency_days",
        F.col("group_rank").cast("int").alias("clv_rank_in_state"),
    )


def clv_by_state(guests: DataFrame, visits: DataFrame) -> DataFrame:
    """Lifetime visit spend per home state, highest first, in cents and dollars.

    Spend is summed per guest before the join with guests, so both join
    sides have one row per guest id.
    """
    per_guest = (
        visits.where(F.col("guest_id").isNotNull())
        .groupBy("guest_id")
        .agg(F.sum(F.coalesce(F.col("spend_cents_clean"), F.lit(0))).alias("m"))
    )
    return (
        guests.select("guest_id", "home_state")
        .join(per_guest, "guest_id", "left")
        .groupBy("home_state")
        .agg(F.sum(F.coalesce(F.col("m"), F.lit(0))).cast("bigint").alias("clv_cents"))
        .withColumn("clv_dollars", F.col("clv_cents").cast("double") / F.lit(100.0))
        .orderBy(F.col("clv_cents").desc(), F.col("home_state").asc_nulls_first())
    )


# ---------------------------------------------------------------------------
# Visit-to-visit changes
# ---------------------------------------------------------------------------


def spend_delta(visits: DataFrame, tickets: DataFrame, dates: DataFrame, **scan_opts) -> DataFrame:
    """Each visit's clean spend against the same guest's previous visit."""
    base = visits.select(
        "visit_id", "guest_id", "visit_date", "date_id", "party_size", "ticket_type_id",
        F.col("spend_cents_clean").alias("curr_spend"),
    )
    scanned = group_scan(base, "guest_id", VISIT_ORDER, lag_cols=["curr_spend"], **scan_opts)
    out = scanned.withColumnRenamed("prev_curr_spend", "prev_spend")
    out = dimension_lookup(out, dates, "date_id", ["day_name"])
    out = dimension_lookup(out, tickets, "ticket_type_id", ["ticket_type_name"])
    return out.select(
        "visit_id",
        "guest_id",
        "visit_date",
        "curr_spend",
        "prev_spend",
        (F.col("curr_spend") - F.col("prev_spend")).alias("delta_spend"),
        "day_name",
        "party_size",
        "ticket_type_name",
    )


def _increase_measures() -> list[Column]:
    comparable = F.count_if(F.col("prev_spend").isNotNull())
    increased = F.count_if(
        F.col("prev_spend").isNotNull() & F.col("curr_spend").isNotNull() & (F.col("curr_spend") > F.col("prev_spend"))
    )
    return [comparable.cast("bigint").alias("comparable_visits"), increased.cast("bigint").alias("increased_visits")]


def spend_increase_share(deltas: DataFrame) -> DataFrame:
    """Visits with a known previous spend, those that spent more, and the share to 1 place."""
    return deltas.agg(*_increase_measures()).select(
        F.col("comparable_visits").alias("previous_visit_spends"),
        F.col("increased_visits").alias("delta_visits_spend"),
        ratio_pct(F.col("increased_visits"), F.col("comparable_visits"), 1).alias("share_repeat_visit_pct"),
    )


def spend_increase_by(deltas: DataFrame, by: str | Column) -> DataFrame:
    """Comparable and increased visits per group, with the unrounded share."""
    return deltas.groupBy(by).agg(*_increase_measures()).withColumn(
        "share_increased_pct", ratio_pct(F.col("increased_visits"), F.col("comparable_visits"))
    )


def spend_increase_by_ticket(deltas: DataFrame) -> DataFrame:
    """Spend-increase counts and unrounded share per ticket of the later visit, highest first."""
    return spend_increase_by(deltas, "ticket_type_name").orderBy(
        F.col("share_increased_pct").desc_nulls_last(), F.col("ticket_type_name").asc_nulls_first()
    )


def spend_increase_by_factor(deltas: DataFrame, factors: Sequence[str] = ("day_name", "party_size")) -> DataFrame:
    """Spend-increase counts and share per level of each factor (levels as text)."""
    stacked = deltas.select(
        "prev_spend",
        "curr_spend",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in factors])
        ).alias("fl"),
    ).select("fl.factor", "fl.level", "prev_spend", "curr_spend")
    return (
        stacked.groupBy("factor", "level")
        .agg(*_increase_measures())
        .withColumn("share_increased_pct", ratio_pct(F.col("increased_visits"), F.col("comparable_visits")))
    )


# ---------------------------------------------------------------------------
# Ticket switching
# ---------------------------------------------------------------------------


def ticket_switch_flags(visits: DataFrame, tickets: DataFrame, **scan_opts) -> DataFrame:
    """First and previous ticket of each visit; flag 1 when the ticket differs from the first."""
    named = dimension_lookup(
        visits.select("visit_id", "guest_id", "visit_date", "ticket_type_id"), tickets, "ticket_type_id",
        ["ticket_type_name"],
    ).withColumnRenamed("ticket_type_name", "current_ticket")
    scanned = group_scan(
        named, "guest_id", VISIT_ORDER, lag_cols=["current_ticket"], first_cols=["current_ticket"], **scan_opts
    )
    return scanned.select(
        "guest_id",
        "current_ticket",
        "visit_id",
        "visit_date",
        F.col("first_current_ticket").alias("first_ticket"),
        F.col("prev_current_ticket").alias("prev_ticket"),
        (~F.col("current_ticket").eqNullSafe(F.col("first_current_ticket"))).cast("int").alias("switched_flag"),
    )


def _switch_per_guest(visits: DataFrame, tickets: DataFrame) -> DataFrame:
    """Visits, first ticket and whether more than one ticket name was used, per guest; NULL is a name too."""
    named = dimension_lookup(
        visits.where(F.col("guest_id").isNotNull()).select("visit_id", "guest_id", "visit_date", "ticket_type_id"),
        tickets, "ticket_type_id", ["ticket_type_name"],
    )
    name = F.col("ticket_type_name")
    order = F.struct(F.col("visit_date").isNotNull(), F.col("visit_date"), F.col("visit_id"))
    several = (F.min(name) != F.max(name)) | ((F.count(name) > 0) & (F.count(name) < F.count(F.lit(1))))
    return named.groupBy("guest_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.coalesce(several, F.lit(False)).cast("int").alias("switched"),
        F.min_by(F.struct(name), order)["ticket_type_name"].alias("first_ticket"),
    )


def _switch_measures() -> list[Column]:
    eligible = F.col("visits") >= 2
    return [
        F.count_if(eligible).cast("bigint").alias("potential_switchers"),
        F.count_if(eligible & (F.col("switched") == 1)).cast("bigint").alias("guest_switched"),
    ]


def ticket_switch_share(visits: DataFrame, tickets: DataFrame) -> DataFrame:
    """Guests with 2+ visits, those who ever switched ticket, and the share to 1 place."""
    return _switch_per_guest(visits, tickets).agg(*_switch_measures()).withColumn(
        "share_switched_pct", ratio_pct(F.col("guest_switched"), F.col("potential_switchers"), 1)
    )


def switch_share_by_first_ticket(visits: DataFrame, tickets: DataFrame) -> DataFrame:
    """``ticket_switch_share`` per ticket of the guest's first visit."""
    return (
        _switch_per_guest(visits, tickets)
        .where(F.col("visits") >= 2)
        .groupBy("first_ticket")
        .agg(*_switch_measures())
        .withColumn("share_switched_pct", ratio_pct(F.col("guest_switched"), F.col("potential_switchers"), 1))
    )


def ticket_transitions(visits: DataFrame, tickets: DataFrame, **scan_opts) -> DataFrame:
    """Counts of moves from a guest's previous ticket to the current one, by price direction."""
    t = tickets.select("ticket_type_id", "ticket_type_name", "base_price_cents")
    named = dimension_lookup(
        visits.where(F.col("guest_id").isNotNull()).select("visit_id", "guest_id", "visit_date", "ticket_type_id"),
        t, "ticket_type_id", ["ticket_type_name", "base_price_cents"],
    )
    scanned = group_scan(
        named, "guest_id", VISIT_ORDER,
        lag_cols=["ticket_type_id", "ticket_type_name", "base_price_cents"], row_number=True, **scan_opts,
    )
    cur_p, prev_p = F.col("base_price_cents"), F.col("prev_base_price_cents")
    direction = (
        F.when(F.col("ticket_type_id").eqNullSafe(F.col("prev_ticket_type_id")), F.lit("same"))
        .when(cur_p.isNull() | prev_p.isNull(), F.lit("unknown"))
        .when(cur_p > prev_p, F.lit("upgrade"))
        .when(cur_p < prev_p, F.lit("downgrade"))
        .otherwise(F.lit("lateral"))
    )
    return (
        scanned.where(F.col("group_row_number") > 1)
        .groupBy(
            F.col("prev_ticket_type_name").alias("prev_ticket"),
            F.col("ticket_type_name").alias("current_ticket"),
            direction.alias("direction"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


# ---------------------------------------------------------------------------
# Ride and purchase summaries
# ---------------------------------------------------------------------------


def satisfaction_by_wait_bin(rides: DataFrame) -> DataFrame:
    """Ride count and unrounded mean rating per queue-wait bin."""
    return (
        rides.groupBy(wait_bin_col(F.col("wait_minutes")).alias("wait_bins"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("num_events"),
            F.avg("satisfaction_rating").cast("double").alias("avg_rating"),
        )
        .orderBy(F.col("wait_bins").asc_nulls_first())
    )


def promo_code_performance(visits: DataFrame) -> DataFrame:
    """Visits and clean spend per normalised promotion code (NULL codes left out)."""
    return (
        visits.where(F.col("promotion_code").isNotNull())
        .groupBy("promotion_code")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("visits"),
            F.sum(F.coalesce(F.col("spend_cents_clean"), F.lit(0))).cast("bigint").alias("spend_cents"),
            rounded_mean(F.col("spend_cents_clean"), 2).alias("avg_spend_cents"),
        )
    )


def purchase_category_spend(purchases: DataFrame) -> DataFrame:
    """Purchases, clean spend and unpriced purchases per (category, payment method)."""
    return purchases.groupBy("category", "payment_method").agg(
        F.count(F.lit(1)).cast("bigint").alias("purchases"),
        F.coalesce(F.sum("amount_cents_clean"), F.lit(0)).cast("bigint").alias("spend_cents"),
        F.count_if(F.col("amount_cents_clean").isNull()).cast("bigint").alias("unpriced"),
    )


def stay_by_ticket(stays: DataFrame, tickets: DataFrame) -> DataFrame:
    """Visits, known stays and mean stay to 2 places per ticket name (NULL or unknown one group).

    ``stays`` carries ``ticket_type_id`` and ``stay_minutes``; stays are summed
    per ticket id before the name lookup.
    """
    per_id = stays.groupBy("ticket_type_id").agg(
        F.count(F.lit(1)).alias("v"), F.count("stay_minutes").alias("k"), F.sum("stay_minutes").alias("s")
    )
    return (
        dimension_lookup(per_id, tickets, "ticket_type_id", ["ticket_type_name"])
        .groupBy("ticket_type_name")
        .agg(
            F.sum("v").cast("bigint").alias("visits"),
            F.sum("k").cast("bigint").alias("known_stays"),
            F.sum("s").alias("s"),
        )
        .select("ticket_type_name", "visits", "known_stays",
                rounded_ratio(F.col("s"), F.col("known_stays"), 2).alias("avg_stay_minutes"))
    )


# ---------------------------------------------------------------------------
# Report highlighting
# ---------------------------------------------------------------------------


def flag_peak(report: DataFrame, measure: str, tie_break: Sequence[str], out: str = "is_peak") -> DataFrame:
    """Mark exactly one row: the largest non-NULL ``measure``, ties to the first in ``tie_break``.

    ``tie_break`` columns are ascending with NULL first.  The winner is found
    with one aggregation (``min`` of a sortable struct), evaluated once as a
    scalar subquery, so the report is never sorted into a single task.
    """
    key = F.struct(
        (-F.col(measure)).alias("_m"),
        *[e for c in tie_break for e in (F.col(c).isNotNull().alias(f"_nn_{c}"), F.col(c).alias(f"_v_{c}"))],
    )
    best = report.where(F.col(measure).isNotNull()).select(F.min(key)).scalar()
    return report.withColumn(out, F.coalesce(F.col(measure).isNotNull() & key.eqNullSafe(best), F.lit(False)))


# ---------------------------------------------------------------------------
# Retention and product value
# ---------------------------------------------------------------------------


def guest_churn_by_state(guests: DataFrame, visits: DataFrame, inactive_days: int = 180) -> DataFrame:
    """Per home state: guests, guests who visited, and visitors inactive for ``inactive_days`` or more.

    A visitor is inactive when the latest visit date of all visits is at
    least ``inactive_days`` after the visitor's last visit.  The share is of
    visitors, rounded half away from zero to 1 place.
    """
    last = guest_rfm(visits).where(F.col("guest_id").isNotNull()).select("guest_id", "recency_days")
    return (
        guests.select("guest_id", "home_state")
        .join(last, "guest_id", "left")
        .groupBy("home_state")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("guests"),
            F.count("recency_days").cast("bigint").alias("visitors"),
            F.count_if(F.col("recency_days") >= inactive_days).cast("bigint").alias("inactive_visitors"),
        )
        .withColumn("inactive_share_pct", ratio_pct(F.col("inactive_visitors"), F.col("visitors"), 1))
    )


def ticket_price_realisation(visits: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per ticket product: visits, visits with known spend, mean clean spend and spend per list price.

    Spend is summed per ticket id before the name lookup.  ``spend_to_price``
    is mean spend divided by the base price (NULL without a price or spend),
    rounded half away from zero to 3 places.
    """
    per_id = visits.groupBy("ticket_type_id").agg(
        F.count(F.lit(1)).alias("v"), F.count("spend_cents_clean").alias("k"), F.sum("spend_cents_clean").alias("s")
    )
    t = checked_broadcast(tickets.select("ticket_type_id", "ticket_type_name", "base_price_cents"))
    return per_id.join(t, "ticket_type_id", "inner").select(
        "ticket_type_id",
        "ticket_type_name",
        "base_price_cents",
        F.col("v").cast("bigint").alias("visits"),
        F.col("k").cast("bigint").alias("priced_visits"),
        rounded_ratio(F.col("s"), F.col("k"), 2).alias("avg_spend_cents"),
        rounded_ratio(F.col("s"), F.col("k") * F.col("base_price_cents"), 3).alias("spend_to_price"),
    )


def ride_wait_by_weekday_hour(rides: DataFrame, visits: DataFrame) -> DataFrame:
    """Rides and median known queue wait per attraction, weekday of the visit and hour of the ride.

    Rides are first counted per (visit, attraction, hour, wait): a very
    common visit id (a placeholder) shrinks to a few rows before the join
    with visits.  The median is Spark's exact ``percentile`` weighted by
    those counts, whose state per group is one entry per distinct wait.
    Rides of NULL or unknown visits drop out; rides without a known wait
    count as rides but not in the median.
    """
    per_visit = rides.groupBy(
        "visit_id", "attraction_id", clock_hour(F.col("ride_time")).alias("ride_hour"),
        F.when(F.col("wait_minutes") >= 0, F.col("wait_minutes")).alias("wait"),
    ).agg(F.count(F.lit(1)).alias("n"))
    days = visits.where(F.col("visit_id").isNotNull()).select("visit_id", day_name_col(F.col("visit_date")).alias("weekday"))
    return (
        per_visit.join(days, "visit_id", "inner")
        .groupBy("attraction_id", "weekday", "ride_hour")
        .agg(
            F.sum("n").cast("bigint").alias("rides"),
            F.percentile(F.col("wait"), 0.5, F.col("n")).cast("double").alias("median_wait"),
        )
    )


def guest_cohort_retention(visits: DataFrame) -> DataFrame:
    """Retention by first-visit month: per cohort and month since the first visit, active guests, visits, spend.

    Visits are first summed per (guest, month), so a guest with very many
    visits (a walk-up placeholder) is a few dozen rows when it meets the
    per-guest first month.  Visits without a guest or a date are left out;
    ``cohort_guests`` is the size of the cohort, repeated on each of its rows.
    """
    month = F.trunc(F.col("visit_date"), "month")
    per_month = (
        visits.where(F.col("guest_id").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("guest_id", month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("v"),
            F.sum(F.coalesce(F.col("spend_cents_clean"), F.lit(0))).alias("s"),
        )
    )
    first = per_month.groupBy("guest_id").agg(F.min("month").alias("cohort_month"))
    active = (
        per_month.join(first, "guest_id")
        .withColumn("months_since_first", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since_first")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("active_guests"),
            F.sum("v").cast("bigint").alias("visits"),
            F.sum("s").cast("bigint").alias("spend_cents"),
        )
    )
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_guests"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_first", "cohort_guests", "active_guests", "visits", "spend_cents"
    )


def promo_code_uplift(visits: DataFrame) -> DataFrame:
    """Mean clean spend of each promotion code against like-for-like visits without a code.

    Visits are compared within strata of (weekday of the visit, ticket id),
    NULLs forming their own stratum, so a code used mostly on busy Saturdays
    or with dear tickets is not credited for that.  The baseline of a code is
    the no-code mean spend of each stratum weighted by the code's own priced
    visits in it (direct standardisation); code visits in a stratum that has
    no priced no-code visit are left out of the comparison
    (``matched_visits`` counts the rest).

    One aggregation over (code, weekday, ticket) is combined map-side, so a
    code (or the NULL code) held by most visits is a handful of rows at the
    shuffle; everything after it is a few rows per code and stratum.
    """
    spend = F.col("spend_cents_clean")
    cells = (
        visits.withColumn("weekday", day_name_col(F.col("visit_date")))
        .groupBy("promotion_code", "weekday", "ticket_type_id")
        .agg(
            F.count(F.lit(1)).alias("v"),
            F.count(spend).alias("k"),
            F.sum(spend).alias("s"),
        )
    )
    # The no-code cell of each stratum is put beside its coded cells by a window over the
    # aggregated cells (a few rows per stratum), so the visits are scanned once.
    stratum = Window.partitionBy("weekday", "ticket_type_id")
    no_code = F.col("promotion_code").isNull()
    paired = (
        cells.withColumn("k0", F.max(F.when(no_code, F.col("k"))).over(stratum))
        .withColumn("s0", F.max(F.when(no_code, F.col("s"))).over(stratum))
        .where(~no_code)
    )
    matched = (F.col("k0") > 0) & (F.col("k") > 0)
    per_code = paired.groupBy("promotion_code").agg(
        F.sum("v").cast("bigint").alias("visits"),
        F.sum("k").cast("bigint").alias("priced_visits"),
        F.sum(F.when(matched, F.col("k"))).alias("km"),
        F.sum(F.when(matched, F.col("s"))).alias("sm"),
        F.sum(F.when(matched, F.col("k") * F.col("s0").cast("double") / F.col("k0"))).alias("expected"),
    )
    km = F.coalesce(F.col("km"), F.lit(0)).cast("bigint")
    avg = rounded_ratio(F.col("sm"), km, 2)
    base = F.when(km > 0, F.col("expected") / km)
    return per_code.select(
        "promotion_code",
        "visits",
        "priced_visits",
        km.alias("matched_visits"),
        avg.alias("avg_spend_cents"),
        F.round(base, 2).alias("baseline_spend_cents"),
        F.round(F.when(km > 0, (F.col("sm") - F.col("expected")) / km), 2).alias("uplift_cents"),
        F.round(F.when(F.col("expected") > 0, F.lit(100.0) * (F.col("sm") - F.col("expected")) / F.col("expected")), 1)
        .alias("uplift_pct"),
    )


def return_gap_by_ticket(visits: DataFrame, tickets: DataFrame, **scan_opts) -> DataFrame:
    """Days since the same guest's previous visit, per ticket name of the later visit.

    Each guest's visits are ordered by date (NULL first), then visit id, with
    the skew-safe ``group_scan``; visits without a guest are left out.
    ``return_visits`` counts visits that have an earlier visit of the same
    guest, ``known_gaps`` those where both dates are known.  The mean is
    rounded half away from zero to 2 places; the median interpolates between
    the two middle gaps.  Gaps are counted per (ticket id, gap) before the
    median, so it runs over distinct gap values with their counts and no
    group's gaps are ever held whole; NULL and unknown tickets form one group.
    """
    base = visits.where(F.col("guest_id").isNotNull()).select("visit_id", "guest_id", "visit_date", "ticket_type_id")
    scanned = group_scan(base, "guest_id", VISIT_ORDER, lag_cols=["visit_date"], row_number=True, **scan_opts)
    cells = (
        scanned.where(F.col("group_row_number") > 1)
        .withColumn("gap", F.datediff(F.col("visit_date"), F.col("prev_visit_date")))
        .groupBy("ticket_type_id", "gap")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = F.col("gap").isNotNull()
    per_name = dimension_lookup(cells, tickets, "ticket_type_id", ["ticket_type_name"]).groupBy("ticket_type_name").agg(
        F.sum("n").cast("bigint").alias("return_visits"),
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).cast("bigint").alias("known_gaps"),
        F.sum(F.col("gap") * F.col("n")).alias("s"),
        F.percentile(F.col("gap"), 0.5, F.col("n")).cast("double").alias("median_gap_days"),
    )
    return per_name.select(
        "ticket_type_name",
        "return_visits",
        "known_gaps",
        rounded_ratio(F.col("s"), F.col("known_gaps"), 2).alias("avg_gap_days"),
        "median_gap_days",
    )


def attraction_wait_trend(rides: DataFrame, visits: DataFrame) -> DataFrame:
    """Rides, known waits and median known wait per attraction and week of the visit (Monday start).

    As in ``ride_wait_by_weekday_hour``, rides are first counted per (visit,
    attraction, wait), so a very common visit id shrinks before the join with
    visits, and the median is the exact ``percentile`` weighted by those
    counts.  Rides of NULL or unknown visits drop out; undated visits form a
    NULL week; waits below 0 are unknown.
    """
    wait = F.when(F.col("wait_minutes") >= 0, F.col("wait_minutes"))
    per_visit = rides.groupBy("visit_id", "attraction_id", wait.alias("wait")).agg(F.count(F.lit(1)).alias("n"))
    weeks = visits.where(F.col("visit_id").isNotNull()).select(
        "visit_id", F.trunc(F.col("visit_date"), "week").alias("week_start")
    )
    return (
        per_visit.join(weeks, "visit_id", "inner")
        .groupBy("attraction_id", "week_start")
        .agg(
            F.sum("n").cast("bigint").alias("rides"),
            F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("known_waits"),
            F.percentile(F.col("wait"), 0.5, F.col("n")).cast("double").alias("median_wait"),
        )
    )
