"""Contract-level revenue reports: renewal rates, deferred revenue, and seat and price effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_sub,
    datediff,
    expr,
    greatest,
    last_day,
    least,
    lit,
    when,
)

from millrace.functions.dates import date_literal, truncate_to_month, month_diff
from millrace.functions.measures import (
    is_true,
    to_money,
    sum_money,
    or_zero,
    safe_divide,
    total,
)
from millrace.models.intermediate import (
    ACCOUNT_MONTH,
    active_months,
    active_terms,
    month_spine,
    mrr_steps,
)
from millrace.models.staging import StagingTables
from millrace.operators.calendar import running_total, zero_fill_totals
from millrace.operators.frames import explode_variants
from millrace.operators.intervals import filter_non_empty
from millrace.registry import job
from millrace.window import DEFAULT_WINDOW, ReportingWindow

MONTHS_PER_INVOICE = 12
DAYS_PER_YEAR = 365.25

# An annual subscription has completed its term if it ends within this many days of an anniversary.
GRACE_DAYS = 7


def _ends_mid_term() -> Column:
    """Flag annual subscriptions that end outside an anniversary's grace period. Non-annual ones are never mid-term."""
    term_days = datediff("end_date", "start_date") + 1
    is_anniversary = (term_days > GRACE_DAYS) & (
        (term_days + GRACE_DAYS) % DAYS_PER_YEAR <= 2 * GRACE_DAYS
    )
    return is_true(col("billing_frequency") == "annual") & ~is_anniversary


def compute_renewal_rates(
    subscriptions: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Compute the MRR due for renewal each month and how much of it the same accounts renewed the next day.

    Ending and starting MRR are compared as totals per account and day, so individual subscriptions are never matched.
    `due_mrr` is the sum of renewed, reduced and lapsed MRR and excludes `upsold_mrr`. MRR that ends mid-term is
    reported separately, and only starting MRR in excess of it counts toward renewals.
    """
    price = col("revenue_mrr_amount")
    due_mrr = col("due")
    renewal_mrr = col("taken_up")
    is_mid_term = _ends_mid_term()
    end_event = {
        "last_day": col("end_date"),
        "due_endings": (~is_mid_term).cast("int"),
        "due": when(is_mid_term, 0).otherwise(price),
        "mid_term_endings": is_mid_term.cast("int"),
        "mid_term": when(is_mid_term, price).otherwise(0),
    }
    start_event = {"last_day": date_sub("start_date", 1), "started": price}
    daily_totals = (
        filter_non_empty(subscriptions.filter(price > 0))
        .select("account_id", explode_variants(end_event, start_event))
        .filter(
            col("last_day").between(
                date_literal(window.first_month), date_literal(window.last_day)
            )
        )
        .groupBy("account_id", "last_day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in {**end_event, **start_event}
                if name != "last_day"
            )
        )
        .filter("due_endings + mid_term_endings > 0")
        .withColumn(
            "taken_up",
            when(due_mrr > 0, greatest(col("started") - col("mid_term"), lit(0))),
        )
    )
    retained_mrr = least(due_mrr, renewal_mrr)
    return daily_totals.groupBy(truncate_to_month("last_day").alias("month_date")).agg(
        F.sum("due_endings").alias("due_subscriptions"),
        sum_money(due_mrr).alias("due_mrr"),
        sum_money(retained_mrr).alias("renewed_mrr"),
        sum_money(due_mrr - retained_mrr, renewal_mrr > 0).alias("reduced_mrr"),
        sum_money(due_mrr, renewal_mrr == 0).alias("lapsed_mrr"),
        sum_money(renewal_mrr - retained_mrr).alias("upsold_mrr"),
        safe_divide(F.sum(retained_mrr), F.sum(due_mrr)).alias("renewal_rate"),
        F.sum("mid_term_endings").alias("mid_term_subscriptions"),
        sum_money("mid_term").alias("mid_term_mrr"),
    )


@job
def renewal_rates_monthly(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Report how much of the revenue that came up for renewal was renewed, reduced or lost.

    An annual contract is due only within a week of an anniversary. Mid-term changes do not affect the renewal rate.
    """
    return compute_renewal_rates(StagingTables(spark, data_dir).subscriptions, window)


def compute_deferred_revenue(
    subscriptions: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Compute monthly deferred revenue: `opening_balance + billed - recognized - released = closing_balance`.

    A paid annual subscription is invoiced a year in advance, in its first month and every twelve months after. Each
    active month recognizes one month of revenue. Any remaining balance is released when the subscription ends.
    """
    price = col("revenue_mrr_amount")
    months = active_months(
        subscriptions.filter((col("billing_frequency") == "annual") & (price > 0)),
        window,
    )
    mrr_by_remaining_term = months.groupBy(
        "month_date",
        (
            MONTHS_PER_INVOICE
            - month_diff("start_date", "month_date") % MONTHS_PER_INVOICE
        ).alias("months_left"),
        is_true(col("end_date") <= last_day("month_date")).alias("ends"),
    ).agg(F.sum(price).alias("mrr"))

    mrr = col("mrr")
    months_left = col("months_left")
    is_invoice_month = months_left == MONTHS_PER_INVOICE
    remaining_balance = mrr * (months_left - 1)
    balances = mrr_by_remaining_term.groupBy("month_date").agg(
        sum_money(mrr * months_left, ~is_invoice_month).alias("opening_balance"),
        sum_money(mrr * months_left, is_invoice_month).alias("billed"),
        sum_money(mrr).alias("recognized"),
        sum_money(remaining_balance, col("ends")).alias("released"),
        sum_money(remaining_balance, ~col("ends")).alias("closing_balance"),
    )
    return zero_fill_totals(month_spine(subscriptions.sparkSession, window), balances)


@job
def deferred_revenue_monthly(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Build the monthly deferred revenue roll-forward for annual contracts billed in advance."""
    return compute_deferred_revenue(
        StagingTables(spark, data_dir).subscriptions, window
    )


def _compute_seat_changes(
    subscriptions: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Compute `prior_seats` and `seat_change` for account-months where a paid subscription becomes active or inactive.

    `are_known` is true if every paid subscription in that month and the previous month has a non-null seat count.
    """
    seats = or_zero("seats").cast("long")
    null_flag = col("seats").isNull().cast("int")
    start_event = {
        "month_no": col("first_month_no"),
        "seats": seats,
        "unknown_entering": null_flag,
    }
    end_event = {
        "month_no": col("last_month_no") + 1,
        "seats": -seats,
        "unknown_leaving": null_flag,
    }
    deltas = (
        active_terms(subscriptions.filter(~is_true("is_trial")), window)
        .select("account_id", explode_variants(start_event, end_event))
        .groupBy("account_id", "month_no")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("seats", "unknown_entering", "unknown_leaving")
            )
        )
    )
    active_null_count = running_total(
        col("unknown_entering") - col("unknown_leaving"), "month_no", "account_id"
    )
    return deltas.select(
        "account_id",
        add_months(date_literal(window.first_month), "month_no").alias("month_date"),
        (running_total("seats", "month_no", "account_id") - col("seats")).alias(
            "prior_seats"
        ),
        col("seats").alias("seat_change"),
        (active_null_count + col("unknown_leaving") == 0).alias("are_known"),
    )


def compute_seat_and_price_effects(
    accounts: DataFrame, subscriptions: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Decompose monthly expansion and contraction into `seat_effect + price_effect + unattributed_mrr`.

    An account's seat effect is its change in paid seats times its previous price per seat, truncated to cents. The
    remainder is the price effect. If the account has no seats before or after, the whole change is attributed to
    price. If any seat count before or after is null, the whole change is unattributed.
    """
    movements = mrr_steps(accounts, subscriptions, window).filter(
        col("movement_type").isin("expansion", "contraction")
    )
    seats_known = col("are_known")
    has_seats = seats_known & expr("prior_seats > 0 AND prior_seats + seat_change > 0")
    # Subtract the remainder before dividing so the result is truncated to whole cents rather than rounded.
    numerator = col("prior_mrr") * col("seat_change")
    seat_effect = sum_money(
        (numerator - numerator % expr("prior_seats * 0.01")) / col("prior_seats"),
        has_seats,
    )
    return (
        movements.join(_compute_seat_changes(subscriptions, window), ACCOUNT_MONTH)
        .groupBy("month_date", "movement_type")
        .agg(
            count("*").alias("account_count"),
            total("seat_change", has_seats).alias("seat_change"),
            sum_money("mrr_delta").alias("mrr_delta"),
            seat_effect.alias("seat_effect"),
            to_money(sum_money("mrr_delta", seats_known) - seat_effect).alias(
                "price_effect"
            ),
            sum_money("mrr_delta", ~seats_known).alias("unattributed_mrr"),
        )
    )


@job
def seat_and_price_bridge(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Attribute expansion and contraction MRR to changes in seat count and price per seat."""
    staging = StagingTables(spark, data_dir)
    return compute_seat_and_price_effects(
        staging.accounts, staging.subscriptions, window
    )
