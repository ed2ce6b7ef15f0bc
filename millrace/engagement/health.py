"""Account health metrics: usage and support signals joined to MRR and subsequent account outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    col,
    count,
    count_if,
    lit,
    unix_date,
    when,
)

from millrace.functions.dates import date_literal, truncate_to_month
from millrace.functions.measures import is_true, or_zero, total
from millrace.models.intermediate import ACCOUNT_MONTH, paying_months, read_mrr_steps
from millrace.models.marts import join_usage_to_accounts
from millrace.models.staging import StagingTables
from millrace.operators.frames import explode_variants, stack
from millrace.operators.skew import salted_join
from millrace.registry import job
from millrace.storage.catalog import Warehouse
from millrace.window import DEFAULT_WINDOW, ReportingWindow, shift_month


def _next_month_outcome() -> Column:
    mrr, next_mrr = col("mrr"), col("next_mrr")
    return (
        when(next_mrr == 0, "churn")
        .when(next_mrr < mrr, "contraction")
        .when(next_mrr > mrr, "expansion")
        .when(next_mrr == mrr, "retained")
    )


def _monthly_tickets(tickets: DataFrame) -> DataFrame:
    return tickets.groupBy(
        "account_id", truncate_to_month("submitted_at").alias("month_date")
    ).agg(
        count("*").alias("ticket_count"),
        count_if("escalation_flag").alias("escalated_count"),
        avg("satisfaction_score").alias("avg_satisfaction_score"),
    )


def _monthly_usage(
    usage: DataFrame, subscriptions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Aggregate usage per account and month, with the previous month's events as `prior_usage_events`."""
    in_range = usage.filter(
        col("usage_date").between(date_literal(first_day), date_literal(last_day))
    )
    account_usage = join_usage_to_accounts(
        in_range,
        subscriptions,
        ["month_date"],
        events="usage_count",
        errors="error_count",
    )
    totals = account_usage.groupBy(*ACCOUNT_MONTH).agg(
        total("events").alias("events"), total("errors").alias("errors")
    )
    current_month = {
        "month_date": col("month_date"),
        "usage_events": col("events"),
        "usage_errors": col("errors"),
    }
    next_month = {
        "month_date": add_months("month_date", 1),
        "prior_usage_events": col("events"),
    }
    sums = [
        F.sum(name).alias(name)
        for name in ("usage_events", "prior_usage_events", "usage_errors")
    ]
    return (
        totals.select("account_id", explode_variants(current_month, next_month))
        .groupBy(*ACCOUNT_MONTH)
        .agg(*sums)
    )


def account_health(
    mrr_steps: DataFrame,
    subscriptions: DataFrame,
    usage: DataFrame,
    tickets: DataFrame,
    window: ReportingWindow,
) -> DataFrame:
    """Return health metrics per paying account and month.

    The outcome is null for the last month of the window because it is not yet known.
    """
    monthly_usage = _monthly_usage(
        usage, subscriptions, shift_month(window.first_month, -1), window.last_day
    )
    monthly_tickets = _monthly_tickets(tickets)
    account_months = (
        paying_months(mrr_steps)
        .join(monthly_usage, ACCOUNT_MONTH, "left")
        .join(monthly_tickets, ACCOUNT_MONTH, "left")
    )
    count_cols = (
        "usage_events",
        "prior_usage_events",
        "usage_errors",
        "ticket_count",
        "escalated_count",
    )
    return account_months.select(
        *ACCOUNT_MONTH,
        "mrr",
        *(or_zero(name).alias(name) for name in count_cols),
        "avg_satisfaction_score",
        _next_month_outcome().alias("next_month_outcome"),
    )


@job
def account_health_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Write customer health score inputs: usage, support and next-month outcome per paying account and month."""
    staging = StagingTables(spark, data_dir)
    mrr_steps = read_mrr_steps(spark, data_dir, window)
    health = account_health(
        mrr_steps, staging.subscriptions, staging.usage, staging.tickets, window
    )
    return Warehouse(spark, output_dir).replace_table(
        "marts", "account_health_monthly", health
    )


def outcomes_by_support_load(mrr_steps: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute next-month outcome rates for paying account-months, grouped by ticket volume and escalation status."""
    ticket_count = or_zero("ticket_count")
    band = (
        when(ticket_count == 0, "none")
        .when(ticket_count == 1, "one")
        .when(ticket_count < 5, "few")
        .otherwise("many")
    )
    account_months = (
        paying_months(mrr_steps)
        .filter(col("next_mrr").isNotNull())
        .withColumn("outcome", _next_month_outcome())
    )
    rates = [
        avg((col("outcome") == outcome).cast("int")).alias(f"{outcome}_rate")
        for outcome in ("churn", "contraction", "expansion")
    ]
    return (
        account_months.join(_monthly_tickets(tickets), ACCOUNT_MONTH, "left")
        .groupBy(
            band.alias("ticket_band"),
            is_true(col("escalated_count") > 0).alias("escalated"),
        )
        .agg(count("*").alias("account_months"), *rates)
    )


@job
def support_load_by_movement(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Relate an account's support load in one month to its churn, contraction or expansion in the next."""
    return outcomes_by_support_load(
        read_mrr_steps(spark, data_dir, window), StagingTables(spark, data_dir).tickets
    )


def usage_leading_up_to(
    churn_events: DataFrame, usage: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Compute usage in the two 30-day periods before each churn event, and the days since last use.

    Events with a null id, account or date are dropped. Usage and events are unioned and aggregated to one row per
    account and day, which avoids joining events to individual usage rows.
    """
    events = churn_events.select("churn_event_id", "account_id", "churn_date").dropna()
    account_lookup = subscriptions.select("subscription_id", "account_id")
    churned_accounts = events.select("account_id").distinct()
    churned_lookup = salted_join(
        account_lookup, churned_accounts, ["account_id"], "left_semi"
    )
    account_usage = join_usage_to_accounts(
        usage.dropna(subset="usage_date"),
        churned_lookup,
        ["usage_date"],
        uses="nvl(usage_count, 0)",
    )
    event_days = events.select(
        "account_id", col("churn_date").alias("day"), lit(True).alias("has_event")
    )
    account_days = (
        stack([account_usage.withColumnRenamed("usage_date", "day"), event_days])
        .groupBy("account_id", "day")
        .agg(F.sum("uses").alias("uses"), bool_or("has_event").alias("has_event"))
    )

    account_window = Window.partitionBy("account_id").orderBy("day_no")
    last_30 = account_window.rangeBetween(-30, -1)
    previous_30 = account_window.rangeBetween(-60, -31)
    active_day = when(col("uses").isNotNull(), col("day_no"))
    last_active_day = F.max(active_day).over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    trailing_usage = account_days.withColumn("day_no", unix_date("day")).select(
        "account_id",
        col("day").alias("churn_date"),
        "has_event",
        or_zero(F.sum("uses").over(last_30)).alias("usage_last_30_days"),
        or_zero(F.sum("uses").over(previous_30)).alias("usage_previous_30_days"),
        count("uses").over(last_30).alias("active_days_last_30"),
        (col("day_no") - last_active_day).alias("days_since_last_use"),
    )
    joined = salted_join(
        events,
        trailing_usage.filter("has_event").drop("has_event"),
        ["account_id", "churn_date"],
    )
    return joined.select(
        "churn_event_id", *(name for name in joined.columns if name != "churn_event_id")
    )


@job
def usage_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report an account's product usage trend in the weeks before each churn event."""
    staging = StagingTables(spark, data_dir)
    return usage_leading_up_to(
        staging.churn_events, staging.usage, staging.subscriptions
    )
