"""Subscription lifecycle reports: trial conversions, plan tier migrations and renewal chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from millrace.functions.dates import date_literal, truncate_to_month
from millrace.functions.measures import (
    is_true,
    accepted_or_default,
    or_zero,
    safe_divide,
)
from millrace.models.intermediate import ACCOUNT_MONTH, active_months
from millrace.models.staging import StagingTables
from millrace.operators.calendar import in_order
from millrace.operators.chains import resolve_chain_roots
from millrace.operators.frames import explode_variants
from millrace.operators.latest import get_top_row_per_key
from millrace.operators.skew import salted_join
from millrace.registry import job
from millrace.sources.schemas import PLAN_TIERS
from millrace.window import DEFAULT_WINDOW, ReportingWindow

NO_TIER, OTHER_TIER = "none", "other"


def compute_trial_conversions(
    accounts: DataFrame, subscriptions: DataFrame, within_days: int
) -> DataFrame:
    """Count accounts that convert to paid up to `within_days` days after their first trial starts, by trial month."""
    subscription_starts = (
        subscriptions.filter(col("start_date").isNotNull())
        .groupBy("account_id", "start_date")
        .agg(
            bool_or("is_trial").alias("has_trial"),
            bool_or(col("revenue_mrr_amount") > 0).alias("has_paid"),
        )
    )
    trial_start = F.min(when(col("has_trial"), col("start_date"))).over(
        Window.partitionBy("account_id")
    )
    days = date_diff("start_date", "trial_start")
    trials = (
        subscription_starts.withColumn("trial_start", trial_start)
        .filter(col("trial_start").isNotNull())
        .groupBy("account_id", "trial_start")
        .agg(
            F.min(when(col("has_paid") & days.between(0, within_days), days)).alias(
                "days_to_convert"
            )
        )
    )
    return (
        trials.join(accounts, "account_id")
        .groupBy(
            truncate_to_month("trial_start").alias("trial_month"), "referral_source"
        )
        .agg(
            count("*").alias("trial_accounts"),
            count("days_to_convert").alias("converted_accounts"),
            safe_divide(count("days_to_convert"), count("*")).alias("conversion_rate"),
            avg("days_to_convert").alias("avg_days_to_convert"),
        )
    )


@job
def trial_conversion(
    spark: SparkSession, data_dir: str, within_days: int = 60
) -> DataFrame:
    """Report the trial-to-paid conversion rate and time to convert, by month and referral source."""
    staging = StagingTables(spark, data_dir)
    return compute_trial_conversions(
        staging.accounts, staging.subscriptions, within_days
    )


def compute_tier_migrations(
    accounts: DataFrame, subscriptions: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Count accounts by previous and current month's tier, using each account's highest-MRR subscription."""
    months = active_months(subscriptions.filter(col("revenue_mrr_amount") > 0), window)
    order_cols = ["mrr_amount", "subscription_id"]
    tier = accepted_or_default("plan_tier", PLAN_TIERS, OTHER_TIER)
    candidates = months.select(*ACCOUNT_MONTH, *order_cols, tier.alias("tier"))
    account_tiers = get_top_row_per_key(candidates, ACCOUNT_MONTH, order_cols).join(
        accounts, "account_id", "left_semi"
    )

    month = col("month_date")
    account_window = in_order("month_date", "account_id")
    has_previous_month = lag(month).over(account_window) == add_months(month, -1)
    has_next_month = lead(month).over(account_window) == add_months(month, 1)
    tier_history = account_tiers.select(
        "month_date",
        "tier",
        when(has_previous_month, lag("tier").over(account_window))
        .otherwise(NO_TIER)
        .alias("previous_tier"),
        when(~is_true(has_next_month), add_months(month, 1)).alias("departure_month"),
    )
    transitions = tier_history.select(
        explode_variants(
            {
                "month_date": month,
                "from_tier": col("previous_tier"),
                "to_tier": col("tier"),
            },
            {
                "month_date": col("departure_month"),
                "from_tier": col("tier"),
                "to_tier": lit(NO_TIER),
            },
        )
    )
    in_window = transitions.filter(
        (month > date_literal(window.first_month))
        & (month <= date_literal(window.last_month))
    )
    return in_window.groupBy("month_date", "from_tier", "to_tier").agg(
        count("*").alias("account_count")
    )


@job
def plan_tier_migration(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count month-over-month plan tier transitions, including accounts that start or stop paying."""
    staging = StagingTables(spark, data_dir)
    return compute_tier_migrations(staging.accounts, staging.subscriptions, window)


def link_renewals(subscriptions: DataFrame) -> DataFrame:
    """Link each subscription to its predecessor and the root of its renewal chain.

    The predecessor is the account's subscription that ends the day before this one starts, with ties broken by
    highest ID. At most one subscription per account and end date can therefore be a predecessor.
    """
    links = (
        subscriptions.filter(col("start_date") <= col("end_date"))
        .groupBy("account_id", date_add("end_date", 1).alias("next_start_date"))
        .agg(
            F.max("subscription_id").alias("link_id"),
            max_by("start_date", "subscription_id").alias("start_date"),
        )
    )
    predecessors = resolve_chain_roots(links, "account_id").withColumnRenamed(
        "next_start_date", "start_date"
    )
    subscription_starts = subscriptions.select(
        "subscription_id", "account_id", "start_date"
    )
    return salted_join(
        subscription_starts, predecessors, ["account_id", "start_date"], "left"
    ).select(
        "subscription_id",
        "account_id",
        col("link_id").alias("predecessor_id"),
        coalesce("root_id", "subscription_id").alias("root_id"),
        or_zero("chain_length").alias("depth"),
        coalesce("root_start_date", "start_date").alias("contract_start"),
    )


@job
def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subscriptions into contracts by tracing renewals, upgrades and downgrades to the original subscription."""
    return link_renewals(StagingTables(spark, data_dir).subscriptions)
