"""Drill-downs into waterfall buckets: top accounts, churn reasons and upgrade flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    lit,
    row_number,
    when,
)

from millrace.functions.dates import truncate_to_month
from millrace.functions.measures import is_true, sum_money, safe_divide
from millrace.models.intermediate import (
    ACCOUNT_MONTH,
    BUCKETS,
    is_active,
    month_spine,
    read_mrr_steps,
)
from millrace.models.marts import get_latest_churn_context
from millrace.models.staging import StagingTables
from millrace.operators.calendar import zero_fill_totals
from millrace.operators.frames import explode_variants, stack
from millrace.registry import job
from millrace.window import DEFAULT_WINDOW, ReportingWindow


def find_top_movers(steps: DataFrame, accounts: DataFrame, top: int) -> DataFrame:
    """Return the `top` accounts by absolute MRR change per month and bucket, with their share of the bucket total.

    Ties are broken by lowest account ID. Spark applies the rank limit in each task before the shuffle, so no task
    processes a whole bucket.
    """
    bucket_keys = ["month_date", "movement_type"]
    movements = steps.filter(col("movement_type").isin(*BUCKETS)).select(
        *bucket_keys, "account_id", "mrr_delta"
    )
    bucket_totals = movements.groupBy(*bucket_keys).agg(
        F.sum("mrr_delta").alias("bucket_mrr")
    )
    rank_window = Window.partitionBy(*bucket_keys).orderBy(
        F.abs("mrr_delta").desc(), "account_id"
    )
    top_movers = movements.withColumn("rank_no", row_number().over(rank_window)).filter(
        col("rank_no") <= top
    )
    share = safe_divide("mrr_delta", "bucket_mrr").alias("bucket_share")
    enriched_movers = top_movers.join(bucket_totals, bucket_keys).join(
        accounts, "account_id"
    )
    return enriched_movers.select(
        *bucket_keys, "rank_no", "account_id", "account_name", "mrr_delta", share
    )


@job
def top_mrr_movers(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    top: int = 10,
) -> DataFrame:
    """List the accounts with the largest MRR changes in each month and bucket."""
    return find_top_movers(
        read_mrr_steps(spark, data_dir, window),
        StagingTables(spark, data_dir).accounts,
        top,
    )


def aggregate_churn_by_reason(steps: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Aggregate churn by the reason on each account's latest event that month. `has_event` is false if none exists."""
    churn_context = get_latest_churn_context(churn_events).withColumn(
        "has_event", lit(True)
    )
    churns = steps.filter(col("movement_type") == "churn").join(
        churn_context, ACCOUNT_MONTH, "left"
    )
    return churns.groupBy(
        "month_date", is_true("has_event").alias("has_event"), "reason_code"
    ).agg(
        count("*").alias("account_count"),
        sum_money("mrr_delta").alias("churned_mrr"),
        sum_money("refund_amount_usd").alias("refunded_usd"),
    )


@job
def churned_mrr_by_reason(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Break down monthly churned MRR by logged reason, including churn with no logged event."""
    return aggregate_churn_by_reason(
        read_mrr_steps(spark, data_dir, window),
        StagingTables(spark, data_dir).churn_events,
    )


def aggregate_expansion_by_cause(
    steps: DataFrame, subscriptions: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Aggregate expansion MRR by cause: a flagged upgrade, an unflagged start or no new subscription that month."""
    subscription_starts = (
        subscriptions.filter(is_active(window) & ~is_true("is_trial"))
        .groupBy("account_id", truncate_to_month("start_date").alias("month_date"))
        .agg(bool_or(is_true("upgrade_flag")).alias("is_flagged"))
    )
    cause = when(col("is_flagged"), "flagged_upgrade").when(
        ~col("is_flagged"), "unflagged_start"
    )
    expansions = steps.filter(col("movement_type") == "expansion").join(
        subscription_starts, ACCOUNT_MONTH, "left"
    )
    return expansions.groupBy(
        "month_date", cause.otherwise("other").alias("cause")
    ).agg(
        count("*").alias("account_count"), sum_money("mrr_delta").alias("expansion_mrr")
    )


@job
def expansion_versus_upgrade_flags(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Report how much expansion coincides with a flagged upgrade. Additional contracts can add MRR without a flag."""
    return aggregate_expansion_by_cause(
        read_mrr_steps(spark, data_dir, window),
        StagingTables(spark, data_dir).subscriptions,
        window,
    )


def compute_churn_log_coverage(
    steps: DataFrame,
    accounts: DataFrame,
    churn_events: DataFrame,
    window: ReportingWindow,
) -> DataFrame:
    """Count each month's churned accounts by when their event was logged, and accounts with an event but no churn.

    A subscription still contributes MRR in the month it ends, so its event often comes a month before revenue drops.
    To match them, each churn is also flagged in the previous month and each event in the following month.
    """
    month = col("month_date")
    churns = steps.filter(col("movement_type") == "churn").select(
        "account_id",
        explode_variants(
            {"month_date": month, "churns": 1},
            {"month_date": add_months(month, -1), "churns_next": 1},
        ),
    )
    event_months = churn_events.select(
        "account_id", truncate_to_month("churn_date").alias("month_date")
    ).distinct()
    events = event_months.join(accounts, "account_id", "left_semi").select(
        "account_id",
        explode_variants(
            {"month_date": month, "logged": 1},
            {"month_date": add_months(month, 1), "logged_before": 1},
        ),
    )
    flag_cols = ("churns", "churns_next", "logged", "logged_before")
    flags = (
        stack([churns, events])
        .groupBy(*ACCOUNT_MONTH)
        .agg(*(is_true(F.max(c) == 1).alias(c) for c in flag_cols))
    )
    churned, churns_next_month, logged, logged_prior_month = map(col, flag_cols)
    counts = flags.groupBy("month_date").agg(
        count_if(churned).alias("churned_accounts"),
        count_if(churned & logged).alias("logged_same_month"),
        count_if(churned & ~logged & logged_prior_month).alias("logged_month_before"),
        count_if(churned & ~logged & ~logged_prior_month).alias("unlogged"),
        count_if(logged & ~churned & ~churns_next_month).alias("logged_without_churn"),
    )
    return zero_fill_totals(month_spine(steps.sparkSession, window), counts)


@job
def churn_event_coverage(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Reconcile MRR-derived churn with the churn event log, which is sparse and often a month ahead."""
    staging = StagingTables(spark, data_dir)
    return compute_churn_log_coverage(
        read_mrr_steps(spark, data_dir, window),
        staging.accounts,
        staging.churn_events,
        window,
    )
