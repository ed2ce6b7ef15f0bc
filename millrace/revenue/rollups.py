"""Rollups of the monthly waterfall: by segment, by quarter and year, over a dynamic window and as KPIs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, max_by, min_by, trunc, when

from millrace.functions.measures import to_money, sum_money, safe_divide
from millrace.models.intermediate import mrr_steps, read_mrr_steps
from millrace.models.marts import (
    BRIDGE_AMOUNTS,
    BUCKET_AMOUNTS,
    SEGMENT_COLUMNS,
    monthly_waterfall,
)
from millrace.models.staging import StagingTables
from millrace.operators.calendar import in_order
from millrace.registry import job
from millrace.window import DEFAULT_WINDOW, ReportingWindow, shift_month

DEFAULT_RUN_DATE = date(2025, 3, 10)

_PERIODS = ["quarter", "year"]


def build_segment_waterfall(
    steps: DataFrame, accounts: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Build a waterfall per `dimension` and `segment`. Values are not normalized, and null is its own segment."""
    segmented = steps.join(
        accounts.select("account_id", *SEGMENT_COLUMNS), "account_id"
    )
    by_dimension = segmented.unpivot(
        steps.columns, SEGMENT_COLUMNS, "dimension", "segment"
    )
    group_cols = ["dimension", "segment"]
    return monthly_waterfall(by_dimension, window, group_cols).select(
        *group_cols, "month_date", *BRIDGE_AMOUNTS
    )


@job
def waterfall_by_segment(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Slice the monthly waterfall by industry, country, signup tier and referral source."""
    return build_segment_waterfall(
        read_mrr_steps(spark, data_dir, window),
        StagingTables(spark, data_dir).accounts,
        window,
    )


def build_period_waterfall(steps: DataFrame, window: ReportingWindow) -> DataFrame:
    """Build the waterfall for each calendar quarter and year. Movements keep their monthly classification.

    Only an account's first churn in each period is flagged, so `churned_accounts` is a distinct count.
    """
    is_churn = col("movement_type") == "churn"
    preceding_window = in_order("month_date", "account_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_churn = F.max(when(is_churn, col("month_date"))).over(preceding_window)
    first_churn_flags = {
        period: is_churn
        & ~trunc(previous_churn, period).eqNullSafe(trunc("month_date", period))
        for period in _PERIODS
    }
    waterfall = monthly_waterfall(
        steps.withColumns(first_churn_flags), window, flags=_PERIODS
    )
    return (
        waterfall.unpivot(
            ["month_date", *BRIDGE_AMOUNTS], _PERIODS, "period_type", "first_churns"
        )
        .groupBy(
            "period_type", expr("trunc(month_date, period_type)").alias("period_start")
        )
        .agg(
            min_by("beginning_mrr", "month_date").alias("beginning_mrr"),
            *(sum_money(name).alias(name) for name in BUCKET_AMOUNTS),
            max_by("ending_mrr", "month_date").alias("ending_mrr"),
            F.sum("first_churns").alias("churned_accounts"),
        )
    )


@job
def quarterly_and_annual_waterfall(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Roll the monthly waterfall up to calendar quarters and years for board reporting."""
    return build_period_waterfall(read_mrr_steps(spark, data_dir, window), window)


def infer_reporting_window(
    accounts: DataFrame, run_date: date
) -> ReportingWindow | None:
    """Return the window from the first signup month through the last full month before `run_date`, or None if empty."""
    first_signup = accounts.agg(F.min("signup_date")).first()[0]
    if first_signup is None or first_signup >= run_date.replace(day=1):
        return None
    return ReportingWindow(first_signup, shift_month(run_date, -1))


@job
def dynamic_window_waterfall(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the monthly waterfall from the first signup through the last full month before the run."""
    staging = StagingTables(spark, data_dir)
    accounts = staging.accounts
    window = infer_reporting_window(accounts, run_date)
    if window is None:
        accounts = accounts.filter(lit(False))
        window = ReportingWindow(run_date, run_date)
    waterfall = monthly_waterfall(
        mrr_steps(accounts, staging.subscriptions, window), window
    )
    return waterfall.select("month_date", *BRIDGE_AMOUNTS)


def compute_revenue_kpis(waterfall: DataFrame) -> DataFrame:
    """Compute monthly subscription KPIs from a `monthly_waterfall`. Ratios are null when the denominator is zero."""

    def lag_one_month(col_name: str) -> Column:
        return lag(col_name).over(in_order("month_date"))

    gains = col("new_mrr") + col("expansion_mrr") + col("reactivation_mrr")
    losses = -(col("churned_mrr") + col("contraction_mrr"))
    return waterfall.withColumnRenamed(
        "ending_active_account_count", "paying_accounts"
    ).select(
        "month_date",
        to_money(col("ending_mrr") * 12).alias("annual_run_rate"),
        "paying_accounts",
        safe_divide("ending_mrr", "paying_accounts").alias("mrr_per_account"),
        safe_divide("churned_account_count", lag_one_month("paying_accounts")).alias(
            "logo_churn_rate"
        ),
        safe_divide(losses, "beginning_mrr").alias("gross_churn_rate"),
        safe_divide(gains, losses).alias("quick_ratio"),
    )


@job
def revenue_kpis_monthly(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Report run rate, revenue per account, logo churn, gross revenue churn and the quick ratio for each month."""
    return compute_revenue_kpis(
        monthly_waterfall(read_mrr_steps(spark, data_dir, window), window)
    )
