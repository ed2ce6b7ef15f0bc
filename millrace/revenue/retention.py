"""Retention reports: year-over-year retention, cohort retention, paying spells and survival curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    first,
    lag,
    least,
    lit,
    product,
    sequence,
    when,
)

from millrace.functions.dates import date_literal, month_diff
from millrace.functions.measures import to_money, sum_money, safe_divide, total
from millrace.models.intermediate import read_mrr_steps
from millrace.models.staging import StagingTables
from millrace.operators.calendar import (
    fill_missing_months,
    in_order,
    running_total,
    so_far,
    explode_months,
)
from millrace.registry import job
from millrace.window import DEFAULT_WINDOW, ReportingWindow


def compute_yoy_retention(steps: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute retention by month and signup tier for accounts that were paying twelve months earlier."""
    since_first_payment = steps.filter(
        col("had_mrr_in_earlier_month") | (col("current_mrr") > 0)
    )
    months = explode_months(since_first_payment.join(accounts, "account_id"))
    with_base_mrr = months.withColumn(
        "base_mrr", lag("current_mrr", 12).over(in_order("month_date", "account_id"))
    )
    return (
        with_base_mrr.filter(col("base_mrr") > 0)
        .groupBy("month_date", "signup_plan_tier")
        .agg(
            count("*").alias("base_accounts"),
            sum_money("base_mrr").alias("base_mrr"),
            sum_money("current_mrr").alias("current_mrr"),
            safe_divide(F.sum("current_mrr"), F.sum("base_mrr")).alias("net_retention"),
            safe_divide(
                F.sum(least("current_mrr", "base_mrr")), F.sum("base_mrr")
            ).alias("gross_retention"),
            safe_divide(count_if(col("current_mrr") > 0), count("*")).alias(
                "logo_retention"
            ),
        )
    )


@job
def annual_revenue_retention(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Report twelve-month net, gross and logo retention by signup tier. Gross retention excludes expansion."""
    return compute_yoy_retention(
        read_mrr_steps(spark, data_dir, window), StagingTables(spark, data_dir).accounts
    )


def compute_cohort_retention(steps: DataFrame, window: ReportingWindow) -> DataFrame:
    """Compute paying accounts and MRR by first-payment cohort and `months_since`, including reactivated accounts."""
    is_paying = col("current_mrr") > 0
    is_first_payment = is_paying & ~col("had_mrr_in_earlier_month")
    cohort_month = F.min(when(is_paying, col("month_date"))).over(
        so_far("month_date", "account_id")
    )
    deltas = (
        steps.withColumn("cohort_month", cohort_month)
        .filter(col("cohort_month").isNotNull())
        .groupBy("cohort_month", "month_date")
        .agg(
            F.sum(is_paying.cast("int") - (col("prior_mrr") > 0).cast("int")).alias(
                "paying_change"
            ),
            F.sum(
                when(is_first_payment, col("current_mrr")).otherwise(col("mrr_delta"))
            ).alias("mrr_change"),
        )
    )
    cohort_window = so_far("month_date", "cohort_month")
    paying_accounts = F.sum("paying_change").over(cohort_window)
    mrr = F.sum("mrr_change").over(cohort_window)
    cohort_size = first("paying_change").over(cohort_window)
    initial_mrr = first("mrr_change").over(cohort_window)
    return fill_missing_months(deltas, ["cohort_month"], window.last_month).select(
        "cohort_month",
        month_diff("cohort_month", "month_date").alias("months_since"),
        cohort_size.alias("cohort_accounts"),
        paying_accounts.alias("paying_accounts"),
        to_money(mrr).alias("mrr"),
        safe_divide(paying_accounts, cohort_size).alias("account_retention"),
        safe_divide(mrr, initial_mrr).alias("mrr_retention"),
    )


@job
def cohort_retention(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Report monthly account and MRR retention for each cohort of newly paying accounts."""
    return compute_cohort_retention(read_mrr_steps(spark, data_dir, window), window)


def find_payment_spells(steps: DataFrame, window: ReportingWindow) -> DataFrame:
    """Group each account's consecutive months of positive MRR into spells, numbered chronologically."""
    spell_no = running_total(
        (col("prior_mrr") <= 0).cast("int"), "month_date", "account_id"
    ).cast("int")
    spells = (
        steps.filter(col("current_mrr") > 0)
        .withColumn("spell_no", spell_no)
        .groupBy("account_id", "spell_no")
        .agg(
            F.min("month_date").alias("first_month"),
            F.max(add_months("month_date", col("month_count") - 1)).alias("last_month"),
            F.sum("month_count").cast("int").alias("paid_months"),
            sum_money(col("current_mrr") * col("month_count")).alias("revenue"),
            F.max("current_mrr").alias("peak_mrr"),
        )
    )
    previous_end = lag("last_month").over(in_order("spell_no", "account_id"))
    return spells.withColumn("previous_end", previous_end).select(
        *spells.columns,
        (month_diff("previous_end", "first_month") - 1).alias("pause_months"),
        (col("last_month") == date_literal(window.last_month)).alias("is_open"),
    )


@job
def paying_spells(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """List each account's spells of consecutive paying months, their revenue and the gap before each reactivation."""
    return find_payment_spells(read_mrr_steps(spark, data_dir, window), window)


def compute_survival_curve(
    spells: DataFrame, accounts: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of first paying spells by signup tier.

    Spells still open at the end of the window are right-censored: they count as at risk but never as lost. Spells
    active in the window's first month are excluded because their true start is unknown.
    """
    first_spells = spells.filter(
        (col("spell_no") == 1) & (col("first_month") > date_literal(window.first_month))
    )
    duration_counts = (
        first_spells.join(accounts, "account_id")
        .groupBy("signup_plan_tier", "paid_months")
        .agg(count("*").alias("spells"), count_if(~col("is_open")).alias("ended"))
    )
    risk_table = (
        duration_counts.withColumn(
            "tenure_months", explode(sequence(lit(1), "paid_months"))
        )
        .groupBy("signup_plan_tier", "tenure_months")
        .agg(
            F.sum("spells").alias("at_risk"),
            total("ended", col("tenure_months") == col("paid_months")).alias("lost"),
        )
    )
    survival = product(1 - safe_divide("lost", "at_risk")).over(
        so_far("tenure_months", "signup_plan_tier")
    )
    return risk_table.withColumn("survival", survival)


@job
def account_survival_curve(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Estimate the share of newly paying accounts that still pay after each month of tenure, by signup tier."""
    spells = find_payment_spells(read_mrr_steps(spark, data_dir, window), window)
    return compute_survival_curve(
        spells, StagingTables(spark, data_dir).accounts, window
    )
