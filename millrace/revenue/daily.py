"""Day-level subscription metrics that complement the monthly waterfall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_diff,
    dayofmonth,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from millrace.functions.dates import date_literal
from millrace.functions.measures import is_true, to_money, sum_money, or_zero
from millrace.models.intermediate import active_months, is_active
from millrace.models.staging import StagingTables
from millrace.operators.calendar import (
    build_date_spine,
    running_total,
    zero_fill_totals,
)
from millrace.operators.intervals import compute_daily_deltas
from millrace.operators.skew import salted_join
from millrace.registry import job
from millrace.window import DEFAULT_WINDOW, ReportingWindow


def compute_daily_mrr(
    accounts: DataFrame, subscriptions: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Compute daily MRR, active subscriptions and paying accounts, excluding trials and unknown accounts."""
    first_day = date_literal(window.first_month)
    last_day = date_literal(window.last_day)
    amount = or_zero("mrr_amount")
    terms = subscriptions.filter(is_active(window) & ~is_true("is_trial"))
    terms = terms.withColumn("start_date", greatest("start_date", first_day))
    measures = {
        "mrr": amount,
        "active_subscriptions": lit(1),
        "paid": (amount > 0).cast("int"),
    }
    deltas = compute_daily_deltas(terms, "account_id", measures).filter(
        col("day_date") <= last_day
    )
    matched_deltas = deltas.join(accounts, "account_id", "left_semi")

    paid_count = col("paid_now")
    paying_account_delta = (paid_count > 0).cast("int") - (
        paid_count - col("paid") > 0
    ).cast("int")
    totals = (
        matched_deltas.withColumn(
            "paid_now", running_total("paid", "day_date", "account_id")
        )
        .groupBy("day_date")
        .agg(
            F.sum("mrr").alias("mrr"),
            F.sum("active_subscriptions").alias("active_subscriptions"),
            F.sum(paying_account_delta).alias("paying_accounts"),
        )
    )
    return zero_fill_totals(
        build_date_spine(accounts.sparkSession, window.first_month, window.last_day),
        totals,
    ).select(
        "day_date",
        to_money(running_total("mrr", "day_date")).alias("mrr"),
        *(
            running_total(name, "day_date").alias(name)
            for name in ("active_subscriptions", "paying_accounts")
        ),
    )


@job
def daily_mrr(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Report MRR, active subscriptions and paying accounts for every day."""
    staging = StagingTables(spark, data_dir)
    return compute_daily_mrr(staging.accounts, staging.subscriptions, window)


def compute_prorated_revenue(
    accounts: DataFrame, subscriptions: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Compute whole-month MRR and revenue prorated by active days, per month and billing frequency.

    Prorated revenue is rounded to cents per subscription and month, as it would be on an invoice.
    """
    terms = subscriptions.filter(is_active(window) & ~is_true("is_trial")).select(
        "account_id",
        "start_date",
        "end_date",
        "billing_frequency",
        or_zero("mrr_amount").alias("price"),
    )
    month_end = F.last_day("month_date")
    covered_days = (
        date_diff(least("end_date", month_end), greatest("start_date", "month_date"))
        + 1
    )
    months = active_months(
        salted_join(terms, accounts.select("account_id"), ["account_id"], "left_semi"),
        window,
    )
    coverage = months.withColumns(
        {
            "covered_days": greatest(covered_days, lit(0)),
            "month_days": dayofmonth(month_end),
        }
    )
    is_partial = col("covered_days") < col("month_days")
    prorated_amount = F.round(col("price") * col("covered_days") / col("month_days"), 2)
    return coverage.groupBy("month_date", "billing_frequency").agg(
        sum_money("price").alias("whole_month_mrr"),
        sum_money(when(is_partial, prorated_amount).otherwise(col("price"))).alias(
            "earned_revenue"
        ),
        count_if(is_partial).alias("partial_subscriptions"),
    )


@job
def prorated_revenue(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare the waterfall's whole-month revenue with prorated revenue, by billing frequency."""
    staging = StagingTables(spark, data_dir)
    return compute_prorated_revenue(staging.accounts, staging.subscriptions, window)


def compute_peak_concurrency(subscriptions: DataFrame) -> DataFrame:
    """Return each account's peak number of concurrent subscriptions and the first day it was reached."""
    deltas = compute_daily_deltas(subscriptions, "account_id", {"change": lit(1)})
    active_counts = deltas.withColumn(
        "open", running_total("change", "day_date", "account_id")
    )
    return active_counts.groupBy("account_id").agg(
        F.sum("started").alias("subscription_count"),
        F.max("open").alias("peak_concurrent"),
        min_by("day_date", struct(-col("open"), "day_date")).alias("peak_first_day"),
    )


@job
def peak_concurrent_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent subscriptions per account. Account MRR assumes overlapping subscriptions are additive."""
    return compute_peak_concurrency(StagingTables(spark, data_dir).subscriptions)
