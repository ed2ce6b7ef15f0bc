"""Approximate usage metrics. Each task builds fixed-size sketches of its rows, and only the sketches are shuffled."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from millrace.functions.dates import truncate_to_month
from millrace.models.marts import join_usage_to_accounts
from millrace.models.staging import StagingTables
from millrace.registry import job
from millrace.storage.catalog import Warehouse

# 2**13 HyperLogLog registers: a standard error of 1.2% in at most 8 KB.
HLL_PRECISION = 13

# A percentile's rank error is at most the group's row count divided by this value.
PERCENTILE_ACCURACY = 1000
DURATION_PERCENTILES = {"p50_secs": 0.5, "p90_secs": 0.9, "p99_secs": 0.99}

# Indexed by Spark's grouping id for a cube over feature and month.
_GROUP_LEVELS = ["feature_month", "feature", "month", "total"]


def reach_sketches(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute `usage_rows` and a HyperLogLog sketch of `accounts` per feature and month."""
    valid_usage = usage.dropna(subset=["usage_date", "feature_name"])
    account_usage = join_usage_to_accounts(
        valid_usage, subscriptions, ["feature_name", "month_date"], usage_rows="1"
    )
    return account_usage.groupBy("feature_name", "month_date").agg(
        F.sum("usage_rows").alias("usage_rows"),
        hll_sketch_agg("account_id", HLL_PRECISION).alias("accounts"),
    )


def roll_up_reach(sketches: DataFrame) -> DataFrame:
    """Merge `reach_sketches` to estimate distinct accounts per feature-month, per feature, per month and overall."""
    rollups = sketches.cube("feature_name", "month_date").agg(
        lit(_GROUP_LEVELS)[grouping_id().cast("int")].alias("group_level"),
        F.sum("usage_rows").alias("usage_rows"),
        hll_union_agg("accounts").alias("accounts"),
    )
    # An unmerged sketch's estimate depends on input order. Union the sketch with itself to remove that
    # dependence, so that duplicate rows and different partitionings give the same estimate.
    estimate = hll_sketch_estimate(hll_union("accounts", "accounts"))
    return rollups.select(
        "group_level",
        "feature_name",
        "month_date",
        "usage_rows",
        estimate.alias("approx_accounts"),
    )


@job
def approx_feature_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct accounts by feature and month, with roll-ups, from stored, mergeable sketches."""
    staging = StagingTables(spark, data_dir)
    sketches = reach_sketches(staging.usage, staging.subscriptions)
    return roll_up_reach(
        Warehouse(spark, output_dir).replace_table(
            "sketches", "feature_reach", sketches
        )
    )


def duration_percentiles(usage: DataFrame) -> DataFrame:
    """Count non-null durations and estimate `DURATION_PERCENTILES` per feature. Each estimate is an observed value."""
    estimates = percentile_approx(
        "usage_duration_secs", list(DURATION_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentile_cols = [
        estimates[index].alias(name) for index, name in enumerate(DURATION_PERCENTILES)
    ]
    valid_usage = usage.dropna(subset="usage_duration_secs")
    return valid_usage.groupBy("feature_name").agg(
        count("*").alias("row_count"), *percentile_cols
    )


@job
def approx_usage_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail usage durations per feature, robust to outliers from timers that never stopped."""
    return duration_percentiles(StagingTables(spark, data_dir).usage)


def heavy_hitter_subscriptions(usage: DataFrame, share: float) -> DataFrame:
    """Return every subscription with at least `share` of a month's usage rows, and none with under half of `share`.

    A frequent-items sketch with n counters has an error below 3.5/n of the row count, here a quarter of `share`.
    """
    candidates = expr(
        f"approx_top_k(subscription_id, {ceil(2 / share)}, {ceil(14 / share)})"
    )
    monthly_top_k = (
        usage.dropna(subset=["subscription_id", "usage_date"])
        .groupBy(truncate_to_month("usage_date").alias("month_date"))
        .agg(count("*").alias("month_rows"), candidates.alias("candidates"))
    )
    counts = monthly_top_k.select(
        "month_date",
        inline("candidates").alias("subscription_id", "approx_rows"),
        "month_rows",
    )
    return counts.filter(col("approx_rows") >= 0.75 * share * col("month_rows"))


@job
def approx_heavy_subscriptions(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the subscriptions that produce an outsized share of each month's usage rows, with estimated counts."""
    return heavy_hitter_subscriptions(StagingTables(spark, data_dir).usage, share)
