"""Feature adoption, rolling active account counts and feature co-occurrence."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    shiftleft,
)

from millrace.functions.dates import date_literal, truncate_to_month
from millrace.functions.measures import safe_divide, total
from millrace.models.marts import USAGE_TOTALS, join_usage_to_accounts
from millrace.models.staging import StagingTables
from millrace.operators.calendar import build_date_spine, zero_fill_totals
from millrace.operators.cooccurrence import count_shared_owners
from millrace.operators.frames import explode_variants
from millrace.operators.skew import preaggregated_join
from millrace.registry import job
from millrace.storage.folders import materialize
from millrace.window import DEFAULT_WINDOW, ReportingWindow

# An activity window must not exceed the block size. Two blocks fit in the 64 bits of a bigint.
ACTIVITY_WINDOW_DAYS = (1, 7, 28)
_BLOCK_DAYS = 32

_ADOPTION_METRICS = {
    "usage_events": "usage_count",
    "beta_usage_events": USAGE_TOTALS["beta_usage_events"],
    "errors": "error_count",
}


def feature_adoption(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute account counts, first-time accounts, share of active accounts and error rate per feature and month.

    Both join inputs are plain scans, so Spark handles skewed subscription keys automatically. After aggregation, each
    account has at most one row per feature and month, all in one partition. Window functions then flag its first month
    with each feature, and one feature per month so that the account is counted as active exactly once.
    """
    valid_usage = usage.dropna(subset=["usage_date", "feature_name"]).withColumn(
        "month_date", truncate_to_month("usage_date")
    )
    first_month = F.min("month_date").over(
        Window.partitionBy("account_id", "feature_name")
    )
    first_feature = F.min("feature_name").over(
        Window.partitionBy("account_id", "month_date")
    )
    flags = {
        "is_new": col("month_date") == first_month,
        "counts_account": col("feature_name") == first_feature,
    }
    feature_months = (
        valid_usage.join(
            subscriptions.select("subscription_id", "account_id"), "subscription_id"
        )
        .groupBy("account_id", "feature_name", "month_date")
        .agg(
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in _ADOPTION_METRICS.items()
            )
        )
        .repartition("account_id")
        .withColumns(flags)
        .groupBy("feature_name", "month_date")
        .agg(
            count("*").alias("using_accounts"),
            count_if("is_new").alias("first_time_accounts"),
            count_if("counts_account").alias("counted_accounts"),
            *(total(name).alias(name) for name in _ADOPTION_METRICS),
        )
    )
    # Each month's window partition has only one row per feature at this point.
    active_account_count = F.sum("counted_accounts").over(
        Window.partitionBy("month_date")
    )
    return feature_months.select(
        "feature_name",
        "month_date",
        "using_accounts",
        "first_time_accounts",
        safe_divide("using_accounts", active_account_count).alias("adoption_rate"),
        "usage_events",
        "beta_usage_events",
        safe_divide("errors", "usage_events").alias("errors_per_use"),
    )


@job
def feature_adoption_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's reach, first-time users, beta usage and error rate by month."""
    staging = StagingTables(spark, data_dir)
    return feature_adoption(staging.usage, staging.subscriptions)


def activity_bitmaps(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Build a bitmap of active `days` per account and 32-day `block`.

    The high 32 bits hold the current block and the low 32 bits hold the previous one.
    """
    day_bits = usage.selectExpr(
        "subscription_id",
        f"int(floor(unix_date(usage_date) / {_BLOCK_DAYS})) AS block",
        f"shiftleft(1L, pmod(unix_date(usage_date), {_BLOCK_DAYS})) AS days",
    )
    account_lookup = subscriptions.select("subscription_id", "account_id")
    current_block = {"block": col("block"), "days": shiftleft("days", _BLOCK_DAYS)}
    next_block = {"block": col("block") + 1, "days": col("days")}
    return (
        preaggregated_join(
            day_bits, account_lookup, "subscription_id", ["days"], bit_or
        )
        .select("account_id", explode_variants(current_block, next_block))
        .groupBy("account_id", "block")
        .agg(bit_or("days").alias("days"))
    )


def active_accounts(
    usage: DataFrame, subscriptions: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Compute exact daily counts of distinct active accounts for each trailing window in `ACTIVITY_WINDOW_DAYS`.

    One bitmap per account covers a given day and its lookback period, so counting bitmaps gives a distinct count.
    """

    def is_active_within(n_days: int) -> Column:
        return F.expr(
            f"(shiftright(days, {_BLOCK_DAYS} + day - {n_days - 1}) & {2**n_days - 1}) <> 0"
        )

    max_days = max(ACTIVITY_WINDOW_DAYS)
    bounds = (
        date_literal(window.first_month - timedelta(max_days - 1)),
        date_literal(window.last_day),
    )
    counts = (
        activity_bitmaps(
            usage.filter(col("usage_date").between(*bounds)), subscriptions
        )
        .withColumn("day", explode(sequence(lit(0), lit(_BLOCK_DAYS - 1))))
        .groupBy(
            date_from_unix_date(col("block") * _BLOCK_DAYS + col("day")).alias(
                "day_date"
            )
        )
        .agg(
            *(
                count_if(is_active_within(n_days)).alias(f"active_{n_days}d")
                for n_days in ACTIVITY_WINDOW_DAYS
            )
        )
    )
    spine = build_date_spine(usage.sparkSession, window.first_month, window.last_day)
    return zero_fill_totals(spine, counts).withColumn(
        "stickiness", safe_divide("active_1d", f"active_{max_days}d")
    )


@job
def rolling_active_accounts(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count the accounts that are active on each day and in the trailing 7 and 28 days."""
    staging = StagingTables(spark, data_dir)
    return active_accounts(staging.usage, staging.subscriptions, window)


def feature_pairs(
    usage: DataFrame, subscriptions: DataFrame, min_accounts: int
) -> DataFrame:
    """Return the feature pairs that have at least `min_accounts` accounts in common.

    A `lift` above 1 means the features co-occur more often than expected by chance.
    """
    account_usage = join_usage_to_accounts(
        usage.dropna(subset="feature_name"), subscriptions, ["feature_name"]
    )
    account_features = materialize(account_usage.distinct())
    account_count = account_features.select("account_id").distinct().count()
    reach = (
        account_features.groupBy("feature_name")
        .count()
        .filter(col("count") >= min_accounts)
    )
    pairs = count_shared_owners(
        account_features.join(reach, "feature_name", "left_semi"),
        "account_id",
        "feature_name",
    )
    pairs = pairs.toDF("feature_a", "feature_b", "accounts_both").filter(
        col("accounts_both") >= min_accounts
    )
    for side in "ab":
        pairs = pairs.join(
            reach.toDF(f"feature_{side}", f"accounts_{side}"), f"feature_{side}"
        )
    lift = safe_divide("accounts_both", "accounts_a") * safe_divide(
        lit(account_count), "accounts_b"
    )
    return pairs.select(
        "feature_a",
        "feature_b",
        "accounts_a",
        "accounts_b",
        "accounts_both",
        lift.alias("lift"),
    )


@job
def feature_pair_affinity(
    spark: SparkSession, data_dir: str, min_accounts: int = 5
) -> DataFrame:
    """Find the features that the same accounts use together, for packaging and upselling."""
    staging = StagingTables(spark, data_dir)
    return feature_pairs(staging.usage, staging.subscriptions, min_accounts)
