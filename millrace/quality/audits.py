"""Audits that list the records causing data quality issues so they can be fixed at the source."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    date_diff,
    explode,
    lit,
    struct,
    when,
)

from millrace.functions.dates import truncate_to_month
from millrace.functions.measures import is_true
from millrace.models.marts import CHURN_CONTEXT_COLUMNS, CURRENT_PLAN_COLUMNS
from millrace.models.staging import StagingTables
from millrace.operators.frames import stack
from millrace.operators.skew import salted_join
from millrace.quality.record_rules import PARENTS, VALUE_RULES
from millrace.quality.rules import TOLERANCE
from millrace.registry import job
from millrace.sources.parquet import read_raw_tables, read_table
from millrace.sources.schemas import USAGE_EVENT_KEY

# Subscriptions that match on all of these columns are duplicates of the same contract.
CONTRACT_COLUMNS = (
    "account_id",
    "start_date",
    "end_date",
    "plan_tier",
    "seats",
    "mrr_amount",
    "is_trial",
)


def find_subscription_issues(subscriptions: DataFrame) -> DataFrame:
    """Return one row per subscription and `problem`. Duplicates reference the original in `first_subscription_id`."""
    checks = {
        "no_start": col("start_date").isNull(),
        "ends_before_start": col("end_date") < col("start_date"),
        "no_amount": col("mrr_amount").isNull() & ~is_true("is_trial"),
        "arr_mismatch": F.abs(col("arr_amount") - col("mrr_amount") * 12) > TOLERANCE,
    }
    issues = array_compact(
        array(*(when(condition, issue) for issue, condition in checks.items()))
    )
    invalid = subscriptions.select(
        "subscription_id", explode(issues).alias("problem"), "account_id", "mrr_amount"
    )

    contracts = subscriptions.select(
        "subscription_id", struct(*CONTRACT_COLUMNS).alias("terms")
    )
    duplicate_terms = (
        contracts.groupBy("terms")
        .agg(
            F.min("subscription_id").alias("first_subscription_id"),
            count("*").alias("entries"),
        )
        .filter("entries > 1")
    )
    duplicates = salted_join(contracts, duplicate_terms, ["terms"]).filter(
        "subscription_id > first_subscription_id"
    )
    detail_cols = ("terms.account_id", "terms.mrr_amount", "first_subscription_id")
    return stack(
        [
            invalid,
            duplicates.select(
                "subscription_id", lit("entered_twice").alias("problem"), *detail_cols
            ),
        ]
    )


@job
def check_subscription_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions that pass the standard tests but silently drop or double-count revenue."""
    return find_subscription_issues(StagingTables(spark, data_dir).subscriptions)


def find_duplicate_usage_ids(usage: DataFrame) -> DataFrame:
    """Return duplicate usage IDs with their `kind`: repeat (same event), collision (all distinct events) or both."""
    events = usage.groupBy(*USAGE_EVENT_KEY).count()
    id_counts = events.groupBy("usage_id").agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_events")
    )
    event_count = col("distinct_events")
    kind = (
        when(event_count == 1, "repeat")
        .when(event_count == col("row_count"), "collision")
        .otherwise("both")
    )
    return id_counts.filter("row_count > 1").withColumn("kind", kind)


@job
def check_usage_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate usage IDs, distinguishing ID collisions from redelivered events."""
    return find_duplicate_usage_ids(StagingTables(spark, data_dir).usage)


def find_missing_references(
    child: DataFrame, parent: DataFrame, column: str
) -> DataFrame:
    """Return each null or unmatched foreign key in `column` as `missing_id`, with its `row_count` in the child."""
    key_counts = child.groupBy(column).agg(count("*").alias("row_count"))
    unmatched = key_counts.join(parent.select(column), column, "left_anti")
    return unmatched.select(
        col(column).alias("missing_id"), lit(column).alias("column_name"), "row_count"
    )


@job
def check_missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null and orphaned foreign keys that would drop revenue or usage, or leave tickets without account data."""
    raw = read_raw_tables(spark, data_dir)
    return stack(
        find_missing_references(raw[child], raw[parent], column).select(
            lit(child).alias("child_table"), "*"
        )
        for child, (parent, column) in PARENTS.items()
    )


def find_invalid_values(table: str, df: DataFrame) -> DataFrame:
    """Return one row per raw record and violated value rule, with `bad_value` cast to string."""
    return stack(
        rule.violations(df).select(
            lit(table).alias("table_name"),
            lit(rule.column_name).alias("column_name"),
            df[0].alias("record_id"),
            col(rule.column_name).cast("string").alias("bad_value"),
        )
        for rule in VALUE_RULES[table]
    )


@job
def check_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records with an invalid plan tier, billing frequency or priority, or a negative MRR amount."""
    return stack(
        find_invalid_values(table, read_table(spark, data_dir, table))
        for table in VALUE_RULES
    )


def find_latest_record_ties(
    df: DataFrame,
    date_col: str,
    value_cols: Iterable[str],
    period: Sequence[Column] = (),
) -> DataFrame:
    """Return accounts with multiple rows on their latest `date_col`, and whether those rows differ in `value_cols`.

    `period` takes expressions over `tied_date`; if given, the latest date is computed per account and period.
    """
    values = struct(*value_cols)
    daily_counts = (
        df.dropna(subset=["account_id", date_col])
        .groupBy("account_id", col(date_col).alias("tied_date"))
        .agg(
            count("*").alias("tied_rows"),
            (F.min(values) != F.max(values)).alias("values_differ"),
        )
    )
    latest_date = F.max("tied_date").over(Window.partitionBy("account_id", *period))
    return (
        daily_counts.withColumn("latest", latest_date)
        .filter("tied_date = latest AND tied_rows > 1")
        .drop("latest")
    )


@job
def check_ambiguous_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ties that affect the current plan or monthly churn context, and report whether the tied rows conflict."""
    staged = StagingTables(spark, data_dir)
    monthly = [truncate_to_month("tied_date")]
    ties_by_selection = {
        "latest_subscription": find_latest_record_ties(
            staged.subscriptions, "start_date", CURRENT_PLAN_COLUMNS
        ),
        "monthly_churn_event": find_latest_record_ties(
            staged.churn_events, "churn_date", CHURN_CONTEXT_COLUMNS, monthly
        ),
    }
    return stack(
        ties.select(lit(selection).alias("pick"), "*")
        for selection, ties in ties_by_selection.items()
    )


def find_usage_outside_term(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return subscriptions with usage before their start or after their end. A row matching both counts as early."""
    dated_usage = usage.filter(col("usage_date").isNotNull()).select(
        "subscription_id", "usage_date"
    )
    terms = subscriptions.select(
        "subscription_id", "account_id", "start_date", "end_date"
    )
    is_early = is_true(col("usage_date") < col("start_date"))
    is_late = ~is_early & (col("usage_date") > col("end_date"))
    return (
        salted_join(dated_usage, terms, ["subscription_id"])
        .groupBy("subscription_id", "account_id")
        .agg(
            count_if(is_early).alias("early_rows"),
            count_if(is_late).alias("late_rows"),
            count("*").alias("dated_rows"),
            F.max(when(is_late, date_diff("usage_date", "end_date"))).alias(
                "max_days_late"
            ),
        )
        .filter("early_rows + late_rows > 0")
    )


@job
def check_usage_outside_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usage outside the subscription term, which indicates unbilled service or incorrect dates."""
    staged = StagingTables(spark, data_dir)
    return find_usage_outside_term(staged.usage, staged.subscriptions)
