"""Predict which paying accounts will churn within three months.

The history is split into quarters, the last of which ends with the scoring month. Each account has one point-in-time
snapshot per quarter, as of the quarter's last day. Earlier snapshots form the training set, and the latest are scored.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    floor,
    greatest,
    lag,
    last_day,
    lead,
    least,
    lit,
    log1p,
    to_date,
    when,
)

from millrace.functions.dates import date_literal, month_diff
from millrace.functions.measures import is_true, sum_money, or_zero, safe_divide, total
from millrace.learning.saving import save_and_reload_model
from millrace.models.intermediate import active_months, is_active
from millrace.models.marts import join_usage_to_accounts
from millrace.models.staging import StagingTables
from millrace.operators.calendar import in_order, running_total
from millrace.registry import job
from millrace.storage.catalog import Warehouse
from millrace.storage.folders import materialize
from millrace.window import DEFAULT_WINDOW, ReportingWindow, shift_month

HORIZON_MONTHS = 3
DEFAULT_SCORING_MONTH = date(2024, 9, 1)

# Age at which an annual subscription is considered up for renewal.
RENEWAL_NEAR_AFTER_DAYS = 300

# Churn probability used when there is no training data.
FALLBACK_PROBABILITY = 0.5

_SNAPSHOT_KEYS = ["account_id", "quarters_ago"]


def _quarters_ago(date_col: str, history: ReportingWindow) -> Column:
    return floor(
        month_diff(date_col, date_literal(history.last_month)) / HORIZON_MONTHS
    ).cast("int")


def _snapshot_day(history: ReportingWindow) -> Column:
    return last_day(
        add_months(
            date_literal(history.last_month), -HORIZON_MONTHS * col("quarters_ago")
        )
    )


def _aggregate_billing(subscriptions: DataFrame, history: ReportingWindow) -> DataFrame:
    """Aggregate the subscriptions active in each quarter's last month. Those ending after that month count as open."""
    month_end = last_day("month_date")
    is_open = ~is_true(col("end_date") <= month_end)
    age_days = date_diff(month_end, "start_date")
    is_annual = col("billing_frequency") == "annual"
    subscription_months = active_months(
        subscriptions.filter(~is_true("is_trial")), history
    )
    return (
        subscription_months.withColumn(
            "quarters_ago", _quarters_ago("month_date", history)
        )
        .filter(month_end == _snapshot_day(history))
        .groupBy(*_SNAPSHOT_KEYS)
        .agg(
            sum_money("mrr_amount").alias("mrr"),
            count_if(is_open).alias("open"),
            count_if(is_open & is_annual & (age_days < RENEWAL_NEAR_AFTER_DAYS)).alias(
                "locked_in"
            ),
            count_if(is_open & is_annual & (age_days >= RENEWAL_NEAR_AFTER_DAYS)).alias(
                "up_for_renewal"
            ),
            count_if(is_open & col("auto_renew_flag")).alias("renewing"),
            count_if("upgrade_flag").alias("upgrades"),
            count_if("downgrade_flag").alias("downgrades"),
            F.min(age_days).alias("days_since_start"),
        )
    )


def _aggregate_usage(
    usage: DataFrame, subscriptions: DataFrame, history: ReportingWindow
) -> DataFrame:
    """Aggregate usage per account and quarter for subscriptions that started by the end of `history`."""
    cutoff = date_literal(history.last_day)
    started_subscriptions = subscriptions.filter(col("start_date") <= cutoff)
    usage_in_window = usage.filter(
        col("usage_date").between(date_literal(history.first_month), cutoff)
    )
    measures = {
        "sessions": "1",
        "late_sessions": "int(date_diff(last_day(usage_date), usage_date) < 10)",
        "uses": "usage_count",
        "errors": "error_count",
    }
    months_ago = month_diff("month_date", _snapshot_day(history))
    return (
        join_usage_to_accounts(
            usage_in_window, started_subscriptions, ["month_date"], **measures
        )
        .withColumn("quarters_ago", _quarters_ago("month_date", history))
        .withColumn("months_ago", months_ago)
        .groupBy(*_SNAPSHOT_KEYS)
        .agg(
            F.sum("sessions").alias("sessions"),
            total("sessions", col("months_ago") == 0).alias("recent_sessions"),
            total("late_sessions", col("months_ago") == 0).alias(
                "sessions_in_last_days"
            ),
            F.min("months_ago").alias("idle_months"),
            safe_divide(total("errors"), total("uses")).alias("error_rate"),
        )
    )


def _aggregate_tickets(tickets: DataFrame, history: ReportingWindow) -> DataFrame:
    """Aggregate tickets per account and quarter. Satisfaction only includes tickets closed by the quarter's end."""
    was_closed = to_date("closed_at") <= _snapshot_day(history)
    return (
        tickets.withColumn("quarters_ago", _quarters_ago("submitted_at", history))
        .filter(col("quarters_ago") >= 0)
        .groupBy(*_SNAPSHOT_KEYS)
        .agg(
            count("*").alias("tickets"),
            count_if("escalation_flag").alias("escalations"),
            avg(when(was_closed, col("satisfaction_score"))).alias("satisfaction"),
        )
    )


def _feature_columns() -> list[Column]:
    def log_transform(name: str) -> Column:
        return log1p(or_zero(name))

    def is_positive(name: str) -> Column:
        return or_zero(name) > 0

    def clip(name: str, low: float, high: float, default: float) -> Column:
        return greatest(least(coalesce(name, lit(default)), lit(high)), lit(low))

    return [
        *map(
            is_positive,
            (
                "open",
                "locked_in",
                "up_for_renewal",
                "renewing",
                "upgrades",
                "downgrades",
                "sessions",
            ),
        ),
        *map(
            log_transform,
            (
                "mrr",
                "open",
                "days_since_start",
                "sessions",
                "recent_sessions",
                "tickets",
                "escalations",
            ),
        ),
        log_transform("sessions_in_last_days"),
        coalesce("idle_months", lit(HORIZON_MONTHS)),
        clip("error_rate", 0, 1, default=0),
        clip("satisfaction", 1, 5, default=3),
        is_true("paid_before"),
    ]


def account_snapshots(
    accounts: DataFrame,
    subscriptions: DataFrame,
    usage: DataFrame,
    tickets: DataFrame,
    history: ReportingWindow,
) -> DataFrame:
    """Build `features` and the next-quarter churn label `lost` for each paying account and quarter.

    No data after the last day of `history` is used, so `lost` is null for the last quarter.
    """
    account_window = in_order("quarters_ago", "account_id")
    quarters_ago = col("quarters_ago")
    paying = (
        _aggregate_billing(subscriptions, history)
        .filter(col("mrr") > 0)
        .join(accounts, "account_id", "left_semi")
    )
    adjacent_quarter_flags = {
        "lost": when(
            quarters_ago > 0,
            ~is_true(lag(quarters_ago).over(account_window) == quarters_ago - 1),
        ),
        "paid_before": lead(quarters_ago).over(account_window) == quarters_ago + 1,
    }
    snapshots = (
        paying.withColumns(adjacent_quarter_flags)
        .join(_aggregate_usage(usage, subscriptions, history), _SNAPSHOT_KEYS, "left")
        .join(_aggregate_tickets(tickets, history), _SNAPSHOT_KEYS, "left")
    )
    features = array(*(feature.cast("double") for feature in _feature_columns()))
    return snapshots.select("account_id", "mrr", "lost", features.alias("features"))


def score_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Train and save a logistic regression on the labelled snapshots, then score the unlabelled ones."""
    vectors = snapshots.withColumn("features", array_to_vector(col("features")))
    training_df = vectors.filter(col("lost").isNotNull())
    scoring_df = vectors.filter(col("lost").isNull())
    if training_df.isEmpty():
        return scoring_df.select(
            "account_id", "mrr", lit(FALLBACK_PROBABILITY).alias("churn_probability")
        )
    estimator = LogisticRegression(regParam=0.002, maxIter=30, tol=1e-4)
    model = save_and_reload_model(
        warehouse,
        "churn_risk",
        estimator.fit(training_df.withColumn("label", col("lost").cast("int"))),
    )
    probability = vector_to_array(col("probability"))
    return model.transform(scoring_df).select(
        "account_id", "mrr", (1 - probability[0]).alias("churn_probability")
    )


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Return one row with calibration metrics and ROC AUC. AUC uses probabilities rounded to four decimal places."""
    score_bins = scored.groupBy(F.round("churn_probability", 4).alias("level")).agg(
        count_if("lost").cast("double").alias("lost"),
        count_if(~col("lost")).cast("double").alias("kept"),
        F.sum("churn_probability").alias("expected"),
    )
    negatives_below = running_total("kept", "level") - col("kept") / 2
    account_count = F.sum(col("lost") + col("kept"))
    return score_bins.withColumn("outranked", negatives_below).agg(
        or_zero(account_count).cast("long").alias("accounts"),
        safe_divide(
            F.sum(col("lost") * col("outranked")), F.sum("lost") * F.sum("kept")
        ).alias("area_under_roc"),
        safe_divide(F.sum("expected"), account_count).alias("mean_probability"),
        safe_divide(F.sum("lost"), account_count).alias("share_lost"),
    )


@job
def churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date = DEFAULT_WINDOW.first_month,
    scoring_month: date = DEFAULT_SCORING_MONTH,
) -> DataFrame:
    """Predict which paying accounts will churn within three months from revenue, usage and support history.

    Scores only use data available at the end of `scoring_month`. `lost` is the actual outcome, and
    `reports.churn_risk_quality` evaluates the scores against it.
    """
    warehouse = Warehouse(spark, output_dir)
    staging = StagingTables(spark, data_dir)
    subscriptions = staging.subscriptions
    history = ReportingWindow(first_month, scoring_month)
    snapshots = materialize(
        account_snapshots(
            staging.accounts, subscriptions, staging.usage, staging.tickets, history
        )
    )

    outcome_month = shift_month(scoring_month, HORIZON_MONTHS)
    active_at_outcome = subscriptions.filter(
        is_active(ReportingWindow(outcome_month, outcome_month))
    )
    outcomes = active_at_outcome.groupBy("account_id").agg(
        F.sum("revenue_mrr_amount").alias("later_mrr")
    )
    scored = score_snapshots(warehouse, snapshots).join(outcomes, "account_id", "left")
    scores = scored.select(
        "account_id",
        "mrr",
        (or_zero("later_mrr") <= 0).alias("lost"),
        "churn_probability",
    )
    stored = warehouse.replace_table("predictions", "churn_risk", scores)
    warehouse.replace_report("churn_risk_quality", evaluate_scores(stored))
    return stored
