"""DataFrame transformations for the five marts. `millrace.plans` tests and writes the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lag,
    map_from_entries,
    posexplode_outer,
    struct,
    try_element_at,
    when,
)

from millrace.functions.dates import date_literal, truncate_to_month
from millrace.functions.measures import to_money, or_zero
from millrace.models.intermediate import ACCOUNT_MONTH, BUCKETS
from millrace.operators.calendar import fill_missing_months, in_order, running_total
from millrace.operators.frames import explode_variants
from millrace.operators.latest import get_top_row_per_key
from millrace.operators.skew import salted_join, preaggregated_join
from millrace.window import ReportingWindow

BUCKET_AMOUNTS = [f"{bucket}_mrr" for bucket in BUCKETS.values()]
BUCKET_COUNTS = [f"{bucket}_account_count" for bucket in BUCKETS.values()]
BRIDGE_AMOUNTS = ["beginning_mrr", *BUCKET_AMOUNTS, "ending_mrr"]
WATERFALL_COLUMNS = [
    "month_date",
    "beginning_mrr",
    *BUCKET_AMOUNTS,
    *BUCKET_COUNTS,
    "ending_active_account_count",
    "net_new_mrr",
    "ending_mrr",
]
MOVEMENT_COLUMNS = ["prior_mrr", "current_mrr", "mrr_delta", "movement_type"]

# Account attributes used to segment the waterfall.
SEGMENT_COLUMNS = ["industry", "country", "signup_plan_tier", "referral_source"]

# Source-to-output column mappings for an account's latest subscription and a month's latest churn event.
CURRENT_PLAN_COLUMNS = {
    name: f"current_{name}" for name in ("plan_tier", "seats", "billing_frequency")
}
CHURN_CONTEXT_COLUMNS = {
    "reason_code": "churn_reason_code",
    "refund_amount_usd": "churn_refund_amount_usd",
    "preceding_upgrade_flag": "churn_preceded_by_upgrade",
    "preceding_downgrade_flag": "churn_preceded_by_downgrade",
}

# Maps each usage mart measure to the row-level SQL expression it sums.
USAGE_TOTALS = {
    "total_usage_events": "usage_count",
    "total_usage_duration_secs": "usage_duration_secs",
    "total_errors": "error_count",
    "beta_usage_events": "IF(is_beta_feature, usage_count, 0)",
}


def get_current_plans(
    subscriptions: DataFrame, terms: Sequence[str] = tuple(CURRENT_PLAN_COLUMNS)
) -> DataFrame:
    """Return the `terms` columns of each account's most recently started subscription, even if ended or a trial."""
    order_cols = ["start_date", "subscription_id"]
    latest = get_top_row_per_key(
        subscriptions.select("account_id", *order_cols, *terms),
        ["account_id"],
        order_cols,
    )
    return latest.drop(*order_cols).withColumnsRenamed(CURRENT_PLAN_COLUMNS)


def get_latest_churn_context(churn_events: DataFrame) -> DataFrame:
    """Return the latest churn event's details per account and `month_date`, breaking ties by highest event ID."""
    order_cols = ["churn_date", "churn_event_id"]
    valid_events = churn_events.filter(
        col("account_id").isNotNull() & col("churn_date").isNotNull()
    )
    events = valid_events.select(
        "account_id",
        truncate_to_month("churn_date").alias("month_date"),
        *order_cols,
        *CHURN_CONTEXT_COLUMNS,
    )
    return get_top_row_per_key(events, ACCOUNT_MONTH, order_cols).drop(*order_cols)


def account_dimension(
    accounts: DataFrame,
    subscriptions: DataFrame,
    churn_events: DataFrame,
    tickets: DataFrame,
) -> DataFrame:
    """Enrich every account with its current plan and its churn and support metrics.

    Each input is first aggregated to one row per account, so the joins avoid skew and share one partitioning.
    """
    churn_metrics = churn_events.groupBy("account_id").agg(
        count("*").alias("churn_event_count"),
        F.max("churn_date").alias("most_recent_churn_date"),
        F.sum("refund_amount_usd").alias("total_refunded_usd"),
    )
    support_metrics = tickets.groupBy("account_id").agg(
        count("*").alias("ticket_count"),
        count_if("escalation_flag").alias("escalated_ticket_count"),
        avg("satisfaction_score").alias("avg_satisfaction_score"),
    )
    for details in (get_current_plans(subscriptions), churn_metrics, support_metrics):
        accounts = accounts.join(details, "account_id", "left")
    counts = {
        name: or_zero(name)
        for name in ("churn_event_count", "ticket_count", "escalated_ticket_count")
    }
    return accounts.withColumns(
        {**counts, "total_refunded_usd": to_money(or_zero("total_refunded_usd"))}
    )


def account_waterfall(
    changes: DataFrame, accounts: DataFrame, churn_events: DataFrame
) -> DataFrame:
    """Enrich account-month `changes` with segments and that month's latest churn event, regardless of movement type.

    Each account's churn context is stored in a map keyed by month. The join key is then just `account_id`, by
    which `changes` is already partitioned, so the large side is not shuffled again.
    """
    map_entry = struct("month_date", struct(*CHURN_CONTEXT_COLUMNS))
    churn_by_account = (
        get_latest_churn_context(churn_events)
        .groupBy("account_id")
        .agg(collect_list(map_entry).alias("entries"))
    )
    account_details = accounts.join(churn_by_account, "account_id", "left").select(
        "account_id", *SEGMENT_COLUMNS, map_from_entries("entries").alias("events")
    )
    event = try_element_at("events", "month_date")
    churn_cols = [
        event[name].alias(alias) for name, alias in CHURN_CONTEXT_COLUMNS.items()
    ]
    enriched = changes.join(account_details, "account_id", "left")
    return enriched.select(
        *ACCOUNT_MONTH, *SEGMENT_COLUMNS, *MOVEMENT_COLUMNS, *churn_cols
    )


def _bucket_totals() -> list[Column]:
    """Build the aggregate expressions for `BUCKET_AMOUNTS`, `BUCKET_COUNTS` and `net_new_mrr`."""
    filters = [f"FILTER (WHERE movement_type = '{movement}')" for movement in BUCKETS]
    amounts = [f"nvl(sum(mrr_delta) {filter_clause}, 0)" for filter_clause in filters]
    counts = [f"count(*) {filter_clause}" for filter_clause in filters]
    named_aggs = zip(
        [*amounts, *counts, " + ".join(amounts)],
        [*BUCKET_AMOUNTS, *BUCKET_COUNTS, "net_new_mrr"],
    )
    return [F.expr(f"{aggregate} AS {name}") for aggregate, name in named_aggs]


def roll_up_waterfall(account_months: DataFrame) -> DataFrame:
    """Build the monthly waterfall from beginning to ending MRR, given one row per account and month.

    Ending MRR is summed from account balances and the buckets from their deltas, so a missing or duplicate
    row makes its month fail reconciliation.
    """
    monthly_totals = account_months.groupBy("month_date").agg(
        *_bucket_totals(),
        count_if(col("current_mrr") > 0).alias("ending_active_account_count"),
        F.sum("current_mrr").alias("ending_mrr"),
    )
    prior_ending_mrr = lag("ending_mrr", default=0).over(in_order("month_date"))
    return monthly_totals.withColumn("beginning_mrr", prior_ending_mrr).select(
        *WATERFALL_COLUMNS
    )


def monthly_waterfall(
    steps: DataFrame,
    window: ReportingWindow,
    group_cols: Sequence[str] = (),
    flags: Sequence[str] = (),
) -> DataFrame:
    """Build the monthly waterfall from the sparse `mrr_steps`, overall or per group, with a step count per flag.

    A step's MRR is added to ending MRR when the step starts and subtracted when it expires, independently of the
    next step. The buckets come from the deltas instead, so reconciliation fails if an intermediate step is missing
    or duplicated.
    """
    intervals = steps.groupBy(*group_cols, "month_date", "month_count").agg(
        *_bucket_totals(),
        *(count_if(flag).alias(flag) for flag in flags),
        F.sum("current_mrr").alias("mrr_change"),
        count_if(col("current_mrr") > 0).alias("paying_change"),
    )
    measure_cols = intervals.drop(*group_cols, "month_date", "month_count").columns
    start_deltas = {name: col(name) for name in ("month_date", *measure_cols)}
    end_deltas = {name: -col(name) for name in ("mrr_change", "paying_change")}
    totals = (
        intervals.select(
            *group_cols,
            explode_variants(
                start_deltas,
                {"month_date": add_months("month_date", "month_count"), **end_deltas},
            ),
        )
        .filter(col("month_date") <= date_literal(window.last_month))
        .groupBy(*group_cols, "month_date")
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
    )
    ending_mrr = running_total("mrr_change", "month_date", *group_cols)
    balances = {
        "beginning_mrr": ending_mrr - col("mrr_change"),
        "ending_active_account_count": running_total(
            "paying_change", "month_date", *group_cols
        ),
        "ending_mrr": ending_mrr,
    }
    waterfall = fill_missing_months(totals, group_cols, window.last_month).withColumns(
        balances
    )
    return waterfall.select(*group_cols, *WATERFALL_COLUMNS, *flags)


def ticket_facts(tickets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enrich every ticket with its account's `industry` and `current_plan_tier`; both are null if unmatched."""
    account_attrs = accounts.select("account_id", "industry", "current_plan_tier")
    leading_cols = ["ticket_id", *account_attrs.columns, "submitted_at", "closed_at"]
    remaining_cols = [name for name in tickets.columns if name not in leading_cols]
    facts = salted_join(tickets, account_attrs, ["account_id"], "left")
    return facts.select(
        *leading_cols,
        truncate_to_month("submitted_at").alias("submitted_month"),
        *remaining_cols,
    )


def join_usage_to_accounts(
    usage: DataFrame, subscriptions: DataFrame, group_cols: Sequence[str], **terms: str
) -> DataFrame:
    """Join usage to its subscription's `account_id` for aggregation, dropping rows with no matching subscription.

    `group_cols` names usage columns or `month_date`, and `terms` are SQL expressions that the caller will sum.
    Output rows may already be pre-aggregated by subscription and `group_cols`.
    """
    usage_with_month = usage.withColumn("month_date", truncate_to_month("usage_date"))
    usage_measures = usage_with_month.selectExpr(
        "subscription_id",
        *group_cols,
        *(f"{expr} AS {name}" for name, expr in terms.items()),
    )
    account_lookup = subscriptions.select("subscription_id", "account_id")
    return preaggregated_join(
        usage_measures, account_lookup, "subscription_id", list(terms)
    ).drop("subscription_id")


def monthly_feature_sets(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the distinct `features` and the `USAGE_TOTALS` for each account and month with usage.

    Usage is pre-aggregated by subscription and month to avoid hot keys in the join.
    """
    features = collect_set("feature_name").alias("features")
    subscription_sums = [
        F.expr(f"sum({expr}) AS {name}") for name, expr in USAGE_TOTALS.items()
    ]
    subscription_usage = usage.groupBy(
        "subscription_id", truncate_to_month("usage_date").alias("month_date")
    ).agg(features, *subscription_sums)
    account_usage = subscription_usage.join(
        subscriptions.select("subscription_id", "account_id"), "subscription_id"
    )
    # Explode the sets to union them, since collecting a list of sets would grow with an account's subscriptions.
    exploded = account_usage.select(
        *ACCOUNT_MONTH,
        *USAGE_TOTALS,
        posexplode_outer("features").alias("place", "feature_name"),
    )
    deduplicated_sums = [
        F.sum(when(or_zero("place") == 0, col(name))).alias(name)
        for name in USAGE_TOTALS
    ]
    return exploded.groupBy(*ACCOUNT_MONTH).agg(features, *deduplicated_sums)


def count_features(feature_sets: DataFrame) -> DataFrame:
    """Select the usage mart columns from `monthly_feature_sets`, replacing each feature set with its size."""
    return feature_sets.selectExpr(
        *ACCOUNT_MONTH,
        "bigint(size(features)) AS distinct_features_used",
        *USAGE_TOTALS,
    )


def monthly_usage(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Aggregate usage by account and month; rows with a null date are grouped under a null month."""
    return count_features(monthly_feature_sets(usage, subscriptions))
