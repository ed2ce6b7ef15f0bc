"""Account lifetime value and revenue concentration."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    map_from_arrays,
    when,
)

from millrace.functions.measures import sum_money, safe_divide
from millrace.models.intermediate import paying_months, read_mrr_steps
from millrace.operators.calendar import in_order, running_total
from millrace.operators.ranks import rank_distinct_values
from millrace.registry import job
from millrace.storage.folders import materialize
from millrace.window import DEFAULT_WINDOW, ReportingWindow

REVENUE_STATES = ("never_paid", "lapsed", "small", "medium", "large")
MEDIUM_FROM, LARGE_FROM = 250, 1000


def estimate_lifetime_values(steps: DataFrame, monthly_discount: float) -> DataFrame:
    """Estimate each account's lifetime value from its latest state in a Markov chain over `REVENUE_STATES`.

    The chain is fitted to all account-months. Transitions are aggregated in Spark, so only one row per pair of states
    is collected to the driver to solve it.
    """
    mrr = col("current_mrr")
    state = (
        when(mrr >= LARGE_FROM, "large")
        .when(mrr >= MEDIUM_FROM, "medium")
        .when(mrr > 0, "small")
        .when(col("had_mrr_in_earlier_month"), "lapsed")
        .otherwise("never_paid")
    )
    state_intervals = materialize(
        steps.withColumns({"state": state, "revenue": mrr * col("month_count")}).select(
            "account_id",
            "state",
            lead("state")
            .over(in_order("month_date", "account_id"))
            .alias("next_state"),
            "month_count",
            "revenue",
            running_total("revenue", "month_date", "account_id").alias("past_revenue"),
        )
    )
    transition_totals = state_intervals.groupBy("state", "next_state").agg(
        count("*").alias("stays"),
        F.sum("month_count").alias("months"),
        F.sum("revenue").alias("revenue"),
    )
    state_values = solve_state_values(transition_totals.collect(), monthly_discount)
    state_value_map = map_from_arrays(
        lit(list(state_values)), lit(list(state_values.values()))
    )
    return state_intervals.filter(col("next_state").isNull()).select(
        "account_id",
        col("state").alias("last_state"),
        "past_revenue",
        state_value_map[col("state")].alias("lifetime_value"),
    )


def solve_state_values(
    transition_totals: Iterable[Row], monthly_discount: float
) -> dict[str, float]:
    """Solve `value = mean MRR + discount * transitions @ value`. States with no outgoing transitions are absorbing."""
    num_states = len(REVENUE_STATES)
    transition_counts = np.zeros((num_states, num_states))
    months = np.zeros(num_states)
    revenue = np.zeros(num_states)
    for row in transition_totals:
        state_idx = REVENUE_STATES.index(row.state)
        months[state_idx] += row.months
        revenue[state_idx] += float(row.revenue)
        # Every month of an interval except the last counts as a self-transition.
        transition_counts[state_idx, state_idx] += row.months - row.stays
        if row.next_state is not None:
            transition_counts[
                state_idx, REVENUE_STATES.index(row.next_state)
            ] += row.stays
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transitions = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    state_values = np.linalg.solve(
        np.eye(num_states) - monthly_discount * transitions,
        revenue / np.maximum(months, 1),
    )
    return dict(zip(REVENUE_STATES, state_values.tolist()))


@job
def account_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    monthly_discount: float = 0.98,
) -> DataFrame:
    """Estimate each account's discounted future revenue from historical transitions between revenue bands."""
    return estimate_lifetime_values(
        read_mrr_steps(spark, data_dir, window), monthly_discount
    )


def compute_revenue_concentration(steps: DataFrame) -> DataFrame:
    """Compute the exact revenue shares of the largest paying accounts and the Gini coefficient for each month.

    Both are derived from the rank of each distinct amount, which avoids a single-task sort per month and a self-join.
    """
    ranked = rank_distinct_values(paying_months(steps), ["month_date"], "mrr")
    group_size = col("group_size")
    tie_count = col("ties")
    count_above = group_size - col("below") - tie_count
    total_mrr = sum_money(col("mrr") * tie_count)

    def weighted_share(weight: Column) -> Column:
        return safe_divide(F.sum(col("mrr") * weight), total_mrr)

    def top_n_share(n: Column) -> Column:
        return weighted_share(greatest(least(n - count_above, tie_count), lit(0)))

    # In the sum of pairwise differences, an amount is added once per smaller one and subtracted once per larger one.
    pairwise_diff_sum = F.sum(col("mrr") * tie_count * (col("below") - count_above))
    return ranked.groupBy("month_date").agg(
        F.sum(tie_count).alias("paying_accounts"),
        total_mrr.alias("total_mrr"),
        top_n_share(lit(1)).alias("largest_share"),
        top_n_share(ceil(group_size / 100)).alias("top_1_percent_share"),
        top_n_share(ceil(group_size / 10)).alias("top_10_percent_share"),
        (safe_divide(pairwise_diff_sum, total_mrr) / F.sum(tie_count)).alias("gini"),
    )


@job
def revenue_concentration(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Measure how much of each month's revenue depends on the largest accounts."""
    return compute_revenue_concentration(read_mrr_steps(spark, data_dir, window))
