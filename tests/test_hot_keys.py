"""Test skew with 100,000 rows per table for one account. Results must be complete without a 10-billion-row join."""

from __future__ import annotations

import pytest

from millrace.engagement.health import usage_leading_up_to
from millrace.engagement.support import plans_at_submission
from millrace.models.intermediate import mrr_steps
from millrace.revenue.lifecycle import link_renewals
from millrace.session import clone_session
from millrace.streaming.support import (
    union_churn_signals,
    escalations_before,
    signals_by_month,
)
from millrace.window import DEFAULT_WINDOW
from tests.support import collect_rows

ROWS = 100_000
HALF = ROWS // 2


@pytest.fixture(scope="module")
def rows(spark):
    """Return a factory that builds `ROWS` rows for account 1 from SQL expressions over the row index `id`."""
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    return lambda *exprs: session.range(ROWS).selectExpr(
        f"id DIV {ROWS} + 1 AS account_id", *exprs
    )


@pytest.fixture(scope="module")
def subscriptions(rows):
    """Return subscriptions covering January 2024 at $1 MRR (even IDs) or February 2024 at $2 MRR (odd IDs)."""
    month_expr = "add_months(DATE '2024-01-01', id % 2)"
    mrr_expr = "CAST(1 + id % 2 AS DECIMAL(18, 2)) AS revenue_mrr_amount"
    date_exprs = (f"{month_expr} AS start_date", f"last_day({month_expr}) AS end_date")
    flag_exprs = ("false AS upgrade_flag", "false AS downgrade_flag")
    return rows(
        "id AS subscription_id",
        *date_exprs,
        mrr_expr,
        "'Pro' AS plan_tier",
        *flag_exprs,
    )


@pytest.fixture(scope="module")
def tickets(rows):
    return rows(
        "id AS ticket_id",
        "TIMESTAMP_NTZ '2024-02-10 08:00:00' AS submitted_at",
        "true AS escalation_flag",
    )


@pytest.fixture(scope="module")
def churn_events(rows):
    return rows("id AS churn_event_id", "DATE '2024-02-29' AS churn_date")


def count_by(df, *columns: str) -> list[tuple]:
    return collect_rows(df.groupBy(*columns).count())


def test_mrr_steps_returns_one_row_per_change(subscriptions):
    steps_df = mrr_steps(
        subscriptions.select("account_id").distinct(), subscriptions, DEFAULT_WINDOW
    )
    assert [mrr for _, mrr in collect_rows(steps_df, "month_date", "current_mrr")] == [
        0,
        HALF,
        2 * HALF,
        0,
    ]


def test_counts_all_active_subscriptions_per_ticket(tickets, subscriptions):
    plans_df = plans_at_submission(tickets, subscriptions)
    assert count_by(plans_df, "subscription_id", "active_subscriptions") == [
        (ROWS - 1, HALF, ROWS)
    ]


def test_links_each_renewal_to_one_predecessor(subscriptions):
    assert count_by(link_renewals(subscriptions), "predecessor_id", "depth") == [
        (None, 0, HALF),
        (ROWS - 2, 1, HALF),
    ]


def test_aggregates_all_prior_usage_per_churn_event(rows, churn_events, subscriptions):
    usage_df = rows(
        "id % 2 AS subscription_id",
        "DATE '2024-02-20' AS usage_date",
        "3 AS usage_count",
    ).drop("account_id")
    pre_churn_usage_df = usage_leading_up_to(churn_events, usage_df, subscriptions)
    assert count_by(
        pre_churn_usage_df, "usage_last_30_days", "days_since_last_use"
    ) == [(3 * ROWS, 9, ROWS)]


def test_counts_all_prior_escalations_per_churn_event(churn_events, tickets):
    escalations_df = escalations_before(
        signals_by_month(union_churn_signals(churn_events, tickets))
    )
    assert count_by(escalations_df, "escalated_count", "last_ticket_id") == [
        (ROWS, ROWS - 1, ROWS)
    ]
