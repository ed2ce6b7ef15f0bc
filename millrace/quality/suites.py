"""The warehouse's 55 data tests, grouped by table or model."""

from __future__ import annotations

from millrace.models.intermediate import ACCOUNT_MONTH, MOVEMENTS
from millrace.quality.rules import (
    WARN,
    MonthlySuite,
    Rule,
    Suite,
    accepted_range,
    accepted_values,
    approx_equals,
    not_null,
    one_row_per_month,
    relationship,
    unique,
)
from millrace.sources.schemas import (
    BILLING_FREQUENCIES,
    PLAN_TIERS,
    TICKET_PRIORITIES,
    USAGE_EVENT_KEY,
)


def _suite_with_primary_key(model: str, key: str, *rules: Rule) -> Suite:
    return Suite(model, [key], [unique(key), not_null(key), *rules])


def _foreign_key_rules(parent: str, column: str) -> list[Rule]:
    return [not_null(column), relationship(column, parent)]


SOURCE_SUITES = [
    _suite_with_primary_key("raw_accounts", "account_id"),
    _suite_with_primary_key(
        "raw_subscriptions", "subscription_id", not_null("account_id")
    ),
    # The source is known to reuse IDs for different events, which staging works around.
    Suite(
        "raw_feature_usage",
        ["usage_id"],
        [unique("usage_id", WARN), not_null("usage_id")],
    ),
    _suite_with_primary_key("raw_support_tickets", "ticket_id"),
    _suite_with_primary_key("raw_churn_events", "churn_event_id"),
]

# Staging drops no rows, so foreign keys are checked against raw tables and the five models can be tested in any order.
_ACCOUNT_FOREIGN_KEY_RULES = _foreign_key_rules("raw_accounts", "account_id")
STAGING_SUITES = [
    _suite_with_primary_key(
        "stg_accounts", "account_id", accepted_values("signup_plan_tier", PLAN_TIERS)
    ),
    _suite_with_primary_key(
        "stg_subscriptions",
        "subscription_id",
        *_ACCOUNT_FOREIGN_KEY_RULES,
        accepted_range("mrr_amount", minimum=0),
        accepted_values("billing_frequency", BILLING_FREQUENCIES),
    ),
    Suite(
        "stg_feature_usage",
        USAGE_EVENT_KEY,
        [
            unique("usage_pk", standing_for=USAGE_EVENT_KEY),
            not_null("usage_pk"),
            not_null("usage_id"),
            *_foreign_key_rules("raw_subscriptions", "subscription_id"),
        ],
    ),
    _suite_with_primary_key(
        "stg_support_tickets",
        "ticket_id",
        *_ACCOUNT_FOREIGN_KEY_RULES,
        accepted_values("priority", TICKET_PRIORITIES),
    ),
    _suite_with_primary_key(
        "stg_churn_events", "churn_event_id", *_ACCOUNT_FOREIGN_KEY_RULES
    ),
]

INTERMEDIATE_SUITES = [
    _suite_with_primary_key("int_month_spine", "month_date"),
    MonthlySuite(
        "int_account_monthly_mrr",
        ACCOUNT_MONTH,
        [
            one_row_per_month(*ACCOUNT_MONTH),
            *map(not_null, ACCOUNT_MONTH),
            accepted_range("mrr", minimum=0),
        ],
    ),
    Suite(
        "int_account_mrr_changes",
        ACCOUNT_MONTH,
        [not_null("account_id"), accepted_values("movement_type", MOVEMENTS)],
    ),
]

MART_SUITES = [
    _suite_with_primary_key("dim_accounts", "account_id"),
    MonthlySuite(
        "fct_mrr_waterfall",
        ACCOUNT_MONTH,
        [
            one_row_per_month(*ACCOUNT_MONTH),
            *_foreign_key_rules("dim_accounts", "account_id"),
            accepted_values("movement_type", MOVEMENTS),
            approx_equals("delta_arithmetic", "mrr_delta", "current_mrr - prior_mrr"),
        ],
    ),
    _suite_with_primary_key(
        "fct_mrr_waterfall_monthly",
        "month_date",
        accepted_range("beginning_mrr", minimum=0),
        accepted_range("ending_mrr", minimum=0),
        approx_equals(
            "month_chain",
            "ending_mrr",
            "lead(beginning_mrr) OVER (ORDER BY month_date)",
        ),
        approx_equals("reconciles", "net_new_mrr", "ending_mrr - beginning_mrr"),
    ),
]

SUITES = {
    suite.model: suite
    for suite in (*SOURCE_SUITES, *STAGING_SUITES, *INTERMEDIATE_SUITES, *MART_SUITES)
}
