"""Row-level constraints that raw records must satisfy to pass the blocking staging tests."""

from __future__ import annotations

from millrace.quality.rules import accepted_range, accepted_values
from millrace.sources.schemas import BILLING_FREQUENCIES, PLAN_TIERS, TICKET_PRIORITIES

VALUE_RULES = {
    "raw_accounts": [accepted_values("plan_tier", PLAN_TIERS)],
    "raw_subscriptions": [
        accepted_range("mrr_amount", minimum=0),
        accepted_values("billing_frequency", BILLING_FREQUENCIES),
    ],
    "raw_support_tickets": [accepted_values("priority", TICKET_PRIORITIES)],
}

# Maps each child table to its parent table and join key.
PARENTS = {
    "raw_subscriptions": ("raw_accounts", "account_id"),
    "raw_support_tickets": ("raw_accounts", "account_id"),
    "raw_churn_events": ("raw_accounts", "account_id"),
    "raw_feature_usage": ("raw_subscriptions", "subscription_id"),
}
