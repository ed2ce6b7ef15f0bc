"""Tests for the warehouse models' business rules, using inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from hashlib import md5

import pytest

from millrace.models import intermediate, marts
from millrace.models.staging import SURROGATE_KEY_NULL, apply_staging_model
from millrace.quality.suites import SUITES
from millrace.window import ReportingWindow
from tests.support import assert_same_result, collect_rows, subscription, collect_values

HALF_YEAR = ReportingWindow.parse("2023-01:2023-06")


@pytest.fixture
def billing(staged):
    """Return a factory that provides staged accounts 1 and 2 and stages the given subscriptions."""
    accounts_df = staged(
        "stg_accounts", [{"account_id": 1, "industry": "Retail"}, {"account_id": 2}]
    )
    return lambda *records: (accounts_df, staged("stg_subscriptions", records))


def test_trial_revenue_is_zero_regardless_of_price(staged):
    cases = [(True, 50), (True, None), (False, 50), (None, -5), (False, None)]
    records = [
        subscription(i, None, price=price, is_trial=is_trial)
        for i, (is_trial, price) in enumerate(cases)
    ]
    revenue = collect_rows(
        staged("stg_subscriptions", records), "subscription_id", "revenue_mrr_amount"
    )
    assert revenue == [(0, 0), (1, 0), (2, 50), (3, -5), (4, None)]


def test_staging_casts_string_columns_except_ids_and_measures(raw):
    typed_df = raw(
        "raw_subscriptions",
        [subscription(1, "2023-01-31", price="19.99", is_trial=False, seats=3)],
    )
    string_df = typed_df.select(
        *(typed_df[name].cast("string") for name in typed_df.columns)
    )
    uncast_columns = {
        name: typed_df[name].cast("string")
        for name in ("subscription_id", "account_id", "seats")
    }
    assert_same_result(
        apply_staging_model("stg_subscriptions", string_df),
        apply_staging_model("stg_subscriptions", typed_df.withColumns(uncast_columns)),
    )
    assert collect_rows(
        apply_staging_model("stg_subscriptions", string_df), "seats", "mrr_amount"
    ) == [("3", Decimal("19.99"))]


def test_usage_surrogate_key_distinguishes_events_with_same_id(staged):
    event = {
        "usage_id": 7,
        "subscription_id": 8,
        "usage_date": "2023-02-03",
        "usage_count": 2,
    }
    usage_df = staged(
        "stg_feature_usage", [event | {"feature_name": "übersicht"}, event]
    )
    hash_inputs = (
        "7-8-2023-02-03-übersicht-2",
        f"7-8-2023-02-03-{SURROGATE_KEY_NULL}-2",
    )
    assert collect_values(usage_df, "usage_pk") == sorted(
        md5(text.encode()).hexdigest() for text in hash_inputs
    )


def test_feedback_staging_trims_spaces_but_preserves_other_whitespace(staged):
    texts = ["", "  　", " too  dear ", "\t", None]
    events_df = staged(
        "stg_churn_events",
        [{"churn_event_id": i, "feedback_text": text} for i, text in enumerate(texts)],
    )
    feedback_by_id = dict(collect_rows(events_df, "churn_event_id", "feedback_text"))
    assert list(feedback_by_id.values()) == [None, None, "too  dear", "\t", None]
    assert_same_result(apply_staging_model("stg_churn_events", events_df), events_df)


@pytest.mark.parametrize(
    ("start", "end", "months"),
    [
        pytest.param(
            "2023-01-31", "2023-03-01", [1, 2, 3], id="one day earns the month"
        ),
        pytest.param("2023-05-10", None, [5, 6], id="open end"),
        pytest.param(
            "1900-01-01", "9999-12-31", [1, 2, 3, 4, 5, 6], id="cut to the window"
        ),
        pytest.param("2023-03-20", "2023-03-05", [3], id="reversed within a month"),
        pytest.param("2023-03-20", "2023-02-05", [], id="reversed across months"),
        pytest.param(None, None, [], id="no start"),
        pytest.param("2022-01-01", "2022-12-31", [], id="before the window"),
        pytest.param("2023-07-01", None, [], id="after the window"),
    ],
)
def test_subscription_expands_to_active_months(staged, start, end, months):
    active_df = intermediate.subscription_months(
        staged("stg_subscriptions", [subscription(1, start, end)]), HALF_YEAR
    )
    assert [
        month_date.month for month_date in collect_values(active_df, "month_date")
    ] == months


def test_monthly_mrr_includes_every_known_account_in_every_month(billing):
    inputs = billing(
        subscription(1, "2023-02-01", "2023-03-31", upgrade_flag=True),
        subscription(2, "2023-03-01", "2023-04-30", is_trial=True, downgrade_flag=True),
        subscription(3, "2023-01-01", account_id=99),
    )
    rows = collect_rows(intermediate.account_monthly_mrr(*inputs, HALF_YEAR))
    assert [row[:2] for row in rows] == [
        (account_id, month) for account_id in (1, 2) for month in HALF_YEAR.months
    ]
    zeros = (0, 0, 0, 0)
    assert [row[2:] for row in rows] == [
        zeros,
        (100, 1, 1, 0),
        (100, 2, 1, 1),
        (0, 1, 0, 1),
        *[zeros] * 8,
    ]


@pytest.mark.parametrize(
    ("terms", "movements"),
    [
        pytest.param(
            [("2022-06-10", "2023-01-05", 100), ("2023-04-01", None, 100)],
            "new churn no_activity reactivation retained retained",
            id="a comeback",
        ),
        pytest.param(
            [("2023-01-01", "2023-04-30", 100), ("2023-02-15", "2023-03-15", 40)],
            "new expansion retained contraction churn no_activity",
            id="a second contract",
        ),
        pytest.param(
            [("2023-02-01", "2023-03-31", 100), ("2023-04-01", None, 100)],
            "no_activity new retained retained retained retained",
            id="a renewal at the same price",
        ),
        pytest.param(
            [
                ("2023-01-01", "2023-04-30", 100),
                ("2023-02-01", "2023-02-28", -150),
                ("2023-06-01", None, -1),
            ],
            "new contraction retained retained churn retained",
            id="credit notes",
        ),
    ],
)
def test_classifies_mrr_movements(billing, terms, movements):
    changes_df = intermediate.mrr_changes(
        *billing(*(subscription(i, *term) for i, term in enumerate(terms))), HALF_YEAR
    )
    movement_by_month = dict(
        collect_rows(changes_df.filter("account_id = 1"), "month_date", "movement_type")
    )
    assert " ".join(movement_by_month.values()) == movements


def test_waterfall_bridge_is_identical_from_steps_and_full_grid(billing):
    inputs = billing(
        subscription(1, "2022-01-01", "2023-02-10", 100),
        subscription(2, "2023-02-01", "2023-02-28", 20),
        subscription(3, "2023-05-01", None, 70),
        subscription(4, "2023-02-01", None, 10, account_id=2),
        subscription(5, "2023-02-01", "2023-02-01", 5, account_id=2),
    )
    waterfall_df = marts.monthly_waterfall(
        intermediate.mrr_steps(*inputs, HALF_YEAR), HALF_YEAR
    )
    assert [
        row[1:]
        for row in collect_rows(
            waterfall_df,
            "month_date",
            *marts.BRIDGE_AMOUNTS,
            "ending_active_account_count",
        )
    ] == [
        (0, 100, 0, 0, 0, 0, 100, 1),
        (100, 15, 20, 0, 0, 0, 135, 2),
        (135, 0, 0, -5, -120, 0, 10, 1),
        (10, 0, 0, 0, 0, 0, 10, 1),
        (10, 0, 0, 0, 0, 70, 80, 2),
        (80, 0, 0, 0, 0, 0, 80, 2),
    ]
    assert_same_result(
        marts.roll_up_waterfall(intermediate.mrr_changes(*inputs, HALF_YEAR)),
        waterfall_df,
    )


def test_missing_account_month_fails_reconciliation(billing):
    changes_df = intermediate.mrr_changes(
        *billing(subscription(1, "2023-01-01")), HALF_YEAR
    )
    waterfall_df = marts.roll_up_waterfall(
        changes_df.filter("account_id <> 1 OR month_date <> '2023-06-01'")
    )
    assert collect_values(
        SUITES["fct_mrr_waterfall_monthly"].offences(waterfall_df), "test_name"
    ) == ["reconciles"]


def test_missing_churn_step_preserves_ending_mrr_and_fails_reconciliation(billing):
    steps_df = intermediate.mrr_steps(
        *billing(subscription(1, "2023-01-01", "2023-02-28")), HALF_YEAR
    )
    waterfall_df = marts.monthly_waterfall(
        steps_df.filter("movement_type <> 'churn'"), HALF_YEAR
    )
    assert [
        mrr for _, mrr in collect_rows(waterfall_df, "month_date", "ending_mrr")
    ] == [100, 100, 0, 0, 0, 0]
    assert collect_values(
        SUITES["fct_mrr_waterfall_monthly"].offences(waterfall_df), "test_name"
    ) == ["reconciles"]


def test_max_prices_sum_without_precision_loss(billing):
    price = Decimal("9999999999999999.99")
    inputs = billing(*(subscription(i, "2023-06-01", price=price) for i in range(30)))
    steps_df = intermediate.mrr_steps(*inputs, HALF_YEAR)
    assert (
        collect_values(marts.monthly_waterfall(steps_df, HALF_YEAR), "ending_mrr")[-1]
        == 30 * price
    )


def test_waterfall_joins_latest_churn_event_per_month_regardless_of_movement(
    billing, staged
):
    accounts_df, subscriptions_df = billing(subscription(1, "2023-01-01"))
    events = [
        (9, "2023-03-01", "budget"),
        (2, "2023-03-20", "pricing"),
        (3, "2023-03-20", "support"),
        (4, None, "x"),
    ]
    records = [
        {"churn_event_id": i, "account_id": 1, "churn_date": day, "reason_code": reason}
        for i, day, reason in events
    ]
    changes_df = intermediate.mrr_changes(accounts_df, subscriptions_df, HALF_YEAR)
    waterfall_df = marts.account_waterfall(
        changes_df, accounts_df, staged("stg_churn_events", records)
    )
    rows = collect_rows(
        waterfall_df, "churn_reason_code", "month_date", "movement_type", "industry"
    )
    assert len(rows) == 12
    assert [row for row in rows if row[0]] == [
        ("support", date(2023, 3, 1), "retained", "Retail")
    ]


def test_account_dimension_uses_latest_plan_and_zero_fills_only_counts_and_totals(
    billing, staged
):
    inputs = billing(
        subscription(1, "2023-05-01", plan_tier="Basic"),
        subscription(2, "2023-05-01", "2023-05-02", plan_tier="Pro"),
        subscription(3, None, plan_tier="Enterprise"),
    )
    tickets = [
        {"ticket_id": i, "account_id": 1, "satisfaction_score": score}
        for i, score in enumerate([2, 5, None])
    ]
    accounts_df = marts.account_dimension(
        *inputs, staged("stg_churn_events", []), staged("stg_support_tickets", tickets)
    )
    columns = (
        "account_id",
        "current_plan_tier",
        "total_refunded_usd",
        "ticket_count",
        "avg_satisfaction_score",
    )
    assert collect_rows(accounts_df, *columns) == [
        (1, "Pro", 0, 3, 3.5),
        (2, None, 0, 0, None),
    ]


def test_unmatched_tickets_are_kept_with_null_account_attributes(spark, staged):
    accounts_df = spark.sql(
        "SELECT 1L AS account_id, 'Retail' AS industry, 'Pro' AS current_plan_tier"
    )
    tickets_df = staged(
        "stg_support_tickets",
        [
            {"ticket_id": i, "account_id": account_id}
            for i, account_id in enumerate([1, 99, None])
        ],
    )
    facts_df = marts.ticket_facts(tickets_df, accounts_df)
    assert collect_rows(facts_df, "ticket_id", "current_plan_tier") == [
        (0, "Pro"),
        (1, None),
        (2, None),
    ]


def test_usage_rolls_up_across_subscriptions_and_drops_unmatched_rows(billing, staged):
    _, subscriptions_df = billing(
        subscription(1, "2023-01-01"), subscription(2, "2023-01-01")
    )
    events = [
        (1, "2023-01-05", "api", 3),
        (2, "2023-01-31", "api", 4),
        (2, "2023-01-01", None, 1),
    ]
    columns = ("subscription_id", "usage_date", "feature_name", "usage_count")
    records = [
        dict(zip(columns, event))
        for event in [*events, (1, None, "api", None), (99, "2023-01-05", "api", 50)]
    ]
    usage_df = marts.monthly_usage(
        staged("stg_feature_usage", records), subscriptions_df
    )
    assert collect_rows(
        usage_df,
        "month_date",
        "distinct_features_used",
        "total_usage_events",
        "beta_usage_events",
    ) == [
        (None, 1, None, 0),
        (date(2023, 1, 1), 1, 8, 0),
    ]
