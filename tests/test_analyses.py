"""Example-based tests for the analysis and monitoring jobs and their parameters."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from millrace.engagement.features import feature_pair_affinity
from millrace.monitoring.sources import source_freshness
from millrace.quality.spellings import check_spelling_variants
from millrace.revenue import contracts, drilldowns, lifecycle, retention, rollups, value
from millrace.window import ReportingWindow
from tests.support import collect_rows, subscription, collect_values, write_dataset

FIRST_QUARTER = ReportingWindow.parse("2023-01:2023-03")


@pytest.fixture
def billing(tmp_path):
    """Return a factory that writes a dataset with the given subscriptions and four December 2022 account signups."""
    accounts = [
        {"account_id": account_id, "signup_date": "2022-12-31"}
        for account_id in range(1, 5)
    ]
    return lambda *records: write_dataset(
        tmp_path, raw_accounts=accounts, raw_subscriptions=records
    )


def test_mrr_due_for_renewal_splits_into_renewed_reduced_and_lapsed(spark, billing):
    expiring = [
        subscription(account_id, "2022-02-01", "2023-01-31", account_id=account_id)
        for account_id in (1, 2, 3)
    ]
    data_dir = billing(
        *expiring,
        subscription(11, "2023-02-01", price=130, account_id=1),
        subscription(12, "2023-02-01", price=50, account_id=2),
        subscription(13, "2023-02-02", price=100, account_id=3),
    )
    rates_df = contracts.renewal_rates_monthly(spark, data_dir)
    assert collect_rows(rates_df) == [
        (date(2023, 1, 1), 3, 300, 150, 50, 100, 30, 0.5, 0, 0)
    ]


def test_annual_contract_is_due_for_renewal_only_on_anniversary(spark, billing):
    data_dir = billing(
        subscription(1, "2023-01-01", "2023-03-11", billing_frequency="annual"),
        subscription(2, "2023-03-12", "2024-03-11", 150, billing_frequency="annual"),
        subscription(3, "2024-03-12", price=120, billing_frequency="annual"),
    )
    assert collect_rows(contracts.renewal_rates_monthly(spark, data_dir)) == [
        (date(2023, 3, 1), 0, 0, 0, 0, 0, 0, None, 1, 100),
        (date(2024, 3, 1), 1, 150, 120, 30, 0, 0, 0.8, 0, 0),
    ]


def test_deferred_revenue_is_recognized_monthly_and_released_on_termination(
    spark, billing
):
    data_dir = billing(
        subscription(1, "2022-02-15", "2023-03-02", billing_frequency="annual"),
        subscription(2, "2022-02-15", billing_frequency="monthly"),
    )
    balances = collect_rows(
        contracts.deferred_revenue_monthly(spark, data_dir, FIRST_QUARTER)
    )
    assert [row[1:] for row in balances] == [
        (100, 0, 100, 0, 0),
        (0, 1200, 100, 0, 1100),
        (1100, 0, 100, 1000, 0),
    ]


def test_bridge_separates_seat_and_price_effects(spark, billing):
    data_dir = billing(
        subscription(1, "2023-01-01", "2023-01-31", 100, seats=3),
        subscription(2, "2023-02-01", None, 120, seats=4),
    )
    effects = collect_rows(
        contracts.seat_and_price_bridge(spark, data_dir),
        "movement_type",
        "seat_effect",
        "price_effect",
    )
    assert effects == [("expansion", Decimal("33.33"), Decimal("-13.33"))]


def test_mrr_change_is_unattributed_when_previous_or_current_seats_are_null(
    spark, billing
):
    data_dir = billing(
        subscription(1, "2023-01-01", None, 100, seats=10),
        subscription(2, "2023-01-01", "2023-01-31", 100, seats=10),
        subscription(3, "2023-02-01", "2023-02-28", 110, seats=None),
        subscription(4, "2023-04-01", None, 50, seats=5),
    )
    assert [
        row[1:]
        for row in collect_rows(contracts.seat_and_price_bridge(spark, data_dir))
    ] == [
        ("expansion", 1, 0, 10, 0, 0, 10),
        ("contraction", 1, 0, -110, 0, 0, -110),
        ("expansion", 1, 5, 50, 50, 0, 0),
    ]


def test_extreme_seat_counts_do_not_overflow(spark, billing):
    price, seats = 10**9, 2 * 10**9
    data_dir = billing(
        subscription(1, "2023-01-01", price=price, seats=1),
        subscription(2, "2023-02-01", seats=seats),
        subscription(3, "2023-01-01", "2023-01-31", seats=-(2**31), account_id=2),
    )
    assert collect_values(
        contracts.seat_and_price_bridge(spark, data_dir), "seat_effect"
    ) == [price * seats]


def test_survival_curve_right_censors_active_accounts(spark, billing):
    end_dates = {1: "2024-10-31", 2: "2024-11-30", 3: None, 4: None}
    data_dir = billing(
        *(
            subscription(account_id, "2024-10-01", end, account_id=account_id)
            for account_id, end in end_dates.items()
        )
    )
    curve = collect_rows(
        retention.account_survival_curve(spark, data_dir),
        "tenure_months",
        "at_risk",
        "lost",
        "survival",
    )
    assert curve == [
        (1, 4, 1, 0.75),
        (2, 3, 1, pytest.approx(0.5)),
        (3, 2, 0, pytest.approx(0.5)),
    ]


def test_concentration_and_top_movers_with_tied_accounts(spark, billing):
    prices = {1: 10, 2: 10, 3: 10, 4: 70}
    data_dir = billing(
        *(
            subscription(n, "2024-12-01", price=price, account_id=n)
            for n, price in prices.items()
        )
    )
    assert collect_rows(
        value.revenue_concentration(spark, data_dir), "largest_share", "gini"
    ) == [(0.7, 0.45)]
    assert collect_rows(
        drilldowns.top_mrr_movers(spark, data_dir, top=2), "rank_no", "account_id"
    ) == [(1, 4), (2, 1)]


@pytest.mark.parametrize(
    ("run_date", "endings"),
    [(date(2022, 12, 31), []), (date(2023, 3, 1), [0, 100, 100])],
)
def test_dynamic_window_ends_at_last_full_month(spark, billing, run_date, endings):
    waterfall_df = rollups.dynamic_window_waterfall(
        spark, billing(subscription(1, "2023-01-01")), run_date
    )
    assert collect_values(waterfall_df, "ending_mrr") == endings


@pytest.mark.parametrize(("within_days", "converted"), [(9, 0), (10, 1)])
def test_trial_conversion_window_includes_last_day(
    spark, billing, within_days, converted
):
    data_dir = billing(
        subscription(1, "2023-01-01", is_trial=True), subscription(2, "2023-01-11")
    )
    assert collect_values(
        lifecycle.trial_conversion(spark, data_dir, within_days), "converted_accounts"
    ) == [converted]


@pytest.mark.parametrize(("hour", "status"), [(2, "pass"), (3, "warn"), (6, "error")])
def test_freshness_compares_whole_hours_to_thresholds(spark, billing, hour, status):
    freshness_df = source_freshness(
        spark, billing(), datetime(2022, 12, 31, hour, 59), warn_hours=2, error_hours=5
    )
    assert ("raw_accounts", hour, status) in collect_rows(
        freshness_df, "table_name", "age_hours", "status"
    )


def test_spelling_variants_map_to_most_frequent_spelling(spark, tmp_path):
    tiers = ["Pro", "Pro", "pro", "Pro ", "Basic", None]
    data_dir = write_dataset(
        tmp_path, raw_accounts=[{"plan_tier": tier} for tier in tiers]
    )
    variants_df = check_spelling_variants(spark, data_dir)
    assert collect_rows(variants_df, "spelling", "usual_spelling") == [
        ("Pro ", "Pro"),
        ("pro", "Pro"),
    ]


def test_feature_pairs_below_min_accounts_are_excluded(spark, tmp_path):
    baskets = {1: "aab", 2: "abc", 3: "c", 4: "a"}
    data_dir = write_dataset(
        tmp_path,
        raw_subscriptions=[
            subscription(account_id, None, account_id=account_id)
            for account_id in baskets
        ],
        raw_feature_usage=[
            {"subscription_id": n, "feature_name": name}
            for n in baskets
            for name in baskets[n]
        ],
    )
    pairs_df = feature_pair_affinity(spark, data_dir, min_accounts=2)
    assert collect_rows(pairs_df) == [("a", "b", 3, 2, 2, pytest.approx(4 / 3))]
