"""Edge-case tests for the audits, monitors and billing streams, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from millrace.registry import all_jobs
from tests.support import (
    land_file,
    make_records,
    collect_rows,
    subscription,
    write_dataset,
)

JOBS = all_jobs()


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects its sorted rows."""
    return lambda job_name, **tables: collect_rows(
        JOBS[job_name](spark, write_dataset(tmp_path, **tables))
    )


@pytest.fixture
def stream(spark, tmp_path, output_dir):
    """Return a function that appends change records, resumes a streaming job and collects its sorted rows."""

    def resume_stream(job_name: str, *changes: dict) -> list[tuple]:
        land_file(tmp_path, "subscription_updates", changes)
        return collect_rows(JOBS[job_name](spark, str(tmp_path), output_dir))

    return resume_stream


def test_column_profile_compares_strings_exactly(run):
    accounts = make_records(
        "account_id country", *enumerate(["US", "US", "us", "", None])
    )
    profile = {
        row[:2]: row[2:] for row in run("profile_raw_columns", raw_accounts=accounts)
    }
    assert len(profile) == 50
    assert profile["raw_accounts", "country"] == (5, 1, 3, 2)
    assert profile["raw_accounts", "seats"] == (5, 5, 0, 0)
    assert profile["raw_churn_events", "churn_date"] == (0, 0, 0, 0)


def test_reports_every_subscription_inconsistency(run):
    subscriptions = [
        subscription(1, None),
        subscription(2, None, arr_amount="1200.02"),
        subscription(3, "2023-01-02", "2023-01-01", arr_amount="1200.01"),
        subscription(4, "2023-01-01", "2023-01-01", None),
        subscription(5, "2023-01-01", "2023-01-01", None, is_trial=True),
    ]
    assert run("check_subscription_consistency", raw_subscriptions=subscriptions) == [
        (1, "no_start", 1, 100, None),
        (2, "arr_mismatch", 1, 100, None),
        (2, "entered_twice", 1, 100, 1),
        (2, "no_start", 1, 100, None),
        (3, "ends_before_start", 1, 100, None),
        (4, "no_amount", 1, None, None),
    ]


def test_duplicate_usage_ids_are_classified_as_repeats_or_collisions(run):
    rows = [
        (1, None, 5),
        (1, None, 6),
        (2, "api"),
        (2, "api "),
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (4, "a"),
    ]
    usage = make_records("usage_id feature_name usage_duration_secs", *rows)
    expected = [(1, 2, 1, "repeat"), (2, 2, 2, "collision"), (3, 3, 2, "both")]
    assert run("check_usage_id_collisions", raw_feature_usage=usage) == expected


def test_referential_integrity_checks_only_direct_parents(run):
    assert run(
        "check_missing_parents",
        raw_accounts=[{"account_id": 1}],
        raw_subscriptions=[subscription(1, None, account_id=9)],
        raw_feature_usage=make_records("subscription_id", (1,), (5,), (5,)),
        raw_support_tickets=make_records(
            "ticket_id account_id", (1, 1), (2, None), (3, None)
        ),
    ) == [
        ("raw_feature_usage", 5, "subscription_id", 2),
        ("raw_subscriptions", 9, "account_id", 1),
        ("raw_support_tickets", None, "account_id", 2),
    ]


def test_invalid_values_are_reported_verbatim(run):
    assert run(
        "check_invalid_values",
        raw_accounts=make_records(
            "account_id plan_tier", (1, "Pro"), (2, "Pro "), (3, None)
        ),
        raw_subscriptions=[
            subscription(1, None, price=0),
            subscription(2, None, price="-0.5", billing_frequency=""),
        ],
        raw_support_tickets=make_records("ticket_id priority", (7, "HIGH")),
    ) == [
        ("raw_accounts", "plan_tier", 2, "Pro "),
        ("raw_subscriptions", "billing_frequency", 2, ""),
        ("raw_subscriptions", "mrr_amount", 2, "-0.50"),
        ("raw_support_tickets", "priority", 7, "HIGH"),
    ]


def test_only_ties_on_latest_date_are_ambiguous(run):
    subscriptions = [
        (1, 1, "2023-01-01", 1),
        (2, 1, "2023-01-01", 2),
        (3, 1, "2023-02-01", 3),
    ]
    subscriptions += [
        (4, 2, "2023-01-01", 1),
        (5, 2, "2023-01-01", None),
        (6, 3, None, 1),
        (7, 3, None, 2),
    ]
    events = [
        (1, 1, "2023-01-09"),
        (2, 1, "2023-01-09"),
        (3, 1, "2023-02-01"),
        *[(4, None, "2023-01-09")] * 2,
    ]
    assert run(
        "check_ambiguous_latest_rows",
        raw_subscriptions=make_records(
            "subscription_id account_id start_date seats", *subscriptions
        ),
        raw_churn_events=make_records("churn_event_id account_id churn_date", *events),
    ) == [
        ("latest_subscription", 2, date(2023, 1, 1), 2, True),
        ("monthly_churn_event", 1, date(2023, 1, 9), 2, False),
    ]


def test_subscription_start_and_end_dates_are_inclusive(run):
    usage_dates = [
        "2023-01-09",
        "2023-01-10",
        "2023-01-20",
        "2023-01-21",
        "2023-02-01",
        "2023-02-01",
        None,
    ]
    assert run(
        "check_usage_outside_subscription",
        raw_subscriptions=[
            subscription(1, "2023-01-10", "2023-01-20"),
            subscription(2, None),
        ],
        raw_feature_usage=make_records(
            "subscription_id usage_date",
            *((n, day) for n in (1, 2, 9) for day in usage_dates),
        ),
    ) == [(1, 1, 1, 3, 6, 12)]


def test_expired_credit_note_causes_reconciliation_gap(run):
    subscriptions = [
        subscription(1, "2023-01-01"),
        subscription(2, "2023-02-01", "2023-02-28", -130),
    ]
    monthly_rows = run(
        "check_waterfall_reconciliation",
        raw_accounts=[{"account_id": 1}],
        raw_subscriptions=subscriptions,
    )
    assert [row[1:] for row in monthly_rows[1:3]] == [
        (100, -130, -30, 0, True, 1, 0),
        (-30, 0, 100, 130, False, 0, 0),
    ]


def test_daily_volume_baseline_uses_same_weekday_of_previous_eight_weeks(run):
    start_date = date(2023, 1, 1)
    counts = {**dict.fromkeys(range(-56, 0), 4), 0: 1, 1: 2, 2: 6, 3: 7}
    usage = [
        {"usage_date": start_date + timedelta(offset)}
        for offset, count in counts.items()
        for _ in range(count)
    ]
    daily_rows = [
        row[2:]
        for row in run("monitor_daily_volume", raw_feature_usage=usage)
        if row[0] == "raw_feature_usage"
    ]
    assert daily_rows[:5] == [
        (1, 4, "low"),
        (2, 4, "ok"),
        (6, 4, "ok"),
        (7, 4, "high"),
        (0, 4, "low"),
    ]
    assert (daily_rows[4 + 28], daily_rows[-1], len(daily_rows)) == (
        (0, 2, "low"),
        (0, 0, "ok"),
        731,
    )


def test_mrr_stream_applies_reassignments_and_deletes_and_ignores_stale_changes(
    tmp_path, stream
):
    def make_change(change_id: int, row: dict, change_type: str = "update") -> dict:
        return row | {
            "change_id": change_id,
            "change_type": change_type,
            "changed_at": datetime(2025, 1, change_id),
        }

    land_file(
        tmp_path,
        "raw_subscriptions",
        [subscription(n, "2024-01-01", account_id=n) for n in (1, 2, 3)],
    )
    reassignment = make_change(
        5, subscription(1, "2024-01-01", "2025-02-01", 30, account_id=2)
    )
    deletion = make_change(6, {"subscription_id": 3}, "delete")
    assert stream("stream_account_mrr", reassignment, deletion) == [(2, 2, 130)]
    stale_update = make_change(4, subscription(3, "2024-01-01", account_id=3))
    trial_insert = make_change(
        7, subscription(4, "2025-02-28", account_id=9, is_trial=True), "insert"
    )
    assert stream("stream_account_mrr", stale_update, reassignment, trial_insert) == [
        (2, 2, 130),
        (9, 1, 0),
    ]


def test_sync_lag_deduplicates_redelivered_changes(stream):
    def make_lagged_change(change_id: int, lag_seconds: float) -> dict:
        synced_at = datetime(2025, 1, 5, 10, 59, 59)
        return {
            "change_id": change_id,
            "synced_at": synced_at,
            "changed_at": synced_at - timedelta(seconds=lag_seconds),
        }

    stream(
        "stream_sync_lag",
        make_lagged_change(1, 86_400.9),
        make_lagged_change(2, 86_401),
    )
    hourly_rows = stream(
        "stream_sync_lag", make_lagged_change(2, 86_401), make_lagged_change(3, -0.5)
    )
    assert hourly_rows == [(datetime(2025, 1, 5, 10), 4, 3, 1, 86_401, 57_600)]
