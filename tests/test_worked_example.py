"""End-to-end tests of the reports on a small dataset with hand-calculated expected values.

MRR         2023-01  2023-02  2023-03  2023-04..12  2024-01  2024-02..12
account 1       100      240      100            0       50           50
account 2       200      200      200          200      200          300
account 3         0       28        0            0        0            0

Account 4 never pays, and account 99 is billed but is missing from the accounts table.
"""

from __future__ import annotations

import math
import statistics
from datetime import date
from itertools import pairwise

import pytest
from pytest import approx

from millrace.registry import all_jobs
from tests.support import (
    land_file,
    make_records,
    collect_rows,
    subscription,
    write_dataset,
)

JOBS = all_jobs()

DEC22, JAN, FEB, MAR, APR, JUN = date(2022, 12, 1), *(
    date(2023, month, 1) for month in (1, 2, 3, 4, 6)
)
JAN24, FEB24, DEC24 = (date(2024, month, 1) for month in (1, 2, 12))
TOTAL_MRR = [300, 468, 300, *[200] * 9, 250, *[350] * 11]

ACCOUNTS = make_records(
    "account_id plan_tier industry country referral_source",
    (1, "Pro", "Retail", "DE", "ads"),
    (2, "Pro", None, "DE", "ads"),
    (3, None, "Retail", "US", None),
    (4, "Basic", "Retail", "US", "ads"),
)
SUBSCRIPTIONS = [
    subscription(
        1,
        "2023-01-01",
        "2023-03-31",
        100,
        plan_tier="Basic",
        billing_frequency="monthly",
    ),
    subscription(
        2,
        "2023-02-15",
        "2023-02-28",
        140,
        plan_tier="Pro",
        billing_frequency="monthly",
        upgrade_flag=True,
    ),
    subscription(3, "2024-01-01", None, 50, plan_tier="pro"),
    subscription(
        4,
        "2022-06-01",
        None,
        200,
        account_id=2,
        plan_tier="Pro",
        billing_frequency="annual",
    ),
    subscription(5, "2024-02-01", None, 100, account_id=2, plan_tier="Basic"),
    subscription(6, "2023-02-01", "2023-02-10", 28, account_id=3, plan_tier="Basic"),
    subscription(7, "2023-01-01", None, 500, account_id=3, is_trial=True),
    subscription(8, "2023-03-01", "2023-03-31", 70, account_id=99),
]
CHURN_EVENTS = make_records(
    "churn_event_id account_id churn_date reason_code refund_amount_usd",
    (1, 1, "2023-03-31", "budget", 3),
    (2, 3, "2023-03-02", "pricing", 5),
    (3, 3, "2023-03-02", "support", 7),
    (4, 2, "2023-06-01", "features", 0),
    (5, 99, "2023-04-01", "budget", 9),
)
USAGE = make_records(
    "usage_id subscription_id usage_date feature_name usage_count error_count is_beta_feature",
    (1, 1, "2022-12-30", "api", 5, 0, False),
    (2, 1, "2023-01-02", "api", 60, 20, False),
    (3, 2, "2023-01-03", "api", 40, 1, True),
    (4, 4, "2023-01-03", "api", None, None, None),
    (5, 4, "2023-01-03", "API", 2, 0, False),
    (6, 8, "2023-01-20", "export", 0, 0, False),
    (7, 1, None, "api", 9, 0, False),
    (8, 77, "2023-06-01", None, 1, 1, False),
)
TICKETS = make_records(
    "ticket_id account_id submitted_at closed_at priority first_response_time_minutes resolution_time_hours"
    " satisfaction_score escalation_flag",
    (1, 1, "2022-12-31 23:00:00", "2023-01-02 00:00:00", "high", 5, 25, None, False),
    (2, 1, "2023-01-02 08:00:00", "2023-01-02 09:00:00", "high", 10, 1, 2, True),
    (3, 1, "2023-01-02 10:00:00", None, "high", 30, None, 5, None),
    (4, 99, "2023-01-03 10:00:00", "2023-01-01 00:00:00", "high", -1, -58, None, False),
    (5, 1, "2023-03-05 12:00:00", None, "High"),
)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a job by name and collects its sorted rows."""
    data_dir = write_dataset(
        tmp_path_factory.mktemp("business"),
        raw_accounts=ACCOUNTS,
        raw_subscriptions=SUBSCRIPTIONS,
        raw_churn_events=CHURN_EVENTS,
        raw_feature_usage=USAGE,
        raw_support_tickets=TICKETS,
    )
    return lambda name: collect_rows(JOBS[name](spark, data_dir))


@pytest.fixture
def streamed(spark, tmp_path, output_dir):
    """Return a function that runs a usage streaming job twice and collects its sorted rows.

    The oldest records land in the second run to simulate late-arriving data.
    """

    def run(name: str) -> list[tuple]:
        land_file(tmp_path, "raw_subscriptions", SUBSCRIPTIONS)
        for batch in USAGE[2:], USAGE[:2]:
            land_file(tmp_path, "raw_feature_usage", batch)
            result = JOBS[name](spark, str(tmp_path), output_dir)
        return collect_rows(result)

    return run


def select_rows_by_day(rows: list[tuple], *days: str) -> list[tuple]:
    by_day = {day.isoformat(): tuple(rest) for day, *rest in rows}
    assert len(by_day) == 731
    return [by_day[day] for day in days]


def test_waterfall_reconciles_with_billing(report):
    months = report("check_waterfall_reconciliation")
    assert months[:4] == [
        (JAN, 0, 300, 300, 0, True, 0, 0),
        (FEB, 300, 168, 468, 0, True, 0, 0),
        (MAR, 468, -168, 300, 0, True, 0, 70),
        (APR, 300, -100, 200, 0, True, 0, 0),
    ]
    assert [row[3] for row in months] == TOTAL_MRR


def test_daily_mrr_includes_end_date_and_excludes_trials(report):
    days = select_rows_by_day(
        report("daily_mrr"),
        "2023-02-10",
        "2023-02-11",
        "2023-02-28",
        "2023-03-31",
        "2023-04-01",
    )
    assert days == [(328, 3, 3), (300, 2, 2), (440, 3, 2), (300, 2, 2), (200, 1, 1)]


def test_partial_month_revenue_is_prorated_by_day(report):
    february = [row[1:] for row in report("prorated_revenue") if row[0] == FEB]
    assert february == [
        (None, 28, 10, 1),
        ("annual", 200, 200, 0),
        ("monthly", 240, 170, 1),
    ]


def test_peak_concurrency_includes_trials_and_unknown_accounts(report):
    peaks = [
        (1, 3, 2, date(2023, 2, 15)),
        (2, 2, 2, FEB24),
        (3, 2, 2, FEB),
        (99, 1, 1, MAR),
    ]
    assert report("peak_concurrent_subscriptions") == peaks


def test_churn_reason_requires_event_in_same_month(report):
    assert report("churned_mrr_by_reason") == [
        (MAR, True, "support", 1, -28, 7),
        (APR, False, None, 1, -100, 0),
    ]


def test_expansion_with_and_without_upgrade_flag(report):
    causes = [(FEB, "flagged_upgrade", 1, 140), (FEB24, "unflagged_start", 1, 100)]
    assert report("expansion_versus_upgrade_flags") == causes


def test_churn_event_coverage_counts_on_time_early_and_unmatched_events(report):
    months = report("churn_event_coverage")
    assert len(months) == 24
    assert [row for row in months if any(row[1:])] == [
        (MAR, 1, 1, 0, 0, 0),
        (APR, 1, 0, 1, 0, 0),
        (JUN, 0, 0, 0, 0, 1),
    ]


def test_highest_mrr_subscription_determines_plan_tier(report):
    migrations = report("plan_tier_migration")
    assert [row for row in migrations if row[1] != row[2]] == [
        (FEB, "Basic", "Pro", 1),
        (FEB, "none", "Basic", 1),
        (MAR, "Basic", "none", 1),
        (MAR, "Pro", "Basic", 1),
        (APR, "Basic", "none", 1),
        (JAN24, "none", "other", 1),
    ]
    assert migrations[-2:] == [(DEC24, "Pro", "Pro", 1), (DEC24, "other", "other", 1)]


def test_annual_retention_compares_year_over_year_ignoring_intervening_months(report):
    assert report("annual_revenue_retention")[:3] == [
        (JAN24, "Pro", 2, 300, 250, 250 / 300, 250 / 300, 1),
        (FEB24, None, 1, 28, 0, 0, 0, 0),
        (FEB24, "Pro", 2, 440, 350, 350 / 440, 250 / 440, 1),
    ]


def test_cohort_retention_includes_reactivations_and_months_without_paying_accounts(
    report,
):
    cohorts = {row[:2]: row[2:] for row in report("cohort_retention")}
    assert len(cohorts) == 24 + 23
    assert cohorts[JAN, 0] == (2, 2, 300, 1, 1)
    assert cohorts[JAN, 3] == (2, 1, 200, 0.5, 200 / 300)
    assert cohorts[JAN, 12] == (2, 2, 250, 1, 250 / 300)
    assert cohorts[FEB, 22] == (1, 0, 0, 0, 0)


def test_paying_spells_group_consecutive_months_and_report_gaps(report):
    assert report("paying_spells") == [
        (1, 1, JAN, MAR, 3, 440, 240, None, False),
        (1, 2, JAN24, DEC24, 12, 600, 50, 9, True),
        (2, 1, JAN, DEC24, 24, 5900, 300, None, True),
        (3, 1, FEB, FEB, 1, 28, 28, None, False),
    ]


def test_segments_sum_to_total_mrr_for_each_dimension(report):
    rows = report("waterfall_by_segment")
    assert [row[1:] for row in rows if row[0] == "industry" and row[2] == MAR] == [
        (None, MAR, 200, 0, 0, 0, 0, 0, 200),
        ("Retail", MAR, 268, 0, 0, -140, -28, 0, 100),
    ]
    months = sorted({row[2] for row in rows})
    for dimension in "industry", "country", "signup_plan_tier", "referral_source":
        assert [
            sum(row[-1] for row in rows if (row[0], row[2]) == (dimension, m))
            for m in months
        ] == TOTAL_MRR


def test_quarterly_and_annual_waterfalls_sum_monthly_movements(report):
    periods = report("quarterly_and_annual_waterfall")
    assert [*periods[:2], *periods[8:]] == [
        ("quarter", JAN, 0, 328, 140, -140, -28, 0, 300, 1),
        ("quarter", APR, 300, 0, 0, 0, -100, 0, 200, 1),
        ("year", JAN, 0, 328, 140, -140, -128, 0, 200, 2),
        ("year", JAN24, 200, 0, 100, 0, 0, 50, 350, 0),
    ]


def test_kpi_ratio_is_null_when_denominator_is_zero(report):
    assert report("revenue_kpis_monthly")[:3] == [
        (JAN, 3600, 2, 150, None, None, None),
        (FEB, 5616, 3, 156, 0, 0, None),
        (MAR, 3600, 2, 150, 1 / 3, 168 / 468, 0),
    ]


def test_any_movement_after_six_zero_months_is_an_anomaly(report):
    rows = report("monitor_waterfall_anomalies")
    anomalies = [
        (JAN24, "reactivation", 50, 0, 0, None, True),
        (FEB24, "expansion", 100, 0, 0, None, True),
    ]
    assert len(rows) == 85 and [row for row in rows if row[-1]] == anomalies
    mean = -128 / 6
    stddev = statistics.stdev([0, -28, -100, 0, 0, 0])
    assert rows[0] == (
        date(2023, 8, 1),
        "churn",
        0,
        approx(mean),
        approx(stddev),
        approx(-mean / stddev),
        False,
    )


def test_mrr_distribution_shifts_only_when_accounts_change_bands(report):
    psi = (2 / 10 - 1 / 9) * math.log(1.8) + (8 / 10 - 8 / 9) * math.log(0.9)
    months = report("monitor_mrr_distribution")
    assert [months[0], months[1], months[5]] == [
        (JAN, 2, 150, None),
        (FEB, 3, 200, approx(psi)),
        (JUN, 1, 200, 0),
    ]


def test_adoption_counts_accounts_and_not_subscriptions(report):
    assert report("feature_adoption_monthly") == [
        ("API", JAN, 1, 1, 1 / 3, 2, 0, 0),
        ("api", DEC22, 1, 1, 1, 5, 0, 0),
        ("api", JAN, 2, 1, 2 / 3, 100, 40, 0.21),
        ("export", JAN, 1, 1, 1 / 3, 0, 0, None),
    ]


def test_active_account_windows_span_exactly_7_and_28_days(report):
    expected = {
        "2023-01-01": (0, 1, 1, 0),
        "2023-01-03": (2, 2, 2, 1),
        "2023-01-09": (0, 2, 2, 0),
        "2023-01-10": (0, 0, 2, 0),
        "2023-01-20": (1, 1, 3, 1 / 3),
        "2023-01-30": (0, 0, 3, 0),
        "2023-01-31": (0, 0, 1, 0),
        "2023-02-17": (0, 0, 0, None),
    }
    assert select_rows_by_day(report("rolling_active_accounts"), *expected) == list(
        expected.values()
    )


def test_account_health_includes_each_paying_month_with_next_movement(report):
    months = report("account_health_monthly")
    assert len(months) == 15 + 24 + 1
    assert [*months[:4], months[14]] == [
        (1, JAN, 100, 100, 5, 21, 2, 1, 3.5, "expansion"),
        (1, FEB, 240, 0, 100, 0, 0, 0, None, "contraction"),
        (1, MAR, 100, 0, 0, 0, 1, 0, None, "churn"),
        (1, JAN24, 50, 0, 0, 0, 0, 0, None, "retained"),
        (1, DEC24, 50, 0, 0, 0, 0, 0, None, None),
    ]


def test_support_load_is_compared_with_next_month_movement(report):
    bands = [
        ("few", True, 1, 0, 0, 1),
        ("none", False, 36, 1 / 36, 1 / 36, 1 / 36),
        ("one", False, 1, 1, 0, 0),
    ]
    assert report("support_load_by_movement") == bands


def test_service_levels_interpolate_percentiles_and_exclude_negative_durations(report):
    assert report("support_service_levels") == [
        (DEC22, "high", 1, 1, 0, 5, 5, 25, 25, None),
        (JAN, "high", 3, 2, 1, 20, approx(28), 1, 1, 3.5),
        (MAR, "High", 1, 0, 0, None, None, None, None, None),
    ]


def test_backlog_includes_tickets_opened_before_window_and_rolls_forward(report):
    rows = report("ticket_backlog_daily")
    high, other = (
        [(day, *rest) for day, priority, *rest in rows if priority == name]
        for name in ("high", "other")
    )
    assert select_rows_by_day(high, "2023-01-01", "2023-01-02", "2023-01-03") == [
        (0, 0, 1),
        (2, 2, 1),
        (0, 0, 1),
    ]
    assert select_rows_by_day(other, "2023-03-04", "2023-03-05", "2024-12-31") == [
        (0, 0, 0),
        (1, 0, 1),
        (0, 0, 1),
    ]
    for previous_row, (_, opened, closed, backlog) in [
        *pairwise(high),
        *pairwise(other),
    ]:
        assert backlog == previous_row[-1] + opened - closed


def test_late_usage_is_aggregated_into_its_event_month(streamed):
    assert streamed("stream_feature_usage_monthly") == [
        (1, None, 1, 9, None, 0, 0),
        (1, DEC22, 1, 5, None, 0, 0),
        (1, JAN, 1, 100, None, 21, 40),
        (2, JAN, 2, 2, None, 0, 0),
        (99, JAN, 1, 0, None, 0, 0),
    ]


def test_late_usage_triggers_error_alerts_in_its_sliding_windows(streamed):
    windows = [
        (f"{day:%m-%d}", *rest)
        for name, day, *rest in streamed("stream_feature_error_alerts")
        if name == "api"
    ]
    assert windows == [
        *((day, 5, 0, False) for day in ("12-28", "12-29", "12-30")),
        ("12-31", 60, 20, False),
        ("01-01", 100, 21, True),
        ("01-02", 100, 21, True),
        ("01-03", 40, 1, False),
    ]
