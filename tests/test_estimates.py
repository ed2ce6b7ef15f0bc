"""Test jobs that have no SQL oracle (sketches, lifetime values and explanations) against exact reference results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise
from statistics import fmean

import pytest

from millrace.checking import load_oracle_sql
from millrace.engagement import sketches
from millrace.learning.feedback import churn_feedback_themes
from millrace.models.intermediate import int_account_mrr_changes
from millrace.monitoring.waterfall import explain_waterfall_anomaly
from millrace.revenue.value import account_lifetime_value
from millrace.window import DEFAULT_WINDOW
from tests.support import (
    collect_rows,
    run_sql,
    sample_folder,
    subscription,
    write_dataset,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return (
        sample_folder("sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_folder")
    )


def test_reach_is_within_five_percent_at_every_level(spark, data_dir):
    query = """
        SELECT feature_name, date_trunc('month', usage_date)::DATE AS month_date, count(*), count(DISTINCT account_id)
        FROM raw_feature_usage JOIN raw_subscriptions USING (subscription_id)
        WHERE feature_name IS NOT NULL AND usage_date IS NOT NULL
        GROUP BY CUBE (feature_name, month_date)
        HAVING count(*) > 0"""
    exact = {row[:2]: row[2:] for row in collect_rows(run_sql(query, data_dir))}
    estimated = collect_rows(sketches.approx_feature_reach(spark, data_dir))
    assert len(estimated) == len(exact)
    for level, feature, month, usage_rows, approx_accounts in estimated:
        dimensions = [
            name
            for name, value in (("feature", feature), ("month", month))
            if value is not None
        ]
        assert level == ("_".join(dimensions) or "total")
        assert usage_rows == exact[feature, month][0]
        assert approx_accounts == pytest.approx(
            exact[feature, month][1], rel=0.05, abs=2
        )


def test_reach_is_invariant_to_duplicates_and_row_order(spark):
    subscriptions_df = spark.range(30_000).selectExpr(
        "id AS subscription_id", "id AS account_id"
    )
    usage_df = subscriptions_df.selectExpr(
        "subscription_id", "DATE '2024-01-01' AS usage_date", "'api' AS feature_name"
    )
    baseline, with_duplicates = (
        collect_rows(
            sketches.roll_up_reach(sketches.reach_sketches(df, subscriptions_df)),
            "group_level",
            "approx_accounts",
        )
        for df in (usage_df.coalesce(1), usage_df.union(usage_df).repartition(5))
    )
    assert baseline == with_duplicates


def test_duration_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = """
        SELECT feature_name, list(usage_duration_secs ORDER BY usage_duration_secs)
        FROM raw_feature_usage WHERE usage_duration_secs IS NOT NULL GROUP BY feature_name"""
    durations = dict(collect_rows(run_sql(query, data_dir)))
    estimated = collect_rows(
        sketches.approx_usage_duration_percentiles(spark, data_dir)
    )
    assert [row[:2] for row in estimated] == [
        (feature, len(values)) for feature, values in durations.items()
    ]
    for feature, count, *percentiles in estimated:
        for quantile, value in zip([0.5, 0.9, 0.99], percentiles, strict=True):
            lower_rank = bisect_left(durations[feature], value)
            upper_rank = bisect_right(durations[feature], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.005) * count + 1
                and upper_rank >= (quantile - 0.005) * count - 1
            )


def assert_heavy_hitters_found(result_df, exact_counts: Counter) -> None:
    """Check heavy hitters and their estimates against exact row counts keyed by (month, subscription_id)."""
    monthly_totals = Counter()
    for (month, _), count in exact_counts.items():
        monthly_totals[month] += count
    actual = collect_rows(result_df)
    assert {row[:2] for row in actual} >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * monthly_totals[key[0]]
    }
    for month, subscription_id, estimate, month_rows in actual:
        assert month_rows == monthly_totals[month]
        assert exact_counts[month, subscription_id] >= 0.005 * month_rows
        assert (
            abs(estimate - exact_counts[month, subscription_id]) <= 0.0025 * month_rows
        )


def test_finds_all_heavy_hitter_subscriptions(spark, data_dir):
    query = """
        SELECT date_trunc('month', usage_date)::DATE, subscription_id, count(*)
        FROM raw_feature_usage WHERE usage_date IS NOT NULL AND subscription_id IS NOT NULL GROUP BY ALL"""
    exact_counts = Counter(
        {row[:2]: row[2] for row in collect_rows(run_sql(query, data_dir))}
    )
    assert_heavy_hitters_found(
        sketches.approx_heavy_subscriptions(spark, data_dir), exact_counts
    )


def test_finds_heavy_hitter_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    id_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 210 = 1 THEN -2 ELSE id END AS subscription_id"
    usage_df = spark.range(100_000).selectExpr(
        "DATE '2024-01-01' AS usage_date", id_expr
    )
    assert_heavy_hitters_found(
        sketches.heavy_hitter_subscriptions(usage_df, share=0.01),
        Counter(collect_rows(usage_df)),
    )


def test_lifetime_values_match_value_iteration(spark, data_dir):
    changes = run_sql(load_oracle_sql(int_account_mrr_changes), data_dir)
    histories = defaultdict(list)
    mrr_by_state = defaultdict(list)
    transition_counts = defaultdict(Counter)
    for account_id, _, mrr, had_prior_mrr in collect_rows(
        changes, "account_id", "month_date", "current_mrr", "had_mrr_in_earlier_month"
    ):
        state_rules = [
            ("large", mrr >= 1000),
            ("medium", mrr >= 250),
            ("small", mrr > 0),
            ("lapsed", had_prior_mrr),
        ]
        state = next((name for name, applies in state_rules if applies), "never_paid")
        histories[account_id].append((state, mrr))
        mrr_by_state[state].append(mrr)
    for history in histories.values():
        for (state, _), (next_state, _) in pairwise(history):
            transition_counts[state][next_state] += 1

    mean_mrr = {state: fmean(amounts) for state, amounts in mrr_by_state.items()}
    values = dict.fromkeys(mrr_by_state, 0.0)
    transition_weights = {
        state: transition_counts[state] or {state: 1} for state in values
    }
    for _ in range(2000):
        values = {
            s: mean_mrr[s]
            + 0.98 * fmean([values[t] for t in weights], list(weights.values()))
            for s, weights in transition_weights.items()
        }
    assert collect_rows(account_lifetime_value(spark, data_dir)) == [
        (
            account_id,
            history[-1][0],
            sum(mrr for _, mrr in history),
            pytest.approx(values[history[-1][0]], rel=1e-9),
        )
        for account_id, history in histories.items()
    ]


def test_churn_spike_is_attributed_to_country_and_reason(spark, tmp_path):
    baseline = [
        (month, "US", "budget", 100 + month.month % 2)
        for month in DEFAULT_WINDOW.months
        for _ in range(2)
    ]
    churned = list(enumerate(baseline + [(date(2024, 4, 1), "DE", "pricing", 100)] * 6))
    data_dir = write_dataset(
        tmp_path,
        raw_accounts=[
            {"account_id": n, "country": country, "industry": "AB"[n % 2]}
            for n, (_, country, _, _) in churned
        ],
        raw_subscriptions=[
            subscription(n, "2022-01-01", end, price, account_id=n)
            for n, (end, *_, price) in churned
        ],
        raw_churn_events=[
            {"account_id": n, "churn_date": end, "reason_code": reason}
            for n, (end, _, reason, _) in churned
        ],
    )
    anomalies_df = explain_waterfall_anomaly(spark, data_dir).filter("is_anomaly")
    assert collect_rows(
        anomalies_df,
        "month_date",
        "movement_type",
        "dimension",
        "segment",
        "segment_amount",
    ) == [
        (date(2024, 5, 1), "churn", "churn_reason", "pricing", -600),
        (date(2024, 5, 1), "churn", "country", "DE", -600),
    ]


@pytest.mark.parametrize("job", [explain_waterfall_anomaly, churn_feedback_themes])
def test_empty_input_returns_no_explanations(spark, empty_folder, job):
    assert job(spark, empty_folder).isEmpty()
