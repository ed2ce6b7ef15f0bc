"""Tests for the ML models: holdout quality, data leakage, and predictions for edge-case rows."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import numpy as np
import pytest

from millrace.checking import load_oracle_sql
from millrace.learning.churn_risk import (
    FALLBACK_PROBABILITY,
    account_snapshots,
    churn_risk_model,
)
from millrace.learning.feedback import (
    churn_feedback_themes,
    churn_reason_from_feedback,
    feedback_themes,
)
from millrace.learning.forecast import mrr_forecast_by_industry
from millrace.learning.satisfaction import satisfaction_score_estimate
from millrace.learning.segments import usage_segments
from millrace.models.intermediate import int_account_monthly_mrr
from millrace.models.staging import StagingTables
from millrace.sources.schemas import CHURN_REASONS
from millrace.window import DEFAULT_WINDOW, ReportingWindow
from tests.support import (
    assert_same_result,
    collect_rows,
    run_sql,
    sample_folder,
    subscription,
    write_dataset,
)

SERIES = f"({load_oracle_sql(int_account_monthly_mrr)})"
COMMON_USAGE = """(
    WITH used AS (FROM raw_feature_usage JOIN raw_subscriptions USING (subscription_id) WHERE feature_name NOTNULL)
    FROM used WHERE feature_name IN (SELECT feature_name FROM used GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 40)
    QUALIFY count(*) OVER (PARTITION BY account_id) >= 10
)"""

# For each model: a predicate for a valid prediction, and reference SQL for the remaining output columns.
PREDICTIONS = {
    churn_risk_model: (
        "churn_probability BETWEEN 0 AND 1",
        f"""SELECT account_id, mrr, lead(mrr, 3) OVER (PARTITION BY account_id ORDER BY month_date) <= 0 AS lost
            FROM {SERIES} QUALIFY month_date = '2024-09-01' AND mrr > 0""",
    ),
    churn_reason_from_feedback: (
        f"predicted_reason IN {CHURN_REASONS}",
        f"""SELECT churn_event_id, reason_code FROM raw_churn_events
            WHERE replace(feedback_text, ' ', '') <> ''
                AND (reason_code IN {CHURN_REASONS} AND churn_date < '2024-07-01') IS NOT TRUE""",
    ),
    satisfaction_score_estimate: (
        "predicted_score BETWEEN 1 AND 5",
        """SELECT ticket_id, satisfaction_score FROM raw_support_tickets
           WHERE closed_at NOTNULL AND (satisfaction_score NOTNULL AND submitted_at < '2024-07-01') IS NOT TRUE""",
    ),
    mrr_forecast_by_industry: (
        "forecast_mrr BETWEEN 0 AND 1e30",
        f"""SELECT industry, month_date, sum(mrr) AS actual_mrr FROM {SERIES} JOIN raw_accounts USING (account_id)
            WHERE month_date >= '2024-10-01' GROUP BY ALL""",
    ),
    usage_segments: (
        "segment BETWEEN 0 AND 4",
        f"SELECT account_id, count(*) AS usage_rows FROM {COMMON_USAGE} GROUP BY account_id",
    ),
}


def predict(spark, job, data_dir: str, output_dir: str | None = None):
    """Run a model, assert that exactly the expected rows get valid predictions, and return a pandas DataFrame."""
    valid_condition, expected_sql = PREDICTIONS[job]
    result_df = job(spark, data_dir, output_dir)
    assert_same_result(
        result_df.drop(result_df.columns[-1]), run_sql(expected_sql, data_dir)
    )
    assert result_df.where(f"({valid_condition}) IS NOT TRUE").isEmpty()
    return result_df.toArrow().to_pandas()


def saved_models(output_dir: str) -> list[str]:
    return [
        path.parent.parent.name for path in Path(output_dir).glob("models/*/*/metadata")
    ]


@pytest.mark.parametrize("folder", ["awkward_folder", "empty_folder"])
@pytest.mark.parametrize("job", PREDICTIONS)
def test_predictions_are_valid_for_edge_case_inputs(request, cluster, job, folder):
    predict(cluster, job, request.getfixturevalue(folder))


def test_churn_risk_meets_auc_threshold_and_is_calibrated(spark, output_dir):
    scores = predict(spark, churn_risk_model, sample_folder("sf0.1"), output_dir)
    n_pos = scores.lost.sum()
    n_neg = (~scores.lost).sum()
    auc = (
        scores.churn_probability.rank()[scores.lost].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.75
    assert scores.churn_probability.mean() == pytest.approx(
        scores.lost.mean(), abs=0.05
    )
    assert spark.table(
        "reports.churn_risk_quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.001)
    assert saved_models(output_dir) == ["churn_risk"]


def test_churn_risk_features_do_not_leak_data_after_cutoff(
    spark, awkward_folder, tmp_path
):
    as_of_sql = {
        "raw_accounts": "SELECT * REPLACE (NOT churn_flag AS churn_flag) FROM raw_accounts",
        "raw_subscriptions": """
            SELECT * REPLACE (NOT churn_flag AS churn_flag, if(end_date < '2024-10-01', end_date, NULL) AS end_date)
            FROM raw_subscriptions WHERE start_date < '2024-10-01'""",
        "raw_feature_usage": "FROM raw_feature_usage WHERE usage_date < '2024-10-01'",
        "raw_support_tickets": """
            FROM raw_support_tickets WHERE submitted_at < '2024-10-01' AND closed_at < '2024-10-01'
            UNION ALL BY NAME
            SELECT * EXCLUDE (closed_at, resolution_time_hours, satisfaction_score) FROM raw_support_tickets
            WHERE submitted_at < '2024-10-01' AND (closed_at < '2024-10-01') IS NOT TRUE""",
    }
    as_of_dir = write_dataset(
        tmp_path,
        **{table: run_sql(sql, awkward_folder) for table, sql in as_of_sql.items()},
    )

    def collect_snapshots(data_dir: str):
        tables = StagingTables(spark, data_dir)
        window = ReportingWindow.parse("2023-01:2024-09")
        return collect_rows(
            account_snapshots(
                tables.accounts,
                tables.subscriptions,
                tables.usage,
                tables.tickets,
                window,
            )
        )

    assert collect_snapshots(awkward_folder) == collect_snapshots(as_of_dir) != []


@pytest.mark.parametrize(
    ("earlier_term", "probability"),
    [
        pytest.param(
            ("2024-08-01", "2024-08-31"), FALLBACK_PROBABILITY, id="no outcome is known"
        ),
        pytest.param(("2023-01-01", "2024-09-30"), 0, id="nobody was lost"),
        pytest.param(("2024-03-01", "2024-03-31"), 1, id="everybody was lost"),
    ],
)
def test_churn_risk_handles_empty_or_single_class_training_data(
    spark, tmp_path, earlier_term, probability
):
    records = [
        subscription(1, "2024-09-01"),
        subscription(2, *earlier_term, account_id=2),
    ]
    data_dir = write_dataset(
        tmp_path,
        raw_accounts=[{"account_id": 1}, {"account_id": 2}],
        raw_subscriptions=records,
    )
    assert collect_rows(churn_risk_model(spark, data_dir))[0] == (
        1,
        100,
        False,
        probability,
    )


def test_churn_reason_meets_holdout_accuracy_threshold(spark, output_dir):
    events = predict(
        spark, churn_reason_from_feedback, sample_folder("sf0.1"), output_dir
    )
    labeled_events = events[events.reason_code.isin(CHURN_REASONS)]
    accuracy = (labeled_events.reason_code == labeled_events.predicted_reason).mean()
    assert accuracy >= 0.6
    assert spark.table(
        "reports.churn_reason_accuracy"
    ).first().accuracy == pytest.approx(accuracy)
    assert saved_models(output_dir) == ["churn_reason"]


def test_churn_reason_depends_only_on_full_feedback_text(spark, tmp_path):
    # Synthetic feedback.
    events = [
        (1, "2024-06-30", "pricing", "too expensive"),
        (2, "2024-06-30", "support", "nobody answers"),
        (3, "2024-07-01", "budget", "  TOO Expensive "),
        (4, None, "pricing", "hm " * 5000 + "nobody answers"),
    ]
    records = [
        dict(
            zip(["churn_event_id", "churn_date", "reason_code", "feedback_text"], event)
        )
        for event in events
    ]
    predictions_df = churn_reason_from_feedback(
        spark, write_dataset(tmp_path, raw_churn_events=records)
    )
    assert collect_rows(predictions_df) == [
        (3, "budget", "pricing"),
        (4, "pricing", "support"),
    ]


def test_feedback_sharing_a_phrase_is_grouped_into_one_theme(staged):
    # Synthetic feedback.
    events = [
        ("features", 10, "The mobile app crashes. Mobile app!"),
        ("features", None, "no MOBILE app; invoices were wrong"),
        (None, 5, "mobile app"),
        ("pricing", 20, "our invoices are wrong"),
        ("budget", 99, "goodbye..."),
        ("budget", 99, " "),
    ]
    columns = ("churn_event_id", "reason_code", "refund_amount_usd", "feedback_text")
    records = [
        dict(zip(columns, (event_id, *event))) for event_id, event in enumerate(events)
    ]
    themes_df = feedback_themes(staged("stg_churn_events", records), min_events=2)
    assert collect_rows(
        themes_df,
        "theme",
        "event_count",
        "uncoded_events",
        "refunded_usd",
        "top_reason_share",
    ) == [
        ("invoices wrong", 2, 0, 20, 0.5),
        ("mobile app", 3, 1, 15, 1.0),
    ]


def test_sample_feedback_themes_cover_every_churn_reason(spark):
    themes_df = churn_feedback_themes(spark, sample_folder("sf0.1")).where(
        "top_reason_share > 0.5"
    )
    assert {row.top_reason for row in themes_df.collect()} == set(CHURN_REASONS)


def test_satisfaction_model_beats_training_mean_baseline(spark, output_dir):
    tickets = predict(
        spark, satisfaction_score_estimate, sample_folder("sf0.1"), output_dir
    ).dropna()
    training_sql = "FROM raw_support_tickets WHERE closed_at NOTNULL AND submitted_at < '2024-07-01'"
    [(mean,)] = collect_rows(
        run_sql(
            f"SELECT avg(satisfaction_score) {training_sql}", sample_folder("sf0.1")
        )
    )
    rmses = [
        np.sqrt(((pred - tickets.satisfaction_score) ** 2).mean())
        for pred in (tickets.predicted_score, mean)
    ]
    assert rmses[0] <= 0.97 * rmses[1]
    assert spark.table("reports.satisfaction_errors").first()[1:] == pytest.approx(
        rmses
    )
    assert saved_models(output_dir) == ["satisfaction"]


@pytest.mark.parametrize(
    ("scores", "expected"), [([], None), ([4], 4), ([9, 9], 5), ([2, 3], 2.5)]
)
def test_satisfaction_model_predicts_mean_with_insufficient_training_data(
    spark, tmp_path, scores, expected
):
    timestamps = {"submitted_at": "2024-01-01", "closed_at": "2024-01-02"}
    tickets = [
        timestamps | {"ticket_id": i, "satisfaction_score": score}
        for i, score in enumerate([None, *scores])
    ]
    predictions_df = satisfaction_score_estimate(
        spark, write_dataset(tmp_path, raw_support_tickets=tickets)
    )
    assert collect_rows(predictions_df) == [(0, None, pytest.approx(expected))]


def test_forecast_beats_naive_baseline(spark, output_dir):
    forecast = predict(
        spark, mrr_forecast_by_industry, sample_folder("sf0.1"), output_dir
    ).astype({"actual_mrr": float})
    september_sql = f"FROM {SERIES} JOIN raw_accounts USING (account_id) WHERE month_date = '2024-09-01' GROUP BY ALL"
    baseline = run_sql(
        f"SELECT industry, sum(mrr)::DOUBLE AS repeated {september_sql}",
        sample_folder("sf0.1"),
    )
    forecast = forecast.merge(baseline.to_pandas())
    errors = [
        (pred - forecast.actual_mrr).abs().sum()
        for pred in (forecast.forecast_mrr, forecast.repeated)
    ]
    assert errors[0] < min(errors[1], 0.2 * forecast.actual_mrr.sum())
    assert spark.table("reports.mrr_forecast_errors").first()[:2] == pytest.approx(
        errors
    )


def test_forecast_extrapolates_trend_without_leaking_holdout_months(spark, tmp_path):
    cutoff = date(2024, 9, 30)
    records = [
        subscription(i, day, price=100 if day < cutoff else 5000)
        for i, day in enumerate(DEFAULT_WINDOW.months)
    ]
    data_dir = write_dataset(
        tmp_path, raw_accounts=[{"account_id": 1}], raw_subscriptions=records
    )
    forecast = dict(
        collect_rows(
            mrr_forecast_by_industry(spark, data_dir), "actual_mrr", "forecast_mrr"
        )
    )
    assert forecast == pytest.approx({7100: 2200, 12100: 2300, 17100: 2400})


def test_usage_segments_are_compact_and_centroids_are_saved(spark, output_dir):
    segments = (
        predict(spark, usage_segments, sample_folder("sf0.1"), output_dir)
        .set_index("account_id")
        .segment
    )
    usage = run_sql(
        f"SELECT account_id, feature_name FROM {COMMON_USAGE}", sample_folder("sf0.1")
    ).to_pandas()
    profiles = (
        usage.groupby("account_id")
        .feature_name.value_counts(normalize=True)
        .unstack(fill_value=0)
    )
    centroids = profiles.groupby(segments).mean()
    labels = segments[profiles.index].to_numpy()
    assert list(centroids.index) == [0, 1, 2, 3, 4]

    sq_dists = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (sq_dists.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        sq_dists[np.arange(len(labels)), labels].sum()
        <= 0.5 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    saved_rows = collect_rows(
        spark.table("predictions.usage_segment_profiles"),
        "segment",
        "feature_name",
        "mean_share",
    )
    assert {row[:2]: row[2] for row in saved_rows} == pytest.approx(
        centroids.stack().to_dict()
    )


@pytest.mark.parametrize("favourites", ["a", "aaa", "abab", "abcda"])
def test_fewer_than_k_distinct_profiles_get_one_segment_each(
    spark, tmp_path, favourites
):
    data_dir = write_dataset(
        tmp_path,
        raw_subscriptions=[
            subscription(i, None, account_id=i) for i in range(len(favourites))
        ],
        raw_feature_usage=[
            {"subscription_id": i, "feature_name": name}
            for i, name in enumerate(favourites)
        ]
        * 10,
    )
    assignments = {
        (favourites[account], segment)
        for account, _, segment in collect_rows(usage_segments(spark, data_dir))
    }
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(favourites))
    )
