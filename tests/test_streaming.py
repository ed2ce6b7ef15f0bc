"""Streams process each row exactly once when they crash between write and checkpoint, then restart with new files."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from millrace.session import SHUFFLE_PARTITIONS_SETTING, build_session, clone_session
from millrace.sources.parquet import BATCH_BYTES_SETTING
from millrace.sources.schemas import USAGE_EVENT_KEY
from millrace.storage.folders import SHARED_FOLDER_SETTING, shared_folder
from millrace.streaming import billing, support, usage
from tests.awkward import FILES_PER_TABLE
from tests.support import (
    assert_matches_sql,
    land_file,
    collect_rows,
    run_sql,
    sample_folder,
    stopping_at_publication,
)


@pytest.fixture
def deliver(awkward_folder, tmp_path):
    """Return a function that copies files, selected by index, to a landing directory and returns its path.

    Subscriptions are static, so they are always copied in full.
    """

    def land_files(*file_indices: int) -> str:
        for table_dir in Path(awkward_folder).iterdir():
            target_dir = tmp_path / "landed" / table_dir.name
            target_dir.mkdir(parents=True, exist_ok=True)
            for i, file in enumerate(sorted(table_dir.iterdir())):
                if i in file_indices or table_dir.stem == "raw_subscriptions":
                    shutil.copy2(file, target_dir)
        return str(tmp_path / "landed")

    return land_files


def assert_one_row_per_event(events, data_dir: str) -> None:
    raw_events = run_sql("FROM raw_feature_usage", data_dir)
    keys = collect_rows(events, *USAGE_EVENT_KEY)
    assert len(keys) == len(set(keys)) < raw_events.num_rows
    assert set(keys) == set(collect_rows(raw_events, *USAGE_EVENT_KEY))
    assert set(collect_rows(events)) <= set(collect_rows(raw_events))


@pytest.mark.parametrize(
    ("job", "stops_after"),
    [
        (billing.stream_account_mrr, "subscriptions"),
        (billing.stream_account_mrr, "table"),
        (billing.stream_sync_lag, "summaries"),
        (support.stream_ticket_bursts, "table"),
        (support.stream_escalations_before_churn, "table"),
        (usage.stream_feature_usage_monthly, "table"),
        (usage.stream_feature_error_alerts, "table"),
    ],
)
def test_batch_written_but_not_checkpointed_is_counted_once(
    spark, deliver, output_dir, job, stops_after
):
    job(spark, deliver(2), output_dir)
    with stopping_at_publication(f"/{stops_after}/", published=True):
        job(spark, deliver(0), output_dir)
    assert_matches_sql(spark, job, deliver(1), output_dir=output_dir)


def test_replayed_batch_is_not_deduplicated_against_itself(spark, deliver, output_dir):
    usage.stream_usage_dedup(spark, deliver(2), output_dir)
    with stopping_at_publication("/table/", published=True):
        usage.stream_usage_dedup(spark, deliver(0), output_dir)
    assert_one_row_per_event(
        usage.stream_usage_dedup(spark, deliver(1), output_dir), deliver()
    )


def test_sample_usage_is_deduplicated_by_event_key(spark):
    assert_one_row_per_event(
        usage.stream_usage_dedup(spark, sample_folder("sf0.01")),
        sample_folder("sf0.01"),
    )


def test_extract_lines_are_loaded_or_quarantined_exactly_once_across_runs(
    spark, deliver, output_dir
):
    for file_indices in [2], [], [0]:
        usage.stream_usage_extract_load(spark, deliver(*file_indices), output_dir)
    assert_matches_sql(
        spark, usage.stream_usage_extract_load, deliver(1), output_dir=output_dir
    )
    lines = run_sql(
        "FROM extract_lines WHERE file_name = 'feature_usage.csv' AND line_no > 1",
        deliver(),
    )
    stored = spark.read.parquet(f"{output_dir}/streams/usage_extract/table")
    assert collect_rows(stored, "line_id") == collect_rows(lines, "line_id")


def test_alerts_cap_state_stores_and_use_session_batch_size(
    spark, awkward_folder, output_dir
):
    session = clone_session(
        spark, {SHUFFLE_PARTITIONS_SETTING: 5000, BATCH_BYTES_SETTING: 1}
    )
    usage.stream_feature_error_alerts(session, awkward_folder, output_dir)
    checkpoint = Path(output_dir, "streams/feature_errors/checkpoint")
    assert len(list(checkpoint.glob("state/0/[0-9]*"))) == usage.MAX_ALERT_STATE_STORES
    assert len(list(checkpoint.glob("commits/[0-9]*"))) == FILES_PER_TABLE


def test_alerts_run_after_shared_folder_is_set_on_active_session(
    spark, awkward_folder, output_dir
):
    original_folder = shared_folder(spark)
    active_session = build_session(settings={SHARED_FOLDER_SETTING: output_dir})
    try:
        assert_matches_sql(
            active_session, usage.stream_feature_error_alerts, awkward_folder
        )
        assert Path(output_dir, "millrace").exists()
    finally:
        build_session(settings={SHARED_FOLDER_SETTING: original_folder})


def test_late_tickets_merge_and_extend_bursts(spark, tmp_path, output_dir):
    def ingest_and_get_bursts(*day_hours: str) -> list[tuple]:
        tickets = [
            {"account_id": 1, "submitted_at": f"2024-03-{day_hour}:00:00"}
            for day_hour in day_hours
        ]
        land_file(tmp_path, "raw_support_tickets", tickets)
        bursts = support.stream_ticket_bursts(spark, str(tmp_path), output_dir)
        return [
            (f"{start:%d %H}", f"{end:%d %H}", count)
            for _, start, end, count, _ in collect_rows(bursts)
        ]

    assert ingest_and_get_bursts("01 22", "02 04", "02 05") == [("02 04", "02 05", 2)]
    assert ingest_and_get_bursts("02 01") == [("01 22", "02 05", 4)]
    assert ingest_and_get_bursts("01 17", "01 23", "02 04", "02 10", "02 16") == [
        ("01 17", "02 10", 8)
    ]
