"""Tests that incrementally maintained tables match a full rebuild, even after an interrupted run."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest

from millrace.maintenance.history import mrr_revisions_daily, subscription_versions
from millrace.maintenance.incremental import (
    IncrementalWaterfall,
    incremental_waterfall_refresh,
)
from millrace.maintenance.merge import SubscriptionTable, merge_subscription_updates
from millrace.maintenance.restatement import restate_account_mrr
from millrace.models.intermediate import ACCOUNT_MONTH, mrr_changes
from millrace.models.staging import StagingTables, apply_staging_model
from millrace.storage.batches import UpsertTable
from millrace.window import DEFAULT_WINDOW, ReportingWindow
from tests.support import (
    assert_matches_sql,
    assert_same_result,
    list_file_mtimes,
    land_file,
    collect_rows,
    stopping_at_publication,
    subscription,
    write_dataset,
)


def change(change_id: int, day: int, subscription_id: int, price: int | None) -> dict:
    """Build a January 2025 CDC record that updates a subscription's price, or deletes the row if no price is given."""
    metadata = {
        "change_id": change_id,
        "changed_at": datetime(2025, 1, day),
        "subscription_id": subscription_id,
    }
    row = (
        subscription(subscription_id, "2023-01-01", price=price, change_type="update")
        if price
        else {"change_type": "delete"}
    )
    return metadata | row


def count_partition_writes(table_dir: str) -> Counter:
    """Count the writes to each partition of a stored table."""
    return Counter(
        path.parent.name.removeprefix("part=")
        for path, _ in list_file_mtimes(table_dir, "part=*/_SUCCESS")
    )


@pytest.fixture
def snapshot(raw):
    return raw(
        "raw_subscriptions",
        [subscription(subscription_id, "2023-01-01") for subscription_id in (1, 2, 3)],
    )


def test_incremental_run_tracks_prior_mrr_without_rewriting_other_months(
    staged, output_dir
):
    accounts_df = staged("stg_accounts", [{"account_id": 1}])
    subscriptions_df = staged(
        "stg_subscriptions",
        [subscription(1, "2023-01-01", "2023-01-31"), subscription(2, "2023-04-09")],
    )
    waterfall = IncrementalWaterfall(
        output_dir, accounts_df, subscriptions_df, date(2023, 1, 1)
    )
    waterfall.catch_up(date(2023, 2, 1))
    initial_mtimes = list_file_mtimes(output_dir)
    waterfall.catch_up(date(2023, 4, 1))
    waterfall.refresh_last_month()
    movements = [
        movement
        for _, movement in collect_rows(waterfall.read(), "month_date", "movement_type")
    ]
    assert movements == ["new", "churn", "no_activity", "reactivation"]
    assert set(initial_mtimes) < set(list_file_mtimes(output_dir))
    assert count_partition_writes(output_dir) == {"2023-03-01": 1, "2023-04-01": 2}


def test_refresh_resumes_from_first_incomplete_month(spark, awkward_folder, output_dir):
    with stopping_at_publication("account_waterfall", occurrence=3):
        incremental_waterfall_refresh(spark, awkward_folder, output_dir)
    assert_matches_sql(
        spark, incremental_waterfall_refresh, awkward_folder, output_dir=output_dir
    )
    assert count_partition_writes(output_dir) == {
        "2024-10-01": 1,
        "2024-11-01": 2,
        "2024-12-01": 2,
    }


@pytest.mark.parametrize(
    ("closes", "new_in"), [(False, date(2023, 3, 1)), (True, date(2023, 2, 1))]
)
def test_month_close_books_late_arriving_billing_in_original_month(
    spark, tmp_path, output_dir, closes, new_in
):
    data_dir = write_dataset(tmp_path / "raw", raw_accounts=[{"account_id": 1}])
    incremental_waterfall_refresh(
        spark, data_dir, output_dir, ReportingWindow.parse("2023-01:2023-02")
    )
    land_file(data_dir, "raw_subscriptions", [subscription(1, "2023-02-28")])
    extended_window = ReportingWindow.parse("2023-01:2023-03")
    waterfall_df = incremental_waterfall_refresh(
        spark, data_dir, output_dir, extended_window, close_open_month=closes
    )
    assert collect_rows(waterfall_df.filter("movement_type = 'new'"), "month_date") == [
        (new_in,)
    ]


def test_out_of_order_changes_do_not_overwrite_newer_updates_or_deletes(
    raw, snapshot, output_dir
):
    table = SubscriptionTable(output_dir, snapshot)
    newer_df = raw(
        "subscription_updates",
        [change(11, 5, 1, 200), change(12, 5, 2, None), change(13, 5, 9, None)],
    )
    older_df = raw(
        "subscription_updates",
        [change(10, 5, 1, 150), change(8, 4, 2, 150), change(9, 4, 4, 40)],
    )
    for batch_id, batch_df in (
        (1, newer_df),
        (2, older_df),
        (2, older_df),
        (3, newer_df),
    ):
        table.merge(batch_id, batch_df)
    current_rows = collect_rows(
        table.read(), "subscription_id", "mrr_amount", "last_change_id"
    )
    assert current_rows == [(1, 200, 11), (3, 100, None), (4, 40, 9)]


def test_interrupted_merge_leaves_previous_version_readable(raw, snapshot, output_dir):
    with stopping_at_publication(output_dir, occurrence=2):
        SubscriptionTable(output_dir, snapshot).merge(
            1, raw("subscription_updates", [change(1, 1, 1, None)])
        )
    assert_same_result(
        SubscriptionTable(output_dir, snapshot).read().drop("last_change_id"), snapshot
    )


def test_restarted_merge_skips_completed_batches(spark, awkward_folder, output_dir):
    with stopping_at_publication("merged_days", occurrence=2):
        merge_subscription_updates(spark, awkward_folder, output_dir)
    for _ in range(2):
        assert_matches_sql(
            spark, merge_subscription_updates, awkward_folder, output_dir=output_dir
        )
    # Five batches: the snapshot, January, February before and after the interruption, and March.
    write_counts = count_partition_writes(
        f"{output_dir}/incremental/subscriptions/batches"
    )
    assert {
        int(batch_id): count for batch_id, count in write_counts.items()
    } == dict.fromkeys(range(5), 1)


def test_resumed_merge_applies_changes_regardless_of_sync_time(
    spark, tmp_path, output_dir
):
    data_dir = write_dataset(
        tmp_path / "raw", raw_subscriptions=[subscription(1, "2023-01-01")]
    )
    sync_times = [
        "2025-02-10 08:00:00",
        "2025-01-31 23:59:59",
        "2052-01-01 00:00:00",
        "2025-02-10 09:00:00",
        None,
    ]
    for i, synced_at in enumerate(sync_times, 1):
        land_file(
            data_dir,
            "subscription_updates",
            [change(i, i, 1, i) | {"synced_at": synced_at}],
        )
        resumed_df = merge_subscription_updates(spark, data_dir, output_dir)
        assert collect_rows(resumed_df, "mrr_amount", "last_change_id") == [(i, i)]
    assert_same_result(resumed_df, merge_subscription_updates(spark, data_dir))


def test_noop_update_creates_no_version_and_delete_leaves_gap(raw, snapshot):
    updates = [
        change(1, 2, 1, 100),
        change(2, 3, 1, 999),
        change(3, 3, 1, None),
        change(4, 7, 1, 100),
    ]
    versions_df = subscription_versions(
        snapshot, raw("subscription_updates", updates * 2)
    ).filter("subscription_id = 1")
    assert collect_rows(
        versions_df, "version_no", "mrr_amount", "valid_from", "valid_to", "is_current"
    ) == [
        (1, 100, None, datetime(2025, 1, 3), False),
        (2, 100, datetime(2025, 1, 7), None, True),
    ]


def test_restatement_matches_full_rebuild_and_reconciles_with_daily_revisions(
    spark, awkward_folder, output_dir
):
    diff_df = restate_account_mrr(spark, awkward_folder, output_dir)
    merged_df = apply_staging_model(
        "stg_subscriptions", merge_subscription_updates(spark, awkward_folder)
    )
    tables = StagingTables(spark, awkward_folder)
    reported_df, rebuilt_df = (
        mrr_changes(tables.accounts, subscriptions_df, DEFAULT_WINDOW).drop(
            "had_mrr_in_earlier_month"
        )
        for subscriptions_df in (tables.subscriptions, merged_df)
    )
    stored_df = UpsertTable(
        spark, f"{output_dir}/restated/account_waterfall", ACCOUNT_MONTH
    ).read()
    assert_same_result(stored_df, rebuilt_df)
    assert_same_result(
        spark.table("restated.waterfall_corrections").drop("reported"),
        rebuilt_df.subtract(reported_df),
    )

    def sum_by_month(df):
        return (
            df.groupBy("month_date")
            .sum("mrr_revision")
            .toDF("month_date", "revision")
            .filter("revision <> 0")
        )

    restated_df = diff_df.selectExpr(
        "month_date", "mrr_after - mrr_before AS mrr_revision"
    )
    assert (
        collect_rows(sum_by_month(mrr_revisions_daily(spark, awkward_folder)))
        == collect_rows(sum_by_month(restated_df))
        != []
    )
