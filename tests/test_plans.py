"""Tests for the physical plan properties that the jobs rely on to scale to large tables."""

from __future__ import annotations

import inspect
import re

import pytest

from millrace.engagement.features import feature_adoption
from millrace.models import marts
from millrace.models.intermediate import mrr_changes, read_mrr_steps
from millrace.models.staging import StagingTables
from millrace.registry import all_jobs
from millrace.window import DEFAULT_WINDOW
from tests.support import get_physical_plan

REPORTS = {
    name: job
    for name, job in all_jobs().items()
    if "output_dir" not in inspect.signature(job).parameters
}


def shuffle_keys(plan: str) -> list[str]:
    """Return the hash partitioning keys of each shuffle, in reverse execution order."""
    return [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\), ", plan)
    ]


@pytest.fixture
def tables(cluster, awkward_folder) -> StagingTables:
    return StagingTables(cluster, awkward_folder)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_table_broadcasts_and_python_udfs(
    cluster, awkward_folder, name
):
    plan = get_physical_plan(REPORTS[name](cluster, awkward_folder))
    assert not re.findall(r"CartesianProduct|NestedLoopJoin|EvalPython", plan)
    # Broadcast hints are allowed only for hot keys, whose count is bounded by the number of partitions.
    assert all("_hot_key" in join for join in re.findall(r"BroadcastHashJoin .*", plan))


def test_mrr_steps_prune_columns_push_down_filter_and_avoid_joins(
    cluster, awkward_folder
):
    plan = get_physical_plan(read_mrr_steps(cluster, awkward_folder, DEFAULT_WINDOW))
    assert (
        "struct<account_id:bigint,start_date:date,end_date:date,mrr_amount:decimal(18,2),is_trial:boolean>"
        in plan
    )
    assert "LessThanOrEqual(start_date,2024-12-31)" in plan
    assert shuffle_keys(plan) == ["account_id", "account_id, month_no"]
    assert "Join" not in plan


def test_account_month_grid_is_never_shuffled(tables):
    changes_df = mrr_changes(tables.accounts, tables.subscriptions, DEFAULT_WINDOW)
    plan = get_physical_plan(
        marts.account_waterfall(changes_df, tables.accounts, tables.churn_events)
    )
    assert plan.index("Generate explode(sequence") < plan.index("Exchange")


def test_usage_is_preaggregated_before_subscription_join(tables):
    plan = get_physical_plan(marts.monthly_usage(tables.usage, tables.subscriptions))
    # The last entry is the shuffle on the subscriptions side of the join.
    leading_keys = [key.partition(",")[0] for key in shuffle_keys(plan)]
    assert leading_keys == [
        "account_id",
        "subscription_id",
        "subscription_id",
        "subscription_id",
    ]
    assert plan.rindex("partial_sum") > plan.index("SortMergeJoin")
    assert "md5" not in plan


def test_feature_adoption_has_three_large_usage_shuffles_and_no_expand(tables):
    plan = get_physical_plan(feature_adoption(tables.usage, tables.subscriptions))
    small_shuffles = ["month_date", "feature_name, month_date"]
    assert shuffle_keys(plan)[:-1] == [
        *small_shuffles,
        "account_id",
        "account_id, feature_name, month_date",
        "subscription_id",
    ]
    assert "Expand" not in plan


@pytest.mark.parametrize(
    "name",
    ["feature_adoption_monthly", "rolling_active_accounts", "usage_before_churn"],
)
def test_usage_table_is_scanned_once(cluster, awkward_folder, name):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*usage_date",
                get_physical_plan(REPORTS[name](cluster, awkward_folder)),
            )
        )
        == 1
    )


def test_top_movers_apply_window_group_limit_before_shuffle(cluster, awkward_folder):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_physical_plan(REPORTS["top_mrr_movers"](cluster, awkward_folder)),
    )
