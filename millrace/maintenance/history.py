"""Subscription term history as a type 2 slowly changing dimension (SCD2), and the resulting revisions to past MRR."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_date, when

from millrace.functions.measures import is_true, sum_money
from millrace.maintenance.merge import is_delete
from millrace.models.intermediate import active_months
from millrace.operators.calendar import running_total
from millrace.operators.frames import explode_variants, stack
from millrace.operators.latest import get_top_row_per_key
from millrace.operators.skew import SALT_COUNT, preaggregated_join, with_salt_count
from millrace.operators.versions import build_scd2_versions
from millrace.registry import job
from millrace.sources.parquet import read_table
from millrace.storage.catalog import Warehouse
from millrace.window import DEFAULT_WINDOW, ReportingWindow

# Tracked SCD2 columns. Changes to other columns do not create a new version.
COMMERCIAL_TERMS = (
    "account_id",
    "start_date",
    "end_date",
    "plan_tier",
    "seats",
    "mrr_amount",
)

# Columns that determine the account, period and amount of a subscription's MRR contribution.
REVENUE_TERMS = ("account_id", "start_date", "end_date", "is_trial", "mrr_amount")


def subscription_versions(
    snapshot: DataFrame,
    updates: DataFrame,
    tracked_columns: Sequence[str] = COMMERCIAL_TERMS,
) -> DataFrame:
    """Return one row per subscription version. Snapshot versions have a null `valid_from`; deletes leave a gap."""
    state = when(~is_delete(), struct(*tracked_columns)).alias("state")
    changes = updates.select(
        "subscription_id", col("changed_at").alias("valid_from"), "change_id", state
    )
    deduped_changes = get_top_row_per_key(
        changes, ["subscription_id", "valid_from"], ["change_id"]
    ).drop("change_id")
    states = stack(
        [
            snapshot.select("subscription_id", struct(*tracked_columns).alias("state")),
            deduped_changes,
        ]
    )
    states_with_salt_count = with_salt_count(states, updates, ["subscription_id"])
    versions = build_scd2_versions(
        states_with_salt_count, "subscription_id", col(SALT_COUNT) > 1
    )
    is_current = col("valid_to").isNull().alias("is_current")
    return versions.select(
        "subscription_id", "version_no", "state.*", "valid_from", "valid_to", is_current
    )


@job
def subscription_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each subscription's terms with its validity period, for auditing past reports."""
    snapshot, updates = (
        read_table(spark, data_dir, name)
        for name in ("raw_subscriptions", "subscription_updates")
    )
    versions = subscription_versions(snapshot, updates)
    return Warehouse(spark, output_dir).replace_table(
        "history", "subscription_history", versions
    )


def mrr_revisions(
    accounts: DataFrame,
    snapshot: DataFrame,
    updates: DataFrame,
    window: ReportingWindow,
) -> DataFrame:
    """Return the non-zero `mrr_revision` per month and change date, with its running total `revised_so_far`.

    Each version adds its MRR on its `valid_from` date and reverses it on its `valid_to` date, so no month has to be
    recomputed.
    """
    mrr = when(~is_true("is_trial"), col("mrr_amount"))
    addition = {"changed_on": to_date("valid_from"), "revision": mrr}
    reversal = {"changed_on": to_date("valid_to"), "revision": -mrr}
    versions = subscription_versions(snapshot, updates, REVENUE_TERMS)
    deltas = versions.select(
        "account_id", "start_date", "end_date", explode_variants(addition, reversal)
    ).dropna(subset="changed_on")
    monthly_deltas = active_months(deltas, window).select(
        "account_id", "month_date", "changed_on", "revision"
    )
    return (
        preaggregated_join(
            monthly_deltas, accounts.select("account_id"), "account_id", ["revision"]
        )
        .groupBy("month_date", "changed_on")
        .agg(sum_money("revision").alias("mrr_revision"))
        .filter(col("mrr_revision") != 0)
        .withColumn(
            "revised_so_far", running_total("mrr_revision", "changed_on", "month_date")
        )
    )


@job
def mrr_revisions_daily(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Report daily revisions to past months' MRR from backdated changes, to help decide when to close a month."""
    tables = ("raw_accounts", "raw_subscriptions", "subscription_updates")
    return mrr_revisions(
        *(read_table(spark, data_dir, table) for table in tables), window
    )
