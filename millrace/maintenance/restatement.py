"""Restate previously reported months after backdated subscription changes from billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from millrace.maintenance.merge import SNAPSHOT_BATCH, apply_changes, get_latest_changes
from millrace.models.intermediate import ACCOUNT_MONTH, active_terms, mrr_changes
from millrace.models.marts import MOVEMENT_COLUMNS
from millrace.models.staging import apply_staging_model
from millrace.operators.skew import salted_join
from millrace.registry import job
from millrace.sources.parquet import read_table
from millrace.storage.batches import UpsertTable
from millrace.storage.catalog import Warehouse
from millrace.storage.folders import materialize
from millrace.window import DEFAULT_WINDOW, ReportingWindow


def _waterfall(
    accounts: DataFrame, raw_subscriptions: DataFrame, window: ReportingWindow
) -> DataFrame:
    changes = mrr_changes(
        accounts, apply_staging_model("stg_subscriptions", raw_subscriptions), window
    )
    return changes.select(*ACCOUNT_MONTH, *MOVEMENT_COLUMNS)


def affected_accounts(
    snapshot: DataFrame, latest_changes: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Return the accounts for which `latest_changes` alter an MRR amount or its active months within the window.

    Most changes only affect later months or other columns, so their old and new rows net to zero.
    """
    superseded = snapshot.join(latest_changes, "subscription_id", "left_semi")
    old_terms, new_terms = (
        active_terms(apply_staging_model("stg_subscriptions", df), window)
        for df in (superseded, latest_changes.filter("NOT is_deleted"))
    )
    deltas = new_terms.unionByName(
        old_terms.withColumn("revenue_mrr_amount", -col("revenue_mrr_amount"))
    )
    net_deltas = deltas.groupBy("account_id", "first_month_no", "last_month_no").agg(
        F.sum("revenue_mrr_amount").alias("change")
    )
    return net_deltas.filter(col("change") != 0).select("account_id").distinct()


def find_corrections(reported: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the `recomputed` account-months that changed, with their previous values in a `reported` struct."""
    movement = struct(*MOVEMENT_COLUMNS)
    joined = recomputed.join(
        reported.select(*ACCOUNT_MONTH, movement.alias("reported")), ACCOUNT_MONTH
    )
    return joined.filter(movement != col("reported"))


@job
def restate_account_mrr(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Apply backdated changes to the stored waterfall and return the account-months whose MRR or movement changed.

    The snapshot's waterfall is written to `restated/account_waterfall`. Only affected accounts are recomputed.
    Their corrected rows are first written to the audit table `restated.waterfall_corrections`, along with the previous
    values, and then upserted from there into the waterfall.
    """
    accounts, snapshot = (
        read_table(spark, data_dir, table)
        for table in ("raw_accounts", "raw_subscriptions")
    )
    warehouse = Warehouse(spark, output_dir)
    waterfall_table = UpsertTable(
        spark, warehouse.path("restated", "account_waterfall"), ACCOUNT_MONTH
    )
    reported = waterfall_table.write(
        SNAPSHOT_BATCH, _waterfall(accounts, snapshot, window)
    )

    latest_changes = materialize(
        get_latest_changes(read_table(spark, data_dir, "subscription_updates"))
    )
    affected_ids = materialize(
        affected_accounts(snapshot, latest_changes, window).join(
            accounts, "account_id", "left_semi"
        )
    )
    updated_subscriptions = apply_changes(
        salted_join(snapshot, affected_ids, ["account_id"], "left_semi"), latest_changes
    )
    recomputed = _waterfall(affected_ids, updated_subscriptions, window)
    corrections = find_corrections(
        reported.join(affected_ids, "account_id", "left_semi"), recomputed
    )

    audit_rows = warehouse.replace_table(
        "restated", "waterfall_corrections", corrections
    )
    waterfall_table.write(SNAPSHOT_BATCH + 1, audit_rows.drop("reported"))
    return audit_rows.selectExpr(
        *ACCOUNT_MONTH,
        "reported.current_mrr AS mrr_before",
        "current_mrr AS mrr_after",
        "reported.movement_type AS movement_before",
        "movement_type AS movement_after",
    ).filter("mrr_before <> mrr_after OR movement_before <> movement_after")
