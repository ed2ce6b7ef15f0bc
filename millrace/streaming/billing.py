"""Streaming jobs over the billing connector's change feed: current MRR per account and connector sync lag."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, to_date

from millrace.functions.dates import truncate_to_hour, seconds_between
from millrace.functions.measures import sum_money
from millrace.maintenance.merge import SNAPSHOT_BATCH, SubscriptionTable
from millrace.models.intermediate import is_active
from millrace.models.staging import apply_staging_model
from millrace.operators.frames import stack
from millrace.operators.narrowing import filter_by_keys
from millrace.registry import job
from millrace.sources.parquet import read_table, stream_table
from millrace.storage.batches import UpsertTable
from millrace.storage.folders import materialize
from millrace.streaming.runner import maintain_aggregates, run_batches, stream_folder
from millrace.window import ReportingWindow

DEFAULT_CURRENT_MONTH = date(2025, 2, 1)


def _contributions(subscriptions: DataFrame, month: date, sign: int = 1) -> DataFrame:
    """Return each raw subscription's contribution to its account's totals in `month`. A `sign` of -1 retracts it."""
    active_df = apply_staging_model("stg_subscriptions", subscriptions).filter(
        is_active(ReportingWindow(month, month))
    )
    return active_df.dropna(subset="account_id").select(
        "account_id",
        lit(sign).alias("active_subscription_count"),
        (col("revenue_mrr_amount") * sign).alias("mrr"),
    )


def _sum_contributions(*contributions: DataFrame) -> DataFrame:
    active_count = F.sum("active_subscription_count").alias("active_subscription_count")
    return (
        stack(contributions)
        .groupBy("account_id")
        .agg(active_count, sum_money("mrr").alias("mrr"))
    )


def maintain_account_mrr(
    updates: DataFrame, snapshot: DataFrame, month: date, stream_dir: str
) -> DataFrame:
    """Maintain and return each account's active subscription count and MRR for `month` in `<stream_dir>/table`.

    Each change retracts the subscription's old row from its old account and adds the new row to its new account, so
    a micro-batch never reads an account's other subscriptions, regardless of how many there are.
    """
    spark = snapshot.sparkSession
    subscription_table = SubscriptionTable(f"{stream_dir}/subscriptions", snapshot)
    initial_totals_df = _sum_contributions(_contributions(snapshot, month))
    is_inactive = col("active_subscription_count") == 0
    mrr_table = UpsertTable(
        spark,
        f"{stream_dir}/table",
        ["account_id"],
        initial_totals_df.schema,
        is_deleted=is_inactive,
    )
    if not mrr_table.batch_ids():
        mrr_table.write(SNAPSHOT_BATCH, initial_totals_df)

    def process_batch(batch_df: DataFrame, stream_batch_id: int) -> None:
        batch_id = SNAPSHOT_BATCH + 1 + stream_batch_id
        merged_df = subscription_table.merge(batch_id, batch_df)
        new_df = merged_df.filter(~col("is_deleted"))
        old_df = subscription_table.read(before=batch_id, only=merged_df)
        deltas_df = materialize(
            _sum_contributions(
                _contributions(new_df, month), _contributions(old_df, month, -1)
            )
        )
        totals_df = mrr_table.read(
            batch_id, narrow=lambda df: filter_by_keys(df, deltas_df, ["account_id"])
        )
        mrr_table.write(batch_id, _sum_contributions(totals_df, deltas_df))

    run_batches(updates, stream_dir, process_batch)
    return mrr_table.read()


@job
def stream_account_mrr(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = DEFAULT_CURRENT_MONTH,
) -> DataFrame:
    """Incrementally update each account's MRR for the current month from the subscription change stream."""
    updates = stream_table(spark, data_dir, "subscription_updates")
    stream_dir = stream_folder(spark, output_dir, f"account_mrr_{month:%Y_%m}")
    return maintain_account_mrr(
        updates, read_table(spark, data_dir, "raw_subscriptions"), month, stream_dir
    )


def deliveries(updates: DataFrame) -> DataFrame:
    """Return one row per change with its sync hour, lag and delivery count (`delivered_rows`)."""
    return updates.groupBy(
        to_date("synced_at").alias("sync_date"),
        truncate_to_hour("synced_at").alias("sync_hour"),
        "change_id",
        seconds_between(col("changed_at"), col("synced_at")).alias("lag_secs"),
    ).agg(count("*").alias("delivered_rows"))


def compute_hourly_lag(delivery_counts: DataFrame, late_after_secs: int) -> DataFrame:
    """Aggregate the output of `deliveries` by hour. A change delivered in multiple batches is counted once."""
    row_count = F.sum("delivered_rows").alias("delivered_rows")
    changes_df = delivery_counts.groupBy("sync_hour", "change_id", "lag_secs").agg(
        row_count
    )
    return changes_df.groupBy("sync_hour").agg(
        row_count,
        count("*").alias("changes"),
        count_if(col("lag_secs") > late_after_secs).alias("late_changes"),
        F.max("lag_secs").alias("max_lag_secs"),
        avg("lag_secs").alias("avg_lag_secs"),
    )


@job
def stream_sync_lag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late_after_secs: int = 86_400,
) -> DataFrame:
    """Monitor connector freshness: hourly change volume, sync lag and duplicate deliveries."""
    return maintain_aggregates(
        stream_table(spark, data_dir, "subscription_updates").select(
            "change_id", "changed_at", "synced_at"
        ),
        stream_folder(spark, output_dir, "sync_lag"),
        summarize=deliveries,
        roll_up=lambda df: compute_hourly_lag(df, late_after_secs),
        group=["sync_hour"],
        period="sync_date",
    )
