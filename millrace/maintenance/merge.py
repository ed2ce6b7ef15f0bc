"""Merge CDC records from the billing connector, handling late, duplicate and out-of-order changes."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit, struct, to_date, xxhash64

from millrace.functions.dates import date_literal, truncate_to_month
from millrace.operators.frames import create_literal_df
from millrace.operators.latest import get_top_row_per_key
from millrace.operators.narrowing import filter_by_keys, bloom_prefilter
from millrace.registry import job
from millrace.sources.parquet import read_table
from millrace.sources.schemas import SUBSCRIPTION_COLUMNS
from millrace.storage.batches import AppendTable, UpsertTable
from millrace.storage.folders import output_folder

# Sort key for a subscription's changes. The change with the highest values takes precedence.
CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")

SNAPSHOT_BATCH = 0

_LEDGER_SCHEMA = "month date, day date, row_count long, checksum decimal(38,0)"


def is_delete() -> Column:
    """Return whether a change deletes its subscription. All other change types carry the full new row."""
    return col("change_type") == "delete"


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change per subscription: the full row, `CHANGE_ORDER_COLUMNS` and `is_deleted`."""
    changes = updates.select(
        *SUBSCRIPTION_COLUMNS, *CHANGE_ORDER_COLUMNS, is_delete().alias("is_deleted")
    )
    return get_top_row_per_key(changes, ["subscription_id"], CHANGE_ORDER_COLUMNS)


def apply_changes(subscriptions: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from `get_latest_changes` to the raw subscriptions."""
    unchanged = subscriptions.join(latest_changes, "subscription_id", "left_anti")
    return unchanged.unionByName(
        latest_changes.filter(~col("is_deleted")).select(*SUBSCRIPTION_COLUMNS)
    )


class SubscriptionTable:
    """The current subscriptions, stored at `path`. A new table is initialised from `snapshot`.

    Deleted subscriptions are kept as tombstones so that an older, late-arriving change cannot reinsert them.
    """

    def __init__(self, path: str, snapshot: DataFrame):
        null_change_columns = {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "change_id": lit(None).cast("long"),
        }
        initial_rows = snapshot.withColumns(
            {**null_change_columns, "is_deleted": lit(False)}
        )
        self._table = UpsertTable(
            snapshot.sparkSession, path, ["subscription_id"], initial_rows.schema
        )
        if not self._table.batch_ids():
            self._table.write(SNAPSHOT_BATCH, initial_rows)

    def last_batch_id(self) -> int:
        """Return the ID of the latest committed batch."""
        return self._table.batch_ids()[-1]

    def merge(self, batch_id: int, updates: DataFrame) -> DataFrame:
        """Upsert and return each subscription's latest change in the batch, if newer than those in earlier batches."""

        def prefilter_applied_changes(df: DataFrame) -> DataFrame:
            return bloom_prefilter(
                df.filter(col("change_id").isNotNull()), updates, ["subscription_id"]
            )

        applied_changes = self._table.read(batch_id, prefilter_applied_changes)
        applied_versions = applied_changes.select(
            "subscription_id", struct(*CHANGE_ORDER_COLUMNS).alias("applied")
        )
        is_newer = col("applied").isNull() | (
            struct(*CHANGE_ORDER_COLUMNS) > col("applied")
        )
        newer_changes = (
            get_latest_changes(updates)
            .join(applied_versions, "subscription_id", "left")
            .filter(is_newer)
        )
        return self._table.write(batch_id, newer_changes.drop("applied"))

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read subscriptions with their `last_change_id`, optionally `before` a batch or for the keys in `only`."""

        def apply_key_filter(df: DataFrame) -> DataFrame:
            return df if only is None else filter_by_keys(df, only, ["subscription_id"])

        live_rows = self._table.read(before, apply_key_filter).filter(
            ~col("is_deleted")
        )
        return live_rows.select(
            *SUBSCRIPTION_COLUMNS, col("change_id").alias("last_change_id")
        )


def daily_sync_checksums(updates: DataFrame) -> DataFrame:
    """Return each `day` of `synced_at` with its `month`, plus a row count and checksum for change detection."""
    checksum = F.sum(xxhash64("change_id").cast("decimal(38,0)")).alias("checksum")
    by_day = updates.groupBy(
        truncate_to_month("synced_at").alias("month"), to_date("synced_at").alias("day")
    )
    return by_day.agg(count("*").alias("row_count"), checksum)


def merge_new_arrivals(
    table: SubscriptionTable, updates: DataFrame, ledger_path: str
) -> None:
    """Merge every `synced_at` day with rows not yet recorded in the ledger, using one new batch per month.

    New rows are picked up however far in the past or future their day is. A batch is recorded in the ledger after it
    is written. If the job fails between the two steps, the batch is replayed, which is safe as merges are idempotent.
    """
    spark = updates.sparkSession
    checksums = daily_sync_checksums(updates)
    ledger = AppendTable(spark, ledger_path, checksums.schema)
    # Safe to collect: there is at most one row per calendar day.
    pending_days = checksums.subtract(ledger.read()).orderBy("day").collect()
    for month, month_rows in groupby(pending_days, lambda row: row.month):
        entries = [row.asDict() for row in month_rows]
        synced_at = col("synced_at")
        in_batch = synced_at.isNull()
        if month:
            in_month = (synced_at >= date_literal(month)) & (
                synced_at < add_months(date_literal(month), 1)
            )
            in_batch = in_month & to_date(synced_at).isin(
                *(date_literal(entry["day"]) for entry in entries)
            )
        batch_id = table.last_batch_id() + 1
        table.merge(batch_id, updates.filter(in_batch))
        ledger.write(batch_id, create_literal_df(spark, entries, _LEDGER_SCHEMA))


@job
def merge_subscription_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the subscription table current by merging the connector's changes in batches."""
    path = f"{output_folder(spark, output_dir)}/incremental/subscriptions"
    table = SubscriptionTable(path, read_table(spark, data_dir, "raw_subscriptions"))
    merge_new_arrivals(
        table,
        read_table(spark, data_dir, "subscription_updates"),
        f"{path}/merged_days",
    )
    return table.read()
