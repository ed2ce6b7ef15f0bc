"""Streaming jobs for product usage: ingestion, deduplication, the monthly mart and error alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, window

from millrace.functions.measures import total
from millrace.models.intermediate import ACCOUNT_MONTH
from millrace.models.marts import USAGE_TOTALS, count_features, monthly_feature_sets
from millrace.models.staging import StagingTables
from millrace.operators.frames import null_safe_filter_join, empty_like
from millrace.operators.narrowing import bloom_prefilter
from millrace.registry import job
from millrace.session import (
    SHUFFLE_PARTITIONS_SETTING,
    clone_session,
    shuffle_partitions,
)
from millrace.sources.extracts import parse_extract
from millrace.sources.parquet import BATCH_BYTES_SETTING, max_batch_bytes, stream_table
from millrace.sources.schemas import RAW_SCHEMAS, USAGE_EVENT_KEY
from millrace.storage.batches import AppendTable, UpsertTable
from millrace.storage.folders import materialize
from millrace.streaming.runner import batch_period_filter, run_batches, stream_folder

# Spark opens and commits one state store per shuffle partition, however little each of them holds.
MAX_ALERT_STATE_STORES = 32


def load_usage_lines(lines: DataFrame, stream_dir: str) -> DataFrame:
    """Parse a stream of extract lines, append them to `<stream_dir>/table` and return all valid rows so far.

    Valid rows go to the `is_kept=true` partition; invalid rows are quarantined with a reason in `is_kept=false`.
    The file sink commits both partitions atomically, exactly once per micro-batch.
    """
    parsed_df = parse_extract(lines, "raw_feature_usage").withColumn(
        "is_kept", col("reason").isNull()
    )
    writer = (
        parsed_df.writeStream.format("parquet")
        .partitionBy("is_kept")
        .trigger(availableNow=True)
    )
    writer.start(
        f"{stream_dir}/table", checkpointLocation=f"{stream_dir}/checkpoint"
    ).awaitTermination()
    loaded_df = lines.sparkSession.read.schema(parsed_df.schema).parquet(
        f"{stream_dir}/table"
    )
    return loaded_df.filter("is_kept").select(
        "line_id", *RAW_SCHEMAS["raw_feature_usage"].names
    )


@job
def stream_usage_extract_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming usage CSV lines exactly once into the typed raw table, quarantining invalid lines."""
    lines = stream_table(spark, data_dir, "extract_lines")
    return load_usage_lines(lines, stream_folder(spark, output_dir, "usage_extract"))


def deduplicate_usage(usage: DataFrame, stream_dir: str) -> DataFrame:
    """Append deduplicated usage events to `<stream_dir>/table` and return all events so far.

    The output table serves as the deduplication state: each micro-batch is anti-joined against stored events with
    the same dates, of which only candidate duplicates are shuffled. Unlike a streaming `dropDuplicates`, this keeps
    no state on the executors.
    """
    event_table = AppendTable(usage.sparkSession, f"{stream_dir}/table", usage.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.dropDuplicates(list(USAGE_EVENT_KEY))
        if previous_batch_ids := event_table.batch_ids(before=batch_id):
            existing_df = event_table.read(previous_batch_ids).filter(
                batch_period_filter(batch_df, "usage_date")
            )
            new_df = null_safe_filter_join(
                new_df,
                bloom_prefilter(existing_df, batch_df, USAGE_EVENT_KEY),
                USAGE_EVENT_KEY,
                "left_anti",
            )
        # Sort by date so that later batches can skip pages using Parquet statistics.
        event_table.write(batch_id, new_df.sortWithinPartitions("usage_date"))

    run_batches(usage, stream_dir, process_batch)
    return event_table.read()


@job
def stream_usage_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered usage events, keeping distinct events that share a `usage_id`."""
    usage = stream_table(spark, data_dir, "raw_feature_usage")
    return deduplicate_usage(usage, stream_folder(spark, output_dir, "usage_events"))


def merge_monthly_usage(monthly_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge a batch's account-month rows with their `features` and totals from `existing_df`."""
    old_df = existing_df.toDF(*(f"old_{name}" for name in existing_df.columns))
    joined_df = monthly_df.join(
        old_df,
        [col(key).eqNullSafe(col(f"old_{key}")) for key in ACCOUNT_MONTH],
        "left",
    )
    sum_exprs = [
        f"coalesce({name} + old_{name}, {name}, old_{name}) AS {name}"
        for name in USAGE_TOTALS
    ]
    return joined_df.selectExpr(
        *ACCOUNT_MONTH,
        "nvl(array_union(features, old_features), features) AS features",
        *sum_exprs,
    )


def maintain_monthly_usage(
    usage: DataFrame, subscriptions: DataFrame, stream_dir: str
) -> DataFrame:
    """Maintain the account-month usage mart in `<stream_dir>/table` from a usage stream and static subscriptions.

    The mart serves as the aggregation state. Distinct feature counts are not additive, so each row stores the set of
    feature names, which is bounded by the number of product features. The mart and subscriptions are prefiltered so
    that a micro-batch shuffles little more than the affected rows.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return monthly_feature_sets(
            batch_df, bloom_prefilter(subscriptions, batch_df, ["subscription_id"])
        )

    table = UpsertTable(
        usage.sparkSession,
        f"{stream_dir}/table",
        ACCOUNT_MONTH,
        aggregate_batch(empty_like(usage)).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        monthly_df = aggregate_batch(batch_df)
        if table.batch_ids(before=batch_id):
            deltas_df = materialize(monthly_df)
            is_affected_month = batch_period_filter(deltas_df, "month_date")
            existing_df = table.read(
                batch_id,
                narrow=lambda df: bloom_prefilter(
                    df.filter(is_affected_month), deltas_df, ACCOUNT_MONTH
                ),
            )
            monthly_df = merge_monthly_usage(deltas_df, existing_df)
        table.write(batch_id, monthly_df)

    run_batches(usage.drop("usage_id"), stream_dir, process_batch)
    return count_features(table.read())


@job
def stream_feature_usage_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the account-month usage mart from the usage stream, including late-arriving events."""
    usage = stream_table(spark, data_dir, "raw_feature_usage")
    subscriptions = StagingTables(spark, data_dir).subscriptions
    return maintain_monthly_usage(
        usage, subscriptions, stream_folder(spark, output_dir, "monthly_usage")
    )


def aggregate_error_windows(
    usage: DataFrame, days: int, min_uses: int, max_error_percent: int
) -> DataFrame:
    """Sum usage and errors per feature over sliding windows of `days` days, for batch or streaming input."""
    sliding_window = window(
        col("usage_date").cast("timestamp_ntz"), f"{days} days", "1 day"
    )
    windowed_df = (
        usage.dropna(subset=["usage_date", "feature_name"])
        .groupBy("feature_name", sliding_window)
        .agg(
            total("usage_count").alias("usage_events"),
            total("error_count").alias("errors"),
        )
    )
    usage_count = col("usage_events")
    is_alert = (usage_count >= min_uses) & (
        col("errors") * 100 > usage_count * max_error_percent
    )
    window_start = to_date("window.start").alias("window_start")
    return windowed_df.select(
        "feature_name",
        window_start,
        "usage_events",
        "errors",
        is_alert.alias("is_alert"),
    )


@job
def stream_feature_error_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = 3,
    min_uses: int = 100,
    max_error_percent: int = 20,
) -> DataFrame:
    """Alert on features with a high error rate over a sliding window of the usage stream (three days by default).

    State is one row per feature and date regardless of event volume, so it stays in Spark's state store without a
    watermark, and late-arriving rows update their windows.
    """
    num_state_stores = min(shuffle_partitions(spark), MAX_ALERT_STATE_STORES)
    session = clone_session(
        spark,
        {
            SHUFFLE_PARTITIONS_SETTING: num_state_stores,
            BATCH_BYTES_SETTING: max_batch_bytes(spark),
        },
    )
    windowed_df = aggregate_error_windows(
        stream_table(session, data_dir, "raw_feature_usage"),
        days,
        min_uses,
        max_error_percent,
    )
    stream_dir = stream_folder(spark, output_dir, "feature_errors")
    table = UpsertTable(
        spark,
        f"{stream_dir}/table",
        ["feature_name", "window_start"],
        windowed_df.schema,
    )
    run_batches(
        windowed_df,
        stream_dir,
        lambda batch_df, batch_id: table.write(batch_id, batch_df),
        mode="update",
    )
    return table.read()
