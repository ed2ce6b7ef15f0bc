"""Shared helpers for running streams over all available data and maintaining aggregate tables incrementally."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators.frames import empty_like
from millrace.operators.narrowing import filter_by_keys
from millrace.storage.batches import AppendTable, UpsertTable
from millrace.storage.folders import output_folder

Transform = Callable[[DataFrame], DataFrame]
ApplyBatch = Callable[[DataFrame, int], object]


def stream_folder(spark: SparkSession, output_dir: str | None, stream_name: str) -> str:
    """Return the directory that holds a stream's checkpoint and tables."""
    return f"{output_folder(spark, output_dir)}/streams/{stream_name}"


def run_batches(
    stream_df: DataFrame,
    stream_dir: str,
    process_batch: ApplyBatch,
    mode: str = "append",
) -> None:
    """Call `process_batch` with each available micro-batch and its ID. An interrupted batch is replayed on restart."""
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{stream_dir}/checkpoint"
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def batch_period_filter(batch_df: DataFrame, period: str) -> Column:
    """Build a predicate matching rows whose value in the date column `period` occurs in `batch_df`.

    The distinct dates, whose number is bounded by the calendar, are collected to the driver so that the predicate is
    pushed down to the Parquet scan. Older batches hold older periods and are skipped using file statistics.
    """
    dates = [row[0] for row in batch_df.select(period).distinct().collect()]
    is_batch_date = col(period).isin([day for day in dates if day is not None])
    return (is_batch_date | col(period).isNull()) if None in dates else is_batch_date


def maintain_aggregates(
    stream_df: DataFrame,
    stream_dir: str,
    summarize: Transform,
    roll_up: Transform,
    group: Sequence[str],
    period: str,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Incrementally maintain and return a table of `roll_up` aggregates over the stream's full history.

    Late data can correct a result at any time, which rules out a watermark, so Spark's state store would grow
    unbounded in executor memory. State is stored in a Parquet table instead. Each micro-batch is pre-aggregated by
    `summarize` and appended to it. Only the affected groups are recomputed, from all their summaries, and upserted
    by `key`, which defaults to `group`. `period` names a date column that is constant within a group.
    """
    spark = stream_df.sparkSession
    empty_summary_df = summarize(empty_like(stream_df))
    summary_table = AppendTable(
        spark, f"{stream_dir}/summaries", empty_summary_df.schema
    )
    result_table = UpsertTable(
        spark, f"{stream_dir}/table", key or group, roll_up(empty_summary_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_df = summary_table.write(batch_id, summarize(batch_df))
        if previous_batch_ids := summary_table.batch_ids(before=batch_id):
            previous_df = summary_table.read(previous_batch_ids).filter(
                batch_period_filter(affected_df, period)
            )
            affected_df = affected_df.unionByName(
                filter_by_keys(
                    previous_df, affected_df.select(*group).distinct(), group
                )
            )
        result_table.write(batch_id, roll_up(affected_df))

    run_batches(stream_df, stream_dir, process_batch)
    return result_table.read()
