"""Streaming jobs that detect early warning signs in support tickets: bursts and escalations shortly before churn."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    floor,
    hour,
    lit,
    make_dt_interval,
    struct,
    to_date,
    unix_date,
    when,
)

from millrace.functions.dates import date_literal, truncate_to_month, month_diff
from millrace.functions.measures import is_true
from millrace.operators.calendar import in_order, explode_months
from millrace.operators.frames import explode_variants, stack, empty_like
from millrace.operators.skew import salted_join
from millrace.registry import job
from millrace.sources.parquet import stream_table
from millrace.storage.batches import UpsertTable
from millrace.streaming.runner import (
    Transform,
    maintain_aggregates,
    run_batches,
    stream_folder,
)

BURST_GAP_HOURS = 6
ESCALATION_LOOKBACK_DAYS = 30

_BURST_KEY = ["account_id", "burst_start"]
_BURST_COUNTS = ["ticket_count", "escalated_count"]


def aggregate_ticket_slots(tickets: DataFrame) -> DataFrame:
    """Pre-aggregate tickets into one partial burst per account and six-hour slot, which is too short to span a gap."""
    slot_keys = (to_date("submitted_at"), floor(hour("submitted_at") / BURST_GAP_HOURS))
    return (
        tickets.dropna(subset=["account_id", "submitted_at"])
        .groupBy("account_id", *slot_keys)
        .agg(
            F.min("submitted_at").alias("burst_start"),
            F.max("submitted_at").alias("burst_end"),
            count("*").alias("ticket_count"),
            count_if("escalation_flag").alias("escalated_count"),
        )
        .select(*_BURST_KEY, "burst_end", *_BURST_COUNTS)
    )


def merge_bursts(partial_bursts: DataFrame) -> DataFrame:
    """Sessionize each account's partial bursts, merging those that overlap or are less than six hours apart.

    A stored burst (`is_stored`) that is merged into an earlier one also emits a tombstone: a row with no tickets,
    keyed by its old start time, that deletes the stored row.
    """
    start = col("burst_start")
    end = col("burst_end")
    account_window = in_order("burst_start", "account_id")
    gap = start - F.max(end).over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_burst_start = when(
        ~is_true(gap < make_dt_interval(hours=lit(BURST_GAP_HOURS))), start
    )
    sessionized_df = partial_bursts.withColumn("opening", new_burst_start).withColumn(
        "joint_start", F.max("opening").over(account_window)
    )

    merged_start = col("joint_start")
    merged_cols = {
        "burst_start": merged_start,
        "burst_end": end,
        **{name: col(name) for name in _BURST_COUNTS},
    }
    tombstone_cols = {
        "burst_start": when(is_true("is_stored") & (start > merged_start), start),
        "burst_end": end,
    }
    changes_df = sessionized_df.select(
        "account_id", explode_variants(merged_cols, tombstone_cols)
    ).dropna(subset="burst_start")
    return changes_df.groupBy(*_BURST_KEY).agg(
        F.max(end).alias("burst_end"),
        *(F.sum(name).alias(name) for name in _BURST_COUNTS),
    )


def _candidate_burst_filter(tickets: DataFrame) -> Transform:
    min_date = tickets.agg(F.min(to_date("submitted_at"))).first()[0] or date.max
    is_recent = col("burst_end") >= date_sub(date_literal(min_date), 1)
    accounts = tickets.select("account_id").distinct()
    return lambda bursts: bursts.filter(is_recent).join(
        accounts, "account_id", "left_semi"
    )


def maintain_bursts(tickets: DataFrame, stream_dir: str) -> DataFrame:
    """Maintain a ticket stream's bursts in `<stream_dir>/table` and return those with at least two tickets.

    Single-ticket bursts are also stored because a late ticket may extend them. Each micro-batch reads only the stored
    bursts for its accounts that could reach its time range, so older files are skipped using their statistics.
    """
    schema = aggregate_ticket_slots(empty_like(tickets)).schema
    is_tombstone = col("ticket_count") == 0
    table = UpsertTable(
        tickets.sparkSession,
        f"{stream_dir}/table",
        _BURST_KEY,
        schema,
        is_deleted=is_tombstone,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_bursts = aggregate_ticket_slots(batch_df).withColumn(
            "is_stored", lit(False)
        )
        if table.batch_ids(before=batch_id):
            existing_df = table.read(batch_id, narrow=_candidate_burst_filter(batch_df))
            partial_bursts = partial_bursts.unionByName(
                existing_df.withColumn("is_stored", lit(True))
            )
        table.write(batch_id, merge_bursts(partial_bursts))

    run_batches(
        tickets.select("account_id", "submitted_at", "escalation_flag"),
        stream_dir,
        process_batch,
    )
    return table.read().filter(col("ticket_count") > 1)


@job
def stream_ticket_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect ticket bursts per account as tickets arrive. A late ticket may extend a burst or merge two bursts."""
    tickets = stream_table(spark, data_dir, "raw_support_tickets")
    return maintain_bursts(tickets, stream_folder(spark, output_dir, "ticket_bursts"))


def union_churn_signals(churn_events: DataFrame, tickets: DataFrame) -> DataFrame:
    """Union churn events and escalated tickets into one batch or streaming DataFrame with `account_id` and `day`."""
    events = churn_events.select(
        "account_id", col("churn_date").alias("day"), "churn_event_id"
    )
    escalations = tickets.filter("escalation_flag").select(
        "account_id",
        to_date("submitted_at").alias("day"),
        struct("submitted_at", "ticket_id").alias("ticket"),
    )
    return stack([events, escalations]).dropna(subset=["account_id", "day"])


def signals_by_month(signals: DataFrame) -> DataFrame:
    """Assign churn events to their own month and daily escalations to every month whose events they could match."""
    lookahead_days = when(
        col("ticket").isNotNull(), ESCALATION_LOOKBACK_DAYS
    ).otherwise(0)
    month_cols = {
        "month_date": truncate_to_month("day"),
        "month_count": month_diff("day", date_add("day", lookahead_days)) + 1,
    }
    return (
        explode_months(signals.withColumns(month_cols))
        .groupBy("account_id", "month_date", "day", "churn_event_id")
        .agg(count("ticket").alias("tickets"), F.max("ticket").alias("ticket"))
    )


def escalations_before(filed: DataFrame) -> DataFrame:
    """Return churn events in `signals_by_month` output that follow escalations, with their count and latest ticket.

    The lookback window runs over one row per account and day to avoid a many-to-many join of events and tickets.
    """
    key_cols = ["account_id", "month_date", "day"]
    daily_df = filed.groupBy(*key_cols).agg(
        F.sum("tickets").alias("tickets"),
        F.max("ticket").alias("ticket"),
        count("churn_event_id").alias("events"),
    )
    lookback_window = (
        Window.partitionBy(*key_cols[:2])
        .orderBy("day_no")
        .rangeBetween(-ESCALATION_LOOKBACK_DAYS, 0)
    )
    totals_df = daily_df.withColumn("day_no", unix_date("day")).select(
        *key_cols,
        "events",
        F.sum("tickets").over(lookback_window).alias("escalated_count"),
        F.max("ticket").over(lookback_window)["ticket_id"].alias("last_ticket_id"),
    )
    churn_events = filed.dropna(subset="churn_event_id").select(
        "churn_event_id", *key_cols
    )
    return salted_join(
        churn_events, totals_df.filter("events > 0 AND escalated_count > 0"), key_cols
    ).select(
        "churn_event_id",
        "account_id",
        col("day").alias("churn_date"),
        "escalated_count",
        "last_ticket_id",
    )


@job
def stream_escalations_before_churn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match streaming churn events to escalated tickets from the preceding 30 days, regardless of arrival order."""
    streams = (
        stream_table(spark, data_dir, table)
        for table in ("raw_churn_events", "raw_support_tickets")
    )
    return maintain_aggregates(
        union_churn_signals(*streams),
        stream_folder(spark, output_dir, "escalations_before_churn"),
        summarize=signals_by_month,
        roll_up=escalations_before,
        group=["account_id", "month_date"],
        period="month_date",
        key=["churn_event_id"],
    )
