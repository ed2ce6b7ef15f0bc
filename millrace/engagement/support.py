"""Support ticket metrics: service levels, backlog, and point-in-time plan and MRR at submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    to_date,
)

from millrace.functions.dates import date_literal, truncate_to_month
from millrace.functions.measures import to_money, accepted_or_default, or_zero, total
from millrace.models.staging import StagingTables
from millrace.operators.calendar import (
    build_date_spine,
    running_total,
    zero_fill_totals,
)
from millrace.operators.frames import explode_variants
from millrace.operators.intervals import aggregate_covering_intervals
from millrace.operators.ranks import percentile, rank_distinct_values
from millrace.operators.skew import salted_join
from millrace.registry import job
from millrace.sources.schemas import TICKET_PRIORITIES
from millrace.window import DEFAULT_WINDOW, ReportingWindow

OTHER_PRIORITY = "other"

_DURATIONS = {
    "first_response_time_minutes": "response_minutes",
    "resolution_time_hours": "resolution_hours",
}
_PERCENTILES = {"median": 0.5, "p90": 0.9}


def service_levels(tickets: DataFrame) -> DataFrame:
    """Compute counts, exact percentiles and satisfaction per month and priority. Negative durations are ignored."""
    keyed = tickets.withColumn(
        "queue",
        struct(truncate_to_month("submitted_at").alias("submitted_month"), "priority"),
    )
    counts = keyed.groupBy("queue").agg(
        count("*").alias("ticket_count"),
        count_if("is_resolved").alias("resolved_count"),
        count_if("escalation_flag").alias("escalated_count"),
        avg("satisfaction_score").alias("avg_satisfaction_score"),
    )
    measures = list(_DURATIONS.values())
    durations = keyed.withColumnsRenamed(_DURATIONS).unpivot(
        "queue", measures, "measure", "duration"
    )
    percentile_exprs = {
        f"{name}_{measure}": percentile(
            "duration", quantile, where=col("measure") == measure
        )
        for measure in measures
        for name, quantile in _PERCENTILES.items()
    }
    ranked = rank_distinct_values(
        durations.filter(col("duration") >= 0), ["queue", "measure"], "duration"
    )
    percentiles = ranked.groupBy("queue").agg(
        *(expr.alias(name) for name, expr in percentile_exprs.items())
    )
    return counts.join(percentiles, "queue", "left").select(
        "queue.*",
        "ticket_count",
        "resolved_count",
        "escalated_count",
        *percentile_exprs,
        "avg_satisfaction_score",
    )


@job
def support_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report response times, resolution times, escalations and satisfaction by month and priority."""
    return service_levels(StagingTables(spark, data_dir).tickets)


def daily_backlog(tickets: DataFrame, window: ReportingWindow) -> DataFrame:
    """Count tickets opened, closed and still open per day and priority, ignoring any closed before submission."""
    first_day = date_literal(window.first_month)
    day = col("day")
    ticket_events = tickets.filter(
        col("submitted_at") <= coalesce("closed_at", "submitted_at")
    ).select(
        accepted_or_default("priority", TICKET_PRIORITIES, OTHER_PRIORITY).alias(
            "priority"
        ),
        explode_variants(
            {"day": to_date("submitted_at"), "opened": 1},
            {"day": to_date("closed_at"), "closed": 1},
        ),
    )
    # Events before the window contribute to the first day's backlog, but not to its opened and closed counts.
    totals = (
        ticket_events.filter(day <= date_literal(window.last_day))
        .groupBy(greatest(day, first_day).alias("day_date"), "priority")
        .agg(
            total("opened", day >= first_day).alias("opened"),
            total("closed", day >= first_day).alias("closed"),
            F.sum(col("opened") - col("closed")).alias("change"),
        )
    )
    spine = build_date_spine(tickets.sparkSession, window.first_month, window.last_day)
    grid = spine.withColumn(
        "priority", explode(lit([*TICKET_PRIORITIES, OTHER_PRIORITY]))
    )
    backlog = running_total("change", "day_date", "priority")
    return zero_fill_totals(grid, totals).withColumn("backlog", backlog).drop("change")


@job
def ticket_backlog_daily(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Track the number of unresolved tickets at the end of each day, by priority."""
    return daily_backlog(StagingTables(spark, data_dir).tickets, window)


def plans_at_submission(tickets: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Enrich each ticket with its account's active subscriptions as of the submission date.

    Adds their count, their total MRR, and the id and plan tier of the most recently started one.
    """
    ticket_dates = tickets.select(
        "ticket_id", "account_id", to_date("submitted_at").alias("day_date")
    )
    intervals = subscriptions.withColumns(
        {
            "active": lit(1),
            "newest": struct("start_date", "subscription_id", "plan_tier"),
        }
    )
    aggregates = {"active": F.sum, "revenue_mrr_amount": F.sum, "newest": F.max}
    account_snapshots = aggregate_covering_intervals(
        ticket_dates, intervals, "account_id", aggregates
    )
    return salted_join(
        ticket_dates, account_snapshots, ["account_id", "day_date"], "left"
    ).select(
        "ticket_id",
        "account_id",
        "newest.subscription_id",
        "newest.plan_tier",
        or_zero("active").alias("active_subscriptions"),
        to_money(or_zero("revenue_mrr_amount")).alias("mrr_at_submission"),
    )


@job
def plan_at_ticket_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticket with its account's plan and revenue as of the submission date, rather than current values."""
    staging = StagingTables(spark, data_dir)
    return plans_at_submission(staging.tickets, staging.subscriptions)
