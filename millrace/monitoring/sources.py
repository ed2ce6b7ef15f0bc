"""Raw table monitoring: freshness checks, daily volume checks and column profiling."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lit,
    sort_array,
    to_date,
    when,
)
from pyspark.sql.types import BooleanType, DateType, IntegralType, StructType

from millrace.functions.dates import date_literal, seconds_between, timestamp_literal
from millrace.functions.measures import total
from millrace.operators.calendar import build_date_spine, in_order, zero_fill_totals
from millrace.operators.frames import create_literal_df, stack
from millrace.registry import job
from millrace.sources.parquet import read_raw_tables, read_table
from millrace.window import DEFAULT_WINDOW, ReportingWindow

# The event-time column of each raw table.
TIME_COLUMNS = {
    "raw_accounts": "signup_date",
    "raw_subscriptions": "start_date",
    "raw_feature_usage": "usage_date",
    "raw_support_tickets": "submitted_at",
    "raw_churn_events": "churn_date",
}
EVENT_TABLES = ("raw_feature_usage", "raw_support_tickets", "raw_churn_events")

DEFAULT_CHECK_TIME = datetime(2025, 1, 1, 12)
BASELINE_WEEKS = 8


def check_freshness(
    tables: Mapping[str, DataFrame],
    check_time: datetime,
    warn_hours: int,
    error_hours: int,
) -> DataFrame:
    """Check the age of each table's latest row at or before `check_time`; the status is `error` if there is none."""
    now = timestamp_literal(check_time)

    def summarize_table(table: str) -> DataFrame:
        event_time = col(TIME_COLUMNS[table]).cast("timestamp_ntz")
        return tables[table].agg(
            lit(table).alias("table_name"),
            F.max(when(event_time <= now, event_time)).alias("newest_at"),
            count_if(event_time > now).alias("future_rows"),
            count_if(event_time.isNull()).alias("undated_rows"),
        )

    age = floor(seconds_between(col("newest_at"), now) / 3600)
    status = (
        when(age.isNull() | (age > error_hours), "error")
        .when(age > warn_hours, "warn")
        .otherwise("pass")
    )
    return stack(map(summarize_table, tables)).select(
        "table_name",
        "newest_at",
        age.alias("age_hours"),
        "future_rows",
        "undated_rows",
        status.alias("status"),
    )


@job
def source_freshness(
    spark: SparkSession,
    data_dir: str,
    check_time: datetime = DEFAULT_CHECK_TIME,
    warn_hours: int = 24,
    error_hours: int = 72,
) -> DataFrame:
    """Check the freshness of each raw table before marts are built from it."""
    return check_freshness(
        read_raw_tables(spark, data_dir), check_time, warn_hours, error_hours
    )


def check_daily_volumes(
    tables: Mapping[str, DataFrame], window: ReportingWindow, low: float, high: float
) -> DataFrame:
    """Compare each table's daily row count with the median for the same weekday over the previous eight weeks."""
    event_dates = stack(
        df.select(
            lit(table).alias("table_name"),
            to_date(TIME_COLUMNS[table]).alias("day_date"),
        )
        for table, df in tables.items()
    )
    baseline_start = window.first_month - timedelta(weeks=BASELINE_WEEKS)
    in_range = event_dates.filter(
        col("day_date").between(
            date_literal(baseline_start), date_literal(window.last_day)
        )
    )
    counts = in_range.groupBy("table_name", "day_date").agg(
        count("*").alias("row_count")
    )
    spine = build_date_spine(
        event_dates.sparkSession, baseline_start, window.last_day
    ).select(explode(lit(list(tables))).alias("table_name"), "day_date")

    window_spec = in_order("day_date", "table_name")
    row_count = col("row_count")
    baseline = col("baseline")
    prior_counts = sort_array(
        array(
            *(
                lag(row_count, 7 * week).over(window_spec)
                for week in range(1, BASELINE_WEEKS + 1)
            )
        )
    )
    median = (
        prior_counts[(BASELINE_WEEKS - 1) // 2] + prior_counts[BASELINE_WEEKS // 2]
    ) / 2
    status = (
        when(row_count < low * baseline, "low")
        .when(row_count > high * baseline, "high")
        .otherwise("ok")
    )
    results = (
        zero_fill_totals(spine, counts)
        .withColumn("baseline", median)
        .withColumn("status", status)
    )
    return results.filter(col("day_date") >= date_literal(window.first_month))


@job
def monitor_daily_volume(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    low: float = 0.5,
    high: float = 1.5,
) -> DataFrame:
    """Flag days when a source's row count is far below or above its baseline for that weekday."""
    return check_daily_volumes(
        {table: read_table(spark, data_dir, table) for table in EVENT_TABLES},
        window,
        low,
        high,
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count and most frequent value's count.

    Every column is scanned once. Columns that convert losslessly to bigint share one shuffle of their value
    counts, and the rest are cast to string and share a second.
    """
    columns: list[dict] = []
    unpivoted_by_type: dict[str, list[DataFrame]] = defaultdict(list)
    for table, df in tables.items():
        for type_group, cast_exprs in _lossless_cast_expressions(df.schema).items():
            exploded = df.selectExpr(
                f"posexplode(array({', '.join(cast_exprs.values())})) AS (position, value)"
            )
            unpivoted_by_type[type_group].append(
                exploded.selectExpr(f"{len(columns)} + position AS column_no", "value")
            )
            columns += [
                {"table_name": table, "column_name": name} for name in cast_exprs
            ]
    profiles = stack(
        _aggregate_column_stats(stack(dfs)) for dfs in unpivoted_by_type.values()
    )
    indexed_columns = (
        column | {"column_no": index} for index, column in enumerate(columns)
    )
    column_lookup = create_literal_df(
        profiles.sparkSession,
        indexed_columns,
        "column_no int, table_name string, column_name string",
    )
    return zero_fill_totals(column_lookup, profiles).drop("column_no")


def _lossless_cast_expressions(schema: StructType) -> dict[str, dict[str, str]]:
    """Build cast expressions that preserve distinct values, keyed by type group and column name."""
    exprs_by_type: dict[str, dict[str, str]] = defaultdict(dict)
    for field in schema:
        if isinstance(field.dataType, DateType):
            exprs_by_type["number"][field.name] = f"bigint(unix_date({field.name}))"
        elif isinstance(field.dataType, IntegralType | BooleanType):
            exprs_by_type["number"][field.name] = f"bigint({field.name})"
        else:
            exprs_by_type["text"][field.name] = f"string({field.name})"
    return exprs_by_type


def _aggregate_column_stats(unpivoted: DataFrame) -> DataFrame:
    value_counts = unpivoted.groupBy("column_no", "value").count()
    is_null = col("value").isNull()
    return value_counts.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        total("count", is_null).alias("null_count"),
        count("value").alias("distinct_count"),
        F.max(when(~is_null, col("count"))).alias("top_value_count"),
    )


@job
def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for nulls, distinct values and dominant values."""
    return profile_columns(read_raw_tables(spark, data_dir))
