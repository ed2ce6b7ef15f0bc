"""Date spines, gap filling and helpers that explode rows into months without a calendar join."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, date_add, lead

from millrace.functions.dates import date_literal, month_diff
from millrace.window import shift_month


def build_date_spine(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Return one `day_date` row for each day from `first_day` to `last_day`, inclusive."""
    day = date_add(date_literal(first_day), col("id").cast("int"))
    return spark.range(0, (last_day - first_day).days + 1, numPartitions=1).select(
        day.alias("day_date")
    )


def zero_fill_totals(spine: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join `totals` onto `spine` using their shared columns, filling null measures with 0."""
    join_keys = [name for name in spine.columns if name in totals.columns]
    measure_exprs = [
        f"nvl({name}, 0) AS {name}" for name in totals.columns if name not in join_keys
    ]
    return spine.join(totals, join_keys, "left").selectExpr(
        *spine.columns, *measure_exprs
    )


def explode_months(df: DataFrame) -> DataFrame:
    """Explode each row into `month_count` monthly rows starting at `month_date`; `age` is the zero-based offset."""
    exploded = df.selectExpr("*", "explode(sequence(0, month_count - 1)) AS age")
    return exploded.withColumn("month_date", add_months("month_date", "age"))


def fill_missing_months(
    totals: DataFrame, group_cols: Sequence[str], last_month: date
) -> DataFrame:
    """Zero-fill the missing months in `totals`, from each group's first month through `last_month`."""
    next_month_date = lead("month_date").over(in_order("month_date", *group_cols))
    month_count = month_diff(
        "month_date",
        coalesce(next_month_date, date_literal(shift_month(last_month, 1))),
    )
    key_cols = [*group_cols, "month_date"]
    measure_exprs = [
        f"IF(age = 0, {name}, 0) AS {name}"
        for name in totals.columns
        if name not in key_cols
    ]
    return explode_months(totals.withColumn("month_count", month_count)).selectExpr(
        *key_cols, *measure_exprs
    )


def in_order(order_col: str, *partition_cols: str) -> WindowSpec:
    """Return a time-ordered window spec.

    Each window partition runs in a single task, so its size should be bounded by the number of calendar periods.
    """
    return Window.partitionBy(*partition_cols).orderBy(order_col)


def so_far(order_col: str, *partition_cols: str) -> WindowSpec:
    """Return the `in_order` window spec with a cumulative frame, from unbounded preceding to the current row."""
    return in_order(order_col, *partition_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def running_total(
    value_col: str | Column, order_col: str, *partition_cols: str
) -> Column:
    """Return the cumulative sum of `value_col`, including the current row."""
    return F.sum(value_col).over(so_far(order_col, *partition_cols))
