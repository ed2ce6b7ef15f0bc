"""Build numbered SCD Type 2 versions with validity periods from a state history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    hour,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    unix_date,
    when,
)

from millrace.functions.measures import or_zero


def build_scd2_versions(
    states: DataFrame, key: str, is_hot: Column | None = None
) -> DataFrame:
    """Collapse consecutive equal states per `key` into `state`, `version_no`, `valid_from` and exclusive `valid_to`.

    `states` has at most one row per key and `valid_from`, which is a timestamp or null for an unbounded start.
    `state` is a struct, or null while the key is absent. A null state closes a version without opening a new one.

    Keys matching `is_hot` are partitioned by hour and versioned in parallel, using a summary of their other hours.
    """
    if is_hot is None:
        boundary_defaults = {
            "state_before": lit(None),
            "versions_before": lit(0),
            "change_after": lit(None),
        }
        return _number_versions_within_slices(
            states.withColumns(boundary_defaults), key
        )
    bucketed_states = states.withColumn(
        "hour", when(is_hot, _epoch_hour()).otherwise(0)
    )
    boundaries = _compute_hour_boundaries(bucketed_states.filter(is_hot), key)
    return _number_versions_within_slices(
        bucketed_states.join(boundaries, [key, "hour"], "left"), key, "hour"
    )


def _epoch_hour() -> Column:
    """Return `valid_from` as hours since 1970, or the minimum bigint if it is null (an unbounded start)."""
    hours = unix_date(to_date("valid_from")).cast("long") * 24 + hour("valid_from")
    return coalesce(hours, lit(-(2**63)))


def _number_versions_within_slices(
    states: DataFrame, key: str, *partition_cols: str
) -> DataFrame:
    window = Window.partitionBy(key, *partition_cols).orderBy("valid_from")
    is_first = row_number().over(window) == 1
    previous_state = when(is_first, col("state_before")).otherwise(
        lag("state").over(window)
    )
    changes = states.withColumn("previous", previous_state).filter(
        ~col("state").eqNullSafe(col("previous"))
    )
    running_version_count = count("state").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return changes.select(
        key,
        (or_zero("versions_before") + running_version_count)
        .cast("int")
        .alias("version_no"),
        "state",
        "valid_from",
        coalesce(lead("valid_from").over(window), "change_after").alias("valid_to"),
    ).filter(col("state").isNotNull())


def _compute_hour_boundaries(states: DataFrame, key: str) -> DataFrame:
    """For each key and hour, return the state and version count before it and the time of the first change after it."""
    hour_window = Window.partitionBy(key, "hour").orderBy("valid_from")
    state_changed = ~col("state").eqNullSafe(lag("state").over(hour_window))
    hourly_summary = (
        states.withColumn(
            "is_inner_change", (row_number().over(hour_window) > 1) & state_changed
        )
        .groupBy(key, "hour")
        .agg(
            F.min(struct("valid_from", "state")).alias("first"),
            F.max(struct("valid_from", "state")).alias("last"),
            count(when(col("is_inner_change"), col("state"))).alias("inner_versions"),
            F.min(when(col("is_inner_change"), col("valid_from"))).alias(
                "first_inner_change"
            ),
        )
    )
    asc_window = Window.partitionBy(key).orderBy("hour")
    desc_window = Window.partitionBy(key).orderBy(desc("hour"))
    starts_with_change = ~col("first.state").eqNullSafe(col("state_before"))
    version_count = col("inner_versions") + (
        starts_with_change & col("first.state").isNotNull()
    ).cast("int")
    first_change = when(starts_with_change, col("first.valid_from")).otherwise(
        col("first_inner_change")
    )
    return hourly_summary.withColumn(
        "state_before", lag("last.state").over(asc_window)
    ).select(
        key,
        "hour",
        "state_before",
        F.sum(version_count)
        .over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("versions_before"),
        F.min(first_change)
        .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("change_after"),
    )
