"""Operators for inclusive date intervals from `start_date` through `end_date`.

An interval with a null end is open-ended. One with a null start, or an end before its start, is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    nvl,
    shiftright,
    unix_date,
)

from millrace.operators.frames import explode_variants

_BLOCK_BITS = 6
_BLOCK_DAYS = 2**_BLOCK_BITS


def filter_non_empty(intervals: DataFrame) -> DataFrame:
    """Return the intervals that contain at least one day."""
    return intervals.filter(col("start_date") <= coalesce("end_date", "start_date"))


def compute_daily_deltas(
    intervals: DataFrame, key: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Return the number of intervals `started` and the net change in each measure per `key` and `day_date`.

    An interval adds its measures on its start date and subtracts them the day after its end date. A running total
    then gives the sum over active intervals on any day, using two rows per interval instead of one per day.
    """
    start_event = {"day_date": col("start_date"), "started": 1, **measures}
    end_event = {
        "day_date": date_add("end_date", 1),
        **{name: -value for name, value in measures.items()},
    }
    events = (
        filter_non_empty(intervals)
        .select(key, explode_variants(start_event, end_event))
        .filter(col("day_date").isNotNull())
    )
    return events.groupBy(key, "day_date").agg(
        *(F.sum(name).alias(name) for name in ("started", *measures))
    )


def aggregate_covering_intervals(
    days: DataFrame,
    intervals: DataFrame,
    key: str,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each distinct `key` and `day_date` in `days`, aggregate that key's intervals that contain the day.

    `intervals` has one column per measure. Aggregation runs in two stages, so each function must be safe to apply to
    its own partial results, like `F.sum` or `F.max`. Days with no covering interval are omitted.

    A plain range join would compare every day with every interval of the same key. Instead, intervals are split at
    64-day block boundaries, identical segments are pre-aggregated before the shuffle, and each day joins only the
    segments in its own block. A block has 64 days and at most 2,080 distinct segments per key, regardless of skew.
    """

    def to_block(date_col: str) -> Column:
        return shiftright(unix_date(date_col), _BLOCK_BITS)

    probes = (
        days.select(key, "day_date").dropna().withColumn("block", to_block("day_date"))
    )
    # There are fewer than six blocks per year. Listing them avoids expanding every open interval up to an outlier date.
    blocks = lit(
        [row.block for row in probes.select("block").distinct().collect()]
    ).cast("array<int>")
    overlapping_blocks = F.filter(
        blocks,
        lambda block: block.between(
            to_block("start_date"), nvl(to_block("end_date"), block)
        ),
    )
    block_start = date_from_unix_date(col("block") * _BLOCK_DAYS)
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    segments = (
        filter_non_empty(intervals)
        .withColumn("block", explode(overlapping_blocks))
        .groupBy(
            key,
            "block",
            greatest("start_date", block_start).alias("first_day"),
            least("end_date", date_add(block_start, _BLOCK_DAYS - 1)).alias("last_day"),
        )
        .agg(*agg_exprs)
    )
    candidates = probes.distinct().join(segments, [key, "block"])
    matches = candidates.filter(
        col("day_date").between(col("first_day"), col("last_day"))
    )
    return matches.groupBy(key, "block", "day_date").agg(*agg_exprs).drop("block")
