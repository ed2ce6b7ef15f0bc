"""Exact ranks and percentiles without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, log1p, signum, struct, when

from millrace.functions.measures import or_zero

# A band's width is about 3% of its values' magnitude, so the full bigint range needs fewer than 3,000 bands.
_BANDS_PER_LOG_UNIT = 32


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct non-null value of `value_col`, with its rank in the group.

    `ties` counts the rows with that value, `below` those with a smaller value and `group_size` all non-null rows.
    Values are ranked in parallel within logarithmic bands, then offset by the row counts of the preceding bands.
    """
    value = col(value_col).cast("double")
    band = (signum(value) * floor(log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)).cast(
        "int"
    )
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(struct(*group_cols).alias("group"), value_col)
        .agg(count("*").alias("ties"))
        .withColumn("band", band)
    )
    band_counts = histogram.groupBy("group", "band").agg(F.sum("ties").alias("ties"))
    offsets = band_counts.select(
        "group",
        "band",
        _count_preceding_rows(["group"], "band").alias("offset"),
        F.sum("ties").over(Window.partitionBy("group")).alias("group_size"),
    )
    rows_below = (
        col("offset") + _count_preceding_rows(["group", "band"], value_col)
    ).alias("below")
    return histogram.join(offsets, ["group", "band"]).select(
        "group.*", value_col, "ties", rows_below, "group_size"
    )


def _count_preceding_rows(partition_by: Sequence[str], order_by: str) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return or_zero(F.sum("ties").over(preceding_window))


def percentile(value_col: str, quantile: float, where: Column | None = None) -> Column:
    """Return a percentile aggregate over `rank_distinct_values` output, interpolated at `quantile * (n - 1)`."""
    position = (col("group_size") - 1) * quantile
    if where is not None:
        position = when(where, position)

    def value_at(index: Column) -> Column:
        contains_index = index.between(col("below"), col("below") + col("ties") - 1)
        return F.max(when(contains_index, col(value_col).cast("double")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
