"""Deduplicate to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls rank lowest.

    Using an aggregate instead of a ranking window allows partial aggregation before the shuffle,
    so a hot key shuffles only one row per task.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    top_df = df.groupBy(*keys).agg(F.max(struct(*order_by, *value_cols)).alias("top"))
    return top_df.select(
        *(name if name in keys else f"top.{name}" for name in df.columns)
    )
