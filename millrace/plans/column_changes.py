"""Refresh a mart and report its schema changes for downstream consumers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_distinct, inline, lit, struct

from millrace.storage.catalog import Warehouse


def _classify_column_change(old_type: str | None, new_type: str | None) -> str:
    if old_type == new_type:
        return "kept"
    if old_type and new_type:
        return "retyped"
    return "dropped" if old_type else "added"


def replace_mart_and_diff_columns(
    warehouse: Warehouse, mart: str, df: DataFrame
) -> DataFrame:
    """Replace a mart, then write and return `reports.<mart>_columns` with one row per column in the old or new schema.

    Types and counts are read through the catalog, so they match what analysts see. To roll back a change, write the
    previous data again.
    """
    old_types = (
        dict(warehouse.read("marts", mart).dtypes)
        if warehouse.has("marts", mart)
        else {}
    )
    warehouse.replace_table("marts", mart, df)
    stored_df = warehouse.read("marts", mart)
    new_types = dict(stored_df.dtypes)

    def profile_column(name: str) -> Column:
        non_null_count, distinct_count = (
            (count(name), count_distinct(name))
            if name in new_types
            else (lit(None), lit(None))
        )
        return struct(
            lit(name).alias("column_name"),
            lit(old_types.get(name)).cast("string").alias("type_before"),
            lit(new_types.get(name)).cast("string").alias("type_after"),
            lit(
                _classify_column_change(old_types.get(name), new_types.get(name))
            ).alias("change_kind"),
            non_null_count.cast("long").alias("filled_count"),
            distinct_count.cast("long").alias("distinct_count"),
        )

    profile_df = stored_df.agg(
        array(*map(profile_column, old_types | new_types)).alias("columns")
    )
    return warehouse.replace_report(
        f"{mart}_columns", profile_df.select(inline("columns"))
    )
