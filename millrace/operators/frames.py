"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, from_json, inline, lit, struct


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_variants(*variants: Mapping[str, Column | int]) -> Column:
    """Return a generator expression that expands each row into one row per variant. Omitted columns default to 0."""
    names = list(dict.fromkeys(name for variant in variants for name in variant))
    structs = [
        struct(*(lit(variant.get(name, 0)).alias(name) for name in names))
        for variant in variants
    ]
    return inline(array(*structs))


def null_safe_filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Semi join or anti join on `keys` using null-safe equality."""
    right_keys = right.select(*(col(key).alias(f"_other_{key}") for key in keys))
    return left.join(
        right_keys, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )


def register_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Register `df` as the temporary view `name` and return it."""
    df.createOrReplaceTempView(name)
    return df


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the column names and types of a batch or streaming DataFrame."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in df.dtypes
    ]
    return df.sparkSession.range(1).selectExpr(*null_exprs).filter("false")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Unlike `createDataFrame`, this starts no Python workers."""
    parsed = from_json(
        lit(json.dumps(list(rows), default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the column's expression at every reference.
    It cannot push one below a generator, so the expression is wrapped in a single-element `explode`.
    """
    return df.select("*", explode(array(expr)).alias(name))
