"""Skew-resistant joins and rankings.

Most jobs handle hot keys by aggregating before the shuffle. Jobs that must keep every row salt their hot keys
instead. Adaptive query execution alone is not enough for those jobs: it cannot split window partitions, or joins
whose other side comes directly from an aggregate on the join key.

Each function builds the same plan regardless of table size and does not trigger a Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from millrace.operators.narrowing import find_missing_keys, bloom_prefilter
from millrace.session import shuffle_partitions

SALT_COUNT = "_slices"

# A key is hot if its row count exceeds both this share of an average shuffle partition and the minimum below.
_HOT_KEY_PARTITION_SHARE = 1 / 4
_MIN_HOT_KEY_ROWS = 10

# Salt buckets can hash to the same partition, so even a key just over the threshold gets at least this many.
_MIN_SALT_COUNT = 8


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `_hot_key` hash of each hot key and a `SALT_COUNT` proportional to its row count.

    There are always fewer than four hot keys per shuffle partition, so the result is safe to broadcast.
    """
    counts = df.groupBy(_hash_keys(df, keys).alias("_hot_key")).count()
    avg_partition_rows = F.sum("count") / shuffle_partitions(df.sparkSession)
    skew_ratio = (
        col("count")
        / counts.agg(
            greatest(
                avg_partition_rows * _HOT_KEY_PARTITION_SHARE, lit(_MIN_HOT_KEY_ROWS)
            )
        ).scalar()
    )
    return counts.filter(skew_ratio > 1).select(
        "_hot_key", ceil(skew_ratio * _MIN_SALT_COUNT).alias(SALT_COUNT)
    )


def with_salt_count(
    df: DataFrame, skewed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each key's `SALT_COUNT` to `df`, based on its frequency in `skewed_df`. Keys that are not hot get 1."""
    hot_keys = broadcast(find_hot_keys(skewed_df, keys))
    return (
        df.join(hot_keys, _hash_keys(skewed_df, keys) == col("_hot_key"), "left")
        .drop("_hot_key")
        .fillna(1, SALT_COUNT)
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup_df` with few rows per key. Supports inner, left, left_semi and left_anti joins.

    Hot keys, including null, are salted, and only the lookup rows for those keys are replicated to every salt bucket.
    Counting the keys requires an extra scan of `df`, so materialize it first if it is expensive to compute.
    """
    all_salts = explode(sequence(lit(0), col(SALT_COUNT) - 1))
    replicated_df = (
        with_salt_count(lookup_df, df, keys)
        .withColumn("_slice", all_salts)
        .drop(SALT_COUNT)
    )
    return (
        _add_salt(df, keys)
        .drop(SALT_COUNT)
        .join(replicated_df, [*keys, "_slice"], how)
        .drop("_slice")
    )


def preaggregated_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    measures: Sequence[str],
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Pre-aggregate `measures` by all other columns to reduce hot keys to a few rows, then inner join to `lookup_df`.

    Use this instead of an inner `salted_join` when `measures` will only be aggregated with `agg_func` downstream.
    """
    agg_exprs = [agg_func(name).alias(name) for name in measures]
    return (
        df.groupBy(*df.drop(*measures).columns).agg(*agg_exprs)
        if agg_exprs
        else df.distinct()
    ).join(lookup_df, key)


def find_orphan_rows(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null `key` is missing from `lookup_df`.

    Distinct keys are checked first, so very few matching rows are shuffled. Spark splits this join's skewed
    partitions automatically.
    """
    non_null_df = df.filter(col(key).isNotNull())
    return bloom_prefilter(
        non_null_df, find_missing_keys(non_null_df, lookup_df, key), [key]
    ).join(lookup_df.select(key), key, "left_anti")


def flag_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` that is true for exactly one row per key, the first in ascending `order_by` order.

    Null keys are treated as equal. Hot keys are ranked within each salt bucket, then across the buckets' first rows.
    """

    def is_first_in(*partition_by: str) -> Column:
        return (
            row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)) == 1
        )

    ranked_df = _add_salt(df, keys).withColumn(flag_col, is_first_in(*keys, "_slice"))
    needs_rerank = (col(SALT_COUNT) > 1) & col(flag_col)
    reranked_df = ranked_df.filter(needs_rerank).withColumn(
        flag_col, is_first_in(*keys)
    )
    return (
        ranked_df.filter(~needs_rerank)
        .unionByName(reranked_df)
        .drop(SALT_COUNT, "_slice")
    )


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    # Cast so that a key has the same hash on both sides of a join, even if the column types differ.
    return xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))


def _add_salt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # The salt depends on row content and partition ID, not row order, so it is stable across task retries.
    salt = pmod(F.hash(spark_partition_id(), *df.columns), col(SALT_COUNT))
    return with_salt_count(df, df, keys).withColumn(
        "_slice", when(col(SALT_COUNT) > 1, salt).otherwise(0)
    )
