"""Filter a large stored table to a subset of its keys before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from millrace.operators.frames import null_safe_filter_join

# The Bloom filter has at most 2 ** 20 rows of 64 bits each, regardless of the number of keys.
_FILTER_WORD_BITS = 20

KEY_HASH = "_key_hash"


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in `keys_df`, plus all rows of any false-positive keys.

    Each key in `keys_df` sets one bit of a broadcast Bloom filter. The false-positive rate is 1.5% for a million keys.
    With a hundred million, most other keys pass too, which affects performance but not correctness.
    """
    return df.join(*_build_bloom_filter(df, keys_df, keys), "left_semi")


def flag_bloom_matches(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row passes `bloom_prefilter`."""
    joined_df = df.join(*_build_bloom_filter(df, keys_df, keys), "left")
    return joined_df.select(*df.columns, col("_word").isNotNull().alias(flag_col))


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose key is in `keys_df`, using null-safe equality."""
    return null_safe_filter_join(bloom_prefilter(df, keys_df, keys), keys_df, keys)


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a 64-bit `KEY_HASH` column. Equal keys have the same hash, and different keys may collide."""
    return df.withColumn(KEY_HASH, xxhash64(*keys))


def find_duplicate_hashes(hashed_df: DataFrame) -> DataFrame:
    """Return each `KEY_HASH` that occurs more than once. Rows with any other hash have a unique key."""
    return hashed_df.groupBy(KEY_HASH).count().filter("count > 1").select(KEY_HASH)


def find_missing_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct `key` values in `df` with no match in `lookup_df`, including null."""
    return df.select(key).distinct().join(lookup_df.select(key), key, "left_anti")


def _build_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    word_index = shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitset_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return broadcast(bitset_df), (word_index == col("_word")) & (
        bit_get("_bits", bit_index) == 1
    )
