"""Column expressions for text processing, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_remove,
    coalesce,
    col,
    crc32,
    element_at,
    flatten,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

_WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Appending to an array copies it, so prefix scans run in blocks of this many values.
_SCAN_BLOCK = 256


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, _WHITE_SPACE), "")


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Assign each row to a fold by the CRC-32 of its id as a string, so other tools can reproduce the split."""
    return crc32(col(id_col).cast("string").cast("binary")) % num_folds


def row_key(row_id: Column, text: Column) -> Column:
    """Build a composite document key that tolerates null or duplicate ids. Spark's struct comparison is null-safe."""
    return struct(row_id.alias("id"), xxhash64(text).alias("text_hash"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it for each use in a lambda."""
    return transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum, as set by `combine`, of a non-empty array of non-negative integers."""

    def scan(block: Column, initial: Column) -> Column:
        return aggregate(
            block,
            F.array(initial),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def split_into_blocks(array: Column) -> Column:
        starts = sequence(lit(1), size(array), lit(_SCAN_BLOCK))
        return transform(starts, lambda start: F.slice(array, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks,
            lambda block: aggregate(block, lit(0), lambda acc, x: combine(acc, x)),
        )
        offsets = F.slice(scan(totals, lit(0)), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(scan(block, offset), 2, _SCAN_BLOCK),
            )
        )

    return evaluate_once(evaluate_once(values, split_into_blocks), scan_blocks)


def find_matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost non-overlapping regex matches, or null if there are none.

    Each match has `start` and exclusive `end` offsets in code points, its `value`, and up to `context_chars` characters
    `before` and `after` it, truncated at the adjacent match. The pattern must not match the empty string.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(strides, lambda acc, stride: acc + stride),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(context_chars)).alias("before"),
                left(gaps[i + 1], lit(context_chars)).alias("after"),
            ),
        )

    def build_matches_or_null(values: Column) -> Column:
        return when(
            size(values) > 0,
            evaluate_once(
                split(text, pattern), lambda gaps: build_matches(values, gaps)
            ),
        )

    return evaluate_once(
        regexp_extract_all(text, lit(pattern), 0), build_matches_or_null
    )
