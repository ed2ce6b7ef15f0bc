"""Count corpus units, such as words or byte n-grams, and sum per-unit values for each document.

The unit table grows with the corpus, so it stays distributed. However, the most frequent units make up nearly all of
any text, so a bounded number of them are broadcast to the tasks and only the rest are shuffled and joined.
This split only affects where a value is looked up, never the value itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from millrace.llm.arrays import lengths_to_offsets, split_batches
from millrace.operators.skew import salted_join
from millrace.storage.folders import materialize

MAX_FREQUENT_UNITS = 500_000

_BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Tokeniser:
    """Splits texts into units of type `sql_type`. `cut` returns each unit's source row index, and the units."""

    cut: Callable[[pa.Array], tuple[np.ndarray, pa.Array]]
    sql_type: str


def count_units(docs: DataFrame, tokeniser: Tokeniser) -> DataFrame:
    """Return each distinct `unit` in the corpus with its `count`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                pc.value_counts(tokeniser.cut(batch["text"])[1]).flatten(),
                ["unit", "count"],
            )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, f"unit {tokeniser.sql_type}, count long"
    )
    return partial_counts.groupBy("unit").agg(F.sum("count").alias("count"))


def most_frequent(unit_counts: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows with the highest `count`, using a histogram of a few hundred bins to avoid a sort."""
    count_bin = floor(log2("count") * _BINS_PER_DOUBLING)
    histogram = sorted(unit_counts.groupBy(count_bin).count().collect(), reverse=True)
    running_totals = accumulate(row_count for _, row_count in histogram)
    cutoff_bin = next(
        (
            bin_id
            for (bin_id, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        -1,
    )
    return unit_counts.filter(count_bin > cutoff_bin)


def _look_up(lookup_table: pa.Table, units: pa.Array) -> np.ndarray:
    """Return each unit's value, or NaN if missing. Hashes only the few distinct input units and scans the table."""
    encoded = pc.dictionary_encode(units)
    indices = pc.index_in(lookup_table["unit"], encoded.dictionary)
    values = np.full(len(encoded.dictionary), np.nan)
    values[indices.drop_null().to_numpy()] = (
        lookup_table["value"].filter(indices.is_valid()).to_numpy()
    )
    return values[encoded.indices.to_numpy()]


def sum_over_units(
    docs: DataFrame,
    tokeniser: Tokeniser,
    frequent_values: DataFrame,
    get_rare_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each row's `doc_id`, `n_units`, number of units with a value (`n_valued`) and sum of values (`total`).

    `frequent_values` is a bounded lookup table of `unit` and `value`. `get_rare_values` receives the remaining
    occurrences in a `unit` column and must return `unit` and `value` with at most one row per unit.
    """
    lookup_table = frequent_values.select("unit", "value").toArrow().combine_chunks()

    def sum_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_idx, units = tokeniser.cut(batch["text"])
            values = _look_up(lookup_table, units)
            rare_idx = np.flatnonzero(np.isnan(values))
            values[rare_idx] = 0
            rare_idx = rare_idx[np.argsort(row_idx[rare_idx], kind="stable")]
            rare_offsets = lengths_to_offsets(
                np.bincount(row_idx[rare_idx], minlength=len(batch))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_units": np.bincount(row_idx, minlength=len(batch)),
                    "total": np.bincount(row_idx, values, len(batch)),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, units.take(rare_idx)
                    ),
                }
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_units long, total double, rare array<{tokeniser.sql_type}>"
    partial_sums = docs.select("doc_id", "text").mapInArrow(sum_frequent_values, schema)
    # Materialize so the generated row IDs stay stable across task retries and recomputation.
    sums_with_ids = materialize(
        partial_sums.withColumns(
            {"row": monotonically_increasing_id(), "n_rare": size("rare")}
        )
    )
    rare_units = sums_with_ids.select("row", explode("rare").alias("unit"))
    rare_values = salted_join(
        rare_units,
        get_rare_values(rare_units.select("unit")).select("unit", "value"),
        ["unit"],
    )
    rare_sums = rare_values.groupBy("row").agg(
        count("value").alias("n_rest"), F.sum("value").alias("rest")
    )
    return sums_with_ids.join(rare_sums, "row", "left").select(
        "doc_id",
        "n_units",
        (col("n_units") - col("n_rare") + zeroifnull("n_rest")).alias("n_valued"),
        (col("total") + zeroifnull("rest")).alias("total"),
    )
