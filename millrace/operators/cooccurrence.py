"""Count item co-occurrences across owners using matrix multiplication instead of a self-join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

_OWNERS_PER_BLOCK = 4096
_ITEMS_PER_TILE = 1024


def count_shared_owners(
    df: DataFrame, owner_col: str, item_col: str, items_per_tile: int = _ITEMS_PER_TILE
) -> DataFrame:
    """Count `shared_owners` for each pair of string items with a common owner, where `item_a < item_b`.

    `df` has one row per owner and item, so the number of distinct items bounds the size of an owner's basket.
    Each task multiplies the owner-by-item matrix of a block of baskets with its transpose, tile by tile, and
    emits one partial count per pair. Per-owner pairs are never materialized as rows.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _OWNERS_PER_BLOCK):
                baskets = batch.column(0).slice(start, _OWNERS_PER_BLOCK)
                items = baskets.flatten()
                names = pc.unique(items).sort()
                owner_indices = np.repeat(
                    np.arange(len(baskets)), pc.list_value_length(baskets).to_numpy()
                )
                tiles, columns = np.divmod(
                    pc.index_in(items, names).to_numpy(), items_per_tile
                )

                def build_incidence_matrix(tile: int) -> np.ndarray:
                    matrix = np.zeros(
                        (len(baskets), min(items_per_tile, len(names))), np.float32
                    )
                    matrix[owner_indices[tiles == tile], columns[tiles == tile]] = 1
                    return matrix

                for left in range(tiles.max() + 1):
                    transposed = build_incidence_matrix(left).T
                    for right in range(left, tiles.max() + 1):
                        counts = transposed @ build_incidence_matrix(right)
                        a, b = np.nonzero(
                            np.triu(counts, 1) if left == right else counts
                        )
                        pairs = [
                            names.take(a + left * items_per_tile),
                            names.take(b + right * items_per_tile),
                        ]
                        yield pa.record_batch(
                            [*pairs, counts[a, b].astype(np.int64)],
                            ["item_a", "item_b", "owners"],
                        )

    baskets = (
        df.groupBy(owner_col)
        .agg(collect_list(item_col).alias("basket"))
        .select("basket")
    )
    partial_counts = baskets.mapInArrow(
        count_pairs, "item_a string, item_b string, owners long"
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("owners").alias("shared_owners")
    )
