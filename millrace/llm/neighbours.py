"""Approximate nearest neighbours by query-aware collision counting (Huang et al., 2015).

Each random projection of the unit vectors is stored as a sorted array. A vector collides with a query in a projection
if it falls in a window centred on the query. Widening the windows incrementally emulates hash tables with growing
buckets ("virtual rehashing"), and each step counts only the newly covered entries. Vectors with enough collisions are
verified by exact cosine similarity. The search stops once the radius covers the k-th nearest neighbour found.

Vectors are hash-partitioned into shards by id, so clusters of duplicates do not cause skew. Each task indexes one
shard and searches it for one block of queries, and Spark merges the per-shard top-k results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from millrace.llm.frames import read_corpus_table

# Radii are distances between unit vectors, so at most 2. The initial radius corresponds to a cosine of about 0.99.
_INITIAL_RADIUS = 0.125


@dataclass(frozen=True)
class CollisionCountingParams:
    """Parameters for the collision-counting search. None of them is fitted to the data.

    A window's half-width is `reach` times the radius, and the radius grows by a factor of at most `growth` per step.
    A vector within the radius stays below the collision threshold with a probability of at most `miss_rate`.
    """

    projections: int = 96
    reach: float = 1.2
    growth: float = 2.0
    miss_rate: float = 0.02
    seed: int = 0

    @cached_property
    def threshold(self) -> int:
        """Minimum collision count for verification: the `miss_rate` quantile for a vector exactly at the radius."""
        trials = self.projections
        p = math.erf(self.reach / math.sqrt(2))
        pmf = (
            math.comb(trials, hits) * p**hits * (1 - p) ** (trials - hits)
            for hits in range(trials)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))


class ProjectionIndex:
    """Index of sorted random projections for one shard. Ties are broken by the order of the input vectors."""

    def __init__(self, vectors: np.ndarray, params: CollisionCountingParams) -> None:
        self._vectors = vectors
        self._norms = np.linalg.norm(vectors, axis=1)
        self._method = params
        self._directions = np.random.default_rng(params.seed).standard_normal(
            (params.projections, vectors.shape[1])
        )
        projected = self._directions @ (vectors / self._norms[:, None]).T
        order = np.argsort(projected, axis=1)
        # Shift the arrays into disjoint ranges and concatenate them, so a single binary search covers them all.
        self._limit = np.linalg.norm(self._directions, axis=1).max() + 1
        self._shifts = 3 * self._limit * np.arange(params.projections)
        self._values = (
            np.take_along_axis(projected, order, axis=1) + self._shifts[:, None]
        ).ravel()
        self._members = order.ravel().astype(np.min_scalar_type(len(vectors)))

    def search(
        self, query: np.ndarray, k: int, skipped: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosines of the `k` nearest vectors found, excluding rows masked by `skipped`."""
        norm = np.linalg.norm(query)
        centres = self._directions @ (query / norm)
        lows = highs = self._entries(centres)
        collisions = np.zeros(len(self._vectors), np.int64)
        is_unverified = ~skipped
        neighbours = np.empty(0, np.int64)
        cosines = np.empty(0)
        radius = _INITIAL_RADIUS
        while is_unverified.any():
            half_width = self._method.reach * radius
            new_lows, new_highs = self._entries(centres - half_width), self._entries(
                centres + half_width
            )
            new_hits = [
                self._members[start:stop]
                for start, stop in (*zip(new_lows, lows), *zip(highs, new_highs))
            ]
            collisions += np.bincount(
                np.concatenate(new_hits), minlength=len(collisions)
            )
            lows, highs = new_lows, new_highs

            candidates = np.flatnonzero(
                is_unverified & (collisions >= self._method.threshold)
            )
            is_unverified[candidates] = False
            # Sum row by row: a matrix product may round identical vectors differently and change the tie-break.
            exact_cosines = (self._vectors[candidates] * query).sum(axis=1) / (
                self._norms[candidates] * norm
            )
            neighbours = np.concatenate([neighbours, candidates])
            cosines = np.concatenate([cosines, exact_cosines])
            top_k = np.lexsort((neighbours, -cosines))[:k]
            neighbours = neighbours[top_k]
            cosines = cosines[top_k]

            kth_distance = (
                math.sqrt(max(2 - 2 * cosines[-1], 0))
                if len(neighbours) == k
                else math.inf
            )
            if kth_distance <= radius:
                break
            radius = min(radius * self._method.growth, kth_distance)
        return neighbours, cosines

    def _entries(self, bounds: np.ndarray) -> list[int]:
        return np.searchsorted(
            self._values, np.clip(bounds, -self._limit, self._limit) + self._shifts
        ).tolist()


def _ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and their vectors, keeping the vector with the lowest hash for duplicate ids."""
    table = table.sort_by("hash")
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    matrix = (
        table["embedding"]
        .take(first_indices)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(ids), -1)
        .astype(float)
    )
    # Scaling by a power of two preserves cosines exactly and prevents overflow on extreme components.
    return ids, np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    # Spark sorts NaN above infinity, so checking the maximum catches both.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    valid_vectors = df.filter(
        col("vec_id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )
    derived_cols = size("embedding").alias("dimensions"), xxhash64("embedding").alias(
        "hash"
    )
    return valid_vectors.select(col("vec_id").cast("long"), "embedding", *derived_cols)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(F.hash("vec_id"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def find_nearest(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    params: CollisionCountingParams = CollisionCountingParams(),
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's `k` nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and the exact cosine `score`.

    Both inputs must have `vec_id` and `embedding`. Every vector is indexed and is a candidate for all queries with a
    different id and the same dimensionality. Ties go to the smaller id, and if there are fewer than `k` candidates, all
    are returned. Rows with a null id are ignored, as are vectors that are null, empty or zero or that contain a null or
    non-finite component. Rows are deduplicated by id, and the result is empty if either input is empty.
    """
    num_shards = vectors.count() // shard_rows + 1
    num_blocks = queries.count() // block_rows + 1

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        results = []
        if len(query_block) and len(shard):
            ids, matrix = _ids_and_matrix(shard)
            index = ProjectionIndex(matrix, params)
            for query_id, query in zip(*_ids_and_matrix(query_block)):
                rows, cosines = index.search(query, k, skipped=ids == query_id)
                results += [
                    (query_id, ids[row], cosine) for row, cosine in zip(rows, cosines)
                ]
        result_type = pa.struct(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        return pa.Table.from_struct_array(pa.array(results, result_type))

    group_keys = "dimensions", "shard", "block"
    query_groups = (
        _filter_valid_vectors(queries)
        .withColumn("block", _hash_partition_id(num_blocks))
        .withColumn("shard", _explode_partition_ids(num_shards))
        .groupBy(*group_keys)
    )
    vector_groups = (
        _filter_valid_vectors(vectors)
        .withColumn("shard", _hash_partition_id(num_shards))
        .withColumn("block", _explode_partition_ids(num_blocks))
        .groupBy(*group_keys)
    )
    candidates = query_groups.cogroup(vector_groups).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all embeddings, of each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest(embeddings.filter(col("vec_id") % 50 == 0), embeddings)
