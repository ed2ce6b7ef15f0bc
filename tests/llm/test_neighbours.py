"""Tests for nearest-neighbour search: recall against brute force, exact scores and invalid vector handling."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.neighbours import (
    CollisionCountingParams,
    find_nearest,
    nearest_neighbours,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import collect_rows


def create_vectors_df(spark, rows):
    ids, vectors = zip(*rows)
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def validate_and_compute_recall(
    neighbours_df, vectors: dict, query_ids: list[int]
) -> float:
    """Assert that ranks and cosine scores are correct, then return recall@5."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    unit_vectors = dict(
        zip(ids, matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    )
    rows, hits = collect_rows(neighbours_df), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in sorted(query_ids) for rank in range(1, 6)
    ]
    for query_id in query_ids:
        cosines = {
            vec_id: unit_vectors[query_id] @ unit_vectors[vec_id]
            for vec_id in ids
            if vec_id != query_id
        }
        scores = {
            vec_id: score
            for row_query_id, _, vec_id, score in rows
            if row_query_id == query_id
        }
        assert list(scores.values()) == pytest.approx(
            sorted(map(cosines.get, scores), reverse=True), abs=1e-12
        )
        hits += len(scores.keys() & sorted(cosines, key=cosines.get)[-5:])
    return hits / len(rows)


def test_recall_on_sample_embeddings(spark, sample_dir, sample):
    vectors = sample("embeddings", "embedding")
    assert (
        validate_and_compute_recall(
            nearest_neighbours(spark, sample_dir),
            vectors,
            [n for n in vectors if n % 50 == 0],
        )
        >= 0.9
    )


@pytest.mark.parametrize("spread", [0.01, 0.5, 100])
def test_recall_across_shards_and_blocks_for_varying_cluster_spread(spark, spread):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3, 24))[np.arange(3000) % 3] + spread * rng.normal(
        size=(3000, 24)
    )
    vectors = dict(enumerate((points * rng.uniform(0.1, 10, (3000, 1))).tolist()))
    df = create_vectors_df(spark, vectors.items())
    neighbours_df = find_nearest(
        df.filter("vec_id < 60"), df, shard_rows=2000, block_rows=25
    )
    assert validate_and_compute_recall(neighbours_df, vectors, list(range(60))) >= 0.95


def test_collision_threshold_accepts_vectors_at_radius_and_rejects_at_double_radius():
    params = CollisionCountingParams()
    offsets = np.abs(np.random.default_rng(1).normal(size=(20_000, params.projections)))
    pass_rates = [
        np.mean((distance * offsets <= params.reach).sum(axis=1) >= params.threshold)
        for distance in (1, 2)
    ]
    assert 1 - params.miss_rate <= pass_rates[0] < 1 and pass_rates[1] < 0.001


def test_ties_are_broken_by_smallest_id(spark):
    df = create_vectors_df(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(40, 0, -1)]
    )
    neighbours_df = find_nearest(df.filter("vec_id = 2"), df, shard_rows=10)
    assert collect_rows(neighbours_df, "rank", "vec_id") == [
        (1, 1),
        (2, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]


def test_skips_invalid_vectors_and_returns_all_valid_vectors(spark):
    valid_rows = [(1, [1, 0]), (1, [1, 0]), (2, [-1e300, 0]), (3, [3e-300, 4e-300])]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [None, 1],
        [math.nan, 1],
        [1, -math.inf],
        [1, 0, 0],
    ]
    df = with_clashing_columns(
        create_vectors_df(
            spark, [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 4)]
        )
    )
    expected = [
        (1, 1, 3, 0.6),
        (1, 2, 2, -1),
        (2, 1, 3, -0.6),
        (2, 2, 1, -1),
        (3, 1, 1, 0.6),
        (3, 2, 2, -0.6),
    ]
    assert collect_rows(find_nearest(df, df)) == [
        pytest.approx(row) for row in expected
    ]
    assert (
        find_nearest(df.limit(0), df).isEmpty()
        and find_nearest(df, df.limit(0)).isEmpty()
    )
