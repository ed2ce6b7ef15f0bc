"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from millrace.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    reference_connected_components,
)
from tests.support import collect_rows, collect_values


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_sample_document_groups_match_brute_force(spark, sample_dir, sample):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in sample("documents", "text").items()
    }
    groups = reference_connected_components(
        fingerprints,
        (
            p
            for p in combinations(fingerprints, 2)
            if hamming_distance(*map(fingerprints.get, p)) <= 3
        ),
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert collect_rows(near_duplicate_groups(spark, sample_dir)) == expected
    assert len(set(groups.values())) < len(groups)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_fingerprint_edges_yield_same_components_as_brute_force(cluster, max_distance):
    rng = random.Random(max_distance)
    fingerprints = {0, 0b111, 2**64 - 1, 2**61 - 1, 0b1111 << 20}
    for num_flips in [*range(1, 7)] * 25:
        base_hash = rng.getrandbits(64)
        fingerprints |= {
            base_hash,
            base_hash ^ sum(1 << bit for bit in rng.sample(range(64), num_flips)),
        }
    fingerprints = sorted(map(signed, fingerprints))
    edges = collect_rows(
        link_fingerprints(
            cluster.createDataFrame(zip(fingerprints), "fingerprint long"), max_distance
        )
    )
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert {tuple(sorted(edge)) for edge in edges} <= set(close_pairs)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close_pairs)


def test_successive_edits_are_grouped_transitively(spark):
    words, texts = prose("chain", 400).split(), {}
    for doc_id in random.Random(1).sample(range(60), 60):
        words[doc_id * 6] = "edited"
        texts[doc_id] = " ".join(words)
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = reference_connected_components(
        fingerprints,
        (
            p
            for p in combinations(fingerprints, 2)
            if hamming_distance(*map(fingerprints.get, p)) <= 3
        ),
    )
    assert (
        dict(
            collect_rows(
                group_near_duplicates(documents(spark, texts.items())),
                "doc_id",
                "component_id",
            )
        )
        == groups
    )
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[component_id]) > 3
        for doc_id, component_id in groups.items()
    )


def test_groups_edge_case_rows(odd_docs):
    groups = {None: None, 1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 7: 7, 9: 9, 10: 10}
    expected = {
        (doc_id, signed(reference_simhash(text)), groups[doc_id])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    }
    actual = collect_rows(group_near_duplicates(odd_docs))
    assert set(actual) == expected and len(actual) == len(expected)


def test_deduplication_keeps_one_doc_id_per_group_and_all_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_values(deduplicated_df, "doc_id") == [None, 1, 4, 7, 7, 9, 10]


def test_empty_input_returns_no_groups(no_docs):
    assert group_near_duplicates(no_docs).isEmpty()
