"""Tests for source mixing: targets against a reference allocation and thresholds against a full sort."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle

import pytest

from millrace.llm.mixing import (
    allocate_copies,
    cycling_weights,
    measure_documents,
    mix_sources,
    named_weights,
    source_mix,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, uses_python_udf
from tests.support import get_physical_plan, collect_rows

BUDGETS = (0.1, 0.5, 1.5, 3.0)


def reference_budget_allocation(sizes: dict, budget: float) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    remaining, targets = Fraction(budget) * sum(sizes.values()), {}
    while weights:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return {source: pytest.approx(float(target)) for source, target in targets.items()}


def sizes_by_source(rows) -> Counter:
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    return sizes


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: a dominant source with several rows per bucket, plus equal-sized and zero-word sources."""
    rng = random.Random(1)
    sources = rng.choices(
        ["web", "Z", "é", "😀", "～", None], [200, 30, 20, 3, 2, 10], k=12_000
    )
    random_rows = [
        (doc_id, "word " * rng.randrange(30), None, source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *random_rows,
        (-1, "", None, "silent"),
        (-2, "a b", None, "twin 1"),
        (-3, "c d", None, "twin 2"),
    ]


@pytest.fixture(scope="module")
def allotted(spark, rows):
    return allocate_copies(documents(spark, rows), cycling_weights(), BUDGETS).toArrow()


@pytest.mark.parametrize("budget", BUDGETS)
def test_redistributes_excess_budget_from_capped_sources(rows, allotted, budget):
    targets = {
        source: target
        for b, source, target in collect_rows(allotted, "budget", "source", "target")
        if b == budget
    }
    assert targets == reference_budget_allocation(sizes_by_source(rows), budget)


def test_source_totals_are_as_close_to_target_as_sorting_by_hash(spark, rows, allotted):
    in_hash_order = collect_rows(
        measure_documents(documents(spark, rows)).select(
            "place", "source_key.source", "size"
        )
    )
    totals = allotted.group_by(["source", "budget", "target"]).aggregate(
        [("taken", "sum")]
    )
    for source, target, allocated in collect_rows(
        totals, "source", "target", "taken_sum"
    ):
        sizes = [size for _, row_source, size in in_hash_order if row_source == source]
        assert abs(allocated - round(target)) == min(
            abs(t - round(target)) for t in accumulate([0, *sizes, *sizes])
        )


def test_copy_counts_are_monotonic_in_budget_and_capped_at_two_epochs(allotted):
    copies = [
        count for *_, count in collect_rows(allotted, "doc_id", "budget", "copies")
    ]
    by_document = [
        copies[start : start + len(BUDGETS)]
        for start in range(0, len(copies), len(BUDGETS))
    ]
    assert all(counts == sorted(counts) for counts in by_document)
    assert set(copies) == {0, 1, 2}


def test_mix_matches_allocated_copies_regardless_of_partitioning(
    cluster, rows, allotted
):
    mix = mix_sources(
        documents(cluster, rows[::-1]).repartition(5), cycling_weights(), 0.5
    )
    copies = collect_rows(allotted, "doc_id", "budget", "copies")
    assert collect_rows(mix, "doc_id", "epoch") == [
        (n, e) for n, budget, count in copies if budget == 0.5 for e in range(count)
    ]


def test_sample_mix_is_filtered_without_python_udf_sort_or_shuffle(
    spark, sample_dir, sample
):
    mix = source_mix(spark, sample_dir)
    assert (
        not uses_python_udf(mix)
        and "Sort" not in get_physical_plan(mix)
        and "hashpartitioning" not in get_physical_plan(mix)
    )
    sizes = {
        doc_id: len(text.encode().split())
        for doc_id, text in sample("documents", "text").items()
    }
    assert dict(collect_rows(mix, "doc_id", "size")) == sizes
    assert mix.groupBy().sum("taken").first()[0] == pytest.approx(
        1.5 * sum(sizes.values()), rel=0.01
    )


def test_allocation_includes_every_edge_case_row(odd_docs):
    allocation = allocate_copies(odd_docs, cycling_weights()).toArrow()
    assert allocation.num_rows == len(EDGE_CASE_ROWS)
    assert dict(
        collect_rows(allocation, "source", "target")
    ) == reference_budget_allocation(sizes_by_source(EDGE_CASE_ROWS), 1.5)


def test_excludes_unlisted_sources_and_preserves_other_columns(odd_docs):
    mix = mix_sources(
        odd_docs.withColumn("epoch", odd_docs.lang),
        named_weights({"books": 1}),
        max_epochs=1,
    )
    assert mix.columns == [*odd_docs.columns, "epoch"]
    assert collect_rows(mix, "doc_id", "copies", "epoch") == [
        (None, "copies", 0),
        (7, "copies", 0),
        (7, "copies", 0),
    ]


def test_empty_input_returns_empty_allocation(no_docs):
    assert allocate_copies(no_docs, cycling_weights()).isEmpty()
