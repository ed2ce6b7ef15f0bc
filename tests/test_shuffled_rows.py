"""Screening and data tests shuffle full rows only for candidate violations. The invalid test data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from millrace.operators.narrowing import KEY_HASH
from millrace.quality import quarantine, rules
from millrace.sources.parquet import read_raw_tables
from millrace.storage.catalog import Warehouse
from tests.support import (
    make_records,
    collect_rows,
    subscription,
    collect_values,
    write_dataset,
)


def count_shuffled_rows(column: str, df: DataFrame) -> int:
    """Execute `df` and count the records written by shuffles that include `column`."""

    def count_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_records(node.plan())
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return written + sum(
            count_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_records(df._jdf.queryExecution().executedPlan().executedPlan())


def colliding_hash(rows: DataFrame, keys) -> DataFrame:
    return rows.withColumn(KEY_HASH, xxhash64(*keys) % 2)


@pytest.fixture
def events(cluster) -> DataFrame:
    """Return 5,000 distinct rows plus duplicates of two of them."""
    ids = cluster.range(5000).union(cluster.range(2))
    return ids.selectExpr("nullif(id, 0) AS id", "concat('name ', id) AS name")


def test_unique_combination_shuffles_full_rows_only_for_duplicates(events):
    duplicates = rules.unique_combination("id", "name").violations(events)
    assert count_shuffled_rows("name", duplicates) == 4
    assert collect_rows(duplicates) == [(None, "name 0", 2), (1, "name 1", 2)]


def test_hash_collisions_are_not_reported_as_duplicates(events, monkeypatch):
    monkeypatch.setattr(rules, "with_key_hash", colliding_hash)
    assert collect_rows(rules.unique_combination("id", "name").violations(events)) == [
        (None, "name 0", 2),
        (1, "name 1", 2),
    ]


def test_relationship_shuffles_full_rows_only_for_orphans(cluster, events):
    orphans = rules.relationship("id", "parent").violations(
        events, lambda _: cluster.range(4998)
    )
    assert count_shuffled_rows("name", orphans) == 2
    assert collect_rows(orphans) == [(4998, "name 4998"), (4999, "name 4999")]


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_screening_ranks_and_joins_only_candidate_violations(
    cluster, tmp_path, monkeypatch, hashes_collide
):
    valid_rows = [(usage_id, 1, 0) for usage_id in range(500)]
    invalid_rows = [(0, 1, 7), (500, 2, 0), (501, None, 0), (502, 9, 0), (502, 9, 1)]
    data_dir = write_dataset(
        tmp_path,
        raw_accounts=make_records("account_id plan_tier", (1, None), (2, "pro")),
        raw_subscriptions=[
            subscription(1, "2023-01-01"),
            subscription(2, "2023-01-01", account_id=2),
        ],
        raw_feature_usage=make_records(
            "usage_id subscription_id error_count", *invalid_rows, *valid_rows
        ),
    )
    candidate_counts = {}
    with_reasons = quarantine.with_reasons

    def spy_with_reasons(table, rows, valid_tables):
        candidate_counts[table] = rows.count()
        return with_reasons(table, rows, valid_tables)

    monkeypatch.setattr(quarantine, "with_reasons", spy_with_reasons)
    if hashes_collide:
        monkeypatch.setattr(quarantine, "with_key_hash", colliding_hash)
    warehouse = Warehouse(cluster)
    stored = quarantine.split_tables(warehouse, read_raw_tables(cluster, data_dir))

    assert candidate_counts["raw_feature_usage"] == (505 if hashes_collide else 6)
    assert (
        collect_values(stored["raw_feature_usage"], "is_kept")
        == [False] * 5 + [True] * 500
    )
    valid_df, quarantined_df = (
        warehouse.read(layer, "raw_feature_usage")
        for layer in ("screened", "screened_quarantine")
    )
    assert (
        collect_rows(valid_df, "usage_id", "subscription_id", "error_count")
        == valid_rows
    )
    orphan_reason = "subscription_id is null, unknown or quarantined"
    assert collect_rows(quarantined_df, "usage_id", "error_count", "reason") == [
        (0, 7, "repeats another row"),
        (500, 0, orphan_reason),
        (501, 0, orphan_reason),
        (502, 0, orphan_reason),
        (502, 1, f"repeats another row; {orphan_reason}"),
    ]
