"""Tests for the operators: correctness against brute-force Python, and partition balance under key skew."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from millrace.operators.calendar import fill_missing_months
from millrace.operators.chains import resolve_chain_roots
from millrace.operators.cooccurrence import count_shared_owners
from millrace.operators.intervals import aggregate_covering_intervals
from millrace.operators.latest import get_top_row_per_key
from millrace.operators.narrowing import filter_by_keys, bloom_prefilter
from millrace.operators.ranks import percentile, rank_distinct_values
from millrace.operators.skew import (
    SALT_COUNT,
    find_hot_keys,
    salted_join,
    preaggregated_join,
    flag_first_per_key,
    find_orphan_rows,
    with_salt_count,
)
from millrace.operators.versions import build_scd2_versions
from millrace.session import SHUFFLE_PARTITIONS_SETTING, clone_session
from tests.support import assert_same_result, collect_rows, collect_values


def day(offset: int) -> date:
    return date(1969, 10, 1) + timedelta(offset)


def largest_partition_share(df) -> float:
    partition_sizes = collect_values(df.groupBy(spark_partition_id()).count(), "count")
    return partition_sizes[-1] / sum(partition_sizes)


@pytest.fixture(scope="module")
def skewed(cluster):
    """Return 6,000 rows, of which a third have key 0 and a sixth have a null key."""
    return cluster.range(6000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id % 700 END AS key", "id"
    )


@pytest.fixture(scope="module")
def names(cluster):
    return cluster.range(600).selectExpr(
        "int(id) AS key", "concat('name ', id) AS name"
    )


def test_only_hot_keys_are_salted(skewed):
    hot_rows_df = with_salt_count(skewed, skewed, ["key"]).filter(col(SALT_COUNT) > 1)
    assert set(collect_rows(hot_rows_df, "key", SALT_COUNT)) == {(0, 86), (None, 43)}


def test_salting_handles_any_number_of_hot_keys(spark):
    df = (
        clone_session(spark, {SHUFFLE_PARTITIONS_SETTING: 2000})
        .range(90_000)
        .selectExpr("id % 300 AS key")
    )
    assert collect_values(find_hot_keys(df, ["key"]), SALT_COUNT) == [214] * 300


def test_skew_operators_are_lazy(cluster, names):
    failing_df = cluster.range(10).selectExpr(
        "IF(id < 0, id, raise_error('ran too early')) AS key", "id"
    )
    salted_join(failing_df, names, ["key"])
    preaggregated_join(failing_df, names, "key", ["id"])
    find_orphan_rows(failing_df, names, "key")
    flag_first_per_key(failing_df, ["key"], ["id"], "is_first")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, names, how):
    assert_same_result(
        salted_join(skewed, names, ["key"], how), skewed.join(names, "key", how)
    )


def test_salted_join_reduces_partition_skew(skewed, names):
    assert largest_partition_share(skewed.join(names, "key", "left")) > 1 / 3
    assert largest_partition_share(salted_join(skewed, names, ["key"], "left")) < 1 / 5


def test_preaggregated_join_reduces_hot_key_to_one_row(skewed, names):
    expected_df = (
        skewed.join(names, "key").groupBy("key", "name").agg(F.sum("id").alias("id"))
    )
    assert_same_result(
        preaggregated_join(skewed, names, "key", ["id"]),
        expected_df.select("key", "id", "name"),
    )


def test_flags_exactly_one_lowest_row_per_key(skewed):
    flagged_df = flag_first_per_key(skewed.union(skewed), ["key"], ["id"], "is_first")
    assert flagged_df.count() == 12_000
    assert collect_rows(flagged_df.filter("is_first"), "key", "id") == collect_rows(
        skewed.groupBy("key").min("id")
    )


def test_stored_rows_are_filtered_to_batch_keys_before_shuffle(cluster):
    stored_df = cluster.range(200_000).selectExpr("nullif(id, 0) AS key")
    batch_df = cluster.range(0, 200_000, 10).selectExpr("int(nullif(id, 0)) AS key")
    assert 20_000 <= bloom_prefilter(stored_df, batch_df, ["key"]).count() < 20_200
    assert collect_values(filter_by_keys(stored_df, batch_df, ["key"]), "key") == [
        None,
        *range(10, 200_000, 10),
    ]


def test_top_row_per_key_returns_whole_row_and_ranks_nulls_last(spark):
    df = spark.sql(
        "VALUES (1, NULL, 'a'), (1, 2, NULL), (1, 1, 'z'), (2, NULL, 'b')"
    ).toDF("key", "rank", "text")
    assert collect_rows(get_top_row_per_key(df, ["key"], ["rank"])) == [
        (1, 2, None),
        (2, None, "b"),
    ]


def test_fills_missing_months_from_first_month_of_each_group(spark):
    totals_df = spark.createDataFrame(
        [
            (None, date(2023, 11, 1), 5),
            (None, date(2024, 1, 1), 7),
            ("b", date(2023, 12, 1), 1),
        ],
        "name string, month_date date, amount int",
    )
    filled_rows = collect_rows(
        fill_missing_months(totals_df, ["name"], date(2024, 1, 1))
    )
    assert [(name, month.month, amount) for name, month, amount in filled_rows] == [
        (None, 11, 5),
        (None, 12, 0),
        (None, 1, 7),
        ("b", 12, 1),
        ("b", 1, 0),
    ]


def test_ranks_and_percentiles_are_exact(cluster):
    rng = random.Random(1)
    groups = {
        None: [rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 15)) for _ in range(300)],
        "ties": [rng.randrange(995, 1005) for _ in range(200)] + [0],
        "single": [7],
    }
    records = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    ranked_df = rank_distinct_values(
        cluster.createDataFrame(records, "name string, value long"), ["name"], "value"
    )
    assert set(collect_rows(ranked_df)) == {
        (
            name,
            value,
            values.count(value),
            sum(other < value for other in values),
            len(values),
        )
        for name, values in groups.items()
        for value in values
    }
    quantiles = [0.0, 0.5, 0.9, 1.0]
    for name, *actual in (
        ranked_df.groupBy("name")
        .agg(*(percentile("value", q) for q in quantiles))
        .collect()
    ):
        assert actual == pytest.approx(
            np.quantile(groups[name], quantiles).tolist(), rel=1e-12
        )


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_resolves_roots_for_chains_of_any_length(request, session):
    rng = random.Random(2)
    links = {(-5, end): end - 1 for end in range(1500)}
    links |= {
        (key, end): end - rng.randint(1, 4)
        for key in range(9)
        for end in rng.sample(range(60, 120), 40)
    }
    link_ids = {link: i for i, link in enumerate(links)}

    def build_expected_row(key: int, end: int) -> tuple:
        root, length = end, 1
        while (key, links[key, root]) in links:
            root, length = links[key, root], length + 1
        return (
            key,
            day(end),
            link_ids[key, end],
            link_ids[key, root],
            day(links[key, root]),
            length,
        )

    records = [
        (key, link_ids[key, end], day(start), day(end))
        for (key, end), start in links.items()
    ]
    schema = "key long, link_id long, start_date date, next_start_date date"
    links_df = request.getfixturevalue(session).createDataFrame(records, schema)
    assert collect_rows(resolve_chain_roots(links_df, "key")) == sorted(
        build_expected_row(*link) for link in links
    )


@pytest.mark.parametrize("items_per_tile", [3, 1024])
def test_shared_owner_counts_match_brute_force_pair_counts(cluster, items_per_tile):
    rng = random.Random(3)
    items = ["", "API", "api", "api ", "ü", "～", "😀", *"bcd"]
    baskets = [rng.sample(items, rng.randint(1, len(items))) for _ in range(90)]
    records = [(owner, item) for owner, basket in enumerate(baskets) for item in basket]
    owner_items_df = cluster.createDataFrame(records, "owner long, item string")
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    result_df = count_shared_owners(owner_items_df, "owner", "item", items_per_tile)
    assert collect_rows(result_df) == sorted(
        (*pair, owner_count) for pair, owner_count in pair_counts.items()
    )


def test_aggregates_exactly_the_intervals_covering_each_date(cluster):
    rng = random.Random(4)
    spans = [
        (rng.randrange(3), rng.randrange(300), rng.choice([-1, 0, 63, 64, 150, None]))
        for _ in range(60)
    ]
    intervals = [
        (key, day(start), None if length is None else day(start + length), 1)
        for key, start, length in spans
    ]
    probes = [
        (key, day(offset))
        for key in range(4)
        for offset in [*range(-2, 400), 2_000_000]
    ]
    expected_counts = Counter(
        (key, dt)
        for key, dt in probes
        for span_key, start, end, _ in intervals
        if span_key == key and start <= dt <= (end or dt)
    )
    result_df = aggregate_covering_intervals(
        cluster.createDataFrame(
            [*probes, *probes, (0, None), (None, day(5))], "key long, day_date date"
        ),
        cluster.createDataFrame(
            [*intervals, (0, None, None, 1)],
            "key long, start_date date, end_date date, n int",
        ),
        "key",
        {"n": F.sum},
    )
    assert collect_rows(result_df) == sorted(
        (*probe, count) for probe, count in expected_counts.items()
    )


@pytest.mark.parametrize("is_hot", [None, "key < 2"])
def test_scd2_versions_collapse_consecutive_identical_states(cluster, is_hot):
    rng = random.Random(5)
    records = []
    expected = []
    for key in range(3):
        minutes = sorted(rng.sample(range(30 * 60), 90))
        timestamps = [
            None,
            *(
                datetime(2024, 12, 31, 9) + timedelta(minutes=minute)
                for minute in minutes
            ),
        ]
        changelog = [
            (ts, rng.choice([None, {"price": None}, *[{"price": 1}] * 5]))
            for ts in timestamps
        ]
        records += [(key, ts, state) for ts, state in changelog]
        run_starts = [
            next(run) for _, run in groupby(changelog, key=lambda entry: entry[1])
        ]
        end_times = [ts for ts, _ in run_starts[1:]] + [None]
        versions = [
            (state, start, end)
            for (start, state), end in zip(run_starts, end_times)
            if state
        ]
        expected += [
            (key, version_no, *version)
            for version_no, version in enumerate(versions, 1)
        ]
    states_df = cluster.createDataFrame(
        records, "key long, valid_from timestamp_ntz, state struct<price: int>"
    )
    assert (
        collect_rows(
            build_scd2_versions(
                states_df, "key", None if is_hot is None else expr(is_hot)
            )
        )
        == expected
    )
