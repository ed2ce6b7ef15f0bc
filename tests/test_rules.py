"""Tests that each data quality rule flags exactly the rows that violate it. Inputs are intentionally invalid."""

from __future__ import annotations

import json
from datetime import date

import pytest

from millrace.quality import rules
from millrace.quality.results import (
    DataTestError,
    raise_on_blocking_failures,
    summarize_results,
)
from millrace.quality.suites import SUITES
from tests.support import collect_rows, collect_values


@pytest.fixture
def table(spark):
    return lambda columns, values: spark.sql(
        f"SELECT * FROM VALUES {values} AS made_up({columns})"
    )


@pytest.fixture
def plans(table):
    values = "(1, 'Pro', 0), (2, 'pro', -0.01), (2, 'pro', 5), (NULL, NULL, NULL), (NULL, 'Pro ', 100.01)"
    return table("id, tier, price", values)


def test_not_null(plans):
    assert collect_values(rules.not_null("id").violations(plans), "tier") == [
        None,
        "Pro ",
    ]


def test_unique_ignores_nulls(plans):
    assert collect_rows(rules.unique("id").violations(plans)) == [(2, 2)]


def test_accepted_values_requires_exact_match_and_ignores_nulls(plans):
    assert collect_values(
        rules.accepted_values("tier", ["Pro", "it's"]).violations(plans), "tier"
    ) == ["Pro ", "pro", "pro"]


def test_accepted_range_bounds_are_inclusive(plans):
    assert collect_values(
        rules.accepted_range("price", 0, 5).violations(plans), "tier"
    ) == ["Pro ", "pro"]


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_relationship_ignores_null_foreign_keys(request, session):
    sql = request.getfixturevalue(session).sql
    child_df = sql("SELECT explode(array(1, 7, 7, NULL)) AS id")
    parent_tables = {"parent": sql("SELECT explode(array(1, 1, NULL)) AS id")}
    assert collect_values(
        rules.relationship("id", "parent").violations(child_df, parent_tables.get), "id"
    ) == [7, 7]


@pytest.mark.parametrize("rule", [rules.unique_combination, rules.one_row_per_month])
@pytest.mark.parametrize(
    ("keys", "repeated"),
    [
        (
            "(1, '2023-01-01'), (1, '2028-05-01'), (2, '2023-01-01'), (NULL, '2023-01-01')",
            [],
        ),
        ("(1, '2023-01-01'), (1, '2023-01-02'), (1, NULL)", []),
        (
            "(1, '2023-01-01'), (1, '2023-01-01'), (1, '2023-02-01')",
            [(1, date(2023, 1, 1), 2)],
        ),
        ("(1, '2023-01-01'), (NULL, NULL), (NULL, NULL)", [(None, None, 2)]),
    ],
)
def test_composite_key_is_duplicate_only_if_all_columns_match(
    table, rule, keys, repeated
):
    df = table("id, month", keys).selectExpr("id", "date(month) AS month")
    assert collect_rows(rule("id", "month").violations(df)) == repeated


def test_waterfall_rules_have_one_cent_tolerance(table):
    waterfall_df = table(
        "month_date, beginning_mrr, net_new_mrr, ending_mrr",
        """(DATE '2023-01-01', 0, 10, 10.01), (DATE '2023-02-01', 10, 5, 15.02),
           (DATE '2023-03-01', 15.02, 1, 16.02), (DATE '2023-04-01', 16, -17, -1)""",
    )
    violations = collect_rows(
        SUITES["fct_mrr_waterfall_monthly"].offences(waterfall_df),
        "test_name",
        "record_key",
    )
    assert [
        (test_name, json.loads(key)["month_date"]) for test_name, key in violations
    ] == [
        ("accepted_range", "2023-04-01"),
        ("month_chain", "2023-03-01"),
        ("reconciles", "2023-02-01"),
    ]


def test_every_account_waterfall_rule_detects_violations(table):
    suite = SUITES["fct_mrr_waterfall"]
    month = "DATE '2023-01-01'"
    waterfall_df = table(
        "account_id, month_date, prior_mrr, mrr_delta, current_mrr, movement_type",
        f"(7, {month}, 0, 5, 5.02, 'new'), (7, {month}, 0, 5, 5, 'upsell'), (NULL, {month}, 0, 5, 5, 'new')",
    )
    results_df = summarize_results(
        [suite], suite.offences(waterfall_df, lambda _: table("account_id", "(1)"))
    )
    assert dict(collect_rows(results_df, "test_name", "failures")) == {
        "unique_combination": 1,
        "not_null": 1,
        "relationships": 2,
        "accepted_values": 1,
        "delta_arithmetic": 1,
    }


def test_warning_is_reported_but_non_blocking(plans):
    suite = rules.Suite(
        "plans",
        ["id"],
        [rules.unique("id", rules.WARN), rules.accepted_range("price", -1)],
    )
    violations_df = suite.offences(plans)
    results = collect_rows(
        summarize_results([suite], violations_df), "test_name", "status"
    )
    assert results == [("accepted_range", "pass"), ("unique", "warn")]
    raise_on_blocking_failures("plans", violations_df)


def test_row_violating_multiple_rules_is_counted_once(plans):
    checks = [
        rules.unique("id"),
        rules.accepted_values("tier", ["Pro"]),
        rules.accepted_range("price", 0),
    ]
    with pytest.raises(DataTestError) as exc_info:
        raise_on_blocking_failures(
            "plans", rules.Suite("plans", ["id"], checks).offences(plans)
        )
    assert exc_info.value.bad_rows == 3


def test_warehouse_defines_55_distinct_data_tests():
    tests = [
        tuple(suite.describe(rule).values())
        for suite in SUITES.values()
        for rule in suite.rules
    ]
    assert len(tests) == len(set(tests)) == 55
