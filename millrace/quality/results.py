"""Run data tests, store their failures and summarize the results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, when

from millrace.functions.measures import total
from millrace.operators.calendar import zero_fill_totals
from millrace.operators.frames import create_literal_df, stack
from millrace.quality.rules import ERROR, WARN, ReadTable, Suite
from millrace.session import run_concurrently
from millrace.storage.catalog import Warehouse

FAILURES_LAYER = "test_failures"

_TEST_KEY = ["model", "column_name", "test_name", "severity"]


class DataTestError(Exception):
    """Raised when rows of a model fail a blocking test."""

    def __init__(self, model: str, bad_rows: int):
        super().__init__(f"{bad_rows} rows of {model} break a blocking test")
        self.model = model
        self.bad_rows = bad_rows


def store_failures(
    warehouse: Warehouse,
    suite: Suite,
    df: DataFrame,
    read_parent: ReadTable | None = None,
) -> DataFrame:
    """Evaluate every rule of a suite on `df` and overwrite `test_failures.<model>` with the failures."""
    return warehouse.replace_table(
        FAILURES_LAYER, suite.model, suite.offences(df, read_parent)
    )


def read_failures(warehouse: Warehouse, suites: Iterable[Suite]) -> DataFrame:
    """Read the failures most recently written by `store_failures` for these suites."""
    return stack(warehouse.read(FAILURES_LAYER, suite.model) for suite in suites)


def run_suites(
    warehouse: Warehouse, suites: Sequence[Suite], read_table: ReadTable
) -> DataFrame:
    """Run all suites on tables from `read_table` without stopping on test failures, and return a results summary."""

    def run_suite(suite: Suite) -> DataFrame:
        return store_failures(warehouse, suite, read_table(suite.model), read_table)

    return summarize_results(
        suites, stack(run_concurrently(warehouse.spark, run_suite, suites))
    )


def summarize_results(suites: Iterable[Suite], failures: DataFrame) -> DataFrame:
    """Return one row per test with its number of `failures` and its `status`: pass, warn or fail."""
    test_metadata = [suite.describe(rule) for suite in suites for rule in suite.rules]
    tests = create_literal_df(
        failures.sparkSession,
        test_metadata,
        ", ".join(f"{name} string" for name in _TEST_KEY),
    )
    # `value` is populated only for tests that count distinct values.
    failure_count = count_distinct("value") + count_if(col("value").isNull())
    status = (
        when(col("failures") == 0, "pass")
        .when(col("severity") == WARN, "warn")
        .otherwise("fail")
    )
    return zero_fill_totals(
        tests, failures.groupBy(*_TEST_KEY).agg(failure_count.alias("failures"))
    ).withColumn("status", status)


def raise_on_blocking_failures(model: str, failures: DataFrame) -> None:
    """Raise `DataTestError` if a blocking test has failures. A row that fails multiple tests counts once."""
    errors = failures.filter(col("severity") == ERROR)
    per_test = errors.groupBy("record_key", "column_name", "test_name").agg(
        F.sum("row_count").alias("row_count")
    )
    # Rows that share a key all fail the uniqueness test, so the maximum count per key covers all its failing rows.
    per_key = per_test.groupBy("record_key").agg(F.max("row_count").alias("row_count"))
    bad_row_count = per_key.agg(total("row_count")).first()[0]
    if bad_row_count:
        raise DataTestError(model, bad_row_count)
