"""Run data tests by warehouse layer. Every test runs even if others fail, and failing rows are stored."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.warehouse import (
    register_sources,
    build_models,
    model_reader,
    model_stages,
    select_models,
)
from millrace.quality.results import run_suites, read_failures
from millrace.quality.rules import Suite
from millrace.quality.suites import (
    INTERMEDIATE_SUITES,
    MART_SUITES,
    SOURCE_SUITES,
    STAGING_SUITES,
    SUITES,
)
from millrace.registry import job
from millrace.sizing import create_sized_session
from millrace.sources.parquet import read_raw_tables, read_table
from millrace.storage.catalog import Warehouse
from millrace.window import DEFAULT_WINDOW, ReportingWindow


def _build_and_test(
    warehouse: Warehouse,
    data_dir: str,
    window: ReportingWindow,
    suites: Sequence[Suite],
) -> DataFrame:
    stages = select_models(model_stages(window), (suite.model for suite in suites))
    register_sources(warehouse, data_dir, stages)
    build_models(warehouse, stages)
    return run_suites(
        warehouse, suites, model_reader(warehouse, (suite.model for suite in suites))
    )


@job
def test_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the 11 key tests on the raw tables. Known `usage_id` duplicates only produce a warning."""
    session = create_sized_session(spark, read_raw_tables(spark, data_dir).values())
    results = run_suites(
        Warehouse(spark, output_dir),
        SOURCE_SUITES,
        partial(read_table, session, data_dir),
    )
    return results.withColumnRenamed("model", "table_name")


@job
def test_staging_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the 23 staging tests on keys, referential integrity, accepted values and ranges."""
    return _build_and_test(
        Warehouse(spark, output_dir), data_dir, DEFAULT_WINDOW, STAGING_SUITES
    ).drop("severity")


@job
def test_intermediate_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Build the month calendar, MRR series and MRR movement models, and run their 8 tests."""
    return _build_and_test(
        Warehouse(spark, output_dir), data_dir, window, INTERMEDIATE_SUITES
    ).drop("severity")


@job
def test_mart_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Build the account and waterfall marts and run their 13 tests, including three waterfall reconciliation checks."""
    return _build_and_test(
        Warehouse(spark, output_dir), data_dir, window, MART_SUITES
    ).drop("severity")


@job
def test_all_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Run all 55 tests, from the raw tables to the marts, and return one report that includes each test's severity."""
    return _build_and_test(
        Warehouse(spark, output_dir), data_dir, window, list(SUITES.values())
    )


@job
def failed_test_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Run all 55 tests and return every failing record or duplicate key for remediation."""
    warehouse = Warehouse(spark, output_dir)
    suites = list(SUITES.values())
    _build_and_test(warehouse, data_dir, window, suites)
    return read_failures(warehouse, suites).drop("value")
