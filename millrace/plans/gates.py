"""Build the warehouse with quality gates, so data that fails a blocking test never reaches downstream models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count_if, lit

from millrace.operators.frames import create_literal_df
from millrace.plans.warehouse import (
    Model,
    Stages,
    register_sources,
    model_reader,
    model_stages,
    read_model,
)
from millrace.quality.results import (
    DataTestError,
    raise_on_blocking_failures,
    store_failures,
    read_failures,
    summarize_results,
)
from millrace.quality.suites import SOURCE_SUITES, SUITES
from millrace.registry import job
from millrace.session import run_concurrently
from millrace.storage.catalog import Warehouse
from millrace.window import DEFAULT_WINDOW, ReportingWindow

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class ModelResult:
    """Result of building and testing a model. `bad_rows` is None if the model was skipped."""

    model: str
    status: str
    bad_rows: int | None


def build_with_quality_gates(warehouse: Warehouse, stages: Stages) -> list[ModelResult]:
    """Build and test each model, skipping those with a failed or skipped upstream dependency.

    Marts are tested before they are published, so a failed or skipped mart keeps its last good version.
    Writes one row per executed test to `reports.test_results` and a run summary to `reports.build_status`.
    """
    spark = warehouse.spark
    reader = model_reader(warehouse, (suite.model for suite in SOURCE_SUITES))
    run_concurrently(
        spark,
        lambda suite: store_failures(warehouse, suite, reader(suite.model), reader),
        SOURCE_SUITES,
    )
    model_results: dict[str, ModelResult] = {}
    for stage in stages:
        stage_results = run_concurrently(
            spark, partial(_build_and_test, warehouse, model_results), stage
        )
        model_results.update((result.model, result) for result in stage_results)

    skipped = {
        name for name, result in model_results.items() if result.status == SKIPPED
    }
    executed_suites = [
        suite
        for name, suite in SUITES.items()
        if suite in SOURCE_SUITES or name in model_results.keys() - skipped
    ]
    test_results = warehouse.replace_table(
        "reports",
        "test_results",
        summarize_results(executed_suites, read_failures(warehouse, executed_suites)),
    )
    build_status = test_results.agg(
        bool_and(col("status") != "fail").alias("passed"),
        count_if(col("status") == "fail").alias("failed_tests"),
        count_if(col("status") == "warn").alias("warnings"),
        lit(len(skipped)).alias("skipped_models"),
    )
    warehouse.replace_report("build_status", build_status)
    return list(model_results.values())


def _build_and_test(
    warehouse: Warehouse, earlier: Mapping[str, ModelResult], model: Model
) -> ModelResult:
    if any(earlier[name].status != PASSED for name in model.needs if name in earlier):
        return ModelResult(model.name, SKIPPED, None)

    def audit(df: DataFrame) -> None:
        failures = store_failures(
            warehouse, SUITES[model.name], df, partial(read_model, warehouse)
        )
        raise_on_blocking_failures(model.name, failures)

    try:
        model.build(warehouse, audit if model.name in SUITES else None)
    except DataTestError as error:
        return ModelResult(model.name, FAILED, error.bad_rows)
    return ModelResult(model.name, PASSED, 0)


@job
def build_with_test_gates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Build and test models in dependency order, skip those downstream of a failure, and report each model's status."""
    warehouse = Warehouse(spark, output_dir)
    stages = model_stages(window)
    register_sources(warehouse, data_dir, stages)
    model_results = build_with_quality_gates(warehouse, stages)
    return create_literal_df(
        spark, map(asdict, model_results), "model string, status string, bad_rows long"
    )
