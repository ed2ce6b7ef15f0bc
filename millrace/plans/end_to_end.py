"""End-to-end pipeline from the five CSV extracts to the finance report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.models.marts import BRIDGE_AMOUNTS
from millrace.plans.warehouse import (
    build_models,
    model_reader,
    model_stages,
    read_model,
)
from millrace.quality.results import run_suites
from millrace.quality.suites import SUITES
from millrace.registry import job
from millrace.sources.csv_files import load_csv_files
from millrace.storage.catalog import Warehouse
from millrace.window import DEFAULT_WINDOW, ReportingWindow


@job
def extracts_to_monthly_waterfall(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
    infer_types: bool = False,
) -> DataFrame:
    """Load the five CSV files from a directory, build and test the warehouse, and return the monthly waterfall.

    Writes row counts to `reports.raw_row_counts` and test results to `reports.test_results`. Test failures do not
    stop the run. With `infer_types`, ID and measure types are inferred, allowing string IDs and fractional measures.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace_report(
        "raw_row_counts", load_csv_files(warehouse, csv_dir, infer_types)
    )
    build_models(warehouse, model_stages(window))
    results = run_suites(
        warehouse, list(SUITES.values()), model_reader(warehouse, SUITES)
    )
    warehouse.replace_table("reports", "test_results", results)
    waterfall = read_model(warehouse, "fct_mrr_waterfall_monthly")
    return waterfall.select("month_date", *BRIDGE_AMOUNTS).orderBy("month_date")
