"""Build the warehouse from sources with non-default column types, such as string IDs and fractional measures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.warehouse import build_models, model_stages, read_model
from millrace.registry import job
from millrace.session import run_concurrently
from millrace.sources.parquet import get_table_path
from millrace.sources.schemas import RAW_SCHEMAS
from millrace.storage.catalog import Warehouse
from millrace.window import DEFAULT_WINDOW, ReportingWindow

# Maps each per-account total to the mart and column to sum.
_TOTALS = {
    "total_mrr": ("fct_mrr_waterfall", "current_mrr"),
    "resolution_hours": ("fct_support_tickets", "resolution_time_hours"),
    "usage_secs": ("fct_feature_usage_monthly", "total_usage_duration_secs"),
}


def _build_and_aggregate(warehouse: Warehouse, window: ReportingWindow) -> DataFrame:
    build_models(warehouse, model_stages(window))
    dim_accounts = read_model(warehouse, "dim_accounts")
    accounts = dim_accounts.select(
        "account_id", "current_plan_tier", "churn_event_count", "avg_satisfaction_score"
    )
    for name, (mart, column) in _TOTALS.items():
        totals = (
            read_model(warehouse, mart)
            .groupBy("account_id")
            .agg(F.sum(column).alias(name))
        )
        accounts = accounts.join(totals, "account_id", "left")
    return accounts


def build_from_tables(
    warehouse: Warehouse, raw: Mapping[str, DataFrame], window: ReportingWindow
) -> DataFrame:
    """Write the five raw DataFrames to the warehouse, build all models, and return per-account mart totals."""
    run_concurrently(
        warehouse.spark,
        lambda table: warehouse.replace_table("raw", table, raw[table]),
        RAW_SCHEMAS,
    )
    return _build_and_aggregate(warehouse, window)


@job
def build_marts_with_source_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Build the warehouse from Parquet tables with string IDs or fractional measures and return per-account totals."""
    warehouse = Warehouse(spark, output_dir)
    for table in RAW_SCHEMAS:
        path = get_table_path(data_dir, table)
        warehouse.attach_table("raw", table, path, spark.read.parquet(path).schema)
    return _build_and_aggregate(warehouse, window)
