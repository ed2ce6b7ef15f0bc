"""Publish marts using only rows that pass the blocking tests, and report the excluded revenue."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from millrace.models.billed import billed_mrr, has_known_account
from millrace.models.intermediate import ACCOUNT_MONTH, mrr_changes
from millrace.models.staging import apply_staging_model
from millrace.operators.calendar import zero_fill_totals
from millrace.operators.narrowing import bloom_prefilter
from millrace.plans.warehouse import (
    Mart,
    build_models,
    model_reader,
    model_stages,
    read_model,
    replace_mart,
)
from millrace.quality import quarantine
from millrace.quality.results import DataTestError, run_suites
from millrace.quality.suites import SUITES
from millrace.registry import job
from millrace.session import run_concurrently
from millrace.sources.parquet import read_raw_tables
from millrace.sources.schemas import BILLING_FREQUENCIES, PLAN_TIERS
from millrace.storage.catalog import Warehouse
from millrace.window import DEFAULT_WINDOW, ReportingWindow


def certify_and_publish(
    warehouse: Warehouse, raw_tables: Mapping[str, DataFrame], window: ReportingWindow
) -> None:
    """Quarantine invalid rows, build and test a candidate warehouse from the rest, then replace the five marts.

    All test results are written to `reports.test_results`. If a blocking test fails, `DataTestError` is raised and
    every mart keeps its previous version.
    """
    quarantine.split_tables(warehouse, raw_tables)
    candidate_warehouse = Warehouse(warehouse.spark)
    stages = model_stages(window)
    for table in raw_tables:
        candidate_warehouse.replace_view(
            "raw", table, f"SELECT * FROM {warehouse.name(quarantine.LAYER, table)}"
        )
    build_models(candidate_warehouse, stages)
    reader = model_reader(candidate_warehouse, SUITES)
    results = run_suites(warehouse, list(SUITES.values()), reader)
    stored_results = warehouse.replace_table("reports", "test_results", results)
    if failed_test := stored_results.filter("status = 'fail'").orderBy("model").first():
        raise DataTestError(failed_test.model, failed_test.failures)
    mart_names = [
        model.name for models in stages for model in models if isinstance(model, Mart)
    ]
    run_concurrently(
        warehouse.spark,
        lambda name: replace_mart(warehouse, name, reader(name)),
        mart_names,
    )


def compute_withheld_revenue(
    accounts: DataFrame, subscriptions: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Return monthly `source_mrr` for all subscriptions, and withheld MRR attributed to the first matching reason."""
    flags = {
        "is_negative": col("mrr_amount") < 0,
        "has_invalid_billing": ~col("billing_frequency").isin(*BILLING_FREQUENCIES),
    }
    exclusion_rules = {
        "unknown_account_mrr": ~has_known_account(),
        "invalid_account_mrr": ~col("signup_plan_tier").isin(*PLAN_TIERS),
        "negative_amount_mrr": col("is_negative"),
        "invalid_billing_mrr": col("has_invalid_billing"),
    }
    reason = coalesce(
        *(when(condition, name) for name, condition in exclusion_rules.items())
    )
    conditions = {
        "source_mrr": lit(True),
        **{name: reason == name for name in exclusion_rules},
    }
    account_tiers = accounts.select("account_id", "signup_plan_tier")
    return billed_mrr(
        account_tiers, subscriptions.withColumns(flags), window, conditions, list(flags)
    )


def _find_reclassified_accounts(
    warehouse: Warehouse, subscriptions: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Count the accounts per month whose movement type changed because of quarantined rows.

    Only accounts with a quarantined subscription can differ, so only those are recomputed.
    """
    quarantined = warehouse.read(f"{quarantine.LAYER}_quarantine", "raw_subscriptions")
    affected_ids = quarantined.select("account_id").distinct()
    unfiltered = mrr_changes(
        affected_ids,
        bloom_prefilter(subscriptions, affected_ids, ["account_id"]),
        window,
    )
    certified = bloom_prefilter(
        read_model(warehouse, "fct_mrr_waterfall"), affected_ids, ["account_id"]
    )
    joined = certified.join(
        unfiltered.selectExpr(*ACCOUNT_MONTH, "movement_type AS unfiltered_type"),
        ACCOUNT_MONTH,
    )
    reclassified = joined.filter("movement_type <> unfiltered_type")
    return reclassified.groupBy("month_date").agg(
        count("*").alias("reclassified_accounts")
    )


@job
def publish_certified_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Publish the marts from the rows that pass the blocking tests, and report how much MRR was withheld and why."""
    warehouse = Warehouse(spark, output_dir)
    raw_tables = read_raw_tables(spark, data_dir)
    certify_and_publish(warehouse, raw_tables, window)
    subscriptions = apply_staging_model(
        "stg_subscriptions", raw_tables["raw_subscriptions"]
    )
    withheld = compute_withheld_revenue(
        apply_staging_model("stg_accounts", raw_tables["raw_accounts"]),
        subscriptions,
        window,
    )
    certified = read_model(warehouse, "fct_mrr_waterfall_monthly").select(
        "month_date", "ending_mrr"
    )
    monthly_totals = zero_fill_totals(
        withheld, certified.withColumnRenamed("ending_mrr", "certified_mrr")
    )
    return zero_fill_totals(
        monthly_totals, _find_reclassified_accounts(warehouse, subscriptions, window)
    )
