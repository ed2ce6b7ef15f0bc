"""Refresh a single mart directly from its raw source tables, without building the other marts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from millrace.models import marts
from millrace.models.billed import billed_mrr, has_known_account, reconcile_to_billing
from millrace.models.intermediate import mrr_changes, read_mrr_steps
from millrace.models.staging import StagingTables
from millrace.plans.warehouse import replace_mart
from millrace.quality.results import raise_on_blocking_failures, store_failures
from millrace.quality.suites import SUITES
from millrace.registry import job
from millrace.sizing import create_sized_session
from millrace.storage.catalog import Warehouse
from millrace.window import DEFAULT_WINDOW, ReportingWindow

_log = logging.getLogger(__name__)


def replace_tested_mart(
    warehouse: Warehouse, name: str, df: DataFrame, **parent_tables: DataFrame
) -> DataFrame:
    """Write, audit and publish `df` as a mart. If a blocking test fails, raise and keep the previous version."""

    def audit(stored_df: DataFrame) -> None:
        raise_on_blocking_failures(
            name, SUITES[name].offences(stored_df, parent_tables.get)
        )

    return replace_mart(warehouse, name, df, audit)


def _open_staging_tables(
    spark: SparkSession, data_dir: str, *models: str
) -> StagingTables:
    """Return the staging tables in a session with tasks sized for the given staging models."""
    return StagingTables(
        create_sized_session(spark, map(StagingTables(spark, data_dir).model, models)),
        data_dir,
    )


@job
def dim_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the account dimension: signup attributes, the latest plan, and churn and support totals."""
    staging = StagingTables(spark, data_dir)
    df = marts.account_dimension(
        staging.accounts, staging.subscriptions, staging.churn_events, staging.tickets
    )
    return replace_tested_mart(Warehouse(spark, output_dir), "dim_accounts", df)


@job
def fct_mrr_waterfall(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Refresh the account-by-month waterfall, which analysts drill into by segment and churn reason."""
    staging = _open_staging_tables(spark, data_dir, "stg_accounts", "stg_subscriptions")
    accounts = staging.accounts
    df = marts.account_waterfall(
        mrr_changes(accounts, staging.subscriptions, window),
        accounts,
        staging.churn_events,
    )
    return replace_tested_mart(
        Warehouse(spark, output_dir), "fct_mrr_waterfall", df, dim_accounts=accounts
    )


@job
def fct_mrr_waterfall_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Refresh the finance report: a monthly bridge from beginning to ending MRR across the five movement types.

    Movements come from account-level MRR changes, and ending MRR comes from the billing rows. Months that fail
    reconciliation or continuity checks are logged and stored in `test_failures`; they do not stop the refresh.
    """
    name = "fct_mrr_waterfall_monthly"
    warehouse = Warehouse(spark, output_dir)
    staging = StagingTables(spark, data_dir)
    accounts = staging.accounts.select("account_id")
    billed = billed_mrr(
        accounts, staging.subscriptions, window, {"ending_mrr": has_known_account()}
    )
    waterfall = reconcile_to_billing(
        marts.monthly_waterfall(read_mrr_steps(spark, data_dir, window), window), billed
    )
    stored_df = replace_mart(
        warehouse, name, waterfall.select(*marts.WATERFALL_COLUMNS)
    )
    # Safe to collect: there is at most one failure per month and test.
    for failure in store_failures(warehouse, SUITES[name], stored_df).collect():
        _log.warning(
            "%s fails %s on %s at %s",
            name,
            failure.test_name,
            failure.column_name,
            failure.record_key,
        )
    return stored_df.orderBy("month_date")


def build_staged_ticket_facts(staging: StagingTables) -> DataFrame:
    """Build the ticket fact rows from the staging tables, without building the account dimension."""
    accounts = staging.accounts.join(
        marts.get_current_plans(staging.subscriptions, ["plan_tier"]),
        "account_id",
        "left",
    )
    return marts.ticket_facts(staging.tickets, accounts)


@job
def fct_support_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the ticket fact table: every support ticket with its account's industry and current plan."""
    df = build_staged_ticket_facts(StagingTables(spark, data_dir))
    return replace_mart(Warehouse(spark, output_dir), "fct_support_tickets", df)


@job
def fct_feature_usage_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the usage fact table: features used, usage count, duration and errors per account and month."""
    staging = _open_staging_tables(
        spark, data_dir, "stg_feature_usage", "stg_subscriptions"
    )
    df = marts.monthly_usage(staging.usage, staging.subscriptions)
    return replace_mart(Warehouse(spark, output_dir), "fct_feature_usage_monthly", df)
