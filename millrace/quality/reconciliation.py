"""Check that the MRR waterfall balances and reconciles to billed revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.functions.measures import to_money
from millrace.models.billed import billed_mrr, has_known_account, reconcile_to_billing
from millrace.models.intermediate import month_spine, mrr_steps
from millrace.models.marts import monthly_waterfall
from millrace.models.staging import StagingTables
from millrace.operators.calendar import running_total, zero_fill_totals
from millrace.quality.rules import TOLERANCE
from millrace.registry import job
from millrace.window import DEFAULT_WINDOW, ReportingWindow


def reconcile(
    accounts: DataFrame, subscriptions: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Return the monthly `gap` not explained by the five MRR movement types, with two known sources of discrepancy.

    Movements come from the waterfall and ending MRR from active subscriptions, so missing or duplicated MRR changes
    show up as a gap. Accounts with negative MRR fall outside the movement types and also cause a gap.
    `unassigned_mrr` is billed to nonexistent accounts and is excluded from the waterfall entirely.
    """
    negative_flags = {
        "is_negative": col("current_mrr") < 0,
        "was_negative": col("prior_mrr") < 0,
    }
    steps = mrr_steps(accounts, subscriptions, window).withColumns(negative_flags)
    waterfall = monthly_waterfall(steps, window, flags=list(negative_flags))

    conditions = {
        "ending_mrr": has_known_account(),
        "unassigned_mrr": ~has_known_account(),
    }
    billed = billed_mrr(
        accounts.select("account_id"), subscriptions, window, conditions
    )
    monthly_totals = reconcile_to_billing(
        zero_fill_totals(month_spine(accounts.sparkSession, window), waterfall), billed
    )
    gap = col("ending_mrr") - col("beginning_mrr") - col("net_new_mrr")
    return monthly_totals.select(
        "month_date",
        "beginning_mrr",
        "net_new_mrr",
        "ending_mrr",
        to_money(gap).alias("gap"),
        (F.abs(gap) <= TOLERANCE).alias("reconciles"),
        running_total(col("is_negative") - col("was_negative"), "month_date").alias(
            "negative_accounts"
        ),
        "unassigned_mrr",
    )


@job
def check_waterfall_reconciliation(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Check that the waterfall balances each month and reconcile its ending MRR to the billing records."""
    staged = StagingTables(spark, data_dir)
    return reconcile(staged.accounts, staged.subscriptions, window)
