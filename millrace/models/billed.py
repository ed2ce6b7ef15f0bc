"""Monthly revenue aggregated directly from billing rows, for independent reconciliation of the waterfall."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, explode, lag, lit, sequence

from millrace.functions.dates import date_literal
from millrace.functions.measures import is_true, sum_money
from millrace.models.intermediate import active_terms, month_spine
from millrace.operators.calendar import in_order, zero_fill_totals
from millrace.window import ReportingWindow


def has_known_account() -> Column:
    """Return whether the subscription's account exists. For use in `billed_mrr` conditions."""
    return is_true("_is_known")


def billed_mrr(
    accounts: DataFrame,
    subscriptions: DataFrame,
    window: ReportingWindow,
    conditions: Mapping[str, Column],
    dimensions: Sequence[str] = (),
) -> DataFrame:
    """Return monthly revenue from the active subscriptions that match each named condition.

    Conditions may use `has_known_account`, the columns of `accounts` and the subscription columns in `dimensions`.
    Subscriptions are pre-aggregated by first and last month, so only those totals are exploded into months.
    """
    term_columns = "first_month_no", "last_month_no"
    revenue = F.sum("revenue_mrr_amount").alias("revenue")
    account_totals = (
        active_terms(subscriptions, window)
        .groupBy("account_id", *dimensions, *term_columns)
        .agg(revenue)
    )
    enriched = account_totals.join(
        accounts.distinct().withColumn("_is_known", lit(True)), "account_id", "left"
    )
    term_totals = enriched.groupBy(*term_columns).agg(
        *(sum_money("revenue", cond).alias(name) for name, cond in conditions.items())
    )
    month_date = add_months(date_literal(window.first_month), "month_no").alias(
        "month_date"
    )
    term_months = term_totals.withColumn("month_no", explode(sequence(*term_columns)))
    monthly_totals = term_months.groupBy(month_date).agg(
        *(sum_money(name).alias(name) for name in conditions)
    )
    return zero_fill_totals(month_spine(accounts.sparkSession, window), monthly_totals)


def reconcile_to_billing(waterfall: DataFrame, billed_totals: DataFrame) -> DataFrame:
    """Use billed beginning and ending MRR in `waterfall`, so its buckets reconcile only if no movement is missing."""
    balances = billed_totals.withColumn(
        "beginning_mrr", lag("ending_mrr", default=0).over(in_order("month_date"))
    )
    return waterfall.drop("beginning_mrr", "ending_mrr").join(balances, "month_date")
