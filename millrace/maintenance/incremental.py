"""Incremental monthly loads of the account-month waterfall."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from millrace.functions.dates import date_literal
from millrace.functions.measures import is_true, to_money, sum_money, or_zero
from millrace.models.intermediate import MOVEMENT_TYPE, is_active, mrr_changes
from millrace.models.staging import StagingTables
from millrace.registry import job
from millrace.storage.folders import output_folder
from millrace.storage.tables import PartitionedTable
from millrace.window import DEFAULT_WINDOW, ReportingWindow, shift_month


def compute_month_changes(
    prior_changes: DataFrame, accounts: DataFrame, subscriptions: DataFrame, month: date
) -> DataFrame:
    """Compute one month's `mrr_changes` from the prior month's, which contain all the historical state needed."""
    prior_state = prior_changes.select(
        "account_id",
        col("current_mrr").alias("prior_mrr"),
        (col("had_mrr_in_earlier_month") | (col("current_mrr") > 0)).alias("has_paid"),
    )
    active_subscriptions = subscriptions.filter(
        is_active(ReportingWindow(month, month))
    )
    account_mrr = active_subscriptions.groupBy("account_id").agg(
        sum_money("revenue_mrr_amount").alias("current_mrr")
    )
    joined = (
        accounts.select("account_id")
        .join(account_mrr, "account_id", "left")
        .join(prior_state, "account_id", "left")
    )
    return joined.select(
        "account_id",
        date_literal(month).alias("month_date"),
        or_zero("prior_mrr").alias("prior_mrr"),
        or_zero("current_mrr").alias("current_mrr"),
        to_money(or_zero("current_mrr") - or_zero("prior_mrr")).alias("mrr_delta"),
        is_true("has_paid").alias("had_mrr_in_earlier_month"),
    ).withColumn("movement_type", expr(MOVEMENT_TYPE))


class IncrementalWaterfall:
    """The account-month waterfall starting at `first_month`, stored at `path` and partitioned by month."""

    def __init__(
        self,
        path: str,
        accounts: DataFrame,
        subscriptions: DataFrame,
        first_month: date,
    ):
        self._inputs = (accounts, subscriptions)
        self._first_month = first_month.replace(day=1)
        schema = mrr_changes(
            accounts, subscriptions, ReportingWindow(first_month, first_month)
        ).schema
        self._table = PartitionedTable(accounts.sparkSession, path, schema)

    def months(self) -> list[date]:
        """Return the months whose partitions are committed."""
        return [date.fromisoformat(partition) for partition in self._table.locations()]

    def read(self) -> DataFrame:
        return self._table.read().drop("had_mrr_in_earlier_month")

    def catch_up(self, last_month: date) -> None:
        """Backfill missing months through `last_month`: in one write for a new table, otherwise month by month."""
        window = ReportingWindow(self._first_month, last_month)
        existing_months = self.months()
        if not existing_months:
            self._table.replace_parts(
                col("month_date"), mrr_changes(*self._inputs, window)
            )
            return
        for month in window.months:
            if month > existing_months[-1]:
                self._write_month(month)

    def refresh_last_month(self) -> None:
        """Recompute the latest stored month, which is needed while its billing period is still open."""
        for month in self.months()[-1:]:
            self._write_month(month)

    def _write_month(self, month: date) -> None:
        prior_changes = self._table.read([shift_month(month, -1).isoformat()])
        self._table.replace_part(
            month.isoformat(),
            compute_month_changes(prior_changes, *self._inputs, month),
        )


@job
def incremental_waterfall_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
    monthly_runs: int = 3,
    close_open_month: bool = False,
) -> DataFrame:
    """Incrementally load the account-month waterfall by month instead of rebuilding its history.

    A new table is backfilled with all but the last `monthly_runs` months in one write. Each missing month is then
    added separately, and the latest month is refreshed. An interrupted job resumes from the first missing month.

    Earlier months are not recomputed, so billing data arriving after a month's last run would first appear in the next
    month. Set `close_open_month` on the first run of a new month to recompute the previous month one final time.
    """
    staging = StagingTables(spark, data_dir)
    path = f"{output_folder(spark, output_dir)}/incremental/account_waterfall"
    waterfall = IncrementalWaterfall(
        path, staging.accounts, staging.subscriptions, window.first_month
    )
    if close_open_month:
        waterfall.refresh_last_month()
    waterfall.catch_up(
        max(window.first_month, shift_month(window.last_month, -monthly_runs))
    )
    waterfall.catch_up(window.last_month)
    waterfall.refresh_last_month()
    return waterfall.read()
