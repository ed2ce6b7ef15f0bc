"""The intermediate layer: each account's monthly recurring revenue (MRR) and its month-over-month movements.

A subscription is active in every month it overlaps, and its price is not prorated. An account's MRR is
therefore a step function: it rises in a subscription's first month and falls in the month after its last.
Only those steps are shuffled. The account-by-month grid is generated from them afterwards, and only for the
jobs that need it. To handle skew, steps are pre-aggregated by account and month before any window function,
so even an account with a third of all subscriptions has at most one row per month in its window partition.

The models are Spark SQL templates with placeholders for their inputs, so that one definition serves both
DataFrames and catalog views. Month numbers are zero-based offsets from the start of the reporting window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lead

from millrace.models.staging import StagingTables
from millrace.operators.calendar import in_order, explode_months
from millrace.operators.frames import register_temp_view
from millrace.registry import job
from millrace.window import DEFAULT_WINDOW, ReportingWindow

ACCOUNT_MONTH = ["account_id", "month_date"]

# Maps each movement type that changes revenue to its bucket in the monthly waterfall.
BUCKETS = {
    "new": "new",
    "expansion": "expansion",
    "contraction": "contraction",
    "churn": "churned",
    "reactivation": "reactivation",
}
MOVEMENTS = (*BUCKETS, "retained", "no_activity")

# Negative MRR comes from credit notes. No bucket covers a change from negative MRR, or from zero to negative MRR.
# These months are classified as retained, and the reconciliation test reports the discrepancy.
MOVEMENT_TYPE = """
    CASE
        WHEN prior_mrr = 0 AND current_mrr > 0 THEN IF(had_mrr_in_earlier_month, 'reactivation', 'new')
        WHEN prior_mrr > 0 AND mrr_delta > 0 THEN 'expansion'
        WHEN prior_mrr > 0 AND mrr_delta < 0 THEN IF(current_mrr = 0, 'churn', 'contraction')
        ELSE IF(mrr_delta = 0 AND current_mrr = 0, 'no_activity', 'retained')
    END"""


def _is_active_sql(window: ReportingWindow) -> str:
    """Build the predicate for subscriptions active in the window. Its literal bounds are pushed down to Parquet."""
    end_date_predicate = f"end_date >= DATE '{window.first_month}' AND end_date >= trunc(start_date, 'month')"
    return f"start_date <= DATE '{window.last_day}' AND (end_date IS NULL OR {end_date_predicate})"


def _month_no(window: ReportingWindow, day: str) -> str:
    return f"(year({day}) - {window.first_month.year}) * 12 + month({day}) - {window.first_month.month}"


def _month_date(window: ReportingWindow, month_no: str) -> str:
    return f"add_months(DATE '{window.first_month}', {month_no}) AS month_date"


def month_spine_sql(window: ReportingWindow) -> str:
    """Build the SQL for `int_month_spine`: one row per month of the reporting window."""
    return f"SELECT {_month_date(window, 'int(id)')} FROM range(0, {window.month_count}, 1, 1)"


def _terms_sql(window: ReportingWindow) -> str:
    """Build the SQL for active subscriptions with months clamped to the window. `least` ignores a null end date."""
    return f"""
        SELECT *,
            greatest({_month_no(window, "start_date")}, 0) AS first_month_no,
            least({_month_no(window, "end_date")}, {window.month_count - 1}) AS last_month_no
        FROM {{stg_subscriptions}}
        WHERE {_is_active_sql(window)}"""


def _active_months_sql(window: ReportingWindow) -> str:
    return f"""
        SELECT *, {_month_date(window, "month_no")}
        FROM ({_terms_sql(window)}) LATERAL VIEW explode(sequence(first_month_no, last_month_no)) AS month_no"""


def subscription_months_sql(window: ReportingWindow) -> str:
    """Build the SQL for `int_subscription_monthly`: one row per subscription and active month."""
    return f"""
        SELECT subscription_id, account_id, month_date, plan_tier, seats, is_trial, billing_frequency,
            upgrade_flag, downgrade_flag, churn_flag, revenue_mrr_amount AS mrr_amount
        FROM ({_active_months_sql(window)})"""


def _levels_sql(window: ReportingWindow, change_predicate: str) -> str:
    """Build the SQL for running totals over each known account's active subscriptions.

    The query returns the first month and the months matching `change_predicate`; each row is valid for
    `month_count` months. `sign` is 1 when a subscription starts and -1 in the month after it ends. Each account
    adds a sentinel row with a `sign` of 0, which guarantees a first month and marks the account as known without
    a join. Spark prunes the aggregates that a model does not select.
    """
    return f"""
        WITH edges AS (
            SELECT account_id, nvl(revenue_mrr_amount, 0) AS price, upgrade_flag, downgrade_flag,
                stack(2, first_month_no, 1, last_month_no + 1, -1) AS (month_no, sign)
            FROM ({_terms_sql(window)})
            UNION ALL
            SELECT account_id, 0, false, false, 0, 0 FROM {{stg_accounts}}
        ), changes AS (
            SELECT account_id, month_no,
                bool_or(sign = 0) AS is_account,
                sum(IF(sign < 0, -price, price)) AS mrr_change,
                sum(sign) AS active_change,
                sum(IF(upgrade_flag, sign, 0)) AS upgrade_change,
                sum(IF(downgrade_flag, sign, 0)) AS downgrade_change
            FROM edges
            WHERE month_no < {window.month_count}
            GROUP BY account_id, month_no
        ), levels AS (
            SELECT account_id, month_no, mrr_change,
                (lead(month_no, 1, {window.month_count}) OVER in_order) - month_no AS month_count,
                bool_or(is_account) OVER so_far AS is_known,
                sum(mrr_change) OVER so_far AS mrr,
                sum(active_change) OVER so_far AS active_subscription_count,
                sum(upgrade_change) OVER so_far AS upgrade_event_count,
                sum(downgrade_change) OVER so_far AS downgrade_event_count
            FROM changes
            WHERE is_account OR {change_predicate}
            WINDOW in_order AS (PARTITION BY account_id ORDER BY month_no),
                so_far AS (PARTITION BY account_id ORDER BY month_no ROWS UNBOUNDED PRECEDING)
        )
        SELECT * FROM levels WHERE is_known"""


def account_monthly_mrr_sql(window: ReportingWindow) -> str:
    """Build the SQL for `int_account_monthly_mrr`: one row per account and month, zero-filled for inactive months."""
    change_predicate = "mrr_change <> 0 OR active_change <> 0 OR upgrade_change <> 0 OR downgrade_change <> 0"
    return f"""
        SELECT account_id, {_month_date(window, "month_no + age")},
            mrr, active_subscription_count, upgrade_event_count, downgrade_event_count
        FROM ({_levels_sql(window, change_predicate)}) LATERAL VIEW explode(sequence(0, month_count - 1)) AS age"""


def _mrr_steps_sql(window: ReportingWindow) -> str:
    """Build the SQL that classifies each MRR step by movement type.

    An account has paid before if the current step or any earlier one started from positive MRR.
    """
    return f"""
        WITH levels AS (
            SELECT *, bool_or(mrr > mrr_change) OVER so_far AS had_mrr_in_earlier_month
            FROM ({_levels_sql(window, "mrr_change <> 0")})
            WINDOW so_far AS (PARTITION BY account_id ORDER BY month_no ROWS UNBOUNDED PRECEDING)
        ), steps AS (
            SELECT account_id, {_month_date(window, "month_no")}, month_count,
                mrr - mrr_change AS prior_mrr,
                mrr AS current_mrr,
                CAST(mrr_change AS DECIMAL(38, 2)) AS mrr_delta,
                had_mrr_in_earlier_month
            FROM levels
        )
        SELECT *, {MOVEMENT_TYPE} AS movement_type FROM steps"""


def mrr_changes_sql(window: ReportingWindow) -> str:
    """Build the SQL for `int_account_mrr_changes`, forward-filling each step's MRR through months with no change."""
    return f"""
        SELECT account_id, add_months(month_date, age) AS month_date,
            IF(age = 0, prior_mrr, current_mrr) AS prior_mrr,
            current_mrr,
            IF(age = 0, mrr_delta, 0) AS mrr_delta,
            had_mrr_in_earlier_month OR (age > 0 AND current_mrr > 0) AS had_mrr_in_earlier_month,
            IF(age = 0, movement_type, IF(current_mrr = 0, 'no_activity', 'retained')) AS movement_type
        FROM ({_mrr_steps_sql(window)}) LATERAL VIEW explode(sequence(0, month_count - 1)) AS age"""


def month_spine(spark: SparkSession, window: ReportingWindow) -> DataFrame:
    """Return one `month_date` row for each month of the reporting window."""
    return spark.sql(month_spine_sql(window))


def is_active(window: ReportingWindow) -> Column:
    """Return a predicate for subscriptions active in any month of the window; a null start date can yield null."""
    return expr(_is_active_sql(window))


def active_terms(subscriptions: DataFrame, window: ReportingWindow) -> DataFrame:
    """Return active subscriptions with `first_month_no` and `last_month_no` clamped to the reporting window."""
    return subscriptions.sparkSession.sql(
        _terms_sql(window), stg_subscriptions=subscriptions
    )


def active_months(subscriptions: DataFrame, window: ReportingWindow) -> DataFrame:
    """Explode each subscription into one row per active `month_date`, keeping all its columns."""
    return subscriptions.sparkSession.sql(
        _active_months_sql(window), stg_subscriptions=subscriptions
    )


def subscription_months(subscriptions: DataFrame, window: ReportingWindow) -> DataFrame:
    """Return one row per staged subscription and active month, with its revenue as `mrr_amount`."""
    return subscriptions.sparkSession.sql(
        subscription_months_sql(window), stg_subscriptions=subscriptions
    )


def account_monthly_mrr(
    accounts: DataFrame, subscriptions: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Return MRR and active, upgraded and downgraded subscription counts per account and month."""
    query = account_monthly_mrr_sql(window)
    return accounts.sparkSession.sql(
        query, stg_accounts=accounts, stg_subscriptions=subscriptions
    )


def mrr_changes(
    accounts: DataFrame, subscriptions: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Return the prior MRR, current MRR and movement type per account and month."""
    return accounts.sparkSession.sql(
        mrr_changes_sql(window), stg_accounts=accounts, stg_subscriptions=subscriptions
    )


def mrr_steps(
    accounts: DataFrame, subscriptions: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Return the `mrr_changes` rows for the first month and changed months, each valid for `month_count` months."""
    return accounts.sparkSession.sql(
        _mrr_steps_sql(window), stg_accounts=accounts, stg_subscriptions=subscriptions
    )


def read_mrr_steps(
    spark: SparkSession, data_dir: str, window: ReportingWindow
) -> DataFrame:
    """Compute `mrr_steps` from the raw tables in `data_dir`."""
    staging = StagingTables(spark, data_dir)
    return mrr_steps(staging.accounts, staging.subscriptions, window)


def paying_months(steps: DataFrame) -> DataFrame:
    """The account-months with positive `mrr`, each with the `next_mrr` a month later; null after the window."""
    next_step_mrr = lead("current_mrr").over(in_order("month_date", "account_id"))
    months = explode_months(
        steps.withColumn("following_mrr", next_step_mrr).filter("current_mrr > 0")
    )
    next_mrr = "IF(age = month_count - 1, following_mrr, current_mrr) AS next_mrr"
    return months.selectExpr(*ACCOUNT_MONTH, "current_mrr AS mrr", next_mrr)


@job
def int_subscription_monthly(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Explode each subscription into its active months; a single active day counts as a full month."""
    register_temp_view("int_month_spine", month_spine(spark, window))
    months = subscription_months(StagingTables(spark, data_dir).subscriptions, window)
    return register_temp_view("int_subscription_monthly", months)


@job
def int_account_monthly_mrr(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute MRR and active, upgraded and downgraded subscription counts for every account and month."""
    staging = StagingTables(spark, data_dir)
    months = account_monthly_mrr(staging.accounts, staging.subscriptions, window)
    return register_temp_view("int_account_monthly_mrr", months)


@job
def int_account_mrr_changes(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Classify each account's monthly MRR change as one of the seven movement types."""
    staging = StagingTables(spark, data_dir)
    return register_temp_view(
        "int_account_mrr_changes",
        mrr_changes(staging.accounts, staging.subscriptions, window),
    )
