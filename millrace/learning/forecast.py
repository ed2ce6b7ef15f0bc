"""Short-term MRR forecasts by industry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from millrace.functions.dates import date_literal, month_diff
from millrace.functions.measures import or_zero, safe_divide
from millrace.models.intermediate import read_mrr_steps
from millrace.models.marts import monthly_waterfall
from millrace.models.staging import StagingTables
from millrace.registry import job
from millrace.storage.catalog import Warehouse
from millrace.window import DEFAULT_WINDOW, ReportingWindow, shift_month

# Per-month exponential decay factor for weighting past MRR changes in the trend.
TREND_DECAY = 0.85


def industry_forecast(
    mrr_steps: DataFrame, accounts: DataFrame, window: ReportingWindow, horizon: int
) -> DataFrame:
    """Forecast the window's last `horizon` months from the preceding months, alongside `actual_mrr`.

    The forecast extrapolates from the last observed level, `repeated_mrr`, using the exponentially weighted mean of
    monthly changes. The window's first month is excluded because its change includes all pre-existing revenue.
    """
    waterfall = monthly_waterfall(
        mrr_steps.join(accounts, "account_id"), window, ["industry"]
    )
    months_ahead = month_diff(
        date_literal(shift_month(window.last_month, -horizon)), "month_date"
    )
    is_training = (months_ahead <= 0) & (
        col("month_date") > date_literal(window.first_month)
    )
    weight = when(is_training, F.pow(lit(TREND_DECAY), -months_ahead))
    mrr_change = col("ending_mrr") - col("beginning_mrr")

    industry_window = Window.partitionBy("industry").orderBy("month_date")
    trend = or_zero(
        safe_divide(
            F.sum(weight * mrr_change).over(industry_window),
            F.sum(weight).over(industry_window),
        )
    )
    level = or_zero(
        F.max(when(months_ahead == 0, col("ending_mrr"))).over(industry_window)
    )
    return waterfall.select(
        "industry",
        "month_date",
        col("ending_mrr").alias("actual_mrr"),
        greatest(level + trend * months_ahead, lit(0.0)).alias("forecast_mrr"),
        level.alias("repeated_mrr"),
    ).filter(months_ahead > 0)


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and of the naive last-value baseline."""
    return forecast.agg(
        F.sum(F.abs(col("forecast_mrr") - col("actual_mrr"))).alias("forecast_error"),
        F.sum(F.abs(col("repeated_mrr") - col("actual_mrr")))
        .cast("double")
        .alias("repeat_error"),
        F.sum("actual_mrr").alias("actual_mrr"),
    )


@job
def mrr_forecast_by_industry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
    horizon: int = 3,
) -> DataFrame:
    """Forecast the last quarter's MRR for each industry from the preceding months and compare it with actuals.

    The errors are stored in `reports.mrr_forecast_errors`.
    """
    warehouse = Warehouse(spark, output_dir)
    mrr_steps = read_mrr_steps(spark, data_dir, window)
    forecast = industry_forecast(
        mrr_steps, StagingTables(spark, data_dir).accounts, window, horizon
    )
    stored = warehouse.replace_table("predictions", "mrr_forecast", forecast)
    warehouse.replace_report("mrr_forecast_errors", evaluate_forecast(stored))
    return stored.drop("repeated_mrr")
