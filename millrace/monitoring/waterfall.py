"""Revenue monitoring: detect and explain anomalous months before the figures reach finance."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    expr,
    lag,
    lit,
    log,
    min_by,
    row_number,
    sequence,
    stddev_samp,
)

from millrace.functions.dates import date_literal
from millrace.functions.measures import to_money, or_zero, safe_divide, total
from millrace.models.intermediate import (
    ACCOUNT_MONTH,
    BUCKETS,
    month_spine,
    paying_months,
    read_mrr_steps,
)
from millrace.models.marts import SEGMENT_COLUMNS, get_latest_churn_context
from millrace.models.staging import StagingTables
from millrace.operators.calendar import in_order, zero_fill_totals
from millrace.operators.ranks import percentile, rank_distinct_values
from millrace.registry import job
from millrace.storage.folders import materialize
from millrace.window import DEFAULT_WINDOW, ReportingWindow, shift_month

BASELINE_MONTHS = 6

# Inclusive lower bound of each MRR band for paying accounts.
MRR_BANDS = (0, 100, 250, 500, 1000, 2500, 10000)

_BUCKET_KEY = ["month_date", "movement_type"]


def _baseline_window(*partition_cols: str) -> WindowSpec:
    return in_order("month_date", *partition_cols).rowsBetween(-BASELINE_MONTHS, -1)


def detect_bucket_anomalies(
    movements: DataFrame, window: ReportingWindow, deviations: float
) -> DataFrame:
    """Score each bucket's monthly `mrr_delta` total against the mean and standard deviation of the prior six months.

    The reporting window's first month is excluded from baselines, because it counts all existing revenue as new.
    """
    spine = month_spine(movements.sparkSession, window).withColumn(
        "movement_type", explode(lit(list(BUCKETS)))
    )
    amounts = zero_fill_totals(
        spine, movements.groupBy(*_BUCKET_KEY).agg(F.sum("mrr_delta").alias("amount"))
    )
    window_spec = _baseline_window("movement_type")
    baselines = amounts.withColumns(
        {
            "baseline_sum": F.sum("amount").over(window_spec),
            "baseline_stddev": stddev_samp("amount").over(window_spec),
        }
    )
    residual = safe_divide(
        col("amount") * BASELINE_MONTHS - col("baseline_sum"), lit(BASELINE_MONTHS)
    )
    return baselines.filter(
        col("month_date")
        > date_literal(shift_month(window.first_month, BASELINE_MONTHS))
    ).select(
        *_BUCKET_KEY,
        to_money("amount").alias("amount"),
        safe_divide("baseline_sum", lit(BASELINE_MONTHS)).alias("baseline_mean"),
        "baseline_stddev",
        safe_divide(residual, "baseline_stddev").alias("z_score"),
        (F.abs(residual) > deviations * col("baseline_stddev")).alias("is_anomaly"),
    )


@job
def monitor_waterfall_anomalies(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    deviations: float = 3.0,
) -> DataFrame:
    """Flag months when a waterfall bucket deviates sharply from its rolling baseline."""
    return detect_bucket_anomalies(
        read_mrr_steps(spark, data_dir, window), window, deviations
    )


def aggregate_movements_by_segment(
    steps: DataFrame, accounts: DataFrame, churn_events: DataFrame
) -> DataFrame:
    """Sum each bucket's `mrr_delta` by month, `dimension` and `segment`. Losses are also split by churn reason.

    The reason comes from the month of the loss, falling back to the prior month, when the subscription ended.
    """
    churn_context = get_latest_churn_context(churn_events).withColumn(
        "months_ago", explode(lit([0, 1]))
    )
    reasons = churn_context.groupBy(
        "account_id", add_months("month_date", "months_ago").alias("month_date")
    ).agg(min_by("reason_code", "months_ago").alias("churn_reason"))
    movements = steps.filter(col("movement_type").isin(*BUCKETS)).join(
        accounts, "account_id"
    )
    enriched = movements.join(reasons, ACCOUNT_MONTH, "left")
    return (
        enriched.unpivot(
            [*_BUCKET_KEY, "mrr_delta"],
            [*SEGMENT_COLUMNS, "churn_reason"],
            "dimension",
            "segment",
        )
        .filter((col("dimension") != "churn_reason") | (col("mrr_delta") < 0))
        .groupBy(*_BUCKET_KEY, "dimension", "segment")
        .agg(F.sum("mrr_delta").alias("mrr_delta"))
    )


def explain_anomalies(
    segments: DataFrame, window: ReportingWindow, deviations: float, top: int
) -> DataFrame:
    """Return the `top` contributing segments for each bucket's anomalous months and its most extreme month.

    `excess_share` is the segment's share of the bucket's deviation from baseline, and `baseline_share` is its share
    of that baseline. Segments are ranked by `excess_share - baseline_share`, so a large segment that only moved in
    proportion to the rest is not reported.
    """
    bucket_scores = detect_bucket_anomalies(
        segments.filter(col("dimension") == SEGMENT_COLUMNS[0]), window, deviations
    )
    z_score_window = Window.partitionBy("movement_type").orderBy(
        F.abs("z_score").desc(), "month_date"
    )
    outliers = (
        bucket_scores.withColumn(
            "is_most_unusual", row_number().over(z_score_window) == 1
        )
        .filter(col("is_anomaly") | col("is_most_unusual"))
        .withColumnsRenamed(
            {"amount": "bucket_amount", "baseline_mean": "bucket_baseline"}
        )
    )

    # Explode each row into its own month and every later month whose baseline includes it.
    exploded = segments.withColumn(
        "months_ago", explode(sequence(lit(0), lit(BASELINE_MONTHS)))
    )
    segment_stats = (
        exploded.withColumn("month_date", add_months("month_date", "months_ago"))
        .groupBy(*_BUCKET_KEY, "dimension", "segment")
        .agg(
            to_money(total("mrr_delta", col("months_ago") == 0)).alias(
                "segment_amount"
            ),
            safe_divide(
                total("mrr_delta", col("months_ago") > 0), lit(BASELINE_MONTHS)
            ).alias("segment_baseline"),
        )
    )
    shares = {
        "excess_share": safe_divide(
            expr("segment_amount - segment_baseline"),
            expr("bucket_amount - bucket_baseline"),
        ),
        "baseline_share": or_zero(safe_divide("segment_baseline", "bucket_baseline")),
    }
    share_diff = F.round(col("excess_share") - col("baseline_share"), 9)
    rank_window = Window.partitionBy(*_BUCKET_KEY).orderBy(
        share_diff.desc(), "dimension", "segment"
    )
    candidates = (
        segment_stats.join(outliers, _BUCKET_KEY)
        .withColumns(shares)
        .filter(share_diff > 0)
    )
    ranked = candidates.withColumn("rank_no", row_number().over(rank_window)).filter(
        col("rank_no") <= top
    )
    bucket_cols = ("bucket_amount", "bucket_baseline", "z_score", "is_anomaly")
    segment_cols = (
        "dimension",
        "segment",
        "segment_amount",
        "segment_baseline",
        *shares,
    )
    return ranked.select(*_BUCKET_KEY, "rank_no", *segment_cols, *bucket_cols)


@job
def explain_waterfall_anomaly(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    deviations: float = 3.0,
    top: int = 3,
) -> DataFrame:
    """Identify the account segments or churn reasons that best explain an anomalous month in a waterfall bucket."""
    staging = StagingTables(spark, data_dir)
    segments = aggregate_movements_by_segment(
        read_mrr_steps(spark, data_dir, window), staging.accounts, staging.churn_events
    )
    return explain_anomalies(materialize(segments), window, deviations, top)


def compute_mrr_distribution(steps: DataFrame, window: ReportingWindow) -> DataFrame:
    """Compute paying accounts' exact median MRR and population stability index (PSI) over `MRR_BANDS` per month.

    Band counts use add-one smoothing, so that the logarithm is defined for empty bands.
    """
    band_cols = [f"from_{lower_bound}" for lower_bound in MRR_BANDS]
    monthly_stats = (
        rank_distinct_values(paying_months(steps), ["month_date"], "mrr")
        .groupBy("month_date")
        .agg(
            percentile("mrr", 0.5).alias("median_mrr"),
            *(
                total("ties", col("mrr") >= lower_bound).alias(name)
                for name, lower_bound in zip(band_cols, MRR_BANDS)
            ),
        )
    )
    tail_counts = [*map(or_zero, band_cols), lit(0)]
    shares = [
        (count - next_count + 1) / (tail_counts[0] + len(band_cols))
        for count, next_count in pairwise(tail_counts)
    ]
    prior_shares = [lag(share).over(in_order("month_date")) for share in shares]
    psi = reduce(
        add,
        (
            (current - prior) * log(current / prior)
            for current, prior in zip(shares, prior_shares)
        ),
    )
    return (
        month_spine(steps.sparkSession, window)
        .join(monthly_stats, "month_date", "left")
        .select(
            "month_date",
            tail_counts[0].alias("paying_accounts"),
            "median_mrr",
            psi.alias("stability_index"),
        )
    )


@job
def monitor_mrr_distribution(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Measure month-over-month drift in the account MRR distribution to catch pricing or load errors."""
    return compute_mrr_distribution(read_mrr_steps(spark, data_dir, window), window)
