"""Predict customer satisfaction scores for resolved tickets from ticket handling features."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    lower,
    sqrt,
    stddev_pop,
    trim,
    when,
)

from millrace.functions.dates import date_literal
from millrace.functions.measures import is_true
from millrace.learning.saving import save_and_reload_model
from millrace.models.staging import StagingTables
from millrace.registry import job
from millrace.sources.schemas import TICKET_PRIORITIES
from millrace.storage.catalog import Warehouse

DEFAULT_TRAINING_END = date(2024, 7, 1)
LOWEST_SCORE, HIGHEST_SCORE = 1.0, 5.0


def build_ticket_features() -> Column:
    """Build a feature vector from priority, escalation, first response time and resolution time.

    Missing or negative durations are flagged rather than dropped.
    """
    priority = lower(trim("priority"))
    features = [
        is_true("escalation_flag"),
        *(is_true(priority == name) for name in TICKET_PRIORITIES),
    ]
    for name in ("first_response_time_minutes", "resolution_time_hours"):
        features += [log1p(greatest(name, lit(0))), ~is_true(col(name) >= 0)]
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def estimate_scores(
    warehouse: Warehouse, tickets: DataFrame, trained_before: date
) -> DataFrame:
    """Train and save a ridge regression on rated tickets before the cutoff, then score the other resolved tickets.

    The regression is solved in a single pass using the normal equations. `training_mean` is included as a baseline.
    """
    resolved = tickets.filter("is_resolved").withColumn(
        "features", build_ticket_features()
    )
    is_training = col("satisfaction_score").isNotNull() & is_true(
        col("submitted_at") < date_literal(trained_before)
    )
    training_df = resolved.filter(is_training)
    scoring_df = resolved.filter(~is_training)
    mean, stddev = training_df.agg(
        avg("satisfaction_score"), stddev_pop("satisfaction_score")
    ).first()
    if stddev:
        estimator = GeneralizedLinearRegression(
            labelCol="satisfaction_score", regParam=0.01
        )
        scoring_df = save_and_reload_model(
            warehouse, "satisfaction", estimator.fit(training_df)
        ).transform(scoring_df)
    else:
        scoring_df = scoring_df.withColumn("prediction", lit(mean).cast("double"))
    score = col("prediction")
    clipped = (
        when(score < LOWEST_SCORE, LOWEST_SCORE)
        .when(score > HIGHEST_SCORE, HIGHEST_SCORE)
        .otherwise(score)
    )
    training_mean = lit(mean).cast("double").alias("training_mean")
    return scoring_df.select(
        "ticket_id",
        "satisfaction_score",
        clipped.alias("predicted_score"),
        training_mean,
    )


def evaluate_estimates(estimates: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the model and of the training-mean baseline on rated tickets."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(col(prediction_col) - col("satisfaction_score"), 2)))

    return estimates.agg(
        count("satisfaction_score").alias("scored_tickets"),
        rmse("predicted_score").alias("model_rmse"),
        rmse("training_mean").alias("training_mean_rmse"),
    )


@job
def satisfaction_score_estimate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_before: date = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Estimate satisfaction for resolved tickets from how they were handled, since many customers leave no rating.

    The error on the later, held-out rated tickets is stored in `reports.satisfaction_errors`.
    """
    warehouse = Warehouse(spark, output_dir)
    estimates = estimate_scores(
        warehouse, StagingTables(spark, data_dir).tickets, trained_before
    )
    stored = warehouse.replace_table("predictions", "satisfaction_scores", estimates)
    warehouse.replace_report("satisfaction_errors", evaluate_estimates(stored))
    return stored.drop("training_mean")
