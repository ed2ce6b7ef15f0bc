"""Cluster accounts by their product feature usage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    transform,
)

from millrace.models.marts import join_usage_to_accounts
from millrace.models.staging import StagingTables
from millrace.registry import job
from millrace.session import run_concurrently
from millrace.storage.catalog import Warehouse
from millrace.storage.folders import materialize

SEEDS = (1, 2, 3)


def feature_counts(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the `count` of usage rows per account and feature, ignoring null feature names."""
    account_usage = join_usage_to_accounts(
        usage.dropna(subset="feature_name"),
        subscriptions,
        ["feature_name"],
        usage_rows="1",
    )
    return account_usage.groupBy("account_id", "feature_name").agg(
        F.sum("usage_rows").alias("count")
    )


def most_used_features(counts: DataFrame, feature_count: int) -> list[str]:
    """Return the top `feature_count` feature names by usage row count, breaking ties alphabetically."""
    totals = counts.groupBy("feature_name").agg(F.sum("count").alias("rows"))
    return [
        row.feature_name
        for row in totals.orderBy(desc("rows"), "feature_name").take(feature_count)
    ]


def usage_profiles(
    counts: DataFrame, features: Sequence[str], min_rows: int
) -> DataFrame:
    """Build a `profile` of usage shares across `features` for each account with at least `min_rows` matching rows."""
    position = array_position(
        lit(list(features)).cast("array<string>"), col("feature_name")
    )
    count_exprs = [
        expr(f"sum(IF(position = {index + 1}, count, 0))")
        for index in range(len(features))
    ]
    accounts = (
        counts.filter(col("feature_name").isin(*features))
        .withColumn("position", position)
        .groupBy("account_id")
        .agg(
            F.sum("count").alias("usage_rows"),
            array(*count_exprs).cast("array<bigint>").alias("feature_rows"),
        )
        .filter(col("usage_rows") >= min_rows)
    )
    shares = transform("feature_rows", lambda row_count: row_count / col("usage_rows"))
    return accounts.select("account_id", "usage_rows", shares.alias("profile"))


def assign_segments(profiles: DataFrame, segment_count: int) -> DataFrame:
    """Assign each profile a `segment` by fitting k-means once per seed and using the lowest-cost model."""
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    vectors = profiles.withColumn("features", array_to_vector(col("profile")))

    def fit(seed: int) -> KMeansModel:
        # The default solver fails if there are fewer distinct profiles than segments.
        estimator = KMeans(
            k=segment_count,
            seed=seed,
            maxIter=30,
            tol=1e-3,
            predictionCol="segment",
            solver="row",
        )
        return estimator.fit(vectors)

    best_model = min(
        run_concurrently(profiles.sparkSession, fit, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(vectors).drop("features")


def mean_profiles(segmented: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the mean usage share per segment and feature, along with the segment's account count."""
    shares = segmented.select(
        "segment", posexplode("profile").alias("feature_no", "share")
    )
    means = shares.groupBy("segment", "feature_no").agg(
        avg("share").alias("mean_share"), count("*").alias("accounts")
    )
    feature_name = lit(list(features)).cast("array<string>")[col("feature_no")]
    return means.select(
        "segment", feature_name.alias("feature_name"), "mean_share", "accounts"
    )


@job
def usage_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segment_count: int = 5,
    feature_count: int = 40,
    min_rows: int = 10,
) -> DataFrame:
    """Cluster accounts into segments by their relative usage of the most used features.

    Each segment's mean profile is stored in `predictions.usage_segment_profiles`.
    """
    staging = StagingTables(spark, data_dir)
    counts = materialize(feature_counts(staging.usage, staging.subscriptions))
    features = most_used_features(counts, feature_count)
    segmented = assign_segments(
        materialize(usage_profiles(counts, features, min_rows)), segment_count
    )
    profiles = mean_profiles(segmented, features)
    Warehouse(spark, output_dir).replace_table(
        "predictions", "usage_segment_profiles", profiles
    )
    return segmented.drop("profile")
