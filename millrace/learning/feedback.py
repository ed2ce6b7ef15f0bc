"""Classify churn reasons and extract recurring themes from cancellation feedback."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    md5,
    size,
    split,
    struct,
    trim,
    when,
)

from millrace.functions.dates import date_literal
from millrace.functions.measures import is_true, sum_money, safe_divide
from millrace.functions.text import split_clauses, word_bigrams, words
from millrace.learning.saving import save_and_reload_model
from millrace.models.staging import StagingTables
from millrace.operators.latest import get_top_row_per_key
from millrace.operators.skew import salted_join
from millrace.registry import job
from millrace.sources.parquet import read_table
from millrace.sources.schemas import CHURN_REASONS
from millrace.storage.catalog import Warehouse
from millrace.storage.folders import materialize

DEFAULT_TRAINING_END = date(2024, 7, 1)

_NUM_HASH_FEATURES = 2**15


def predict_reasons(
    warehouse: Warehouse, churn_events: DataFrame, trained_before: date
) -> DataFrame:
    """Train and save naive Bayes on labelled events before the cutoff, then classify all other events with feedback."""
    tokenized = churn_events.filter(trim("feedback_text") != "").withColumn(
        "words", words("feedback_text")
    )
    is_before_cutoff = col("churn_date") < date_literal(trained_before)
    is_training = is_true(is_before_cutoff & col("reason_code").isin(*CHURN_REASONS))
    training_df = tokenized.filter(is_training)
    scoring_df = tokenized.filter(~is_training)
    reasons = sorted(
        row.reason_code
        for row in training_df.select("reason_code").distinct().collect()
    )
    if not reasons:
        return scoring_df.select(
            "churn_event_id",
            "reason_code",
            lit(None).cast("string").alias("predicted_reason"),
        )
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        # Complement naive Bayes avoids bias towards majority classes on small training sets.
        NaiveBayes(modelType="complement", smoothing=0.05),
        IndexToString(
            inputCol="prediction", outputCol="predicted_reason", labels=reasons
        ),
    ]
    labelled = training_df.withColumn(
        "label", array_position(lit(reasons), col("reason_code")) - 1
    )
    model = save_and_reload_model(
        warehouse, "churn_reason", Pipeline(stages=stages).fit(labelled)
    )
    return model.transform(scoring_df).select(
        "churn_event_id", "reason_code", "predicted_reason"
    )


@job
def churn_reason_from_feedback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_before: date = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Predict churn reasons from feedback so the drill-down can include events without a valid reason code.

    Accuracy on the later, held-out labelled events is stored in `reports.churn_reason_accuracy`.
    """
    warehouse = Warehouse(spark, output_dir)
    predictions = predict_reasons(
        warehouse, read_table(spark, data_dir, "raw_churn_events"), trained_before
    )
    stored = warehouse.replace_table("predictions", "churn_reasons", predictions)
    is_correct = (col("predicted_reason") == col("reason_code")).cast("int")
    labelled = stored.filter(col("reason_code").isin(*CHURN_REASONS))
    accuracy = labelled.agg(
        count("*").alias("coded_events"), avg(is_correct).alias("accuracy")
    )
    warehouse.replace_report("churn_reason_accuracy", accuracy)
    return stored


def assign_themes(wordings: DataFrame) -> DataFrame:
    """Set the `theme` of each `wording` to its key phrase with the most `mentions` across all wordings.

    Key phrases are the bigrams left after stop word removal, or the unigram if only one word remains. Wordings with
    the same top phrase share a theme, regardless of the rest of their text.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    remover = StopWordsRemover(
        inputCol="all_words",
        outputCol="terms",
        stopWords=stop_words,
        caseSensitive=True,
    )
    terms = remover.transform(wordings.withColumn("all_words", split("wording", " ")))
    phrases = when(size("terms") > 1, array_distinct(word_bigrams("terms"))).otherwise(
        col("terms")
    )
    candidates = terms.select("wording_id", "mentions", explode(phrases).alias("theme"))
    theme_counts = candidates.groupBy("theme").agg(F.sum("mentions").alias("spread"))
    top_themes = get_top_row_per_key(
        salted_join(candidates.drop("mentions"), theme_counts, ["theme"]),
        ["wording_id"],
        ["spread", "theme"],
    )
    return wordings.join(top_themes.drop("spread"), "wording_id")


def feedback_themes(churn_events: DataFrame, min_events: int) -> DataFrame:
    """Return one row per theme mentioned in at least `min_events` events. Each event counts once per theme."""
    mentions = materialize(
        churn_events.withColumn("clause", explode(split_clauses("feedback_text")))
        .withColumn("wording", array_join(words("clause"), " "))
        .filter(col("wording") != "")
        .select(
            "churn_event_id",
            "reason_code",
            "refund_amount_usd",
            "wording",
            md5("wording").alias("wording_id"),
        )
    )
    wordings = materialize(
        mentions.groupBy("wording_id", "wording").agg(count("*").alias("mentions"))
    )
    wording_themes = materialize(assign_themes(wordings))
    top_wordings = get_top_row_per_key(
        wording_themes.select("theme", "mentions", "wording"),
        ["theme"],
        ["mentions", "wording"],
    )

    event_themes = salted_join(
        mentions.drop("wording"),
        wording_themes.select("wording_id", "theme"),
        ["wording_id"],
    )
    reason = col("reason_code")
    reason_counts = [
        struct(count_if(reason == code).alias("events"), lit(code).alias("code"))
        for code in CHURN_REASONS
    ]
    totals = (
        event_themes.drop("wording_id")
        .distinct()
        .groupBy("theme")
        .agg(
            count("*").alias("event_count"),
            count_if(~is_true(reason.isin(*CHURN_REASONS))).alias("uncoded_events"),
            count_if(col("refund_amount_usd") > 0).alias("refunded_events"),
            sum_money("refund_amount_usd").alias("refunded_usd"),
            greatest(*reason_counts).alias("top"),
        )
        .filter(col("event_count") >= min_events)
    )
    return totals.join(top_wordings, "theme").select(
        "theme",
        col("wording").alias("typical_wording"),
        *totals.drop("theme", "top").columns,
        when(col("top.events") > 0, col("top.code")).alias("top_reason"),
        safe_divide("top.events", col("event_count") - col("uncoded_events")).alias(
            "top_reason_share"
        ),
    )


@job
def churn_feedback_themes(
    spark: SparkSession, data_dir: str, min_events: int = 2
) -> DataFrame:
    """Find recurring themes in churn feedback beyond the fixed reason codes, with refund totals per theme.

    A high `top_reason_share` means the theme is specific to one reason code; a low one means it spans several.
    """
    return feedback_themes(
        StagingTables(spark, data_dir).churn_events, min_events
    ).orderBy(desc("event_count"), "theme")
