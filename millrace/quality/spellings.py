"""Find inconsistent spellings of categorical values. Reports match strings exactly, so variants split a segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, desc, first, lit, lower, regexp_replace, struct

from millrace.operators.frames import stack
from millrace.registry import job
from millrace.sources.parquet import read_table

# Categorical columns that reports group by.
CODED_COLUMNS = {
    "raw_accounts": ["industry", "country", "referral_source", "plan_tier"],
    "raw_subscriptions": ["plan_tier", "billing_frequency"],
    "raw_feature_usage": ["feature_name"],
    "raw_support_tickets": ["priority"],
    "raw_churn_events": ["reason_code"],
}

_SEPARATORS = r"[\p{Z}\t\r\n_-]"


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return values that differ from their most frequent spelling only in case, whitespace, hyphens or underscores."""
    unpivoted = df.unpivot([], list(columns), "column_name", "spelling").dropna()
    spellings = unpivoted.groupBy("column_name", "spelling").agg(
        count("*").alias("row_count")
    )
    normalized = lower(regexp_replace("spelling", _SEPARATORS, ""))
    frequency_window = Window.partitionBy("column_name", normalized).orderBy(
        desc("row_count"), "spelling"
    )
    with_canonical = spellings.withColumn(
        "usual", first(struct("spelling", "row_count")).over(frequency_window)
    )
    canonical_cols = (
        "usual.spelling AS usual_spelling",
        "usual.row_count AS usual_row_count",
    )
    return with_canonical.filter("spelling <> usual.spelling").selectExpr(
        *spellings.columns, *canonical_cols
    )


@job
def check_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants of categorical values, such as `pro` for `Pro`, each with its canonical spelling."""
    return stack(
        find_spelling_variants(read_table(spark, data_dir, table), columns).select(
            lit(table).alias("table_name"), "*"
        )
        for table, columns in CODED_COLUMNS.items()
    )
