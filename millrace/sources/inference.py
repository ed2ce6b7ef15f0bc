"""Infer the column types of CSV extracts from a full scan of their lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    lit,
    min_by,
    posexplode,
    size,
    split,
    when,
)

from millrace.functions import csv_text
from millrace.functions.measures import or_zero
from millrace.operators.frames import with_pushdown_barrier
from millrace.registry import job
from millrace.sources.extracts import HEADER_LINE
from millrace.sources.parquet import read_table

# Candidate column types, narrowest first, each mapped to its compatible field types.
COLUMN_TYPES = {
    "boolean": ["boolean"],
    "bigint": ["bigint"],
    "double": ["bigint", "double"],
    "date": ["date"],
    "timestamp": ["date", "timestamp"],
}


def infer_field_type(field: Column) -> Column:
    """Return the name of the narrowest type that fits a non-empty field."""

    def is_parseable(pattern: str, data_type: str) -> Column:
        return (
            csv_text.matches_pattern(field, pattern)
            & field.try_cast(data_type).isNotNull()
        )

    return (
        when(is_parseable(csv_text.INTEGER, "bigint"), "bigint")
        .when(csv_text.matches_pattern(field, csv_text.BOOLEAN), "boolean")
        .when(is_parseable(csv_text.DATE, "date"), "date")
        .when(csv_text.matches_pattern(field, csv_text.DECIMAL), "double")
        .when(is_parseable(csv_text.TIMESTAMP, "timestamp_ntz"), "timestamp")
        .otherwise("string")
    )


def narrowest_type(field_type: Column) -> Column:
    """Aggregate field types to the narrowest compatible type in `COLUMN_TYPES`, falling back to `string`."""
    candidates = [
        when(bool_and(field_type.isin(compatible)), name)
        for name, compatible in COLUMN_TYPES.items()
    ]
    return coalesce(*candidates, lit("string"))


def stored_type(inferred_type: str) -> str:
    """Map an inferred type to a Spark type. Extracts hold wall-clock times, so no time zone conversion may apply."""
    return "timestamp_ntz" if inferred_type == "timestamp" else inferred_type


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of the given string columns to the narrowest type that fits all its values."""
    if not columns:
        return df
    types_df = df.select(
        *(
            when(col(name).isNotNull(), infer_field_type(col(name))).alias(name)
            for name in columns
        )
    )
    types = types_df.agg(*(narrowest_type(col(name)) for name in columns)).first()
    return df.withColumns(
        {
            name: col(name).cast(stored_type(data_type))
            for name, data_type in zip(columns, types)
        }
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values for each column of each extract.

    Fields are pre-aggregated by their line's field count, which avoids joining individual lines to the headers.
    """
    records_df = lines_df.filter(col("line_no") != HEADER_LINE)
    stats_df = (
        with_pushdown_barrier(
            records_df, "fields", csv_text.split_fields(col("line_text"))
        )
        .select("file_name", size("fields").alias("width"), "fields")
        .select("file_name", "width", posexplode("fields").alias("position", "field"))
        .filter(col("field") != "")
        .withColumn("field_type", infer_field_type(col("field")))
        .groupBy("file_name", "width", "position")
        .agg(
            count("*").alias("filled_count"),
            narrowest_type(col("field_type")).alias("inferred_type"),
        )
    )

    headers_df = lines_df.filter(col("line_no") == HEADER_LINE)
    names_df = headers_df.groupBy("file_name").agg(
        split(min_by("line_text", "line_id"), ",").alias("names")
    )
    columns_df = names_df.select(
        "file_name",
        size("names").alias("width"),
        posexplode("names").alias("position", "column_name"),
    )
    return columns_df.join(stats_df, ["file_name", "width", "position"], "left").select(
        "file_name",
        (col("position") + 1).alias("column_no"),
        "column_name",
        coalesce("inferred_type", lit("string")).alias("inferred_type"),
        or_zero("filled_count").alias("filled_count"),
    )


@job
def infer_extract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every extract column without sampling, so that even a single bad value is detected."""
    return infer_types(read_table(spark, data_dir, "extract_lines"))
