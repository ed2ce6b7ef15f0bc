"""Parse CSV extracts delivered line by line into typed raw tables, quarantining malformed lines."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    format_string,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType

from millrace.functions import csv_text
from millrace.functions.measures import total
from millrace.operators.frames import with_pushdown_barrier, stack
from millrace.registry import job
from millrace.sources.parquet import read_table
from millrace.sources.schemas import RAW_SCHEMAS, extract_name
from millrace.storage.catalog import Warehouse

HEADER_LINE = 1
QUARANTINE_COLUMNS = ("line_id", "file_id", "line_no", "reason", "line_text")


def malformed_reason(fields: Column, expected_count: int) -> Column:
    """Return the rejection reason for a `split_fields` result, or null if it has `expected_count` fields."""
    count_error = format_string(f"%d fields instead of {expected_count}", size(fields))
    return when(fields.isNull(), "invalid quoting").when(
        size(fields) != expected_count, count_error
    )


def _parse_record(table: str, types: Mapping[str, DataType]) -> Column:
    """Parse `fields` into a one-struct array of all `types` columns (null if not in `table`) and a `reason`."""
    fields = {
        name: get("fields", index)
        for index, name in enumerate(RAW_SCHEMAS[table].names)
    }

    def validate_record(record: Column) -> Column:
        errors = [
            when(col("line_text") == "", "empty line"),
            malformed_reason(col("fields"), len(fields)),
        ]
        for name, field in fields.items():
            parse_failed = record[name].isNull() & (field != "")
            errors.append(
                when(
                    parse_failed, f"{name} is not a valid {types[name].simpleString()}"
                )
            )
        values = [
            (record[name] if name in fields else lit(None).cast(types[name])).alias(
                name
            )
            for name in types
        ]
        return struct(*values, coalesce(*errors).alias("reason"))

    parsed = struct(
        *(
            csv_text.parse_field(field, types[name]).alias(name)
            for name, field in fields.items()
        )
    )
    return transform(array(parsed), validate_record)


def parse_extracts(lines_df: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Parse the data lines for `tables` into `table_name`, the columns of all `tables` and `QUARANTINE_COLUMNS`.

    Columns that are not in a line's target table are null. Only malformed lines have a `reason` and retain their
    `line_text`; their typed columns must not be used.
    """
    types = {
        column.name: column.dataType
        for table in tables
        for column in RAW_SCHEMAS[table]
    }
    file_name = col("file_name")
    line = col("line_text")

    def dispatch_by_table(build_expr: Callable[[str], Column]) -> Column:
        return coalesce(
            *(
                when(file_name == extract_name(table), build_expr(table))
                for table in tables
            )
        )

    records_df = lines_df.filter(
        file_name.isin(*map(extract_name, tables)) & (col("line_no") != HEADER_LINE)
    )
    split_df = with_pushdown_barrier(records_df, "fields", csv_text.split_fields(line))
    # With top-level columns, codegen would emit a single method that is too large for the JVM to compile.
    typed_df = split_df.select(
        "*", inline(dispatch_by_table(lambda table: _parse_record(table, types)))
    )
    validated_df = typed_df.withColumn(
        "line_text", when(col("reason").isNotNull(), line)
    )
    return validated_df.select(
        dispatch_by_table(lit).alias("table_name"), *types, *QUARANTINE_COLUMNS
    )


def parse_extract(lines_df: DataFrame, table: str) -> DataFrame:
    """Parse the extract for a single table. See `parse_extracts`."""
    return parse_extracts(lines_df, [table]).drop("table_name")


def load_extract(warehouse: Warehouse, lines_df: DataFrame, table: str) -> DataFrame:
    """Replace `raw.<table>` and `raw_quarantine.<table>`; returns the stored lines, the readable ones `is_kept`."""
    parsed_df = parse_extract(lines_df, table)
    return warehouse.replace_with_quarantine(
        "raw", table, parsed_df, RAW_SCHEMAS[table].names, QUARANTINE_COLUMNS
    )


def _load_with_line_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: str
) -> DataFrame:
    stored_df = load_extract(
        Warehouse(spark, output_dir),
        read_table(spark, data_dir, "extract_lines"),
        table,
    )
    return stored_df.filter("is_kept").select("line_id", *RAW_SCHEMAS[table].names)


@job
def load_raw_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all five extracts in one pass and count loaded rows, rejected rows and null fields per raw table."""
    parsed_df = parse_extracts(
        read_table(spark, data_dir, "extract_lines"), list(RAW_SCHEMAS)
    )
    columns = {table: schema.names for table, schema in RAW_SCHEMAS.items()}
    warehouse = Warehouse(spark, output_dir)
    stored_df = warehouse.replace_together(
        "raw", "extracts", parsed_df, col("table_name"), columns, QUARANTINE_COLUMNS
    )

    def compute_load_metrics(table: str) -> DataFrame:
        is_valid = col("is_kept")
        null_count = expr(" + ".join(f"int({name} IS NULL)" for name in columns[table]))
        return stored_df.filter(col("stored_in") == table).agg(
            lit(table).alias("table_name"),
            count_if(is_valid).alias("rows_loaded"),
            count_if(~is_valid).alias("rows_rejected"),
            total(null_count, is_valid).alias("null_fields"),
        )

    return stack(map(compute_load_metrics, RAW_SCHEMAS))


@job
def load_subscription_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the billing extract. Lines with an invalid amount or date are quarantined and excluded from revenue."""
    return _load_with_line_ids(spark, data_dir, output_dir, "raw_subscriptions")


@job
def load_churn_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the churn extract, preserving quoted free-text customer feedback verbatim."""
    return _load_with_line_ids(spark, data_dir, output_dir, "raw_churn_events")
