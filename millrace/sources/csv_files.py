"""Load the five raw tables from CSV files with headers."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from millrace.operators.frames import stack
from millrace.session import run_concurrently
from millrace.sources.inference import with_inferred_types
from millrace.sources.schemas import RAW_SCHEMAS, extract_name, source_typed_columns
from millrace.storage.catalog import Warehouse

# RFC 4180, preserving free text: quotes are escaped by doubling; backslashes and surrounding whitespace are literal.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def group_files_by_line_separator(
    spark: SparkSession, path: str
) -> dict[str | None, list[str]]:
    """Group the files at `path` by line separator, with files that have no multiline fields under None.

    Scans every line in parallel. Only file paths are collected to the driver, which has already listed them.
    """
    line = col("value")
    ends_with_cr = line.endswith("\r")
    has_unbalanced_quotes = (
        octet_length(line) - octet_length(replace(line, lit('"')))
    ) % 2 == 1
    is_multiline = bool_or(
        has_unbalanced_quotes | (line.contains("\r") & line.rlike("(?s)\r."))
    )
    # The lowest bit of the minimum value encodes the line ending of the header, which has no multiline fields.
    encoded_id = monotonically_increasing_id() * 2 + ends_with_cr.cast("long")
    lines_df = spark.read.text(path, lineSep="\n").select(
        "value",
        "_metadata.file_path",
        when(col("_metadata.file_block_start") == 0, encoded_id).alias("numbered"),
    )
    line_sep_col = when(
        is_multiline, when(F.min("numbered") % 2 == 1, "\r\n").otherwise("\n")
    )
    file_groups: dict[str | None, list[str]] = {}
    for uri, line_sep in lines_df.groupBy("file_path").agg(line_sep_col).collect():
        file_groups.setdefault(line_sep, []).append(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
        )
    return file_groups


def read_csv(
    spark: SparkSession, csv_dir: str, table: str, infer_types: bool = False
) -> DataFrame:
    """Read a raw table from its CSV file, or from a directory of the same name containing multiple files.

    The read fails if a header does not match the schema or a value cannot be parsed as its type. With
    `infer_types`, IDs and non-monetary measures are instead cast to the narrowest type that fits all their values.

    Line endings may differ between files. A file is split across tasks unless it has multiline fields, in which
    case the line separator is set explicitly, since the parser would otherwise normalize embedded line breaks.
    """
    path = f"{csv_dir.rstrip('/')}/{extract_name(table)}"
    columns_to_infer = source_typed_columns(table) if infer_types else []
    fields = [
        StructField(f.name, StringType()) if f.name in columns_to_infer else f
        for f in RAW_SCHEMAS[table]
    ]

    def read_files(line_sep: str | None, files: list[str]) -> DataFrame:
        reader = spark.read.schema(StructType(fields)).options(**CSV_DIALECT)
        return reader.csv(
            files,
            multiLine=bool(line_sep),
            lineSep=line_sep,
            enforceSchema=False,
            mode="FAILFAST",
        )

    file_groups = group_files_by_line_separator(spark, path) or {None: [path]}
    return with_inferred_types(
        stack(read_files(*group) for group in file_groups.items()), columns_to_infer
    )


def load_csv_files(
    warehouse: Warehouse, csv_dir: str, infer_types: bool = False
) -> DataFrame:
    """Replace the five raw tables from a CSV directory and return each `table_name` and its stored `row_count`."""

    def load_table(table: str) -> DataFrame:
        stored_df = warehouse.replace_table(
            "raw", table, read_csv(warehouse.spark, csv_dir, table, infer_types)
        )
        return stored_df.agg(
            lit(table).alias("table_name"), count("*").alias("row_count")
        )

    return stack(run_concurrently(warehouse.spark, load_table, RAW_SCHEMAS))
