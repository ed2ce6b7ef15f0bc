"""Load CSV extracts with no declared schema, taking column names from the header and inferring types from all lines."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    get,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from millrace.functions import csv_text
from millrace.operators.frames import with_pushdown_barrier, create_literal_df, stack
from millrace.registry import job
from millrace.session import run_concurrently
from millrace.sources.extracts import HEADER_LINE, QUARANTINE_COLUMNS, malformed_reason
from millrace.sources.inference import infer_types, stored_type
from millrace.sources.parquet import read_table
from millrace.storage.catalog import Warehouse
from millrace.storage.folders import materialize

# Column metadata for all extracts is collected to build their schemas. Exceeding this limit implies invalid headers.
MAX_COLUMNS = 100_000

_AUDIT_SCHEMA = """
    file_name string, column_no int, column_name string, stored_type string, rows_loaded long, rows_rejected long,
    null_count long, distinct_count long, mean_value double, latest_value timestamp_ntz
"""


@dataclass(frozen=True)
class Extract:
    """Metadata for one extract: its `file_name`, target `table`, `header` and the type of each stored column."""

    file_name: str
    table: str
    header: Sequence[str]
    columns: dict[str, str]


def _sanitize_identifiers(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Replace non-alphanumeric characters with `_`, then append `_` while a name is empty, reserved or a duplicate."""
    used_names = {"", *reserved}
    identifiers = []
    for name in names:
        identifier = re.sub(r"\W", "_", name, flags=re.ASCII)
        while identifier.lower() in used_names:
            identifier += "_"
        used_names.add(identifier.lower())
        identifiers.append(identifier)
    return identifiers


def discover_extracts(lines_df: DataFrame) -> list[Extract]:
    """Return every extract that has a header, with column types inferred from its well-formed lines."""
    all_columns = (
        infer_types(lines_df).orderBy("file_name", "column_no").take(MAX_COLUMNS + 1)
    )
    if len(all_columns) > MAX_COLUMNS:
        raise ValueError(
            f"the extracts have more than {MAX_COLUMNS} columns between them"
        )
    columns_by_file = {
        name: list(columns)
        for name, columns in groupby(all_columns, lambda column: column.file_name)
    }
    tables = _sanitize_identifiers(
        f"raw_{name.removesuffix('.csv').lower()}" for name in columns_by_file
    )
    extracts = []
    for table, (file_name, columns) in zip(tables, columns_by_file.items()):
        header = [column.column_name for column in columns]
        names = _sanitize_identifiers(
            header, reserved=(*QUARANTINE_COLUMNS, "is_kept", "stored_in")
        )
        types = [stored_type(column.inferred_type) for column in columns]
        extracts.append(Extract(file_name, table, header, dict(zip(names, types))))
    return extracts


def _parse(records_df: DataFrame, extract: Extract) -> DataFrame:
    split_df = with_pushdown_barrier(
        records_df, "fields", csv_text.split_fields(col("line_text"))
    )
    validated_df = split_df.withColumn(
        "reason", malformed_reason(col("fields"), len(extract.header))
    )
    is_valid = col("reason").isNull()
    columns = [
        when(is_valid, nullif(get("fields", index), lit("")))
        .cast(data_type)
        .alias(name)
        for index, (name, data_type) in enumerate(extract.columns.items())
    ]
    return validated_df.withColumn(
        "line_text", when(~is_valid, col("line_text"))
    ).select(*columns, *QUARANTINE_COLUMNS)


def _audit(warehouse: Warehouse, extract: Extract) -> DataFrame:
    stored_df = warehouse.read("raw", extract.table)
    column_profiles = []
    for column_no, (header_name, (name, data_type)) in enumerate(
        zip(extract.header, stored_df.dtypes), 1
    ):
        mean = avg(name) if data_type in ("bigint", "double") else lit(None)
        latest = F.max(name) if data_type in ("date", "timestamp_ntz") else lit(None)
        metrics = {
            "column_no": lit(column_no),
            "column_name": lit(header_name),
            "stored_type": lit(data_type),
            "rows_loaded": count("*"),
            "null_count": count("*") - count(name),
            "distinct_count": count_distinct(name),
            "mean_value": mean.cast("double"),
            "latest_value": latest.cast("timestamp_ntz"),
        }
        column_profiles.append(
            struct(*(expr.alias(metric_name) for metric_name, expr in metrics.items()))
        )
    rejected_count = (
        warehouse.read("raw_quarantine", extract.table).agg(count("*")).scalar()
    )
    profile_df = stored_df.agg(array(*column_profiles).alias("columns")).select(
        inline("columns")
    )
    return profile_df.withColumns(
        {"file_name": lit(extract.file_name), "rows_rejected": rejected_count}
    )


def load_inferred(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Replace each extract's `raw` and `raw_quarantine` tables and return a profile of every stored column.

    Regardless of the number of extracts, the input is read for type inference and once more to partition it by table.
    """
    extracts = discover_extracts(lines_df)
    table_mappings = [
        {"file_name": extract.file_name, "table_name": extract.table}
        for extract in extracts
    ]
    lookup_df = create_literal_df(
        warehouse.spark, table_mappings, "file_name string, table_name string"
    )
    records_df = lines_df.filter(col("line_no") != HEADER_LINE).join(
        broadcast(lookup_df), "file_name"
    )
    partitioned_df = materialize(
        records_df.drop("file_name", "landed_at"), partition_by=["table_name"]
    )

    def load(extract: Extract) -> DataFrame:
        parsed_df = _parse(
            partitioned_df.filter(col("table_name") == extract.table), extract
        )
        warehouse.replace_with_quarantine(
            "raw", extract.table, parsed_df, list(extract.columns), QUARANTINE_COLUMNS
        )
        return _audit(warehouse, extract)

    return stack(
        [
            create_literal_df(warehouse.spark, [], _AUDIT_SCHEMA),
            *run_concurrently(warehouse.spark, load, extracts),
        ]
    )


@job
def load_inferred_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load extracts into raw tables using schema inference, and audit the stored data."""
    return load_inferred(
        Warehouse(spark, output_dir), read_table(spark, data_dir, "extract_lines")
    )
