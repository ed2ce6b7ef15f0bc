"""Shared test helpers for writing input datasets and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.checking import load_oracle_sql
from millrace.registry import Job
from millrace.sources.parquet import get_table_path
from millrace.sources.schemas import INPUT_SCHEMAS, RAW_SCHEMAS, extract_name
from millrace.storage import tables

Record = Mapping[str, Any]


def sample_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor such as `sf0.01`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_table(table: str, records: Iterable[Record]) -> pa.Table:
    """Build an input table from records. Missing columns are null; dates, timestamps and amounts may be strings."""
    schema, records = to_arrow_schema(INPUT_SCHEMAS[table]), list(records)
    assert all(record.keys() <= set(schema.names) for record in records)
    columns = [[record.get(field.name) for record in records] for field in schema]
    string_arrays = [
        pa.array(
            [None if value is None else str(value) for value in column], pa.string()
        )
        for column in columns
    ]
    return pa.table(
        [array.cast(field.type) for array, field in zip(string_arrays, schema)],
        schema=schema,
    )


def make_records(columns: str, *rows: tuple) -> list[Record]:
    """Build records from space-separated column names and row tuples."""
    return [dict(zip(columns.split(), row)) for row in rows]


def subscription(
    sub_id: int,
    start: str | None,
    end: str | None = None,
    price: Any = 100,
    **overrides: Any,
) -> Record:
    """Build a `raw_subscriptions` record, with `account_id` defaulting to 1."""
    terms = {"start_date": start, "end_date": end, "mrr_amount": price}
    return {"subscription_id": sub_id, "account_id": 1, **terms, **overrides}


def land_file(
    data_dir: Path | str, table: str, records: Iterable[Record] | pa.Table
) -> None:
    """Append a Parquet file to an input table, with a later modification time than the previous files."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"delivery-{file_index:04d}.parquet"
    pq.write_table(
        records if isinstance(records, pa.Table) else arrow_table(table, records), path
    )
    os.utime(path, (1_700_000_000 + file_index,) * 2)


def write_dataset(data_dir: Path, **table_data: Iterable[Record] | pa.Table) -> str:
    """Write all input tables to `data_dir` and return its path. Unspecified tables are written empty."""
    for table in INPUT_SCHEMAS:
        land_file(data_dir, table, table_data.pop(table, ()))
    assert not table_data
    return str(data_dir)


def write_csv_files(data_dir: str, output_dir: Path) -> str:
    """Export the raw tables in `data_dir` as CSV files with headers, without using Spark."""
    for table in RAW_SCHEMAS:
        pyarrow.csv.write_csv(
            pq.read_table(get_table_path(data_dir, table)),
            output_dir / extract_name(table),
        )
    return str(output_dir)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, using Arrow so that timestamps do not depend on the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(result: DataFrame | pa.Table, column: str) -> list:
    """Return the sorted values of one column."""
    return [value for (value,) in collect_rows(result, column)]


def assert_same_result(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    for row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert row == expected_row or all(
            map(_values_match, row.values(), expected_row.values())
        ), f"{row} instead of {expected_row}"


def _values_match(value: Any, wanted: Any) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted


def assert_matches_sql(
    spark: SparkSession, job: Job, data_dir: str, **options: Any
) -> None:
    assert_same_result(
        job(spark, data_dir, **options), run_sql(load_oracle_sql(job), data_dir)
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_publication(
    path_part: str, occurrence: int = 1, published: bool = False
) -> Iterator[None]:
    """Inject and expect a crash just before a table version is published, or just after if `published` is true."""
    original_create_marker = tables.create_marker
    match_counter = count(1)

    def create_marker_with_crash(spark: SparkSession, marker: str) -> None:
        should_crash = path_part in marker and next(match_counter) == occurrence
        if published or not should_crash:
            original_create_marker(spark, marker)
        if should_crash:
            raise SimulatedCrash("stopped by the test")

    with patch.object(tables, "create_marker", create_marker_with_crash), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_file_mtimes(directory: str, pattern: str = "*") -> Sequence[tuple[Path, int]]:
    """Recursively list files with their modification times, to detect whether a run changed them."""
    return sorted(
        (path, path.stat().st_mtime_ns)
        for path in Path(directory).rglob(pattern)
        if path.is_file()
    )


# Simulate large tables: no automatic broadcast joins, frequent keys treated as hot, and one file per micro-batch.
# The time zone and ANSI mode also differ from the defaults, because results must not depend on them.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.millrace.maxBytesPerTrigger": 1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.session.timeZone": "America/Havana",
    "spark.sql.ansi.enabled": False,
}
