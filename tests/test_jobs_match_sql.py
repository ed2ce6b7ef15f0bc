"""Test that every job with an exact result matches its SQL oracle run in DuckDB."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from millrace.checking import load_oracle_sql
from millrace.registry import Job, all_jobs
from millrace.sources.schemas import INPUT_SCHEMAS
from millrace.window import ReportingWindow
from tests.awkward import write_edge_case_dataset
from tests.support import (
    assert_matches_sql,
    assert_same_result,
    run_sql,
    sample_folder,
    write_dataset,
)

JOBS = {name: job for name, job in all_jobs().items() if load_oracle_sql(job)}

# The default window shifted back four years (one full leap-year cycle).
EARLIER_WINDOW = ReportingWindow.parse("2019-01:2020-12")
FOUR_YEARS_IN_DAYS = 1461


def get_test_cases(job: Job) -> list[str]:
    cases = [
        "sample_tables",
        "awkward_rows",
        "salted_keys_and_many_batches",
        "empty_tables",
    ]
    return (
        [*cases, "another_window"]
        if "window" in inspect.signature(job).parameters
        else cases
    )


def shift_dates(table: pa.Table, days: int) -> pa.Table:
    """Return the table with all date and timestamp columns shifted by `days`."""
    columns = [
        (
            pc.add(
                column.cast(pa.timestamp("us")),
                pa.scalar(days * 86_400, pa.duration("s")),
            ).cast(column.type)
            if pa.types.is_temporal(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


@pytest.fixture(scope="module")
def comparisons(
    request, spark, cluster, awkward_folder, empty_folder, tmp_path_factory
):
    """Run the selected comparisons concurrently, since a single one on small tables leaves most cores idle."""
    alt_edge_case_dir = write_edge_case_dataset(
        tmp_path_factory.mktemp("awkward"), seed=2
    )
    shifted_tables = {
        table: shift_dates(
            run_sql(f"FROM {table}", awkward_folder), -FOUR_YEARS_IN_DAYS
        )
        for table in INPUT_SCHEMAS
    }
    shifted_dir = write_dataset(tmp_path_factory.mktemp("earlier"), **shifted_tables)

    def assert_shifted_window_matches_sql(job: Job) -> None:
        expected = shift_dates(
            run_sql(load_oracle_sql(job), awkward_folder), -FOUR_YEARS_IN_DAYS
        )
        assert_same_result(job(spark, shifted_dir, window=EARLIER_WINDOW), expected)

    checks_by_case = {
        "sample_tables": lambda job: assert_matches_sql(
            spark, job, sample_folder("sf0.01")
        ),
        "awkward_rows": lambda job: assert_matches_sql(spark, job, awkward_folder),
        "salted_keys_and_many_batches": lambda job: assert_matches_sql(
            cluster, job, alt_edge_case_dir
        ),
        "empty_tables": lambda job: assert_matches_sql(spark, job, empty_folder),
        "another_window": assert_shifted_window_matches_sql,
    }
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (params["name"], params["case"]): pool.submit(
                checks_by_case[params["case"]], JOBS[params["name"]]
            )
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "case"),
    [(name, case) for name, job in JOBS.items() for case in get_test_cases(job)],
)
def test_job_matches_sql_oracle(comparisons, name, case):
    comparisons[name, case].result()
