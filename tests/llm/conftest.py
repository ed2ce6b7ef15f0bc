from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support import sample_folder


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads a sample table as a dict mapping its first column to the given column."""

    def read_as_dict(table_name: str, column: str) -> dict:
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column].to_pylist()))

    return read_as_dict
