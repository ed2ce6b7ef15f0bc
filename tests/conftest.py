from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from millrace import build_session
from millrace.models.staging import get_source_table, apply_staging_model
from millrace.session import clone_session
from millrace.sources.schemas import INPUT_SCHEMAS
from tests.awkward import write_edge_case_dataset
from tests.support import CLUSTER_LIKE_SETTINGS, Record, arrow_table, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster(spark: SparkSession) -> SparkSession:
    """Return a session configured so that small tables use the same execution paths as large ones."""
    return clone_session(spark, CLUSTER_LIKE_SETTINGS)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def raw(spark: SparkSession) -> Callable[[str, Iterable[Record]], DataFrame]:
    """Return a factory that builds an input table's DataFrame from records."""
    return lambda table, records: spark.createDataFrame(
        arrow_table(table, records), INPUT_SCHEMAS[table]
    )


@pytest.fixture
def staged(raw) -> Callable[[str, Iterable[Record]], DataFrame]:
    """Return a factory that builds a staging model from its raw table's records."""
    return lambda model, records: apply_staging_model(
        model, raw(get_source_table(model), records)
    )
