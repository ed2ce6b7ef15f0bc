"""Build the fourteen warehouse models in dependency order."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from millrace.models import intermediate, marts
from millrace.models.staging import STAGING_MODELS, get_source_table, staging_sql
from millrace.operators.frames import stack
from millrace.registry import job
from millrace.session import run_concurrently
from millrace.sizing import create_sized_session
from millrace.sources.parquet import get_table_path
from millrace.sources.schemas import RAW_SCHEMAS
from millrace.storage.catalog import Warehouse
from millrace.storage.tables import Audit
from millrace.window import DEFAULT_WINDOW, ReportingWindow

_LAYERS = {
    "raw": "raw",
    "stg": "staging",
    "int": "intermediate",
    "dim": "marts",
    "fct": "marts",
}

# Marts at account-month grain are partitioned by month, since most queries read only a few months.
_PARTITIONED_BY = {
    "fct_mrr_waterfall": ["month_date"],
    "fct_feature_usage_monthly": ["month_date"],
}


def get_layer(name: str) -> str:
    """Return the layer of a raw table or model based on its name prefix."""
    return _LAYERS[name.partition("_")[0]]


def read_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a raw table or model from the warehouse by its unqualified name."""
    return warehouse.read(get_layer(name), name)


def model_reader(
    warehouse: Warehouse, names: Iterable[str]
) -> Callable[[str], DataFrame]:
    """Return a model reader with tasks sized for `names`. Each table stays pinned to the version first read."""
    session = create_sized_session(
        warehouse.spark, (read_model(warehouse, name) for name in names)
    )
    return lambda name: session.table(warehouse.name(get_layer(name), name))


def replace_mart(
    warehouse: Warehouse, name: str, df: DataFrame, audit: Audit | None = None
) -> DataFrame:
    """Write a new version of a mart with its configured partitioning and return the stored rows."""
    return warehouse.replace_table(
        get_layer(name), name, df, audit, _PARTITIONED_BY.get(name, ())
    )


@dataclass(frozen=True)
class View:
    """A model stored as a SQL view. `statement` has a `{name}` placeholder for each dependency in `needs`."""

    name: str
    needs: Sequence[str]
    statement: str
    stored_as: ClassVar[str] = "view"

    def build(self, warehouse: Warehouse, audit: Audit | None = None) -> None:
        inputs = {name: warehouse.name(get_layer(name), name) for name in self.needs}
        warehouse.replace_view(
            get_layer(self.name), self.name, self.statement.format(**inputs)
        )
        if audit:
            audit(model_reader(warehouse, self.needs)(self.name))


@dataclass(frozen=True)
class Mart:
    """A model materialized as a table. `compute` receives the dependencies in `needs`, in that order."""

    name: str
    needs: Sequence[str]
    compute: Callable[..., DataFrame]
    stored_as: ClassVar[str] = "table"

    def build(self, warehouse: Warehouse, audit: Audit | None = None) -> None:
        df = self.compute(*map(model_reader(warehouse, self.needs), self.needs))
        replace_mart(warehouse, self.name, df, audit)


Model = View | Mart
Stages = list[list[Model]]


def model_stages(window: ReportingWindow) -> Stages:
    """Return all models in build order. Models within a stage are independent and are built concurrently."""
    billing = ["stg_accounts", "stg_subscriptions"]
    return [
        [
            *(
                View(name, [get_source_table(name)], staging_sql(name))
                for name in STAGING_MODELS
            ),
            View("int_month_spine", [], intermediate.month_spine_sql(window)),
        ],
        [
            Mart(
                "dim_accounts",
                [*billing, "stg_churn_events", "stg_support_tickets"],
                marts.account_dimension,
            ),
            View(
                "int_subscription_monthly",
                ["stg_subscriptions"],
                intermediate.subscription_months_sql(window),
            ),
            View(
                "int_account_monthly_mrr",
                billing,
                intermediate.account_monthly_mrr_sql(window),
            ),
            View(
                "int_account_mrr_changes", billing, intermediate.mrr_changes_sql(window)
            ),
        ],
        [
            Mart(
                "fct_mrr_waterfall",
                ["int_account_mrr_changes", "dim_accounts", "stg_churn_events"],
                marts.account_waterfall,
            ),
            Mart(
                "fct_feature_usage_monthly",
                ["stg_feature_usage", "stg_subscriptions"],
                marts.monthly_usage,
            ),
            Mart(
                "fct_support_tickets",
                ["stg_support_tickets", "dim_accounts"],
                marts.ticket_facts,
            ),
        ],
        [
            Mart(
                "fct_mrr_waterfall_monthly",
                ["fct_mrr_waterfall"],
                marts.roll_up_waterfall,
            )
        ],
    ]


def select_models(stages: Stages, targets: Iterable[str]) -> Stages:
    """Filter the stages to `targets` and their upstream dependencies."""
    required = set(targets)
    for stage in reversed(stages):
        required.update(*(model.needs for model in stage if model.name in required))
    return [[model for model in stage if model.name in required] for stage in stages]


def register_sources(warehouse: Warehouse, data_dir: str, stages: Stages) -> None:
    """Register the models' Parquet source tables from `data_dir` in the `raw` namespace."""
    dependencies = {name for stage in stages for model in stage for name in model.needs}
    for table in dependencies & RAW_SCHEMAS.keys():
        warehouse.attach_table(
            "raw", table, get_table_path(data_dir, table), RAW_SCHEMAS[table]
        )


def build_models(warehouse: Warehouse, stages: Stages) -> None:
    """Rebuild the models from the warehouse's raw tables without running data tests."""
    for stage in stages:
        run_concurrently(warehouse.spark, lambda model: model.build(warehouse), stage)


@job
def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Fully refresh all fourteen models and report each model's layer, materialization and row count."""
    warehouse = Warehouse(spark, output_dir)
    stages = model_stages(window)
    register_sources(warehouse, data_dir, stages)
    build_models(warehouse, stages)
    return stack(
        read_model(warehouse, model.name).agg(
            lit(model.name).alias("model"),
            lit(get_layer(model.name)).alias("layer"),
            lit(model.stored_as).alias("stored_as"),
            count("*").alias("row_count"),
        )
        for stage in stages
        for model in stage
    )
