"""The staging layer: one view per raw table that casts and renames columns without filtering any rows.

Each model is a list of SQL expressions, so that the same definition serves DataFrames and catalog views.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.frames import register_temp_view
from millrace.registry import job
from millrace.sources.parquet import read_table
from millrace.sources.schemas import RAW_SCHEMAS, USAGE_EVENT_KEY, source_typed_columns

# Null placeholder used when hashing usage_pk. Keys already stored downstream depend on this value.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"

# Unicode space separators as SQL escapes; the ideographic space U+3000 has the highest code point.
_SPACES = "".join(
    f"\\u{code:04X}"
    for code in range(0x3001)
    if unicodedata.category(chr(code)) == "Zs"
)


def _cast_expressions(table: str, **aliases: str) -> dict[str, str]:
    """Build casts to a raw table's declared types. IDs and measures keep their source types to avoid rounding."""
    columns = {
        f.name: f"CAST({f.name} AS {f.dataType.simpleString()})"
        for f in RAW_SCHEMAS[table]
    }
    columns.update((name, name) for name in source_typed_columns(table))
    return {aliases.get(name, name): expression for name, expression in columns.items()}


def _accounts() -> dict[str, str]:
    return _cast_expressions(
        "raw_accounts",
        plan_tier="signup_plan_tier",
        seats="signup_seats",
        churn_flag="has_ever_churned",
    )


def _subscriptions() -> dict[str, str]:
    columns = _cast_expressions("raw_subscriptions")
    return columns | {
        "revenue_mrr_amount": f"IF({columns['is_trial']}, 0, {columns['mrr_amount']})"
    }


def _feature_usage() -> dict[str, str]:
    columns = _cast_expressions("raw_feature_usage")
    key_parts = ", ".join(
        f"nvl(string({columns[name]}), '{SURROGATE_KEY_NULL}')"
        for name in USAGE_EVENT_KEY
    )
    return {"usage_pk": f"md5(concat_ws('-', {key_parts}))"} | columns


def _support_tickets() -> dict[str, str]:
    return _cast_expressions("raw_support_tickets") | {
        "is_resolved": "isnotnull(closed_at)"
    }


def _churn_events() -> dict[str, str]:
    return _cast_expressions("raw_churn_events") | {
        "feedback_text": f"nullif(btrim(feedback_text, '{_SPACES}'), '')"
    }


_COLUMNS_BY_MODEL = {
    "stg_accounts": _accounts(),
    "stg_subscriptions": _subscriptions(),
    "stg_feature_usage": _feature_usage(),
    "stg_support_tickets": _support_tickets(),
    "stg_churn_events": _churn_events(),
}
STAGING_MODELS = tuple(_COLUMNS_BY_MODEL)


def get_source_table(model: str) -> str:
    """Return the name of a staging model's raw source table."""
    return f"raw_{model.removeprefix('stg_')}"


def apply_staging_model(model: str, raw_df: DataFrame) -> DataFrame:
    """Apply a staging model to the rows of its raw table."""
    return raw_df.selectExpr(*_select_list(model))


def staging_sql(model: str) -> str:
    """Build the SQL template for a staging model, with a placeholder for its raw table."""
    return f"SELECT {', '.join(_select_list(model))} FROM {{{get_source_table(model)}}}"


def _select_list(model: str) -> list[str]:
    return [
        f"{expression} AS {name}"
        for name, expression in _COLUMNS_BY_MODEL[model].items()
    ]


@dataclass(frozen=True)
class StagingTables:
    """The staging tables for a data directory. Each table is read lazily on access."""

    spark: SparkSession
    data_dir: str

    def model(self, name: str) -> DataFrame:
        return apply_staging_model(
            name, read_table(self.spark, self.data_dir, get_source_table(name))
        )

    @property
    def accounts(self) -> DataFrame:
        return self.model("stg_accounts")

    @property
    def subscriptions(self) -> DataFrame:
        return self.model("stg_subscriptions")

    @property
    def usage(self) -> DataFrame:
        return self.model("stg_feature_usage")

    @property
    def tickets(self) -> DataFrame:
        return self.model("stg_support_tickets")

    @property
    def churn_events(self) -> DataFrame:
        return self.model("stg_churn_events")


@job
def stg_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage accounts, renaming columns to distinguish signup values from current ones."""
    return register_temp_view("stg_accounts", StagingTables(spark, data_dir).accounts)


@job
def stg_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage subscriptions and add `revenue_mrr_amount`, the price that counts as revenue: zero for a trial."""
    return register_temp_view(
        "stg_subscriptions", StagingTables(spark, data_dir).subscriptions
    )


@job
def stg_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage usage events with the surrogate key `usage_pk`, because the source `usage_id` is not unique."""
    return register_temp_view("stg_feature_usage", StagingTables(spark, data_dir).usage)


@job
def stg_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage support tickets and mark those with a non-null `closed_at` as resolved."""
    return register_temp_view(
        "stg_support_tickets", StagingTables(spark, data_dir).tickets
    )


@job
def stg_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage churn events, trimming spaces from feedback and converting empty feedback to null."""
    return register_temp_view(
        "stg_churn_events", StagingTables(spark, data_dir).churn_events
    )
