"""Quarantine raw rows that would fail a blocking test so models can be built from the valid rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, expr, lit, nullif, when

from millrace.functions.measures import is_true
from millrace.models.staging import get_source_table, apply_staging_model
from millrace.operators.frames import stack
from millrace.operators.narrowing import (
    KEY_HASH,
    find_missing_keys,
    flag_bloom_matches,
    find_duplicate_hashes,
    with_key_hash,
)
from millrace.operators.skew import salted_join, flag_first_per_key
from millrace.quality.record_rules import PARENTS, VALUE_RULES
from millrace.quality.results import raise_on_blocking_failures
from millrace.quality.rules import Suite
from millrace.quality.suites import STAGING_SUITES
from millrace.registry import job
from millrace.session import run_concurrently
from millrace.sources.parquet import read_raw_tables
from millrace.sources.schemas import USAGE_EVENT_KEY
from millrace.storage.catalog import Warehouse
from millrace.storage.folders import materialize

LAYER = "screened"

_SCREENING_STAGES = (
    ["raw_accounts"],
    ["raw_subscriptions", "raw_support_tickets", "raw_churn_events"],
    ["raw_feature_usage"],
)


def _split_suspect_and_valid(
    table: str, rows: DataFrame, kept: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split a raw table into potentially invalid rows and known valid rows. Only keys and hashes are shuffled.

    All copies of a duplicated usage event are suspect, including the one that deduplication will keep.
    """
    flagged = rows
    conditions = [rule.is_broken for rule in VALUE_RULES.get(table, ())]
    if table == "raw_feature_usage":
        hashed = with_key_hash(rows, USAGE_EVENT_KEY)
        flagged = flag_bloom_matches(
            hashed, materialize(find_duplicate_hashes(hashed)), [KEY_HASH], "may_repeat"
        )
        conditions.append("may_repeat")
    if table in PARENTS:
        parent, column = PARENTS[table]
        missing_keys = materialize(find_missing_keys(rows, kept[parent], column))
        flagged = flag_bloom_matches(flagged, missing_keys, [column], "may_lack_parent")
        conditions.append("may_lack_parent")
    is_suspect = is_true(expr(" OR ".join(conditions)))
    return flagged.filter(is_suspect).select(*rows.columns), flagged.filter(
        ~is_suspect
    ).select(*rows.columns)


def with_reasons(
    table: str, rows: DataFrame, kept: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `reason` column listing each row's failed checks, or null if valid. `kept` holds the parent table."""
    flagged = rows
    rules = VALUE_RULES.get(table, ())
    checks = {
        f"{rule.column_name} breaks {rule.test_name}": expr(rule.is_broken)
        for rule in rules
    }
    if table == "raw_feature_usage":
        # Order by the non-key columns to make deduplication deterministic.
        non_key_cols = [name for name in rows.columns if name not in USAGE_EVENT_KEY]
        flagged = flag_first_per_key(flagged, USAGE_EVENT_KEY, non_key_cols, "is_first")
        checks["repeats another row"] = ~col("is_first")
    if table in PARENTS:
        parent, column = PARENTS[table]
        flagged = salted_join(
            flagged,
            kept[parent].select(column, lit(True).alias("has_parent")),
            [column],
            "left",
        )
        checks[f"{column} is null, unknown or quarantined"] = col("has_parent").isNull()
    reasons = concat_ws(
        "; ", *(when(condition, reason) for reason, condition in checks.items())
    )
    return flagged.select(*rows.columns, nullif(reasons, lit("")).alias("reason"))


def split_tables(
    warehouse: Warehouse, raw: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Replace `screened.<table>` and `screened_quarantine.<table>` for each raw table, and return all stored rows.

    Parents are screened first, so the children of a quarantined row follow it. Only doubtful rows are ranked and
    joined; the others go straight from the scan to their files.
    """
    stored_tables: dict[str, DataFrame] = {}
    valid_tables: dict[str, DataFrame] = {}

    def screen_table(table: str) -> DataFrame:
        suspect, valid = _split_suspect_and_valid(table, raw[table], valid_tables)
        checked = with_reasons(table, materialize(suspect), valid_tables)
        return warehouse.replace_with_quarantine(
            LAYER, table, checked, raw[table].columns, checked.columns, valid
        )

    for tables in _SCREENING_STAGES:
        stored_tables.update(
            zip(tables, run_concurrently(warehouse.spark, screen_table, tables))
        )
        valid_tables.update((table, warehouse.read(LAYER, table)) for table in tables)
    return stored_tables


def screen_tables(warehouse: Warehouse, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Run `split_tables` and return row counts. Raise `DataTestError` if a kept row fails a blocking staging test."""
    stored_tables = split_tables(warehouse, raw)
    valid_tables = {table: warehouse.read(LAYER, table) for table in stored_tables}

    def run_staging_suite(suite: Suite) -> None:
        raise_on_blocking_failures(
            suite.model,
            suite.offences(
                apply_staging_model(
                    suite.model, valid_tables[get_source_table(suite.model)]
                ),
                valid_tables.get,
            ),
        )

    run_concurrently(warehouse.spark, run_staging_suite, STAGING_SUITES)
    return stack(
        df.agg(
            lit(table).alias("table_name"),
            count_if("is_kept").alias("kept_rows"),
            count_if(~col("is_kept")).alias("quarantined_rows"),
        )
        for table, df in stored_tables.items()
    )


@job
def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the raw tables into rows that pass all blocking tests and quarantined rows with rejection reasons."""
    return screen_tables(Warehouse(spark, output_dir), read_raw_tables(spark, data_dir))
