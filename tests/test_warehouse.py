"""Tests for warehouse builds: stored models, state after a crash or failed data test, and end-to-end CSV runs."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from millrace.checking import load_oracle_sql
from millrace.models import intermediate
from millrace.models.marts import BRIDGE_AMOUNTS
from millrace.plans import layer_tests, single_marts
from millrace.plans.certified import publish_certified_revenue
from millrace.plans.column_changes import replace_mart_and_diff_columns
from millrace.plans.end_to_end import extracts_to_monthly_waterfall
from millrace.plans.gates import build_with_test_gates
from millrace.plans.source_types import build_marts_with_source_types
from millrace.plans.warehouse import build_warehouse, get_layer, model_stages
from millrace.quality import reconciliation
from millrace.quality.quarantine import quarantine_invalid_rows, screen_tables
from millrace.quality.results import DataTestError
from millrace.registry import all_jobs
from millrace.sources.parquet import read_raw_tables
from millrace.sources.schemas import RAW_SCHEMAS, extract_name
from millrace.storage.catalog import Warehouse
from millrace.window import DEFAULT_WINDOW, ReportingWindow
from tests.support import (
    assert_same_result,
    list_file_mtimes,
    land_file,
    get_physical_plan,
    make_records,
    collect_rows,
    run_sql,
    stopping_at_publication,
    subscription,
    collect_values,
    write_csv_files,
    write_dataset,
)

MODELS = [model for stage in model_stages(DEFAULT_WINDOW) for model in stage]


@pytest.fixture
def clean_folder(tmp_path) -> str:
    """Write raw tables that pass every data test except the warning-only one."""
    return write_dataset(
        tmp_path / "raw",
        raw_accounts=[{"account_id": 1, "plan_tier": "Pro"}],
        raw_subscriptions=[subscription(1, "2023-02-01")],
        raw_feature_usage=[
            {"usage_id": 1, "subscription_id": 1, "usage_count": count}
            for count in (1, 2)
        ],
        raw_support_tickets=[{"ticket_id": 1, "account_id": 1}],
    )


def test_model_stages_are_in_dependency_order():
    available = set(RAW_SCHEMAS)
    for stage in model_stages(DEFAULT_WINDOW):
        assert all(available >= set(model.needs) for model in stage)
        available |= {model.name for model in stage}


def test_all_models_match_oracle_sql_after_crash_and_rerun(
    spark, awkward_folder, output_dir
):
    with stopping_at_publication("/fct_mrr_waterfall/"):
        build_warehouse(spark, awkward_folder, output_dir)
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, output_dir).read_stored("marts", "fct_mrr_waterfall")

    build_warehouse(spark, awkward_folder, output_dir)
    jobs = all_jobs()
    for model in MODELS:
        name = f"{get_layer(model.name)}.{model.name}"
        assert (spark.catalog.getTable(name).tableType == "VIEW") == (
            model.stored_as == "view"
        )
        if model.name in jobs:
            stored = spark.table(name)
            expected = run_sql(load_oracle_sql(jobs[model.name]), awkward_folder)
            # The catalog lists partition columns last.
            partition_columns = [
                column.name
                for column in spark.catalog.listColumns(name)
                if column.isPartition
            ]
            assert_same_result(
                stored,
                expected.select(
                    sorted(expected.column_names, key=partition_columns.count)
                ),
            )
    assert (
        collect_values(spark.table("intermediate.int_month_spine"), "month_date")
        == DEFAULT_WINDOW.months
    )


def test_failed_quality_gate_leaves_downstream_marts_unchanged(
    spark, clean_folder, output_dir
):
    window = ReportingWindow.parse("2023-01:2023-03")
    assert set(
        collect_values(
            build_with_test_gates(spark, clean_folder, output_dir, window), "status"
        )
    ) == {"passed"}
    assert collect_rows(spark.table("reports.build_status"), "passed", "warnings") == [
        (True, 1)
    ]
    assert spark.table("reports.test_results").count() == 55
    mtimes_before = {
        model.name: list_file_mtimes(f"{output_dir}/marts/{model.name}")
        for model in MODELS
    }

    land_file(
        clean_folder,
        "raw_support_tickets",
        [{"ticket_id": 2, "account_id": 99, "priority": "High"}],
    )
    land_file(clean_folder, "raw_subscriptions", [subscription(2, "2023-01-01")])
    outcomes = collect_rows(
        build_with_test_gates(spark, clean_folder, output_dir, window)
    )
    assert [outcome for outcome in outcomes if outcome[1] != "passed"] == [
        ("dim_accounts", "skipped", None),
        ("fct_mrr_waterfall", "skipped", None),
        ("fct_mrr_waterfall_monthly", "skipped", None),
        ("fct_support_tickets", "skipped", None),
        ("stg_support_tickets", "failed", 1),
    ]
    rewritten = [
        name
        for name, mtimes in mtimes_before.items()
        if mtimes != list_file_mtimes(f"{output_dir}/marts/{name}")
    ]
    assert rewritten == ["fct_feature_usage_monthly"]
    assert collect_values(
        spark.table("marts.fct_mrr_waterfall_monthly"), "ending_mrr"
    ) == [0, 100, 100]
    assert collect_rows(
        spark.table("reports.build_status"), "passed", "failed_tests", "skipped_models"
    ) == [(False, 2, 4)]


def test_single_mart_keeps_previous_version_when_data_tests_fail(
    spark, clean_folder, output_dir
):
    single_marts.dim_accounts(spark, clean_folder, output_dir)
    land_file(clean_folder, "raw_accounts", [{"account_id": 1}])
    with pytest.raises(DataTestError):
        single_marts.dim_accounts(spark, clean_folder, output_dir)
    assert spark.table("marts.dim_accounts").count() == 1


def test_unreconciled_month_is_reported_and_still_published(
    spark, clean_folder, output_dir, caplog
):
    land_file(
        clean_folder,
        "raw_subscriptions",
        [subscription(2, "2023-05-01", "2023-05-31", -150)],
    )
    months = single_marts.fct_mrr_waterfall_monthly(spark, clean_folder, output_dir)
    assert [row.month_date for row in months.collect()] == DEFAULT_WINDOW.months
    assert "fails reconciles" in caplog.text and "2023-06-01" in caplog.text
    assert (
        spark.table("test_failures.fct_mrr_waterfall_monthly")
        .filter("test_name = 'reconciles'")
        .count()
        == 1
    )


def test_failure_report_lists_each_invalid_record(spark, clean_folder):
    ticket = {"ticket_id": 2, "account_id": 99, "priority": "High"}
    land_file(clean_folder, "raw_support_tickets", [ticket])
    failures = collect_rows(
        layer_tests.failed_test_records(spark, clean_folder),
        "test_name",
        "model",
        "row_count",
        "record",
    )
    assert [(*test, json.loads(record)) for *test, record in failures] == [
        ("accepted_values", "stg_support_tickets", 1, ticket | {"is_resolved": False}),
        ("relationships", "stg_support_tickets", 1, ticket | {"is_resolved": False}),
        ("unique", "raw_feature_usage", 2, {"usage_id": 1}),
    ]


def test_screening_is_lossless_and_idempotent(spark, awkward_folder, output_dir):
    quarantine_invalid_rows(spark, awkward_folder, output_dir)
    valid_tables = {table: spark.table(f"screened.{table}") for table in RAW_SCHEMAS}
    for table, valid_df in valid_tables.items():
        quarantined_df = spark.table(f"screened_quarantine.{table}").filter(
            "reason <> ''"
        )
        assert_same_result(
            valid_df.union(quarantined_df.drop("reason")),
            run_sql(f"FROM {table}", awkward_folder),
        )
    assert (
        collect_values(
            screen_tables(Warehouse(spark), valid_tables), "quarantined_rows"
        )
        == [0] * 5
    )


def test_end_to_end_csv_run_produces_waterfall_and_all_test_results(
    spark, awkward_folder, tmp_path
):
    # Empty strings are read back from CSV as null, which the accepted_values tests allow.
    loaded = {
        name: df.replace("", None).toArrow()
        for name, df in read_raw_tables(spark, awkward_folder).items()
    }
    loaded_folder = write_dataset(tmp_path / "loaded", **loaded)

    def run_oracle(job):
        return run_sql(load_oracle_sql(job), loaded_folder)

    months = extracts_to_monthly_waterfall(
        spark, write_csv_files(awkward_folder, tmp_path), str(tmp_path / "output")
    )
    assert_same_result(
        months,
        run_oracle(single_marts.fct_mrr_waterfall_monthly).select(
            ["month_date", *BRIDGE_AMOUNTS]
        ),
    )
    assert [row.month_date for row in months.collect()] == DEFAULT_WINDOW.months
    assert_same_result(
        spark.table("reports.test_results"), run_oracle(layer_tests.test_all_layers)
    )
    row_counts = {name: table.num_rows for name, table in loaded.items()}
    assert dict(collect_rows(spark.table("reports.raw_row_counts"))) == row_counts


@pytest.mark.parametrize("copies", [0, 2])
def test_missing_or_duplicate_mrr_step_is_reported_in_its_month(
    spark, clean_folder, output_dir, monkeypatch, copies
):
    steps = intermediate.read_mrr_steps(spark, clean_folder, DEFAULT_WINDOW)
    repeat_expr = (
        f"explode(array_repeat(0, IF(movement_type = 'new', {copies}, 1))) AS copy"
    )
    for module in intermediate, reconciliation:
        monkeypatch.setattr(
            module,
            "mrr_steps",
            lambda *_: steps.selectExpr("*", repeat_expr).drop("copy"),
        )
    results = reconciliation.check_waterfall_reconciliation(spark, clean_folder)
    assert list(
        map(str, collect_values(results.filter("NOT reconciles"), "month_date"))
    ) == ["2023-02-01"]
    single_marts.fct_mrr_waterfall_monthly(spark, clean_folder, output_dir)
    failures = spark.table("test_failures.fct_mrr_waterfall_monthly")
    assert collect_rows(failures, "test_name", "record_key") == [
        ("reconciles", '{"month_date":"2023-02-01"}')
    ]


def test_month_filter_prunes_waterfall_partitions(spark, clean_folder, output_dir):
    single_marts.fct_mrr_waterfall(spark, clean_folder, output_dir)
    june_df = spark.table("marts.fct_mrr_waterfall").filter(
        "month_date = DATE '2023-06-01'"
    )
    assert "PartitionFilters: [isnotnull(month_date" in get_physical_plan(june_df)
    assert {file.split("/")[-2] for file in june_df.inputFiles()} == {
        "month_date=2023-06-01"
    }
    assert collect_values(june_df, "current_mrr") == [100]


def test_marts_preserve_string_ids_and_fractional_values_from_csv_and_parquet(
    spark, tmp_path, output_dir
):
    lines = {
        "raw_accounts": "A-1f,,,,,,Pro,3,,",
        "raw_subscriptions": "S-1,A-1f,2024-12-01,,Pro,3,19.99,,,,,,,",
        "raw_feature_usage": "U-1,S-1,2024-12-02,api,1,2.5,,",
        "raw_support_tickets": "17,A-1f,,,0.9,,,4.5,",
        "raw_churn_events": "C-1,A-1f,,,,,,,",
    }
    for table, line in lines.items():
        (tmp_path / extract_name(table)).write_text(
            f"{','.join(RAW_SCHEMAS[table].names)}\n{line}\n"
        )
    extracts_to_monthly_waterfall(spark, str(tmp_path), output_dir, infer_types=True)
    columns = "ticket_id", "account_id", "resolution_time_hours", "satisfaction_score"
    assert collect_rows(spark.table("marts.fct_support_tickets"), *columns) == [
        (17, "A-1f", 0.9, 4.5)
    ]

    for table in lines:
        spark.table(f"raw.{table}").write.parquet(f"{tmp_path}/{table}.parquet")
    totals = build_marts_with_source_types(spark, str(tmp_path))
    assert collect_rows(totals) == [("A-1f", "Pro", 1, 4.5, Decimal("19.99"), 0.9, 2.5)]


def test_refresh_reports_schema_changes_per_column(spark):
    warehouse = Warehouse(spark)
    replace_mart_and_diff_columns(
        warehouse, "scores", spark.sql("SELECT 1 AS same, 1 AS wider, 1 AS gone")
    )
    changed_df = spark.sql("VALUES (1, 1.5D, 'a'), (1, NULL, 'A')").toDF(
        "same", "wider", "new"
    )
    assert collect_rows(
        replace_mart_and_diff_columns(warehouse, "scores", changed_df)
    ) == [
        ("gone", "int", None, "dropped", None, None),
        ("new", None, "string", "added", 2, 2),
        ("same", "int", "int", "kept", 2, 1),
        ("wider", "int", "double", "retyped", 1, 1),
    ]


def test_withheld_revenue_uses_first_matching_reason_and_failed_test_blocks_publishing(
    spark, tmp_path, output_dir
):
    data_dir = write_dataset(
        tmp_path / "raw",
        raw_accounts=make_records("account_id plan_tier", (1, None), (2, "pro")),
        raw_subscriptions=[
            subscription(1, "2023-02-01", price=100),
            subscription(2, "2023-01-01", price=20, billing_frequency="weekly"),
            subscription(3, "2023-01-01", price=-3, billing_frequency="weekly"),
            subscription(4, "2023-01-01", price=-4, account_id=2),
            subscription(5, "2023-01-01", price=5, account_id=9),
        ],
    )
    window = ReportingWindow.parse("2023-01:2023-03")
    assert [
        row[1:]
        for row in collect_rows(
            publish_certified_revenue(spark, data_dir, output_dir, window)
        )
    ] == [
        (18, 5, -4, -3, 20, 0, 1),
        (118, 5, -4, -3, 20, 100, 1),
        (118, 5, -4, -3, 20, 100, 0),
    ]
    mtimes_before = list_file_mtimes(f"{output_dir}/marts")
    land_file(data_dir, "raw_subscriptions", [subscription(1, "2023-03-01")])
    with pytest.raises(DataTestError):
        publish_certified_revenue(spark, data_dir, output_dir, window)
    assert list_file_mtimes(f"{output_dir}/marts") == mtimes_before
    assert (
        collect_values(
            spark.table("reports.test_results").filter("status = 'fail'"), "test_name"
        )
        == ["unique"] * 2
    )
