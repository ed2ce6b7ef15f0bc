"""Test CLI options, output and exit codes."""

from __future__ import annotations

from pathlib import Path

import pytest

from millrace import cli
from millrace.registry import all_jobs
from tests.support import land_file, subscription, collect_values, write_dataset


@pytest.fixture
def data_dir(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    billing_tables = {
        "raw_accounts": [{"account_id": 1}],
        "raw_subscriptions": [subscription(1, "2025-02-03")],
    }
    return write_dataset(
        tmp_path / "raw", raw_feature_usage=[{"usage_id": 1}] * 2, **billing_tables
    )


def test_passes_options_to_job_and_saves_result(spark, data_dir, output_dir):
    assert (
        cli.main(
            [
                "int_account_monthly_mrr",
                data_dir,
                "--window",
                "2025-01:2025-03",
                "--save",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_values(spark.read.parquet(output_dir), "mrr") == [0, 100, 100]


def test_exit_code_is_0_on_warning_and_1_on_failure(data_dir, capsys):
    assert cli.main(["test_sources", data_dir]) == 0
    assert "warn" in capsys.readouterr().out
    land_file(data_dir, "raw_accounts", [{"account_id": 1}])
    assert cli.main(["test_sources", data_dir]) == 1


def test_boolean_flag_can_be_enabled_and_disabled():
    parse = cli.build_parser().parse_args
    assert (
        parse(["extracts_to_monthly_waterfall", "csv", "--infer-types"]).infer_types
        is True
    )
    assert (
        parse(["extracts_to_monthly_waterfall", "csv", "--no-infer-types"]).infer_types
        is False
    )


def test_help_and_readme_list_every_job():
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in all_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
