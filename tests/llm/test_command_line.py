"""Tests for the corpus jobs' CLI commands. All findings are synthetic."""

from __future__ import annotations

from millrace import cli
from millrace.llm.__main__ import JOBS
from tests.llm.corpus import documents
from tests.support import collect_rows, collect_values

COMMANDS = {job.__name__: job for job in JOBS}


def test_formatted_conversations_are_saved(
    spark, sample_dir, sample, output_dir, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    assert (
        cli.main(
            ["formatted_conversations", sample_dir, "--save", output_dir], COMMANDS
        )
        == 0
    )
    assert collect_values(spark.read.parquet(output_dir), "conv_id") == sorted(
        sample("conversations", "turn")
    )


def test_secret_report_trains_on_findings_table(spark, tmp_path):
    findings = spark.range(60).selectExpr(
        "md5(string(id)) AS value",
        "IF(id % 2 = 0, 'token ', 'commit ') AS before",
        "'' AS after",
        "'web' AS path",
        "id % 2 = 0 AS is_secret",
    )
    findings.write.parquet(f"{tmp_path}/findings.parquet")
    texts = [
        f"{prefix} 5f1c09be77a2d4e83b60c1fa92d7e435" for prefix in ("token", "commit")
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_rows(
        COMMANDS["secret_report"](spark, str(tmp_path)), "doc_id", "is_secret"
    ) == [(0, True), (1, False)]
