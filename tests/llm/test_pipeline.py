"""End-to-end pipeline tests on documents with injected defects. All text and personal data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from millrace.storage.folders import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_clashing_columns
from tests.support import collect_rows, collect_values

BENCHMARK_ITEM = prose("item", 20)
ORIGINAL = prose("original", 3000)

INJECTED_ROWS = [
    (20, "1234 5678 ### !!!", "ka", "web"),
    (21, ORIGINAL, "ka", "web"),
    (22, f"{ORIGINAL} kaki".upper(), "ka", "books"),
    (23, f"{prose(23)} {BENCHMARK_ITEM}", "ka", "web"),
    (24, f"{prose(24)} kaki@example.com", "ka", "books"),
]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    docs = documents(spark, [*EDGE_CASE_ROWS[:-1], *INJECTED_ROWS]).withColumn(
        "n_chars", length("text").cast("long")
    )
    outputs = [with_clashing_columns(docs)]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    raw, language_filtered, deduplicated, decontaminated, redacted, mixed = outputs

    assert all(output.dtypes == raw.dtypes for output in outputs[:-1])
    assert collect_values(language_filtered, "doc_id") == [
        None,
        4,
        4,
        5,
        7,
        7,
        9,
        21,
        22,
        23,
        24,
    ]
    assert collect_values(deduplicated, "doc_id") == [None, 4, 7, 7, 9, 21, 23, 24]
    assert (
        collect_values(decontaminated, "doc_id")
        == collect_values(redacted, "doc_id")
        == [None, 4, 7, 7, 9, 21, 24]
    )
    assert collect_rows(redacted.exceptAll(decontaminated), "text", "n_chars") == [
        (f"{prose(24)} <EMAIL>", len(prose(24)) + 8)
    ]
    assert collect_values(mixed.filter("source = 'books' AND epoch = 1"), "doc_id") == [
        None,
        7,
        7,
        24,
    ]
    assert mixed.drop("epoch").subtract(redacted).isEmpty()


def test_empty_corpus_returns_empty_mix(spark, data_dir, no_docs):
    no_docs.withColumn("n_chars", lit(0).cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    mixed = corpus_pipeline.run(spark, data_dir)
    assert (
        mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
        and mixed.isEmpty()
    )
