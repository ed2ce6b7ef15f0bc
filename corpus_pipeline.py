"""Build a training mix from raw documents in five stages, each processing the full output of the previous one.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the auxiliary tables. `docs` has `doc_id`, `text`,
`lang`, `source` and `n_chars`. Extra columns pass through regardless of name, texts are never truncated, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from millrace.llm.decontamination import drop_contaminated
from millrace.llm.frames import read_corpus_table
from millrace.llm.language import filter_by_language_confidence, train_language_automata
from millrace.llm.mixing import cycling_weights, mix_sources
from millrace.llm.pii import redact_personal_data
from millrace.llm.simhash import drop_near_duplicates
from millrace.storage.folders import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the languages labelled in `lang`.

    Null texts, empty texts and ties between languages are dropped. Rows with a null `lang` or id are still classified
    by their text, and duplicate rows get the same result. If no row has a `lang` label, all rows are dropped.
    """
    return filter_by_language_confidence(docs, train_language_automata(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null ids sort last, and null and empty texts form a single group.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item, either verbatim or re-parameterised.

    Null and empty texts are kept. Duplicate rows and rows with a null id are checked by their text like any other.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags such as `<EMAIL>` and recompute `n_chars`. All rows are kept, and null texts stay null."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per `epoch` in which the default mix samples it, overwriting any input `epoch`.

    A null source is treated as its own source, null and empty texts have zero words, and duplicate rows are sampled
    identically.
    """
    return mix_sources(docs, cycling_weights())


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii_redaction", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
