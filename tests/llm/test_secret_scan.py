"""Tests for secret candidates, their features and the forest on held-out findings. All keys are random fakes."""

from __future__ import annotations

import random
from string import ascii_letters, digits

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from millrace.llm.secret_scan import (
    LexicalFeatureExtractor,
    build_corpus_dictionary,
    find_candidates,
    scan_secrets,
    train_secret_forest,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_rows, collect_values

DICTIONARY = ["your", "token", "here", "change", "this", "value"]
FAKE_SECRET = "q7Zr2LmX9vB4tYk1Ws8Nc3Hd"


def made_up_line(number: int) -> tuple:
    """Build a row with a secret if `number` is divisible by 4, else a non-secret differing in value, name or path."""
    rng, variant = random.Random(number), number % 4
    value = "".join(rng.choices(ascii_letters + digits, k=rng.randint(20, 40)))
    if variant == 1:
        value = "_".join(rng.choices(DICTIONARY, k=5))
    name = "checksum" if variant == 2 else "apiToken"
    path = "tests/fixtures.py" if variant == 3 else "src/client.py"
    return (
        number,
        f'{prose(number, 5)} {name} = "{value}" {prose(-number, 5)}',
        None,
        path,
    )


def files(spark, rows):
    return documents(spark, rows).withColumnRenamed("source", "path")


@pytest.fixture(scope="module")
def findings(spark):
    candidates = find_candidates(files(spark, map(made_up_line, range(400))))
    return candidates.withColumn("is_secret", col("doc_id") % 4 == 0)


@pytest.fixture(scope="module")
def forest(spark, findings):
    incomplete = spark.sql("VALUES ('unlabelled', NULL), (NULL, false)").toDF(
        "value", "is_secret"
    )
    return train_secret_forest(
        findings.unionByName(incomplete, allowMissingColumns=True), DICTIONARY, trees=15
    )


def test_candidates_are_key_like_or_assigned_values(spark):
    text = f"😀 {FAKE_SECRET}, password='hunter-two' x = short; incomprehensibilities; b64: dGVzdGluZw== {'QZ' * 10}"
    actual = collect_rows(
        find_candidates(files(spark, [(1, text)])), "start", "end", "value"
    )
    assert [value for *_, value in actual] == [
        FAKE_SECRET,
        "hunter-two",
        "dGVzdGluZw==",
        "QZ" * 10,
    ]
    assert all(text[start:end] == value for start, end, value in actual)


def test_candidate_covers_full_secret_without_surrounding_text(spark):
    pem_block = f"-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n\n{FAKE_SECRET}\nabc=\n-----END RSA PRIVATE KEY-----"
    expected = {
        f'key = "{pem_block}"': [pem_block],
        f"Bearer eyJ{FAKE_SECRET}.eyJhb.{FAKE_SECRET}.": [
            f"eyJ{FAKE_SECRET}.eyJhb.{FAKE_SECRET}"
        ],
        "url=postgres://admin:s3:cret@db.example.com/shop": ["s3:cret"],
        "see https://example.com/about or https://example.com/?key=hunter-two": [
            "hunter-two"
        ],
        "password:\t'hunter-two', pass => `hunter-six`, pw      =      hunter-ten": [
            "hunter-two",
            "hunter-six",
            "hunter-ten",
        ],
        f"-----BEGIN PRIVATE KEY-----\n{FAKE_SECRET}\nand then cut off": [FAKE_SECRET],
    }
    actual = collect_rows(
        find_candidates(files(spark, enumerate(expected))), "doc_id", "start", "value"
    )
    assert [
        [value for doc_id, _, value in actual if doc_id == n]
        for n in range(len(expected))
    ] == list(expected.values())


def test_long_near_matches_produce_no_candidates(spark):
    long_texts = [
        "-----BEGIN PRIVATE KEY----- a-b " * 30_000,
        "eyJ" + "a" * 10**6,
        "aB" * 2 + "c" * 10**6,
        ": " * 10**5,
    ]
    assert find_candidates(files(spark, enumerate(long_texts))).isEmpty()


@pytest.mark.parametrize("value", [FAKE_SECRET, "QZ" * 10, "qZrLmXvBtYkWsNcHd"])
def test_detects_standalone_candidate(spark, value):
    assert collect_rows(
        find_candidates(files(spark, [(1, f"use {value} here")])), "start", "value"
    ) == [(4, value)]


def test_features_match_hand_computed_values():
    features = LexicalFeatureExtractor(DICTIONARY).measure(
        pa.array(["aabb", "YourToken_1", "a1B-", None])
    )
    assert list(features["length"]) == [4, 11, 4, 0]
    assert list(features["entropy"][[0, 2]]) == [1, 2]
    assert list(features["class_transitions"]) == [0, 5 / 11, 3 / 4, 0]
    assert (features["repeats"][0], features["successions"][0]) == (2 / 4, 1 / 4)
    assert list(features["dictionary_coverage"]) == [0, 9 / 11, 0, 0]
    word_surprisal, anagram_surprisal = LexicalFeatureExtractor(DICTIONARY).measure(
        pa.array(["change", "hcnaeg"])
    )["transition_surprise"]
    assert word_surprisal < anagram_surprisal


def test_lexical_context_and_path_features_each_reject_false_positives(spark, forest):
    predictions = scan_secrets(
        files(spark, map(made_up_line, range(1000, 1200))), forest
    )
    assert collect_rows(predictions, "doc_id", "is_secret") == [
        (number, number % 4 == 0) for number in range(1000, 1200)
    ]
    assert (
        "Exchange" not in get_physical_plan(predictions)
        and "value" not in predictions.columns
    )


def test_edge_case_rows_are_scanned_independently(spark, forest):
    line = f' apiToken = "{FAKE_SECRET}"'
    rows = [
        *EDGE_CASE_ROWS,
        (None, line, None, "src/client.py"),
        *[(11, LONG_TEXT + line)] * 2,
        (12, "a1" * 10**6),
    ]
    actual = collect_rows(
        scan_secrets(with_clashing_columns(files(spark, rows)), forest),
        "doc_id",
        "start",
        "is_secret",
    )
    assert [row[:2] for row in actual] == [
        (None, 13),
        *[(11, len(LONG_TEXT) + 13)] * 2,
        (12, 0),
    ]
    assert actual[0][2]
    assert scan_secrets(files(spark, []), forest).isEmpty()


@pytest.mark.parametrize("condition", ["false", "NOT is_secret"])
def test_flags_every_candidate_when_training_data_is_missing_a_class(
    spark, findings, condition
):
    forest = train_secret_forest(findings.filter(condition), [])
    assert collect_values(
        scan_secrets(files(spark, [made_up_line(1)]), forest), "is_secret"
    ) == [True]


def test_dictionary_contains_most_frequent_alphabetic_words(spark):
    docs = documents(
        spark, [(1, "Rice rice the the the beans BEANS corn x1y2 x1y2"), (2, None)]
    )
    assert build_corpus_dictionary(docs, size=2) == ["beans", "rice"]
