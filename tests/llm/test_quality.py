"""Tests for quality features, the FTRL update rule and held-out accuracy. The low-quality texts are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from millrace.llm.quality import (
    Ftrl,
    HashedNgrams,
    quality_scores,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import get_physical_plan, collect_rows, collect_values


def repeat_words(text: str) -> str:
    return " ".join(word for word in text.split()[:6] for _ in range(10))


@pytest.fixture(scope="module")
def examples(spark):
    docs = documents(
        spark, ((n, prose(n) if n % 2 else repeat_words(prose(n))) for n in range(200))
    )
    return docs, docs.select("doc_id", (col("doc_id") % 2).alias("label"))


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples)


def test_feature_vector_has_intercept_word_ngrams_and_shape_ngrams():
    offsets, _, values = HashedNgrams(bits=24).vectors(
        pa.array(["to be to be", None, "be"])
    )
    word_counts, shape_counts = [2, 2, 2, 1], [4, 3]
    assert list(np.diff(offsets)) == [7, 1, 3]
    assert sorted(values[:7]) == pytest.approx(
        sorted([1, *np.sqrt(np.divide([*word_counts, *shape_counts], 4))])
    )


def test_feature_vector_is_independent_of_adjacent_rows():
    offsets, features, values = HashedNgrams(longest=3).vectors(
        pa.array(["go go", "go on!", "on!"])
    )
    _, expected_features, expected_values = HashedNgrams(longest=3).vectors(
        pa.array(["go on!"])
    )
    row_slice = slice(*offsets[1:3])
    assert (list(features[row_slice]), list(values[row_slice])) == (
        list(expected_features),
        list(expected_values),
    )


def test_unregularized_ftrl_matches_adagrad():
    ftrl = Ftrl(l1=0, l2=0)
    rng = np.random.default_rng(1)
    state = np.zeros((2, 4))
    weights = np.zeros(4)
    squared_gradient_sum = np.zeros(4)
    for values, label in zip(rng.random((30, 4)), rng.integers(2, size=30)):
        state = np.array(ftrl.step(state, values, label))
        gradient = (1 / (1 + np.exp(-weights @ values)) - label) * values
        squared_gradient_sum += gradient**2
        weights -= ftrl.alpha / (ftrl.beta + np.sqrt(squared_gradient_sum)) * gradient
    assert ftrl.weights(*state) == pytest.approx(weights)


def test_weight_is_exactly_zero_below_l1_threshold():
    assert list(np.sign(Ftrl(l1=1).weights(np.array([-3, 0.9, 3]), np.ones(3)))) == [
        1,
        0,
        -1,
    ]


def test_per_class_recall_on_held_out_sample_labels(spark, sample_dir, sample):
    labels = sample("labels", "quality")
    scores = collect_rows(quality_scores(spark, sample_dir))
    assert len(scores) == len(sample("documents", "lang"))
    assert all(predicted == (score >= 0.3) for *_, score, predicted in scores)
    for label, min_recall in (0, 0.8), (1, 0.97):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in scores
            if held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) >= min_recall


def test_detects_repetition_in_unseen_vocabulary(spark, model):
    unseen_text = prose(1, lang="sch")
    scores = score_quality(
        documents(spark, [(0, repeat_words(unseen_text)), (1, unseen_text)]), model
    )
    assert [score > 0.5 for _, score in collect_rows(scores)] == [False, True]
    assert "Exchange" not in get_physical_plan(scores)


def test_model_is_independent_of_partitioning_and_duplicate_rows(examples, model):
    retrained = train_quality_model(*(df.union(df).repartition(3) for df in examples))
    np.testing.assert_allclose(retrained.weights, model.weights, atol=1e-9)


def test_predicts_probability_for_every_edge_case_row(spark, odd_docs):
    labels = spark.sql(
        "VALUES (1, 0), (2, 0), (4, 1), (4, 1), (9, 1), (7, NULL), (NULL, 0)"
    ).toDF("doc_id", "label")
    scores = collect_rows(
        score_quality(odd_docs, train_quality_model(odd_docs, labels))
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < score < 1 for _, score in scores
    )
    score_by_id = dict(scores)
    assert (
        score_by_id[1]
        == score_by_id[2]
        == score_by_id[3]
        < score_by_id[4]
        == score_by_id[5]
    )


def test_empty_input_returns_untrained_model_and_no_scores(examples, no_docs, model):
    docs, labels = examples
    assert set(
        collect_values(
            score_quality(docs, train_quality_model(no_docs, labels)), "score"
        )
    ) == {0.5}
    assert score_quality(no_docs, model).isEmpty()
