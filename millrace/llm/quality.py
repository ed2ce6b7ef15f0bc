"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan, 2013).

Each word contributes lexical and word-shape features, so signals such as all caps, stray symbols and repeated words
generalise to out-of-vocabulary words. Training is distributed with iterative parameter mixing: in each epoch, every
shard runs FTRL over its own rows and Spark averages the resulting optimiser states.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from string import digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from millrace.llm.arrays import (
    HASH_MULTIPLIER,
    to_padded_bytes,
    hash_strings,
    split_batches,
    split_words,
    chunk_texts,
)
from millrace.llm.columns import assign_fold
from millrace.llm.frames import (
    bounded_sample,
    checkpoint_frame,
    join_materialized,
    read_corpus_table,
)
from millrace.storage.folders import materialize

QUALITY_THRESHOLD = 0.3

_INTERCEPT_INDEX = 0

# Shape class of a word's last byte: letters share one class, digits share another, and each symbol has its own.
_LAST_BYTE_CLASSES = np.array(
    [byte if chr(byte) in punctuation else chr(byte) in digits for byte in range(256)]
)


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes n-grams of up to `longest` words into `2 ** bits` features, which also bounds the model size."""

    bits: int = 18
    longest: int = 2

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return CSR row offsets, feature indices and values. Each value is sqrt(feature count / word count)."""
        row_ids, words = split_words(texts)
        packed_keys = [np.arange(len(texts)) << self.bits | _INTERCEPT_INDEX]
        for tokens in _word_and_shape_features(row_ids, words):
            hashes = np.ones(len(tokens) + 1, np.uint64)
            for offset in range(self.longest):
                hashes = (hashes[:-1] ^ tokens[offset:]) * HASH_MULTIPLIER
                features = np.maximum(
                    hashes >> np.uint64(64 - self.bits), _INTERCEPT_INDEX + 1
                ).view(np.int64)
                packed_keys.append(
                    (row_ids[offset:] << self.bits | features)[
                        row_ids[offset:] == row_ids[: len(hashes)]
                    ]
                )
        unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        feature_row_ids = unique_keys >> self.bits
        features = unique_keys & (1 << self.bits) - 1
        values = np.sqrt(
            counts
            / np.maximum(np.bincount(row_ids, minlength=len(texts)), 1)[feature_row_ids]
        )
        row_starts = np.flatnonzero(features == _INTERCEPT_INDEX)
        values[row_starts] = 1.0
        return np.append(row_starts, len(features)), features, values


def _word_and_shape_features(
    row_ids: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's lowercased hash and its shape id.

    The shape encodes the last byte's class, the case, a length bucket and whether the word repeats the previous one.
    """
    encoded = pc.dictionary_encode(words)
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    data, offsets = to_padded_bytes(vocabulary)
    is_upper = np.asarray(pc.utf8_is_upper(vocabulary))
    is_lower = np.asarray(pc.utf8_is_lower(vocabulary))
    shape_features = (
        _LAST_BYTE_CLASSES[data[offsets[1:] - 1]],
        is_upper,
        is_lower,
        np.minimum(np.diff(offsets) // 5, 4),
    )
    shapes = (
        2
        * np.ravel_multi_index(shape_features, (256, 2, 2, 5)).astype(np.uint64)[
            word_ids
        ]
    )
    shapes[1:] += (word_ids[1:] == word_ids[:-1]) & (row_ids[1:] == row_ids[:-1])
    return hash_strings(pc.utf8_lower(vocabulary).to_pylist())[word_ids], shapes


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser.

    The per-feature learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. `l1` keeps the model sparse.
    """

    alpha: float = 0.5
    beta: float = 0.5
    l1: float = 0.1
    l2: float = 0.1

    def weights(self, linear_term: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative loss, linearised as `linear_term`, plus regularisation."""
        soft_thresholded = linear_term - np.clip(linear_term, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def step(
        self, state: np.ndarray, values: np.ndarray, label: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the updated linear term and sum of squared gradients for one example's features."""
        linear_term, grad_sq_sum = state
        weights = self.weights(linear_term, grad_sq_sum)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_grad_sq_sum = grad_sq_sum + gradient**2
        return (
            linear_term
            + gradient
            - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.alpha * weights,
            new_grad_sq_sum,
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature."""

    ngrams: HashedNgrams
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, computed with a sparse dot product."""
        offsets, features, values = self.ngrams.vectors(texts)
        return _sigmoid(np.add.reduceat(self.weights[features] * values, offsets[:-1]))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _train_shard(
    ngrams: HashedNgrams,
    ftrl: Ftrl,
    start: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    state = start.copy()
    for batch in split_batches(batches):
        offsets, features, values = ngrams.vectors(batch["text"])
        for (row_start, row_end), label in zip(
            pairwise(offsets), batch["label"].to_pylist()
        ):
            active_features = features[row_start:row_end]
            state[:, active_features] = ftrl.step(
                state[:, active_features], values[row_start:row_end], label
            )
    updated_features = np.flatnonzero(state[1] != start[1])
    yield pa.record_batch(
        [updated_features, *state[:, updated_features]], ["feature", "pull", "squares"]
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 30_000,
    epochs: int = 4,
    num_shards: int = 6,
    ngrams: HashedNgrams = HashedNgrams(),
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a model to predict `label` (0 or 1, joined on `doc_id`) from the full text.

    At most `sample_rows` labels are sampled by hash. Rows with a null label or id are dropped, and examples are
    deduplicated. With no examples, every score is 0.5. The model does not depend on input partitioning or row order.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).dropna()
    sampled_labels = materialize(bounded_sample(valid_labels, sample_rows))
    examples = (
        join_materialized(docs.select("doc_id", "text"), sampled_labels, ["doc_id"])
        .repartition(num_shards, "doc_id")
        .distinct()
    )
    shuffled = checkpoint_frame(
        examples.sortWithinPartitions(xxhash64("doc_id", "label", "text"))
    )
    state = np.zeros((2, 2**ngrams.bits))
    for _ in range(epochs):
        train_fn = partial(_train_shard, ngrams, ftrl, state.copy())
        shard_states = shuffled.mapInArrow(
            train_fn, "feature long, pull double, squares double"
        )
        features, *means = (
            shard_states.groupBy("feature").avg("pull", "squares").toArrow().columns
        )
        state[:, features.to_numpy()] = [mean.to_numpy() for mean in means]
    return QualityModel(ngrams, ftrl.weights(*state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability of label 1.

    Null or blank text is scored from the intercept alone. Text is never truncated. Rows are scored independently with
    no shuffle, including duplicates and rows with a null id. Empty input returns an empty DataFrame.
    """

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([model.scores(chunk) for chunk in chunk_texts(texts)])
        )

    return docs.select("doc_id", quality_score("text").alias("score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on 80% of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    held_out = assign_fold("doc_id", 5) == 0
    model = train_quality_model(
        docs, labels.filter(~held_out).select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
