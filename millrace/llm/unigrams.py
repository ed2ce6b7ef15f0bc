"""A unigram model with additive smoothing, used as the baseline for evaluating language models."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, octet_length, zeroifnull

from millrace.llm.arrays import split_words
from millrace.llm.units import (
    MAX_FREQUENT_UNITS,
    Tokeniser,
    count_units,
    most_frequent,
    sum_over_units,
)
from millrace.storage.folders import materialize

# Words never contain spaces, so a space is safe to use as the end-of-text token.
_END_TOKEN = " "

# A text without spaces is one arbitrarily long token. Only tokens up to this size are broadcast; the rest are joined.
_MAX_BROADCAST_TOKEN_BYTES = 48


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    row_idx, words = split_words(pc.ascii_lower(texts))
    return np.concatenate([row_idx, np.arange(len(texts))]), pa.concat_arrays(
        [words, pa.repeat(_END_TOKEN, len(texts))]
    )


_WORD_TOKENISER = Tokeniser(_tokenise, "string")


def count_tokens(docs: DataFrame) -> DataFrame:
    """Materialize the `count` of each token (`unit`): ASCII-lowercased words plus one end token per text."""
    return materialize(count_units(docs, _WORD_TOKENISER))


def score_with_unigrams(
    docs: DataFrame,
    token_counts: DataFrame,
    smoothing: float = 0.1,
    frequent_units: int = MAX_FREQUENT_UNITS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known`, `train_tokens` and log10 probability (`base_score`).

    `smoothing` is added to the count of every token in `token_counts` and of a single out-of-vocabulary token.
    A null text is treated as empty and contains only the end token.
    """
    train_tokens, vocab_size = token_counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    smoothed_total = train_tokens + smoothing * (vocab_size + 1)
    log_probs = token_counts.withColumn(
        "value", log10((col("count") + smoothing) / smoothed_total)
    )
    frequent_tokens = most_frequent(
        log_probs.filter(octet_length("unit") <= _MAX_BROADCAST_TOKEN_BYTES),
        frequent_units,
    )
    doc_totals = sum_over_units(
        docs, _WORD_TOKENISER, frequent_tokens, lambda _: log_probs
    )
    oov_score = (col("n_units") - col("n_valued")) * math.log10(
        smoothing / smoothed_total
    )
    return doc_totals.select(
        "doc_id",
        col("n_units").alias("n_tokens"),
        col("n_valued").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("total") + oov_score).alias("base_score"),
    )
