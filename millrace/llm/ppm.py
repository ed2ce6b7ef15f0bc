"""Score texts by code length under prediction by partial matching (PPM; Cleary and Witten, 1984).

Each byte is encoded in the longest context in which it was seen during training. Every longer context costs an
escape, estimated with method C: the escape count is the number of distinct bytes seen in that context. After an
escape, that context's bytes are excluded from the shorter context, since they would already have been encoded.

The context trie is stored as two DataFrames, built from all training texts without pruning. A `gram` is a context of
`order` bytes followed by the predicted byte, packed into a long. A node has at most 256 edges and 256 child contexts,
so windows and joins on the trie cannot have a hot key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    sequence,
    shiftright,
    try_divide,
    zeroifnull,
)

from millrace.llm.arrays import to_padded_bytes
from millrace.llm.columns import assign_fold, row_key
from millrace.llm.frames import read_corpus_table
from millrace.llm.unigrams import count_tokens, score_with_unigrams
from millrace.llm.units import (
    MAX_FREQUENT_UNITS,
    Tokeniser,
    count_units,
    most_frequent,
    sum_over_units,
)
from millrace.operators.skew import salted_join
from millrace.storage.folders import materialize

MAX_ORDER = 6

_ALPHABET_SIZE = 256

# This byte never occurs in UTF-8. It pads the initial context and is encoded once as the end-of-text marker.
_BOUNDARY = b"\xff"


@dataclass(frozen=True)
class ContextTrie:
    """A trained PPM model, stored as two plain DataFrames that can be saved and loaded as usual.

    `edges` has the `order`, `gram`, `count` and `log_probability` of each byte seen in a context. `nodes` has the
    `order`, `context` and `log_escape` of each context. `log_escape` includes the exclusion gain in the next shorter
    context.
    """

    order: int
    lowers_ascii: bool
    edges: DataFrame
    nodes: DataFrame


def _extract_ngrams(
    order: int, lowers_ascii: bool, texts: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    data, offsets = to_padded_bytes(
        pc.ascii_lower(texts) if lowers_ascii else texts, _BOUNDARY * order, _BOUNDARY
    )
    ngrams = np.zeros(len(data), np.int64)
    for lag in range(order, -1, -1):
        ngrams <<= 8
        ngrams[lag:] |= data[: len(data) - lag]
    is_target = np.ones(len(data), bool)
    is_target[offsets[:-1, None] + np.arange(order)] = False
    return np.repeat(np.arange(len(texts)), np.diff(offsets) - order), pa.array(
        ngrams[is_target]
    )


def _ngram_tokeniser(order: int, lowers_ascii: bool) -> Tokeniser:
    return Tokeniser(partial(_extract_ngrams, order, lowers_ascii), "long")


def _last_bytes(packed_col: str, num_bytes_expr: str) -> Column:
    return expr(f"{packed_col} & (shiftleft(1L, 8 * ({num_bytes_expr})) - 1)")


def _explode_orders(units: DataFrame, order: int) -> DataFrame:
    """Explode each `unit` into one row per order, with its suffix for that order as `gram`."""
    exploded = units.withColumn("order", explode(sequence(lit(0), lit(order))))
    return exploded.withColumn("gram", _last_bytes("unit", "order + 1"))


def train_ppm(
    docs: DataFrame, order: int = 4, lowers_ascii: bool = False
) -> ContextTrie:
    """Train a PPM model by counting each byte of `text` in contexts of up to `order` bytes.

    Rows are not deduplicated. If `lowers_ascii` is set, ASCII letters are lowercased in both training and scoring.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    ngrams = _explode_orders(
        count_units(docs, _ngram_tokeniser(order, lowers_ascii)), order
    )
    ngram_counts = ngrams.groupBy("order", "gram").agg(F.sum("count").alias("count"))
    # Method C: each distinct byte contributes its own count, plus one for the escape.
    context_total = F.sum(col("count") + 1).over(Window.partitionBy("order", "context"))
    edges = materialize(
        ngram_counts.withColumn("context", shiftright("gram", 8)).withColumn(
            "weight", context_total
        )
    )

    lower_order = edges.select(col("order") + 1, "gram", "count", "weight").toDF(
        "order", "suffix", "excluded", "before"
    )
    suffix_links = edges.withColumn("suffix", _last_bytes("gram", "order")).join(
        lower_order, ["order", "suffix"], "left"
    )
    # The empty context backs off to a uniform distribution, where every byte has a count of one.
    suffix_links = suffix_links.fillna({"excluded": 1, "before": _ALPHABET_SIZE})
    escape_probability = count("*") / F.max("weight")
    exclusion_gain = try_divide(F.max("before"), F.max("before") - F.sum("excluded"))
    nodes = suffix_links.groupBy("order", "context").agg(
        log10(escape_probability * exclusion_gain).alias("log_escape")
    )
    log_probability = log10(col("count") / col("weight")).alias("log_probability")
    return ContextTrie(
        order,
        lowers_ascii,
        edges.select("order", "gram", "count", log_probability),
        nodes,
    )


def _score_with_escapes(trie: ContextTrie, unseen_units: DataFrame) -> DataFrame:
    """Return each distinct `unit` with the log10 probability of its last byte, including escapes, as `value`."""
    ngrams = (
        _explode_orders(unseen_units, trie.order).select("order", "gram").distinct()
    )
    with_edges = ngrams.join(trie.edges.drop("count"), ["order", "gram"], "left")
    with_nodes = with_edges.withColumn("context", shiftright("gram", 8)).join(
        trie.nodes, ["order", "context"], "left"
    )
    backoff_steps = materialize(
        with_nodes.withColumn("suffix", _last_bytes("gram", "order"))
    )
    # Backing off from an unseen context has no escape cost.
    log_probability = coalesce(
        "log_probability", zeroifnull("log_escape") + col("shorter")
    )
    scored = (
        backoff_steps.filter("order = 0")
        .withColumn("shorter", lit(-math.log10(_ALPHABET_SIZE)))
        .select("gram", log_probability)
    )
    for order in range(1, trie.order + 1):
        level = backoff_steps.filter(col("order") == order)
        scored = level.join(scored.toDF("suffix", "shorter"), "suffix").select(
            "gram", log_probability
        )
    return scored.toDF("unit", "value")


def score_with_ppm(
    docs: DataFrame, trie: ContextTrie, frequent_units: int = MAX_FREQUENT_UNITS
) -> DataFrame:
    """Return each row's `doc_id`, `score` (the log10 probability of its text), `code_bits` and `bits_per_byte`.

    The end-of-text marker is encoded and counted as a byte, so null or empty text also gets a score. Text is never
    truncated. Rows are scored independently, including duplicates and rows with a null id. Empty input returns an
    empty DataFrame. A model trained on no rows uses 8 bits per byte.
    """
    max_order_edges = trie.edges.filter(col("order") == trie.order)
    seen_units = max_order_edges.select(
        col("gram").alias("unit"), col("log_probability").alias("value"), "count"
    )

    def score_rare_units(rare_units: DataFrame) -> DataFrame:
        # Only bytes not seen in their longest context need to back off.
        unseen_units = rare_units.distinct().join(seen_units, "unit", "left_anti")
        return seen_units.drop("count").union(_score_with_escapes(trie, unseen_units))

    totals = sum_over_units(
        docs,
        _ngram_tokeniser(trie.order, trie.lowers_ascii),
        most_frequent(seen_units, frequent_units),
        score_rare_units,
    )
    code_bits = -col("total") * math.log2(10)
    bits_per_byte = (code_bits / col("n_units")).alias("bits_per_byte")
    return totals.select(
        "doc_id",
        col("total").alias("score"),
        code_bits.alias("code_bits"),
        bits_per_byte,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with PPM and the unigram baseline, both trained on 90% of the documents.

    Returns one row per input row, including duplicate rows and duplicate ids. A row with a null id is scored but
    belongs to no fold, so it is excluded from training and its `held_out` is null.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 10) == 0
    train_docs = docs.filter(~held_out)
    keyed_docs = docs.select(
        row_key(col("doc_id"), col("text")).alias("doc_id"), "text"
    )
    baseline_scores = materialize(
        score_with_unigrams(keyed_docs, count_tokens(train_docs))
    )
    ppm_scores = materialize(
        score_with_ppm(
            keyed_docs, train_ppm(train_docs, lowers_ascii=True)
        ).dropDuplicates(["doc_id"])
    )
    scores = salted_join(baseline_scores, ppm_scores, ["doc_id"]).withColumn(
        "doc_id", col("doc_id.id")
    )
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )
