"""Detect benchmark items in a corpus, even when their numbers, names and units have been substituted.

Items and documents are canonicalised into templates, whose token windows are joined by hash. A fixed-size bit filter
drops windows that cannot match any item before the shuffle, so shuffle size scales with the leaks rather than the
corpus. The windows of an occurrence must then fill their slots consistently: "Ann gives Bob 3 pens. How many has
Bob?" is the same question with Eve and Tom throughout, but a different one if it ends by asking about a third person.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    arrays_zip,
    col,
    collect_set,
    expr,
    flatten,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    zeroifnull,
)

from millrace.llm.arrays import slice_by_size
from millrace.llm.columns import row_key, text_or_empty
from millrace.llm.frames import filter_by_key, read_corpus_table
from millrace.llm.templates import (
    FILTER_BITS,
    NAME,
    SLOT_PREFIXES,
    TOKEN,
    Canonicaliser,
    HashFilter,
    Vocabulary,
)
from millrace.operators.skew import salted_join
from millrace.storage.folders import materialize

_TOKENS_PER_BATCH = 500_000

_WINDOWS_SCHEMA = "merges_runs boolean, n_tokens long, position long, length long, window long, slots array<string>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that a document contains a benchmark item.

    Windows have `window` tokens, at least `min_words` of which are not placeholders. A shorter item forms one window,
    and items with fewer than `min_item_tokens` are skipped as too generic. An occurrence counts if the fraction of
    non-conflicting substitutions is at least `min_consistency`. Together, the occurrences must cover at least
    `enough_tokens` of the item's tokens, or a fraction of at least `enough_share`.
    """

    window: int = 8
    min_words: int = 3
    min_item_tokens: int = 5
    min_consistency: float = 0.85
    enough_tokens: int = 13
    enough_share: float = 0.7


def _tokenise(df: DataFrame, id_col: str) -> DataFrame:
    tokens = regexp_extract_all(text_or_empty(), lit(TOKEN), 0)
    return df.select(
        row_key(col(id_col), col("text")).alias("key"), tokens.alias("tokens")
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in slice_by_size(
                batch["tokens"].value_lengths(), _TOKENS_PER_BATCH
            )
        )


def _build_hash_filter(hashes: DataFrame) -> HashFilter:
    """Build a filter from a single-column DataFrame. Data collected to the driver is bounded by the filter size."""
    bit_indices = hashes.select(
        shiftrightunsigned(hashes.columns[0], 64 - FILTER_BITS).alias("place")
    )
    masks = (
        bit_indices.groupBy(shiftright("place", 6))
        .agg(expr("bit_or(shiftleft(1L, int(place & 63)))"))
        .toArrow()
    )
    bitset = np.zeros(2**FILTER_BITS // 64, np.int64)
    bitset[masks[0].to_numpy()] = masks[1].to_numpy()
    return HashFilter(bitset.view(np.uint64))


def _fit_canonicaliser(items: DataFrame) -> Canonicaliser:
    def extract_vocabulary(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            vocab = Vocabulary.of(pc.unique(batch["tokens"].flatten()))
            yield pa.record_batch(
                [vocab.hashes.view(np.int64), vocab.is_capitalised],
                ["hash", "is_capitalised"],
            )

    words = items.mapInArrow(extract_vocabulary, "hash long, is_capitalised boolean")
    lowercase = words.filter(~col("is_capitalised"))
    return Canonicaliser(
        known=_build_hash_filter(words.select("hash")),
        common=_build_hash_filter(lowercase.select("hash")),
    )


def _extract_windows(
    tokenised: DataFrame,
    canonicaliser: Canonicaliser,
    lengths: list[int],
    min_words: int,
    prefilter: HashFilter | None,
) -> DataFrame:
    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            windows = canonicaliser.windows(
                batch["tokens"], lengths, min_words, prefilter
            )
            yield from windows.set_column(
                0, "key", batch["key"].take(windows["row"])
            ).to_batches()

    key_type = tokenised.schema["key"].dataType.simpleString()
    return tokenised.mapInArrow(generate_windows, f"key {key_type}, {_WINDOWS_SCHEMA}")


def _match_windows(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Join document windows to item windows on template hash and canonicalisation mode (`merges_runs`)."""
    items = _tokenise(benchmark, "item_id").filter(
        size("tokens") >= rule.min_item_tokens
    )
    canonicaliser = _fit_canonicaliser(items)
    candidate_lengths = list(
        range(min(rule.min_item_tokens, rule.window), rule.window + 1)
    )
    candidates = _extract_windows(
        items, canonicaliser, candidate_lengths, rule.min_words, None
    )
    item_windows = materialize(
        candidates.filter(
            col("length") == least("n_tokens", lit(rule.window))
        ).distinct()
    )
    lengths = item_windows.agg(collect_set("length")).first()[0] or [rule.window]
    prefilter = _build_hash_filter(item_windows.select("window"))
    doc_windows = materialize(
        _extract_windows(
            _tokenise(docs, "doc_id"), canonicaliser, lengths, rule.min_words, prefilter
        )
    )
    item_lookup = item_windows.toDF(
        "item",
        "merges_runs",
        "item_tokens",
        "item_position",
        "length",
        "window",
        "item_slots",
    )
    return salted_join(
        doc_windows.drop("n_tokens", "length"), item_lookup, ["window", "merges_runs"]
    )


def _substitution_consistency(pairs: Column) -> Column:
    """Return the fraction of consistent substitutions: one new value per old value, and one old name per new name."""
    names = F.filter(pairs, lambda pair: pair["old"].startswith(SLOT_PREFIXES[NAME]))
    conflicts = sum(
        size(values) - size(array_distinct(values))
        for values in (pairs["old"], names["new"])
    )
    return 1 - zeroifnull(try_divide(conflicts, size(pairs)))


def _collect_union(arrays: Column | str) -> Column:
    return array_sort(array_distinct(flatten(collect_set(arrays))))


def _compute_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    pairs = arrays_zip(col("item_slots").alias("old"), col("slots").alias("new"))
    covered_positions = sequence(
        "item_position", col("item_position") + col("length") - 1
    )
    # Windows of the same occurrence share a document-to-item offset. Group size is bounded by the item length.
    offset = (col("position") - col("item_position")).alias("offset")
    occurrences = (
        _match_windows(docs, benchmark, rule)
        .groupBy("key", "item", "merges_runs", "item_tokens", offset)
        .agg(
            _collect_union(pairs).alias("pairs"),
            _collect_union(covered_positions).alias("covered"),
        )
        .filter(_substitution_consistency(col("pairs")) >= rule.min_consistency)
    )
    substitutions = F.filter("pairs", lambda pair: pair["old"] != pair["new"])
    overlaps = occurrences.groupBy("key", "item", "merges_runs", "item_tokens").agg(
        size(_collect_union("covered")).alias("covered_tokens"),
        _collect_union(substitutions).alias("substitutions"),
    )
    scored = overlaps.withColumn("coverage", col("covered_tokens") / col("item_tokens"))
    leaks = scored.filter(
        (col("covered_tokens") >= rule.enough_tokens)
        | (col("coverage") >= rule.enough_share)
    )
    # Report the mode with the highest coverage. On a tie, prefer the one that does not merge token runs.
    best = F.max(
        struct("coverage", ~col("merges_runs"), "covered_tokens", "substitutions")
    ).alias("best")
    metric_cols = "best.covered_tokens", "best.coverage", "best.substitutions"
    return leaks.groupBy("key", "item").agg(best).select("key", "item", *metric_cols)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per matching `doc_id` and `item_id`, with `covered_tokens`, `coverage` and `substitutions`.

    `benchmark` must have `item_id` and `text`. Matching ignores case and punctuation. A name, number or unit may be
    replaced by one with a different word count, in which case `substitutions` reports its first word.

    Null and empty texts never match, and long texts are not truncated. Rows with the same id and text are
    deduplicated, null ids are reported as null, and empty input produces an empty result.
    """
    id_cols = col("key.id").alias("doc_id"), col("item.id").alias("item_id")
    return _compute_leaks(docs, benchmark, rule).select(
        *id_cols, "covered_tokens", "coverage", "substitutions"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all columns."""
    return filter_by_key(
        docs,
        _compute_leaks(docs, benchmark, rule).select("key").distinct(),
        "left_anti",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each contaminated document with its matching benchmark items and whether any was re-parameterised."""
    leaks = find_leaks(
        *(
            read_corpus_table(spark, data_dir, table)
            for table in ("documents", "benchmark")
        )
    )
    return leaks.groupBy("doc_id").agg(
        lit(True).alias("contaminated"),
        array_sort(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.max(size("substitutions") > 0).alias("reparameterised"),
    )
