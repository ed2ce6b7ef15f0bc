"""Near-duplicate detection with SimHash fingerprints and meet-in-the-middle Hamming ball hashing.

Two fingerprints within a given Hamming distance share a bit-flipped variant halfway between them. Each distinct
fingerprint therefore emits its variants within half that distance as join keys, and matching pairs are verified and
linked. The number of fingerprints per variant is bounded by the ball size, so duplicates cannot create a hot key.
"""

from __future__ import annotations

import json
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    lit,
    lower,
    lpad,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from millrace.llm.columns import lower_ascii, row_key, text_or_empty, words
from millrace.llm.components import connected_components
from millrace.llm.frames import filter_by_key, join_materialized, read_corpus_table
from millrace.session import shuffle_partitions
from millrace.storage.folders import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_BITS = 64

# Each task holds its join keys in a hash table, so the partition count scales with the number of keys.
_JOIN_KEYS_PER_TASK = 500_000


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each distinct document's `key`, 64-bit SimHash `fingerprint` and occurrence count as `rows`.

    A bit is set if it is set in the XXH64 hash of more than half the lowercased word shingles. Text shorter than
    `shingle_words` forms a single shingle, and null or blank text has fingerprint 0.
    """
    tokenised = docs.select(
        inline(array(row_key(col("doc_id"), col("text")))),
        words(lower_ascii(text_or_empty())).alias("words"),
    )
    shingle_starts = sequence(lit(0), greatest(size("words") - shingle_words, lit(0)))
    shingle = concat_ws(
        " ", *(get("words", col("first") + offset) for offset in range(shingle_words))
    )
    shingle_hashes = tokenised.withColumn("first", explode(shingle_starts)).withColumn(
        "hash", when(size("words") > 0, xxhash64(shingle)).otherwise(0)
    )
    bit_sums = [expr(f"sum(hash >>> {bit} & 1) AS votes_{bit}") for bit in range(_BITS)]
    counts = count("*").alias("shingles"), count_if(col("first") == 0).alias("rows")
    votes = shingle_hashes.groupBy("id", "text_hash").agg(*counts, *bit_sums)
    fingerprint = expr(
        " | ".join(
            f"shiftleft(bigint(votes_{bit} * 2 > shingles), {bit})"
            for bit in range(_BITS)
        )
    )
    return votes.select(
        struct("id", "text_hash").alias("key"), fingerprint.alias("fingerprint"), "rows"
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return (`fingerprint`, `anchor`) edges with the same connected components as all pairs within `max_distance`.

    `distinct_fingerprints` must be deduplicated and materialized. At an odd Hamming distance, the half-radius balls
    are still one bit apart. One of the two fingerprints has most of the differing bits set, so the extra step only
    needs variants that exclusively clear bits: about 570 variants at distance 3, instead of 2,081.

    Every fingerprint that emits a variant is within `max_distance` of any whose half-radius ball contains it. Each is
    therefore paired only with the smallest of those, the variant's anchor, so edges never outnumber variants.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    masks = _bit_flip_masks(outer_radius)
    num_inner_masks = len(_bit_flip_masks(inner_radius))
    num_partitions = max(
        shuffle_partitions(distinct_fingerprints.sparkSession),
        distinct_fingerprints.count() * num_inner_masks // _JOIN_KEYS_PER_TASK,
    )
    repartitioned = distinct_fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    fingerprint = col("fingerprint")
    mask_index = col("flip_no")
    mask = from_json(lit(json.dumps(masks)), "array<long>")[mask_index]
    variant = fingerprint.bitwiseXOR(mask)

    def generate_variants(num_masks: int) -> DataFrame:
        exploded = repartitioned.withColumn(
            "flip_no", explode(sequence(lit(0), lit(num_masks - 1)))
        )
        pruned = exploded.filter(
            (mask_index < num_inner_masks) | (fingerprint.bitwiseAND(mask) == mask)
        )
        # Shuffle the fingerprint and mask index instead of the variant, since they compress better.
        return pruned.repartition(num_partitions, variant).select(
            variant.alias("variant"), fingerprint
        )

    anchors = (
        generate_variants(num_inner_masks)
        .groupBy("variant")
        .agg(F.min(fingerprint).alias("anchor"))
    )
    candidate_pairs = generate_variants(len(masks)).join(
        anchors.hint("shuffle_hash"), "variant"
    )
    distance = bit_count(fingerprint.bitwiseXOR(col("anchor")))
    return (
        candidate_pairs.select("fingerprint", "anchor")
        .distinct()
        .filter(distance.between(1, max_distance))
    )


def _bit_flip_masks(radius: int) -> list[int]:
    """Return all masks with at most `radius` bits set, as signed longs in ascending order of bit count."""
    bits = [*(1 << bit for bit in range(_BITS - 1)), -(1 << _BITS - 1)]
    return [
        sum(set_bits)
        for num_bits in range(radius + 1)
        for set_bits in combinations(bits, num_bits)
    ]


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the fingerprints with their group representative's key as `leader` (smallest id, nulls last)."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = struct(col("key.id").isNull().alias("lacks_id"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance), "fingerprint", "anchor"
    )
    with_roots = distinct_fingerprints.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    members = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = materialize(
        members.groupBy("root").agg(F.min("first")["key"].alias("leader"))
    )
    return join_materialized(
        join_materialized(fingerprints, members.drop("first"), ["fingerprint"]),
        representatives,
        ["root"],
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null and blank texts share fingerprint 0 and therefore one group. Rows are deduplicated on id and text. Rows with
    a null id are grouped normally; a group with only null ids has a null `component_id`. Text is never truncated.
    Empty input returns an empty DataFrame.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each `group_near_duplicates` group, preserving all columns."""
    grouped = materialize(_with_representatives(docs, shingle_words, max_distance))
    is_representative = col("key") == col("leader")
    has_exact_duplicates = col("rows") > 1
    unique_representatives = filter_by_key(
        docs, grouped.filter(~is_representative | has_exact_duplicates), "left_anti"
    )
    duplicated_representatives = filter_by_key(
        docs, grouped.filter(is_representative & has_exact_duplicates), "left_semi"
    )
    return unique_representatives.union(
        duplicated_representatives.dropDuplicates(["doc_id", "text"])
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), _BITS // 4, "0"))
    )
