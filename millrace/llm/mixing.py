"""Mix sources to target weights using hash thresholds and only built-in Spark functions.

Each source meets its target with full epochs plus the documents whose hash is below a threshold. The threshold is
found with histograms: word counts are summed by source and hash bucket, and only the bucket containing the target is
subdivided. Documents are never sorted and a window partition holds at most one histogram, so a source of any size is
distributed across all tasks. All budgets use the same hash order, so a smaller mix is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    create_map,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.llm.columns import text_or_empty, words
from millrace.llm.frames import join_materialized, read_corpus_table
from millrace.storage.folders import materialize

# Default mix: weights are assigned to sources round-robin, and the budget is a multiple of the total word count.
WEIGHT_CYCLE = (3, 1, 2)
BUDGET = 1.5
MAX_EPOCHS = 2

# Three levels give 69 billion hash positions, about one per document for a 100 TB source.
_LEVELS = 3
_BUCKET_BITS = 12


def named_weights(weights: Mapping[str, float]) -> Column:
    """Look up weights by source name. Unlisted and null sources are excluded from the mix."""
    map_args = [
        lit(value)
        for name, weight in weights.items()
        for value in (name, float(weight))
    ]
    return try_element_at(create_map(*map_args), col("source"))


def cycling_weights(cycle: Sequence[float] = WEIGHT_CYCLE) -> Column:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in cycle])[source_index % len(cycle)]


def _source_key() -> Column:
    # Wrap the source in a struct to make the join key null-safe.
    return struct("source").alias("source_key")


def _hash_position() -> Column:
    return shiftrightunsigned(
        xxhash64("doc_id", "text"), 64 - _LEVELS * _BUCKET_BITS
    ).alias("place")


def measure_documents(docs: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id`, source key, hash position (`place`) and word count (`size`, 0 for null text)."""
    word_count = size(words(text_or_empty())).cast("long").alias("size")
    return materialize(
        docs.select("doc_id", _source_key(), _hash_position(), word_count)
    )


def _allocate_targets(
    sizes: DataFrame, weights: Column, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Split each budget by weight, redistributing any excess over a source's cap. Operates on one row per source."""
    sources = (
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "source_key.source")
    )
    source_budgets = sources.withColumn(
        "weight", greatest(weights, lit(0.0))
    ).withColumn("budget", explode(lit(sorted({float(budget) for budget in budgets}))))
    cap = col("source_size") * float(max_epochs)
    budget_window = Window.partitionBy("budget")
    asc_window = budget_window.orderBy(
        try_divide(cap, "weight").asc_nulls_last(), "source"
    )
    capped_words = zeroifnull(
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    desc_window = budget_window.orderBy(
        try_divide(cap, "weight").desc_nulls_first(), desc("source")
    )
    uncapped_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Words per unit of weight if only the preceding sources are capped. A wrong cutoff underestimates, so take the max.
    rate = try_divide(
        col("budget") * F.sum("source_size").over(budget_window) - capped_words,
        uncapped_weight,
    )
    target = least(zeroifnull(F.max("rate").over(budget_window)) * col("weight"), cap)
    return source_budgets.withColumn("rate", rate).select(
        "source_key", "budget", "source_size", target.alias("target")
    )


def plan_mix(
    sizes: DataFrame,
    weights: Column,
    budgets: Sequence[float] = (BUDGET,),
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Compute `source_size`, `target`, full `epochs` and the partial-epoch hash `threshold` per source and `budget`.

    `sizes` is the output of `measure_documents`. A budget is a multiple of the total word count. `weights` is an
    expression over `source` and `source_size`; null or negative weights count as 0. Targets are capped at `max_epochs`
    times the source size and met to within half the size of the documents at the threshold position (usually one).
    """
    target_words = F.round("target").cast("long")
    source_size = greatest("source_size", lit(1))
    plan = materialize(
        _allocate_targets(sizes, weights, budgets, max_epochs).withColumns(
            {
                "epochs": call_function("div", target_words, source_size),
                "missing": target_words % source_size,
                "bucket": lit(0).cast("long"),
            }
        )
    )
    for level in reversed(range(_LEVELS)):
        plan = materialize(_refine_boundary_buckets(plan, sizes, level * _BUCKET_BITS))
    nearest_boundary = col("bucket") + (2 * col("missing") >= col("bucket_size")).cast(
        "long"
    )
    threshold = (
        when(target_words % source_size > 0, nearest_boundary)
        .otherwise(0)
        .alias("threshold")
    )
    return plan.select(
        "source_key", "budget", "source_size", "target", "epochs", threshold
    )


def _refine_boundary_buckets(
    plan: DataFrame, sizes: DataFrame, lower_bits: int
) -> DataFrame:
    """Split each boundary `bucket` and keep the sub-bucket where the cumulative word count reaches `missing`."""
    bucket, sub_bucket = (
        shiftright("place", bits) for bits in (lower_bits + _BUCKET_BITS, lower_bits)
    )
    bucketed = sizes.select(
        "source_key", bucket.alias("bucket"), sub_bucket.alias("part"), "size"
    )
    plan_cols = plan.drop("bucket", "bucket_size").columns
    boundary_docs = join_materialized(bucketed, plan, ["source_key", "bucket"])
    histogram = boundary_docs.groupBy(*plan_cols, col("part").alias("bucket")).agg(
        F.sum("size").alias("bucket_size")
    )
    window = Window.partitionBy("source_key", "budget").orderBy("bucket")
    preceding_words = F.sum("bucket_size").over(window) - col("bucket_size")
    candidates = histogram.withColumn(
        "missing", col("missing") - preceding_words
    ).filter(col("missing") >= 0)
    return (
        candidates.withColumn("is_last", lead("bucket").over(window).isNull())
        .filter("is_last")
        .drop("is_last")
    )


def _with_copies(hashed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    copies = col("epochs") + (col("place") < col("threshold")).cast("long")
    return join_materialized(hashed_docs, plan, ["source_key"]).withColumn(
        "copies", copies
    )


def allocate_copies(
    docs: DataFrame,
    weights: Column,
    budgets: Sequence[float] = (BUDGET,),
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, words `taken`, `copies` and `source` per row and `budget`.

    Null is treated as its own source, and null or blank text has size 0. Documents are never truncated.
    Duplicate rows count separately and get the same number of copies. Rows with a null id are included, and empty
    input produces an empty result. The result depends only on the input rows. See `plan_mix` for the parameters.
    """
    sizes = measure_documents(docs)
    allocations = _with_copies(sizes, plan_mix(sizes, weights, budgets, max_epochs))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return allocations.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "source_key.source",
        "budget",
    )


def mix_sources(
    docs: DataFrame,
    weights: Column,
    budget: float = BUDGET,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Build the mix described by `allocate_copies`, emitting each full row once per `epoch` that includes it.

    The `epoch` column is 0-based and overwrites any input column of the same name.
    """
    plan = plan_mix(measure_documents(docs), weights, [budget], max_epochs)
    sampled = _with_copies(
        docs.select(struct("*").alias("row"), _source_key(), _hash_position()), plan
    ).filter("copies > 0")
    exploded = sampled.select(
        "row", explode(sequence(lit(0), col("copies").cast("int") - 1)).alias("epoch")
    )
    return exploded.select(
        col("row").withField("epoch", col("epoch")).alias("row")
    ).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the default mix."""
    return allocate_copies(
        read_corpus_table(spark, data_dir, "documents"), cycling_weights()
    ).drop("budget")
