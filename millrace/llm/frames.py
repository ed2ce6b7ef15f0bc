"""Helpers to read, sample, number and filter corpus tables in which any group may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from millrace.llm.columns import row_key
from millrace.operators.skew import salted_join
from millrace.sources.parquet import get_table_path
from millrace.storage.folders import materialize, shared_folder

# Broadcast tables of keys and numbers up to this many rows (tens of megabytes). Larger tables use a shuffle join.
MAX_BROADCAST_ROWS = 500_000

_HASH_RANGE = 2**53


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of `<data_dir>/<table>.parquet`."""
    return spark.read.parquet(get_table_path(data_dir, table))


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder, preserving its partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def join_materialized(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow materialized table, broadcasting it if small enough and salting hot keys otherwise."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), join_keys, how)
    return salted_join(df, lookup, join_keys, how)


def filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep (left_semi) or drop (left_anti) the documents whose `row_key` is in the `key` column of `keys`.

    Document text is shuffled only if there are too many keys to broadcast.
    """
    materialized_keys = materialize(keys.select("key"))
    lookup = (
        broadcast(materialized_keys)
        if materialized_keys.count() <= MAX_BROADCAST_ROWS
        else materialized_keys
    )
    return docs.join(
        lookup, row_key(docs["doc_id"], docs["text"]) == lookup["key"], how
    )


def numbered(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add `output_col`, a 0-based row number within each non-null `group_col` value, sorted by `order_by`.

    Unlike a window function, this range-partitions a large group across tasks, then offsets each partition's row
    numbers by the preceding row count. The input partition id breaks ties, so duplicate rows are distributed too.
    """
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        group_col, *order_by, "_origin"
    )
    position_cols = {
        "_range": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    # Materialize so that task retries and recomputation cannot change the positions.
    indexed = materialize(
        partitioned.sortWithinPartitions(group_col, *order_by)
        .withColumns(position_cols)
        .drop("_origin")
    )
    range_stats = indexed.groupBy(group_col, "_range").agg(
        F.min(output_col).alias("_first"), count("*").alias("_rows")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - col("_rows")
    offsets = materialize(
        range_stats.select(
            group_col, "_range", (preceding_rows - col("_first")).alias("_shift")
        )
    )
    joined = join_materialized(indexed, offsets, [group_col, "_range"])
    return joined.select(
        *df.columns, (col(output_col) + col("_shift")).alias(output_col)
    )


def bounded_sample(df: DataFrame, size: int, per: str | None = None) -> DataFrame:
    """Sample up to `size` distinct rows with the lowest hashes, overall or for each value of `per`.

    A hash threshold prefilters each group to about twice `size` before the shuffle, so only those rows are ranked.
    """
    row_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE))
    grouped = df.withColumn("_group", struct(col(per) if per else lit(0)))
    counts = materialize(grouped.groupBy("_group").agg(count("*").alias("_total")))
    candidates = (
        join_materialized(grouped, counts, ["_group"])
        .filter(row_hash / _HASH_RANGE * col("_total") < 2 * size)
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("_group").orderBy(row_hash))
    return (
        candidates.withColumn("_rank", rank)
        .filter(col("_rank") <= size)
        .select(*df.columns)
    )
