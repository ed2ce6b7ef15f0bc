"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from millrace.storage.folders import materialize

_EDGES_PER_FILE = 2_000_000


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected `node` to the smallest node in its component, `root`. Roots themselves are omitted.

    Each iteration hooks every node to its smallest neighbour, shortcuts that edge to the neighbour's own parent, and
    redirects all other edges to these parents (Liu and Tarjan, 2019). Paths therefore halve in each iteration, until
    every component is a star. Adjacency lists are never collected: minima are aggregated before the shuffle, and
    both sides of each join are materialized so that Spark can split the skewed partitions of high-degree nodes.
    """
    edges = materialize(_deduplicate_edges(df, col(src_col), col(dst_col), lit(True)))
    # The edge count never grows, so the initial count sets the number of files for every iteration.
    num_files = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // _EDGES_PER_FILE,
    )
    while not edges.filter("moved").isEmpty():
        parents = materialize(
            edges.groupBy("node")
            .agg(F.min("lower").alias("parent"))
            .coalesce(num_files)
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("lower", "lower_parent"), "lower", "left"
        )
        is_parent_edge = col("lower") == col("parent")
        src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        changed = ~is_parent_edge | col("lower_parent").isNotNull()
        edges = materialize(
            _deduplicate_edges(
                joined, src, coalesce("lower_parent", "lower"), changed
            ).coalesce(num_files)
        )
    return edges.select("node", col("lower").alias("root"))


def _deduplicate_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("lower")
    return df.filter(src != dst).groupBy(*endpoints).agg(F.max(changed).alias("moved"))
