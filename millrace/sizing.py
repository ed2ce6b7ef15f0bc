"""Scale the task count with table size so that each task's sorts and aggregations fit in memory.

Spark sizes tasks by compressed bytes. The warehouse's narrow rows take about ten times as much space in memory, so
tasks of the default size spill to disk.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from millrace.session import clone_session, shuffle_partitions
from millrace.storage.folders import input_bytes

SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
SHUFFLE_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

TASK_BYTES = 16 * 1024**2

# Above this many tasks per scan, scheduling overhead costs more than spilling, so the task size grows instead.
_MAX_SCAN_TASKS = 10_000

# Shuffle data is up to twice the size of its Parquet input, and each shuffle task reads half of `TASK_BYTES`.
_PARTITIONS_PER_SCAN_TASK = 4

# One concurrent writer per month avoids sorting rows by month. Spark only falls back to a sort above this limit.
_MAX_OPEN_FILES = 64


def create_sized_session(
    spark: SparkSession, tables: Iterable[DataFrame]
) -> SparkSession:
    """Clone the session with tasks sized for the largest of `tables`, keeping any finer-grained settings.

    The settings apply to tables read through the new session and do not affect results.
    """
    max_table_bytes = max(map(input_bytes, tables), default=0)
    task_bytes = max(TASK_BYTES, max_table_bytes // _MAX_SCAN_TASKS)
    num_partitions = int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None) or shuffle_partitions(spark)
    )
    settings = {
        SCAN_BYTES_SETTING: min(
            task_bytes, _parse_byte_size(spark.conf.get(SCAN_BYTES_SETTING))
        ),
        SHUFFLE_BYTES_SETTING: min(
            task_bytes // 2, _parse_byte_size(spark.conf.get(SHUFFLE_BYTES_SETTING))
        ),
        INITIAL_PARTITIONS_SETTING: max(
            max_table_bytes * _PARTITIONS_PER_SCAN_TASK // task_bytes, num_partitions
        ),
        OPEN_FILES_SETTING: spark.conf.get(OPEN_FILES_SETTING, None) or _MAX_OPEN_FILES,
    }
    return clone_session(spark, settings)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
