"""Read input tables from `<data_dir>/<table>.parquet`, which may be a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.session import shuffle_partitions
from millrace.sources.schemas import INPUT_SCHEMAS, RAW_SCHEMAS

BATCH_BYTES_SETTING = "spark.millrace.maxBytesPerTrigger"

# Input bytes per shuffle partition when `BATCH_BYTES_SETTING` is unset, so micro-batches scale with the cluster.
BATCH_BYTES_PER_PARTITION = 128 * 1024**2


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        get_table_path(data_dir, table)
    )


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five raw tables, keyed by table name."""
    return {table: read_table(spark, data_dir, table) for table in RAW_SCHEMAS}


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch in bytes."""
    return int(
        spark.conf.get(BATCH_BYTES_SETTING, None)
        or shuffle_partitions(spark) * BATCH_BYTES_PER_PARTITION
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a file stream with a bounded micro-batch size."""
    # By default Spark ignores files over a week older than the newest one, which could skip a copied backfill.
    options = {"maxBytesPerTrigger": max_batch_bytes(spark), "maxFileAge": "36500d"}
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).options(**options)
    # The file source rejects a path to a single file, but accepts a glob pattern that matches one.
    return reader.parquet(get_table_path(data_dir, f"{{{table}}}"))
