"""File system utilities for storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MAX_FILES_SAMPLED = 64


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return a job's output directory: `output_dir` if given, otherwise a unique path on shared storage."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{shared_folder(spark)}/millrace/{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to shared storage and read them back. Unlike a cache, the result survives executor loss."""
    spark = rows.sparkSession
    path = output_folder(spark)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def input_bytes(rows: DataFrame) -> int:
    """Return the total input file size of `rows`, estimated from an evenly spaced sample if there are many files."""
    files = sorted(rows.inputFiles())
    sample = [
        _resolve(rows.sparkSession, unquote(uri))
        for uri in files[:: len(files) // _MAX_FILES_SAMPLED + 1]
    ]
    sizes = [fs.getFileStatus(path).getLen() for fs, path in sample]
    return sum(sizes) * len(files) // len(sizes) if sizes else 0


def qualify(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a path. The catalog would resolve a relative path against its own directory."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def create_folder(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    fs, path = _resolve(spark, location)
    fs.create(path, False).close()


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
