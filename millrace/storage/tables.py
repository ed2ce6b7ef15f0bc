"""Versioned Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Overwriting a Parquet directory deletes the old data before the new data is committed. Instead, each write goes to a
new numbered version directory and finishes by creating a marker file; readers ignore versions without a marker.
Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.storage.folders import create_marker, find_paths

_PUBLISH_MARKER = "_PUBLISHED"
_VERSION_GLOB = "v[0-9]*"
_PART = "part"

# A row group is the smallest unit a task can read, and the most a writer buffers per open file.
ROW_GROUP_BYTES = 8 * 1024**2

Audit = Callable[[DataFrame], object]


@dataclass
class _VersionedFolder:
    """Base class for versioned tables. A known `schema` avoids inference; if omitted, the first write sets it."""

    spark: SparkSession
    path: str
    schema: StructType | None = None

    def _published_versions(self) -> list[str]:
        markers = find_paths(
            self.spark, f"{self.path}/{_VERSION_GLOB}/{_PUBLISH_MARKER}"
        )
        return [marker.removesuffix(f"/{_PUBLISH_MARKER}") for marker in markers]

    @contextmanager
    def _new_version(self) -> Iterator[str]:
        """Yield a new version directory and publish it if the block exits without an error."""
        existing_versions = find_paths(self.spark, f"{self.path}/{_VERSION_GLOB}")
        next_version = (
            int(existing_versions[-1].rsplit("/v", 1)[1]) + 1
            if existing_versions
            else 1
        )
        version_dir = f"{self.path}/v{next_version:09d}"
        yield version_dir
        create_marker(self.spark, f"{version_dir}/{_PUBLISH_MARKER}")

    def _read(self, *locations: str) -> DataFrame:
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(*locations)


class Table(_VersionedFolder):
    """A table that is fully replaced on each write."""

    def location(self) -> str:
        """Return the directory of the current version."""
        versions = self._published_versions()
        if not versions:
            raise FileNotFoundError(f"no complete version of {self.path}")
        return versions[-1]

    def read(self) -> DataFrame:
        """Read the current version."""
        return self._read(self.location())

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        audit: Audit | None = None,
        placed: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Write, audit and publish a new version and return its rows. If `audit` raises, the old one stays current.

        Spark sorts `df` by partition. `placed` maps partition paths to extra rows that are appended without a sort.
        """
        self.schema = self.schema or df.schema
        write_options = {"parquet.block.size": ROW_GROUP_BYTES}
        with self._new_version() as version_dir:
            df.write.options(**write_options).partitionBy(*partition_by).parquet(
                version_dir
            )
            for partition_dir, partition_df in (placed or {}).items():
                partition_df.write.options(**write_options).mode("append").parquet(
                    f"{version_dir}/{partition_dir}"
                )
            stored_df = self._read(version_dir).select(*df.columns)
            if audit:
                audit(stored_df)
        return stored_df


@dataclass
class PartitionedTable(_VersionedFolder):
    """A table partitioned by a label, such as a month or batch ID. A write replaces only the partitions it contains.

    The partition listing is cached, and afterwards only this instance's own writes update it.
    """

    _locations: dict[str, str] | None = field(default=None, init=False)

    def locations(self) -> dict[str, str]:
        """Return the current directory of each published partition, sorted by label."""
        if self._locations is None:
            self._locations = self._list_parts()
        return dict(sorted(self._locations.items()))

    def _list_parts(self) -> dict[str, str]:
        published_versions = set(self._published_versions())
        latest_locations = {}
        for partition_dir in find_paths(
            self.spark, f"{self.path}/{_VERSION_GLOB}/{_PART}=*"
        ):
            version_dir, label = partition_dir.rsplit(f"/{_PART}=", 1)
            if version_dir in published_versions:
                latest_locations[label] = partition_dir
        return latest_locations

    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Read all partitions, or only those in `labels`, skipping any that do not exist."""
        locations = self.locations()
        requested_labels = locations if labels is None else labels
        return self._read(
            *(locations[label] for label in requested_labels if label in locations)
        )

    def replace_part(self, label: str, df: DataFrame) -> DataFrame:
        """Replace a single partition with `df` and return the stored rows."""
        self.schema = self.schema or df.schema
        with self._new_version() as version_dir:
            location = f"{version_dir}/{_PART}={label}"
            df.write.parquet(location)
        self._locations = self.locations() | {label: location}
        return self.spark.read.schema(df.schema).parquet(location)

    def replace_parts(self, label_col: Column, df: DataFrame) -> None:
        """Write `df` partitioned by `label_col` and publish all of its partitions atomically."""
        self.schema = self.schema or df.schema
        with self._new_version() as version_dir:
            df.withColumn(_PART, label_col).write.partitionBy(_PART).parquet(
                version_dir
            )
        self._locations = None
