"""Append and upsert tables built from numbered batches, since plain Parquet does not support `MERGE`.

Each batch writes only its own rows and a rewrite replaces them, so replaying a batch after a restart is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from millrace.operators.frames import null_safe_filter_join
from millrace.storage.tables import PartitionedTable

RowFilter = Callable[[DataFrame], DataFrame]


class AppendTable:
    """A table holding the union of all batches. With a `schema`, it can be read before the first batch is written."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self._parts = PartitionedTable(spark, path, schema)

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the IDs of committed batches, oldest first."""
        return [
            batch_id
            for batch_id in map(int, self._parts.locations())
            if before is None or batch_id < before
        ]

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch and return its stored rows."""
        return self._parts.replace_part(_label(batch_id), df)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self._parts.read(None if batch_ids is None else map(_label, batch_ids))


class UpsertTable:
    """A merge-on-read table where a batch's rows replace earlier rows with the same key. Key matching is null-safe.

    A row matching `is_deleted` is a tombstone for its key. Reads merge subsequent batches into the latest snapshot;
    a new snapshot is written after every `copy_every` batches to bound the merge cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        is_deleted: Column | None = None,
        copy_every: int = 24,
    ):
        batch_schema = (
            None if schema is None else StructType(list(schema)).add("batch_id", "long")
        )
        self._batches = AppendTable(spark, f"{path}/batches", batch_schema)
        self._copies = AppendTable(spark, f"{path}/full_copies", schema)
        self._keys = keys
        self._is_deleted = is_deleted
        self._copy_every = copy_every

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the IDs of committed batches, oldest first."""
        return self._batches.batch_ids(before)

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert the next batch, or replay the last one, and return its stored rows."""
        _, delta_ids = self._layers(before=batch_id)
        if len(delta_ids) >= self._copy_every:
            self._copies.write(delta_ids[-1], self.read(before=batch_id))
        return self._batches.write(
            batch_id, df.withColumn("batch_id", lit(batch_id).cast("long"))
        ).drop("batch_id")

    def read(
        self, before: int | None = None, narrow: RowFilter = lambda df: df
    ) -> DataFrame:
        """Read the current state of the table, or its state `before` the given batch.

        `narrow` filters the stored rows before they are merged. If it drops a row, it must also drop
        all older rows with the same key.
        """
        snapshot_ids, delta_ids = self._layers(before)
        if snapshot_ids:
            df = narrow(self._copies.read(snapshot_ids))
        else:
            df = narrow(self._batches.read(delta_ids[:1])).drop("batch_id")
            delta_ids = delta_ids[1:]
        if delta_ids:
            delta_df = narrow(self._batches.read(delta_ids))
            window_spec = Window.partitionBy(*self._keys).orderBy(desc("batch_id"))
            latest_df = delta_df.withColumn("_rank", rank().over(window_spec)).filter(
                "_rank = 1"
            )
            df = null_safe_filter_join(
                df, delta_df, self._keys, "left_anti"
            ).unionByName(latest_df.drop("_rank", "batch_id"))
        return df if self._is_deleted is None else df.filter(~self._is_deleted)

    def _layers(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the ID of the latest snapshot, if any, and the IDs of the batches after it."""
        snapshot_ids = self._copies.batch_ids(before)[-1:]
        return snapshot_ids, [
            batch
            for batch in self._batches.batch_ids(before)
            if batch > max(snapshot_ids, default=-1)
        ]


def _label(batch_id: int) -> str:
    return f"{batch_id:012d}"
