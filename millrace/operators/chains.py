"""Resolve chains of contiguous date intervals to their root interval."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def resolve_chain_roots(links: DataFrame, key: str) -> DataFrame:
    """Return each link's `root_id`, `root_start_date` and `chain_length`, counted from the root through that link.

    A link has a bigint `key`, a `link_id`, a `start_date` and a later `next_start_date`. Its parent is the link with
    the same key whose `next_start_date` equals its `start_date`. Links are unique per key and `next_start_date`, so
    the number of dates bounds the links per key, however many source rows they represent. This allows one shuffle
    for chains of any length, whereas iterative self-joins would need one for each doubling of the chain length.
    """

    # Nested so that they are pickled by value and executors do not need this package installed.
    def resolve_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, ids, starts, next_starts = batch.columns
        # Pack the key and date into one sortable integer to find each link's parent by binary search.
        key_codes = np.unique(keys.to_numpy(), return_inverse=True)[1].astype(np.int64)
        start_keys, next_keys = (
            (key_codes << 32) + days.cast(pa.int32()).to_numpy()
            for days in (starts, next_starts)
        )
        parent_indices = np.searchsorted(next_keys, start_keys)
        hops = (next_keys[parent_indices] == start_keys).astype(np.int32)
        ancestors = np.where(hops, parent_indices, np.arange(len(parent_indices)))
        # Pointer jumping: each pass doubles the distance to the known ancestor until every ancestor is a root.
        while hops[ancestors].any():
            hops = hops + hops[ancestors]
            ancestors = ancestors[ancestors]
        columns = [
            keys,
            next_starts,
            ids,
            ids.take(ancestors),
            starts.take(ancestors),
            hops + 1,
        ]
        names = [
            key,
            "next_start_date",
            "link_id",
            "root_id",
            "root_start_date",
            "chain_length",
        ]
        return pa.record_batch(columns, names)

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The last key of a batch may continue in the next batch, so buffer its links.
        pending = []
        for batch in batches:
            combined = pa.concat_batches([*pending, batch])
            keys = combined.column(0).to_numpy()
            last_key_offset = np.searchsorted(keys, keys[-1])
            yield resolve_batch(combined.slice(0, last_key_offset))
            pending = [combined.slice(last_key_offset)]
        yield from map(resolve_batch, pending)

    keyed_df = links.filter(col(key).isNotNull()).select(
        key, "link_id", "start_date", "next_start_date"
    )
    schema = f"{key} long, next_start_date date, link_id long, root_id long, root_start_date date, chain_length int"
    return (
        keyed_df.repartition(key)
        .sortWithinPartitions(key, "next_start_date")
        .mapInArrow(resolve_partition, schema)
    )
