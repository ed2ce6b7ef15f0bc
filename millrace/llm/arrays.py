"""Arrow and NumPy helpers for executor-side processing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Intermediate arrays use tens of bytes per byte of text, so tasks process text in chunks of about this size.
SLICE_BYTES = 1024**2

# An odd constant with well-distributed bits, used to combine and mix 64-bit hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_size(sizes: pa.Array, limit: int) -> list[slice]:
    """Group rows into contiguous slices whose total size exceeds `limit` by at most one row. Rows are never split."""
    row_sizes = sizes.fill_null(0).to_numpy().astype(np.int64)
    starts = np.unique((np.cumsum(row_sizes) - row_sizes) // limit, return_index=True)[
        1
    ]
    return [
        slice(start, stop)
        for start, stop in pairwise([*starts.tolist(), len(row_sizes)])
    ]


def chunk_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> list[pa.Array]:
    """Group texts into chunks of about `limit` bytes."""
    return [
        texts[row_slice] for row_slice in slice_by_size(pc.binary_length(texts), limit)
    ]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `SLICE_BYTES` in its `text` column."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(pc.binary_length(batch["text"]), SLICE_BYTES)
        )
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def to_padded_bytes(
    texts: pa.Array, prefix: bytes = b"", suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts, each wrapped in `prefix` and `suffix`, and their offsets.

    Nulls are treated as empty strings.
    """
    padded = pc.binary_join_element_wise(
        prefix, texts.fill_null("").cast(pa.binary()), suffix, b""
    )
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace and return each word's row index along with the flattened words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    return pc.list_parent_indices(token_lists).filter(
        is_word
    ).to_numpy(), tokens.filter(is_word)


def hash_strings(strings: list[str]) -> np.ndarray:
    """Return unsigned 64-bit hashes that are deterministic across machines."""
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, strings)), np.uint64, len(strings)
    )
