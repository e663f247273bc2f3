"""A count-min sketch (Cormode and Muthukrishnan) with counters that saturate at two.

The sketch never underestimates, so an estimate of one guarantees that a key is unique. Each counter
uses two bits, stored in separate bitmaps: seen at least once, and seen at least twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierload.llm.pieces import from_raw_bytes, mix64
from tierload.llm.runtime import map_batches

SKETCH_DEPTH = 3
COUNTERS_PER_KEY = 8

# Caps the broadcast at 48 MB. With more keys, the sketch stays valid but proves fewer unique.
MAX_WIDTH = 1 << 27

# Partial sketches are merged in chunks of this many bytes, each handled by a single task.
SLAB_BYTES = 1 << 16


@dataclass(frozen=True)
class CountMinSketch:
    """A bitmap marking which of the `SKETCH_DEPTH * width` counters have saturated at two."""

    width: int
    again: np.ndarray

    def is_single(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of keys with an estimated count of one. All keys must be in the sketch."""
        byte_indices, masks = _bits(_counter_indices(keys, self.width))
        return (self.again[byte_indices] & masks == 0).any(axis=0)


def sketch_keys(keys: DataFrame, n_keys: int) -> CountMinSketch:
    """Build a sketch from a DataFrame with `n_keys` rows and a single 64-bit column."""
    width = min(COUNTERS_PER_KEY * 8 * math.ceil((n_keys + 1) / 8), MAX_WIDTH)
    bitmap_bytes = SKETCH_DEPTH * width // 8

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        seen, repeated = np.zeros((2, bitmap_bytes), np.uint8)
        for batch in batches:
            counters = _counter_indices(batch.column(0).to_numpy(), width)
            counters, hit_counts = np.unique(counters, return_counts=True)
            byte_indices, masks = _bits(counters)
            is_repeated = (hit_counts > 1) | (seen[byte_indices] & masks != 0)
            np.bitwise_or.at(repeated, byte_indices[is_repeated], masks[is_repeated])
            np.bitwise_or.at(seen, byte_indices, masks)
        offsets = np.append(np.arange(0, bitmap_bytes, SLAB_BYTES), bitmap_bytes)
        yield [
            offsets[:-1],
            from_raw_bytes(seen, offsets),
            from_raw_bytes(repeated, offsets),
        ]

    # Each task shuffles a full sketch, so give it at least that many bytes of input keys.
    n_partitions = max(8 * n_keys // (2 * bitmap_bytes), 1)
    chunks = map_batches(
        keys.coalesce(n_partitions),
        "start long, reached binary, again binary",
        sketch_partition,
    )
    merged = map_batches(
        chunks.repartition("start"), "start long, again binary", _merge
    )
    repeated = b"".join(chunk for _, chunk in sorted(merged.collect()))
    return CountMinSketch(width, np.frombuffer(repeated, np.uint8))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    merged: dict[int, tuple] = {}
    for batch in batches:
        for start, *bitmaps in zip(*batch.columns):
            seen, repeated = (
                np.frombuffer(bitmap.as_buffer(), np.uint8) for bitmap in bitmaps
            )
            prev_seen, prev_repeated = merged.get(start.as_py(), (0, 0))
            merged[start.as_py()] = (
                seen | prev_seen,
                repeated | prev_repeated | seen & prev_seen,
            )
    yield [list(merged), [repeated.tobytes() for _, repeated in merged.values()]]


def _counter_indices(keys: np.ndarray, width: int) -> np.ndarray:
    """Hash each key to one flat counter index per sketch row."""
    rows = np.arange(SKETCH_DEPTH, dtype=np.uint64)[:, None]
    columns = mix64(keys.view(np.uint64) + mix64(rows + np.uint64(1))) % np.uint64(
        width
    )
    return (rows * np.uint64(width) + columns).astype(np.int64)


def _bits(counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return counters >> 3, (1 << (counters & 7)).astype(np.uint8)
