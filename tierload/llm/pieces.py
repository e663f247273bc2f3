"""Split chunks of texts into dictionary-encoded words, so each distinct word is processed once."""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE_BYTE = 0x20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


class Pieces(NamedTuple):
    """Dictionary-encoded pieces: text `i` is `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Pieces:
    """Split texts on ASCII whitespace, dropping empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(pa.array(is_non_empty)).dictionary_encode()
    offsets = prefix_sums(is_non_empty)[word_lists.offsets.to_numpy()]
    return Pieces(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_at_mask(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> Pieces:
    """Split texts in `to_raw_bytes` format before each `is_start` byte, keeping all bytes."""
    is_start = np.append(is_start, True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    encoded = from_raw_bytes(data, starts).dictionary_encode()
    return Pieces(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes, and the value offsets."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list(values: pa.Array) -> list:
    """Convert to a Python list, several times faster than `to_pylist` for strings and bytes."""
    return values.to_numpy(zero_copy_only=False).tolist()


def trim_cache(cache: dict, max_entries: int) -> dict:
    """Trim an oversized cache to its oldest entries, since frequent keys tend to appear early."""
    if len(cache) <= max_entries:
        return cache
    return dict(itertools.islice(cache.items(), 2 * max_entries // 3))


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value that is stable across processes."""
    byte_strings = to_list(values.cast(pa.large_binary()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to each 64-bit value."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return prefix sums, where entry `i` is the sum of the first `i` values."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=totals[1:])
    return totals


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
