"""Collect the most frequent keys into a size-limited lookup table for use in tasks."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, log2

# Resolution of the log-scale histogram of counts, in bins per power of two.
BINS_PER_DOUBLING = 8


class KeyCounts(NamedTuple):
    """Sorted 64-bit keys and their counts."""

    keys: np.ndarray
    counts: np.ndarray

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if the key is missing."""
        if len(self.keys) == 0:
            return np.zeros(len(keys), np.int64)
        indices = self.keys.searchsorted(keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.counts[indices], 0)


def collect_most_frequent(counts_df: DataFrame, max_keys: int) -> KeyCounts:
    """Collect the most frequent keys, using the lowest threshold that selects at most `max_keys`.

    `counts_df` has a key column and a positive count column, and is scanned twice. The threshold
    comes from a histogram of the counts, which avoids a single-task sort.
    """
    count_bin = floor(log2("n") * BINS_PER_DOUBLING)
    counts_df = counts_df.toDF("key", "n")
    min_bin, num_keys = math.inf, 0
    for bin_index, bin_size in sorted(
        counts_df.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (num_keys := num_keys + bin_size) > max_keys:
            break
        min_bin = bin_index
    table = counts_df.filter(count_bin >= min_bin).toArrow().sort_by("key")
    return KeyCounts(table["key"].to_numpy(), table["n"].to_numpy())
