"""Signatures for set similarity joins (Wang et al., "Local similarity search", SIGMOD 2016).

Any two similar sets share at least one signature. Tokens are sorted by ascending frequency. If up
to `t` of a set's tokens can be missing from a similar set, standard prefix filtering indexes the
first `t + 1`. Frequent tokens are not selective on their own, so high-frequency classes index only
combinations of `k` tokens. Given `n` tokens in such a class, `n - k + 1` must be missing to
eliminate every combination. The prefix is extended until this coverage adds up to `t + 1`.

Each class is hashed into buckets, and combinations are formed within a bucket. Larger sets use more
buckets, so the number of signatures grows only linearly with set size.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from tierload.llm.pieces import GOLDEN_RATIO_64, mix64, prefix_sums

# Frequency thresholds (number of sets) at which tokens are combined into pairs and triples.
CLASS_FREQUENCIES = (16, 1_024)

# Each class gets one hash bucket per this many tokens of required overlap.
TOKENS_PER_PART = 8


def signatures(
    tokens: np.ndarray, frequencies: np.ndarray, size: int, similarity: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and the maximum candidate set size each one needs to match.

    `size` is the full set size, while `tokens` holds only the tokens that also occur in other sets.
    The remaining tokens sort first and count toward the prefix without being indexed.

    Two sets are matched using the smaller set's bucketing, so signatures are generated for every
    power-of-two size level that a smaller candidate could fall into.
    """
    order = np.lexsort((tokens, frequencies))
    tokens, frequencies = tokens[order].view(np.uint64), frequencies[order]
    min_overlap = math.ceil(similarity * size)
    levels = range(min_overlap.bit_length(), size.bit_length() + 1)
    signatures_by_level = [
        _compute_prefix_signatures(
            tokens, frequencies, len(tokens) - min_overlap + 1, level, similarity
        )
        for level in levels
    ]
    keys, n_missing = map(np.concatenate, zip(*signatures_by_level))
    # A candidate that first matches on this signature lacks at least `n_missing` tokens.
    max_overlap = len(tokens) - n_missing
    ratio = (1 + similarity) / similarity
    return (
        keys.view(np.int64),
        max_overlap * ratio.numerator // ratio.denominator - size,
    )


def _compute_prefix_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    coverage: int,
    level: int,
    similarity: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the token combinations in the shortest prefix with the given `coverage`.

    Coverage is the number of tokens that must be missing to eliminate every combination. For each
    signature, also return the coverage of the combinations that end before it.
    """
    n_buckets = int(similarity * (1 << level - 1)) // TOKENS_PER_PART
    combo_sizes = np.ones(len(tokens), np.int64)
    if n_buckets:
        combo_sizes += np.searchsorted(CLASS_FREQUENCIES, frequencies, side="right")
    buckets = combo_sizes * n_buckets + (tokens % np.uint64(max(n_buckets, 1))).astype(
        np.int64
    )
    order = np.argsort(buckets, kind="stable")
    bucket_starts = buckets[order].searchsorted(buckets)
    ranks = np.argsort(order) - bucket_starts

    # Each token that completes a combination increases the coverage by one.
    combo_ends = np.flatnonzero(ranks >= combo_sizes - 1)[:coverage]
    keys, n_missing = mix64(tokens[combo_ends] + np.uint64(level)), np.arange(
        len(combo_ends)
    )
    start, rank, remaining = (
        bucket_starts[combo_ends],
        ranks[combo_ends],
        combo_sizes[combo_ends] - 1,
    )
    while remaining.any():
        n_choices = np.where(remaining > 0, rank, 1)
        rank = np.arange(n_choices.sum()) - np.repeat(
            prefix_sums(n_choices)[:-1], n_choices
        )
        keys, n_missing, start, remaining = (
            np.repeat(values, n_choices)
            for values in (keys, n_missing, start, remaining)
        )
        keys = np.where(
            remaining > 0,
            mix64(keys * GOLDEN_RATIO_64 + tokens[order[start + rank]]),
            keys,
        )
        remaining = np.maximum(remaining - 1, 0)
    return keys, n_missing
