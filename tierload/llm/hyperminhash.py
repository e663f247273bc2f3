"""HyperMinHash sketches of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The leading bits of a hash select its bucket. Each bucket has a 16-bit register that encodes its
minimum hash as the number of leading zeros and the ten bits after the first set bit. A zero
register marks an empty bucket.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierload.llm.pieces import (
    GOLDEN_RATIO_64,
    hash_values,
    mix64,
    sorted_unique,
    split_words,
)

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
FLOAT_BITS = 53
MAX_BAND_WIDTH = 6

_BUCKET_INDICES = np.arange(BUCKETS, dtype=np.uint64)
_BUCKET_STARTS = _BUCKET_INDICES << (64 - BUCKET_BITS)

# For densification, each bucket has a fixed random ranking of donor buckets to use if it is empty.
_PAIR_HASHES = mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
    BUCKETS, BUCKETS
)
_DENSIFICATION_RANKS = np.argsort(_PAIR_HASHES, axis=1).astype(np.uint8)


class Banding(NamedTuple):
    """LSH banding with `count` bands of `width` registers. Candidates must match on a full band."""

    count: int
    width: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> Banding:
        """Choose the widest bands with a false negative rate within `miss_rate` at `similarity`."""
        for width in range(MAX_BAND_WIDTH, 0, -1):
            mismatch_prob = 1 - similarity**width
            count = (
                math.ceil(math.log(miss_rate) / math.log(mismatch_prob))
                if mismatch_prob
                else 1
            )
            if count * width <= BUCKETS:
                return cls(count, width)
        raise ValueError(
            f"{BUCKETS} registers cannot find a similarity as low as {similarity}"
        )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `width`
    words produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_values(words.distinct)[words.codes]
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    ngram_hashes = [hashes]
    for offset in range(1, width):
        ngram_hashes.append(
            ngram_hashes[-1] * GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)]
        )
    shingles = mix64(ngram_hashes[-1])
    return [
        (
            sorted_unique(shingles[start : end - width + 1])
            if end - start >= width
            else mix64(ngram_hashes[end - start - 1][start : min(start + 1, end)])
        )
        for start, end in itertools.pairwise(words.bounds.tolist())
    ]


def compute_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute one row of sketch registers for each sorted set of hashes."""
    min_hashes = np.zeros((len(shingle_sets), BUCKETS), np.uint64)
    for row, hashes in enumerate(shingle_sets):
        if len(hashes):
            min_hashes[row] = hashes.take(
                hashes.searchsorted(_BUCKET_STARTS), mode="clip"
            )
    is_occupied = (min_hashes >> (64 - BUCKET_BITS) == _BUCKET_INDICES) & (
        min_hashes != 0
    )
    fraction, exponent = np.frexp(
        ((min_hashes << BUCKET_BITS) >> (64 - FLOAT_BITS)).astype(np.float64)
    )
    leading_zeros = FLOAT_BITS - exponent
    mantissa = (fraction * (2 << MANTISSA_BITS)).astype(np.int32) & (
        (1 << MANTISSA_BITS) - 1
    )
    return np.where(
        is_occupied, (leading_zeros + 1) << MANTISSA_BITS | mantissa, 0
    ).astype(np.uint16)


def compute_band_keys(registers: np.ndarray, banding: Banding) -> np.ndarray:
    """Compute one LSH key per sketch and band.

    Sketches are densified by filling each empty bucket from an occupied one, so that bands are as
    selective for short texts as for long ones.
    """
    n_used = banding.count * banding.width
    labelled = registers.astype(np.uint64) << BUCKET_BITS | _BUCKET_INDICES
    densified = labelled[:, :n_used].copy()
    for row in np.flatnonzero(
        (registers[:, :n_used] == 0).any(axis=1) & registers.any(axis=1)
    ):
        empty = np.flatnonzero(registers[row, :n_used] == 0)
        occupied = np.flatnonzero(registers[row])
        donor_buckets = occupied[
            _DENSIFICATION_RANKS[empty][:, occupied].argmin(axis=1)
        ]
        densified[row, empty] = labelled[row, donor_buckets]
    keys = mix64(np.arange(1, banding.count + 1, dtype=np.uint64))
    for offset in range(banding.width):
        keys = mix64(keys + densified[:, offset :: banding.width])
    return keys.view(np.int64)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes."""
    log_miss_probs = np.log1p(-(0.5 ** np.arange(FLOAT_BITS - MANTISSA_BITS)) / BUCKETS)
    left_probs = np.diff(np.exp(np.outer(left_sizes, log_miss_probs)))
    right_probs = np.diff(np.exp(np.outer(right_sizes, log_miss_probs)))
    return (left_probs * right_probs).sum(axis=1) * BUCKETS / (1 << MANTISSA_BITS)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of each pair of sketches.

    The estimate is the fraction of occupied buckets that match, corrected for expected collisions.
    """
    n_matches = ((left == right) & (left != 0)).sum(axis=1)
    n_occupied = np.maximum(((left | right) != 0).sum(axis=1), 1)
    return (
        np.maximum(n_matches - expected_collisions(left_sizes, right_sizes), 0)
        / n_occupied
    )


def estimate_lower_bound(similarity: float, miss_rate: float) -> float:
    """Return a lower bound on the estimate at this `similarity`, with confidence 1 - `miss_rate`."""
    tail_prob = 0.0
    for n_matches in range(BUCKETS + 1):
        outcome_prob = similarity**n_matches * (1 - similarity) ** (BUCKETS - n_matches)
        tail_prob += math.comb(BUCKETS, n_matches) * outcome_prob
        if tail_prob > miss_rate:
            break
    # Leave a margin for small sets: they occupy few buckets, so each affects the estimate more.
    return 0.95 * n_matches / BUCKETS
