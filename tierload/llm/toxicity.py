"""Toxicity classification with FTRL-proximal logistic regression.

See McMahan et al., "Ad click prediction". Features are hashed unigrams with sublinear term
frequency (1 + log(count)), plus presence features for bigrams, trigrams and skip-grams. Training
uses per-coordinate learning rates, and L1 regularisation keeps nearly all weights at exactly zero,
so the model is sparse and cheap to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit

from tierload.functions.columns import column
from tierload.llm.pieces import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIER_1,
    hash_values,
    prefix_sums,
    split_words,
)
from tierload.llm.runtime import add_columns
from tierload.llm.sampling import Sample, sample_labelled

BUCKET_BITS = 22
THRESHOLD = 0.5

# Token offsets from the first word of each feature: unigram, n-grams, then skip-grams.
SKIP_GRAM_OFFSETS = ((), (1,), (1, 2), (2,), (3,))

# Downweight n-grams and skip-grams, which far outnumber unigrams and are individually rarer.
COMBINATION_VALUE = 0.25

# A word's prefix is also used as a unigram feature, to match its inflected forms.
STEM_LETTERS = 5

MIN_STEPS = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model, stored as sorted hash buckets and their non-zero weights."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _places(self) -> np.ndarray:
        """Lookup table from hash bucket to 1-based weight index, or 0 if it has no weight."""
        lookup = np.zeros(1 << BUCKET_BITS, np.min_scalar_type(len(self.buckets)))
        lookup[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return lookup

    def score(self, texts: pa.Array) -> np.ndarray:
        margins = np.full(len(texts), self.bias)
        for doc_indices, buckets, value in _extract_features(texts):
            positions = self._places.take(buckets)
            hits = np.flatnonzero(positions)
            keys, values = _compute_feature_values(
                doc_indices[hits] << 32 | positions[hits] - 1, value
            )
            contributions = values * self.weights[keys & 0xFFFFFFFF]
            margins += np.bincount(keys >> 32, contributions, len(texts))
        return 1 / (1 + np.exp(-np.clip(margins, -35, 35)))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a `score` column with each document's toxicity probability, without a shuffle.

    Null or empty text has no features, so its score depends only on the bias.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(
        docs,
        text,
        "score double",
        lambda chunk: [broadcast_model.value.score(chunk)],
        keep,
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, preserving all columns.

    Rows with null or empty text are always kept, regardless of the model's bias.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    positional = docs.toDF(*(f"_{index}" for index in range(len(docs.columns))))
    text_column = f"_{docs.columns.index(text)}"
    scored = add_columns(
        positional,
        text_column,
        "score double",
        lambda chunk: [broadcast_model.value.score(chunk)],
    )
    is_empty = coalesce(col(text_column) == "", lit(True))
    return (
        scored.filter(is_empty | (col("score") < threshold))
        .drop("score")
        .toDF(*docs.columns)
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 12_000,
    max_bytes: int = 48 << 20,
    learning_rate: float = 0.5,
    l1: float = 0.03,
    l2: float = 0.01,
) -> ToxicityModel:
    """Train on a sample capped at `max_rows` and `max_bytes`, with half of each limit per class.

    `labels` holds the id and a 0/1 label. Rows with a null in either are ignored, and an id with
    conflicting labels is treated as toxic. The bias is not regularised, and is corrected for the
    true class priors. `l1` and `l2` are penalties per epoch; `l1` is scaled by the square root of
    the sample size, because the noise it suppresses grows at that rate.
    With only one class, the model is a constant favouring that class; with none, a constant below 0.5.
    """
    ids = column(id_column).alias("id")
    sample = sample_labelled(
        docs.select(ids, column(text).cast("string").alias("text")),
        labels.groupBy(ids).agg(bool_or(column(label).cast("int") != 0).alias("label")),
        max_rows=max_rows,
        max_bytes=max_bytes,
    )
    n_toxic = sample.labels.count(True)
    n_clean = sample.labels.count(False)
    if not n_toxic or not n_clean:
        odds = (n_toxic + 1) / (n_clean + 1) if n_toxic else 1 / (n_clean + 2)
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), math.log(odds))
    penalties = l1 * math.sqrt(n_toxic + n_clean), l2
    buckets, weights, bias = _fit_ftrl(sample, learning_rate, *penalties)
    sample_odds = n_toxic / n_clean
    population_odds = sample.population[True] / sample.population[False]
    return ToxicityModel(
        buckets, weights, bias + math.log(population_odds / sample_odds)
    )


def _fit_ftrl(
    sample: Sample, learning_rate: float, l1: float, l2: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run several epochs of FTRL-proximal and return the non-zero buckets, weights and bias.

    Features are several times larger than the text, so they are recomputed in chunks each epoch.
    """
    bias_bucket = 1 << BUCKET_BITS
    z_sums, grad_sq_sums = np.zeros((2, bias_bucket + 1), np.float32)
    n_epochs = min(max(math.ceil(MIN_STEPS / len(sample.labels)), 2), 30)

    def compute_weights(
        z: np.ndarray, grad_norm: np.ndarray, penalty_scale: float
    ) -> np.ndarray:
        """Compute weights from the FTRL accumulators. The last element is the bias."""
        thresholded = np.clip(z, -l1 * penalty_scale, l1 * penalty_scale) - z
        weights = thresholded / ((1 + grad_norm) / learning_rate + l2 * penalty_scale)
        weights[-1] = -z[-1] * learning_rate / (1 + grad_norm[-1])
        return weights

    for epoch in range(n_epochs):
        for buckets, values, label in _iter_training_examples(sample):
            buckets = np.append(buckets, bias_bucket)
            values = np.append(values, np.float32(1))
            z, grad_sq_sum = z_sums.take(buckets), grad_sq_sums.take(buckets)
            grad_norm = np.sqrt(grad_sq_sum)
            weights = compute_weights(z, grad_norm, epoch + 1)
            margin = min(max(float(weights @ values), -35), 35)
            gradient = (1 / (1 + math.exp(-margin)) - label) * values
            grad_sq_sum += gradient * gradient
            z_sums[buckets] = (
                z
                + gradient
                - (np.sqrt(grad_sq_sum) - grad_norm) / learning_rate * weights
            )
            grad_sq_sums[buckets] = grad_sq_sum
    buckets = np.append(
        np.flatnonzero(np.abs(z_sums[:-1]) > l1 * n_epochs), bias_bucket
    )
    weights = compute_weights(
        z_sums[buckets], np.sqrt(grad_sq_sums[buckets]), n_epochs
    ).astype(np.float64)
    return buckets[:-1].astype(np.int32), weights[:-1], float(weights[-1])


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield, per feature type, each occurrence's document index and bucket, and the base value."""
    raw_tokens = split_words(texts)
    subtokens = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(raw_tokens.distinct), r"[^\pL\pM\pN]+", " "
        )
    )
    sizes = np.diff(subtokens.bounds)[raw_tokens.codes]
    starts = prefix_sums(sizes)
    positions = np.repeat(
        subtokens.bounds[raw_tokens.codes] - starts[:-1], sizes
    ) + np.arange(starts[-1])
    codes = subtokens.codes[positions]
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(starts[raw_tokens.bounds]))

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes * MIX_MULTIPLIER_1 >> (64 - BUCKET_BITS)).astype(np.int32)

    stem_hashes = (
        hash_values(pc.utf8_slice_codeunits(subtokens.distinct, 0, STEM_LETTERS))
        + GOLDEN_RATIO_64
    )
    has_stem = (pc.utf8_length(subtokens.distinct).to_numpy() > STEM_LETTERS)[codes]
    yield doc_indices[has_stem], to_buckets(stem_hashes)[codes[has_stem]], 1.0
    word_hashes = hash_values(subtokens.distinct)[codes]
    for feature_type, offsets in enumerate(SKIP_GRAM_OFFSETS):
        span = max(offsets, default=0)
        count = max(len(word_hashes) - span, 0)
        hashes = word_hashes[:count] + np.uint64(feature_type)
        for offset in offsets:
            hashes = (hashes ^ hashes >> 29) * GOLDEN_RATIO_64 + word_hashes[
                offset : offset + count
            ]
        is_same_doc = doc_indices[:count] == doc_indices[span:]
        yield doc_indices[:count][is_same_doc], to_buckets(hashes[is_same_doc]), (
            COMBINATION_VALUE if span else 1.0
        )


def _compute_feature_values(
    occurrences: np.ndarray, value: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature keys and their values.

    Unigrams use sublinear term frequency, since repetition adds signal with diminishing returns.
    """
    keys, counts = np.unique(occurrences, return_counts=True)
    if value == COMBINATION_VALUE:
        return keys, np.full(len(keys), value, np.float32)
    return keys, 1 + np.log(counts, dtype=np.float32)


def _iter_training_examples(
    sample: Sample,
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield each document's unigram, n-gram and skip-gram buckets, their values, and its label."""
    for texts, labels in sample.chunks():
        features = list(_extract_features(texts))
        feature_groups = []
        for group_value in (1.0, COMBINATION_VALUE):
            pairs = [
                doc_indices << 32 | buckets
                for doc_indices, buckets, value in features
                if value == group_value
            ]
            keys, values = _compute_feature_values(np.concatenate(pairs), group_value)
            doc_bounds = np.searchsorted(keys >> 32, np.arange(1, len(texts)))
            feature_groups.append(
                zip(
                    np.split(keys & 0xFFFFFFFF, doc_bounds),
                    np.split(values, doc_bounds),
                )
            )
        for unigrams, ngrams, label in zip(*feature_groups, labels):
            buckets, values = map(np.concatenate, zip(unigrams, ngrams))
            yield buckets, values, label
