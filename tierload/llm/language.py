"""Language identification by averaged subword embeddings (Joulin et al., "Bag of tricks").

Each text is represented by the mean embedding of its hashed character n-grams, and a linear softmax
classifier maps that mean to probabilities. A held-out set is used to calibrate the probabilities
and to choose the threshold below which a prediction is rejected.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tierload.functions.columns import column
from tierload.llm.pieces import to_list, prefix_sums
from tierload.llm.runtime import add_columns
from tierload.llm.sampling import sample_labelled

UNDETERMINED = "und"

LONGEST_NGRAM = 4
BUCKET_BITS = 17
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
WINDOW_CHARS = 1 << 16

# Each text also contributes a snippet of up to this length, so the model learns short texts too.
SNIPPET_CHARS = 120
CALIBRATION_STRIDE = 8
MIN_STEPS = 16_000

NgramBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Hash bucket embeddings and softmax weights. Size is nearly independent of the language count.

    The mean over `n` n-grams is scaled by `sharpness * n / (n + softness)`, so that short texts
    get lower confidence than long ones.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    softness: float = 0.0
    reject_below: float = 0.0

    def probabilities(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        scale = self.sharpness / np.maximum(counts + self.softness, 1)
        return _softmax(sums @ self.output * scale[:, None])

    def predict(self, texts: pa.Array) -> list:
        if not self.languages:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            ]
        letters, offsets = _encode_letters(texts)
        sums = np.zeros((len(texts), len(self.output)))
        counts = np.zeros(len(texts))
        for start in range(0, offsets[-1], WINDOW_CHARS):
            end = min(start + WINDOW_CHARS, offsets[-1])
            buckets = _hash_ngrams(letters[start : end + LONGEST_NGRAM - 1])
            first = np.searchsorted(offsets, start, "right") - 1
            last = np.searchsorted(offsets, end)
            text_starts = np.maximum(offsets[first:last] - start, 0)
            vectors = sum(self.embeddings.take(row, axis=0) for row in buckets)
            sums[first:last] += np.add.reduceat(vectors, text_starts, dtype=np.float64)
            counts[first:last] += np.add.reduceat(
                np.count_nonzero(buckets, axis=0), text_starts
            )
        probs = self.probabilities(sums, counts)
        scores = np.where(counts > 0, probs.max(axis=1), 0.0)
        class_indices = np.where(counts > 0, probs.argmax(axis=1), len(self.languages))
        predictions = pa.array([*self.languages, UNDETERMINED]).take(class_indices)
        return [predictions, scores, (counts == 0) | (scores < self.reject_below)]


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the predicted language `lang_pred`, its calibrated `score` and a `rejected` flag.

    Texts that are null or contain no letters are labelled `und`, scored 0 and rejected, as are all
    texts if the model had no training data. Ties go to the language that sorts first. No shuffle
    is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    fields = "lang_pred string, score double, rejected boolean"
    return add_columns(
        docs, text, fields, lambda chunk: broadcast_model.value.predict(chunk), keep
    )


def train_language_model(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    max_rows: int = 6_000,
    max_bytes: int = 24 << 20,
    dimensions: int = 16,
    precision: float = 0.99,
) -> LanguageModel:
    """Train on a language-balanced sample of at most `max_rows` texts and `max_bytes` in total.

    Rows with no id, no language or no letters are skipped. The rejection threshold is the lowest
    at which the accepted calibration texts reach `precision`. The id is only used for sampling.
    """
    ids = column(id_column).alias("id")
    sample = sample_labelled(
        docs.select(ids, column(text).cast("string").alias("text")),
        docs.select(ids, column(language).cast("string").alias("label")),
        max_rows=max_rows,
        max_bytes=max_bytes,
    )
    languages = tuple(sorted(set(sample.labels)))
    random = np.random.default_rng(0)
    training, calibration = [], []
    rows = (
        (texts[row : row + 1], label)
        for texts, labels in sample.chunks()
        for row, label in enumerate(labels)
    )
    for index, (row_text, label) in enumerate(rows):
        letters, _ = _encode_letters(row_text)
        start = random.integers(max(len(letters) - SNIPPET_CHARS, 1))
        snippet = np.pad(
            letters[start : start + random.integers(4, SNIPPET_CHARS)], LONGEST_NGRAM
        )
        split = (
            calibration
            if index % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
            else training
        )
        split += [
            (bag, languages.index(label))
            for bag in map(_build_ngram_bag, (letters, snippet))
            if bag
        ]
    if not training:
        return LanguageModel((), np.zeros((0, 0)), np.zeros((0, 0)))
    model = LanguageModel(
        languages, *_fit_sgd(training, len(languages), dimensions, random)
    )
    return _calibrate(model, calibration, precision) if calibration else model


def _fit_sgd(
    examples: list[tuple[NgramBag, int]],
    n_classes: int,
    dimensions: int,
    random: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the embeddings and softmax weights using SGD with a linearly decaying learning rate.

    Embedding updates are normalised so that they shift a text's mean embedding by the same amount
    regardless of its length.
    """
    embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    output = random.normal(0, dimensions**-0.5, (dimensions, n_classes)).astype(
        np.float32
    )
    epochs = min(max(math.ceil(MIN_STEPS / len(examples)), 2), 20)
    order = np.concatenate([random.permutation(len(examples)) for _ in range(epochs)])
    for step, index in enumerate(order.tolist()):
        (buckets, counts), label = examples[index]
        learning_rate = 1 - step / len(order)
        weights = counts / counts.sum()
        vectors = embeddings.take(buckets, axis=0)
        mean = weights @ vectors
        error = _softmax(mean @ output)
        error[label] -= 1
        vectors -= np.outer(
            weights * (0.5 * learning_rate / (weights @ weights)), output @ error
        )
        embeddings[buckets] = vectors
        output -= 0.01 * learning_rate * np.outer(mean, error)
    if n_classes < dimensions:
        # Project to an equivalent model with fewer dimensions, which is faster to sum.
        return embeddings @ output, np.eye(n_classes)
    return embeddings, output


def _calibrate(
    model: LanguageModel, examples: list[tuple[NgramBag, int]], precision: float
) -> LanguageModel:
    sums = np.array(
        [counts @ model.embeddings[buckets] for (buckets, counts), _ in examples]
    )
    sizes = np.array([counts.sum() for (_, counts), _ in examples], float)
    labels = np.array([label for _, label in examples])
    # Label smoothing keeps the scale finite when no text is misclassified.
    epsilon = 1 / (len(labels) + 2)
    targets = np.eye(len(model.languages))[labels] * (1 - epsilon) + epsilon / len(
        model.languages
    )

    def cross_entropy(candidate: LanguageModel) -> float:
        return -(targets * np.log(candidate.probabilities(sums, sizes) + 1e-300)).sum()

    grid = itertools.product(
        np.geomspace(0.25, 16, 25), [0, 5, 10, 20, 40, 80, 160, 320]
    )
    model = min(
        (replace(model, sharpness=a, softness=b) for a, b in grid), key=cross_entropy
    )
    probs = model.probabilities(sums, sizes)
    order = np.argsort(-probs.max(axis=1))
    n_correct = np.cumsum(probs.argmax(axis=1)[order] == labels[order])
    valid_cutoffs = np.flatnonzero(
        n_correct >= precision * np.arange(1, len(order) + 1)
    )
    threshold = (
        probs.max(axis=1)[order[valid_cutoffs[-1]]] if len(valid_cutoffs) else 1.0
    )
    return replace(model, reject_below=float(threshold))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@cache
def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lower-case code points (0 for non-letters) and the text offsets."""
    padding = " " * LONGEST_NGRAM
    padded = [f" {text}{padding}" for text in to_list(pc.utf8_lower(texts))]
    code_points = np.frombuffer(
        "".join([*padded, padding]).encode("utf-32-le"), np.uint32
    )
    return code_points * _build_letter_mask().take(code_points), prefix_sums(
        np.array(list(map(len, padded)))
    )


def _hash_ngrams(letters: np.ndarray) -> np.ndarray:
    """Return a matrix whose row `n - 1` holds each position's n-gram bucket, or 0 if it has none.

    N-grams never span words, but may include the separators before and after a word.
    """
    n_positions = len(letters) - LONGEST_NGRAM + 1
    is_letter = letters != 0
    buckets = np.empty((LONGEST_NGRAM, n_positions), np.uint32)
    hashes = np.ones(n_positions, np.uint32)
    is_valid = is_letter[:n_positions]
    for offset in range(LONGEST_NGRAM):
        hashes = (
            (hashes ^ hashes >> 15) + letters[offset : offset + n_positions]
        ) * HASH_MULTIPLIER
        if offset == 1:
            is_valid = is_valid | is_letter[1 : n_positions + 1]
        elif offset > 1:
            is_valid = is_valid & is_letter[offset - 1 : offset - 1 + n_positions]
        buckets[offset] = np.maximum(hashes >> (32 - BUCKET_BITS), 1) * is_valid
    return buckets


def _build_ngram_bag(letters: np.ndarray) -> NgramBag | None:
    buckets = _hash_ngrams(letters)
    buckets, counts = np.unique(buckets[buckets != 0], return_counts=True)
    return (
        (buckets.astype(np.int32), counts.astype(np.float32)) if len(buckets) else None
    )
