"""A small character-level CNN that classifies a string given its left and right context.

Characters pass through an embedding, a convolution and a ReLU. The features are mean- and
max-pooled over each of the three segments, and a linear layer maps the result to a single logit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# One id per ASCII character, with NUL as padding; all non-ASCII characters share the last id.
VOCAB_SIZE = 129
EMBEDDING_DIM = 12
KERNEL_SIZE = 4
NUM_FILTERS = 32
NUM_SEGMENTS = 3

BATCH_SIZE = 48
MIN_STEPS = 400
LEARNING_RATE = 0.01
MOMENTUM, VARIANCE_MOMENTUM = 0.9, 0.999
WEIGHT_DECAY = 1e-4

# (left context, string to classify, right context)
Example = tuple[str, str, str]


class CharCNN(NamedTuple):
    embeddings: np.ndarray
    kernel: np.ndarray
    offsets: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> CharCNN:
        shapes = (
            (VOCAB_SIZE, EMBEDDING_DIM),
            (KERNEL_SIZE * EMBEDDING_DIM, NUM_FILTERS),
            NUM_FILTERS,
            2 * NUM_SEGMENTS * NUM_FILTERS,
            1,
        )
        stddevs = 0.5, (KERNEL_SIZE * EMBEDDING_DIM) ** -0.5, 0, 0.05, 0
        params = (
            rng.normal(0, stddev, shape) for stddev, shape in zip(stddevs, shapes)
        )
        return cls(*(param.astype(np.float32) for param in params))

    def flattened(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def with_values(self, values: np.ndarray) -> CharCNN:
        """Return a model of the same shape, copying parameters from a `flattened` vector."""
        parts = np.split(
            values.astype(np.float32), np.cumsum([param.size for param in self])[:-1]
        )
        return CharCNN(*(part.reshape(param.shape) for part, param in zip(parts, self)))

    def logits(self, examples: Sequence[Example]) -> np.ndarray:
        starts = range(0, len(examples), 4 * BATCH_SIZE)
        passes = (
            _ForwardPass(self, examples[start : start + 4 * BATCH_SIZE])
            for start in starts
        )
        return np.concatenate([np.zeros(0), *(forward.logits for forward in passes)])


class _ForwardPass:
    """A forward pass that stores the activations needed for backpropagation.

    The segments of all examples are concatenated to avoid truncating them to a fixed length.
    Padding prevents a convolution window from spanning two segments.
    """

    def __init__(self, model: CharCNN, examples: Sequence[Example]) -> None:
        padding = "\0" * (KERNEL_SIZE - 1)
        segments = [padding + segment for example in examples for segment in example]
        code_points = np.frombuffer(
            "".join([*segments, padding]).encode("utf-32-le"), np.uint32
        )
        self.network = model
        self.sizes = np.array([len(segment) for segment in segments])
        self.windows = np.lib.stride_tricks.sliding_window_view(
            np.minimum(code_points, 128), KERNEL_SIZE
        )
        self.inputs = model.embeddings.take(self.windows, axis=0).reshape(
            len(self.windows), -1
        )
        self.features = np.maximum(self.inputs @ model.kernel + model.offsets, 0)
        starts = np.cumsum(self.sizes) - self.sizes
        self.peaks = np.maximum.reduceat(self.features, starts)
        means = np.add.reduceat(self.features, starts) / self.sizes[:, None].astype(
            np.float32
        )
        self.pools = np.hstack([means, self.peaks]).reshape(len(examples), -1)
        self.logits = self.pools @ model.output + model.bias

    def gradients(self, d_logits: np.ndarray) -> CharCNN:
        """Backpropagate the logit gradients and return the gradient of each parameter."""
        d_pools = np.outer(d_logits, self.network.output).reshape(
            len(self.sizes), 2, NUM_FILTERS
        )
        d_mean = np.repeat(
            d_pools[:, 0] / self.sizes[:, None].astype(np.float32), self.sizes, 0
        )
        is_max = self.features == np.repeat(self.peaks, self.sizes, 0)
        tie_counts = np.add.reduceat(
            is_max, np.cumsum(self.sizes) - self.sizes, dtype=np.float32
        )
        d_max = np.repeat(d_pools[:, 1] / tie_counts, self.sizes, 0) * is_max
        d_conv = (d_mean + d_max) * (self.features > 0)
        d_inputs = (d_conv @ self.network.kernel.T).reshape(-1, EMBEDDING_DIM)
        char_ids = self.windows.ravel()
        d_embed = np.stack(
            [np.bincount(char_ids, grad, VOCAB_SIZE) for grad in d_inputs.T], axis=1
        )
        return CharCNN(
            d_embed,
            self.inputs.T @ d_conv,
            d_conv.sum(axis=0),
            d_logits @ self.pools,
            d_logits.sum(keepdims=True),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train(
    model: CharCNN,
    positives: list[Example],
    negatives: list[Example],
    rng: np.random.Generator,
    round_index: int,
    n_rounds: int,
) -> CharCNN:
    """Train a copy of `model` for one round and return it.

    Uses Adam to minimize logistic loss on class-balanced batches, sampling every example at least
    once. The learning rate decays linearly to zero over `n_rounds`.
    """
    model = model.with_values(model.flattened())
    moments = [np.zeros((2, *param.shape)) for param in model]
    classes = (positives, negatives)
    per_class = BATCH_SIZE // 2
    targets = np.repeat(np.float32([1, 0]), per_class)
    steps = math.ceil(
        max(MIN_STEPS / n_rounds, *(len(examples) / per_class for examples in classes))
    )
    shuffled = [
        np.resize(rng.permutation(len(examples)), (steps, per_class))
        for examples in classes
    ]
    for step, batch_indices in enumerate(zip(*shuffled), 1):
        batch = [
            examples[i]
            for examples, indices in zip(classes, batch_indices)
            for i in indices
        ]
        forward = _ForwardPass(model, batch)
        gradients = forward.gradients((sigmoid(forward.logits) - targets) / BATCH_SIZE)
        progress = (round_index + step / (steps + 1)) / n_rounds
        step_size = (
            LEARNING_RATE * (1 - progress) * (1 - VARIANCE_MOMENTUM**step) ** 0.5
        )
        for param, gradient, (mean, variance) in zip(model, gradients, moments):
            gradient = gradient + WEIGHT_DECAY * param
            mean += (1 - MOMENTUM) * (gradient - mean)
            variance += (1 - VARIANCE_MOMENTUM) * (gradient**2 - variance)
            param -= (
                step_size * mean / (1 - MOMENTUM**step) / (np.sqrt(variance) + 1e-8)
            )
    return model


def fit_platt(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept that calibrate the logits.

    `counts` is the number of examples per logit. Both classes are weighted equally, as in training.
    """
    n_positive = counts[labels].sum()
    n_negative = counts[~labels].sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    weights = counts / np.where(labels, n_positive, n_negative) * counts.sum() / 2
    inputs = np.stack([logits, np.ones(len(logits))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (weights * probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(
            hessian, inputs.T @ (weights * (probs - targets))
        )
    return float(coefficients[0]), float(coefficients[1])
