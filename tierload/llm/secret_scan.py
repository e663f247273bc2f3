"""Detect secrets in text using regex rules and a character-level CNN.

Every token-like string is a candidate, which the model scores along with its surrounding context.
Rule matches are always reported. Other candidates are reported if their calibrated score reaches
a threshold chosen to meet the target recall on held-out secrets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, inline, left, lit, pmod, right, xxhash64

from tierload.functions.columns import column
from tierload.llm import char_cnn
from tierload.llm.char_cnn import Example, CharCNN
from tierload.llm.pieces import to_list
from tierload.llm.runtime import add_columns
from tierload.llm.secret_training import count_logits, fit_network
from tierload.storage import Staging

# Each rule is (kind, pattern, minimum length of the captured value).
RULES = (
    (
        "assign",
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        8,
    ),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    ("hex", re.compile(r"([0-9a-f]{32,})"), 32),
)
MODEL_KIND = "model"
KINDS = [*(kind for kind, _, _ in RULES), MODEL_KIND]

# Candidates are runs of token characters. Requiring a digit or inner capital excludes plain words.
TOKEN = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9+/_-]=*"
)
NON_WORD_PATTERN = re.compile(r"[0-9]|[a-z][A-Z]")

# Known benign strings: words and numbers joined by separators, as in identifiers and paths.
_BENIGN_SEGMENT = (
    r"(?>(?:[a-z]{1,20}+|[A-Z]{1,12}(?![a-z]))?[0-9]*+(?:[A-Z][a-z]{2,20}+[0-9]*+)*+)"
)
BENIGN_PATTERN = re.compile(rf"{_BENIGN_SEGMENT}(?:[-+_./]{_BENIGN_SEGMENT})*+")

# Texts that do not match this prefilter cannot contain a finding or a candidate.
PREFILTER_PATTERN = r"[0-9]|[a-z][A-Z]|[a-f]{32}|AKIA|(?i:passw|secret|token|api_?key)"

CONTEXT_CHARS = 24
SLICE_CHARS = 256
HOLDOUT_MODULUS = 4

FINDINGS_SCHEMA = "findings array<struct<kind: string, start: int, end: int, score: double, match_start: int>>"


@dataclass(frozen=True)
class SecretModel:
    network: CharCNN
    slope: float
    intercept: float
    threshold: float

    def score(self, examples: Sequence[Example]) -> np.ndarray:
        return char_cnn.sigmoid(
            self.slope * self.network.logits(examples) + self.intercept
        )


def scan_secrets(
    docs_df: DataFrame,
    model: SecretModel | None,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a `findings` column with each secret's `kind`, `start`, `end`, `score` and `match_start`.

    Offsets are in code points, and `end` is exclusive. Findings are sorted by start, then in `KINDS`
    order; findings of different kinds may overlap. For assignments, the span covers the value and
    `match_start` points to the keyword; for other kinds, `match_start` equals `start`.
    Null or empty texts have no findings. Without a model, only the rules apply and scores are null.
    No shuffle is needed.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    return add_columns(
        docs_df,
        text,
        FINDINGS_SCHEMA,
        lambda chunk: [_detect_secrets(chunk, broadcast_model.value)],
        keep,
    )


def redact_secrets(
    docs_df: DataFrame,
    model: SecretModel | None,
    *,
    text: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each finding in the `text` column with `mask`, merging overlapping findings.

    All other rows and columns are unchanged, including null texts.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def redact_chunk(chunk: pa.Array) -> list:
        detections = zip(chunk, _detect_secrets(chunk, broadcast_model.value))
        return [
            [
                _mask_findings(original.as_py(), spans, mask) if spans else None
                for original, spans in detections
            ]
        ]

    temp_names = [f"_{i}" for i in range(len(docs_df.columns))]
    source = temp_names[docs_df.columns.index(text)]
    masked_df = add_columns(
        docs_df.toDF(*temp_names), source, "masked string", redact_chunk
    )
    masked_df = masked_df.withColumn(source, coalesce("masked", source))
    return masked_df.select(temp_names).toDF(*docs_df.columns)


def label_by_rules(docs_df: DataFrame, *, text: str = "text") -> DataFrame:
    """Return every candidate as `before`, `value`, `after` and a rule-based `is_secret` label.

    These are weak labels for an unreviewed corpus. The model is meant to catch what the rules miss,
    so candidates that match no rule get a null label unless they are clearly benign.
    """

    def get_weak_label(value: str, kind: str) -> bool | None:
        return (
            True
            if kind != MODEL_KIND
            else False if BENIGN_PATTERN.fullmatch(value) else None
        )

    def label_chunk(chunk: pa.Array) -> list:
        labelled = [[] for _ in range(len(chunk))]
        for row_index, content, spans in _find_candidates(chunk):
            labelled[row_index] = [
                (*example, get_weak_label(content[start:end], kind))
                for start, end, kind, _ in spans
                for example in _build_examples(content, start, end)
            ]
        return [labelled]

    fields = "found array<struct<before: string, value: string, after: string, is_secret: boolean>>"
    return add_columns(docs_df, text, fields, label_chunk, keep=[]).select(
        inline("found")
    )


def train_secret_model(findings_df: DataFrame, *, recall: float = 0.98) -> SecretModel:
    """Train and calibrate a model on all findings, given in the `label_by_rules` output schema.

    A quarter of the values are held out, and all of their findings are used for calibration. The
    threshold is lowered from 0.5 as needed to reach the target `recall` on the holdout set. Rows
    with a null label or value are dropped, and duplicates count once. Both classes are augmented
    with synthetic examples, so even an empty input produces a model.
    """
    feature_columns = [
        right(coalesce("before", lit("")), lit(CONTEXT_CHARS)).alias("before"),
        left("value", lit(SLICE_CHARS)).alias("value"),
        left(coalesce("after", lit("")), lit(CONTEXT_CHARS)).alias("after"),
    ]
    examples_df = findings_df.select(
        *feature_columns, column("is_secret").cast("boolean")
    ).dropna()
    is_holdout = pmod(xxhash64("value"), lit(HOLDOUT_MODULUS)) == 0
    with Staging(findings_df.sparkSession) as staging:
        examples_df = staging.keep(examples_df.distinct())
        network = fit_network(examples_df.filter(~is_holdout))
        logits, is_secret, counts = count_logits(
            examples_df.filter(is_holdout), network
        )

    slope, intercept = char_cnn.fit_platt(logits, is_secret, counts)
    true_positives = np.cumsum(counts[is_secret])
    cutoff_logit = logits[is_secret][
        true_positives.searchsorted(math.ceil(recall * true_positives[-1]))
    ]
    threshold = char_cnn.sigmoid(slope * cutoff_logit + intercept)
    return SecretModel(network, slope, intercept, min(float(threshold), 0.5))


def _find_candidates(
    texts: pa.Array,
) -> Iterator[tuple[int, str, list[tuple[int, int, str, int]]]]:
    """Yield (row index, text, spans) for each text that contains candidates.

    Each span is (start, end, kind, match_start).
    """
    row_indices = np.flatnonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN).to_numpy(False)
    )
    for row_index, content in zip(
        row_indices.tolist(), to_list(texts.take(row_indices))
    ):
        spans = [
            (*match.span(1), kind, match.start())
            for kind, pattern, min_length in RULES
            for match in pattern.finditer(content)
            if len(match[1]) >= min_length
        ]
        covered_by_rule = bytearray(len(content))
        for start, end, *_ in spans:
            covered_by_rule[start:end] = b"\1" * (end - start)
        spans += [
            (*match.span(), MODEL_KIND, match.start())
            for match in TOKEN.finditer(content)
            if NON_WORD_PATTERN.search(match[0])
            and covered_by_rule.find(1, *match.span()) < 0
        ]
        if spans:
            yield row_index, content, sorted(
                spans, key=lambda span: (span[0], KINDS.index(span[2]))
            )


def _build_examples(content: str, start: int, end: int) -> list[Example]:
    """Build (before, value, after) examples for a candidate, splitting long values into slices."""
    bounds = (
        np.linspace(start, end, math.ceil((end - start) / SLICE_CHARS) + 1)
        .astype(int)
        .tolist()
    )
    return [
        (
            content[max(lo - CONTEXT_CHARS, 0) : lo],
            content[lo:hi],
            content[hi : hi + CONTEXT_CHARS],
        )
        for lo, hi in zip(bounds, bounds[1:])
    ]


def _detect_secrets(texts: pa.Array, model: SecretModel | None) -> list[list[tuple]]:
    spans, examples, example_offsets = [], [], []
    for row_index, content, candidates in _find_candidates(texts):
        for start, end, kind, match_start in candidates:
            spans.append((row_index, kind, start, end, match_start))
            example_offsets.append(len(examples))
            examples += _build_examples(content, start, end)
    scores = [None] * len(spans)
    if model and spans:
        scores = np.maximum.reduceat(model.score(examples), example_offsets).tolist()
    findings = [[] for _ in range(len(texts))]
    for (row_index, kind, start, end, match_start), score in zip(spans, scores):
        if kind != MODEL_KIND or model and score >= model.threshold:
            findings[row_index].append((kind, start, end, score, match_start))
    return findings


def _mask_findings(content: str, findings: list[tuple], mask: str) -> str:
    parts, position = [], 0
    for _, start, end, *_ in findings:
        if start >= position:
            parts += [content[position:start], mask]
        position = max(position, end)
    return "".join([*parts, content[position:]])
