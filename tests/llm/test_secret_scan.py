"""Tests for secret detection and redaction. All credentials are synthetic."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_docs_df,
    generate_text,
)
from tests.support import create_df
from tierload.llm import char_cnn, secret_scan

HEX = "0123456789abcdef"
LETTERS_AND_DIGITS = string.ascii_letters + string.digits
CODE_IDENTIFIERS = (
    "getElementById XMLHttpRequest ArrayIndexOutOfBoundsException requestAnimationFrame "
    "utf8_general_ci x86_64-linux-gnu IMG_20240131_1200.jpg annual-report-2023.pdf "
    "docs/guide/chapter12 MAX_RETRY_COUNT_10 2024-01-31T12 PostgreSQL-15.4 useMemoCallback "
    "ISBN-978-3-16-148410-0 en/wiki/World_War_2 com.example.MainActivity sha256Checksum "
    "convertToBase64String 550e8400-e29b-41d4-a716-446655440000 McDonaldsRestaurant"
).split()


def key(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def spans_by_plain_rules(text, whole_matches=False):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"({keywords})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    matches = [
        (match.start(0 if whole_matches else group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, flags, group, min_length) in enumerate(
            [
                ("assign", assignment_pattern, re.I | re.A, 2, 8),
                ("access", "AKIA[A-Z0-9]+", 0, 0, 16),
                ("hex", "[0-9a-f]+", 0, 0, 32),
            ]
        )
        for match in re.finditer(pattern, text or "", flags)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def spans(spark, texts, model):
    findings_per_doc = collect_ordered_by_id(
        secret_scan.scan_secrets(create_docs_df(spark, texts), model), "findings"
    )
    return [
        [tuple(finding)[:3] for finding in findings] for findings in findings_per_doc
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f'{generate_text(n, 9)} token = "{key(n, HEX, 40)}" {generate_text(-n, 9)} {key(n, string.digits, 16)} ok'
        for n in range(120)
    ]
    return secret_scan.train_secret_model(
        secret_scan.label_by_rules(create_docs_df(spark, texts))
    )


def test_rule_findings_are_identical_with_and_without_model(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        f"é👩 API_KEY': '{'a' * 32}' and AKIA{'Z' * 12} but not AKIA{'Z' * 11}, {'f' * 31}",
        "token=abc password :  hunter2hunter2 secret=x=token=longenough",
        "toKen=notanasciikeyword passwd=\nonthenextline",
        f"{generate_text(1, 100_000)} {key(1, HEX, 5_000)}",
    ]
    expected = list(map(spans_by_plain_rules, texts))
    assert spans(spark, texts, None) == expected
    with_model = spans(spark, texts, model)
    assert [
        [span for span in doc_spans if span[0] != "model"] for doc_spans in with_model
    ] == expected


def test_model_detects_keys_missed_by_rules_and_ignores_identifiers(spark, model):
    alphabet = string.ascii_letters + string.digits
    key_texts = [
        f"{generate_text(n, 8)} {key(n, alphabet, 36)} {generate_text(n + 1, 8)}"
        for n in range(500, 600)
    ]
    identifier_texts = [
        f"{generate_text(n, 8)} {value} {generate_text(n + 1, 8)}"
        for n in range(600, 650)
        for value in (
            generate_text(n, 3).replace(" ", "_") + "_2024",
            key(n, string.digits, 16),
        )
    ]
    actual = spans(spark, key_texts + identifier_texts, model)
    assert (
        sum(
            len(doc_spans) == 1 and doc_spans[0][2] - doc_spans[0][1] == 36
            for doc_spans in actual[:100]
        )
        >= 90
    )
    assert sum(map(len, actual[100:])) <= 2


def test_redaction_masks_each_secret_once_and_changes_nothing_else(spark, model):
    texts = [None, "", "plain words", f"é token = '{key(1, HEX, 40)}', AKIA{'Z' * 16}."]
    input_df = create_docs_df(spark, texts).withColumn("masked", lit("own"))
    redacted_df = secret_scan.redact_secrets(input_df, model)
    expected = [*texts[:3], "é token = '[SECRET]', [SECRET]."]
    assert collect_ordered_by_id(redacted_df, "text", "masked") == [
        (text, "own") for text in expected
    ]


def test_model_trains_without_valid_findings(spark):
    rows = [(None, "value", None, True)] * 9 + [
        ("a", None, "b", True),
        ("a", "v", "b", None),
    ]
    schema = "before string, value string, after string, is_secret boolean"
    examples = [
        ("use ", value, " here")
        for value in (key(1, LETTERS_AND_DIGITS, 36), CODE_IDENTIFIERS[0])
    ]
    for findings_df in create_df(spark, schema, rows), secret_scan.label_by_rules(
        create_docs_df(spark, [])
    ):
        model = secret_scan.train_secret_model(findings_df)
        assert (model.score(examples) >= model.threshold).tolist() == [True, False]


def test_model_trained_on_scanned_corpus_detects_unknown_key_formats(spark):
    prefixes = ["ghp_", "sk_live_", "xoxb-1234-", "AIza", ""]
    keys = [
        prefixes[n % 5] + key(n, LETTERS_AND_DIGITS, 24 + n % 17) for n in range(200)
    ]
    assignments = [f'token = "{key(n, HEX, 40)}"' for n in range(200)]
    texts = [
        f"{generate_text(n, 8)} {value} {generate_text(-n, 8)}"
        for n, value in enumerate(keys + assignments + CODE_IDENTIFIERS * 10)
    ]
    model = secret_scan.train_secret_model(
        secret_scan.label_by_rules(create_docs_df(spark, texts))
    )
    actual = spans(spark, texts, model)
    flagged_values = (
        [text[start:end] for _, start, end in doc_spans]
        for text, doc_spans in zip(texts, actual)
    )
    true_positives = sum(
        values == [expected_key] for expected_key, values in zip(keys, flagged_values)
    )
    assert true_positives >= 180 and sum(map(len, actual[400:])) <= 4


def test_training_uses_all_findings_without_sampling(spark):
    rows = [("use ", key(n, LETTERS_AND_DIGITS, 30), " here", True) for n in range(300)]
    rows += [("see ", f"report_{n}.pdf", " there", False) for n in range(24_000)]
    findings_df = create_df(
        spark, "before string, value string, after string, is_secret boolean", rows
    )
    value_hash = xxhash64("value")
    sorted_negatives_df = findings_df.filter("NOT is_secret").orderBy(value_hash.desc())
    is_held_out = pmod(value_hash, lit(secret_scan.HOLDOUT_MODULUS)) == 0
    holdout_value, train_value = (
        sorted_negatives_df.filter(condition).first().value
        for condition in (is_held_out, ~is_held_out)
    )
    full_model, model_without_holdout_row, model_without_train_row = (
        secret_scan.train_secret_model(input_df)
        for input_df in (
            findings_df,
            findings_df.filter(col("value") != holdout_value).repartition(3),
            findings_df.filter(col("value") != train_value),
        )
    )
    assert not np.array_equal(
        model_without_train_row.network.kernel, full_model.network.kernel
    )
    assert np.array_equal(
        model_without_holdout_row.network.kernel, full_model.network.kernel
    )
    assert model_without_holdout_row.intercept != full_model.intercept
    is_flagged = (
        full_model.score([row[:3] for row in rows[:600]]) >= full_model.threshold
    )
    assert is_flagged[:300].sum() >= 294 and not is_flagged[300:].any()


def test_gradients_agree_with_finite_differences():
    network = char_cnn.CharCNN.random(np.random.default_rng(1))
    network = char_cnn.CharCNN(
        *(parameter.astype(float) + 0.01 for parameter in network)
    )
    examples = [("some é", "Xy9", ""), ("", "aaaaaaa", " tail")]
    gradients = char_cnn._ForwardPass(network, examples).gradients(
        np.array([1.0, -2.0])
    )
    for parameter, gradient in zip(network, gradients):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline = network.logits(examples) @ [1, -2]
        parameter[index] += 1e-6
        numerical_gradient = (network.logits(examples) @ [1, -2] - baseline) / 1e-6
        assert numerical_gradient == pytest.approx(gradient[index], rel=1e-3)
    assert network.logits(examples[1:])[0] == pytest.approx(network.logits(examples)[1])
