"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import itertools
import random

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_docs_df,
    generate_text,
    words,
)
from tests.support import to_multiset, create_df
from tierload.llm import decontamination

QUESTION_TEMPLATE = (
    "When {a} drove {n} {unit} to the market, {b} drove {m} {unit} further than that. "
    "How much further did {c} drive than {d} on the way home?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    a="Ada", b="Ben", c="Ben", d="Ada", n=12, m="3.5", unit="miles"
)
PASSAGE = generate_text(1, 60)
CHINESE = "中国的首都是哪里，它有多少人口？"
ARITHMETIC_TEMPLATE = (
    "add {} {} {} {} subtract {} {} {} {} double {} {} {} {} halve {} {} {} {}"
)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_QUESTION),
    (1, BENCHMARK_QUESTION),
    (2, PASSAGE),
    (3, "name the largest ocean here"),
    (4, "1 2 3 4 5 6 7 8 9 10"),
    (5, "too short"),
    (6, None),
    (7, "Who wrote Hamlet?"),
    (8, CHINESE),
    (9, ARITHMETIC_TEMPLATE.format(*range(20, 36))),
    (None, generate_text(2, 20)),
]


def wrap_in_filler_text(text):
    return f"{generate_text(7, 30)} {text} {generate_text(8, 30)}"


@pytest.fixture
def benchmark(spark):
    return create_df(
        spark,
        "item_id long, text string, words int",
        [(*item, 0) for item in BENCHMARK_ITEMS],
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_flags_only_verbatim_and_reparameterised_items(
    spark, benchmark, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", 0)
    consistent_params = dict(
        a="Omar", b="Lin", c="Lin", d="Omar", n="forty", m="1,200", unit="km"
    )
    inconsistent_params = dict(a="Omar", b="Lin", c="Kim", d="Eve", n=1, m=2, unit="km")
    tokens = PASSAGE.split()
    cases = [
        (wrap_in_filler_text(BENCHMARK_QUESTION), 1, False),
        (
            wrap_in_filler_text(BENCHMARK_QUESTION.upper().replace(" ", "!!\n ")),
            1,
            False,
        ),
        (wrap_in_filler_text(QUESTION_TEMPLATE.format(**consistent_params)), 1, True),
        (
            wrap_in_filler_text(QUESTION_TEMPLATE.format(**inconsistent_params)),
            None,
            False,
        ),
        (
            wrap_in_filler_text(" ".join(tokens[:30] + ["new", "words"] + tokens[31:])),
            2,
            False,
        ),
        (wrap_in_filler_text(" ".join(tokens[10:23])), 2, False),
        (wrap_in_filler_text(" ".join(tokens[10:22])), None, False),
        (f"{generate_text(9, 100_000)} Name the largest ocean here?", 3, False),
        (wrap_in_filler_text("1 2 3 4 5 6 7 8 9 10"), 4, False),
        (wrap_in_filler_text("9 8 7 6 5 4 3 2 1 0 too long"), None, False),
        (wrap_in_filler_text("too short"), 5, False),
        (wrap_in_filler_text("who wrote Hamlet"), 7, False),
        (wrap_in_filler_text("Ada wrote Ben"), None, False),
        (f"请回答{CHINESE}谢谢", 8, False),
        ("中国的首都很大", None, False),
        (wrap_in_filler_text(ARITHMETIC_TEMPLATE.format(*range(100, 116))), 9, True),
        (
            wrap_in_filler_text(ARITHMETIC_TEMPLATE.format(*range(100, 116))[:40]),
            None,
            False,
        ),
        (f"{PASSAGE} {BENCHMARK_QUESTION}", 1, False),
        *((text, None, False) for text in EDGE_CASE_TEXTS),
    ]
    flagged_df = decontamination.flag_contaminated(
        create_docs_df(spark, [c[0] for c in cases]), benchmark
    )
    expected = [
        (item_id is not None, item_id, is_reparameterised)
        for _, item_id, is_reparameterised in cases
    ]
    assert (
        collect_ordered_by_id(flagged_df, "contaminated", "item_id", "reparameterised")
        == expected
    )


def test_ignores_instruction_shared_by_all_items(spark, monkeypatch):
    instruction = generate_text(3, 15)
    passage_counts = []
    find_passages = decontamination._passages
    items = [(n, f"{instruction} {generate_text(100 + n, 10)}") for n in range(500)]
    texts = [
        f"{generate_text(n, 9)} {instruction} {generate_text(-n, 9)}"
        for n in range(100)
    ] + [items[7][1]]

    def spy_on_passages(*args):
        passage_counts.append(find_passages(*args).count())
        return find_passages(*args)

    monkeypatch.setattr(decontamination, "_passages", spy_on_passages)
    benchmark_df = create_df(spark, "item_id long, text string", items)
    matches_df = decontamination.find_benchmark_items(
        create_docs_df(spark, texts), benchmark_df
    )
    assert to_multiset(matches_df) == to_multiset(
        [(100, 7, 1.0, False)]
    ) and passage_counts[0] < len(texts)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    windows_df = spark.range(100_000).select(xxhash64("id").alias("key"), "id")
    filtered_df = decontamination._apply_bloom_filter(
        windows_df, windows_df.filter("id < 1000"), 1000
    )
    assert (
        filtered_df.filter("id < 1000").count() == 1000 and filtered_df.count() < 1100
    )


def brute_force_coverage(doc_tokens, item_tokens):
    """Return the item token positions covered by the document, checking every alignment."""

    def normalise_token(token):
        return "#number" if token.isdigit() else "#name" if token.istitle() else token

    def find_run_positions(predicate):
        runs = (
            list(run)
            for is_match, run in itertools.groupby(range(len(item_tokens)), predicate)
            if is_match
        )
        return [i for run in runs if len(run) >= 8 for i in run]

    padded_tokens = [""] * len(item_tokens) + doc_tokens + [""] * len(item_tokens)
    covered_positions = set()
    for offset in range(len(item_tokens) + len(doc_tokens)):
        window = padded_tokens[offset : offset + len(item_tokens)]
        matched_positions = find_run_positions(
            lambda i: normalise_token(window[i]) == normalise_token(item_tokens[i])
        )
        bindings = [
            (item_tokens[i], window[i])
            for i in matched_positions
            if normalise_token(item_tokens[i]) != item_tokens[i]
        ]
        reverse_name_bindings = {
            binding[::-1] for binding in bindings if binding[0].istitle()
        }
        num_conflicts = (
            len(set(bindings))
            - len(dict(bindings))
            + len(reverse_name_bindings)
            - len(dict(reverse_name_bindings))
        )
        is_consistent = num_conflicts <= 1 + len(bindings) / 20
        covered_positions.update(
            matched_positions
            if is_consistent
            else find_run_positions(lambda i: window[i] == item_tokens[i])
        )
    return covered_positions


def test_reparameterised_item_coverage_matches_brute_force(spark):
    rng = random.Random(0)
    names = ["Ada", "Ben", "Kim", "Lin", "Omar", "Eve"]
    items = [words(seed, 30) for seed in range(4)]
    for item_tokens in items:
        item_tokens[::3] = rng.choices([*names[:3], "5", "12"], k=10)
    tokenised_docs = []
    for seed in range(80):
        substitutions = dict(zip(names, rng.sample(names, 3))) | {"5": "7", "12": "90"}
        variant_tokens = [
            substitutions.get(token, token) for token in rng.choice(items)
        ]
        for _ in range(rng.randrange(6)):
            variant_tokens[3 * rng.randrange(10)] = rng.choice(names)
        tokenised_docs.append(
            words(100 + seed, seed % 5) + variant_tokens[rng.choice([0, 0, 4, 12]) :]
        )
    expected = [
        (doc_id, item_id, len(covered_positions) / 30)
        for (doc_id, doc_tokens), (item_id, item_tokens) in itertools.product(
            enumerate(tokenised_docs), enumerate(items)
        )
        if len(covered_positions := brute_force_coverage(doc_tokens, item_tokens)) >= 13
    ]
    benchmark_df = create_df(
        spark, "item_id long, text string", enumerate(map(" ".join, items))
    )
    matches_df = decontamination.find_benchmark_items(
        create_docs_df(spark, list(map(" ".join, tokenised_docs))), benchmark_df
    )
    assert (
        to_multiset(matches_df.drop("reparameterised")) == to_multiset(expected)
        and 20 < len(expected) < 75
    )


def test_preserves_clean_rows_and_extra_columns(spark, benchmark):
    rows = [
        (1, BENCHMARK_QUESTION),
        (1, BENCHMARK_QUESTION),
        (2, "clean"),
        (2, "clean"),
        (None, None),
        (3, generate_text(2, 20)),
    ]
    input_df = create_df(spark, DOCS_SCHEMA, rows).withColumns(
        {"id": lit(1), "item_id": lit("own")}
    )
    clean_df = decontamination.drop_contaminated(input_df, benchmark)
    assert to_multiset(clean_df) == to_multiset((*row, 1, "own") for row in rows[2:5])


def test_handles_empty_docs_or_benchmark(spark, benchmark):
    assert decontamination.flag_contaminated(
        create_docs_df(spark, []), benchmark
    ).isEmpty()
    assert (
        decontamination.drop_contaminated(
            create_docs_df(spark, [BENCHMARK_QUESTION]), benchmark.limit(0)
        ).count()
        == 1
    )
