import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_ordered_by_id,
    create_docs_df,
    generate_text,
    words,
)
from tests.llm.test_near_duplicates import (
    brute_force_components,
    make_dense_corpus,
    apply_random_edits,
)
from tests.support import to_multiset, create_df
from tierload.llm import combination_prefixes, runtime, shingle_frequencies, tiles
from tierload.llm.combination_prefixes import signatures
from tierload.llm.jaccard_join import jaccard_join


@pytest.mark.parametrize("percent, cramped", [(80, False), (85, True)])
def test_components_match_brute_force(spark, monkeypatch, percent, cramped):
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 12_000)
    if cramped:
        monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", -1)
        monkeypatch.setattr(shingle_frequencies, "HOT_REPEATS", 10)
        monkeypatch.setattr(shingle_frequencies, "MAX_HOT_SHINGLES", 300)
    loosely_similar_texts = [
        apply_random_edits(words(7, 200), seed, 3 + seed % 3)
        for seed in range(300, 400)
    ]
    texts = make_dense_corpus() + loosely_similar_texts
    result_df = jaccard_join(create_docs_df(spark, texts), similarity=percent / 100)
    expected = [row[:2] for row in brute_force_components(texts, percent)]
    assert collect_ordered_by_id(result_df, "n_shingles", "component_id") == expected


def test_handles_duplicate_and_null_ids_long_texts_and_column_collisions(spark):
    text = generate_text(1, 50)
    long_text = generate_text(2, 60_000)
    rows = [(5, text), (3, text.upper()), (3, "~"), (3, "~"), (None, text), (7, None)]
    rows += [(8, long_text), (9, f"{long_text} more")]
    colliding_cols = {name: lit(name) for name in ("id", "size", "component_id")}
    assert to_multiset(
        jaccard_join(create_df(spark, DOCS_SCHEMA, rows).withColumns(colliding_cols))
    ) == to_multiset(
        [(3, 46, 3), (5, 46, 3), (7, 0, 7), (8, 59_996, 8), (9, 59_997, 8)]
    )


def test_empty_input_returns_no_components(spark):
    result_df = jaccard_join(create_docs_df(spark, []))
    assert (
        result_df.columns == ["doc_id", "n_shingles", "component_id"]
        and result_df.isEmpty()
    )


@pytest.mark.parametrize("similarity", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
@pytest.mark.parametrize("size", [3, 18, 34, 70, 270])
def test_similar_sets_share_signature_within_size_bounds(monkeypatch, similarity, size):
    monkeypatch.setattr(combination_prefixes, "CLASS_FREQUENCIES", (4, 52))
    rng = random.Random(size)
    token_pool = [rng.getrandbits(63) for _ in range(2 * size)]
    token_sets = [
        set(rng.sample(token_pool[:size], size - rng.randint(0, size // 4)))
        | set(rng.sample(token_pool[size:], rng.randint(0, size // 8)))
        for _ in range(60)
    ]
    token_sets.append(token_sets[0])
    token_counts = Counter(itertools.chain(*token_sets))

    def compute_signatures(token_set):
        shared_tokens = [token for token in token_set if token_counts[token] > 1]
        if len(shared_tokens) < similarity * len(token_set):
            return {}
        frequencies = np.array([token_counts[token] for token in shared_tokens])
        return dict(
            zip(
                *signatures(
                    np.array(shared_tokens), frequencies, len(token_set), similarity
                )
            )
        )

    for (left, left_signatures), (right, right_signatures) in itertools.combinations(
        zip(token_sets, map(compute_signatures, token_sets)), 2
    ):
        if len(left & right) >= similarity * len(left | right):
            common_keys = left_signatures.keys() & right_signatures.keys()
            assert any(
                left_signatures[key] >= len(right)
                and right_signatures[key] >= len(left)
                for key in common_keys
            )


def test_token_combinations_reduce_candidate_pairs_for_frequent_tokens():
    rng = np.random.default_rng(0)
    token_pool = rng.integers(1 << 62, size=2_000)
    token_sets = [rng.choice(token_pool, 100, replace=False) for _ in range(60)]

    def count_candidate_pairs(frequency):
        key_sets = [
            set(signatures(tokens, np.full(100, frequency), 100, Fraction(4, 5))[0])
            for tokens in token_sets
        ]
        return sum(
            not left.isdisjoint(right)
            for left, right in itertools.combinations(key_sets, 2)
        )

    one_token_candidates, two_token_candidates, three_token_candidates = map(
        count_candidate_pairs, (2, *combination_prefixes.CLASS_FREQUENCIES)
    )
    assert one_token_candidates > 3 * two_token_candidates > 9 * three_token_candidates


def test_signature_count_is_linear_in_set_size():
    tokens = np.random.default_rng(0).integers(1 << 62, size=200_000)
    keys, _ = signatures(
        tokens, np.full(len(tokens), 10**6), len(tokens), Fraction(4, 5)
    )
    assert len(keys) < 4 * len(tokens)
