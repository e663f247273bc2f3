import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_docs_df,
    generate_text,
    words,
)
from tests.support import to_multiset, create_df
from tierload.llm import components, crowds, hyperminhash, runtime, tiles
from tierload.llm.components import connected_components
from tierload.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tierload.llm.pieces import mix64
from tierload.storage import Staging


def shingles(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    }


def brute_force_components(texts, threshold_percent):
    shingle_sets, roots = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        union_size = len(shingle_sets[i] | shingle_sets[j])
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (len(shingle_set), root, root == doc_id)
        for doc_id, (shingle_set, root) in enumerate(zip(shingle_sets, roots))
    ]


def apply_random_edits(base_tokens, seed, num_edits):
    rng = random.Random(seed)
    edited_tokens = list(base_tokens)
    for word in words(seed, num_edits):
        edited_tokens[rng.randrange(len(edited_tokens))] = word
    return " ".join(edited_tokens)


def make_dense_corpus():
    """Build texts with chains, a near-threshold cluster, a shared passage and at-threshold pairs."""
    chain_tokens = words(1, 400)
    template_tokens = words(2, 200)
    shared_passage = generate_text(3, 60)
    boundary_tokens = words(4, 24)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("a b", "A  B", "b a", "Ä b", "ä b"),
        *(" ".join(chain_tokens[start : start + 150]) for start in range(0, 200, 10)),
        *(
            apply_random_edits(template_tokens, seed, 1 + seed % 3)
            for seed in range(10, 130)
        ),
        *(
            f"{shared_passage} {generate_text(seed, 4 + seed % 40)}"
            for seed in range(200, 280)
        ),
        *(" ".join(boundary_tokens[:length]) for length in (24, 21, 18)),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("percent, broadcast", [(85, True), (80, False)])
def test_components_match_brute_force(spark, monkeypatch, percent, broadcast):
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 10_000)
    if not broadcast:
        monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", -1)
        monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
        monkeypatch.setattr(crowds, "RANKED_SHINGLES", 50)
    texts = make_dense_corpus()
    result_df = find_near_duplicates(
        create_docs_df(spark, texts), similarity=percent / 100
    )
    expected = brute_force_components(texts, percent)
    assert (
        collect_ordered_by_id(result_df, "n_shingles", "component_id", "kept")
        == expected
    )


def test_exact_join_alone_recovers_all_components(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 20_000)
    texts = [text for text in make_dense_corpus() if shingles(text)]
    shingle_sets = hyperminhash.compute_shingle_sets(
        pa.array(texts, pa.large_string()), 5
    )
    rows = [
        (doc_id, doc_id, shingle_set.view(np.int64).tolist())
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    dense_bucket_df = create_df(
        spark, "id long, component long, shingles array<long>", rows
    )
    with Staging(spark) as staging:
        edges_df = staging.keep(
            crowds.link_dense_buckets(dense_bucket_df, Fraction(85, 100), staging)
        )
        roots = dict(connected_components(edges_df, staging).collect())
    expected = [root for _, root, _ in brute_force_components(texts, 85)]
    assert [roots.get(doc_id, doc_id) for doc_id in range(len(texts))] == expected


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 50)
    long_text = generate_text(2, 60_000)
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (None, text),
        (7, None),
        (8, long_text),
    ]
    colliding_cols = {
        name: lit(name) for name in ("id", "kept", "component_id", "n_shingles")
    }
    input_df = create_df(spark, DOCS_SCHEMA, rows).withColumns(colliding_cols)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "kept") == to_multiset(
        (doc_id, "kept") for doc_id in (3, None, 7, 8)
    )


def test_empty_input_returns_no_components(spark):
    result_df = find_near_duplicates(create_docs_df(spark, []))
    assert (
        result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and result_df.isEmpty()
    )


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_long_randomly_ordered_chain_forms_one_component(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    nodes = random.Random(0).sample(range(1, 60), 59)
    edges_df = create_df(
        spark, "a long, b long", [*itertools.pairwise(nodes), (100, 101), (7, 7)]
    )
    with Staging(spark) as staging:
        actual = to_multiset(connected_components(edges_df, staging))
    assert actual == to_multiset(
        [*((node, 1) for node in nodes if node != 1), (101, 100)]
    )


def simulate_jaccard_estimates(set_size, intersection_size, num_trials):
    hash_pools = mix64(
        np.arange(1, num_trials * 2 * set_size + 1, dtype=np.uint64)
    ).reshape(num_trials, 2 * set_size)
    left = hyperminhash.compute_sketches(
        [np.sort(pool[:set_size]) for pool in hash_pools]
    )
    right = hyperminhash.compute_sketches(
        [
            np.sort(pool[set_size - intersection_size :][:set_size])
            for pool in hash_pools
        ]
    )
    set_sizes = np.full(num_trials, set_size)
    return left, right, hyperminhash.estimate_jaccard(left, right, set_sizes, set_sizes)


@pytest.mark.parametrize("size", [37, 370, 3_700])
def test_pairs_at_threshold_share_lsh_band_and_meet_estimate_lower_bound(size):
    left, right, estimates = simulate_jaccard_estimates(size, size * 34 // 37, 500)
    assert estimates.mean() == pytest.approx(0.85, abs=0.01)
    assert estimates.min() >= hyperminhash.estimate_lower_bound(0.85, 1e-7)
    banding = hyperminhash.Banding.for_similarity(0.85, 1e-7)
    band_keys = [
        hyperminhash.compute_band_keys(registers, banding)
        for registers in (left, right)
    ]
    assert (band_keys[0] == band_keys[1]).any(axis=1).all()


def test_random_register_collisions_match_expected_count():
    left, right, _ = simulate_jaccard_estimates(2_000, 0, 2_000)
    expected = hyperminhash.expected_collisions(np.array([2_000]), np.array([2_000]))[0]
    assert ((left == right) & (left != 0)).sum(axis=1).mean() == pytest.approx(
        expected, rel=0.3
    )
