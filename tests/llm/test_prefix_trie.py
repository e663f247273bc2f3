"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import to_multiset, create_df
from tierload.llm import count_min, prefix_trie, queries, runtime
from tierload.llm.prefix_trie import build_trie

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_nodes(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        path = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    child_counts = {
        path: sum(other[:-1] == path for other in ids_by_prefix if other)
        for path in ids_by_prefix
    }
    for path, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(path)] == path]
        terminal_ids = ",".join(
            str(id_) for id_ in ids if len(conversations[id_]) == len(path)
        )
        yield (
            ids[0],
            len(path),
            ids_by_prefix[path[:-1]][0] if path else None,
            len(ids),
            child_counts[path],
            sum(child_counts[other] == 0 for other in subtree),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


def make_branching_conversations():
    """Generate conversations where a third are identical and the rest diverge early, late or never."""
    rng = random.Random(0)
    messages = [
        ("a", "b:"),
        ("a:b", ""),
        ("a", "👩‍👧é"),
        (None, ""),
        ("", None),
        ("b", "x" * 50_000),
    ]
    conversations = {}
    for conv_id in range(-20, 130):
        turns = [rng.choice(messages) for _ in range(rng.randrange(5))]
        turns += [("a", f"{conv_id} {n}") for n in range(rng.choice([0, 0, 1, 6]))]
        conversations[conv_id] = (
            turns if conv_id % 3 else [messages[0], messages[2], messages[2]]
        )
    return conversations


@pytest.mark.parametrize("cramped", [False, True])
def test_nodes_match_brute_force_trie(spark, monkeypatch, cramped):
    if cramped:
        monkeypatch.setattr(count_min, "MAX_WIDTH", 128)
        monkeypatch.setattr(prefix_trie, "STRETCH_TURNS", 5)
        monkeypatch.setattr(queries, "IDS_PER_RANGE", 16)
        monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", -1)
    conversations = make_branching_conversations()
    rows = [
        (conv_id, 2 * position - 3 if position else None, *message)
        for conv_id, turns in conversations.items()
        for position, message in enumerate(turns)
    ]
    random.Random(1).shuffle(rows)
    conflicting_columns = {name: lit("own") for name in ("member", "depth", "said")}
    turns_df = create_df(
        spark, TURNS_SCHEMA, [*rows, (None, 0, "a", "b:")]
    ).withColumns(conflicting_columns)
    trie = build_trie(
        turns_df, conversations=create_df(spark, "conv_id long", zip(conversations))
    )
    assert to_multiset(queries.trie_report(trie)) == to_multiset(
        brute_force_nodes(conversations)
    )


def test_tied_turns_are_ordered_by_content_and_duplicates_are_kept(spark):
    tied_turns = [(0, "a", "one"), (0, "a", "two"), (0, "a", "two")]
    rows = [
        *(("x", *turn) for turn in tied_turns),
        *(("y", *turn) for turn in tied_turns[::-1]),
    ]
    trie = build_trie(create_df(spark, TURNS_SCHEMA.replace("long", "string", 1), rows))
    assert to_multiset(trie.nodes, "conv_id", "depth", "n_convs") == to_multiset(
        ("x", n, 2) for n in range(4)
    )
    assert to_multiset(trie.ends) == to_multiset([("x", 3, "x"), ("x", 3, "y")])


@pytest.mark.parametrize("conversations", [{}, {7: [("a", "alone")]}])
def test_handles_zero_or_one_conversation(spark, conversations):
    rows = [(conv_id, 0, *turns[0]) for conv_id, turns in conversations.items()]
    report = queries.trie_report(build_trie(create_df(spark, TURNS_SCHEMA, rows)))
    assert to_multiset(report) == to_multiset(brute_force_nodes(conversations))


def test_sketch_marks_most_unique_keys_and_no_duplicates_as_unique(spark, monkeypatch):
    monkeypatch.setattr(count_min, "MAX_WIDTH", 1 << 18)
    keys_df = spark.range(100_000, numPartitions=4).union(spark.range(0, 100_000, 100))
    is_unique = count_min.sketch_keys(keys_df, 101_000).is_single(np.arange(100_000))
    assert not is_unique[::100].any() and is_unique.mean() > 0.9
