import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import at, to_multiset, get_final_plan, create_df
from tierload.operators import skew
from tierload.operators.as_of import as_of_join
from tierload.operators.chains import resolve_chains
from tierload.session import session_settings
from tierload.storage import Staging


@pytest.mark.parametrize("hot_key_rows", [None, 0, 100, 10**6])
def test_as_of_join_matches_latest_change_at_or_before_fact_time(spark, hot_key_rows):
    rng = random.Random(hot_key_rows)

    def generate_key():
        return rng.choice([0, 0, 0, 1, 2, 3, None])

    def generate_timestamp():
        start = rng.choice([at("1969-12-31 22:00"), at("2024-01-01"), at("2024-03-01")])
        if rng.random() < 0.05:
            return None
        return start + timedelta(minutes=20 * rng.randrange(12))

    facts = [
        (rng.choice([generate_key(), generate_key(), 9]), generate_timestamp())
        for _ in range(300)
    ]
    changes = [
        (
            generate_key(),
            generate_timestamp(),
            seq,
            rng.choice("abc") if seq % 4 else None,
        )
        for seq in range(60)
    ]

    def lookup_as_of(fact_key, fact_time):
        if fact_key is None or fact_time is None:
            return None, False
        candidates = [
            c[1:] for c in changes if c[0] == fact_key and c[1] and c[1] <= fact_time
        ]
        return (max(candidates)[2], True) if candidates else (None, False)

    joined_df = as_of_join(
        create_df(spark, "key int, paid timestamp_ntz", facts),
        create_df(
            spark, "key int, changed timestamp_ntz, seq int, tier string", changes * 2
        ),
        key="key",
        fact_time="paid",
        change_time="changed",
        tiebreak="seq",
        values=["tier"],
        hot_key_rows=hot_key_rows,
    )
    assert to_multiset(joined_df) == to_multiset(
        (*fact, *lookup_as_of(*fact)) for fact in facts
    )


def test_find_hot_keys_returns_all_keys_above_threshold(spark, either_join):
    keys_df = spark.range(36_100).selectExpr("IF(id < 36000, id % 12000, id) AS key")
    assert skew.find_hot_keys(keys_df, min_rows=3) is None
    assert skew.find_hot_keys(keys_df, min_rows=2).count() == 12_000


def test_aqe_skew_join_applies_when_lookup_and_result_are_grouped_by_join_key(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id < 30000, 0, id) key", "md5(bin(id)) v"
    )
    lookup_df = spark.range(60_000).groupBy(col("id").alias("key")).count()
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, skew_join_settings):
        joined_df = skew.join_lookup(skewed_df, lookup_df, "key")
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.max("v"), F.max("count"))
        )


def walk_to_root(parents, node):
    """Follow parent links and return the node's root, depth, missing parent and cycle ID."""
    path = [node]
    while (parent := parents[path[-1]]) in parents and parent not in path:
        path.append(parent)
    if parent in path:
        return None, None, None, min(path[path.index(parent) :])
    return path[-1], len(path) - 1, parent, None


def make_chain(nodes, last_parent):
    return dict(zip(nodes, [*nodes[1:], last_parent]))


def generate_random_parents(seed):
    rng = random.Random(seed)
    return {node: rng.choice([None, *range(205)]) for node in range(200)}


HIERARCHY_CASES = {
    "none": {},
    "roots_only": {1: None, 2: None},
    "long_and_dangling": {
        **make_chain(range(300), None),
        **make_chain(range(1000, 1017), 5555),
    },
    "own_parent": {1: 1, **dict.fromkeys(range(2, 50), 1)},
    "rising_tail_into_a_loop": {
        **make_chain(range(90), 102),
        **make_chain(range(100, 105), 100),
    },
    "long_falling_loop": make_chain(range(150, 0, -1), 150),
    "random": generate_random_parents(1),
}


@pytest.mark.parametrize("shape", HIERARCHY_CASES)
def test_resolve_chains_matches_reference_traversal(spark, shape):
    parents = HIERARCHY_CASES[shape]
    with Staging(spark) as staging:
        edges_df = create_df(spark, "node bigint, parent bigint", parents.items())
        resolved = to_multiset(resolve_chains(edges_df, "node", "parent", staging))
    assert resolved == to_multiset(
        (node, *walk_to_root(parents, node)) for node in parents
    )
