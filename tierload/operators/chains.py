"""Resolve parent-child hierarchies of any depth to their roots, with cycle detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from tierload.functions.columns import column
from tierload.operators.unions import union_many
from tierload.storage import Staging

# Number of known paths appended to each open path per pass. Three joins quadruple its length.
JOINS_PER_PASS = 3


def resolve_chains(
    edges: DataFrame, node: str, parent: str, staging: Staging
) -> DataFrame:
    """Follow `parent` links from each `node` to its root. `edges` must have one row per node.

    Returns each node with:

    - `root`, the last node on its path, and `depth`, the number of edges to it;
    - `missing_parent`, the root's parent if it references a node that does not exist;
    - `loop_id`, the minimum node in the cycle if the path enters one. The others are then null.

    Uses pointer jumping, so the number of passes is logarithmic in the length of the longest
    chain. Each pass is staged and extends only the open (unresolved) paths.
    """
    # A path spans `depth` edges from `start` to `top`, whose parent is `next`. `least` is its min
    # node and `least_ahead` the min of the last appended segment. `closed` means it reached a root.
    paths = staging.keep(
        edges.select(
            column(node).alias("start"),
            column(node).alias("top"),
            lit(0).cast("bigint").alias("depth"),
            column(parent).alias("next"),
            column(node).alias("least"),
            column(node).alias("least_ahead"),
            column(parent).isNull().alias("closed"),
        )
    )
    closed_dfs, counts = [], None
    while True:
        known_paths = union_many([*closed_dfs, paths])
        closed_dfs.append(paths.filter("closed"))
        extended_df = paths.filter("NOT closed").withColumn(
            "least_before", col("least")
        )
        for _ in range(JOINS_PER_PASS):
            extended_df = _extend_paths(extended_df, known_paths)
        extended_df = staging.keep(extended_df)
        paths = extended_df.drop("least_before")
        previous_counts, (n_open, n_ends, n_min_updates) = counts, _get_open_path_stats(
            extended_df
        )
        counts = (n_open, n_ends)
        # Convergence: if no path closes, all open paths enter cycles. If endpoints stop merging,
        # they are on the cycles. If no minimum decreases, each path has traversed its full cycle.
        if n_open == 0 or (counts == previous_counts and n_min_updates == 0):
            break

    is_closed = col("closed")
    return union_many([*closed_dfs, paths]).select(
        col("start").alias(node),
        when(is_closed, col("top")).alias("root"),
        when(is_closed, col("depth")).alias("depth"),
        when(is_closed, col("next")).alias("missing_parent"),
        when(~is_closed, col("least_ahead")).alias("loop_id"),
    )


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each open path with the known path that starts at its `next` node."""
    lookup_df = known_paths.select(
        col("start").alias("via"), struct("*").alias("ahead")
    )
    # Closed paths join on their own start node to avoid skew from null join keys.
    joined_df = paths.withColumn("via", expr("IF(closed, start, next)")).join(
        lookup_df, "via", "left"
    )
    stop_condition = "closed OR ahead IS NULL"
    return joined_df.selectExpr(
        "start",
        f"IF({stop_condition}, top, ahead.top) AS top",
        f"IF({stop_condition}, depth, depth + 1 + ahead.depth) AS depth",
        f"IF({stop_condition}, next, ahead.next) AS next",
        "least(least, ahead.least) AS least",
        "ahead.least AS least_ahead",
        f"{stop_condition} OR ahead.closed AS closed",
        "least_before",
    )


def _get_open_path_stats(paths: DataFrame) -> tuple[int, int, int]:
    """Count the open paths, their distinct endpoints, and those whose minimum node decreased."""
    agg_exprs = "count(*)", "count(DISTINCT next)", "count_if(least < least_before)"
    return tuple(paths.filter("NOT closed").selectExpr(*agg_exprs).first())
