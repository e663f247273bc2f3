"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from tierload.llm.runtime import broadcast_if_small, map_batches
from tierload.storage import Staging

LINKS_PER_TASK = 250_000


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """Return `id` and `component` (the minimum reachable id) for every non-root node.

    `links` is an edge list with two id columns and should be cheap to read twice. Each iteration
    repartitions the edges evenly and contracts each partition into star graphs. Every edge is then
    redirected to the grandparent of its larger endpoint, halving paths that span partitions.
    Iteration stops when only stars remain. No task has to collect all of a node's neighbors, so
    components can be arbitrarily large.
    """
    edges = _orient_edges_descending(links)
    while True:
        n_partitions = max(math.ceil(edges.count() / LINKS_PER_TASK), 1)
        edges = staging.keep(
            map_batches(
                edges.repartition(n_partitions), edges.schema, _contract_partition_edges
            )
        )
        if n_partitions == 1:
            return broadcast_if_small(edges.toDF("id", "component"))
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        parents = broadcast_if_small(staging.keep(parents))
        grandparents = parents.toDF("parent", "grandparent")
        edge_targets = (
            edges.join(parents, "high")
            .join(grandparents, "parent", "left")
            .select("high", "low", coalesce("grandparent", "parent").alias("target"))
        )
        if edge_targets.filter(col("low") != col("target")).isEmpty():
            return parents.toDF("id", "component")
        redirected_edges = edge_targets.select(explode(array("high", "low")), "target")
        edges = staging.keep(_orient_edges_descending(redirected_edges).distinct())


def _orient_edges_descending(links: DataFrame) -> DataFrame:
    links = links.toDF("one", "other").filter(col("one") != col("other"))
    return links.select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    )


def _contract_partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Emit one edge from each non-root node to the minimum id reachable within the partition."""
    endpoints = [batch.column(side) for batch in batches for side in (0, 1)]
    if not endpoints:
        return
    ids = pc.unique(pa.concat_arrays(endpoints)).sort()
    edges = np.stack(
        [pc.index_in(pa.concat_arrays(endpoints[side::2]), ids) for side in (0, 1)]
    )
    roots = find_min_reachable(edges, len(ids))
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    yield [ids.take(non_roots), ids.take(roots[non_roots])]


def find_min_reachable(links: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node index reachable from each node. `links` has shape (2, n_edges)."""
    roots = np.arange(n_nodes)
    while (roots[links[0]] != roots[links[1]]).any():
        np.minimum.at(roots, roots[links].max(axis=0), roots[links].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
