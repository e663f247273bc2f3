"""Verify similarity join candidates without materializing the candidate pairs.

Similar documents are partitioned into blocks of bounded size. A tile is a pair of blocks, and is
created only if the index shows that they contain candidates. Each tile emits the minimum set of
edges needed to connect its similar documents.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from tierload.llm.components import find_min_reachable
from tierload.llm.runtime import broadcast_if_small, ship_library
from tierload.storage import Staging

# Target block size in shingles. Each document also counts for a fixed overhead.
BLOCK_SHINGLES = 300_000
DOCUMENT_OVERHEAD = 1_000

# Number of a tile's shingles compared in one matrix multiplication.
SHINGLES_PER_BATCH = 8_192


def index_signatures(
    shingle_sets: DataFrame, staging: Staging
) -> tuple[DataFrame, DataFrame]:
    """Return the inverted index entries that can have a match, and each document's `anchor`.

    `shingle_sets` has `id`, `size`, `typicality`, and `signatures` with their `max_partner`. The
    anchor is the document with the highest typicality among those that share a signature with it.
    """
    entries = shingle_sets.select("id", "size", "typicality", inline("signatures"))
    signature_stats = entries.groupBy("signature").agg(
        count("*").alias("length"),
        F.min("size").alias("smallest"),
        F.max("max_partner").alias("largest_partner"),
        F.max("typicality").alias("top"),
        max_by("id", "typicality").alias("top_id"),
    )
    signature_stats = staging.keep(
        signature_stats.filter("length > 1 AND smallest <= largest_partner")
    )
    centre = struct(col("top").alias("typicality"), col("top_id").alias("id"))
    index = staging.keep(
        entries.join(broadcast_if_small(signature_stats), "signature")
        .filter("smallest <= max_partner AND size <= largest_partner")
        .select(*entries.columns, centre.alias("centre"))
    )
    anchors = index.groupBy("id", "size").agg(F.max("centre")["id"].alias("anchor"))
    return index.drop("centre"), anchors


def assign_blocks(documents: DataFrame, staging: Staging) -> DataFrame:
    """Return `id`, `anchor` and `block` for documents with `id`, `size` and `anchor` columns.

    Documents with the same anchor share a block. Oversized groups are salted across several blocks.
    """
    documents = staging.keep(documents)
    n_blocks = ceil(F.sum(col("size") + DOCUMENT_OVERHEAD) / BLOCK_SHINGLES).alias(
        "blocks"
    )
    oversized = staging.keep(
        documents.groupBy("anchor").agg(n_blocks).filter("blocks > 1")
    )
    salt = pmod(xxhash64("id"), coalesce("blocks", lit(1)))
    salted = documents.join(broadcast_if_small(oversized), "anchor", "left")
    return salted.select("id", "anchor", xxhash64("anchor", salt).alias("block"))


def link_remaining_components(
    entries: DataFrame, contents: DataFrame, similarity: Fraction, staging: Staging
) -> DataFrame | None:
    """Return enough edges between components to connect all similar documents sharing a signature.

    `entries` is the inverted index. Each entry has a `signature`, the largest document size it must
    match (`max_partner`), and its document's `id`, `size`, `typicality`, `component`, `anchor` and
    `block`. Documents in the same block need no further comparison. Returns `None` if there are no
    candidates.

    A signature's leader is the component of its most typical document. The leader is not compared
    with itself.
    """
    is_unresolved = (F.min("component") < F.max("component")) & (
        F.min("block") < F.max("block")
    )
    leader = max_by("component", "typicality")
    leaders = entries.groupBy("signature").agg(
        leader.alias("leader"), is_unresolved.alias("open")
    )
    unresolved = staging.keep(leaders.filter("open").drop("open"))
    if unresolved.isEmpty():
        return None
    entries = staging.keep(
        entries.drop("block").join(broadcast_if_small(unresolved), "signature")
    )

    def build_axis(axis: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's block, and the size bounds for each signature and block."""
        blocks = assign_blocks(df.select("id", "size", "anchor").distinct(), staging)
        blocks = blocks.select("id", col("block").alias(axis))
        bounds = F.min("size").alias(f"{axis}_size"), F.max("max_partner").alias(
            f"{axis}_partner"
        )
        return blocks, df.join(blocks, "id").groupBy("signature", axis).agg(*bounds)

    row_docs, row_signatures = build_axis("row", entries.filter("component <> leader"))
    col_docs, col_signatures = build_axis("column", entries)
    tiles = (
        row_signatures.join(col_signatures, "signature")
        .filter("row_size <= column_partner AND column_size <= row_partner")
        .select("row", "column", xxhash64("row", "column").alias("tile"))
    )
    tiles = staging.keep(tiles.distinct())
    members = row_docs.join(tiles, "row").selectExpr(
        "id", "tile", "true AS asks", "false AS answers"
    )
    members = members.union(
        col_docs.join(tiles, "column").selectExpr("id", "tile", "false", "true")
    )
    members = members.join(entries.select("id", "component").distinct(), "id")
    return staging.keep(link_tiles(members, contents, similarity))


def link_tiles(
    members: DataFrame, contents: DataFrame, similarity: Fraction
) -> DataFrame:
    """In each `tile`, link the `component` of each `asks` row to those of similar `answers` rows.

    `contents` has the `size` and `shingles` of each `id`. Shingles that no other document has may
    be omitted.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_tile_pairs(tile, similarity)

    component_type = members.schema["component"].dataType.simpleString()
    ship_library(members.sparkSession)
    tiles = members.join(contents, "id").groupBy("tile")
    return tiles.applyInArrow(
        verify_tile, f"one {component_type}, other {component_type}"
    )


def _verify_tile_pairs(tile: pa.Table, similarity: Fraction) -> pa.Table:
    left, right = (
        np.flatnonzero(tile[flag].to_numpy()) for flag in ("asks", "answers")
    )
    sizes = tile["size"].to_numpy().astype(np.int64)
    overlap = _count_intersections(tile["shingles"].combine_chunks(), left, right)
    union = sizes[left, None] + sizes[right] - overlap
    rows, cols = np.nonzero(
        overlap * similarity.denominator >= union * similarity.numerator
    )

    components = tile["component"].combine_chunks().dictionary_encode()
    codes = components.indices.to_numpy()
    edges = np.stack([codes[left[rows]], codes[right[cols]]])
    roots = find_min_reachable(edges, len(components.dictionary))
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    endpoints = [
        components.dictionary.take(indices) for indices in (non_roots, roots[non_roots])
    ]
    return pa.table(endpoints, names=["one", "other"])


def _count_intersections(
    sets: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles that each `left` set shares with each `right` set."""
    encoded = sets.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    set_indices = pc.list_parent_indices(sets).to_numpy()
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(encoded.dictionary), SHINGLES_PER_BATCH):
        width = min(SHINGLES_PER_BATCH, len(encoded.dictionary) - start)
        in_batch = (codes >= start) & (codes < start + width)
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[set_indices[in_batch], codes[in_batch] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts
