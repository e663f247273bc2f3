"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

1. Count shingle frequencies. Deduplicate texts with identical shingle sets, and keep only those
   that share enough shingles with other texts.
2. Index each set by its `combination_prefixes` signatures: single rare shingles and combinations of
   frequent ones. Documents are candidates if they share a signature within the prefixes determined
   by their sizes.
3. Verify candidates in tiles of bounded size, without materializing candidate pairs. First compare
   each document with its anchor (the most typical document it shares a signature with) and with
   others that have the same anchor. This resolves a near-duplicate cluster of any size in one pass.
4. For each signature that still spans multiple components, compare its documents outside the
   leading component with all its other documents. No edge is missed, and each pair is compared
   once regardless of how many signatures it shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from tierload.functions.columns import column
from tierload.llm.combination_prefixes import signatures
from tierload.llm.components import connected_components
from tierload.llm.pieces import to_list_array, prefix_sums
from tierload.llm.runtime import (
    broadcast_if_small,
    chunk_bounds,
    map_batches,
    materialize_to_parquet,
)
from tierload.llm.shingle_frequencies import profile_texts, find_shared_shingles
from tierload.llm.tiles import (
    assign_blocks,
    index_signatures,
    link_remaining_components,
    link_tiles,
)
from tierload.storage import Staging


def jaccard_join(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    similarity: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return each integer id with `n_shingles` and `component_id`, its component's smallest id.

    Two documents are connected if their shingle sets have a Jaccard similarity greater than or
    equal to `similarity`. Text is split on ASCII whitespace, only A-Z are lowercased, and shingles
    are compared as 64-bit hashes.

    A text with fewer than `shingle_words` words has one shingle. A null or blank text has none and
    matches nothing. Rows with duplicate ids are deduplicated, keeping the lexicographically
    smallest text. Rows with a null id are dropped, and other columns are ignored.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    texts = docs.select(column(id_column).cast("long"), column(text).cast("string"))
    texts = texts.toDF("id", "text").filter("id IS NOT NULL")

    with Staging(docs.sparkSession) as staging:
        texts = _deduplicate_by_id(texts, staging)
        profiles = staging.keep(profile_texts(texts, shingle_words))
        id_mapping = _with_representative_id(profiles, staging)
        min_overlap = expr(
            f"(size * {threshold.numerator} - 1) div {threshold.denominator} + 1"
        )
        representatives = id_mapping.filter("id = first AND size > 0").withColumn(
            "at_least", min_overlap
        )
        shingle_sets = find_shared_shingles(
            texts, profiles, representatives, shingle_words, staging
        )
        components = _find_components(
            staging.keep(_with_signatures(shingle_sets, threshold)), threshold, staging
        )
        result = id_mapping.join(
            components.toDF("first", "component"), "first", "left"
        ).select(
            col("id").alias(id_column),
            col("size").alias("n_shingles"),
            coalesce("component", "first").alias("component_id"),
        )
        return materialize_to_parquet(result, "jaccard-classes")


def _deduplicate_by_id(texts: DataFrame, staging: Staging) -> DataFrame:
    """Keep the minimum text for each id, shuffling only the texts of duplicate ids."""
    duplicate_ids = staging.keep(
        texts.groupBy("id").count().filter("count > 1").select("id")
    )
    if duplicate_ids.isEmpty():
        return texts
    duplicate_ids = broadcast_if_small(duplicate_ids)
    deduplicated = (
        texts.join(duplicate_ids, "id", "left_semi")
        .groupBy("id")
        .agg(F.min("text").alias("text"))
    )
    return texts.join(duplicate_ids, "id", "left_anti").union(deduplicated)


def _with_representative_id(profiles: DataFrame, staging: Staging) -> DataFrame:
    """Return `id`, `size` and `first`, the smallest id with the same shingle set.

    Documents with an empty set keep their own id as `first`.
    """
    duplicate_groups = (
        profiles.filter("size > 0")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = profiles.join(
        broadcast_if_small(staging.keep(duplicate_groups)), "fingerprint", "left"
    )
    return joined.select("id", "size", coalesce("first", "id").alias("first"))


def _with_signatures(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each set's `signatures` and `typicality`, the mean log frequency of its shingles."""

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for start, end in chunk_bounds(8 * batch["size"].to_numpy()):
                yield _compute_chunk_signatures(
                    batch.slice(start, end - start), threshold
                )

    schema = (
        "id long, size long, shingles array<long>, typicality double, "
        "signatures array<struct<signature: long, max_partner: long>>"
    )
    return map_batches(shingle_sets, schema, compute_signatures)


def _compute_chunk_signatures(chunk: pa.RecordBatch, threshold: Fraction) -> list:
    sizes = chunk["size"].to_numpy()
    row_signatures = [
        signatures(tokens.values.to_numpy(), counts.values.to_numpy(), size, threshold)
        for tokens, counts, size in zip(
            chunk["shingles"], chunk["frequencies"], sizes.tolist()
        )
    ]
    entries = pa.StructArray.from_arrays(
        list(map(np.concatenate, zip(*row_signatures))), ["signature", "max_partner"]
    )
    offsets = prefix_sums(np.array([len(keys) for keys, _ in row_signatures]))
    row_indices = pc.list_parent_indices(chunk["frequencies"]).to_numpy()
    log_frequencies = np.log(chunk["frequencies"].flatten().to_numpy())
    typicality = np.bincount(row_indices, log_frequencies, len(sizes)) / sizes
    return [
        chunk["id"],
        chunk["size"],
        chunk["shingles"],
        typicality,
        to_list_array(entries, offsets),
    ]


def _find_components(
    shingle_sets: DataFrame, threshold: Fraction, staging: Staging
) -> DataFrame:
    index, anchors = index_signatures(shingle_sets, staging)
    block_assignments = assign_blocks(anchors, staging)

    # Compare a block's documents with each other and with its anchor, which may be in another block.
    block_anchors = block_assignments.select(col("anchor").alias("id"), "block")
    tile_members = (
        block_assignments.select("id", "block").union(block_anchors).distinct()
    )
    tile_members = tile_members.selectExpr(
        "id", "block AS tile", "true AS asks", "true AS answers"
    )
    doc_shingles = shingle_sets.select("id", "size", "shingles")
    edges = link_tiles(
        tile_members.withColumn("component", col("id")), doc_shingles, threshold
    )
    edges = staging.keep(edges)
    components = connected_components(edges, staging)

    members = block_assignments.join(components, "id", "left").select(
        "id", "anchor", "block", coalesce("component", "id").alias("component")
    )
    entries = index.join(broadcast_if_small(staging.keep(members)), "id")
    cross_component_edges = link_remaining_components(
        entries, doc_shingles, threshold, staging
    )
    if cross_component_edges is None:
        return components
    return connected_components(edges.union(cross_component_edges), staging)
