"""Near-duplicate detection using HyperMinHash sketches, verified against the full shingle sets.

1. Sketch every text in one pass. Collapse texts with identical shingles to one representative.
2. Assign representatives to LSH buckets by band of registers. Small buckets emit all their pairs
   as candidates; dense buckets only pair their minimum id with each other member.
3. Prune dissimilar candidates using the collision-corrected Jaccard estimate. Build shingle sets
   only for the remaining documents, and compare them exactly.
4. Compute connected components. Dense buckets that still span several components go through the
   exact join in `crowds`, so limiting their candidate pairs loses no edges.

Texts are read twice, and never shuffled as long as the candidate ids are few enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    size,
)

from tierload.functions.columns import column
from tierload.llm import hyperminhash
from tierload.llm.components import connected_components
from tierload.llm.crowds import link_dense_buckets
from tierload.llm.hyperminhash import BUCKETS, Banding
from tierload.llm.pieces import to_list_array, to_raw_bytes, prefix_sums
from tierload.llm.runtime import (
    add_columns,
    broadcast_if_small,
    map_batches,
    materialize_to_parquet,
)
from tierload.storage import Staging

# Buckets up to this size produce at most a few pairs per member.
MAX_SMALL_BUCKET_SIZE = 6


def find_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    similarity: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-7,
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, `n_shingles`, `component_id` and `kept`.

    Two documents are linked if the Jaccard similarity of their word shingle sets is greater than
    or equal to `similarity`. `component_id` is the minimum id in the connected component, and
    `kept` flags the document with that id. The sketches miss a pair exactly at the threshold with
    a probability of about `miss_rate`, and more similar pairs far less often. Shingles are compared
    as 64-bit hashes.

    A text with fewer than `shingle_words` words has one shingle. A null or blank text has none and
    matches nothing. Rows with the same id count as one document and get the same component. Rows
    with a null id are not matched: they get a null component and are kept. Other columns are
    ignored.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    threshold = Fraction(str(similarity))
    texts = docs.select(column(id_column).alias("id"), column(text).alias("text"))
    banding = Banding.for_similarity(similarity, miss_rate)

    with Staging(docs.sparkSession) as staging:
        sketches = staging.keep(_build_sketches(texts, shingle_words, banding))
        duplicate_edges, representatives = _collapse_exact_duplicates(sketches, staging)
        members = staging.keep(_find_bucket_members(representatives, staging))
        min_estimate = hyperminhash.estimate_lower_bound(similarity, miss_rate)
        candidates = staging.keep(
            _filter_candidate_pairs(
                _generate_candidate_pairs(members), sketches, threshold, min_estimate
            )
        )

        dense_members = members.filter(col("size") > MAX_SMALL_BUCKET_SIZE)
        candidate_ids = candidates.select(explode(array("one", "other")).alias("id"))
        candidate_ids = broadcast_if_small(
            staging.keep(candidate_ids.union(dense_members.select("id")).distinct())
        )
        shingle_sets = staging.keep(
            _build_shingle_sets(
                texts.join(candidate_ids, "id", "left_semi"), shingle_words
            )
        )
        edges = staging.keep(
            _verify_pairs(candidates, shingle_sets, threshold).union(duplicate_edges)
        )
        components = connected_components(edges, staging)
        components = _merge_dense_bucket_components(
            dense_members, shingle_sets, components, threshold, staging
        )

        component = coalesce("component", "id")
        result = sketches.join(components, "id", "left").select(
            col("id").alias(id_column),
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("id")).alias("kept"),
        )
        return materialize_to_parquet(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` keeps, with all their columns.

    Rows that share an id are deduplicated to one.
    """
    clusters = find_near_duplicates(docs, id_column=id_column, **options)
    duplicate_ids = (
        clusters.toDF("id", "n_shingles", "component_id", "kept")
        .filter(col("id").isNotNull())
        .groupBy("id")
        .agg(bool_and("kept").alias("kept"), count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    duplicate_ids = materialize_to_parquet(duplicate_ids, "duplicate-ids")

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("id"))
        return docs.join(ids, docs[f"`{id_column}`"] == ids["id"], how)

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(repeated_ids, "left_semi").dropDuplicates([id_column])
    )


def _build_sketches(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    def sketch_chunk(chunk: pa.Array) -> list:
        shingle_sets = hyperminhash.compute_shingle_sets(chunk, shingle_words)
        registers = hyperminhash.compute_sketches(shingle_sets)
        band_keys = hyperminhash.compute_band_keys(registers, banding)
        return [
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            [row.tobytes() for row in registers],
            to_list_array(
                band_keys.ravel(), np.arange(len(shingle_sets) + 1) * banding.count
            ),
        ]

    fields = "n_shingles long, fingerprint binary, registers binary, bands array<long>"
    return add_columns(texts, "text", fields, sketch_chunk, keep=["id"])


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_chunk(chunk: pa.Array) -> list:
        shingle_sets = hyperminhash.compute_shingle_sets(chunk, shingle_words)
        offsets = prefix_sums(np.array([len(shingles) for shingles in shingle_sets]))
        return [to_list_array(np.concatenate(shingle_sets).view(np.int64), offsets)]

    shingle_sets = add_columns(
        texts, "text", "shingles array<long>", shingle_chunk, keep=["id"]
    )
    return shingle_sets.filter(size("shingles") > 0)


def _collapse_exact_duplicates(
    sketches: DataFrame, staging: Staging
) -> tuple[DataFrame, DataFrame]:
    """Return edges to the minimum id with the same shingles, and those representatives' sketches."""
    valid_sketches = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    duplicate_groups = (
        valid_sketches.groupBy("fingerprint")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .filter("first < last")
        .drop("last")
    )
    joined = valid_sketches.join(
        broadcast_if_small(staging.keep(duplicate_groups)), "fingerprint", "left"
    )
    is_duplicate = coalesce(col("id") != col("first"), lit(False))
    return joined.filter(is_duplicate).select("first", "id"), joined.filter(
        ~is_duplicate
    )


def _find_bucket_members(representatives: DataFrame, staging: Staging) -> DataFrame:
    """Return `bucket`, `id`, bucket `size` and minimum id `centre` for all multi-member buckets."""
    entries = representatives.select("id", explode("bands").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(count("*").alias("size"), F.min("id").alias("centre"))
        .filter("size > 1")
    )
    return entries.join(broadcast_if_small(staging.keep(shared_buckets)), "bucket")


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    non_centre_members = members.filter(col("id") != col("centre"))
    centre_pairs = non_centre_members.select(
        col("centre").alias("one"), col("id").alias("other")
    )
    small_bucket_pairs = (
        non_centre_members.filter(col("size").between(3, MAX_SMALL_BUCKET_SIZE))
        .groupBy("bucket")
        .agg(collect_set("id").alias("ids"))
        .select("ids", explode("ids").alias("one"))
        .select("one", explode("ids").alias("other"))
        .filter("one < other")
    )
    return centre_pairs.union(small_bucket_pairs).distinct()


def _filter_candidate_pairs(
    pairs: DataFrame, sketches: DataFrame, threshold: Fraction, min_estimate: float
) -> DataFrame:
    """Keep pairs that pass the size filter and whose Jaccard estimate is at least `min_estimate`."""
    sketch_lookup = sketches.select("id", "n_shingles", "registers")
    smaller = least("one_size", "other_size")
    larger = greatest("one_size", "other_size")
    pairs_with_sketches = (
        pairs.join(
            sketch_lookup.toDF("other", "other_size", "other_registers"), "other"
        )
        .join(sketch_lookup.toDF("one", "one_size", "one_registers"), "one")
        .filter(smaller * threshold.denominator >= larger * threshold.numerator)
    )

    def filter_by_estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            registers = [
                to_raw_bytes(batch[f"{side}_registers"].cast(pa.large_binary()))[0]
                .view(np.uint16)
                .reshape(-1, BUCKETS)
                for side in ("one", "other")
            ]
            sizes = [batch[f"{side}_size"].to_numpy() for side in ("one", "other")]
            filtered = batch.filter(
                hyperminhash.estimate_jaccard(*registers, *sizes) >= min_estimate
            )
            yield [filtered["one"], filtered["other"]]

    return map_batches(pairs_with_sketches, pairs.schema, filter_by_estimate)


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    overlap = size(array_intersect("one_set", "other_set")).cast("long")
    total_size = size("one_set").cast("long") + size("other_set")
    return (
        pairs.join(shingle_sets.toDF("other", "other_set"), "other")
        .join(shingle_sets.toDF("one", "one_set"), "one")
        .filter(
            overlap * (threshold.denominator + threshold.numerator)
            >= total_size * threshold.numerator
        )
        .select("one", "other")
    )


def _merge_dense_bucket_components(
    dense_members: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    threshold: Fraction,
    staging: Staging,
) -> DataFrame:
    """Merge `components` along dense-bucket edges that pairing with the minimum id missed."""
    labelled = dense_members.join(components, "id", "left").select(
        "bucket", "id", coalesce("component", "id").alias("component")
    )
    mixed_buckets = labelled.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    mixed_buckets = staging.keep(mixed_buckets.filter("mixed").select("bucket"))
    if mixed_buckets.isEmpty():
        return components
    unresolved = labelled.join(broadcast_if_small(mixed_buckets), "bucket").select(
        "id", "component"
    )
    unresolved_sets = shingle_sets.join(
        broadcast_if_small(staging.keep(unresolved.distinct())), "id"
    )
    edges = link_dense_buckets(unresolved_sets, threshold, staging)
    if edges is None or edges.isEmpty():
        return components
    merges = connected_components(edges, staging)
    relabelled = components.join(
        merges.toDF("component", "merged"), "component", "left"
    )
    relabelled = relabelled.select(
        "id", coalesce("merged", "component").alias("component")
    )
    return broadcast_if_small(staging.keep(relabelled.union(merges)))
