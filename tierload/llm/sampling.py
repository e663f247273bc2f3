"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    desc,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tierload.llm.runtime import chunk_bounds, clean_texts
from tierload.storage import Staging

MIN_ROWS_PER_CLASS = 10
CHUNK_BYTES = 1 << 19

# Sample twice the quota so that sampling variance rarely leaves a class below it.
OVERSAMPLE_FACTOR = 2
SAMPLE_KEY_RANGE = 1 << 62


class Sample(NamedTuple):
    """Deterministically shuffled texts, their labels, and label counts for the full dataset."""

    texts: pa.ChunkedArray
    labels: list
    population: dict

    def chunks(self) -> Iterator[tuple[pa.Array, list]]:
        """Yield (texts, labels) chunks, with null texts replaced by empty strings."""
        sizes = pc.binary_length(self.texts).fill_null(0).to_numpy()
        for start, end in chunk_bounds(sizes, CHUNK_BYTES):
            yield clean_texts(self.texts[start:end].combine_chunks()), self.labels[
                start:end
            ]


def sample_labelled(
    docs_df: DataFrame, labels_df: DataFrame, *, max_rows: int, max_bytes: int
) -> Sample:
    """Return a class-balanced sample of untruncated texts, capped at `max_rows` and `max_bytes`.

    If balancing would leave only a few rows per class, as with a dirty label column, quotas are
    proportional to class size instead and the rarest classes are dropped.

    `docs_df` has columns `id` and `text`; `labels_df` has `id` and `label`. Rows with a null id or
    label are dropped, and duplicates count once. Sampling uses a hash of the id, so it does not
    depend on partitioning. Only sampled ids are broadcast, which avoids shuffling the corpus.
    """
    labels_df = labels_df.dropna().distinct()
    counts = (
        labels_df.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .take(max_rows)
    )
    quotas = _class_quotas(dict(counts), max_rows)
    population = {label: count for label, count in sorted(counts) if label in quotas}
    if not population:
        return Sample(pa.chunked_array([], pa.string()), [], {})

    def lookup_by_label(mapping: dict) -> Column:
        entries = (lit(item) for pair in mapping.items() for item in pair)
        return create_map(*entries)[col("label")]

    total_quota = sum(quotas.values())
    byte_budgets = {
        label: max_bytes * quota // total_quota for label, quota in quotas.items()
    }
    fraction = lookup_by_label(
        {
            label: OVERSAMPLE_FACTOR * quotas[label] / n
            for label, n in population.items()
        }
    )
    sample_key = pmod(xxhash64("id", "label"), lit(SAMPLE_KEY_RANGE))
    sampled_ids_df = labels_df.withColumn("draw", sample_key).filter(
        col("draw") / SAMPLE_KEY_RANGE < fraction
    )

    with Staging(docs_df.sparkSession) as staging:
        candidates_df = docs_df.join(broadcast(sampled_ids_df), "id").select(
            "draw", "label", col("text")
        )
        candidates_df = candidates_df.withColumn(
            "size", coalesce(octet_length("text"), lit(0))
        )
        candidates_df = staging.keep(
            candidates_df.filter(col("size") <= lookup_by_label(byte_budgets))
        )
        sizes = candidates_df.groupBy("draw", "label").agg(F.max("size")).collect()
        thresholds = _find_sampling_thresholds(
            sorted(map(tuple, sizes)), quotas, byte_budgets
        )
        if not thresholds:
            return Sample(pa.chunked_array([], pa.string()), [], population)
        threshold = lookup_by_label(thresholds)
        sample_df = candidates_df.filter(col("draw") <= threshold)
        sample_df = sample_df.groupBy("draw", "label").agg(F.min("text").alias("text"))
        # Normalize the sort key per class so that even small classes are spread across the sample.
        table = sample_df.orderBy(col("draw") / (threshold + 1), "draw").toArrow()
    return Sample(table["text"], table["label"].to_pylist(), population)


def _class_quotas(counts: dict, max_rows: int) -> dict:
    """Return the nonzero row quotas by class. `counts` must list the most frequent class first."""
    if len(counts) <= max(max_rows // MIN_ROWS_PER_CLASS, 2):
        return {label: max(max_rows // len(counts), 1) for label in counts}
    total = sum(counts.values())
    majority_label = next(iter(counts))
    quotas = {label: max_rows * count // total for label, count in counts.items()}
    return {label: quota for label, quota in quotas.items() if quota} or {
        majority_label: 1
    }


def _find_sampling_thresholds(
    sizes: list[tuple], quotas: dict, byte_budgets: dict
) -> dict:
    """Return the largest sample key per label that stays within its row quota and byte budget."""
    row_counts, byte_counts, thresholds = {}, {}, {}
    for sample_key, label, size in sizes:
        row_counts[label], byte_counts[label] = (
            row_counts.get(label, 0) + 1,
            byte_counts.get(label, 0) + size,
        )
        if (
            row_counts[label] <= quotas[label]
            and byte_counts[label] <= byte_budgets[label]
        ):
            thresholds[label] = sample_key
    return thresholds
