"""Distributed training of the secret detection network on any number of labelled findings.

Findings are hash-partitioned into shards of bounded size, and tasks augment each shard with
synthetic examples. Only the network weights and a histogram of logits are collected to the driver.
Neither depends on the order or partitioning of the input.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tierload.llm import char_cnn
from tierload.llm.char_cnn import Example, CharCNN
from tierload.llm.runtime import ship_library
from tierload.llm.secret_variants import augment_with_variants

ROWS_PER_SHARD = 4_000
TRAINING_ROUNDS = 4

# Weights are quantized to this step before averaging, so summation order does not affect the result.
WEIGHT_STEP = 2.0**-24
LOGIT_STEP = 2.0**-8

EXAMPLE_COLUMNS = ("before", "value", "after")

# Maps a shard's secret examples, benign examples and per-shard RNG to output columns.
ShardFunction = Callable[
    [list[Example], list[Example], np.random.Generator], dict[str, np.ndarray]
]


def fit_network(findings_df: DataFrame) -> CharCNN:
    """Train a network on every row of `findings_df`, which is scanned several times.

    Each round trains on a subset of the shards in parallel and averages the resulting weights.
    Shards are reused if there are fewer shards than rounds.
    """
    num_shards = _count_shards(findings_df)
    num_groups = min(num_shards, TRAINING_ROUNDS)
    network = CharCNN.random(np.random.default_rng(0))
    for round_index in range(TRAINING_ROUNDS):
        network = _run_training_round(
            network,
            findings_df,
            range(round_index % num_groups, num_shards, num_groups),
            round_index,
        )
    return network


def count_logits(findings_df: DataFrame, network: CharCNN) -> list[np.ndarray]:
    """Return a [logits, labels, counts] histogram of all findings and their synthetic variants.

    Bins are sorted by descending logit. Logits are rounded down to a multiple of `LOGIT_STEP`, so
    using a bin's logit as the threshold accepts every example in that bin.
    """

    def score_shard(
        secrets: list[Example], benign: list[Example], _: np.random.Generator
    ) -> dict:
        logit_bins = np.floor(network.logits(secrets + benign) / LOGIT_STEP).astype(
            np.int64
        )
        return {
            "steps": logit_bins,
            "is_secret": np.arange(len(logit_bins)) < len(secrets),
        }

    shard_ids = range(_count_shards(findings_df))
    logits_df = _map_shards(
        findings_df,
        shard_ids,
        TRAINING_ROUNDS,
        "steps long, is_secret boolean",
        score_shard,
    )
    histogram = sorted(
        logits_df.groupBy("steps", "is_secret").count().collect(), reverse=True
    )
    logit_bins, labels, counts = map(np.array, zip(*histogram))
    return [logit_bins * LOGIT_STEP, labels, counts]


def _run_training_round(
    network: CharCNN, findings_df: DataFrame, shard_ids: range, round_index: int
) -> CharCNN:
    def train_shard(
        secrets: list[Example], benign: list[Example], rng: np.random.Generator
    ) -> dict:
        weights = char_cnn.train(
            network, secrets, benign, rng, round_index, TRAINING_ROUNDS
        ).flattened()
        quantized_weights = np.rint(weights / WEIGHT_STEP).astype(np.int64)
        return {"place": np.arange(len(quantized_weights)), "steps": quantized_weights}

    weights_df = _map_shards(
        findings_df, shard_ids, round_index, "place long, steps long", train_shard
    )
    means = sorted(weights_df.groupBy("place").avg("steps").collect())
    return network.with_values(np.array([mean for _, mean in means]) * WEIGHT_STEP)


def _count_shards(findings_df: DataFrame) -> int:
    return max(math.ceil(findings_df.count() / ROWS_PER_SHARD), 1)


def _map_shards(
    findings_df: DataFrame,
    shard_ids: range,
    seed: int,
    schema: str,
    shard_fn: ShardFunction,
) -> DataFrame:
    """Augment each shard in `shard_ids`, including empty ones, and apply `shard_fn` to it.

    `shard_ids.stop` is the total number of shards.
    """

    def process_shard(table: pa.Table) -> pa.Table:
        rows = list(
            zip(*(table[name].to_pylist() for name in (*EXAMPLE_COLUMNS, "is_secret")))
        )
        examples_by_class = [
            sorted(row[:3] for row in rows if row[3] is label)
            for label in (True, False)
        ]
        rng = np.random.default_rng([seed, table["shard"][0].as_py()])
        return pa.table(shard_fn(*augment_with_variants(*examples_by_class, rng), rng))

    spark = findings_df.sparkSession
    ship_library(spark)
    sharded_df = findings_df.withColumn(
        "shard", pmod(xxhash64(*EXAMPLE_COLUMNS), lit(shard_ids.stop))
    )
    placeholders_df = spark.range(
        shard_ids.start, shard_ids.stop, shard_ids.step, 1
    ).toDF("shard")
    selected_df = sharded_df.filter(col("shard") % shard_ids.step == shard_ids.start)
    selected_df = selected_df.unionByName(placeholders_df, allowMissingColumns=True)
    return (
        selected_df.repartition(len(shard_ids), "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, schema)
    )
