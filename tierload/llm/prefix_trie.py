"""Build a trie of conversation turns to measure the savings from prefix sharing.

Each conversation prefix is hashed to a 128-bit digest, so no text is shuffled. The digests are
counted in a count-min sketch. A prefix with an estimated count of one belongs to a single
conversation, so the nodes below it (the tail) are emitted without a shuffle. Only prefixes that
may be shared are shuffled and grouped exactly.

Members are never collected per node. Each node is represented by its minimum member id. Each
conversation sums its contributions along its own path, and those sums are then aggregated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tierload.functions.columns import column
from tierload.llm.count_min import sketch_keys
from tierload.llm.runtime import broadcast_if_small, map_batches, materialize_to_parquet
from tierload.storage import Staging

# Very long conversations are processed in parallel segments (`stretch`) of this many turn numbers.
STRETCH_TURNS = 1 << 16

HASH_HALVES = ("high", "low")


class Trie(NamedTuple):
    """`nodes` has one row per distinct prefix, keyed by `conv_id` (minimum member id) and `depth`.

    - `parent_conv_id`: the parent's minimum member id; null for the root, at depth 0.
    - `n_convs`, `n_children`: the number of conversations with this prefix, and of child nodes.
    - `n_leaves`: the number of leaves in the node's subtree.
    - `saved_chars`: the subtree's sum of each node's code point count times (`n_convs` - 1).

    `ends` maps each `member` to its terminal node, if that node is shared with other conversations.
    Every other conversation ends at the leaf with its own id.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    *,
    id_column: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    conversations: DataFrame | None = None,
) -> Trie:
    """Build the trie of (role, text) sequences, ordered by the integer column `turn`.

    Null turn numbers sort first. Ties are broken deterministically by content, and duplicate rows
    count as separate turns. A null role or text is treated as empty. Rows with a null id are
    dropped, and other columns are ignored. `conversations` may supply additional ids; those without
    turns belong only to the root. If there are no conversations, the trie has no nodes.
    """
    role_name, content = (
        coalesce(column(name).cast("string"), lit("")) for name in (role, text)
    )
    encoded_turn = concat_ws(":", octet_length(role_name), role_name, content)
    hashed_turns = turns.select(
        column(id_column).alias("member"),
        column(turn).cast("long").alias("turn"),
        unhex(substring(sha2(encoded_turn, 256), 1, 32)).alias("said"),
        length(content).cast("long").alias("n_chars"),
    )
    with Staging(turns.sparkSession) as staging:
        hashed_turns = staging.keep(hashed_turns)
        members = hashed_turns.select("member")
        if conversations is not None:
            members = members.union(conversations.select(column(id_column)))
        # A row with a null digest represents the root, and sorts before its conversation's turns.
        steps = hashed_turns.unionByName(members.distinct(), allowMissingColumns=True)
        has_stretches = not hashed_turns.filter(col("turn") >= STRETCH_TURNS).isEmpty()
        prefixes = staging.keep(
            _prefixes(steps.filter("member IS NOT NULL"), has_stretches)
        )
        flagged = materialize_to_parquet(_flag_unique_prefixes(prefixes), "prefixes")
        heads = materialize_to_parquet(
            _resolve_head_nodes(flagged.filter("NOT in_tail"), staging), "heads"
        )

    tails = flagged.filter("in_tail").withColumn("parent_conv_id", col("member"))
    shared_steps = heads.filter("n_convs > 1")
    nodes = _build_singleton_nodes(tails).union(
        _build_singleton_nodes(heads.filter("n_convs IS NULL"))
    )
    ends = shared_steps.filter("is_last").select("conv_id", "depth", "member")
    return Trie(nodes.unionByName(_build_shared_nodes(shared_steps)), ends)


def with_running_aggregates(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    values: Mapping[str, Column],
    agg_func: Callable[[Column], Column] = F.sum,
    combine: Callable[[Column, Column], Column] = lambda one, other: one + other,
    has_stretches: bool = True,
) -> DataFrame:
    """Add running aggregates of `values` per `key`. `order_by` must start with the turn column.

    Each window covers at most one segment of `STRETCH_TURNS` turn numbers. Totals from earlier
    segments are carried forward, unless `has_stretches` is false because there are none.
    """
    segment = floor(greatest(col(order_by[0]), lit(0)) / STRETCH_TURNS)
    rows = rows.withColumn("stretch", segment).withColumns(dict(values))
    running_window = Window.partitionBy(key, "stretch").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_aggs = {name: agg_func(col(name)).over(running_window) for name in values}
    if not has_stretches:
        return rows.withColumns(running_aggs)
    prior_window = (
        Window.partitionBy(key)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = struct(
        *(agg_func(col(name)).over(prior_window).alias(name) for name in values)
    )
    totals = rows.groupBy(key, "stretch").agg(
        *(agg_func(col(name)).alias(name) for name in values)
    )
    carryover = totals.select(key, "stretch", prior_totals.alias("before")).filter(
        "stretch > 0"
    )
    combined = {
        name: combine(running_aggs[name], coalesce(f"before.{name}", lit(0)))
        for name in values
    }
    return (
        rows.join(carryover, [key, "stretch"], "left")
        .withColumns(combined)
        .drop("before")
    )


def _prefixes(steps: DataFrame, has_stretches: bool) -> DataFrame:
    """Compute each step's `depth`, prefix digest, low half of the parent digest, and `is_last`.

    A digest is the XOR of the hashes of each turn and its depth, so segments can be combined.
    """
    depth_increment = {"depth": isnotnull("said").cast("long")}
    steps = with_running_aggregates(
        steps, "member", ["turn", "said"], depth_increment, has_stretches=has_stretches
    )
    turn_hashes = {half: xxhash64(lit(half), "depth", "said") for half in HASH_HALVES}
    steps = with_running_aggregates(
        steps,
        "member",
        ["turn", "depth"],
        turn_hashes,
        bit_xor,
        _bitwise_xor,
        has_stretches,
    )
    is_last = lead("depth").over(
        Window.partitionBy("member", "stretch").orderBy("turn", "depth")
    )
    is_last = is_last.isNull()
    if has_stretches:
        last_segments = (
            steps.groupBy("member")
            .agg(F.max("stretch").alias("last"))
            .filter("last > 0")
        )
        steps = steps.withColumn("ends_stretch", is_last).join(
            last_segments, "member", "left"
        )
        is_last = expr("ends_stretch AND stretch = coalesce(last, 0)")
    parent_low = _bitwise_xor(col("low"), turn_hashes["low"]).alias("parent_low")
    return steps.select(
        "member", "depth", *HASH_HALVES, parent_low, "n_chars", is_last.alias("is_last")
    )


def _bitwise_xor(one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other)


def _flag_unique_prefixes(prefixes: DataFrame) -> DataFrame:
    """Flag rows where the sketch proves the prefix (`is_single`) or its parent (`in_tail`) unique."""
    sketch = sketch_keys(prefixes.select("low"), prefixes.count())
    broadcast_sketch = prefixes.sparkSession.sparkContext.broadcast(sketch)

    def flag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            low, parent_low, depth = (
                batch[name].to_numpy() for name in ("low", "parent_low", "depth")
            )
            in_tail = broadcast_sketch.value.is_single(parent_low) & (depth > 0)
            yield [*batch.columns, broadcast_sketch.value.is_single(low), in_tail]

    schema = (
        StructType(list(prefixes.schema))
        .add("is_single", "boolean")
        .add("in_tail", "boolean")
    )
    return map_batches(prefixes, schema, flag_batches).drop("parent_low")


def _resolve_head_nodes(heads: DataFrame, staging: Staging) -> DataFrame:
    """Join each step to its shared node, if any, and compute its conversation's contribution."""
    shared_nodes = (
        heads.filter("NOT is_single")
        .groupBy(*HASH_HALVES)
        .agg(
            F.min("member").alias("conv_id"),
            count("*").alias("n_convs"),
            bool_and("is_last").alias("is_leaf"),
        )
    )
    shared_nodes = broadcast_if_small(staging.keep(shared_nodes.filter("n_convs > 1")))
    # A step filtered out by the sketch is its node's only member, and so also its representative.
    is_representative = coalesce(col("conv_id") == col("member"), lit(True))
    bottom_up = Window.partitionBy("member").orderBy(desc("depth"))
    suffix_window = bottom_up.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    has_leaf = isnull("n_convs") | (is_representative & col("is_leaf"))
    duplicate_chars = when(is_representative, 0).otherwise(coalesce("n_chars", lit(0)))
    return heads.join(shared_nodes, list(HASH_HALVES), "left").select(
        "member",
        "depth",
        "is_last",
        "conv_id",
        "n_convs",
        when(
            col("depth") > 0, coalesce(lead("conv_id").over(bottom_up), "member")
        ).alias("parent_conv_id"),
        (~col("is_last") & lag(is_representative, 1, True).over(bottom_up)).alias(
            "has_child"
        ),
        bool_or(has_leaf).over(suffix_window).alias("has_leaf"),
        F.sum(duplicate_chars).over(suffix_window).alias("saved_chars"),
    )


def _build_shared_nodes(steps: DataFrame) -> DataFrame:
    return steps.groupBy("conv_id", "depth", "parent_conv_id", "n_convs").agg(
        count_if("has_child").alias("n_children"),
        count_if("has_leaf").alias("n_leaves"),
        F.sum("saved_chars").alias("saved_chars"),
    )


def _build_singleton_nodes(steps: DataFrame) -> DataFrame:
    return steps.selectExpr(
        "member AS conv_id",
        "depth",
        "parent_conv_id",
        "1L AS n_convs",
        "IF(is_last, 0L, 1L) AS n_children",
        "1L AS n_leaves",
        "0L AS saved_chars",
    )
