"""Predict which payments reach the warehouse over a day late, to identify incomplete periods.

The baseline prediction is the channel's late rate. Each feature adjusts it by how far the
channel's rows with the same feature value deviate from that rate. Features are weighted by how
much those deviations exceed chance (James-Stein shrinkage), so a feature with no signal drops out.
Fitting uses only counts, so it is non-iterative and deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    greatest,
    hour,
    inline,
    least,
    lit,
    log10,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from tierload.naming import CREATED_AT
from tierload.operators.skew import join_lookup
from tierload.payments.schemas import PAID_AT

# Pseudo-count that smooths a small group's late rate towards its parent group's rate.
PRIOR_ROWS = 2
# A feature gets zero weight unless its chi-square statistic exceeds this multiple of its degrees
# of freedom (Akaike information criterion).
CHANCE_MULTIPLE = 2


def _features() -> dict[str, Column]:
    """Return the feature expressions. Their low cardinality bounds the model size per channel."""
    return {
        "weekend": weekday(PAID_AT) >= 5,
        "part_of_day": floor(hour(PAID_AT) / 6),
        "amount_digits": floor(log10(F.abs(col("amount").cast("double")) + 1)),
    }


@dataclass(frozen=True)
class LatenessModel:
    """A fitted model. `channels` has a row per channel with its late rate and feature effect map."""

    overall_share: float
    channels: DataFrame
    n_effects: int

    def score(self, payments: DataFrame) -> DataFrame:
        """Add a non-null `p_late`. Channels and feature values unseen in training have no effect."""
        base_rate = coalesce("_share", lit(self.overall_share))
        total_effect = sum(
            coalesce(try_element_at("_effects", _feature_key(name, value)), lit(0.0))
            for name, value in _features().items()
        )
        p_late = least(greatest(base_rate + total_effect, lit(0.0)), lit(1.0))
        joined_df = join_lookup(
            payments, self.channels, "channel", at_most=self.n_effects
        )
        return joined_df.withColumn("p_late", p_late).drop("_share", "_effects")


def label_lateness(payments: DataFrame) -> DataFrame:
    """Add `is_late` (created over 24 hours after payment), dropping rows missing either time."""
    is_late = col(CREATED_AT) > col(PAID_AT) + expr("INTERVAL 24 HOURS")
    return payments.dropna(subset=[PAID_AT, CREATED_AT]).withColumn("is_late", is_late)


def fit_lateness(labelled_df: DataFrame) -> LatenessModel:
    """Fit the model on labelled payments, using only channel, payment time and amount."""
    counts_df = _count_by_feature(labelled_df)
    n_rows, n_late = col("n_rows"), col("n_late")
    channel_rate = col("channel_late") / col("channel_rows")
    residual = n_late - n_rows * channel_rate
    feature_stats_df = counts_df.groupBy("feature").agg(
        F.sum(
            try_divide(residual**2, n_rows * channel_rate * (1 - channel_rate))
        ).alias("chi_square"),
        F.sum(1 - n_rows / col("channel_rows")).alias("freedom"),
        (F.sum(n_late) / F.sum(n_rows)).alias("overall"),
        count("*").alias("n_cells"),
    )
    feature_stats = feature_stats_df.collect()
    overall_rate = feature_stats[0].overall if feature_stats else 0.0
    weights = [
        when(col("feature") == row.feature, _round_weight(row)) for row in feature_stats
    ]

    weight = coalesce(*weights, lit(0.0))
    effect = struct("cell", weight * residual / (n_rows + PRIOR_ROWS))
    smoothed_rate = (col("channel_late") + overall_rate * PRIOR_ROWS) / (
        col("channel_rows") + PRIOR_ROWS
    )
    channels_df = counts_df.groupBy("channel").agg(
        F.max(smoothed_rate).alias("_share"),
        map_from_entries(collect_list(effect)).alias("_effects"),
    )
    return LatenessModel(
        overall_rate, channels_df, sum(row.n_cells for row in feature_stats)
    )


def _round_weight(stats: Row) -> float:
    """Return the shrinkage weight, rounded to six decimals to remove summation-order noise."""
    if not stats.chi_square:
        return 0.0
    return round(max(1 - CHANCE_MULTIPLE * stats.freedom / stats.chi_square, 0.0), 6)


def _feature_key(feature: str, value: Column) -> Column:
    return concat_ws("=", lit(feature), value.cast("string"))


def _count_by_feature(labelled_df: DataFrame) -> DataFrame:
    """Count total and late rows per channel and feature value, alongside the channel totals."""
    features = _features()
    combinations_df = labelled_df.groupBy(
        "channel", *[value.alias(name) for name, value in features.items()]
    ).agg(count("*").alias("n_rows"), count_if("is_late").alias("n_late"))
    feature_structs = array(
        *[
            struct(
                lit(name).alias("feature"), _feature_key(name, col(name)).alias("cell")
            )
            for name in features
        ]
    )
    channel_window = Window.partitionBy("channel", "feature")
    return (
        combinations_df.select("channel", "n_rows", "n_late", inline(feature_structs))
        .groupBy("channel", "feature", "cell")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late"))
        .withColumn("channel_rows", F.sum("n_rows").over(channel_window))
        .withColumn("channel_late", F.sum("n_late").over(channel_window))
    )
