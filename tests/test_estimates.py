"""Tests for the error bounds of estimates and models, on exported data and synthetic edge cases."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from tests.support import at, to_multiset, day, exports, create_df, run_sql
from tierload.audits import sketches, volume
from tierload.payments import lateness
from tierload.plans import audits

SCALE_FACTORS = ["sf0.001", "sf0.01", "sf0.1"]


def payments(scale, columns):
    return run_sql(exports(scale), f"SELECT {columns} FROM ods_payments")[1]


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_approx_distinct_counts_are_within_five_percent(spark, scale):
    groups = defaultdict(list)
    for paid_at, *keys in payments(
        scale, "paid_dttm, payment_id, merchant_id, account_id"
    ):
        for label in "all", f"{paid_at:%Y-%m}" if paid_at else "undated":
            groups[label].append(keys)
    result = {
        row[0]: row[1:]
        for row in audits.approx_partition_profile(spark, exports(scale)).collect()
    }
    assert result.keys() == groups.keys()
    for label, (n_rows, *estimates) in result.items():
        assert n_rows == len(groups[label])
        for estimate, keys in zip(estimates, zip(*groups[label])):
            exact = len(set(keys) - {None})
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_distinct_estimate_ignores_duplicates_and_row_order(spark):
    df = spark.range(0, 50_000, 1, 1).select(
        "id", lit(None).cast("bigint").alias("none"), lit(day("2024-01-01")).alias("d")
    )
    baseline, with_duplicates = (
        to_multiset(
            sketches.estimate_distinct_keys_by_month(
                input_df, "d", {"a": "id", "b": "none"}
            ),
            "a",
            "b",
        )
        for input_df in (df, df.union(df).repartition(5))
    )
    assert baseline == with_duplicates
    assert {estimate for _, estimate in baseline} == {0}
    zero_counts_df = sketches.estimate_distinct_keys_by_month(
        df.limit(0), "d", {"a": "id"}
    )
    assert to_multiset(zero_counts_df) == to_multiset([("all", 0, 0)])


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_lag_quantiles_are_within_rank_error_bounds(spark, scale):
    lags = defaultdict(list)
    for channel, paid_at, created_at in payments(
        scale, "channel, paid_dttm, utc_created_dttm"
    ):
        if paid_at and created_at:
            lags[channel].append((created_at - paid_at) // timedelta(microseconds=1))
    result = audits.approx_arrival_lag(spark, exports(scale)).collect()
    assert {row.channel for row in result} == lags.keys()
    for channel, n_rows, *estimates, max_lag in result:
        sorted_lags = sorted(lags[channel])
        assert (n_rows, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            min_rank = max(math.floor((quantile - 0.002) * n_rows), 1)
            max_rank = min(math.ceil((quantile + 0.002) * n_rows) + 1, n_rows)
            assert sorted_lags[min_rank - 1] <= estimate <= sorted_lags[max_rank - 1]


def assert_heavy_hitters(reported_rows, exact_counts):
    n_non_null = exact_counts.total()
    estimates = {row.key_value: row.approx_rows for row in reported_rows}
    assert {row.n_filled for row in reported_rows} <= {n_non_null}
    hot_keys = {
        value for value, count in exact_counts.items() if count >= 0.005 * n_non_null
    }
    assert hot_keys <= estimates.keys()
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 0.0025 * n_non_null
        assert abs(estimate - exact_counts[value]) <= max(0.001 * n_non_null, 1)


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_reports_all_hot_keys_and_no_infrequent_keys(spark, scale):
    result = audits.approx_hot_keys(spark, exports(scale)).collect()
    for column in "merchant_id", "account_id":
        counts = Counter(
            value for (value,) in payments(scale, column) if value is not None
        )
        assert_heavy_hitters(
            [row for row in result if row.column_name == column], counts
        )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    keys = [*range(100, 300_000), *[1] * 1_600, *[2] * 700, *[3] * 5_000]
    df = create_df(
        spark, "key bigint, none bigint", [(key, None) for key in [*keys, None]]
    )
    assert_heavy_hitters(
        sketches.find_heavy_hitters(df, ["key", "none"]).collect(), Counter(keys)
    )


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(spark, scale):
    counts = Counter(
        paid_at.date() for (paid_at,) in payments(scale, "paid_dttm") if paid_at
    )
    start = day("2024-04-01")
    result = audits.daily_volume_forecast(spark, exports(scale)).collect()
    assert sorted(row.paid_dt for row in result) == [
        start + timedelta(n) for n in range(42)
    ]

    def weekday_mean(date):
        same_weekday = start + timedelta((date - start).days % 7)
        return mean(counts[same_weekday - timedelta(weeks=lag)] for lag in range(1, 9))

    for date, n_rows, expected, is_short in result:
        assert (n_rows, is_short) == (counts[date], n_rows < expected / 2)
    mae = mean(abs(row.expected_rows - row.n_rows) for row in result)
    assert (
        mae
        <= 1.2 * mean(abs(weekday_mean(row.paid_dt) - row.n_rows) for row in result)
        + 0.5
    )


def test_forecast_ignores_spikes_outages_and_future_data(spark):
    start = day("2024-04-01")
    counts = {start + timedelta(n): 4 if n % 7 == 6 else 10 for n in range(-200, 7)}
    counts |= {
        start + timedelta(n): n_rows
        for n, n_rows in [(-20, 0), (-3, 900), (0, 4), (1, 0)]
    }
    df = create_df(
        spark,
        "d date",
        [(None,), *((date,) for date, n in counts.items() for _ in range(n))],
    )
    model = volume.fit_volume_model(df, "d", start)
    assert model == volume.fit_volume_model(df.filter(col("d") < start), "d", start)
    report_df = volume.check_daily_volume(df, "d", model, start, start + timedelta(6))
    sorted_df = report_df.orderBy("day")
    assert [
        (round(row.expected_rows, 6), row.is_short) for row in sorted_df.collect()
    ] == [
        *[(10, True)] * 2,
        *[(10, False)] * 4,
        (4, False),
    ]
    assert volume.fit_volume_model(df, "d", day("2020-01-01")).expected_rows(start) == 0


def test_forecast_fit_receives_daily_counts_for_full_history(spark, monkeypatch):
    monkeypatch.setattr(volume, "_fit", lambda counts, _: counts)
    days = [day("2001-01-01"), day("2024-03-31")]
    df = create_df(spark, "d date", [(date,) for date in days])
    assert volume.fit_volume_model(df, "d", day("2024-04-01")) == dict.fromkeys(days, 1)


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_lateness_model_matches_or_beats_channel_rate_baseline_on_holdout(spark, scale):
    training_labels, holdout = defaultdict(list), []
    rows = payments(scale, "payment_id, channel, paid_dttm, utc_created_dttm")
    for payment_id, channel, paid_at, created_at in rows:
        if paid_at and created_at:
            is_late = created_at - paid_at > timedelta(hours=24)
            if paid_at < at("2024-01-01"):
                training_labels[channel].append(is_late)
            else:
                holdout.append((payment_id, paid_at, is_late, channel))
    late_rates = defaultdict(
        lambda: mean(label for labels in training_labels.values() for label in labels),
        {channel: mean(labels) for channel, labels in training_labels.items()},
    )
    result = audits.late_arrival_model(spark, exports(scale)).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(
        row[:3] for row in holdout
    )
    brier_score = mean((row.p_late - row.is_late) ** 2 for row in result)
    baseline = mean(
        (late_rates[channel] - is_late) ** 2 for *_, is_late, channel in holdout
    )
    assert brier_score <= 1.05 * baseline + 0.003
    # The smallest export has only a thousand training rows, which show no signal beyond channel.
    assert brier_score < baseline or scale == "sf0.001"


def test_lateness_model_scores_null_and_unseen_feature_values(spark):
    timestamps_ddl = "paid_dttm timestamp_ntz, utc_created_dttm timestamp_ntz"
    schema = f"channel string, amount decimal(12,2), {timestamps_ddl}"
    paid_at = at("2024-01-01")
    late_ts = at("2024-01-02 00:00:00.000001")
    rows = [(None, None, paid_at, late_ts)] * 30 + [
        ("web", Decimal(5), paid_at, at("2024-01-02"))
    ] * 90
    training_df = lateness.label_lateness(
        create_df(spark, schema, [*rows, ("web", None, None, late_ts)])
    )
    scoring_df = create_df(
        spark,
        schema,
        [(c, Decimal("-9999999999.99"), None, None) for c in (None, "web", "new")],
    )
    p_late = dict(
        lateness.fit_lateness(training_df)
        .score(scoring_df)
        .select("channel", "p_late")
        .collect()
    )
    assert 0 < p_late["web"] < p_late["new"] == 0.25 < p_late[None] < 1
    assert to_multiset(
        lateness.fit_lateness(training_df.limit(0)).score(scoring_df), "p_late"
    ) == to_multiset([(0.0,)] * 3)
