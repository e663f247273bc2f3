"""Daily row count forecasts, used to detect a low-volume day before it overwrites good data."""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tierload.functions.columns import create_local_df
from tierload.operators.audit_columns import period_as_utc
from tierload.operators.time_range import filter_time_range

# Half-lives of the exponentially decaying weights, in weeks.
LEVEL_HALF_LIFE = 8
SEASONALITY_HALF_LIFE = 26

# Lag in weeks for measuring the trend. With this much history, the trend is shrunk by half.
TREND_WEEKS = 12
LOW_VOLUME_RATIO = 0.5


@dataclass(frozen=True)
class VolumeModel:
    """A linear trend in weekly row counts, with fixed day-of-week seasonality.

    All parameters come from weighted medians, so the fit is robust to outages and spikes.
    """

    origin: date
    weekly_level: float
    weekly_growth: float
    weekday_shares: tuple[float, ...]

    def expected_rows(self, day: date) -> float:
        day_offset = (day - self.origin).days
        weekly_total = self.weekly_level + self.weekly_growth * (day_offset - 3) / 7
        return max(weekly_total, 0.0) * self.weekday_shares[day_offset % 7]


def count_rows_by_day(
    df: DataFrame, period_column: str, start: date | None, end: date
) -> DataFrame:
    """Count rows per `day` from `start` to `end` inclusive, omitting days with no rows."""
    filtered_df = filter_time_range(df, start, end, time_column=period_column)
    day = period_as_utc(filtered_df, period_column).cast("date").alias("day")
    return filtered_df.groupBy(day).agg(F.count("*").alias("n_rows"))


def fit_volume_model(df: DataFrame, period_column: str, before: date) -> VolumeModel:
    """Fit a recency-weighted model on all days prior to `before`. Later rows are not read."""
    counts_df = count_rows_by_day(df, period_column, None, before - timedelta(days=1))
    return _fit(dict(counts_df.collect()), before)


def check_daily_volume(
    df: DataFrame, period_column: str, model: VolumeModel, start: date, end: date
) -> DataFrame:
    """Return the row count, forecast and low-volume flag for each day from `start` to `end`."""
    days = [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
    forecast_df = create_local_df(
        df.sparkSession,
        [(day, model.expected_rows(day)) for day in days],
        "day date, expected_rows double",
    )
    n_rows = coalesce("n_rows", lit(0))
    return forecast_df.join(
        count_rows_by_day(df, period_column, start, end), "day", "left"
    ).select(
        "day",
        n_rows.alias("n_rows"),
        "expected_rows",
        (n_rows < col("expected_rows") * LOW_VOLUME_RATIO).alias("is_short"),
    )


def _fit(daily_counts: Mapping[date, int], origin: date) -> VolumeModel:
    if not daily_counts:
        return VolumeModel(origin, 0.0, 0.0, (0.0,) * 7)
    n_weeks = max((origin - min(daily_counts)).days + 1, 7) // 7
    counts_by_offset = {
        (day - origin).days: count for day, count in daily_counts.items()
    }
    weeks = {
        week: [counts_by_offset.get(7 * week + day, 0) for day in range(7)]
        for week in range(-n_weeks, 0)
    }
    totals = {week: sum(days) for week, days in weeks.items()}
    lag = min(TREND_WEEKS, n_weeks // 2)
    slope_weeks = range(lag - n_weeks, 0) if lag else ()
    slopes = {week: (totals[week] - totals[week - lag]) / lag for week in slope_weeks}
    shrinkage_factor = n_weeks**2 / (n_weeks**2 + TREND_WEEKS**2)
    growth = shrinkage_factor * _recency_weighted_median(slopes, SEASONALITY_HALF_LIFE)
    levels = {week: total - growth * week for week, total in totals.items()}
    weekday_medians = [
        _recency_weighted_median(
            {week: days[day] for week, days in weeks.items()}, SEASONALITY_HALF_LIFE
        )
        for day in range(7)
    ]
    shares = tuple(median / (sum(weekday_medians) or 1) for median in weekday_medians)
    return VolumeModel(
        origin, _recency_weighted_median(levels, LEVEL_HALF_LIFE), growth, shares
    )


def _recency_weighted_median(
    values_by_week: Mapping[int, float], half_life: float
) -> float:
    """Return the exponentially weighted median of values keyed by week offset (-1 is the latest)."""
    sorted_weeks = sorted(values_by_week, key=values_by_week.get)
    cum_weights = list(
        itertools.accumulate(2 ** (week / half_life) for week in sorted_weeks)
    )
    upper_half = (
        week
        for week, weight in zip(sorted_weeks, cum_weights)
        if weight >= cum_weights[-1] / 2
    )
    return next(map(values_by_week.get, upper_half), 0.0)
