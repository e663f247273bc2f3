"""Exports of stored tables to the landing zone."""

from __future__ import annotations

from datetime import date

from tierload.functions.dates import today, yesterday
from tierload.naming import CREATED_AT, PARTITION_MONTH, Table
from tierload.targets.base import Target
from tierload.targets.landing import LandingZone


def land_yesterday(
    source: Target,
    landing_zone: LandingZone,
    run_date: date | None = None,
    *,
    landed_as: Table | None = None,
    time_column: str = CREATED_AT,
) -> str:
    """Export the rows for the day before the run to that day's landing key, and return the key.

    Existing load timestamps are preserved. The key is named after `landed_as` if given, and after
    the source table otherwise.
    """
    run_date = today(run_date)
    export_date = yesterday(run_date)
    df = source.extract(export_date, export_date, time_column).drop(PARTITION_MONTH)
    return landing_zone.land_json(
        df, landed_as or source.table, run_date, day_offset=-1
    )
