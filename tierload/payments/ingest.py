"""Ingest landed files into the raw and ODS layers and build the monthly mart."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from tierload.functions.dates import today, utc_now
from tierload.functions.times import TimeLike, to_naive_utc
from tierload.loads import (
    Quarantine,
    erase_by_key,
    load_period,
    load_snapshot,
    screened_extract,
    sync_landed_files,
)
from tierload.loads.quarantine import LOAD_ID, load_id
from tierload.naming import CREATED_AT, Layer
from tierload.operators.latest import latest_per_key
from tierload.operators.periods import Period
from tierload.operators.skew import join_lookup
from tierload.payments.marts import monthly_currency_totals
from tierload.payments.schemas import (
    LANDED_PAYMENT_SCHEMA,
    PAID_AT,
    PAYMENT_COLUMNS,
    SETTLEMENT_SCHEMA,
)
from tierload.sources import (
    ParsedLines,
    locate_lines,
    parse_csv_lines,
    parse_json_lines,
)
from tierload.storage import Staging
from tierload.targets import CatalogTable, FileTarget, Warehouse

# Sort columns for a payment's records; the record with the greatest values is the latest.
VERSION_ORDER_COLUMNS = [CREATED_AT, PAID_AT, "amount", "currency"]


@contextmanager
def screened(
    landing: str,
    parse: Callable[[DataFrame], ParsedLines],
    target: FileTarget,
    run_time: TimeLike,
) -> Iterator[DataFrame]:
    """Parse lines once, write malformed ones to the target's quarantine and yield valid records."""
    with Staging(target.spark) as staging:
        parsed = parse(locate_lines(target.spark, landing, staging)).staged(staging)
        Quarantine.beside(target).put_lines(
            parsed.rejects(), load_id(run_time, landing)
        )
        yield parsed.records()


def parse_payments(lines: DataFrame) -> ParsedLines:
    """Validate JSON lines against the full schema and project records to the ten stored columns."""
    return parse_json_lines(lines, LANDED_PAYMENT_SCHEMA).narrowed(PAYMENT_COLUMNS)


def refresh_raw_payments(
    warehouse: Warehouse, landing: str, run_time: TimeLike
) -> CatalogTable:
    """Fully refresh `raw_payments` with all well-formed landed records, including duplicates."""
    raw_table = warehouse.table(Layer.RAW, "payments")
    with screened(landing, parse_payments, raw_table, run_time) as records:
        load_snapshot(records, raw_table, run_time)
    return raw_table


def sync_landed_payments(
    warehouse: Warehouse, landing: str, run_time: TimeLike | None = None
) -> CatalogTable:
    """Incrementally sync `raw_landed_payments` with new and redelivered files."""
    raw_table = warehouse.table(Layer.RAW, "landed_payments", partition_by=[LOAD_ID])
    sync_landed_files(raw_table, landing, parse_payments, run_time)
    return raw_table


def layered_flow(
    warehouse: Warehouse, landing: str, run_time: TimeLike | None = None
) -> CatalogTable:
    """Load landed payments through `raw_payments` and `ods_payments` into `mart_payments`.

    The ODS layer holds each payment's latest record; if that record has no payment time, the
    payment is quarantined. Each layer is built from the previous layer's stored table, so a run
    interrupted between layers is safe to rerun. `landing` must contain all records for the time
    range it covers.
    """
    run_time = utc_now() if run_time is None else run_time
    raw_table = refresh_raw_payments(warehouse, landing, run_time)
    ods_table = warehouse.table(Layer.ODS, "payments", PAID_AT)
    _load_latest(raw_table.read().select(*PAYMENT_COLUMNS), ods_table, run_time)
    mart_table = warehouse.table(Layer.MART, "payments")
    load_snapshot(monthly_currency_totals(ods_table.read()), mart_table, run_time)
    return mart_table


def _load_latest(records: DataFrame, ods_table: FileTarget, run_time: TimeLike) -> None:
    """Period-load each payment's latest record and delete stale rows left by date changes."""
    table_existed = ods_table.exists()
    with Staging(ods_table.spark) as staging:
        latest_df = staging.keep(
            latest_per_key(records, "payment_id", VERSION_ORDER_COLUMNS)
        )
        quarantine = Quarantine.beside(ods_table)
        period = load_period(
            latest_df,
            ods_table,
            run_time,
            quarantine=quarantine,
            batch_name="latest",
            is_distinct=True,
        )
        if table_existed:
            stored_df = ods_table.read().select("payment_id", PAID_AT)
            retained_df = stored_df.filter(~period.replaces(stored_df, PAID_AT))
            keys_df = latest_df.select("payment_id")
            erase_by_key(
                join_lookup(retained_df, keys_df, "payment_id", "semi", period.n_rows),
                ods_table,
            )


def load_created_range(
    target: FileTarget,
    landing: str,
    start: TimeLike | None,
    end: TimeLike | None,
    run_time: TimeLike,
) -> Period:
    """Period-load the landed payments created between `start` and `end`, inclusive.

    Reads only files that are new or known to contain payments in that range.
    """
    with screened_extract(target, landing, parse_payments, start, end) as batch:
        return load_period(
            batch, target, run_time, quarantine=Quarantine.beside(target)
        )


def load_today(
    target: FileTarget, landing: str, run_time: TimeLike | None = None
) -> Period:
    """Refresh the records created between midnight UTC and the run time. Safe to rerun."""
    run_time = utc_now() if run_time is None else to_naive_utc(run_time)
    return load_created_range(target, landing, today(run_time), run_time, run_time)


def load_settlements(
    warehouse: Warehouse, landing: str, run_time: TimeLike
) -> CatalogTable:
    """Period-load the bank's CSV files into `raw_settlements` by settlement date."""
    raw_table = warehouse.table(Layer.RAW, "settlements", "settled_dt")
    with screened(
        landing, partial(parse_csv_lines, schema=SETTLEMENT_SCHEMA), raw_table, run_time
    ) as records:
        load_period(records, raw_table, run_time)
    return raw_table
