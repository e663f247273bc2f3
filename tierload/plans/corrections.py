"""Post-load corrections: replay quarantined records and roll back a load."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import DecimalType, StructField, StructType

from tierload import loads
from tierload.functions.times import time_literal
from tierload.loads.quarantine import load_id
from tierload.naming import LINE_ID, LOAD_STAMP, Layer
from tierload.operators.latest import latest_per_key
from tierload.payments.schemas import LANDED_PAYMENT_SCHEMA, PAID_AT, PAYMENT_COLUMNS
from tierload.plans.sandbox import (
    RUN_TIME,
    Sandbox,
    delivery_load_timestamp,
    read_landed_lines,
)
from tierload.sources import parse_json_lines
from tierload.storage import Staging

WIDE_AMOUNT = StructField("amount", DecimalType(18, 2))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed lines, then replay rejects after repairs and again after widening `amount`."""
    sandbox = Sandbox(spark, data_dir)
    raw = sandbox.folder(Layer.RAW, "payments")
    quarantine = loads.Quarantine.beside(raw)
    run_times = [RUN_TIME + timedelta(days=offset) for offset in range(3)]
    with Staging(spark) as staging:
        parsed = parse_json_lines(
            read_landed_lines(spark, data_dir), LANDED_PAYMENT_SCHEMA
        ).staged(staging)
        rejects = parsed.rejects().withColumnRenamed("object_key", "source_file")
        quarantine.put_lines(rejects, load_id(run_times[0]))
        loads.load_snapshot(
            parsed.records(LINE_ID).select(LINE_ID, *PAYMENT_COLUMNS), raw, run_times[0]
        )

    repairs = latest_per_key(
        sandbox.export("landing_repairs"), LINE_ID, ["sent_dttm", "repair_id"]
    )
    loads.mend_lines(quarantine, repairs)
    loads.replay_lines(
        quarantine, LANDED_PAYMENT_SCHEMA, raw, PAYMENT_COLUMNS, run_times[1]
    )
    raw.widen_column(WIDE_AMOUNT.name, WIDE_AMOUNT.dataType)
    widened_schema = StructType(
        [
            WIDE_AMOUNT if f.name == WIDE_AMOUNT.name else f
            for f in LANDED_PAYMENT_SCHEMA
        ]
    )
    loads.replay_lines(quarantine, widened_schema, raw, PAYMENT_COLUMNS, run_times[2])

    run_outcomes = zip(map(time_literal, run_times), ["loaded", "repaired", "widened"])
    outcome = coalesce(
        *(when(col(LOAD_STAMP) == ts, label) for ts, label in run_outcomes)
    )
    stored = raw.read().select(
        LINE_ID, outcome.alias("outcome"), *PAYMENT_COLUMNS, LOAD_STAMP
    )
    quarantined = quarantine.lines().select(
        LINE_ID, lit("quarantined").alias("outcome"), "body"
    )
    return stored.unionByName(quarantined, allowMissingColumns=True)


def withdraw_load(
    spark: SparkSession, data_dir: str, delivery_date: date = date(2024, 6, 17)
) -> DataFrame:
    """Load all deliveries, roll one back and return before/after totals by day and load time."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.stored_payments()
    report_table = sandbox.table(Layer.MART, "states")
    journal = loads.Journal(table, "delivered_dt")

    def compute_daily_totals(state: str) -> DataFrame:
        paid_date = col(PAID_AT).cast("date").alias("paid_dt")
        return (
            table.read()
            .groupBy(lit(state).alias("table_state"), paid_date, LOAD_STAMP)
            .agg(count("*").alias("n_rows"), F.sum("amount").alias("total_amount"))
        )

    journal.load(sandbox.export("payment_deliveries"), delivery_load_timestamp())
    report_table.append(compute_daily_totals("before"))
    journal.withdraw(delivery_date)
    return report_table.read().union(compute_daily_totals("after"))
