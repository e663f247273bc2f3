"""Run a config-driven pipeline of dependent loads and resume it after a failure."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tierload.config import build_loads, read_config, run_config
from tierload.functions.columns import create_empty_df
from tierload.loads import TableLoad
from tierload.naming import LOAD_STAMP, Layer
from tierload.operators.unions import union_labelled
from tierload.plans.sandbox import RUN_TIME, Sandbox, export_path
from tierload.targets import DatedKey

MERCHANT_MART = str(Path(__file__).with_name("merchant_mart.toml"))


def dependent_loads_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six dependent loads three times: succeed, fail on missing payments, then resume.

    Returns each load's outcome per run, with its target's resulting row count and load timestamp.
    """
    sandbox = Sandbox(spark, data_dir)
    report_table = sandbox.table(Layer.MART, "states")
    config_vars = {
        "DATABASE": sandbox.name,
        "MERCHANTS": export_path(data_dir, "merchant_docs"),
        "EXPORTS": sandbox.landing_zone.root,
        "RUN_LOG": f"{sandbox.root}/runs",
    }
    run_times = [RUN_TIME + timedelta(days=offset) for offset in range(3)]
    runs = [
        (run_times[0], export_path(data_dir, "payment_batch"), None),
        (run_times[1], f"{sandbox.root}/undelivered", None),
        (run_times[2], export_path(data_dir, "payment_deliveries"), run_times[1]),
    ]
    for run_no, (run_time, payments_path, resume_from) in enumerate(runs, 1):
        config = read_config(MERCHANT_MART, {**config_vars, "PAYMENTS": payments_path})
        outcomes = run_config(spark, config, run_time=run_time, resume=resume_from)
        timestamps = {
            load.name: _read_load_timestamps(spark, load, run_time)
            for load in build_loads(spark, config)
        }
        table_stats = (
            union_labelled(timestamps, "table_name")
            .groupBy("table_name")
            .agg(count("*").alias("n_rows"), F.max(LOAD_STAMP).alias(LOAD_STAMP))
        )
        report = outcomes.join(table_stats, "table_name", "left").fillna(0, "n_rows")
        columns = (
            f"{run_no} AS run_no",
            "table_name AS load_name",
            "outcome",
            "n_rows",
            LOAD_STAMP,
        )
        report_table.append(report.selectExpr(*columns))
    return report_table.read()


def _read_load_timestamps(
    spark: SparkSession, load: TableLoad, run_time: datetime
) -> DataFrame:
    """Return the load timestamp of each row currently in the load's target."""
    target = load.target
    schema = StructType.fromDDL(f"{LOAD_STAMP} timestamp_ntz")
    if isinstance(target, DatedKey):
        run_date = run_time.date()
        return target.zone.read(target.table, schema, run_date, run_date).select(
            LOAD_STAMP
        )
    return (
        target.read().select(LOAD_STAMP)
        if target.exists()
        else create_empty_df(spark, schema)
    )
