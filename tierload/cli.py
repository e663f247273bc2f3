"""Entry points for a scheduler: `python -m tierload <job> ...`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierload.config import connect_buckets, read_config, run_config
from tierload.functions.times import to_naive_utc
from tierload.loads import land_yesterday
from tierload.loads.runner import FAILED
from tierload.naming import CREATED_AT, Layer, Table
from tierload.payments.ingest import layered_flow, load_today, sync_landed_payments
from tierload.plans import all_plans
from tierload.session import build_session
from tierload.targets import CatalogTable, LandingZone, Warehouse

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    logging.getLogger("tierload").setLevel(logging.INFO)
    if options.job == "plans":
        return _list_plans()
    # A plan's tables are temporary, so they are not registered in the metastore.
    use_hive = options.hive and options.job != "plan"
    spark = spark or build_session(f"tierload {options.job}", hive=use_hive)
    if getattr(options, "buckets", None):
        connect_buckets(spark, read_config(options.buckets))
    return options.run(spark, options) or 0


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    config = read_config(options.config)
    bounds = options.start, options.end
    report_df = run_config(
        spark, config, *bounds, options.run_time, options.parallel, options.resume
    )
    report_df.show(len(config["loads"]), truncate=False)
    return 0 if report_df.filter(report_df.outcome == FAILED).isEmpty() else 1


def _run_layered_flow(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.database, options.location)
    layered_flow(warehouse, options.landing, options.run_time).read().show(
        MAX_DISPLAY_ROWS
    )


def _load_today(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.database, options.location)
    target = warehouse.table(Layer.RAW, options.name, CREATED_AT)
    load_today(target, options.landing, options.run_time)


def _sync_landed(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.database, options.location)
    sync_landed_payments(warehouse, options.landing, options.run_time)


def _land_yesterday(spark: SparkSession, options: argparse.Namespace) -> None:
    table = Table(options.layer, options.database, options.name, options.period_column)
    landing_zone = LandingZone(spark, options.landing)
    print(land_yesterday(CatalogTable(spark, table), landing_zone, options.run_day))


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    options.plan(spark, options.data_dir).show(MAX_DISPLAY_ROWS)


def _list_plans() -> int:
    for name, plan in all_plans().items():
        print(f"{name}\n    {inspect.getdoc(plan).splitlines()[0]}")
    return 0


def date_or_time(text: str) -> str:
    """Validate before any load starts, but keep the string so an end date covers its whole day."""
    to_naive_utc(text)
    return text


def plan_name(text: str) -> Callable[[SparkSession, str], DataFrame]:
    if text not in all_plans():
        raise ValueError(text)
    return all_plans()[text]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tierload", description="Load a layered warehouse."
    )
    parser.add_argument(
        "--no-hive",
        dest="hive",
        action="store_false",
        help="do without the Hive metastore; catalog tables are then forgotten when the job ends",
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str, handler: Callable, description: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=description, description=description)
        command.set_defaults(run=handler)
        return command

    run = add_job("run", _run, "Run the table loads of a TOML file and report each.")
    run.add_argument("config")
    run.add_argument(
        "--start", type=date_or_time, help="first date or time to extract, inclusive"
    )
    run.add_argument(
        "--end", type=date_or_time, help="last date or time to extract, inclusive"
    )
    run.add_argument(
        "--parallel", type=int, help="loads to run at once; by default as configured"
    )
    run.add_argument(
        "--resume", type=date_or_time, help="the run time of a run to finish"
    )

    flow = add_job(
        "layered-flow",
        _run_layered_flow,
        "Carry landed payments through raw, ods and mart.",
    )
    intraday = add_job(
        "load-today", _load_today, "Refresh the landed payments created so far today."
    )
    intraday.add_argument(
        "--name", default="payments_by_arrival", help="the raw table's name"
    )
    sync = add_job(
        "sync-landed",
        _sync_landed,
        "Load the payment files that are new or landed again.",
    )
    for command in flow, intraday, sync:
        command.add_argument(
            "--landing", required=True, help="folder of landed JSON files"
        )
        command.add_argument("--database", required=True)
        command.add_argument(
            "--location", help="where to put the database if it is new"
        )
    for command in run, flow, intraday, sync:
        command.add_argument(
            "--run-time", type=date_or_time, help="in UTC; by default now"
        )

    nightly = add_job(
        "land-yesterday", _land_yesterday, "Export the rows created yesterday as JSON."
    )
    nightly.add_argument(
        "--layer", required=True, choices=[layer.value for layer in Layer]
    )
    nightly.add_argument("--database", required=True)
    nightly.add_argument(
        "--name", required=True, help="the table's name without its layer"
    )
    nightly.add_argument(
        "--period-column", help="the table's period column, if it has one"
    )
    nightly.add_argument("--landing", required=True, help="root of the landing zone")
    nightly.add_argument(
        "--run-day", type=date.fromisoformat, help="by default today in UTC"
    )
    for command in flow, intraday, sync, nightly:
        command.add_argument(
            "--buckets", help="a TOML file whose [buckets] give access to stores"
        )

    subparsers.add_parser("plans", help="List the ready-made plans.")
    plan = add_job(
        "plan", _run_plan, "Run a ready-made plan on a folder of exports, in a sandbox."
    )
    plan.add_argument("plan", type=plan_name, help="such as period_loads.load_period")
    plan.add_argument("data_dir")
    return parser
