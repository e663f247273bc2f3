"""Orchestrate a list of table loads from a single entry point."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextlib import suppress
from dataclasses import dataclass, field
from enum import Enum
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tierload.errors import LoadRefused
from tierload.functions.columns import create_local_df
from tierload.functions.dates import utc_now
from tierload.functions.times import TimeLike, to_naive_utc
from tierload.loads.basic import append_rows, load_partitions, load_snapshot
from tierload.loads.dependencies import RunLog, find_upstream_loads
from tierload.loads.period import load_period
from tierload.loads.quarantine import Quarantine, load_id
from tierload.naming import PARTITION_MONTH
from tierload.sources.large_csv import LargeCsv
from tierload.sources.lines import LineSource
from tierload.storage import Staging
from tierload.targets.base import FileTarget, Target
from tierload.targets.landing import DatedKey

logger = logging.getLogger(__name__)

PENDING = "pending"
LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"
KEPT = "kept"


class Strategy(str, Enum):
    SNAPSHOT = "snapshot"
    PERIOD = "period"
    PARTITIONS = "partitions"
    APPEND = "append"
    LANDING = "landing"


@dataclass(frozen=True)
class TableLoad:
    """A source, its target and the load strategy. A callable `extract` runs when the load starts.

    `options` are passed to the load function, such as `safeguard` or `clear_gap_months` for a
    period load. Malformed lines and undated rows go to `quarantine`, which defaults to a companion
    table for file targets.

    `reads` lists the source's input paths and the `place` of each input table. The load runs after
    any loads that write to those locations or whose `name` is in `after`.
    """

    extract: Callable[[], DataFrame] | LineSource | LargeCsv
    target: Target | DatedKey
    strategy: Strategy
    options: Mapping[str, object] = field(default_factory=dict)
    quarantine: Quarantine | None = None
    reads: Collection[str] = ()
    after: Collection[str] = ()
    name: str = ""

    def __post_init__(self) -> None:
        object.__setattr__(self, "name", self.name or self.target.table.layered_name)
        if isinstance(self.target, DatedKey) != (self.strategy == Strategy.LANDING):
            raise ValueError(
                f"{self.target.table}: a landing takes the strategy 'landing' alone"
            )
        if self.quarantine is None and isinstance(self.target, FileTarget):
            object.__setattr__(self, "quarantine", Quarantine.beside(self.target))
        if self.quarantine is None and isinstance(self.extract, LineSource):
            raise ValueError(
                f"{self.target.table} needs a quarantine for malformed lines"
            )


class LoadResult(NamedTuple):
    table_name: str
    outcome: str
    n_read: int | None = None
    n_rejected: int | None = None
    n_stored: int | None = None
    n_partitions: int | None = None
    error: str | None = None


_LOAD_RESULT_SCHEMA = (
    "table_name string, outcome string, n_read bigint, n_rejected bigint, n_stored bigint, "
    "n_partitions bigint, error string"
)


def run_loads(
    spark: SparkSession,
    loads: Sequence[TableLoad],
    loaded_at: TimeLike | None = None,
    max_parallel: int = 4,
    *,
    log: RunLog | None = None,
    resume: TimeLike | None = None,
) -> DataFrame:
    """Run loads in dependency order with a shared load timestamp; return a result row for each.

    Everything downstream of a failed load is skipped, and all other loads still run. Up to
    `max_parallel` run concurrently, so that small tables use capacity left idle by large ones.

    `resume` is the load timestamp of an earlier run in `log`. Loads completed in that run are not
    repeated unless an upstream load runs again.
    """
    upstream, results = find_upstream_loads(loads), {}
    if resume is not None and log is None:
        raise LoadRefused("only a run with a log can be resumed")
    previous_outcomes = {} if resume is None else log.outcomes(resume)
    loaded_at = utc_now() if loaded_at is None else loaded_at

    def record_result(index: int, result: LoadResult) -> None:
        results[index] = result
        if log:
            log.record(loaded_at, loads[index].target.place, result._asdict())

    def get_upstream_outcomes(index: int) -> set[str]:
        return {results[dependency].outcome for dependency in upstream[index]}

    for index in TopologicalSorter(upstream).static_order():
        load = loads[index]
        is_up_to_date = previous_outcomes.get(load.target.place) in (
            LOADED,
            KEPT,
        ) and get_upstream_outcomes(index) <= {KEPT}
        record_result(index, LoadResult(load.name, KEPT if is_up_to_date else PENDING))

    sorter, running = TopologicalSorter(upstream), {}
    sorter.prepare()
    with ThreadPoolExecutor(max_parallel) as pool:
        while sorter.is_active():
            for index in sorted(sorter.get_ready()):
                if get_upstream_outcomes(index) & {FAILED, SKIPPED}:
                    record_result(index, LoadResult(loads[index].name, SKIPPED))
                if results[index].outcome == PENDING:
                    future = pool.submit(_try_load, loads[index], loaded_at)
                else:
                    (future := Future()).set_result(results[index])
                running[future] = index
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                record_result(running[future], future.result())
                sorter.done(running.pop(future))
    return create_local_df(
        spark, [results[i] for i in range(len(loads))], _LOAD_RESULT_SCHEMA
    )


def _try_load(load: TableLoad, loaded_at: TimeLike) -> LoadResult:
    name, batch = load.name, None
    try:
        if isinstance(load.extract, LineSource):
            return LoadResult(name, LOADED, *_load_lines(load, load.extract, loaded_at))
        if isinstance(load.extract, LargeCsv):
            with Staging(load.extract.spark) as staging:
                return LoadResult(
                    name,
                    LOADED,
                    *_load_batch(load, load.extract.scan(staging), loaded_at),
                )
        batch = load.extract()
        return LoadResult(name, LOADED, *_load_batch(load, batch, loaded_at))
    except Exception as error:
        was_refused, n_read = isinstance(error, LoadRefused), None
        logger.error(
            "load of %s failed: %s", load.target.table, error, exc_info=not was_refused
        )
        if was_refused and batch is not None:
            with suppress(Exception):
                n_read = batch.count()
        return LoadResult(name, FAILED, n_read, error=str(error))


def _load_lines(
    load: TableLoad, source: LineSource, loaded_at: TimeLike
) -> tuple[int, int, int, int]:
    """Parse the lines once, quarantine the malformed ones and load the rest with `_load_batch`."""
    with Staging(source.spark) as staging:
        parsed = source.parse(staging).staged(staging)
        load.quarantine.put_lines(parsed.rejects(), load_id(loaded_at, source.paths))
        n_malformed = parsed.rejects().count()
        n_read, n_rejected, *target_counts = _load_batch(
            load, parsed.records(), loaded_at
        )
    return n_read + n_malformed, n_rejected + n_malformed, *target_counts


def _load_batch(
    load: TableLoad, batch: DataFrame, loaded_at: TimeLike
) -> tuple[int, int, int, int]:
    """Load the batch; return the read, rejected and stored row counts and the partition count.

    The source is counted separately only when the load does not already provide its row count.
    """
    target, options = load.target, load.options
    is_file_target = isinstance(target, FileTarget)
    n_read = None
    n_rejected = 0
    match Strategy(load.strategy):
        case Strategy.LANDING:
            df = batch.drop(PARTITION_MONTH)
            run_date = to_naive_utc(loaded_at).date()
            key = target.zone.land_json(df, target.table, run_date, target.day_offset)
            n_landed = batch.sparkSession.read.text(f"{target.zone.root}/{key}").count()
            return n_landed, 0, n_landed, 0
        case Strategy.PERIOD:
            period = load_period(
                batch, target, loaded_at, quarantine=load.quarantine, **options
            )
            n_read = period.n_rows
            n_rejected = period.n_undated
        case Strategy.SNAPSHOT:
            load_snapshot(batch, target, loaded_at, **options)
        case Strategy.PARTITIONS:
            n_read = batch.count()
            load_partitions(batch, target, loaded_at, **options)
        case Strategy.APPEND:
            n_read = batch.count()
            append_rows(batch, target, loaded_at, **options)
    n_stored = target.read().count()
    n_partitions = len(target.partitions()) if is_file_target else 0
    return n_stored if n_read is None else n_read, n_rejected, n_stored, n_partitions
