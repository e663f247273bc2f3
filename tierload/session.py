"""Spark session configuration. The rest of the library uses a caller-managed session."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MIN_LISTING_PARALLELISM = 16

_SETTING_LOCKS: dict[str, threading.RLock] = {}


def build_session(
    app_name: str, *, hive: bool = False, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `spark-submit` sets the master."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.enableHiveSupport() if hive else builder).getOrCreate()


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that scale file listing to the core count, unless already configured.

    By default Spark starts one task per directory, which costs more than the listing itself.
    """
    parallelism = max(spark.sparkContext.defaultParallelism, MIN_LISTING_PARALLELISM)
    return {
        LISTING_PARALLELISM_KEY: spark.conf.get(
            LISTING_PARALLELISM_KEY, str(parallelism)
        )
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply session settings and restore the previous values on exit.

    Each setting is locked for the duration of the block so threads cannot overwrite each other.
    """
    with ExitStack() as stack:
        for key, value in sorted(settings.items()):
            stack.enter_context(_SETTING_LOCKS.setdefault(key, threading.RLock()))
            previous_value = spark.conf.get(key, None)
            if previous_value is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, str(value))
        yield


@contextmanager
def meanwhile(spark: SparkSession, step: Callable[[], object]) -> Iterator[None]:
    """Run `step` in a background thread that inherits the caller's job group and scheduler pool.

    Exiting the block waits for `step` to finish, even if either fails. An exception from the
    block takes precedence over one from `step`.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(step))
        yield
    future.result()
