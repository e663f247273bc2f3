"""Dependency resolution between the loads of a run, and a log of run outcomes."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from fnmatch import fnmatchcase
from graphlib import CycleError, TopologicalSorter
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from tierload.errors import LoadRefused
from tierload.functions.times import TimeLike
from tierload.loads.quarantine import load_id, short_digest
from tierload.storage import Storage

if TYPE_CHECKING:
    from tierload.loads.runner import TableLoad


def find_upstream_loads(loads: Sequence[TableLoad]) -> dict[int, set[int]]:
    """Map each load, by index, to the loads that write its inputs or are listed in its `after`.

    A load may read its own target. Circular dependencies raise `LoadRefused`.
    """
    locations = [load.target.place for load in loads]
    names = [load.name for load in loads]
    if len(set(locations)) < len(locations):
        raise LoadRefused("two loads of one run have the same target")
    upstream = {}
    for index, load in enumerate(loads):
        if unknown := set(load.after) - set(names):
            raise LoadRefused(
                f"{load.name} comes after {sorted(unknown)}, which the run lacks"
            )
        upstream[index] = {
            other_index
            for other_index, (location, name) in enumerate(zip(locations, names))
            if other_index != index
            if name in load.after
            or any(_locations_overlap(source, location) for source in load.reads)
        }
    try:
        TopologicalSorter(upstream).prepare()
    except CycleError as error:
        cycle = " -> ".join(names[index] for index in error.args[1])
        raise LoadRefused(f"these loads feed each other in a circle: {cycle}") from None
    return upstream


def _locations_overlap(left: str, right: str) -> bool:
    """Return whether one location equals or contains the other. Either may be a glob pattern."""

    def split_path(location: str) -> list[str]:
        return re.findall(
            "[^/]+", re.sub(r"\{.*?\}", "*", location.removeprefix("file:"))
        )

    segment_pairs = zip(split_path(left), split_path(right))
    return all(
        a == b or fnmatchcase(a, b) or fnmatchcase(b, a) for a, b in segment_pairs
    )


class RunLog:
    """Run outcomes, stored as one directory per run timestamp and one JSON file per load.

    Each outcome is written as soon as it is known, so even a killed run can be resumed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._storage = Storage(spark)
        self.folder = folder.rstrip("/")

    def record(
        self, run_time: TimeLike, location: str, outcome: Mapping[str, object]
    ) -> None:
        path = f"{self.folder}/{load_id(run_time)}/{short_digest(location)}.json"
        self._storage.write_text(
            path, json.dumps({"place": location, **outcome}) + "\n"
        )

    def outcomes(self, run_time: TimeLike) -> dict[str, str]:
        """Return the outcome for each target location, skipping truncated entries."""
        paths = self._storage.glob(f"{self.folder}/{load_id(run_time)}/*.json")
        if not paths:
            raise LoadRefused(f"{self.folder} has no run with the stamp {run_time}")
        texts = map(self._storage.read_text, paths)
        entries = (json.loads(text) for text in texts if text.endswith("\n"))
        return {entry["place"]: entry["outcome"] for entry in entries}
