"""Assign surrogate keys to dimension members and load the facts that reference them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod, row_number, struct

from tierload.errors import LoadRefused
from tierload.functions.columns import column
from tierload.functions.times import literal
from tierload.naming import LOAD_STAMP, quote
from tierload.operators.skew import join_lookup
from tierload.operators.time_range import filter_time_range
from tierload.targets.base import FileTarget

RUN_DAY = "run_dt"
KEYED_ON = "keyed_dt"
FIRST_DESCRIBED = "described_dt"
LAST_DESCRIBED = "last_described_dt"

# Number of interleaved key sequences (hash buckets) for new members, which avoids a global sort.
SEQUENCES = 4096


@dataclass(frozen=True)
class Star:
    """A star schema with one dimension and a fact table partitioned by `run_dt`.

    In both tables, `natural_key` is the source ID column and `surrogate_key` is the generated key.
    """

    dimension: FileTarget
    facts: FileTarget
    natural_key: str
    surrogate_key: str
    attributes: Sequence[str]

    def run(
        self,
        run_date: date,
        extract: DataFrame,
        source: DataFrame,
        arrival_column: str = LOAD_STAMP,
    ) -> None:
        """Load one day's dimension extract and the facts that arrived since the previous run.

        Each new member gets a permanent surrogate key greater than all existing keys. A member that
        appears only in facts is an inferred member, with null attributes until an extract includes
        it. Facts are written to the partition for their run date, so reruns are idempotent.

        Keys are saved to a separate append-only table before any row references them, so a failure
        cannot change an assigned key.
        """
        if self.facts.table.partition_columns != (RUN_DAY,):
            raise LoadRefused(
                f"{self.facts.table} must be partitioned by {RUN_DAY} alone"
            )
        facts = filter_time_range(
            source, *self._window(run_date), time_column=arrival_column
        )
        key_map = self._give_keys(run_date, extract, facts)
        self._describe_members(run_date, extract, key_map)
        key_lookup = key_map.drop(KEYED_ON)
        keyed_facts = join_lookup(
            facts, key_lookup, self.natural_key, at_most=key_lookup.count()
        )
        output_df = self.facts.fit(keyed_facts.withColumn(RUN_DAY, literal(run_date)))
        self.facts.replace_partitions(output_df, regroup=False)

    def _window(self, run_date: date) -> tuple[date | None, date]:
        """Return the run's arrival date range, which is empty if a later run already covered it."""
        partitions = self.facts.partitions() if self.facts.exists() else ()
        loaded_dates = {date.fromisoformat(value) for (value,) in partitions}
        if run_date not in loaded_dates and any(d > run_date for d in loaded_dates):
            return run_date + timedelta(days=1), run_date
        start_candidates = [d + timedelta(days=1) for d in loaded_dates if d < run_date]
        return max(start_candidates, default=None), run_date

    def _give_keys(
        self, run_date: date, extract: DataFrame, facts: DataFrame
    ) -> DataFrame:
        """Append a surrogate key for each new member to `<name>_keys` and return the full table."""
        natural_col = column(self.natural_key)
        surrogate_col = column(self.surrogate_key)
        natural_keys = (
            extract.select(natural_col)
            .union(facts.select(natural_col))
            .dropna()
            .distinct()
        )

        def assign_keys(members: DataFrame, max_key: int) -> DataFrame:
            bucket = pmod(F.hash(natural_col), lit(SEQUENCES))
            row_num = (
                row_number()
                .over(Window.partitionBy(bucket).orderBy(natural_col))
                .cast("bigint")
            )
            new_key = (max_key + 1 + (row_num - 1) * SEQUENCES + bucket).alias(
                self.surrogate_key
            )
            return members.select(
                natural_col, new_key, literal(run_date).alias(KEYED_ON)
            )

        key_map = self.dimension.companion("keys")
        key_map.create(assign_keys(natural_keys, 0).schema)
        agg_exprs = count("*"), coalesce(F.max(surrogate_col), lit(0))
        n_keys, max_key = key_map.read().agg(*agg_exprs).first()
        if n_keys == 0 and self.dimension.exists():
            # Seed the key map from a dimension built without one, preserving its existing keys.
            key_map.replace_all(
                key_map.fit(
                    self.dimension.read().select(natural_col, surrogate_col, KEYED_ON)
                )
            )
            n_keys, max_key = key_map.read().agg(*agg_exprs).first()
        new_members = join_lookup(
            natural_keys,
            key_map.read().select(natural_col),
            self.natural_key,
            "anti",
            n_keys,
        )
        key_map.append(key_map.fit(assign_keys(new_members, max_key)))
        return key_map.read()

    def _describe_members(
        self, run_date: date, extract: DataFrame, key_map: DataFrame
    ) -> None:
        """Rebuild the dimension with each member's latest attributes and first/last extract dates.

        Each extract is a full snapshot of the members.
        """
        natural_col = column(self.natural_key)
        attributes = list(map(quote, self.attributes))
        date_columns = [FIRST_DESCRIBED, LAST_DESCRIBED]
        versions = extract.select(
            natural_col,
            *(literal(run_date).alias(c) for c in date_columns),
            *attributes,
        )
        if self.dimension.exists():
            versions = versions.union(
                self.dimension.read().select(natural_col, *date_columns, *attributes)
            )
        latest_df = versions.groupBy(natural_col).agg(
            F.min(FIRST_DESCRIBED).alias(FIRST_DESCRIBED),
            F.max(struct(LAST_DESCRIBED, *attributes)).alias("_latest"),
        )
        latest_df = latest_df.select(natural_col, FIRST_DESCRIBED, "_latest.*")
        members = join_lookup(key_map, latest_df, self.natural_key)
        self.dimension.replace_all(self.dimension.fit(members))
