"""JSON loads with schema inference and schema evolution."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trim, when

from tierload.errors import LoadRefused
from tierload.functions.columns import column
from tierload.functions.times import TimeLike
from tierload.loads.basic import (
    add_new_columns,
    append_rows,
    ensure_table,
    load_snapshot,
)
from tierload.loads.quarantine import Quarantine, load_id
from tierload.sources.evolving import evolve_schema, build_typed_columns
from tierload.sources.inference import (
    infer_json_schema,
    objects_to_infer,
    read_inferred,
)
from tierload.sources.lines import NOT_OBJECT, parse_json_objects
from tierload.storage import Staging
from tierload.targets.base import FileTarget
from tierload.targets.folder import Folder


def load_inferred(
    lines: DataFrame,
    target: FileTarget,
    loaded_at: TimeLike | None = None,
    *,
    maps: Collection[str] = (),
) -> None:
    """Fully refresh the target with one row per JSON object in `lines` (from `scan_lines`).

    A new table's schema is inferred from all the objects. For an existing table, new fields are
    added, missing fields are filled with nulls, and incompatible types are rejected. Non-blank
    lines that are not JSON objects go to the target's quarantine. Objects with dynamic keys are
    detected and stored as maps; `maps` can specify more, as in `infer_json_schema`.
    """
    objects_df = objects_to_infer(lines.filter(trim("body") != ""))
    with Staging(target.spark) as staging:
        parsed_df = _quarantine_non_objects(
            objects_df, target, load_id(loaded_at), staging
        )
        existing_schema = target.schema() if target.exists() else None
        batch_df = read_inferred(
            parsed_df, infer_json_schema(parsed_df, existing_schema, maps)
        )
        add_new_columns(batch_df, target)
        load_snapshot(batch_df, target, loaded_at)


def append_documents(
    documents: DataFrame,
    target: Folder,
    loaded_at: TimeLike | None = None,
    *,
    keep: Sequence[str] = (),
    maps: Collection[str] = (),
    batch_name: str | None = None,
) -> None:
    """Append the JSON objects in `body` as typed columns, along with the columns in `keep`.

    The target schema evolves to include the batch's fields at any depth (see `sources.evolving`).
    Type conflicts never fail a batch, and existing rows are never rewritten. The target must be a
    `Folder`, since Spark cannot add a nested field to a catalog table. Non-object bodies go to the
    quarantine, where batches that share a load timestamp each need a distinct `batch_name`.
    """
    if not isinstance(target, Folder):
        raise LoadRefused(
            f"{target.table} must be a folder, so that it can gain nested fields"
        )
    with Staging(target.spark) as staging:
        parsed_df = _quarantine_non_objects(
            parse_json_objects(documents),
            target,
            load_id(loaded_at, batch_name),
            staging,
        )
        passthrough_columns = list(map(column, keep))
        ensure_table(parsed_df.select(*passthrough_columns), target)
        schema = evolve_schema(parsed_df, target.schema(), maps)
        target.add_nested_fields(schema)
        append_rows(
            parsed_df.select(*passthrough_columns, *build_typed_columns(schema)),
            target,
            loaded_at,
        )


def _quarantine_non_objects(
    df: DataFrame, target: FileTarget, load_name: str, staging: Staging
) -> DataFrame:
    """Quarantine lines that are not JSON objects and return the rest, parsing each only once."""
    is_object = col("fields").isNotNull()
    parsed_df = staging.keep(df.withColumn("body", when(~is_object, col("body"))))
    rejected_df = parsed_df.filter(~is_object).withColumns(
        {"reason": lit(NOT_OBJECT), "field_name": lit(None).cast("string")}
    )
    Quarantine.beside(target).put_lines(rejected_df, load_name)
    return parsed_df.filter(is_object)
