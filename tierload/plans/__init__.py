"""Example pipelines that run on a directory of Parquet exports from the payments warehouse.

Each plan is a function that takes `(spark, data_dir)` and returns a DataFrame. Plans that write
data use an isolated sandbox and read their results back from it, demonstrating a job end to end
on real data without touching production tables. Each module's companion `<module>_sql.py` defines
the expected results independently, in DuckDB SQL over the same exports.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plans keyed by qualified name, such as `period_loads.load_period`."""
    plans = {}
    for module_info in pkgutil.iter_modules(__path__):
        if module_info.name == "sandbox" or module_info.name.endswith("_sql"):
            continue
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                plans[f"{module_info.name}.{name}"] = function
    return plans
