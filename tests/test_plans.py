"""Compare each plan that has an exact result with its reference SQL, using edge-case data."""

import pytest

from tests.awkward_exports import write_edge_case_exports
from tests.support import assert_matches_sql, exports
from tierload.plans import (
    dimensions,
    dimensions_sql,
    documents,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    write_edge_case_exports(exports("sf0.01"), export_dir)
    return str(export_dir)


def test_merchant_surrogate_keys_are_assigned_in_run_order(spark, data_dir):
    merchants_df = dimensions.dimension_surrogate_keys(spark, data_dir)
    assert_matches_sql(
        merchants_df.drop("merchant_key"),
        data_dir,
        dimensions_sql.MERCHANTS_WITH_SURROGATE_KEYS,
    )
    keys, run_dates = zip(
        *sorted(merchants_df.select("merchant_key", "keyed_dt").collect())
    )
    assert (
        keys[0] > 0
        and len(set(keys)) == len(keys)
        and list(run_dates) == sorted(run_dates)
    )
