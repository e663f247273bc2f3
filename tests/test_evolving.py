"""Check schemaless document loads against Python's JSON parser. Malformed inputs are synthetic."""

import json
from collections import Counter, defaultdict
from contextlib import suppress

import pytest

from tests.support import to_multiset, exports, run_sql, values
from tierload import Quarantine
from tierload.loads import append_documents, load_inferred
from tierload.plans import documents

BATCHES = [
    [
        '{"id": 1, "size": 1, "phone": "1", "at": {"code": 7}, "seen": {"u0": 1}, "none": []}',
        '{"log": [{"by": "x"}, null], "twice": "a", "twice": true, "": "nameless"}',
        "",
        '{"cut": ',
    ],
    [
        '{"size": 1.5, "Size": "XL", "phone": ["2", null, "3"], "at": {"code": "N1", "a/b~": 1}}',
        '{"log": [1, "1", {"by": {"id": 2}}, [[true]], {}], "caps": {"EUR": 1, "eur": [2]}}',
        *(json.dumps({"seen": {f"u{n}": n}}) for n in range(30)),
    ],
    [
        f'{{"size": {2**63 - 1}, "none": [{{"now": {10**30}}}], "seen": {{"u0": "x"}}}}',
        '{"size": 2, "at": null, "phone": {"home": "4"}, "utc_upload_dttm": 5}',
        "[1]",
    ],
]


def iter_json_objects(rows):
    for key, body in rows:
        with suppress(ValueError):
            if isinstance(document := json.loads(body), dict):
                yield key, document


def iter_leaves(value, path=""):
    if isinstance(value, dict | list):
        for name, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from iter_leaves(
                child, f"{path}/{str(name).replace('~', '~0').replace('/', '~1')}"
            )
    elif isinstance(value, str):
        yield path, value, None, None
    elif isinstance(value, bool):
        yield path, None, None, value
    elif value is not None:
        yield path, None, float(value), None


def collect_json_leaves(rows):
    return to_multiset(
        (key, *leaf)
        for key, document in iter_json_objects(rows)
        for leaf in iter_leaves(document)
    )


@pytest.fixture(scope="module")
def profiles():
    return run_sql(exports("sf0.01"), "SELECT profile_id, body FROM profile_docs")[1]


def test_evolving_load_round_trips_all_profile_values(spark, profiles):
    assert to_multiset(
        documents.collection_evolving_load(spark, exports("sf0.01"))
    ) == collect_json_leaves(profiles)


def test_inferred_profile_schema_and_counts_match_reference_traversal(spark, profiles):
    def iter_path_types(value, path):
        if value is not None:
            yield path, type(value)
        if isinstance(value, list):
            yield from (
                pair for item in value for pair in iter_path_types(item, f"{path}[]")
            )
        for name, child in value.items() if isinstance(value, dict) else ():
            segment = "{}" if path in ("campaigns", "limits") else f".{name}"
            yield from iter_path_types(child, path + segment)

    types_by_path = defaultdict(set)
    non_null_counts = Counter()
    for _, document in iter_json_objects(profiles):
        regular_fields = (
            item
            for item in document.items()
            if item[0].islower() and "." not in item[0]
        )
        path_types = {
            pair
            for name, value in regular_fields
            for pair in iter_path_types(value, name)
        }
        non_null_counts.update({path for path, _ in path_types})
        for path, value_type in path_types:
            types_by_path[path].add(value_type)

    def infer_type(path):
        observed_types = types_by_path[path]
        object_type = (
            "struct"
            if any(other.startswith(f"{path}.") for other in types_by_path)
            else "map"
        )
        spark_types = {
            bool: "boolean",
            int: "bigint",
            float: "double",
            list: "array",
            dict: object_type,
        }
        if observed_types == {int, float}:
            return "double"
        return (
            spark_types.get(*observed_types, "string")
            if len(observed_types) == 1
            else "string"
        )

    string_prefixes = tuple(
        path + sep
        for path in types_by_path
        if infer_type(path) == "string"
        for sep in ".["
    )
    expected = [
        (path, infer_type(path), non_null_counts[path])
        for path in types_by_path
        if not path.startswith(string_prefixes)
    ]
    irregular_fields = [("Title_2", "string", 1), ("address.city", "string", 1)]
    report_df = documents.profiles_inferred_table(spark, exports("sf0.01")).filter(
        "n_filled > 0"
    )
    assert to_multiset(report_df) == to_multiset(expected + irregular_fields)
