import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import at, to_multiset, day, create_df
from tierload import Dimension, Quarantine, scd_type1, scd_type2
from tierload.functions.dates import last_day_of_month, month_range
from tierload.loads import key_buckets, scd_type2_from_extracts
from tierload.operators.extracts import diff_extracts
from tierload.operators.versions import (
    build_versions,
    members_at_month_ends,
    number_versions,
)

SCHEMA_DDL = "key int, seq int, changed timestamp_ntz, tier string"
TIER_DIMENSION = Dimension("key", "changed", "seq", ["tier"])
VERSION_COLUMNS = "key", "valid_from", "valid_to", "tier"


def generate_changes(seed, count=160):
    """Generate changes with ties, duplicates, nulls and no-ops, about half on one hot key."""
    rng = random.Random(seed)
    days = [
        at("1969-12-31"),
        *(at("2024-01-30") + timedelta(offset) for offset in (0, 1, 2, 40, 75)),
    ]
    changes = [
        (
            rng.choice([0, 0, 0, 1, 2, rng.randrange(30)]),
            seq,
            rng.choice(days) + timedelta(hours=rng.randrange(0, 24, 3)),
            rng.choice(["a", "a", "a", "A", None]),
        )
        for seq in range(count)
    ]
    changes += rng.sample(changes, 10)
    rng.shuffle(changes)
    return changes


def build_timelines(changes):
    timelines = defaultdict(dict)
    for key, _, changed_at, tier in sorted(changes, key=lambda change: change[1]):
        timelines[key][changed_at] = tier
    return {key: sorted(timeline.items()) for key, timeline in timelines.items()}


def compute_expected_versions(changes):
    for key, timeline in build_timelines(changes).items():
        versions = [
            state
            for i, state in enumerate(timeline)
            if i == 0 or state[1] != timeline[i - 1][1]
        ]
        end_times = [ts for ts, _ in versions[1:]] + [None]
        for version_no, ((valid_from, tier), valid_to) in enumerate(
            zip(versions, end_times), 1
        ):
            yield key, valid_from, valid_to, tier, version_no


@pytest.mark.parametrize(
    "slice_width", [timedelta(hours=7), timedelta(days=1), timedelta(days=999)]
)
def test_versions_are_independent_of_slice_width(spark, slice_width):
    changes = generate_changes(slice_width.days, 300)
    changes_df = create_df(spark, SCHEMA_DDL, [*changes, (0, 999, None, "z")])
    versions_df = build_versions(
        changes_df, "key", "changed", "seq", "tier", slice_width
    )
    numbered_df = number_versions(versions_df, "key", slice_width)
    assert to_multiset(numbered_df, *VERSION_COLUMNS, "version_no") == to_multiset(
        compute_expected_versions(changes)
    )


MONTHS = month_range(day("2024-01-01"), day("2024-04-01"))
EXTRACTS = [
    *[(1, month, "a") for month in MONTHS],
    (1, MONTHS[0], "a"),
    (2, MONTHS[0], None),
    (2, MONTHS[2], None),
    (3, MONTHS[1], "a"),
    (3, MONTHS[2], None),
    (3, MONTHS[3], None),
]


def test_diff_of_successive_extracts_produces_change_feed(spark):
    changes_df = diff_extracts(
        create_df(spark, "key int, taken date, tier string", EXTRACTS),
        "key",
        "taken",
        ["tier"],
    )
    assert to_multiset(
        changes_df, "taken", "key", "change_kind", "old.tier", "new.tier"
    ) == to_multiset(
        [
            (MONTHS[1], 2, "removed", None, None),
            (MONTHS[2], 2, "added", None, None),
            (MONTHS[3], 2, "removed", None, None),
            (MONTHS[1], 3, "added", None, "a"),
            (MONTHS[2], 3, "changed", "a", None),
        ]
    )


def test_counts_members_as_of_each_month_end(spark):
    changes = generate_changes(11)
    expected = Counter()
    for month_end in map(last_day_of_month, MONTHS[:3]):
        for timeline in build_timelines(changes).values():
            tier_history = [tier for ts, tier in timeline if ts.date() <= month_end]
            expected.update((month_end, tier) for tier in tier_history[-1:])
    changes_df = create_df(spark, SCHEMA_DDL, [*changes, (99, 0, None, "z")])
    counts_df = members_at_month_ends(
        changes_df, "key", "changed", "seq", "tier", MONTHS[0], MONTHS[2]
    )
    assert to_multiset(counts_df) == to_multiset(
        (*group, count) for group, count in expected.items()
    )
