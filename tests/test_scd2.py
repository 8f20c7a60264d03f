"""Test Type 2 slowly changing dimensions (SCD2)."""

from datetime import datetime

import pytest

from tripstar.operators.scd2 import Scd2Dimension
from tripstar.schemas import BOOLEAN, LONG, STRING, TIMESTAMP_NTZ, build_schema
from tripstar.sources.tables import create_literal_df

NAME_DIMENSION = Scd2Dimension("id", ("name",), "sk")
T1, T2, T3, T4, T5 = (datetime(2025, month, 1) for month in range(1, 6))

# T1: initial load. T2: changed, missing and new IDs. T3: reverted and nulled values. T4: no change.
SNAPSHOTS = {
    T1: {1: "A", 2: "B", 3: "C"},
    T2: {1: "A", 2: "X", 4: "D"},
    T3: {2: "B", 3: None},
    T4: {2: "B", 3: None},
}
EXPECTED_HISTORY = [
    (1, 1, "A", T1, None, True),
    (2, 2, "B", T1, T2, False),
    (3, 3, "C", T1, T3, False),
    (4, 2, "X", T2, T3, False),
    (5, 4, "D", T2, None, True),
    (6, 2, "B", T3, None, True),
    (7, 3, None, T3, None, True),
]


def history(spark, rows):
    validity_fields = {
        "valid_from": TIMESTAMP_NTZ,
        "valid_to": TIMESTAMP_NTZ,
        "is_current": BOOLEAN,
    }
    return create_literal_df(
        spark, rows, build_schema(sk=LONG, id=LONG, name=STRING, **validity_fields)
    )


def create_staging_df(spark, snapshots):
    rows = [
        (*entry, valid_from)
        for valid_from, snapshot in snapshots.items()
        for entry in snapshot.items()
    ]
    return create_literal_df(
        spark, rows, build_schema(id=LONG, name=STRING, valid_from=TIMESTAMP_NTZ)
    )


def merged(spark, history_rows, snapshots):
    return sorted(
        NAME_DIMENSION.merge(
            history(spark, history_rows), create_staging_df(spark, snapshots)
        ).history.collect()
    )


def test_incremental_merge_builds_expected_history(spark):
    history_rows = []
    for valid_from, snapshot in SNAPSHOTS.items():
        history_rows = merged(spark, history_rows, {valid_from: snapshot})
    assert history_rows == EXPECTED_HISTORY


def test_batch_merge_builds_expected_history_and_point_in_time_keys(spark):
    result = NAME_DIMENSION.merge(
        history(spark, []), create_staging_df(spark, SNAPSHOTS)
    )
    assert sorted(result.history.collect()) == EXPECTED_HISTORY
    keys_df = result.keys.where("id = 2").select("valid_from", "sk")
    assert dict(keys_df.collect()) == {T1: 2, T2: 4, T3: 6, T4: 6}


@pytest.mark.parametrize("name", ["CAFÉ", "Café ", "Cafe\u0301", None])
def test_change_detection_uses_exact_string_comparison(spark, name):
    history_df = history(spark, [(1, 1, "Café", T1, None, True)])
    changes_df = NAME_DIMENSION.detect_changes(
        history_df, create_staging_df(spark, {T2: {1: name}})
    )
    assert changes_df.collect() == [(1, 1, "changed", "name")]


def test_merge_makes_minimal_changes_to_inconsistent_history(spark):
    duplicate_current_rows = [(1, 1, "A", T1, None, True), (9, 1, "B", T1, None, True)]
    null_current_flag_rows = [(3, 2, "C", T1, None, None)]
    assert merged(
        spark, duplicate_current_rows + null_current_flag_rows, {T2: {1: "A", 2: "C"}}
    ) == [
        duplicate_current_rows[0],
        null_current_flag_rows[0],
        (9, 1, "B", T1, T2, False),
        (10, 1, "A", T2, None, True),
        (11, 2, "C", T2, None, True),
    ]


def test_previously_merged_snapshots_resolve_to_existing_keys(spark):
    original_keys_df = NAME_DIMENSION.merge(
        history(spark, []), create_staging_df(spark, SNAPSHOTS)
    ).keys
    recorded_keys_df = NAME_DIMENSION.recorded_keys(
        history(spark, EXPECTED_HISTORY),
        create_staging_df(spark, {**SNAPSHOTS, T5: {2: "X"}}),
    )
    assert set(recorded_keys_df.collect()) == {
        *original_keys_df.collect(),
        (2, "X", T5, None),
    }


def test_timeline_resolves_overlaps_and_preserves_gaps(spark):
    versions = [
        (1, 1, "open", T1, None, True),
        (2, 1, "inside", T2, T3, False),
        (3, 1, "empty", T4, T4, False),
        (4, 2, "early", T1, T2, False),
        (5, 2, "reversed", T5, T3, False),
    ]
    intervals_df = NAME_DIMENSION.timeline(history(spark, versions)).select(
        "id", "valid_from", "valid_to", "name"
    )
    assert sorted(intervals_df.collect()) == [
        (1, T1, T2, "open"),
        (1, T2, T3, "inside"),
        (1, T3, T4, "open"),
        (1, T4, None, "open"),
        (2, T1, T2, "early"),
    ]
