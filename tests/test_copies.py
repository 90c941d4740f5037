"""Tests that large-input code paths do not materialize extra copies of stakes for joins. All lots are synthetic."""

from decimal import Decimal

from stakegraph.learning.unusual_groups import build_group_features
from stakegraph.operators.connectivity import ownership_distance
from stakegraph.operators.groups import CorporateGroups
from stakegraph.operators.reduction import reduction_trace
from tests.support import data
from tests.support.data import collect_row_set


def test_ownership_distance_materializes_edges_once(shuffling_spark, saved_steps):
    stakes = data.lots(shuffling_spark, "1,2,0.1 2,3,0.1 4,5,0.1")
    distances = ownership_distance(
        stakes, data.create_pairs_df(shuffling_spark, (1, 3), (3, 1))
    )
    assert collect_row_set(distances) == {(1, 3, 2), (3, 1, None)}
    assert [
        row_count
        for columns, row_count in saved_steps
        if {"forwards", "src", "dst"} <= columns
    ] == [6]


def test_reduction_trace_materializes_stakes_once_per_step(
    shuffling_spark, saved_steps
):
    stakes = data.lots(shuffling_spark, "1,2,0.6 2,3,0.6 2,4,0.1")
    trace = reduction_trace(stakes, data.ids(shuffling_spark, 1, 3))
    assert collect_row_set(trace) == {(1, "prune", 4), (2, "contract", 2)}
    assert [row_count for columns, row_count in saved_steps if "share" in columns] == [
        3,
        2,
        1,
    ]


def test_intergroup_stakes_aggregate_widely_held_company_without_materializing_join(
    shuffling_spark, saved_steps
):
    small_lots = " ".join(f"{holder},9,0.01" for holder in range(10, 30))
    groups = CorporateGroups(
        data.lots(
            shuffling_spark, f"1,2,0.6 1,9,0.1 2,9,0.1 8,9,0.6 2,8,0.1 {small_lots}"
        )
    )
    expected_small_stakes = {
        (holder, 8, 1, 1, Decimal("0.01")) for holder in range(10, 30)
    }
    assert collect_row_set(groups.intergroup_stakes()) == {
        (1, 8, 3, 2, Decimal("0.2")),
        *expected_small_stakes,
    }
    assert not any("dst_head" in columns for columns, _ in saved_steps)


def test_group_members_are_not_materialized_per_feature(shuffling_spark, saved_steps):
    companies = data.table(
        shuffling_spark, [(1, "north"), (2, "south")], "id bigint, site string"
    )
    features = build_group_features(
        CorporateGroups(data.lots(shuffling_spark, "1,2,0.6")), companies
    )
    assert collect_row_set(features) == {(1, 2, 1, 0, 0, 2)}
    assert not any({"head", "site"} <= columns for columns, _ in saved_steps)
