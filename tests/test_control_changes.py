"""Tests that control changes match a brute-force reference and keep no state for irrelevant stakes."""

import random
from collections import Counter
from decimal import Decimal

import pytest

from stakegraph.operators import filings, timeline
from stakegraph.plans import frontier
from tests.support import data
from tests.support.data import collect_row_set

SHARES = [
    Decimal(share)
    for share in ("0", "0.1", "0.25", "0.25", "0.3", "0.5", "0.500000001", "0.6", "1")
]


def compute_control_changes(spark, initial_stakes, filed_stakes):
    stakes = data.table(
        spark, [(*pair, share) for pair, share in initial_stakes.items()], "holdings"
    )
    filing_rows = [
        (filing_id, *pair, filed_stakes[pair], data.BASE_TIMESTAMP, data.BASE_TIMESTAMP)
        for filing_id, pair in enumerate(filed_stakes)
    ]
    return collect_row_set(
        timeline.control_changes(
            filings.build_change_log(
                stakes, data.table(spark, filing_rows, "stake_filings")
            )
        )
    )


def compute_expected_control_pairs(stakes):
    for controller in {holder for holder, _ in stakes}:
        group, new_members = set(), {controller}
        while new_members:
            group |= new_members
            pooled_shares = Counter()
            for (holder, company), share in stakes.items():
                pooled_shares[company] += share * (holder in group)
            new_members = {
                company for company, share in pooled_shares.items() if 2 * share > 1
            } - group
        yield from ((controller, company) for company in group - {controller})


@pytest.mark.parametrize(
    ("session", "deep_steps"), [("spark", 20), ("spark", 1), ("shuffling_spark", 20)]
)
def test_control_changes_match_brute_force(request, monkeypatch, session, deep_steps):
    monkeypatch.setattr(frontier, "DEEP_STEPS", deep_steps)
    rng = random.Random(0)
    initial_stakes = {}
    filed_stakes = {}
    expected = set()
    for first_id in range(0, 3000, 10):
        stakes, updates = (
            {
                tuple(rng.sample(range(first_id, first_id + 6), 2)): rng.choice(SHARES)
                for _ in range(size)
            }
            for size in (14, 3)
        )
        before, after = set(compute_expected_control_pairs(stakes)), set(
            compute_expected_control_pairs(stakes | updates)
        )
        expected |= {
            (*pair, "gained" if pair in after else "lost") for pair in before ^ after
        }
        initial_stakes |= stakes
        filed_stakes |= updates
    assert (
        compute_control_changes(
            request.getfixturevalue(session), initial_stakes, filed_stakes
        )
        == expected
    )


def test_keeps_no_positions_for_minority_stakes_that_cannot_reach_majority(
    spark, saved_steps
):
    # The last company in a chain raises its stakes in 100 companies from 10% to 20% and acquires one more company.
    chain = {(node, node + 1): Decimal("0.6") for node in range(4)}
    minority_stakes = {(4, company): Decimal("0.1") for company in range(100, 200)}
    filed_stakes = dict.fromkeys(minority_stakes, Decimal("0.2")) | {
        (4, 5): Decimal("0.6")
    }
    assert compute_control_changes(spark, chain | minority_stakes, filed_stakes) == {
        (node, 5, "gained") for node in range(5)
    }
    assert (
        sum(row_count for columns, row_count in saved_steps if "controller" in columns)
        == 5 + 15
    )


def test_unchanged_deep_group_is_not_fully_expanded(spark, monkeypatch, saved_steps):
    monkeypatch.setattr(frontier, "DEEP_STEPS", 2)
    chain = {(node, node + 1): Decimal("0.6") for node in range(30)}
    assert compute_control_changes(spark, chain, {(-1, -2): Decimal("0.6")}) == {
        (-1, -2, "gained")
    }
    assert sum("controller" in columns for columns, _ in saved_steps) < 10
