"""Tests for downstream reach estimation on synthetic graphs."""

import pytest

from stakegraph.operators.sketches import estimate_downstream_reach
from tests.support import brute_force, data
from tests.support.data import collect_row_set


def compute_exact_reach(lots_text):
    holdings = brute_force.holdings_by_holder(
        brute_force.lots_to_stakes(data.parse_lots(lots_text))
    )
    return {
        (holder, len(brute_force.find_reachable(holdings, holder)))
        for holder in holdings
    }


def test_each_sketch_is_finalized_once_regardless_of_depth(spark, saved_steps):
    chain = " ".join(f"{company},{company + 1},0.1" for company in range(6))
    assert collect_row_set(
        estimate_downstream_reach(data.lots(spark, chain))
    ) == compute_exact_reach(chain)
    assert (
        sum(row_count for columns, row_count in saved_steps if "sketch" in columns)
        == 2 * 6
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_cycles_and_multiple_paths_do_not_double_count(request, session):
    lots_text = (
        "1,2,0.1 2,3,0.1 3,2,0 3,4,0.1 4,5,0.1 5,4,0.1 5,6,0.1 1,5,0.1 2,7,0.1 8,6,0.1"
    )
    assert collect_row_set(
        estimate_downstream_reach(
            data.lots(request.getfixturevalue(session), lots_text)
        )
    ) == compute_exact_reach(lots_text)
