"""Narrowly scoped queries must not materialize all-pairs state for a deep or wide control group."""

import random
from decimal import Decimal

import pytest

from stakegraph.operators import (
    connectivity,
    control,
    evidence,
    filings,
    interest,
    timeline,
)
from stakegraph.operators.growth import expand_groups, seed_controller_groups
from stakegraph.operators.stakes import consolidate_stakes
from stakegraph.plans import sized
from tests.support import data
from tests.support.data import collect_row_set

# An ownership pyramid (binary tree) in which company n holds 2n and 2n + 1.
PYRAMID_SIZE = 1023
PYRAMID_LOTS = " ".join(
    f"{company // 2},{company},0.6" for company in range(2, PYRAMID_SIZE + 1)
)


def stakes(spark, lots_text):
    return consolidate_stakes(data.lots(spark, lots_text))


def test_find_controllers_on_long_chain_uses_linear_state(spark, step_rows):
    # Company 1000 has a single majority holder, while controlling company -1 takes the combined stakes of the
    # last 501 companies in the chain.
    chain = " ".join(
        f"{company},{company + 1},0.6 {company},-1,0.001" for company in range(1000)
    )
    controllers_df = control.find_controllers(
        stakes(spark, chain), data.ids(spark, 1000, -1)
    ).drop("direct_share")
    expected_pooled = {
        (-1, company, Decimal(1000 - company) / 1000) for company in range(500)
    }
    assert collect_row_set(controllers_df) == expected_pooled | {
        (1000, company, Decimal("0.6")) for company in range(1000)
    }
    assert max(step_rows) <= 2000 + 1500


def test_contracted_company_controlling_its_root_counts_stakes_once(spark):
    stakes_df = stakes(spark, "1,2,0.6 2,1,0.6 2,3,0.3 1,3,0.25 2,4,0.3")
    controllers_df = control.find_controllers(stakes_df, data.ids(spark, 3, 4)).drop(
        "direct_share"
    )
    assert collect_row_set(controllers_df) == {
        (3, 1, Decimal("0.55")),
        (3, 2, Decimal("0.55")),
    }


def test_filing_outside_large_group_uses_linear_state(spark, step_rows):
    filings_df = data.table(
        spark,
        [(1, -1, -2, Decimal("0.6"), data.BASE_TIMESTAMP, data.BASE_TIMESTAMP)],
        "stake_filings",
    )
    assert collect_row_set(
        timeline.control_changes(
            filings.build_change_log(stakes(spark, PYRAMID_LOTS), filings_df)
        )
    ) == {(-1, -2, "gained")}
    assert max(step_rows) <= PYRAMID_SIZE


def test_filing_at_bottom_of_deep_and_wide_group_uses_linear_state(spark, step_rows):
    # Each of the 15 levels holds the next level and 333 leaf companies. The lowest level acquires one more.
    chain = " ".join(f"{level},{level + 1},0.6" for level in range(15))
    leaves = " ".join(f"{1 + leaf % 15},{100 + leaf},0.6" for leaf in range(4995))
    filings_df = data.table(
        spark,
        [(1, 15, -1, Decimal("0.6"), data.BASE_TIMESTAMP, data.BASE_TIMESTAMP)],
        "stake_filings",
    )
    changes_df = timeline.control_changes(
        filings.build_change_log(stakes(spark, f"{chain} {leaves}"), filings_df)
    )
    assert collect_row_set(changes_df) == {(level, -1, "gained") for level in range(16)}
    assert sum(step_rows) <= 1.1 * 5011


def test_critical_intermediaries_of_single_leaf(spark, step_rows):
    intermediaries_df = evidence.critical_intermediaries(
        stakes(spark, PYRAMID_LOTS), data.create_pairs_df(spark, (1, 512))
    )
    assert collect_row_set(intermediaries_df) == {
        (1, 512, 2**level) for level in range(1, 9)
    }
    assert max(step_rows) <= PYRAMID_SIZE


def test_critical_intermediaries_on_long_chain(spark, step_rows):
    # Controlling company 1000 requires the whole chain, but the first 501 companies are enough for company -1.
    chain = " ".join(
        f"{company},{company + 1},0.6 {company},-1,0.001" for company in range(1000)
    )
    intermediaries_df = evidence.critical_intermediaries(
        stakes(spark, chain), data.create_pairs_df(spark, (0, 1000), (0, -1))
    )
    assert collect_row_set(intermediaries_df) == {
        (0, 1000, company) for company in range(1, 1000)
    } | {(0, -1, company) for company in range(1, 501)}
    assert max(step_rows) <= 2000 + 1500 and len(step_rows) < 80


def test_critical_intermediaries_across_many_jointly_held_layers(spark, step_rows):
    # Each layer is held by the previous two. Controlling company -1 does not require the last four layers,
    # and company -2 is not critical for either target.
    layers = " ".join(
        f"{layer - 2},{layer},0.3 {layer - 1},{layer},0.3" for layer in range(2, 17)
    )
    stakes_df = stakes(
        spark, f"0,1,0.6 {layers} 0,-1,0.3 12,-1,0.3 16,-1,0.3 0,-2,0.6 -2,16,0.1"
    )
    intermediaries_df = evidence.critical_intermediaries(
        stakes_df, data.create_pairs_df(spark, (0, 16), (0, -1))
    )
    assert collect_row_set(intermediaries_df) == {
        (0, 16, layer) for layer in range(1, 16)
    } | {(0, -1, layer) for layer in range(1, 13)}
    assert max(step_rows) <= 36


def test_small_holders_are_not_propagated_to_subsidiaries(spark, step_rows):
    stakes_df = stakes(spark, " ".join(f"{-i},0,0.001 0,{i},1" for i in range(1, 1001)))
    assert collect_row_set(interest.beneficial_owners(stakes_df)) == set()
    assert (
        collect_row_set(
            interest.look_through_ownership(
                stakes_df, data.ids(spark, *range(-1000, 0))
            )
        )
        == set()
    )
    assert max(step_rows) <= 2000


@pytest.mark.parametrize("share", ["1", "0.9"])
def test_unrelated_large_stake_does_not_propagate_small_stakes_to_subsidiaries(
    spark, step_rows, share
):
    lots = (f"{-i},0,0.001 0,{i},{share} {-i},{5000 + i},0.6" for i in range(1, 1001))
    owners_df = interest.beneficial_owners(stakes(spark, " ".join(lots)))
    assert collect_row_set(
        owners_df.selectExpr("company", "owner", "round(interest, 6)")
    ) == {(5000 + i, -i, 0.6) for i in range(1, 1001)}
    assert max(step_rows) <= 3000


def test_ownership_distance_on_random_graph_uses_subquadratic_state(spark, step_rows):
    def measure_max_step_rows(size):
        rng = random.Random(size)
        stakes_df = stakes(
            spark,
            " ".join(
                f"{src},{rng.randrange(size)},0.1"
                for src in range(size)
                for _ in range(3)
            ),
        )
        step_rows.clear()
        pairs_df = data.create_pairs_df(
            spark, *(rng.sample(range(size), 2) for _ in range(size // 10))
        )
        connectivity.ownership_distance(stakes_df, pairs_df)
        return max(step_rows)

    baseline_rows = measure_max_step_rows(2000)
    assert baseline_rows < 5 * 6000 and measure_max_step_rows(4000) < 3 * baseline_rows


def test_round_numbers_are_independent_of_depth_when_skipping_chains(spark):
    chain = sized.save(
        stakes(spark, " ".join(f"{company},{company + 1},0.6" for company in range(30)))
    )
    positions = expand_groups(
        seed_controller_groups(data.ids(spark, 0)), chain, skip_chains=True
    )
    assert collect_row_set(positions.df.select("company", "round")) == {
        (company, min(company, 2)) for company in range(31)
    }
