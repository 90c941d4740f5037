import pytest

from stakegraph.operators import interest, walks
from stakegraph.operators.stakes import consolidate_stakes
from tests.support import brute_force, data

CYCLIC_LOTS = " ".join(
    [
        # The only stake held from outside the cycle is one billionth, so its look-through interest is 100%.
        "1,2,1E-9 3,2,0.999999999 2,3,1 3,4,0.3",
        # Three companies that each hold about half of the other two.
        "10,11,0.002 11,12,0.5 11,13,0.5 12,11,0.499 12,13,0.5 13,11,0.499 13,12,0.5",
        # A cycle that wholly owns itself, with an over-allocated company downstream.
        "20,21,1 21,22,1 22,20,1 22,23,0.9 24,23,0.6",
        # A cycle that is longer than one block of iterations.
        "40,41,1E-6 51,41,0.999999",
        *(f"{node},{node + 1},1" for node in range(41, 51)),
        # A second nearly closed cycle, several hops downstream of the first.
        "4,30,1 30,31,1 31,32,1 32,33,0.001 33,34,1 34,33,0.998",
    ]
)


def test_look_through_ownership_converges_on_nearly_closed_cycles(spark):
    owners = (1, 2, 10, 12, 20, 24, 40, 99)
    expected = brute_force.solve_interests(
        brute_force.lots_to_stakes(data.parse_lots(CYCLIC_LOTS)), owners
    )
    result = interest.look_through_ownership(
        consolidate_stakes(data.lots(spark, CYCLIC_LOTS)), data.ids(spark, *owners)
    )
    assert {
        (row.owner, row.company): row.interest for row in result.collect()
    } == pytest.approx(expected, rel=0.01)
    assert expected[1, 3] == pytest.approx(1)


def generate_joint_ventures(num_holders):
    """Generate lots for two hubs with ``num_holders`` joint ventures and small holders, each with a majority elsewhere."""
    holder_lots = (
        f"{-n},1,0.001 {-n},2,0.001 {-n},{5000 + n},0.6"
        for n in range(1, num_holders + 1)
    )
    return " ".join(
        [
            *holder_lots,
            *(
                f"1,{company},0.3 2,{company},0.3"
                for company in range(10, 10 + num_holders)
            ),
        ]
    )


def test_small_holders_are_not_propagated_through_joint_ventures(spark, step_rows):
    result = interest.beneficial_owners(
        consolidate_stakes(data.lots(spark, generate_joint_ventures(500)))
    )
    assert data.collect_row_set(
        result.selectExpr("company", "owner", "round(interest, 6)")
    ) == {(5000 + n, -n, 0.6) for n in range(1, 501)}
    assert max(step_rows) <= 2500


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_shared_paths_count_fully_towards_interest_threshold(request, session):
    spark = request.getfixturevalue(session)
    # Owner -1 exceeds 25% of company 10 and its subsidiary only when both hubs are counted, -2 stays below 25%, and -3
    # is not a small holder. Hub 1 is itself a queried owner and lies on a cycle, and owner -4 has a holder of its own.
    lots_text = f"""{generate_joint_ventures(20)} -1,1,0.011 -1,2,0.014 -1,10,0.246 10,7,1 -2,11,0.24 -3,1,0.5 -3,12,0.15
        13,1,0.2 2,-4,0.5 -4,14,0.3"""
    owners = (1, *range(-20, 0))
    exact_interests = brute_force.solve_interests(
        brute_force.lots_to_stakes(data.parse_lots(lots_text)), owners
    )
    result = interest.look_through_ownership(
        consolidate_stakes(data.lots(spark, lots_text)), data.ids(spark, *owners), 0.25
    )
    expected = {pair: value for pair, value in exact_interests.items() if value >= 0.25}
    assert {
        (row.owner, row.company): row.interest for row in result.collect()
    } == pytest.approx(expected, rel=0.008)
    assert (-1, 7) in expected and (-2, 11) not in expected


def test_small_totals_are_filtered_before_saving(shuffling_spark, saved_steps):
    joint_venture_lots = " ".join(
        f"1,{company},0.1 2,{company},0.1" for company in range(10, 30)
    )
    result = interest.beneficial_owners(
        data.lots(shuffling_spark, f"1,3,0.6 2,4,0.6 {joint_venture_lots}")
    )
    assert data.collect_row_set(
        result.selectExpr("company", "owner", "round(interest, 6)")
    ) == {(3, 1, 0.6), (4, 2, 0.6)}
    assert [
        row_count
        for columns, row_count in saved_steps
        if "amount" in columns and row_count > 2
    ] == [40]


def test_unreachable_stakes_count_only_towards_company_totals(spark, saved_steps):
    unreachable_lots = " ".join(f"{holder},3,0.1" for holder in range(10, 20))
    result = interest.look_through_ownership(
        data.lots(spark, f"1,2,0.5 2,3,1 {unreachable_lots}"), data.ids(spark, 1)
    )
    assert data.collect_row_set(
        result.selectExpr("owner", "company", "round(interest, 6)")
    ) == {(1, 2, 0.5), (1, 3, 0.25)}
    assert (
        max(row_count for columns, row_count in saved_steps if "weight" in columns) == 2
    )


def test_influence_traverses_leaf_edges_only_once(spark, monkeypatch):
    edge_counts, original_links_cls = [], walks.Links
    monkeypatch.setattr(
        walks,
        "Links",
        lambda links, on: edge_counts.append(links.rows)
        or original_links_cls(links, on),
    )
    scores = interest.holder_influence(
        data.lots(spark, "1,2,0.6 2,3,0.1 2,4,0.2 2,5,0.3 2,6,0")
    )
    visits = {1: 1 + 0.85 * 3.55, 2: 3.55, 3: 1, 4: 1, 5: 1, 6: 1}
    assert dict(scores.collect()) == pytest.approx(
        {key: value / sum(visits.values()) for key, value in visits.items()}
    )
    assert edge_counts == [1]


def test_influence_iterates_only_over_companies_with_incoming_and_outgoing_edges(
    spark, monkeypatch
):
    edge_counts, original_links_cls = [], walks.Links
    monkeypatch.setattr(
        walks,
        "Links",
        lambda links, on: edge_counts.append(links.rows)
        or original_links_cls(links, on),
    )
    # Companies 1 and 2 form a cycle, 1,000 investors together hold half of 1, and the stakes in 4 sum to zero.
    investors = range(100, 1100)
    investor_lots = " ".join(f"{investor},1,0.0005" for investor in investors)
    scores = interest.holder_influence(
        data.lots(spark, f"1,2,0.6 2,1,0.5 2,3,0.2 4,3,0.2 5,4,0 {investor_lots}")
    )
    company_1_visits = (1 + 0.85 * 1.425) / (1 - 0.85 * 0.425)
    visits = {
        1: company_1_visits,
        2: 1.425 + 0.425 * company_1_visits,
        3: 1,
        4: 1.425,
        5: 1,
    }
    visits |= dict.fromkeys(investors, 1 + 0.85 * 0.0005 * company_1_visits)
    expected = {
        company: amount / sum(visits.values()) for company, amount in visits.items()
    }
    assert dict(scores.collect()) == pytest.approx(expected, rel=1e-4)
    assert edge_counts == [2]
