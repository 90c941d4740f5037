from decimal import Decimal

import pytest

from stakegraph.operators import control, deals, evidence
from stakegraph.operators.groups import CorporateGroups
from stakegraph.operators.sites import merge_sites, aggregate_site_stakes
from stakegraph.operators.stakes import as_lots, consolidate_stakes
from stakegraph.plans import frontier
from tests.support import brute_force, data
from tests.support.data import collect_row_set

# Case name -> (lots, source, target, expected verdict).
CASES = {
    "direct": ("1,2,0.6", 1, 2, True),
    "chain": ("1,2,0.51 2,3,0.51 3,4,0.51", 1, 4, True),
    "pooled": ("1,2,0.6 1,3,0.3 2,3,0.3", 1, 3, True),
    "exactly half": ("1,2,0.6 1,3,0.2 2,3,0.3 4,3,0.1", 1, 3, False),
    "by a billionth": ("1,2,0.6 1,3,0.2 2,3,0.300000001", 1, 3, True),
    "uncontrolled middle": ("1,5,0.6 1,2,0.4 5,3,0.3 2,3,0.7", 1, 3, False),
    "mutual support": ("1,5,0.6 5,2,0.3 1,3,0.3 2,3,0.3 3,2,0.3", 1, 3, False),
    "absent target": ("1,2,0.6", 1, 9, False),
    "back holding": ("1,2,0.6 2,1,0.3 2,3,0.6", 1, 3, True),
    "source counted once": ("1,2,0.6 2,1,0.6 1,3,0.3", 1, 3, False),
    "minority holder": ("1,2,0.6 3,2,0.2 2,3,0.6", 1, 3, True),
    "two majorities": ("1,3,0.6 2,3,0.6 3,2,0.6", 1, 2, True),
    "majority cycle": ("1,5,0.6 5,4,0.3 2,3,0.6 3,2,0.6 3,4,0.3", 1, 4, False),
    "equal lots": ("1,2,0.3 1,2,0.3", 1, 2, True),
    "unrelated holder": ("1,2,0.6 2,5,0.3 3,4,0.6 4,5,0.3", 1, 5, False),
    "self": ("1,2,0.6", 1, 1, True),
    "negative id": ("-1,2,0.6 2,3,0.6", -1, 3, True),
}


def stakes(spark, lots_text):
    return consolidate_stakes(data.lots(spark, lots_text))


@pytest.fixture(scope="module")
def case_verdicts(spark):
    """Evaluate all cases in a single graph, offsetting their IDs to avoid collisions."""
    offsets = {name: -100 * index for index, name in enumerate(reversed(CASES))}
    lots, pair_rows = [], []
    for name, (lots_text, source, target, _) in CASES.items():
        lots += [
            (src + offsets[name], dst + offsets[name], share)
            for src, dst, share in data.parse_lots(lots_text)
        ]
        pair_rows.append((name, source + offsets[name], target + offsets[name]))
    pairs = data.table(spark, pair_rows, "name string, source bigint, target bigint")
    verdicts = control.control_pairs(
        consolidate_stakes(data.table(spark, lots, "holdings")), pairs
    )
    return {row.name: row.controls for row in verdicts.collect()}


@pytest.mark.parametrize("name", CASES)
def test_verdict(case_verdicts, name):
    assert case_verdicts[name] is CASES[name][3]


def test_controlled_companies_reports_round_of_control(spark):
    merged = merge_sites(aggregate_site_stakes(data.site_rows(spark, data.TWO_SITES)))
    layers = [{2}, {3, 6}, {4, 10, 13}, {12, 15}, {16, 17}, {14}, {11}, {18}]
    expected = {
        (1, company, round_number)
        for round_number, layer in enumerate(layers, start=1)
        for company in layer
    }
    assert (
        collect_row_set(
            control.controlled_companies(merged, data.ids(spark, 1, 1, None, 99))
        )
        == expected
    )


@pytest.mark.parametrize(("holders", "verdict"), [(1000, False), (1001, True)])
def test_many_small_stakes_sum_exactly(spark, holders, verdict):
    lots_text = " ".join(
        f"0,{holder},0.6 {holder},-1,0.0005" for holder in range(1, holders + 1)
    )
    assert collect_row_set(control.controls(stakes(spark, lots_text), 0, -1)) == {
        (0, -1, verdict, holders * Decimal("0.0005"))
    }


def test_control_has_no_depth_limit(spark):
    lots_text = "0,1,0.6 " + " ".join(
        f"{node - 2},{node},0.3 {node - 1},{node},0.3" for node in range(2, 41)
    )
    controlled = control.controlled_companies(
        stakes(spark, lots_text), data.ids(spark, 0)
    )
    assert collect_row_set(controlled) == {(0, node, node) for node in range(1, 41)}


def test_control_pairs_traverses_long_chains_in_few_iterations(spark, caplog):
    chains = " ".join(
        f"{node},{node + 1},0.51" for node in (*range(3000), *range(5000, 5100))
    )
    graph = stakes(
        spark, f"{chains} 700,5000,0.3 3000,5000,0.3 900,-1,0.25 5100,-1,0.25"
    )
    with caplog.at_level("DEBUG", frontier.logger.name):
        verdicts = control.control_pairs(
            graph, data.create_pairs_df(spark, (0, 5100), (0, -1), (701, 5100))
        )
    assert collect_row_set(verdicts) == {
        (0, 5100, True),
        (0, -1, False),
        (701, 5100, False),
    }
    assert frontier.DEEP_STEPS < len(caplog.records) < 50


def test_qualified_majority_matches_brute_force(spark):
    tables = data.generate_edge_case_tables(seed=3)
    reference_stakes = brute_force.lots_to_stakes(tables["holdings"])
    holders = {src for src, _ in reference_stakes}
    expected = {
        (holder, company)
        for holder in holders
        for company in brute_force.compute_control_group(
            reference_stakes, holder, Decimal("0.6")
        )
    }
    graph = consolidate_stakes(
        data.table(spark, tables["holdings"], "holdings").repartition(5)
    )
    result = control.controlled_companies(
        graph, data.ids(spark, *holders), threshold=0.6
    ).drop("round")
    assert collect_row_set(result) == {
        (holder, company) for holder, company in expected if holder != company
    }


@pytest.mark.parametrize("threshold", [0.49, 1, "0.5000000001"])
def test_rejects_invalid_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        control.screen_pairs(
            stakes(spark, "1,2,0.6"), data.create_pairs_df(spark, (1, 2)), threshold
        )


def test_intermediary_with_longer_alternative_path_is_not_critical(spark):
    graph = stakes(
        spark, "1,2,0.6 1,9,0.3 2,9,0.3 1,3,0.6 3,4,0.6 4,5,0.6 5,9,0.3 9,10,0.6"
    )
    assert collect_row_set(
        evidence.critical_intermediaries(
            graph, data.create_pairs_df(spark, (1, 9), (1, 10))
        )
    ) == {(1, 10, 9)}


def test_sale_to_dependent_subsidiary_loses_control_of_both_companies(spark):
    graph = stakes(spark, "1,2,0.6 2,3,0.9 1,4,0.9")
    sales = [(10, 3, 1, 2, Decimal("0.2")), (11, 4, 1, 2, Decimal("0.6"))]
    assert collect_row_set(
        deals.deal_control_effects(graph, data.table(spark, sales, "proposed_deals"))
    ) == {
        (10, 1, 2, "lost"),
        (10, 1, 3, "lost"),
        (11, 4, 2, "gained"),
        (11, 4, 3, "gained"),
    }


def test_seller_retains_control_through_alternative_path(spark):
    # Control of 3 is first established through 2, but also holds through 5, so 3's stake keeps 2 under control.
    graph = stakes(spark, "1,2,0.6 1,3,0.3 2,3,0.3 1,4,0.6 4,5,0.6 5,3,0.3 3,2,0.3")
    sale = data.table(spark, [(10, 9, 1, 2, Decimal("0.3"))], "proposed_deals")
    assert collect_row_set(deals.deal_control_effects(graph, sale)) == set()


def test_group_heads_and_rings_for_long_and_pooled_cycles(spark):
    long_cycle = " ".join(f"{100 + i},{100 + (i + 1) % 300},0.6" for i in range(300))
    # Company 2 is a subsidiary of 5, but controls it by pooling its stake with 7's, and has the smaller ID.
    groups = CorporateGroups(
        stakes(spark, f"{long_cycle} 250,50,0.6 5,2,0.6 2,7,0.6 2,5,0.3 7,5,0.3")
    )
    assert collect_row_set(groups.rings()) == {(2, 2, 2), (5, 2, 2)} | {
        (company, 100, 300) for company in range(100, 400)
    }
    expected_heads = {(company, 2, 1) for company in (2, 5, 7)} | {
        (company, 100, 1) for company in (50, *range(100, 400))
    }
    assert collect_row_set(groups.heads()) == expected_heads


def test_root_held_jointly_by_its_subsidiaries_is_not_in_a_ring(spark):
    assert (
        collect_row_set(
            CorporateGroups(stakes(spark, "1,2,0.6 1,3,0.6 2,1,0.3 3,1,0.3")).rings()
        )
        == set()
    )


def test_as_lots_casts_arbitrary_columns_to_lot_schema(spark):
    source_df = spark.sql("SELECT 1 AS holder, '2' AS held, 0.5000000001D AS fraction")
    assert collect_row_set(as_lots(source_df, "holder", "held", "fraction")) == {
        (1, 2, Decimal("0.5"))
    }


def test_uncontrollable_target_skips_group_expansion(spark, caplog):
    with caplog.at_level("DEBUG", frontier.logger.name):
        verdicts = control.control_pairs(
            stakes(spark, "1,2,0.6 2,3,0.6 3,4,0.5"),
            data.create_pairs_df(spark, (1, 4), (1, 9)),
        )
    assert (
        collect_row_set(verdicts) == {(1, 4, False), (1, 9, False)}
        and not caplog.records
    )


def test_stop_condition_matches_screen_pairs(spark):
    graph = stakes(spark, "1,2,0.6 2,3,0.6 3,4,0.5")
    pairs = [(1, 1), (1, 2), (1, 3), (1, 4), (3, 2), (-9, 9)]
    screened = control.screen_pairs(graph, data.create_pairs_df(spark, *pairs)).select(
        "source", "target", "reason"
    )
    assert {
        (*pair, control.check_stop_condition(graph, *pair)) for pair in pairs
    } == collect_row_set(screened)
