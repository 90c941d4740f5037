from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stakegraph.operators import chains, reducer, reduction, sites
from stakegraph.operators.stakes import consolidate_stakes
from tests.support import brute_force, data
from tests.support.data import collect_row_set

COMPANY_STRATEGY = st.integers(-1, 6)
LOTS_STRATEGY = st.lists(
    st.tuples(COMPANY_STRATEGY, COMPANY_STRATEGY, st.sampled_from(data.VALID_SHARES)),
    min_size=6,
    max_size=18,
)
GRAPHS_STRATEGY = st.lists(
    st.tuples(LOTS_STRATEGY, st.sets(COMPANY_STRATEGY, min_size=2, max_size=3)),
    min_size=30,
    max_size=30,
)


@pytest.fixture(scope="module")
def two_sites(spark):
    return data.site_rows(spark, data.TWO_SITES)


def test_merged_graph_reduces_to_single_source_target_stake(spark, two_sites):
    reduced_df = reduction.reduce_graph(
        sites.merge_sites(sites.aggregate_site_stakes(two_sites)),
        data.ids(spark, 1, 11),
    )
    assert collect_row_set(reduced_df) == {(1, 11, Decimal("0.6"))}


def test_per_site_reduction_preserves_boundary_companies(spark, two_sites):
    boundary_df = sites.boundary_companies(two_sites).where("label = 'X'").drop("label")
    assert collect_row_set(boundary_df) == {
        (site, company) for site in data.TWO_SITES for company in (4, 11, 13)
    }
    protected_df = sites.get_protected_by_site(two_sites, data.ids(spark, 1, 11))
    expected = {
        "west": "1,4,0.6 1,13,0.6",
        "east": "4,12,0.3 12,14,0.3 13,12,0.3 13,14,0.3 14,11,0.6",
    }
    assert collect_row_set(
        reduction.reduce_graph(
            sites.aggregate_site_stakes(two_sites), protected_df, sites.SITE_KEYS
        )
    ) == {
        (site, *lot)
        for site, lots_text in expected.items()
        for lot in data.parse_lots(lots_text)
    }


@pytest.mark.parametrize("threshold", [Decimal("0.5"), Decimal("0.6")])
@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(graphs=GRAPHS_STRATEGY)
def test_reduction_preserves_control_and_is_idempotent(spark, threshold, graphs):
    lots = [
        (graph_id, *lot) for graph_id, (graph, _) in enumerate(graphs) for lot in graph
    ]
    stakes_df = consolidate_stakes(
        data.table(spark, lots, f"graph bigint, {data.SCHEMAS['holdings']}"), ["graph"]
    )
    protected_rows = [
        (graph_id, company)
        for graph_id, (_, companies) in enumerate(graphs)
        for company in companies
    ]
    protected_df = data.table(spark, protected_rows, "graph bigint, id bigint")

    reduced_df = reduction.reduce_graph(stakes_df, protected_df, ["graph"], threshold)

    reduced_rows = collect_row_set(reduced_df)
    assert (
        collect_row_set(
            reduction.reduce_graph(reduced_df, protected_df, ["graph"], threshold)
        )
        == reduced_rows
    )
    for graph_id, (graph, companies) in enumerate(graphs):
        before = brute_force.lots_to_stakes(graph)
        after = {row[1:3]: row[3] for row in reduced_rows if row[0] == graph_id}
        for source in companies:
            assert (
                brute_force.compute_control_group(after, source, threshold) & companies
                == brute_force.compute_control_group(before, source, threshold)
                & companies
            )


def test_long_chains_and_cycles_take_logarithmic_steps(spark, monkeypatch):
    save_calls = []
    original_save = chains.save
    monkeypatch.setattr(
        chains,
        "save",
        lambda *args, **kwargs: save_calls.append(1) or original_save(*args, **kwargs),
    )
    chain = " ".join(f"{company + 1},{company},0.6" for company in range(5000, 7000))
    cycle = " ".join(f"{company},{(company + 1) % 1000},0.6" for company in range(1000))

    controllers_df = reduction.ultimate_controllers(
        consolidate_stakes(data.lots(spark, f"{chain} {cycle} 500,-7,1 -7,-8,1"))
    )

    expected_chain_rows = {(company, 7000) for company in range(5000, 7000)}
    assert collect_row_set(controllers_df) == expected_chain_rows | {
        (company, 0) for company in (-8, -7, *range(1, 1000))
    }
    assert len(save_calls) <= 12


def test_long_chains_are_pruned_in_few_steps(spark, caplog):
    # One chain runs from a protected company to a dead end; the other runs from an unowned company to the protected one.
    chains = " ".join(f"{company},{company + 1},0.6" for company in range(-500, 500))
    stakes_df = consolidate_stakes(data.lots(spark, f"{chains} 2,1000,0.3"))
    with caplog.at_level("DEBUG", reducer.logger.name):
        pruned_df = reduction.prune(stakes_df, data.ids(spark, 0, 1000))
    assert collect_row_set(pruned_df) == set(
        data.parse_lots("0,1,0.6 1,2,0.6 2,1000,0.3")
    )
    assert len(caplog.records) == reducer.LONG_PRUNING + 1


def test_pruning_small_tails_does_not_rematerialize_large_graph_each_step(
    shuffling_spark, step_rows
):
    cycle = " ".join(f"{company},{(company + 1) % 200},0.6" for company in range(200))
    tails = "0,-1,0.6 -1,-2,0.6 -2,-3,0.6 -3,-4,0.6 -9,-8,0.6 -8,-7,0.3 5,-7,0.3 -7,-6,0.6 -6,7,0.1"
    pruned_df = reduction.prune(
        consolidate_stakes(data.lots(shuffling_spark, f"{cycle} {tails}"))
    )
    assert (
        collect_row_set(pruned_df) == set(data.parse_lots(cycle))
        and sum(row_count >= 100 for row_count in step_rows) == 2
    )


def test_reduction_counts_include_final_empty_graph(spark):
    counts_df = reduction.reduction_counts(
        consolidate_stakes(data.lots(spark, "1,2,0.6 2,3,0.6 3,4,0.6"))
    )
    assert collect_row_set(counts_df) == {(0, 4, 3), (1, 2, 1), (2, 0, 0)}
