"""Tests for group expansion: exact round numbers at any depth, and state limited to what the query needs."""

import random
from decimal import Decimal

import pytest

from stakegraph.functions.shares import cast_share
from stakegraph.operators import control
from stakegraph.operators.growth import (
    GroupExpansion,
    expand_groups,
    seed_controller_groups,
)
from stakegraph.plans import frontier, sized
from stakegraph.plans.sized import save
from stakegraph.plans.workspace import get_checkpoint_folder
from stakegraph.sources.files import FileSystem
from tests.support import brute_force, data, plans
from tests.support.data import collect_row_set


def create_pyramid_df(spark, num_companies):
    """Build a binary tree of stakes in which company n holds a majority of companies 2n and 2n + 1."""
    return spark.range(2, num_companies + 1).selectExpr(
        "id DIV 2 AS src", "id AS dst", f"{cast_share(0.6)} AS share"
    )


def test_step_writes_and_shuffles_only_updated_positions(spark, monkeypatch, step_rows):
    minority_stakes = spark.range(100, 300_100).selectExpr(
        "0L AS src", "id AS dst", f"{cast_share(0.3)} AS share"
    )
    stakes = save(
        minority_stakes.union(
            data.lots(spark, "0,1,0.6 1,100,0.3 100,101,0.3 100,103,0.1 101,102,0.3")
        )
    )
    expansion = GroupExpansion(seed_controller_groups(data.ids(spark, 0)), stakes).run(
        most_steps=1
    )
    step_rows.clear()
    shuffled_row_counts = plans.track_shuffled_rows(monkeypatch, frontier)
    assert collect_row_set(expansion.run().members().df) == {
        (0, 0, 0),
        (0, 1, 1),
        (0, 100, 2),
        (0, 101, 3),
        (0, 102, 4),
    }
    assert max(step_rows) <= 2 and 0 < max(shuffled_row_counts) <= 4


def test_expansion_leaves_only_its_result_in_checkpoint_folder(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(sized, "CHECKPOINT_ROWS", 0)
    monkeypatch.setattr(frontier, "LOOK_UP_AT_RATIO", 0)
    stakes = save(create_pyramid_df(shuffling_spark, 7))
    checkpoint_dir = get_checkpoint_folder(shuffling_spark)
    names_before = FileSystem(shuffling_spark, checkpoint_dir).names(checkpoint_dir)
    positions = expand_groups(
        seed_controller_groups(data.ids(shuffling_spark, 1)), stakes
    )
    assert (
        len(
            set(FileSystem(shuffling_spark, checkpoint_dir).names(checkpoint_dir))
            - set(names_before)
        )
        == 1
        and positions.df.count() == 7
    )


def test_long_chain_rounds_are_computed_in_few_saved_steps(spark, step_rows):
    # Pooled stakes create two shortcuts in the chain, so the downstream rounds found by pointer jumping need correcting.
    chain = " ".join(f"{node},{node + 1},0.6 {node},-1,0.001" for node in range(1000))
    lots = data.parse_lots(f"{chain} 150,600,0.3 171,600,0.3 -1,990,0.3 0,990,0.3")
    result = control.controlled_companies(
        data.table(spark, lots, "holdings"), data.ids(spark, 0, 160, 995)
    )
    assert collect_row_set(result) == {
        (controller, company, round_number)
        for controller in (0, 160, 995)
        for company, (*_, round_number) in brute_force.positions(
            brute_force.lots_to_stakes(lots), controller
        ).items()
        if round_number
    }
    assert len(step_rows) < 80


@pytest.mark.parametrize(
    ("session", "count"), [("spark", 200), ("shuffling_spark", 10)]
)
def test_deep_expansion_positions_match_brute_force(
    request, monkeypatch, session, count
):
    monkeypatch.setattr(frontier, "DEEP_STEPS", 1)
    spark = request.getfixturevalue(session)
    graphs = [data.generate_random_graph(random.Random(seed)) for seed in range(count)]
    stakes = {
        (src + 100 * index, dst + 100 * index): share
        for index, (graph, _) in enumerate(graphs)
        for (src, dst), share in graph.items()
    }
    controllers = {src for src, _ in stakes}
    saved_stakes = save(
        data.table(
            spark, [(*pair, share) for pair, share in stakes.items()], "holdings"
        )
    )
    assert collect_row_set(
        expand_groups(
            seed_controller_groups(data.ids(spark, *controllers)), saved_stakes
        ).df
    ) == {
        (100 * index + controller, 100 * index + company, *position)
        for index, (graph, _) in enumerate(graphs)
        for controller in {src for src, _ in graph}
        for company, position in brute_force.positions(graph, controller).items()
    }


def test_single_leaf_query_expands_only_its_ancestors(spark, step_rows):
    stakes = save(create_pyramid_df(spark, 4095))
    leaf = 3000
    step_rows.clear()
    assert collect_row_set(control.controls(stakes, 1, leaf)) == {
        (1, leaf, True, Decimal("0.6"))
    }
    # Each of the 12 companies on the path is saved once in the upward search, once with its stake and once going down.
    assert sum(step_rows) <= 3 * leaf.bit_length()


def test_small_group_query_does_not_traverse_large_ancestor_set(
    spark, monkeypatch, step_rows
):
    monkeypatch.setattr(control, "ANCESTRY_HEAD_START", 10)
    inverted_pyramid = create_pyramid_df(spark, 4095).selectExpr(
        "dst AS src", "src AS dst", f"{cast_share(0.2)} AS share"
    )
    stakes = save(
        inverted_pyramid.union(data.lots(spark, "-1,-2,0.6 -1,1,0.3 -2,1,0.3"))
    )
    step_rows.clear()
    assert collect_row_set(control.controls(stakes, -1, 1)) == {
        (-1, 1, True, Decimal("0.6"))
    }
    assert sum(step_rows) < 50


def test_partial_expansion_resumes_within_target_ancestors(spark, monkeypatch):
    monkeypatch.setattr(control, "ANCESTRY_HEAD_START", 0)
    group_lots = "1,2,0.6 2,3,0.6 3,4,0.6 4,5,0.6 " + " ".join(
        f"1,{company},0.6" for company in range(20, 30)
    )
    stakes = data.lots(spark, f"{group_lots} 1,9,0.2 2,9,0.1 3,9,0.1 4,9,0.1 5,9,0.1")
    assert collect_row_set(control.controls(stakes, 1, 9)) == {
        (1, 9, True, Decimal("0.6"))
    }


def test_self_query_returns_share_held_by_own_group(spark):
    stakes = data.lots(spark, "1,2,0.6 2,3,0.6 3,1,0.25 4,1,0.3")
    assert collect_row_set(control.controls(stakes, 1, 1)) == {
        (1, 1, True, Decimal("0.25"))
    }


@pytest.mark.parametrize(
    ("session", "count", "threshold"),
    [("spark", 200, "0.5"), ("spark", 50, "0.6"), ("shuffling_spark", 5, "0.5")],
)
def test_prefiltered_graph_verdicts_match_brute_force(
    request, monkeypatch, session, count, threshold
):
    monkeypatch.setattr(control, "SIFT_FROM_STAKES", 0)
    spark = request.getfixturevalue(session)
    lots = []
    expected = {(None, 1, None), (-7, -7, True), (-7, 1, False)}
    for seed in range(count):
        rng, offset = random.Random(seed), 100 * seed
        graph, _ = data.generate_random_graph(rng)
        lots += [
            (src + offset, dst + offset, share) for (src, dst), share in graph.items()
        ]
        companies = sorted({0, *(company for pair in graph for company in pair)})
        for source, target in zip(
            rng.choices(companies, k=4), rng.choices(companies, k=4)
        ):
            group = brute_force.compute_control_group(graph, source, Decimal(threshold))
            expected.add((source + offset, target + offset, target in group))
    pairs = data.create_pairs_df(spark, *(verdict[:2] for verdict in expected))
    assert (
        collect_row_set(
            control.control_pairs(data.table(spark, lots, "holdings"), pairs, threshold)
        )
        == expected
    )


def test_batch_query_prunes_positions_that_cannot_affect_a_verdict(spark, step_rows):
    # A chain of five companies controls a fund whose 100,000 stakes are minority or majority stakes in leaf companies.
    fund_stakes = spark.range(100, 100_100).selectExpr(
        "5L AS src", "id AS dst", cast_share("0.3 + id % 2 * 0.3")
    )
    stakes = save(
        data.lots(spark, "0,1,0.6 1,2,0.6 2,3,0.6 3,4,0.6 4,5,0.6").union(fund_stakes)
    )
    pairs = [(source, target) for source in range(5) for target in range(100, 300)]
    step_rows.clear()
    verdicts = control.control_pairs(stakes, data.create_pairs_df(spark, *pairs))
    assert collect_row_set(verdicts) == {
        (source, target, target % 2 == 1) for source, target in pairs
    }
    assert sum(step_rows) <= 3 * len(pairs)
