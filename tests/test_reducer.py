"""Incremental graph reduction must match the reference implementation, at a cost proportional to the changes."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from stakegraph.functions.shares import HALF, cast_share
from stakegraph.operators import reducer, reduction
from stakegraph.operators.reducer import GraphReducer
from stakegraph.plans.joins import HotKeys
from stakegraph.plans.sized import save
from tests.support import brute_force, data, plans
from tests.support.data import collect_row_set

GRAPHS = [data.generate_random_graph(random.Random(seed)) for seed in range(300)]
MODES = {
    "prune": (True, False),
    "contract": (False, True),
    "reduce_graph": (True, True),
}


def create_graph_tables(spark, graphs):
    stakes = [
        (graph_id, *pair, share)
        for graph_id, (graph, _) in enumerate(graphs)
        for pair, share in graph.items()
    ]
    protected = [
        (graph_id, company)
        for graph_id, (_, companies) in enumerate(graphs)
        for company in companies
    ]
    stakes = data.table(spark, stakes, f"graph bigint, {data.SCHEMAS['holdings']}")
    return stakes, data.table(spark, protected, "graph bigint, id bigint"), ["graph"]


def compute_expected_reduced_graph(graph, protected, pruning, contracting):
    for phase, _, stakes in brute_force.iter_reduction_steps(graph, protected, pruning):
        if phase == "contract" and not contracting:
            break
        graph = stakes
    return graph


def pad_with_irreducible_graph(spark, lots_text, size=100_000):
    """Pad the lots with minority stakes of company 0 in ``size`` protected companies, which no step can reduce."""
    padding_df = spark.range(1000, 1000 + size).selectExpr(
        "0L AS src", "id AS dst", f"{cast_share(0.3)} AS share"
    )
    protected_df = spark.range(1000, 1000 + size).union(data.ids(spark, 0))
    return save(padding_df.union(data.lots(spark, lots_text))), protected_df


@pytest.mark.parametrize(
    ("session", "rewrite_at", "count"),
    [
        ("spark", -1e9, 300),
        ("spark", 1e9, 300),
        ("spark", 2, 300),
        ("shuffling_spark", -1e9, 12),
    ],
    ids=["appending", "rewriting", "mixed", "appending without broadcasts"],
)
def test_reduced_stakes_match_reference_implementation(
    request, monkeypatch, session, rewrite_at, count
):
    monkeypatch.setattr(reducer, "REWRITE_AT_ONE_IN", rewrite_at)
    tables = create_graph_tables(request.getfixturevalue(session), GRAPHS[:count])
    with ThreadPoolExecutor() as pool:
        actual_by_mode = dict(
            zip(
                MODES,
                pool.map(
                    lambda name: collect_row_set(getattr(reduction, name)(*tables)),
                    MODES,
                ),
            )
        )
    for name, mode in MODES.items():
        expected_graphs = (
            compute_expected_reduced_graph(*graph, *mode) for graph in GRAPHS[:count]
        )
        assert actual_by_mode[name] == {
            (graph_id, *pair, stakes[pair])
            for graph_id, stakes in enumerate(expected_graphs)
            for pair in stakes
        }


def test_contracting_one_company_writes_only_changed_rows(spark, step_rows):
    stakes, protected_df = pad_with_irreducible_graph(
        spark, "0,1,0.6 1,1000,0.25 1,2,0.1"
    )
    graph_reducer = GraphReducer(stakes, protected_df, (), HALF, pruning=False)
    step_rows.clear()
    contracted_df = graph_reducer.run()
    # Three stakes are retracted and two are reassigned, and the profiles of companies 0, 1, 2 and 1000 change.
    assert sum(step_rows) <= 1 + 3 + 2 + 4
    expected_changes = {(0, 1000, Decimal("0.55")), (0, 2, Decimal("0.1"))}
    assert (
        collect_row_set(contracted_df.where("share <> 0.3")) == expected_changes
        and contracted_df.count() == 100_001
    )


def test_later_steps_shuffle_only_neighbours_of_removed_companies(spark, monkeypatch):
    # A tail that is pruned one step at a time, and minority stakes that combine into successive majorities.
    tail_lots = "0,1,0.3 1000,1,0.3 0,2,0.3 1,2,0.3 0,3,0.3 2,3,0.3"
    cascading_lots = "0,11,0.6 0,12,0.3 11,12,0.3 0,13,0.3 12,13,0.3 13,1001,0.1"
    graph_reducer = GraphReducer(
        *pad_with_irreducible_graph(spark, f"{tail_lots} {cascading_lots}"), (), HALF
    )
    shuffled_row_counts = plans.track_shuffled_rows(monkeypatch, reducer)
    reduced_df = graph_reducer.run()
    assert (
        len(shuffled_row_counts) == 3
        and 0 < min(shuffled_row_counts)
        and max(shuffled_row_counts) < 50
    )
    assert collect_row_set(reduced_df.where("share <> 0.3")) == {
        (0, 1001, Decimal("0.4"))
    }
    assert plans.count_shuffled_rows(reduced_df) < 50


def test_hot_keys_are_detected_once_per_partitioning(shuffling_spark, monkeypatch):
    stakes, protected_df = pad_with_irreducible_graph(
        shuffling_spark, "0,1,0.6 1,2,0.6 2,3,0.6", size=5000
    )
    call_counts = Counter()
    detect_hot_keys = HotKeys.of

    def detect_hot_keys_spy(table, on):
        call_counts[table.rows, *on] += 1
        return detect_hot_keys(table, on)

    monkeypatch.setattr(HotKeys, "of", detect_hot_keys_spy)
    assert reduction.prune(stakes, protected_df).count() == 5000
    large_table_calls = [
        num_calls
        for (row_count, *_), num_calls in call_counts.items()
        if row_count >= 5000
    ]
    assert set(large_table_calls) == {1} and len(large_table_calls) <= 6


def compute_expected_audit(graph, protected):
    steps = list(enumerate(brute_force.iter_reduction_steps(graph, protected)))
    trace = {
        (step, phase, company)
        for step, (phase, removed, _) in steps
        for company in removed
    }
    return trace, {
        (step, len({company for pair in remaining for company in pair}), len(remaining))
        for step, (*_, remaining) in steps
    }


def test_trace_of_long_chain_uses_few_checkpoints(spark, step_rows):
    # One chain, which has a side branch, is pruned from its end only; the other is pruned from both ends.
    # A cycle remains to be contracted.
    chains = " ".join(
        f"{company},{company + 1},0.6" for company in (*range(1000), *range(2000, 2501))
    )
    lots = data.parse_lots(
        f"{chains} 300,-1,0.3 2100,-1,0.3 -1,0,0.1 0,-5,0.6 -5,0,0.6"
    )
    stage = reduction.ReductionStage.of(
        data.table(spark, lots, "holdings"), data.ids(spark, 0)
    )
    audit = reduction.audit_reduction(stage)
    assert (
        collect_row_set(audit.trace),
        collect_row_set(audit.counts),
    ) == compute_expected_audit(brute_force.lots_to_stakes(lots), {0})
    assert len(step_rows) < 80


def test_bulk_pruning_preserves_sequential_step_numbers(spark, monkeypatch):
    monkeypatch.setattr(reduction, "LONG_PRUNING", 1)
    expected_audits = [compute_expected_audit(*graph) for graph in GRAPHS]
    with ThreadPoolExecutor() as pool:
        audit_fns = reduction.reduction_trace, reduction.reduction_counts
        actual = list(
            pool.map(
                lambda audit_fn: collect_row_set(
                    audit_fn(*create_graph_tables(spark, GRAPHS))
                ),
                audit_fns,
            )
        )
    assert actual == [
        {
            (graph_id, *row)
            for graph_id, audit in enumerate(expected_audits)
            for row in audit[i]
        }
        for i in (0, 1)
    ]
