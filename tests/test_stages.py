"""Tests for audited reduction on a synthetic graph: a few reducible companies attached to a large irreducible cycle."""

from decimal import Decimal

import pytest

from stakegraph.operators import reduction
from tests.support import data
from tests.support.data import collect_row_set
from tests.support.plans import get_query_plan, track_shuffled_rows

CYCLE_SIZE = 20_000


@pytest.fixture
def stakes(spark, monkeypatch):
    monkeypatch.setattr(reduction, "FEW_COMPANIES", 100, raising=False)
    dst_expr = (
        f"explode(array((id + 1) % {CYCLE_SIZE}, (id + 2) % {CYCLE_SIZE})) AS dst"
    )
    cycle_df = spark.range(CYCLE_SIZE).selectExpr(
        "id AS src", dst_expr, "CAST(0.3 AS decimal(18,9)) AS share"
    )
    return cycle_df.union(data.lots(spark, "0,-1,0.6 -1,-2,0.6 5,-3,0.6 -3,6,0.1"))


def test_late_steps_shuffle_only_neighbouring_rows(stakes, monkeypatch):
    initial_stage = reduction.ReductionStage.of(stakes)
    shuffled_row_counts = track_shuffled_rows(monkeypatch, reduction)
    audit = reduction.audit_reduction(initial_stage)
    assert collect_row_set(audit.trace) == {
        (1, "prune", -2),
        (2, "prune", -1),
        (3, "contract", -3),
    }
    assert collect_row_set(audit.counts) == {
        (0, 20_003, 40_004),
        (1, 20_002, 40_003),
        (2, 20_001, 40_002),
        (3, 20_000, 40_000),
    }
    assert collect_row_set(audit.stakes.where("share <> 0.3")) == {
        (5, 6, Decimal("0.4"))
    }
    assert 0 < max(shuffled_row_counts) < 50


def test_pruning_history_plan_has_no_join(stakes):
    history_df, _, num_passes = reduction.build_pruning_history(stakes)
    assert num_passes == 2 and collect_row_set(history_df.groupBy("round").count()) == {
        (0, 40_004),
        (1, 40_003),
        (2, 40_002),
    }
    assert "Join" not in get_query_plan(history_df)
