"""Compute the pruning round that removes each company without running the rounds one by one.

Iterative pruning shortens a chain by one edge per round: downstream from a removed majority holder, and upstream
through companies that have no other holdings. Both kinds of chain are ranked by pointer doubling, which assigns
all their rounds in a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import MIN_SHARE, total
from stakegraph.operators.cascade import Cascade
from stakegraph.operators.chains import build_ancestor_jumps
from stakegraph.plans.sized import Sized, save
from stakegraph.plans.workspace import scratch

# Removal causes: a company is pruned once it has lost too much of its incoming share, or all of its holdings.
HOLDERS, HOLDINGS = 1, 2


def compute_pruning_rounds(
    stakes: Sized, protected: DataFrame, by: Sequence[str], threshold: Decimal
) -> Sized:
    """Return each ``id`` removed by iterative pruning, with the 1-based ``round`` in which it first becomes removable.

    This includes companies that have lost their last stake by then, and so drop out without an explicit removal.
    """
    with scratch() as retain:
        profiles = _profile_unprotected_companies(stakes, protected, by, threshold)
        first_round = profiles.df.where(
            f"holdings = 0 OR in_share <= {threshold}"
        ).selectExpr(*by, "company", "1 AS round")
        causes_expr = f"""
            stack(2, {HOLDERS}, CAST(in_share - {threshold} - {MIN_SHARE} AS decimal(28,9)), parent,
                     {HOLDINGS}, CAST(holdings - 1 AS decimal(28,9)), sole_holding) AS (cause, needed, parent)"""
        removal_thresholds = _explode_row_pairs(profiles, *by, "company", causes_expr)
        chain_edges = removal_thresholds.df.where("parent IS NOT NULL")
        parents = save(
            chain_edges.selectExpr(*by, "cause", "company AS id", "parent"), profiles
        )
        jumps = build_ancestor_jumps(parents, [*by, "cause"]).select(
            *by, "src", "dst", "length"
        )
        bidirectional_expr = (
            f"stack(2, src, dst, {HOLDERS}, dst, src, {HOLDINGS}) AS (src, dst, cause)"
        )
        weight_exprs = (
            f"if(cause = {HOLDERS}, share, 1) AS weight",
            "int(NULL) AS needed",
        )
        edges = _explode_row_pairs(stakes, *by, bidirectional_expr, "share").select(
            *by, "src", "dst", "cause", *weight_exprs
        )
        cascade_result = (
            Cascade(first_round, edges, jumps, by, removal_thresholds.df)
            .run()
            .outcome()
        )
        rounds = save(
            cascade_result.df.where("round IS NOT NULL").selectExpr(
                *by, "company AS id", "round"
            ),
            profiles,
        )
        retain(rounds.folder)
    return rounds


def _profile_unprotected_companies(
    stakes: Sized, protected: DataFrame, by: Sequence[str], threshold: Decimal
) -> Sized:
    """Profile each unprotected company, including the ``parent`` or ``sole_holding`` whose removal forces its own."""
    endpoints_expr = "stack(2, dst, src, share, NULL, src, NULL, NULL, dst) AS (id, holder, share, held)"
    protected_flags = protected.selectExpr(*by, "id", "true AS protected")
    profiles = summarize(
        stakes.df.selectExpr(*by, endpoints_expr).unionByName(
            protected_flags, allowMissingColumns=True
        ),
        [*by, "id AS company"],
        in_share=total("share"),
        holdings="count(held)",
        parent=f"if(sum(share) - max(share) <= {threshold}, max_by(holder, share), NULL)",
        sole_holding="if(count(held) = 1, min(held), NULL)",
        protected="any(protected)",
    )
    return save(profiles.where("protected IS NULL").drop("protected"), stakes)


def _explode_row_pairs(frame: Sized, *expressions: str) -> Sized:
    """Select expressions that emit two rows per input row, and double the size estimates to match."""
    return replace(
        frame.select(*expressions),
        rows=2 * frame.rows,
        total_bytes=2 * frame.total_bytes,
    )
