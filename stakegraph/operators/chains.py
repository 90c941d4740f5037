"""Traverse parent chains by pointer jumping, in a number of iterations logarithmic in the longest chain."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.operators.stakes import merge_stakes
from stakegraph.plans.joins import can_broadcast, lookup_join
from stakegraph.plans.sized import (
    UnionBuffer,
    Sized,
    save,
    save_and_release_intermediates,
)
from stakegraph.plans.workspace import scratch

# A broadcast can be reused by any number of joins, so a small table is joined this many times per iteration.
MAX_BROADCAST_HOPS = 3


def find_chain_roots(parents: Sized, by: Sequence[str] = ()) -> Sized:
    """Resolve each row of ``id`` and ``parent`` to a row of ``id`` and its root, ``top``.

    The root is the first ancestor without a parent. A chain that enters a cycle resolves to the cycle's
    smallest id, which is therefore its own root. An optional ``factor`` column is multiplied along the chain; the
    product is meaningless for a chain that enters a cycle.

    Each iteration at least doubles the path that a row has traversed, and tracks the ``smallest`` id on it.
    If the next path segment has the same smallest id, the chain has traversed a full cycle.
    """
    factor_cols = [column for column in parents.df.columns if column == "factor"]
    state = active = parents.select(
        *by,
        "id",
        "parent AS top",
        "parent AS smallest",
        "true AS climbing",
        *factor_cols,
    )
    while active.rows:
        next_exprs = (
            f"{name} AS next_{name}" for name in ("top", "smallest", *factor_cols)
        )
        next_hops = state.select(*by, "id AS top", *next_exprs, "climbing AS goes_on")
        for _ in range(MAX_BROADCAST_HOPS if can_broadcast(next_hops) else 1):
            active = active.narrowed(
                lookup_join(active, next_hops, [*by, "top"], "left")
            ).select(
                *by,
                "id",
                """CASE WHEN NOT climbing THEN top
                        WHEN goes_on AND smallest = next_smallest THEN smallest
                        ELSE coalesce(next_top, top) END AS top""",
                "least(smallest, next_smallest) AS smallest",
                "(climbing AND goes_on AND smallest <> next_smallest) IS TRUE AS climbing",
                *(
                    f"if(climbing, {name} * coalesce(next_{name}, 1), {name}) AS {name}"
                    for name in factor_cols
                ),
            )
        previous = state
        state = save(
            active.df.union(state.df.where("NOT climbing")), state, flags=["climbing"]
        )
        previous.discard()
        active = state.only("climbing")
    return state.select(*by, "id", "top", *factor_cols)


def build_ancestor_jumps(parents: Sized, by: Sequence[str] = ()) -> Sized:
    """Build shortcut edges to each ``id`` (``dst``) from its ancestors (``src``) at a ``length`` of 2, 4, 8... hops."""
    with scratch() as keep:
        levels, level, length = UnionBuffer(), parents, 1
        # The row count only drops below the jump length once no chain or cycle is twice that long.
        while length == 1 or level.rows > length:
            level, length = _jump_to_grandparents(level, by), 2 * length
            levels.add(
                level.df.selectExpr(
                    *by, "parent AS src", "id AS dst", f"{length} AS length"
                )
            )
        jumps = save(
            summarize(
                levels.all().where("src <> dst"),
                [*by, "src", "dst"],
                length="min(length)",
            )
        )
        keep(jumps.folder)
    return jumps


def aggregate_subtree_stakes(parents: Sized, stakes: Sized) -> Sized:
    """Roll up each stake to its holder and all of the holder's ancestors. ``parents`` must be acyclic.

    Each iteration doubles the subtree depth that a company's totals cover.
    """
    parents = parents.borrowed()
    stakes = stakes.borrowed()
    while parents.rows and stakes.rows:
        stale_frames = stakes, parents
        propagated_df = lookup_join(
            stakes, parents.select("id AS src", "parent"), ["src"]
        ).select("parent", "dst", "share")
        stakes = save(merge_stakes(stakes.df.union(propagated_df)), stakes)
        parents = _jump_to_grandparents(parents)
        for frame in stale_frames:
            frame.discard()
    parents.discard()
    return stakes


def _jump_to_grandparents(parents: Sized, by: Sequence[str] = ()) -> Sized:
    joined_df = lookup_join(
        parents,
        parents.select(*by, "id AS parent", "parent AS ancestor"),
        [*by, "parent"],
    )
    return save(joined_df.selectExpr(*by, "id", "ancestor AS parent"), parents)


def find_cycle_members(parents: Sized) -> DataFrame:
    """Return the rows of ``id`` and ``parent`` that lie on a cycle, with the ``parent`` column dropped.

    Each iteration keeps the rows that are still referenced as a parent and doubles their pointers. Once no row
    is removed, the pointers form a permutation.
    """
    parents = parents.borrowed()
    while True:
        previous = parents
        parents = save_and_release_intermediates(
            partial(_prune_and_jump, parents), parents
        )
        previous.discard()
        if parents.rows == previous.rows:
            return parents.df.drop("parent")


def _prune_and_jump(parents: Sized) -> DataFrame:
    referenced = parents.narrowed(
        lookup_join(parents, parents.distinct("parent AS id"), ["id"], "semi")
    )
    joined_df = lookup_join(
        referenced, parents.select("id AS parent", "parent AS next_parent"), ["parent"]
    )
    return joined_df.selectExpr(
        *parents.df.drop("parent").columns, "next_parent AS parent"
    )
