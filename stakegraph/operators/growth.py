"""Iteratively expand control groups from their seed members.

A company's *group* is the smallest set that contains it and every company in which the set's members
together hold a majority. Shares are never multiplied along a path, and exactly half is not control.

A *position* is one row per group and company that the group has a stake in. It is keyed by both, so a group
of any size is distributed across the cluster. Each member's stakes are read once, in the step after it is
added, and that step appends new versions of only the affected positions. Groups grow monotonically, so the
loop always terminates and needs no depth limit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from decimal import Decimal
from typing import Any, Self

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import HALF, cast_share
from stakegraph.operators.cascade import Cascade
from stakegraph.operators.chains import build_ancestor_jumps
from stakegraph.operators.stakes import majority_holdings
from stakegraph.plans import frontier
from stakegraph.plans.frontier import FrontierSearch, StoredLinks
from stakegraph.plans.joins import lookup_join
from stakegraph.plans.sized import Sized, save
from stakegraph.plans.workspace import scratch

CONTROLLER_SCOPE = ("controller",)
IS_MEMBER_SQL = "round IS NOT NULL"
# A link with a null share is a shortcut over a majority chain: it bypasses the threshold and adds no share.
IS_SHORTCUT_SQL = "share IS NULL"
# Positions change monotonically, so these aggregates return the latest version.
STATE_MERGE_AGGS = {
    "pooled": "max(pooled)",
    "holders": "max(holders)",
    "round": "min(round)",
}


class GroupExpansion(FrontierSearch):
    """Expands groups from ``seeds``, which has the group key (``scope`` columns) and initial members (``company``).

    Seeds have ``round`` 0. For any other company, ``round`` is the first round in which the combined share of
    earlier members exceeds ``needed``, or null if it never does.

    ``needed`` is a number or a SQL expression over the scope and stake columns. The minimum over a company's
    stakes applies, and null excludes the company. ``adjust`` may filter or extend each step's rows of these columns.
    ``targets`` has the same schema as ``seeds``; a group may stop early once it contains all of its targets.

    Each step adds one layer of ownership. If ``needed`` is a number and ``adjust`` is unset, deep groups switch
    to a ``Cascade``, which traverses majority chains in a logarithmic number of steps and keeps rounds exact.
    ``skip_chains`` requires a numeric ``needed`` and is cheaper because it does not count layers at any
    depth: ``round`` is 1 for companies that the seeds control directly, and 2 for the rest.
    """

    carry = ("round",)

    def __init__(
        self,
        seeds: DataFrame,
        stakes: Sized | StoredLinks,
        scope: Sequence[str] = CONTROLLER_SCOPE,
        *,
        needed: Decimal | str = HALF,
        adjust: Callable[[DataFrame], DataFrame] | None = None,
        targets: DataFrame | None = None,
        skip_chains: bool = False,
    ) -> None:
        self._needed = needed
        self._adjust = adjust
        self._skip_chains = skip_chains
        initial_state = _build_initial_state(
            seeds, targets, [*scope, "company"]
        ).withColumnRenamed("is_seed", "fresh")
        default_exprs = (
            f"{cast_share(0)} AS pooled",
            "0L AS holders",
            f"{cast_share('NULL')} AS needed",
        )
        super().__init__(
            initial_state.selectExpr(
                "*", *default_exprs, "if(fresh, 0, NULL) AS round"
            ),
            stakes,
            scope,
        )

    def members(self) -> Sized:
        """Return each group's current members, as ``company``, with their ``round``."""
        return self.ever_fresh.select(*self.keys, "round")

    def positions(self) -> Sized:
        """Return each group's current positions: ``company``, ``pooled``, ``holders`` and ``round``."""
        return self.state.whole.summarize(self.keys, **STATE_MERGE_AGGS)

    def run(self, most_steps: float = math.inf) -> Self:
        supports_cascade = (
            isinstance(self._needed, Decimal)
            and self._adjust is None
            and isinstance(self.links, Sized)
        )
        if supports_cascade and not self._skip_chains and most_steps == math.inf:
            if not super().run(frontier.DEEP_STEPS).done:
                self._finish_as_cascade()
        return super().run(most_steps)

    def advance(self, known: DataFrame, joined: DataFrame) -> DataFrame:
        new_stakes = (self._adjust(joined) if self._adjust else joined).selectExpr(
            *self.scope,
            "dst AS company",
            f"{cast_share('coalesce(share, 0)')} AS share",
            f"if({IS_SHORTCUT_SQL}, 0L, 1L) AS stakes",
            f"{cast_share(f'if({IS_SHORTCUT_SQL}, -1, {self._needed})')} AS needed",
            f"{'least(round + 1, 2)' if self._skip_chains else 'round + 1'} AS next_round",
        )
        pooled_sql = cast_share("coalesce(max(pooled), 0) + sum(share)")
        is_new_member = f"(min(round) IS NULL AND {pooled_sql} > min(needed)) IS TRUE"
        aggs = {
            "fresh": is_new_member,
            "pooled": pooled_sql,
            "holders": "coalesce(max(holders), 0) + sum(stakes)",
            "needed": "min(needed)",
            "round": f"if({is_new_member}, max(next_round), min(round))",
        }
        if self._awaits:
            aggs["awaited"] = f"if({is_new_member}, -coalesce(sum(awaited), 0), 0)"
        positions = summarize(
            new_stakes.unionByName(known, allowMissingColumns=True), self.keys, **aggs
        )
        return positions.where("holders IS NOT NULL")

    def shortcuts(self) -> Sized | None:
        return self._chain_jumps() if self._skip_chains else None

    def _chain_jumps(self) -> Sized:
        scope_columns = [
            column for column in self.scope if column in self.links.df.columns
        ]
        majorities = majority_holdings(self.links.df, self._needed)
        return build_ancestor_jumps(
            save(
                summarize(majorities, [*scope_columns, "dst AS id"], parent="min(src)")
            ),
            scope_columns,
        )

    def _finish_as_cascade(self) -> None:
        """Run the active groups to convergence with a ``Cascade`` and record their final positions."""
        with scratch() as keep:
            active_groups = self.frontier.distinct(*self.scope)
            members = (
                lookup_join(self.members(), active_groups, self.scope, "semi")
                if self.scope
                else self.members().df
            )
            links = self.links.select(
                "*", "1 AS cause", "share AS weight", f"{self._needed} AS needed"
            )
            outcome = (
                Cascade(members, links, self._chain_jumps(), self.scope).run().outcome()
            )
            positions = outcome.df.selectExpr(
                *self.keys,
                f"(round > {self.steps}) IS TRUE AS fresh",
                f"{cast_share('weight')} AS pooled",
                "links AS holders",
                f"{cast_share(self._needed)} AS needed",
                "round",
                *(["0L AS awaited"] if self._awaits else []),
            )
            final_positions = self._save(positions, outcome)
            keep(final_positions.folder)
        self._record(final_positions)
        self._awaited = 0


class ReachabilitySearch(FrontierSearch):
    """Breadth-first search for every ``company`` reachable along ``links``, with its minimum number of ``hops``.

    ``seeds`` and ``targets`` are as in ``GroupExpansion``. Companies that match the SQL condition ``dead_end``
    are recorded but not expanded. Each step writes only newly visited companies.
    """

    carry = ("hops",)

    def __init__(
        self,
        seeds: DataFrame,
        links: Sized,
        scope: Sequence[str] = (),
        *,
        targets: DataFrame | None = None,
        dead_end: str = "false",
    ) -> None:
        self._dead_end = dead_end
        initial_state = _build_initial_state(seeds, targets, [*scope, "company"])
        initial_state = initial_state.selectExpr(
            "*",
            "if(is_seed, 0, NULL) AS hops",
            f"is_seed AND NOT ({dead_end}) AS fresh",
        )
        super().__init__(initial_state.drop("is_seed"), links, scope)

    def companies(self) -> Sized:
        return self.state.whole.where("hops IS NOT NULL").select(*self.keys, "hops")

    def advance(self, known: DataFrame, joined: DataFrame) -> DataFrame:
        neighbors = joined.selectExpr(
            *self.scope, "dst AS company", "hops + 1 AS arrival"
        )
        aggs = {
            "hops": "if(min(hops) IS NULL, min(arrival), NULL)",
            "fresh": f"NOT ({self._dead_end})",
        }
        if self._awaits:
            aggs["awaited"] = "-coalesce(sum(awaited), 0)"
        visits = summarize(
            neighbors.unionByName(known, allowMissingColumns=True), self.keys, **aggs
        )
        return visits.where("hops IS NOT NULL")


class AncestorSearch(ReachabilitySearch):
    """Finds the given ``company`` values and their ancestors, whose stakes fully determine who controls them.

    A deep search takes shortcuts along chains of largest holders, so ``hops`` is not an exact distance.
    """

    def __init__(
        self, companies: DataFrame, stakes: Sized, dead_end: str = "false"
    ) -> None:
        self._stakes = stakes
        super().__init__(
            companies, stakes.select("dst AS src", "src AS dst"), dead_end=dead_end
        )

    def stakes(self) -> DataFrame:
        """Return the stakes in the visited companies."""
        return lookup_join(
            self._stakes, self.companies().select("company AS dst"), ["dst"], "semi"
        )

    def shortcuts(self) -> Sized:
        parents = save(
            summarize(self._stakes.df, ["dst AS id"], parent="max_by(src, share)")
        )
        return build_ancestor_jumps(parents).select("dst AS src", "src AS dst")


def expand_groups(
    seeds: DataFrame,
    stakes: Sized | StoredLinks,
    scope: Sequence[str] = CONTROLLER_SCOPE,
    **options: Any,
) -> Sized:
    """Run a ``GroupExpansion`` to completion and return its materialized positions."""
    expansion = GroupExpansion(seeds, stakes, scope, **options).run()
    positions = expansion.positions()
    positions = save(positions.df, positions)
    expansion.state.discard()
    return positions


def find_reachable(
    seeds: DataFrame, links: Sized, scope: Sequence[str] = (), **options: Any
) -> Sized:
    """Run a ``ReachabilitySearch`` to completion and return the reachable companies."""
    return ReachabilitySearch(seeds, links, scope, **options).run().companies()


def seed_controller_groups(companies: DataFrame, column: str = "id") -> DataFrame:
    """Seed one group, keyed by ``controller``, for each non-null company id in ``column``."""
    return companies.selectExpr(
        f"{column} AS controller", f"{column} AS company"
    ).where("company IS NOT NULL")


def _build_initial_state(
    seeds: DataFrame, targets: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return one row per distinct seed or target, with ``awaited`` set to 1 for targets that are not seeds."""
    seeds = seeds.selectExpr(*keys, "true AS is_seed")
    if targets is None:
        return seeds.distinct()
    seeds_and_targets = seeds.union(targets.selectExpr(*keys, "false"))
    return summarize(
        seeds_and_targets,
        keys,
        is_seed="any(is_seed)",
        awaited="if(any(is_seed), 0L, 1L)",
    )
