"""Compare control between two snapshots, given stakes with an ``opening`` and a ``closing`` share in billionths."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import BILLION
from stakegraph.operators.growth import (
    CONTROLLER_SCOPE,
    AncestorSearch,
    seed_controller_groups,
    find_reachable,
)
from stakegraph.plans import frontier
from stakegraph.plans.frontier import FrontierSearch
from stakegraph.plans.joins import lookup_join
from stakegraph.plans.sized import Sized, save, save_and_release_intermediates

SNAPSHOTS = ("opening", "closing")
HALF_IN_BILLIONTHS = BILLION // 2
HELD_IN_EITHER_SNAPSHOT = "greatest(opening, closing) > 0"
MAJORITY_IN_EITHER_SNAPSHOT = f"greatest(opening, closing) > {HALF_IN_BILLIONTHS}"
CHANGED = "opening <> closing"
# Once more than one in this many stakes has changed, nearly every large group is affected, so pruning saves little.
PRUNING_RATIO = 50


def find_control_changes(stakes: DataFrame) -> DataFrame:
    """Return the ``controller`` and ``company`` pairs with control in only one snapshot, as ``gained`` or ``lost``.

    Pruning to the affected subgraph takes three graph traversals. They run up front if there are few changes, and
    otherwise only once the groups prove so deep that expanding them has already cost about as much.
    """
    stakes = save(stakes.where(HELD_IN_EITHER_SNAPSHOT), changed=f"count_if({CHANGED})")
    has_few_changes = PRUNING_RATIO * stakes.totals["changed"] < stakes.rows
    if has_few_changes:
        stakes = _filter_affected_stakes(stakes)
    stakes = save_and_release_intermediates(
        partial(_filter_decisive_stakes, stakes), stakes
    )
    majority_holders = stakes.where(MAJORITY_IN_EITHER_SNAPSHOT).select(
        "src AS controller"
    )
    expansion = _SnapshotGroupExpansion(
        (
            lookup_join(
                majority_holders,
                _find_affected_controllers(stakes),
                CONTROLLER_SCOPE,
                "semi",
            )
            if has_few_changes
            else majority_holders.df
        ),
        stakes,
    )
    if not has_few_changes and not expansion.run(2 * frontier.DEEP_STEPS).done:
        expansion.narrow()
    return expansion.run().differences()


class _SnapshotGroupExpansion(FrontierSearch):
    """Expands each ``controller``'s group in both snapshots at once, using one row for updates common to both.

    A row holds the group's combined share in its ``company`` and, per snapshot, a flag for whether the company
    joins the group in this iteration, which happens at most once. Only a ``contested`` company can be revisited,
    so the rows of other companies are never shuffled again.
    """

    carry = tuple(f"joins_{snapshot}" for snapshot in SNAPSHOTS)

    def __init__(self, controllers: DataFrame, stakes: Sized) -> None:
        self._affected: Sized | None = None
        seeds = seed_controller_groups(controllers.distinct(), "controller")
        flag_exprs = (f"true AS {flag}" for flag in (*self.carry, "fresh"))
        initial_df = seeds.selectExpr(
            "*",
            "false AS contested",
            *(f"0L AS {snapshot}" for snapshot in SNAPSHOTS),
            *flag_exprs,
        )
        super().__init__(initial_df, stakes, CONTROLLER_SCOPE)

    def advance(self, state_df: DataFrame, joined_df: DataFrame) -> DataFrame:
        delta_exprs = (
            f"if(joins_{snapshot}, {snapshot}, 0) AS added_{snapshot}"
            for snapshot in SNAPSHOTS
        )
        deltas_df = joined_df.selectExpr(
            "controller", "dst AS company", "contested", *delta_exprs
        )
        deltas_df = deltas_df.where(
            "company <> controller AND greatest(added_opening, added_closing) > 0"
        )
        previous_shares = {
            snapshot: f"coalesce(max({snapshot}), 0)" for snapshot in SNAPSHOTS
        }
        total_shares = {
            snapshot: f"{previous_shares[snapshot]} + sum(added_{snapshot})"
            for snapshot in SNAPSHOTS
        }
        new_member_flags = {
            f"joins_{snapshot}": f"{previous_shares[snapshot]} <= {HALF_IN_BILLIONTHS} AND {total_shares[snapshot]} > {HALF_IN_BILLIONTHS}"
            for snapshot in SNAPSHOTS
        }
        combined_df = deltas_df.unionByName(
            state_df.where("contested"), allowMissingColumns=True
        )
        positions_df = summarize(
            combined_df,
            self.keys,
            contested="any(contested)",
            **total_shares,
            **new_member_flags,
        )
        return positions_df.where("opening IS NOT NULL").selectExpr(
            "*", "joins_opening OR joins_closing AS fresh"
        )

    def narrow(self) -> None:
        """Restrict the remaining search to the controllers and stakes that the changes can affect."""
        self.use(_filter_affected_stakes(self.links))
        self._affected = _find_affected_controllers(self.links)

    def differences(self) -> DataFrame:
        mismatched_df = self.state.whole.df.where("joins_opening <> joins_closing")
        counts_df = summarize(
            mismatched_df,
            self.keys,
            times="count(*)",
            effect="if(any(joins_closing), 'gained', 'lost')",
        )
        return counts_df.where("times = 1").drop("times")

    def _running(self, frontier: Sized) -> Sized:
        return (
            frontier
            if self._affected is None
            else frontier.narrowed(
                lookup_join(frontier, self._affected, CONTROLLER_SCOPE, "semi")
            )
        )


def _filter_decisive_stakes(stakes: Sized) -> DataFrame:
    """Keep the shares that can bring their company into a group, and flag whether that company is ``contested``.

    A majority stake is sufficient by itself, so a company's minority stakes only matter if they sum to a majority.
    A company is contested if, in either snapshot, they do or it has more than one majority holder.
    """
    can_pool_exprs = {
        f"pools_{snapshot}": f"sum(if({snapshot} > {HALF_IN_BILLIONTHS}, 0, {snapshot})) > {HALF_IN_BILLIONTHS}"
        for snapshot in SNAPSHOTS
    }
    multi_majority_exprs = (
        f"count_if({snapshot} > {HALF_IN_BILLIONTHS}) > 1" for snapshot in SNAPSHOTS
    )
    companies_df = summarize(
        stakes.df,
        ["dst"],
        **can_pool_exprs,
        contested=" OR ".join([*can_pool_exprs.values(), *multi_majority_exprs]),
    )
    flagged_df = lookup_join(
        stakes, save(companies_df.where("contested"), stakes), ["dst"], "left"
    )
    share_exprs = (
        f"if(pools_{snapshot} OR {snapshot} > {HALF_IN_BILLIONTHS}, {snapshot}, 0) AS {snapshot}"
        for snapshot in SNAPSHOTS
    )
    return flagged_df.selectExpr(
        "src", "dst", *share_exprs, "contested IS TRUE AS contested"
    ).where(HELD_IN_EITHER_SNAPSHOT)


def _filter_affected_stakes(stakes: Sized) -> Sized:
    """Keep the stakes in companies at or downstream of a changed stake, and in their ancestors.

    Group membership can only change at or downstream of a changed stake.
    """
    downstream = find_reachable(
        stakes.df.where(CHANGED).selectExpr("dst AS company"),
        stakes.select("src", "dst"),
    )
    ancestor_search = AncestorSearch(
        downstream.df, stakes.select("*", "greatest(opening, closing) AS share")
    )
    return save(ancestor_search.run().stakes().drop("share"))


def _find_affected_controllers(stakes: Sized) -> Sized:
    """Return each ``controller`` whose group may have changed.

    A group can only change if it contained the holder of a changed stake in the opening snapshot.
    """
    changed_holders_df = stakes.df.where(CHANGED).selectExpr("src AS company")
    return find_reachable(
        changed_holders_df,
        stakes.where("opening > 0").select("dst AS src", "src AS dst"),
    ).select("company AS controller")
