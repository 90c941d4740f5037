"""Control under alternative scenarios: qualified majorities, unknown shares and voting pacts.

All group variants that a query compares are expanded together in a single loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import HALF, Threshold, cast_share, validate_threshold
from stakegraph.operators.growth import GroupExpansion, seed_controller_groups
from stakegraph.operators.stakes import consolidate_stakes
from stakegraph.plans.joins import many_to_many_join, lookup_join
from stakegraph.plans.sized import FrameLike, measure, save, ensure_saved

QUALIFIED_MAJORITY_THRESHOLDS = ("0.5", "0.75", "0.9")


def control_by_threshold(
    stakes: FrameLike,
    controllers: DataFrame,
    thresholds: Sequence[Threshold] = QUALIFIED_MAJORITY_THRESHOLDS,
) -> DataFrame:
    """Return the highest threshold, applied to every link, at which each ``id`` controls each company."""
    thresholds_sql = ", ".join(
        cast_share(validate_threshold(threshold)) for threshold in thresholds
    )
    seeds = seed_controller_groups(controllers).selectExpr(
        "*", f"explode(array({thresholds_sql})) AS threshold"
    )
    members = (
        GroupExpansion(
            seeds, ensure_saved(stakes), ["controller", "threshold"], needed="threshold"
        )
        .run()
        .members()
    )
    return summarize(
        members.df.where("round > 0"),
        ["controller", "company"],
        max_threshold="max(threshold)",
    )


def control_with_unknown_shares(lots: DataFrame, controllers: DataFrame) -> DataFrame:
    """Return the companies each ``id`` may control given lots with null shares, and whether control is ``certain``.

    In the best case, a group with any such lot in a company holds all of that company's unallocated share.
    This remainder lowers the group's threshold, so it counts once no matter how many of its lots are unknown.
    """
    known_stakes = save(consolidate_stakes(lots))
    unknown_lots = measure(
        lots.where("share IS NULL AND src <> dst").select("src", "dst")
    )
    affected_stakes = lookup_join(
        known_stakes, unknown_lots.distinct("dst"), ["dst"], "semi"
    )
    known_totals = unknown_lots.narrowed(
        summarize(affected_stakes, ["dst"], accounted="sum(share)")
    )
    remainders = lookup_join(
        unknown_lots.df.distinct(), known_totals, ["dst"], "left"
    ).selectExpr(
        "src",
        "dst",
        f"{cast_share(0)} AS share",
        f"{cast_share('greatest(1 - coalesce(accounted, 0), 0)')} AS rest",
    )
    stakes = save(
        known_stakes.df.selectExpr(
            "src", "dst", "share", f"{cast_share(0)} AS rest"
        ).union(remainders)
    )
    seeds = seed_controller_groups(controllers).selectExpr(
        "*", "explode(array(true, false)) AS certain"
    )
    expansion = GroupExpansion(
        seeds,
        stakes,
        ["controller", "certain"],
        needed=f"{HALF} - if(certain, 0, rest)",
    ).run()
    return summarize(
        expansion.members().df.where("round > 0"),
        ["controller", "company"],
        certain="bool_or(certain)",
    )


def pact_control(stakes: FrameLike, pacts: DataFrame) -> DataFrame:
    """Return the companies jointly controlled by the ``member_id`` companies of each ``pact_id``, excluding members.

    ``joint_only`` is true if no single member would control the company on its own.
    """
    stakes = ensure_saved(stakes)
    members = save(
        pacts.select("pact_id", "member_id").where("member_id IS NOT NULL").distinct(),
        stakes,
    )
    seeds = members.df.selectExpr(
        "stack(2, true, pact_id, false, member_id) AS (joint, party)",
        "member_id AS company",
    )
    groups = (
        GroupExpansion(seeds, stakes, ["joint", "party"], skip_chains=True)
        .run()
        .members()
    )
    controlled = save(
        groups.df.where("round > 0").select("joint", "party", "company"), groups
    )
    sole_control = many_to_many_join(
        members,
        controlled.where("NOT joint").select("party AS member_id", "company"),
        ["member_id"],
    )
    joint_control = controlled.df.where("joint").selectExpr(
        "party AS pact_id", "company", "joint"
    )
    all_control = joint_control.union(
        sole_control.selectExpr("pact_id", "company", "false AS joint")
    )
    control_flags = summarize(
        all_control,
        ["pact_id", "company"],
        outside_pact="bool_or(joint)",
        joint_only="bool_and(joint)",
    )
    return control_flags.where("outside_pact").drop("outside_pact")
