"""Evidence for control: the stakes that establish it and the critical intermediaries it depends on."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import HALF, MIN_SHARE, cast_share, total
from stakegraph.operators.chains import find_chain_roots, aggregate_subtree_stakes
from stakegraph.operators.control import distinct_pairs
from stakegraph.operators.growth import (
    IS_MEMBER_SQL,
    expand_groups,
    seed_controller_groups,
    find_reachable,
)
from stakegraph.operators.reduction import contract_chains
from stakegraph.operators.stakes import majority_holdings, merge_stakes
from stakegraph.plans.joins import many_to_many_join, lookup_join
from stakegraph.plans.sized import FrameLike, Sized, save, ensure_saved

CUT_KEYS = ("controller", "cut")


def get_intra_group_stakes(members: Sized, stakes: Sized) -> Sized:
    """Return the stakes between members of each ``controller``'s group, with the ``round`` of ``dst``.

    ``supports`` is true if the holder joined the group in an earlier round than the company it holds.
    """
    member_stakes = many_to_many_join(
        members.select("controller", "company AS src", "round AS holder_round"),
        stakes,
        ["src"],
    )
    group_stakes = lookup_join(
        member_stakes,
        members.select("controller", "company AS dst", "round"),
        ["controller", "dst"],
    )
    columns = [
        "controller",
        "src",
        "dst",
        "share",
        "round",
        "holder_round < round AS supports",
    ]
    return save(group_stakes.where("round > 0").selectExpr(*columns), members)


def control_evidence(stakes: FrameLike, pairs: DataFrame) -> DataFrame:
    """For each pair with control, return the stakes that support the target and, recursively, their holders."""
    stakes = ensure_saved(stakes)
    query_pairs = distinct_pairs(pairs).selectExpr(
        "source AS controller", "target", "target AS company"
    )
    positions = expand_groups(
        seed_controller_groups(query_pairs, "controller"), stakes, targets=query_pairs
    )
    members = save(positions.df.where(IS_MEMBER_SQL), positions)
    supporting_stakes = get_intra_group_stakes(members, stakes).where("supports")
    controlled_pairs = lookup_join(
        query_pairs, members, ["controller", "company"], "semi"
    )
    ancestors = find_reachable(
        controlled_pairs,
        supporting_stakes.select("controller", "dst AS src", "src AS dst"),
        ["controller", "target"],
    )
    evidence = many_to_many_join(
        ancestors.select("controller", "target", "company AS dst"),
        supporting_stakes,
        ["controller", "dst"],
    )
    return evidence.selectExpr(
        "controller AS source", "target", "src", "dst", "share", "round"
    )


def critical_intermediaries(stakes: FrameLike, pairs: DataFrame) -> DataFrame:
    """For each pair with control, return every intermediary whose stakes are required to retain it.

    Propagating each removal down a majority chain would be quadratic in its depth. Chains are therefore contracted
    first, and a contracted company is tested by subtracting its contribution from its root's stakes.
    Layers of pooled stakes that only propagate a loss are likewise tested once, at the lowest layer.
    """
    stakes = ensure_saved(stakes)
    pair_keys = ["controller", "company"]
    direct_majorities = stakes.narrowed(majority_holdings(stakes.df)).select(
        "src AS controller", "dst AS company"
    )
    query_pairs = save(
        lookup_join(
            distinct_pairs(pairs).toDF(*pair_keys), direct_majorities, pair_keys, "anti"
        ),
        stakes,
    )
    contracted, stakes_in_roots = contract_chains(
        stakes, query_pairs.df.selectExpr("explode(array(controller, company)) AS id")
    )
    reassigned_stakes = stakes_in_roots.df.selectExpr(
        "coalesce(top, src) AS src", "dst", "share"
    )
    graph = save(merge_stakes(reassigned_stakes.where("src <> dst")), stakes_in_roots)

    positions = expand_groups(
        seed_controller_groups(query_pairs.df, "controller"), graph
    ).where(IS_MEMBER_SQL)
    controlled_pairs = save(lookup_join(query_pairs, positions, pair_keys), positions)
    last_rounds = controlled_pairs.summarize(["controller"], last_round="max(round)")
    members = save(lookup_join(positions, last_rounds, ["controller"]), positions)
    # A target can only depend on members that are its ancestors and joined the group in an earlier round.
    group_stakes = get_intra_group_stakes(members, graph)
    ancestors = find_reachable(
        controlled_pairs.df,
        group_stakes.select("controller", "dst AS src", "src AS dst"),
        ["controller"],
    )
    group_stakes = save(
        lookup_join(
            group_stakes,
            ancestors.select("controller", "company AS dst"),
            ["controller", "dst"],
            "semi",
        ),
        group_stakes,
    )
    candidate_members = lookup_join(
        members.where("round > 0 AND round < last_round"), ancestors, pair_keys, "semi"
    )
    contributions = _attribute_stakes_to_contracted(
        contracted, stakes_in_roots, group_stakes
    )
    cuts = (
        candidate_members.select(*pair_keys)
        .union(contributions.df.where("supports").select("controller", "src"))
        .toDF(*CUT_KEYS)
    )
    equivalent_cuts = _find_equivalent_cuts(
        members, group_stakes, contributions, controlled_pairs
    )
    mapped_cuts = lookup_join(
        cuts, equivalent_cuts.select("controller", "id AS cut", "top"), CUT_KEYS, "left"
    )
    losses = find_control_losses(
        members,
        group_stakes,
        mapped_cuts.selectExpr("controller", "coalesce(top, cut) AS cut"),
        contributions,
    )
    lost_targets = save(
        lookup_join(losses, controlled_pairs, pair_keys, "semi").select(
            *pair_keys, "cut"
        ),
        losses,
    )
    equivalent_losses = many_to_many_join(
        lost_targets, equivalent_cuts.select("controller", "top AS cut", "id"), CUT_KEYS
    ).select(*pair_keys, "id")
    return (
        lost_targets.df.where("cut <> company")
        .union(equivalent_losses)
        .toDF("source", "target", "intermediary")
    )


def _find_equivalent_cuts(
    members: Sized, group_stakes: Sized, contributions: Sized, targets: Sized
) -> Sized:
    """Map each ``id`` to the downstream member (``top``) whose removal is equivalent to its own, if there is one.

    This applies when the company is critical to its earliest holding, and that holding is critical to all its
    other holdings. Targets are never mapped, so no target lies between a company and its ``top``.
    """
    pooled_shares = members.select("controller", "company AS dst", "pooled")
    flagged_stakes = lookup_join(
        group_stakes.df.unionByName(contributions.df),
        pooled_shares,
        ["controller", "dst"],
    ).where("src <> controller")
    flagged_stakes = save(
        flagged_stakes.selectExpr(
            "controller", "src", "dst", "round", f"pooled - share <= {HALF} AS vital"
        ),
        group_stakes,
    )
    earliest_holdings = flagged_stakes.summarize(
        ["controller", "src"], holding="min(struct(round, dst, vital))"
    ).where("holding.vital")
    with_parent = lookup_join(
        flagged_stakes,
        earliest_holdings.select("controller", "src", "holding.dst AS parent"),
        ["controller", "src"],
    )
    critical_stakes = flagged_stakes.where("vital").select(
        "controller", "src AS parent", "dst", "true AS follows"
    )
    with_dependency = lookup_join(
        with_parent, critical_stakes, ["controller", "parent", "dst"], "left"
    )
    parent_links = summarize(
        with_dependency,
        ["controller", "src AS id", "parent"],
        hands_on="every(dst = parent OR follows IS TRUE)",
    )
    target_ids = targets.select("controller", "company AS id")
    return find_chain_roots(
        save(
            lookup_join(
                parent_links.where("hands_on"), target_ids, ["controller", "id"], "anti"
            ),
            flagged_stakes,
        ),
        ["controller"],
    )


def _attribute_stakes_to_contracted(
    contracted: Sized, stakes_in_roots: Sized, group_stakes: Sized
) -> Sized:
    """Return the portion of each intra-group stake held by each contracted company (``src``) and its subtree."""
    relevant_stakes = lookup_join(
        stakes_in_roots.where("top IS NOT NULL"),
        group_stakes.distinct("src AS top", "dst"),
        ["top", "dst"],
        "semi",
    )
    subtree_edges = contracted.where("parent <> top").select("id", "parent")
    subtree_stakes = aggregate_subtree_stakes(
        subtree_edges,
        save(relevant_stakes.select("src", "dst", "share"), stakes_in_roots),
    )
    subtree_stakes = save(
        lookup_join(subtree_stakes, contracted.select("id AS src", "top"), ["src"]),
        subtree_stakes,
    )
    root_stakes = group_stakes.select(
        "controller", "src AS top", "dst", "round", "supports"
    )
    return save(
        many_to_many_join(subtree_stakes, root_stakes, ["top", "dst"]).drop("top"),
        group_stakes,
    )


def find_control_losses(
    members: Sized,
    group_stakes: Sized,
    cuts: DataFrame,
    contributions: Sized | None = None,
) -> Sized:
    """Return each ``company`` that leaves a ``controller``'s group when the member ``cut`` is removed.

    The cut company is included, and ``remaining`` is the share the rest of the group still holds in each company.
    A cut may also be a non-member that is the ``src`` of some ``contributions``: rows with the schema of
    ``group_stakes``, each a portion of a stake held by the same member. Only those portions are then removed.

    Uses delete-and-rederive instead of re-expanding the group for every cut. The loss is first propagated along
    supporting stakes to find the members whose original derivation fails. Those that the remaining members
    still control, through any stakes, are then excluded. The cost depends only on the affected members.
    """
    removable_stakes = (
        group_stakes
        if contributions is None
        else save(group_stakes.df.unionByName(contributions.df), group_stakes)
    )
    at_risk_members = _find_at_risk_members(group_stakes, removable_stakes, cuts)
    outgoing_stakes = many_to_many_join(
        at_risk_members.select(*CUT_KEYS, "company AS src"),
        removable_stakes,
        ["controller", "src"],
    )
    internal_stakes = lookup_join(
        outgoing_stakes,
        at_risk_members.select(*CUT_KEYS, "company AS dst"),
        [*CUT_KEYS, "dst"],
        "semi",
    )
    at_risk_stakes = save(
        internal_stakes.select(*CUT_KEYS, "src", "dst", "share"), at_risk_members
    )

    # The safe share in an at-risk company is the group's pooled share minus the shares held by at-risk members.
    keys = [*CUT_KEYS, "company"]
    original_shares = lookup_join(
        at_risk_members, members, ["controller", "company"]
    ).select(*keys, "pooled")
    deductions = at_risk_stakes.df.selectExpr(
        *CUT_KEYS, "dst AS company", "-share AS pooled"
    )
    safe_shares = save(
        summarize(original_shares.union(deductions), keys, safe=total("pooled")),
        at_risk_stakes,
    )

    # Rederived members add to the remaining share in the cut company, but the cut company itself never rejoins.
    rederivation_stakes = save(
        lookup_join(
            at_risk_stakes,
            safe_shares.select(*CUT_KEYS, "company AS dst", "safe"),
            [*CUT_KEYS, "dst"],
        ),
        safe_shares,
    )
    still_controlled = safe_shares.df.where(f"company <> cut AND safe > {HALF}")
    rederived = expand_groups(
        still_controlled,
        rederivation_stakes,
        CUT_KEYS,
        needed=f"if(dst = cut, NULL, {HALF} - safe)",
    )
    losses = lookup_join(safe_shares, rederived, keys, "left").where(
        f"NOT ({IS_MEMBER_SQL})"
    )
    return save(
        losses.selectExpr(
            *keys, f"{cast_share('safe + coalesce(pooled, 0)')} AS remaining"
        ),
        safe_shares,
    )


def _find_at_risk_members(
    group_stakes: Sized, removable_stakes: Sized, cuts: DataFrame
) -> Sized:
    """Propagate each cut by group expansion; a member is at risk once its lost support reaches its control margin."""
    supporting_stakes = removable_stakes.where("supports").select(
        "controller", "src", "dst", "share"
    )
    margins = group_stakes.where("supports").summarize(
        ["controller", "dst"], margin=cast_share(f"sum(share) - {HALF}")
    )
    with_margins = save(
        lookup_join(supporting_stakes, margins, ["controller", "dst"]), group_stakes
    )
    affected = expand_groups(
        cuts.selectExpr(*CUT_KEYS, "cut AS company"),
        with_margins,
        CUT_KEYS,
        needed=f"margin - {MIN_SHARE}",
    )
    return save(affected.df.where(IS_MEMBER_SQL).select(*CUT_KEYS, "company"), affected)
