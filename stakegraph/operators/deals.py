"""What-if analysis of how proposed share sales affect control, with each deal evaluated independently.

Each party's group is expanded once. A deal only has an effect if it moves the traded company into the buyer's
group or out of the seller's, and only that company's downstream effects are then propagated. A large
group that is party to many deals therefore costs no more than one that is party to a single deal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stakegraph.functions.shares import HALF
from stakegraph.operators.evidence import get_intra_group_stakes, find_control_losses
from stakegraph.operators.growth import (
    IS_MEMBER_SQL,
    expand_groups,
    seed_controller_groups,
)
from stakegraph.plans.joins import many_to_many_join, lookup_join
from stakegraph.plans.sized import FrameLike, Sized, measure, save, ensure_saved


def filter_feasible_deals(stakes: Sized, deals: DataFrame) -> DataFrame:
    """Keep deals where the buyer, seller and company are distinct and the seller owns the share being sold."""
    valid_deals = deals.select("deal_id", "buyer", "seller", "company", "share").where(
        "deal_id IS NOT NULL AND buyer <> seller AND buyer <> company AND seller <> company AND share > 0"
    )
    seller_stakes = stakes.select("src AS seller", "dst AS company", "share AS owned")
    return (
        many_to_many_join(measure(valid_deals), seller_stakes, ["seller", "company"])
        .where("share <= owned")
        .drop("owned")
    )


def deal_control_effects(stakes: FrameLike, deals: DataFrame) -> DataFrame:
    """Return, per deal and ``party``, each ``affected`` company that the party's group has ``gained`` or ``lost``."""
    stakes = ensure_saved(stakes)
    feasible_deals = save(filter_feasible_deals(stakes, deals), stakes)
    parties = feasible_deals.df.selectExpr("explode(array(buyer, seller)) AS id")
    groups = expand_groups(seed_controller_groups(parties), stakes)
    positions = save(
        groups.df.selectExpr("*", f"{IS_MEMBER_SQL} AS member").hint("rebalance"),
        groups,
        flags=["member"],
    )
    return _find_buyer_gains(stakes, feasible_deals, positions).union(
        _find_seller_losses(stakes, feasible_deals, positions.only("member"))
    )


def _find_buyer_gains(stakes: Sized, deals: Sized, positions: Sized) -> DataFrame:
    """Find the companies each buyer gains. Intra-group purchases have no effect, and buying never shrinks a group."""
    intra_group_pairs = positions.only("member").select(
        "controller AS buyer", "company AS seller"
    )
    external_deals = lookup_join(
        deals, intra_group_pairs, ["buyer", "seller"], "anti"
    ).withColumnRenamed("buyer", "controller")
    with_position = lookup_join(
        external_deals, positions, ["controller", "company"], "left"
    )
    control_gaining_deals = with_position.where(
        f"NOT ({IS_MEMBER_SQL}) AND coalesce(pooled, 0) + share > {HALF}"
    )
    takeovers = save(
        control_gaining_deals.selectExpr("deal_id", "controller", "company AS bought"),
        deals,
    )

    # Expand a group from the acquired company, counting the buyer's existing positions towards the threshold.
    buyer_positions = lookup_join(
        positions, takeovers.distinct("controller"), ["controller"], "semi"
    )
    existing_shares = save(
        buyer_positions.selectExpr(
            "controller", "company AS dst", "pooled AS held", "member"
        ),
        positions,
    )
    acquired_groups = expand_groups(
        takeovers.df.selectExpr("controller", "bought", "bought AS company"),
        stakes,
        ["controller", "bought"],
        needed=f"{HALF} - coalesce(held, 0)",
        adjust=lambda df: lookup_join(
            df, existing_shares, ["controller", "dst"], "left"
        ).where("member IS NOT TRUE"),
    )
    effects = many_to_many_join(
        takeovers, acquired_groups.where(IS_MEMBER_SQL), ["controller", "bought"]
    )
    return effects.selectExpr(
        "deal_id", "controller AS party", "company AS affected", "'gained' AS effect"
    )


def _find_seller_losses(stakes: Sized, deals: Sized, members: Sized) -> DataFrame:
    """Find the companies each seller loses. A company is retained if members independent of it still hold a majority."""
    sales = deals.select(
        "deal_id", "buyer", "share", "seller AS controller", "company AS cut"
    )
    member_sales = lookup_join(
        sales,
        members.select("controller", "company AS cut"),
        ["controller", "cut"],
        "semi",
    )
    candidate_sales = save(member_sales, deals)
    losses = find_control_losses(
        members, get_intra_group_stakes(members, stakes), candidate_sales.df
    )

    remaining_shares = losses.where("company = cut").select(
        "controller", "cut", "remaining"
    )
    buyers_in_group = members.select(
        "controller", "company AS buyer", "true AS buyer_inside"
    )
    buyers_leaving_group = losses.select(
        "controller", "cut", "company AS buyer", "true AS buyer_leaves"
    )
    enriched_sales = lookup_join(
        candidate_sales, remaining_shares, ["controller", "cut"]
    )
    enriched_sales = lookup_join(
        enriched_sales, buyers_in_group, ["controller", "buyer"], "left"
    )
    enriched_sales = lookup_join(
        enriched_sales, buyers_leaving_group, ["controller", "cut", "buyer"], "left"
    )
    control_losing_sales = enriched_sales.where(
        f"remaining - if(buyer_inside AND buyer_leaves IS NULL, 0, share) <= {HALF}"
    )
    effects = many_to_many_join(
        save(
            control_losing_sales.select("deal_id", "controller", "cut"), candidate_sales
        ),
        losses,
        ["controller", "cut"],
    )
    return effects.selectExpr(
        "deal_id", "controller AS party", "company AS affected", "'lost' AS effect"
    )
