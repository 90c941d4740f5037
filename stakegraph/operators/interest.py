"""Economic interest, where shares are multiplied along a path, and network-wide influence scores.

A stake's *weight* is its share, normalized if the shares in its company sum to more than 100%. An owner's
*interest* in a company is the sum of the products of weights over all walks that reach the company without
returning to the owner.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegraph.functions.grouping import summarize
from stakegraph.operators.chains import find_chain_roots
from stakegraph.operators.stakes import (
    get_distinct_company_ids,
    explode_stake_endpoints,
)
from stakegraph.operators.walks import compute_walk_totals
from stakegraph.plans.joins import (
    HotKeys,
    many_to_many_join,
    make_hot_key_provider,
    lookup_join,
)
from stakegraph.plans.sized import (
    FrameLike,
    Sized,
    union_sized,
    save,
    save_and_release_intermediates,
    ensure_saved,
)

# Relative error bounds for reported interests and influence scores, respectively.
INTEREST_TOLERANCE = 0.008
INFLUENCE_TOLERANCE = 0.0008
# Prevents the walk totals from diverging in a cycle that wholly owns itself.
LEAKAGE_RATE = 1e-13
# A minor stake contributes at most this fraction of a reportable interest. A hub has at least MIN_HUB_STAKES of them.
MINOR_STAKE_FRACTION = 1 / 16
MIN_HUB_STAKES = 8
# Owners whose hub stakes exceed either limit do not share walks, which bounds the cost and error of sharing.
MAX_SHARED_STAKES = 32
MAX_SHARED_WEIGHT = 0.1
# Stake count at or above which the influence walks exclude unowned holders.
SPLIT_ROOTS_THRESHOLD = 1_000


def look_through_ownership(
    stakes: FrameLike, owners: DataFrame, min_interest: float = 0.05
) -> DataFrame:
    """Return the companies in which each owner ``id`` has an ``interest`` of at least ``min_interest``."""
    stakes = ensure_saved(stakes)
    interests = _compute_interests(
        stakes, save(get_distinct_company_ids(owners), stakes), min_interest
    )
    return interests.where(F.col("interest") >= min_interest * (1 - 1e3 * LEAKAGE_RATE))


def beneficial_owners(stakes: FrameLike, min_interest: float = 0.25) -> DataFrame:
    """Return each company's ultimate (unowned) owners whose ``interest`` exceeds ``min_interest``."""
    stakes = ensure_saved(stakes)
    unowned = summarize(
        explode_stake_endpoints(stakes.df), ["id"], holders="count(holder)"
    ).where("holders = 0")
    interests = _compute_interests(
        stakes, save(unowned.select("id"), stakes), min_interest
    )
    return interests.where(F.col("interest") > min_interest).select(
        "company", "owner", "interest"
    )


def holder_influence(stakes: FrameLike, damping: float = 0.85) -> DataFrame:
    """Score companies by PageRank, each passing its score to its holders in proportion to their stakes.

    Uniformly redistributing the score of dangling nodes (unowned companies) would only scale all scores by
    the same factor, so the walks terminate there and the totals are normalized to sum to one.
    """
    stakes = ensure_saved(stakes)
    visits = save_and_release_intermediates(
        partial(_compute_upstream_visits, stakes, damping),
        stakes,
        overall="coalesce(sum(amount), 1)",
    )
    return visits.df.selectExpr(
        "company AS id", f"amount / {visits.totals['overall']!r}D AS score"
    )


def _compute_upstream_visits(stakes: Sized, damping: float) -> DataFrame:
    """Compute unnormalized PageRank, iterating only over *inner* companies, which have both holdings and holders.

    A company without holdings receives no score, so its links are followed once, before the walk. A company
    without holders propagates no score, so the links to it are followed once, after the walk.
    """
    endpoints = explode_stake_endpoints(stakes.df)
    roles = summarize(
        endpoints, ["id AS dst"], held="sum(double(share))", holds="any(holder IS NULL)"
    )
    is_inner = (
        "holds"
        if stakes.rows < SPLIT_ROOTS_THRESHOLD
        else "(holds AND held > 0) IS TRUE"
    )
    companies = save(
        roles.selectExpr("*", f"{is_inner} AS is_inner"), stakes, flags=["is_inner"]
    )
    weighted = lookup_join(
        stakes.where("share > 0"), companies.select("dst", "held", "holds"), ["dst"]
    ).selectExpr(
        "dst AS src",
        "src AS dst",
        f"{damping!r}D * double(share) / held AS weight",
        "holds",
    )
    upstream_links = save(weighted, flags=["holds"])
    leaf_contribs = upstream_links.df.where("NOT holds").selectExpr(
        "dst", "weight", "false AS is_inner"
    )
    contribs = leaf_contribs.union(companies.df.selectExpr("dst", "1D", "is_inner"))
    initial_amounts = save(
        summarize(
            contribs, ["dst AS company"], amount="sum(weight)", is_inner="any(is_inner)"
        ),
        companies,
    )

    inner_companies = companies.only("is_inner").select("dst", "is_inner")
    non_leaf_links = save(
        lookup_join(
            upstream_links.only("holds").select("src", "dst", "weight"),
            inner_companies,
            ["dst"],
            "left",
        )
    )
    core = save(non_leaf_links.df.where("is_inner").drop("is_inner")).select(
        "*", f"{INFLUENCE_TOLERANCE:e} AS floor"
    )
    walk_totals = compute_walk_totals(
        core,
        initial_amounts.df.where("is_inner").selectExpr(
            "0 AS origin", "company", "amount"
        ),
    )
    inner_totals = save(walk_totals.drop("origin"), inner_companies)
    outbound_links = lookup_join(
        non_leaf_links.where("is_inner IS NULL"),
        inner_totals.select("company AS src", "amount"),
        ["src"],
    )
    outer_contribs = (
        initial_amounts.df.where("NOT is_inner")
        .drop("is_inner")
        .union(outbound_links.selectExpr("dst", "amount * weight"))
    )
    return inner_totals.df.union(
        summarize(outer_contribs, ["company"], amount="sum(amount)")
    )


def _get_shares_and_totals(stakes: Sized) -> tuple[Sized, Sized]:
    """Return the positive stakes with shares cast to double, and the total share ``held`` in each ``dst``."""
    shares = stakes.where("share > 0").select("src", "dst", "double(share) AS share")
    return shares, save(summarize(shares.df, ["dst"], held="sum(share)"), stakes)


def _compute_interests(stakes: Sized, owners: Sized, min_interest: float) -> DataFrame:
    """Compute interests for the owners whose upper bound can reach ``min_interest``.

    Walks that return to the owner scale all its totals by its total in itself, so that factor is divided out. The
    walks skip single-holder companies, whose interests are derived afterwards and only from large enough interests.

    The minor holders of a hub share a single walk from that hub. Any number of minor stakes adds no more to an
    interest than their maximum ceiling, so the shared walk is only joined where an owner's other stakes come
    close to ``min_interest``. This avoids propagating small holders through the subsidiaries of a hub.
    """
    cutoff = min_interest * (1 - INTEREST_TOLERANCE)
    links = _build_weighted_links(
        stakes, owners, INTEREST_TOLERANCE * min_interest / (1 + MAX_SHARED_WEIGHT)
    )
    significant_holders = links.where(f"ceiling >= {cutoff:e}").distinct("src AS id")
    candidate_owners = save(
        lookup_join(owners, significant_holders, ["id"], "semi", HotKeys.none), stakes
    )
    shared = save_and_release_intermediates(
        partial(
            _select_minor_hub_stakes,
            links,
            candidate_owners,
            MINOR_STAKE_FRACTION * cutoff,
        ),
        links,
    )
    owners_and_hubs = candidate_owners.df.selectExpr("id", "true AS owns").union(
        shared.df.selectExpr("dst", "false")
    )
    origins = save(
        summarize(
            owners_and_hubs, ["id"], is_owner="any(owns)", is_hub="any(NOT owns)"
        ),
        candidate_owners,
        flags=["is_hub"],
    )
    unshared = links.narrowed(
        lookup_join(links, shared.select("src", "dst"), ["src", "dst"], "anti")
    )
    contracted, core = _contract_single_holder_companies(unshared, origins)
    core_interests = save_and_release_intermediates(
        partial(_compute_core_interests, core, origins, shared, cutoff), stakes
    )
    significant_factors = contracted.where(f"factor >= {cutoff:e}").select(
        "top AS company", "id", "factor"
    )
    descendants = many_to_many_join(core_interests, significant_factors, ["company"])
    return core_interests.df.where("owner <> company").union(
        descendants.selectExpr("owner", "id", "interest * factor")
    )


def _select_minor_hub_stakes(links: Sized, owners: Sized, ceiling: float) -> DataFrame:
    """Select the stakes that share a hub's walk. Their holders are unowned, so no other walk traverses them."""
    minor_stakes = links.where(f"NOT holder_owned AND ceiling <= {ceiling:e}").select(
        "src", "dst", "weight"
    )
    minor_stakes = save(
        lookup_join(minor_stakes, owners.select("id AS src"), ["src"], "semi"), links
    )
    hubs = minor_stakes.summarize(
        ["dst"], is_hub=f"count(*) >= {MIN_HUB_STAKES}"
    ).where("is_hub")
    hub_stakes = minor_stakes.narrowed(lookup_join(minor_stakes, hubs, ["dst"], "semi"))
    within_limits = (
        f"count(*) <= {MAX_SHARED_STAKES} AND sum(weight) <= {MAX_SHARED_WEIGHT}"
    )
    return lookup_join(
        hub_stakes,
        hub_stakes.summarize(["src"], are_few=within_limits).where("are_few"),
        ["src"],
        "semi",
    )


def _compute_core_interests(
    core: Sized, origins: Sized, shared: Sized, enough: float
) -> DataFrame:
    """Walk from owners and hubs, adding ``shared`` stake contributions where the total may reach the ``enough`` cutoff."""
    candidate_cutoff = f"{(1 - MINOR_STAKE_FRACTION) * enough:e}"
    totals = compute_walk_totals(
        core, origins.df.selectExpr("id AS origin", "id AS company", "1D AS amount")
    )
    # Small totals are kept only for hubs. There are few hubs, so flagging them avoids shuffling the other totals.
    hubs = origins.only("is_hub").select("id AS origin", "is_owner", "is_hub")
    totals = lookup_join(totals, hubs, ["origin"], "left").fillna(
        {"is_owner": True, "is_hub": False}
    )
    retained_totals = save(
        totals.where(f"is_hub OR amount >= {candidate_cutoff}"), core, flags=["is_hub"]
    )
    candidates = retained_totals.where(f"is_owner AND amount >= {candidate_cutoff}")
    self_totals = candidates.where("origin = company").select(
        "origin", "amount AS at_home"
    )
    own_interests = lookup_join(candidates, self_totals, ["origin"]).selectExpr(
        "origin AS owner", "company", "amount / at_home AS interest"
    )
    hub_stakes = shared.select("src AS owner", "dst AS origin", "weight")
    hub_lookups = many_to_many_join(
        candidates.select("origin AS owner", "company"), hub_stakes, ["owner"]
    )
    hub_contribs = lookup_join(
        hub_lookups, retained_totals.only("is_hub"), ["origin", "company"]
    )
    contribs = own_interests.union(
        hub_contribs.selectExpr("owner", "company", "weight * amount")
    )
    return summarize(
        contribs, ["owner", "company"], interest="least(sum(interest), 1)"
    ).where(f"interest >= {enough:e}")


def _contract_single_holder_companies(
    links: Sized, owners: Sized
) -> tuple[Sized, Sized]:
    """Contract each company that is not in ``owners`` and is reachable from them through only one holder.

    Returns each contracted ``id`` with the ``factor`` that converts an interest in its ``top`` into an interest
    in it, and the links between the remaining companies.
    """
    flagged = lookup_join(
        links, owners.select("id AS src", "true AS is_owner"), ["src"], "left"
    )
    traversable = save(
        flagged.where("holder_owned OR is_owner").select(
            "src", "dst", "weight", "floor"
        ),
        links,
    )
    holder_stats = summarize(
        traversable.df,
        ["dst AS id"],
        parent="min(src)",
        factor="min(weight)",
        holders="count(*)",
    )
    contracted = find_chain_roots(
        save(
            lookup_join(holder_stats.where("holders = 1"), owners, ["id"], "anti"),
            traversable,
        )
    )
    remaining_links = lookup_join(
        traversable, contracted.select("id AS dst"), ["dst"], "anti"
    )
    with_src_roots = lookup_join(
        remaining_links,
        contracted.select("id AS src", "top", "factor"),
        ["src"],
        "left",
        make_hot_key_provider(traversable),
    )
    aggs = {"weight": "sum(weight * coalesce(factor, 1))", "floor": "max(floor)"}
    return contracted, save(
        summarize(with_src_roots, ["coalesce(top, src) AS src", "dst"], **aggs)
    )


def _build_weighted_links(stakes: Sized, owners: Sized, allowed_error: float) -> Sized:
    """Build weighted links with a pruning threshold (``floor``) that keeps every interest within ``allowed_error``.

    A tiny stake in a nearly self-owned cycle can be worth the entire cycle, so a global floor is not safe. A
    company's floor is proportional to the fraction of it whose ownership path ends within two links. Any
    path crosses at most two such fractions, so the pruning error is at most twice the proportionality factor.

    The interest in a company is a weighted mean of the interests in its holders, so an owner's largest interest
    is in a direct holding. There, only the fraction held by owned companies can add to the direct stake, which
    gives the stake's upper bound (``ceiling``): no interest of an owner exceeds its maximum ceiling.

    No walk traverses a holder that is neither owned nor in ``owners``, so its stakes only count towards the totals.
    """
    shares, share_totals = _get_shares_and_totals(stakes)
    owned_fractions = share_totals.select(
        "dst AS src", "least(held, 1) AS holder_owned"
    )
    traversable_holders = union_sized(
        [owned_fractions, owners.select("id AS src", "double(NULL) AS holder_owned")]
    )
    traversable_holders = traversable_holders.summarize(
        ["src"], holder_owned="max(holder_owned)"
    )
    with_holders = save(lookup_join(shares, traversable_holders, ["src"]), stakes)
    owned_stakes_and_totals = with_holders.df.where(
        "holder_owned IS NOT NULL"
    ).unionByName(share_totals.df, allowMissingColumns=True)
    company_stats = summarize(
        owned_stakes_and_totals,
        ["dst"],
        whole="greatest(max(held), 1)",
        goes_on="coalesce(sum(share * holder_owned), 0)",
        of_owned="coalesce(sum(share), 0)",
    )
    links = lookup_join(
        with_holders, share_totals.narrowed(company_stats), ["dst"], "left"
    ).selectExpr(
        "src",
        "dst",
        "holder_owned IS NOT NULL AS holder_owned",
        f"share / whole * (1 - {LEAKAGE_RATE}) AS weight",
        f"{allowed_error / 2:e} * greatest(1 - goes_on / whole, 0) AS floor",
        "share / greatest(whole - of_owned, share) AS ceiling",
    )
    return save(links)
