"""Propose a balanced partitioning of companies across sites with few boundary companies.

A company is on a boundary if one of its holders is assigned to another site, and a site cannot remove its
boundary companies during reduction. The goal is therefore to colocate each *hyperedge* (the ``roster``
column), which consists of a company and all its holders.
"""

from __future__ import annotations

import math
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakegraph.functions.grouping import summarize
from stakegraph.operators.sites import UNASSIGNED
from stakegraph.plans.joins import HotKeys, Links, lookup_join
from stakegraph.plans.sized import (
    FrameLike,
    Sized,
    union_sized,
    save,
    ensure_saved,
    union_all,
)
from stakegraph.plans.windows import add_row_numbers
from stakegraph.plans.workspace import scratch

# Decay factor applied to a hyperedge's attraction on a company for each other member outside its dominant site.
ATTRACTION_PER_OUTLIER = 0.25
MIN_IMPROVEMENT = 0.01
# Bucket looseness into a bounded number of grades. This only affects which requests are sorted, not which are granted.
MIN_GRADE = -512
GRADE_SQL = f"greatest(floor(64 * looseness), {MIN_GRADE})"


def reassign_sites(
    stakes: FrameLike, companies: DataFrame, sites: DataFrame, slack: float = 0.05
) -> DataFrame:
    """Return a proposed ``site`` and the ``current_site`` for every company in ``companies`` or ``stakes``.

    Each site is capped at an even share plus ``slack``. Overloaded sites keep the companies that belong to the
    most hyperedges and move the rest to sites with spare capacity. Companies then move to the dominant sites of
    their hyperedges, evicting lower-affinity companies from full sites, until the boundary stops shrinking.
    ``boundary`` indicates whether a company is on a boundary after reassignment.
    """
    stakes = ensure_saved(stakes)
    # Safe to collect: the list of sites is small and does not grow with the data.
    site_names = sorted(
        row.site for row in sites.select("site").distinct().collect()
    ) or [UNASSIGNED]
    all_companies = companies.select("id", "site").union(
        stakes.df.selectExpr("explode(array(src, dst)) AS id", "NULL AS site")
    )
    current_sites = save(summarize(all_companies, ["id"], site="max(site)"), stakes)
    with scratch() as keep:
        placement, boundary = _optimize_placement(
            stakes, current_sites, site_names, slack
        )
        keep(placement.folder, boundary.folder)

    with_current_sites = lookup_join(
        placement,
        current_sites.select("id", "site AS current_site"),
        ["id"],
        "inner",
        HotKeys.none,
    )
    return lookup_join(
        with_current_sites, boundary, ["id"], "left", HotKeys.none
    ).selectExpr(
        "id",
        "site",
        "current_site",
        "site IS DISTINCT FROM current_site AS moved",
        "boundary IS NOT NULL AS boundary",
    )


def _optimize_placement(
    stakes: Sized, current_sites: Sized, site_names: list[str], slack: float
) -> tuple[Sized, Sized]:
    """Return the best placement found and its boundary. Each iteration releases its tables before the next starts.

    Each company row stores its hyperedges in ``rosters``, so iterations need no join to look them up. Shuffling by
    hyperedge and back by company yields both the ``split`` hyperedges and each company's next preferred site.
    """
    even_share = math.ceil(current_sites.rows / len(site_names))
    hubs = save(
        summarize(stakes.df, ["src AS id"], giant=f"count(*) > {even_share}").where(
            "giant"
        ),
        stakes,
    )
    members, hub_company_stakes = _build_hyperedges(stakes, hubs)
    hot_keys = HotKeys.of(members, ["roster"])
    memberships = members.summarize(
        ["id"], rosters="collect_list(roster)", looseness="-count(*)"
    )
    with_memberships = lookup_join(
        current_sites.select("id", "site AS wish"),
        memberships,
        ["id"],
        "left",
        HotKeys.none,
    )
    requests = save(with_memberships.fillna(0, ["looseness"]), current_sites)
    colocated = None
    best_cost = math.inf
    with Links(hub_company_stakes, ["dst"]) as index:
        for iteration in count():
            capacity = math.floor(even_share * (1 + slack)) if iteration else even_share
            with scratch() as keep:
                placement = _assign_balanced_sites(
                    requests.select("id", "wish AS site", "rosters", "looseness"),
                    site_names,
                    capacity,
                )
                next_requests = save(
                    _compute_site_preferences(placement.df, hot_keys, iteration),
                    placement,
                    flags=["split"],
                )
                next_colocated = save(
                    _find_colocated_with_hubs(
                        placement.select("id", "site"), hubs, index
                    ),
                    placement,
                )
                keep(next_requests.folder, next_colocated.folder)
            # The cost is the boundary size minus a constant: the number of companies held by hubs.
            if (
                cost := next_requests.totals["split"] - next_colocated.rows
            ) >= best_cost:
                break
            for superseded in filter(None, (requests, colocated)):
                superseded.discard()
            requests, colocated, best_cost = next_requests, next_colocated, cost
    not_colocated = lookup_join(
        hub_company_stakes.distinct("dst AS id"),
        colocated,
        ["id"],
        "anti",
        HotKeys.none,
    )
    boundary = (
        requests.df.where("split")
        .select("id")
        .union(not_colocated)
        .selectExpr("id", "true AS boundary")
    )
    return save(requests.df.select("id", "site"), requests), save(boundary, requests)


def _build_hyperedges(stakes: Sized, hubs: Sized) -> tuple[Sized, Sized]:
    """Return one row per ``roster`` and member ``id``, and separately all stakes in companies held by ``hubs``.

    A hub holds more companies than fit on one site, so its hyperedges are split anyway and exert no attraction.
    """
    flagged_stakes = lookup_join(
        stakes, hubs.select("id AS src", "giant"), ["src"], "left"
    )
    held_companies = save(
        summarize(flagged_stakes, ["dst"], pulls="count(giant) = 0"),
        stakes,
        flags=["pulls"],
    )
    classified_stakes = lookup_join(
        stakes.select("src", "dst"), held_companies, ["dst"]
    ).selectExpr("*", "NOT pulls AS has_giant")
    classified_stakes = save(classified_stakes, stakes, flags=["pulls", "has_giant"])
    holder_members = classified_stakes.only("pulls").select(
        "dst AS roster", "src AS id"
    )
    self_members = held_companies.only("pulls").select("dst AS roster", "dst AS id")
    return union_sized([holder_members, self_members]), classified_stakes.only(
        "has_giant"
    ).select("src", "dst")


def _find_colocated_with_hubs(
    placement: Sized, hubs: Sized, stakes: Links
) -> DataFrame:
    """Find the hub-held companies that are colocated with all their holders, which is only possible at a hub's site."""
    hub_sites = [
        row.site
        for row in lookup_join(placement, hubs, ["id"], "semi")
        .select("site")
        .distinct()
        .collect()
    ]
    candidates = save(placement.df.where(F.col("site").isin(hub_sites)), placement)
    candidate_stakes = save(
        stakes.follow(candidates.select("id AS dst", "site")), candidates
    )
    with_src_sites = lookup_join(
        candidate_stakes,
        candidates.select("id AS src", "site AS src_site"),
        ["src"],
        "left",
    )
    return summarize(
        with_src_sites, ["dst AS id"], united="every(site <=> src_site)"
    ).where("united")


def _assign_balanced_sites(
    requests: Sized, site_names: list[str], capacity: int
) -> Sized:
    """Grant each site's requests by ascending ``looseness``, then assign the overflow, site by site, to the emptiest sites.

    A histogram by site and grade shows which grades fit entirely, so only the remaining requests are sorted.
    """
    histogram = summarize(
        requests.df.where(F.col("site").isin(site_names)),
        ["site", f"{GRADE_SQL} AS grade"],
        claims="count(*)",
    )
    load, remaining_slots, last_grade = (
        dict.fromkeys(site_names, initial) for initial in (0, capacity, MIN_GRADE - 1)
    )
    for site, grade, request_count in sorted(histogram.collect()):
        load[site] += request_count
        if load[site] <= capacity:
            remaining_slots[site], last_grade[site] = capacity - load[site], grade
    grade_fits = (F.expr(GRADE_SQL) <= _lookup_by_site(last_grade)).eqNullSafe(True)

    sort_keys = ["looseness", "id"]
    columns = ["id", "site", "rosters"]
    ranked = add_row_numbers(
        save(requests.df.where(~grade_fits), requests), ["site"], sort_keys, "position"
    )
    is_granted = (F.col("position") <= _lookup_by_site(remaining_slots)).eqNullSafe(
        True
    )
    contested = save(
        ranked.withColumn("leaves", ~is_granted).drop("position"),
        requests,
        flags=["leaves"],
    )
    spare_capacity = dict(
        sorted(
            ((name, max(capacity - load[name], 0)) for name in site_names),
            key=lambda item: -item[1],
        )
    )
    site_index = F.size(
        F.filter(
            F.lit(list(accumulate(spare_capacity.values()))),
            lambda end: end < F.col("position"),
        )
    )
    overflow = add_row_numbers(
        contested.only("leaves").select("*", "0 AS queue"),
        ["queue"],
        ["site", *sort_keys],
        "position",
    )
    reassigned = save(
        overflow.withColumn("site", F.lit(list(spare_capacity))[site_index]).select(
            columns
        ),
        contested,
    )
    parts = (
        requests.df.where(grade_fits),
        contested.df.where("NOT leaves"),
        reassigned.df,
    )
    return requests.narrowed(union_all(part.select(columns) for part in parts))


def _lookup_by_site(values: dict[str, int]) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values()))), "site"
    )


def _compute_site_preferences(
    placement: DataFrame, hot_keys: HotKeys, iteration: int
) -> DataFrame:
    """Score the dominant sites of each company's hyperedges and return its preferred site as ``wish``."""
    members = _add_dominant_sites(
        placement.selectExpr("explode(rosters) AS roster", "id", "site"),
        hot_keys,
        iteration,
    )
    site_scores = summarize(
        members.repartition("id"),
        ["id", "site", "centre"],
        pull=f"round(sum(pow({ATTRACTION_PER_OUTLIER}, other_strays)), 9)",
        rosters="collect_list(roster)",
        split="any(id = roster AND (other_strays > 0 OR site <> centre))",
    )
    preferences = summarize(
        site_scores,
        ["id", "site"],
        wish="max_by(centre, struct(pull, centre))",
        best="max(pull)",
        own="max(if(centre = site, pull, 0))",
        rosters="flatten(collect_list(rosters))",
        split="any(split)",
    )
    # Prioritize a moving company by the score it would gain, and a staying company by the score it would lose.
    should_move = f"best - own > {MIN_IMPROVEMENT}"
    request_exprs = (
        f"if({should_move}, wish, site) AS wish",
        f"-if({should_move}, best - own, own) AS looseness",
    )
    isolated = placement.where("rosters IS NULL").selectExpr(
        "id", "site", "rosters", "false", "site AS wish", "0D"
    )
    return preferences.selectExpr(
        "id", "site", "rosters", "split", *request_exprs
    ).union(isolated)


def _add_dominant_sites(
    members: DataFrame, hot_keys: HotKeys, iteration: int
) -> DataFrame:
    """Add each hyperedge's most common site (``centre``) and the count of other members outside it (``other_strays``).

    Ties are broken differently in each ``iteration``, so a hyperedge does not stall on a member that will not move.
    The few ``hot_keys``, hyperedges too large for one task, are aggregated and broadcast to avoid shuffling their members.
    """
    vote_sql = f"max(struct(members, xxhash64({iteration}, roster, site), site))"
    regular_members = members.where(f"NOT {hot_keys.matches}").repartition("roster")
    with_counts = regular_members.selectExpr(
        "*", "count(*) OVER (PARTITION BY roster, site) AS members"
    )
    window_sql = "OVER (PARTITION BY roster)"
    with_votes = with_counts.selectExpr(
        *members.columns,
        f"{vote_sql} {window_sql} AS vote",
        f"count(*) {window_sql} AS size",
    )
    if hot_keys:
        hot_members = members.where(hot_keys.matches)
        per_site = summarize(hot_members, ["roster", "site"], members="count(*)")
        votes = summarize(per_site, ["roster"], vote=vote_sql, size="sum(members)")
        with_votes = with_votes.unionByName(
            hot_members.join(F.broadcast(votes), "roster")
        )
    outlier_count_sql = "size - vote.members - int(site <> vote.site) AS other_strays"
    return with_votes.selectExpr(
        *members.columns, "vote.site AS centre", outlier_count_sql
    )
