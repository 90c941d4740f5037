"""Graph connectivity of the ownership network, ignoring share sizes: components, cycles and shortest paths."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import total
from stakegraph.operators.chains import find_chain_roots
from stakegraph.operators.control import distinct_pairs
from stakegraph.operators.stakes import induced_subgraph, build_triplets
from stakegraph.plans.joins import HotKeys, Links, many_to_many_join, lookup_join
from stakegraph.plans.sized import (
    UnionBuffer,
    FrameLike,
    Sized,
    union_sized,
    save,
    save_and_release_intermediates,
    ensure_saved,
)
from stakegraph.plans.workspace import scratch

# Trimming continues while each pass removes at least this fraction of the edges.
MIN_TRIM_GAIN = 0.3
# To save iterations, a pair also expands its costlier search if it has at most this many extra edges to traverse.
SPARE_STAKES = 16
SEARCH_KEY = ("forwards", "origin")
# Companies are ranked by the hash of their id, which is collision-free for 64-bit ids.
MIN_HASH_PIVOT = "min_by(pivot, xxhash64(pivot))"


def ownership_components(stakes: FrameLike) -> DataFrame:
    """Return each company's weakly connected component, labelled by its smallest id, and the component size."""
    labels = connected_components(ensure_saved(stakes))
    sizes = labels.summarize(["top"], component_size="count(*)")
    return lookup_join(labels, sizes, ["top"]).selectExpr(
        "id", "top AS component", "component_size"
    )


def connected_components(links: Sized) -> Sized:
    """Label each vertex ``id`` of the ``src``/``dst`` edges with the smallest id in its component, as ``top``.

    Every vertex points to its smallest neighbour, and each resulting tree is contracted into its smallest id.
    Each pass at least halves the vertices that still have edges, so the number of passes is logarithmic.
    """
    links = links.select("src", "dst")
    labels_by_pass: list[Sized] = []
    while links.rows or not labels_by_pass:
        neighbours = links.df.selectExpr("stack(2, src, dst, dst, src) AS (id, other)")
        roots = find_chain_roots(
            save(summarize(neighbours, ["id"], parent="min(other)"), links)
        )
        labels_by_pass.append(roots)
        previous = links
        links = save_and_release_intermediates(
            partial(_find_cross_tree_edges, links, roots)
        )
        previous.discard()
    labels = labels_by_pass.pop()
    for pass_labels in reversed(labels_by_pass):
        relabelled = lookup_join(
            pass_labels, labels.select("id AS top", "top AS label"), ["top"], "left"
        )
        previous = labels
        labels = save(
            relabelled.selectExpr("id", "coalesce(label, top) AS top"), pass_labels
        )
        previous.discard()
    return labels


def _find_cross_tree_edges(links: Sized, tops: Sized) -> DataFrame:
    cross_edges = build_triplets(links, tops).where("src_top <> dst_top")
    return cross_edges.selectExpr(
        "least(src_top, dst_top) AS src", "greatest(src_top, dst_top) AS dst"
    ).distinct()


def circular_ownership(stakes: FrameLike) -> DataFrame:
    """Return the companies that indirectly own themselves, with their ``circle`` and the share held within it.

    A ``circle`` is a strongly connected component of two or more companies, labelled by its smallest id.
    """
    stakes = ensure_saved(stakes)
    members = save(strongly_connected_components(stakes.select("src", "dst")), stakes)
    internal_stakes = build_triplets(stakes, members).where("src_pivot = dst_pivot")
    internal_shares = summarize(
        internal_stakes,
        ["dst AS id", "dst_pivot AS pivot"],
        inside_share=total("share"),
    )
    components = members.summarize(["pivot"], circle="min(id)", circle_size="count(*)")
    return lookup_join(internal_shares, components, ["pivot"]).select(
        "id", "circle", "circle_size", "inside_share"
    )


def strongly_connected_components(links: Sized) -> DataFrame:
    """Return ``id`` and ``pivot``, its component's representative, for at least every company on a cycle.

    Each company is labelled with its minimum-hash ancestor and descendant. If the two match, it belongs to
    that pivot's component. An edge whose endpoints differ on either label cannot be on a cycle and is dropped,
    which splits the remaining graph into progressively smaller subgraphs.
    """
    components = UnionBuffer()
    while True:
        links = _trim(links)
        pivots = _propagate_pivots(links)
        components.add(
            pivots.df.where("above = below").selectExpr("id", "above AS pivot")
        )
        is_unresolved_edge = (
            "src_above = dst_above AND src_below = dst_below AND src_above <> src_below"
        )
        links = save(
            build_triplets(links, pivots)
            .where(is_unresolved_edge)
            .select("src", "dst"),
            pivots,
        )
        if not links.rows:
            return components.all()


def _trim(links: Sized) -> Sized:
    """Drop vertices with no incoming or no outgoing edges, until a pass removes less than ``MIN_TRIM_GAIN``."""
    while True:
        endpoints = links.df.selectExpr(
            "stack(2, src, true, dst, false) AS (id, holds)"
        )
        internal_vertices = summarize(
            endpoints, ["id"], has_both="min(holds) <> max(holds)"
        ).where("has_both")
        previous = links
        links = save_and_release_intermediates(
            partial(induced_subgraph, links, internal_vertices), links
        )
        previous.discard()
        if not links.rows or links.rows > (1 - MIN_TRIM_GAIN) * previous.rows:
            return links


def _propagate_pivots(links: Sized) -> Sized:
    """Return each company's minimum-hash ancestor (``above``) and descendant (``below``), itself included.

    A company receives messages from its neighbours and from its current pivot (pointer jumping), so labels
    propagate around a long cycle in far fewer iterations than the cycle has edges.
    """
    keys = ["downwards", "id"]
    neighbours = links.df.selectExpr(
        "stack(2, true, dst, src, false, src, dst) AS (downwards, id, speaker)"
    )
    initial_candidates = neighbours.selectExpr(
        "downwards", "stack(3, id, id, id, speaker, speaker, speaker) AS (id, pivot)"
    )
    state = save(
        summarize(initial_candidates, keys, pivot=MIN_HASH_PIVOT, fresh="true"),
        links,
        flags=["fresh"],
    )
    while state.totals["fresh"]:
        message_edges = neighbours.union(state.df.select(*keys, "pivot"))
        changed_pivots = state.only("fresh").select(
            "downwards", "id AS speaker", "pivot"
        )
        with scratch() as keep:
            messages = lookup_join(
                message_edges, changed_pivots, ["downwards", "speaker"]
            ).selectExpr(*keys, "pivot", "NULL AS old")
            candidates = messages.union(
                state.df.selectExpr(*keys, "pivot", "pivot AS old")
            )
            updated = summarize(
                candidates,
                keys,
                pivot=MIN_HASH_PIVOT,
                fresh=f"{MIN_HASH_PIVOT} <> max(old)",
            )
            previous, state = state, save(updated, state, flags=["fresh"])
            keep(state.folder)
        previous.discard()
    pivots = summarize(
        state.df,
        ["id"],
        above="max_by(pivot, downwards)",
        below="min_by(pivot, downwards)",
    )
    return save(pivots, state)


def ownership_distance(stakes: FrameLike, pairs: DataFrame) -> DataFrame:
    """Add ``links``, the shortest path length from source to target, to each pair; null if there is no path.

    Runs a bidirectional breadth-first search: forwards from each source and backwards from each target. Each pair
    expands the frontier with fewer edges to traverse, which avoids high-degree vertices where possible, and is
    resolved when its searches meet or one is exhausted. A search is dropped once all of its pairs are resolved.
    """
    stakes = ensure_saved(stakes)
    reversed_edges = stakes.select("false AS forwards", "dst AS src", "src AS dst")
    bidirectional_edges = union_sized(
        [stakes.select("true AS forwards", "src", "dst"), reversed_edges]
    )
    degrees = save(
        summarize(
            bidirectional_edges.df, ["forwards", "src AS dst"], degree="count(*)"
        ),
        stakes,
    )
    links = save(lookup_join(bidirectional_edges, degrees, ["forwards", "dst"], "left"))
    pending_pairs = save(distinct_pairs(pairs), stakes)
    seeds = (
        _explode_endpoints(pending_pairs.df)
        .selectExpr(*SEARCH_KEY, "origin AS company", "0 AS hops", "true AS fresh")
        .distinct()
    )
    seeds = lookup_join(
        seeds,
        degrees.select("forwards", "dst AS company", "degree"),
        ["forwards", "company"],
        "left",
    )
    seen = save(seeds, pending_pairs, flags=["fresh"])
    distances = UnionBuffer()
    with Links(links, ["forwards", "src"]) as index:
        while True:
            pair_status = save_and_release_intermediates(
                partial(_update_pair_status, pending_pairs, seen),
                pending_pairs,
                flags=["open"],
            )
            distances.add(
                pair_status.df.where("links IS NOT NULL").select(
                    "source", "target", "links"
                )
            )
            pending_pairs = pair_status.only("open")
            if not pending_pairs.rows:
                break
            previous, seen = seen, save_and_release_intermediates(
                partial(_expand_frontiers, pending_pairs, seen, index), flags=["fresh"]
            )
            previous.discard()
    with_distances = lookup_join(
        pairs, save(distances.all()), ["source", "target"], "left"
    )
    return with_distances.select(
        *pairs.columns, F.expr("if(source = target, 0, links) AS links")
    )


def _explode_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "*", "stack(2, true, source, false, target) AS (forwards, origin)"
    )


def _update_pair_status(pairs: Sized, seen: Sized) -> DataFrame:
    """Return each pair's distance (``links``) if its searches have met, and the cost of expanding each search.

    The searches had not met in the previous iteration, so any intersection must involve both current frontiers.
    The smaller frontier is the probe side of the lookup.
    """
    frontier_stats = seen.only("fresh").summarize(
        SEARCH_KEY, size="count(*)", cost="sum(degree)"
    )
    # Cap the row estimate: each pair has only two searches, regardless of frontier size.
    frontier_stats = replace(
        frontier_stats, rows=min(frontier_stats.rows, 2 * pairs.rows)
    )
    pair_costs = summarize(
        lookup_join(
            _explode_endpoints(pairs.df.select("source", "target")),
            frontier_stats,
            SEARCH_KEY,
            "left",
        ),
        ["source", "target"],
        forward_cost="max(if(forwards, cost, NULL))",
        backward_cost="max(if(forwards, NULL, cost))",
        forwards="min_by(forwards, struct(size, forwards))",
    )
    pair_costs = save(
        pair_costs.selectExpr("*", "if(forwards, source, target) AS origin"), pairs
    )
    probes = many_to_many_join(pair_costs, seen.only("fresh"), SEARCH_KEY).selectExpr(
        "source",
        "target",
        "NOT forwards AS forwards",
        "if(forwards, target, source) AS origin",
        "company",
        "hops AS own_hops",
    )
    distances = summarize(
        lookup_join(probes, seen, [*SEARCH_KEY, "company"]),
        ["source", "target"],
        links="min(own_hops + hops)",
    )
    is_open_expr = "links IS NULL AND forward_cost IS NOT NULL AND backward_cost IS NOT NULL AS open"
    pair_status = lookup_join(
        pair_costs,
        pair_costs.narrowed(distances),
        ["source", "target"],
        "left",
        HotKeys.none,
    ).drop(*SEARCH_KEY)
    return pair_status.selectExpr("*", is_open_expr)


def _expand_frontiers(pairs: Sized, seen: Sized, index: Links) -> DataFrame:
    """Advance the searches selected by any pair by one hop, and drop searches that no pair still needs."""
    should_expand = f"if(forwards, forward_cost, backward_cost) <= least(forward_cost, backward_cost) + {SPARE_STAKES}"
    searches = save(
        summarize(
            _explode_endpoints(pairs.df), SEARCH_KEY, widening=f"any({should_expand})"
        ),
        pairs,
    )
    active_visits = seen.narrowed(lookup_join(seen, searches, SEARCH_KEY))
    frontier = seen.only("fresh").narrowed(active_visits.df.where("fresh AND widening"))
    frontier = frontier.select(*SEARCH_KEY, "company AS src", "hops")
    new_visits = index.follow(frontier).selectExpr(
        *SEARCH_KEY, "dst", "degree", "hops + 1", "true"
    )
    visits = active_visits.df.selectExpr(
        *SEARCH_KEY, "company", "degree", "hops", "fresh AND NOT widening AS fresh"
    ).union(new_visits)
    return summarize(
        visits,
        [*SEARCH_KEY, "company"],
        degree="max(degree)",
        hops="min(hops)",
        fresh="every(fresh)",
    )
