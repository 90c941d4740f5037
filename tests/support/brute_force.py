"""Pure-Python reference implementations that operate on stakes given as ``{(src, dst): share}``."""

from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np


def lots_to_stakes(lots):
    return _sum_lots(lot for lot in lots if None not in lot and 0 <= lot[2] <= 1)


def compute_control_group(stakes, controller, threshold=Decimal("0.5")):
    members = {controller}
    while True:
        group_shares = Counter()
        for (src, dst), share in stakes.items():
            if src in members:
                group_shares[dst] += share
        next_members = members | {
            company for company, share in group_shares.items() if share > threshold
        }
        if next_members == members:
            return members
        members = next_members


def positions(stakes, controller):
    """Map each company in or held by the control group to (combined share, holder count, round it joined)."""
    holdings, rounds, frontier = (
        holdings_by_holder(stakes),
        {controller: 0},
        [controller],
    )
    group_shares = Counter({controller: 0})
    holder_counts = Counter()
    while frontier:
        new_stakes = [
            (company, share)
            for member in frontier
            for company, share in holdings.get(member, {}).items()
        ]
        for company, share in new_stakes:
            group_shares[company] += share
            holder_counts[company] += 1
        next_round = rounds[frontier[0]] + 1
        frontier = list(
            {company for company, _ in new_stakes if 2 * group_shares[company] > 1}
            - rounds.keys()
        )
        rounds |= dict.fromkeys(frontier, next_round)
    return {
        company: (share, holder_counts[company], rounds.get(company))
        for company, share in group_shares.items()
    }


def holdings_by_holder(stakes):
    holdings = defaultdict(dict)
    for (src, dst), share in stakes.items():
        holdings[src][dst] = share
    return dict(holdings)


def find_reachable(holdings, start):
    visited, stack = {start}, [start]
    while stack:
        unvisited = holdings.get(stack.pop(), {}).keys() - visited
        visited |= unvisited
        stack += unvisited
    return visited - {start}


def sum_shares_by_company(stakes):
    totals = Counter()
    for (_, dst), share in stakes.items():
        totals[dst] += share
    return totals


def iter_reduction_steps(stakes, protected, pruning=True):
    """Yield (phase, removed companies, remaining stakes) for each reduction step, starting at step 0."""
    phase, removed = None, set()
    while phase is None or removed:
        yield phase, removed, stakes
        totals, holders = sum_shares_by_company(stakes), {src for src, _ in stakes}
        unprotected = (holders | totals.keys()) - protected
        phase, removed = "prune", {
            company
            for company in unprotected
            if company not in holders or 2 * totals[company] <= 1
        }
        if pruning and removed:
            stakes = {
                pair: share
                for pair, share in stakes.items()
                if removed.isdisjoint(pair)
            }
            continue
        majority_edges = (
            pair
            for pair, share in stakes.items()
            if 2 * share > 1 >= 2 * (totals[pair[1]] - share)
        )
        parents = {dst: src for src, dst in majority_edges if dst in unprotected}
        roots = {company: _find_root(parents, company) for company in parents}
        phase, removed = "contract", {
            company for company, root in roots.items() if root != company
        }
        stakes = _sum_lots(
            (roots.get(src, src), dst, share)
            for (src, dst), share in stakes.items()
            if dst not in removed
        )


def merge_reduced_site_stakes(lots_by_site, query_ids, pruning=True):
    return _sum_lots(
        stake[1:] for stake in reduced_sites(lots_by_site, query_ids, pruning)
    )


def reduced_sites(lots_by_site, query_ids, pruning=True):
    """Reduce each site's usable ``(src, dst, share, kind)`` rows on their own, and list what remains."""
    graphs = {
        site: lots_to_stakes(lot[:3] for lot in lots if lot[3] != "I")
        for site, lots in lots_by_site.items()
    }
    site_counts = Counter(
        company
        for stakes in graphs.values()
        for company in {node for pair in stakes for node in pair}
    )
    multi_site_ids = {company for company, count in site_counts.items() if count > 1}
    remaining = []
    for site, stakes in graphs.items():
        boundary = {dst for _, dst, _, kind in lots_by_site[site] if kind != "N"}
        *_, (_, _, reduced) = iter_reduction_steps(
            stakes, query_ids | boundary | multi_site_ids, pruning
        )
        remaining += [(site, *pair, share) for pair, share in reduced.items()]
    return remaining


def _find_root(parents, company):
    path = [company]
    while path[-1] in parents:
        if (parent := parents[path[-1]]) in path:
            return min(path[path.index(parent) :])
        path.append(parent)
    return path[-1]


def _sum_lots(lots):
    stakes = defaultdict(Decimal)
    for src, dst, share in lots:
        if src != dst:
            stakes[src, dst] += share
    return dict(stakes)


def solve_interests(stakes, owners):
    """Solve each owner's linear system, excluding edges that point back to the owner."""
    totals = sum_shares_by_company(stakes)
    scaled = {
        pair: float(share / max(1, totals[pair[1]]))
        for pair, share in stakes.items()
        if share
    }
    weights = holdings_by_holder(scaled)
    interests = {}
    for owner in owners:
        index = {
            company: position
            for position, company in enumerate([owner, *find_reachable(weights, owner)])
        }
        edges = [
            (index[src], index[dst], weight)
            for src in index
            for dst, weight in weights.get(src, {}).items()
            if dst != owner
        ]
        solution = _solve_linear_system(edges, len(index))
        interests |= {
            (owner, company): solution[position]
            for company, position in index.items()
            if position
        }
    return interests


def _links_to_arrays(edges):
    return (
        np.array([edge[i] for edge in edges], dtype)
        for i, dtype in enumerate([int, int, float])
    )


def _solve_linear_system(edges, size):
    """Return each node's flow from a unit source at index 0, iterating if the system is too large to solve directly."""
    src, dst, weight = _links_to_arrays(edges)
    solution = unit_vector = np.eye(size, 1).ravel()
    if size <= 1000:
        matrix = np.eye(size)
        matrix[dst, src] -= weight
        return np.linalg.solve(matrix, unit_vector)
    for _ in range(1000):
        solution = unit_vector + np.bincount(dst, weight * solution[src], size)
    return solution


def compute_influence_scores(stakes, damping=0.85):
    totals = sum_shares_by_company(stakes)
    index = {
        company: position
        for position, company in enumerate({node for pair in stakes for node in pair})
    }
    edges = [
        (index[src], index[dst], float(share / totals[dst]))
        for (src, dst), share in stakes.items()
        if share
    ]
    holder, company, weight = _links_to_arrays(edges)
    num_nodes = max(len(index), 1)
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(300):
        contributions = np.bincount(holder, weight * scores[company], num_nodes)
        scores = (1 - damping) / num_nodes + damping * (
            contributions + (1 - contributions.sum()) / num_nodes
        )
    return {company: scores[position] for company, position in index.items()}
