"""Sums over all walks of a weighted graph, used to compute both economic interest and influence."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.plans.joins import Links, many_to_many_join, lookup_join
from stakegraph.plans.sized import UnionBuffer, Sized, save, union_all

# Steps run in blocks. Amounts still propagating in the final steps of a block are assumed to be in a cycle.
STEPS_PER_BLOCK = 10
FINAL_STEPS = 4
SMALL_AMOUNT_ROWS = 100_000
# Repeated squaring stops once a pass adds less than this fraction to every amount; the residual is about its square.
CONVERGENCE_TOLERANCE = 3e-3
# Far below the precision of nine-decimal shares; it only prevents products from underflowing.
NEGLIGIBLE_AMOUNT = 1e-30


def compute_walk_totals(links: Sized, start: DataFrame) -> DataFrame:
    """Return the total ``amount`` that reaches each ``company`` from each ``origin``, summed over all walks.

    The amounts in ``start`` propagate along ``links`` from ``src`` to ``dst``, multiplied by ``weight``.
    An edge's ``floor`` is the error budget per origin at its ``dst`` for the whole run. Each step spends part
    of that budget on dropping small amounts, and the run stops once every amount fits in the remaining budget.

    Amounts decay very slowly in a cycle with weights close to 1, so propagating one edge at a time could take
    millions of steps. The few companies where amounts keep circulating are solved by repeated squaring instead.
    """
    contributions = UnionBuffer()
    cycle_detector = _CirculationDetector()
    frontier = save(start, links)
    step, remaining_fraction = 0, 1.0
    with Links(links, ["src"]) as edge_index:
        while frontier.rows:
            contributions.add(frontier.df)
            cycle_detector.note(step, frontier)
            step += 1
            remaining_fraction -= _get_spent_budget_fraction(step)
            propagated = edge_index.follow(
                frontier.select("origin", "company AS src", "amount")
            )
            frontier = _arrivals(
                propagated,
                frontier,
                _get_spent_budget_fraction(step),
                remaining_fraction,
            )
            if not frontier.totals["matters"]:
                break
            if (
                step % STEPS_PER_BLOCK
                or (cycle_companies := cycle_detector.companies(frontier)) is None
            ):
                continue
            # Allow a pass to cost as much as all previous steps, so that even a dense cycle is eventually solved.
            walk_sums = _sum_walks_within(
                links,
                cycle_companies,
                frontier,
                budget=step * max(links.rows, frontier.rows, SMALL_AMOUNT_ROWS),
            )
            if walk_sums is None:
                cycle_detector = _CirculationDetector()
            else:
                contributions.add(
                    lookup_join(walk_sums, cycle_companies, ["company"], "semi")
                )
                frontier = save(
                    lookup_join(walk_sums, cycle_companies, ["company"], "anti"),
                    walk_sums,
                )
    contributions.add(frontier.df)
    return summarize(contributions.all(), ["origin", "company"], amount="sum(amount)")


def _arrivals(
    propagated: DataFrame,
    frontier: Sized,
    drop_fraction: float,
    remaining_fraction: float,
) -> Sized:
    """Sum the amounts ``propagated`` along one edge, and drop sums of at most ``drop_fraction`` times their ``floor``."""
    sums = summarize(
        propagated,
        ["origin", "dst AS company"],
        amount="sum(amount * weight)",
        floor="max(floor)",
    )
    retained = sums.selectExpr(
        "*", f"amount / (floor + {NEGLIGIBLE_AMOUNT}) AS floors"
    ).where(f"floors > {drop_fraction:e}")
    flagged = retained.selectExpr(
        "origin", "company", "amount", f"floors > {remaining_fraction!r}D AS matters"
    )
    return save(flagged, frontier, flags=["matters"]).select(
        "origin", "company", "amount"
    )


class _CirculationDetector:
    """Detects the companies where amounts keep circulating."""

    def __init__(self) -> None:
        self._visited: list[DataFrame] = []
        self._found_before = False
        self._rows_a_block_ago = math.inf

    def note(self, step: int, frontier: Sized) -> None:
        """Record a block's final steps, or every step after the first detection, to cover cycles of any length."""
        if self._found_before or step % STEPS_PER_BLOCK > STEPS_PER_BLOCK - FINAL_STEPS:
            self._visited.append(frontier.df.select("company"))

    def companies(self, frontier: Sized) -> Sized | None:
        """Return the visited companies at the end of a block, or ``None`` if the frontier is large and shrinking fast."""
        is_shrinking_fast = (
            SMALL_AMOUNT_ROWS < frontier.rows < self._rows_a_block_ago / 2
        )
        self._rows_a_block_ago = frontier.rows
        if is_shrinking_fast:
            self._visited = []
            return None
        companies = save(
            union_all([*self._visited, frontier.df.select("company")]).distinct(),
            frontier,
        )
        self._visited, self._found_before = [companies.df], True
        return companies


def _get_spent_budget_fraction(step: int) -> float:
    """Return this step's fraction of the error budget. Block *b* gets 1 / (b (b + 1)) in total, which sums to one."""
    block = (step - 1) // STEPS_PER_BLOCK + 1
    return 1 / (block * (block + 1) * STEPS_PER_BLOCK)


def _sum_walks_within(
    links: Sized, companies: Sized, amounts: Sized, budget: int
) -> Sized | None:
    """Sum the ``amounts`` over all walks until they leave ``companies``, using repeated squaring.

    If W is the weight matrix of these companies' outgoing edges, the sum of its powers is (1 + W)(1 + W^2)(1 + W^4)...
    Amounts and edges are stored in one table, so a single join both applies a factor and squares W. The join's
    output size is computed before each pass. If it exceeds ``budget`` rows, this returns ``None`` and the caller
    falls back to propagating one edge at a time.
    """
    outgoing_edges = lookup_join(
        links, companies.select("company AS src"), ["src"], "semi"
    )
    weight_matrix = outgoing_edges.selectExpr(
        "true AS is_link", "src AS origin", "dst AS company", "weight AS amount"
    )
    state = save(
        weight_matrix.union(amounts.df.selectExpr("false AS is_link", "*")),
        companies,
        flags=["is_link"],
    )
    is_growing = f"NOT is_link AND sum(added) > {CONVERGENCE_TOLERANCE:e} * sum(amount)"
    while _count_join_rows(state.df) <= budget:
        matrix_power = state.only("is_link").select(
            "origin AS company", "company AS dst", "amount AS weight"
        )
        propagated = many_to_many_join(state, matrix_power, ["company"]).selectExpr(
            "is_link",
            "origin",
            "dst AS company",
            "amount * weight AS amount",
            "amount * weight AS added",
        )
        current_amounts = state.df.where("NOT is_link").selectExpr(
            "is_link", "origin", "company", "amount", "0D AS added"
        )
        sums = summarize(
            propagated.union(current_amounts),
            ["is_link", "origin", "company"],
            amount="sum(amount)",
            growing=is_growing,
        )
        previous_state = state
        state = save(
            sums.where(f"amount > {NEGLIGIBLE_AMOUNT}"),
            state,
            flags=["is_link", "growing"],
        )
        previous_state.discard()
        if not state.totals["growing"]:
            return state.where("NOT is_link").select("origin", "company", "amount")
    return None


def _count_join_rows(state: DataFrame) -> float:
    """Count the output rows of the next pass's join without running it."""
    endpoints = state.selectExpr(
        "stack(2, company, true, false, origin, false, is_link) AS (id, arriving, leaving)"
    )
    rows_per_key = summarize(
        endpoints, ["id"], products="double(count_if(arriving)) * count_if(leaving)"
    )
    return rows_per_key.selectExpr("coalesce(sum(products), 0)").first()[0]
