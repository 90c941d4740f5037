"""Compute each company's exact activation round in a threshold cascade, in far fewer iterations than rounds.

A company *activates* in the round after the total weight of its links from active companies, for a single
``cause``, exceeds its ``needed`` threshold. Group expansion and pruning are both cascades of this kind.

A *jump* is a shortcut edge stating that one company activates at most ``length`` rounds after another, so a chain
can be traversed in one iteration. Rounds found this way are upper bounds. When a company turns out to activate
earlier, it retracts the messages sent along its links and resends them for the earlier round. Bounds only decrease,
and never below the true round. At convergence, each is one more than the rounds it depends on, so it is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.plans.frontier import FrontierSearch
from stakegraph.plans.sized import Sized

WEIGHT_TYPE = "decimal(28,9)"
# Causes are small integers. This value is reserved for jumps and seed companies.
OUTRIGHT = 0


class Cascade(FrontierSearch):
    """Propagates activation from ``seeds``, which have the ``scope`` columns, a ``company`` and its known ``round``.

    ``links`` have ``src``, ``dst``, ``cause``, ``weight`` and ``needed``, and ``jumps`` have ``src``, ``dst`` and
    ``length``. The ``needed`` value may instead come from ``thresholds``, per ``company`` and ``cause``. If
    neither provides one, the company never activates for that cause.

    The state aggregates a company's incoming messages by round, so its row count is bounded by the number of
    rounds regardless of its in-degree.
    """

    carry = ("round", "former_round")

    def __init__(
        self,
        seeds: DataFrame,
        links: Sized,
        jumps: Sized,
        scope: Sequence[str],
        thresholds: DataFrame | None = None,
    ) -> None:
        keys = [*scope, "company"]
        initial_df = seeds.selectExpr(
            *keys,
            f"{OUTRIGHT} AS cause",
            "round",
            f"{_cast_weight(-1)} AS needed",
            "true AS fresh",
        )
        if thresholds is not None:
            initial_df = initial_df.union(
                thresholds.selectExpr(
                    *keys, "cause", "int(NULL)", _cast_weight("needed"), "false"
                )
            )
        default_exprs = (
            f"{_cast_weight(0)} AS weight",
            "0L AS links",
            "int(NULL) AS former_round",
        )
        self._jumps = jumps
        super().__init__(
            initial_df.selectExpr("*", *default_exprs),
            links.select("*", "1 AS length"),
            scope,
        )
        self.deepen()

    def outcome(self) -> Sized:
        """Return each company's activation ``round``, if any, and the ``weight`` and count of ``links`` received."""
        aggregations = {
            "round": "min(if(fresh, round, NULL))",
            "weight": "sum(weight)",
            "links": "sum(links)",
        }
        return self.state.whole.summarize(self.keys, **aggregations)

    def shortcuts(self) -> Sized | None:
        if not self._jumps.rows:
            return None
        return self._jumps.select(
            "*", f"{OUTRIGHT} AS cause", "0 AS weight", "-1 AS needed"
        )

    def advance(self, state_df: DataFrame, joined_df: DataFrame) -> DataFrame:
        """Merge in the new messages, and flag as ``fresh`` the row that lowers a company's activation round."""
        partition_clause = f"PARTITION BY {', '.join(self.keys)}"
        running_window = f"OVER ({partition_clause}, cause ORDER BY round)"
        threshold_met_expr = f"round IS NOT NULL AND (sum(before + weight) {running_window} > min(needed) {running_window}) IS TRUE AS enough"
        flagged_df = (
            self._arrivals(state_df, joined_df)
            .repartition(*self.keys)
            .selectExpr("*", threshold_met_expr)
        )
        rank_expr = f"row_number() OVER ({partition_clause} ORDER BY enough DESC, round, cause) AS place"
        ranked_df = flagged_df.selectExpr(
            "*",
            rank_expr,
            f"min(if(fell, round, NULL)) OVER ({partition_clause}) AS former_round",
        )
        fresh_expr = (
            "enough AND place = 1 AND (round < former_round) IS NOT FALSE AS fresh"
        )
        updates_df = ranked_df.selectExpr(
            *self.keys,
            "cause",
            "round",
            "needed",
            fresh_expr,
            "weight",
            "links",
            "former_round",
        )
        return updates_df.where("fresh OR links <> 0 OR weight <> 0")

    def _arrivals(self, state_df: DataFrame, joined_df: DataFrame) -> DataFrame:
        """Aggregate the prior weight (``before``) and the ``weight`` and ``links`` deltas by company, cause and round."""
        messages_df = joined_df.selectExpr(
            "*", "stack(2, round, 1, former_round, -1) AS (at, sign)"
        )
        deltas_df = messages_df.where(
            f"sign > 0 OR at IS NOT NULL AND cause <> {OUTRIGHT}"
        ).selectExpr(
            *self.scope,
            "dst AS company",
            "cause",
            "at + length AS round",
            f"{_cast_weight('needed')} AS needed",
            f"{_cast_weight(0)} AS before",
            f"{_cast_weight('if(sign > 0, weight, -weight)')} AS weight",
            f"bigint(if(cause = {OUTRIGHT}, 0, sign)) AS links",
            "false AS fell",
        )
        previous_df = state_df.selectExpr(
            *self.keys,
            "cause",
            "round",
            "needed",
            "weight",
            _cast_weight(0),
            "0L",
            "fresh",
        )
        aggregations = {
            name: _cast_weight(f"sum({name})") for name in ("before", "weight")
        }
        aggregations |= {
            "links": "sum(links)",
            "needed": "min(needed)",
            "fell": "any(fell)",
        }
        return summarize(
            deltas_df.union(previous_df), [*self.keys, "cause", "round"], **aggregations
        )


def _cast_weight(expression: object) -> str:
    return f"CAST({expression} AS {WEIGHT_TYPE})"
