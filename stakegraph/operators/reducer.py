"""Incremental graph reduction, where the cost of a step is proportional to the data it affects.

The graph is stored as a ledger of signed *entries* that are aggregated by ``src`` and ``dst``. Entries with
``src <> dst`` describe a stake. Stakes are never self-loops, so ``src = dst`` is used for a company's profile:

- ``count``: 1 for a stake; for a company, its degree (incoming plus outgoing stakes);
- ``share``: the size of a stake; for a company, the sum of the minority stakes held in it;
- ``holdings`` and ``majorities``: the company's number of outgoing stakes and of incoming majority stakes;
- ``parents``: the XOR of its majority holders' ids, which equals the holder's id if there is exactly one.

All of these aggregates are invertible, so the base table of stakes is immutable. A step appends only deltas: the
stakes it drops or reassigns, and the resulting changes to the profiles of their endpoints. Only those endpoints
can become removable or foldable. The ledger is rebuilt only when a step affects a large part of the graph.

Pruning and folding commute: neither makes a company permanently ineligible for the other, and a cycle of parents
is pruned entirely, whichever member it was folded into. The reduced graph is therefore independent of their
order, and each step applies both. Without pruning, the surviving member of a cycle does depend on the order, so
each step then folds exactly the companies that are foldable when it starts.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import cast_share, total
from stakegraph.operators.chains import find_chain_roots
from stakegraph.operators.stakes import exclude_companies
from stakegraph.operators.unravelling import compute_pruning_rounds
from stakegraph.plans.joins import can_broadcast, lookup_join
from stakegraph.plans.ledger import LayeredTable
from stakegraph.plans.sized import (
    Sized,
    save,
    save_and_release_intermediates,
    union_all,
)
from stakegraph.plans.workspace import scratch

# If a step affects more than 1/N of the stakes, a full rewrite is cheaper than appending deltas.
REWRITE_AT_ONE_IN = 8
# After this many consecutive pruning steps, assume the graph has long chains and prune them in bulk.
LONG_PRUNING = 20

ZERO_SHARE = cast_share(0)
FLAG_COLUMNS = ("due", "foldable")
# SQL aggregate template for each value column of the ledger.
AGG_TEMPLATES = {
    "share": total("{}"),
    "count": "sum({})",
    "holdings": "sum({})",
    "majorities": "sum({})",
    "parents": "bit_xor({})",
    "protected": "sum({})",
}

logger = logging.getLogger(__name__)


class GraphReducer:
    """Reduces each graph identified by the ``by`` columns using ``pruning``, ``folding`` or both."""

    def __init__(
        self,
        stakes: Sized,
        protected: DataFrame | None,
        by: Sequence[str],
        threshold: Decimal,
        *,
        pruning: bool = True,
        folding: bool = True,
    ) -> None:
        self._by = list(by)
        self._limit = threshold
        self._pruning = pruning
        self._folding = folding
        self._pair = [*by, "src", "dst"]
        self._foldable_before = self._prunes_in_a_row = 0
        self._lay_out(stakes.select(*self._pair, "share"), protected)

    @property
    def done(self) -> bool:
        return not self._latest.totals["due"]

    def run(self) -> DataFrame:
        """Iterate until no company is due for removal, and return the remaining stakes."""
        try:
            while not self.done:
                self.step()
        finally:
            self._ledger.release()
        return self.stakes()

    def step(self) -> None:
        """Prune or fold the companies flagged as ``due``."""
        totals = self._latest.totals
        logger.debug(
            "%d companies with %d stakes are due", totals["due"], totals["touched"]
        )
        self._prunes_in_a_row = (
            self._prunes_in_a_row + 1 if totals["due"] > totals["foldable"] else 0
        )
        if self._prunes_in_a_row > LONG_PRUNING:
            self._replace_stakes(self._unravelled)
            self._prunes_in_a_row = 0
        elif REWRITE_AT_ONE_IN * totals["touched"] + self._appended > self._base.rows:
            self._replace_stakes(self._rewritten)
        else:
            self._append_differences()
        self._foldable_before = totals["foldable"]

    def stakes(self) -> DataFrame:
        """Return the current stakes. Unchanged stakes are not shuffled if the changed keys can be broadcast."""
        if not self._appended:
            return self._base.df
        entries = self._ledger.whole.where("src <> dst")
        changed_keys = replace(
            entries.where("appended").select(*self._pair), rows=self._appended
        )
        if not can_broadcast(changed_keys):
            return self._add_up(entries.df)
        unchanged = lookup_join(entries, changed_keys, self._pair, "anti").select(
            *self._pair, "share"
        )
        return unchanged.union(
            self._add_up(lookup_join(entries, changed_keys, self._pair, "semi"))
        )

    def _lay_out(self, stakes: Sized, protected: DataFrame | None) -> None:
        """Initialize the ledger from saved stakes and compute the profile of every company."""
        inserts = stakes.df.selectExpr(
            "*", f"{ZERO_SHARE} AS old_share", "1L AS gained"
        )
        entries = inserts.selectExpr(*self._by, _build_stack_sql(self._effects())).drop(
            "is_effect"
        )
        if protected is not None:
            entries = entries.union(
                protected.selectExpr(
                    *self._by, "id", "id", ZERO_SHARE, "0L", "0L", "0L", "0L", "1L"
                )
            )
        profiles = summarize(entries, self._pair, **_build_agg_exprs("{}")).where(
            "count > 0"
        )
        self._base, self._appended, self._latest = (
            stakes,
            0,
            self._save_judged(profiles, "", stakes),
        )
        layers = (
            stakes.reshaped(
                "*",
                "1L AS count",
                *(f"0L AS {name}" for name in list(AGG_TEMPLATES)[2:]),
            ),
            self._latest,
        )
        self._ledger = LayeredTable(
            *(self._layer(layer, appended=False) for layer in layers)
        )

    def _replace_stakes(self, build_stakes: Callable[[], DataFrame]) -> None:
        old_ledger = self._ledger
        self._lay_out(
            save_and_release_intermediates(build_stakes, self._base), self._protected()
        )
        old_ledger.discard()

    def _rewritten(self) -> DataFrame:
        stakes = self._ledger.whole.df.where("src <> dst")
        removals = self._fates()
        hot_keys = self._ledger.hot_keys
        retained = lookup_join(
            stakes,
            removals.select(*self._by, "id AS dst"),
            ["dst", *self._by],
            "anti",
            hot_keys,
        )
        removed_holders = removals.select(*self._by, "id AS src", "top", "true AS goes")
        joined = lookup_join(
            retained, removed_holders, ["src", *self._by], "left", hot_keys
        )
        reassigned = joined.selectExpr(
            *self._by, "if(goes, top, src) AS src", "dst", "share", "count"
        ).where("src <> dst")
        return (
            self._add_up(reassigned)
            if self._appended or self._latest.totals["foldable"]
            else reassigned.drop("count")
        )

    def _unravelled(self) -> DataFrame:
        stakes = save(self.stakes(), self._base)
        return exclude_companies(
            stakes,
            compute_pruning_rounds(stakes, self._protected(), self._by, self._limit),
            self._by,
        )

    def _append_differences(self) -> None:
        with scratch() as keep:
            self._latest = self._save_judged(
                self._differences(self._fates()), "now_", self._latest.only("due")
            )
            keep(self._latest.folder)
        self._appended += self._latest.rows
        self._ledger.append(self._layer(self._latest, appended=True))

    def _fates(self) -> Sized:
        """Map each company removed in this step to the ``top`` that inherits its stakes, or null if they are dropped.

        A company that folds into a pruned company is dropped with it. Once few new parents appear per step, they
        rarely have parents themselves, so chain traversal is skipped and deeper companies are deferred by a step.
        """
        due, foldable = (
            self._latest.only(flag).select(*self._by, "src AS id", "parent")
            for flag in FLAG_COLUMNS
        )
        if not foldable.rows:
            return due.select(*self._by, "id", "parent AS top")
        if not self._pruning:
            return find_chain_roots(foldable, self._by).where("id <> top")
        traverse_chains = 2 * foldable.rows > self._foldable_before
        targets = (
            find_chain_roots(foldable, self._by)
            if traverse_chains
            else foldable.select(*self._by, "id", "parent AS top")
        )
        due_targets = due.select(
            *self._by, "id AS top", "parent IS NOT NULL AS top_folds"
        )
        removals = lookup_join(targets, due_targets, ["top", *self._by], "left")
        removals = (
            removals if traverse_chains else removals.where("top_folds IS NOT TRUE")
        )
        removals = removals.selectExpr(
            *self._by, "id", "if(top_folds IS NULL, top, NULL) AS top"
        )
        removals = removals.union(due.df.where("parent IS NULL"))
        return due.narrowed(removals) if can_broadcast(due) else save(removals, due)

    def _with_heirs(self, entries: DataFrame, removals: Sized) -> DataFrame:
        """Add ``heir``, the holder of each stake after ``removals``; it is null for dropped stakes and profiles."""
        for endpoint in ("dst", "src"):
            endpoint_removals = removals.select(
                *self._by,
                f"id AS {endpoint}",
                f"top AS {endpoint}_top",
                f"true AS {endpoint}_goes",
            )
            # Put the high-cardinality join key first to speed up the join's sort.
            entries = lookup_join(
                entries,
                endpoint_removals,
                [endpoint, *self._by],
                "left",
                self._ledger.hot_keys,
            )
        heir_expr = (
            "if(dst_goes, NULL, nullif(if(src_goes, src_top, src), dst)) AS heir"
        )
        return entries.selectExpr(*self._pair, *AGG_TEMPLATES, heir_expr)

    def _affected(self, removals: Sized) -> Sized:
        """Return the keys that ``removals`` can affect: each stake's old and new key, and its endpoints' profiles."""
        if can_broadcast(removals):
            entries = self._ledger.whole.df
        else:
            endpoint_keys = (
                removals.select(f"id AS {endpoint}", *self._by)
                for endpoint in ("src", "dst")
            )
            entries = union_all(map(self._ledger.matching, endpoint_keys))
        changed_stakes = self._with_heirs(entries.where("src <> dst"), removals).where(
            "heir IS DISTINCT FROM src"
        )
        keys_expr = "stack(4, src, dst, coalesce(heir, src), dst, src, src, dst, dst) AS (src, dst)"
        affected_keys = changed_stakes.selectExpr(*self._by, keys_expr)
        # Previously dropped or reassigned stakes still have ledger entries, at least half of which were appended.
        max_rows = (
            4 * (self._latest.totals["touched"] + 2 * self._appended)
            + self._latest.totals["due"]
        )
        row_width = self._base.widest_row
        return Sized(
            affected_keys.union(self._latest.df.where("due").select(*self._pair)),
            max_rows,
            row_width,
            max_rows * row_width,
        )

    def _differences(self, removals: Sized) -> DataFrame:
        """Return the deltas to append. Profile rows also carry their updated totals in the ``now_`` columns."""
        with_heirs = self._with_heirs(
            self._ledger.matching(self._affected(removals)), removals
        )
        # Each entry contributes to the old totals of its own key and to the new totals of its heir's key.
        old_and_new = with_heirs.selectExpr(
            *self._by,
            "stack(2, src, true, heir, false) AS (src, is_old)",
            "dst",
            *AGG_TEMPLATES,
        )
        pair_totals = summarize(
            old_and_new.where("src IS NOT NULL"),
            self._pair,
            **_build_agg_exprs("if(is_old, {}, 0)", "old_"),
            share=total("if(is_old, 0, share)"),
            gained="sum(if(is_old, -count, count))",
        )
        share_expr = cast_share("if(src = dst, old_share, share - old_share)")
        pair_exprs = [
            "src",
            "dst",
            share_expr,
            "if(src = dst, old_count, gained)",
            *(f"old_{name}" for name in list(AGG_TEMPLATES)[2:]),
        ]
        changed = pair_totals.where("src = dst OR gained <> 0 OR share <> old_share")
        entries = changed.selectExpr(
            *self._by,
            "src = dst AS is_known",
            _build_stack_sql(self._effects(), pair_exprs),
        )
        return summarize(
            entries.where("NOT (is_known AND is_effect)"),
            self._pair,
            **_build_agg_exprs("if(is_known, 0, {})"),
            **_build_agg_exprs("{}", "now_"),
        )

    def _effects(self) -> list[list[str]]:
        """Build the SQL for both endpoints' profile deltas when a stake changes from ``old_share`` to ``share``.

        An absent stake has a share of 0, and ``gained`` is 1 for an inserted stake or -1 for a deleted one.
        """
        is_majority = f"(share > {self._limit})"
        was_majority = f"(old_share > {self._limit})"
        minority_delta = cast_share(
            f"if({is_majority}, 0, share) - if({was_majority}, 0, old_share)"
        )
        majorities_delta = f"bigint({is_majority}) - bigint({was_majority})"
        return [
            [
                "dst",
                "dst",
                minority_delta,
                "gained",
                "0L",
                majorities_delta,
                f"if({is_majority} = {was_majority}, 0L, src)",
                "0L",
            ],
            ["src", "src", ZERO_SHARE, "gained", "gained", "0L", "0L", "0L"],
        ]

    def _save_judged(self, entries: DataFrame, prefix: str, upstream: Sized) -> Sized:
        """Flag the companies ``due`` for removal, using the totals columns with this ``prefix``, and save the entries."""
        is_candidate = f"src = dst AND {prefix}protected = 0 AND {prefix}count > 0"
        minority_within_threshold = f"{prefix}share <= {self._limit}"
        is_removable = f"{self._pruning} AND ({prefix}holdings = 0 OR {prefix}majorities = 0 AND {minority_within_threshold})"
        is_foldable = f"{is_candidate} AND {self._folding} AND {prefix}majorities = 1 AND {minority_within_threshold} AND NOT ({is_removable})"
        classified = entries.selectExpr(
            *self._pair,
            *AGG_TEMPLATES,
            f"{is_candidate} AND {is_removable} OR {is_foldable} AS due",
            f"{is_foldable} AS foldable",
            f"if({is_foldable}, {prefix}parents, NULL) AS parent",
            f"{prefix}count AS degree",
        )
        due_or_nonzero = classified.where(
            " OR ".join(["due", *(f"{name} <> 0" for name in AGG_TEMPLATES)])
        )
        return save(
            due_or_nonzero,
            upstream,
            flags=FLAG_COLUMNS,
            touched="coalesce(sum(if(due, degree, 0)), 0)",
        )

    def _layer(self, entries: Sized, appended: bool) -> Sized:
        return entries.reshaped(*self._pair, *AGG_TEMPLATES, f"{appended} AS appended")

    def _protected(self) -> DataFrame:
        return self._ledger.whole.df.where("protected > 0").selectExpr(
            *self._by, "src AS id"
        )

    def _add_up(self, entries: DataFrame) -> DataFrame:
        return (
            summarize(entries, self._pair, share=total("share"), count="sum(count)")
            .where("count > 0")
            .drop("count")
        )


def _build_agg_exprs(input_template: str, prefix: str = "") -> dict[str, str]:
    """Build each ledger column's aggregate expression over ``input_template``, formatted with the column name."""
    return {
        prefix + name: agg_template.format(input_template.format(name))
        for name, agg_template in AGG_TEMPLATES.items()
    }


def _build_stack_sql(effect_rows: list[list[str]], *extra_rows: list[str]) -> str:
    """Build a ``stack`` expression with one entry per list of values, setting ``is_effect`` for ``effect_rows``."""
    rows = [
        ", ".join([*values, str(values in effect_rows)])
        for values in (*effect_rows, *extra_rows)
    ]
    return f"stack({len(rows)}, {', '.join(rows)}) AS (src, dst, {', '.join(AGG_TEMPLATES)}, is_effect)"
