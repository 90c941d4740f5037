"""Reduce an ownership graph while preserving control relationships between its protected companies.

*Pruning* removes, in one pass, all unprotected companies that cannot propagate control. *Contraction*
folds every company that has a parent into the root of its parent chain, which inherits its stakes
unscaled. A *reduction* prunes until nothing is removable, contracts once, and repeats.

Use ``GraphReducer`` when only the final result is needed. Audits and exports need the full graph at
every step, so they iterate over ``ReductionStage`` snapshots.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import HALF, Threshold, validate_threshold
from stakegraph.operators.chains import find_chain_roots
from stakegraph.operators.marks import assess_companies
from stakegraph.operators.reducer import LONG_PRUNING, GraphReducer
from stakegraph.operators.stakes import (
    induced_subgraph,
    merge_stakes,
    build_triplets,
    exclude_companies,
)
from stakegraph.operators.unravelling import compute_pruning_rounds
from stakegraph.plans.joins import can_broadcast, make_hot_key_provider, lookup_join
from stakegraph.plans.sized import (
    ROWS_PER_TASK,
    UnionBuffer,
    FrameLike,
    Sized,
    save,
    ensure_saved,
    union_all,
)

PRUNE = "prune"
CONTRACT = "contract"
SIZE_METRICS = ("companies", "stakes")
# Sentinel removal step for stakes and companies that survive pruning.
NEVER_REMOVED_STEP = 2**31 - 1
# If a step removes at most 1/N of the companies, only their neighbours are reassessed, unless the graph is small
# enough that a full reassessment is faster.
INCREMENTAL_STEP_RATIO = 12
FEW_COMPANIES = 250_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReductionStage:
    """A snapshot of the graph during a reduction, with the ``phase`` that produced it and the companies ``removed``.

    Each stage saves its assessed ``companies``. Its ``stakes`` are a filter over ``saved_stakes``, which are
    rewritten only when a step has modified or halved them. ``number`` is the number of steps so far, and each
    removed company records its own ``step``. A stage that spans several steps also has ``departures``: the
    step in which each company and stake was removed.
    """

    stakes: DataFrame
    companies: Sized
    by: Sequence[str]
    threshold: Decimal
    saved_stakes: Sized
    phase: str | None = None
    removed: DataFrame | None = None
    number: int = 0
    departures: DataFrame | None = None

    @classmethod
    def of(
        cls,
        stakes: FrameLike,
        protected: DataFrame | None = None,
        by: Sequence[str] = (),
        threshold: Threshold = HALF,
    ) -> ReductionStage:
        validated_threshold = validate_threshold(threshold)
        stakes = ensure_saved(stakes)
        companies = _save_classified(
            assess_companies(stakes.df, protected, by, validated_threshold), stakes
        )
        return cls(stakes.df, companies, by, validated_threshold, stakes)

    def tops(self) -> Sized:
        """Return the chain root (``top``) of every company that has a parent."""
        return find_chain_roots(self.companies.only("foldable"), self.by)

    def pruned_stakes(self) -> DataFrame:
        retained = self.companies.only("kept")
        removable = self.companies.only("removable")
        if can_broadcast(removable) and not can_broadcast(retained):
            return exclude_companies(self.stakes, removable, self.by)
        # The set of retained companies only shrinks, so it is enough to filter stakes saved several steps ago.
        return induced_subgraph(self.saved_stakes, retained, self.by)

    def contracted_stakes(self, folded: Sized) -> DataFrame:
        stakes = self.saved_stakes.narrowed(self.stakes)
        retained = lookup_join(
            stakes, folded.select(*self.by, "id AS dst"), [*self.by, "dst"], "anti"
        )
        holder_roots = folded.select(*self.by, "id AS src", "top")
        with_roots = lookup_join(
            retained,
            holder_roots,
            [*self.by, "src"],
            "left",
            make_hot_key_provider(self.saved_stakes),
        )
        reassigned = with_roots.selectExpr(
            *self.by, "coalesce(top, src) AS src", "dst", "share"
        )
        return merge_stakes(reassigned.where("src <> dst"), self.by)

    def sizes_between(self, by: Sequence[str]) -> list[DataFrame]:
        """Count the companies and stakes remaining after each intermediate step of this stage, if any.

        The running total is computed over just one row per graph and step.
        """
        if self.departures is None:
            return []
        count_exprs = {
            "companies": "count_if(is_company)",
            "stakes": "count_if(NOT is_company)",
        }
        remaining_exprs = (
            f"sum({name}) OVER ({_build_partition_clause(by)} ORDER BY step DESC) - {name} AS {name}"
            for name in SIZE_METRICS
        )
        sizes = summarize(self.departures, [*by, "step"], **count_exprs).selectExpr(
            *by, "step", *remaining_exprs
        )
        return [sizes.where(f"step < {self.number}")]

    def prune(self) -> ReductionStage:
        stakes = self.pruned_stakes()
        base = self.saved_stakes
        is_halved = base.rows > max(
            2 * self.companies.totals["stakes_in_kept"], ROWS_PER_TASK
        )
        if is_halved or not can_broadcast(self.companies.only("kept")):
            base = save(stakes, self.companies)
            stakes = base.df
        removable = self.companies.only("removable")
        return self._next(PRUNE, removable, stakes, base, self._few_touched(removable))

    def unravel(self) -> ReductionStage:
        """Run all pending pruning passes in one stage, then reconstruct what each pass removed."""
        stakes = save(self.stakes, self.companies)
        protected = self.companies.only("protected").df
        rounds = compute_pruning_rounds(stakes, protected, self.by, self.threshold)
        # A stake is removed with its first pruned endpoint; a company remains until its last stake is removed.
        removal_step_expr = f"coalesce({self.number} + least(src_round, dst_round), {NEVER_REMOVED_STEP}) AS step"
        stake_steps = build_triplets(stakes, rounds, self.by).selectExpr(
            *self.by, "src", "dst", "share", removal_step_expr
        )
        stake_steps = save(
            stake_steps, stakes, last_step=f"max(nullif(step, {NEVER_REMOVED_STEP}))"
        )
        endpoints = stake_steps.df.selectExpr(
            *self.by, "explode(array(src, dst)) AS id", "step"
        )
        company_steps = summarize(endpoints, [*self.by, "id"], step="max(step)")
        removed = lookup_join(
            self.companies.narrowed(company_steps), rounds, [*self.by, "id"]
        )
        company_removals = company_steps.selectExpr(
            *self.by, "step", "true AS is_company"
        )
        base = save(
            stake_steps.df.where(f"step = {NEVER_REMOVED_STEP}").drop("step"),
            stake_steps,
        )
        return replace(
            self._next(PRUNE, rounds, base.df, base),
            removed=removed.where(f"step = {self.number} + round").select(
                *self.by, "step", "id"
            ),
            number=stake_steps.totals["last_step"],
            departures=company_removals.union(
                stake_steps.df.selectExpr(*self.by, "step", "false")
            ),
        )

    def contract(self) -> ReductionStage:
        folded = self.tops().where("id <> top")
        if (touched := self._few_touched(folded)) is None:
            base = save(self.contracted_stakes(folded), self.saved_stakes)
        else:
            touched_dsts = touched.select(*self.by, "id AS dst")
            join_keys = [*self.by, "dst"]
            contracted = replace(
                self, stakes=lookup_join(self.stakes, touched_dsts, join_keys, "semi")
            ).contracted_stakes(folded)
            base = save(
                contracted.unionByName(
                    lookup_join(self.stakes, touched_dsts, join_keys, "anti").select(
                        contracted.columns
                    )
                )
            )
        return self._next(CONTRACT, folded, base.df, base, touched)

    def step(self, phases: Sequence[str]) -> ReductionStage | None:
        """Prune if possible, else contract, else return None. Each step removes a company, so iteration terminates."""
        if PRUNE in phases and self.companies.totals["removable"]:
            return self.prune()
        if CONTRACT in phases and self.companies.totals["foldable"]:
            return self.contract()
        return None

    def _few_touched(self, removed: Sized) -> Sized | None:
        """Return the ``removed`` companies and their neighbours, or None if an incremental update is not worthwhile.

        Only these companies need to be reassessed.
        """
        if self.companies.rows <= max(
            FEW_COMPANIES, INCREMENTAL_STEP_RATIO * removed.rows
        ) or not can_broadcast(removed):
            return None
        triplets = build_triplets(
            self.stakes, removed.select(*self.by, "id", "true AS goes"), self.by
        )
        neighbours = triplets.where("src_goes OR dst_goes").selectExpr(
            *self.by, "explode(array(src, dst)) AS id"
        )
        touched = save(neighbours.distinct(), removed)
        return touched if can_broadcast(touched) else None

    def _next(
        self,
        phase: str,
        removed: Sized,
        stakes: DataFrame,
        base: Sized,
        touched: Sized | None = None,
    ) -> ReductionStage:
        assessed = assess_companies(
            stakes,
            self.companies.only("protected").df,
            self.by,
            self.threshold,
            touched,
        )
        if touched is not None:
            unchanged = lookup_join(self.companies, touched, [*self.by, "id"], "anti")
            assessed = assessed.union(unchanged.select(assessed.columns))
        companies = _save_classified(
            assessed, self.companies if base is self.saved_stakes else base
        )
        logger.debug(
            "%s left %d companies and %d stakes",
            phase,
            companies.rows,
            companies.totals["stakes"],
        )
        step_number = self.number + 1
        removed_with_step = removed.df.selectExpr(
            *self.by, f"{step_number} AS step", "id"
        )
        return ReductionStage(
            stakes,
            companies,
            self.by,
            self.threshold,
            base,
            phase,
            removed_with_step,
            step_number,
        )


def _save_classified(assessed: DataFrame, upstream: Sized) -> Sized:
    companies = assessed.selectExpr(
        "*",
        "mark = 'X' AS protected",
        "mark = 'R' AS removable",
        "mark <> 'R' AS kept",
        "parent IS NOT NULL AS foldable",
    )
    return save(
        companies,
        upstream,
        flags=["protected", "removable", "kept", "foldable"],
        stakes="coalesce(sum(holders), 0)",
        stakes_in_kept="coalesce(sum(if(kept, holders, 0)), 0)",
    )


def get_phases(skip_pruning: bool) -> list[str]:
    return [CONTRACT] if skip_pruning else [PRUNE, CONTRACT]


def iter_reduction_stages(
    stage: ReductionStage, phases: Sequence[str] = (PRUNE, CONTRACT)
) -> Iterator[ReductionStage]:
    """Yield ``stage``, followed by the stage after each subsequent step."""
    while stage is not None:
        yield stage
        stage = stage.step(phases)


def _iter_fast_forward_stages(
    stage: ReductionStage, phases: Sequence[str]
) -> Iterator[ReductionStage]:
    """Like ``iter_reduction_stages``, but finish a long run of pruning steps in a single stage."""
    consecutive_prunes = 0
    while stage is not None:
        yield stage
        consecutive_prunes = consecutive_prunes + 1 if stage.phase == PRUNE else 0
        should_fast_forward = (
            consecutive_prunes >= LONG_PRUNING and stage.companies.totals["removable"]
        )
        stage = stage.unravel() if should_fast_forward else stage.step(phases)


def _build_partition_clause(by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(by)}" if by else ""


def prune_once(
    stakes: FrameLike,
    protected: DataFrame | None = None,
    by: Sequence[str] = (),
    threshold: Threshold = HALF,
) -> DataFrame:
    """Remove the currently removable companies, without cascading to those that become removable as a result."""
    return ReductionStage.of(stakes, protected, by, threshold).pruned_stakes()


def prune(
    stakes: FrameLike,
    protected: DataFrame | None = None,
    by: Sequence[str] = (),
    threshold: Threshold = HALF,
) -> DataFrame:
    """Prune until no company is removable."""
    return GraphReducer(
        ensure_saved(stakes),
        protected,
        by,
        validate_threshold(threshold),
        folding=False,
    ).run()


def ultimate_controllers(
    stakes: FrameLike,
    protected: DataFrame | None = None,
    by: Sequence[str] = (),
    threshold: Threshold = HALF,
) -> DataFrame:
    """Return the ``controller`` at the root of each company's chain of majority holders, without pooling stakes."""
    roots = ReductionStage.of(stakes, protected, by, threshold).tops()
    return roots.df.where("id <> top").withColumnRenamed("top", "controller")


def contract_chains(stakes: Sized, protected: DataFrame) -> tuple[Sized, Sized]:
    """Contract once, preserving the original holders so that folded companies can still be queried.

    Returns each folded ``id`` with its ``parent`` and ``top``, and the stakes held in the *roots* (the remaining
    companies). Each stake includes its holder's ``top``, which is null if the holder is itself a root.
    """
    stage = ReductionStage.of(stakes, protected)
    chain_roots = stage.tops().where("id <> top")
    folded = save(
        lookup_join(stage.companies.select("id", "parent"), chain_roots, ["id"]),
        chain_roots,
    )
    stage.companies.discard()
    stakes_in_roots = lookup_join(stakes, folded.select("id AS dst"), ["dst"], "anti")
    return folded, save(
        lookup_join(
            stakes_in_roots, folded.select("id AS src", "top"), ["src"], "left"
        ),
        stakes,
    )


def contract_once(
    stakes: FrameLike,
    protected: DataFrame | None = None,
    by: Sequence[str] = (),
    threshold: Threshold = HALF,
) -> DataFrame:
    """Fold every company that currently has a parent into its chain root, regardless of chain length."""
    stage = ReductionStage.of(stakes, protected, by, threshold)
    return stage.contracted_stakes(stage.tops().where("id <> top"))


def contract(
    stakes: FrameLike,
    protected: DataFrame | None = None,
    by: Sequence[str] = (),
    threshold: Threshold = HALF,
) -> DataFrame:
    """Contract until no company has a parent; stakes merged in one step can form majorities in the next."""
    return GraphReducer(
        ensure_saved(stakes),
        protected,
        by,
        validate_threshold(threshold),
        pruning=False,
    ).run()


def reduce_graph(
    stakes: FrameLike,
    protected: DataFrame | None = None,
    by: Sequence[str] = (),
    threshold: Threshold = HALF,
) -> DataFrame:
    """Reduce until no company can be pruned or folded."""
    return GraphReducer(
        ensure_saved(stakes), protected, by, validate_threshold(threshold)
    ).run()


@dataclass(frozen=True)
class ReductionAudit:
    """The companies removed in each ``step``, the graph size before and after each step, and the remaining stakes."""

    trace: DataFrame
    counts: DataFrame
    stakes: DataFrame


def audit_reduction(
    initial_stage: ReductionStage, phases: Sequence[str] = (PRUNE, CONTRACT)
) -> ReductionAudit:
    """Run a reduction and record every step. Multiple graphs share step numbers, and their counts are combined."""
    removals = UnionBuffer()
    size_rows = []
    intermediate_sizes = []
    removals.add(
        initial_stage.companies.df.selectExpr(
            *initial_stage.by, "0 AS step", "'' AS phase", "id"
        ).where("false")
    )
    for stage in _iter_fast_forward_stages(initial_stage, phases):
        size_rows.append(
            f"({stage.number}, {stage.companies.rows}L, {stage.companies.totals['stakes']}L)"
        )
        if stage is not initial_stage:
            removals.add(
                stage.removed.selectExpr(
                    *initial_stage.by, "step", f"'{stage.phase}' AS phase", "id"
                )
            )
            intermediate_sizes += stage.sizes_between(())
    counts = initial_stage.stakes.sparkSession.sql(
        f"VALUES {', '.join(size_rows)} AS counts(step, companies, stakes)"
    )
    return ReductionAudit(
        removals.all(), union_all([counts, *intermediate_sizes]), stage.stakes
    )


def reduction_trace(
    stakes: FrameLike,
    protected: DataFrame | None = None,
    by: Sequence[str] = (),
    threshold: Threshold = HALF,
    phases: Sequence[str] = (PRUNE, CONTRACT),
) -> DataFrame:
    """Return each pruned or folded company with its ``phase`` and ``step`` (numbered from 1 within each graph)."""
    removals = audit_reduction(
        ReductionStage.of(stakes, protected, by, threshold), phases
    ).trace
    if not by:
        return removals
    # A graph with nothing left to prune is idle until the others finish, so renumber its steps without those gaps.
    trace = save(removals.hint("rebalance"))
    graph_step_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY step) AS own_step"
    )
    step_mapping = save(
        trace.distinct(*by, "step").df.selectExpr("*", graph_step_expr), trace
    )
    return lookup_join(trace, step_mapping, [*by, "step"]).selectExpr(
        *by, "own_step AS step", "phase", "id"
    )


def reduction_counts(
    stakes: FrameLike,
    protected: DataFrame | None = None,
    by: Sequence[str] = (),
    threshold: Threshold = HALF,
    phases: Sequence[str] = (PRUNE, CONTRACT),
) -> DataFrame:
    """Count each graph's ``companies`` and ``stakes`` before its reduction (step 0) and after every step.

    All graphs are processed in the same jobs, so one with nothing left to prune is idle until the others finish.
    Any step that changes a graph removes at least one stake, so deduplicating its sizes yields its own steps.
    """
    companies, intermediate_sizes = UnionBuffer(), []
    for stage in _iter_fast_forward_stages(
        ReductionStage.of(stakes, protected, by, threshold), phases
    ):
        companies.add(
            stage.companies.df.selectExpr(*by, f"{stage.number} AS step", "holders")
        )
        intermediate_sizes += stage.sizes_between(by)
    sizes = summarize(
        companies.all(), [*by, "step"], companies="count(*)", stakes="sum(holders)"
    )
    emptied_graphs = summarize(sizes, by, step="max(step)").where(
        f"step < {stage.number}"
    )
    distinct_sizes = (
        union_all([sizes, *intermediate_sizes])
        .drop("step")
        .union(emptied_graphs.selectExpr(*by, "0L", "0L"))
        .distinct()
    )
    graph_step_expr = f"row_number() OVER ({_build_partition_clause(by)} ORDER BY stakes DESC) - 1 AS step"
    return distinct_sizes.selectExpr(*by, graph_step_expr, *SIZE_METRICS)


def build_pruning_history(
    stakes: FrameLike, protected: DataFrame | None = None, threshold: Threshold = HALF
) -> tuple[DataFrame, DataFrame, int]:
    """Return the stakes and marks before pruning (``round`` 0) and after each pass, plus the number of passes."""
    initial_stage = ReductionStage.of(stakes, protected, threshold=threshold)
    history = UnionBuffer()
    marks = UnionBuffer()
    num_passes = 0
    for num_passes, stage in enumerate(iter_reduction_stages(initial_stage, [PRUNE])):
        # Materialize each round; as lazy filters, all rounds would hold their broadcasts at the same time.
        remaining = (
            stage.stakes
            if stage.stakes is stage.saved_stakes.df
            else save(stage.stakes, stage.saved_stakes).df
        )
        history.add(
            remaining.selectExpr(f"{num_passes} AS round", "src", "dst", "share")
        )
        marks.add(stage.companies.df.selectExpr(f"{num_passes} AS round", "id", "mark"))
    return history.all(), marks.all(), num_passes
