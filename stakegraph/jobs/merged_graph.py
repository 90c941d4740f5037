"""Reduce the merged site graph for a single company pair, with early stopping or a full audit trace."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stakegraph.operators.control import (
    DEFAULT_SOURCE,
    DEFAULT_TARGET,
    OPEN,
    control_pairs,
    create_pair_df,
    check_stop_condition,
)
from stakegraph.operators.reduction import (
    ReductionStage,
    audit_reduction,
    get_phases,
    iter_reduction_stages,
)
from stakegraph.operators.sites import SiteGraphs, merge_sites, get_queried_companies
from stakegraph.plans.sized import union_all
from stakegraph.sources.tables import publish_table

logger = logging.getLogger(__name__)


def decide_with_stop_test(
    site_rows: DataFrame,
    output_path: str,
    source: int = DEFAULT_SOURCE,
    target: int = DEFAULT_TARGET,
    skip_pruning: bool = False,
) -> DataFrame:
    """Reduce the merged graph, stopping once the direct stakes determine control, and publish the ``verdict``.

    Returns the ``companies`` and ``stakes`` counts and the stop condition's ``reason`` for each zero-based ``step``.
    Only over-allocation can leave the pair undecided at the end; control is then computed on the remaining stakes.
    """
    spark, step_rows = site_rows.sparkSession, []
    pair_df = create_pair_df(spark, source, target)
    merged_stage = _build_merged_stage(SiteGraphs(site_rows), pair_df, skip_pruning)
    for stage in iter_reduction_stages(merged_stage, get_phases(skip_pruning)):
        reason = check_stop_condition(stage.stakes, source, target)
        step_rows.append(
            f"({len(step_rows)}, {stage.companies.rows}L, {stage.companies.totals['stakes']}L, '{reason}')"
        )
        if reason != OPEN:
            verdict_df = pair_df.selectExpr(
                "*", f"{reason in ('self', 'direct')} AS controls"
            )
            break
    else:
        verdict_df = control_pairs(stage.stakes, pair_df)
    has_control = publish_table(verdict_df, f"{output_path}/verdict").first().controls
    logger.info(
        "%d %s %d (%s)",
        source,
        "controls" if has_control else "does not control",
        target,
        reason,
    )
    return spark.sql(
        f"VALUES {', '.join(step_rows)} AS steps(step, companies, stakes, reason)"
    )


def audit_merged_reduction(
    site_rows: DataFrame,
    output_path: str,
    source: int = DEFAULT_SOURCE,
    target: int = DEFAULT_TARGET,
    pruning: Sequence[bool] = (True, False),
) -> DataFrame:
    """Fully reduce the merged graph once for each ``pruning`` setting, and return the trace.

    Publishes ``merged_trace``, ``merged_counts`` and the remaining ``merged_stakes``, each with a ``pruning`` column.
    """
    site_graphs = SiteGraphs(site_rows)
    pair_df = create_pair_df(site_rows.sparkSession, source, target)
    audits = {
        enabled: audit_reduction(
            _build_merged_stage(site_graphs, pair_df, not enabled),
            get_phases(not enabled),
        )
        for enabled in pruning
    }

    def publish_audit_table(name: str) -> DataFrame:
        audit_dfs = (
            getattr(audit, name).selectExpr(f"{enabled} AS pruning", "*")
            for enabled, audit in audits.items()
        )
        return publish_table(
            union_all(audit_dfs).hint("rebalance"), f"{output_path}/merged_{name}"
        )

    publish_audit_table("counts")
    publish_audit_table("stakes")
    return publish_audit_table("trace")


def _build_merged_stage(
    site_graphs: SiteGraphs, pair_df: DataFrame, skip_pruning: bool
) -> ReductionStage:
    queried_companies = get_queried_companies(pair_df)
    return ReductionStage.of(
        merge_sites(site_graphs.reduce(queried_companies, skip_pruning)),
        queried_companies,
    )
