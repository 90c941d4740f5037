"""Control over time, computed from the ``changes`` produced by ``stakegraph.operators.filings``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import cast_share, to_billionths, total
from stakegraph.functions.times import utc_quarter
from stakegraph.operators.comparison import find_control_changes
from stakegraph.operators.filings import (
    PAIR_KEYS,
    get_latest_changes,
    compute_stake_deltas,
    build_stake_history,
)
from stakegraph.operators.growth import (
    IS_MEMBER_SQL,
    GroupExpansion,
    expand_groups,
    seed_controller_groups,
    find_reachable,
)
from stakegraph.plans.joins import many_to_many_join, lookup_join
from stakegraph.plans.sized import Sized, save
from stakegraph.plans.windows import SkewAwareWindow

OPENING_SHARE_SQL = cast_share("coalesce(max(if(filing_id IS NULL, share, NULL)), 0)")
QUESTION_KEYS = ("source", "target", "asked_at")
# Identifies a stake within one source's control group.
LINK_KEYS = ("source", "src", "dst")


def _expand_groups_for_both_shares(
    stakes: Sized,
    controllers: DataFrame,
    flag_col: str,
    true_share_col: str,
    false_share_col: str,
) -> DataFrame:
    """Expand each ``id``'s group for two share columns at once; ``flag_col`` records which one produced a member."""
    seeds = seed_controller_groups(controllers).selectExpr(
        "*", f"explode(array(true, false)) AS {flag_col}"
    )

    def select_share(candidates: DataFrame) -> DataFrame:
        return candidates.selectExpr(
            "*", f"if({flag_col}, {true_share_col}, {false_share_col}) AS share"
        ).where("share > 0")

    return (
        GroupExpansion(seeds, stakes, ["controller", flag_col], adjust=select_share)
        .run()
        .members()
        .df
    )


def control_changes(changes: DataFrame) -> DataFrame:
    """List every control relation that holds only before all filings (``lost``) or only after (``gained``)."""
    # Only the filings need sorting, so exclude the opening shares.
    latest_filings = get_latest_changes(changes.where("effective_at IS NOT NULL"))
    closing = latest_filings.selectExpr(
        *PAIR_KEYS, f"{to_billionths('share')} AS closing"
    )
    opening = changes.where("filing_id IS NULL").selectExpr(
        *PAIR_KEYS, f"{to_billionths('share')} AS opening"
    )
    combined = opening.unionByName(closing, allowMissingColumns=True)
    share_aggs = {
        "opening": "coalesce(max(opening), 0)",
        "closing": "coalesce(max(closing), max(opening))",
    }
    return find_control_changes(summarize(combined, PAIR_KEYS, **share_aggs))


def control_by_quarter(changes: DataFrame, controllers: DataFrame) -> DataFrame:
    """Count the other companies that each ``id`` controls at the end of every UTC quarter with a filing."""
    changes_with_quarter = changes.selectExpr(
        "*", f"{utc_quarter('effective_at')} AS quarter_start"
    )
    quarters = (
        changes_with_quarter.where("effective_at IS NOT NULL")
        .agg(F.collect_set("quarter_start"))
        .first()[0]
    )
    seeds = seed_controller_groups(controllers).withColumn(
        "quarter_start", F.explode(F.lit(quarters).cast("array<date>"))
    )
    stake_history = save(
        build_stake_history(changes_with_quarter, "quarter_start").drop("version")
    )
    is_effective = "(valid_from IS NULL OR valid_from <= quarter_start) AND (valid_to IS NULL OR quarter_start < valid_to)"
    positions = expand_groups(
        seeds,
        stake_history,
        ["quarter_start", "controller"],
        adjust=lambda candidates: candidates.where(is_effective),
    )
    return summarize(
        positions.df, ["quarter_start", "controller"], companies="count_if(round > 0)"
    )


def control_at_question_time(changes: DataFrame, queries: DataFrame) -> DataFrame:
    """Add ``controls`` to each point-in-time query, based on the stakes in effect at its ``asked_at``.

    Expanding a full group per query would be quadratic for a large, frequently queried source. Instead, each
    source is expanded twice, using every pair's all-time minimum and maximum share. These bounds separate the
    members it always controls (``firm``) from the *uncertain* members it may control at times. Changes are replayed
    only for queries with an uncertain target, and only for the uncertain companies upstream of that target.
    """
    changes = save(changes)
    share_bounds = summarize(
        changes.df,
        PAIR_KEYS,
        lowest=f"least(min(share), {OPENING_SHARE_SQL})",
        highest="max(share)",
    )
    sources = queries.where("source <> target").selectExpr("source AS id")
    group_bounds = _expand_groups_for_both_shares(
        save(share_bounds), sources, "firm", "lowest", "highest"
    )
    members = save(
        summarize(
            group_bounds, ["controller AS source", "company"], firm="bool_or(firm)"
        ),
        changes,
    )
    targets = members.select("source", "company AS target", "firm")
    classified_queries = save(
        lookup_join(queries, targets, ["source", "target"], "left"), members
    )

    replay_results = _replay_changes(
        changes, members, classified_queries.df.where("NOT firm")
    )
    results = lookup_join(
        classified_queries, replay_results, ["source", "target", "asked_at"], "left"
    )
    controls_expr = "if(firm OR held_then, true, source = target) AS controls"
    return results.select(*queries.columns, F.expr(controls_expr))


def _replay_changes(changes: Sized, members: Sized, queries: DataFrame) -> Sized:
    """Return the distinct queries whose uncertain target was controlled at ``asked_at``."""
    uncertain_members = members.where("NOT firm").select("source", "company AS dst")
    relevant_changes = lookup_join(
        changes, uncertain_members.distinct("dst"), ["dst"], "semi"
    )
    stake_deltas = save(compute_stake_deltas(relevant_changes), changes)
    member_deltas = many_to_many_join(
        members.select("source", "company AS src", "firm"), stake_deltas, ["src"]
    )
    # Firm members are always controlled, so attribute their stakes to the source.
    attributed_deltas = lookup_join(
        member_deltas, uncertain_members, ["source", "dst"], "semi"
    ).withColumn("src", F.expr("if(firm, source, src)"))
    edge_deltas = save(
        summarize(
            attributed_deltas,
            [*LINK_KEYS, "effective_at"],
            difference=total("difference"),
        ),
        stake_deltas,
    )
    edges = save(edge_deltas.distinct(*LINK_KEYS).df, edge_deltas)

    distinct_queries = save(queries.select(*QUESTION_KEYS).distinct(), edges)
    reversed_edges = edges.select("source", "dst AS src", "src AS dst")
    ancestors = find_reachable(
        distinct_queries.df.selectExpr("source", "target", "target AS company"),
        reversed_edges,
        ["source", "target"],
    )
    upstream_edges = save(
        many_to_many_join(
            ancestors.select("source", "target", "company AS dst"),
            edges,
            ["source", "dst"],
        ),
        ancestors,
    )
    stakes = save(
        _join_shares_as_of(
            many_to_many_join(distinct_queries, upstream_edges, ["source", "target"]),
            edge_deltas,
        ),
        upstream_edges,
    )
    positions = expand_groups(
        distinct_queries.df.selectExpr("*", "source AS company"), stakes, QUESTION_KEYS
    )
    return positions.where(f"company = target AND {IS_MEMBER_SQL}").select(
        *QUESTION_KEYS, "true AS held_then"
    )


def _join_shares_as_of(queries: DataFrame, edge_deltas: Sized) -> DataFrame:
    """As-of join queries to shares by ordering each edge's queries and deltas by time and taking a running sum."""
    events = queries.selectExpr(
        *LINK_KEYS, "target", "asked_at AS moment", f"{cast_share(0)} AS difference"
    ).union(
        edge_deltas.df.selectExpr(
            *LINK_KEYS, "NULL AS target", "effective_at AS moment", "difference"
        )
    )
    # Nulls sort first, so a delta precedes any query with the same timestamp.
    window = SkewAwareWindow(save(events, edge_deltas), LINK_KEYS, ["moment", "target"])
    shares = window.running_sum(window.df, "difference", "share").where(
        "target IS NOT NULL AND share > 0"
    )
    return shares.selectExpr(
        *LINK_KEYS, "target", "moment AS asked_at", f"{cast_share('share')} AS share"
    )
