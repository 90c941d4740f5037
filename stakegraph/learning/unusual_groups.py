"""Rank corporate groups for inspection by the anomaly score of their control structure."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.operators.groups import CorporateGroups
from stakegraph.operators.growth import (
    IS_MEMBER_SQL,
    expand_groups,
    seed_controller_groups,
)
from stakegraph.operators.stakes import majority_holdings
from stakegraph.plans.joins import make_hot_key_provider, lookup_join
from stakegraph.plans.sized import FrameLike, Sized, measure, save
from stakegraph.plans.windows import add_row_numbers

# A majority made of pooled stakes counts as narrow at or below this share.
NARROW_MAJORITY_THRESHOLD = "0.55"
GROUP_FEATURES = {
    "depth": "bigint(max(round))",
    "ring_companies": "count(ring)",
    "thin_majorities": f"count_if(round > 0 AND has_majority_holder IS NULL AND pooled <= {NARROW_MAJORITY_THRESHOLD})",
    "site_count": "count(DISTINCT site)",
}


def score_unusual_groups(stakes: FrameLike, companies: DataFrame) -> DataFrame:
    """Return the features, anomaly ``score``, ``main_trait`` and ``rank`` of each group of two or more members.

    Each feature contributes its surprisal: -log2 of the fraction of groups with an equal or greater value.
    The scale comes from the empirical distribution, so no feature needs a weight or a threshold.
    """
    group_features = save(build_group_features(CorporateGroups(stakes), companies))
    scores = summarize(
        _compute_surprisal(group_features),
        ["head"],
        score="round(sum(bits), 6)",
        main_trait="if(max(bits) > 0, max_by(trait, struct(bits, trait)), 'none')",
    )
    scored = lookup_join(
        group_features, group_features.narrowed(scores), ["head"]
    ).selectExpr("*", "0 AS ranking", "-score AS usualness")
    ranked = add_row_numbers(
        save(scored, group_features), ["ranking"], ["usualness", "head"], "rank"
    )
    return ranked.select(
        "head", "rank", "score", "main_trait", "companies", *GROUP_FEATURES
    )


def build_group_features(groups: CorporateGroups, companies: DataFrame) -> DataFrame:
    """Compute each group's depth and its counts of companies in cycles, narrow pooled majorities and sites."""
    seeds = seed_controller_groups(
        majority_holdings(groups.stakes.df), "src"
    ).distinct()
    heads = save(groups.heads().where("head = id").selectExpr("id AS controller"))
    positions = expand_groups(
        lookup_join(seeds, heads, ["controller"], "semi"), groups.stakes
    )
    members = positions.df.where(IS_MEMBER_SQL).selectExpr(
        "controller AS head", "company AS id", "round", "pooled"
    )
    members = save(members, positions)
    majority_held = majority_holdings(groups.stakes.df).selectExpr(
        "dst AS id", "true AS has_majority_holder"
    )
    hot_keys = make_hot_key_provider(members)
    for lookup in (
        measure(companies.select("id", "site")),
        save(majority_held.distinct()),
        save(groups.rings()),
    ):
        members = lookup_join(members, lookup, ["id"], "left", hot_keys)
    return summarize(members, ["head"], companies="count(*)", **GROUP_FEATURES)


def _compute_surprisal(group_features: Sized) -> DataFrame:
    """Compute surprisal per group and feature, windowing over a histogram that has far fewer rows than the input."""
    feature_values = group_features.df.unpivot(
        "head", list(GROUP_FEATURES), "trait", "value"
    )
    histogram = summarize(feature_values, ["trait", "value"], groups="count(*)")
    surprisal_expr = f"log2({group_features.rows} / sum(groups) OVER (PARTITION BY trait ORDER BY value DESC)) AS bits"
    return lookup_join(
        feature_values,
        save(histogram.selectExpr("trait", "value", surprisal_expr), group_features),
        ["trait", "value"],
    )
