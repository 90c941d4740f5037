"""Approximate aggregations using fixed-size sketches, which are merged map-side regardless of key skew."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import (
    MIN_SHARE,
    IS_VALID_LOT,
    cast_share,
    to_billionths,
)
from stakegraph.operators.connectivity import strongly_connected_components
from stakegraph.operators.sites import deduplicate_site_rows, filter_valid_rows
from stakegraph.operators.stakes import build_triplets
from stakegraph.plans.joins import lookup_join
from stakegraph.plans.ledger import LayeredTable
from stakegraph.plans.sized import (
    UnionBuffer,
    FrameLike,
    Sized,
    save,
    save_and_release_intermediates,
    ensure_saved,
)

# Base-2 logarithms of the sketch sizes, giving standard errors of 0.8% and 4.4% respectively.
HLL_LG_CONFIG_K = 14
THETA_LG_NOM_ENTRIES = 9
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_site_sizes(site_rows: DataFrame) -> DataFrame:
    """Count each site's valid rows, and estimate its distinct companies and boundary companies with HyperLogLog."""

    def hll_sketch_sql(id_expr: str) -> str:
        return f"hll_sketch_agg({id_expr}, {HLL_LG_CONFIG_K})"

    boundary_sketch = hll_sketch_sql("if(kind <> 'N', dst, NULL)")
    return summarize(
        filter_valid_rows(site_rows),
        ["site"],
        row_count="count(*)",
        companies=f"hll_sketch_estimate(hll_union({hll_sketch_sql('src')}, {hll_sketch_sql('dst')}))",
        boundary_companies=f"hll_sketch_estimate({boundary_sketch})",
    )


def estimate_share_quantiles(
    site_rows: DataFrame, percentiles: tuple[int, ...] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate percentiles of each site's lot sizes. Each estimate is an actual lot size from that site."""
    # The sketch stores doubles, so convert shares to integer billionths to keep them exact.
    lots = deduplicate_site_rows(site_rows).selectExpr(
        "site", f"{to_billionths('share')} AS billionths"
    )
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    site_quantiles = summarize(
        lots,
        ["site"],
        pct=f"array({', '.join(map(str, percentiles))})",
        value=f"percentile_approx(billionths, array({fractions}), {QUANTILE_ACCURACY})",
        row_count="count(*)",
    )
    exploded = site_quantiles.selectExpr(
        "site", "inline(arrays_zip(pct, value))", "row_count"
    )
    return exploded.selectExpr(
        "site", "pct", f"{cast_share(f'value * {MIN_SHARE}')} AS share", "row_count"
    )


def find_hub_companies(lots: DataFrame, min_fraction: float = 0.001) -> DataFrame:
    """Find the holders and held companies that appear in at least ``min_fraction`` of the valid lots.

    The first pass finds candidates with a frequent-items sketch per side, and the second counts only those
    candidates. The long tail of infrequent keys is never shuffled.
    """
    valid_lots = lots.where(IS_VALID_LOT)
    frequent_holders, frequent_held = valid_lots.freqItems(
        ["src", "dst"], min_fraction / 2
    ).first()
    is_candidate = f"id IN ({', '.join([*(f'{company}L' for company in {*frequent_holders, *frequent_held}), 'NULL'])})"
    endpoints = valid_lots.selectExpr(
        "stack(2, 'holder', src, 'held', dst) AS (side, id)"
    )
    counts = summarize(
        endpoints, ["side", f"if({is_candidate}, id, NULL) AS id"], row_count="count(*)"
    )
    saved_counts = save(counts, lots="coalesce(sum(row_count), 0) / 2")
    return saved_counts.df.where(
        f"id IS NOT NULL AND row_count >= {round(min_fraction * saved_counts.totals['lots'], 6)}"
    )


def estimate_downstream_reach(stakes: FrameLike) -> DataFrame:
    """Estimate how many other companies are reachable from each holder through stakes of any size.

    Each holder's reachable set is stored as a theta sketch, which is exact up to 512 companies. Sketch rows are much
    wider than stake rows, so the processing order is computed from the stakes alone. Companies in a strongly
    connected component have the same reachable set and are collapsed into one holder. The resulting DAG is processed
    in reverse topological order, so each sketch is built once and propagated once along each incoming stake.
    """
    stakes = ensure_saved(stakes)
    return save_and_release_intermediates(
        partial(_estimate_holder_reach, stakes.select("src", "dst")), stakes
    ).df


def _estimate_holder_reach(stakes: Sized) -> DataFrame:
    holders = save(stakes.distinct("src AS dst").df, stakes)
    holder_edges = save(lookup_join(stakes, holders, ["dst"], "semi"), stakes).select(
        "src", "dst"
    )
    components = save_and_release_intermediates(
        lambda: strongly_connected_components(holder_edges).where("id <> pivot"),
        holder_edges,
    )
    condensed_edges = build_triplets(holder_edges, components).selectExpr(
        "nvl(src_pivot, src) AS src", "nvl(dst_pivot, dst) AS dst"
    )
    layers = _layers(save(condensed_edges.where("src <> dst"), holder_edges))
    stakes_with_pivot = lookup_join(
        stakes, components.select("id AS src", "pivot"), ["src"], "left"
    )
    direct_reach = stakes_with_pivot.selectExpr(
        "nvl(pivot, src) AS company", "explode(array(src, dst)) AS reached"
    )
    estimates = _propagate_sketches(
        _build_direct_sketches(direct_reach, layers), layers
    ).select("company AS pivot", "reach")
    return (
        lookup_join(components, estimates, ["pivot"])
        .select("id", "reach")
        .union(estimates.df)
    )


def _layers(edges: Sized) -> list[Sized]:
    """Split a DAG's edges into topological layers by holder *depth*, the length of the longest path to the holder."""
    layers = []
    while edges.rows:
        flagged = lookup_join(
            edges, edges.distinct("dst AS src", "true AS held"), ["src"], "left"
        )
        flagged = flagged.selectExpr(
            "src", "dst", "held IS NULL AS on_top", "held IS NOT NULL AS deeper"
        )
        saved = save(flagged, edges, flags=["on_top", "deeper"])
        layers.append(saved.only("on_top").select("src", "dst"))
        edges = saved.only("deeper").select("src", "dst")
    return layers


def _build_direct_sketches(direct_reach: DataFrame, layers: list[Sized]) -> Sized:
    """Build a sketch of each company's directly ``reached`` ids, along with its ``depth`` and its holders' depths."""
    holder_depths = UnionBuffer()
    for depth, layer in enumerate(layers):
        holder_depths.add(
            layer.df.selectExpr(
                "dst AS company", "bigint(NULL) AS reached", f"{depth} AS holder_depth"
            )
        )
    direct_reach = direct_reach.selectExpr("*", "int(NULL) AS holder_depth")
    sketches = summarize(
        direct_reach.union(holder_depths.all()) if layers else direct_reach,
        ["company"],
        sketch=f"theta_sketch_agg(reached, {THETA_LG_NOM_ENTRIES})",
        holder_depths="collect_set(holder_depth)",
        depth="nvl(max(holder_depth) + 1, 0)",
    )
    return save(sketches)


def _propagate_sketches(direct_sketches: Sized, layers: list[Sized]) -> Sized:
    """Compute ``reach`` per ``company``, deepest layer first. Each layer shuffles only the sketches of its holdings."""

    def get_sketches_at_depth(depth: int) -> DataFrame:
        return direct_sketches.df.where(f"depth = {depth}").drop("depth")

    def save_estimates(sketches: DataFrame) -> Sized:
        reach_expr = "greatest(theta_sketch_estimate(sketch) - 1, 1) AS reach"
        sketch_if_needed = "if(size(holder_depths) > 0, sketch, NULL) AS sketch"
        return save(
            sketches.selectExpr(
                "company", reach_expr, sketch_if_needed, "holder_depths"
            )
        )

    results = LayeredTable(save_estimates(get_sketches_at_depth(len(layers))))
    merge_aggs = {
        "sketch": f"theta_union_agg(sketch, {THETA_LG_NOM_ENTRIES})",
        "holder_depths": "max(holder_depths)",
    }
    for depth, layer in reversed(list(enumerate(layers))):
        child_sketches = results.whole.where(
            f"array_contains(holder_depths, {depth})"
        ).select("company AS dst", "sketch")
        propagated = lookup_join(
            layer,
            replace(child_sketches, rows=min(child_sketches.rows, layer.rows)),
            ["dst"],
        )
        partial_sketches = get_sketches_at_depth(depth).union(
            propagated.selectExpr("src", "sketch", "NULL")
        )
        results.append(
            save_estimates(summarize(partial_sketches, ["company"], **merge_aggs))
        )
    return results.whole
