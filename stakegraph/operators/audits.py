"""Data quality checks that reconcile site reports with each other and with the registers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import HALF, IS_VALID_LOT, cast_share
from stakegraph.operators.sites import deduplicate_site_rows, filter_valid_rows
from stakegraph.operators.stakes import build_triplets
from stakegraph.plans.sized import measure


def count_cross_site_reports(site_rows: DataFrame) -> DataFrame:
    """Count the ``V`` and ``I`` reports of each cross-site lot across all sites. Supports streaming DataFrames."""
    cross_site_df = filter_valid_rows(site_rows).where("kind <> 'N'")
    return summarize(
        cross_site_df,
        ["src", "dst", "share"],
        v_rows="count_if(kind = 'V')",
        i_rows="count_if(kind = 'I')",
    )


def audit_cross_site_lots(site_rows: DataFrame) -> DataFrame:
    """Find cross-site lots whose report counts differ between the holder's site and the held company's site."""
    return count_cross_site_reports(site_rows).where("v_rows <> i_rows")


def audit_site_placement(site_rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Find rows whose companies have no registered site, or whose site or kind is inconsistent with it."""
    counts_df = summarize(
        filter_valid_rows(site_rows),
        ["site", "src", "dst", "kind"],
        row_count="count(*)",
    )
    problem_expr = """
        CASE WHEN src_site IS NULL OR dst_site IS NULL THEN 'unknown_home'
             WHEN (site = src_site) <> (kind <> 'I') OR (site = dst_site) <> (kind <> 'V') THEN 'misplaced' END"""
    triplets_df = build_triplets(counts_df, measure(companies.select("id", "site")))
    validated_df = triplets_df.selectExpr(
        "site", "src", "dst", "kind", f"{problem_expr} AS problem", "row_count"
    )
    return validated_df.where("problem IS NOT NULL")


def build_delivery_report(parsed_lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Report each site's delivery status and valid and rejected line counts, including sites not in ``sites``."""
    line_counts_df = summarize(
        parsed_lines,
        ["site"],
        valid_lines="count_if(reason IS NULL)",
        rejected_lines="count(reason)",
    )
    status_expr = "CASE WHEN listed IS NULL THEN 'unlisted' WHEN valid_lines IS NULL THEN 'missing' ELSE 'delivered' END"
    return line_counts_df.join(
        sites.selectExpr("site", "office", "true AS listed"), "site", "full"
    ).selectExpr(
        "site",
        "office",
        "coalesce(valid_lines, 0) AS valid_lines",
        "coalesce(rejected_lines, 0) AS rejected_lines",
        f"{status_expr} AS status",
    )


def reconcile_with_register(lots: DataFrame, site_rows: DataFrame) -> DataFrame:
    """Return the pairs whose stake differs between the register and the sites, using a single aggregation."""
    registered_df = lots.where(IS_VALID_LOT).selectExpr(
        "src", "dst", "share AS registered", "NULL AS reported"
    )
    reported_df = deduplicate_site_rows(site_rows).selectExpr(
        "src", "dst", "NULL", "share"
    )
    stakes_df = summarize(
        registered_df.union(reported_df),
        ["src", "dst"],
        register_share=cast_share("sum(registered)"),
        site_share=cast_share("sum(reported)"),
    )
    return stakes_df.where("register_share IS DISTINCT FROM site_share").selectExpr(
        "*",
        f"(coalesce(register_share, 0) > {HALF}) <> (coalesce(site_share, 0) > {HALF}) AS majority_differs",
    )
