"""Operators for ownership graphs that are reported per site.

A cross-site lot is reported twice: as a ``V`` row by the holder's site and as an ``I`` row by the held
company's site. To avoid double counting, only ``N`` and ``V`` rows contribute shares to a stake. The site
is an ordinary key column, so a large site's rows are distributed across the cluster like any others.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.functions.lines import IS_VALID_KIND
from stakegraph.functions.shares import IS_VALID_LOT, cast_share
from stakegraph.operators.control import control_pairs
from stakegraph.operators.reduction import contract, reduce_graph
from stakegraph.operators.stakes import (
    get_distinct_company_ids,
    consolidate_stakes,
    merge_stakes,
    add_lot_ids,
    build_triplets,
)
from stakegraph.plans.joins import lookup_join
from stakegraph.plans.sized import Sized, union_sized, measure, save

SITE_KEYS = ("site",)
UNASSIGNED = "unassigned"


def filter_valid_rows(site_rows: DataFrame) -> DataFrame:
    """Keep the rows with a non-null site, a valid lot and a recognized kind."""
    return site_rows.where(f"site IS NOT NULL AND {IS_VALID_LOT} AND {IS_VALID_KIND}")


def deduplicate_site_rows(site_rows: DataFrame) -> DataFrame:
    """Keep one valid row per lot by dropping the ``I`` copies of cross-site lots."""
    return filter_valid_rows(site_rows).where("kind <> 'I'")


def aggregate_site_stakes(site_rows: DataFrame) -> DataFrame:
    """Aggregate each site's lots into stakes."""
    return consolidate_stakes(deduplicate_site_rows(site_rows), SITE_KEYS)


def split_by_site(lots: DataFrame, companies: DataFrame) -> DataFrame:
    """Convert valid lots into the rows each site would report, given the home ``site`` of each ``id``."""
    lots_with_ids = save(add_lot_ids(lots))
    lots_with_sites = build_triplets(
        lots_with_ids, measure(companies.select("id", "site"))
    ).fillna(UNASSIGNED, ["src_site", "dst_site"])
    reports_expr = """
        if(src_site = dst_site,
           array(struct(src_site AS site, 'N' AS kind)),
           array(struct(src_site AS site, 'V' AS kind), struct(dst_site AS site, 'I' AS kind)))"""
    return lots_with_sites.selectExpr(
        f"inline({reports_expr})", "src", "dst", "share"
    ).select("site", "src", "dst", "share", "kind")


def _explode_company_ids(site_rows: DataFrame) -> DataFrame:
    """Return one row per endpoint of each valid row, flagging the held company of a cross-site lot as ``boundary``."""
    return filter_valid_rows(site_rows).selectExpr(
        "site",
        "stack(2, src, false, kind = 'I', dst, kind <> 'N', false) AS (id, boundary, remote_holder)",
    )


def boundary_companies(site_rows: DataFrame) -> DataFrame:
    """Label each site's companies as boundary (``X``) or internal (``N``), excluding remote holders."""
    local_companies = _explode_company_ids(site_rows).where("NOT remote_holder")
    return summarize(
        local_companies, ["site", "id"], label="if(bool_or(boundary), 'X', 'N')"
    )


def merged_companies(site_rows: DataFrame) -> DataFrame:
    """Return one row per company across all sites, with its ``label`` and the number of sites that reference it."""
    return summarize(
        _explode_company_ids(site_rows),
        ["id"],
        label="if(bool_or(boundary), 'X', 'N')",
        site_count="count(DISTINCT site)",
    )


def get_protected_by_site(site_rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the ``id`` values that each ``site`` protects: its declared boundary and the given companies."""
    requested_ids = save(get_distinct_company_ids(companies)).select(
        "id", "true AS listed"
    )
    labelled = lookup_join(boundary_companies(site_rows), requested_ids, ["id"], "left")
    return labelled.where("label = 'X' OR listed").select("site", "id")


class SiteGraphs:
    """Per-site stakes and companies, built from the raw rows in one pass and saved for reuse.

    ``stakes`` is the immutable base table read by every step of the per-site reduction. ``companies`` has every
    endpoint ``id`` of a site's stakes, and whether the site has ``declared`` it a boundary company.
    The graphs of other sites, passed as ``existing``, are included without being recomputed or copied.
    """

    def __init__(
        self, site_rows: DataFrame, existing: SiteGraphs | None = None
    ) -> None:
        # Encode each company as a self-loop, which cannot collide with a valid lot.
        stack_expr = "stack(3, src, dst, share, false, src, src, NULL, false, dst, dst, NULL, kind <> 'N')"
        entries = filter_valid_rows(site_rows).selectExpr(
            "site", "kind", f"{stack_expr} AS (src, dst, share, declared)"
        )
        totals = summarize(
            entries,
            ["site", "src", "dst"],
            share=cast_share("sum(if(kind = 'I', NULL, share))"),
            declared="any(declared)",
            counted="any(kind <> 'I')",
        )
        classified = totals.where("counted").selectExpr(
            "*", "src <> dst AS is_stake", "src = dst AS is_company"
        )
        flags = ["is_stake", "is_company"]
        self._saved = save(classified.drop("counted"), flags=flags)
        if existing is not None:
            counts = {
                flag: self._saved.totals[flag] + existing._saved.totals[flag]
                for flag in flags
            }
            self._saved = replace(
                union_sized([self._saved, existing._saved]), totals=counts
            )
        self.stakes = self._saved.only("is_stake").select("site", "src", "dst", "share")
        self.companies = self._saved.only("is_company").select(
            "site", "src AS id", "declared"
        )

    def protected(
        self, queried_companies: DataFrame, external_companies: DataFrame | None = None
    ) -> Sized:
        """Return the ``id`` values that each ``site`` must keep to preserve control between the queried companies.

        Declared boundaries are not sufficient: with a missing ``I`` row or a lot reported at the wrong site, a site
        would remove a company that another site has stakes for. Each site therefore also keeps every company that
        appears in another site's stakes, or in ``external_companies``, which covers sites outside this instance.
        """
        required_ids = (
            queried_companies.select("id")
            if external_companies is None
            else queried_companies.select("id").union(external_companies.select("id"))
        )
        occurrences = self.companies.df.unionByName(
            get_distinct_company_ids(required_ids), allowMissingColumns=True
        )
        # A company has at most one row per site, so the window partitions are not skewed.
        flagged = occurrences.selectExpr(
            "*", "count(*) OVER (PARTITION BY id) > 1 AS shared"
        )
        return self.companies.narrowed(
            flagged.where("site IS NOT NULL AND (declared OR shared)").select(
                "site", "id"
            )
        )

    def reduce(
        self, queried_companies: DataFrame, skip_pruning: bool = False
    ) -> DataFrame:
        """Fully reduce each site independently, preserving control between the queried companies after the merge."""
        reduce_fn = contract if skip_pruning else reduce_graph
        return reduce_fn(self.stakes, self.protected(queried_companies).df, SITE_KEYS)


def reduce_for_merge(
    site_rows: DataFrame, companies: DataFrame, skip_pruning: bool = False
) -> DataFrame:
    """Build and reduce the per-site graphs, preserving control between the given companies."""
    return SiteGraphs(site_rows).reduce(companies, skip_pruning)


def merge_sites(reduced_stakes: DataFrame) -> DataFrame:
    """Merge the per-site stakes into a single graph, dropping site and boundary information."""
    return merge_stakes(reduced_stakes)


def get_queried_companies(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(source, target)) AS id")


def controls_across_sites(
    site_rows: DataFrame, pairs: DataFrame, skip_pruning: bool = False
) -> DataFrame:
    """Add a ``controls`` column to ``pairs``: reduce each site, merge, and evaluate control only on the merged graph."""
    return control_pairs(
        merge_sites(
            reduce_for_merge(site_rows, get_queried_companies(pairs), skip_pruning)
        ),
        pairs,
    )
