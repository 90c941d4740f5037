"""A persistent inverted index from each company to the sites whose stakes reference it, updated incrementally.

A site's reduction must preserve the companies it shares with other sites. A delivery can therefore invalidate the
reduction of a site it does not include, and the index finds those sites without scanning their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegraph.functions.grouping import summarize
from stakegraph.operators.sites import SiteGraphs, deduplicate_site_rows
from stakegraph.plans.sized import Sized, save
from stakegraph.sources.outputs import Version
from stakegraph.sources.tables import KeyedTable, PartitionReplacingTable, Table


class SiteIndex:
    """Maintains ``company_sites``: one row per ``id`` and ``site``, bucketed by id so lookups read only matching buckets.

    Each index version is labelled with the ``site_rows`` version it reflects. Dirty sites (``suspect_sites``), whose
    reduction may be stale, are persisted before the index is updated, so a crash cannot lose them.
    """

    def __init__(self, site_rows: PartitionReplacingTable, path: str) -> None:
        spark = site_rows.spark
        self._site_rows = site_rows
        schema = "id bigint, site string, staked boolean"
        self.company_sites = KeyedTable(
            spark, f"{path}/company_sites", schema, ["id", "site"], bucket_by=["id"]
        )
        self._suspects = Table(spark, f"{path}/suspect_sites", "site string")
        self._layouts: dict[frozenset[str], SiteGraphs] = {}

    def catch_up(self) -> list[str]:
        """Index any new versions of the site rows, and return all dirty sites."""
        self._layouts.clear()
        versions = self._site_rows.versions()
        latest_index_version = self.company_sites.latest()
        indexed_versions = [
            version
            for version in versions
            if latest_index_version
            and version.number <= int(latest_index_version.label)
        ]
        if not indexed_versions:
            self._rebuild(versions)
        elif len(indexed_versions) < len(versions):
            self._update(indexed_versions, versions[len(indexed_versions) :])
        return collect_site_names(self._suspects.read())

    def clear_suspects(self) -> None:
        self._suspects.replace(self._suspects.rows([]))

    def layout(self, sites: Sequence[str]) -> SiteGraphs:
        """Return the current graphs of ``sites``, reusing the largest cached subset and reading only the rest."""
        requested_sites = frozenset(sites)
        if requested_sites not in self._layouts:
            cached_sites = max(
                (
                    cache_key
                    for cache_key in self._layouts
                    if cache_key < requested_sites
                ),
                key=len,
                default=frozenset(),
            )
            is_missing = F.col("site").isin(sorted(requested_sites - cached_sites))
            missing_rows = self._site_rows.read_partitions(
                is_missing, self._site_rows.versions()
            )
            self._layouts[requested_sites] = SiteGraphs(
                missing_rows, self._layouts.get(cached_sites)
            )
        return self._layouts[requested_sites]

    def elsewhere(self, sites: Sequence[str]) -> DataFrame:
        """Return the ``id`` of each company in ``sites`` that also appears in other sites, once per other site."""
        company_ids = self.layout(sites).companies.select("id")
        return self.company_sites.matching(
            company_ids, ~F.col("site").isin(list(sites))
        ).select("id")

    def _rebuild(self, versions: Sequence[Version]) -> None:
        """Rebuild the full index, for a new store or one whose rows were compacted since the last index update."""
        sites = collect_site_names(self._site_rows.rows(versions))
        self._suspect(sites)
        self.company_sites.replace(
            self.layout(sites).companies.df.selectExpr("*", "true AS staked"),
            _latest_version_label(versions),
        )

    def _update(
        self, indexed_versions: Sequence[Version], new_versions: Sequence[Version]
    ) -> None:
        """Mark the affected sites as dirty and upsert the index changes.

        A company added to or removed from a delivered site affects another site only if no third site contains it.
        """
        delivered_sites = collect_site_names(self._site_rows.rows(new_versions))
        membership_changes = self._moves(delivered_sites, indexed_versions)
        other_sites_df = self.company_sites.matching(
            membership_changes.select("id"), ~F.col("site").isin(delivered_sites)
        )
        affected_sites_df = summarize(
            other_sites_df, ["id"], site="min(site)", sites="count(*)"
        ).where("sites = 1")
        self._suspect([*delivered_sites, *collect_site_names(affected_sites_df)])
        self.company_sites.upsert(
            membership_changes.df.selectExpr("*", "NOT staked AS deleted"),
            _latest_version_label(new_versions),
        )

    def _moves(
        self, delivered_sites: list[str], indexed_versions: Sequence[Version]
    ) -> Sized:
        """Return the companies added to (``staked`` is true) or removed from each delivered site."""
        previous_rows = deduplicate_site_rows(
            self._site_rows.read_partitions(
                F.col("site").isin(delivered_sites), indexed_versions
            )
        )
        previous_companies = previous_rows.selectExpr(
            "site", "explode(array(src, dst)) AS id", "false AS staked"
        )
        combined_df = previous_companies.union(
            self.layout(delivered_sites).companies.df.selectExpr("site", "id", "true")
        )
        diff_df = summarize(
            combined_df,
            ["id", "site"],
            staked="any(staked)",
            stays="any(staked) AND NOT every(staked)",
        )
        return save(diff_df.where("NOT stays").drop("stays"))

    def _suspect(self, sites: list[str]) -> None:
        site_col = F.explode(F.lit(sites).cast("array<string>")).alias("site")
        self._suspects.append(
            self._site_rows.spark.range(1, numPartitions=1).select(site_col)
        )


def collect_site_names(df: DataFrame) -> list[str]:
    """Collect the distinct site names to the driver; the list is small and does not grow with data volume."""
    return sorted(row.site for row in df.select("site").distinct().collect())


def _latest_version_label(versions: Sequence[Version]) -> str:
    return str(versions[-1].number)
