"""Corporate groups: their heads, rings of mutual control, and per-group aggregates.

A *head* is a company that no other company controls, except for companies with larger ids that it also controls.

Listing every controller of every company would be quadratic in the depth of a group. Majority chains
are therefore contracted into their *roots* first, and control is only computed between those roots.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import HALF, total
from stakegraph.operators.chains import find_cycle_members
from stakegraph.operators.growth import (
    IS_MEMBER_SQL,
    expand_groups,
    seed_controller_groups,
)
from stakegraph.operators.reduction import ReductionStage
from stakegraph.operators.sites import UNASSIGNED
from stakegraph.operators.stakes import (
    induced_subgraph,
    majority_holdings,
    merge_stakes,
)
from stakegraph.plans.joins import (
    SALT_COLUMN,
    HotKeys,
    can_broadcast,
    many_to_many_join,
    make_hot_key_provider,
    lookup_join,
)
from stakegraph.plans.sized import FrameLike, Sized, measure, save, ensure_saved

ASSET_TOTAL_SQL = "CAST(coalesce(sum(assets), 0) AS decimal(38,2))"


class CorporateGroups:
    """The control structure of the full graph, computed once and shared by all derived views."""

    def __init__(self, stakes: FrameLike) -> None:
        self.stakes = ensure_saved(stakes)
        stage = ReductionStage.of(self.stakes)
        chain_roots = stage.tops()
        with_roots = lookup_join(stage.companies, chain_roots, ["id"], "left")
        self._companies = save(
            with_roots.selectExpr("id", "parent", "coalesce(top, id) AS root"),
            chain_roots,
        )

        # Keep a group's stakes in its own root: they identify subsidiaries that also control the root.
        stakes_in_roots = lookup_join(
            self.stakes, chain_roots.select("id AS dst"), ["dst"], "anti"
        )
        with_src_roots = lookup_join(
            stakes_in_roots,
            chain_roots.select("id AS src", "top"),
            ["src"],
            "left",
            make_hot_key_provider(self.stakes),
        )
        contracted = save(
            merge_stakes(
                with_src_roots.selectExpr("coalesce(top, src) AS src", "dst", "share")
            )
        )
        positions = expand_groups(
            seed_controller_groups(majority_holdings(contracted.df), "src"), contracted
        )
        self._root_groups = save(
            positions.df.where(IS_MEMBER_SQL).select("controller", "company", "pooled"),
            positions,
        )

    def heads(self) -> DataFrame:
        """Return the smallest ``head`` and the ``head_count`` per ``id``. Over-allocation can yield multiple heads."""
        per_root = self._heads_of_roots.summarize(
            ["root"], head="min(head)", head_count="count(*)"
        )
        return lookup_join(self._companies, per_root, ["root"], "left").selectExpr(
            "id",
            "coalesce(head, root) AS head",
            "coalesce(head_count, 1) AS head_count",
        )

    def rings(self) -> DataFrame:
        """Return each company in a ring of mutual control, with the ring's smallest id and its size."""
        cycle_roots = self._companies.where("id = root AND parent IS NOT NULL").select(
            "root"
        )
        cycle_candidates = save(
            lookup_join(self._companies, cycle_roots, ["root"], "semi"), self._companies
        )
        cycle_members = find_cycle_members(cycle_candidates).selectExpr(
            "id", "root AS clan"
        )
        members = save(cycle_members.union(self._pooled_rings.df), cycle_candidates)
        # Exclude singletons, which occur when a root's subsidiaries only hold a majority in it collectively.
        rings = members.summarize(["clan"], ring="min(id)", ring_size="count(*)").where(
            "ring_size > 1"
        )
        return lookup_join(members, rings, ["clan"]).select("id", "ring", "ring_size")

    def summary(self, companies: DataFrame) -> DataFrame:
        """Return the company count, site count and total assets of each group with at least two companies."""
        enriched = lookup_join(
            self._companies,
            measure(companies.select("id", "site", "assets")),
            ["id"],
            "left",
        )
        per_root = save(
            summarize(
                enriched, ["root", "site"], companies="count(*)", assets="sum(assets)"
            )
        )
        heads = self._heads_of_roots
        self_headed = lookup_join(
            per_root, heads.distinct("root"), ["root"], "anti"
        ).selectExpr("*", "root AS head")
        per_head = many_to_many_join(per_root, heads, ["root"]).unionByName(self_headed)
        totals = summarize(
            per_head,
            ["head"],
            companies="sum(companies)",
            site_count="count(DISTINCT site)",
            assets=ASSET_TOTAL_SQL,
        )
        return totals.where("companies > 1")

    def foreign_control(self, companies: DataFrame) -> DataFrame:
        """Aggregate company counts and assets by head site and company site, excluding self-headed companies."""
        registry = measure(companies.select("id", "site", "assets"))
        with_sites = lookup_join(
            self.heads().where("id <> head"), registry, ["id"], "left"
        )
        with_sites = lookup_join(
            with_sites,
            registry.select("id AS head", "site AS head_site"),
            ["head"],
            "left",
        )
        with_sites = with_sites.fillna(UNASSIGNED, ["head_site", "site"])
        return summarize(
            with_sites,
            ["head_site", "site AS company_site"],
            companies="count(*)",
            assets=ASSET_TOTAL_SQL,
        )

    def intergroup_stakes(self) -> DataFrame:
        """Aggregate the stakes between different groups into one row per pair of heads."""
        members = save(
            self.heads().where("id <> head").select("id", "head"), self._companies
        )
        with_src_heads = lookup_join(
            self.stakes, members.select("id AS src", "head"), ["src"], "left"
        )
        # Salting by source head colocates a group's stakes, so one shuffle serves both the aggregation and the head join.
        hot_keys = (
            HotKeys.none(["dst"])
            if can_broadcast(self.stakes)
            else HotKeys.of(self.stakes, ["dst"])
        )
        salted = hot_keys.spread(
            with_src_heads.selectExpr("nvl(head, src) AS src_head", "dst", "share"),
            by="src_head",
        )
        join_keys = ["dst", SALT_COLUMN]
        pooled = summarize(
            salted.repartition(*join_keys),
            [*join_keys, "src_head"],
            stakes="count(*)",
            pooled=total("share"),
        )
        with_dst_heads = pooled.join(
            hot_keys.copy(members.df.selectExpr("id AS dst", "head")), join_keys, "left"
        )
        intergroup = with_dst_heads.selectExpr("*", "nvl(head, dst) AS dst_head").where(
            "src_head <> dst_head"
        )
        head_columns = ["src_head", "dst_head"]
        return summarize(
            intergroup,
            head_columns,
            stakes="sum(stakes)",
            companies="count(*)",
            max_pooled_share="max(pooled)",
        )

    @cached_property
    def _clans(self) -> Sized:
        """Return the ``clan`` of each root in a control relation, and whether it is ``controlled`` from outside it.

        A clan is a strongly connected component of the control graph, identified by its smallest root.
        Most clans contain a single root.
        """
        bidirectional = self._root_groups.df.selectExpr(
            "stack(2, controller, company, true, company, controller, false) AS (root, other, downwards)"
        )
        relations = summarize(
            bidirectional,
            ["root", "other"],
            below="bool_or(downwards)",
            above="bool_or(NOT downwards)",
        )
        components = summarize(
            relations,
            ["root"],
            clan="least(root, min(if(above AND below, other, NULL)))",
            controlled="bool_or(above AND NOT below)",
        )
        return save(components, self._root_groups)

    @cached_property
    def _pooled_rings(self) -> Sized:
        """Return ``id`` and ``clan`` for the rings that are not simple cycles of parent links.

        Such a ring contains a root that is majority-owned by its own group, plus the companies contracted
        into that root that control it. Only these few groups are re-expanded on the uncontracted graph.
        """
        self_owned_roots = self._root_groups.df.where(
            f"controller = company AND pooled > {HALF}"
        ).select("controller")
        self_owned_roots = save(self_owned_roots, self._root_groups)
        controlled_roots = lookup_join(
            self._root_groups, self_owned_roots, ["controller"], "semi"
        ).selectExpr("company AS root")
        group_companies = lookup_join(
            self._companies,
            save(controlled_roots.distinct(), self_owned_roots),
            ["root"],
            "semi",
        )
        stakes = save(
            induced_subgraph(
                self.stakes, save(group_companies.select("id"), self_owned_roots)
            ),
            self.stakes,
        )

        roots = lookup_join(
            self._clans, self_owned_roots.select("controller AS root"), ["root"], "semi"
        )
        candidates = save(
            lookup_join(self._companies, self._clans.narrowed(roots), ["root"]),
            self._clans,
        )
        target_roots = candidates.select("id AS controller", "root AS company", "clan")
        members = expand_groups(
            seed_controller_groups(candidates.df),
            stakes,
            targets=target_roots.df,
            skip_chains=True,
        ).where(IS_MEMBER_SQL)
        root_controllers = lookup_join(members, target_roots, ["controller", "company"])
        return save(root_controllers.selectExpr("controller AS id", "clan"), members)

    @cached_property
    def _heads_of_roots(self) -> Sized:
        """Return one row per ``root`` and controlling ``head``. A root without a row is its own head."""
        top_components = self._clans.where("root = clan AND NOT controlled")
        with_rings = lookup_join(
            top_components,
            self._pooled_rings.summarize(["clan"], ring="min(id)"),
            ["clan"],
            "left",
        )
        heads = top_components.narrowed(
            with_rings.selectExpr("clan AS controller", "coalesce(ring, clan) AS head")
        )
        return save(
            lookup_join(self._root_groups, heads, ["controller"]).selectExpr(
                "company AS root", "head"
            ),
            self._clans,
        )
