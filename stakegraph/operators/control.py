"""Company control queries: pairwise checks, the companies a controller controls, and a company's controllers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import (
    HALF,
    Threshold,
    cast_share,
    validate_threshold,
    total,
)
from stakegraph.operators.chains import aggregate_subtree_stakes
from stakegraph.operators.growth import (
    IS_MEMBER_SQL,
    IS_SHORTCUT_SQL,
    AncestorSearch,
    GroupExpansion,
    expand_groups,
    seed_controller_groups,
    find_reachable,
)
from stakegraph.operators.reduction import contract_chains
from stakegraph.operators.stakes import (
    get_distinct_company_ids,
    majority_holdings,
    merge_stakes,
    build_triplets,
)
from stakegraph.plans.joins import many_to_many_join, lookup_join
from stakegraph.plans.sized import (
    FrameLike,
    Sized,
    as_dataframe,
    save,
    save_and_release_intermediates,
    ensure_saved,
)

DEFAULT_SOURCE = 1
DEFAULT_TARGET = 11
# Number of companies the target's ancestor search may find before the source's group starts expanding.
ANCESTRY_HEAD_START = 2_000
# Prefiltering aggregates the whole graph, so it only pays off on large graphs with at most PREFILTER_RATIO stakes per pair.
SIFT_FROM_STAKES = 100_000
PREFILTER_RATIO = 200

OPEN = "open"
# Classifies a pair using direct stakes only. Null flags are treated as false.
REASON_EXPR = f"""
    CASE WHEN source IS NULL OR target IS NULL THEN 'invalid'
         WHEN source = target THEN 'self'
         WHEN direct THEN 'direct'
         WHEN has_majority IS NOT TRUE THEN 'no_majority'
         WHEN controllable IS NOT TRUE THEN 'uncontrollable'
         ELSE '{OPEN}' END"""


def create_pair_df(spark: SparkSession, source: int, target: int) -> DataFrame:
    return spark.sql(
        "VALUES (bigint(?), bigint(?)) AS question(source, target)", [source, target]
    )


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate ``source``/``target`` pairs, dropping self-pairs and pairs that contain a null."""
    return pairs.select("source", "target").where("source <> target").distinct()


def screen_pairs(
    stakes: FrameLike, pairs: DataFrame, threshold: Threshold = HALF
) -> DataFrame:
    """Add ``decided``, ``controls`` and ``reason`` columns to the pairs, using direct stakes only."""
    min_share = validate_threshold(threshold)
    stakes = ensure_saved(stakes)
    direct_majorities = save(
        majority_holdings(stakes.df, min_share).selectExpr(
            "src AS source", "dst AS target"
        ),
        stakes,
    )
    flagged_pairs = lookup_join(
        pairs,
        direct_majorities.select("source", "target", "true AS direct"),
        ["source", "target"],
        "left",
    )
    flagged_pairs = lookup_join(
        flagged_pairs,
        direct_majorities.distinct("source", "true AS has_majority"),
        ["source"],
        "left",
    )
    controllable_targets = stakes.summarize(
        ["dst AS target"], controllable=f"sum(share) > {min_share}"
    ).where("controllable")
    return (
        lookup_join(flagged_pairs, controllable_targets, ["target"], "left")
        .withColumn("reason", F.expr(REASON_EXPR))
        .select(
            *pairs.columns,
            F.expr("reason NOT IN ('invalid', 'open') AS decided"),
            F.expr(
                "if(reason = 'invalid', NULL, reason IN ('self', 'direct')) AS controls"
            ),
            "reason",
        )
    )


def check_stop_condition(stakes: DataFrame, source: int, target: int) -> str:
    """Return the ``screen_pairs`` ``reason`` for one pair, computed in a single pass over its stakes."""
    pair_exprs = f"{source:d}L AS source", f"{target:d}L AS target"
    incident_stakes = stakes.selectExpr("*", *pair_exprs).where(
        "src = source OR dst = target"
    )
    flags = incident_stakes.selectExpr(
        *pair_exprs,
        f"any(src = source AND dst = target AND share > {HALF}) AS direct",
        f"any(src = source AND share > {HALF}) AS has_majority",
        f"sum(if(dst = target, share, 0)) > {HALF} AS controllable",
    )
    return flags.selectExpr(REASON_EXPR).first()[0]


def control_pairs(
    stakes: FrameLike, pairs: FrameLike, threshold: Threshold = HALF
) -> DataFrame:
    """Add a ``controls`` column to each ``source``/``target`` row; it is null if either id is null.

    Targets whose total held share does not exceed the threshold are filtered out first. For the remaining pairs,
    each distinct source's group is expanded once and may stop early once it contains all its targets. Large
    batches share one prefiltering pass over the graph, so no group tracks positions that cannot affect a result.
    """
    min_share = validate_threshold(threshold)
    stakes = ensure_saved(stakes)
    unique_pairs = save(distinct_pairs(as_dataframe(pairs)), stakes)
    if SIFT_FROM_STAKES <= stakes.rows <= PREFILTER_RATIO * unique_pairs.rows:
        stakes, candidate_pairs = _prefilter_stakes_and_pairs(
            stakes, unique_pairs, min_share
        )
    else:
        candidate_pairs = _filter_controllable_targets(stakes, unique_pairs, min_share)
    query_pairs = candidate_pairs.selectExpr(
        "source AS controller", "target AS company"
    )
    expansion = GroupExpansion(
        seed_controller_groups(query_pairs, "controller"),
        stakes,
        needed=min_share,
        targets=query_pairs,
        skip_chains=True,
    )
    controlled_pairs = (
        expansion.run()
        .members()
        .select("controller AS source", "company AS target", "true AS controls")
    )
    return lookup_join(pairs, controlled_pairs, ["source", "target"], "left").select(
        *as_dataframe(pairs).columns,
        F.expr("coalesce(controls, source = target) AS controls"),
    )


def controls(
    stakes: FrameLike,
    source: int = DEFAULT_SOURCE,
    target: int = DEFAULT_TARGET,
    threshold: Threshold = HALF,
) -> DataFrame:
    """Return one row with whether ``source`` controls ``target`` and its group's ``pooled_share`` in the target.

    Only stakes in the target and its ancestors affect the result, so the ancestors are searched first and group
    expansion is restricted to them. If there are many, the two searches are interleaved by size, so the cost is
    roughly that of the smaller of the target's ancestor set and the source's group.
    """
    stakes = ensure_saved(stakes)
    pair_df = create_pair_df(stakes.df.sparkSession, source, target).coalesce(1)
    stop_at_source = f"company = {source:d}L AND {source != target}"
    ancestor_search = AncestorSearch(
        pair_df.selectExpr("target AS company"), stakes, dead_end=stop_at_source
    )
    expansion = GroupExpansion(
        seed_controller_groups(pair_df, "source"),
        stakes,
        needed=validate_threshold(threshold),
        skip_chains=True,
    )
    while not (ancestor_search.done or expansion.done):
        (
            ancestor_search
            if ancestor_search.state.rows <= ANCESTRY_HEAD_START + expansion.state.rows
            else expansion
        ).step()
    ancestor_search.release()
    if not expansion.done:
        expansion.use(save(ancestor_search.stakes(), stakes))
    return (
        expansion.run()
        .positions()
        .df.where(F.col("company") == target)
        .select(
            F.lit(source).cast("bigint").alias("source"),
            F.lit(target).cast("bigint").alias("target"),
            F.expr(f"count_if({IS_MEMBER_SQL}) > 0 AS controls"),
            F.expr(f"{total('pooled')} AS pooled_share"),
        )
    )


def controlled_companies(
    stakes: FrameLike, controllers: DataFrame, threshold: Threshold = HALF
) -> DataFrame:
    """Return the companies each ``id`` controls, excluding itself, with the ``round`` in which they joined its group."""
    expansion = GroupExpansion(
        seed_controller_groups(controllers),
        ensure_saved(stakes),
        needed=validate_threshold(threshold),
    )
    return expansion.run().members().df.where("round > 0")


def find_minority_positions(
    stakes: FrameLike, controllers: DataFrame, threshold: Threshold = HALF
) -> DataFrame:
    """Return the non-controlling positions of each ``id``'s group, with the ``shortfall`` to exceed for control."""
    min_share = validate_threshold(threshold)
    positions = expand_groups(
        seed_controller_groups(controllers),
        ensure_saved(stakes),
        needed=min_share,
        skip_chains=True,
    )
    return positions.df.where(f"NOT ({IS_MEMBER_SQL}) AND pooled > 0").selectExpr(
        "controller",
        "company",
        "pooled AS pooled_share",
        "holders",
        f"{cast_share(f'{min_share} - pooled')} AS shortfall",
    )


def control_closure(stakes: FrameLike) -> DataFrame:
    """Return every ``controller`` and ``company`` it controls, with the ``basis`` of that control.

    The basis is ``direct`` for a direct majority stake, ``chain`` for a path of majority stakes and ``pooled``
    otherwise. Each group is expanded twice in the same loop: over all stakes, and over majority stakes only.
    """
    stakes = ensure_saved(stakes)
    seeds = seed_controller_groups(majority_holdings(stakes.df), "src").selectExpr(
        "*", "explode(array(true, false)) AS pooling"
    )
    stake_filter = f"pooling OR share > {HALF} OR {IS_SHORTCUT_SQL}"
    expansion = GroupExpansion(
        seeds,
        stakes,
        ["controller", "pooling"],
        adjust=lambda df: df.where(stake_filter),
        skip_chains=True,
    )
    basis_expr = "CASE WHEN min(round) = 1 THEN 'direct' WHEN bool_and(pooling) THEN 'pooled' ELSE 'chain' END"
    return summarize(
        expansion.run().members().df.where("round > 0"),
        ["controller", "company"],
        basis=basis_expr,
    )


def find_controllers(stakes: FrameLike, companies: DataFrame) -> DataFrame:
    """Return the controllers of each ``id``, excluding itself, with their direct and pooled shares in it."""
    stakes = ensure_saved(stakes)
    controlling_groups = _find_controlling_groups(stakes, companies).where(
        "controller <> company"
    )
    direct_stakes = stakes.select("src AS controller", "dst AS company", "share")
    return lookup_join(
        controlling_groups, direct_stakes, ["company", "controller"], "left"
    ).selectExpr(
        "company",
        "controller",
        f"{cast_share('coalesce(share, 0)')} AS direct_share",
        "pooled AS pooled_share",
    )


def common_controllers(stakes: FrameLike, pairs: DataFrame) -> DataFrame:
    """Return every ``controller`` whose group contains both companies of a pair; it may be one of the two."""
    stakes = ensure_saved(stakes)
    query_pairs = save(distinct_pairs(pairs), stakes)
    controlling_groups = _find_controlling_groups(
        stakes, query_pairs.df.selectExpr("explode(array(source, target)) AS id")
    )
    # Join on the company with fewer controllers to limit fan-out when the other one has many.
    controller_counts = controlling_groups.summarize(
        ["company AS id"], controllers="count(*)"
    )
    ordered_pairs = build_triplets(
        query_pairs.select("source", "target", "source AS src", "target AS dst"),
        controller_counts,
    ).selectExpr(
        "source",
        "target",
        "if(src_controllers <= dst_controllers, src, dst) AS company",
        "if(src_controllers <= dst_controllers, dst, src) AS other",
    )
    candidates = many_to_many_join(
        save(ordered_pairs, query_pairs), controlling_groups, ["company"]
    )
    shared_controllers = lookup_join(
        candidates,
        controlling_groups.select("company AS other", "controller"),
        ["other", "controller"],
        "semi",
    )
    return shared_controllers.select("source", "target", "controller")


def _filter_controllable_targets(
    stakes: Sized, pairs: Sized, min_share: Decimal
) -> DataFrame:
    target_stakes = lookup_join(
        stakes, pairs.distinct("target AS dst"), ["dst"], "semi"
    )
    controllable_targets = summarize(
        target_stakes, ["dst AS target"], in_share="sum(share)"
    ).where(f"in_share > {min_share}")
    return lookup_join(pairs, pairs.narrowed(controllable_targets), ["target"], "semi")


def _prefilter_stakes_and_pairs(
    stakes: Sized, pairs: Sized, min_share: Decimal
) -> tuple[Sized, DataFrame]:
    """Return the stakes that can affect a result, and the pairs for which control is still possible.

    ``joins`` flags candidate members: companies that are majority-held in total and either hold a stake or are a
    target. ``leads`` flags sources with a direct majority stake. Stakes of any other company never count.
    """
    stake_flags = stakes.df.selectExpr(
        f"stack(2, dst, share, false, false, src, NULL, true, share > {min_share}) AS (id, held, matters, has_majority)"
    )
    pair_flags = pairs.df.selectExpr(
        "stack(2, source, true, false, target, false, true) AS (id, is_source, matters)"
    )
    roles = summarize(
        stake_flags.unionByName(pair_flags, allowMissingColumns=True),
        ["id"],
        joins=f"(sum(held) > {min_share} AND any(matters)) IS TRUE",
        leads="(any(is_source) AND any(has_majority)) IS TRUE",
    )
    roles = save(roles.where("joins OR leads"), stakes, flags=["joins", "leads"])
    candidate_members = roles.only("joins")
    candidate_controllers = roles.only("leads")

    def filter_relevant_stakes() -> DataFrame:
        candidate_stakes = stakes.narrowed(
            lookup_join(stakes, candidate_members.select("id AS dst"), ["dst"], "semi")
        )
        return lookup_join(candidate_stakes, roles.select("id AS src"), ["src"], "semi")

    candidate_pairs = pairs.narrowed(
        lookup_join(
            pairs, candidate_controllers.select("id AS source"), ["source"], "semi"
        )
    )
    return save_and_release_intermediates(filter_relevant_stakes, stakes), lookup_join(
        candidate_pairs, candidate_members.select("id AS target"), ["target"], "semi"
    )


def _find_controlling_groups(stakes: Sized, companies: DataFrame) -> Sized:
    """Find the groups that contain each company, including its own.

    Expanding every holder's group would be quadratic in chain depth. Instead, majority chains are contracted into
    their roots, preserving the given companies, and only the roots that are ancestors of those are expanded.
    """
    target_ids = save(get_distinct_company_ids(companies), stakes)
    contracted, stakes_in_roots = contract_chains(stakes, target_ids.df)
    ancestors = find_reachable(
        target_ids.df.selectExpr("id AS company"),
        stakes_in_roots.select("dst AS src", "coalesce(top, src) AS dst"),
    )
    relevant_stakes = save(
        lookup_join(
            stakes_in_roots, ancestors.select("company AS dst"), ["dst"], "semi"
        ),
        stakes_in_roots,
    )

    graph = save(
        merge_stakes(
            relevant_stakes.df.selectExpr("coalesce(top, src) AS src", "dst", "share")
        ),
        relevant_stakes,
    )
    root_groups = _members(
        seed_controller_groups(majority_holdings(graph.df), "src").union(
            seed_controller_groups(target_ids.df)
        ),
        graph,
    )
    contracted_groups = _resolve_contracted_groups(
        contracted, relevant_stakes, graph, root_groups
    )
    return save(
        lookup_join(
            root_groups.df.unionByName(contracted_groups),
            target_ids.select("id AS company"),
            ["company"],
            "semi",
        )
    )


def _resolve_contracted_groups(
    contracted: Sized, stakes: Sized, graph: Sized, root_groups: Sized
) -> DataFrame:
    """Find the roots that each contracted company controls, using the aggregated stakes of its subtree.

    It can only control what its chain root (``top``) controls, so no other stakes are aggregated up the chains.
    """
    relevant_stakes = lookup_join(
        stakes,
        root_groups.select("controller AS top", "company AS dst"),
        ["top", "dst"],
        "semi",
    )
    subtree_edges = contracted.where("parent <> top").select("id", "parent")
    subtree_stakes = aggregate_subtree_stakes(
        subtree_edges, save(relevant_stakes.select("src", "dst", "share"), stakes)
    )
    members = _members(
        seed_controller_groups(majority_holdings(subtree_stakes.df), "src"),
        save(graph.df.union(subtree_stakes.df)),
    )
    # A company that controls its own root double-counts its stakes, but its group equals the root's, so use that instead.
    cyclic_controllers = lookup_join(
        contracted,
        members.select("controller AS id", "company AS top"),
        ["id", "top"],
        "semi",
    )
    cyclic_controllers = save(
        cyclic_controllers.selectExpr("id AS controller", "top"), contracted
    )
    inherited_groups = many_to_many_join(
        cyclic_controllers,
        root_groups.select("controller AS top", "company", "pooled"),
        ["top"],
    ).drop("top")
    return lookup_join(members, cyclic_controllers, ["controller"], "anti").unionByName(
        inherited_groups
    )


def _members(seeds: DataFrame, stakes: Sized) -> Sized:
    return (
        expand_groups(seeds, stakes, skip_chains=True)
        .where(IS_MEMBER_SQL)
        .select("controller", "company", "pooled")
    )
