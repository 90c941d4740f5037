"""Validation, views and exports of the central register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakegraph.jobs import exports
from stakegraph.operators import marks, stakes
from stakegraph.plans.sized import save
from stakegraph.plans.workspace import resolve_output_folder
from stakegraph.sources.inputs import InputTables
from stakegraph.sources.tables import publish_table


def load_holdings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the register, publishing accepted lots to ``holdings`` and rejected lots to ``quarantine``."""
    output = resolve_output_folder(spark, output)
    lots_df = stakes.validate_lots(
        stakes.as_lots(InputTables(spark, data_dir).table("holdings"))
    )
    accepted_df = publish_table(
        lots_df.where("status = 'accepted'").drop("status"), f"{output}/holdings"
    )
    quarantined_df = publish_table(
        lots_df.where("status <> 'accepted'"), f"{output}/quarantine"
    )
    return accepted_df.withColumn("status", F.lit("accepted")).union(quarantined_df)


def consolidate_stakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lots into one stake per holder and company."""
    return stakes.consolidate_stakes(
        InputTables(spark, data_dir).table("holdings"), count_lots=True
    )


def ownership_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's total held share, whether it has a majority holder, and whether it holds any stakes."""
    return stakes.ownership_profile(InputTables(spark, data_dir).stakes())


def majority_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stakes that give direct control."""
    return stakes.majority_holdings(InputTables(spark, data_dir).stakes())


def over_allocated_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies whose recorded shares sum to more than 100%."""
    return stakes.over_allocated_companies(InputTables(spark, data_dir).stakes())


def induced_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stakes among the watchlist companies; other lots are filtered out before the shuffle."""
    inputs = InputTables(spark, data_dir)
    watchlist_ids = stakes.get_distinct_company_ids(inputs.table("watchlist"))
    return stakes.consolidate_stakes(
        stakes.induced_subgraph(
            stakes.add_lot_ids(inputs.table("holdings")), watchlist_ids
        )
    )


def classify_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each company as watched, removable, directly controlled, or controllable only by a coalition."""
    inputs = InputTables(spark, data_dir)
    return marks.classify_companies(inputs.stakes(), inputs.table("watchlist"))


def holding_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stake with the classification (mark), name and home site of its source and destination companies."""
    inputs = InputTables(spark, data_dir)
    edges = save(inputs.stakes())
    companies_df = inputs.table("companies").selectExpr(
        "id", "company_name AS name", "site"
    )
    attributes_df = marks.classify_companies(edges.df, inputs.table("watchlist")).join(
        companies_df, "id", "left"
    )
    return stakes.build_triplets(edges, attributes_df).select(
        "src",
        "dst",
        "share",
        "src_mark",
        "dst_mark",
        "src_name",
        "dst_name",
        "src_site",
        "dst_site",
    )


def export_gexf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the graph with company classifications as a GEXF document (``gexf``); return its node and edge lines."""
    inputs = InputTables(spark, data_dir)
    return exports.export_graphs(
        inputs.stakes(),
        inputs.table("watchlist"),
        f"{resolve_output_folder(spark, output)}/gexf",
    )


def holdings_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a human-readable listing of all stakes and company classifications (``report``); return its lines."""
    inputs = InputTables(spark, data_dir)
    return exports.export_report(
        inputs.stakes(),
        inputs.table("watchlist"),
        f"{resolve_output_folder(spark, output)}/report",
    )
