"""Graph analytics on the central register: connectivity, economic interest and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakegraph.operators import connectivity, interest
from stakegraph.sources.inputs import InputTables


def ownership_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the ownership graph. Control never crosses components."""
    return connectivity.ownership_components(InputTables(spark, data_dir).stakes())


def circular_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components in which companies indirectly own themselves through cross-holdings."""
    return connectivity.circular_ownership(InputTables(spark, data_dir).stakes())


def ownership_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length between each queried pair, over controlling and non-controlling stakes."""
    inputs = InputTables(spark, data_dir)
    return connectivity.ownership_distance(inputs.stakes(), inputs.questions())


def look_through_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist company's economic interests of 5% or more, across all paths and cycles."""
    inputs = InputTables(spark, data_dir)
    return interest.look_through_ownership(inputs.stakes(), inputs.table("watchlist"))


def beneficial_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's ultimate beneficial owners: unowned holders with over 25% of its economic interest."""
    return interest.beneficial_owners(InputTables(spark, data_dir).stakes())


def holder_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each company's centrality as a direct and indirect owner in the ownership graph."""
    return interest.holder_influence(InputTables(spark, data_dir).stakes())
