"""Corporate group queries on the central register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakegraph.operators.groups import CorporateGroups
from stakegraph.sources.inputs import InputTables


def mutual_control_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles of companies that control one another."""
    return CorporateGroups(InputTables(spark, data_dir).stakes()).rings()


def group_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company to the head of its corporate group, taking pooled stakes into account."""
    return CorporateGroups(InputTables(spark, data_dir).stakes()).heads()


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the companies, sites and assets of each corporate group."""
    inputs = InputTables(spark, data_dir)
    return CorporateGroups(inputs.stakes()).summary(inputs.table("companies"))


def foreign_control_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate company counts and assets by home site and the site of the ultimate controller."""
    inputs = InputTables(spark, data_dir)
    return CorporateGroups(inputs.stakes()).foreign_control(inputs.table("companies"))


def intergroup_stakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condense the graph to one node per corporate group, and return the stakes between groups."""
    return CorporateGroups(InputTables(spark, data_dir).stakes()).intergroup_stakes()
