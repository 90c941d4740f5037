"""Approximate queries for sizing and sanity-checking a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakegraph.operators import sketches
from stakegraph.sources.inputs import InputTables


def approx_site_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of companies and boundary companies per site."""
    return sketches.estimate_site_sizes(InputTables(spark, data_dir).table("site_rows"))


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lot size quantiles per site, to detect sites that report differently."""
    return sketches.estimate_share_quantiles(
        InputTables(spark, data_dir).table("site_rows")
    )


def approx_hub_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: holders and held companies that account for a large fraction of the register's rows."""
    return sketches.find_hub_companies(InputTables(spark, data_dir).table("holdings"))


def approx_downstream_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of companies in which each holder has a direct or indirect stake."""
    return sketches.estimate_downstream_reach(InputTables(spark, data_dir).stakes())
