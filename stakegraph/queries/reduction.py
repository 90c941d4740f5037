"""Graph reductions of the central register that preserve the watchlist companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakegraph.jobs import exports
from stakegraph.operators import reduction
from stakegraph.plans.workspace import resolve_output_folder
from stakegraph.sources.inputs import InputTables
from stakegraph.sources.tables import publish_table


def prune_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one pruning pass, removing the companies that cannot propagate control."""
    return reduction.prune_once(*_load_stakes_and_watchlist(spark, data_dir))


def prune_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove companies that cannot propagate control, until none remain."""
    return reduction.prune(*_load_stakes_and_watchlist(spark, data_dir))


def ultimate_controllers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each company's chain of majority holders."""
    return reduction.ultimate_controllers(InputTables(spark, data_dir).stakes())


def contract_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one contraction pass, merging all majority-held companies into their controllers."""
    return reduction.contract_once(*_load_stakes_and_watchlist(spark, data_dir))


def contract_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively contract majority-held companies until none remain, without pruning."""
    return reduction.contract(*_load_stakes_and_watchlist(spark, data_dir))


def reduce_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the graph while preserving the control relations among the watchlist companies."""
    return reduction.reduce_graph(*_load_stakes_and_watchlist(spark, data_dir))


def reduction_trace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish an audit trail (``trace``) of the companies removed in each reduction step."""
    trace_df = reduction.reduction_trace(*_load_stakes_and_watchlist(spark, data_dir))
    return publish_table(
        trace_df.hint("rebalance"), f"{resolve_output_folder(spark, output)}/trace"
    )


def export_prune_rounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the graph before pruning and after each pass as GEXF documents (``pruning``); return the stakes."""
    return exports.export_pruning(
        *_load_stakes_and_watchlist(spark, data_dir),
        f"{resolve_output_folder(spark, output)}/pruning",
    )


def _load_stakes_and_watchlist(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = InputTables(spark, data_dir)
    return inputs.stakes(), inputs.table("watchlist")
