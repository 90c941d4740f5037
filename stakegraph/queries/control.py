"""Company control queries on the central register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakegraph.operators import control, deals, evidence, scenarios
from stakegraph.plans.workspace import resolve_output_folder
from stakegraph.sources.inputs import InputTables
from stakegraph.sources.tables import publish_table


def screen_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the control questions that can be resolved from direct stakes alone, and flag the rest as open."""
    inputs = InputTables(spark, data_dir)
    return control.screen_pairs(inputs.stakes(), inputs.questions())


def single_pair_control(
    spark: SparkSession,
    data_dir: str,
    source: int = control.DEFAULT_SOURCE,
    target: int = control.DEFAULT_TARGET,
) -> DataFrame:
    """Determine whether one company controls another, directly, through a chain or through pooled stakes."""
    return control.controls(InputTables(spark, data_dir).stakes(), source, target)


def control_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all control questions in one batch job."""
    inputs = InputTables(spark, data_dir)
    return control.control_pairs(inputs.stakes(), inputs.questions())


def controlled_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies each watchlist company controls, with the pooling iteration in which it gains control."""
    inputs = InputTables(spark, data_dir)
    return control.controlled_companies(inputs.stakes(), inputs.table("watchlist"))


def control_closure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all direct and indirect control relations (``control``), with the basis for each."""
    closure_df = control.control_closure(InputTables(spark, data_dir).stakes())
    return publish_table(closure_df, f"{resolve_output_folder(spark, output)}/control")


def controllers_of_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all controllers of each watchlist company."""
    inputs = InputTables(spark, data_dir)
    return control.find_controllers(inputs.stakes(), inputs.table("watchlist"))


def common_controllers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect related parties by finding the common controllers of each queried pair of companies."""
    inputs = InputTables(spark, data_dir)
    return control.common_controllers(inputs.stakes(), inputs.questions())


def minority_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-controlling stakes of each watchlist company's group, with the shortfall to control."""
    inputs = InputTables(spark, data_dir)
    return control.find_minority_positions(inputs.stakes(), inputs.table("watchlist"))


def control_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stakes that prove each positive control verdict."""
    inputs = InputTables(spark, data_dir)
    return evidence.control_evidence(inputs.stakes(), inputs.questions())


def critical_intermediaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intermediate companies that each queried control relation depends on."""
    inputs = InputTables(spark, data_dir)
    return evidence.critical_intermediaries(inputs.stakes(), inputs.questions())


def control_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which subsidiaries the watchlist companies still control under qualified-majority thresholds."""
    inputs = InputTables(spark, data_dir)
    return scenarios.control_by_threshold(inputs.stakes(), inputs.table("watchlist"))


def control_with_unknown_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify control as certain or possible, given the missing shares in the register."""
    inputs = InputTables(spark, data_dir)
    return scenarios.control_with_unknown_shares(
        inputs.table("holdings"), inputs.table("watchlist")
    )


def pact_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies jointly controlled by holders acting in concert."""
    inputs = InputTables(spark, data_dir)
    return scenarios.pact_control(inputs.stakes(), inputs.table("voting_pacts"))


def deal_control_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the control that the buyer would gain and the seller would lose in each proposed share sale."""
    inputs = InputTables(spark, data_dir)
    return deals.deal_control_effects(inputs.stakes(), inputs.table("proposed_deals"))
