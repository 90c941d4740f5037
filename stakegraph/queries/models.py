"""ML queries for ranking, imputation and clustering. Supervised models publish holdout metrics (``quality``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from stakegraph.learning import (
    control_screen,
    missing_holders,
    missing_shares,
    structures,
    unusual_groups,
)
from stakegraph.learning.training import TrainingResult
from stakegraph.plans.workspace import resolve_output_folder
from stakegraph.sources.inputs import InputTables
from stakegraph.sources.tables import publish_table

logger = logging.getLogger(__name__)


def learn_control_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model that ranks control questions by probability of control, using only direct stakes."""
    inputs = InputTables(spark, data_dir)
    return _report_predictions(
        control_screen.learn_control_screen(inputs.stakes(), inputs.questions()), output
    )


def learn_missing_shares(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute the register's missing shares from the known neighboring stakes."""
    return _report_predictions(
        missing_shares.learn_missing_shares(
            InputTables(spark, data_dir).table("holdings")
        ),
        output,
    )


def suggest_missing_holdings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest likely unreported holders of companies whose recorded shares sum to well below 100%."""
    inputs = InputTables(spark, data_dir)
    tables = map(inputs.table, ("holdings", "companies", "late_disclosures"))
    return _report_predictions(
        missing_holders.suggest_missing_holdings(*tables), output
    )


def cluster_ownership_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies by ownership structure, such as wholly owned, joint venture or widely held."""
    return structures.cluster_ownership_structures(
        InputTables(spark, data_dir).stakes()
    )


def score_unusual_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank corporate groups by anomaly score: deep hierarchies, control cycles, narrow majorities, many sites."""
    inputs = InputTables(spark, data_dir)
    return unusual_groups.score_unusual_groups(
        inputs.stakes(), inputs.table("companies")
    )


def _report_predictions(learned: TrainingResult, output: str | None) -> DataFrame:
    quality_df = publish_table(
        learned.quality,
        f"{resolve_output_folder(learned.quality.sparkSession, output)}/quality",
    )
    logger.info("held-out quality: %s", quality_df.first().asDict())
    return learned.predictions
