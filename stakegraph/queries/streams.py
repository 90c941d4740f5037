"""Streaming jobs that process all available input and then stop. Rerunning with the same ``output`` resumes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakegraph.plans.workspace import resolve_output_folder
from stakegraph.sources.inputs import InputTables
from stakegraph.streaming.filings import (
    ControlledCompanies,
    FilingActivity,
    MajorityAlerts,
)
from stakegraph.streaming.register import CompanyMarks, ControlAnswers
from stakegraph.streaming.sites import SiteIngest, CrossSiteLotMatching


def stream_site_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest site lines as they arrive, appending typed lots and quarantining invalid lines exactly once."""
    job = SiteIngest(spark, resolve_output_folder(spark, output))
    job.catch_up(InputTables(spark, data_dir).stream("site_lines"))
    return job.summary()


def stream_twin_matching(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match cross-site lots as the two sites' reports arrive, and track those still unmatched."""
    job = CrossSiteLotMatching(spark, resolve_output_folder(spark, output))
    job.catch_up(InputTables(spark, data_dir).stream("site_rows"))
    return job.lots.read()


def stream_company_marks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each company's mark as lots arrive."""
    inputs = InputTables(spark, data_dir)
    job = CompanyMarks(inputs.table("watchlist"), resolve_output_folder(spark, output))
    job.catch_up(inputs.stream("holdings"))
    return job.marks.read().select("id", "mark", "in_share")


def stream_control_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Answer control questions as they arrive, against the static register."""
    inputs = InputTables(spark, data_dir)
    job = ControlAnswers(inputs.stakes(), resolve_output_folder(spark, output))
    job.catch_up(inputs.stream("control_questions"))
    return job.verdicts.read()


def stream_majority_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert whenever a filing moves a holder's direct stake across the 50% threshold."""
    inputs = InputTables(spark, data_dir)
    job = MajorityAlerts(inputs.stakes(), resolve_output_folder(spark, output))
    job.catch_up(inputs.stream("stake_filings"))
    return job.alerts.read()


def stream_controlled_companies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the companies controlled by each watchlist company as filings arrive."""
    inputs = InputTables(spark, data_dir)
    job = ControlledCompanies(
        inputs.stakes(), inputs.table("watchlist"), resolve_output_folder(spark, output)
    )
    job.catch_up(inputs.stream("stake_filings"))
    return job.control.read()


def stream_filing_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate filing activity by day and site, including the number of late-arriving filings."""
    inputs = InputTables(spark, data_dir)
    job = FilingActivity(
        inputs.table("companies"), resolve_output_folder(spark, output)
    )
    job.catch_up(inputs.stream("stake_filings"))
    return job.counts.read()
