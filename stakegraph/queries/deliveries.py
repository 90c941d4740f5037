"""Queries on a delivery of raw site files, archived in the data folder as the ``site_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakegraph.functions.lines import parse_lines, get_rejected_lines
from stakegraph.jobs.redelivery import VerdictStore
from stakegraph.jobs.site_folder import SiteFolderJob
from stakegraph.operators import audits
from stakegraph.operators.sites import SITE_KEYS
from stakegraph.plans.workspace import resolve_output_folder
from stakegraph.sources.inputs import InputTables
from stakegraph.sources.site_files import read_site_rows
from stakegraph.sources.stores import SiteStore
from stakegraph.sources.tables import publish_table


def read_site_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the site files into a typed table of lots, partitioned by site (``site_rows``)."""
    site_rows_df = read_site_rows(spark, InputTables(spark, data_dir).site_folder())
    return publish_table(
        site_rows_df, f"{resolve_output_folder(spark, output)}/site_rows", SITE_KEYS
    )


def quarantine_site_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish malformed lines with a rejection reason (``quarantine``), so that each site can correct them."""
    rejected_df = get_rejected_lines(
        parse_lines(InputTables(spark, data_dir).table("site_lines"))
    )
    return publish_table(
        rejected_df, f"{resolve_output_folder(spark, output)}/quarantine"
    )


def site_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the delivery before a run: which sites reported, and how many of their lines are valid."""
    inputs = InputTables(spark, data_dir)
    return audits.build_delivery_report(
        parse_lines(inputs.table("site_lines")), inputs.table("sites")
    )


def replace_redelivered_sites(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the stored ``site_rows`` of each redelivered site, leaving the other sites unchanged."""
    inputs = InputTables(spark, data_dir)
    store = SiteStore(spark, resolve_output_folder(spark, output))
    store.open(inputs.table("site_rows"))
    store.redeliver(inputs.table("site_lines"))
    return store.read()


def site_folder_verdict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job on the site files for the default pair: reduce each site, merge and evaluate control."""
    return SiteFolderJob(
        spark,
        InputTables(spark, data_dir).site_folder(output),
        resolve_output_folder(spark, output),
    ).decide()


def site_folder_batch_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job on the site files for all control questions."""
    inputs = InputTables(spark, data_dir)
    return SiteFolderJob(
        spark, inputs.site_folder(output), resolve_output_folder(spark, output)
    ).answer(inputs.questions())


def refresh_verdicts_on_redelivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply a delivery to the stored results, recomputing only the affected sites, and flag changed verdicts."""
    inputs = InputTables(spark, data_dir)
    store = VerdictStore(spark, resolve_output_folder(spark, output))
    store.open(inputs.table("site_rows"), inputs.questions())
    return store.refresh(inputs.site_folder(output))
