"""Queries on typed site rows: boundary labels, per-site reduction, graph merging and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakegraph.functions.lines import format_lines
from stakegraph.jobs.exports import export_graphs
from stakegraph.jobs.merged_graph import audit_merged_reduction, decide_with_stop_test
from stakegraph.operators import audits, marks, placement, reduction, sites
from stakegraph.plans.workspace import resolve_output_folder
from stakegraph.sources.inputs import InputTables
from stakegraph.sources.site_files import write_site_files
from stakegraph.sources.tables import publish_table


def split_by_site(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the central register into site rows and write them to ``site_files``, the main job's input."""
    inputs = InputTables(spark, data_dir)
    site_rows = sites.split_by_site(inputs.table("holdings"), inputs.table("companies"))
    write_site_files(
        format_lines(site_rows), f"{resolve_output_folder(spark, output)}/site_files"
    )
    return site_rows


def boundary_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each site's companies as boundary or interior."""
    return sites.boundary_companies(InputTables(spark, data_dir).table("site_rows"))


def merged_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct companies across all sites, with one label per company."""
    return sites.merged_companies(InputTables(spark, data_dir).table("site_rows"))


def site_mark_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies by site and mark to show how much a reduction can remove."""
    return marks.summarize_marks(
        marks.classify_companies(*_load_site_graphs(spark, data_dir), sites.SITE_KEYS),
        sites.SITE_KEYS,
    )


def reduce_sites(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reduce each site's graph independently and publish the result to ``reduced_sites``.

    ``I`` rows without a matching ``V`` row are reported in ``missing_twins``.
    """
    output = resolve_output_folder(spark, output)
    lot_audit = audits.audit_cross_site_lots(
        InputTables(spark, data_dir).table("site_rows")
    )
    publish_table(lot_audit.where("i_rows > v_rows"), f"{output}/missing_twins")
    reduced = reduction.reduce_graph(
        *_load_site_graphs(spark, data_dir), sites.SITE_KEYS
    )
    return publish_table(reduced, f"{output}/reduced_sites", sites.SITE_KEYS)


def contract_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract majority-held companies into their holders within each site, without pruning."""
    return reduction.contract(*_load_site_graphs(spark, data_dir), sites.SITE_KEYS)


def site_reduction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each site's graph after every reduction step."""
    return reduction.reduction_counts(
        *_load_site_graphs(spark, data_dir), sites.SITE_KEYS
    )


def site_reduction_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies removed at each step of each site's reduction."""
    return reduction.reduction_trace(
        *_load_site_graphs(spark, data_dir), sites.SITE_KEYS
    )


def export_site_graphs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each site's marked graph to ``site_graphs`` as a separate GEXF document and return the lines."""
    return export_graphs(
        *_load_site_graphs(spark, data_dir),
        f"{resolve_output_folder(spark, output)}/site_graphs",
        sites.SITE_KEYS,
    )


def merge_reduced_sites(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the reduced site graphs into the single graph used to determine control and publish it to ``merged``."""
    reduced = reduction.reduce_graph(
        *_load_site_graphs(spark, data_dir), sites.SITE_KEYS
    )
    return publish_table(
        sites.merge_sites(reduced), f"{resolve_output_folder(spark, output)}/merged"
    )


def controls_across_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the control questions from the site rows by reducing each site and evaluating the merged graph."""
    inputs = InputTables(spark, data_dir)
    return sites.controls_across_sites(inputs.table("site_rows"), inputs.questions())


def early_stop_verdict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reduce the merged graph until its direct stakes determine control for the default pair.

    Publish the result to ``verdict`` and return the reduction steps.
    """
    return decide_with_stop_test(
        InputTables(spark, data_dir).table("site_rows"),
        resolve_output_folder(spark, output),
    )


def merged_reduction_trace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the companies removed at each step of the merged graph's reduction, with and without pruning."""
    return audit_merged_reduction(
        InputTables(spark, data_dir).table("site_rows"),
        resolve_output_folder(spark, output),
    )


def cross_site_twin_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-site lots reported inconsistently by the holder's site and the held company's site."""
    return audits.audit_cross_site_lots(InputTables(spark, data_dir).table("site_rows"))


def site_placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose site or kind is inconsistent with their companies' registered sites."""
    inputs = InputTables(spark, data_dir)
    return audits.audit_site_placement(
        inputs.table("site_rows"), inputs.table("companies")
    )


def reconcile_sites_with_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile site stakes with the central register and flag differences that change majority ownership."""
    inputs = InputTables(spark, data_dir)
    return audits.reconcile_with_register(
        inputs.table("holdings"), inputs.table("site_rows")
    )


def reassign_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a balanced assignment of companies to sites that keeps the number of boundary companies low."""
    inputs = InputTables(spark, data_dir)
    return placement.reassign_sites(
        inputs.stakes(), inputs.table("companies"), inputs.table("sites")
    )


def _load_site_graphs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = InputTables(spark, data_dir)
    site_rows = inputs.table("site_rows")
    return sites.aggregate_site_stakes(site_rows), sites.get_protected_by_site(
        site_rows, inputs.table("watchlist")
    )
