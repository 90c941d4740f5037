"""Export ownership graphs and their company classifications as GEXF documents and text reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stakegraph.operators.marks import classify_companies
from stakegraph.operators.reduction import build_pruning_history
from stakegraph.plans.sized import FrameLike, save, ensure_saved
from stakegraph.sources.documents import (
    GEXF_LAYOUT,
    GEXF_LINE_SQL,
    REPORT_LAYOUT,
    build_gexf_elements,
    build_gexf_lines,
    build_report_lines,
    write_document,
)


def export_graphs(
    stakes: FrameLike,
    protected: DataFrame | None,
    path: str,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Publish one GEXF document per graph, and return their node and edge lines."""
    stakes = ensure_saved(stakes)
    classifications = save(classify_companies(stakes.df, protected, group_keys), stakes)
    lines_df = build_gexf_lines(stakes.df, classifications.df, group_keys)
    write_document(
        lines_df,
        GEXF_LAYOUT,
        path,
        documents=classifications.distinct(*group_keys).df if group_keys else None,
    )
    return lines_df


def export_report(
    stakes: FrameLike, protected: DataFrame | None, path: str
) -> DataFrame:
    """Publish a text report of the stakes and company classifications, and return its lines without the headings."""
    stakes = ensure_saved(stakes)
    lines_df = build_report_lines(
        stakes.df, save(classify_companies(stakes.df, protected), stakes).df
    )
    write_document(lines_df, REPORT_LAYOUT, path)
    return lines_df


def export_pruning(
    stakes: FrameLike, protected: DataFrame | None, path: str
) -> DataFrame:
    """Publish a GEXF snapshot of the graph before pruning and after each pass, and return the stakes of each snapshot."""
    history_df, classifications_df, num_passes = build_pruning_history(
        stakes, protected
    )
    # List the rounds explicitly so the last pass gets a document even if it leaves an empty graph.
    rounds_df = history_df.sparkSession.range(
        num_passes + 1, numPartitions=1
    ).selectExpr("int(id) AS round")
    write_document(
        build_gexf_elements(history_df, classifications_df, by=["round"]),
        GEXF_LAYOUT,
        path,
        rounds_df,
        GEXF_LINE_SQL,
    )
    return history_df
