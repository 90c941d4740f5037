"""Text exports of the marked graph: GEXF for graph viewers and a human-readable report.

A document is written in parallel as sorted part files. Concatenating them in name order gives the full document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegraph.functions.shares import format_share
from stakegraph.sources.outputs import Output


@dataclass(frozen=True)
class DocumentLayout:
    """A document template: the header lines of each section, in order, and the footer lines."""

    openings: Mapping[str, Sequence[str]]
    ending: Sequence[str] = ()


# GEXF 1.2 template for a static, directed graph.
GEXF_LAYOUT = DocumentLayout(
    openings={
        "node": [
            '<?xml version="1.0" encoding="UTF-8"?>',
            '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">',
            '  <graph mode="static" defaultedgetype="directed">',
            "    <nodes>",
        ],
        "edge": ["    </nodes>", "    <edges>"],
    },
    ending=["    </edges>", "  </graph>", "</gexf>"],
)
GEXF_LINE_SQL = f"""
    if(section = 'node',
       concat('      <node id="', src, '" label="', mark, '" />'),
       concat('      <edge source="', src, '" target="', dst, '" label="', {format_share('share')}, '" />'))"""
# Section headers of the report.
REPORT_LAYOUT = DocumentLayout(
    openings={"Edges": ["Edges:"], "Vertices": ["Vertices:"]}
)


def build_gexf_lines(
    stakes: DataFrame, marks: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one GEXF line per company, labeled with its mark, and one per stake, labeled with its share."""
    return build_gexf_elements(stakes, marks, by).selectExpr(
        *by, "section", "src", "dst", f"{GEXF_LINE_SQL} AS line"
    )


def build_gexf_elements(
    stakes: DataFrame, marks: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return unformatted node and edge rows. Formatting them with ``GEXF_LINE_SQL`` makes them several times larger."""
    nodes = marks.selectExpr(*by, "'node' AS section", "id AS src", "mark")
    return nodes.unionByName(
        stakes.selectExpr(*by, "'edge' AS section", "src", "dst", "share"), True
    )


def build_report_lines(stakes: DataFrame, marks: DataFrame) -> DataFrame:
    """Return one report line per stake, e.g. ``1 owns 0.6 of 2``, and one per company, e.g. ``(2,D)``."""
    stake_sql = rf"concat('\t', src, ' owns ', {format_share('share')}, ' of ', dst)"
    company_sql = r"concat('\t(', id, ',', mark, ')')"
    return _build_stake_lines(stakes, (), "Edges", stake_sql).union(
        _build_company_lines(marks, (), "Vertices", company_sql)
    )


def write_document(
    lines: DataFrame,
    layout: DocumentLayout,
    path: str,
    documents: DataFrame | None = None,
    line_sql: str = "line",
) -> str:
    """Publish ``lines`` with the headers and footer of ``layout``, and return the folder of part files.

    If ``documents`` is given, the output is partitioned by its columns, with one document per row.
    ``line_sql`` is the SQL expression that formats a line. It runs after the sort, so its result is never shuffled.
    """
    spark = lines.sparkSession
    by = documents.columns if documents is not None else []
    blocks = [
        "\n".join(block)
        for block in (*layout.openings.values(), layout.ending)
        if block
    ]
    template = (spark.range(1) if documents is None else documents).select(
        *by, F.posexplode(F.lit(blocks))
    )
    position = F.array_position(F.lit(list(layout.openings)), F.col("section"))
    body = lines.withColumn("position", 2 * position - 1)
    combined = body.unionByName(
        template.selectExpr(*by, "2 * pos AS position", "col AS block"),
        allowMissingColumns=True,
    )
    formatted = combined.orderBy(*by, "position", "src", "dst").selectExpr(
        *by, f"coalesce(block, {line_sql}) AS line"
    )
    return Output(spark, path).publish(formatted.write.partitionBy(*by).text).path


def _build_company_lines(
    marks: DataFrame, by: Sequence[str], section: str, line_sql: str
) -> DataFrame:
    return marks.selectExpr(
        *by,
        f"'{section}' AS section",
        "id AS src",
        "bigint(NULL) AS dst",
        f"{line_sql} AS line",
    )


def _build_stake_lines(
    stakes: DataFrame, by: Sequence[str], section: str, line_sql: str
) -> DataFrame:
    return stakes.selectExpr(
        *by, f"'{section}' AS section", "src", "dst", f"{line_sql} AS line"
    )
