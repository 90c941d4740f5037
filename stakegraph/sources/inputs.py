"""Input table schemas and readers. Each table is a ``NAME.parquet`` file or folder in the data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stakegraph.functions.grouping import content_hash
from stakegraph.functions.lines import SITE_ROW_SCHEMA
from stakegraph.functions.shares import LOT_SCHEMA, SHARE_TYPE
from stakegraph.operators.stakes import consolidate_by_company
from stakegraph.plans.workspace import new_folder_path
from stakegraph.sources.files import STREAM_OPTIONS, literal_path
from stakegraph.sources.site_files import write_site_files

SCHEMAS = {
    "holdings": LOT_SCHEMA,
    "site_lines": "site string, line string",
    "site_rows": SITE_ROW_SCHEMA,
    "companies": "id bigint, site string, company_name string, assets decimal(18,2)",
    "sites": "site string, office string",
    "control_questions": "question_id bigint, source bigint, target bigint, asked_at timestamp",
    "watchlist": "id bigint",
    "stake_filings": f"filing_id bigint, {LOT_SCHEMA}, effective_at timestamp, received_at timestamp",
    "voting_pacts": "pact_id bigint, member_id bigint",
    "proposed_deals": f"deal_id bigint, buyer bigint, seller bigint, company bigint, share {SHARE_TYPE}",
    "late_disclosures": f"disclosure_id bigint, {LOT_SCHEMA}",
}


@dataclass(frozen=True)
class InputTables:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{literal_path(self.folder)}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream that picks up newly added files."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(**STREAM_OPTIONS)
        # A file stream requires a folder or a glob. Using a glob also supports single-file tables.
        return reader.parquet(f"{literal_path(self.folder)}/{{{name}.parquet}}")

    def stakes(self) -> DataFrame:
        """Return the stakes of the central register."""
        return consolidate_by_company(self.table("holdings"))

    def questions(self) -> DataFrame:
        """Return the control questions without the ``asked_at`` column."""
        return self.table("control_questions").drop("asked_at")

    def site_folder(self, output: str | None = None) -> str:
        """Write the archived ``site_lines`` delivery verbatim to a folder of site files, and return that folder.

        If ``output`` is given, the write is skipped when the content is unchanged, so that a job there can resume.
        """
        lines = self.table("site_lines")
        if output is None:
            return write_site_files(lines, new_folder_path(self.spark, "delivery"))
        return write_site_files(
            lines, f"{output}/delivery", lines.selectExpr(content_hash()).first()[0]
        )
