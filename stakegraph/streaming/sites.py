"""Streaming jobs that ingest and reconcile site reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakegraph.functions.grouping import summarize
from stakegraph.functions.lines import (
    QUARANTINE_SCHEMA,
    SITE_ROW_SCHEMA,
    parse_lines_for_storage,
    get_rejected_lines,
    get_valid_rows,
)
from stakegraph.functions.shares import LOT_SCHEMA
from stakegraph.operators.audits import count_cross_site_reports
from stakegraph.plans.sized import save
from stakegraph.sources.site_files import SiteInbox
from stakegraph.sources.tables import Journal, KeyedTable
from stakegraph.streaming.job import StreamJob

INBOX_POLL_SECONDS = 30


class SiteIngest(StreamJob):
    """Parses a stream of site lines, appending valid rows to a typed table and quarantining the rest."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(output)
        self.site_rows = Journal(
            spark, f"{output}/site_rows", SITE_ROW_SCHEMA, partition_by=["site"]
        )
        self.quarantine = Journal(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)
        self._copies = f"{output}/copies"

    def ingest(self, input_dir: str, interval: str | None = None) -> None:
        """Ingest new site files from ``input_dir``. If ``interval`` is set, keep polling for more."""
        inbox = SiteInbox(self.site_rows.spark, input_dir, self._copies)
        if interval is None:
            self.catch_up(inbox.lines())
            return
        query = self.start(inbox.lines(), interval)
        try:
            while not query.awaitTermination(INBOX_POLL_SECONDS):
                inbox.take_in()
        finally:
            query.stop()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_lines_for_storage(stream)

    def update(self, batch: DataFrame, label: str) -> None:
        parsed_df = save(batch).df
        self.site_rows.append(get_valid_rows(parsed_df), label)
        self.quarantine.append(get_rejected_lines(parsed_df), label)

    def summary(self) -> DataFrame:
        """Return the line count and total share per site and kind. Invalid lines have the kind ``rejected``."""
        valid_df = self.site_rows.read().selectExpr(
            "site", "kind", "1L AS copies", "share"
        )
        lines_df = valid_df.union(
            self.quarantine.read().selectExpr("site", "'rejected'", "copies", "NULL")
        )
        return summarize(
            lines_df,
            ["site", "kind"],
            line_count="sum(copies)",
            total_share="sum(share)",
        )


class CrossSiteLotMatching(StreamJob):
    """Confirms cross-site lots by matching their ``V`` and ``I`` rows as they arrive.

    Identical rows are interchangeable, so two running counts per lot replace a stream-stream join.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(output)
        schema = f"{LOT_SCHEMA}, confirmed bigint, waiting_v bigint, waiting_i bigint"
        self.lots = KeyedTable(spark, f"{output}/lots", schema, ["src", "dst", "share"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        counts_df = count_cross_site_reports(stream).selectExpr(
            "*", "least(v_rows, i_rows) AS confirmed"
        )
        return counts_df.selectExpr(
            "*", "v_rows - confirmed AS waiting_v", "i_rows - confirmed AS waiting_i"
        )

    def update(self, batch: DataFrame, label: str) -> None:
        # The state store only advances when the batch is consumed, so materialize it even on a replay.
        self.lots.upsert(save(batch).df, label)
