"""Incrementally update the main job's stored results when sites redeliver their files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import LOT_SCHEMA
from stakegraph.jobs.site_index import SiteIndex, collect_site_names
from stakegraph.operators.control import control_pairs
from stakegraph.operators.reduction import reduce_graph
from stakegraph.operators.sites import SITE_KEYS, merge_sites, get_queried_companies
from stakegraph.plans.sized import Sized, save
from stakegraph.plans.workspace import scratch
from stakegraph.sources.site_files import compute_delivery_fingerprint, read_site_lines
from stakegraph.sources.stores import SiteStore
from stakegraph.sources.tables import KeyedTable, Table

VERDICT_SCHEMA = "question_id bigint, source bigint, target bigint, controls boolean"
OPENING = "opening"

logger = logging.getLogger(__name__)


class VerdictStore:
    """Stores the site rows, their ``reduced_sites`` and the ``verdicts`` for a fixed table of questions.

    ``changes`` logs every verdict that a delivery has flipped. Writes are idempotent per delivery fingerprint,
    so an interrupted refresh can be retried without logging duplicate changes. The ``index`` lets a refresh
    read raw rows only for the sites that a delivery replaces or whose boundary companies it changes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.sites = SiteStore(spark, path)
        self.index = SiteIndex(self.sites.site_rows, path)
        self.reduced_sites = KeyedTable(
            spark,
            f"{path}/reduced_sites",
            f"site string, {LOT_SCHEMA}",
            ["site", "src", "dst"],
            bucket_by=SITE_KEYS,
        )
        # Checksum of the inputs to each site's stored reduction, used to detect stale sites.
        self._signatures = Table(
            spark, f"{path}/signatures", "site string, signature string"
        )
        self.verdicts = Table(
            spark, f"{path}/verdicts", f"{VERDICT_SCHEMA}, changed boolean"
        )
        self.changes = Table(
            spark, f"{path}/changes", f"{VERDICT_SCHEMA}, delivery string"
        )

    def open(self, site_rows: DataFrame, questions: DataFrame) -> None:
        """Load the initial site rows and compute their verdicts, unless the store is already initialized."""
        if self.verdicts.latest() is None:
            with scratch():
                self.sites.open(site_rows)
                verdicts_df = self._answer(
                    questions.select("question_id", "source", "target")
                )
                self.verdicts.replace(
                    verdicts_df.selectExpr(
                        "*", "if(controls IS NULL, NULL, false) AS changed"
                    ),
                    OPENING,
                )

    def refresh(self, folder: str) -> DataFrame:
        """Ingest a folder of redelivered site files, and return the verdicts with a ``changed`` flag."""
        if self.verdicts.latest() is None:
            raise FileNotFoundError(
                f"there are no verdicts at {self.verdicts.path} yet; open the store first"
            )
        fingerprint = compute_delivery_fingerprint(self._spark, folder)
        if not self.verdicts.is_at(fingerprint):
            self._report_changes()
            with scratch():
                self.sites.redeliver(read_site_lines(self._spark, folder), fingerprint)
                verdicts_df = self._answer(
                    self.verdicts.read()
                    .withColumnRenamed("controls", "before")
                    .drop("changed")
                )
                self.verdicts.replace(
                    verdicts_df.selectExpr("*", "controls <> before AS changed"),
                    fingerprint,
                )
        self._report_changes()
        return self.verdicts.read()

    def _report_changes(self) -> None:
        fingerprint = self.verdicts.latest().label
        if fingerprint != OPENING:
            changed_df = self.verdicts.read().where("changed")
            self.changes.append(
                changed_df.selectExpr("*", f"'{fingerprint}' AS delivery"), fingerprint
            )

    def _answer(self, questions: DataFrame) -> DataFrame:
        if dirty_sites := self.index.catch_up():
            self._reduce_stale(dirty_sites, get_queried_companies(questions))
            self.index.clear_suspects()
        return control_pairs(merge_sites(self.reduced_sites.read()), questions)

    def _reduce_stale(
        self, dirty_sites: list[str], queried_companies: DataFrame
    ) -> None:
        """Recompute the reduction of each dirty site whose stakes or protected companies have changed."""
        site_graphs = self.index.layout(dirty_sites)
        is_dirty = F.col("site").isin(dirty_sites)
        protected = save(
            site_graphs.protected(
                queried_companies, self.index.elsewhere(dirty_sites)
            ).df,
            site_graphs.companies,
        )
        current_signatures = _signatures(site_graphs.stakes, protected)
        stored_signatures = self._signatures.read()
        signature_counts = summarize(
            stored_signatures.where(is_dirty).union(current_signatures.df),
            ["site", "signature"],
            copies="count(*)",
        )
        stale_sites = save(
            signature_counts.where("copies = 1").select("site").distinct(),
            current_signatures,
        )
        logger.info(
            "reducing %d of the %d sites that may have changed",
            stale_sites.rows,
            len(dirty_sites),
        )
        if stale_sites.rows:
            is_stale = F.col("site").isin(collect_site_names(stale_sites.df))
            # Invalidate the signatures first, so a crash cannot leave one attached to a reduction being replaced.
            self._signatures.replace(
                stored_signatures.where(~is_stale).union(
                    stale_sites.df.selectExpr("site", "'' AS signature")
                )
            )
            self.reduced_sites.sync(
                stale_sites,
                reduce_graph(
                    site_graphs.stakes.where(is_stale), protected.df, SITE_KEYS
                ),
            )
            self._signatures.replace(
                stored_signatures.where(~is_dirty).union(current_signatures.df)
            )


def _signatures(stakes: Sized, protected: Sized) -> Sized:
    inputs_df = stakes.df.unionByName(protected.df, allowMissingColumns=True)
    # XOR is safe because the rows are unique; duplicate hashes would cancel out.
    signature_expr = "concat_ws(' ', count(*), hex(bit_xor(xxhash64(id IS NULL, src, dst, share, id))))"
    return save(summarize(inputs_df, SITE_KEYS, signature=signature_expr), protected)
