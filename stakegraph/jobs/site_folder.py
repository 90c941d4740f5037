"""Main batch job: compute control verdicts from a folder of site files.

It publishes the tables ``site_rows``, ``quarantine``, ``reduced_sites`` and ``verdicts`` in its output folder.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stakegraph.functions.grouping import content_hash
from stakegraph.functions.lines import (
    QUARANTINE_SCHEMA,
    SITE_ROW_SCHEMA,
    parse_lines_for_storage,
    get_rejected_lines,
    get_valid_rows,
)
from stakegraph.functions.shares import LOT_SCHEMA
from stakegraph.jobs.exports import export_graphs
from stakegraph.jobs.merged_graph import audit_merged_reduction, decide_with_stop_test
from stakegraph.operators.control import (
    DEFAULT_SOURCE,
    DEFAULT_TARGET,
    control_pairs,
    create_pair_df,
)
from stakegraph.operators.reduction import get_phases, reduction_counts, reduction_trace
from stakegraph.operators.sites import (
    SITE_KEYS,
    SiteGraphs,
    merge_sites,
    get_queried_companies,
    reduce_for_merge,
)
from stakegraph.plans.sized import save, union_all
from stakegraph.plans.workspace import scratch
from stakegraph.sources.site_files import compute_delivery_fingerprint, read_site_lines
from stakegraph.sources.tables import Table, publish_table

logger = logging.getLogger(__name__)


class SiteFolderJob:
    """Validates a delivery, reduces each site, merges the sites and computes control on the merged graph.

    Every table is labelled with a fingerprint of its input. A restart skips tables that are up to date
    and recomputes those whose input files or questions have changed.
    """

    def __init__(self, spark: SparkSession, folder: str, output: str) -> None:
        self._spark = spark
        self._folder = folder
        self._output = output
        self.site_rows = Table(spark, f"{output}/site_rows", SITE_ROW_SCHEMA)
        self.quarantine = Table(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)
        self.reduced_sites = Table(
            spark, f"{output}/reduced_sites", f"site string, {LOT_SCHEMA}"
        )

    def answer(self, questions: DataFrame, skip_pruning: bool = False) -> DataFrame:
        """Add ``controls`` to each ``source`` and ``target`` pair in ``questions``, then publish and return the result."""
        delivery_fingerprint = self._load()
        questions_hash = questions.selectExpr(content_hash()).first()[0]
        run_fingerprint = hashlib.sha256(
            repr((delivery_fingerprint, questions_hash, skip_pruning)).encode()
        ).hexdigest()[:16]
        if not self.reduced_sites.is_at(run_fingerprint):
            with scratch():
                reduced_df = reduce_for_merge(
                    self.site_rows.read(),
                    get_queried_companies(questions),
                    skip_pruning,
                )
                self.reduced_sites.replace(reduced_df, run_fingerprint)

        schema = StructType(list(questions.schema)).add("controls", "boolean")
        verdicts_table = Table(self._spark, f"{self._output}/verdicts", schema)
        if not verdicts_table.is_at(run_fingerprint):
            with scratch():
                verdicts_table.replace(
                    control_pairs(merge_sites(self.reduced_sites.read()), questions),
                    run_fingerprint,
                )
        return verdicts_table.read()

    def decide(
        self,
        source: int = DEFAULT_SOURCE,
        target: int = DEFAULT_TARGET,
        skip_pruning: bool = False,
    ) -> DataFrame:
        """Return one row with whether ``source`` controls ``target``, and the valid and rejected line counts."""
        verdict_df = self.answer(
            create_pair_df(self._spark, source, target), skip_pruning
        )
        metric_dfs = (
            verdict_df.selectExpr("controls", "0L AS valid", "0L AS rejected"),
            self.site_rows.read().selectExpr(
                "false AS controls", "1L AS valid", "0L AS rejected"
            ),
            self.quarantine.read().selectExpr(
                "false AS controls", "0L AS valid", "copies AS rejected"
            ),
        )
        has_control, valid_count, rejected_count = (
            union_all(metric_dfs)
            .selectExpr("any(controls)", "sum(valid)", "sum(rejected)")
            .first()
        )
        logger.info(
            "%d %s %d",
            source,
            "controls" if has_control else "does not control",
            target,
        )
        return verdict_df.selectExpr(
            "*",
            f"{valid_count}L AS valid_lines",
            f"{rejected_count}L AS rejected_lines",
        )

    def decide_stepwise(
        self,
        source: int = DEFAULT_SOURCE,
        target: int = DEFAULT_TARGET,
        skip_pruning: bool = False,
    ) -> DataFrame:
        """Reduce the merged graph until its direct stakes determine control, and return one row per step."""
        self._load()
        return decide_with_stop_test(
            self.site_rows.read(), self._output, source, target, skip_pruning
        )

    def inspect(
        self,
        source: int = DEFAULT_SOURCE,
        target: int = DEFAULT_TARGET,
        skip_pruning: bool = False,
    ) -> DataFrame:
        """Publish diagnostics that explain the verdict, and return the per-site reduction counts.

        The outputs are each site's classified graph, the ``trace`` and ``counts`` of its reduction, and the
        ``merged_trace``, ``merged_counts`` and remaining ``merged_stakes`` of the merged graph.
        """
        self._load()
        site_rows = self.site_rows.read()
        phases = get_phases(skip_pruning)
        site_graphs = SiteGraphs(site_rows)
        queried_companies = get_queried_companies(
            create_pair_df(self._spark, source, target)
        )
        stakes = site_graphs.stakes
        protected = save(site_graphs.protected(queried_companies).df).df
        export_graphs(stakes, protected, f"{self._output}/site_graphs", SITE_KEYS)
        audit_merged_reduction(
            site_rows, self._output, source, target, pruning=[not skip_pruning]
        )
        publish_table(
            reduction_trace(stakes, protected, SITE_KEYS, phases=phases),
            f"{self._output}/trace",
        )
        return publish_table(
            reduction_counts(stakes, protected, SITE_KEYS, phases=phases),
            f"{self._output}/counts",
        )

    def _load(self) -> str:
        """Parse the delivery once, store valid rows, quarantine invalid lines, and return the delivery fingerprint."""
        fingerprint = compute_delivery_fingerprint(self._spark, self._folder)
        if not (
            self.site_rows.is_at(fingerprint) and self.quarantine.is_at(fingerprint)
        ):
            parsed = save(
                parse_lines_for_storage(read_site_lines(self._spark, self._folder))
            )
            self.site_rows.replace(get_valid_rows(parsed.df), fingerprint)
            self.quarantine.replace(get_rejected_lines(parsed.df), fingerprint)
            parsed.discard()
        return fingerprint
