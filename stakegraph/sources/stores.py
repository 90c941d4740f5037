"""Incrementally maintained tables: stakes, updated by filings, and site rows, updated by deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakegraph.functions.lines import (
    QUARANTINE_SCHEMA,
    SITE_ROW_SCHEMA,
    parse_lines_for_storage,
    get_rejected_lines,
    get_valid_rows,
)
from stakegraph.operators.filings import (
    CHANGE_SCHEMA,
    PAIR_KEYS,
    get_latest_changes,
    stakes_to_changes,
    get_rejected_filings,
    filter_valid_filings,
)
from stakegraph.plans.joins import lookup_join
from stakegraph.plans.sized import Sized, save
from stakegraph.sources.tables import KeyedTable, PartitionReplacingTable


class StakeStore:
    """A merge-on-read table of the current stake for each (holder, company) pair.

    A merge writes only its own batch. Reads return the row with the latest effective time for each pair, and
    a sold stake is kept as a tombstone with a share of 0. A late or replayed filing therefore cannot overwrite
    a newer one or restore a sold stake, regardless of batch order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._changes = KeyedTable(
            spark,
            f"{path}/stakes",
            CHANGE_SCHEMA,
            PAIR_KEYS,
            order=["effective_at", "filing_id"],
            bucket_by=["src"],
        )
        self.quarantine = KeyedTable(
            spark,
            f"{path}/quarantine",
            f"{CHANGE_SCHEMA}, received_at timestamp, status string",
            ["filing_id"],
        )

    def open(self, stakes: DataFrame) -> None:
        """Initialize the store with ``stakes``, unless it is already initialized."""
        if self._changes.latest() is None:
            self._changes.replace(stakes_to_changes(stakes))

    def merge(self, filings: DataFrame, label: str = "") -> None:
        """Apply a batch of filings as inserts, updates and deletes, and quarantine the invalid filings."""
        self.quarantine.upsert(get_rejected_filings(filings), label)
        self._changes.upsert(get_latest_changes(filter_valid_filings(filings)), label)

    def read(self) -> DataFrame:
        """Return the stakes with a positive share, each with the ``filing_id`` that set it, if any."""
        return (
            self._changes.read()
            .where("share > 0")
            .select(*PAIR_KEYS, "share", "filing_id")
        )

    def held_by(self, holders: Sized) -> DataFrame:
        """Return the positive stakes of the ``src`` values in ``holders``, reading only the matching buckets."""
        return (
            self._changes.matching(holders)
            .where("share > 0")
            .select(*PAIR_KEYS, "share")
        )


class SiteStore:
    """A table of the most recently delivered rows for each site.

    Each delivery is one version that atomically overwrites its sites' partitions and leaves the others untouched.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.site_rows = PartitionReplacingTable(
            spark, f"{path}/site_rows", SITE_ROW_SCHEMA, partition_by=["site"]
        )
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", QUARANTINE_SCHEMA, ["site", "line"]
        )

    def open(self, site_rows: DataFrame) -> None:
        """Initialize the store with ``site_rows``, without validation, unless it is already initialized."""
        if self.site_rows.latest() is None:
            self.site_rows.replace(site_rows)

    def redeliver(self, lines: DataFrame, label: str = "") -> None:
        """Overwrite each site that has a valid line in this delivery, and the quarantine of every delivered site."""
        if label and self.site_rows.is_at(label):
            return
        parsed = save(parse_lines_for_storage(lines))
        self.quarantine.sync(
            save(parsed.distinct("site").df, parsed),
            get_rejected_lines(parsed.df),
            label,
        )
        self.site_rows.append(get_valid_rows(parsed.df), label)
        parsed.discard()

    def read(self) -> DataFrame:
        """Return all rows, with a ``replaced`` flag for the sites that the latest delivery overwrote."""
        latest_delivery = self.site_rows.rows(self.site_rows.versions()[1:][-1:])
        replaced_sites = save(
            latest_delivery.selectExpr("site", "true AS replaced").distinct()
        )
        return lookup_join(
            self.site_rows.read(), replaced_sites, ["site"], "left"
        ).fillna(False, ["replaced"])
