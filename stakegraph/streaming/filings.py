"""Streaming jobs over filings. Each filing sets a pair's total stake as of its ``effective_at``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import SHARE_TYPE
from stakegraph.functions.times import MICROS_PER_HOUR, utc_date
from stakegraph.operators.filings import (
    CHANGE_SCHEMA,
    PAIR_KEYS,
    find_majority_crossings,
    stakes_to_changes,
    filter_valid_filings,
)
from stakegraph.operators.growth import expand_groups, seed_controller_groups
from stakegraph.operators.sites import UNASSIGNED
from stakegraph.plans.frontier import StoredLinks
from stakegraph.plans.joins import lookup_join
from stakegraph.plans.sized import Sized, save
from stakegraph.sources.stores import StakeStore
from stakegraph.sources.tables import KeyedTable, Table
from stakegraph.streaming.job import StreamJob


class MajorityAlerts(StreamJob):
    """Maintains one alert per filing that moves a direct stake across the 50% threshold.

    A late filing changes the previous share seen by subsequent filings. Each batch therefore replays the
    stored history of the affected pairs, and inserts, updates or deletes their alerts.
    """

    def __init__(self, opening_stakes: DataFrame, output: str) -> None:
        super().__init__(output)
        spark = opening_stakes.sparkSession
        self._history = Table(
            spark, f"{output}/history", CHANGE_SCHEMA, bucket_by=PAIR_KEYS
        )
        share_fields = f"old_share {SHARE_TYPE}, new_share {SHARE_TYPE}"
        schema = f"filing_id bigint, src bigint, dst bigint, effective_at timestamp, {share_fields}, effect string"
        self.alerts = KeyedTable(
            spark, f"{output}/alerts", schema, ["filing_id"], bucket_by=PAIR_KEYS
        )
        if self._history.latest() is None:
            self._history.replace(stakes_to_changes(opening_stakes))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_filings(stream)

    def update(self, batch: DataFrame, label: str) -> None:
        if not self.alerts.is_at(label):
            appended_df = self._history.rows([self._history.append(batch, label)])
            affected_pairs = save(appended_df.select(*PAIR_KEYS).distinct())
            self.alerts.sync(
                affected_pairs,
                find_majority_crossings(self._history.matching(affected_pairs)),
                label,
            )
        self._history.compact_if_due()


class ControlledCompanies(StreamJob):
    """Maintains the table of companies controlled by each of the ``controllers``.

    A batch recomputes only the groups in which a member has filed, and reads only their members' stakes. Each
    group is expanded again from its controller, so cross-holdings cannot keep former members in the group.
    """

    KEY = ("controller", "company")

    def __init__(
        self, opening_stakes: DataFrame, controllers: DataFrame, output: str
    ) -> None:
        super().__init__(output)
        spark = opening_stakes.sparkSession
        self._seeds = seed_controller_groups(controllers)
        self.stakes = StakeStore(spark, output)
        self.stakes.open(opening_stakes)
        schema = f"controller bigint, company bigint, pooled_share {SHARE_TYPE}"
        self.control = KeyedTable(
            spark, f"{output}/control", schema, self.KEY, bucket_by=["controller"]
        )
        # Reverse index from member to group. Each controller is a member of its own group.
        members_schema = "controller bigint, company bigint, member boolean"
        self._members = KeyedTable(
            spark, f"{output}/members", members_schema, self.KEY, bucket_by=["company"]
        )

    def update(self, batch: DataFrame, label: str) -> None:
        self.stakes.merge(batch, label)
        if self._members.latest() is None:
            self._grow_all(label)
            return
        filers = save(
            filter_valid_filings(batch).selectExpr("src AS company").distinct()
        )
        affected = save(self._members.matching(filers).select("controller").distinct())
        if affected.rows:
            self.control.sync(
                affected,
                self._groups(seed_controller_groups(affected.df, "controller")),
                label,
            )
            self._members.upsert(
                self.control.rows([self.control.latest()]).selectExpr(
                    "*", "true AS member"
                ),
                label,
            )

    def catch_up(self, stream: DataFrame) -> None:
        super().catch_up(stream)
        if self._members.latest() is None:
            self._grow_all()

    def _grow_all(self, label: str = "") -> None:
        self.control.replace(self._groups(self._seeds), label)
        members_df = self._seeds.distinct().union(self.control.read().select(*self.KEY))
        self._members.replace(members_df.selectExpr("*", "true AS member"), label)

    def _groups(self, seeds: DataFrame) -> DataFrame:
        positions = expand_groups(
            seeds, StoredLinks(self.stakes.read, self.stakes.held_by), skip_chains=True
        )
        return positions.df.where("round > 0").selectExpr(
            "controller", "company", "pooled AS pooled_share"
        )


class FilingActivity(StreamJob):
    """Maintains total and late filing counts per effective date (UTC) and site of the held company.

    Filings are deduplicated against a ledger of those already counted, however late a duplicate arrives.
    """

    LEDGER_SCHEMA = "filing_id bigint, dst bigint, effective_day date, late boolean"
    COUNTS_SCHEMA = (
        "effective_day date, site string, filings bigint, late_filings bigint"
    )

    def __init__(
        self, companies: DataFrame, output: str, late_after_hours: int = 168
    ) -> None:
        super().__init__(output)
        spark = companies.sparkSession
        self._homes = Table(
            spark, f"{output}/homes", "dst bigint, site string", bucket_by=["dst"]
        )
        if self._homes.latest() is None:
            self._homes.replace(companies.selectExpr("id AS dst", "site"))
        self._allowed_delay = late_after_hours * MICROS_PER_HOUR
        self._ledger = Table(
            spark, f"{output}/ledger", self.LEDGER_SCHEMA, bucket_by=["filing_id"]
        )
        self.counts = KeyedTable(
            spark, f"{output}/counts", self.COUNTS_SCHEMA, ["effective_day", "site"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where("effective_at IS NOT NULL").selectExpr(
            "filing_id",
            "dst",
            f"{utc_date('effective_at')} AS effective_day",
            f"unix_micros(received_at) - unix_micros(effective_at) > {self._allowed_delay} AS late",
        )

    def update(self, batch: DataFrame, label: str) -> None:
        if not self.counts.is_at(label):
            incoming = save(batch.distinct())
            duplicates = incoming.narrowed(
                self._ledger.matching(incoming.select("filing_id"))
            )
            version = self._ledger.append(
                lookup_join(incoming, duplicates, ["filing_id"], "anti"), label
            )
            self._count(incoming.narrowed(self._ledger.rows([version])), label)
        self._ledger.compact_if_due()

    def _count(self, filings: Sized, label: str) -> None:
        company_sites = save(self._homes.matching(filings.distinct("dst")), filings)
        enriched_df = lookup_join(filings, company_sites, ["dst"], "left").fillna(
            UNASSIGNED, ["site"]
        )
        delta = save(
            _add_up(
                enriched_df.selectExpr(
                    "*", "1L AS filings", "bigint(late) AS late_filings"
                )
            )
        )
        self.counts.upsert(
            _add_up(
                delta.df.union(
                    self.counts.matching(delta.select("effective_day", "site"))
                )
            ),
            label,
        )


def _add_up(counts: DataFrame) -> DataFrame:
    return summarize(
        counts,
        ["effective_day", "site"],
        filings="sum(filings)",
        late_filings="sum(late_filings)",
    )
