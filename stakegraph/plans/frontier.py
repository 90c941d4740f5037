"""The frontier expansion loop shared by all traversals of the ownership graph."""

from __future__ import annotations

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from stakegraph.plans.joins import Links, can_broadcast, many_to_many_join, lookup_join
from stakegraph.plans.ledger import LayeredTable
from stakegraph.plans.sized import ROWS_PER_TASK, Sized, save, union_all
from stakegraph.plans.workspace import scratch

# A step uses keyed lookups instead of a full state scan once the state has this many rows per frontier row.
# Up to SMALL_STATE_ROWS, it is faster to read all rows of the active searches.
LOOK_UP_AT_RATIO = 20
SMALL_STATE_ROWS = 250_000
# Building shortcut edges costs about as much as this many steps, so a search runs this long without them first.
DEEP_STEPS = 20

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredLinks:
    """Edges read directly from storage. ``leaving`` returns the outgoing edges for a table of ``src`` values."""

    read: Callable[[], DataFrame]
    leaving: Callable[[Sized], DataFrame]

    @property
    def df(self) -> DataFrame:
        return self.read()

    def follow(self, frontier: Sized) -> DataFrame:
        return many_to_many_join(
            frontier, save(self.leaving(_keys(frontier, ["src"])), frontier), ["src"]
        )

    def release(self) -> None:
        """Do nothing, as no data is cached between steps."""


class FrontierSearch(ABC):
    """Runs independent searches, keyed by the ``scope`` columns, in parallel until none has a ``fresh`` row.

    The append-only ``state`` holds rows keyed by search and ``company``. Each step joins the previous step's fresh
    rows, with their ``carry`` columns, to ``links`` on ``company = src`` and on any scope columns present in
    ``links``. It then writes only the rows returned by ``advance``.

    If the rows have an ``awaited`` column, a search may also terminate early once that column sums to 0.
    """

    carry: Sequence[str] = ()

    def __init__(
        self, start: DataFrame, links: Sized | StoredLinks, scope: Sequence[str]
    ) -> None:
        self.scope = list(scope)
        self.keys = [*scope, "company"]
        self.steps = 0
        self._awaits = "awaited" in start.columns
        self._latest = self._save(start, links if isinstance(links, Sized) else None)
        self._awaited = self._latest.totals["awaited"] if self._awaits else math.inf
        self._fresh_rows = self._latest.totals["fresh"]
        self.state = LayeredTable(self._latest)
        self._indexes: list[Links | StoredLinks] = []
        self.use(links)

    @abstractmethod
    def advance(self, known: DataFrame, joined: DataFrame) -> DataFrame:
        """Return the rows to append. ``known`` contains at least the state rows for every ``dst`` in ``joined``."""

    def shortcuts(self) -> Sized | None:
        """Build the shortcut edges that are added once a search turns out to be deep."""
        return None

    @property
    def done(self) -> bool:
        return not (self._latest.totals["fresh"] and self._awaited)

    @property
    def frontier(self) -> Sized:
        return self._latest.only("fresh")

    @property
    def ever_fresh(self) -> Sized:
        """All rows that have been in the frontier at any step."""
        return replace(self.state.whole.where("fresh"), rows=self._fresh_rows)

    def use(self, links: Sized | StoredLinks) -> None:
        """Replace the edges traversed by subsequent steps."""
        self._release_indexes()
        self.links, self._indexes, self._is_deep = links, [self._index(links)], False

    def deepen(self) -> None:
        """Enable shortcut edges for subsequent steps."""
        if not self._is_deep and (shortcuts := self.shortcuts()) is not None:
            self._indexes.append(self._index(shortcuts))
        self._is_deep = True

    def step(self) -> None:
        if self.steps >= DEEP_STEPS:
            self.deepen()
        logger.debug("following %d of %d rows", self.frontier.rows, self.state.rows)
        with scratch() as retain:
            active_frontier = self._running(self.frontier).select(
                *self.scope, "company AS src", *self.carry
            )
            joined = union_all(
                (index.follow(active_frontier) for index in self._indexes), fill=True
            )
            known = self.state.whole
            is_sparse_frontier = known.rows > LOOK_UP_AT_RATIO * active_frontier.rows
            if is_sparse_frontier and (
                known.rows > SMALL_STATE_ROWS or not can_broadcast(known)
            ):
                saved_join = save(joined, active_frontier)
                new_rows = self.advance(
                    self.state.matching(
                        saved_join.select(*self.scope, "dst AS company")
                    ),
                    saved_join.df,
                )
            elif is_sparse_frontier and self.scope and known.rows > ROWS_PER_TASK:
                new_rows = self.advance(
                    self.state.matching(active_frontier.select(*self.scope)), joined
                )
            else:
                new_rows = self.advance(known.df, joined)
            self._latest = self._save(new_rows, self._latest)
            retain(self._latest.folder)
        self.steps += 1
        self._record(self._latest)

    def run(self, most_steps: float = math.inf) -> Self:
        try:
            while not self.done and self.steps < most_steps:
                self.step()
        finally:
            self.release()
        return self

    def release(self) -> None:
        """Release the partitioned copies cached for subsequent steps."""
        self._release_indexes()
        self.state.release()

    def _record(self, rows: Sized) -> None:
        self._fresh_rows += rows.totals["fresh"]
        self._awaited += rows.totals.get("awaited", 0)
        self.state.append(rows)

    def _save(self, rows: DataFrame, predecessor: Sized | None) -> Sized:
        total_aggs = {"awaited": "coalesce(sum(awaited), 0)"} if self._awaits else {}
        return save(rows, predecessor, flags=["fresh"], **total_aggs)

    def _running(self, frontier: Sized) -> Sized:
        """Filter out searches whose ``awaited`` sums to 0, if the frontier is large enough to justify the join."""
        if not (self._awaits and self.scope and frontier.rows > ROWS_PER_TASK):
            return frontier
        pending_counts = self.state.whole.where("awaited <> 0").summarize(
            self.scope, awaited="sum(awaited)"
        )
        active_searches = replace(
            pending_counts.where("awaited > 0").select(*self.scope), rows=self._awaited
        )
        return frontier.narrowed(
            lookup_join(frontier, active_searches, self.scope, "semi")
        )

    def _index(self, links: Sized | StoredLinks) -> Links | StoredLinks:
        if isinstance(links, StoredLinks):
            return links
        return Links(
            links,
            [*(column for column in self.scope if column in links.df.columns), "src"],
        )

    def _release_indexes(self) -> None:
        for index in self._indexes:
            index.release()


def _keys(rows: Sized, columns: Sequence[str]) -> Sized:
    """Select the join keys for the right side of a semi or anti join, deduplicating only if they must be shuffled."""
    keys = rows.select(*columns)
    return keys if can_broadcast(keys) else save(keys.df.distinct())
