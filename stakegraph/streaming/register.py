"""Streaming jobs that process lots and control queries for the central register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import SHARE_TYPE, IS_VALID_LOT, cast_share, total
from stakegraph.operators.control import control_pairs
from stakegraph.operators.marks import build_mark_sql
from stakegraph.operators.stakes import (
    get_distinct_company_ids,
    explode_stake_endpoints,
)
from stakegraph.plans.joins import lookup_join
from stakegraph.plans.sized import FrameLike, save, ensure_saved
from stakegraph.sources.tables import Journal, KeyedTable
from stakegraph.streaming.job import StreamJob

PROFILE_COLUMNS = ("in_share", "max_share", "has_holdings")


class CompanyMarks(StreamJob):
    """Incrementally updates each company's mark from a stream of lots.

    A streaming aggregation emits the running totals that each batch changes: one per stake, and one with a
    null ``src`` for the total share held in a company. Totals never decrease, so a company's profile is the
    maximum of the values emitted so far.
    """

    def __init__(self, protected: DataFrame, output: str) -> None:
        super().__init__(output)
        self._protected = save(get_distinct_company_ids(protected)).select(
            "id", "true AS protected"
        )
        schema = f"id bigint, mark string, in_share {SHARE_TYPE}, max_share {SHARE_TYPE}, has_holdings boolean"
        self.marks = KeyedTable(
            protected.sparkSession, f"{output}/marks", schema, ["id"], bucket_by=["id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Keys are nearly unique, so a task holds almost all of its rows in memory at once. Keep the rows narrow.
        stacked_df = stream.where(IS_VALID_LOT).selectExpr(
            "stack(2, src, NULL) AS src", "dst", "share"
        )
        return summarize(
            stacked_df, ["src", "dst"], share=total("share", in_billionths=True)
        )

    def update(self, batch: DataFrame, label: str) -> None:
        endpoints_df = explode_stake_endpoints(batch).where("id IS NOT NULL")
        totals_df = endpoints_df.selectExpr(
            "id",
            cast_share("if(holder IS NULL, nvl(share, 0), 0)") + " AS in_share",
            cast_share("if(holder IS NULL, 0, share)") + " AS max_share",
            "share IS NULL AS has_holdings",
        )
        updates = save(_merge_profiles(totals_df))
        profiles_df = _merge_profiles(
            self.marks.matching(updates.select("id"))
            .select("id", *PROFILE_COLUMNS)
            .union(updates.df)
        )
        marks_df = lookup_join(profiles_df, self._protected, ["id"], "left").selectExpr(
            "*", f"{build_mark_sql()} AS mark"
        )
        self.marks.upsert(marks_df, label)


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("id").agg(
        *(F.max(name).alias(name) for name in PROFILE_COLUMNS)
    )


class ControlAnswers(StreamJob):
    """Evaluates a stream of control queries against static stakes, which are consolidated only once."""

    def __init__(self, stakes: FrameLike, output: str) -> None:
        super().__init__(output)
        self._stakes = ensure_saved(stakes)
        schema = "question_id bigint, source bigint, target bigint, asked_at timestamp, controls boolean"
        self.verdicts = Journal(
            self._stakes.df.sparkSession, f"{output}/verdicts", schema
        )

    def update(self, batch: DataFrame, label: str) -> None:
        if not self.verdicts.is_at(label):
            self.verdicts.append(control_pairs(self._stakes, save(batch)), label)
