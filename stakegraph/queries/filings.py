"""Temporal queries on the central register, based on its initial stakes and the filings that change them."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from stakegraph.operators import filings, timeline
from stakegraph.plans.workspace import resolve_output_folder
from stakegraph.sources.inputs import InputTables
from stakegraph.sources.stores import StakeStore
from stakegraph.sources.tables import publish_table


def upsert_stake_filings(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the filings into the stored ``stakes`` table, batched by ``received_at``."""
    inputs = InputTables(spark, data_dir)
    store = StakeStore(spark, resolve_output_folder(spark, output))
    store.open(inputs.stakes())
    filings_df = inputs.table("stake_filings")
    received_micros = "unix_micros(received_at)"
    start, end = filings_df.selectExpr(
        f"coalesce(min({received_micros}), 0)",
        f"coalesce(max({received_micros}), 0) + 1",
    ).first()
    for batch_start, batch_end in pairwise(
        start + (end - start) * batch // batches for batch in range(batches + 1)
    ):
        store.merge(
            filings_df.where(
                f"received_at >= timestamp_micros({batch_start}) AND received_at < timestamp_micros({batch_end})"
            )
        )
    return store.read()


def stake_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the history of every stake as validity periods (``history``), for point-in-time queries."""
    history_df = filings.build_stake_history(_changes(InputTables(spark, data_dir)))
    return publish_table(history_df, f"{resolve_output_folder(spark, output)}/history")


def control_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every control relation that the filings created or ended, including indirect effects."""
    return timeline.control_changes(_changes(InputTables(spark, data_dir)))


def control_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies that each watchlist company controls at the end of every quarter."""
    inputs = InputTables(spark, data_dir)
    return timeline.control_by_quarter(_changes(inputs), inputs.table("watchlist"))


def control_at_question_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each control question using the ownership as of its ``asked_at`` timestamp."""
    inputs = InputTables(spark, data_dir)
    return timeline.control_at_question_time(
        _changes(inputs), inputs.table("control_questions")
    ).drop("asked_at")


def _changes(inputs: InputTables) -> DataFrame:
    return filings.build_change_log(inputs.stakes(), inputs.table("stake_filings"))
