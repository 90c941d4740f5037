"""Change log and history of stakes, derived from filings.

A filing overwrites its pair's entire stake. Filings are applied in order of ``effective_at``, then ``filing_id``,
regardless of arrival order, and the opening stakes precede all filings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import (
    HALF,
    LOT_SCHEMA,
    LOT_STATUS,
    IS_VALID_LOT,
    cast_share,
)
from stakegraph.plans.sized import save
from stakegraph.plans.windows import SkewAwareWindow

PAIR_KEYS = ("src", "dst")
CHANGE_SCHEMA = f"{LOT_SCHEMA}, effective_at timestamp, filing_id bigint"


def filter_valid_filings(filings: DataFrame) -> DataFrame:
    """Return the valid filings as change records: the pair keys, the share and the ordering columns."""
    valid_filings = filings.where(f"{IS_VALID_LOT} AND effective_at IS NOT NULL")
    return valid_filings.select(*PAIR_KEYS, "share", "effective_at", "filing_id")


def get_rejected_filings(filings: DataFrame) -> DataFrame:
    """Return the invalid filings with a ``status`` column giving the rejection reason."""
    status_expr = f"if(effective_at IS NULL, 'incomplete', {LOT_STATUS}) AS status"
    return filings.selectExpr("*", status_expr).where("status <> 'accepted'")


def stakes_to_changes(stakes: DataFrame) -> DataFrame:
    """Convert the opening stakes to change records; their null timestamp sorts before every filing."""
    return stakes.selectExpr(
        *PAIR_KEYS,
        "share",
        "timestamp(NULL) AS effective_at",
        "bigint(NULL) AS filing_id",
    )


def build_change_log(stakes: DataFrame, filings: DataFrame) -> DataFrame:
    """Union the opening stakes and the valid filings into a single change log."""
    return stakes_to_changes(stakes).unionByName(filter_valid_filings(filings))


def get_latest_changes(changes: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return the latest change for each pair, optionally also grouped by the ``extra_keys`` columns."""
    latest = summarize(
        changes,
        [*PAIR_KEYS, *extra_keys],
        last="max(struct(effective_at, filing_id, share))",
    )
    return latest.select(
        *PAIR_KEYS,
        *(column for column in extra_keys if column != "effective_at"),
        "last.*",
    )


def build_stake_history(
    changes: DataFrame, time_col: str = "effective_at"
) -> DataFrame:
    """Build an SCD Type 2 history: one row per maximal period of constant positive share, with a per-pair ``version``.

    ``valid_from`` is inclusive and null for an opening stake; ``valid_to`` is exclusive and null for the
    current period. ``time_col`` may name a coarser-grained column, in which case the last change per value is used.
    """
    window, transitions = _get_share_transitions(changes, time_col)
    periods = window.running_sum(
        window.following(transitions, time_col, "valid_to"), "int(share > 0)", "version"
    )
    return periods.where("share > 0").selectExpr(
        *PAIR_KEYS,
        "int(version) AS version",
        "share",
        f"{time_col} AS valid_from",
        "valid_to",
    )


def compute_stake_deltas(changes: DataFrame) -> DataFrame:
    """Return the change in each stake (``difference``) at each ``effective_at``, starting from a share of 0."""
    _, transitions = _get_share_transitions(changes, "effective_at")
    return transitions.selectExpr(
        *PAIR_KEYS,
        "effective_at",
        f"{cast_share('share - coalesce(old_share, 0)')} AS difference",
    )


def _get_share_transitions(
    changes: DataFrame, time_col: str
) -> tuple[SkewAwareWindow, DataFrame]:
    """Return the per-pair window, and each pair's last change per ``time_col`` whose share differs from ``old_share``."""
    window = SkewAwareWindow(
        save(
            get_latest_changes(changes, [time_col]).select(
                *PAIR_KEYS, time_col, "share"
            )
        ),
        PAIR_KEYS,
        [time_col],
    )
    return window, window.previous(window.df, "share", "old_share").where(
        "share <> coalesce(old_share, 0)"
    )


def find_majority_crossings(changes: DataFrame) -> DataFrame:
    """Find the filings that move a stake across the 50% threshold, labelled ``gained`` or ``lost``."""
    window = SkewAwareWindow(
        save(changes.distinct()), PAIR_KEYS, ["effective_at", "filing_id"]
    )
    transitions = window.previous(window.df, "share", "old_share").selectExpr(
        "filing_id",
        *PAIR_KEYS,
        "effective_at",
        f"{cast_share('coalesce(old_share, 0)')} AS old_share",
        "share AS new_share",
        f"if(share > {HALF}, 'gained', 'lost') AS effect",
    )
    return transitions.where(
        f"filing_id IS NOT NULL AND (old_share > {HALF}) <> (new_share > {HALF})"
    )
