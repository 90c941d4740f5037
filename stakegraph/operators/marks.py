"""Classify companies for graph reduction. Each company gets the first mark that applies:

- ``X``: protected from removal;
- ``R``: removable, since it has no holdings or cannot be controlled;
- ``D``: directly controlled by one holder;
- ``K``: kept, since only a coalition can control it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import HALF, Threshold, cast_share, validate_threshold
from stakegraph.operators.stakes import PROFILE_AGGS, explode_stake_endpoints
from stakegraph.plans.joins import lookup_join
from stakegraph.plans.sized import Sized


def build_mark_sql(threshold: Threshold = HALF) -> str:
    """Build the SQL expression for the mark from ``protected``, ``has_holdings``, ``in_share`` and ``max_share``."""
    cutoff = validate_threshold(threshold)
    return f"""
        CASE WHEN protected THEN 'X'
             WHEN NOT has_holdings OR in_share <= {cutoff} THEN 'R'
             WHEN max_share > {cutoff} THEN 'D'
             ELSE 'K' END"""


def assess_companies(
    stakes: DataFrame,
    protected: DataFrame | None = None,
    by: Sequence[str] = (),
    threshold: Threshold = HALF,
    subset: Sized | None = None,
) -> DataFrame:
    """Return the ``mark``, ``holders`` and ``parent`` of every company that appears in ``stakes``.

    A company has a parent if it is unprotected, one holder has a majority and the other holders combined
    do not. Any controller of such a company must control its parent, even if the company is over-allocated.
    ``protected`` has the ``by`` columns and ``id``; it is unioned into the same aggregation to avoid a join.
    ``subset`` has the same columns and, if given, restricts the result to those companies.
    """
    cutoff = validate_threshold(threshold)
    endpoints = explode_stake_endpoints(stakes, by).selectExpr(
        "*", "false AS protected"
    )
    if protected is not None:
        protected_rows = protected.selectExpr(
            *by, "id", f"{cast_share(0)} AS share", "true AS protected"
        )
        endpoints = endpoints.unionByName(protected_rows, allowMissingColumns=True)
    if subset is not None:
        endpoints = lookup_join(endpoints, subset, [*by, "id"], "semi")
    profile = summarize(
        endpoints,
        [*by, "id"],
        **PROFILE_AGGS,
        holders="count(holder)",
        largest_holder="max_by(holder, share)",
        protected="bool_or(protected)",
    ).where("has_holdings OR holders > 0")
    has_parent = (
        f"NOT protected AND max_share > {cutoff} AND in_share - max_share <= {cutoff}"
    )
    return profile.selectExpr(
        *by,
        "id",
        f"{build_mark_sql(cutoff)} AS mark",
        "holders",
        f"if({has_parent}, largest_holder, NULL) AS parent",
    )


def classify_companies(
    stakes: DataFrame,
    protected: DataFrame | None = None,
    by: Sequence[str] = (),
    threshold: Threshold = HALF,
) -> DataFrame:
    """Return the ``mark`` of every company that appears in ``stakes``."""
    return assess_companies(stakes, protected, by, threshold).select(*by, "id", "mark")


def summarize_marks(marks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count companies by mark, which shows how much a reduction can remove."""
    return summarize(marks, [*by, "mark"], companies="count(*)")
