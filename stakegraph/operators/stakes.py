"""Aggregation of raw lots into stakes, and single-pass transformations of the ownership graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import (
    HALF,
    LOT_STATUS,
    SHARE_TYPE,
    IS_VALID_LOT,
    Threshold,
    cast_share,
    validate_threshold,
    total,
)
from stakegraph.plans.joins import (
    SALT_COLUMN,
    HotKeys,
    make_hot_key_provider,
    lookup_join,
)
from stakegraph.plans.sized import FrameLike, as_dataframe, measure, ensure_saved

# Approximate cap on lots per task, because the hash aggregation keeps an entry for nearly every lot.
LOTS_PER_TASK = 500_000
# Aggregations that build a company's ownership profile from its stake endpoints.
PROFILE_AGGS = {
    "in_share": total("share"),
    "max_share": cast_share("coalesce(max(share), 0)"),
    "has_holdings": "bool_or(share IS NULL)",
}


def as_lots(
    df: DataFrame, src: str = "src", dst: str = "dst", share: str = "share"
) -> DataFrame:
    """Project a DataFrame to the lot schema. Shares are rounded half up to nine decimal places."""
    return df.select(
        F.col(src).cast("bigint").alias("src"),
        F.col(dst).cast("bigint").alias("dst"),
        F.col(share).cast(SHARE_TYPE).alias("share"),
    )


def validate_lots(lots: DataFrame) -> DataFrame:
    """Add each lot's ``status``: ``incomplete``, ``out_of_range``, ``self`` or ``accepted``."""
    return lots.selectExpr("src", "dst", "share", f"{LOT_STATUS} AS status")


def consolidate_stakes(
    lots: DataFrame, by: Sequence[str] = (), count_lots: bool = False
) -> DataFrame:
    """Sum the valid lots per holder and company. Duplicate rows count as separate lots."""
    stakes = summarize(
        lots.where(IS_VALID_LOT),
        [*by, "src", "dst"],
        share=total("share"),
        lots="count(*)",
    )
    return stakes if count_lots else stakes.drop("lots")


def consolidate_by_company(lots: DataFrame) -> DataFrame:
    """Run ``consolidate_stakes`` on a stored table of any size, scaling the task count to keep task size bounded.

    Stakes in the same company are co-located, so per-company totals are fully aggregated before they are shuffled.
    Only companies with too many lots for one task are salted, by holder.
    """
    sized_lots = measure(lots)
    if sized_lots.rows <= LOTS_PER_TASK:
        return consolidate_stakes(lots)
    num_partitions = max(
        sized_lots.rows // LOTS_PER_TASK + 1,
        lots.sparkSession.sparkContext.defaultParallelism,
    )
    salted = HotKeys.of(sized_lots, ["dst"], num_partitions).spread(
        lots.where(IS_VALID_LOT), by="src"
    )
    return consolidate_stakes(
        salted.repartition(num_partitions, "dst", SALT_COLUMN), [SALT_COLUMN]
    ).drop(SALT_COLUMN)


def merge_stakes(stakes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum stakes that have the same holder and company."""
    return summarize(stakes, [*by, "src", "dst"], share=total("share"))


def majority_holdings(stakes: DataFrame, threshold: Threshold = HALF) -> DataFrame:
    """Keep the stakes that give direct control."""
    return stakes.where(f"share > {validate_threshold(threshold)}")


def explode_stake_endpoints(stakes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Emit one row per stake endpoint, keyed by ``id``. The holder's row has null ``holder`` and ``share``."""
    return stakes.selectExpr(
        *by, "stack(2, dst, src, share, src, NULL, NULL) AS (id, holder, share)"
    )


def ownership_profile(
    stakes: DataFrame, by: Sequence[str] = (), threshold: Threshold = HALF
) -> DataFrame:
    """Return each company's total and largest incoming share, and whether it has a majority holder or any holdings."""
    profile = summarize(
        explode_stake_endpoints(stakes, by), [*by, "id"], **PROFILE_AGGS
    )
    return profile.selectExpr(
        *by,
        "id",
        "in_share",
        "max_share",
        f"max_share > {validate_threshold(threshold)} AS has_majority_holder",
        "has_holdings",
    )


def over_allocated_companies(stakes: DataFrame) -> DataFrame:
    """Find companies whose recorded ownership exceeds 100%, which allows conflicting claims of control."""
    company_totals = summarize(
        stakes,
        ["dst AS id"],
        in_share=total("share"),
        holders="count(*)",
        majority_holders=f"count_if(share > {HALF})",
    )
    return company_totals.where("in_share > 1")


def get_distinct_company_ids(companies: DataFrame, column: str = "id") -> DataFrame:
    """Return the distinct, non-null ids of a column as ``id``."""
    return companies.selectExpr(f"{column} AS id").where("id IS NOT NULL").distinct()


def add_lot_ids(lots: DataFrame) -> DataFrame:
    """Add a unique ``lot`` id to each valid lot, so that a salted join can distribute duplicate lots evenly."""
    return lots.where(IS_VALID_LOT).selectExpr(
        "src", "dst", "share", "monotonically_increasing_id() AS lot"
    )


def induced_subgraph(
    stakes: FrameLike, companies: FrameLike, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the stakes with both endpoints in ``companies``, which must be distinct."""
    return _filter_by_endpoints(stakes, companies, by, "semi")


def exclude_companies(
    stakes: FrameLike, companies: FrameLike, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the stakes with neither endpoint in ``companies``, which must be distinct."""
    return _filter_by_endpoints(stakes, companies, by, "anti")


def build_triplets(
    stakes: FrameLike, attributes: FrameLike, by: Sequence[str] = ()
) -> DataFrame:
    """Join each stake to the ``attributes`` of both endpoints, prefixed with ``src_`` and ``dst_``.

    ``attributes`` must have one row per ``id``. Unmatched companies get nulls.
    """
    attributes = ensure_saved(attributes)
    attribute_columns = [
        name for name in attributes.df.columns if name not in (*by, "id")
    ]
    for endpoint in ("dst", "src"):
        prefixed = attributes.select(
            *by,
            f"id AS {endpoint}",
            *(f"`{name}` AS `{endpoint}_{name}`" for name in attribute_columns),
        )
        stakes = lookup_join(stakes, prefixed, [*by, endpoint], "left")
    return stakes


def _filter_by_endpoints(
    stakes: FrameLike, companies: FrameLike, by: Sequence[str], how: str
) -> DataFrame:
    companies = ensure_saved(companies)
    columns = as_dataframe(stakes).columns
    hot_key_provider = make_hot_key_provider(stakes)
    for endpoint in ("dst", "src"):
        stakes = lookup_join(
            stakes,
            companies.select(*by, f"id AS {endpoint}"),
            [*by, endpoint],
            how,
            hot_key_provider,
        )
    return stakes if stakes.columns == columns else stakes.select(*columns)
