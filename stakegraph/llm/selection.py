"""Top-k selection with a distributed quickselect, so only the k selected rows need to be sorted."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.plans.joins import lookup_join, get_shuffle_partitions
from stakegraph.plans.sized import Sized, save

# Maximum pivots sampled per pass. Each pass keeps about 2 / PIVOTS of the rows.
PIVOTS = 64
# monotonically_increasing_id() stores the row's position in this many low bits, and the partition id above them.
PARTITION_SHIFT = 33


def select_kth_key(
    rows: Sized, key: Sequence[str], k: int, seed: int = 0
) -> tuple[int, ...]:
    """Return the ``k``-th smallest key (1-based). The ``key`` columns must be non-null integers.

    Each pass samples random pivots and computes exact row counts below, at and above each one. Either a pivot
    is the result, or the search continues on the rows between two adjacent pivots. Any number of duplicate keys
    is resolved as soon as one of them is sampled as a pivot.
    """
    if not 1 <= k <= rows.rows:
        raise ValueError(f"k must be from 1 to {rows.rows}, not {k}")
    candidates = rows.select(*key)
    for iteration in itertools.count():
        pivots = _sample_pivots(candidates, f"{seed:d}L, {iteration}")
        part_expr = _three_way_partition_expr(key, pivots, 0, len(pivots))
        for part_id, count in sorted(
            summarize(
                candidates.df, [f"{part_expr} AS part"], count="count(*)"
            ).collect()
        ):
            if k <= count:
                break
            k -= count
        if part_id % 2:
            candidates.discard()
            return pivots[part_id // 2]
        previous = candidates
        candidates = save(candidates.df.where(f"{part_expr} = {part_id}"), candidates)
        previous.discard()


def rank_smallest_k(
    rows: Sized, key: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Return the ``k`` rows with the smallest keys and their 1-based ``rank``. Keys must be unique."""
    if not k:
        return rows.df.where("false").selectExpr("*", "0L AS rank")
    top_k_df = rows.df.where(
        f"NOT {_key_greater_than(key, select_kth_key(rows, key, k, seed))}"
    )
    sorted_df = top_k_df.repartitionByRange(
        get_shuffle_partitions(top_k_df.sparkSession), *key
    ).sortWithinPartitions(*key)
    # Range partition bounds are sampled, so materialize the row ids before anything depends on them.
    indexed = save(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS place"), rows
    )
    indexed = indexed.select("*", f"shiftright(place, {PARTITION_SHIFT}) AS stretch")
    # `stretch` is the partition id, so the running total covers at most one row per partition.
    sizes_df = summarize(
        indexed.df, ["stretch"], size="count(*)", first_place="min(place)"
    )
    offsets = save(
        sizes_df.selectExpr(
            "stretch", "sum(size) OVER (ORDER BY stretch) - size - first_place AS shift"
        ),
        rows,
    )
    return lookup_join(indexed.df, offsets, ["stretch"]).selectExpr(
        *rows.df.columns, "place + shift + 1 AS rank"
    )


def _sample_pivots(keys: Sized, salt: str) -> list[tuple[int, ...]]:
    """Bucket the keys by a salted hash and return the minimum-hash key of each bucket, sorted by key."""
    hashed_df = keys.df.selectExpr("*", f"xxhash64({salt}, *) AS lot")
    aggregates = {column: f"min_by({column}, lot)" for column in keys.df.columns}
    return sorted(
        tuple(row[1:])
        for row in summarize(
            hashed_df, [f"pmod(lot, {PIVOTS})"], **aggregates
        ).collect()
    )


def _three_way_partition_expr(
    key: Sequence[str], pivots: Sequence[tuple[int, ...]], low: int, high: int
) -> str:
    """Build a SQL binary search over the pivots: 2i + 1 for a key equal to pivot i, 2i for the range below it."""
    if low == high:
        return str(2 * low)
    middle = (low + high) // 2
    equals_pivot = " AND ".join(
        f"{column} = {value}L" for column, value in zip(key, pivots[middle])
    )
    below = _three_way_partition_expr(key, pivots, low, middle)
    above = _three_way_partition_expr(key, pivots, middle + 1, high)
    return f"CASE WHEN {_key_greater_than(key, pivots[middle])} THEN {above} WHEN {equals_pivot} THEN {2 * middle + 1} ELSE {below} END"


def _key_greater_than(key: Sequence[str], values: Sequence[int]) -> str:
    """Build a SQL predicate for keys that are lexicographically greater than ``values``."""
    (column, *remaining_columns), (value, *remaining_values) = key, values
    tiebreaker = (
        f" OR {column} = {value}L AND {_key_greater_than(remaining_columns, remaining_values)}"
        if remaining_columns
        else ""
    )
    return f"({column} > {value}L{tiebreaker})"
