"""Skew-aware joins that broadcast a side only when its measured size is small, and salt hot keys otherwise.

Ownership data is inherently skewed: one fund can be the holder in a third of all stakes, and one
group can contain a third of all companies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakegraph.plans.sized import FrameLike, Sized, as_dataframe, ensure_saved

BROADCAST_BYTES_KEY = "spark.stakegraph.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 48 * 1024 * 1024

SALT_COLUMN = "_salt"
SECOND_SALT_COLUMN = "_second_salt"
# At this sample size per partition, a key that fills half a partition appears about 250 times.
SAMPLES_PER_PARTITION = 500
HOT_KEY_LIMIT = 1_000
SALT_BUCKETS_PER_PARTITION = 8


def can_broadcast(table: Sized) -> bool:
    return table.bytes <= int(
        table.df.sparkSession.conf.get(
            BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """The join keys that would fill over half a shuffle partition, and the number of salt buckets for each.

    Hot keys are estimated from a sample and identified by hash. Sampling error and hash collisions affect only
    load balancing, never the join result.
    """

    on: Sequence[str]
    slices: Mapping[int, int]

    @classmethod
    def of(
        cls, table: Sized, on: Sequence[str], num_partitions: int | None = None
    ) -> HotKeys:
        num_partitions = num_partitions or get_shuffle_partitions(table.df.sparkSession)
        sample_size = min(table.rows, SAMPLES_PER_PARTITION * num_partitions)
        rows_per_partition = max(
            sample_size / num_partitions, SALT_BUCKETS_PER_PARTITION
        )
        hot_key_counts = (
            table.df.selectExpr(f"xxhash64({', '.join(on)}) AS key")
            .sample(sample_size / max(table.rows, 1), seed=0)
            .groupBy("key")
            .count()
            .where(f"count > {rows_per_partition / 2}")
            .orderBy("count", ascending=False)
            .take(HOT_KEY_LIMIT)
        )
        return cls(
            on,
            {
                key: math.ceil(SALT_BUCKETS_PER_PARTITION * count / rows_per_partition)
                for key, count in hot_key_counts
            },
        )

    @classmethod
    def none(cls, on: Sequence[str]) -> HotKeys:
        return cls(on, {})

    def __bool__(self) -> bool:
        return bool(self.slices)

    @property
    def matches(self) -> str:
        """A SQL predicate that matches rows with a hot key."""
        return (
            f"{self._key} IN ({', '.join(f'{key}L' for key in self.slices)})"
            if self
            else "false"
        )

    def spread(
        self, df: DataFrame, salt_column: str = SALT_COLUMN, by: str = "*"
    ) -> DataFrame:
        """Assign each row to one salt bucket of its key by hashing ``by``, so that task retries are deterministic."""
        return df.selectExpr(
            "*", f"int(pmod(xxhash64({by}), {self._slice_count})) AS {salt_column}"
        )

    def copy(self, df: DataFrame, salt_column: str = SALT_COLUMN) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        return df.selectExpr(
            "*", f"explode(sequence(0, {self._slice_count} - 1)) AS {salt_column}"
        )

    @property
    def _key(self) -> str:
        return f"xxhash64({', '.join(self.on)})"

    @property
    def _slice_count(self) -> str:
        entries = ", ".join(f"{key}L, {count}" for key, count in self.slices.items())
        return f"if({self.matches}, map({entries})[{self._key}], 1)" if self else "1"


def lookup_join(
    left: FrameLike,
    lookup: Sized,
    on: Sequence[str],
    how: str = "inner",
    hot_key_provider: Callable[[Sequence[str]], HotKeys] | None = None,
) -> DataFrame:
    """Join ``left``, which may have hot keys, to a ``lookup`` table with few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. If ``hot_key_provider`` supplies the left side's hot keys,
    ``left`` is neither materialized nor sampled to detect them.
    """
    on = list(on)
    if can_broadcast(lookup):
        if how == "inner" and isinstance(left, Sized):
            return _broadcast_join_smaller(left, lookup, on)
        return as_dataframe(left).join(F.broadcast(lookup.df), on, how)
    if hot_key_provider is not None:
        return salted_join(as_dataframe(left), lookup.df, hot_key_provider(on), how)
    left = ensure_saved(left)
    if can_broadcast(left):
        # Pre-filter the large lookup table with a broadcast semi join, so only its matching rows are shuffled.
        return left.df.join(
            lookup.df.join(F.broadcast(left.df.select(*on)), on, "semi"), on, how
        )
    return salted_join(left.df, lookup.df, HotKeys.of(left, on), how)


def make_hot_key_provider(
    frame: FrameLike,
) -> Callable[[Sequence[str]], HotKeys] | None:
    """Return a provider of a large table's hot keys, so chained lookups on it avoid materializing intermediates."""
    return (
        partial(HotKeys.of, frame)
        if isinstance(frame, Sized) and not can_broadcast(frame)
        else None
    )


def salted_join(
    left: DataFrame, right: DataFrame, hot_keys: HotKeys, how: str
) -> DataFrame:
    """Join on ``hot_keys.on``, salting the left side's hot keys to distribute them across tasks."""
    if not hot_keys:
        return left.join(right, list(hot_keys.on), how)
    return (
        hot_keys.spread(left)
        .join(hot_keys.copy(right), [*hot_keys.on, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


class Links:
    """A table that is repeatedly inner-joined on the same join key; either side may have hot keys.

    A small frontier is broadcast, so the table is only scanned. For large frontiers the table is
    salted, partitioned, sorted and cached once, after which only the frontier is shuffled.
    """

    def __init__(self, table: Sized, on: Sequence[str]) -> None:
        self._table = table
        self._on = list(on)
        self._partitioned: DataFrame | None = None

    def __enter__(self) -> Links:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.release()

    @cached_property
    def hubs(self) -> HotKeys:
        return HotKeys.of(self._table, self._on)

    def follow(self, frontier: Sized) -> DataFrame:
        if can_broadcast(frontier) or can_broadcast(self._table):
            return _broadcast_join_smaller(frontier, self._table, self._on)
        frontier_hot_keys = HotKeys.of(frontier, self._on)
        unskewed_frontier = self.hubs.copy(
            frontier.df.where(f"NOT {frontier_hot_keys.matches}")
        )
        joined = unskewed_frontier.join(self._layout(), [*self._on, SALT_COLUMN]).drop(
            SALT_COLUMN
        )
        return _union_hot_key_matches(
            joined, frontier, self._table, frontier_hot_keys, self.hubs
        )

    def matching(self, keys: DataFrame) -> DataFrame:
        """Semi-join the table to a large set of distinct ``keys``."""
        return (
            self._layout()
            .join(self.hubs.copy(keys), [*self._on, SALT_COLUMN], "semi")
            .drop(SALT_COLUMN)
        )

    def release(self) -> None:
        if self._partitioned is not None:
            self._partitioned.unpersist()
            self._partitioned = None

    def _layout(self) -> DataFrame:
        if self._partitioned is None:
            partition_keys = [*self._on, SALT_COLUMN]
            num_partitions = get_shuffle_partitions(self._table.df.sparkSession)
            salted = self.hubs.spread(self._table.df)
            self._partitioned = (
                salted.repartition(num_partitions, *partition_keys)
                .sortWithinPartitions(*partition_keys)
                .persist()
            )
            # Materialize the cache now, because later plans only see its partitioning once it is populated.
            self._partitioned.count()
        return self._partitioned


def many_to_many_join(left: Sized, right: Sized, on: Sequence[str]) -> DataFrame:
    """Run a one-off inner join of two tables that may both have hot keys."""
    if can_broadcast(left) or can_broadcast(right):
        return _broadcast_join_smaller(left, right, list(on))
    left_hot_keys = HotKeys.of(left, on)
    right_hot_keys = HotKeys.of(right, on)
    joined = salted_join(
        right.df, left.df.where(f"NOT {left_hot_keys.matches}"), right_hot_keys, "inner"
    )
    return _union_hot_key_matches(joined, left, right, left_hot_keys, right_hot_keys)


def _broadcast_join_smaller(left: Sized, right: Sized, on: list[str]) -> DataFrame:
    if left.bytes <= right.bytes:
        return F.broadcast(left.df).join(right.df, on)
    return left.df.join(F.broadcast(right.df), on)


def _union_hot_key_matches(
    joined: DataFrame,
    left: Sized,
    right: Sized,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
) -> DataFrame:
    """Union ``joined`` with the join results for the keys that are hot in ``left``.

    Keys that are also hot in ``right`` are salted in two dimensions, so no task receives all their rows from either side.
    """
    if not left_hot_keys:
        return joined
    left_df = left.df.where(left_hot_keys.matches)
    right_df = right.df.where(left_hot_keys.matches)
    left_df = right_hot_keys.copy(left_hot_keys.spread(left_df), SECOND_SALT_COLUMN)
    right_df = left_hot_keys.copy(right_hot_keys.spread(right_df, SECOND_SALT_COLUMN))
    return joined.unionByName(
        left_df.join(
            right_df, [*left_hot_keys.on, SALT_COLUMN, SECOND_SALT_COLUMN]
        ).drop(SALT_COLUMN, SECOND_SALT_COLUMN)
    )
