"""Skew-aware ordered window functions that avoid sorting a hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegraph.functions.grouping import summarize
from stakegraph.plans.joins import HotKeys, can_broadcast, get_shuffle_partitions
from stakegraph.plans.sized import Sized, save

SLICE_COLUMN = "_slice"
# Up to this rank, Spark applies the per-group limit before the shuffle.
PARTIAL_TOP_N_LIMIT = 1_000


class SkewAwareWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, which must have no ties within a group.

    Rows with hot keys are range-partitioned into consecutive slices. Each window function runs within a slice
    and gets carry-over values from the other slices through a summary with one row per slice. The methods accept
    ``self.df``, or any subset of its rows that still has the key, order and slice columns.
    """

    def __init__(self, rows: Sized, keys: Sequence[str], order: Sequence[str]) -> None:
        self._keys = list(keys)
        self._order = ", ".join(order)
        self._hot = HotKeys(keys, {}) if can_broadcast(rows) else HotKeys.of(rows, keys)
        self.df = rows.df.where(f"NOT {self._hot.matches}").selectExpr(
            "*", f"-1 AS {SLICE_COLUMN}"
        )
        if self._hot:
            num_partitions = get_shuffle_partitions(rows.df.sparkSession)
            hot_df = rows.df.where(self._hot.matches).repartitionByRange(
                num_partitions, *keys, *order
            )
            # Range bounds are sampled and can change on recomputation, so materialize the slice ids before use.
            self.df = self.df.unionByName(
                save(
                    hot_df.selectExpr("*", f"spark_partition_id() AS {SLICE_COLUMN}")
                ).df
            )

    def previous(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add the previous row's value of ``column`` (``lag``). That value must not be null."""
        with_carry_df = self._carry(
            df,
            f"max_by({column}, struct({self._order}))",
            f"lag(summary) {self._across}",
        )
        return with_carry_df.selectExpr(
            "*", f"coalesce(lag({column}) {self._within}, _carry) AS {output_column}"
        ).drop("_carry")

    def following(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add the next row's value of ``column`` (``lead``). That value must not be null."""
        with_carry_df = self._carry(
            df,
            f"min_by({column}, struct({self._order}))",
            f"lead(summary) {self._across}",
        )
        return with_carry_df.selectExpr(
            "*", f"coalesce(lead({column}) {self._within}, _carry) AS {output_column}"
        ).drop("_carry")

    def running_sum(
        self, df: DataFrame, value_expr: str, output_column: str
    ) -> DataFrame:
        """Add the cumulative sum of the SQL expression ``value_expr``, including the current row."""
        with_carry_df = self._carry(
            df, f"sum({value_expr})", f"sum(summary) {self._across} - summary"
        )
        return with_carry_df.selectExpr(
            "*", f"sum({value_expr}) {self._within} + nvl(_carry, 0) AS {output_column}"
        ).drop("_carry")

    @property
    def _within(self) -> str:
        return f"OVER (PARTITION BY {', '.join(self._keys)}, {SLICE_COLUMN} ORDER BY {self._order})"

    @property
    def _across(self) -> str:
        return f"OVER (PARTITION BY {', '.join(self._keys)} ORDER BY {SLICE_COLUMN})"

    def _carry(self, df: DataFrame, summary_expr: str, carry_expr: str) -> DataFrame:
        if not self._hot:
            return df.selectExpr("*", "NULL AS _carry")
        summary_df = summarize(
            df.where(f"{SLICE_COLUMN} >= 0"),
            [*self._keys, SLICE_COLUMN],
            summary=summary_expr,
        )
        carry_df = summary_df.selectExpr(
            *self._keys, SLICE_COLUMN, f"{carry_expr} AS _carry"
        )
        # Safe to broadcast: slices are ranges, so there are no more summary rows than shuffle partitions plus hot keys.
        return df.join(F.broadcast(carry_df), [*self._keys, SLICE_COLUMN], "left")


def add_row_numbers(
    rows: Sized, keys: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    window = SkewAwareWindow(rows, keys, order)
    return window.running_sum(window.df, "1", output_column).drop(SLICE_COLUMN)


def top_n_per_group(
    rows: Sized, keys: Sequence[str], order: Sequence[str], n: int, output_column: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row numbers."""
    if n > PARTIAL_TOP_N_LIMIT:
        ranked_df = add_row_numbers(rows, keys, order, output_column)
    else:
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
        ranked_df = rows.df.selectExpr(
            "*", f"row_number() OVER ({window}) AS {output_column}"
        )
    return ranked_df.where(f"{output_column} <= {n:d}")
