"""Grouped aggregation with SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named ``aggregates``, all given as SQL expressions like in ``selectExpr``."""
    return df.groupBy(*map(F.expr, keys)).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def content_hash(columns: str = "*") -> str:
    """Return a SQL aggregate for an order-independent, 16-digit hex hash of all rows, including duplicates."""
    hash_sum = f"sum(CAST(xxhash64(to_json(struct({columns}))) AS decimal(38,0)))"
    return f"left(sha2(concat_ws(' ', count(*), {hash_sum}), 256), 16)"
