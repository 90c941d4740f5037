"""Shuffle a corpus into training shards in two passes: hash rows into buckets, then shuffle each in memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stakegraph.functions.grouping import summarize
from stakegraph.plans.joins import HOT_KEY_LIMIT, get_shuffle_partitions
from stakegraph.plans.shipping import ship_package
from stakegraph.plans.sized import build_row_size_sql, save
from stakegraph.plans.windows import SkewAwareWindow
from stakegraph.sources.files import literal_path

# Estimated memory overhead per row in bytes, on top of its values.
ROW_OVERHEAD = 100
# Minimum bucket count, so that even a small corpus is shuffled in parallel.
MIN_BUCKETS = 64
# Maximum buckets per task, regardless of the session's shuffle partition count.
BUCKETS_PER_TASK = 4


def write_shards(
    documents: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Shuffle the documents, write them to a new ``path`` as Parquet partitioned by ``shard``, and read them back.

    Each file holds a sorted, contiguous range of slots, so reading a shard's files in sequence preserves its order.
    """
    shuffled_df = shuffle_into_shards(documents, shards, seed, bucket_bytes)
    shuffled_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
    return documents.sparkSession.read.schema(shuffled_df.schema).parquet(
        literal_path(path)
    )


def shuffle_into_shards(
    documents: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row's 0-based position in its shard) using a uniformly random permutation.

    A seeded hash distributes the rows into buckets of about ``bucket_bytes``. Each bucket gets a Fisher-Yates
    shuffle, and the concatenated buckets are split into shards whose row counts differ by at most one.

    Every row gets a unique position, including duplicates and rows with nulls or no text. With fewer rows than
    shards, the trailing shards are empty. All columns count towards bucket size, so wide rows produce more buckets.
    Positions depend only on the rows and the seed, unless the duplicates of one id and text exceed half a bucket,
    in which case they are salted by their position in the input.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    ship_package(documents.sparkSession)
    documents = documents.drop("shard", "slot")
    records_df = documents.select(
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        (F.expr(build_row_size_sql(documents.schema)) + ROW_OVERHEAD).alias("size"),
        F.struct("*").alias("record"),
    )
    records_df, hash_counts_df, total_bytes = _split_oversized_buckets(
        records_df, bucket_bytes // 2
    )
    n_buckets = max(total_bytes // bucket_bytes + 1, MIN_BUCKETS)
    bucket_col = F.pmod("draw", F.lit(n_buckets)).alias("bucket")
    bucket_counts = summarize(
        hash_counts_df.select(bucket_col, "rows"), ["bucket"], rows="sum(rows)"
    ).withColumn("corpus", F.lit(0))
    bucket_counts = save(bucket_counts, total="nvl(sum(rows), 0)")
    window = SkewAwareWindow(bucket_counts, ["corpus"], ["bucket"])
    offsets_df = window.running_sum(window.df, "rows", "end").selectExpr(
        "bucket", "end - rows AS start"
    )
    total_rows = bucket_counts.totals["total"]

    def shuffle_bucket(rows: pa.Table, bucket_offset: pa.Table) -> pa.Table:
        (bucket_id,), (start,) = (
            bucket_offset["bucket"].to_pylist(),
            bucket_offset["start"].to_pylist(),
        )
        # Input row order is nondeterministic, so sort first. NumPy's shuffle is Fisher-Yates.
        order = np.argsort(rows["draw"].to_numpy())
        np.random.default_rng([seed % 2**64, bucket_id]).shuffle(order)
        shard, slot = _places(start + np.arange(len(order)), total_rows, shards)
        return pa.table(
            {"record": rows["record"].take(order), "slot": slot, "shard": shard}
        )

    schema = (
        StructType([records_df.schema["record"]])
        .add("slot", "long")
        .add("shard", "integer")
    )
    cogrouped = _group_by_bucket(
        records_df.select(bucket_col, "draw", "record"), n_buckets
    ).cogroup(_group_by_bucket(offsets_df, n_buckets))
    return cogrouped.applyInArrow(shuffle_bucket, schema).select(
        "record.*", "slot", "shard"
    )


def _group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    """Group by bucket, giving each task an equal range of consecutive buckets so its output is contiguous."""
    n_tasks = max(
        -(-n_buckets // BUCKETS_PER_TASK),
        min(get_shuffle_partitions(df.sparkSession), n_buckets),
    )
    assigned_df = df.withColumn(
        "task", F.expr(f"int(bucket * {n_tasks} div {n_buckets})")
    )
    return assigned_df.repartitionById(n_tasks, "task").groupBy("task", "bucket")


def _split_oversized_buckets(
    records_df: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame, int]:
    """Salt hot ``draw`` hashes over ``max_bytes``. Return the records, the ``rows`` per hash, and the total bytes."""
    hash_stats = save(
        summarize(records_df, ["draw"], rows="count(*)", size="sum(size)"),
        total="nvl(sum(size), 0)",
    )
    hot_keys = (
        hash_stats.df.where(f"rows > 1 AND size > {max_bytes}")
        .orderBy(F.desc("size"), "draw")
        .take(HOT_KEY_LIMIT)
    )
    counts_df = hash_stats.df.select("draw", "rows")
    if hot_keys:
        is_hot_key = F.col("draw").isin([row.draw for row in hot_keys])
        # Row ids can change when a task is retried, so materialize the salted rows before counting them.
        salted_df = records_df.where(is_hot_key).withColumn(
            "draw", F.xxhash64("draw", F.monotonically_increasing_id())
        )
        salted_df = save(salted_df).df
        records_df = records_df.where(~is_hot_key).union(salted_df)
        counts_df = counts_df.where(~is_hot_key).union(
            salted_df.select("draw", F.lit(1))
        )
    return records_df, counts_df, hash_stats.totals["total"]


def _places(
    positions: np.ndarray, total_rows: int, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map global positions in the shuffled corpus to shard ids and slots."""
    shard_ids = np.arange(shards)
    shard_starts = shard_ids * (total_rows // shards) + np.minimum(
        shard_ids, total_rows % shards
    )
    shard = np.searchsorted(shard_starts, positions, "right") - 1
    return shard.astype(np.int32), positions - shard_starts[shard]
