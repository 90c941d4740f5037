import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stakegraph.llm import queries
from stakegraph.llm.sharding import (
    MIN_BUCKETS,
    ROW_OVERHEAD,
    BUCKETS_PER_TASK,
    shuffle_into_shards,
)
from tests.llm import samples


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_report_matches_written_shards(spark, data_root, tmp_path):
    rows = samples.with_edge_case_texts(samples.load_sample_rows(data_root))
    report = queries.shuffled_shards(
        spark, samples.write_data_folder(tmp_path, rows), f"{tmp_path}/shards"
    ).collect()
    contents = {doc_id: (text or "").encode() for doc_id, text in rows}
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows")
        for doc_id, data in contents.items()
    ]
    assert sorted(row[:4] for row in report) == sorted(expected)
    assert_balanced_and_contiguous(report, queries.SHARDS)
    file_slots = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert file_slots and all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in file_slots
    )


def test_order_is_random_but_depends_only_on_rows_and_seed(spark):
    rows = [(i, "same text") for i in range(3000)]

    def get_shuffled_ids(df, seed):
        shuffled = shuffle_into_shards(df, 7, seed, bucket_bytes=4000)
        return [row.doc_id for row in shuffled.orderBy("shard", "slot").collect()]

    baseline = get_shuffled_ids(samples.documents(spark, rows), seed=1)
    assert baseline == get_shuffled_ids(
        samples.documents(spark, rows[::-1]).repartition(5), seed=1
    )
    assert baseline != get_shuffled_ids(samples.documents(spark, rows), seed=2)
    assert (
        abs(np.corrcoef(baseline, range(3000))[0, 1]) < 0.06
        and 0.47 < np.mean(np.diff(baseline) > 0) < 0.53
    )


def test_order_matches_reference_bucket_shuffle(spark):
    df = samples.documents(spark, [(i, f"text {i}") for i in range(1000)])
    hashed_ids = sorted(
        map(
            tuple, df.select(F.xxhash64(F.lit(9), "doc_id", "text"), "doc_id").collect()
        )
    )
    expected = []
    for bucket in range(MIN_BUCKETS):
        doc_ids = [
            doc_id
            for row_hash, doc_id in hashed_ids
            if row_hash % MIN_BUCKETS == bucket
        ]
        np.random.default_rng([9, bucket]).shuffle(doc_ids)
        expected += doc_ids
    shuffled = shuffle_into_shards(df, 3, seed=9).orderBy("shard", "slot").collect()
    assert [row.doc_id for row in shuffled] == expected
    assert Counter(row.shard for row in shuffled) == {0: 334, 1: 333, 2: 333}


def test_duplicate_rows_are_distributed_across_tasks_and_shards(spark):
    rows = [(i, "text") for i in range(2000)] + [(None, "text")] * 1000
    shuffled = shuffle_into_shards(samples.documents(spark, rows), 5, bucket_bytes=8000)
    actual = shuffled.select(
        "shard", "slot", F.isnull("doc_id").alias("repeat")
    ).collect()
    assert_balanced_and_contiguous(actual, 5)
    assert max(Counter(row.shard for row in actual if row.repeat).values()) < 260


def test_partition_size_is_bounded_with_many_buckets(spark):
    bucket_rows = 100
    df = samples.documents(spark, [(i, None) for i in range(200 * bucket_rows)])
    shuffled = shuffle_into_shards(df, 3, bucket_bytes=bucket_rows * ROW_OVERHEAD)
    partition_sizes = Counter(shuffled.select(F.spark_partition_id()).collect())
    assert max(partition_sizes.values()) < 1.25 * BUCKETS_PER_TASK * bucket_rows


@pytest.mark.parametrize(
    "wide",
    ["repeat('x', 8000)", "sequence(1L, 1000L)", "map('html', repeat('x', 8000))"],
)
def test_bucket_size_accounts_for_wide_extra_columns(spark, wide):
    bucket_rows = 50
    df = spark.range(100 * bucket_rows).selectExpr(
        "id AS doc_id", "'short' AS text", f"{wide} AS size"
    )
    shuffled = shuffle_into_shards(df, 3, bucket_bytes=bucket_rows * 8000)
    partition_sizes = Counter(shuffled.select(F.spark_partition_id()).collect())
    assert (
        partition_sizes.total() == 100 * bucket_rows
        and max(partition_sizes.values()) < 1.25 * BUCKETS_PER_TASK * bucket_rows
    )


def test_fewer_rows_than_shards(spark):
    shuffled = shuffle_into_shards(samples.documents(spark, [(1, "a"), (2, "b")]), 4)
    assert sorted((row.shard, row.slot) for row in shuffled.collect()) == [
        (0, 0),
        (1, 0),
    ]
