import math
from collections import Counter

import pyarrow as pa
import pytest
import xxhash

from stakegraph.llm import queries
from stakegraph.llm.mixing import MixtureConfig, mix_sources, compute_source_weights
from tests.llm import samples

SOURCE_SIZES = {"web": 600, "books": 120, None: 40, "": 25}
ROWS = [
    (1000 * source_index + rank, samples.prose(rank, 5 + rank % 30), source)
    for source_index, (source, size) in enumerate(SOURCE_SIZES.items())
    for rank in range(size)
]


def weigh(spark, token_counts, **options):
    rows = compute_source_weights(
        spark.createDataFrame(pa.table({"tokens": token_counts})),
        MixtureConfig(**options),
    ).collect()
    return sorted(rows, key=lambda row: row.tokens)


def test_exponent_achieves_target_entropy(spark):
    rows = weigh(spark, [1000, 4000, 50_000], target_entropy=0.8, max_epochs=100)
    powers = [row.tokens**row.exponent for row in rows]
    assert [row.weight for row in rows] == pytest.approx(
        [power / sum(powers) for power in powers]
    )
    assert -sum(row.weight * math.log(row.weight, 3) for row in rows) == pytest.approx(
        0.8, abs=1e-5
    )


def test_max_epochs_takes_precedence(spark):
    smallest, *_ = weigh(spark, [1000, 4000, 50_000], target_entropy=1, max_epochs=2.5)
    assert smallest.quota == 2500
    with pytest.raises(ValueError, match="epochs"):
        weigh(spark, [10, 10], max_epochs=2, token_budget=41)


@pytest.mark.parametrize("tokens", [[700], [700, 710]])
def test_balanced_sources_are_not_reweighted(spark, tokens):
    assert [(row.exponent, row.quota) for row in weigh(spark, tokens)] == [
        (1, count) for count in tokens
    ]


def test_sampling_fills_quotas_epoch_by_epoch_and_is_deterministic(
    spark, shuffling_spark
):
    config = MixtureConfig(target_entropy=0.9, token_budget=15_000, block_documents=8)
    rows = mix_sources(samples.documents(spark, ROWS), config).collect()
    assert all(
        row.n_tokens == len(samples.split_words(row.text)) + 1 and 0 < row.position < 1
        for row in rows
    )
    for source, size in SOURCE_SIZES.items():
        source_rows = sorted(
            (row for row in rows if row.source == source), key=lambda row: row.position
        )
        assert sum(row.n_tokens for row in source_rows) == pytest.approx(
            source_rows[0].weight * 15_000, abs=18
        )
        assert [row.epoch for row in source_rows] == [
            rank // size for rank in range(len(source_rows))
        ]
        assert (
            max(Counter((row.doc_id, row.epoch) for row in source_rows).values()) == 1
        )
        assert [row.doc_id for row in source_rows[:size]] != [
            row.doc_id for row in source_rows[size : 2 * size]
        ]
    sample_counts = Counter(row.source for row in rows)
    assert (
        sample_counts["web"] < SOURCE_SIZES["web"]
        and sample_counts[""] > 2 * SOURCE_SIZES[""]
    )

    rerun_rows = mix_sources(
        samples.documents(shuffling_spark, ROWS[::-1]).repartition(3), config
    ).collect()
    assert {(row.doc_id, row.position) for row in rerun_rows} == {
        (row.doc_id, row.position) for row in rows
    }


def spark_xxhash64(*fields):
    """Compute Spark's ``xxhash64`` over strings and ``(integer, byte width)`` pairs."""
    state = 42
    for field in fields:
        content = (
            field.encode()
            if isinstance(field, str)
            else field[0].to_bytes(field[1], "little", signed=True)
        )
        state = xxhash.xxh64_intdigest(content, state)
    return state - (state >> 63 << 64)


def test_sampling_matches_reference_block_permutation(spark):
    rows = [row for row in ROWS if row[2]]
    seed = (3, 4)
    actual = mix_sources(
        samples.documents(spark, rows),
        MixtureConfig(0.95, 4, 20_000, block_documents=16, seed=3),
    ).collect()
    expected = set()
    for source, weight in {(row.source, row.weight) for row in actual}:
        source_rows, quota = [
            (doc_id, text) for doc_id, text, name in rows if name == source
        ], round(weight * 20_000)
        digests = {
            doc_id: spark_xxhash64((doc_id, 8), text, source)
            for doc_id, text in source_rows
        }
        hashed_rows = sorted(
            (spark_xxhash64(seed, (doc_id, 8), (digests[doc_id], 8)), doc_id, text)
            for doc_id, text in source_rows
        )
        n_blocks, token_offset = math.ceil(len(source_rows) / 16), 0
        for epoch in range(4):
            sort_keys = {
                block: spark_xxhash64(seed, f"={source}", (epoch, 4), (block, 8))
                for block in range(n_blocks)
            }
            for block in sorted(sort_keys, key=sort_keys.get):
                for _, doc_id, text in (
                    entry for entry in hashed_rows if entry[0] % n_blocks == block
                ):
                    n_tokens = len(samples.split_words(text)) + 1
                    if token_offset + n_tokens / 2 < quota:
                        expected.add(
                            (doc_id, epoch, (token_offset + n_tokens / 2) / quota)
                        )
                    token_offset += n_tokens
    assert {(row.doc_id, row.epoch, row.position) for row in actual} == expected


def test_report_preserves_total_token_count(spark, data_root):
    total_tokens = sum(
        len(samples.split_words(text)) + 1
        for _, text in samples.load_sample_rows(data_root, "sf0.01")
    )
    sampled_rows = queries.temperature_mixture(
        spark, str(data_root / "sf0.01")
    ).collect()
    assert sum(row.n_tokens for row in sampled_rows) == pytest.approx(
        total_tokens, rel=0.02
    )
