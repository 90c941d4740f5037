from functools import reduce

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stakegraph.llm import neighbours
from stakegraph.llm.neighbours import compare_with_neighbours
from stakegraph.llm.syncmers import (
    fingerprint_documents,
    anchor_similarity,
    syncmer_anchors,
)
from tests.llm import samples


def chained_xxhash64(values):
    """Reproduce Spark's ``xxhash64`` over multiple bigint values."""
    unsigned = reduce(
        lambda seed, value: xxhash.xxh64_intdigest(value.to_bytes(8, "little"), seed),
        values,
        42,
    )
    return unsigned - (unsigned >> 63 << 64)


def brute_force(text, k, s):
    tokens = [xxhash.xxh64_intdigest(word.encode(), 42) for word in text.split()]
    anchors = []
    for start in range(len(tokens) - k + 1):
        kmer = tokens[start : start + k]
        smer_hashes = [
            chained_xxhash64(kmer[offset : offset + s]) for offset in range(k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append(chained_xxhash64(kmer) >> 32 << 32 | start)
    return anchors


@pytest.mark.parametrize(("k", "s"), [(4, 2), (7, 2), (12, 3), (2, 1)])
def test_anchors_match_brute_force_and_have_bounded_gaps(spark, k, s):
    texts = [
        samples.prose(0, 500),
        samples.prose(1, 40),
        "la " * 30,
        "to be or not " * 9,
    ]
    documents = samples.documents(spark, enumerate(texts))
    actual = samples.collect_by_id(
        fingerprint_documents(documents, k, s), "anchors", "fingerprint"
    )
    for doc_id, text in enumerate(texts):
        anchors = brute_force(text, k, s)
        assert actual[doc_id] == (
            anchors,
            "".join(f"{anchor % 2**64:016X}" for anchor in anchors),
        )
        assert (
            np.diff([anchor % 2**32 for anchor in anchors], prepend=-1).max() <= k - s
        )


def test_short_texts_produce_single_anchor(spark):
    documents = samples.documents(spark, enumerate([None, "", "a", "a b"]))
    actual = samples.collect_by_id(fingerprint_documents(documents), "fingerprint")
    assert (
        actual[0] == actual[1]
        and len(set(actual.values())) == 3
        and {len(digest) for digest in actual.values()} == {16}
    )


@pytest.mark.parametrize(("shape", "length"), [((), 5), ((7, 2), 11)])
def test_similarity_detects_all_shared_passages_of_guaranteed_length(
    spark, shape, length
):
    def make_text(case_id, filler, prefix_length):
        passage = [f"shared{case_id}x{i}" for i in range(length)]
        return " ".join([filler] * prefix_length + passage + [filler] * length)

    cases = [
        (
            make_text(case_id, "left", case_id % 3),
            make_text(case_id, "right", case_id % 7),
        )
        for case_id in range(200)
    ]
    pairs = spark.createDataFrame(cases, "one string, other string")
    actual = pairs.select(
        anchor_similarity(
            *(syncmer_anchors(F.col(name), *shape) for name in pairs.columns)
        )
    ).collect()
    assert min(row[0] for row in actual) > 0


def test_similarity_reflects_overlap_regardless_of_position(spark):
    first, second, third = (samples.prose(seed, 300) for seed in range(3))
    cjk_text = "".join(chr(0x4E00 + i * i % 1009) for i in range(400))
    cases = [
        (first, first, 1),
        (None, "", 1),
        (first, second, 0),
        (first, None, 0),
        (f"{first} {second}", f"{third} {first}", 0.5),
        (cjk_text[:200], cjk_text[100:300], 0.5),
    ]
    pairs = spark.createDataFrame(
        [case[:2] for case in cases], "one string, other string"
    )
    actual = pairs.select(
        anchor_similarity(
            syncmer_anchors(F.col("one")), syncmer_anchors(F.col("other"))
        )
    ).collect()
    assert [row[0] for row in actual] == pytest.approx(
        [expected for *_, expected in cases], abs=0.07
    )


def dice_similarity(left_text, right_text):
    def extract_features(text):
        anchors = [divmod(anchor, 2**32) for anchor in brute_force(text, 4, 2)]
        bigrams = {
            (kmer_hash, prev_hash, pos - prev_pos)
            for (prev_hash, prev_pos), (kmer_hash, pos) in zip(anchors, anchors[1:])
        }
        return (
            {kmer_hash for kmer_hash, _ in anchors}
            | bigrams
            | {(anchors[0][0], "first")}
        )

    left = extract_features(left_text)
    right = extract_features(right_text)
    return 2 * len(left & right) / (len(left) + len(right))


def with_the_next_ones_start(text, next_text):
    return F.concat_ws(" ", F.left(next_text, F.lit(200)), text)


def test_neighbour_and_revision_similarities_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLES_PER_RANGE", 1)
    rows = [
        (-7 * i, f"{samples.prose(i, 30)} {samples.prose(i // 3, 20)}")
        for i in range(400)
    ]
    compared = compare_with_neighbours(
        samples.documents(spark, rows), with_the_next_ones_start
    )
    actual = samples.collect_by_id(compared, "revision", "near_revision", "near_next")
    for (doc_id, text), (_, next_text) in zip(rows, rows[1:] + rows[:1]):
        revision = f"{next_text[:200]} {text}"
        assert actual[doc_id] == (
            revision,
            dice_similarity(text, revision),
            dice_similarity(text, next_text),
        )


@pytest.mark.parametrize("ids", [[], [1], [None, None, 1, 1, 2]])
def test_neighbour_comparison_handles_nulls_duplicates_and_column_name_collisions(
    spark, ids
):
    colliding_columns = {
        name: F.lit("given") for name in ("id", "range", "revision", "anchors")
    }
    documents = samples.documents(
        spark, [(doc_id, None) for doc_id in ids]
    ).withColumns(colliding_columns)
    actual = compare_with_neighbours(documents, with_the_next_ones_start).collect()
    assert [(row.text, row.near_revision, row.near_next) for row in actual] == [
        ("", 1, 1)
    ] * len(ids)
