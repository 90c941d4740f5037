import hashlib
import random
from collections import Counter, defaultdict
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakegraph.llm import passage_dedup, queries
from stakegraph.llm.corpus import document_key, text_bytes
from stakegraph.llm.passage_dedup import remove_repeated_passages
from stakegraph.llm.suffix_array import permuted_lcp_array, suffix_array
from stakegraph.llm.texts import Texts
from stakegraph.plans.shipping import ship_package
from tests.llm import samples


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"abab", b"abaababa"]), max_size=40
    ).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_brute_force(content):
    data = np.frombuffer(content, np.uint8)
    order = suffix_array(data)
    suffixes = [content[start:] for start in order]
    assert suffixes == sorted(content[start:] for start in range(len(content)))
    expected = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert permuted_lcp_array(data, order)[order].tolist() == expected


def brute_force(rows, length=50):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removed = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            removed[start : start + length] |= window in seen
        seen.update(windows)
        kept_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        n_spans = sum(is_removed for is_removed, _ in groupby(removed))
        results[doc_id] = (
            len(data),
            removed.sum(),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
    return results


def make_overlapping_texts(count):
    """Build texts from overlapping substrings of one source, with substring lengths near the match threshold."""
    rng = random.Random(1)
    source = samples.prose("source", 150)
    substrings = (
        source[(start := rng.randrange(len(source))) : start + rng.randint(35, 70)]
        for _ in range(4 * count)
    )
    return [
        (1000 + i, "#".join(next(substrings) for _ in range(rng.randint(1, 4))))
        for i in range(count)
    ]


@pytest.mark.parametrize(
    "common_occurrences", [10**9, 3], ids=["by anchor", "by window"]
)
def test_report_matches_brute_force(
    spark, data_root, tmp_path, monkeypatch, common_occurrences
):
    monkeypatch.setattr(passage_dedup, "SAMPLE_EVERY", 1)
    monkeypatch.setattr(passage_dedup, "COMMON_OCCURRENCES", common_occurrences)
    duplicate_rows = [(5000 + i, samples.prose("copy", 300)) for i in range(150)]
    repetitive_rows = [(6000, "a" * 49), (6001, "b" + "a" * 50), (6002, "la " * 30)]
    rows = samples.with_edge_case_texts(
        [
            *samples.load_sample_rows(data_root),
            *make_overlapping_texts(200),
            *duplicate_rows,
            *repetitive_rows,
        ]
    )
    report = queries.repeated_passages(spark, samples.write_data_folder(tmp_path, rows))
    assert samples.collect_by_id(
        report, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == brute_force(rows)


def test_matches_respect_document_boundaries_and_require_a_smaller_id(spark):
    first = "0123456789abcdefghij"
    second = "ABCDEFGHIJKLMNOPQRST"
    rows = [
        (1, f"........{first[:10]}"),
        (2, f"{first[10:]}--------"),
        (3, first * 2),
        (3, first),
        (None, first),
    ]
    rows += [(None, second), (4, f"<{second}>")]
    actual = remove_repeated_passages(
        samples.documents(spark, rows).coalesce(1), min_bytes=16
    ).collect()
    modified = {
        (row.doc_id, row.text): (row.kept_bytes, row.removed_spans)
        for row in actual
        if row.removed_spans
    }
    assert modified == {
        (None, first): (b"", [(0, 20)]),
        (None, second): (b"", [(0, 20)]),
    }


@pytest.mark.parametrize(
    "text",
    [samples.prose(1, 400), "ab" * 300, "a" * 200],
    ids=["prose", "periodic", "constant"],
)
def test_each_window_is_emitted_once_with_a_context_independent_anchor(text):
    windows = passage_dedup._Windows(50)
    content = text.encode()

    def get_passages(data):
        texts = Texts.of(pa.array([data]))
        return list(zip(*windows.passages(texts, *windows.anchors(texts))))

    emitted = [
        (start, anchor)
        for anchor, first, end in get_passages(content)
        for start in range(first, end - 49)
    ]
    assert emitted == [
        (start, get_passages(content[start : start + 50])[0][0])
        for start in range(len(content) - 49)
    ]


def collect_shuffled_passages(spark, rows, common_anchors=()):
    """Return ``(shard, bytes)`` for every shuffled passage, processing the documents in batches of ten."""
    windows = passage_dedup._Windows(50)
    common_anchors = spark.sparkContext.broadcast(
        np.sort(np.array(common_anchors, np.uint64))
    )
    ship_package(spark)
    texts = samples.documents(spark, rows).select(
        *document_key(), text_bytes().alias("text")
    )
    shared_anchors = passage_dedup._find_shared_anchors(
        texts, sum(len(text) for _, text in rows), windows, common_anchors
    )
    batches = texts.join(shared_anchors, "digest").toArrow().to_batches(10)
    sharded_batches = passage_dedup._shard_passages(
        iter(batches), windows, common_anchors.value, range(10_000)
    )
    return [
        (row["part"], passage)
        for batch in sharded_batches
        for row in batch.to_pylist()
        for passage in row["passage"]
    ]


def test_common_windows_are_shuffled_once_across_batches(spark):
    text = samples.prose("common", 40)
    windows = passage_dedup._Windows(50)
    texts = Texts.of(pa.array([text]))
    common_anchors = windows.anchor_hashes(texts, windows.anchors(texts)[0])
    passages = [
        passage
        for _, passage in collect_shuffled_passages(
            spark, [(doc_id, text) for doc_id in range(200)], common_anchors
        )
    ]
    assert Counter(map(len, passages)) == {50: len(texts.data) - 49, 0: 199}


def test_duplicate_text_is_shuffled_in_long_chunks_with_little_overlap(spark):
    text = samples.prose("copied", 3000)
    rows = [
        (1, text),
        (2, f"{samples.prose('before', 30)} {text}"),
        (3, f"{text} {samples.prose('after', 30)}"),
    ]
    lengths = [len(passage) for _, passage in collect_shuffled_passages(spark, rows)]
    assert 3 * len(text) <= sum(lengths) < 1.2 * 3 * len(text)


def test_heavily_duplicated_text_does_not_skew_shards(spark):
    text = samples.prose("copied", 300)
    bytes_per_shard = Counter()
    for shard, passage in collect_shuffled_passages(
        spark, [(doc_id, text) for doc_id in range(2000)]
    ):
        bytes_per_shard[shard] += len(passage)
    assert (
        max(bytes_per_shard.values())
        < passage_dedup.COMMON_OCCURRENCES * passage_dedup._Windows(50).passage_bytes
    )


def test_repetitive_text_is_shuffled_in_bounded_chunks(spark):
    lengths = [
        len(passage)
        for _, passage in collect_shuffled_passages(
            spark, [(1, "a" * 50_000), (2, "ba" + "a" * 50)]
        )
    ]
    assert sum(lengths) >= 50_000 and max(lengths) < 3 * passage_dedup.PIECE_BYTES


def test_routes_are_independent_of_row_order_and_duplicates(spark):
    windows = passage_dedup._Windows(50)
    empty_broadcast = spark.sparkContext.broadcast(np.empty(0, np.uint64))
    ship_package(spark)

    def collect_routes(rows):
        texts = samples.documents(spark, rows).select(
            *document_key(), text_bytes().alias("text")
        )
        shared_anchors = passage_dedup._find_shared_anchors(
            texts, 1, windows, empty_broadcast
        ).collect()
        return sorted(
            (row.digest, *anchor)
            for row in shared_anchors
            for anchor in zip(row.anchors, row.routes)
        )

    rows = make_overlapping_texts(200)
    assert collect_routes(rows) == collect_routes(rows[::-1] + rows[::3])


def test_common_passages_can_span_multiple_buffers(monkeypatch):
    monkeypatch.setattr(passage_dedup, "PORTION_BYTES", 2000)
    rows = make_overlapping_texts(100)
    windows = passage_dedup._Windows(50)
    batches = []
    common_anchors = []
    for doc_id, text in rows:
        texts = Texts.of(pa.array([text]))
        if len(anchors := windows.anchors(texts)[0]):
            common_anchors.extend(windows.anchor_hashes(texts, anchors))
            anchor_columns = {"anchors": [anchors], "routes": [np.zeros_like(anchors)]}
            batches.append(
                pa.record_batch(
                    {
                        "id": [doc_id],
                        "digest": [doc_id],
                        "text": [text],
                        **anchor_columns,
                    }
                )
            )
    shard_table = pa.Table.from_batches(
        passage_dedup._shard_passages(
            iter(batches), windows, np.sort(common_anchors), range(1)
        )
    )
    removed = defaultdict(set)
    for row in passage_dedup._search_shard(shard_table, 50).to_pylist():
        removed[row["id"]].update(range(row["span"] >> 32, row["span"] & 0xFFFFFFFF))
    assert [len(removed[doc_id]) for doc_id, _ in rows] == [
        expected[1] for expected in brute_force(rows).values()
    ]


def test_removes_long_passages_with_null_and_duplicate_rows(spark):
    text = samples.prose("long", 1500)
    other_text = samples.prose("other", 600)
    edited = f"{text[:3000]}#{text[3001:5000]}{other_text[:700]}{text[5000:]}"
    rows = [
        (1, text),
        (2, other_text),
        (3, edited),
        (4, text[777:] * 2),
        (5, None),
        (6, ""),
    ]
    rows += [(7, "ab" * 5000), (8, "ab" * 25)]
    expected = brute_force([*rows, (9, other_text)])
    expected[None] = expected.pop(9)
    rows += [(None, other_text), (None, other_text), (1, text), (3, edited), (5, None)]
    actual = remove_repeated_passages(samples.documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        assert (
            len(row.removed_spans),
            hashlib.sha256(row.kept_bytes).hexdigest(),
        ) == expected[row.doc_id][2:]
