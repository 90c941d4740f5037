"""Exact substring deduplication: removes passages found in an earlier document, using sharded suffix arrays.

The corpus is too large for a single suffix array, and arbitrary sharding would miss cross-shard matches.
Text is therefore partitioned by content, so that identical windows always land in the same shard:

1. Each window's *anchor* is its minimizer: the half-length substring with the smallest hash. Identical windows
   have identical anchors, and adjacent windows usually share one.
2. Only hashes are shuffled to find the anchors that occur in multiple documents. All occurrences of such an
   anchor get the same *route* (shard key), which subsequent anchors in duplicated text usually share.
3. The passages around these anchors are sent to their route's shard, merged where they overlap. Each shard
   groups identical windows using a suffix array (induced sorting) and a permuted LCP array. The comparison is
   byte-exact, so hash collisions never affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stakegraph.llm.corpus import (
    KEY,
    NULL_ID_SENTINEL,
    PORTION_BYTES,
    Columns,
    add_computed_columns,
    join_by_document_key,
    document_key,
    text_bytes,
    chunk_text_batches,
)
from stakegraph.llm.suffix_array import permuted_lcp_array, suffix_array
from stakegraph.llm.texts import (
    GOLDEN_GAMMA,
    Texts,
    coverage_mask,
    eight_byte_windows,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from stakegraph.plans.joins import get_shuffle_partitions
from stakegraph.plans.shipping import ship_package
from stakegraph.plans.sized import save, union_all
from stakegraph.session import default_settings

# Per-task memory targets: a task holds one bucket of anchors or one shard of passages at a time.
ANCHORS_PER_BUCKET = 1 << 18
SHARD_BYTES = 3 << 20
# Anchors within a text segment of this size share a route, unless they are frequent.
PIECE_BYTES = 1 << 11
# Anchors are computed in blocks of 2 ** BLOCK_BITS windows, so that the arrays fit in the CPU cache.
BLOCK_BITS = 15
# An anchor with this many occurrences is a hot key that would skew its shard. Hot keys are estimated from a
# 1-in-SAMPLE_EVERY document sample and their number is capped; as with salting, this only affects load balance.
COMMON_OCCURRENCES = 1 << 13
COMMON_ANCHOR_LIMIT = 1_000_000
SAMPLE_EVERY = 64
COMMON_TAG = 0
# Each pass is materialised before the next one starts, so its shuffle files can be cleaned up.
PASS_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

RESULT_SCHEMA = "kept_bytes binary, removed_spans array<struct<start: int, end: int>>"


def remove_repeated_passages(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` window that also occurs in a document with a smaller id.

    Adds ``removed_spans``, the maximal removed ranges as byte offsets, and ``kept_bytes``, the remaining UTF-8
    text. The latter is binary because a span can split a character. Windows are matched against the original input.

    Text that is null, empty or shorter than ``min_bytes`` is unchanged, and repeats within one document are not
    removed. Rows with the same id are not deduplicated against each other, and null ids sort last.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    spark = documents.sparkSession
    ship_package(spark)
    windows = _Windows(min_bytes)
    texts = documents.select(*document_key(), text_bytes().alias("text")).where(
        F.length("text") >= min_bytes
    )
    common_anchors = spark.sparkContext.broadcast(_find_common_anchors(texts, windows))
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    with default_settings(spark, PASS_SETTINGS):
        shared_anchors = save(
            _find_shared_anchors(texts, total_bytes, windows, common_anchors),
            anchors="nvl(sum(size(anchors)), 0)",
        )
        # Map-side deduplication depends on the rows in each batch, so a retried task must read them in the same order.
        candidates = save(texts.join(shared_anchors.df.hint("shuffle_hash"), "digest"))
        shared_anchors.discard()
        passage_bytes = shared_anchors.totals["anchors"] * windows.passage_bytes
        shards = range(max(passage_bytes // SHARD_BYTES, get_shuffle_partitions(spark)))
        # Passages overlap, so shuffle them in multiple passes, each no larger than the corpus.
        num_passes = passage_bytes // total_bytes + 1
        pass_results = [
            save(
                _find_duplicate_spans(
                    candidates.df, windows, common_anchors, shards[i::num_passes]
                )
            )
            for i in range(num_passes)
        ]
    candidates.discard()
    by_document = union_all(result.df for result in pass_results).groupBy(*KEY)
    spans_df = by_document.agg(
        F.flatten(F.collect_list("spans")).alias("removed_spans")
    )
    return add_computed_columns(
        join_by_document_key(documents, spans_df),
        _remove_spans,
        RESULT_SCHEMA,
        F.col("removed_spans"),
    )


@dataclass(frozen=True)
class _Windows:
    length: int

    @property
    def anchor_bytes(self) -> int:
        return self.length // 16 * 8

    @property
    def slack(self) -> int:
        """Maximum offset of an anchor from the start of its window, in bytes."""
        return self.length - self.anchor_bytes

    @property
    def passage_bytes(self) -> int:
        return self.length + self.slack

    def anchors(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte positions and row indices of all anchors in a batch."""
        content = eight_byte_windows(texts.data)
        num_windows = len(texts.data) - self.length + 1
        block_size = 1 << BLOCK_BITS
        block_starts = range(0, num_windows, block_size)
        block_anchors = [
            self._stretch_anchors(content, start, min(block_size, num_windows - start))
            for start in block_starts
        ]
        positions = np.concatenate([np.empty(0, np.int64), *block_anchors])
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(positions, texts.offsets))
        )
        # A window spanning two texts adds a spurious anchor. If it fits in one text, its passage has no full window.
        in_bounds = positions + self.anchor_bytes <= texts.offsets[rows + 1]
        return positions[in_bounds], rows[in_bounds]

    def anchor_hashes(self, texts: Texts, positions: np.ndarray) -> np.ndarray:
        return mix64(self._weights(texts, positions))

    def passages(
        self, texts: Texts, anchors: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each anchor's hash and the start and end of the windows assigned to it. ``anchors`` must be sorted.

        A window containing two adjacent anchors is assigned only to its minimizer, so it is shuffled once.
        An anchor with no windows assigned gets a passage shorter than the window length.
        """
        weights = self._weights(texts, anchors)
        starts = np.maximum(anchors - self.slack, texts.offsets[rows])
        ends = np.minimum(anchors + self.length, texts.offsets[rows + 1])
        next_is_smaller = (weights[1:] & ~self._position_mask) < (
            weights[:-1] & ~self._position_mask
        )
        np.minimum(
            ends[:-1],
            anchors[1:] + self.anchor_bytes - 1,
            out=ends[:-1],
            where=next_is_smaller,
        )
        np.maximum(starts[1:], anchors[:-1] + 1, out=starts[1:], where=~next_is_smaller)
        return mix64(weights), starts, ends

    @property
    def _position_mask(self) -> np.uint64:
        return np.uint64((1 << ((1 << BLOCK_BITS) + self.slack).bit_length()) - 1)

    def _weights(self, texts: Texts, positions: np.ndarray) -> np.ndarray:
        content = eight_byte_windows(texts.data)
        return _combine_hashes(
            [content[positions + offset] for offset in range(0, self.anchor_bytes, 8)]
        )

    def _stretch_anchors(
        self, content: np.ndarray, start: int, count: int
    ) -> np.ndarray:
        size = count + self.slack
        content = content[start : start + size + self.anchor_bytes].copy()
        hashes = _combine_hashes(
            [
                content[offset : offset + size]
                for offset in range(0, self.anchor_bytes, 8)
            ]
        )
        # Pack the position into the low bits, so that the sliding minimum also yields the argmin.
        position_mask = self._position_mask
        minima = hashes & ~position_mask | np.arange(size, dtype=np.uint64)
        while len(minima) > count:
            step = min(size - len(minima) + 1, len(minima) - count)
            minima = np.minimum(minima[:-step], minima[step:])
        return start + (
            minima[np.append(True, minima[1:] != minima[:-1])] & position_mask
        ).view(np.int64)


def _combine_hashes(parts: list[np.ndarray]) -> np.ndarray:
    hashes = parts[0] * GOLDEN_GAMMA
    for part in parts[1:]:
        hashes ^= hashes >> 32
        hashes += part
        hashes *= GOLDEN_GAMMA
    return hashes


def _find_common_anchors(texts: DataFrame, windows: _Windows) -> np.ndarray:
    """Return the sorted hashes of anchors that are frequent enough to skew a bucket or shard."""

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            batch_texts = Texts.of(batch["text"])
            positions, _ = windows.anchors(batch_texts)
            yield pa.record_batch(
                {"anchor": windows.anchor_hashes(batch_texts, positions).view(np.int64)}
            )

    by_anchor = (
        texts.select("text")
        .sample(1 / SAMPLE_EVERY, seed=0)
        .mapInArrow(hash_anchors, "anchor bigint")
        .groupBy("anchor")
    )
    frequent_df = by_anchor.count().where(
        F.col("count") * SAMPLE_EVERY >= COMMON_OCCURRENCES
    )
    top_anchors = (
        frequent_df.orderBy(F.desc("count"), "anchor")
        .limit(COMMON_ANCHOR_LIMIT)
        .toArrow()
    )
    return np.sort(top_anchors["anchor"].to_numpy().view(np.uint64))


def _isin_sorted(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    if not len(sorted_hashes):
        return np.zeros(len(hashes), bool)
    return (
        sorted_hashes.take(np.searchsorted(sorted_hashes, hashes), mode="clip")
        == hashes
    )


def _find_shared_anchors(
    texts: DataFrame, total_bytes: int, windows: _Windows, common_anchors: Broadcast
) -> DataFrame:
    """Return, per document ``digest``, the ``anchors`` that may occur in another document and their ``routes``."""
    num_buckets = max(
        2 * total_bytes // windows.slack // ANCHORS_PER_BUCKET,
        get_shuffle_partitions(texts.sparkSession),
    )

    def partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in map(_deduplicate_rows, chunk_text_batches(batches, 4 << 20)):
            batch_texts = Texts.of(batch["text"])
            positions, rows = windows.anchors(batch_texts)
            hashes, starts, ends = windows.passages(batch_texts, positions, rows)
            # Drop spurious anchors: they depend on row order, so a retried task could assign different routes.
            has_window = ends - starts >= windows.length
            hashes = hashes[has_window]
            positions = positions[has_window]
            rows = rows[has_window]
            digests = batch["digest"].to_numpy()[rows]
            positions = positions - batch_texts.offsets[rows]
            tags = (hashes >> 32).astype(np.int32)
            # Common anchors are assumed to be shared, so they need no co-location and can be salted across buckets.
            is_common = _isin_sorted(hashes, common_anchors.value)
            tags[is_common] = COMMON_TAG
            hashes[is_common] = mix64(
                (digests[is_common] + positions[is_common]).view(np.uint64)
            )
            yield _pack_by_partition(
                hashes % num_buckets,
                tag=tags,
                digest=digests,
                position=positions.astype(np.int32),
            )

    def route_shared_anchors(packed_table: pa.Table) -> pa.Table:
        tags, digests, positions = (
            _unpack_column(packed_table, name).to_numpy()
            for name in ("tag", "digest", "position")
        )
        group_ids = pa.array(tags).dictionary_encode().indices.to_numpy()
        reference_digests = np.zeros(len(tags), np.int64)
        is_shared = np.zeros(len(tags), bool)
        reference_digests[group_ids] = digests
        is_shared[
            group_ids[(reference_digests[group_ids] != digests) | (tags == COMMON_TAG)]
        ] = True
        shared_mask = is_shared[group_ids]
        return _assign_routes(
            group_ids[shared_mask],
            digests[shared_mask],
            positions[shared_mask],
            windows,
        )

    packed_df = texts.mapInArrow(
        partition_anchors,
        "part bigint, tag array<int>, digest array<bigint>, position array<int>",
    )
    shared_df = _group_by_partition(packed_df).applyInArrow(
        route_shared_anchors, "digest bigint, position int, route int"
    )
    by_document = shared_df.groupBy("digest")
    return by_document.agg(
        F.collect_list("position").alias("anchors"),
        F.collect_list("route").alias("routes"),
    )


def _assign_routes(
    anchors: np.ndarray, digests: np.ndarray, positions: np.ndarray, windows: _Windows
) -> pa.Table:
    """Assign all distinct occurrences of an anchor one ``route``, hashed from the segment of its first occurrence.

    Occurrences are ordered by digest and then position. More frequent anchors use shorter segments, so a route
    receives at most about as many passages as a single anchor just below the ``COMMON_OCCURRENCES`` threshold.
    """
    order = np.lexsort((positions, digests, anchors))
    is_distinct = np.ones(len(order), bool)
    is_distinct[1:] = (
        (np.diff(digests[order]) != 0)
        | (np.diff(positions[order]) != 0)
        | (np.diff(anchors[order]) != 0)
    )
    anchors, digests, positions = (
        values[order[is_distinct]] for values in (anchors, digests, positions)
    )
    group_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    counts = np.diff(group_starts, append=len(anchors))
    # Anchors are about slack / 2 apart. Power-of-two sizes align the segment boundaries for similar counts.
    segment_sizes = np.clip(
        COMMON_OCCURRENCES * windows.slack // 2 // counts, 1, PIECE_BYTES
    )
    segment_starts = positions[group_starts] - positions[group_starts] % (
        1 << np.log2(segment_sizes).astype(np.int64)
    )
    routes = (
        mix64((digests[group_starts] + segment_starts).view(np.uint64)) >> 33
    ).astype(np.int32)
    return pa.table(
        {"digest": digests, "position": positions, "route": np.repeat(routes, counts)}
    )


def _find_duplicate_spans(
    texts: DataFrame, windows: _Windows, common_anchors: Broadcast, shards: range
) -> DataFrame:
    """Return each document's duplicate ``spans`` in ``shards``, packed as ``start << 32 | end``. Spans may overlap."""

    def partition_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _shard_passages(
            map(_deduplicate_rows, chunk_text_batches(batches)),
            windows,
            common_anchors.value,
            shards,
        )

    def find_duplicates(packed_table: pa.Table) -> pa.Table:
        return _search_shard(packed_table, windows.length)

    packed_df = texts.mapInArrow(
        partition_passages,
        "part bigint, id array<bigint>, digest array<bigint>, span array<bigint>, passage array<binary>",
    )
    spans_df = _group_by_partition(packed_df, shards.step).applyInArrow(
        find_duplicates, "id bigint, digest bigint, span bigint"
    )
    return spans_df.groupBy(*KEY).agg(F.collect_set("span").alias("spans"))


@dataclass(frozen=True)
class _Excerpts:
    """A batch of text excerpts, each with its document key and its start offset in that document."""

    texts: Texts
    ids: np.ndarray
    digests: np.ndarray
    origins: np.ndarray

    def cut(
        self, starts: np.ndarray, ends: np.ndarray, settled: bool = False
    ) -> Columns:
        rows = np.searchsorted(self.texts.offsets, starts, "right") - 1
        shifts = self.origins[rows] - self.texts.offsets[rows]
        spans = (starts + shifts) << 32 | (ends + shifts)
        passages = _copy_ranges(self.texts, starts, starts if settled else ends)
        return {
            "id": self.ids[rows],
            "digest": self.digests[rows],
            "span": spans,
            "passage": passages,
        }

    def bundle(
        self,
        shards: range,
        hashes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        settled: bool = False,
    ) -> pa.RecordBatch:
        """Partition byte ranges by ``hashes`` and pack those that belong to one of ``shards``."""
        in_shards = hashes % shards.stop % shards.step == shards.start
        return _pack_by_partition(
            hashes[in_shards] % shards.stop,
            **self.cut(starts[in_shards], ends[in_shards], settled),
        )


def _shard_passages(
    batches: Iterator[pa.RecordBatch],
    windows: _Windows,
    common_anchors: np.ndarray,
    shards: range,
) -> Iterator[pa.RecordBatch]:
    """Partition the passages around shared anchors into shards by route.

    Passages of common anchors are buffered up to ``PORTION_BYTES``, since deduplicating more of them
    together reduces the shuffle size.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        texts = Texts.of(batch["text"])
        ids = batch["id"].to_numpy()
        digests = batch["digest"].to_numpy()
        documents = _Excerpts(texts, ids, digests, np.zeros(len(texts), np.int64))
        hashes, starts, ends = _get_anchor_passages(texts, batch["anchors"], windows)
        has_window = ends - starts >= windows.length
        is_common = _isin_sorted(hashes, common_anchors)
        rare_mask = has_window & ~is_common
        common_mask = has_window & is_common
        routes = batch["routes"].flatten().to_numpy().astype(np.uint64)
        yield documents.bundle(
            shards,
            *_merge_overlapping_passages(
                routes[rare_mask], starts[rare_mask], ends[rare_mask]
            ),
        )

        if common_mask.any():
            runs = texts.runs(
                coverage_mask(
                    len(texts.data),
                    starts[common_mask],
                    ends[common_mask] - windows.length + 1,
                )
            )
            passages = pa.record_batch(
                documents.cut(runs.starts, runs.ends + windows.length - 1)
            )
            if (
                buffered
                and sum(chunk.nbytes for chunk in buffered) + passages.nbytes
                > PORTION_BYTES
            ):
                yield from _shard_windows(
                    pa.concat_batches(buffered), windows.length, shards
                )
                buffered.clear()
            buffered.append(passages)
    if buffered:
        yield from _shard_windows(pa.concat_batches(buffered), windows.length, shards)


def _get_anchor_passages(
    texts: Texts, anchors: pa.Array, windows: _Windows
) -> tuple[np.ndarray, ...]:
    """Return the hash, passage start and passage end for each anchor in the per-text lists, in input order."""
    rows = anchors.value_parent_indices().to_numpy()
    text_starts = texts.offsets[rows]
    text_ends = texts.offsets[rows + 1]
    # A digest collision merges the documents' anchor lists, so positions can be out of bounds or duplicated.
    positions = np.minimum(
        text_starts + anchors.flatten().to_numpy(), text_ends - windows.anchor_bytes
    )
    unique_positions, first_indices, inverse = np.unique(
        positions, return_index=True, return_inverse=True
    )
    return tuple(
        values[inverse]
        for values in windows.passages(texts, unique_positions, rows[first_indices])
    )


def _shard_windows(
    passages: pa.RecordBatch, length: int, shards: range
) -> Iterator[pa.RecordBatch]:
    """Split the passages of common anchors into individual windows and partition them by window hash.

    Among identical windows, only those of the earliest document are shuffled, so copies cannot skew a shard.
    The rest are known duplicates and are emitted as spans with an empty passage.
    """
    texts = Texts.of(passages["passage"])
    ids = passages["id"].to_numpy()
    digests = passages["digest"].to_numpy()
    excerpts = _Excerpts(texts, ids, digests, passages["span"].to_numpy() >> 32)
    window_counts = texts.lengths - length + 1
    starts = concat_ranges(texts.offsets[:-1], window_counts)
    owner_ids = np.repeat(ids, window_counts)
    ends = starts + length
    _, inverse, min_ids = _deduplicate_passages(
        _copy_windows(texts, starts, length), owner_ids
    )
    is_earliest = owner_ids == min_ids[inverse]
    yield excerpts.bundle(
        shards,
        texts.hashes(starts[is_earliest], ends[is_earliest]),
        starts[is_earliest],
        ends[is_earliest],
    )
    duplicates = texts.runs(
        coverage_mask(len(texts.data), starts[~is_earliest], ends[~is_earliest])
    )
    yield excerpts.bundle(
        shards,
        digests[duplicates.owners].view(np.uint64),
        duplicates.starts,
        duplicates.ends,
        settled=True,
    )


def _merge_overlapping_passages(
    routes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping passages with the same route, and return the resulting routes, starts and ends."""
    order = np.lexsort((starts, routes))
    routes = routes[order]
    starts = starts[order]
    ends = ends[order]
    is_group_start = np.ones(len(routes), bool)
    is_group_start[1:] = (routes[1:] != routes[:-1]) | (starts[1:] >= ends[:-1])
    # Split long passages: repetitive text of any length maps to one route and would be slow to sort as a whole.
    segment_ids = (starts - starts[is_group_start][np.cumsum(is_group_start) - 1]) // (
        2 * PIECE_BYTES
    )
    is_group_start[1:] |= segment_ids[1:] != segment_ids[:-1]
    return (
        routes[is_group_start],
        starts[is_group_start],
        np.maximum.reduceat(ends, np.flatnonzero(is_group_start)),
    )


def _search_shard(packed_table: pa.Table, length: int) -> pa.Table:
    """Return the spans whose windows also occur in this shard under a smaller id, plus the known duplicates."""
    ids, digests, spans = (
        _unpack_column(packed_table, name).to_numpy()
        for name in ("id", "digest", "span")
    )
    shard, inverse, owner_ids = _deduplicate_passages(
        _unpack_column(packed_table, "passage"), ids
    )
    min_ids = _min_owner_per_window(shard, owner_ids, length)

    window_counts = np.maximum(shard.lengths - length + 1, 0)[inverse]
    is_duplicate = min_ids[
        concat_ranges(shard.offsets[inverse], window_counts)
    ] < np.repeat(ids, window_counts)
    passage_flags = Texts(is_duplicate, lengths_to_offsets(window_counts))
    runs = passage_flags.runs(is_duplicate)
    starts = (
        (spans[runs.owners] >> 32) + runs.starts - passage_flags.offsets[runs.owners]
    )
    duplicate_spans = starts << 32 | starts + runs.lengths + length - 1
    known_duplicate_rows = np.flatnonzero(window_counts == 0)
    rows = np.concatenate([runs.owners, known_duplicate_rows])
    return pa.table(
        {
            "id": ids[rows],
            "digest": digests[rows],
            "span": np.concatenate([duplicate_spans, spans[known_duplicate_rows]]),
        }
    )


def _min_owner_per_window(
    shard: Texts, owner_ids: np.ndarray, length: int
) -> np.ndarray:
    """For the window at each position, return the smallest document id among the passages that contain it."""
    suffix_order = suffix_array(shard.data).astype(np.intp)
    group_starts = np.flatnonzero(
        (permuted_lcp_array(shard.data, suffix_order) < length)[suffix_order]
    )
    # Windows that cross a passage boundary can sort among valid ones, so they get the sentinel id.
    window_counts = np.maximum(shard.lengths - length + 1, 0)
    run_lengths = np.column_stack(
        [window_counts, shard.lengths - window_counts]
    ).ravel()
    min_ids = np.repeat(
        np.column_stack([owner_ids, np.full_like(owner_ids, NULL_ID_SENTINEL)]).ravel(),
        run_lengths,
    )
    min_ids[suffix_order] = np.repeat(
        np.minimum.reduceat(min_ids[suffix_order], group_starts),
        np.diff(group_starts, append=len(suffix_order)),
    )
    return min_ids


def _deduplicate_passages(
    passages: pa.Array, ids: np.ndarray
) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Return the distinct passages, each input's index into them, and the smallest id per distinct passage."""
    encoded = passages.dictionary_encode()
    inverse = encoded.indices.to_numpy()
    min_ids = np.full(len(encoded.dictionary), NULL_ID_SENTINEL)
    np.minimum.at(min_ids, inverse, ids)
    return Texts.of(encoded.dictionary), inverse, min_ids


def _remove_spans(texts: Texts, spans: pa.Array) -> Columns:
    packed_spans = spans.flatten().to_numpy()
    text_starts = texts.offsets[spans.value_parent_indices().to_numpy()]
    is_removed = coverage_mask(
        len(texts.data),
        text_starts + (packed_spans >> 32),
        text_starts + (packed_spans & 0xFFFFFFFF),
    )
    runs = texts.runs(is_removed)
    retained_texts = Texts(
        texts.data[~is_removed],
        texts.offsets - lengths_to_offsets(runs.lengths)[runs.offsets],
    )
    bounds = [
        (bound - texts.offsets[runs.owners]).astype(np.int32)
        for bound in (runs.starts, runs.ends)
    ]
    removed_spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return {
        "kept_bytes": retained_texts.to_arrow(),
        "removed_spans": to_list_array(removed_spans, runs.offsets),
    }


def _copy_ranges(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy possibly overlapping byte ranges into an Arrow binary array."""
    content = texts.data.tobytes()
    return pa.array(
        (content[start:end] for start, end in zip(starts, ends)),
        pa.binary(),
        size=len(starts),
    )


def _copy_windows(texts: Texts, starts: np.ndarray, length: int) -> pa.Array:
    """Copy fixed-length byte ranges into an Arrow array. Vectorised, since there can be one range per byte."""
    content = sliding_window_view(texts.data, length)[starts].ravel()
    return Texts(content, np.arange(len(starts) + 1) * length).to_arrow()


def _deduplicate_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    _, unique_rows = np.unique(
        np.column_stack([batch[name].to_numpy() for name in KEY]),
        axis=0,
        return_index=True,
    )
    return batch if len(unique_rows) == len(batch) else batch.take(unique_rows)


def _pack_by_partition(
    partition_ids: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Pack each partition's records into one row of arrays, which Spark shuffles much faster than individual rows."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    partition_ids = partition_ids[order].view(np.int64)
    offsets = np.append(
        np.flatnonzero(np.diff(partition_ids, prepend=-1)), len(partition_ids)
    )
    arrays = {
        name: to_list_array(values.take(order), offsets)
        for name, values in columns.items()
    }
    return pa.record_batch({"part": partition_ids[offsets[:-1]], **arrays})


def _group_by_partition(packed_df: DataFrame, step: int = 1) -> GroupedData:
    """Group by ``part``, assigning its ids (``step`` apart) to tasks round-robin; hashing would skew the load."""
    num_tasks = get_shuffle_partitions(packed_df.sparkSession)
    assigned_df = packed_df.withColumn(
        "task", F.expr(f"int(part div {step} % {num_tasks})")
    )
    return assigned_df.repartitionById(num_tasks, "task").groupBy("task", "part")


def _unpack_column(packed_table: pa.Table, name: str) -> pa.Array:
    return packed_table[name].combine_chunks().flatten()
