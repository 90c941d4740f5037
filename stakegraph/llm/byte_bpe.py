"""Byte-level BPE: encode documents to token ids with byte offsets, and decode ids back to bytes."""

from __future__ import annotations

import base64
import heapq
import math
import os
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakegraph.llm.corpus import PORTION_BYTES, Columns, add_computed_columns
from stakegraph.llm.pretokenizer import split_pieces
from stakegraph.llm.texts import Texts, to_list_array, lengths_to_offsets, chunk_slices
from stakegraph.plans.shipping import ship_package
from stakegraph.sources.files import FileSystem

TOKENIZER_DIR = "TOKENIZER_DIR"
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
PACKED_ID = np.dtype("<u4")
# A worker's merge cache is cleared once it exceeds this size; each entry counts as its bytes plus the overhead.
CACHE_BYTES = 64 << 20
CACHE_ENTRY_OVERHEAD = 120
# The heap-based merge uses about 200 bytes per input byte, so longer pieces use the low-memory implementation.
LONG_PIECE = 1 << 14


class BytePairTokenizer:
    """BPE tokenizer with a fixed vocabulary, broadcast once to each executor. A token's id is its rank."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]) -> None:
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"a byte-level vocabulary needs every single byte, but lacks {missing}"
            )
        ship_package(spark)
        self._codec = spark.sparkContext.broadcast(_Codec(ranks))

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> BytePairTokenizer:
        """Load a vocabulary with one base64 token and rank per line, by default from the local ``$TOKENIZER_DIR``."""
        path = (
            path
            or f"file://{os.path.abspath(os.environ[TOKENIZER_DIR])}/{DEFAULT_RANKS}"
        )
        fields = FileSystem(spark, path).read_text(path).split()
        return cls(
            spark,
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            },
        )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``token_ids`` and ``token_offsets``, the starting byte offset of each token in the text.

        No special tokens are added. Null or empty text yields no tokens, and long text is not truncated.
        Rows are encoded independently, so document ids and duplicate rows do not affect the result.
        """
        codec = self._codec

        def encode_chunk(texts: Texts) -> Columns:
            ids, bounds = codec.value.encode(texts)
            starts = codec.value.byte_offsets(ids) - np.repeat(
                texts.offsets[:-1], np.diff(bounds)
            )
            offsets = to_list_array(starts.astype(np.int32), bounds)
            token_ids = to_list_array(ids.astype(np.int32), bounds)
            return {
                "n_tokens": np.diff(bounds),
                "token_ids": token_ids,
                "token_offsets": offsets,
            }

        return add_computed_columns(
            documents,
            encode_chunk,
            "n_tokens bigint, token_ids array<int>, token_offsets array<int>",
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. A null array yields empty bytes, and an unknown id raises an error."""
        codec = self._codec

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                token_counts = batch.value_lengths().fill_null(0).to_numpy()
                for row_slice in chunk_slices(
                    token_counts, PORTION_BYTES // PACKED_ID.itemsize
                ):
                    yield codec.value.decode(
                        batch[row_slice].flatten(),
                        lengths_to_offsets(token_counts[row_slice]),
                    )

        return F.arrow_udf(decode_batches, "binary")(token_ids)

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Encode and decode in a single pass, adding ``n_tokens``, ``packed_ids`` and ``decoded``.

        The ids are packed as little-endian uint32, the format that trainers memory-map.
        """
        codec = self._codec

        def round_trip_chunk(texts: Texts) -> Columns:
            ids, bounds = codec.value.encode(texts)
            packed = Texts(ids.view(np.uint8), bounds * PACKED_ID.itemsize).to_arrow()
            return {
                "n_tokens": np.diff(bounds),
                "packed_ids": packed,
                "decoded": codec.value.decode(ids, bounds),
            }

        return add_computed_columns(
            documents,
            round_trip_chunk,
            "n_tokens bigint, packed_ids binary, decoded binary",
        )


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a piece from single bytes by repeatedly merging the lowest-rank adjacent pair, leftmost on a tie.

    Candidate merges are kept in a heap, so a piece of any length takes O(n log n) steps.
    """
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_PIECE:
        return _merge_pairs_by_rank(piece, ranks)
    size, get_rank = len(piece), ranks.get
    # The token starting at byte i ends at ends[i], which is set to 0 once it is merged into the previous token.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _merge_pairs_by_rank(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply the same merges as ``merge_pairs`` in a tenth of the memory, using a packed array of offsets per rank."""
    size = len(piece)
    ends = array("i", range(1, size + 2))
    prev_starts = array("i", range(-1, size))
    ends[size] = 0
    starts_by_rank: dict[int, array] = {}
    rank_heap: list[tuple[int, int]] = []

    def enqueue_merge(start: int, end: int) -> None:
        if (rank := ranks.get(piece[start:end])) is not None:
            if rank not in starts_by_rank:
                starts_by_rank[rank] = array("i")
                heapq.heappush(rank_heap, (rank, end - start))
            starts_by_rank[rank].append(start)

    def apply_merges_below(rank_limit: float) -> None:
        while rank_heap and rank_heap[0][0] < rank_limit:
            rank, length = heapq.heappop(rank_heap)
            for start in memoryview(
                np.sort(np.frombuffer(starts_by_rank.pop(rank), np.int32))
            ):
                middle, end = ends[start], start + length
                if not middle or ends[middle] != end:
                    continue
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if start:
                    enqueue_merge(prev_starts[start], end)
                if end < size:
                    enqueue_merge(start, ends[end])
                # A merge can enable another with a lower rank, which must be applied before continuing.
                apply_merges_below(rank)

    for start in range(size - 1):
        enqueue_merge(start, start + 2)
    apply_merges_below(math.inf)
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class _MergeCache(dict):
    """Cache of packed token ids by piece, computed on first access."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = dict(ranks)
        self._bytes = 0

    def __missing__(self, piece: bytes) -> bytes:
        if self._bytes > CACHE_BYTES:
            self.clear()
            self._bytes = 0
        ids = self[piece] = np.array(
            merge_pairs(piece, self._ranks), PACKED_ID
        ).tobytes()
        self._bytes += len(piece) + len(ids) + CACHE_ENTRY_OVERHEAD
        return ids


class _Codec:
    """Worker-side encoder and decoder, whose merge cache is reused across tasks.

    A batch's token ids are stored in one flat array, where text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._merged = _MergeCache(ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._token_lengths = Texts.of(self._tokens).lengths

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts in chunks, splitting at a space after a visible ASCII character, which always starts a piece."""
        no_split_mask = np.ones(len(texts.data), bool)
        no_split_mask[1:] = (texts.data[1:] != ord(" ")) | ~texts.between("!", "~")[:-1]
        ids, bounds = zip(
            *(
                self._encode_part(chunk)
                for chunk, _ in texts.pieces(no_split_mask, 2 * PORTION_BYTES)
            )
        )
        return np.concatenate(ids), sum(bounds)

    def _encode_part(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        spans = split_pieces(texts)
        pieces = (
            Texts(texts.data, np.append(spans.starts, len(texts.data)))
            .to_arrow()
            .dictionary_encode()
        )
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        packed = Texts.of(
            pa.array(
                map(self._merged.__getitem__, unique_pieces), pa.large_binary()
            ).take(pieces.indices)
        )
        return (
            packed.data.view(PACKED_ID),
            packed.offsets[spans.offsets] // PACKED_ID.itemsize,
        )

    def byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(self._token_lengths[ids])[:-1]

    def decode(self, ids: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
        token_bytes = self._tokens.take(ids)
        if token_bytes.null_count:
            raise ValueError("some token ids are null or not in the vocabulary")
        tokens = Texts.of(token_bytes)
        return Texts(tokens.data, tokens.offsets[bounds]).to_arrow()
