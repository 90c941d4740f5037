"""Batches of texts stored as flat byte arrays, so that a task can vectorize NumPy calls across documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in a batch. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


@dataclass(frozen=True)
class Texts:
    """Byte strings in one contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> Texts:
        """Create a view of an Arrow string or binary array, treating nulls as empty texts."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def is_space(self) -> np.ndarray:
        return (self.data == ord(" ")) | self.between("\t", "\r")

    def starts_character(self) -> np.ndarray:
        return self.data & 0xC0 != 0x80

    def lower(self) -> Texts:
        """Lowercase ASCII letters only, which preserves all offsets."""
        return Texts(
            self.data | (self.between("A", "Z").view(np.uint8) << 5), self.offsets
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text. Sparser masks are faster."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return Spans(
            starts,
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def words(self, word_mask: np.ndarray) -> tuple[Texts, Spans]:
        """Return the runs selected by ``word_mask`` as texts with one trailing space, and their source spans."""
        spans = self.runs(word_mask)
        offsets = lengths_to_offsets(spans.lengths + 1)
        is_content = np.ones(offsets[-1], bool)
        is_content[offsets[1:] - 1] = False
        data = np.full(offsets[-1], ord(" "), np.uint8)
        data[is_content] = self.data[word_mask]
        return Texts(data, offsets), spans

    def pieces(
        self, word_mask: np.ndarray, chunk_size: int
    ) -> Iterator[tuple[Texts, np.ndarray]]:
        """Split the batch at word boundaries into one or more chunks of about ``chunk_size`` bytes, with their masks.

        Every chunk has an entry for every text, and most of those entries are empty. Processing in chunks keeps
        the arrays small, even if a single text is very long.
        """
        start = 0
        while True:
            remaining = word_mask[start + chunk_size :]
            boundary = int(remaining.argmin()) if len(remaining) else 0
            end = (
                start + chunk_size + boundary
                if len(remaining) and not remaining[boundary]
                else len(word_mask)
            )
            yield Texts(
                self.data[start:end], np.clip(self.offsets, start, end) - start
            ), word_mask[start:end]
            if (start := end) == len(word_mask):
                return

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the full content of each non-empty byte range, eight bytes at a time."""
        block_counts = (ends - starts + 7) >> 3
        block_offsets = segment_positions(block_counts) << 3
        positions = np.repeat(starts, block_counts) + block_offsets
        excess_bits = np.maximum(positions + 8 - np.repeat(ends, block_counts), 0) << 3
        blocks = eight_byte_windows(self.data)[positions] << excess_bits.view(np.uint64)
        return segment_sums(
            mix64(
                blocks + (block_offsets + excess_bits).view(np.uint64) * GOLDEN_GAMMA
            ),
            lengths_to_offsets(block_counts),
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment, given the segment lengths."""
    return concat_ranges(np.zeros(len(lengths), np.int64), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. The last offset must equal ``len(values)``."""
    non_empty = offsets[:-1] < offsets[1:]
    totals = np.zeros(
        len(non_empty), np.int64 if values.dtype == bool else values.dtype
    )
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any of the ranges, which may overlap."""
    starts, ends = np.sort(starts), np.sort(ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded eight bytes at each position, including the end, as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def chunk_slices(lengths: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Split rows into slices whose total length, excluding each slice's last row, is less than ``chunk_size``."""
    _, starts = np.unique(
        lengths_to_offsets(lengths)[:-1] // chunk_size, return_index=True
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(lengths)])
