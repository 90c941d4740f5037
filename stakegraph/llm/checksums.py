"""Vectorized CRC-32 of byte ranges and their concatenations, matching ``zlib.crc32``.

Apart from a term that depends only on the length, the checksum is linear in its input and its initial value.
Each byte's contribution can therefore be looked up by how many bytes follow it, and the results combined with XOR.
"""

from __future__ import annotations

import zlib

import numpy as np

from stakegraph.llm.texts import eight_byte_windows

# Maximum range length covered by the lookup tables. Longer ranges are worth a separate zlib call.
TABLE_BYTES = 48


def _advance_crc(value: int, count: int) -> int:
    """Return the contribution of the initial CRC ``value`` to the checksum of any ``count`` bytes."""
    zeros = bytes(count)
    return zlib.crc32(zeros, value) ^ zlib.crc32(zeros)


ZERO_BYTES_CRCS = np.array(
    [zlib.crc32(bytes(count)) for count in range(TABLE_BYTES + 1)], np.uint32
)
# Row n holds the contribution of a CRC's most significant byte after n bytes. Each lower byte uses the next row.
CRC_TABLES = np.array(
    [
        [_advance_crc(byte << 24, n) for byte in range(256)]
        for n in range(TABLE_BYTES + 4)
    ],
    np.uint32,
)
# Lookup tables for the four byte pairs of an 8-byte block, whose first byte acts as a CRC's least significant byte.
CRC_PAIR_TABLES = [
    (CRC_TABLES[row - 1, :, None] ^ CRC_TABLES[row]).ravel() for row in (11, 9, 7, 5)
]


def crc32_of_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the CRC-32 of each non-empty range of ``data``, processing all ranges eight bytes at a time."""
    blocks = eight_byte_windows(data)
    lengths = ends - starts
    is_long = lengths > TABLE_BYTES
    # Left-pad the first block with zeros, which contribute nothing.
    padding = -lengths & 7
    crcs = _crc_of_blocks(blocks[starts] << (padding << 3).view(np.uint64))
    positions = starts + 8 - padding
    active = np.flatnonzero((lengths > 8) & ~is_long)
    while len(active):
        crcs[active] = _crc_of_blocks(blocks[positions[active]] ^ crcs[active])
        positions[active] += 8
        active = active[positions[active] < ends[active]]
    crcs ^= ZERO_BYTES_CRCS.take(lengths, mode="clip")
    crcs[is_long] = [
        zlib.crc32(data[start:end])
        for start, end in zip(starts[is_long], ends[is_long])
    ]
    return crcs


def crc32_combine(
    first_crcs: np.ndarray, second_crcs: np.ndarray, second_lengths: np.ndarray
) -> np.ndarray:
    """Return the CRC-32 of each concatenated pair of byte strings, given the CRCs of the two parts."""
    is_long = second_lengths > TABLE_BYTES
    crcs = second_crcs.copy()
    row_offsets = np.minimum(second_lengths, TABLE_BYTES) << 8
    for byte_index, byte in enumerate(
        first_crcs.astype("<u4").view(np.uint8).reshape(-1, 4).T
    ):
        crcs ^= CRC_TABLES[3 - byte_index :].take(row_offsets | byte)
    advanced_crcs = map(
        _advance_crc, first_crcs[is_long].tolist(), second_lengths[is_long].tolist()
    )
    crcs[is_long] = second_crcs[is_long] ^ np.fromiter(advanced_crcs, np.uint32)
    return crcs


def _crc_of_blocks(blocks: np.ndarray) -> np.ndarray:
    byte_pairs = blocks.astype("<u8", copy=False).view("<u2").reshape(-1, 4).T
    first, second, third, fourth = map(np.take, CRC_PAIR_TABLES, byte_pairs)
    return first ^ second ^ third ^ fourth
