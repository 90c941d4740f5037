import zlib

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from stakegraph.llm.checksums import TABLE_BYTES, crc32_combine, crc32_of_ranges
from stakegraph.llm.texts import lengths_to_offsets

PAYLOADS_BY_LENGTH = [
    np.random.default_rng(length).bytes(length)
    for length in (*range(1, 2 * TABLE_BYTES), 1 << 20)
]


@given(st.lists(st.binary(min_size=1, max_size=2 * TABLE_BYTES)))
@example([])
@example([b"\0", bytes(8), bytes(9), b"\xff" * 16])
@example(PAYLOADS_BY_LENGTH)
@settings(deadline=None, database=None)
def test_crc32_matches_zlib(payloads):
    offsets = lengths_to_offsets(
        np.array([len(payload) for payload in payloads], np.int64)
    )
    checksums = crc32_of_ranges(
        np.frombuffer(b"".join(payloads), np.uint8), offsets[:-1], offsets[1:]
    )
    assert checksums.tolist() == [zlib.crc32(payload) for payload in payloads]
    combined = crc32_combine(checksums[:-1], checksums[1:], np.diff(offsets)[1:])
    assert combined.tolist() == [
        zlib.crc32(first + second) for first, second in zip(payloads, payloads[1:])
    ]
