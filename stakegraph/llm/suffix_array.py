"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and permuted LCP arrays."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from stakegraph.llm.texts import Texts, eight_byte_windows, lengths_to_offsets

# Marks a slot that the current scan has not filled yet. Slots it must skip hold 0, which induces no suffix.
PENDING = -1
SHORTEST_BLOCK, LONGEST_BLOCK = 1 << 10, 1 << 15


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. ``symbols`` are small non-negative integers."""
    if len(symbols) < 2:
        return np.arange(len(symbols), dtype=np.int32)
    is_s_type = _classify_suffixes(symbols)
    lms = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    if len(lms) > 1:
        ranks = _rank_lms_substrings(symbols, is_s_type, lms)
        lms = lms.take(
            suffix_array(ranks)
            if ranks.max() + 1 < len(ranks)
            else _invert_permutation(ranks)
        )
    return _induced_sort(symbols, is_s_type, lms)


def permuted_lcp_array(data: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length in bytes of each suffix and its predecessor in the suffix array ``sa``.

    If the same byte precedes both suffixes, the LCP is that of the previous position minus one, so only
    the irreducible positions are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    predecessor = np.full(size, size, np.int32)
    predecessor[sa[1:]] = sa[:-1]
    prev_byte = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    positions = np.flatnonzero(prev_byte[:size] != prev_byte[predecessor])
    match_ends = np.zeros(size, np.int32)
    windows = eight_byte_windows(data)
    left, right = positions, predecessor[positions]
    while len(positions):
        diff_bits = windows[left] ^ windows[right]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(left, right))
        match_ends[positions] = left + step
        active = np.flatnonzero(step == 8)
        positions = positions[active]
        left = left[active] + 8
        right = right[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes: those smaller than the next suffix at the first differing symbol."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    run_is_s_type = np.append(symbols[run_ends] < symbols[run_ends + 1], False)
    return np.repeat(
        run_is_s_type, np.diff(run_ends, prepend=-1, append=len(symbols) - 1)
    )


def _rank_lms_substrings(
    symbols: np.ndarray, is_s_type: np.ndarray, lms: np.ndarray
) -> np.ndarray:
    """Dense-rank the LMS substrings, which run from each leftmost S-type position to the next, inclusive.

    They are short and mostly duplicates, so they are dictionary-encoded and only the distinct ones are sorted.
    For equal symbols, S-type sorts after L-type.
    """
    codes = (symbols.astype(np.uint32) << 1 | is_s_type).astype(
        ">u2" if symbols.max() < 1 << 15 else ">u4"
    )
    bounds = np.append(lms + np.arange(len(lms)), len(codes) + len(lms) - 1)
    substrings = Texts(
        np.insert(codes, lms[1:], codes[lms[1:]]).view(np.uint8),
        bounds * codes.itemsize,
    )
    encoded = substrings.to_arrow().dictionary_encode()
    return _invert_permutation(pc.sort_indices(encoded.dictionary).to_numpy()).take(
        encoded.indices.to_numpy()
    )


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the full suffix array from the sorted LMS suffixes in two scans."""
    symbols = symbols.astype(np.int16 if symbols.itemsize == 1 else np.int32)
    sizes = np.bincount(symbols * 2 + is_s_type, minlength=2 * (int(symbols.max()) + 1))
    bounds = lengths_to_offsets(sizes)[::2]
    is_l_slot = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
    # The bucket of the suffix at the previous position, or -1 if it has the other type. The second scan runs
    # backwards, so its buckets are numbered from the end.
    prev_l_bucket = np.insert(np.where(is_s_type, -1, symbols)[:-1], 0, -1)
    prev_s_bucket = np.insert(
        np.where(is_s_type, symbols.max() - symbols, -1)[:-1], 0, -1
    )

    sa = np.where(is_l_slot, np.int32(PENDING), np.int32(0))
    buckets = symbols[sorted_lms[::-1]]
    sa[bounds[buckets + 1] - 1 - _ranks_in_runs(buckets)] = sorted_lms[::-1]
    heads = bounds[:-1].copy()
    sa[heads[symbols[-1]]] = len(symbols) - 1
    heads[symbols[-1]] += 1
    _scan(sa, prev_l_bucket, heads)
    reversed_sa = np.where(is_l_slot[::-1], sa[::-1], PENDING)
    _scan(reversed_sa, prev_s_bucket, len(symbols) - bounds[:0:-1])
    return reversed_sa[::-1]


def _scan(sa: np.ndarray, prev_bucket: np.ndarray, heads: np.ndarray) -> None:
    """Scan ``sa`` in place, writing the suffix that starts one position before each entry to its bucket's head.

    The slots before the next ``PENDING`` one are independent, so they are processed as one vectorized block.
    """
    start, block_size = 0, SHORTEST_BLOCK
    while start < len(sa):
        block = sa[start : start + block_size]
        first_pending = block.argmin()
        if block[first_pending] == PENDING:
            block = block[:first_pending]
        start = start + len(block)
        block_size = min(max(4 * len(block), SHORTEST_BLOCK), LONGEST_BLOCK)
        buckets = prev_bucket.take(block)
        inducing = (buckets >= 0).nonzero()[0]
        buckets, sort_indices = _stable_sort_with_indices(buckets[inducing])
        slots = heads[buckets] + _ranks_in_runs(buckets)
        sa[slots] = block[inducing[sort_indices]] - 1
        np.maximum.at(heads, buckets, slots + 1)


def _stable_sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted values and their original indices, preserving the order of ties."""
    keys = values.astype(np.int64) << 32 | np.arange(len(values))
    keys.sort()
    return keys >> 32, keys & 0xFFFFFFFF


def _ranks_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values."""
    ranks = np.arange(len(values))
    ranks[1:] -= np.maximum.accumulate(ranks[1:] * (values[1:] != values[:-1]))
    return ranks
