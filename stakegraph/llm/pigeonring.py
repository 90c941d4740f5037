"""Groups 64-bit fingerprints by Hamming distance, with the pigeonring filter (Qin and Xiao, 2018).

The bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there is a start
segment from which, for every length l, the chain of l consecutive segments differs in at most l * d / m bits.
With m = d + 1 the start segment matches exactly, so it serves as a bucket key, and the longer chains prune the
bucket's candidate pairs before the full distance check.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegraph.operators.connectivity import connected_components
from stakegraph.plans.joins import lookup_join, get_shuffle_partitions
from stakegraph.plans.shipping import ship_package
from stakegraph.plans.sized import Sized, save, union_all

FINGERPRINT_BITS = 64
# Approximate number of bucket members that a task processes at a time.
MEMBERS_PER_PARTITION = 1 << 17


def hamming_components(
    fingerprints: Sized, max_distance: int, bucket_limit: int = 1024
) -> Sized:
    """Label each distinct ``fingerprint`` that has a neighbour within ``max_distance`` bits with its ``component``.

    The result is exact, and no fingerprint is compared with more than ``bucket_limit`` others per bucket.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 4 or bucket_limit < 2**max_distance:
        raise ValueError(
            f"max_distance must be under {FINGERPRINT_BITS // 4}, and bucket_limit at least 2 ** max_distance"
        )
    spark = fingerprints.df.sparkSession
    ring_filter = PigeonringFilter(max_distance)
    ship_package(spark)

    def find_edges(members: pa.Table) -> pa.Table:
        return _find_spanning_edges(members.sort_by("bucket"), ring_filter)

    members_df, n_members = _assign_buckets(fingerprints, ring_filter, bucket_limit)
    n_partitions = max(
        n_members // MEMBERS_PER_PARTITION, 2 * get_shuffle_partitions(spark)
    )
    grouped = members_df.withColumn(
        "part", F.pmod("bucket", F.lit(n_partitions))
    ).groupBy("part")
    components = connected_components(
        save(grouped.applyInArrow(find_edges, "src bigint, dst bigint"))
    )
    return components.select("id AS fingerprint", "top AS component")


@dataclass(frozen=True)
class PigeonringFilter:
    max_distance: int

    @property
    def size(self) -> int:
        return self.max_distance + 1

    @property
    def segments(self) -> np.ndarray:
        """The bit mask of each segment."""
        bounds = [FINGERPRINT_BITS * i // self.size for i in range(self.size + 1)]
        return np.array(
            [(1 << end) - (1 << start) for start, end in itertools.pairwise(bounds)],
            np.uint64,
        )

    def viable(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs for which every chain from the start segment is within its distance bound."""
        candidates = np.arange(len(differences))
        segments = self.segments
        chain_masks = np.zeros_like(segments)
        for length in range(1, self.size):
            chain_masks |= np.roll(segments, 1 - length)
            bound = length * self.max_distance // self.size
            candidates = candidates[
                np.bitwise_count(
                    differences[candidates] & chain_masks[starts[candidates]]
                )
                <= bound
            ]
        return candidates


def _assign_buckets(
    fingerprints: Sized, ring_filter: PigeonringFilter, bucket_limit: int
) -> tuple[DataFrame, int]:
    """Assign each fingerprint to one ``bucket`` per ``start`` segment, and return the rows and the row count.

    Oversized buckets are split until all are within the limit. The bits that vary within such a bucket are
    distributed round-robin into m subsets, and each subset extends the bucket key to form new buckets. Neighbours
    match exactly on at least one subset, so they still share a bucket.
    """
    segment_masks = F.array(
        *(
            F.lit(mask).cast("bigint")
            for mask in ring_filter.segments.view(np.int64).tolist()
        )
    )
    members_df = fingerprints.df.select(
        "fingerprint", F.posexplode(segment_masks).alias("start", "mask")
    )
    small_bucket_dfs = []
    n_members = fingerprints.rows * ring_filter.size
    while True:
        members_df = members_df.selectExpr(
            "*", "xxhash64(start, mask, fingerprint & mask) AS bucket"
        )
        varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
        bucket_stats_df = members_df.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized = save(
            bucket_stats_df.where(F.col("size") > bucket_limit), members="sum(size)"
        )
        if not oversized.rows:
            return union_all([*small_bucket_dfs, members_df]).drop("mask"), n_members
        flagged_df = save(
            lookup_join(
                members_df, oversized.select("bucket", "varying"), ["bucket"], "left"
            )
        ).df
        small_bucket_dfs.append(flagged_df.where("varying IS NULL").drop("varying"))
        members_df = flagged_df.where("varying IS NOT NULL").selectExpr(
            "fingerprint", "start", _split_mask_expr(ring_filter.size)
        )
        n_members += oversized.totals["members"] * (ring_filter.size - 1)


def _split_mask_expr(n_splits: int) -> str:
    bits = f"filter(transform(sequence(0, {FINGERPRINT_BITS - 1}), bit -> shiftleft(1L, bit)), bit -> (varying & bit) <> 0)"
    mask = f"aggregate(filter({bits}, (bit, turn) -> turn % {n_splits} = hand), mask, (wider, bit) -> wider | bit)"
    return f"explode(transform(sequence(0, {n_splits - 1}), hand -> {mask})) AS mask"


def _find_spanning_edges(members: pa.Table, ring_filter: PigeonringFilter) -> pa.Table:
    """Compare all pairs within each bucket, and return a spanning forest with at most one edge per fingerprint."""
    buckets = members["bucket"].to_numpy()
    starts = members["start"].to_numpy()
    fingerprints = members["fingerprint"].to_numpy()
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    parents = np.arange(len(nodes))
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    rows = np.arange(len(buckets))
    for offset in range(1, (bucket_ends - rows).max()):
        rows = rows[rows + offset < bucket_ends[rows]]
        differences = (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
        candidates = ring_filter.viable(differences, starts[rows])
        matches = rows[
            candidates[
                np.bitwise_count(differences[candidates]) <= ring_filter.max_distance
            ]
        ]
        _union(parents, node_indices[matches], node_indices[matches + offset])
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.table({"src": nodes[non_roots], "dst": nodes[_find(parents, non_roots)]})


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, applying path halving in place."""
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes
