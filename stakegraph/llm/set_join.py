"""Size-aware set similarity join on Jaccard similarity (Deng, Tao and Li, 2018).

With tokens sorted by ascending frequency, two similar sets share c tokens within their short *prefixes*.
Candidate generation depends on the size of the set:

- A *light* set has few c-token subsets in its prefix. It enumerates them and joins with sets that share one.
- A *heavy* set would have too many. It scans the inverted list of each prefix token and counts matches per set.

The size boundary between the two minimizes the estimated total cost. Every candidate pair is then verified.

Near-duplicates would produce a quadratic number of pairs, so the lists are scanned in rounds, with more probe
sets per list in each round. Pairs that are already connected are skipped, which preserves the connected components.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stakegraph.functions.grouping import summarize
from stakegraph.llm.texts import (
    to_list_array,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    segment_sums,
)
from stakegraph.operators.connectivity import connected_components
from stakegraph.plans.joins import HotKeys, many_to_many_join, lookup_join, salted_join
from stakegraph.plans.shipping import ship_package
from stakegraph.plans.sized import Sized, save
from stakegraph.plans.windows import top_n_per_group
from stakegraph.plans.workspace import scratch

# Approximate cost of sorting and shuffling one list entry, relative to scanning one.
ENTRY_COST = 100
# Cap on the estimated scan length. Longer lists are mostly near-duplicates, which connect after a few comparisons.
LONGEST_SCAN = 1_000
# Factor by which the number of probe sets per list grows each round.
WAVE_GROWTH = 30
# Sketch size in 64-bit words. Each bit stores the parity of the set's token count in one hash bucket.
SKETCH_WORDS = 16
CHUNK_TOKENS = 1 << 18

PREFIX_SCHEMA = "set bigint, size bigint, tokens array<bigint>, prefix array<bigint>, scan bigint, sketch array<bigint>"
# Set metadata stored on every list entry, so most pairs can be pruned during the join.
SET_COLUMNS = ("set", "size", "shared", "sketch")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SizeAwareJoin:
    """Link sets whose Jaccard similarity is at least ``threshold``.

    Light sets have at most ``boundary`` tokens and enumerate subsets of ``subset_size`` tokens. If ``boundary`` is
    not given, a cost model chooses it. Neither setting affects the connected components. With ``every_link``,
    already connected sets are compared too, so the work grows with the number of similar pairs.
    """

    threshold: Fraction
    subset_size: int = 2
    boundary: int | None = None
    every_link: bool = False

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.threshold.denominator > 10**6
            or self.subset_size < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, with up to six places, and subset_size positive"
            )

    def may_link(self, shared: str, size: str) -> str:
        """Build a SQL predicate for sets with enough ``shared`` tokens (found in another set) to reach the threshold."""
        return f"({shared}) * {self.threshold.denominator}L >= {size} * {self.threshold.numerator}L"

    def connect(self, sets: Sized) -> tuple[Sized, Sized]:
        """Self-join distinct sets, each given as a ``set`` id and its ``tokens``, which should be well-mixed hashes.

        Returns verified links (``src``, ``dst``, ``similarity``) that give the same connected components as all
        links would, and labels that map each linked ``id`` to the smallest id in its component, ``top``.
        """
        with scratch() as retain:
            prefixed_sets = self._with_prefixes(sets)
            boundary = (
                self.cheapest_boundary(prefixed_sets)
                if self.boundary is None
                else self.boundary
            )
            logger.info(
                "joining %d sets, of which those with up to %d tokens are light",
                prefixed_sets.rows,
                boundary,
            )
            links, labels = self._scan_in_waves(
                self._entries(prefixed_sets.df, boundary), prefixed_sets
            )
            labels = save(labels.df, labels)
            retain(links.folder, labels.folder)
        return links, labels

    def cheapest_boundary(self, prefixed_sets: Sized) -> int:
        """Estimate the cost of both strategies per size class and return the boundary with the lowest total cost.

        The length of a subset's list is estimated as the number of sets with the same leading prefix tokens.
        """
        c = self.subset_size
        n_subsets_expr = (
            " * ".join(f"double(size(prefix) - {i})" for i in range(c))
            + f" / {math.factorial(c)}"
        )
        prefix_costs_df = summarize(
            prefixed_sets.df,
            ["ceil(4 * log2(size)) AS size_class", f"xxhash64(slice(prefix, 1, {c}))"],
            largest="max(size)",
            light=f"sum({n_subsets_expr}) * ({ENTRY_COST} + least(count(*), {LONGEST_SCAN}))",
            heavy=f"sum(double({ENTRY_COST} * size(prefix) + scan))",
        )
        savings_df = summarize(
            prefix_costs_df,
            ["size_class"],
            largest="max(largest)",
            saving="sum(heavy - light)",
        )
        boundary, best_saving, total_saving = 0, 0.0, 0.0
        for _, max_size, saving in sorted(savings_df.collect()):
            if (total_saving := total_saving + saving) > best_saving:
                boundary, best_saving = max_size, total_saving
        return boundary

    def _with_prefixes(self, sets: Sized) -> Sized:
        """Count token frequencies, drop tokens and sets that cannot match, and build each set's sorted prefix."""
        ship_package(sets.df.sparkSession)
        exploded_df = sets.df.selectExpr(
            "set", "bigint(size(tokens)) AS size", "explode(tokens) AS token"
        )
        shared_tokens = save(
            summarize(exploded_df, ["token"], holders="count(*)").where("holders > 1")
        )
        # A token takes 8 bytes as an array element and 32 bytes as an exploded row.
        occurrences = replace(
            sets.narrowed(exploded_df),
            rows=sets.bytes // 8,
            widest_row=32,
            total_bytes=4 * sets.bytes,
        )
        # The shared token table grows with the corpus, so never broadcast it. The join spreads each set across
        # partitions, so partial aggregation before the next shuffle would save nothing.
        joined_df = salted_join(
            exploded_df,
            shared_tokens.df.hint("merge"),
            HotKeys.of(occurrences, ["token"]),
            "inner",
        )
        joined_df = joined_df.repartition("set")
        grouped_df = summarize(
            joined_df,
            ["set", "size"],
            tokens="collect_list(token)",
            holders="collect_list(holders)",
        )
        prefixed_sets = save(
            grouped_df.where(self.may_link("size(tokens)", "size")).mapInArrow(
                self._order, PREFIX_SCHEMA
            )
        )
        shared_tokens.discard()
        return prefixed_sets

    def _order(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(
                batch["tokens"].value_lengths().to_numpy(), CHUNK_TOKENS
            ):
                yield self._order_portion(batch[row_slice])

    def _order_portion(self, sets: pa.RecordBatch) -> pa.RecordBatch:
        n_shared = sets["tokens"].value_lengths().to_numpy().astype(np.int64)
        tokens = sets["tokens"].flatten().to_numpy()
        frequencies = sets["holders"].flatten().to_numpy()
        set_indices = np.repeat(np.arange(len(sets)), n_shared)
        sketches = np.zeros(len(sets) * SKETCH_WORDS, np.int64)
        np.bitwise_xor.at(
            sketches,
            set_indices * SKETCH_WORDS + (tokens >> 6) % SKETCH_WORDS,
            1 << (tokens & 63),
        )

        # Append the same c - 1 padding tokens to every set, so sets with only one common token still share c.
        order = np.lexsort((tokens, frequencies, set_indices))
        n_padding = self.subset_size - 1
        padding_positions = np.repeat(lengths_to_offsets(n_shared)[1:], n_padding)
        padded_tokens = np.insert(
            tokens[order], padding_positions, np.tile(np.arange(n_padding), len(sets))
        )
        scan_lengths = np.insert(
            np.minimum(frequencies[order], LONGEST_SCAN),
            padding_positions,
            LONGEST_SCAN,
        )
        min_overlap = -(
            -sets["size"].to_numpy()
            * self.threshold.numerator
            // self.threshold.denominator
        )
        prefix_lengths = n_shared - min_overlap + self.subset_size
        prefix_indices = concat_ranges(
            lengths_to_offsets(n_shared + n_padding)[:-1], prefix_lengths
        )
        return pa.record_batch(
            {
                "set": sets["set"],
                "size": sets["size"],
                "tokens": to_list_array(tokens, lengths_to_offsets(n_shared)),
                "prefix": to_list_array(
                    padded_tokens[prefix_indices], lengths_to_offsets(prefix_lengths)
                ),
                "scan": segment_sums(
                    scan_lengths[prefix_indices], lengths_to_offsets(prefix_lengths)
                ),
                "sketch": to_list_array(
                    sketches, np.arange(len(sets) + 1) * SKETCH_WORDS
                ),
            }
        )

    def _entries(self, prefixed_df: DataFrame, boundary: int) -> DataFrame:
        """Build the inverted index entries for each set. A match in a list counts as ``hits`` common tokens.

        A match requires ``home`` on at least one side. Light sets that could match a heavy set are also added to
        the single-token lists, with ``home`` false. ``reach`` is an upper bound on the overlap for an entry.
        """
        sets_df = prefixed_df.selectExpr("*", "bigint(size(tokens)) AS shared")
        max_overlap_expr = (
            f"least(shared, shared - place + {self.subset_size - 1}) AS reach"
        )
        near_heavy_df = sets_df.where(
            self.may_link("shared", f"{boundary + 1}L") + f" OR size > {boundary}"
        )
        inverted_df = near_heavy_df.selectExpr(
            *SET_COLUMNS, "posexplode(prefix) AS (place, list)"
        )
        inverted_df = inverted_df.selectExpr(
            "list",
            *SET_COLUMNS,
            max_overlap_expr,
            "1 AS hits",
            f"size > {boundary} AS home",
        )

        subsets_df = sets_df.where(f"size <= {boundary}").selectExpr(
            *SET_COLUMNS, "prefix", "0L AS list", "-1 AS place"
        )
        for _ in range(self.subset_size):
            exploded_df = subsets_df.selectExpr(
                "*",
                "posexplode(slice(prefix, place + 2, size(prefix))) AS (skipped, token)",
            )
            extension_exprs = (
                "xxhash64(list, token) AS list",
                "place + skipped + 1 AS place",
            )
            subsets_df = exploded_df.selectExpr(
                *SET_COLUMNS, "prefix", *extension_exprs
            )
        return inverted_df.union(
            subsets_df.selectExpr(
                "list", *SET_COLUMNS, max_overlap_expr, str(self.subset_size), "true"
            )
        )

    def _scan_in_waves(
        self, entries_df: DataFrame, prefixed_sets: Sized
    ) -> tuple[Sized, Sized]:
        """Scan the lists in rounds, removing each round's probe sets and updating the component ``label`` of the rest."""
        entries = save(entries_df.selectExpr("*", "set AS label", "1L AS members"))
        links = save(
            prefixed_sets.df.where("false").selectExpr(
                "set AS src", "set AS dst", "1D AS similarity"
            ),
            prefixed_sets,
        )
        labels = links.select("src AS id", "src AS top")
        probes_per_list = 1
        while True:
            pending, max_list_length = self._still_open(entries)
            entries.discard()
            if not pending.rows:
                return links, labels
            is_last_round = self.every_link or probes_per_list >= max_list_length
            probe_sets = save(
                (
                    pending.distinct("set").df
                    if is_last_round
                    else _select_leading_sets(pending, probes_per_list)
                ),
                pending,
            )
            candidates = save(self._candidates(pending, probe_sets), probe_sets)
            logger.debug(
                "%d sets scanned %d entries for %d candidates",
                probe_sets.rows,
                pending.rows,
                candidates.rows,
            )
            if candidates.rows:
                previous_link_count = links.rows
                links = save(links.df.union(self._verified(candidates, prefixed_sets)))
                labels = (
                    connected_components(links)
                    if links.rows > previous_link_count
                    else labels
                )
            if is_last_round:
                return links, labels
            entries = save(
                _relabel_entries(
                    lookup_join(pending, probe_sets, ["set"], "anti"), pending, labels
                )
            )
            pending.discard()
            probes_per_list *= WAVE_GROWTH

    def _still_open(self, entries: Sized) -> tuple[Sized, int]:
        """Return the entries that can still match in lists spanning multiple components, and the longest list's length."""
        is_open = "min(label) <> max(label) AND any(home)"
        list_stats_df = summarize(
            entries.df,
            ["list"],
            smallest="min(size)",
            length="count(*)",
            is_open=is_open,
        )
        open_lists = save(
            list_stats_df.where("is_open").drop("is_open"),
            entries,
            longest="coalesce(max(length), 0)",
        )
        pending_df = lookup_join(entries, open_lists, ["list"]).where(
            self._similar("reach", "size + smallest")
        )
        return save(pending_df.drop("smallest", "length")), open_lists.totals["longest"]

    def _candidates(self, entries: Sized, probe_sets: Sized) -> DataFrame:
        """Join the probe sets against all their lists and return the pairs with at least ``subset_size`` hits.

        Each differing sketch bit implies a token found in only one of the two sets, which bounds their overlap.
        """
        probe_columns = [
            f"{name} AS own_{name}" for name in entries.df.columns if name != "list"
        ]
        probe_df = lookup_join(entries, probe_sets, ["set"], "semi").selectExpr(
            "list", *probe_columns
        )
        hamming_distance = " + ".join(
            f"bit_count(sketch[{word}] ^ own_sketch[{word}])"
            for word in range(SKETCH_WORDS)
        )
        candidate_filter = f"""
            label <> own_label AND (home OR own_home)
            AND {self._similar('least(reach, own_reach)', 'size + own_size')}
            AND {self._similar(f'(shared + own_shared - ({hamming_distance})) DIV 2', 'size + own_size')}"""
        matches_df = many_to_many_join(
            save(probe_df, probe_sets), entries, ["list"]
        ).where(candidate_filter)
        pairs_df = summarize(matches_df, ["own_set", "set"], hits="sum(hits)").where(
            f"hits >= {self.subset_size}"
        )
        return pairs_df.selectExpr(
            "least(own_set, set) AS src", "greatest(own_set, set) AS dst"
        ).distinct()

    def _verified(self, candidates: Sized, prefixed_sets: Sized) -> DataFrame:
        endpoints_df = candidates.df.selectExpr(
            "src", "dst", "explode(array(src, dst)) AS set"
        )
        tokens_df = lookup_join(
            save(endpoints_df, candidates),
            prefixed_sets.select("set", "size", "tokens"),
            ["set"],
        )
        pairs_df = summarize(
            tokens_df, ["src", "dst"], sizes="sum(size)", both="collect_list(tokens)"
        )
        # Wrapping the overlap in explode() blocks filter pushdown, which would compute it twice.
        overlaps_df = pairs_df.selectExpr(
            "*", "explode(array(size(array_intersect(both[0], both[1])))) AS overlap"
        )
        similar_df = overlaps_df.where(self._similar("overlap", "sizes"))
        return similar_df.selectExpr(
            "src", "dst", "overlap / (sizes - overlap) AS similarity"
        )

    def _similar(self, overlap: str, sizes: str) -> str:
        """Build a SQL predicate for the Jaccard threshold, given two sets' ``overlap`` and the sum of their ``sizes``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"({overlap}) * {numerator + denominator}L >= ({sizes}) * {numerator}L"


def _select_leading_sets(entries: Sized, count: int) -> DataFrame:
    """Select the sets that rank in the top ``count`` of every list they appear in.

    Sets in small components rank first, because a list is finished once only one component remains in it. Ties go
    to the sets with the fewest unshared tokens, which are the most likely to link many others.
    """
    ranking = entries.select("list", "members", "size - shared AS unshared", "set")
    top_n_df = top_n_per_group(
        ranking, ["list"], ["members", "unshared", "set"], count, "place"
    )
    deltas_df = entries.df.selectExpr("set", "1 AS behind").union(
        top_n_df.selectExpr("set", "-1")
    )
    return (
        summarize(deltas_df, ["set"], behind="sum(behind)")
        .where("behind = 0")
        .select("set")
    )


def _relabel_entries(
    entries: DataFrame, size_bounds: Sized, labels: Sized
) -> DataFrame:
    """Update each entry with its set's component id (``label``) and component size (``members``)."""
    components_df = lookup_join(
        labels, labels.summarize(["top"], group_size="count(*)"), ["top"]
    )
    joined_df = lookup_join(
        size_bounds.narrowed(entries),
        labels.narrowed(components_df.withColumnRenamed("id", "set")),
        ["set"],
        "left",
    )
    passthrough_columns = [
        name for name in size_bounds.df.columns if name not in ("label", "members")
    ]
    return joined_df.selectExpr(
        *passthrough_columns,
        "coalesce(top, set) AS label",
        "coalesce(group_size, 1) AS members",
    )
