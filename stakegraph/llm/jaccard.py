"""Near-duplicate detection using the exact Jaccard similarity of word shingle sets.

Documents with identical sets form an equivalence *class*, which enters the join only once. Most classes are
pruned before the join: a set with too many shingles unique to it cannot reach the threshold, and counting a fixed
fraction of the shingles is usually enough to prove that. Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegraph.functions.grouping import summarize
from stakegraph.llm.corpus import (
    KEY,
    NULL_ID_SENTINEL,
    PORTION_BYTES,
    Columns,
    add_computed_columns,
    join_by_document_key,
    document_key,
)
from stakegraph.llm.passage_dedup import PASS_SETTINGS
from stakegraph.llm.set_join import SizeAwareJoin
from stakegraph.llm.texts import (
    GOLDEN_GAMMA,
    Texts,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    segment_sums,
)
from stakegraph.plans.joins import can_broadcast, lookup_join
from stakegraph.plans.sized import Sized, save
from stakegraph.session import default_settings

# The prefilter samples this multiple of the fraction of shingles by which two linked sets may differ.
SCREEN_MARGIN = Fraction(5, 2)


@dataclass(frozen=True)
class JaccardJoin:
    """Result of ``jaccard_join``: each document key's class, and the links and connected components among classes."""

    documents: DataFrame
    members: Sized
    class_links: Sized
    class_groups: Sized

    def groups(self) -> DataFrame:
        """Add ``n_shingles``, ``class_id`` and ``component_id`` to the documents.

        ``class_id`` is the smallest id with the same shingle set, and ``component_id`` is the smallest id in the
        connected component. Each is null if no row in that class or component has an id.
        """
        labelled_members = lookup_join(self.members, self.class_groups, ["set"], "left")
        id_exprs = [
            _restore_null_id(f"coalesce({name}, id)", name)
            for name in ("class_id", "component_id")
        ]
        return join_by_document_key(
            self.documents,
            labelled_members.selectExpr(*KEY, "size AS n_shingles", *id_exprs),
        )

    def links(self) -> DataFrame:
        """Return (``class_id``, ``linked_class_id``) pairs with their ``similarity``.

        The links span every connected component. Unless the join ran with ``every_link``, a link between classes
        that are already transitively connected may be omitted.
        """
        links = self.class_links
        for endpoint in ("src", "dst"):
            class_ids = self.class_groups.select(
                f"set AS {endpoint}", f"class_id AS {endpoint}_id"
            )
            links = lookup_join(links, class_ids, [endpoint])
        id_exprs = _restore_null_id(
            "least(src_id, dst_id)", "class_id"
        ), _restore_null_id("greatest(src_id, dst_id)", "linked_class_id")
        return links.selectExpr(*id_exprs, "similarity")


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float | str = 0.8,
    subset_size: int = 2,
    boundary: int | None = None,
    every_link: bool = False,
) -> JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Shingles are word n-grams with ASCII letters lowercased; a text shorter than ``shingle_words`` is one shingle. A
    null text, or one without words, has an empty set and is never linked. Rows are matched on text, not on id.
    The last three arguments are passed to ``SizeAwareJoin`` and do not affect the resulting groups.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    set_join = SizeAwareJoin(
        Fraction(str(similarity)), subset_size, boundary, every_link
    )
    texts = documents.select(*document_key(), "text")
    with default_settings(documents.sparkSession, PASS_SETTINGS):
        members, candidates = _find_candidate_sets(texts, shingle_words, set_join)
        candidate_keys_df = (
            F.broadcast(candidates.df)
            if can_broadcast(candidates)
            else candidates.df.hint("shuffle_hash")
        )
        compute_full_sets = partial(
            _summarize_shingle_sets, words=shingle_words, counted=Fraction(1)
        )
        shingled_df = add_computed_columns(
            texts.join(candidate_keys_df, KEY, "semi"),
            compute_full_sets,
            "set bigint, tokens array<bigint>",
        )
        sets = save(_deduplicate_sets(shingled_df.select("set", "tokens"), members))
        links, component_labels = set_join.connect(sets)
        sets.discard()
        candidates.discard()
        return JaccardJoin(
            documents, members, links, _assign_group_ids(members, component_labels)
        )


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the per-text offsets."""
    hash_chunks = []
    word_counts = np.zeros(len(texts), np.int64)
    for chunk, in_word in texts.pieces(~texts.is_space(), PORTION_BYTES):
        spans = chunk.runs(in_word)
        hash_chunks.append(chunk.lower().hashes(spans.starts, spans.ends))
        word_counts += spans.counts
    # Zero-pad short texts to the length of one shingle.
    padding = np.where(word_counts > 0, np.maximum(words - word_counts, 0), 0)
    word_hashes = np.insert(
        np.concatenate(hash_chunks),
        np.repeat(lengths_to_offsets(word_counts)[1:], padding),
        0,
    )
    ngram_hashes = np.zeros(max(len(word_hashes) - words + 1, 0), np.uint64)
    for position in range(words):
        ngram_hashes = mix64(
            ngram_hashes * GOLDEN_GAMMA
            + word_hashes[position : position + len(ngram_hashes)]
        )
    n_shingles = np.maximum(word_counts + padding - words + 1, 0)
    shingles = ngram_hashes[
        concat_ranges(lengths_to_offsets(word_counts + padding)[:-1], n_shingles)
    ]
    offsets = lengths_to_offsets(n_shingles)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(
        segment_sums(is_first[:-1], offsets)
    )


def _summarize_shingle_sets(texts: Texts, words: int, counted: Fraction) -> Columns:
    """Return each text's set hash, set size and shingles in the lowest ``counted`` fraction of the hash space."""
    shingles, offsets = shingle_sets(texts, words)
    is_sampled = shingles <= np.uint64(counted * (2**64 - 1) // 1)
    return {
        "set": segment_sums(mix64(shingles), offsets).view(np.int64),
        "size": np.diff(offsets),
        "tokens": to_list_array(
            shingles[is_sampled].view(np.int64),
            lengths_to_offsets(segment_sums(is_sampled, offsets)),
        ),
    }


def _find_candidate_sets(
    texts: DataFrame, words: int, set_join: SizeAwareJoin
) -> tuple[Sized, Sized]:
    """Return each document key's ``set`` and ``size``, and a representative key for each set that may have a link."""
    compute_sampled_sets = partial(
        _summarize_shingle_sets,
        words=words,
        counted=min(SCREEN_MARGIN * (1 - set_join.threshold), 1),
    )
    sampled_sets = save(
        add_computed_columns(
            texts, compute_sampled_sets, "set bigint, size bigint, tokens array<bigint>"
        ).drop("text")
    )
    # Identify empty sets by their digest so that they match nothing, not even each other.
    members_df = summarize(
        sampled_sets.df,
        [*KEY, "if(size = 0, digest, set) AS set", "size"],
        repeated="count(*) > 1",
    )
    members = save(members_df, flags=["repeated"])

    set_tokens_df = sampled_sets.df.selectExpr("set", "explode(tokens) AS token")
    token_stats_df = summarize(
        set_tokens_df, ["token"], set="min(set)", is_own="min(set) = max(set)"
    )
    unique_counts_df = summarize(
        token_stats_df.where("is_own"), ["set"], own="count(*)"
    )
    combined_df = members.df.where("size > 0").unionByName(
        unique_counts_df, allowMissingColumns=True
    )
    set_stats_df = summarize(
        combined_df,
        ["set"],
        id="min_by(id, digest)",
        digest="min(digest)",
        size="max(size)",
        own="sum(own)",
    )
    candidates = save(
        set_stats_df.where(set_join.may_link("size - coalesce(own, 0)", "size")).select(
            *KEY
        )
    )
    sampled_sets.discard()
    return members, candidates


def _deduplicate_sets(sets_df: DataFrame, members: Sized) -> DataFrame:
    """Deduplicate sets only if the input has duplicate rows; with one key per set, they cannot repeat otherwise."""
    return sets_df.dropDuplicates(["set"]) if members.totals["repeated"] else sets_df


def _assign_group_ids(members: Sized, component_labels: Sized) -> Sized:
    """Assign ``class_id`` and ``component_id`` to each set that has multiple members or a link."""
    classes = members.summarize(["set"], class_id="min(id)", copies="count(*)")
    labelled_classes = lookup_join(
        classes, component_labels.select("id AS set", "top"), ["set"], "left"
    )
    grouped_classes = save(
        labelled_classes.where("top IS NOT NULL OR copies > 1").withColumn(
            "top", F.coalesce("top", "set")
        ),
        component_labels,
    )
    component_ids = grouped_classes.summarize(["top"], component_id="min(class_id)")
    return save(
        lookup_join(grouped_classes, component_ids, ["top"]).select(
            "set", "class_id", "component_id"
        ),
        grouped_classes,
    )


def _restore_null_id(expression: str, alias: str) -> str:
    return f"nullif({expression}, {NULL_ID_SENTINEL}L) AS {alias}"
