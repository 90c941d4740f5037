"""Near-duplicate detection: SimHash fingerprints over word shingles, linked by Hamming distance."""

from __future__ import annotations

import itertools
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegraph.llm.corpus import (
    KEY,
    NULL_ID_SENTINEL,
    Columns,
    add_computed_columns,
    join_by_document_key,
    document_key,
    unique_column_name,
)
from stakegraph.llm.pigeonring import hamming_components
from stakegraph.llm.texts import Texts, lengths_to_offsets, concat_ranges, segment_sums
from stakegraph.plans.joins import lookup_join
from stakegraph.plans.sized import save

SHINGLE_SEED = 42


def simhash(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, a bigint with the bits that are set in more than half of the text's shingle hashes.

    Shingles are word n-grams with A-Z lowercased, joined by spaces and hashed with XXH64. A text with fewer than
    ``shingle_words`` words is a single shingle. A null text or one with no words has fingerprint 0.
    """
    return add_computed_columns(
        documents,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest id in the document's connected component.

    Rows are linked when their fingerprints differ in at most ``max_distance`` bits; equal ids do not link them.
    Texts with no words are grouped like any others. A component whose ids are all null gets a null ``component_id``.
    """
    component_id = F.nullif(F.col("first_id"), F.lit(NULL_ID_SENTINEL)).alias(
        "component_id"
    )
    return join_by_document_key(
        documents,
        _groups(documents, shingle_words, max_distance).select(
            *KEY, "fingerprint", component_id
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, breaking ties arbitrarily."""
    min_id_df = _groups(documents, shingle_words, max_distance).where("id = first_id")
    canonical_keys_df = (
        min_id_df.groupBy("component", "id")
        .agg(F.min("digest").alias("digest"))
        .select(*KEY)
    )
    key_columns = [unique_column_name(documents, f"row_{name}") for name in KEY]
    deduplicated_df = documents.withColumns(
        dict(zip(key_columns, document_key()))
    ).dropDuplicates(key_columns)
    return join_by_document_key(
        deduplicated_df,
        canonical_keys_df,
        "inner",
        [F.col(name) for name in key_columns],
    ).drop(*key_columns)


def _groups(documents: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each document key with its ``fingerprint``, ``component`` and the component's ``first_id``.

    Fingerprints are deduplicated first, so the search processes each one once however many documents share it.
    """
    fingerprints = save(
        simhash(documents.select(*document_key(), "text"), shingle_words)
        .drop("text")
        .distinct()
    )
    distinct_fingerprints = save(
        fingerprints.summarize(
            ["fingerprint"], first_id="min(id)", documents="count(*)"
        ).df
    )
    # Most documents are singletons and need no label.
    components = lookup_join(
        distinct_fingerprints,
        hamming_components(distinct_fingerprints, max_distance),
        ["fingerprint"],
        "left",
    )
    components = save(
        _fill_singleton_components(
            components.where("component IS NOT NULL OR documents > 1")
        )
    )
    min_ids = components.summarize(["component"], first_id="min(first_id)")
    labels = save(
        lookup_join(
            components.select("fingerprint", "component"),
            min_ids,
            ["component"],
            "left",
        )
    )
    labelled_df = _fill_singleton_components(
        lookup_join(fingerprints, labels, ["fingerprint"], "left")
    )
    return labelled_df.withColumn("first_id", F.coalesce("first_id", "id"))


def _fill_singleton_components(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.withColumn("component", F.coalesce("component", "fingerprint"))


def _compute_fingerprints(texts: Texts, shingle_words: int) -> Columns:
    words, spans = texts.lower().words(~texts.is_space())
    shingle_widths = np.minimum(spans.counts, shingle_words)
    n_shingles = np.where(shingle_widths > 0, spans.counts - shingle_widths + 1, 0)
    first_words = concat_ranges(spans.offsets[:-1], n_shingles)
    starts = words.offsets[first_words]
    ends = words.offsets[first_words + np.repeat(shingle_widths, n_shingles)] - 1
    shingles = map(
        words.data.tobytes().__getitem__,
        map(slice, memoryview(starts), memoryview(ends)),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SHINGLE_SEED)),
        np.uint64,
        len(starts),
    )
    # Count two bit positions per pass by packing one counter into each half of a 64-bit sum.
    fingerprints = np.zeros(len(texts), np.int64)
    offsets = lengths_to_offsets(n_shingles)
    for bit in range(32):
        packed_counts = segment_sums(
            hashes >> bit & np.uint64(1 << 32 | 1), offsets
        ).view(np.int64)
        for bit_offset, bit_counts in (
            (0, packed_counts & 0xFFFFFFFF),
            (32, packed_counts >> 32),
        ):
            fingerprints |= (2 * bit_counts > n_shingles).astype(
                np.int64
            ) << bit + bit_offset
    return {"fingerprint": fingerprints}
