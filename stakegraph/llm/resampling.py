"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Word unigrams and bigrams are hashed into buckets. A bucket's *gain* is the log ratio of its probability in the
target to that in the corpus, and a document's *weight* is the mean gain of its features. Adding Gumbel noise to
the weight gives a *score*, so the top scores form a weighted sample without replacement. All three are
fixed-point integers in thousandths of a nat, which makes every sum exact and order-independent.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegraph.llm.checksums import crc32_combine, crc32_of_ranges
from stakegraph.llm.corpus import (
    KEY,
    PORTION_BYTES,
    Columns,
    add_computed_columns,
    join_by_document_key,
    document_key,
    seeded_digest,
    text_bytes,
    chunk_text_batches,
)
from stakegraph.llm.selection import rank_smallest_k
from stakegraph.llm.texts import Texts, lengths_to_offsets, segment_sums
from stakegraph.plans.joins import lookup_join
from stakegraph.plans.shipping import ship_package
from stakegraph.plans.sized import save

UNITS_PER_NAT = 1000
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# Lookup table for appending a space to a running CRC-32, indexed by the checksum's low byte.
SPACE_CRC_TABLE = np.array(
    [zlib.crc32(b" ", low_byte) for low_byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class ImportanceModel:
    """Log probability ratio (gain) per feature bucket. The model size is independent of the training data."""

    gains: np.ndarray

    @classmethod
    def fit(
        cls, corpus: DataFrame, target: DataFrame, buckets: int = 10_000
    ) -> ImportanceModel:
        """Fit on the ``text`` of every row in both DataFrames. An empty one gives a uniform bucket distribution."""
        corpus_counts, target_counts = (
            counts + 1.0 for counts in _count_feature_buckets(corpus, target, buckets)
        )
        ratios = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        return cls(
            np.array(
                [
                    math.floor(UNITS_PER_NAT * math.log(ratio))
                    for ratio in ratios.tolist()
                ],
                np.int64,
            )
        )

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight`` (rounded down). All are 0 for a text with no words."""
        return add_computed_columns(
            documents, self._weights, "n_words bigint, n_features bigint, weight bigint"
        )

    def _weights(self, texts: Texts) -> Columns:
        n_features, gain_sums = np.zeros((2, len(texts)), np.int64)
        for checksums, counts in _hash_ngrams(texts):
            n_features += counts
            gain_sums += segment_sums(
                self.gains[checksums % len(self.gains)], lengths_to_offsets(counts)
            )
        weights = gain_sums // np.maximum(n_features, 1)
        return {
            "n_words": (n_features + 1) // 2,
            "n_features": n_features,
            "weight": weights,
        }


def resample(
    documents: DataFrame,
    model: ImportanceModel,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Sample ``percent`` of the documents that have at least ``min_words`` words, rounding the count down.

    Adds the ``ImportanceModel.weigh`` columns, ``score`` and ``rank``, which starts at 1 for the highest score.
    Unsampled documents, including null and empty texts, have a null rank. Ties are broken by the smaller id.
    Rows with the same id and text count as one document and share a rank. Rows with a null id get the same noise.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be from 0 to 100, not {percent}")
    uniform = (
        F.conv(F.left(seeded_digest(seed), F.lit(8)), 16, 10).cast("double") + 0.5
    ) / 2.0**32
    gumbel_noise = F.floor(-UNITS_PER_NAT * F.ln(-F.ln(uniform)))
    weighted_df = model.weigh(
        documents.select(*document_key(), gumbel_noise.alias("noise"), "text")
    )
    columns = [
        "n_words",
        "n_features",
        "weight",
        "weight + noise AS score",
        f"n_words >= {min_words:d} AS eligible",
    ]
    scored = save(weighted_df.selectExpr(*KEY, *columns).distinct(), flags=["eligible"])

    eligible = scored.only("eligible").select("-score AS shortfall", *KEY)
    ranks_df = rank_smallest_k(
        eligible, ["shortfall", *KEY], percent * eligible.rows // 100, seed
    )
    ranked_df = lookup_join(
        scored, eligible.narrowed(ranks_df.drop("shortfall")), KEY, "left"
    )
    return join_by_document_key(documents, ranked_df.drop("eligible"))


def _count_feature_buckets(
    corpus: DataFrame, target: DataFrame, buckets: int
) -> np.ndarray:
    """Count features per bucket for both inputs in one job. Each task emits at most one row per bucket."""
    ship_package(corpus.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for chunk in chunk_text_batches(batches):
            for checksums, _ in _hash_ngrams(Texts.of(chunk["text"])):
                counts += np.bincount(checksums % buckets, minlength=buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    def compute_partial_counts(df: DataFrame, side: int) -> DataFrame:
        partial_df = df.select(text_bytes().alias("text")).mapInArrow(
            count_partition, "bucket bigint, count bigint"
        )
        return partial_df.withColumn("side", F.lit(side))

    totals = np.zeros((2, buckets))
    counts_df = compute_partial_counts(corpus, 0).union(
        compute_partial_counts(target, 1)
    )
    for side, bucket, total in (
        counts_df.groupBy("side", "bucket").sum("count").collect()
    ):
        totals[side, bucket] = total
    return totals


def _hash_ngrams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of unigram and bigram CRC-32 checksums, each with the number of checksums per text.

    Bigram checksums are combined from the unigram checksums, so no n-gram strings are materialized.
    """
    normalized = Texts(
        np.frombuffer(texts.data.tobytes().translate(WORD_TRANSLATION_TABLE), np.uint8),
        texts.offsets,
    )
    last_checksum = np.zeros(1, np.uint32)
    last_text_index = np.full(1, -1)
    for chunk, in_word in normalized.pieces(normalized.data != ord(" "), PORTION_BYTES):
        if not (spans := chunk.runs(in_word)):
            continue
        unigram_crcs = crc32_of_ranges(chunk.data, spans.starts, spans.ends)
        previous_crcs = np.concatenate([last_checksum, unigram_crcs[:-1]])
        prefix_crcs = (previous_crcs >> 8) ^ SPACE_CRC_TABLE[previous_crcs & 0xFF]
        bigram_crcs = crc32_combine(prefix_crcs, unigram_crcs, spans.lengths)
        is_same_text = spans.owners == np.concatenate(
            [last_text_index, spans.owners[:-1]]
        )
        yield unigram_crcs, spans.counts
        yield bigram_crcs[is_same_text], segment_sums(is_same_text, spans.offsets)
        last_checksum = unigram_crcs[-1:]
        last_text_index = spans.owners[-1:]
