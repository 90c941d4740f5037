"""Quality filtering: two fixed rules, then an isolation forest over rule statistics with a calibrated threshold."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakegraph.llm.corpus import KEY, join_by_document_key, document_key
from stakegraph.llm.isolation_forest import IsolationForest
from stakegraph.llm.rule_statistics import add_rule_statistics
from stakegraph.plans.sized import save

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Number of histogram bins per unit of anomaly score, used to calibrate the threshold.
SCORE_STEPS = 10_000
# Added to each denominator, so that one unusual word in a short text does not produce an extreme ratio.
PRIORS = {"word_chars": 100, "n_words": 20, "n_lines": 20}
# The forest's features are ratios, listed here as numerator column to denominator column.
RATIO_DENOMINATORS = {
    "n_words": "word_chars",
    "n_symbols": "word_chars",
    "n_capitals": "word_chars",
    "n_non_letters": "word_chars",
    "n_letterless_words": "n_words",
    "n_repeat_words": "n_words",
    "n_stutters": "n_words",
    "n_dup_lines": "n_lines",
}


def score_quality(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000, seed: int = 0
) -> DataFrame:
    """Add the rule statistics, ``base_failed``, ``anomaly_score`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad) for a subset of the documents; see
    ``QualityModel.fit`` for how they and ``sample_rows`` are used. A null or empty text fails the base rules.
    A document is scored on its text alone, so identical texts get identical results regardless of their ids.
    """
    keyed_df = documents.select(*document_key(), "doc_id", "text")
    stats_df = save(add_rule_statistics(keyed_df).drop("text").distinct()).df
    scored_df = QualityModel.fit(stats_df, labels, sample_rows, seed).judge(stats_df)
    return join_by_document_key(documents, scored_df.drop("doc_id"))


def fails_base_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest, and the anomaly score at or above which a document is rejected."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        labels: DataFrame,
        sample_rows: int = 20_000,
        seed: int = 0,
    ) -> QualityModel:
        """Fit the forest on at most ``sample_rows`` good documents, and calibrate the threshold on all labelled ones.

        Only documents that pass the base rules are used. Null labels are ignored, and an id with conflicting
        labels counts as bad. Unless there are both good and bad documents, the forest rejects nothing.
        """
        is_good = (F.min("quality") == 1).alias("good")
        doc_labels_df = (
            labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(is_good)
        )
        features_df = stats_df.where(~fails_base_rules()).select(
            *KEY, "doc_id", _feature_array().alias("point")
        )
        labelled = save(features_df.join(doc_labels_df, "doc_id"), flags=["good"])
        # Downsample before the top-k, or else every partition would send a full sample of its own.
        sample_hash = F.xxhash64(F.lit(seed), *KEY)
        downsample_factor = max(labelled.totals["good"] // sample_rows, 1)
        downsampled_df = labelled.df.where(
            F.col("good") & (sample_hash % downsample_factor == 0)
        )
        sample = downsampled_df.orderBy(sample_hash).select("point").take(sample_rows)
        forest = IsolationForest.fit(
            np.array([row.point for row in sample]).reshape(
                -1, len(RATIO_DENOMINATORS)
            ),
            seed=seed,
        )
        binned_df = labelled.df.select(
            F.floor(_anomaly_scores(forest, F.col("point")) * SCORE_STEPS).alias(
                "step"
            ),
            "good",
        )
        histogram = np.zeros((2, SCORE_STEPS + 1), np.int64)
        for score_bin, label, count in (
            binned_df.groupBy("step", "good").count().collect()
        ):
            histogram[int(label), score_bin] = count
        labelled.discard()
        return cls(forest, _find_best_threshold(*histogram))

    def judge(self, stats_df: DataFrame) -> DataFrame:
        scored_df = stats_df.withColumn("base_failed", fails_base_rules())
        scored_df = scored_df.withColumn(
            "anomaly_score", _anomaly_scores(self.forest, _feature_array())
        )
        return scored_df.withColumn(
            "kept", ~F.col("base_failed") & (F.col("anomaly_score") < self.threshold)
        )


def _feature_array() -> Column:
    """Return the feature vector. The square root stabilizes the variance across small and large ratios."""
    return F.array(
        *(
            F.sqrt(F.col(count) / (F.col(total) + PRIORS[total]))
            for count, total in RATIO_DENOMINATORS.items()
        )
    )


def _anomaly_scores(forest: IsolationForest, features: Column) -> Column:
    def score_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(
                vectors.flatten().to_numpy().reshape(-1, len(RATIO_DENOMINATORS))
            )
        )

    return F.arrow_udf(score_batch, "double")(features)


def _find_best_threshold(bad_counts: np.ndarray, good_counts: np.ndarray) -> float:
    """Return the median of the thresholds that misclassify the fewest labelled documents."""
    if not bad_counts.any() or not good_counts.any():
        return float("inf")
    errors = good_counts.sum() + np.cumsum(bad_counts - good_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] + 1) / SCORE_STEPS
