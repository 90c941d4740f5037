from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stakegraph.llm import queries, rule_statistics
from stakegraph.llm.corpus import read_table
from stakegraph.llm.isolation_forest import IsolationForest
from stakegraph.llm.quality import score_quality
from stakegraph.llm.texts import Texts
from tests.llm import samples


def brute_force(text):
    words = samples.split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if samples.split_words(line)]
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
        not failed,
    )


def test_statistics_match_brute_force_and_only_base_rules_apply_without_labels(
    spark, data_root, tmp_path
):
    at_threshold = "a b c d e x a b c d e " + " ".join(map(str, range(39)))
    edge_cases = [
        "a b c d e",
        "a b c d e",
        "a a a a a a",
        "x\nx \n \n \nx\n<#>",
        at_threshold,
        at_threshold[:-3],
    ]
    rows = samples.with_edge_case_texts(
        [*samples.load_sample_rows(data_root), *enumerate(edge_cases, 1000)]
    )
    report = queries.quality_verdicts(spark, samples.write_data_folder(tmp_path, rows))
    assert samples.collect_by_id(report, *report.columns[1:-1]) == {
        doc_id: brute_force(text) for doc_id, text in rows
    }


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "a b a ", "É#", "1", "\n", " "])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_statistics_are_independent_of_chunk_size(texts):
    def compute_statistics():
        return {
            name: counts.tolist()
            for name, counts in rule_statistics._count(
                Texts.of(pa.array(texts))
            ).items()
        }

    baseline = compute_statistics()
    base_stats = zip(
        *(
            baseline[name]
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        )
    )
    assert list(base_stats) == [brute_force(text)[:5] for text in texts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(rule_statistics, "PORTION_BYTES", 2)
        assert compute_statistics() == baseline


def test_isolation_forest_scores_outliers_above_training_data():
    inliers = np.random.default_rng(0).uniform(0.2, 0.3, (500, 4)) * [1, 1, 1, 0]
    forest = IsolationForest.fit(inliers)
    outliers = np.array([[0.25, 0.25, 0.25, 0.6], [0.9, 0.25, 0.25, 0]])
    assert forest.scores(outliers).min() > forest.scores(inliers).max()


def test_anomaly_score_matches_path_length_formula():
    rng = np.random.default_rng(1)
    sample = rng.random((40, 3)) ** 3
    points = rng.random((25, 3))
    forest = IsolationForest.fit(sample, trees=7, depth=5)

    def average_path_length(size):
        return (
            2 * (np.log(size - 1) + np.euler_gamma - (size - 1) / size)
            if size > 2
            else int(size == 2)
        )

    def path_length(point, features, thresholds, node_samples=sample, node=0):
        if len(node_samples) <= 1 or node >= len(thresholds):
            return average_path_length(len(node_samples))
        goes_right = point[features[node]] >= thresholds[node]
        child_samples = node_samples[
            (node_samples[:, features[node]] >= thresholds[node]) == goes_right
        ]
        return 1 + path_length(
            point, features, thresholds, child_samples, 2 * node + 1 + goes_right
        )

    lengths = [
        np.mean(
            [path_length(point, *tree) for tree in zip(forest.features, forest.cuts)]
        )
        for point in points
    ]
    assert np.allclose(
        forest.scores(points), 2 ** (-np.array(lengths) / average_path_length(40))
    )


def test_quality_filter_accuracy_on_held_out_labels(spark, data_root):
    documents, labels = (
        read_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    held_out = F.col("doc_id") % 2 == 0
    scored = score_quality(documents, labels.where(~held_out)).where(
        held_out & ~F.col("base_failed")
    )
    keep_rates = dict(
        scored.join(labels, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1
