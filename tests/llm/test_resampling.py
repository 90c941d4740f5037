import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from stakegraph.llm import queries, selection, sql
from stakegraph.llm.resampling import ImportanceModel, resample
from stakegraph.plans.sized import save
from tests.llm import samples


def hash_features(text, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", samples.ascii_lower(text))
    return [
        zlib.crc32(feature.encode()) % buckets
        for feature in words + list(map(" ".join, zip(words, words[1:])))
    ]


def compute_expected(rows, target, buckets, percent, min_words, seed):
    features = {doc_id: hash_features(text, buckets) for doc_id, text in rows}
    corpus_counts = Counter(bucket for hashes in features.values() for bucket in hashes)
    target_counts = Counter(
        bucket for text in target for bucket in hash_features(text, buckets)
    )
    corpus_size = corpus_counts.total() + buckets
    target_size = target_counts.total() + buckets
    ratios = (
        (target_counts[i] + 1) * corpus_size / ((corpus_counts[i] + 1) * target_size)
        for i in range(buckets)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    weights = {
        doc_id: sum(map(log_ratios.__getitem__, hashes)) // max(len(hashes), 1)
        for doc_id, hashes in features.items()
    }

    def gumbel_noise(doc_id):
        hash_value = int(
            hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16
        )
        return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))

    scores = {
        doc_id: weight + gumbel_noise(doc_id) for doc_id, weight in weights.items()
    }
    eligible = sorted(
        (-scores[doc_id], doc_id)
        for doc_id in features
        if len(features[doc_id]) >= 2 * min_words - 1
    )
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(
            eligible[: percent * len(eligible) // 100], 1
        )
    }
    return {
        doc_id: (
            len(features[doc_id]),
            weights[doc_id],
            scores[doc_id],
            ranks.get(doc_id),
        )
        for doc_id in features
    }


def test_report_matches_reference_sql(spark, data_root, tmp_path):
    rows = samples.with_edge_case_texts(samples.load_sample_rows(data_root))
    folder = samples.write_data_folder(
        tmp_path, rows, [None, "", *(text for _, text in rows[:15])]
    )
    actual = samples.collect_sorted(queries.importance_sample(spark, folder))
    assert actual == samples.run_reference_sql(folder, sql.IMPORTANCE_SAMPLE) and any(
        row[-1] for row in actual
    )


@pytest.mark.parametrize(
    ("session", "percent"), [("spark", 0), ("spark", 100), ("shuffling_spark", 37)]
)
def test_non_default_settings_match_brute_force(request, session, percent):
    # Thousands of identical texts produce tied scores, and the long text is split into several chunks.
    rows = [(i, "Tied, tied; TIED") for i in range(4000)] + [
        (-99, samples.prose(0, 3000) * 150)
    ]
    rows = samples.with_edge_case_texts(rows)
    target = [samples.prose(seed) for seed in range(5)]
    spark = request.getfixturevalue(session)
    documents = samples.documents(spark, rows).repartition(5)
    model = ImportanceModel.fit(
        documents, samples.documents(spark, enumerate(target)), buckets=997
    )
    actual = samples.collect_by_id(
        resample(documents, model, percent, 3, seed=1),
        "n_features",
        "weight",
        "score",
        "rank",
    )
    assert actual == compute_expected(rows, target, 997, percent, 3, 1)
    assert len({score for _, _, score, _ in actual.values()}) < 3000


def test_sample_favors_target_distribution(spark):
    def make_text(seed, topic):
        return " ".join(
            random.Random(seed).choices([f"{topic}{i}" for i in range(30)], k=60)
        )

    documents = samples.documents(
        spark, [(i, make_text(i, "ab"[i % 5 > 0])) for i in range(500)]
    )
    target = samples.documents(spark, [(i, make_text(-i, "a")) for i in range(1, 300)])
    sampled = samples.collect_by_id(
        resample(documents, ImportanceModel.fit(documents, target), 10).where(
            "rank > 0"
        ),
        "rank",
    )
    assert (
        sorted(sampled.values()) == list(range(1, 51))
        and sum(doc_id % 5 == 0 for doc_id in sampled) >= 48
    )


@pytest.mark.parametrize("k", [1, 700, 1500, 3000])
def test_quickselect_with_few_pivots_and_many_duplicate_keys(spark, monkeypatch, k):
    monkeypatch.setattr(selection, "PIVOTS", 3)
    rng = random.Random(k)
    extremes = [-(2**63), 2**63 - 1]
    keys = [(0, 0)] * 1000 + [
        (rng.randint(-9, 9), rng.choice([*extremes, i])) for i in range(2000)
    ]
    rows = save(spark.createDataFrame(keys, "major bigint, minor bigint"))
    assert selection.select_kth_key(rows, ["major", "minor"], k) == sorted(keys)[k - 1]


def test_rank_smallest_k_avoids_full_sort(spark, step_rows):
    rows = save(spark.range(50_000).selectExpr("-id AS key"))
    step_rows.clear()
    ranked = selection.rank_smallest_k(rows, ["key"], 100)
    assert samples.collect_sorted(ranked) == [
        (rank - 50_000, rank) for rank in range(1, 101)
    ]
    assert max(step_rows) < 10_000
