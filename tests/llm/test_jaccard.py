import itertools
import random
import re
from fractions import Fraction

import pytest

from stakegraph.llm import queries, set_join, sql
from stakegraph.llm.jaccard import jaccard_join
from tests.llm import samples


def get_shingles(text, words):
    tokens = samples.split_words(samples.ascii_lower(text))
    return {
        tuple(tokens[start : start + words])
        for start in range(max(len(tokens) - words + 1, bool(tokens)))
    }


def jaccard_similarity(left, right):
    return Fraction(len(left & right), len(left | right) or 1)


def compute_expected(rows, words, threshold):
    shingles = {doc_id: get_shingles(text, words) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in itertools.combinations(shingles, 2):
        if groups[left] is not groups[right] and jaccard_similarity(
            shingles[left], shingles[right]
        ) >= Fraction(threshold):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return {doc_id: (len(shingles[doc_id]), min(groups[doc_id])) for doc_id in shingles}


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randint(0, 1)] = [
            f"x{rng.randrange(40)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_near_duplicate_clusters(seed):
    """Generate texts of varying length, each with duplicates, near-threshold variants, and chained edits."""
    rng, texts = random.Random(seed), []
    for size in (1, 2, 3, 5, 9, 11, 12, 13, 19, 21, 30, 37, 40, 44, 60, 90, 150, 400):
        cluster = [samples.prose((seed, size).__repr__(), size)]
        for _ in range(12):
            cluster.append(
                apply_random_edits(
                    rng.choice(cluster), rng, rng.randint(0, 1 + size // 40)
                )
            )
        texts += [*cluster, cluster[0].upper(), f"{cluster[0]} {cluster[0]}"]
    rng.shuffle(texts)
    return list(enumerate(texts, 1000))


def test_report_matches_reference_sql(spark, data_root, tmp_path):
    folder = samples.write_data_folder(
        tmp_path,
        samples.with_edge_case_texts(
            samples.load_sample_rows(data_root) + make_near_duplicate_clusters(0)
        ),
    )
    assert samples.collect_sorted(
        queries.jaccard_groups(spark, folder)
    ) == samples.run_reference_sql(folder, sql.JACCARD_GROUPS)


@pytest.mark.parametrize(
    ("session", "words", "similarity", "subset_size", "boundary"),
    [
        ("spark", 3, "0.9", 2, 0),
        ("spark", 3, "0.9", 2, 10_000),
        ("spark", 5, "0.8", 3, 38),
        ("spark", 1, "0.5", 2, 3),
        ("shuffling_spark", 2, "0.85", 1, 20),
    ],
)
def test_groups_match_brute_force_for_any_boundary(
    request, session, words, similarity, subset_size, boundary
):
    rows = make_near_duplicate_clusters(words)
    documents = samples.documents(request.getfixturevalue(session), rows)
    joined = jaccard_join(documents, words, similarity, subset_size, boundary)
    actual = samples.collect_by_id(
        joined.groups(), "n_shingles", "component_id", "class_id"
    )
    assert {doc_id: row[:2] for doc_id, row in actual.items()} == compute_expected(
        rows, words, similarity
    )

    shingles = {doc_id: get_shingles(text, words) for doc_id, text in rows}
    links = joined.links().collect()
    for doc_id, (*_, class_id) in actual.items():
        assert class_id == (
            min(
                other_id
                for other_id in shingles
                if shingles[other_id] == shingles[doc_id]
            )
            if shingles[doc_id]
            else doc_id
        )
    assert (
        len(links)
        >= len({row[2] for row in actual.values()})
        - len({row[1] for row in actual.values()})
        > 30
    )
    assert all(
        1 > score == float(jaccard_similarity(shingles[left], shingles[right]))
        for left, right, score in links
    )


def test_every_link_returns_all_similar_pairs_of_distinct_sets(spark):
    rows = make_near_duplicate_clusters(7)
    class_ids = {
        frozenset(get_shingles(text, 5)): doc_id for doc_id, text in reversed(rows)
    }
    pairs = (
        pair
        for pair in itertools.combinations(class_ids, 2)
        if jaccard_similarity(*pair) >= Fraction(4, 5)
    )
    links = jaccard_join(
        samples.documents(spark, rows), boundary=40, every_link=True
    ).links()
    expected = [
        (*sorted(map(class_ids.get, pair)), float(jaccard_similarity(*pair)))
        for pair in pairs
    ]
    assert samples.collect_sorted(links) == sorted(expected)


def test_threshold_is_inclusive_and_empty_sets_are_not_grouped(spark):
    nine_words = [f"w{i}" for i in range(9)]
    eight_words = [f"v{i}" for i in range(8)]
    texts = [
        nine_words,
        [*nine_words, "more"],
        eight_words,
        [*eight_words, "more"],
        [],
        [],
    ]
    documents = samples.documents(spark, enumerate(map(" ".join, texts)))
    groups = samples.collect_by_id(
        jaccard_join(documents, 1, 0.9).groups(), "component_id"
    )
    assert groups == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5}


def test_large_duplicate_clusters_avoid_pairwise_comparison(spark, step_rows):
    rng = random.Random(1)
    text = samples.prose(1, 150)
    rows = list(
        enumerate(
            [text] * 2000 + [apply_random_edits(text, rng, 1) for _ in range(3000)]
        )
    )
    joined = jaccard_join(samples.documents(spark, rows), 3, 0.9)
    assert set(samples.collect_by_id(joined.groups(), "component_id").values()) == {0}
    assert max(step_rows) < 20 * 3000 and joined.links().count() < 2 * 3000


def test_multiple_rounds_preserve_connected_components_near_threshold(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(set_join, "WAVE_GROWTH", 4)
    rng = random.Random(3)
    text = samples.prose(3, 200)
    rows = [
        (doc_id, apply_random_edits(text, rng, rng.randint(3, 5)))
        for doc_id in range(300)
    ]
    with caplog.at_level("DEBUG", set_join.logger.name):
        joined = jaccard_join(samples.documents(spark, rows), 3, 0.9)
    actual = samples.collect_by_id(joined.groups(), "n_shingles", "component_id")
    assert (
        actual == compute_expected(rows, 3, "0.9")
        and caplog.text.count("sets scanned") >= 4
    )


def test_boundary_selection_is_cost_based(spark, caplog):
    def get_selected_boundary(texts):
        with caplog.at_level("INFO", set_join.logger.name):
            jaccard_join(samples.documents(spark, enumerate(texts)), 1, 0.9)
        return int(re.findall(r"up to (\d+) tokens", caplog.text)[-1])

    # When every token is frequent, subsets give much shorter posting lists; for near-duplicates they only add overhead.
    rng = random.Random(2)
    frequent_tokens = [f"c{i}" for i in range(100)]
    short_texts = [" ".join(rng.sample(frequent_tokens, 20)) for _ in range(3000)]
    long_texts = [
        apply_random_edits(samples.prose(i % 5, 600), rng, 3) for i in range(40)
    ]
    assert 20 <= get_selected_boundary(short_texts + long_texts) < 300
    assert get_selected_boundary(long_texts) == 0
