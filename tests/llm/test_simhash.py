import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from stakegraph.llm import queries
from stakegraph.llm.pigeonring import PigeonringFilter, hamming_components
from stakegraph.llm.simhash import drop_near_duplicates, near_duplicate_groups
from stakegraph.plans.sized import save
from tests.llm import samples


def compute_simhash(text):
    words = samples.split_words(samples.ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(fingerprints, max_distance=3):
    """Map each key to the smallest key in its connected component, using all-pairs Hamming distances."""
    keys = sorted(fingerprints)
    values = np.array([fingerprints[key] % 2**64 for key in keys], np.uint64)
    adjacency, labels = np.bitwise_count(
        values[:, None] ^ values
    ) <= max_distance, np.arange(len(keys))
    while (
        (min_labels := np.where(adjacency, labels, len(keys)).min(1)) != labels
    ).any():
        labels = min_labels
    return {key: keys[label] for key, label in zip(keys, labels)}


def flip_random_bits(rng, value, count, bits=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(bits, count))


def test_report_matches_brute_force(spark, data_root, tmp_path):
    base = samples.prose("base", 900)
    variants = [
        (1000 + i, base[: 20 * i] + base[20 * i + 60 :].upper()) for i in range(40)
    ]
    rows = samples.with_edge_case_texts(
        [*samples.load_sample_rows(data_root), *variants, (2000, "TWO\twords")]
    )
    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in rows}
    components = find_connected_components(fingerprints)
    report = queries.simhash_groups(spark, samples.write_data_folder(tmp_path, rows))
    expected = {
        doc_id: (f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert samples.collect_by_id(report, "fingerprint", "component_id") == expected
    assert len(set(components.values())) < len(set(fingerprints.values()))


def test_pigeonring_filter_keeps_all_near_pairs_and_prunes_most_distant_pairs():
    rng = random.Random(3)
    ring_filter = PigeonringFilter(3)

    def compute_pass_rate(distance):
        xor_masks = np.array(
            [flip_random_bits(rng, 0, distance) for _ in range(2000)], np.uint64
        )
        viable = [
            ring_filter.viable(xor_masks, np.full(len(xor_masks), start))
            for start in range(ring_filter.size)
        ]
        return len(np.unique(np.concatenate(viable))) / len(xor_masks)

    assert [compute_pass_rate(distance) for distance in range(4)] == [1] * 4
    assert compute_pass_rate(8) < 0.02


@pytest.mark.parametrize(("distance", "bucket_limit"), [(3, 1024), (3, 24), (5, 1024)])
def test_components_with_transitive_matches_and_skewed_bucket(
    spark, distance, bucket_limit
):
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(60)]
    values += [
        flip_random_bits(rng, values[0], rng.randint(3, 9), range(0, 48, 2))
        for _ in range(200)
    ]
    for _ in range(340):
        values.append(
            flip_random_bits(
                rng, rng.choice(values), rng.randint(distance - 1, distance + 1)
            )
        )
    signed = np.unique(np.array(values, np.uint64)).view(np.int64).tolist()

    table = save(spark.createDataFrame(pa.table({"fingerprint": signed})))
    actual = dict(hamming_components(table, distance, bucket_limit).df.collect())

    assert {
        value: actual.get(value, value) for value in signed
    } == find_connected_components(dict(zip(signed, signed)), distance)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    first, second, third = map(samples.prose, range(3))
    rows = [
        (5, first),
        (5, first),
        (5, first + " "),
        (7, first),
        (None, first),
        (5, second),
        *[(None, third)] * 2,
    ]
    documents = samples.documents(spark, [*rows, (9, None), (8, " ")])
    deduplicated = [
        (row.doc_id, row.text.strip())
        for row in drop_near_duplicates(documents).collect()
    ]
    assert len(deduplicated) == 4 and set(deduplicated) == {
        (5, first),
        (5, second),
        (None, third),
        (8, ""),
    }
    null_id_rows = near_duplicate_groups(documents).where("doc_id IS NULL").collect()
    assert {(row.text, row.component_id) for row in null_id_rows} == {
        (first, 5),
        (third, None),
    }
