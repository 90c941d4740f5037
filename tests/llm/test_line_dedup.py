import hashlib
import random
from collections import defaultdict

import duckdb
import pytest

from stakegraph.llm import queries, sql
from stakegraph.llm.line_dedup import drop_common_lines, compute_keep_bitmaps
from tests.llm import samples

FOOTER = "Subscribe to our newsletter for more news"


def make_boilerplate_rows(hot):
    """Generate documents from line variants near the length and document frequency thresholds.

    With ``hot``, the footer is a hot key that accounts for a third of all long lines.
    """
    rng = random.Random(2)
    lines = [f"{i:02d} " + "é" * length for i in range(30) for length in (36, 37)]
    lines += [f" \t{FOOTER.upper()}\r", FOOTER, "É" * 40, "é" * 40, f"\xa0{FOOTER}", ""]
    return [
        (
            1000 + i,
            "\n".join(
                rng.choices(lines, k=rng.randint(1, 4)) + [FOOTER] * (8 if hot else 0)
            ),
        )
        for i in range(400 if hot else 120)
    ]


def brute_force(rows):
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in rows}
    doc_ids_by_line = defaultdict(set)

    def normalize(line):
        return samples.ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    for doc_id in lines_by_doc:
        for line in lines_by_doc[doc_id]:
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, lines in lines_by_doc.items():
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), hashlib.sha256(
            "\n".join(retained_lines).encode()
        ).hexdigest()


@pytest.mark.parametrize("hot", [False, True])
def test_report_matches_reference_sql_and_brute_force(spark, data_root, tmp_path, hot):
    rows = samples.with_edge_case_texts(
        [*samples.load_sample_rows(data_root), *make_boilerplate_rows(hot)]
    )
    folder = samples.write_data_folder(tmp_path, rows)
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    expected = connection.sql(sql.COMMON_LINES).fetchall()
    assert sorted(map(tuple, queries.common_lines(spark, folder).collect())) == sorted(
        expected
    )
    assert sorted(expected) == sorted(brute_force(rows))
    assert any(n_dropped for _, _, n_dropped, _ in expected)


@pytest.mark.parametrize("other_lines", [1000, 0], ids=["cold", "hot"])
def test_duplicate_lines_within_a_document_count_once(spark, other_lines):
    def get_dropped_counts(n_documents):
        filler_row = (-1, "\n".join(f"{FOOTER} {i}" for i in range(other_lines)))
        rows = [
            filler_row,
            *((doc_id, "\n".join([FOOTER] * 3)) for doc_id in range(n_documents)),
        ]
        return samples.collect_by_id(
            drop_common_lines(samples.documents(spark, rows)).where("n_dropped > 0"),
            "n_dropped",
        )

    assert get_dropped_counts(2) == get_dropped_counts(4) == {}
    assert get_dropped_counts(5) == {0: 3, 1: 3, 2: 3, 3: 3}


def test_bitmaps_are_run_length_encoded_and_omit_unchanged_documents(spark):
    rows = [
        (1, "\n".join([FOOTER, FOOTER, "a", "b", "c", FOOTER, "d"])),
        (2, FOOTER),
        (3, "other"),
    ]
    bitmaps = compute_keep_bitmaps(samples.documents(spark, rows), min_documents=2)
    assert [(row.id, row.keep_runs, row.n_dropped) for row in bitmaps.collect()] == [
        (1, [0, 2, 3, 1], 3)
    ]


def test_duplicate_ids_count_once_and_null_id_retains_no_common_lines(spark):
    def get_modified_rows(ids):
        cleaned = drop_common_lines(
            samples.documents(spark, [(doc_id, FOOTER) for doc_id in ids]),
            min_documents=3,
        )
        return {
            (row.doc_id, row.text) for row in cleaned.where("n_dropped = 1").collect()
        }

    assert get_modified_rows([1, 1, None, None]) == set()
    assert get_modified_rows([1, 2, 2, None]) == {(1, ""), (None, "")}
