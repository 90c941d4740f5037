from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stakegraph.llm.byte_bpe import BytePairTokenizer
from stakegraph.llm.corpus import DOCUMENT_COLUMNS
from stakegraph.plans.workspace import get_checkpoint_folder
from stakegraph.sources.files import FileSystem
from tests.llm import samples

FOOTER = "This footer is made up for the test and stands under many pages."
STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path):
    pages = {doc_id: samples.prose(doc_id) for doc_id in range(60)}
    rows = [
        (doc_id, f"{text}\n{FOOTER}", "web" if doc_id < 50 else "books")
        for doc_id, text in pages.items()
    ]
    rows += [
        (-1, "too short", "books"),
        (-2, "again and " * 40, "books"),
        (100, pages[55], "books"),
    ]
    # Five exact duplicates whose short lines would still form a small document after the long lines are removed.
    pages[204] = "\n".join(
        [
            samples.prose("copied"),
            *(f"short line {word}" for word in "of its very own".split()),
        ]
    )
    rows += [(doc_id, pages[204], "books") for doc_id in range(200, 205)]
    checkpoint_folder = get_checkpoint_folder(spark)
    existing_names = FileSystem(spark, checkpoint_folder).names(checkpoint_folder)

    result = corpus_pipeline.run(spark, samples.write_data_folder(tmp_path, rows))

    decoded = result.withColumn(
        "text", BytePairTokenizer.load(spark).decode("token_ids").cast("string")
    ).collect()
    assert all(
        row.text == pages[row.doc_id] + (f"\n{FOOTER}" if row.doc_id == 59 else "")
        for row in decoded
    )
    sample_counts = Counter(row.doc_id for row in decoded)
    assert (
        all(sample_counts[doc_id] >= 2 for doc_id in range(50, 60))
        and 25 < sum(sample_counts[doc_id] for doc_id in range(50)) < 35
    )
    assert {doc_id for doc_id in sample_counts if doc_id >= 200} == {204}

    ordered_book_ids = [
        row.doc_id
        for row in sorted(decoded, key=lambda row: (row.part, row.row))
        if row.source == "books"
    ]
    assert len({(row.part, row.row) for row in decoded}) == len(decoded)
    assert (
        sorted(ordered_book_ids[:11])
        == sorted(ordered_book_ids[11:22])
        == [*range(50, 60), 204]
    )
    assert (
        sum(
            name.startswith("step-")
            for name in set(
                FileSystem(spark, checkpoint_folder).names(checkpoint_folder)
            )
            - set(existing_names)
        )
        == 1
    )


@pytest.fixture(scope="module")
def on_awkward_tables(spark, tmp_path_factory):
    folder = samples.write_data_folder(tmp_path_factory.mktemp("pipeline"), [])
    page = f"{samples.prose(1)}\n{FOOTER}"
    edge_case_rows = samples.with_edge_case_texts(
        [(doc_id, page) for doc_id in (None, None, 1, 1, 2, 3, 4)]
    )
    extra_columns = {
        name: F.lit("given")
        for name in ("kept", "n_dropped", "fingerprint", "epoch", "n_tokens", "id")
    }

    def run_stage(name, rows):
        return STAGES[name](
            spark, samples.documents(spark, rows).withColumns(extra_columns), folder
        ).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {
            name: (
                pool.submit(run_stage, name, edge_case_rows),
                pool.submit(run_stage, name, []),
            )
            for name in STAGES
        }


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_and_empty_tables(on_awkward_tables, name):
    populated, empty = (future.result() for future in on_awkward_tables[name])
    assert (
        populated.num_rows
        and not empty.num_rows
        and populated.column_names == empty.column_names
    )
    if name != "byte_bpe":
        assert (
            populated.column_names == DOCUMENT_COLUMNS
            and populated.schema.types == samples.SCHEMA.types
        )
        assert all(
            row["n_chars"] == len(row["text"])
            for row in populated.to_pylist()
            if row["text"]
        )
