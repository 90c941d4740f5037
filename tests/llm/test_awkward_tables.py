"""Test every operator on nulls, duplicate rows, very long texts, column name collisions and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from stakegraph.llm.byte_bpe import BytePairTokenizer
from stakegraph.llm.fill_in_middle import FillInMiddle
from stakegraph.llm.jaccard import jaccard_join
from stakegraph.llm.licenses import scan_licenses
from stakegraph.llm.line_dedup import drop_common_lines
from stakegraph.llm.mixing import MixtureConfig, mix_sources
from stakegraph.llm.passage_dedup import remove_repeated_passages
from stakegraph.llm.pseudo_likelihood import MaskedLanguageModel
from stakegraph.llm.quality import score_quality
from stakegraph.llm.resampling import ImportanceModel, resample
from stakegraph.llm.sharding import write_shards
from stakegraph.llm.simhash import near_duplicate_groups
from stakegraph.llm.syncmers import fingerprint_documents
from stakegraph.plans.workspace import new_folder_path
from tests.llm import samples

OPERATORS = {
    "scoring": lambda docs: MaskedLanguageModel.fit(docs).score(docs),
    "encoding": lambda docs: BytePairTokenizer.load(docs.sparkSession).encode(docs),
    "mixing": lambda docs: mix_sources(docs, MixtureConfig(target_entropy=0)),
    "quality": lambda docs: score_quality(
        docs, samples.labels(docs.sparkSession, [(1, 1), (None, 0), (2, None)])
    ),
    "passages": remove_repeated_passages,
    "lines": drop_common_lines,
    "licenses": scan_licenses,
    "sharding": lambda docs: write_shards(
        docs, new_folder_path(docs.sparkSession, "shards"), 3
    ),
    "simhash": near_duplicate_groups,
    "fingerprints": fingerprint_documents,
    "jaccard": lambda docs: jaccard_join(docs).groups(),
    "resampling": lambda docs: resample(
        docs, ImportanceModel.fit(docs, docs.where("doc_id = 1")), percent=75
    ),
    "infilling": lambda docs: FillInMiddle().restore(
        FillInMiddle(percent=100).transform(docs)
    ),
}
# Input columns whose names collide with the operators' intermediate and output columns.
PASSTHROUGH_COLUMNS = [
    "id",
    "digest",
    "key_id",
    "annotation",
    "lines",
    "keep_runs",
    "draw",
    "record",
    "pool",
    "bucket",
    "a.b",
]
PASSTHROUGH_COLUMNS += ["set", "size", "tokens", "noise", "eligible"]
OVERWRITTEN_COLUMNS = [
    "N_TOKENS",
    "n_words",
    "kept",
    "removed_spans",
    "n_dropped",
    "labels",
    "slot",
    "fingerprint",
    "position",
]
OVERWRITTEN_COLUMNS += ["class_id", "Component_Id", "rank", "weight", "form"]
ROWS = samples.with_edge_case_texts(
    [(1, samples.prose(1), "web")] * 3
    + [(1, samples.prose(2)), (None, samples.prose(1)), (None, None), (None, None)]
    + [(2**63 - 2, samples.prose(1), ""), (-(2**63), samples.prose(3), "web")]
)


@pytest.fixture(scope="module")
def results(spark):
    extra_columns = {
        name: F.lit("given") for name in (*PASSTHROUGH_COLUMNS, *OVERWRITTEN_COLUMNS)
    }

    def run_operator(name, rows):
        return OPERATORS[name](
            samples.documents(spark, rows).withColumns(extra_columns)
        ).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {
            name: (
                pool.submit(run_operator, name, ROWS),
                pool.submit(run_operator, name, []),
            )
            for name in OPERATORS
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(results, name):
    result = results[name][0].result()
    assert Counter(
        zip(result["doc_id"].to_pylist(), result["text"].to_pylist())
    ) == Counter(row[:2] for row in ROWS)
    assert all(
        result[column].unique().to_pylist() == ["given"]
        for column in PASSTHROUGH_COLUMNS
    )
    assert len({column.lower() for column in result.column_names}) == result.num_columns


@pytest.mark.parametrize("name", sorted(OPERATORS.keys() - {"sharding"}))
def test_duplicate_rows_get_identical_results(results, name):
    duplicates = [
        row
        for row in results[name][0].result().to_pylist()
        if (row["doc_id"], row["source"]) == (1, "web")
    ]
    assert duplicates == duplicates[:1] * 3


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_same_columns(results, name):
    non_empty, empty = (future.result() for future in results[name])
    assert (empty.num_rows, empty.column_names) == (0, non_empty.column_names)


@pytest.mark.parametrize("name", ["mixing", "fingerprints"])
def test_sql_operators_use_no_python_udfs(spark, capsys, name):
    OPERATORS[name](samples.documents(spark, ROWS[:2]).repartition(2)).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
