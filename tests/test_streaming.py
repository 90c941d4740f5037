"""Tests for streaming queries, using out-of-order batches, a restart after each batch and one mid-batch crash."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stakegraph.queries.catalog import QUERIES
from stakegraph.sources import tables as stored_tables
from stakegraph.sources.outputs import Output
from stakegraph.sources.site_files import SiteInbox
from stakegraph.streaming.filings import (
    ControlledCompanies,
    FilingActivity,
    MajorityAlerts,
)
from stakegraph.streaming.register import CompanyMarks
from stakegraph.streaming.sites import SiteIngest
from tests.support import data, expectations
from tests.support.data import collect_row_set

SOURCE_TABLE_BY_QUERY = {
    "stream_controlled_companies": "stake_filings",
    "stream_control_answers": "control_questions",
    "stream_majority_alerts": "stake_filings",
    "stream_filing_activity": "stake_filings",
    "stream_company_marks": "holdings",
    "stream_twin_matching": "site_rows",
    "stream_site_ingest": "site_lines",
}
NUM_BATCHES = 3
LOOKUP_TABLES = [
    "history",
    "alerts",
    "ledger",
    "counts",
    "marks",
    "stakes",
    "control",
    "members",
]
JOURNAL_TABLES = ["site_rows", "verdicts"]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    tables = data.generate_edge_case_tables(seed=5)
    crashing_outputs = set()
    original_publish = Output.publish

    def crash_after_first_publish(table, *args, **kwargs):
        version = original_publish(table, *args, **kwargs)
        if table.path.startswith(tuple(crashing_outputs)):
            raise InterruptedError("stopped by the test")
        return version

    def run_query_in_batches(name, data_dir):
        source_table = SOURCE_TABLE_BY_QUERY[name]
        output_path = f"{data_dir}/out"
        data.write_data_folder(data_dir, tables, leave_out=[source_table])
        (data_dir / f"{source_table}.parquet").mkdir()
        for batch_id in range(NUM_BATCHES):
            batch = data.create_arrow_table(
                tables[source_table][batch_id::NUM_BATCHES], data.SCHEMAS[source_table]
            )
            pq.write_table(
                batch, data_dir / f"{source_table}.parquet" / f"{batch_id}.parquet"
            )
            if batch_id == 1:
                crashing_outputs.add(output_path)
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    QUERIES[name](spark, str(data_dir), output_path)
                crashing_outputs.remove(output_path)
            result_df = QUERIES[name](spark, str(data_dir), output_path)
        assert all(
            len(Output(spark, f"{output_path}/{table}").versions()) < 3
            for table in LOOKUP_TABLES + JOURNAL_TABLES
        )
        return result_df.toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(SOURCE_TABLE_BY_QUERY)
    ) as pool:
        patch.setattr(Output, "publish", crash_after_first_publish)
        patch.setattr(stored_tables, "BUCKET_ROWS", 200)
        patch.setattr(stored_tables, "VERSIONS_PER_COMPACTION", 3)
        futures = {
            name: pool.submit(run_query_in_batches, name, tmp_path_factory.mktemp(name))
            for name in SOURCE_TABLE_BY_QUERY
        }
    return futures, expectations.ReferenceDataset(
        data.write_data_folder(tmp_path_factory.mktemp("whole"), tables)
    )


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_QUERY)
def test_batches_and_restarts_do_not_change_the_result(finished, name):
    futures, reference_dataset = finished
    expectations.check_query_result(name, futures[name].result(), reference_dataset)


def test_running_ingest_picks_up_new_site_files(spark, tmp_path):
    inbox_dir = data.write_site_folder(
        tmp_path / "inbox", {"west": "1,2,0.25,N header"}
    )
    inbox = SiteInbox(spark, inbox_dir, f"{tmp_path}/copies")
    job = SiteIngest(spark, str(tmp_path / "out"))
    query = job.start(inbox.lines(), "100 milliseconds")
    try:
        query.processAllAvailable()
        data.write_site_folder(
            tmp_path / "tuesday", {"west": "1,3,0.5,N", "_east": "1,4,1,I"}
        )
        (tmp_path / "tuesday").rename(tmp_path / "inbox" / "tuesday")
        inbox.take_in()
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    expected = {
        ("west", "N", 2, Decimal("0.75")),
        ("west", "rejected", 1, None),
        ("_east", "I", 1, 1),
    }
    assert collect_row_set(job.summary()) == expected


def test_files_with_special_names_are_ingested_exactly_once(spark, tmp_path):
    inbox_dir = data.write_site_folder(tmp_path / "inbox", data.SPECIAL_NAME_SITES)
    job = SiteIngest(spark, f"{tmp_path}/out")
    for _ in range(2):
        job.ingest(inbox_dir)
    assert collect_row_set(job.summary()) == {
        (site, "N", 1, 1) for site in data.SPECIAL_NAME_SITES
    }


def test_single_row_batch_has_low_read_and_write_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_tables, "BUCKET_ROWS", 100)
    lots = [(company, -company, Decimal("0.6")) for company in range(1, 1001)]
    stakes_df = data.table(spark, lots, "holdings")
    initial_rows = [
        (lot[0], *lot, data.BASE_TIMESTAMP, data.BASE_TIMESTAMP) for lot in lots
    ]
    companies_df = data.table(
        spark, [(dst, "west", None, None) for _, dst, _ in lots], "companies"
    )
    update_rows = [
        (2000, 7, -7, Decimal("0.1"), data.BASE_TIMESTAMP, data.BASE_TIMESTAMP)
    ]
    filing_batches = [
        data.table(spark, rows, "stake_filings") for rows in (initial_rows, update_rows)
    ]
    batches_by_job = {
        MajorityAlerts(stakes_df, f"{tmp_path}/alerts"): filing_batches,
        ControlledCompanies(
            stakes_df, data.ids(spark, *range(1000)), f"{tmp_path}/control"
        ): filing_batches,
        FilingActivity(companies_df, f"{tmp_path}/activity"): filing_batches,
        CompanyMarks(data.ids(spark), f"{tmp_path}/marks"): [
            stakes_df,
            stakes_df.limit(1),
        ],
    }

    def process_batch(batch_id):
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda job: job.update(
                        job.prepare(batches_by_job[job][batch_id]), f"batch{batch_id}"
                    ),
                    batches_by_job,
                )
            )

    def count_rows(directory):
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(directory).rglob("*.parquet")
        )

    process_batch(0)
    initial_count = count_rows(tmp_path)
    scanned_paths = set()
    original_scan = stored_tables.Table._scan
    monkeypatch.setattr(
        stored_tables.Table,
        "_scan",
        lambda table, paths: scanned_paths.update(paths) or original_scan(table, paths),
    )
    process_batch(1)
    assert (
        max(map(count_rows, scanned_paths)) < 150
        and sum(map(count_rows, scanned_paths)) < initial_count / 10
    )
    assert count_rows(tmp_path) - initial_count < 15
