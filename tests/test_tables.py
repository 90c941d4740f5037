from datetime import timedelta
from decimal import Decimal

import pytest

from stakegraph.plans.sized import measure
from stakegraph.queries import register, sites
from stakegraph.sources import tables
from stakegraph.sources.files import FileSystem
from stakegraph.sources.outputs import COMPLETION_MARKER
from stakegraph.sources.stores import SiteStore, StakeStore
from stakegraph.sources.tables import Journal, KeyedTable, Table, read_table
from tests.support import data
from tests.support.data import collect_row_set

SCHEMA = "id bigint, name string"


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a helper that interrupts an operation after it writes a table's files but before the completion marker."""

    def run_interrupted(table_name, operation):
        original_write_text = FileSystem.write_text

        def fail_on_completion_marker(fs, path, text):
            if f"/{table_name}/" in path and path.endswith(COMPLETION_MARKER):
                raise InterruptedError
            original_write_text(fs, path, text)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(FileSystem, "write_text", fail_on_completion_marker)
            operation()

    return run_interrupted


def create_filings_df(spark, *rows):
    timestamped_rows = [
        (
            filing_id,
            src,
            dst,
            Decimal(share),
            data.BASE_TIMESTAMP + timedelta(day_offset),
            data.BASE_TIMESTAMP,
        )
        for filing_id, src, dst, share, day_offset in rows
    ]
    return data.table(spark, timestamped_rows, "stake_filings")


def test_append_is_idempotent_per_label_and_replace_overwrites(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert collect_row_set(table.read()) == set()
    for label, row in [
        ("batch0", (1, "a")),
        ("batch1", (2, "b")),
        ("batch1", (2, "b")),
    ]:
        table.append(data.table(spark, [row], SCHEMA), label)
    assert collect_row_set(table.read()) == {(1, "a"), (2, "b")}
    table.replace(data.table(spark, [(3, None)], SCHEMA))
    assert collect_row_set(read_table(spark, str(tmp_path))) == {(3, None)}


def test_append_only_table_compacts_recent_versions_and_skips_large_ones(
    spark, tmp_path, monkeypatch, stop_before_commit
):
    monkeypatch.setattr(tables, "VERSIONS_PER_COMPACTION", 3)
    table = Journal(spark, f"{tmp_path}/journal", SCHEMA, partition_by=["name"])
    version_ranges = []
    stop_before_commit(
        "journal", lambda: table.append(data.table(spark, [(-1, "a")], SCHEMA))
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        table.append(data.table(spark, [(batch_id, "a")], SCHEMA), f"batch{batch_id}")
        version_ranges.append(
            [(version.since, version.number) for version in table.versions()]
        )
    assert version_ranges[2] == version_ranges[3] == [(0, 3)] and version_ranges[
        -1
    ] == [(0, 3), (4, 7)]
    assert collect_row_set(read_table(spark, table.path)) == {
        (batch_id, "a") for batch_id in range(6)
    }
    assert len(table.superseded()) == 1 + 6


def test_keyed_table_writes_only_changes_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "VERSIONS_PER_COMPACTION", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(
        data.table(
            spark, [(1, "same"), (2, "old"), (3, "gone"), (9, "outside")], SCHEMA
        )
    )
    table.sync(
        measure(data.ids(spark, 1, 2, 3, 4)),
        data.table(spark, [(1, "same"), (2, "new"), (4, None)], SCHEMA),
    )
    assert table.rows([table.latest()]).count() == 3
    assert collect_row_set(read_table(spark, str(tmp_path))) == {
        (1, "same"),
        (2, "new"),
        (4, None),
        (9, "outside"),
    }

    for _ in range(2):
        table.upsert(data.table(spark, [(5, "last")], SCHEMA), "batch2")
    assert len(table.versions()) == 1
    assert collect_row_set(table.read()) == {
        (1, "same"),
        (2, "new"),
        (4, None),
        (5, "last"),
        (9, "outside"),
    }


def test_late_and_replayed_filings_do_not_overwrite_newer_records(
    spark, tmp_path, stop_before_commit
):
    store = StakeStore(spark, str(tmp_path))
    store.open(data.lots(spark, "1,2,0.6 1,3,0.6 1,4,0.6"))
    newer_df = create_filings_df(
        spark, (10, 1, 2, "0", 9), (11, 1, 3, "0.2", 9), (12, 5, 5, "0.2", 9)
    )
    older_df = create_filings_df(
        spark, (13, 1, 2, "0.9", 1), (9, 1, 3, "0.9", 9), (14, 6, 7, "0.1", 1)
    )

    stop_before_commit("stakes", lambda: store.merge(newer_df))
    assert store.read().where("filing_id IS NULL").count() == 3
    for batch_df in (newer_df, older_df, older_df):
        store.merge(batch_df)

    expected = {
        (1, 3, Decimal("0.2"), 11),
        (1, 4, Decimal("0.6"), None),
        (6, 7, Decimal("0.1"), 14),
    }
    assert collect_row_set(store.read()) == expected
    assert collect_row_set(store.quarantine.read().select("filing_id", "status")) == {
        (12, "self")
    }


def test_redelivery_replaces_site_rows_atomically(spark, tmp_path, stop_before_commit):
    store = SiteStore(spark, str(tmp_path))
    store.open(data.site_rows(spark, {"west": "1,2,1,N 1,3,1,N", "east": "4,5,1,q"}))
    delivery_df = data.table(
        spark, [("west", "7,8,1,N"), ("east", "not a lot")], "site_lines"
    )

    stop_before_commit("site_rows", lambda: store.redeliver(delivery_df))
    assert store.read().where("NOT replaced").count() == store.read().count() == 3
    for _ in range(2):
        store.redeliver(delivery_df)

    expected = {("west", 7, 8, 1, "N", True), ("east", 4, 5, 1, "q", False)}
    assert collect_row_set(store.read()) == expected
    assert collect_row_set(read_table(spark, str(tmp_path / "site_rows"))) == {
        row[:-1] for row in expected
    }
    assert collect_row_set(store.quarantine.read()) == {
        ("east", "not a lot", "fields", 1)
    }


def test_redelivery_updates_replaced_flag_and_quarantine_per_site(spark, tmp_path):
    store = SiteStore(spark, str(tmp_path))
    store.open(data.site_rows(spark, {}))
    store.redeliver(
        data.table(spark, [("a", "1,2,1,N"), ("a", "bad"), ("b", "bad")], "site_lines")
    )
    store.redeliver(data.table(spark, [("b", "3,4,1,N")], "site_lines"))
    assert collect_row_set(store.read().select("site", "replaced")) == {
        ("a", False),
        ("b", True),
    }
    assert collect_row_set(store.quarantine.read()) == {("a", "bad", "fields", 1)}


def test_reloading_register_overwrites_holdings_and_quarantine(spark, tmp_path):
    for lots_text in ("1,2,0.6 3,3,0.6", "4,5,1 6,7,60"):
        data_dir = data.write_data_folder(
            tmp_path, {"holdings": data.parse_lots(lots_text)}
        )
        register.load_holdings(spark, data_dir, f"{tmp_path}/out")
    assert collect_row_set(read_table(spark, f"{tmp_path}/out/holdings")) == {(4, 5, 1)}
    assert collect_row_set(read_table(spark, f"{tmp_path}/out/quarantine")) == {
        (6, 7, 60, "out_of_range")
    }


def test_site_reduction_reports_unmatched_cross_site_rows(spark, tmp_path):
    rows = [
        ("west", 1, 2, Decimal(1), "V"),
        ("east", 1, 2, Decimal(1), "I"),
        ("east", 8, 9, Decimal(1), "I"),
    ]
    sites.reduce_sites(
        spark, data.write_data_folder(tmp_path, {"site_rows": rows}), f"{tmp_path}/out"
    )
    assert collect_row_set(read_table(spark, f"{tmp_path}/out/missing_twins")) == {
        (8, 9, 1, 0, 1)
    }
    assert collect_row_set(read_table(spark, f"{tmp_path}/out/reduced_sites")) == set()
