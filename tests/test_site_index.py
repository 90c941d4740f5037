"""A redelivery must reprocess only the affected sites and produce the same result as a full run."""

import pytest

from stakegraph.functions.lines import SITE_ROW_SCHEMA
from stakegraph.jobs import redelivery
from stakegraph.jobs.redelivery import VerdictStore
from stakegraph.jobs.site_index import SiteIndex
from stakegraph.sources.tables import PartitionReplacingTable
from tests.support import data
from tests.support.data import collect_row_set

QUESTIONS_SCHEMA = "question_id bigint, source bigint, target bigint"


def test_refresh_does_not_read_unaffected_site_partitions(spark, tmp_path, step_rows):
    large_site_lines = " ".join(
        f"{company},{company + 1},0.3,N" for company in range(1000, 6000)
    )
    sites = {
        "west": "1,2,0.6,N 2,3,0.6,N",
        "east": "5,6,0.6,N",
        "south": f"7,8,0.6,N {large_site_lines}",
    }
    store = VerdictStore(spark, f"{tmp_path}/store")
    store.open(
        data.site_rows(spark, sites),
        data.table(spark, [(1, 1, 6), (2, 7, 8)], QUESTIONS_SCHEMA),
    )
    # Corrupt the large site's Parquet file so that any attempt to read it fails.
    (south_file,) = tmp_path.glob("store/site_rows/*/site=south/*.parquet")
    south_file.write_bytes(b"unreadable")
    step_rows.clear()

    verdicts_df = store.refresh(
        data.write_site_folder(tmp_path / "in", {"east": "3,6,0.6,N"})
    )

    assert (
        collect_row_set(verdicts_df) == {(1, 1, 6, True, True), (2, 7, 8, True, False)}
        and max(step_rows) < 10
    )


def test_next_delivery_recovers_from_interrupted_refresh(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_args):
        raise InterruptedError

    store = VerdictStore(spark, f"{tmp_path}/store")
    sites = {"west": "1,2,0.6,N 2,3,0.6,N", "east": "5,6,0.6,N", "south": "1,9,0.6,N"}
    store.open(
        data.site_rows(spark, sites),
        data.table(spark, [(1, 1, 6), (2, 1, 9)], QUESTIONS_SCHEMA),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(redelivery, "reduce_graph", raise_interrupted)
        store.refresh(
            data.write_site_folder(
                tmp_path / "monday", {"east": "3,4,0.6,N", "south": "9,9,1,N"}
            )
        )

    verdicts_df = store.refresh(
        data.write_site_folder(tmp_path / "tuesday", {"north": "4,6,0.6,N"})
    )

    assert collect_row_set(verdicts_df) == {
        (1, 1, 6, True, True),
        (2, 1, 9, False, True),
    }
    assert collect_row_set(store.reduced_sites.read().drop("share")) == {
        ("west", 1, 3),
        ("east", 3, 4),
        ("north", 4, 6),
    }


def test_site_is_marked_stale_when_a_company_starts_or_stops_being_shared(
    spark, tmp_path
):
    site_rows_table = PartitionReplacingTable(
        spark, f"{tmp_path}/site_rows", SITE_ROW_SCHEMA, partition_by=["site"]
    )
    site_rows_table.replace(
        data.site_rows(
            spark,
            {"a": "1,2,1,N", "b": "2,3,1,N", "c": "3,4,1,N", "": "5,6,1,N 9,6,1,I"},
        )
    )
    index = SiteIndex(site_rows_table, str(tmp_path))

    def deliver_and_get_stale_sites(delivery):
        index.clear_suspects()
        site_rows_table.append(data.site_rows(spark, delivery))
        return index.catch_up()

    assert index.catch_up() == ["", "a", "b", "c"]
    assert deliver_and_get_stale_sites({"d": "3,7,1,N 9,7,1,N"}) == ["d"]
    assert (
        deliver_and_get_stale_sites({"a": "1,5,1,N"})
        == ["", "a", "b"]
        == index.catch_up()
    )
    companies_by_site = {
        "a": (1, 5),
        "b": (2, 3),
        "c": (3, 4),
        "d": (3, 7, 9),
        "": (5, 6),
    }
    expected = {
        (company, site, True)
        for site in companies_by_site
        for company in companies_by_site[site]
    }
    assert collect_row_set(index.company_sites.read()) == expected
    site_rows_table.compact()
    assert (
        index.catch_up() == sorted(companies_by_site)
        and collect_row_set(index.company_sites.read()) == expected
    )


def test_refresh_materializes_each_affected_site_once(spark, tmp_path, saved_steps):
    store = VerdictStore(spark, f"{tmp_path}/store")
    sites = {"west": "1,2,0.6,N 2,3,0.6,N", "east": "5,6,0.6,N"}
    store.open(
        data.site_rows(spark, sites), data.table(spark, [(1, 1, 6)], QUESTIONS_SCHEMA)
    )
    saved_steps.clear()

    verdicts_df = store.refresh(
        data.write_site_folder(tmp_path / "in", {"east": "3,6,0.6,N"})
    )

    assert collect_row_set(verdicts_df) == {(1, 1, 6, True, True)}
    # East has one stake and two companies; west has two stakes and three companies.
    assert [
        row_count for columns, row_count in saved_steps if "is_stake" in columns
    ] == [3, 5]


def test_cross_site_lookup_materializes_only_entries_of_other_sites(
    shuffling_spark, tmp_path, saved_steps
):
    site_rows_table = PartitionReplacingTable(
        shuffling_spark, f"{tmp_path}/rows", SITE_ROW_SCHEMA, partition_by=["site"]
    )
    site_rows_table.replace(
        data.site_rows(
            shuffling_spark, {"a": "1,2,1,N 3,4,1,N 5,6,1,N", "b": "6,7,1,N"}
        )
    )
    index = SiteIndex(site_rows_table, str(tmp_path))
    index.catch_up()
    saved_steps.clear()
    assert collect_row_set(index.elsewhere(["a"])) == {(6,)}
    assert [row_count for columns, row_count in saved_steps if "staked" in columns] == [
        2
    ]
