from collections import defaultdict
from decimal import Decimal

import pytest

from stakegraph.jobs import redelivery, site_folder
from stakegraph.jobs.merged_graph import decide_with_stop_test
from stakegraph.jobs.redelivery import VerdictStore
from stakegraph.jobs.site_folder import SiteFolderJob
from stakegraph.operators.sites import reduce_for_merge
from stakegraph.queries.deliveries import (
    site_folder_batch_verdicts,
    site_folder_verdict,
)
from stakegraph.sources.tables import read_table
from tests.support import brute_force, data
from tests.support.data import collect_row_set


def stop(*_args):
    raise InterruptedError


@pytest.mark.parametrize("skip_pruning", [False, True])
def test_verdict_on_two_sites(spark, tmp_path, skip_pruning):
    # The third site's lines are intentionally malformed.
    folder = data.write_site_folder(
        tmp_path / "in", {**data.TWO_SITES, "north": "1;11;0.6;N 1;11;0.6;N"}
    )
    job = SiteFolderJob(spark, folder, str(tmp_path / "out"))
    assert collect_row_set(job.decide(skip_pruning=skip_pruning)) == {
        (1, 11, True, 22, 2)
    }
    assert collect_row_set(job.quarantine.read()) == {
        ("north", "1;11;0.6;N", "fields", 2)
    }
    reduced_by_site = {
        "west": "1,4,0.6 1,13,0.6",
        "east": "4,12,0.3 12,14,0.3 13,12,0.3 13,14,0.3 14,11,0.6",
    }
    if skip_pruning:
        reduced_by_site = {
            "west": f"{reduced_by_site['west']} 1,9,0.3",
            "east": f"{reduced_by_site['east']} 5,4,0.6",
        }
    expected = {
        (site, *lot)
        for site, lots_text in reduced_by_site.items()
        for lot in data.parse_lots(lots_text)
    }
    assert collect_row_set(job.reduced_sites.read()) == expected


def test_small_site_is_fully_reduced_alongside_large_unrelated_site(spark):
    large_site_lines = " ".join(
        f"{company},{company + 1000},0.3,V" for company in range(100, 200)
    )
    site_rows_df = data.site_rows(
        spark,
        {
            "small": "1,11,0.6,N 20,21,0.3,N 21,22,0.3,N 22,23,0.3,N",
            "large": large_site_lines,
        },
    )
    reduced_df = reduce_for_merge(
        site_rows_df, data.ids(spark, 1, 11, *range(100, 200))
    )
    assert collect_row_set(reduced_df.where("site = 'small'")) == {
        ("small", 1, 11, Decimal("0.6"))
    }


def test_large_delivery_is_fully_reduced_with_few_checkpoints(
    spark, data_root, tmp_path, step_rows
):
    site_folder_verdict(spark, str(data_root / "sf0.1"), str(tmp_path))
    assert len(step_rows) <= 21
    lots_by_site = defaultdict(list)
    for site, *lot in zip(
        *read_table(spark, f"{tmp_path}/site_rows").toArrow().to_pydict().values()
    ):
        lots_by_site[site] += [lot] if lot[0] != lot[1] else []
    expected = brute_force.reduced_sites(lots_by_site, {1, 11})
    assert collect_row_set(read_table(spark, f"{tmp_path}/reduced_sites")) == set(
        expected
    )


def test_verdict_includes_files_with_special_names(spark, tmp_path):
    job = SiteFolderJob(
        spark,
        data.write_site_folder(tmp_path / "in", data.SPECIAL_NAME_SITES),
        str(tmp_path / "out"),
    )
    assert collect_row_set(job.decide()) == {(1, 11, True, 5, 0)}


def test_inspect_traces_merged_graph_reduction_to_source_target_stake(spark, tmp_path):
    SiteFolderJob(
        spark,
        data.write_site_folder(tmp_path / "in", data.TWO_SITES),
        f"{tmp_path}/out",
    ).inspect()
    table_names = ("trace", "counts", "stakes")
    trace_df, counts_df, stakes_df = (
        read_table(spark, f"{tmp_path}/out/merged_{name}") for name in table_names
    )
    assert collect_row_set(trace_df.select("step", "id")) == {
        (1, 4),
        (1, 13),
        (2, 12),
        (3, 14),
    }
    assert collect_row_set(counts_df) == {
        (True, 0, 6, 7),
        (True, 1, 4, 4),
        (True, 2, 3, 2),
        (True, 3, 2, 1),
    }
    assert collect_row_set(stakes_df) == {(True, 1, 11, Decimal("0.6"))}


@pytest.mark.parametrize(
    ("lots", "reason", "controls"),
    [
        ("1,2,0.6,N 2,11,0.5,N", "no_majority", False),
        ("1,2,0.6,N 11,2,0.6,N 2,11,0.6,N", "open", True),
    ],
)
def test_verdict_uses_stop_condition_or_falls_back_to_remaining_stakes(
    spark, tmp_path, lots, reason, controls
):
    steps_df = decide_with_stop_test(
        data.site_rows(spark, {"west": lots}), str(tmp_path), skip_pruning=True
    )
    assert [row.reason for row in steps_df.collect()] == [reason]
    assert collect_row_set(read_table(spark, f"{tmp_path}/verdict")) == {
        (1, 11, controls)
    }


def test_batch_verdicts_query_reuses_existing_output(spark, tmp_path):
    tables = {
        "site_lines": [("west", "1,2,0.6,N")],
        "control_questions": [(7, 1, 2, data.BASE_TIMESTAMP)],
    }
    folder = data.write_data_folder(tmp_path, tables)
    output_listings = []
    for _ in range(2):
        assert collect_row_set(
            site_folder_batch_verdicts(spark, folder, f"{tmp_path}/out")
        ) == {(7, 1, 2, True)}
        output_listings.append(sorted(tmp_path.glob("out/*/*")))
    assert output_listings[0] == output_listings[1]


def test_refresh_reduces_only_affected_sites_and_reports_a_change_once(
    spark, tmp_path, monkeypatch
):
    store = VerdictStore(spark, f"{tmp_path}/store")
    sites = {"west": "1,2,0.6,N 2,3,0.6,N", "east": "5,6,0.6,N", "south": "7,8,0.6,N"}
    questions_df = data.table(
        spark,
        [(1, 1, 6), (2, 5, 6), (3, 7, 8)],
        "question_id bigint, source bigint, target bigint",
    )
    store.open(data.site_rows(spark, sites), questions_df)
    # The new lot makes company 3 a boundary company of site west, where it had been pruned.
    folder = data.write_site_folder(tmp_path / "in", {"east": "3,6,0.6,N header"})
    sites_per_call = []
    original_reduce_graph = redelivery.reduce_graph

    def reduce_graph_spy(stakes, *args):
        sites_per_call.append({row.site for row in stakes.df.collect()})
        return original_reduce_graph(stakes, *args)

    monkeypatch.setattr(redelivery, "reduce_graph", reduce_graph_spy)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(redelivery, "control_pairs", stop)
        store.refresh(folder)
    for _ in range(2):
        assert collect_row_set(store.refresh(folder)) == {
            (1, 1, 6, True, True),
            (2, 5, 6, False, True),
            (3, 7, 8, True, False),
        }

    assert sites_per_call == [{"west", "east"}]
    assert collect_row_set(store.changes.read().drop("delivery")) == {
        (1, 1, 6, True),
        (2, 5, 6, False),
    }
    assert collect_row_set(store.sites.quarantine.read()) == {
        ("east", "header", "fields", 1)
    }


def test_restart_reuses_completed_stages_until_input_changes(
    spark, tmp_path, monkeypatch
):
    # Stake 2,3 appears in both sites and must not be double-counted. Company 4 is a boundary company, although
    # no row declares it as one.
    delivery = {"west": "1,2,0.6,N 2,3,0.3,V 1,4,0.6,N", "east": "2,3,0.3,I 4,5,0.6,N"}
    job = SiteFolderJob(
        spark, data.write_site_folder(tmp_path / "in", delivery), str(tmp_path / "out")
    )
    questions_df = data.create_pairs_df(spark, (1, 3), (1, 5), (None, 1))
    expected = {(1, 3, False), (1, 5, True), (None, 1, None)}

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(site_folder, "control_pairs", stop)
        job.answer(questions_df)
    with monkeypatch.context() as patch:
        patch.setattr(site_folder, "reduce_for_merge", stop)
        assert collect_row_set(job.answer(questions_df)) == expected
        patch.setattr(site_folder, "control_pairs", stop)
        job.answer(questions_df)
    assert (
        collect_row_set(read_table(spark, str(tmp_path / "out" / "verdicts")))
        == expected
    )

    data.write_site_folder(tmp_path / "in", {"south": "5,3,0.3,N"})
    assert collect_row_set(job.answer(questions_df)) == {
        (1, 3, True),
        (1, 5, True),
        (None, 1, None),
    }
