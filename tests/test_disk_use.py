"""Tests that iterative jobs leave only their results in the checkpoint folder and never delete the caller's tables."""

from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from stakegraph.operators import chains, interest, placement
from stakegraph.plans import sized
from stakegraph.plans.sized import save
from stakegraph.plans.workspace import get_checkpoint_folder
from stakegraph.sources.files import FileSystem
from tests.support import data
from tests.support.data import collect_row_set


@pytest.fixture
def tables(spark, monkeypatch):
    """Force every step to be saved as a table, as for large inputs, and return a function listing those tables."""
    monkeypatch.setattr(sized, "CHECKPOINT_ROWS", -1)
    checkpoint_dir = get_checkpoint_folder(spark)
    return lambda: {
        name
        for name in FileSystem(spark, checkpoint_dir).names(checkpoint_dir)
        if name.startswith("step-")
    }


def test_aggregate_subtree_stakes_keeps_only_final_checkpoint(spark, tables):
    parents = save(spark.range(1, 5).selectExpr("id", "id - 1 AS parent"))
    stakes = save(data.lots(spark, "4,9,0.5"))
    tables_before = tables()
    totals = chains.aggregate_subtree_stakes(parents, stakes)
    assert tables_before <= tables() and len(tables() - tables_before) == 1
    assert collect_row_set(totals.df) == {
        (holder, 9, Decimal("0.5")) for holder in range(5)
    }


def test_find_cycle_members_keeps_only_final_checkpoint(shuffling_spark, tables):
    parents = save(
        shuffling_spark.range(6).selectExpr("id", "if(id = 0, 2, id - 1) AS parent")
    )
    tables_before = tables()
    members = chains.find_cycle_members(parents)
    assert tables_before <= tables() and len(tables() - tables_before) == 1
    assert collect_row_set(members) == {(0,), (1,), (2,)}


def test_holder_influence_keeps_only_totals_checkpoint(spark, tables):
    stakes = save(data.lots(spark, "1,2,0.6 2,3,0.6 3,4,0.6"))
    tables_before = tables()
    scores = interest.holder_influence(stakes)
    assert tables_before <= tables() and len(tables() - tables_before) == 1
    assert sum(row.score for row in scores.collect()) == pytest.approx(1)


def test_reassign_sites_keeps_only_home_site_proposal_and_boundary_checkpoints(
    spark, tables
):
    stakes = save(data.lots(spark, "0,2,0.6 1,3,0.6"))
    tables_before = tables()
    companies = spark.range(4).selectExpr(
        "id", "if(id % 2 = 0, 'north', 'south') AS site"
    )
    proposal = placement.reassign_sites(stakes, companies, companies)
    assert tables_before <= tables() and len(tables() - tables_before) == 3
    assert collect_row_set(proposal.select("id", "moved", "boundary")) == {
        (company, False, False) for company in range(4)
    }


def test_saved_ids_are_stored_compactly(spark):
    ids = save(
        spark.range(100_000, numPartitions=1).selectExpr(
            "7000000000 + pmod(xxhash64(id), 1 << 24) AS id"
        )
    )
    assert (
        sum(Path(urlparse(file).path).stat().st_size for file in ids.df.inputFiles())
        < 4.2 * ids.rows
    )
