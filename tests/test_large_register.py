"""Tests on a skewed synthetic register spanning several tasks: a third of the lots are in company 0, and every pair appears twice."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stakegraph.operators import marks, stakes
from stakegraph.sources.inputs import InputTables
from tests.support import data
from tests.support.data import collect_row_set
from tests.support.plans import get_query_plan

LOTS_PER_TASK = 1000


@pytest.fixture
def inputs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stakes, "LOTS_PER_TASK", LOTS_PER_TASK, raising=False)
    lots = [
        (-1 - n % 7, n // 7, Decimal("0.1")) if n % 3 else (n, 0, Decimal("0.0001"))
        for n in range(6000)
    ]
    return InputTables(
        spark,
        data.write_data_folder(
            tmp_path, {"holdings": [*lots, *lots, (None, 1, Decimal(1))]}
        ),
    )


def test_companies_are_classified_from_partitions_of_bounded_size(inputs):
    actual = inputs.stakes()
    expected = stakes.consolidate_stakes(inputs.table("holdings"))
    assert collect_row_set(actual) == collect_row_set(expected)
    assert collect_row_set(marks.classify_companies(actual)) == collect_row_set(
        marks.classify_companies(expected)
    )
    assert (
        max(
            row["count"]
            for row in actual.groupBy(F.spark_partition_id()).count().collect()
        )
        < LOTS_PER_TASK
    )


def test_ownership_profile_does_not_aggregate_before_first_shuffle(inputs):
    profile = stakes.ownership_profile(inputs.stakes())
    assert "Aggregate" not in get_query_plan(profile).rpartition("Exchange")[2]
    assert collect_row_set(profile) == collect_row_set(
        stakes.ownership_profile(stakes.consolidate_stakes(inputs.table("holdings")))
    )
