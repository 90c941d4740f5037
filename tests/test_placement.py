"""Site placement on a synthetic register: a fund with ten holdings, and six holders whose holding is on another site."""

from collections import Counter

from stakegraph.operators import placement
from stakegraph.plans.joins import HotKeys
from tests.support import data
from tests.support.data import collect_row_set

LOTS = " ".join(
    [
        *(f"0,{dst},0.01" for dst in range(1, 11)),
        *(f"{n},{n + 1},0.6" for n in range(12, 24, 2)),
    ]
)


def test_stakes_are_not_rematerialized_on_each_iteration(shuffling_spark, saved_steps):
    companies_df = shuffling_spark.range(24).selectExpr("id", "string(id % 3) AS site")
    assignments = placement.reassign_sites(
        data.lots(shuffling_spark, LOTS), companies_df, companies_df
    ).collect()
    site_by_company = {row.id: row.site for row in assignments}
    lots = data.parse_lots(LOTS)
    assert Counter(site_by_company.values()) == {"0": 8, "1": 8, "2": 8}
    assert {row.id for row in assignments if row.boundary} == {
        dst for src, dst, _ in lots if site_by_company[src] != site_by_company[dst]
    }
    assert (
        sum(
            {"src", "dst"} <= columns and row_count == len(lots)
            for columns, row_count in saved_steps
        )
        == 2
    )


def test_hot_key_handling_does_not_change_dominant_site(spark):
    members_df = spark.range(20).selectExpr(
        "id % 2 AS roster", "id", "string(id % 5) AS site"
    )
    hot_keys = HotKeys(["roster"], {spark.sql("SELECT xxhash64(1L)").first()[0]: 2})
    for iteration in range(2):
        expected_df = placement._add_dominant_sites(
            members_df, HotKeys.none(["roster"]), iteration
        )
        assert collect_row_set(
            placement._add_dominant_sites(members_df, hot_keys, iteration)
        ) == collect_row_set(expected_df)
