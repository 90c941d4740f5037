"""Tests for the ML models, using enough data for their holdout metrics to be meaningful."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from stakegraph.learning.missing_holders import (
    SISTER,
    SUBSIDIARY,
    CandidateLists,
    suggest_missing_holdings,
)
from stakegraph.learning.missing_shares import learn_missing_shares
from stakegraph.learning.unusual_groups import build_group_features
from stakegraph.operators.groups import CorporateGroups
from stakegraph.plans.sized import save
from stakegraph.queries.catalog import QUERIES
from stakegraph.sources.tables import read_table
from tests.support import brute_force, data, expectations
from tests.support.data import collect_row_set

SUPERVISED_QUERIES = [
    "learn_control_screen",
    "learn_missing_shares",
    "suggest_missing_holdings",
]


@pytest.fixture(scope="module")
def trained(spark, data_root, tmp_path_factory):
    data_path = str(data_root / "sf0.01")
    output_dir = tmp_path_factory.mktemp("models")
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(QUERIES[name], spark, data_path, f"{output_dir}/{name}")
            for name in SUPERVISED_QUERIES
        }
        futures["reassign_sites"] = pool.submit(
            QUERIES["reassign_sites"], spark, data_path
        )
    results = {name: future.result().toArrow() for name, future in futures.items()}
    metrics = {
        name: read_table(spark, f"{output_dir}/{name}/quality").first()
        for name in SUPERVISED_QUERIES
    }
    return results, metrics, expectations.ReferenceDataset(data_path)


@pytest.mark.parametrize("name", [*SUPERVISED_QUERIES, "reassign_sites"])
def test_query_result_meets_expectations(trained, name):
    results, _, dataset = trained
    expectations.check_query_result(name, results[name], dataset)


def test_reported_metrics_meet_thresholds(trained):
    _, metrics, _ = trained
    assert metrics["learn_control_screen"].roc_area > 0.8
    share_metrics = metrics["learn_missing_shares"]
    assert (
        share_metrics.held_out_stakes >= 1000
        and share_metrics.mean_absolute_error < 0.7 * share_metrics.median_guess_error
    )
    holder_metrics = metrics["suggest_missing_holdings"]
    assert (
        holder_metrics.findings >= 200
        and holder_metrics.recall > holder_metrics.regulars_recall + 0.25
    )
    assert holder_metrics.recall >= 0.35


def test_known_holders_do_not_displace_other_candidates(spark):
    # The nine largest holdings of company 1 are company 2 and eight of its holders.
    known_holder_lots = [f"1,{holder},0.9 {holder},2,0.01" for holder in range(10, 18)]
    sister_lots = [f"1,{sister},0.1" for sister in range(20, 28)]
    lots = data.lots(spark, " ".join(["1,2,0.3", *known_holder_lots, *sister_lots]))
    companies = data.table(spark, [(2, "north")], "id bigint, site string")
    result = suggest_missing_holdings(lots, companies, lots.limit(0), suggestions=20)
    assert {
        row.holder for row in result.predictions.where("company = 2").collect()
    } == set(range(20, 28))


@pytest.mark.parametrize("score", ["weight * through / length", "(weight + lead) / 10"])
def test_truncated_candidate_lists_give_same_top_scores_as_full_lists(spark, score):
    tables = data.generate_edge_case_tables(seed=4, networks=25)
    candidates = CandidateLists(
        *(data.table(spark, tables[name], name) for name in ("holdings", "companies")),
        short_of=2,
    )

    def get_top_scores(depth):
        heads = candidates.heads(candidates.receivers, depth)
        return collect_row_set(
            candidates.best(
                F.expr(score),
                3,
                heads,
                save(candidates.offers(candidates.receivers, heads)),
            ).df.drop("src")
        )

    assert get_top_scores(1) == get_top_scores(1000)


def test_suggestion_cost_scales_linearly_with_stakes_in_dense_graph(spark, step_rows):
    def count_saved_rows(size):
        stakes = spark.range(size * size).selectExpr(
            f"id DIV {size} AS src", f"id % {size} AS dst", "0.001 AS share"
        )
        companies = data.table(
            spark,
            [(-company, "north") for company in (1, 2, 3)],
            "id bigint, site string",
        )
        step_rows.clear()
        predictions = suggest_missing_holdings(
            stakes, companies, stakes.limit(0)
        ).predictions
        assert (
            predictions.where("holder < 0").count() == predictions.count() == 3 * size
        )
        return sum(step_rows)

    assert count_saved_rows(120) <= 5 * count_saved_rows(60)


def test_held_out_disclosures_do_not_leak_into_suggestions(spark):
    tables = data.generate_edge_case_tables(seed=5, networks=200)

    def get_suggestions(disclosures):
        input_tables = tables | {"late_disclosures": disclosures}
        input_dfs = (
            data.table(spark, input_tables[name], name)
            for name in ("holdings", "companies", "late_disclosures")
        )
        return collect_row_set(suggest_missing_holdings(*input_dfs).predictions)

    non_holdout_disclosures = [
        row for row in tables["late_disclosures"] if row[2] is None or row[2] % 5
    ]
    assert get_suggestions(tables["late_disclosures"]) == get_suggestions(
        non_holdout_disclosures
    )


def test_imputed_shares_beat_median_baseline(trained):
    results, metrics, dataset = trained
    held_out = [
        row
        for row in results["learn_missing_shares"].to_pylist()
        if row["share"] is not None
    ]
    median_share = median(
        share for (src, dst), share in dataset.stakes.items() if src % 10 != dst % 10
    )
    mae = mean(abs(row["estimate"] - float(row["share"])) for row in held_out)
    assert mae <= 0.7 * float(
        mean(abs(median_share - row["share"]) for row in held_out)
    )
    assert metrics["learn_missing_shares"].mean_absolute_error == pytest.approx(mae)


def test_rebalancing_skewed_sites_reduces_avoidable_boundary_companies(trained):
    results, _, dataset = trained
    site_by_company = dict(dataset.rows("SELECT id, site FROM companies"))
    current_boundary = {
        dst
        for src, dst in dataset.stakes
        if site_by_company.get(src) != site_by_company.get(dst)
    }
    # The largest holder has stakes in nine times as many companies as fit on one site.
    unavoidable_count = max(
        map(len, brute_force.holdings_by_holder(dataset.stakes).values())
    )
    assert sum(
        results["reassign_sites"]["boundary"].to_pylist()
    ) - unavoidable_count <= 0.85 * (len(current_boundary) - unavoidable_count)


def test_group_features_on_handcrafted_graph(spark):
    # 1 and 2 control each other. 4 is held by a narrow pooled majority, 5 by a large one, and 6 by a narrow direct one.
    stakes = data.lots(
        spark,
        "1,2,0.6 2,1,0.6 2,3,0.9 2,4,0.26 3,4,0.26 3,5,0.4 4,5,0.4 5,6,0.51 8,9,1",
    )
    companies = data.table(
        spark,
        [(1, "a", None, None), (5, "b", None, None), (8, "a", None, None)],
        "companies",
    )
    features = build_group_features(CorporateGroups(stakes), companies)
    assert features.columns == [
        "head",
        "companies",
        "depth",
        "ring_companies",
        "thin_majorities",
        "site_count",
    ]
    assert collect_row_set(features) == {(1, 6, 5, 2, 1, 2), (8, 2, 1, 0, 0, 1)}


def test_held_out_shares_do_not_leak_into_estimates(spark):
    lots = data.generate_edge_case_tables(seed=6)["holdings"]

    def get_estimates(held_out_share):
        held_out = [
            (dst + 10, dst, Decimal(held_out_share))
            for _, dst, _ in lots[:100]
            if dst and abs(dst) < 10**6
        ]
        predictions = learn_missing_shares(
            data.table(spark, lots + held_out, "holdings")
        ).predictions
        return collect_row_set(predictions.drop("share"))

    assert get_estimates("0.01") == get_estimates("0.99")


def test_sister_and_subsidiary_candidates_share_one_list_without_extra_materialization(
    shuffling_spark, saved_steps
):
    lots = data.lots(shuffling_spark, "1,2,0.3 2,3,0.4 2,4,0.9")
    candidates = CandidateLists(
        lots,
        data.table(shuffling_spark, [(2, "north")], "id bigint, site string"),
        short_of=0.85,
    )
    offers = candidates.offers(
        candidates.receivers, candidates.heads(candidates.receivers, 6)
    )
    holding_offers = offers.where(f"lead IN ({SISTER}, {SUBSIDIARY})").select(
        "lead", "dst", "src", "place", "length"
    )
    assert collect_row_set(holding_offers) == {
        (SISTER, 3, 4, 1, 2),
        (SUBSIDIARY, 2, 4, 1, 2),
        (SUBSIDIARY, 2, 3, 2, 2),
    }
    assert not any({"through", "place"} <= columns for columns, _ in saved_steps)
