"""Check every catalog query against its reference definition, on sample data and synthetic edge cases."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stakegraph.operators import reducer, reduction
from stakegraph.plans import frontier, sized
from stakegraph.queries import sql
from stakegraph.queries.catalog import QUERIES
from tests.support import data, expectations

# Small queries are latency-bound, so run several concurrently.
CONCURRENT_QUERIES = 7
# Together, these queries cover every kind of join and window that has a separate plan for large inputs.
SHUFFLED_QUERIES = [
    "circular_ownership",
    "common_controllers",
    "control_at_question_time",
    "control_closure",
    "controllers_of_watched",
    "controls_across_sites",
    "deal_control_effects",
    "group_heads",
    "look_through_ownership",
    "ownership_distance",
    "reduce_sites",
    "site_folder_batch_verdicts",
    "site_folder_verdict",
    "site_reduction_trace",
    "split_by_site",
    "stake_history",
    "stream_majority_alerts",
]


def get_selected_queries(request):
    """Return the query names that the selected tests need from this fixture, so that ``-k`` skips the rest."""
    tests = (item for item in request.session.items if item.module is request.module)
    return sorted(
        {
            test.callspec.params["name"]
            for test in tests
            if request.fixturename in test.fixturenames
        }
    )


def run_queries(spark, path, query_names):
    with ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
        futures = {
            name: pool.submit(lambda query: query(spark, path).toArrow(), QUERIES[name])
            for name in query_names
        }
    return futures, expectations.ReferenceDataset(path)


@pytest.fixture(scope="module", params=["sample", "tangled", "empty"])
def finished(request, spark, data_root, tmp_path_factory):
    query_names = get_selected_queries(request)
    if request.param == "sample":
        return run_queries(spark, str(data_root / "sf0.001"), query_names)
    tables = (
        data.generate_edge_case_tables(seed=1, networks=1200)
        if request.param == "tangled"
        else {}
    )
    return run_queries(
        spark,
        data.write_data_folder(tmp_path_factory.mktemp(request.param), tables),
        query_names,
    )


@pytest.fixture(scope="module")
def finished_without_broadcasts(request, shuffling_spark, tmp_path_factory):
    path = data.write_data_folder(
        tmp_path_factory.mktemp("shuffled"), data.generate_edge_case_tables(seed=2)
    )
    with pytest.MonkeyPatch.context() as patch:
        # Lower the thresholds so that every step is written as a table and every loop is treated as deep.
        patch.setattr(sized, "CHECKPOINT_ROWS", 0)
        patch.setattr(frontier, "DEEP_STEPS", 1)
        patch.setattr(reducer, "LONG_PRUNING", 2)
        patch.setattr(reduction, "LONG_PRUNING", 2)
        return run_queries(shuffling_spark, path, get_selected_queries(request))


def test_every_sql_definition_has_a_catalog_query():
    assert set(sql.list_defined_queries()) <= QUERIES.keys()
