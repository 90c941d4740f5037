"""Tests for joins, windows and iterative plans on skewed inputs, where one key has a third of the rows."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stakegraph.operators.growth import expand_groups, seed_controller_groups
from stakegraph.plans import ledger, workspace
from stakegraph.plans.joins import Links, many_to_many_join, lookup_join
from stakegraph.plans.ledger import LayeredTable
from stakegraph.plans.sized import UnionBuffer, measure, save
from stakegraph.plans.windows import SLICE_COLUMN, SkewAwareWindow, top_n_per_group
from stakegraph.queries.catalog import QUERIES
from stakegraph.sources.files import FileSystem
from tests.support import data
from tests.support.data import collect_row_set

NUM_ROWS = 30_000
NUM_PARTITIONS = 16


@pytest.fixture(scope="module")
def cluster_like(shuffling_spark):
    """Return a session with broadcasts and partition coalescing disabled, so that partition skew is observable."""
    session = shuffling_spark.newSession()
    for name, value in shuffling_spark.conf.getAll.items():
        if "broadcast" in name.lower():
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", NUM_PARTITIONS)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def create_skewed_df(spark, hot_key, value_column):
    return save(
        spark.range(NUM_ROWS).selectExpr(
            f"if(id % 3 = 0, {hot_key}, nullif(id, 7)) AS key", f"id AS {value_column}"
        )
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def assert_same_and_balanced(actual_df, expected_df):
    actual_table = actual_df.select(
        F.spark_partition_id().alias("task"), *expected_df.columns
    ).toArrow()
    sort_keys = [(column, "ascending") for column in expected_df.columns]
    assert (
        actual_table.drop_columns("task").sort_by(sort_keys).to_pydict()
        == expected_df.toArrow().sort_by(sort_keys).to_pydict()
    )
    assert (
        max(actual_table["task"].value_counts().field("counts").to_pylist())
        < actual_table.num_rows / 6
    )


@pytest.mark.parametrize(
    ("how", "hot_key"),
    [("inner", 4), ("semi", 4), ("left", 5), ("anti", 5), ("left", "NULL")],
)
def test_lookup_join_spreads_hot_key_across_partitions(cluster_like, how, hot_key):
    skewed = create_skewed_df(cluster_like, hot_key, "value")
    lookup_table = save(
        cluster_like.range(0, NUM_ROWS, 2).selectExpr("id AS key", "-id AS found")
    )
    assert_same_and_balanced(
        lookup_join(skewed, lookup_table, ["key"], how),
        skewed.df.join(lookup_table.df, "key", how),
    )


def test_joins_spread_hot_keys_on_both_sides(cluster_like):
    frontier = create_skewed_df(cluster_like, 4, "origin")
    edges = create_skewed_df(cluster_like, 5, "dst")
    expected_df = frontier.df.join(edges.df, "key")
    assert_same_and_balanced(many_to_many_join(frontier, edges, ["key"]), expected_df)
    with Links(edges, ["key"]) as links:
        assert_same_and_balanced(links.follow(frontier), expected_df)


def test_shared_hot_key_is_split_on_both_sides(cluster_like):
    left, right = (
        measure(create_skewed_df(cluster_like, 4, column).df.where(f"{column} < 900"))
        for column in ("origin", "dst")
    )
    joined_df = many_to_many_join(left, right, ["key"])
    assert_same_and_balanced(joined_df, left.df.join(right.df, "key"))
    hot_key_rows = (
        joined_df.where("key = 4")
        .select(F.spark_partition_id().alias("task"), "origin", "dst")
        .collect()
    )
    assert (
        len({row.task for row in hot_key_rows if row.origin == 0})
        > 1
        < len({row.task for row in hot_key_rows if row.dst == 0})
    )


def test_links_are_shuffled_only_once(cluster_like, capsys):
    frontier = save(cluster_like.range(NUM_ROWS).selectExpr("id AS key"))
    with Links(create_skewed_df(cluster_like, 5, "dst"), ["key"]) as links:
        plan_above_cache, cache_node, _ = get_query_plan(
            links.follow(frontier), capsys
        ).partition("InMemoryRelation")
    assert cache_node and plan_above_cache.count("Exchange") == 1


def test_layered_table_shuffles_large_layer_only_once(cluster_like, capsys):
    large_layer = create_skewed_df(cluster_like, 5, "value")
    small_layer = save(cluster_like.range(3).selectExpr("id AS key", "-1L AS value"))
    table = LayeredTable(large_layer, small_layer)
    keys = save(cluster_like.range(100).selectExpr("id % 50 AS key"))
    matched_df = table.matching(keys)
    plan_above_cache, cache_node, _ = get_query_plan(matched_df, capsys).partition(
        "InMemoryRelation"
    )
    assert cache_node and "Exchange" not in plan_above_cache
    assert_same_and_balanced(
        matched_df, large_layer.df.union(small_layer.df).where("key < 50")
    )
    table.release()


def test_layered_table_compacts_only_small_layers(spark, monkeypatch, step_rows):
    monkeypatch.setattr(ledger, "MOST_LAYERS", 4)
    table = LayeredTable(save(spark.range(1000)))
    for row_id in range(1000, 1007):
        table.append(save(data.ids(spark, row_id)))
    assert len(table) <= 4 and sum(row_count > 7 for row_count in step_rows) == 1
    assert collect_row_set(table.whole.df) == {(row_id,) for row_id in range(1007)}


@pytest.mark.parametrize("count", [2, 1500])
def test_top_n_per_group_handles_hot_key(cluster_like, capsys, count):
    top_df = top_n_per_group(
        create_skewed_df(cluster_like, 4, "time").where("time % 3 = 0"),
        ["key"],
        ["time"],
        count,
        "place",
    )
    assert collect_row_set(top_df.select("time", "place")) == {
        (3 * i, i + 1) for i in range(count)
    }
    assert ("WindowGroupLimit" if count == 2 else SLICE_COLUMN) in get_query_plan(
        top_df, capsys
    )


def test_wide_rows_count_against_the_broadcast_limit(spark, capsys):
    keys_df = spark.range(10).selectExpr("id AS key")
    wide_table = measure(
        spark.range(100).selectExpr(
            "id AS key", "repeat('x', int(1000000 + id)) AS text"
        )
    )
    assert wide_table.bytes > 100_000_000
    assert "LeftSemi" in get_query_plan(
        lookup_join(keys_df, wide_table, ["key"], "left"), capsys
    )


@pytest.mark.parametrize(
    ("value", "least"),
    [
        ("sequence(1L, 1000L)", 8000),
        ("array_repeat(repeat('x', 100), 10)", 1000),
        ("struct(sequence(1, 50))", 400),
        ("named_struct('odd`.name', repeat('x', 1000))", 1000),
        ("map(repeat('k', 400), array(repeat('v', 600)))", 1000),
    ],
)
def test_size_estimate_includes_nested_values(spark, value, least):
    measured = measure(
        spark.range(3).selectExpr(f"if(id > 0, {value}, NULL) AS nested")
    )
    assert (
        least < measured.widest_row < 1.2 * least
        and 2 * least < measured.bytes < 2.5 * least
    )


def test_skew_aware_window_splits_hot_key_and_matches_native_window(cluster_like):
    skewed = create_skewed_df(cluster_like, 4, "time").where("key IS NOT NULL")
    window = SkewAwareWindow(skewed, ["key"], ["time"])
    assert (
        window.df.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < NUM_ROWS / NUM_PARTITIONS
    )

    actual_df = window.df.where("time NOT BETWEEN 5000 AND 15000")
    actual_df = window.running_sum(
        window.following(window.previous(actual_df, "time", "a"), "time", "b"),
        "time",
        "c",
    )
    over_clause = "OVER (PARTITION BY key ORDER BY time)"
    expected_df = skewed.df.where("time NOT BETWEEN 5000 AND 15000").selectExpr(
        "time",
        f"lag(time) {over_clause}",
        f"lead(time) {over_clause}",
        f"sum(time) {over_clause}",
    )
    assert collect_row_set(actual_df.select("time", "a", "b", "c")) == collect_row_set(
        expected_df
    )


def test_small_late_rounds_of_large_group_aggregate_with_earlier_stakes(
    shuffling_spark,
):
    minority_lots = " ".join(f"0,{company},0.3" for company in range(2, 1000))
    stakes = save(
        data.lots(
            shuffling_spark,
            f"0,1,0.6 {minority_lots} 1,2,0.3 1,4,0.1 2,3,0.3 3,4,0.15 4,0,0.6 4,5,0.2",
        )
    )
    positions = collect_row_set(
        expand_groups(
            seed_controller_groups(data.ids(shuffling_spark, 0)), stakes
        ).df.select("company", "holders", "round")
    )
    assert positions == {
        (0, 1, 0),
        (1, 1, 1),
        (2, 2, 2),
        (3, 2, 3),
        (4, 3, 4),
        (5, 2, None),
    } | {(company, 1, None) for company in range(6, 1000)}


def test_union_buffer_retains_all_parts(spark, monkeypatch):
    monkeypatch.setattr(UnionBuffer, "PARTS_PER_SAVE", 2)
    buffer = UnionBuffer()
    for row_id in range(5):
        buffer.add(data.ids(spark, row_id))
    assert collect_row_set(buffer.all()) == {(row_id,) for row_id in range(5)}


def test_checkpoints_are_written_to_configured_directory(spark):
    files = save(spark.range(3)).df.inputFiles()
    assert files and all(
        spark.conf.get(workspace.CHECKPOINT_DIR_KEY) in file for file in files
    )


def test_cleanup_deletes_only_owned_checkpoints(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    external_input = measure(spark.read.parquet(f"{tmp_path}/given"))
    outer_checkpoint = save(spark.range(3))
    with workspace.scratch():
        inner_checkpoint = save(outer_checkpoint.df)
        external_input.discard()
        outer_checkpoint.select("id").discard()
    assert external_input.df.count() == outer_checkpoint.df.count() == 3
    assert not FileSystem(spark, inner_checkpoint.folder.path).exists(
        inner_checkpoint.folder.path
    )


def test_retained_checkpoint_exists_until_outer_scope_exits(spark):
    with workspace.scratch():
        with workspace.scratch() as retain:
            dropped = save(spark.range(3))
            retained = save(spark.range(3))
            retain(retained.folder, None)
        fs = FileSystem(spark, retained.folder.path)
        assert fs.exists(retained.folder.path) and not fs.exists(dropped.folder.path)
    assert not fs.exists(retained.folder.path)


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(ValueError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_checkpoint_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("consolidate_stakes", 1),
        ("classify_companies", 2),
        ("reconcile_sites_with_register", 1),
    ],
)
def test_single_pass_queries_push_down_filters_and_avoid_joins(
    spark, data_root, capsys, name, shuffles
):
    plan = get_query_plan(QUERIES[name](spark, str(data_root / "sf0.001")), capsys)
    assert plan.count("Exchange") == shuffles
    assert (
        "PushedFilters: [IsNotNull" in plan
        and "Join" not in plan
        and "Python" not in plan
    )
