from pathlib import Path
from xml.etree import ElementTree

import pytest

from stakegraph.queries import reduction, register
from stakegraph.sources.outputs import Output
from tests.support import data

GEXF = "{http://www.gexf.net/1.2draft}"


@pytest.fixture(scope="module")
def many_files_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def folder(tmp_path):
    lots = data.parse_lots("1,2,1 2,3,0.6 3,4,0.25 -5,1,1E-9 -5,2,0")
    return data.write_data_folder(tmp_path, {"holdings": lots, "watchlist": [(1,)]})


def get_latest_output_path(spark, path):
    return Path(Output(spark, path).latest().path)


def read_part_files(output_dir):
    return "".join(
        file.read_text("utf-8") for file in sorted(output_dir.glob("part-*"))
    )


def parse_gexf_graph(document):
    graph = ElementTree.fromstring(document).find(f"{GEXF}graph")
    assert graph.attrib == {"mode": "static", "defaultedgetype": "directed"}
    nodes, edges = graph
    return {node.get("id"): node.get("label") for node in nodes}, [
        tuple(edge.attrib.values()) for edge in edges
    ]


def test_gexf_part_files_concatenate_into_one_document(many_files_spark, folder):
    register.export_gexf(many_files_spark, folder, f"{folder}/out")
    output_dir = get_latest_output_path(many_files_spark, f"{folder}/out/gexf")
    assert len(list(output_dir.glob("part-*"))) > 1
    assert parse_gexf_graph(read_part_files(output_dir)) == (
        {"-5": "R", "1": "X", "2": "D", "3": "D", "4": "R"},
        [
            ("-5", "1", "0.000000001"),
            ("-5", "2", "0.0"),
            ("1", "2", "1.0"),
            ("2", "3", "0.6"),
            ("3", "4", "0.25"),
        ],
    )


def test_report_lists_stakes_then_companies(many_files_spark, folder):
    register.holdings_report(many_files_spark, folder, f"{folder}/out")
    lines = read_part_files(
        get_latest_output_path(many_files_spark, f"{folder}/out/report")
    ).splitlines()
    assert lines[:2] == ["Edges:", "\t-5 owns 0.000000001 of 1"]
    assert lines[5:] == [
        "\t3 owns 0.25 of 4",
        "Vertices:",
        "\t(-5,R)",
        "\t(1,X)",
        "\t(2,D)",
        "\t(3,D)",
        "\t(4,R)",
    ]


def test_exports_one_document_per_pruning_round_even_if_empty(many_files_spark, folder):
    reduction.export_prune_rounds(many_files_spark, folder, f"{folder}/out")
    round_dirs = sorted(
        get_latest_output_path(many_files_spark, f"{folder}/out/pruning").glob(
            "round=*"
        )
    )
    graphs = [parse_gexf_graph(read_part_files(round_dir)) for round_dir in round_dirs]
    assert [len(edges) for _, edges in graphs] == [5, 2, 1, 0]
    assert [nodes for nodes, _ in graphs[1:]] == [
        {"1": "X", "2": "D", "3": "R"},
        {"1": "X", "2": "R"},
        {},
    ]
