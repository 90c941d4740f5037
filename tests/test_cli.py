import pytest

from stakegraph import cli
from stakegraph.queries.catalog import QUERIES
from stakegraph.sources.tables import read_table
from tests.support import data
from tests.support.data import collect_row_set


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_list_describes_every_query(run):
    assert [line.partition(":")[0] for line in run("list").splitlines()] == list(
        QUERIES
    )


def test_commands_on_site_files(run, spark, tmp_path):
    input_dir = data.write_site_folder(tmp_path / "in", {"west": "-3,4,0.6,N"})
    data.write_data_folder(
        tmp_path, {"control_questions": [(1, 4, -3, data.BASE_TIMESTAMP)]}
    )
    assert "|-3|4|true|1|0|" in run("verdict", input_dir, "--source", -3, "--target", 4)
    assert "|west|N|1|0.600000000|" in run("ingest", input_dir, tmp_path / "ingested")
    assert "|west|0|2|1|" in run(
        "inspect", input_dir, tmp_path / "inspected", "--source", -3, "--target", 4
    )
    assert list((tmp_path / "inspected" / "site_graphs").glob("*/site=west/part-*"))
    run(
        "verdicts",
        input_dir,
        tmp_path / "control_questions.parquet",
        tmp_path / "out",
        "--skip-pruning",
    )
    assert collect_row_set(
        read_table(spark, f"{tmp_path}/out/verdicts").select("question_id", "controls")
    ) == {(1, False)}
    assert "|0|2|1|direct|" in run(
        "verdict", input_dir, "--source", -3, "--target", 4, "--stepwise"
    )
    run(
        "refresh",
        input_dir,
        tmp_path / "store",
        "--questions",
        tmp_path / "control_questions.parquet",
    )
    assert collect_row_set(read_table(spark, f"{tmp_path}/store/verdicts")) == {
        (1, 4, -3, False, False)
    }


def test_commands_on_register_tables(run, spark, tmp_path):
    data.write_data_folder(tmp_path, {"holdings": data.parse_lots("1,11,0.3 1,11,0.3")})
    assert "|1|11|false|0.600000000|" in run(
        "control", tmp_path / "holdings.parquet", "--threshold", "0.75"
    )
    run("run", "load_holdings", tmp_path, "--output", tmp_path / "out")
    assert [
        read_table(spark, f"{tmp_path}/out/{name}").count()
        for name in ("result", "holdings")
    ] == [2, 2]
    (first_version,) = (tmp_path / "out" / "result").iterdir()
    run("run", "load_holdings", tmp_path, "--output", tmp_path / "out")
    assert run("superseded", tmp_path / "out" / "result").split() == [
        str(first_version)
    ]
