import gzip
from decimal import Decimal
from pathlib import Path

import pytest

from stakegraph.functions.lines import parse_lines
from stakegraph.queries.sites import split_by_site
from stakegraph.sources import awkward_files
from stakegraph.sources.site_files import (
    read_site_lines,
    read_site_rows,
    write_site_files,
)
from tests.support import data
from tests.support.data import collect_row_set

VALID_LINES = {
    "+7,007,.5,Normal": (7, 7, "0.5", "N"),
    "1,2,1.,V ": (1, 2, "1", "V"),
    "1,2,5E-1,I": (1, 2, "0.5", "I"),
    "1,2,1000000000e-9,N": (1, 2, "1", "N"),
    "1,2,0.5000000004,N": (1, 2, "0.5", "N"),
    "1,2,0.5000000005,N": (1, 2, "0.500000001", "N"),
    f"1,2,0.5000000004{'9' * 80},N": (1, 2, "0.5", "N"),
    "1,2,1.0000000004,N": (1, 2, "1", "N"),
    "1,2,-0.0000000004,N": (1, 2, "0", "N"),
    "1,2,0E+99,N": (1, 2, "0", "N"),
    "1,2,1e-99999999999999,N": (1, 2, "0", "N"),
    f"-9223372036854775808,{'0' * 40}9223372036854775807,0,N": (
        -(2**63),
        2**63 - 1,
        "0",
        "N",
    ),
}
# Synthetic, intentionally malformed lines, mapped to the expected rejection reason.
INVALID_LINES = {
    "": "fields",
    "1,2,0.6": "fields",
    "1,2,0.6,N,": "fields",
    "1;2;0.6;N": "fields",
    "1,2,0,6,N": "fields",
    "1,2,0.6,N" * 1000: "fields",
    "src,dst,share,kind": "id",
    "1,,0.6,N": "id",
    '"1",2,0.6,N': "id",
    "1, 2,0.6,N": "id",
    "1.0,2,0.6,N": "id",
    "٣,2,0.6,N": "id",
    "1\u2028,2,0.6,N": "id",
    "9223372036854775808,2,0.6,N": "id",
    "1,2,,N": "share",
    "1,2,.,N": "share",
    "1,2,NaN,N": "share",
    "1,2,60%,N": "share",
    "1,2,1e,N": "share",
    "1,2,0.6d,N": "share",
    "1,2,1.5,Q": "range",
    "1,2,1.0000000005,N": "range",
    "1,2,-0.0000000005,N": "range",
    "1,2,1e99999999999999,N": "range",
    "1,2,0.6,": "kind",
    "1,2,0.6,n": "kind",
    "1,2,0.6, N": "kind",
}


@pytest.fixture(scope="module")
def parsed(spark):
    lines_df = data.table(
        spark,
        [("north", line) for line in (*VALID_LINES, *INVALID_LINES)],
        "site_lines",
    )
    return {row.line: row for row in parse_lines(lines_df).collect()}


@pytest.mark.parametrize("line", VALID_LINES, ids=lambda line: line[:30])
def test_parses_valid_line(parsed, line):
    src, dst, share, kind = VALID_LINES[line]
    assert parsed[line][2:] == (src, dst, Decimal(share), kind, None)


@pytest.mark.parametrize("line", INVALID_LINES, ids=lambda line: line[:30])
def test_rejects_invalid_line_with_reason(parsed, line):
    assert parsed[line].reason == INVALID_LINES[line]


def test_uses_file_name_as_site_and_ignores_subfolders(spark, tmp_path):
    file_names = [
        "north.csv",
        "a b+c%20",
        "100%",
        "[1]*{2}",
        "Zürich",
        "_east",
        ".south",
        "x.gz",
        "a:b",
        "[1]*{2}:",
    ]
    folder = data.write_site_folder(tmp_path, dict.fromkeys(file_names, "1,2,0.6,N"))
    data.write_site_folder(
        tmp_path, dict.fromkeys(["_SUCCESS", ".gone.crc"], "bookkeeping")
    )
    data.write_site_folder(tmp_path / "older", {"south": "3,4,0.6,N"})
    assert collect_row_set(read_site_lines(spark, folder)) == {
        (name, "1,2,0.6,N") for name in file_names
    }
    assert collect_row_set(read_site_rows(spark, f"{folder}/north.csv")) == {
        ("north.csv", 1, 2, Decimal("0.6"), "N")
    }


def test_file_with_special_name_is_split_and_read_like_regular_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(awkward_files, "SPLIT_BYTES", 7)
    for name in ("plain", "_awkward"):
        (tmp_path / name).write_bytes(
            "\ufeff123\n\n123456\r\n12345\r\nü\r\rlonger than two splits\nlast".encode()
        )
    rows = read_site_lines(spark, str(tmp_path)).collect()
    regular_lines, special_name_lines = (
        sorted(row.line for row in rows if row.site == site)
        for site in ("plain", "_awkward")
    )
    assert regular_lines == special_name_lines and len(regular_lines) == 8


def test_gzip_file_is_decompressed_but_raises_with_special_name(spark, tmp_path):
    (tmp_path / "west.gz").write_bytes(gzip.compress(b"1,2,0.6,N\n"))
    assert collect_row_set(read_site_lines(spark, str(tmp_path))) == {
        ("west.gz", "1,2,0.6,N")
    }
    (tmp_path / "_east.gz").write_bytes(gzip.compress(b"2,3,0.6,N\n"))
    with pytest.raises(ValueError, match="_east.gz"):
        read_site_lines(spark, str(tmp_path))


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert read_site_rows(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileNotFoundError):
        read_site_rows(spark, str(tmp_path / "missing"))


def test_large_site_is_written_as_several_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "4")
    lines = {("small", ""), *(("large", f"{src},0,1,N") for src in range(10))}
    folder = write_site_files(data.table(session, lines, "site_lines"), str(tmp_path))
    assert (Path(folder) / "small").is_file() and (Path(folder) / "site=large").is_dir()
    assert collect_row_set(read_site_lines(spark, folder)) == lines


def test_split_by_site_round_trips_and_overwrites_on_rerun(spark, tmp_path):
    output_path = str(tmp_path / "output")
    split_by_site(
        spark,
        data.write_data_folder(tmp_path, {"holdings": data.parse_lots("98,99,0.6")}),
        output_path,
    )
    tables = data.generate_edge_case_tables(seed=4)
    tables["companies"][0] = (tables["companies"][0][0], "", None, None)

    site_rows_df = split_by_site(
        spark, data.write_data_folder(tmp_path, tables), output_path
    )

    assert sorted(
        read_site_rows(spark, f"{output_path}/site_files").collect()
    ) == sorted(site_rows_df.collect())
