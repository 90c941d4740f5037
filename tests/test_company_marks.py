"""Tests for the company marks stream: state size and handling of edge-case lots."""

import re
from decimal import Decimal

import pyarrow.parquet as pq

from stakegraph.functions.shares import total
from stakegraph.queries.streams import stream_company_marks
from stakegraph.streaming.register import CompanyMarks
from tests.support import data
from tests.support.data import collect_row_set
from tests.support.plans import get_query_plan


def test_prepare_keeps_only_compact_totals_per_stake_and_held_company(spark, tmp_path):
    lots = data.table(
        spark,
        [(holder, -1 - holder % 10, Decimal("0.01")) for holder in range(100)] * 2,
        "holdings",
    )
    totals = CompanyMarks(data.ids(spark), str(tmp_path)).prepare(lots)
    assert totals.count() == 100 + 10
    # Query plans show bigint columns with an L suffix.
    shuffled_columns = re.search(
        r"Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(totals, "formatted")
    )[1].split(", ")
    assert len(shuffled_columns) == 3 and all(
        column.endswith("L") for column in shuffled_columns
    )


def test_total_in_billionths_is_exact(spark):
    shares = spark.sql(
        "SELECT * FROM VALUES (999999998.999999998), (0.000000001), (NULL), (1) AS t(share)"
    )
    for df, expected in (
        (shares, Decimal("999999999.999999999")),
        (shares.limit(0), 0),
    ):
        assert (
            tuple(
                df.selectExpr(
                    total("share"), total("share", in_billionths=True)
                ).first()
            )
            == (expected,) * 2
        )


def test_handles_null_duplicate_and_zero_lots_across_batches(spark, tmp_path):
    quarter = Decimal("0.25")
    smallest_share = Decimal("0.000000001")
    invalid_lots = [
        (None, 2, quarter),
        (7, None, quarter),
        (8, 2, None),
        (9, 9, quarter),
        (9, 2, Decimal(2)),
    ]
    batches = [
        [
            (1, 2, quarter),
            (1, 2, quarter),
            (2, 3, Decimal(0)),
            (1, 4, quarter),
            (2, 4, quarter),
            *invalid_lots,
        ],
        invalid_lots,
        [(1, 2, smallest_share), (3, 4, smallest_share), (4, 5, Decimal(1))],
    ]
    data.write_data_folder(
        tmp_path, {"watchlist": [(1,), (1,), (None,), (6,)]}, leave_out=["holdings"]
    )
    (tmp_path / "holdings.parquet").mkdir()
    marks = []
    for batch_id, lots in enumerate(batches):
        arrow_table = data.create_arrow_table(lots, data.SCHEMAS["holdings"])
        pq.write_table(
            arrow_table, tmp_path / "holdings.parquet" / f"{batch_id}.parquet"
        )
        marks.append(
            collect_row_set(
                stream_company_marks(spark, str(tmp_path), f"{tmp_path}/out")
            )
        )
    half = 2 * quarter
    assert (
        marks[0]
        == marks[1]
        == {(1, "X", 0), (2, "R", half), (3, "R", 0), (4, "R", half)}
    )
    assert marks[2] == {
        (1, "X", 0),
        (2, "D", half + smallest_share),
        (3, "R", 0),
        (4, "K", half + smallest_share),
        (5, "R", 1),
    }
