"""Builders for small tables and data folders. All data is synthetic except the worked example ``TWO_SITES``."""

import random
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stakegraph.sources.inputs import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,9)": pa.decimal128(18, 9),
    "decimal(18,2)": pa.decimal128(18, 2),
}
VALID_SHARES = [
    Decimal(text)
    for text in "0 1E-9 .1 .2 .25 .25 .3 .3 .3 .5 .500000001 .51 .6 .6 .75 .8 .95 1".split()
]
INVALID_SHARES = [None, Decimal("-0.1"), Decimal(60)]
SITES = [
    "north",
    "south",
    "007",
    "_quiet",
    "a b+c%20",
    "x.gz",
    "[1]*{2}:",
    "Zürich",
    "unassigned",
]
BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)

# Two sites that report 19 holdings among 18 companies. Company 4 has two majority holders.
TWO_SITES = {
    "west": "1,2,0.6,N 2,3,0.6,N 2,6,0.6,N 3,10,0.6,N 7,8,0.6,N 11,18,0.6,N 8,2,0.3,N 10,9,0.3,N "
    "3,13,0.6,V 6,4,0.6,V 14,11,0.6,I",
    "east": "5,4,0.6,N 13,15,0.6,N 15,16,0.6,N 15,17,0.6,N 4,12,0.3,N 12,14,0.3,N 13,12,0.3,N 16,14,0.3,N "
    "14,11,0.6,V 3,13,0.6,I 6,4,0.6,I",
}
# An ownership chain from 1 to 11, split across files whose names Spark's readers skip or misinterpret.
SPECIAL_NAME_SITES = {
    "west": "1,2,1,N",
    "_east": "2,3,1,N",
    ".south": "3,4,1,N",
    "x.gz": "4,5,1,N",
    "a:b": "5,11,1,N",
}


def create_arrow_table(rows, schema):
    fields = [
        (name, ARROW_TYPES[dtype])
        for name, dtype in re.findall(r"(\w+) ([\w(),]*[\w)])", schema)
    ]
    return pa.Table.from_pylist(
        [dict(zip(dict(fields), row, strict=True)) for row in rows], pa.schema(fields)
    )


def table(spark, rows, schema):
    """Create a DataFrame; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(create_arrow_table(rows, SCHEMAS.get(schema, schema)))


def parse_lots(text):
    fields = (lot.split(",") for lot in text.split())
    return [
        (int(src), int(dst), Decimal(share), *rest) for src, dst, share, *rest in fields
    ]


def lots(spark, text):
    """Create a DataFrame of lots from text such as ``1,2,0.6 2,3,0.3``."""
    return table(spark, parse_lots(text), "holdings")


def ids(spark, *values):
    return table(spark, [(value,) for value in values], "watchlist")


def create_pairs_df(spark, *values):
    return table(spark, values, "source bigint, target bigint")


def site_rows(spark, sites):
    return table(
        spark,
        [(site, *lot) for site, text in sites.items() for lot in parse_lots(text)],
        "site_rows",
    )


def collect_row_set(df):
    """Collect a DataFrame's rows as a set of tuples, asserting that there are no duplicates."""
    rows = [tuple(row) for row in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def write_site_folder(folder, sites):
    folder.mkdir(parents=True, exist_ok=True)
    for site, text in sites.items():
        (folder / site).write_text("".join(f"{line}\n" for line in text.split()))
    return str(folder)


def write_data_folder(folder, tables, leave_out=()):
    """Write each input table not in ``leave_out`` as Parquet; those missing from ``tables`` are written empty."""
    for name in SCHEMAS.keys() - set(leave_out):
        pq.write_table(
            create_arrow_table(tables.get(name, []), SCHEMAS[name]),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def generate_random_graph(rng):
    """Return stakes among up to 24 companies (mostly chains, plus random and joint holdings) and a few protected IDs."""
    companies = rng.sample(range(-40, 40), rng.randint(3, 24))
    stakes = {}
    for i, company in enumerate(companies[1:], 1):
        holders = companies[max(i - 2, 0) : i]
        shares = rng.choice(
            [["0.6"], ["0.6"], ["0.51"], ["0.3", "0.3"], ["0.6", "0.1"], ["0.5"]]
        )
        stakes |= {
            (holder, company): Decimal(share)
            for holder, share in zip(reversed(holders), shares)
        }
    stakes |= {
        tuple(rng.sample(companies, 2)): rng.choice(VALID_SHARES)
        for _ in range(rng.randint(0, len(companies)))
    }
    return stakes, {
        *rng.sample(companies, rng.randint(0, 3)),
        *companies[: rng.randint(0, 1)],
    }


def generate_edge_case_tables(seed, networks=70):
    """Generate many small, dense networks with cycles, exact 50% shares, over-allocation, nulls and duplicate rows."""
    rng = random.Random(seed)
    random_ids = [
        rng.choice([-1, 1]) * value
        for value in rng.sample(range(20, 10**5), 14 * networks)
    ]
    unused_ids = iter([1, 11, -1, 0, 2**63 - 1, -(2**63), *random_ids])
    tables = {name: [] for name in SCHEMAS}
    for _ in range(networks):
        _add_network(rng, [next(unused_ids) for _ in range(rng.randint(3, 14))], tables)
    tables["sites"] = [(site, f"Office {site}") for site in [*SITES[1:], "silent"]]
    tables["site_lines"] = [
        (site, ",".join(map(str, rest)))
        for site, *rest in tables["site_rows"]
        if site not in ("south", "")
    ]
    tables["site_lines"] += [("south", ""), ("south", "src,dst,share,kind")]
    tables["site_lines"] += [("north", ""), ("north", "+1,011,.6,Normal")]
    # Each late disclosure is a lot with src and dst swapped, so it inherits the lots' nulls and invalid values.
    sampled_lots = enumerate(tables["holdings"][::5])
    tables["late_disclosures"] = [
        (disclosure_id, dst, src, share)
        for disclosure_id, (src, dst, share) in sampled_lots
    ]
    for name in (
        "holdings",
        "site_rows",
        "site_lines",
        "stake_filings",
        "watchlist",
        "voting_pacts",
    ):
        tables[name] += rng.sample(tables[name], len(tables[name]) // 12)
        rng.shuffle(tables[name])
    return tables


def _add_network(rng, members, tables):
    def random_company():
        return rng.choice(members) if rng.random() < 0.97 else None

    def random_share():
        return rng.choice(VALID_SHARES if rng.random() < 0.9 else INVALID_SHARES)

    def random_timestamp():
        return BASE_TIMESTAMP + timedelta(
            days=91 * rng.randint(0, 4), microseconds=rng.choice([-1, 0, 0, 1])
        )

    def next_id(name):
        return len(tables[name]) - 5

    home_sites = {
        member: (
            rng.choice(SITES) if rng.random() < 0.3 else SITES[members[0] % len(SITES)]
        )
        for member in members
    }
    holdings = [
        (random_company(), random_company(), random_share())
        for _ in range(rng.randint(len(members), 3 * len(members)))
    ]
    tables["holdings"] += holdings
    for src, dst, share in holdings:
        src_site = home_sites.get(src, "north")
        dst_site = home_sites.get(dst, "north")
        reports = (
            [(src_site, "N")]
            if src_site == dst_site
            else [(src_site, "V"), (dst_site, "I")]
        )
        if rng.random() < 0.15:
            reports = [
                (
                    rng.choice([*SITES, ""]),
                    rng.choice(["N", "N", "V", "I", "n", "", None]),
                )
            ]
        tables["site_rows"] += [(site, src, dst, share, kind) for site, kind in reports]
        for _ in range(rng.choice([0, 0, 0, 1, 3])):
            effective_at = random_timestamp()
            received_at = effective_at + timedelta(
                hours=168, microseconds=rng.choice([-1, 0, 1])
            )
            filing = (
                rng.choice([src, src, random_company()]),
                dst,
                random_share(),
                effective_at if rng.random() < 0.95 else None,
            )
            tables["stake_filings"].append(
                (next_id("stake_filings"), *filing, received_at)
            )
        tables["proposed_deals"].append(
            (
                next_id("proposed_deals"),
                random_company(),
                src,
                dst,
                rng.choice([share, random_share()]),
            )
        )
    for member in members:
        if rng.random() < 0.9:
            home_site = rng.choice([home_sites[member]] * 9 + [None])
            assets = rng.choice([None, Decimal("10.25")])
            tables["companies"].append(
                (member, home_site, f'"A & B" <{member}>', assets)
            )
        for _ in range(3):
            tables["control_questions"].append(
                (
                    next_id("control_questions"),
                    random_company(),
                    random_company(),
                    random_timestamp(),
                )
            )
    unknown_company_question = (
        10**12,
        rng.choice([10**12, random_company()]),
        random_timestamp(),
    )
    tables["control_questions"].append(
        (next_id("control_questions"), *unknown_company_question)
    )
    tables["watchlist"] += [(random_company(),) for _ in range(rng.randint(0, 3))]
    for pact_id in (next_id("voting_pacts"), next_id("voting_pacts") + 1):
        tables["voting_pacts"] += [
            (pact_id, random_company()) for _ in range(rng.randint(1, 3))
        ]
