"""Validate each built-in query against its reference SQL or, if it has none, a ``check_<name>`` function below."""

from collections import Counter, defaultdict
from math import ceil

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from stakegraph.queries import sql
from stakegraph.sources.inputs import SCHEMAS
from tests.support import brute_force


class ReferenceDataset:
    """A data folder exposed as DuckDB views and Python collections for computing expected results."""

    def __init__(self, path):
        self._connection = duckdb.connect()
        self._connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            self._connection.read_parquet(f"{path}/{name}.parquet").create_view(name)
        self.lots = self.rows("SELECT src, dst, share FROM holdings")
        self.stakes = brute_force.lots_to_stakes(self.lots)

    def rows(self, statement):
        return self._connection.sql(statement).fetchall()

    def defined(self, name):
        return pa.table(self._connection.sql(sql.get_query_sql(name)))


def check_query_result(name, result, folder):
    """Assert that the Arrow table ``result`` is a correct result for the query ``name``."""
    if name not in sql.list_defined_queries():
        globals()[f"check_{name}"](result.to_pylist(), folder)
        return
    expected = folder.defined(name)
    assert result.column_names == expected.column_names
    assert [_normalize_type(column.type) for column in result.schema] == [
        _normalize_type(column.type) for column in expected.schema
    ]
    actual_rows = _count_rows(result)
    expected_rows = _count_rows(expected)
    extra = list(actual_rows - expected_rows)[:5]
    missing = list(expected_rows - actual_rows)[:5]
    assert (extra, missing) == ([], [])


def _count_rows(table):
    return Counter(tuple(row.values()) for row in table.to_pylist())


def _normalize_type(arrow_type):
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _index_by_key(rows, *key):
    rows_by_key = {
        tuple(row[column] for column in key) if len(key) > 1 else row[key[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _get_valid_rows_by_site(folder):
    by_site = defaultdict(list)
    valid_condition = "src <> dst AND share BETWEEN 0 AND 1 AND kind IN ('N', 'V', 'I')"
    for site, *lot in folder.rows(f"FROM site_rows WHERE {valid_condition}"):
        by_site[site].append(lot)
    return by_site


def _get_merged_reduction_steps(folder, pruning):
    merged = brute_force.merge_reduced_site_stakes(
        _get_valid_rows_by_site(folder), {1, 11}, pruning
    )
    return enumerate(brute_force.iter_reduction_steps(merged, {1, 11}, pruning))


def check_early_stop_verdict(rows, folder):
    expected = []
    for step, (_, _, stakes) in _get_merged_reduction_steps(folder, pruning=True):
        majority_owned = {
            dst for (src, dst), share in stakes.items() if src == 1 and 2 * share > 1
        }
        conditions = {"direct": 11 in majority_owned, "no_majority": not majority_owned}
        conditions |= {
            "uncontrollable": 2 * brute_force.sum_shares_by_company(stakes)[11] <= 1,
            "open": True,
        }
        reason = next(name for name, is_met in conditions.items() if is_met)
        num_companies = len({node for pair in stakes for node in pair})
        expected.append(
            {
                "step": step,
                "companies": num_companies,
                "stakes": len(stakes),
                "reason": reason,
            }
        )
        if reason != "open":
            break
    assert rows == expected


def check_merged_reduction_trace(rows, folder):
    assert _index_by_key(rows, "pruning", "step", "phase", "id").keys() == {
        (pruning, step, phase, company)
        for pruning in (True, False)
        for step, (phase, removed, _) in _get_merged_reduction_steps(folder, pruning)
        for company in removed
    }


def _check_interests(rows, expected, cutoff):
    actual = _index_by_key(rows, "owner", "company")
    assert {
        pair for pair, value in expected.items() if value > 1.01 * cutoff
    } - actual.keys() == set()
    for pair, row in actual.items():
        assert expected[pair] >= 0.99 * cutoff
        assert row["interest"] == pytest.approx(expected[pair], rel=0.01)


def check_look_through_ownership(rows, folder):
    watchlist_ids = {
        company for (company,) in folder.rows("FROM watchlist WHERE id IS NOT NULL")
    }
    _check_interests(
        rows, brute_force.solve_interests(folder.stakes, watchlist_ids), 0.05
    )


def check_beneficial_owners(rows, folder):
    ultimate_owners = {src for src, _ in folder.stakes} - {
        dst for _, dst in folder.stakes
    }
    _check_interests(
        rows, brute_force.solve_interests(folder.stakes, ultimate_owners), 0.25
    )


def check_holder_influence(rows, folder):
    scores = {
        company: row["score"] for company, row in _index_by_key(rows, "id").items()
    }
    assert scores == pytest.approx(
        brute_force.compute_influence_scores(folder.stakes), rel=0.001
    )
    assert not scores or sum(scores.values()) == pytest.approx(1)


def check_approx_downstream_reach(rows, folder):
    holdings = brute_force.holdings_by_holder(folder.stakes)
    assert _index_by_key(rows, "id").keys() == holdings.keys()
    comparisons = [
        (row["reach"], len(brute_force.find_reachable(holdings, row["id"])))
        for row in rows
    ]
    assert all(
        estimate >= 1 and abs(estimate - exact) <= max(0.5 * exact, 3)
        for estimate, exact in comparisons
    )
    assert sum(
        abs(estimate - exact) <= max(0.15 * exact, 1) for estimate, exact in comparisons
    ) >= 0.95 * len(rows)


def check_approx_site_sizes(rows, folder):
    by_site = _get_valid_rows_by_site(folder)
    assert _index_by_key(rows, "site").keys() == by_site.keys()
    for row in rows:
        lots = by_site[row["site"]]
        assert row["row_count"] == len(lots)
        assert row["companies"] == pytest.approx(
            len({node for lot in lots for node in lot[:2]}), rel=0.05, abs=2
        )
        boundary = {dst for _, dst, _, kind in lots if kind != "N"}
        assert row["boundary_companies"] == pytest.approx(
            len(boundary), rel=0.05, abs=2
        )


def check_approx_share_quantiles(rows, folder):
    site_shares = {
        site: [lot[2] for lot in lots if lot[3] != "I"]
        for site, lots in _get_valid_rows_by_site(folder).items()
    }
    actual = _index_by_key(rows, "site", "pct")
    assert actual.keys() == {
        (site, pct)
        for site in site_shares
        if site_shares[site]
        for pct in (10, 25, 50, 75, 90)
    }
    for (site, pct), row in actual.items():
        shares = site_shares[site]
        assert row["row_count"] == len(shares) and row["share"] in shares
        assert 100 * sum(share < row["share"] for share in shares) <= (pct + 1) * len(
            shares
        )
        assert 100 * sum(share <= row["share"] for share in shares) >= (pct - 1) * len(
            shares
        )


def check_approx_hub_companies(rows, folder):
    valid_rows = folder.rows(
        "SELECT src, dst FROM holdings WHERE src <> dst AND share BETWEEN 0 AND 1"
    )
    counts = Counter(
        key for src, dst in valid_rows for key in (("holder", src), ("held", dst))
    )
    actual = _index_by_key(rows, "side", "id")
    assert {
        key for key, count in counts.items() if count >= 0.001 * len(valid_rows)
    } <= actual.keys()
    for key, row in actual.items():
        assert (
            counts[key]
            >= 0.0005 * len(valid_rows)
            >= abs(row["row_count"] - counts[key])
        )


def check_learn_control_screen(rows, folder):
    expected = {
        (row["source"], row["target"]): row["controls"]
        for row in folder.defined("control_pairs").to_pylist()
    }
    labels = {
        pair: row["controls"]
        for pair, row in _index_by_key(rows, "source", "target").items()
    }
    assert labels == {
        pair: label
        for pair, label in expected.items()
        if None not in pair and pair[0] != pair[1]
    }
    assert all(
        row["held_out"] == (row["target"] % 5 == 0) and 0 <= row["score"] <= 1
        for row in rows
    )
    held_out = [row for row in rows if row["held_out"]]
    pos_scores, neg_scores = (
        [row["score"] for row in held_out if row["controls"] == label]
        for label in (True, False)
    )
    if min(len(pos_scores), len(neg_scores)) >= 30:
        assert (
            1 + np.sign(np.subtract.outer(pos_scores, neg_scores)).mean()
        ) / 2 >= 0.7


def check_learn_missing_shares(rows, folder):
    """Check the returned pairs, their known shares and the range of the estimates.

    Accuracy is tested separately on the sample tables, because the generated shares are random and cannot be learned.
    """
    held_out = {
        pair: share
        for pair, share in folder.stakes.items()
        if pair[0] % 10 == pair[1] % 10
    }
    null_share_pairs = folder.rows(
        "SELECT src, dst FROM holdings WHERE share IS NULL AND src <> dst"
    )
    unlabeled_pairs = set(null_share_pairs) - folder.stakes.keys()
    actual = _index_by_key(rows, "src", "dst")
    assert {
        pair: row["share"] for pair, row in actual.items()
    } == held_out | dict.fromkeys(unlabeled_pairs)
    assert all(0 <= row["estimate"] <= 1 for row in rows)


def check_cluster_ownership_structures(rows, folder):
    company_shares = defaultdict(list)
    for (_, dst), share in sorted(folder.stakes.items(), key=lambda item: -item[1]):
        company_shares[dst].append(share)
    expected = {
        dst: [min(sum(part), 1) for part in (shares[:1], shares[1:2], shares[2:])]
        for dst, shares in company_shares.items()
    }
    feature_cols = ("top_share", "second_share", "other_share")
    features = {
        company: [row[name] for name in feature_cols]
        for company, row in _index_by_key(rows, "id").items()
    }
    assert features == expected
    if not rows:
        return
    points = np.array(list(features.values()), float)
    labels = np.array([row["cluster_id"] for row in rows])
    cluster_ids = np.unique(labels)
    assert set(cluster_ids) <= set(range(6))
    distances = np.stack(
        [
            ((points - points[labels == cluster].mean(0)) ** 2).sum(1)
            for cluster in cluster_ids
        ],
        1,
    )
    assigned_distances = distances[
        np.arange(len(points)), np.searchsorted(cluster_ids, labels)
    ]
    assert assigned_distances.sum() <= ((points - points.mean(0)) ** 2).sum() / 4
    assert (assigned_distances <= distances.min(1)).mean() >= 0.95


def check_suggest_missing_holdings(rows, folder):
    totals = brute_force.sum_shares_by_company(folder.stakes)
    holder_counts = Counter(dst for _, dst in folder.stakes)
    known_ids = {node for pair in folder.stakes for node in pair} | {
        row[0] for row in folder.rows("FROM companies")
    }
    expected_counts = {
        company: min(len(known_ids) - 1 - holder_counts[company], 3)
        for company in totals
        if 0 < 20 * totals[company] < 17
    }
    ranked = _index_by_key(rows, "company", "rank")
    assert ranked.keys() == {
        (company, rank + 1)
        for company in expected_counts
        for rank in range(expected_counts[company])
    }
    assert not _index_by_key(rows, "holder", "company").keys() & folder.stakes.keys()
    for (company, rank), row in ranked.items():
        assert list(row) == [
            "company",
            "rank",
            "holder",
            "score",
            "recorded_share",
            "held_out",
        ]
        assert row["holder"] != company and row["holder"] in known_ids
        assert (row["recorded_share"], row["held_out"]) == (
            totals[company],
            company % 5 == 0,
        )
        assert (
            0 <= row["score"] <= (ranked[company, rank - 1]["score"] if rank > 1 else 1)
        )


def check_score_unusual_groups(rows, folder):
    def get_group_sizes(groups):
        return {
            head: (row["companies"], row["site_count"])
            for head, row in _index_by_key(groups, "head").items()
        }

    assert get_group_sizes(rows) == get_group_sizes(
        folder.defined("group_summary").to_pylist()
    )
    by_score = sorted(rows, key=lambda row: (-row["score"], row["head"]))
    assert [row["rank"] for row in by_score] == list(range(1, len(rows) + 1))
    feature_cols = ("depth", "ring_companies", "thin_majorities", "site_count")
    features = np.array([[row[name] for name in feature_cols] for row in rows])
    for row, row_features in zip(rows, features, strict=True):
        assert row["score"] == pytest.approx(
            -np.log2((features >= row_features).mean(0)).sum(), abs=1e-5
        )


def check_reassign_sites(rows, folder):
    current_sites = dict(folder.rows("SELECT id, site FROM companies"))
    sites = {site for (site,) in folder.rows("SELECT site FROM sites")}
    actual = _index_by_key(rows, "id")
    assert actual.keys() == current_sites.keys() | {
        node for pair in folder.stakes for node in pair
    }
    site_sizes = Counter(row["site"] for row in rows)
    assert site_sizes.keys() <= sites and all(
        count <= 1.05 * ceil(len(rows) / len(sites)) for count in site_sizes.values()
    )
    boundary = {
        dst for src, dst in folder.stakes if actual[src]["site"] != actual[dst]["site"]
    }
    for company, row in actual.items():
        assert (row["current_site"], row["boundary"]) == (
            current_sites.get(company),
            company in boundary,
        )
        assert row["moved"] == (row["site"] != row["current_site"])
