"""Suggest unreported holders for companies whose recorded shares sum to well below 100%.

Every other known id without a stake in such a company is a candidate, generated by one or more sources (``lead``):

- ``GARBLED``: it has a lot in the company with an invalid share;
- ``OWNER``: it holds one of the company's holders;
- ``SISTER``: it is another holding of one of the company's holders;
- ``SUBSIDIARY``: it is one of the company's own holdings;
- ``REGULAR``: it holds companies at the same site;
- ``STRANGER``: the fallback source, which covers every id.

A model trained on audit findings scores each candidate per source, and the candidate takes its maximum score.
Each source yields weighted candidate lists, such as one holder's holdings, and within a list the score never
decreases with weight. The exact top-k can therefore be computed from list prefixes, however large a hub or a site
is, and a list is only scanned further for a company whose top-k it could still improve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import IS_VALID_LOT, cast_share, total
from stakegraph.learning.training import TrainingResult, fit_logistic_regression
from stakegraph.operators.stakes import consolidate_stakes, explode_stake_endpoints
from stakegraph.plans.joins import (
    HotKeys,
    can_broadcast,
    many_to_many_join,
    lookup_join,
)
from stakegraph.plans.sized import Sized, measure, save, union_all
from stakegraph.plans.windows import PARTIAL_TOP_N_LIMIT, top_n_per_group

# Selects the holdout companies, whose audit findings are used only for evaluation.
HOLDOUT_CONDITION = "dst % 5 = 0"
LEADS = GARBLED, OWNER, SISTER, SUBSIDIARY, REGULAR, STRANGER = range(6)
LIST_KEY = ("lead", "origin")
# A company's holdings are its own subsidiaries and one another's sisters, so both sources share one stored list.
STORED_LEAD_EXPR = f"if(lead = {SUBSIDIARY}, {SISTER}, lead) AS lead"
# A receiver row maps a candidate list to a target company; ``through`` is the share of the stake linking them.
RECEIVER_COLUMNS = (*LIST_KEY, "dst", "through", "recorded_share", "holders")
LOG_WEIGHT = "ln(weight + 0.01)"
FEATURES = (
    LOG_WEIGHT,
    "ln(length)",
    "ln(through + 0.01)",
    "ln(holders)",
    "recorded_share",
    *(f"lead = {lead}" for lead in LEADS if lead != STRANGER),
)
DEPTH_GROWTH_FACTOR = 8


def suggest_missing_holdings(
    lots: DataFrame,
    companies: DataFrame,
    disclosures: DataFrame,
    short_of: float = 0.85,
    suggestions: int = 3,
    training_depth: int = 6,
) -> TrainingResult:
    """Rank the most likely unreported holders of each company whose stakes total above 0 and below ``short_of``.

    ``disclosures`` are the lots that audits found missing. The model is trained on the top ``training_depth`` entries
    of each audited company's candidate lists, excluding ``held_out`` companies. Quality is reported as recall on the
    holdout companies' findings, alongside a baseline that suggests a site's most active holders.
    """
    candidate_lists = CandidateLists(lots, companies, short_of)
    findings = save(
        candidate_lists.among_candidates(disclosures.select("src", "dst").distinct()),
        candidate_lists.stakes,
    )
    prefixes = candidate_lists.heads(
        candidate_lists.receivers, max(training_depth, suggestions)
    )
    candidates = save(candidate_lists.offers(candidate_lists.receivers, prefixes))

    positives = findings.where(f"NOT ({HOLDOUT_CONDITION})").select(
        "src", "dst", "true AS found"
    )
    audited = lookup_join(
        candidates.where(f"place <= {training_depth:d}"),
        positives.distinct("dst"),
        ["dst"],
        "semi",
    )
    examples = save(
        lookup_join(audited, positives, ["src", "dst"], "left").fillna(
            False, ["found"]
        ),
        positives,
    )
    score = fit_logistic_regression(examples.df, FEATURES, "found", rising=[LOG_WEIGHT])

    top_k = candidate_lists.best(score, suggestions, prefixes, candidates)
    baseline = _select_top_k(
        candidates.df.where(f"lead = {REGULAR}").withColumnRenamed("weight", "score"),
        suggestions,
    )
    predictions = lookup_join(top_k, candidate_lists.short, ["dst"]).selectExpr(
        "dst AS company",
        "rank",
        "src AS holder",
        "score",
        "recorded_share",
        f"{HOLDOUT_CONDITION} AS held_out",
    )
    return TrainingResult(
        predictions,
        _compute_recall(
            findings.where(HOLDOUT_CONDITION), learned=top_k.df, regulars=baseline
        ),
    )


class CandidateLists:
    """Weighted candidate lists (``ties``) and their mapping to target companies (``receivers``)."""

    def __init__(self, lots: DataFrame, companies: DataFrame, short_of: float) -> None:
        self.stakes = stakes = save(consolidate_stakes(lots))
        share_totals = summarize(
            stakes.df, ["dst"], recorded_share=total("share"), holders="count(*)"
        )
        self.short = save(
            share_totals.where(
                f"recorded_share > 0 AND recorded_share < {cast_share(short_of)}"
            ),
            stakes,
        )
        self._in_short = save(lookup_join(stakes, self.short, ["dst"]), stakes)
        id_occurrences = explode_stake_endpoints(stakes.df).selectExpr(
            "id", "holder IS NULL AS holds"
        )
        id_occurrences = id_occurrences.union(
            companies.selectExpr("id", "false")
        ).where("id IS NOT NULL")
        self._ids = save(
            summarize(id_occurrences, ["id AS src"], holdings="count_if(holds)"), stakes
        )

        company_sites = measure(companies.selectExpr("id AS dst", "site"))
        stakes_with_site = lookup_join(stakes, company_sites, ["dst"], "left")
        site_holdings = save(
            summarize(
                stakes_with_site,
                ["xxhash64(site) AS origin", "src"],
                holdings="count(*)",
            ),
            stakes,
        )
        site_totals = save(
            summarize(site_holdings.df, ["origin"], all_holdings="sum(holdings)"),
            site_holdings,
        )
        site_holders = lookup_join(site_holdings, site_totals, ["origin"])
        invalid_lots = lookup_join(
            lots.where(f"src <> dst AND ({IS_VALID_LOT}) IS NOT TRUE"),
            self._ids,
            ["src"],
            "semi",
        )
        stake_entries_expr = (
            f"stack(2, {OWNER}, dst, src, {SISTER}, src, dst) AS (lead, origin, src)"
        )
        entries = stakes.df.selectExpr(stake_entries_expr, "double(share) AS weight")
        entries = entries.union(
            invalid_lots.selectExpr(str(GARBLED), "dst", "src", "1D").distinct()
        )
        entries = entries.union(
            site_holders.selectExpr(
                str(REGULAR), "origin", "src", "holdings / all_holdings"
            )
        )
        entries = entries.union(
            self._ids.df.selectExpr(
                str(STRANGER), "0L", "src", f"holdings / {max(stakes.rows, 1)}"
            )
        )
        self.ties = save(entries)

        holder_exprs = (
            f"explode(array({OWNER}, {SISTER})) AS lead",
            "src AS origin",
            "double(share) AS through",
        )
        company_expr = f"stack(4, {GARBLED}, dst, {SUBSIDIARY}, dst, {REGULAR}, xxhash64(site), {STRANGER}, 0L)"
        receivers = (
            self._in_short.df.selectExpr("*", *holder_exprs),
            lookup_join(self.short, company_sites, ["dst"], "left").selectExpr(
                "*", f"{company_expr} AS (lead, origin)", "1D AS through"
            ),
        )
        self.receivers = save(
            union_all(df.select(*RECEIVER_COLUMNS) for df in receivers), stakes
        )

    def among_candidates(self, pairs: DataFrame) -> DataFrame:
        """Filter to pairs where ``dst`` is an under-reported company and ``src`` is one of its candidates."""
        return self._unreported(
            lookup_join(
                lookup_join(pairs, self.short, ["dst"], "semi"),
                self._ids,
                ["src"],
                "semi",
            )
        )

    def heads(self, receivers: Sized, depth: int) -> Sized:
        """Return the top ``depth`` entries of the receivers' lists, with their rank (``place``) and list ``length``."""
        usage_aggs = {
            "as_stored": f"any(lead <> {SUBSIDIARY})",
            "as_subsidiaries": f"any(lead = {SUBSIDIARY})",
        }
        list_keys = save(
            summarize(receivers.df, [STORED_LEAD_EXPR, "origin"], **usage_aggs),
            receivers,
        )
        # If the list keys are too large to broadcast, defer the filter until after the top-N, which shuffles anyway.
        entries = (
            self.ties.narrowed(lookup_join(self.ties, list_keys, LIST_KEY, "semi"))
            if can_broadcast(list_keys)
            else self.ties
        )
        lengths = save(
            lookup_join(
                summarize(entries.df, LIST_KEY, length="count(*)"),
                list_keys,
                LIST_KEY,
                "inner",
                HotKeys.none,
            ),
            list_keys,
        )
        with_sort_key = entries.select(*LIST_KEY, "src", "-weight AS lightness")
        top_entries = top_n_per_group(
            with_sort_key, LIST_KEY, ["lightness", "src"], depth, "place"
        )
        leads_expr = f"explode(array_compact(array(if(as_stored, lead, NULL), if(as_subsidiaries, {SUBSIDIARY}, NULL))))"
        prefixes = lookup_join(
            top_entries,
            lengths,
            LIST_KEY,
            "inner",
            HotKeys.none if depth <= PARTIAL_TOP_N_LIMIT else None,
        ).selectExpr(
            f"{leads_expr} AS lead",
            "origin",
            "src",
            "-lightness AS weight",
            "place",
            "length",
        )
        return save(
            prefixes.selectExpr(
                "*", f"place = {depth} AND length > {depth} AS goes_on"
            ),
            flags=["goes_on"],
        )

    def offers(self, receivers: Sized, prefixes: Sized) -> DataFrame:
        """Generate candidate pairs by joining each receiver to the prefix of its list."""
        return self._unreported(
            many_to_many_join(receivers.select(*RECEIVER_COLUMNS), prefixes, LIST_KEY)
        )

    def best(self, score: Column, k: int, prefixes: Sized, candidates: Sized) -> Sized:
        """Rank each company's top ``k`` candidates, starting from the ``candidates`` in all list ``prefixes``.

        The last score in a prefix is an upper ``bound`` for the rest of its list. A company with fewer than ``k``
        candidates scans only the ``STRANGER`` list, which covers every id, to get a pruning threshold for the others.
        """
        top_k = save(
            _select_top_k(candidates.df.withColumn("score", score), k), candidates
        )
        pending = self.receivers.select("*", "1D AS bound", "true AS reads")
        depth = prefixes.df.agg(F.max("place")).first()[0] or 0
        while True:
            with_last_entry = lookup_join(
                pending, prefixes.only("goes_on"), LIST_KEY, "left"
            )
            upper_bound = F.when(~F.col("reads"), F.col("bound")).when(
                F.col("goes_on"), score
            )
            bounded = pending.narrowed(
                with_last_entry.select(
                    *RECEIVER_COLUMNS, upper_bound.alias("bound")
                ).where("bound IS NOT NULL")
            )
            viable = lookup_join(
                bounded,
                top_k.where(f"rank = {k:d}").select("dst", "score AS bar"),
                ["dst"],
                "left",
            )
            should_scan_expr = f"bar IS NOT NULL OR lead = {STRANGER} AS reads"
            viable = viable.where("bound > coalesce(bar, -1)").selectExpr(
                *RECEIVER_COLUMNS, "bound", should_scan_expr
            )
            pending = save(viable, pending, flags=["reads"])
            if not (active_receivers := pending.only("reads")).rows:
                return top_k
            depth *= DEPTH_GROWTH_FACTOR
            prefixes = self.heads(active_receivers, depth)
            new_candidates = self.offers(active_receivers, prefixes).select(
                "dst", "src", score
            )
            top_k = save(
                _select_top_k(
                    top_k.df.select("dst", "src", "score").union(new_candidates), k
                ),
                top_k,
            )

    def _unreported(self, pairs: DataFrame) -> DataFrame:
        """Drop self-pairs and existing stakes.

        A pair occurs at most once per list, so there is no need to materialize the pairs and sample for hot keys.
        """
        existing_pairs = self._in_short.select("src", "dst")
        return lookup_join(
            pairs.where("src <> dst"),
            existing_pairs,
            ["src", "dst"],
            "anti",
            HotKeys.none,
        )


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    candidates = summarize(scored, ["dst", "src"], score="max(score)")
    ranked = candidates.selectExpr(
        "*", "row_number() OVER (PARTITION BY dst ORDER BY score DESC, src) AS rank"
    )
    return ranked.where(f"rank <= {k:d}")


def _compute_recall(
    findings: Sized, learned: DataFrame, regulars: DataFrame
) -> DataFrame:
    predictions = learned.selectExpr("src", "dst", "true AS learned").union(
        regulars.selectExpr("src", "dst", "false")
    )
    hits_and_findings = lookup_join(
        predictions, findings, ["src", "dst"], "semi"
    ).unionByName(findings.df, allowMissingColumns=True)
    return hits_and_findings.selectExpr(
        "count_if(learned IS NULL) AS findings",
        "try_divide(count_if(learned), count_if(learned IS NULL)) AS recall",
        "try_divide(count_if(NOT learned), count_if(learned IS NULL)) AS regulars_recall",
    )
