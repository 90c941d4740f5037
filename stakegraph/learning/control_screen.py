"""Rank company pairs by predicted probability of control, using only the two companies' direct stakes."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import HALF
from stakegraph.learning.training import TrainingResult, fit_logistic_regression
from stakegraph.operators.control import control_pairs, distinct_pairs
from stakegraph.plans.joins import lookup_join
from stakegraph.plans.sized import FrameLike, Sized, save, ensure_saved

HOLDOUT_CONDITION = "target % 5 = 0"
FEATURES = (
    "least(in_target, 1)",
    f"in_target > {HALF}",
    "least(in_largest_holder, 1)",
    f"in_largest_holder > {HALF} AND largest_share > {HALF}",
    "log1p(holdings)",
    "log1p(majorities)",
    f"majorities > 0 AND in_share > {HALF}",
    "least(largest_share, 1)",
    f"largest_share > {HALF}",
    "log1p(holders)",
)


def learn_control_screen(stakes: FrameLike, pairs: DataFrame) -> TrainingResult:
    """Train a classifier and return each distinct pair's true label and ``score``, with metrics on ``held_out`` pairs."""
    stakes = ensure_saved(stakes)
    unique_pairs = save(distinct_pairs(pairs), stakes)
    labelled_pairs = save(
        control_pairs(stakes, unique_pairs).selectExpr(
            "*", f"{HOLDOUT_CONDITION} AS held_out"
        ),
        unique_pairs,
    )
    examples = save(
        build_pair_features(stakes, labelled_pairs),
        labelled_pairs,
        can_be_judged="bool_or(held_out AND controls) AND bool_or(held_out AND NOT controls)",
    )
    score_col = fit_logistic_regression(
        examples.df.where("NOT held_out"), FEATURES, "controls"
    )
    scored_df = examples.df.select(
        "source", "target", "held_out", "controls", score_col.alias("score")
    )

    holdout_df = scored_df.where("held_out").selectExpr(
        "score AS rawPrediction", "double(controls) AS label"
    )
    roc_auc = (
        BinaryClassificationEvaluator().evaluate(holdout_df)
        if examples.totals["can_be_judged"]
        else None
    )
    metrics_df = holdout_df.select(
        F.count("*").alias("held_out_pairs"),
        F.lit(roc_auc).cast("double").alias("roc_area"),
    )
    return TrainingResult(scored_df, metrics_df)


def build_pair_features(stakes: Sized, pairs: Sized) -> DataFrame:
    """Build features for each pair from the source's holdings, the target's holders and the stakes between them."""
    source_stakes = lookup_join(
        stakes, pairs.distinct("source AS src"), ["src"], "semi"
    )
    holdings = save(source_stakes.withColumnRenamed("src", "source"), stakes)
    source_features = summarize(
        holdings.df,
        ["source"],
        holdings="count(*)",
        majorities=f"count_if(share > {HALF})",
    )
    target_features = summarize(
        lookup_join(stakes, pairs.distinct("target AS dst"), ["dst"], "semi"),
        ["dst AS target"],
        holders="count(*)",
        in_share="sum(share)",
        largest_share="max(share)",
        largest_holder="max_by(src, struct(share, src))",
    )
    features_df = lookup_join(
        pairs, pairs.narrowed(source_features), ["source"], "left"
    )
    features_df = lookup_join(
        features_df, pairs.narrowed(target_features), ["target"], "left"
    )
    for company_col in ("target", "largest_holder"):
        direct_stakes = holdings.select(
            "source", f"dst AS {company_col}", f"share AS in_{company_col}"
        )
        features_df = lookup_join(
            features_df, direct_stakes, ["source", company_col], "left"
        )
    return features_df.drop("largest_holder").fillna(0)
