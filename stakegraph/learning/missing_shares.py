"""Impute shares that are null in the register from the known stakes of the same holder and company."""

from __future__ import annotations

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import HALF, cast_share
from stakegraph.learning.training import SEED, TrainingResult, feature_vector
from stakegraph.plans.joins import lookup_join
from stakegraph.plans.sized import Sized, save

HOLDOUT_CONDITION = "pmod(src, 10) = pmod(dst, 10)"
FEATURES = (
    "rest",
    "rest / (1 + dst_hidden)",
    "dst_known",
    "dst_hidden",
    "dst_majorities",
    "src_known",
    "coalesce(try_divide(src_total, src_known), -1)",
    "coalesce(try_divide(src_majorities, src_known), -1)",
)
TREE_DEPTH = 8


def learn_missing_shares(lots: DataFrame) -> TrainingResult:
    """Predict an ``estimate`` for each pair whose lots all have null shares, and for each holdout stake.

    A regression tree groups similar stakes, and the estimate is the median of the leaf, which minimises
    absolute error. Holdout shares are excluded from training and from every feature to avoid leakage.
    """
    eligible_lots = lots.where(
        "src <> dst AND (share IS NULL OR share BETWEEN 0 AND 1)"
    )
    pairs = summarize(eligible_lots, ["src", "dst"], share=cast_share("sum(share)"))
    pairs = save(
        pairs.selectExpr(
            "*",
            f"if({HOLDOUT_CONDITION} OR share IS NULL, NULL, least(double(share), 1)) AS label",
        )
    )
    examples = save(
        _add_leave_one_out_features(pairs), median="percentile_approx(label, 0.5)"
    )
    median = examples.totals["median"]

    if median is None:
        estimates = examples.df.selectExpr("*", "rest / (1 + dst_hidden) AS estimate")
    else:
        features_df = examples.df.select(
            "src", "dst", "share", "label", feature_vector(FEATURES)
        )
        train_df = features_df.where("label IS NOT NULL")
        tree = DecisionTreeRegressor(
            maxDepth=TREE_DEPTH, maxBins=64, minInstancesPerNode=20, seed=SEED
        ).fit(train_df)
        leaf_medians = summarize(
            tree.transform(train_df),
            ["prediction"],
            estimate="percentile_approx(label, 0.5)",
        )
        estimates = lookup_join(
            tree.transform(features_df.where("label IS NULL")),
            save(leaf_medians),
            ["prediction"],
        )

    predictions = save(estimates.select("src", "dst", "share", "estimate"), examples).df
    metrics = predictions.select(
        F.expr("count(share) AS held_out_stakes"),
        F.expr("avg(abs(estimate - share)) AS mean_absolute_error"),
        F.avg(F.abs(F.col("share") - F.lit(median).cast("double"))).alias(
            "median_guess_error"
        ),
    )
    return TrainingResult(predictions, metrics)


def _add_leave_one_out_features(pairs: Sized) -> DataFrame:
    """Add per-holder and per-company aggregates, excluding the pair's own row to avoid target leakage."""
    row_exprs = {
        "known": "int(label IS NOT NULL)",
        "hidden": "int(label IS NULL)",
        "total": f"if(label IS NULL, 0, {cast_share('least(share, 1)')})",
        "majorities": f"if(label > {HALF}, 1, 0)",
    }
    enriched = pairs
    for key in ("dst", "src"):
        totals = summarize(
            pairs.df,
            [key],
            **{f"{key}_{name}": f"sum({expr})" for name, expr in row_exprs.items()},
        )
        leave_one_out = {
            f"{key}_{name}": F.expr(f"double({key}_{name} - {expr})")
            for name, expr in row_exprs.items()
        }
        enriched = lookup_join(enriched, save(totals, pairs), [key]).withColumns(
            leave_one_out
        )
    return enriched.selectExpr("*", "1 - dst_total AS rest")
