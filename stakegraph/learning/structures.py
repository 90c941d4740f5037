"""Cluster companies by ownership structure, such as wholly owned, joint venture or widely held."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import cast_share
from stakegraph.learning.training import SEED, feature_vector
from stakegraph.plans.sized import FrameLike, save, ensure_saved

FEATURES = ("top_share", "second_share", "other_share")


def build_ownership_features(stakes: FrameLike) -> DataFrame:
    """Return each held company's two largest stakes and the sum of the rest, each capped at 1."""
    stakes = ensure_saved(stakes).df
    # Spark pushes the rank limit below the shuffle, so a widely held company shuffles only two rows per task.
    ranked = stakes.selectExpr(
        "dst",
        "share",
        "row_number() OVER (PARTITION BY dst ORDER BY share DESC) AS place",
    )
    combined = ranked.where("place <= 2").union(
        stakes.selectExpr("dst", "share", "NULL AS place")
    )

    def capped_sum(expr: str) -> str:
        return cast_share(f"least(sum({expr}), 1)")

    return summarize(
        combined,
        ["dst AS id"],
        top_share=capped_sum("if(place = 1, share, 0)"),
        second_share=capped_sum("if(place = 2, share, 0)"),
        other_share=capped_sum("if(place IS NULL, share, -share)"),
    )


def cluster_ownership_structures(stakes: FrameLike, num_clusters: int = 6) -> DataFrame:
    """Assign each held company a k-means ``cluster_id``; cluster 0 has the centroid with the largest ``top_share``."""
    structures = save(build_ownership_features(stakes))
    if not structures.rows:
        return structures.df.selectExpr("*", "0 AS cluster_id")
    features_df = structures.df.select("*", feature_vector(FEATURES))
    model = KMeans(k=num_clusters, maxIter=50, tol=2e-3, seed=SEED).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = [
        sorted(centroids, reverse=True).index(centroid) for centroid in centroids
    ]
    return model.transform(features_df).select(
        "id", *FEATURES, F.lit(cluster_ids)[F.col("prediction")].alias("cluster_id")
    )
