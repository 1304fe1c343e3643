"""Cluster zones by weekly demand profile, for example into commuter, nightlife or terminal zones."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from curbcast.columns import HOUR, ZONE
from curbcast.execution import checkpoint, run_concurrently
from curbcast.functions.clock import HOURS_PER_WEEK, hour_of_week
from curbcast.functions.expressions import named


def weekly_profiles(pickups: DataFrame, min_rows: int = HOURS_PER_WEEK) -> DataFrame:
    """Return the share of pickups in each of the 168 hours of the week, for zones with at least ``min_rows`` rows."""
    shares_sql = f"transform(sequence(0, {HOURS_PER_WEEK - 1}), slot -> coalesce(by_slot[slot], 0) / total_pickups)"
    return (
        pickups.groupBy(ZONE, *named(slot=hour_of_week(HOUR)))
        .agg(*named(rows="count(*)", pickups="sum(pickups)"))
        .groupBy(ZONE)
        .agg(
            *named(
                rows="sum(rows)",
                total_pickups="sum(pickups)",
                by_slot="map_from_entries(collect_list(struct(slot, pickups)))",
            )
        )
        .filter(f"rows >= {min_rows:d} AND total_pickups > 0")
        .selectExpr(ZONE, "total_pickups", f"{shares_sql} AS profile")
    )


def cluster_zones(
    pickups: DataFrame, num_clusters: int = 4, restarts: int = 3, seed: int = 42
) -> DataFrame:
    """Cluster the weekly profiles with k-means, keeping the converged run with the lowest training cost.

    ``cluster_id`` is the smallest zone id in the cluster, so it does not depend on MLlib's numbering.
    ``distance`` is the Euclidean distance from the zone's profile to its cluster's centroid.
    """
    profiles = checkpoint(weekly_profiles(pickups).sortWithinPartitions(ZONE))
    if profiles.isEmpty():
        return profiles.selectExpr(
            ZONE, "total_pickups", f"{ZONE} AS cluster_id", "0D AS distance"
        )
    features = profiles.withColumn("features", array_to_vector("profile"))

    def fit_kmeans(run_seed: int):
        # Only the row solver handles having fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=run_seed,
            solver="row",
            initSteps=3,
            maxIter=100,
            tol=1e-9,
        )
        model = kmeans.setPredictionCol("cluster").fit(features)
        return model.summary.trainingCost, model

    runs = run_concurrently(
        pickups.sparkSession, [partial(fit_kmeans, seed + i) for i in range(restarts)]
    )
    assignments = min(runs, key=lambda run: run[0])[1].transform(features)
    centroids = assignments.groupBy("cluster").agg(
        *named(
            cluster_id=f"min({ZONE})",
            mean=vector_to_array(Summarizer.mean(col("features"))),
        )
    )
    squared_diffs_sql = (
        "zip_with(profile, mean, (own, usual) -> (own - usual) * (own - usual))"
    )
    distance_sql = f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS distance"
    return assignments.join(broadcast(centroids), "cluster").selectExpr(
        ZONE, "total_pickups", "cluster_id", distance_sql
    )
