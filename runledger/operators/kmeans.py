"""Deterministic k-means. Unlike with MLlib's initialization, the clusters do not depend on input partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

_CANDIDATES_PER_CENTROID = 8

Centroids = list[list[float]]


def cluster_points(
    points: DataFrame,
    label_col: str,
    features: Sequence[str],
    k: int,
    seed: int = 0,
    tolerance: float = 0.005,
    max_steps: int = 1000,
) -> DataFrame:
    """Add each point's `cluster_id` and its `distance` to the cluster mean.

    `points` must be materialized, and `label_col` must be unique. The result has `k` non-empty clusters, unless there
    are fewer distinct points. Clusters are numbered in order of their smallest label.

    Each Lloyd iteration is one aggregation over all points that returns `k` rows. The algorithm converges when at
    most a `tolerance` fraction of the points is closer to another cluster's mean. Raises `ArithmeticError` if it
    does not converge within `max_steps` iterations.
    """
    centroids = _init_centroids(points, label_col, features, k, seed)
    if not centroids:
        return points.withColumns(
            {"cluster_id": lit(None).cast("int"), "distance": lit(None).cast("double")}
        )

    clusters = _lloyd_step(points, label_col, features, centroids, centroids)
    for _ in range(max_steps):
        means = [cluster["mean"] for cluster in clusters]
        all_non_empty = len(means) == len(centroids)
        while len(means) < len(centroids):
            means.append(_farthest_point(points, features, means))
        next_clusters = _lloyd_step(points, label_col, features, means, centroids)
        if all_non_empty and sum(
            row["moved"] for row in next_clusters
        ) <= tolerance * sum(row["size"] for row in next_clusters):
            break
        centroids, clusters = means, next_clusters
    else:
        raise ArithmeticError(f"k-means had not settled after {max_steps} steps")

    cluster_id, distance = lit(None), lit(None)
    for index, cluster in enumerate(
        sorted(clusters, key=lambda row: row["first_label"])
    ):
        is_member = col("_centre") == cluster["centre"]
        cluster_id = when(is_member, index).otherwise(cluster_id)
        distance = when(
            is_member, sqrt(_squared_distance(features, cluster["mean"]))
        ).otherwise(distance)
    assigned = points.withColumn("_centre", _nearest_centroid(features, centroids))
    return assigned.withColumns({"cluster_id": cluster_id, "distance": distance}).drop(
        "_centre"
    )


def _squared_distance(features: Sequence[str], centroid: Sequence[float]) -> Column:
    return expr(
        " + ".join(
            f"pow(`{name}` - ({value!r}D), 2)"
            for name, value in zip(features, centroid)
        )
    )


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    distances = array(
        *[_squared_distance(features, centroid) for centroid in centroids]
    )
    return array_position(distances, array_min(distances))


def _lloyd_step(
    points: DataFrame,
    label_col: str,
    features: Sequence[str],
    centroids: Centroids,
    prev_centroids: Centroids,
) -> list:
    """Return the non-empty clusters for `centroids`, with the number of points reassigned since `prev_centroids`."""
    assigned = points.withColumns(
        {
            "centre": _nearest_centroid(features, centroids),
            "before": _nearest_centroid(features, prev_centroids),
        }
    )
    clusters = assigned.groupBy("centre").agg(
        array(*map(avg, features)).alias("mean"),
        count("*").alias("size"),
        count_if(col("centre") != col("before")).alias("moved"),
        F.min(label_col).alias("first_label"),
    )
    return sorted(clusters.collect(), key=lambda row: row["centre"])


def _gap(features: Sequence[str], centroids: Centroids) -> Column:
    """Return the squared distance to the nearest centroid."""
    return array_min(
        array(*[_squared_distance(features, centroid) for centroid in centroids])
    )


def _farthest_point(
    points: DataFrame, features: Sequence[str], centroids: Centroids
) -> list[float]:
    return list(
        points.orderBy(_gap(features, centroids).desc(), *features)
        .select(*features)
        .first()
    )


def _init_centroids(
    points: DataFrame, label_col: str, features: Sequence[str], k: int, seed: int
) -> Centroids:
    """Choose initial centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007) over all points.

    For each centroid, a few candidates are sampled, weighted by squared distance to the nearest existing centroid.
    Sampling takes the smallest exponential variates, which are derived from label hashes. The candidate that
    minimizes the sum of squared distances is selected.
    """
    centroids: Centroids = []
    while len(centroids) < k:
        weighted = points.withColumn(
            "_gap", _gap(features, centroids) if centroids else lit(None).cast("double")
        )
        weight = coalesce("_gap", lit(1.0))
        uniform_draw = (
            shiftrightunsigned(xxhash64(label_col, lit(seed), lit(len(centroids))), 11)
            + 1
        ) / 2.0**53
        ranked = (
            weighted.filter(weight > 0)
            .orderBy(-log(uniform_draw) / weight, label_col)
            .select(*features)
        )
        if not (
            candidates := [
                list(point) for point in ranked.take(_CANDIDATES_PER_CENTROID)
            ]
        ):
            break
        cost_exprs = [
            F.sum(least("_gap", _squared_distance(features, point)))
            for point in candidates
        ]
        # Cast to single precision to mask rounding differences in the sums, which depend on partitioning.
        costs = weighted.agg(array(*cost_exprs).cast("array<float>")).first()[0]
        centroids.append(candidates[costs.index(min(costs))])
    return centroids
