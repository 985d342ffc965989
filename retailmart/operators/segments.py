"""User segmentation by k-means clustering of L2-normalized user vectors.

A single k-means run often converges to a poor local optimum, and restarts over all users would be expensive. Instead,
a few hundred seeds are sampled from all users, favouring points far from the existing seeds (k-means||, Bahmani et al.,
2012), and each user is assigned to the Voronoi cell of the nearest seed. The restarts cluster those cells, and the best
centroids are then refined on all users.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.functions.arrays import to_matrix
from retailmart.functions.vectors import (
    l2_normalize,
    dot,
    aggregate_elementwise,
    squared_distance,
)
from retailmart.operators.scoring import project_users
from retailmart.operators.svd import Factorization
from retailmart.sources.scratch import materialize

_SEEDING_PASSES = 5
_SEEDS_PER_SEGMENT = 25
_NUM_RESTARTS = 48
_MAX_ITERATIONS = 50
# Stop once an iteration fails to reduce the total squared distance by more than this fraction.
_CONVERGENCE_TOLERANCE = 1e-3


def _summarize_clusters(
    points: DataFrame, cluster_id: Column, rank: int
) -> tuple[list, np.ndarray, np.ndarray, float]:
    """Collect the ids, sizes and centroids of a small number of clusters, and the within-cluster sum of squares."""
    clusters = points.withColumn("group", cluster_id).groupBy("group")
    clusters = clusters.agg(
        F.count("*").alias("size"),
        aggregate_elementwise("avg", "point", rank).alias("mean"),
        aggregate_elementwise("var_pop", "point", rank).alias("variance"),
    )
    stats = (
        clusters.withColumn(
            "scatter", F.col("size") * dot("variance", [1.0] * rank, rank)
        )
        .toArrow()
        .sort_by("group")
    )
    sizes = stats["size"].to_numpy()
    costs = stats["scatter"].to_numpy()
    return (
        stats["group"].to_pylist(),
        sizes,
        to_matrix(stats["mean"], rank),
        costs.sum(),
    )


def _nearest_seed(seeds: np.ndarray) -> Column:
    """Return a struct column with the index of each point's nearest ``seed`` and its squared distance, ``gap``."""

    def find_nearest(points: pa.Array) -> pa.Array:
        matrix = to_matrix(points, seeds.shape[1])
        indices = np.argmin(np.square(seeds).sum(axis=1) - 2 * matrix @ seeds.T, axis=1)
        return pa.StructArray.from_arrays(
            [indices, np.square(matrix - seeds[indices]).sum(axis=1)], ["seed", "gap"]
        )

    return F.arrow_udf(find_nearest, "seed long, gap double")("point")


def _sample_seeds(points: DataFrame, rank: int, seeds_per_pass: int) -> np.ndarray:
    """Sample points weighted by squared distance to the nearest seed, so that even an isolated outlier gets a seed."""
    seeds = np.zeros((0, rank))
    for pass_index in range(_SEEDING_PASSES):
        uniform = (F.pmod(F.xxhash64("user_id", F.lit(pass_index)), 1 << 48) + 0.5) / (
            1 << 48
        )
        weight = _nearest_seed(seeds).gap if pass_index else F.lit(1.0)
        sampled = (
            points.select("point", (weight / F.log(uniform)).alias("lot"))
            .orderBy("lot", "point")
            .limit(seeds_per_pass)
        )
        seeds = np.unique(
            np.vstack([seeds, [row.point for row in sampled.collect()]]), axis=0
        )
    return seeds


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, random_seed: int
) -> tuple[float, np.ndarray]:
    """Run k-means++ once on weighted points and return the total squared distance and the centroids."""
    rng = np.random.default_rng(random_seed)
    centroids = []
    sq_distances = np.full(
        len(points), 4.0
    )  # Maximum squared distance between unit vectors
    while len(centroids) < k and sq_distances.any():
        centroids.append(
            points[
                rng.choice(
                    len(points), p=weights * sq_distances / (weights @ sq_distances)
                )
            ]
        )
        sq_distances = np.minimum(
            sq_distances, np.square(points - centroids[-1]).sum(axis=1)
        )
    centroids = np.array(centroids)
    cost = weights @ sq_distances
    for _ in range(_MAX_ITERATIONS):
        labels = np.argmin(
            np.square(centroids).sum(axis=1) - 2 * points @ centroids.T, axis=1
        )
        for label in np.unique(labels):
            centroids[label] = np.average(
                points, axis=0, weights=weights * (labels == label)
            )
        previous_cost = cost
        cost = weights @ np.square(points - centroids[labels]).sum(axis=1)
        if cost >= previous_cost * (1 - _CONVERGENCE_TOLERANCE):
            break
    return cost, centroids


def _initialize_centroids(
    points: DataFrame, rank: int, k: int
) -> tuple[float, np.ndarray]:
    """Return the cost and centroids of the best k-means restart.

    The cost over all users equals the cost over the seed cells plus the within-cell sum of squares.
    """
    seeds = _sample_seeds(points, rank, _SEEDS_PER_SEGMENT * k)
    _, sizes, means, within_cell_cost = _summarize_clusters(
        points, _nearest_seed(seeds).seed, rank
    )
    cost, centroids = min(
        (
            _run_weighted_kmeans(means, sizes, k, random_seed)
            for random_seed in range(_NUM_RESTARTS)
        ),
        key=lambda run: run[0],
    )
    return cost + within_cell_cost, centroids


def segment_users(
    pairs: DataFrame, model: Factorization, num_segments: int = 5
) -> DataFrame:
    """Cluster users and return each one's ``basket_size``, 0-based ``segment`` and ``squared_distance`` to centroid."""
    users = project_users(pairs, model).withColumn(
        "basket_size", F.expr("known_skus + new_skus")
    )
    if not model.rank or pairs.isEmpty():
        return users.selectExpr(
            "user_id", "basket_size", "0 as segment", "0D as squared_distance"
        )
    points = materialize(
        users.select(
            "user_id", "basket_size", l2_normalize("factors", model.rank).alias("point")
        )
    )
    cost, centroids = _initialize_centroids(points, model.rank, num_segments)
    for _ in range(_MAX_ITERATIONS):
        distances = F.array(
            *(squared_distance("point", centroid, model.rank) for centroid in centroids)
        )
        segment = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
        previous_cost = cost
        segment_ids, _, centroids, cost = _summarize_clusters(
            points, segment, model.rank
        )
        if cost >= previous_cost * (1 - _CONVERGENCE_TOLERANCE):
            break
    distance_exprs = (
        F.when(
            F.col("segment") == segment_id,
            squared_distance("point", centroid, model.rank),
        )
        for segment_id, centroid in zip(segment_ids, centroids, strict=True)
    )
    assigned = points.withColumn("segment", segment)
    return assigned.select(
        "user_id",
        "basket_size",
        "segment",
        F.coalesce(*distance_exprs).alias("squared_distance"),
    )
