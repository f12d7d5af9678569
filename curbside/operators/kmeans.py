"""Deterministic, near-optimal k-means that is independent of input order and partitioning.

MLlib's ``KMeans`` runs once, with an initialization that depends on the partitioning. This
version runs many restarts together, with one aggregation per iteration, and derives randomness
from hashes of the point keys. Only the centres are collected to the driver.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_RESTARTS = 24


def fit_centres(
    points_df: DataFrame,
    key_col: str,
    vector_col: str,
    k: int,
    num_restarts: int = NUM_RESTARTS,
) -> np.ndarray:
    """Fit up to ``k`` cluster centres and return them in ascending order.

    Iterates until the lowest-cost restart converges. Checkpoint ``points_df`` first, as every
    iteration reads it.
    """
    centres = _init_centres(points_df, key_col, vector_col, k, num_restarts)
    while centres.size:
        new_centres, costs = _run_lloyd_step(points_df, vector_col, centres)
        best_restart = costs.round(9).argmin()
        if np.allclose(
            new_centres[best_restart], centres[best_restart], rtol=1e-12, atol=1e-12
        ):
            return np.array(
                sorted(
                    new_centres[best_restart],
                    key=lambda centre: centre.round(9).tolist(),
                )
            )
        centres = new_centres
    return np.empty((0, 0))


def assign_to_centres(
    points_df: DataFrame, vector_col: str, centres: np.ndarray
) -> DataFrame:
    """Add the nearest centre's ``cluster_id`` and the Euclidean ``distance`` to it."""
    return points_df.withColumn(
        "nearest", _nearest_centre(vector_col, array_literal(centres, 2))
    ).select(
        *points_df.columns,
        "nearest.cluster_id",
        F.sqrt("nearest.squared").alias("distance"),
    )


def array_literal(values: np.ndarray, depth: int) -> Column:
    """Convert a NumPy array to a single constant column of nested double arrays."""
    return F.from_json(
        F.lit(json.dumps(values.tolist())), f"{'array<' * depth}double{'>' * depth}"
    )


def _init_centres(
    points_df: DataFrame, key_col: str, vector_col: str, k: int, num_restarts: int
) -> np.ndarray:
    """Initialize all restarts at once with k-means++ (Arthur and Vassilvitskii, 2007).

    Each subsequent centre is sampled in proportion to its squared distance from the nearest
    existing centre: every point draws an exponential variate at that rate, and the point with
    the smallest draw is selected.
    """
    centres = np.empty((num_restarts, 0, 0))
    for centre_index in range(k):
        uniform_draw = (
            F.pmod(F.xxhash64(key_col, "attempt", F.lit(centre_index)), F.lit(2**52))
            + 0.5
        ) / 2**52
        rate = F.coalesce("squared", F.lit(1.0))
        sampled_point = F.min_by(
            vector_col, F.struct(-F.log(uniform_draw) / rate, key_col)
        )
        candidates_df = _assign_per_restart(points_df, vector_col, centres).filter(
            rate > 0
        )
        samples = sorted(candidates_df.groupBy("attempt").agg(sampled_point).collect())
        if not samples:
            break
        centres = np.array([[*centres[restart], point] for restart, point in samples])
    return centres


def _run_lloyd_step(
    points_df: DataFrame, vector_col: str, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one Lloyd iteration per restart; return the new centres and the pre-update costs.

    A restart with an empty cluster gets infinite cost, so any other restart is preferred.
    """
    num_restarts, k, dimensions = centres.shape
    mean = F.expr(
        f"array({', '.join(f'avg(`{vector_col}`[{i}])' for i in range(dimensions))})"
    )
    clusters = _assign_per_restart(points_df, vector_col, centres).groupBy(
        "attempt", "cluster_id"
    )
    new_centres = centres.copy()
    costs = np.full((num_restarts, k), np.inf)
    for restart, cluster_id, centre, cost in clusters.agg(
        mean, F.sum("squared")
    ).collect():
        new_centres[restart, cluster_id], costs[restart, cluster_id] = centre, cost
    return new_centres, costs.sum(axis=1)


def _assign_per_restart(
    points_df: DataFrame, vector_col: str, centres: np.ndarray
) -> DataFrame:
    """Return each point's ``cluster_id`` and ``squared`` distance per restart (``attempt``)."""
    return (
        points_df.select(
            "*", F.posexplode(array_literal(centres, 3)).alias("attempt", "centres")
        )
        .withColumn("nearest", _nearest_centre(vector_col, F.col("centres")))
        .select(*points_df.columns, "attempt", "nearest.*")
    )


def _nearest_centre(vector_col: str, centres: Column) -> Column:
    def build_distance_struct(centre: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(vector_col, centre, lambda a, b: (a - b) * (a - b))
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(squared_distance.alias("squared"), index.alias("cluster_id"))

    return F.array_min(F.transform(centres, build_distance_struct))
