"""K-means clustering of activities on standardised distance, elevation gain and duration.

Centroids are initialised from equal-sized distance buckets rather than at random. The result is never
worse than that baseline, needs no seed, and is independent of partitioning. Each iteration runs one
aggregation that returns a row per cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from switchback.functions.sql import double, alias_columns
from switchback.operators.ordering import number_rows

PROFILE_MEASURES = ("total_distance_km", "total_dplus_m", "duration_h")
DEFAULT_CLUSTERS = 5

# K-means has converged when at most this fraction of activities would be reassigned.
_CONVERGENCE_TOLERANCE = 0.02
_MAX_ITERATIONS = 1000
_Z_SCORE_COLUMNS = tuple(f"z_{measure}" for measure in PROFILE_MEASURES)

_Centroid = Sequence[float]


@dataclass(frozen=True)
class ProfileClusters:
    """Cluster assignments and centroids.

    Attributes:
        members: `file_name`, `cluster_no` and `centre_distance` of each activity.
        centres: The standardised `centre` for each `cluster_no` and `measure`, with the `log_mean` and
            `log_stddev` used to standardise ln(1 + measure).
    """

    members: DataFrame
    centres: DataFrame


def cluster_profiles(
    activities: DataFrame, k: int = DEFAULT_CLUSTERS
) -> ProfileClusters:
    """Group stored summary rows into `k` clusters, numbered by mean distance.

    With fewer than `k` distinct profiles, each profile gets its own cluster.
    """
    log_exprs = [f"log1p(greatest({measure}, 0))" for measure in PROFILE_MEASURES]
    scaling_exprs = (
        f"struct(coalesce(avg({expr}), 0), IF(min({expr}) < max({expr}), stddev_pop({expr}), 0))"
        for expr in log_exprs
    )
    n_activities, *scaling_stats = activities.selectExpr(
        "count(*)", *scaling_exprs
    ).first()
    profiles = activities.selectExpr(
        "file_name",
        "total_distance_km",
        *(
            f"coalesce(try_divide({expr} - {double(mean)}, {double(stddev)}), 0) AS {z_col}"
            for z_col, expr, (mean, stddev) in zip(
                _Z_SCORE_COLUMNS, log_exprs, scaling_stats
            )
        ),
    )
    label_sql, clusters = _settle(profiles, n_activities, k)

    numbered_clusters = enumerate(
        sorted(clusters, key=lambda cluster: (cluster.mean_km, cluster.centre)), start=1
    )
    map_entries = [
        f"{cluster.label}, struct({cluster_no} AS cluster_no, array({', '.join(map(double, cluster.centre))}) AS centre)"
        for cluster_no, cluster in numbered_clusters
    ]
    cluster_map_sql = f"CAST(map({', '.join(map_entries)}) AS MAP<INT, STRUCT<cluster_no: INT, centre: ARRAY<DOUBLE>>>)"
    centroid_exprs = [f"own.centre[{i}]" for i in range(len(_Z_SCORE_COLUMNS))]
    members = profiles.selectExpr(
        "*", f"{cluster_map_sql}[{label_sql}] AS own"
    ).selectExpr(
        "file_name",
        "own.cluster_no",
        f"sqrt({_squared_distance_sql(centroid_exprs)}) AS centre_distance",
    )
    stack_args = ", ".join(
        f"'{measure}', centre[{i}], {double(mean)}, {double(stddev)}"
        for i, (measure, (mean, stddev)) in enumerate(
            zip(PROFILE_MEASURES, scaling_stats)
        )
    )
    centroids = activities.sparkSession.sql(
        f"SELECT inline(map_values({cluster_map_sql}))"
    ).selectExpr(
        "cluster_no",
        f"stack({len(_Z_SCORE_COLUMNS)}, {stack_args}) AS (measure, centre, log_mean, log_stddev)",
    )
    return ProfileClusters(members, centroids)


def _settle(profiles: DataFrame, n_activities: int, k: int) -> tuple[str, list[Row]]:
    """Run k-means to convergence and return the label SQL expression and per-cluster statistics."""
    ranked_by_distance = number_rows(
        profiles, ["total_distance_km", "file_name"], "position", at_most=n_activities
    )
    initial_clusters = _collect_cluster_stats(
        ranked_by_distance, f"position * {k:d} DIV {max(n_activities, 1)}"
    )
    label_sql, clusters = "0", []
    centroids = [cluster.centre for cluster in initial_clusters]
    if not centroids:
        return label_sql, clusters
    for _ in range(_MAX_ITERATIONS):
        next_label_sql = _nearest_centroid_sql(centroids)
        next_clusters = _collect_cluster_stats(
            profiles, next_label_sql, before=label_sql
        )
        has_all_clusters = clusters and len(centroids) == len(clusters)
        if (
            has_all_clusters
            and sum(cluster.n_moved for cluster in next_clusters)
            <= _CONVERGENCE_TOLERANCE * n_activities
        ):
            return label_sql, clusters
        label_sql = next_label_sql
        clusters = next_clusters
        centroids = _update_centroids(clusters, k)
    raise RuntimeError(f"The clusters have not settled after {_MAX_ITERATIONS} steps")


def _collect_cluster_stats(
    profiles: DataFrame, label_sql: str, before: str = "0"
) -> list[Row]:
    profile_sql = f"struct({', '.join(_Z_SCORE_COLUMNS)})"
    cluster_stats = (
        profiles.selectExpr("*", f"INT({label_sql}) AS label")
        .groupBy("label")
        .agg(
            *alias_columns(
                centre=f"array({', '.join(f'avg({z_col})' for z_col in _Z_SCORE_COLUMNS)})",
                mean_km="avg(total_distance_km)",
                size="count(*)",
                n_moved=f"count_if(label <> {before})",
                least=f"min({profile_sql})",
                greatest=f"max({profile_sql})",
            )
        )
    )
    return sorted(cluster_stats.collect())


def _update_centroids(clusters: list[Row], k: int) -> list[_Centroid]:
    """Return the cluster means as the next centroids.

    With fewer than `k` clusters, split the largest one that has more than one distinct profile, using its
    minimum and maximum profiles as centroids.
    """
    splittable = [cluster for cluster in clusters if cluster.least != cluster.greatest]
    if len(clusters) == k or not splittable:
        return [cluster.centre for cluster in clusters]
    largest = max(splittable, key=lambda cluster: cluster.size)
    return [cluster.centre for cluster in clusters if cluster is not largest] + [
        largest.least,
        largest.greatest,
    ]


def _nearest_centroid_sql(centroids: Sequence[_Centroid]) -> str:
    distances_sql = f"array({', '.join(_squared_distance_sql([double(value) for value in centroid]) for centroid in centroids)})"
    return f"INT(array_position({distances_sql}, array_min({distances_sql})))"


def _squared_distance_sql(centroid_exprs: Sequence[str]) -> str:
    return " + ".join(
        f"pow({z_col} - {expr}, 2)"
        for z_col, expr in zip(_Z_SCORE_COLUMNS, centroid_exprs)
    )
