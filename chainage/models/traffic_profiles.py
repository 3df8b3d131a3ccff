"""Cluster routes by their daily traffic profile, as a basis for classifying traffic count stations."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from chainage.functions.clock import HOURS_PER_DAY, MINUTES_PER_HOUR
from chainage.functions.expressions import (
    nested_literal,
    create_local_df,
    aliased_columns,
)
from chainage.keys import ROUTE_YEAR_KEY
from chainage.session import collect_bounded, materialize, run_concurrently
from chainage.sinks.table import ParquetTable
from chainage.sinks.warehouse import Warehouse


def build_daily_profiles(quarter_hours_df: DataFrame) -> DataFrame:
    """Compute each hour's share of daily traffic (``profile``) per year and route with counts for all 24 hours.

    Shares are rounded so that routes that differ only in total volume get identical profiles.
    """
    hourly_means_sql = ", ".join(
        f"mean(IF(hour = {hour}, volume, NULL))" for hour in range(HOURS_PER_DAY)
    )
    return (
        quarter_hours_df.select(
            "*",
            *aliased_columns(
                hour=f"pmod(floor(minute / {MINUTES_PER_HOUR}), {HOURS_PER_DAY})"
            ),
        )
        .groupBy(*ROUTE_YEAR_KEY)
        .agg(*aliased_columns(means=f"array({hourly_means_sql})"))
        .select(
            "*",
            *aliased_columns(total="aggregate(means, 0D, (sum, mean) -> sum + mean)"),
        )
        .filter("total > 0")
        .select(
            *ROUTE_YEAR_KEY,
            *aliased_columns(
                profile="transform(means, mean -> round(mean / total, 12))"
            ),
        )
    )


def get_cluster_table(warehouse: Warehouse) -> ParquetTable:
    return warehouse.table("traffic_profile_clusters", ["cluster_no"])


def cluster_profiles(
    profiles_df: DataFrame,
    warehouse: Warehouse,
    num_clusters: int = 4,
    num_restarts: int = 4,
) -> DataFrame:
    """Assign each profile from ``build_daily_profiles`` a ``cluster_no`` and its ``distance`` to the centroid.

    Cluster sizes and centroids are written to the table returned by ``get_cluster_table``. No cluster is
    empty: with fewer distinct profiles than ``num_clusters``, each profile forms its own cluster.
    """
    clustered_df = _assign_clusters(
        materialize(profiles_df), num_clusters, num_restarts
    )
    centroid_sql = (
        f"array({', '.join(f'mean(profile[{hour}])' for hour in range(HOURS_PER_DAY))})"
    )
    cluster_stats = collect_bounded(
        clustered_df.groupBy("group").agg(
            *aliased_columns(routes="count(*)", mean=centroid_sql)
        ),
        num_clusters,
        "clusters",
    )
    clusters_by_group = {
        row.group: {
            "cluster_no": cluster_no,
            "routes": row.routes,
            "mean_profile": row.mean,
        }
        for cluster_no, row in enumerate(
            sorted(cluster_stats, key=lambda row: (-row.routes, row.mean)), 1
        )
    }
    schema = "cluster_no int, routes bigint, mean_profile array<double>"
    get_cluster_table(warehouse).overwrite(
        create_local_df(warehouse.spark, list(clusters_by_group.values()), schema)
    )

    cluster_lookup = nested_literal(clusters_by_group, f"map<string, struct<{schema}>>")
    squared_diffs_sql = (
        "zip_with(profile, own.mean_profile, (share, mean) -> pow(share - mean, 2))"
    )
    return (
        clustered_df.withColumn("known", cluster_lookup)
        .selectExpr("*", "known[string(group)] AS own")
        .select(
            *ROUTE_YEAR_KEY,
            *aliased_columns(
                top_share="array_max(profile)",
                cluster_no="own.cluster_no",
                distance=f"sqrt(aggregate({squared_diffs_sql}, 0D, (sum, square) -> sum + square))",
            ),
        )
    )


def _assign_clusters(
    profiles_df: DataFrame, num_clusters: int, num_restarts: int
) -> DataFrame:
    """Add the cluster label ``group``. K-means can converge to a poor local optimum, so keep the best of several runs."""
    distinct_profiles = [
        row.profile
        for row in profiles_df.select("profile").distinct().take(num_clusters + 1)
    ]
    if len(distinct_profiles) <= num_clusters:
        with_lookup_df = profiles_df.withColumn(
            "few", nested_literal(distinct_profiles, "array<array<double>>")
        )
        return with_lookup_df.selectExpr(
            *profiles_df.columns, "int(array_position(few, profile)) AS group"
        )

    features_df = profiles_df.withColumn("features", array_to_vector("profile"))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, predictionCol="group").fit(features_df)

    models = run_concurrently(profiles_df.sparkSession, fit_kmeans, range(num_restarts))
    best_model = min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(features_df)
