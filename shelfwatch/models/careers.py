"""Cluster books by chart history with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    lit,
    log,
    stddev_pop,
    struct,
)

from shelfwatch.reports.movement import chart_lifetimes
from shelfwatch.runtime import checkpoint_to_storage

Centroid = Sequence[float]


def cluster_chart_histories(
    silver: DataFrame, kinds: int = 5, seed: int = 1
) -> DataFrame:
    """Group books into at most `kinds` clusters by days listed, number of lists, and best and mean ranking.

    Clusters are numbered from the shortest chart lifetime to the longest.
    """
    metric_cols = ["days_listed", "lists", "best_ranking", "mean_ranking"]
    books = checkpoint_to_storage(
        chart_lifetimes(silver).select("id_producto", *metric_cols)
    )
    features = [
        log("days_listed"),
        log("lists"),
        col("best_ranking").cast("double"),
        col("mean_ranking"),
    ]
    points = books.withColumn("point", _standardize_features(books, features))

    # With at most `kinds` distinct points, each point is its own centroid.
    centroids = [row.point for row in points.select("point").distinct().take(kinds + 1)]
    if len(centroids) > kinds:
        model = KMeans(k=kinds, seed=seed, tol=0.01).fit(
            points.select(array_to_vector("point").alias("features"))
        )
        centroids = fill_empty_clusters(
            points, [centroid.tolist() for centroid in model.clusterCenters()], kinds
        )
    cluster = _nearest_centroid(sorted(centroids)).cluster if centroids else lit(0)
    return points.select(*books.columns, cluster.alias("cluster"))


def _standardize_features(df: DataFrame, features: Sequence[Column]) -> Column:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    stats = df.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    scaled = (
        (x - mean) / stddev if has_variance else lit(0.0)
        for x, (mean, stddev, has_variance) in zip(features, stats)
    )
    return array(*scaled)


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `cluster` index."""

    def distance_struct(cluster_id: int, centroid: Centroid) -> Column:
        distance = sum(
            (col("point")[dim] - value) ** 2 for dim, value in enumerate(centroid)
        )
        return struct(distance.alias("distance"), lit(cluster_id).alias("cluster"))

    return array_min(
        array(
            *(
                distance_struct(*indexed_centroid)
                for indexed_centroid in enumerate(centroids)
            )
        )
    )


def fill_empty_clusters(
    points: DataFrame, centroids: list[Centroid], kinds: int
) -> list[Centroid]:
    """Reinitialize any cluster that k-means left empty at the point farthest from its assigned centroid."""
    while True:
        clusters = (
            points.select("point", _nearest_centroid(centroids).alias("nearest"))
            .groupBy("nearest.cluster")
            .agg(
                F.max(struct("nearest.distance", "point")).alias("farthest"),
                (F.min("point") != F.max("point")).alias("is_mixed"),
            )
            .collect()
        )
        centroids = sorted(centroids[row.cluster] for row in clusters)
        outliers = [row.farthest for row in clusters if row.is_mixed]
        if len(centroids) == kinds or not outliers:
            return centroids
        centroids.append(max(outliers).point)
