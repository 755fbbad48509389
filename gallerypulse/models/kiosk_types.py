"""Cluster kiosks by their hourly usage profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from gallerypulse.functions import utc
from gallerypulse.functions.expressions import double_array, aliased_columns
from gallerypulse.plans.kiosks import read_message_arrivals
from gallerypulse.runtime import checkpoint
from gallerypulse.sources.tables import Source

_MAX_ITERATIONS = 300
_SEEDS = range(10)
# K-means has converged once no centroid moves further than this.
_TOLERANCE = 1e-5


def cluster_kiosk_usage(
    spark: SparkSession, source: Source, clusters: int = 3
) -> DataFrame:
    """Cluster kiosks with k-means on their distribution of messages by hour of day.

    The number of clusters is reduced only if there are fewer distinct profiles than `clusters`.
    """
    hourly_counts = ", ".join(f"count_if(hour_of_day = {hour})" for hour in range(24))
    profiles_df = checkpoint(
        read_message_arrivals(spark, source)
        .selectExpr(
            "kiosk_key",
            "message_id",
            f"{utc.hour_of_day('received_at')} AS hour_of_day",
        )
        .distinct()
        .groupBy("kiosk_key")
        .agg(*aliased_columns(messages="count(*)", counts=f"array({hourly_counts})"))
        .selectExpr(
            "kiosk_key",
            "messages",
            "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
            "transform(counts, n -> n / messages) AS profile",
        )
    )
    clusters = min(clusters, profiles_df.select("profile").distinct().count())
    if clusters < 2:
        return profiles_df.selectExpr(
            "* EXCEPT (profile)", "0 AS cluster_id", "0D AS distance"
        )

    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    model = _fit_kmeans(features_df, clusters)
    centroids = ", ".join(map(double_array, model.clusterCenters()))
    squared_diffs = (
        f"zip_with(profile, array({centroids})[cluster_id], (a, b) -> pow(a - b, 2))"
    )
    return model.transform(features_df).selectExpr(
        "kiosk_key",
        "messages",
        "peak_hour",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (a, b) -> a + b)) AS distance",
    )


def _fit_kmeans(features_df: DataFrame, clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a different seed if any cluster is empty."""
    kmeans = KMeans(
        k=clusters, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE, predictionCol="cluster_id"
    )
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
            return model
    raise RuntimeError(f"found no {clusters} non-empty clusters")
